"""Test XML text extraction, feature pairing and file validation. Malformed inputs are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xpath

from cataloom.operators import content
from cataloom.operators.deliveries import validate_files
from cataloom.plans.reshape import create_literal_table
from cataloom.sources.schemas import CATALOG_TABLES, DELIVERIES
from tests.support import assert_rows, at

MARKETING_LINES = {
    "<body>a<br/>b<b>c</b> </body>": ["a", "b", " "],
    "<body>a<![CDATA[x&y]]>b</body>": ["ax&amp;yb"],
    "<body>a<!--x-->b<?x y?>c</body>": ["a", "b", "c"],
    "<body>a\r\nb\rc&#13;</body>": ["a\nb\nc&#x0d;"],
    "<body>&amp;lt; &quot;&#174;&apos; ></body>": ["&amp;lt; \"®' &gt;"],
    '<?xml version="1.0" encoding="ISO-8859-1"?><body>é</body>': ["é"],
    f"<body>{'é&amp;' * 300_000}</body>": ["é&amp;" * 300_000],
    f"<body>{'<b>' * 50_000}deep{'</b>' * 50_000}top</body>": ["top"],
    "<body><body>inner</body></body>": [],
    "<body><![CDATA[]]></body>": [],
    "<Body>a</Body>": [],
    "<html><body>a</body></html>": [],
    "<body>a</body>b": [],
    "<!DOCTYPE body><body>a</body>": [],
    None: [],
}

BOM = b"\xef\xbb\xbf"
FILE_OUTCOMES = {
    BOM + b'<?xml version="1.0" encoding="UTF-16"?>\r\n<a/> ': ("\r\n<a/> ", None),
    b'<?xml-stylesheet href="s"?><a/>': ('<?xml-stylesheet href="s"?><a/>', None),
    b"<!-- <!DOCTYPE a> --><a/>": ("<!-- <!DOCTYPE a> --><a/>", None),
    b"": (None, "missing_or_empty"),
    b"<a>\xe9</a>": (None, "bad_utf8"),
    b"<a>\xed\xa0\x80</a>": (None, "bad_utf8"),
    "<a/>".encode("utf-16"): (None, "bad_utf8"),
    "<a/>".encode("utf-16-le"): (None, "bad_xml"),
    BOM: (None, "bad_xml"),
    BOM + BOM + b"<a/>": (None, "bad_xml"),
    b' <?xml version="1.0"?><a/>': (None, "bad_xml"),
    b'<?xml version="2.0"?><a/>': (None, "bad_xml"),
    b"<a>": (None, "bad_xml"),
    b"<a/><a/>": (None, "bad_xml"),
    b"<a>&nbsp;</a>": (None, "bad_xml"),
    b"<a>&#1;</a>": (None, "bad_xml"),
    b"<a>]]></a>": (None, "bad_xml"),
    b'<a b="1" b="2"/>': (None, "bad_xml"),
    b'<!DOCTYPE a [<!ENTITY e SYSTEM "file:///made/up">]><a>&e;</a>': (None, "bad_xml"),
}


def stored(spark, media_type, documents):
    rows = [
        (str(index), media_type, document) for index, document in enumerate(documents)
    ]
    return create_literal_table(spark, rows, CATALOG_TABLES["content"].ddl)


def run_file_validation(spark, assets, deliveries):
    assets_df = create_literal_table(
        spark, assets, "contentguid string, mediatypeid int"
    )
    return validate_files(
        assets_df, create_literal_table(spark, deliveries, DELIVERIES.ddl)
    )


def test_extracts_text_nodes(spark):
    lines_df = content.explode_text_lines(
        content.parse_content(stored(spark, 4, MARKETING_LINES))
    )
    expected = [
        (str(index), 4, pos, line)
        for index, texts in enumerate(MARKETING_LINES.values())
        for pos, line in enumerate(texts)
    ]
    assert_rows(lines_df, expected)


def element(children):
    tags = st.sampled_from(["ul", "li", "li", "strong", "b"])
    return st.builds(
        "<{0}>{1}</{0}>".format, tags, st.lists(children, max_size=4).map("".join)
    )


MARKUP = st.recursive(
    st.sampled_from(["a", " ", "&lt;", "é\r\n", "<!--c-->", "<br/>"]), element
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(MARKUP, max_size=4).map("".join), min_size=30, max_size=30))
def test_text_nodes_match_xpath(spark, fragments):
    documents = [
        f"<body>{inner}<ul>{inner}<li>{inner}</li></ul></body>" for inner in fragments
    ]
    parsed_df = content.parse_content(stored(spark, 14, documents))
    comparison_df = parsed_df.select(
        "names",
        "texts",
        xpath("content", lit("/body/ul/li/strong/text()")),
        xpath("content", lit("/body/ul/li/text()")),
    )
    for row in comparison_df.collect():
        assert row[:2] == row[2:]


@pytest.mark.parametrize(
    ("pairing", "expected"),
    [
        ("pad", {"0": ["Aa", "Cb", "-c"], "1": ["-a"], "2": ["A-"]}),
        ("cycle", {"0": ["Aa", "Cb", "Ac", "Ca", "Ab", "Cc"]}),
    ],
)
def test_feature_pairing_with_unequal_name_and_text_counts(spark, pairing, expected):
    fragments = [
        "<li><strong>A</strong>a</li><li>b</li><li><strong>C</strong>c</li>",
        "<li>a</li>",
        "<li><strong>A</strong></li>",
    ]
    documents_df = stored(
        spark, 14, [f"<body><ul>{items}</ul></body>" for items in fragments]
    )
    assert_rows(
        content.extract_feature_pairs(documents_df, pairing).fillna("-"),
        [
            (guid, pos, *pair)
            for guid, pairs in expected.items()
            for pos, pair in enumerate(pairs)
        ],
    )


def test_validates_file_content(spark):
    validated_df = run_file_validation(
        spark,
        [(str(n), 4) for n in range(len(FILE_OUTCOMES))],
        [
            (n, f"MARKETING_TEXT/{n}.xml", at(0), data)
            for n, data in enumerate(FILE_OUTCOMES)
        ],
    )
    assert_rows(
        validated_df.select("contentguid", "content", "reject_reason"),
        [(str(n), *outcome) for n, outcome in enumerate(FILE_OUTCOMES.values())],
    )


def test_validates_keys_and_selects_latest_delivery(spark):
    validated_df = run_file_validation(
        spark,
        [
            ("twice", 4),
            ("twice", 5),
            ("twice", 10),
            ("é" * 36, 4),
            ("x" * 37, 4),
            (None, 4),
        ],
        [
            (1, "MARKETING_TEXT/twice.xml", at(2), b"<cut"),
            (2, "MARKETING_TEXT/twice.xml", at(1), b"<older/>"),
            (3, "KEY_SELLING_POINTS/twice.xml", at(1), b"<first/>"),
            (4, "KEY_SELLING_POINTS/twice.xml", at(1), b"<second/>"),
            (5, "WHATS_IN_THE_BOX/twice.xml", at(1), b"<box/>"),
            (6, f"MARKETING_TEXT/{'x' * 37}.xml", at(1), b"<long/>"),
        ],
    )
    assert_rows(
        validated_df.select("contentguid", "mediatypeid", "content", "reject_reason"),
        [
            ("twice", 4, None, "bad_xml"),
            ("twice", 5, "<second/>", None),
            ("twice", 10, None, "repeated_key"),
            ("é" * 36, 4, None, "missing_or_empty"),
            ("x" * 37, 4, None, "bad_key"),
            (None, 4, None, "bad_key"),
        ],
    )
