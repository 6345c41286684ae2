"""Test small catalogs against hand-computed results, independent of the reference SQL."""

import hashlib
import json

import pytest

from cataloom.cli import get_named_queries
from tests.support import at, write_tables

# Product, asset ID, image ID, width and weight. P's "front" image is complete, with two renditions
# tied for maximum width. Q has a different image with the same image ID.
RENDITIONS = [
    ("P", "f75", "front", "75", "1"),
    ("P", "f200", "front", "200", "1"),
    ("P", "f640a", "front", "640", "1"),
    ("P", "f640b", "front", "640", "1"),
    ("P", "s200", "side", "200", "9"),
    ("P", "s-none", "side", None, "9"),
    ("P", "nameless", None, "900", None),
    ("Q", "q400", "front", "400", "1"),
    ("Q", "q-bad", "front", "75px", "1"),
]
ATTRIBUTES = [
    (guid, code, value)
    for _, guid, imageid, width, weight in RENDITIONS
    for code, value in [(3, width), (4, "10"), (7, weight), (8, imageid)]
]
FEATURES = (
    "<body><ul><li><strong>Lid</strong>Locks</li><li>Light <i>grey</i></li></ul></body>"
)
OLD = b"<body>Old</body>"
NEW = b"<body>New</body>"

# The malformed XML and JSON values are intentional.
TABLES = {
    "assets": [(guid, 15, f"{guid}.jpg") for _, guid, *_ in RENDITIONS]
    + [
        ("bare", 15, None),
        ("text", 4, None),
        ("text", 4, "again"),
        ("wanted", 10, None),
    ],
    "links": [(prodid, guid) for prodid, guid, *_ in RENDITIONS]
    + [("P", "text"), ("Q", "text"), ("Q", "text"), ("P", "features"), ("Q", "broken")]
    + [("p ", "TEXT"), (None, None)],
    "attributes": [(guid, code, f"v{value}") for guid, code, value in ATTRIBUTES]
    + [("bare", 3, "nowhere"), ("bare", 4, "v10"), ("bare", 4, "v10")],
    "attribute_values": list({(f"v{value}", value) for *_, value in ATTRIBUTES}),
    "content": [
        ("text", 4, "<body>Tea &amp; TEA<b>lost</b></body>"),
        ("features", 14, FEATURES),
        ("broken", 10, "<body>"),
        ("blank", 5, None),
    ],
    "descriptions": [("P", "Tea kettle"), ("Q", None)],
    "main_lines": [
        ("P", "maker", "acme", 2),
        ("P", "maker", "zed", 1),
        ("Q", "maker", "?", 1),
    ],
    "main_terms": [("maker", "Maker"), ("acme", "Acme"), ("zed", "Zed")],
    "ext_lines": [("Q", "s", "s", "two"), ("Q", "s", None, "s")],
    "ext_terms": [("s", "S"), ("two", "One"), ("two", "Other")],
    "deliveries": [
        (4, "MARKETING_TEXT/text.xml", at(1), NEW),
        (1, "MARKETING_TEXT/text.xml", at(2), NEW),
        (2, "MARKETING_TEXT/text.xml", at(3), OLD),
        (3, "MARKETING_TEXT/text.xml", at(3), NEW),
        (5, "PRODUCT_FEATURES/stray.xml", at(1), b""),
    ],
    "requests": [
        *[(1, at(1), "a.example", "P", '{"k":1}', '{"k":"1", "price": 1.50}')] * 2,
        (2, at(2), "b.example", "P", '{"k":2}', "[1]"),
        (3, at(0), "b.example", "P", None, '{"k":3}'),
    ],
}


def expected_rendition(guid):
    prodid, _, imageid, width, weight = next(
        row for row in RENDITIONS if row[1] == guid
    )
    return (
        prodid,
        imageid,
        guid,
        f"{guid}.jpg",
        width and int(width),
        10,
        weight and int(weight),
    )


def image(guid):
    return f'{{"full":"{guid}.jpg","w":640,"h":10,"s200":"f200.jpg","p75":"f75.jpg"}}'


def expected_text_members(lines, items):
    features_json = f'{{"head":"Product Features","items":{items}}}'
    return (
        f'{{"lines":{lines}}}',
        f'{{"items":{items}}}',
        f'{{"features":{features_json}}}',
        f'{{"mktDesc":{{"name":"Marketing Description","lines":{lines}}},"features":{features_json}}}',
    )


def digest(data):
    return hashlib.sha256(data).hexdigest()


GALLERY = f'{{"images":[{image("f640a")},{image("f640b")}]}}'
ITEMS = '[{"name":"Lid","lines":"Locks"},{"name":null,"lines":"Light "}]'
TEXTS = {
    "P": expected_text_members('["Tea &amp; TEA"]', ITEMS),
    "Q": expected_text_members('["Tea &amp; TEA","Tea &amp; TEA"]', "null"),
}
NEW_TEXTS = {
    "P": expected_text_members('["New"]', ITEMS),
    "Q": expected_text_members('["New","New"]', "null"),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    location = write_tables(tmp_path_factory.mktemp("examples"), **TABLES)
    return lambda query_name: get_named_queries()[query_name](spark, location)


def test_enrichment_appends_latest_valid_fields_verbatim(run):
    enriched = {row.prodid: row for row in run("document_enrichment").collect()}
    assert {key: row.request_id for key, row in enriched.items()} == {
        "P": 1,
        "Q": None,
        "p ": None,
    }
    assert enriched["P"].document.endswith(
        '"ccs-ext-spec":{"blocks":null},"k":"1","price":1.50}'
    )
    assert list(json.loads(enriched["Q"].document))[-1] == "ccs-ext-spec"
