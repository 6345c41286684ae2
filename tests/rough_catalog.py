"""Generate a small random catalog with frequent data quality issues.

All data is synthetic, including the intentionally malformed XML and JSON. It has nulls in every
nullable column, duplicate rows and keys, orphaned foreign keys, and skewed keys that account for
a third of their table.
"""

from random import Random

from cataloom.codes import XML_DIRECTORIES
from tests.support import at

TEXTS = [
    "Yes",
    "yes",
    "Yes ",
    "",
    'a "b" \\ c',
    "x\ty\nz",
    "é",
    "é",
    "Ａ",
    "📦",
    "&amp;",
    None,
]
MEASURES = [f"{grams} g" for grams in (0.3, 2.9, 3, 3.0, 3.1, 30, 31, 900)]
MEASURES += ["3 kg", "3  g", "0 g"]
NAMES = ["Category", "Maker", "Net Mass", "Finish", "Maker", "maker", None]
HEADS = ["Basics", "Basics", "Size & Mass", None]
NUMERIC_STRINGS = ["75", "200", "400", "640", "+75", " 0200\t", "-2147483648"]
NUMERIC_STRINGS += ["75px", "2147483648", "", None]

INLINE_XML = [
    "plain words",
    "R&amp;D &lt;lab&gt; &amp;lt;",
    "one<br/>two",
    "kept <b>lost</b> ",
    "a<![CDATA[<x> & y]]>b",
    "a<!-- note -->b<?mark up?>c",
    "line\r\nend&#13;&#x2014;&quot;",
    "Größe 📦",
    "",
    "<ul><li>nested</li></ul>",
]
MALFORMED_XML = [
    "",
    "text to follow",
    "<body>cut off",
    "<body/><body/>",
    "<body>a</body> more",
    "<body>&nbsp;</body>",
    "<body><br></body>",
    "<!DOCTYPE body><body>a</body>",
]
JSON_TEXTS = [
    None,
    "{}",
    ' { "price" : 1.50 ,\n"tags": [1, {"a": "}"}] } ',
    '{"price":1e3,"price":"12","":null}',
    '{"caf\\u00e9":"cr\\u00e8me","a\\/\\"b":true}',
    '{"ccs-product-name":"Own name"}',
    "[{}]",
    "null",
    "",
    "{'a':1}",
    '{"a":1} ok',
    '{"a":1,}',
    '{"a":NaN}',
]


def generate_dirty_tables(seed):
    """Return randomly generated rows for all twelve tables, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    products = [f"P{i}" for i in range(40)] + ["p1", "P1 ", 'P"\\\n', "", "K10000000"]

    def skewed_choice(values):
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def inject_nulls_and_duplicates(rows):
        rows = [
            tuple(None if rng.random() < 0.02 else value for value in row)
            for row in rows
        ]
        rows += rng.sample(rows, len(rows) // 12)
        return rng.sample(rows, len(rows))

    def make_optional_name():
        return choice(["", *[f"<strong>{choice(INLINE_XML)}</strong>"] * 3])

    def make_xml(media_type):
        if rng.random() < 0.15:
            return choice(MALFORMED_XML)
        items = "".join(
            f"<li>{make_optional_name()}{choice(INLINE_XML)}</li>"
            for _ in range(rng.randrange(4))
        )
        body = (
            choice(INLINE_XML)
            if media_type == 4
            else f'\n <ul class="a>b">{items}</ul>'
        )
        root = choice(["body"] * 9 + ["Body"])
        return f"{choice(['', '', '<?xml version="1.0"?>\n'])}<{root}>{body}</{root}>"

    assets, links, attributes = [], [], []
    for image_id in range(24):
        linked_products = rng.sample(
            products, 14 if image_id == 0 else choice([1, 2, 3])
        )
        for variant, width_id in enumerate(
            [0, 1, choice([2, 3]), rng.randrange(len(NUMERIC_STRINGS))]
        ):
            guid = f"IMG-{image_id}-{variant}"
            assets.append(
                (guid, 15, f"https://media.example/{image_id % 9}/{variant}.jpg")
            )
            links += [(prodid, guid) for prodid in linked_products]
            other_value_ids = [
                choice([0, 1, 2, 2, 2, 2, rng.randrange(len(NUMERIC_STRINGS) + 1)])
                for _ in range(2)
            ]
            attributes += [
                (guid, code, f"N{n}")
                for code, n in zip((3, 4, 7), (width_id, *other_value_ids))
            ]
            attributes += [(guid, 8, f"I{image_id % 5}"), (guid, 6, "N7")]
    attribute_values = [(f"N{n}", text) for n, text in enumerate(NUMERIC_STRINGS)]
    attribute_values += [("I0", "a"), ("I1", "A"), ("I2", "7")]
    attribute_values += [("I3", "b"), ("I3", "c"), ("I4", None)]

    content, deliveries = [], []
    guids = [f"XML-{i}" for i in range(120)] + ["X" * 36, "X" * 37, "a/b", ""]
    for guid in guids:
        media_types = rng.sample(sorted(XML_DIRECTORIES), choice([1, 1, 1, 2]))
        assets += [(guid, media_type, None) for media_type in media_types]
        link_count = 25 if guid == "XML-0" else choice([0, 1, 2])
        links += [(skewed_choice(products), guid) for _ in range(link_count)]
        text = make_xml(media_types[0])
        if rng.random() < 0.8:
            stored_type = choice([media_types[0]] * 12 + [None, 11])
            content.append((guid, stored_type, choice([text] * 12 + [None])))
        for _ in range(50 if guid == "XML-1" else rng.randrange(4)):
            media_type = choice(media_types)
            data = choice([text, make_xml(media_type)]).encode()
            data = choice(
                [data] * 8 + [b"\xef\xbb\xbf" + data, b"<!-- \xe9 -->" + data]
            )
            path = f"{XML_DIRECTORIES[media_type]}/{guid}.xml"
            path = choice(
                [path] * 15 + [f"{path}.part", f"backup/{path}", f"{guid}.xml"]
            )
            deliveries.append((path, at(rng.randrange(0, 72, 6)), data))
    rng.shuffle(deliveries)

    def make_terms(prefix, texts):
        return [(f"{prefix}{i}", text) for i, text in enumerate(texts)]

    vocabulary = make_terms("S", HEADS) + make_terms("H", NAMES)
    vocabulary += make_terms("B", TEXTS * 2) + make_terms("M", MEASURES)
    vocabulary += [
        ("B3", "second text"),
        ("B4", TEXTS[4]),
        ("unused", "Yes"),
        (None, "Yes"),
    ]

    def make_spec_term_ids():
        name_index = rng.randrange(len(NAMES) + 1)
        if name_index == 2:
            return "H2", f"M{rng.randrange(len(MEASURES))}"
        return (
            f"H{name_index}",
            f"B{skewed_choice(range(2 if name_index == 0 else 2 * len(TEXTS) + 1))}",
        )

    main_lines = [
        (skewed_choice(products), *make_spec_term_ids(), choice([1, 2, 2, 9, None]))
        for _ in range(400)
    ]
    ext_lines = [
        (skewed_choice(products), f"S{skewed_choice(range(5))}", *make_spec_term_ids())
        for _ in range(700)
    ]
    ext_lines += [(prodid, "S2", "H3", "B0") for prodid in products[4:]]

    requests = [
        (
            request_id,
            at(rng.randrange(0, 72, 3)),
            choice(["a.example", "b.example", "c.example", None]),
            skewed_choice([*products[::2], "nowhere", None]),
            choice(JSON_TEXTS[:7]),
            choice(JSON_TEXTS),
        )
        for request_id in range(150)
    ]
    return {
        "assets": inject_nulls_and_duplicates(
            [*assets, ("MANUAL", 12, "https://media.example/manual.pdf")]
        ),
        "links": inject_nulls_and_duplicates(
            [*links, ("only linked", None), ("P2", "nowhere"), ("P3", "xml-0")]
        ),
        "attributes": inject_nulls_and_duplicates(attributes),
        "attribute_values": [*attribute_values, (None, "75")],
        "content": content,
        "descriptions": inject_nulls_and_duplicates(
            [(choice(products), choice(TEXTS)) for _ in range(45)]
        ),
        "main_lines": inject_nulls_and_duplicates(main_lines),
        "main_terms": vocabulary,
        "ext_lines": inject_nulls_and_duplicates(ext_lines),
        "ext_terms": vocabulary,
        "deliveries": [
            (delivery_id, *delivery) for delivery_id, delivery in enumerate(deliveries)
        ],
        "requests": requests + rng.sample(requests, 20),
    }
