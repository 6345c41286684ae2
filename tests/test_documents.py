"""Tests for product document structure, using hand-written expected output."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cataloom import (
    CatalogError,
    DocumentOptions,
    product_document,
    product_documents,
    read_catalog,
    register_sql,
)
from cataloom.operators.content import TEXT_TABLES, get_product_content
from cataloom.operators.documents import build_empty_document
from cataloom.operators.selection import ProductSelection
from cataloom.plans.reshape import create_literal_table
from cataloom.plans.staging import get_shared_folder
from tests.support import get_physical_plan, collect_rows, session_settings

KETTLE = {
    "assets": [
        (f"img{w}", 15, f"https://media.example/{w}.jpg") for w in (75, 200, 640)
    ],
    "attributes": [
        (f"img{w}", code, value)
        for w in (75, 200, 640)
        for code, value in [(3, f"v{w}"), (4, "v75"), (7, "v200"), (8, "front")]
    ],
    "attribute_values": [
        ("v75", "75"),
        ("v200", "200"),
        ("v640", "640"),
        ("front", "shot-1"),
    ],
    "links": [
        ("kettle", guid) for guid in "img75 img200 img640 m k b-es b-en f".split()
    ]
    + [("spoon", "b-en")],
    "content": [
        ("m", 4, "<body>Boils &amp; pours<br/>quietly</body>"),
        ("k", 5, "<body><ul><li>Fast</li></ul></body>"),
        ("b-en", 10, "<body><ul><li>Lid</li><li>Guide</li></ul></body>"),
        ("b-es", 10, "<body><ul><li>Guía</li></ul></body>"),
        (
            "f",
            14,
            "<body><ul><li><strong>Spout</strong>No drips</li><li>Cordless</li></ul></body>",
        ),
    ],
    "descriptions": [
        ("kettle", 'Kettle 9"'),
        ("kettle", "Zinc kettle"),
        ("spoon", None),
    ],
    "main_lines": [
        ("kettle", "mass", "kg", 2),
        ("kettle", "room", "l", 1),
        ("kettle", "?", "l", 0),
    ],
    "main_terms": [("mass", "Mass"), ("kg", "1 kg"), ("room", "Room"), ("l", "1.7 l")],
    "ext_lines": [
        ("kettle", "s2", "hot", "c"),
        ("kettle", "s1", "in", "v"),
        ("kettle", "s3", "an", "v"),
    ],
    "ext_terms": [
        ("s1", "Power & Heat"),
        ("s2", "Power & Heat"),
        ("s3", "Basics"),
        ("hot", "Heat"),
        ("in", "Input"),
        ("an", "Supply"),
        ("c", "100 °C"),
        ("v", "110 V ¦ 230 V"),
    ],
}

IMAGE = {
    "full": "https://media.example/640.jpg",
    "w": 640,
    "h": 75,
    "s200": "https://media.example/200.jpg",
    "p75": "https://media.example/75.jpg",
}
MARKETING = ["Boils &amp; pours", "quietly"]
FEATURES = [{"name": "Spout", "lines": "No drips"}, {"name": None, "lines": "Cordless"}]
KETTLE_DOCUMENT = {
    "ccs-tiled-gallery": {"images": [IMAGE]},
    "ccs-gallery": {"images": [IMAGE]},
    "ccs-standard-image": {"json_array_elements": IMAGE},
    "ccs-mkt-desc": {"lines": MARKETING},
    "ccs-in-the-box": {"lines": ["Lid", "Guide", "Guía"]},
    "ccs-features": {"items": FEATURES},
    "ccs-ksp-features": {"features": {"head": "Product Features", "items": FEATURES}},
    "ccs-mkt-ksp-features": {
        "mktDesc": {"name": "Marketing Description", "lines": MARKETING},
        "features": {"head": "Product Features", "items": FEATURES},
    },
    "ccs-standard-desc": 'Kettle 9"',
    "ccs-product-name": 'Kettle 9"',
    "ccs-main-spec": {
        "items": [{"name": "Room", "lines": "1.7 l"}, {"name": "Mass", "lines": "1 kg"}]
    },
    "ccs-ext-spec": {
        "blocks": [
            {"head": "Basics", "items": [{"name": "Supply", "lines": "110 V ¦ 230 V"}]},
            {
                "head": "Power & Heat",
                "items": [
                    {"name": "Heat", "lines": "100 °C"},
                    {"name": "Input", "lines": "110 V ¦ 230 V"},
                ],
            },
        ]
    },
}
EMPTY_DOCUMENT = {
    "ccs-mkt-desc": {"lines": None},
    "ccs-in-the-box": {"lines": None},
    "ccs-features": {"items": None},
    "ccs-ksp-features": {"features": {"head": "Product Features", "items": None}},
    "ccs-mkt-ksp-features": {
        "mktDesc": {"name": "Marketing Description", "lines": None},
        "features": {"head": "Product Features", "items": None},
    },
    "ccs-main-spec": {"items": None},
    "ccs-ext-spec": {"blocks": None},
}


def compact(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


@pytest.fixture
def kitchen(catalog_of):
    return catalog_of(**KETTLE)


def collect_documents(catalog, **options):
    documents = product_documents(catalog, options=DocumentOptions(**options))
    return {row.prodid: json.loads(row.document) for row in documents.collect()}


def test_document_matches_expected_json_exactly(kitchen):
    assert product_document(kitchen, "kettle") == compact(KETTLE_DOCUMENT)


def test_ids_match_exactly_and_unknown_ids_return_empty_document(spark, kitchen):
    documents = product_documents(
        kitchen, ["kettle", "kettle", "Kettle", "kettle ", None]
    )
    assert sorted(map(tuple, documents.collect())) == [
        ("Kettle", False, compact(EMPTY_DOCUMENT)),
        ("kettle", True, compact(KETTLE_DOCUMENT)),
        ("kettle ", False, compact(EMPTY_DOCUMENT)),
    ]
    assert build_empty_document(spark) == compact(EMPTY_DOCUMENT)


def test_small_id_dataframe_filters_content_to_selected_products(
    spark, sample_catalogs, large_plans
):
    catalog = read_catalog(spark, str(sample_catalogs / "sf0.01"))
    prodid = get_product_content(catalog).first().prodid
    ids = create_literal_table(spark, [(prodid,), (prodid,), (None,)], "prodid string")
    filtered_catalog = ProductSelection(spark, ids).apply(catalog, TEXT_TABLES)
    expected = get_product_content(catalog).where(col("prodid") == prodid)
    assert collect_rows(get_product_content(filtered_catalog)) == collect_rows(expected)
    assert collect_rows(filtered_catalog.content) == collect_rows(
        expected.drop("prodid").distinct()
    )


def test_empty_id_list_returns_no_documents(kitchen):
    assert product_documents(kitchen, []).isEmpty()


def test_keeps_null_description_fields_and_omits_missing_image_fields(kitchen):
    assert collect_documents(kitchen)["spoon"] == EMPTY_DOCUMENT | {
        "ccs-in-the-box": {"lines": ["Lid", "Guide"]},
        "ccs-standard-desc": None,
        "ccs-product-name": None,
    }


def test_document_options_can_be_combined(kitchen):
    documents = collect_documents(
        kitchen, selling_points=True, plain_text=True, omit_empty=True, pairing="cycle"
    )
    assert documents["spoon"] == {"ccs-in-the-box": {"lines": ["Lid", "Guide"]}}
    kettle = documents["kettle"]
    assert kettle["ccs-mkt-desc"] == {"lines": ["Boils & pours", "quietly"]}
    assert kettle["ccs-ksp-features"]["ksp"] == {
        "name": "Key Selling Points",
        "lines": ["Fast"],
    }
    assert [item["name"] for item in kettle["ccs-features"]["items"]] == [
        "Spout",
        "Spout",
    ]


def test_features_from_uses_features_of_specified_product(kitchen):
    spoon = product_document(kitchen, "spoon", DocumentOptions(features_from="kettle"))
    assert json.loads(spoon)["ccs-features"] == {"items": FEATURES}


def test_sql_lookup_returns_document_and_pushes_down_filter(spark, kitchen):
    register_sql(product_documents(kitchen))
    assert spark.sql("SELECT product_document('kettle')").first()[0] == compact(
        KETTLE_DOCUMENT
    )
    assert spark.sql("SELECT product_document('fork')").first()[0] == compact(
        EMPTY_DOCUMENT
    )
    assert "EqualTo(prodid,kettle)" in get_physical_plan(
        spark.sql("SELECT product_document('kettle')")
    )


def count_xml_parser_rows(df):
    """Return the row count of each XML parser UDF node in the executed plan of ``df``."""

    def walk(node):
        if node.nodeName() == "ArrowEvalPython":
            yield node.metrics().apply("pythonNumRowsReceived").value()
        for subplans in (node.children(), node.subqueries()):
            for i in range(subplans.size()):
                yield from walk(subplans.apply(i))

    return list(walk(df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize("pairing", ["pad", "cycle"])
def test_sql_lookup_parses_xml_only_for_requested_product(spark, kitchen, pairing):
    register_sql(kitchen, DocumentOptions(pairing=pairing))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lookup = spark.sql("SELECT product_document('spoon')")
        assert '{"lines":["Lid","Guide"]}' in lookup.collect()[0][0]
    assert set(count_xml_parser_rows(lookup)) == {1}


def test_sql_view_matches_dataframe_api(spark, rough_location):
    catalog = read_catalog(spark, rough_location)
    register_sql(catalog)
    assert collect_rows(spark.table("product_documents")) == collect_rows(
        product_documents(catalog)
    )


@pytest.mark.parametrize("longest_filter", [1000, 3], ids=["filters", "joins"])
def test_lookup_leaves_no_staging_files(
    spark, kitchen, large_plans, monkeypatch, longest_filter
):
    monkeypatch.setattr("cataloom.operators.selection._LONGEST_FILTER", longest_filter)
    staging_dir = Path(get_shared_folder(spark))
    initial_paths = set(staging_dir.iterdir())
    register_sql(kitchen)
    assert product_document(kitchen, "kettle") == compact(KETTLE_DOCUMENT)
    assert set(staging_dir.iterdir()) == initial_paths


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(CatalogError, match="Table cds_digcontent is missing"):
        product_documents(read_catalog(spark, str(tmp_path)))


def test_full_build_parses_xml_once_and_avoids_plan_bottlenecks(kitchen):
    plan = get_physical_plan(product_documents(kitchen))
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search(r"FileScan parquet \[prodid#\d+\]", plan)
    for disallowed in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert disallowed not in plan


def test_single_id_filter_is_pushed_down_to_every_scan_with_prodid(kitchen):
    scans = [
        line
        for line in get_physical_plan(product_documents(kitchen, "kettle")).splitlines()
        if "FileScan parquet [prodid" in line
    ]
    assert scans and all("= kettle" in scan for scan in scans)


def test_frequent_spec_lines_are_dictionary_encoded_for_shuffle(catalog_of, request):
    values = ["yes", "twice", "null", "unknown", "long"]
    catalog = catalog_of(
        ext_lines=[
            (f"P{n}", "h", "h", value)
            for n in range(9)
            for value in (*values, f"own{n}")
        ],
        main_lines=[
            (f"P{n}", "h", "h", order) for n in range(9) for order in (None, 1, 1, n)
        ],
        main_terms=[("h", "Name")],
        ext_terms=[
            *[
                ("h", "Name"),
                ("yes", "Yes"),
                ("twice", "Yes"),
                ("twice", "No"),
                ("null", None),
            ],
            *[("long", "Very " * 200), *((f"own{n}", str(n)) for n in range(9))],
        ],
    )
    expected = collect_rows(product_documents(catalog))
    request.getfixturevalue("large_plans")
    documents = product_documents(catalog)
    assert all(
        f"{name}_spec_code" in get_physical_plan(documents) for name in ("main", "ext")
    )
    assert collect_rows(documents) == expected
