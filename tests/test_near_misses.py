"""Tests that ID repair fixes case and whitespace mismatches and leaves other data unchanged."""

import json

from cataloom import read_catalog
from cataloom.jobs.catalog_maintenance import REPAIRED_ROWS, repair_mismatched_ids
from cataloom.operators.near_misses import id_repairs
from cataloom.sources.schemas import CATALOG_TABLES
from cataloom.sources.tables import Table
from tests.support import assert_rows

DEFINITIONS = {
    "assets": [("IMG", 15, None), ("Img", 15, None), (None, 15, None)],
    "content": [("Xml\t", 4, None)],
    "attribute_values": [("V", "75")],
    "main_terms": [("Main", "a")],
    "ext_terms": [("ΟΔΟΣ", "b")],
}
INPUT_TABLES = {
    "links": [
        ("k1", "img"),
        ("k1", "img"),
        ("K1", "Img"),
        ("b", "xml"),
        (None, "nowhere"),
    ],
    "attributes": [(" img\r\n", 3, "v"), (None, 3, None)],
    "descriptions": [
        ("K1 ", None),
        ("B", "tied"),
        ("\N{NO-BREAK SPACE}k1", "another product"),
    ],
    "main_lines": [("k1", "MAIN", "οδος", 1)],
    "ext_lines": [("K1", "οδος", "main", "οδος")],
}
REPAIRED_TABLES = {
    "links": [
        ("k1", "IMG"),
        ("k1", "IMG"),
        ("k1", "Img"),
        ("B", "Xml\t"),
        (None, "nowhere"),
    ],
    "attributes": [("IMG", 3, "V"), (None, 3, None)],
    "descriptions": [("k1", None), *INPUT_TABLES["descriptions"][1:]],
    "main_lines": [("k1", "Main", "οδος", 1)],
    "ext_lines": [("k1", "ΟΔΟΣ", "main", "ΟΔΟΣ")],
}


def test_repairs_mismatched_ids_and_records_original_rows(spark, catalog_of, tmp_path):
    catalog = catalog_of(**DEFINITIONS, **INPUT_TABLES)
    assert_rows(
        repair_mismatched_ids(catalog, str(tmp_path)),
        [
            ("cds_digcontent_links", "prodid", "K1", "k1", 1),
            ("cds_digcontent_links", "prodid", "b", "B", 1),
            ("cds_digcontent_links", "contentguid", "img", "IMG", 2),
            ("cds_digcontent_links", "contentguid", "xml", "Xml\t", 1),
            ("cds_digcontent_meta", "contentguid", " img\r\n", "IMG", 1),
            ("cds_digcontent_meta", "metavalueid", "v", "V", 1),
            ("cds_stdnez", "prodid", "K1 ", "k1", 1),
            ("cds_mspecez", "hdrid", "MAIN", "Main", 1),
            ("cds_especez", "prodid", "K1", "k1", 1),
            ("cds_especez", "sectid", "οδος", "ΟΔΟΣ", 1),
            ("cds_especez", "bodyid", "οδος", "ΟΔΟΣ", 1),
        ],
    )
    repaired = read_catalog(spark, str(tmp_path))
    for table in CATALOG_TABLES:
        assert_rows(repaired[table], (DEFINITIONS | REPAIRED_TABLES)[table])
        assert_rows(catalog[table], (DEFINITIONS | INPUT_TABLES)[table])
    assert_rows(id_repairs(repaired), [])

    audit_df = Table(spark, str(tmp_path), REPAIRED_ROWS).read()
    assert audit_df.count() == 8
    (row,) = audit_df.where("table_name = 'cds_stdnez'").collect()
    assert json.loads(row.row_json) == {"prodid": "K1 ", "description": None}
    assert row.likely_ids == {"prodid": "k1"}
