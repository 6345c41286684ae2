"""Test the catalog and folder readers, and the versioned tables that jobs write."""

from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cataloom import (
    CatalogError,
    import_catalog,
    read_catalog,
    read_database,
    read_download_folder,
)
from cataloom.plans.reshape import create_literal_table
from cataloom.sources.catalog import stream_table
from cataloom.sources.delimited import read_delimited, write_delimited
from cataloom.sources.download_folder import fetch_files
from cataloom.sources.schemas import CATALOG_TABLES, TableSchema
from cataloom.sources.tables import Table
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_rows,
    session_settings,
    stopped_before_finishing,
    write_rows,
)

PAIRS_SCHEMA = TableSchema("pairs", {"key": "string", "value": "int"})
EDGE_CASE_TEXT = st.none() | st.text('"\\,\n\r\t #\0\N{BYTE ORDER MARK}a📦', max_size=4)


def test_read_ignores_column_case_and_order_and_casts_to_schema(spark, tmp_path):
    source_schema = TableSchema(
        "", {"Description": "string", "Extra": "int", "ProdID": "int"}
    )
    write_rows(tmp_path / "cds_stdnez.parquet", source_schema, [("Kettle", 0, 7)])
    descriptions_df = read_catalog(spark, str(tmp_path)).descriptions
    assert descriptions_df.dtypes == [("prodid", "string"), ("description", "string")]
    assert_rows(descriptions_df, [("7", "Kettle")])


def test_read_reports_missing_column(spark, tmp_path):
    write_rows(
        tmp_path / "cds_stdnez.parquet", TableSchema("", {"prodid": "string"}), []
    )
    with pytest.raises(CatalogError, match="cds_stdnez has no column description"):
        read_catalog(spark, str(tmp_path)).require("descriptions")


def test_stream_allows_empty_source_and_reports_missing_column(spark, tmp_path):
    (tmp_path / "pairs.parquet").mkdir()
    assert stream_table(spark, str(tmp_path), PAIRS_SCHEMA).isStreaming
    write_rows(
        tmp_path / "pairs.parquet" / "0.parquet", TableSchema("", {"key": "string"}), []
    )
    with pytest.raises(CatalogError, match="pairs has no column value"):
        stream_table(spark, str(tmp_path), PAIRS_SCHEMA)


def test_reads_catalog_from_orc_and_database(spark, tmp_path):
    df = create_literal_table(
        spark, [("P", "Kettle")], "prodid string, description string"
    )
    df.write.orc(str(tmp_path / "cds_stdnez.orc"))
    df.createOrReplaceGlobalTempView("cds_stdnez")
    assert_rows(
        read_catalog(spark, str(tmp_path), "orc").descriptions, [("P", "Kettle")]
    )
    assert_rows(read_database(spark, "global_temp").descriptions, [("P", "Kettle")])
    with pytest.raises(CatalogError, match="cds_mvocez is missing"):
        read_database(spark, "global_temp").require("main_terms")


def test_download_folder_is_read_byte_for_byte(spark, tmp_path):
    root = tmp_path / "down loads [1]"
    expected_files = {
        "MARKETING_TEXT/a b%41é.xml": b"\xff\x00\r\n",
        "PRODUCT_FEATURES/x.xml": b"<a/>" * 9999,
    }
    ignored_files = {
        "MARKETING_TEXT/empty.xml": b"",
        "MARKETING_TEXT/a.xml.part": b"a",
        "OTHER/a.xml": b"a",
    }
    for path, data in (expected_files | ignored_files).items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(data)
    files_df = read_download_folder(spark, f"{root}/")
    assert_rows(files_df.select("path", "file_bytes"), expected_files.items())
    assert read_download_folder(spark, str(tmp_path / "nothing")).isEmpty()

    # These IDs are synthetic test inputs; one attempts path traversal.
    (tmp_path / "outside.xml").write_bytes(b"<a/>")
    bad_ids = ["missing", "../../outside", "nul\0", "é" * 200]
    paths = [
        *expected_files,
        *(f"MARKETING_TEXT/{guid}.xml" for guid in ["empty", *bad_ids]),
        None,
    ]
    manifest_df = create_literal_table(
        spark, [(path,) for path in paths], "path string"
    )
    fetched_df = fetch_files(manifest_df, str(root))
    assert_rows(fetched_df.select("path", "file_bytes"), expected_files.items())
    assert (
        get_physical_plan(fetched_df.drop("file_bytes")).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("escaped", [False, True])
@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, st.none() | st.integers(-9, 9), EDGE_CASE_TEXT),
        min_size=80,
    )
)
def test_delimited_round_trip_is_lossless(spark, tmp_path_factory, escaped, rows):
    schema = TableSchema(
        "texts", {"first": "string", "number": "int", "last": "string"}
    )
    folder = str(tmp_path_factory.mktemp("delimited") / "texts")
    write_delimited(
        create_literal_table(spark, rows, schema.ddl), folder, escaped=escaped
    )
    assert_rows(
        read_delimited(spark, folder, schema, escaped), [(*row, None) for row in rows]
    )


def test_escaped_file_with_line_breaks_is_splittable(spark, tmp_path):
    rows = [(f'line {n}\r\n"quoted", C:\\new\\\\root\\\n', n) for n in range(5000)]
    folder = str(tmp_path / "pairs")
    write_delimited(
        create_literal_table(spark, rows, PAIRS_SCHEMA.ddl).coalesce(1),
        folder,
        escaped=True,
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        records_df = read_delimited(spark, folder, PAIRS_SCHEMA, escaped=True)
        assert len(collect_rows(records_df.selectExpr("spark_partition_id()"))) > 8
        assert_rows(records_df, [(*row, None) for row in rows])


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("header", ["id,text", '\N{BYTE ORDER MARK}"ID","Text"'])
def test_crlf_is_stripped_from_last_column(spark, tmp_path, header, multi_line):
    path = tmp_path / "terms.csv"
    path.write_bytes(f'{header}\r\n1,plain\r\n2,"quoted"\r\n3,\r\n'.encode())
    terms_df = read_delimited(
        spark, str(path), CATALOG_TABLES["main_terms"], multiLine=multi_line
    )
    assert_rows(
        terms_df, [("1", "plain", None), ("2", "quoted", None), ("3", None, None)]
    )


@pytest.fixture
def dump(tmp_path):
    """Create a supplier dump of header-only files with uppercase file and column names."""
    (tmp_path / "dump").mkdir()
    for schema in CATALOG_TABLES.values():
        header = ",".join(schema.columns).upper()
        (tmp_path / "dump" / f"{schema.name.upper()}.TXT").write_text(f"{header}\n")
    return tmp_path / "dump"


def test_import_quarantines_malformed_records_and_overwrites_previous_import(
    spark, dump, tmp_path
):
    target = str(tmp_path / "catalog")
    # The last three records are intentionally malformed.
    malformed = ["first,P,H,B,x", "2,P,H", "3,P,H,B,x,y"]
    lines = ["DisplayOrder,ProdID,HdrID,BodyID,Note", '1,"P\r\n1","",,x', *malformed]
    (dump / "CDS_MSPECEZ.TXT").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    result = import_catalog(spark, str(dump), target)
    assert_rows(result.catalog.main_lines, [("P\r\n1", "", None, 1)])
    assert_rows(result.quarantine, [("cds_mspecez", record) for record in malformed])

    (dump / "CDS_MSPECEZ.TXT").write_text("prodid,hdrid,bodyid,displayorder\nQ,H,B,\n")
    assert import_catalog(spark, str(dump), target).quarantine.isEmpty()
    assert_rows(read_catalog(spark, target).main_lines, [("Q", "H", "B", None)])


def test_import_validates_tables_and_headers_before_writing(spark, dump, tmp_path):
    (dump / "CDS_EVOCEZ.TXT").write_text("id,label\n")
    with pytest.raises(CatalogError, match="cds_evocez has no column text"):
        import_catalog(spark, str(dump), str(tmp_path / "catalog"))
    with pytest.raises(CatalogError, match="has no table cds_digcontent, "):
        import_catalog(spark, str(tmp_path), str(tmp_path / "catalog"))
    assert not (tmp_path / "catalog").exists()


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "v1.0"), PAIRS_SCHEMA, key=["key"], partition_by=["value"]
    )


def pairs(spark, **values):
    return create_literal_table(spark, list(values.items()), PAIRS_SCHEMA.ddl)


def test_table_applies_changes_in_order(spark, table):
    assert table.read().isEmpty()
    table.replace(pairs(spark, a=1, b=1, c=None))
    first_version = table.version()
    first_snapshot_df = table.read()
    table.upsert(pairs(spark, a=2, d=2))
    table.delete(pairs(spark, b=0, d=0))
    table.append(pairs(spark, d=3))
    table.upsert(pairs(spark))
    assert_rows(table.read(), [("a", 2), ("c", None), ("d", 3)])
    assert_rows(first_snapshot_df, [("a", 1), ("b", 1), ("c", None)])
    assert_rows(table.read(pairs(spark, a=0, b=0, z=0).select("key")), [("a", 2)])

    table.compact()
    assert_rows(table.read(), [("a", 2), ("c", None), ("d", 3)])
    assert set(collect_rows(table.changed_keys(first_version))) == {
        ("a",),
        ("b",),
        ("d",),
    }
    assert table.changed_keys(0) is None
    assert len(table.superseded()) == 5
    assert all(Path(folder).exists() for folder in table.superseded())


def test_change_history_is_unavailable_without_superseded_versions(
    spark, table, tmp_path
):
    table.replace(pairs(spark, a=1, b=1))
    table.upsert(pairs(spark, a=2), "two")
    table.compact()
    ignore_superseded = ignore_patterns(
        *(Path(folder).name for folder in table.superseded())
    )
    copytree(tmp_path / "v1.0", tmp_path / "kept", ignore=ignore_superseded)

    vacuumed_table = Table(spark, str(tmp_path / "kept"), PAIRS_SCHEMA, key=["key"])
    assert_rows(vacuumed_table.read(), [("a", 2), ("b", 1)])
    assert vacuumed_table.last_label() == "two"
    assert vacuumed_table.changed_keys(1) is None
    assert vacuumed_table.changed_keys(2).isEmpty()


def test_labeled_writes_are_atomic_and_idempotent(spark, table):
    table.append(pairs(spark, a=1), "one")
    with stopped_before_finishing("pairs"):
        table.append(pairs(spark, b=2), "two")
    assert_rows(table.read(), [("a", 1)])
    for _ in range(2):
        table.append(pairs(spark, b=2), "two")
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_table_auto_compacts_after_many_writes(spark, table):
    for batch_id in range(21):
        table.append(pairs(spark, **{f"k{batch_id}": 1}), f"batch-{batch_id}")
    assert table.versions.latest().kind == "compact"
    assert table.last_label() == "batch-20"
    assert table.read().count() == 21
