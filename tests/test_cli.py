"""End-to-end CLI tests, from a supplier's dump and download directory to product documents."""

import json

import pytest

from cataloom import ContentStore, read_catalog
from cataloom.cli import main
from cataloom.queries.streams import STREAM_PRODUCT_DEMAND_SQL
from cataloom.streaming.deliveries import get_quality_table
from cataloom.streaming.requests import get_demand_table, get_response_table
from tests.support import assert_matches_sql, assert_rows, at

RECORDS = {
    "assets": "m;4;\nunused;4;\n",
    "links": "kettle;m\n",
    "descriptions": "kettle;Kettle\nspoon;Spoon\n",
}


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_report_prints_skipped_row_counts(spark, location_of, tmp_path, capsys):
    # The second document is intentionally truncated.
    location = location_of(content=[("a", 4, "<body>a</body>"), ("b", 4, "<body")])
    main(["report", "xml_text_lines", location, str(tmp_path / "lines")])
    assert json.loads(capsys.readouterr().out) == {"unparsable_content": 1}


def test_captures_and_applies_changes_between_dumps(
    spark, location_of, tmp_path, capsys
):
    old_dir, new_dir = (
        location_of(descriptions=[(prodid, "Kettle")]) for prodid in ("old", "new")
    )
    main(["redirects", old_dir, new_dir, str(tmp_path / "redirects")])
    assert_rows(spark.read.parquet(str(tmp_path / "redirects")), [("old", None, None)])
    main(["capture", old_dir, new_dir, str(tmp_path)])
    assert json.loads(capsys.readouterr().out) == {"changed_rows": 2}
    main(["apply", str(tmp_path), old_dir])
    assert_rows(read_catalog(spark, old_dir).descriptions, [("new", "Kettle")])


def test_repair_export_and_restore_workflow(run, location_of, tmp_path):
    source_dir = location_of(
        assets=[("m", 12, None), ("lost", 12, None)],
        links=[("kettle", "m"), ("kettle", "lost")],
        descriptions=[("KETTLE ", "Kettle")],
        deliveries=[(1, "USER_MANUAL/m.pdf", at(1), b"manual")],
    )
    repaired_dir = tmp_path / "repaired"
    export_dir = tmp_path / "export"
    tables_dir = tmp_path / "tables"
    assert run("load-downloads", source_dir, tables_dir) == {"stored": 1, "missing": 1}
    assert run("repair", source_dir, repaired_dir) == {"cds_stdnez": 1}
    assert run("advance", source_dir, repaired_dir, tables_dir) == {
        "changed": 1,
        "withdrawn": 1,
    }
    assert run("serve", repaired_dir, tables_dir) == {
        "stored_products": 1,
        "replaced": [],
    }
    assert run("lookup", tables_dir, "kettle")["ccs-product-name"] == "Kettle"

    assert [
        run("export", catalog, export_dir)["replaced"]
        for catalog in (source_dir, repaired_dir)
    ] == [0, 1]
    assert run("restore", export_dir) == {"restored": 1}
    assert [
        release["number"] for release in run("exports", export_dir)["replaced"]
    ] == [2]
    assert run("free", export_dir, "--keep", 1)["message"] == "Nothing was freed."


def test_streams_process_available_data_and_terminate(spark, rough_location, tmp_path):
    for command in ("stream-load", "stream-quality", "stream-demand"):
        main([command, rough_location, str(tmp_path)])
    failure_counts = (
        get_quality_table(spark, str(tmp_path)).read().where("outcome <> 'good'")
    )
    quarantined = ContentStore(spark, str(tmp_path)).quarantine.read()
    assert (
        quarantined.count() == failure_counts.groupBy().sum("delivery_count").first()[0]
    )
    demand = get_demand_table(spark, str(tmp_path)).read()
    assert_matches_sql(demand, rough_location, STREAM_PRODUCT_DEMAND_SQL)


def test_responses_use_documents_updated_by_streaming_refresh(
    spark, location_of, tmp_path
):
    tables = {
        "assets": [("m", 4, None)],
        "links": [("kettle", "m")],
        "requests": [(1, at(2), "shop.example", "kettle", None, '{"price": 1.50}')],
    }
    old_dir = location_of(**tables)
    new_dir = location_of(
        **tables,
        descriptions=[("kettle", "Kettle")],
        deliveries=[(1, "MARKETING_TEXT/m.xml", at(1), b"<body>Quick</body>")],
    )
    tables_dir = str(tmp_path)
    main(["load", old_dir, tables_dir])
    main(["refresh", old_dir, tables_dir, tables_dir])
    main(["follow", old_dir, new_dir, tables_dir, tables_dir])
    main(["stream-refresh", new_dir, tables_dir, tables_dir])
    main(["stream-responses", new_dir, tables_dir, "--published", tables_dir])
    response = json.loads(get_response_table(spark, tables_dir).read().first().response)
    assert response["ccs-product-name"] == "Kettle"
    assert (response["ccs-mkt-desc"], response["price"]) == ({"lines": ["Quick"]}, 1.5)


def test_invalid_arguments_exit_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="Choose from: .*product_documents"):
        main(["report", "nonsense", str(tmp_path), str(tmp_path)])
    with pytest.raises(SystemExit, match="no content store"):
        main(["purge", str(tmp_path), str(tmp_path)])
