"""Test helpers for writing small catalogs and comparing results."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cataloom.sources import filesystem
from cataloom.sources.schemas import CATALOG_TABLES, DELIVERIES, REQUESTS, TableSchema
from cataloom.sources.versions import FINISHED_MARKER

_UNIONED_TABLES = {
    table: schema for table, schema in CATALOG_TABLES.items() if table != "content"
}
_UNIONED_COLUMNS = {
    name: dtype for t in _UNIONED_TABLES.values() for name, dtype in t.columns.items()
}

SCHEMAS = {
    **CATALOG_TABLES,
    "deliveries": DELIVERIES,
    "requests": REQUESTS,
    "next_content": TableSchema(
        "next_cds_digcontent_data", CATALOG_TABLES["content"].columns
    ),
    "next_rows": TableSchema(
        "next_catalog", {"table_name": "string", **_UNIONED_COLUMNS}
    ),
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(hours):
    """Return the timestamp ``hours`` hours after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def write_rows(path, schema, rows):
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.columns.items()]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(output_dir, **tables):
    assert tables.keys() <= SCHEMAS.keys()
    for name, schema in SCHEMAS.items():
        write_rows(f"{output_dir}/{schema.name}.parquet", schema, tables.get(name, []))
    return str(output_dir)


def to_next_catalog(**tables):
    """Convert tables to the next-catalog input format: content plus a union of all other tables."""
    unioned_rows = [
        (schema.name, *map(dict(zip(schema.columns, row)).get, _UNIONED_COLUMNS))
        for table, schema in _UNIONED_TABLES.items()
        for row in tables.get(table, [])
    ]
    return {"next_content": tables.get("content", []), "next_rows": unioned_rows}


def run_sql(location, query):
    """Run DuckDB SQL over a catalog's tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for schema in SCHEMAS.values():
            conn.read_parquet(f"{location}/{schema.name}.parquet").create_view(
                schema.name
            )
        return conn.sql(query).to_arrow_table()


def collect_rows(result):
    """Return the rows of a DataFrame or Arrow table as a multiset of plain tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(
        zip(*(map(_normalise_value, column.to_pylist()) for column in table.columns))
    )


def assert_rows(result, expected):
    assert collect_rows(result) == Counter(expected)


def assert_matches_sql(result, location, query):
    expected = run_sql(location, query)
    assert result.columns == expected.column_names
    assert collect_rows(result) == collect_rows(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df, required_columns):
    """Execute ``df`` and count rows written by shuffles that include all ``required_columns``."""

    def walk(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return walk(node.plan())
        children = node.children()
        shuffled_count = sum(walk(children.apply(i)) for i in range(children.size()))
        if node_type == "ShuffleExchangeExec" and {*required_columns} <= {
            *node.schema().fieldNames()
        }:
            shuffled_count += node.metrics().apply("shuffleRecordsWritten").value()
        return shuffled_count

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_before_finishing(table):
    """Fail the enclosed job just before it writes the finished marker for a version of ``table``."""
    create_marker = filesystem.create_marker

    def fail_for_table(spark, location):
        if re.search(rf"/{table}/(v[^/]+|_runs/.+)/{FINISHED_MARKER}$", location):
            raise InterruptedError("stopped by the test")
        create_marker(spark, location)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "create_marker", fail_for_table)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    return value
