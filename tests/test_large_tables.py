"""Tests for reading a table with too many changed keys to broadcast."""

from cataloom.sources.schemas import TableSchema
from cataloom.sources.tables import Table
from tests.support import assert_rows, count_shuffled_rows


def test_read_shuffles_only_requested_or_superseded_rows(spark, large_plans, tmp_path):
    def make_df(start, end, text):
        return spark.range(start, end).selectExpr("id", f"'{text}' AS text")

    schema = TableSchema("notes", {"id": "bigint", "text": "string"})
    table = Table(spark, str(tmp_path), schema, key=["id"])
    table.replace(make_df(0, 1000, "first"))
    table.upsert(make_df(0, 4, "second"))
    table.delete(make_df(3, 6, "gone"))
    table.upsert(make_df(2, 4, "third"))
    table.append(make_df(5, 6, "back"))

    changed = [(0, "second"), (1, "second"), (2, "third"), (3, "third"), (5, "back")]
    unchanged = [(n, "first") for n in range(6, 1000)]
    for keys_df, expected in [(None, changed + unchanged), (spark.range(6), changed)]:
        assert count_shuffled_rows(table.read(keys_df), ["text"]) < 20
        assert_rows(table.read(keys_df), expected)
