"""Tests that corpus queries with a SQL equivalent return the same rows as DuckDB."""

import duckdb
import pytest

from cataloom.llm import queries
from tests.support import collect_rows

SQL_BY_QUERY = {
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
    queries.repeated_words: queries.REPEATED_WORDS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_corpus, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_corpus}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    result_df = query(spark, sample_corpus)
    assert result_df.columns == expected.column_names
    assert collect_rows(result_df) == collect_rows(expected)
