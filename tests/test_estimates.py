"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from cataloom.queries.documents import (
    PRODUCT_DOCUMENTS_SQL,
    approx_document_sizes,
    build_members_sql,
)
from cataloom.queries.insights import approx_spec_cardinality
from cataloom.queries.specs import EXT_SPEC_ROWS_SQL
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["rough", "sample"])
def location(request, rough_location, sample_catalogs):
    return (
        rough_location if request.param == "rough" else str(sample_catalogs / "sf0.1")
    )


def test_approx_spec_cardinality_is_within_tolerance(spark, location):
    counts_sql = f"""
        SELECT head, name, count(*), count(DISTINCT prodid), count(DISTINCT lines)
        FROM ({EXT_SPEC_ROWS_SQL}) WHERE head IS NOT NULL AND name IS NOT NULL GROUP BY ALL"""
    exact_rows = sorted(collect_rows(run_sql(location, counts_sql)))
    approx_rows = sorted(
        collect_rows(approx_spec_cardinality(spark, location)).elements()
    )
    for exact_row, approx_row in zip(exact_rows, approx_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_approx_document_sizes_are_within_rank_tolerance(spark, location):
    sizes_sql = f"""
        SELECT key, strlen(value) FROM ({build_members_sql()}) WHERE shown
        UNION ALL SELECT 'document', strlen(document) FROM ({PRODUCT_DOCUMENTS_SQL})"""
    sizes_by_section = defaultdict(list)
    for section, size in sorted(collect_rows(run_sql(location, sizes_sql)).elements()):
        sizes_by_section[section].append(size)

    approx_rows = approx_document_sizes(spark, location).collect()
    assert sorted(row.section for row in approx_rows) == sorted(sizes_by_section)
    for section, count, *percentiles, max_size in approx_rows:
        sizes = sizes_by_section[section]
        assert (count, max_size) == (len(sizes), sizes[-1])
        tolerance = 0.005 * count + 1
        for quantile, size in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            first_rank = bisect_left(sizes, size) + 1
            last_rank = bisect_right(sizes, size)
            assert first_rank <= last_rank
            assert first_rank - tolerance <= quantile * count <= last_rank + tolerance
