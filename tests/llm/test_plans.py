"""Tests that operators composed of built-in Spark functions run every step in the JVM."""

import re

import pytest

from cataloom.llm import queries
from cataloom.plans import staging
from tests.support import get_physical_plan

FORBIDDEN_OPERATOR_PATTERN = re.compile(
    "Python|Pandas|Arrow|ExistingRDD|CartesianProduct|NestedLoopJoin"
)


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.mixed_sources,
        queries.benchmark_contamination,
    ],
)
def test_physical_plans_have_no_forbidden_operators(
    spark, sample_catalogs, monkeypatch, query
):
    def record_plan_and_write(df, path, original_write=staging._write):
        plans.append(get_physical_plan(df))
        return original_write(df, path)

    plans = []
    monkeypatch.setattr(staging, "_write", record_plan_and_write)
    plans.append(get_physical_plan(query(spark, str(sample_catalogs / "sf0.001"))))
    assert len(plans) > 1 and not any(map(FORBIDDEN_OPERATOR_PATTERN.search, plans))
