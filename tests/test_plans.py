"""Tests that skew handling spreads hot keys across partitions without changing results."""

from collections import Counter
from itertools import accumulate, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from cataloom.operators.specs import main_spec_rows
from cataloom.plans.concurrency import map_concurrently
from cataloom.plans.pivot import pivot_all
from cataloom.plans.reshape import create_literal_table
from cataloom.plans.sizing import HOT_KEY_SETTING
from cataloom.plans.skew import colocate, find_hot_keys, bloom_filter_join, skew_join
from cataloom.plans.staging import (
    release_staged,
    get_shared_folder,
    stage,
    stage_bucketed,
    stage_result,
    staging_scope,
)
from cataloom.plans.windows import OrderedGroups, with_group_totals
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_rows,
    session_settings,
    count_shuffled_rows,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, large_plans, how):
    keys = ["hot"] * 40 + ["unmatched"] * 20 + [None] * 20 + list("abcdef")
    df = create_literal_table(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_rows = [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    lookup_df = create_literal_table(spark, lookup_rows, "key string, m int")
    joined_df = skew_join(df, lookup_df, "key", how)
    assert "_shard" in get_physical_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "other_column", ["id", "0"], ids=["distinct rows", "exact copies"]
)
def test_skew_join_spreads_hot_key_across_partitions(spark, large_plans, other_column):
    ids_df = spark.range(0, 60_000, 1, 16)
    skewed_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", f"{other_column} AS n"
    )
    settings = {
        HOT_KEY_SETTING: "500",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = skew_join(skewed_df, spark.range(60_000).toDF("key"), "key")
        rows_per_partition = collect_rows(joined_df.select(spark_partition_id()))
    assert rows_per_partition.total() == 60_000
    assert max(rows_per_partition.values()) < 8_000


def test_hot_keys_beyond_broadcast_limit_are_spread_across_partitions(
    catalog_of, large_plans, monkeypatch
):
    monkeypatch.setattr("cataloom.plans.skew.MAX_HOT_KEYS", 2)
    catalog = catalog_of(
        main_lines=[(f"P{n}", "0", str(n % 4), 1) for n in range(40_000)],
        main_terms=[(str(n), str(n)) for n in range(4)],
    )
    settings = {
        HOT_KEY_SETTING: "500",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(catalog.spark, settings):
        rows_per_partition = collect_rows(
            main_spec_rows(catalog).select(spark_partition_id())
        )
    assert rows_per_partition.total() == 40_000
    assert max(rows_per_partition.values()) < 6_000


def test_inner_join_handles_hot_keys_on_both_sides(spark, large_plans):
    def make_df(column, **group_sizes):
        rows = [(key, n) for key, size in group_sizes.items() for n in range(size)]
        return create_literal_table(spark, rows, f"key string, {column} int")

    df = make_df("n", both=20, left=30, right=2, neither=1)
    lookup_df = make_df("m", both=15, left=2, right=30, neither=1)
    joined_df = skew_join(df, lookup_df, "key", lookup_like=lookup_df)
    assert "_lookup_shard" in get_physical_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key"))


def test_hot_keys_sampled_from_source_table_are_cached_and_exclude_nulls(
    spark, large_plans
):
    source_df = spark.range(60).selectExpr(
        "IF(id < 30, NULL, id) AS a", "greatest(id, 30) AS b"
    )
    assert find_hot_keys(source_df.dropna(), ["a"], like=source_df) is None
    assert find_hot_keys(source_df, ["a"]) is not None
    hot_keys = find_hot_keys(source_df.dropna(), ["b"], like=source_df)
    assert (
        hot_keys
        is find_hot_keys(source_df.distinct(), ["b"], like=source_df)
        is not None
    )


def test_small_tables_are_joined_without_salting(spark):
    df = create_literal_table(spark, [("hot",)] * 50, "key string")
    assert "_shard" not in get_physical_plan(skew_join(df, df.distinct(), "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_input_prefilters_large_lookup_with_broadcast_join(spark, how):
    df = create_literal_table(spark, [(7,), (7,), (-1,), (None,)], "key bigint")
    lookup_df = spark.range(3_000_000).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = skew_join(df, lookup_df, "key", how)
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(
        df.join(lookup_df.where("key < 10"), "key", how)
    )


@pytest.mark.parametrize("words", [1, 1000], ids=["full filter", "roomy filter"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_regular_join(
    spark, large_plans, monkeypatch, how, words
):
    monkeypatch.setattr("cataloom.plans.bloom._SIFTING_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 7) AS key", "id AS n")
    lookup_df = spark.range(60).selectExpr("int(nullif(id % 50, 9)) AS key", "id AS m")
    joined_df = bloom_filter_join(df, lookup_df, "key", how)
    shuffled_row_count = count_shuffled_rows(joined_df, ["n"])
    assert shuffled_row_count > 500 if words == 1 else 96 <= shuffled_row_count < 110
    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key", how))


def test_hot_key_is_partially_aggregated_before_shuffle(spark, large_plans):
    def get_first_operator(key_expr):
        df = spark.range(100).selectExpr(f"{key_expr} AS key", "id % 2 AS n")
        plan = get_physical_plan(colocate(df, ["key"]).distinct())
        return max(["Exchange", "HashAggregate"], key=plan.rindex)

    assert get_first_operator("id") == "Exchange"
    assert get_first_operator("IF(id % 3 = 0, 0, id)") == "HashAggregate"


@pytest.mark.parametrize("sampled", [None, ["a"]], ids=["own keys", "part of the key"])
def test_skewed_group_totals_match_window_aggregate(spark, large_plans, sampled):
    keys = (
        [("x", 1)] * 30
        + [("x", None)] * 30
        + [(None, None)] * 9
        + [("x", 2), ("y", 1)] * 2
    )
    df = create_literal_table(
        spark, [(*key, n) for n, key in enumerate(keys)], "a string, b int, n int"
    )
    sample_source_df = df.select(sampled) if sampled else None
    totals_df = with_group_totals(
        df, ["a", "b"], {"total": F.sum("n")}, sample_source_df
    )
    assert "Union" in get_physical_plan(totals_df)
    assert collect_rows(totals_df) == collect_rows(
        df.selectExpr("*", "sum(n) OVER (PARTITION BY a, b)")
    )


def test_pivot_returns_all_combinations_for_hot_and_regular_keys(spark, large_plans):
    groups = {
        "hot": [*range(1, 60, 2), 1, 2, 4],
        "hot but odd": [1] * 20,
        "a": [1, 2, 2],
        "b": [2],
    }
    rows = [(key, {"n": n}) for key, numbers in groups.items() for n in numbers]
    pivoted_df = pivot_all(
        create_literal_table(spark, rows, "key string, value struct<n:int>"),
        ["key"],
        {"even": "value.n % 2 = 0", "odd": "value.n % 2 = 1"},
    )
    expected = [
        (key, (even,), (odd,))
        for key, numbers in groups.items()
        for even, odd in product(numbers, numbers)
        if (even % 2, odd % 2) == (0, 1)
    ]
    assert "_shard" in get_physical_plan(pivoted_df)
    assert_rows(pivoted_df, expected)


def test_duplicate_rows_are_split_across_slices(spark, large_plans):
    duplicates_df = spark.range(0, 400, 1, 8).selectExpr(
        "IF(id < 0, id, 0) AS key", "key AS step"
    )
    groups = OrderedGroups.of(duplicates_df, "key", ["step"])
    assert groups.table.select("_slice").distinct().count() > 3
    positions_df = groups.with_running_total("position", lit(1)).rows.select("position")
    assert_rows(positions_df, [(n,) for n in range(1, 401)])


def test_lag_and_running_total_span_slices_of_skewed_group(spark, large_plans):
    group_sizes = {"a": 3, "hot": 200, "z": 1}
    rows = [
        (key, step, step % 5)
        for key, size in group_sizes.items()
        for step in range(size)
    ]
    df = create_literal_table(spark, rows, "key string, step int, n int")
    groups = OrderedGroups.of(df, "key", ["step"])
    assert groups.table.where("key = 'hot'").select("_slice").distinct().count() > 3

    expected = []
    for key, size in group_sizes.items():
        values = [step % 5 for step in range(size)]
        expected += zip(
            [key] * size, range(size), values, [None, *values], accumulate(values)
        )
    windowed = groups.with_previous("before", "n").with_running_total("sum", col("n"))
    assert_rows(windowed.rows, expected)


def test_staging_scope_deletes_only_its_own_tables_on_exit(spark):
    staging_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = stage(spark.range(3))
    initial_paths = set(staging_dir.iterdir())
    with staging_scope(spark):
        staged_dfs = map_concurrently(spark, stage, [spark.range(1), spark.range(2)])
        assert [df.count() for df in staged_dfs] == [1, 2]
        assert len(set(staging_dir.iterdir()) - initial_paths) == 2
    assert set(staging_dir.iterdir()) == initial_paths
    assert collect_rows(outer_df) == Counter([(0,), (1,), (2,)])


def test_staging_on_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_stage_result_retains_only_final_output_until_released(spark):
    staging_dir = Path(get_shared_folder(spark))
    initial_paths = set(staging_dir.iterdir())
    result_df = stage_result(spark, lambda: stage(spark.range(5)).where("id > 2"))
    assert_rows(result_df, [(3,), (4,)])
    release_staged(result_df.select("id"))
    assert len(set(staging_dir.iterdir()) - initial_paths) == 1
    release_staged(result_df)
    assert set(staging_dir.iterdir()) == initial_paths


def test_bucketed_table_aggregates_without_shuffle_or_catalog_entry(spark):
    grouped = stage_bucketed(
        spark.range(90).selectExpr("id % 3 AS key"), "key", 4
    ).groupBy("key")
    assert "Exchange" not in get_physical_plan(grouped.count())
    assert_rows(grouped.count(), [(0, 30), (1, 30), (2, 30)])
    assert not spark.catalog.listTables(pattern="staged_*")
