"""A pivot for tables in which a key may have several values for one column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from cataloom.plans.sizing import input_bytes
from cataloom.plans.skew import skew_join, split_by_hot_keys
from cataloom.plans.staging import stage


def pivot_all(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Pivot the struct column ``value`` into ``columns``, with inner self-join semantics.

    Each new column takes the values that match its SQL condition on ``value``. Each key yields the
    Cartesian product of its columns' values, so it yields no rows if any column has no value.

    Groups that fit in a task are pivoted in one pass and one shuffle. Skewed groups are joined
    rather than collected, with the largest column as the side distributed across tasks.
    See :mod:`cataloom.plans.skew` for ``like``.
    """
    regular_df, hot_df = split_by_hot_keys(df.select(*keys, "value"), keys, like)
    pivoted = (
        regular_df.repartition(*keys)
        .groupBy(*keys)
        .agg(expr("collect_list(value) AS choices"))
        .selectExpr(
            *keys,
            *(f"filter(choices, value -> {c}) AS {n}" for n, c in columns.items()),
        )
    )
    for name in columns:
        pivoted = pivoted.withColumn(name, explode(name))
    if hot_df is None:
        return pivoted

    # Keys missing a column yield no rows, so drop them before the joins fan out.
    has_all = expr(
        " AND ".join(f"bool_or({condition})" for condition in columns.values())
    )
    complete_keys = stage(
        hot_df.groupBy(*keys).agg(has_all.alias("has_all")).where("has_all")
    )
    hot_df = skew_join(hot_df, complete_keys, keys, "left_semi")
    parts = [
        stage(hot_df.where(condition).toDF(*keys, name))
        for name, condition in columns.items()
    ]
    joined, *smaller_parts = sorted(parts, key=input_bytes, reverse=True)
    for part in smaller_parts:
        joined = skew_join(joined, part, keys)
    return pivoted.unionByName(joined)
