"""Parse, build and merge columns of JSON objects whose keys are not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    isnull,
    lit,
    raise_error,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from cataloom.functions.json_text import (
    build_json_object,
    json_member,
    json_type,
    serialize_members,
    parse_object_members,
)
from cataloom.functions.ordering import SortOrder


def parse_objects(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` from left to right into one ``members`` array and add a ``rejected`` flag.

    A null input has no members. If any other input is not one strictly valid JSON object, the row
    is rejected and its ``members`` are null.
    """
    source_columns = {f"_members_{i}": column for i, column in enumerate(columns)}
    parsed_df = df.withColumns(
        {
            name: parse_object_members(coalesce(column, lit("{}")))
            for name, column in source_columns.items()
        }
    )
    combined_df = parsed_df.withColumn("members", concat(*source_columns)).drop(
        *source_columns
    )
    return combined_df.withColumn("rejected", isnull("members"))


def explode_members(parsed_df: DataFrame) -> DataFrame:
    """Explode :func:`parse_objects` output to a ``pos, member_key, member_value`` row per member."""
    other_columns = "* EXCEPT (members, rejected)"
    exploded_df = parsed_df.selectExpr(
        other_columns, "posexplode(members) AS (pos, member)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (member)", "member.key AS member_key", "member.value AS member_value"
    )


def json_members(df: DataFrame, column: str) -> DataFrame:
    """Explode a column of JSON objects into one row per member, preserving each value's raw text."""
    return explode_members(parse_objects(df, [column]))


def json_rejects(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, json`` and the other columns for each invalid JSON object input."""
    other_columns = [column for column in df.columns if column not in columns]
    unpivoted_df = df.unpivot(other_columns, list(columns), "column_name", "json")
    return (
        parse_objects(unpivoted_df, ["json"])
        .where("rejected")
        .drop("members", "rejected")
    )


def json_merge(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Merge the JSON objects in ``columns``, in order, into ``merged`` and add a ``rejected`` flag.

    The merge is shallow and keeps duplicate keys. ``merged`` is null if there are no members at all
    or the row is rejected. With ``strict``, a rejected row fails the job instead.
    """
    parsed_df = parse_objects(df, columns)
    if strict:
        inputs_json = to_json(struct(*columns))
        error = raise_error(
            concat(lit("Only JSON objects can be merged: "), inputs_json)
        )
        parsed_df = parsed_df.where(when(expr("rejected"), error).otherwise(True))
    merged = when(
        expr("array_size(members) > 0"), build_json_object(serialize_members("members"))
    )
    return parsed_df.select(*df.columns, merged.alias("merged"), "rejected")


def json_from_members(
    members_df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Aggregate ``member_key, member_value`` rows into one JSON object per group.

    Returns the ``keys`` columns, ``json`` and ``member_count``. Values must be JSON text. Members
    with a null key or value are skipped; duplicate keys are kept.
    """
    serialized_df = members_df.withColumn(
        "member", json_member("member_key", "member_value")
    )
    grouped_df = (
        serialized_df.where("member_key IS NOT NULL AND member_value IS NOT NULL")
        .select(*keys, order.entry("member").alias("entry"))
        .repartition(*keys)
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(entry)).member AS members"))
    )
    return grouped_df.select(
        *keys,
        build_json_object("members").alias("json"),
        expr("size(members) AS member_count"),
    )


def profile_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count keys and value types across the objects that :func:`json_merge` would produce.

    Returns ``member_key, value_type, member_count``, plus ``object_count`` (merged objects with
    such a member) and ``clash_count`` (those of them in which the key is duplicated). Sorting each
    object's members makes duplicate keys adjacent, so only the final counts are shuffled.
    """
    typed_members = transform(
        "members",
        lambda member: struct(
            member.key.alias("k"), json_type(member.value).alias("t")
        ),
    )
    objects_df = parse_objects(df, columns).select(
        sort_array(typed_members).alias("typed")
    )
    flagged_df = objects_df.selectExpr("""inline(transform(typed, (member, i) -> struct(
            member.k AS member_key,
            member.t AS value_type,
            member IS DISTINCT FROM get(typed, i - 1) AS first_of_its_kind,
            member.k IN (get(typed, i - 1).k, get(typed, i + 1).k) AS clashes)))""")
    return flagged_df.groupBy("member_key", "value_type").agg(
        expr("count(*) AS member_count"),
        expr("count_if(first_of_its_kind) AS object_count"),
        expr("count_if(first_of_its_kind AND clashes) AS clash_count"),
    )
