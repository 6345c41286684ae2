"""Specification analysis across products: conflicts, gaps, outliers and facets.

An *attribute* is a (section, name) pair in the extended specification. Strings are compared
exactly, and duplicate rows count once unless noted otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnotnull

from cataloom.operators.specs import (
    SPEC_TABLES,
    ext_spec_rows,
    main_spec_rows,
    get_product_categories,
)
from cataloom.plans.reshape import union_all
from cataloom.plans.skew import colocate, skew_join
from cataloom.plans.staging import stage, stage_if_large
from cataloom.plans.windows import OrderedGroups, with_group_totals
from cataloom.sources.catalog import Catalog

ATTRIBUTE_KEY = ("head", "name")

# A number, one space and a unit. The number always fits decimal(18, 6).
_MEASUREMENT_PATTERN = r"\A[0-9]{1,12}(?:\.[0-9]{1,6})? [A-Za-z/]+\z"

# Sketches with 2^14 buckets take 16 KiB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def select_product_lines(catalog: Catalog, *columns: str) -> DataFrame:
    """Select ``prodid`` and SQL expressions from the extended lines, colocated by product."""
    lines = ext_spec_rows(catalog).selectExpr("prodid", *columns)
    return colocate(lines, ["prodid"], like=catalog.ext_lines)


def get_distinct_spec_values(catalog: Catalog) -> DataFrame:
    """Return ``prodid, category, head, name, lines, is_first`` for distinct lines without nulls.

    ``category`` may be null. ``is_first`` flags one value per product and attribute.
    """
    catalog.require(*SPEC_TABLES)
    lines = select_product_lines(catalog, *ATTRIBUTE_KEY, "lines").dropna()
    groups = OrderedGroups.of(
        lines, ["prodid", *ATTRIBUTE_KEY], ["lines"], like=catalog.ext_lines
    )
    deduplicated = (
        groups.with_previous("previous", "lines")
        .rows.where("lines IS DISTINCT FROM previous")
        .selectExpr(*lines.columns, "previous IS NULL AS is_first")
    )
    return _with_category(catalog, deduplicated, "left")


def spec_conflicts(catalog: Catalog) -> DataFrame:
    """Return ``prodid, name, main_values, ext_values`` where main and extended values are disjoint.

    Conflicts are detected with boolean flags, so only conflicting values are collected. Most
    extended lines have a name that appears in no main line and are dropped before the shuffle.
    """
    catalog.require(*SPEC_TABLES)
    name_ids = catalog.main_lines.selectExpr("hdrid AS id").distinct()
    names = catalog.main_terms.join(stage_if_large(name_ids), "id").selectExpr(
        "text AS name"
    )
    sides = {
        "main": main_spec_rows(catalog),
        "ext": skew_join(
            ext_spec_rows(catalog), stage(names.distinct()), "name", "left_semi"
        ),
    }
    lines = union_all(
        df.selectExpr("prodid", "name", "lines", f"true AS {side}").dropna()
        for side, df in sides.items()
    )
    group_keys = ["prodid", "name"]
    source_lines = union_all([catalog.main_lines, catalog.ext_lines])
    values = (
        colocate(lines, group_keys, like=source_lines)
        .groupBy(*group_keys, "lines")
        .agg(*(expr(f"count({side}) > 0 AS {side}") for side in sides))
    )
    flags = {
        "in_main": bool_or("main"),
        "in_ext": bool_or("ext"),
        "agreed": expr("bool_or(main AND ext)"),
    }
    aggs = [
        f"sort_array(collect_list(IF({side}, lines, NULL))) {side}_values"
        for side in sides
    ]
    return (
        with_group_totals(values, group_keys, flags, like=source_lines)
        .where("in_main AND in_ext AND NOT agreed")
        .groupBy(*group_keys)
        .agg(*map(expr, aggs))
    )


def spec_gaps(catalog: Catalog, min_coverage: float = 0.8) -> DataFrame:
    """Return ``prodid, head, name, category, coverage`` for common attributes a product is missing.

    ``coverage`` is the fraction of the category's products that have the attribute. Each product is
    first aggregated to its attribute set, which stays small regardless of line count. A category
    has at most ``1 / min_coverage`` times as many common attributes as its average product has.
    """
    catalog.require(*SPEC_TABLES)
    # Encode attributes as JSON: Spark's set functions hash strings but compare structs one by one.
    attribute = "IF(head IS NULL OR name IS NULL, NULL, to_json(array(head, name)))"
    attribute_sets = (
        select_product_lines(catalog, *ATTRIBUTE_KEY)
        .groupBy("prodid")
        .agg(expr(f"collect_set({attribute}) AS filled"))
    )
    products = stage(attribute_sets.join(get_product_categories(catalog), "prodid"))
    # Append a null sentinel attribute to every product; its count is the category size.
    counts = (
        products.selectExpr(
            "category", "explode(array_append(filled, NULL)) AS attribute"
        )
        .groupBy("category", "attribute")
        .count()
    )
    common_attributes = (
        with_group_totals(
            stage_if_large(counts), ["category"], {"products": F.max("count")}
        )
        .selectExpr("category", "attribute", "count / products AS coverage")
        .where(isnotnull("attribute") & (col("coverage") >= min_coverage))
        .groupBy("category")
        .agg(
            expr("map_from_entries(collect_list(struct(attribute, coverage))) AS usual")
        )
    )
    return (
        skew_join(products, stage_if_large(common_attributes), "category")
        .selectExpr("*", "explode(array_except(map_keys(usual), filled)) AS gap")
        .selectExpr(
            "*", "from_json(gap, 'array<string>') AS texts", "usual[gap] AS coverage"
        )
        .selectExpr(
            "prodid", "texts[0] AS head", "texts[1] AS name", "category", "coverage"
        )
    )


def spec_facets(catalog: Catalog) -> DataFrame:
    """Return ``category, head, name, lines, product_count, share`` for faceted navigation.

    ``share`` is relative to the category's products that have any value for the attribute.
    Uncategorized products are grouped under a null category.
    """
    return compute_value_shares(get_distinct_spec_values(catalog))


def compute_value_shares(values: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`get_distinct_spec_values` into :func:`spec_facets` rows."""
    keys = ["category", *ATTRIBUTE_KEY]
    counts = values.groupBy(*keys, "lines").agg(
        expr("count(*) AS product_count"), expr("count_if(is_first) AS firsts")
    )
    with_totals = with_group_totals(
        stage_if_large(counts), keys, {"products": F.sum("firsts")}
    )
    return with_totals.selectExpr(
        *keys, "lines", "product_count", "product_count / products share"
    )


def find_measurement_outliers(catalog: Catalog, factor: int = 10) -> DataFrame:
    """Find measurements more than ``factor`` times above or below their group's median.

    Returns ``prodid, name, lines, category, amount, median``. Groups are keyed by category, name
    and unit. The exact median is computed from a running count over each group's distinct amounts.
    """
    catalog.require(*SPEC_TABLES)
    group_keys = ["category", "name", "unit"]
    measurement_rows = (
        ext_spec_rows(catalog)
        .where(f"name IS NOT NULL AND lines RLIKE r'{_MEASUREMENT_PATTERN}'")
        .drop("head")
    )
    deduplicated = colocate(
        measurement_rows, ["prodid"], like=catalog.ext_lines
    ).distinct()
    measurements = stage(
        _with_category(catalog, deduplicated, "inner").selectExpr(
            "*",
            "substring_index(lines, ' ', -1) AS unit",
            "try_cast(substring_index(lines, ' ', 1) AS decimal(18, 6)) AS amount",
        )
    )
    amount_counts = stage_if_large(measurements.groupBy(*group_keys, "amount").count())
    with_totals = with_group_totals(
        amount_counts, group_keys, {"total": F.sum("count")}
    )
    medians = (
        OrderedGroups.of(with_totals, group_keys, ["amount"], like=amount_counts)
        .with_running_total("reached", col("count"))
        .rows.where("total BETWEEN 2 * (reached - count) AND 2 * reached")
        .groupBy(*group_keys)
        .agg(expr("(min(amount) + max(amount)) * 0.5 AS median"))
    )
    return (
        skew_join(measurements, stage(medians), group_keys)
        .where(f"amount > median * {factor} OR amount * {factor} < median")
        .selectExpr(
            "prodid",
            "name",
            "lines",
            "category",
            "double(amount) amount",
            "double(median) median",
        )
    )


def estimate_attribute_cardinality(catalog: Catalog) -> DataFrame:
    """Return ``head, name, line_count`` with approximate distinct product and value counts.

    Uses HyperLogLog, so each task shuffles only one small sketch per attribute.
    """

    def approx_distinct(column: str) -> str:
        # Hash first: sketches ignore empty strings, which are valid values here.
        hashed = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hashed}, {_SKETCH_BITS}))"

    return (
        ext_spec_rows(catalog)
        .where("head IS NOT NULL AND name IS NOT NULL")
        .groupBy("head", "name")
        .agg(
            expr("count(*) AS line_count"),
            expr(f"{approx_distinct('prodid')} AS product_estimate"),
            expr(f"{approx_distinct('lines')} AS value_estimate"),
        )
    )


def _with_category(catalog: Catalog, lines: DataFrame, how: str) -> DataFrame:
    return skew_join(
        lines, get_product_categories(catalog), "prodid", how, like=catalog.ext_lines
    )
