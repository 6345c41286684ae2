"""Exact set similarity join on extended specifications, without an all-pairs comparison.

Identical line sets are deduplicated first. The distinct sets are then matched by prefix filtering:
with lines sorted by ascending frequency, two sufficiently similar sets must share two lines in
their prefixes. Only those pairs are compared in full. Requiring two shared lines rather than one
keeps the candidate count low even in a large catalog where no single line is rare. Length,
positional and bitmap filters prune most of the remaining candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cataloom.operators.specs import ext_spec_rows
from cataloom.plans.skew import colocate, skew_join
from cataloom.plans.staging import stage, stage_if_large
from cataloom.plans.windows import with_group_totals
from cataloom.sources.catalog import Catalog

# Two-line signatures grow quadratically with prefix length, so larger sets use single lines.
_MAX_TWO_LINE_SET_SIZE = 100

# Set sizes within a band differ by less than this factor.
_BAND_RATIO = 1.5

# Number of 128-bit bitmaps per set. Two lines that collide in one rarely collide in all.
_NUM_BITMAPS = 2

# Many-to-many joins fan out, so each side of a task gets only this fraction of the normal input.
_GRID_SHARE = 0.01


def similar_products(catalog: Catalog, threshold: float = 0.8) -> DataFrame:
    """Return ``prodid_a, prodid_b, similarity`` for pairs with Jaccard similarity >= ``threshold``.

    Each product is represented by the 64-bit hashes of its distinct lines with a non-null
    section, name and value. ``prodid_a`` is the smaller id.
    """
    products = stage(_build_product_sets(catalog))
    sets = _deduplicate_sets(products)
    scored_pairs = with_similarity(
        generate_candidate_pairs(sets, sets, threshold), sets
    )
    similar_sets = scored_pairs.where(col("similarity") >= threshold)
    shared_sets = products.groupBy("set_id").count().where("count > 1")
    equal_sets = shared_sets.selectExpr(
        "set_id AS set_a", "set_id AS set_b", "1D AS similarity"
    )

    pairs = similar_sets.unionByName(equal_sets)
    for side in "ab":
        members = products.selectExpr(f"set_id AS set_{side}", f"prodid AS {side}")
        pairs = _join_many_to_many(members, stage_if_large(pairs), f"set_{side}")
    return pairs.where("set_a <> set_b OR a < b").selectExpr(
        "least(a, b) AS prodid_a", "greatest(a, b) AS prodid_b", "similarity"
    )


def get_distinct_line_sets(catalog: Catalog) -> DataFrame:
    """Return the distinct product line sets, as input for :func:`generate_candidate_pairs`."""
    return _deduplicate_sets(_build_product_sets(catalog))


def generate_candidate_pairs(
    shorter: DataFrame, longer: DataFrame, threshold: float
) -> DataFrame:
    """Return ``set_a, set_b`` pairs from ``shorter`` and ``longer`` that may meet the threshold."""
    return stage_if_large(
        bounded_pairs(shorter, longer, threshold).drop("ceiling").distinct()
    )


def bounded_pairs(
    shorter: DataFrame,
    longer: DataFrame,
    threshold: float,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return candidate pairs as ``set_a, set_b, ceiling``, with one row per shared signature.

    If a pair meets the threshold, its maximum ``ceiling`` is an upper bound on its similarity.
    ``extra_cols`` are passed through to avoid a later join; each must exist on only one side.

    Size ties are broken by id, with the smaller id treated as shorter. At threshold ``t``, a set
    shares at least ``t`` of its lines with a shorter match, and ``2t / (1 + t)`` with a longer one.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    cutoff = Fraction(math.floor(threshold * 10_000 + 1e-9) or 1, 10_000)
    limit = _MAX_TWO_LINE_SET_SIZE
    numerator = cutoff.numerator
    denominator = cutoff.denominator
    min_match_size = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
    pairs = _join_many_to_many(
        _generate_signatures(
            longer, "b", cutoff, int(limit / cutoff), min_match_size, extra_cols
        ),
        _generate_signatures(
            shorter, "a", 2 * cutoff / (1 + cutoff), limit, "size", extra_cols
        ),
        "signature",
    )
    # Each sharable line flips one bit, so Hamming distance is a lower bound on differing lines.
    bit_counts = [
        f"bit_count(bits_a[{n}] ^ bits_b[{n}])" for n in range(2 * _NUM_BITMAPS)
    ]
    hamming_distance = f"greatest({', '.join(map(' + '.join, batched(bit_counts, 2)))})"
    max_overlap = (
        f"least(reach_a, reach_b, (sharable_a + sharable_b - {hamming_distance}) DIV 2)"
    )
    return (
        pairs.where("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .selectExpr("*", "size_a + size_b AS sizes", f"{max_overlap} AS shared")
        .where(f"shared * {denominator + numerator} >= sizes * {numerator}")
        .selectExpr(
            "set_a", "set_b", "shared / (sizes - shared) AS ceiling", *extra_cols
        )
    )


def identical_products(catalog: Catalog) -> DataFrame:
    """Return ``prodid, group_id, group_size`` for products with duplicate line sets.

    ``group_id`` is the group's smallest product id. Unlike pairs, output is linear in group size.
    """
    # Fingerprint each set with two sums of independent hashes to avoid collecting its lines.
    sums = ", ".join(
        f"sum(CAST(xxhash64({seed}, line) AS decimal(19)))" for seed in (1, 2)
    )
    sets = (
        hash_distinct_lines(catalog)
        .groupBy("prodid")
        .agg(expr(f"struct({sums}) AS line_set"))
    )
    aggregations = {"group_id": F.min("prodid"), "group_size": count("*")}
    grouped = with_group_totals(stage_if_large(sets), ["line_set"], aggregations)
    return grouped.where("group_size > 1").drop("line_set")


def hash_distinct_lines(catalog: Catalog) -> DataFrame:
    """Return distinct ``prodid, line`` hashes for lines with a non-null section, name and value."""
    complete_rows = ext_spec_rows(catalog).dropna()
    hashed = complete_rows.selectExpr("prodid", "xxhash64(head, name, lines) AS line")
    return colocate(hashed, ["prodid"], like=catalog.ext_lines).distinct()


def build_line_sets(lines: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Collect ``line`` into ``lines`` by ascending frequency, grouping by all other columns.

    Lines missing from ``line_counts`` sort first and are counted in ``unshared``.
    """
    return (
        skew_join(lines, stage_if_large(line_counts), "line", "left")
        .repartition("prodid")
        .groupBy(*lines.drop("line").columns)
        .agg(
            expr("sort_array(collect_list(struct(holders, line))).line AS lines"),
            expr("int(count_if(holders IS NULL)) AS unshared"),
        )
    )


def with_similarity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the exact Jaccard ``similarity`` of ``set_a`` and ``set_b``."""
    joined = pairs
    for side in "ab":
        lines = sets.selectExpr(f"set_id AS set_{side}", f"lines AS lines_{side}")
        joined = skew_join(joined, lines, f"set_{side}")
    return (
        joined.selectExpr("*", "size(array_intersect(lines_a, lines_b)) AS shared")
        .selectExpr("*", "size(lines_a) + size(lines_b) - shared AS together")
        .selectExpr(*pairs.columns, "shared / together AS similarity")
    )


def _join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join, splitting keys that are skewed on both sides into a grid of small tasks."""
    return skew_join(left, right, key, lookup_like=right, share=_GRID_SHARE)


def _build_product_sets(catalog: Catalog) -> DataFrame:
    """Return ``prodid, set_id, lines`` and the number of lines unique to each product."""
    lines = stage_if_large(hash_distinct_lines(catalog))
    counts = lines.groupBy("line").agg(expr("count(*) AS holders")).where("holders > 1")
    return build_line_sets(lines, counts).selectExpr(
        "*", "md5(CAST(lines AS string)) AS set_id"
    )


def _deduplicate_sets(products: DataFrame) -> DataFrame:
    return stage_if_large(products.drop("prodid").dropDuplicates(["set_id"]))


def _generate_signatures(
    sets: DataFrame,
    side: str,
    overlap: Fraction,
    two_line_limit: int,
    min_size: str,
    extra_cols: Sequence[str],
) -> DataFrame:
    """Generate prefix signatures for sets that must share ``overlap`` of their lines with a match.

    If all but ``k`` lines are shared, two of the first ``k + 2`` are shared. Lines unique to one
    product count toward that prefix length but need no signature. Each signature includes a size
    band and is emitted for every band from ``min_size`` to the set's own size. ``reach`` is the
    maximum intersection size, assuming the signature's lines are the first shared lines.
    """
    max_mismatch = 1 - overlap
    prefix_length = (
        f"size * {max_mismatch.numerator} DIV {max_mismatch.denominator} + 2"
    )
    # Pair each line with every later line in the prefix. Emit single-line signatures for large
    # sets, and for sets so small that one shared line may meet the threshold.
    use_single = f"size > {_MAX_TWO_LINE_SET_SIZE} OR size * {overlap.numerator} <= {overlap.denominator}"
    paired_lines = (
        f"slice(prefix, onset + 1, IF(size <= {two_line_limit}, size(prefix), 1))"
    )
    bands = (
        f"sequence(int(log({_BAND_RATIO}, {min_size})), int(log({_BAND_RATIO}, size)))"
    )
    bit_index = "int(shiftright(line, (word >> 1) * 7) & 127)"
    bitmaps = f"""transform(sequence(0, {2 * _NUM_BITMAPS - 1}), word -> aggregate(
        filter(lines, (line, n) -> n >= unshared AND {bit_index} DIV 64 = word % 2),
        0L, (flipped, line) -> flipped ^ shiftleft(1L, {bit_index} % 64)))"""
    available_cols = [column for column in extra_cols if column in sets.columns]
    return (
        sets.select("set_id", "lines", "unshared", *available_cols)
        .selectExpr("*", "bigint(size(lines)) AS size", f"{bitmaps} AS bits")
        .selectExpr("*", f"greatest({prefix_length} - unshared, 0) AS signing")
        .selectExpr("*", "slice(lines, unshared + 1, signing) AS prefix")
        .selectExpr("*", "posexplode(prefix) AS (place, line)")
        .selectExpr("*", f"IF({use_single}, place, place + 1) AS onset")
        .selectExpr("*", f"posexplode({paired_lines}) AS (step, partner)")
        .selectExpr("*", f"explode({bands}) AS band")
        .selectExpr(
            f"set_id AS set_{side}",
            f"size AS size_{side}",
            f"size - unshared AS sharable_{side}",
            f"bits AS bits_{side}",
            f"size - unshared - onset - step + int(partner <> line) AS reach_{side}",
            "xxhash64(line, partner, band) AS signature",
            *available_cols,
        )
    )
