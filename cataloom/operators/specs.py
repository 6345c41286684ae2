"""Descriptions, and the main and extended specifications decoded through their vocabularies."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    monotonically_increasing_id,
    octet_length,
    when,
)

from cataloom.codes import CATEGORY_NAME
from cataloom.functions.ordering import SortOrder
from cataloom.operators.sections import Section, aggregate_sections
from cataloom.plans.sizing import few_rows_expected, is_small, will_broadcast
from cataloom.plans.skew import MAX_HOT_KEYS, find_hot_keys, skew_join
from cataloom.plans.staging import stage
from cataloom.sources.catalog import Catalog

SPEC_TABLES = ("main_lines", "main_terms", "ext_lines", "ext_terms")

# Term id columns of each specification table, mapped to their decoded column names.
MAIN_ROLES = {"hdrid": "name", "bodyid": "lines"}
EXT_ROLES = {"sectid": "head", "hdrid": "name", "bodyid": "lines"}

MAIN_SPEC = Section(
    "main_spec",
    SortOrder(ascending=("displayorder", "name", "lines")),
    fields=("name", "lines"),
)
EXT_SPEC = Section(
    "ext_spec",
    SortOrder(ascending=("head", "name", "lines")),
    ("name", "lines"),
    block_by="head",
)

# Broadcast a value once it reaches this fraction of a task's rows, well before it causes skew.
_FREQUENT_SHARE = 0.01

# Maximum text bytes in a dictionary-encoded entry, so the dictionary is safe to broadcast.
_MAX_CODED_ENTRY_LENGTH = 500


def get_standard_description(catalog: Catalog) -> DataFrame:
    """Return ``prodid, description``, taking the minimum per product for deterministic results."""
    descriptions = catalog.descriptions.where("prodid IS NOT NULL")
    return descriptions.groupBy("prodid").agg(expr("min(description) AS description"))


def main_spec_rows(catalog: Catalog) -> DataFrame:
    """Return ``prodid, displayorder, name, lines``. Unknown ids drop rows; duplicates fan out."""
    catalog.require("main_lines", "main_terms")
    decoded = _decode_terms(catalog.main_lines, catalog.main_terms, MAIN_ROLES)
    return decoded.selectExpr("prodid", "displayorder", "name", "lines")


def ext_spec_rows(catalog: Catalog) -> DataFrame:
    """Return ``prodid, head, name, lines``. Unknown ids drop rows; duplicates fan out."""
    catalog.require("ext_lines", "ext_terms")
    decoded = _decode_terms(catalog.ext_lines, catalog.ext_terms, EXT_ROLES)
    return decoded.selectExpr("prodid", "head", "name", "lines")


def build_spec_entries(catalog: Catalog, section: Section) -> DataFrame:
    """Build ``MAIN_SPEC`` or ``EXT_SPEC`` entries, with a null entry for each undecodable line.

    The result includes every product that has a line, whether or not the line can be decoded.
    """
    lines, terms, roles = _get_section_sources(catalog, section)
    is_decoded = expr(" AND ".join(f"has_{role}" for role in roles.values()))
    entry = when(is_decoded, section.entry()).alias(section.name)
    return _decode_terms(lines, terms, roles, "left").select("prodid", entry)


def find_frequent_entries(catalog: Catalog, section: Section) -> DataFrame | None:
    """Return the distinct frequent entries of :func:`build_spec_entries`, each with a ``code``.

    Returns at most ``MAX_HOT_KEYS`` rows, or ``None`` if the catalog is small or has no hot lines.
    """
    lines, terms, roles = _get_section_sources(catalog, section)
    hot_keys = find_hot_keys(lines, lines.drop("prodid").columns, share=_FREQUENT_SHARE)
    if hot_keys is None:
        return None
    frequent = stage(hot_keys.only(lines).drop("prodid").distinct())
    ids = frequent.select(explode(array(*roles)).alias("id"))
    used_terms = terms.join(broadcast(ids), "id", "left_semi")
    for column, role in roles.items():
        frequent = frequent.join(used_terms.toDF(column, role), column)
    eligible = frequent.where(
        octet_length(concat_ws("", *roles.values())) <= _MAX_CODED_ENTRY_LENGTH
    )
    entries = (
        eligible.select(section.entry().alias(section.name))
        .distinct()
        .limit(MAX_HOT_KEYS)
    )
    return stage(entries.withColumn("code", monotonically_increasing_id()))


def main_spec(catalog: Catalog) -> DataFrame:
    """Return ``prodid, main_spec`` with each product's lines in display order."""
    return aggregate_sections([MAIN_SPEC.entries(main_spec_rows(catalog))], [MAIN_SPEC])


def ext_spec(catalog: Catalog) -> DataFrame:
    """Return ``prodid, ext_spec`` with one block of items per section heading."""
    return aggregate_sections([EXT_SPEC.entries(ext_spec_rows(catalog))], [EXT_SPEC])


def get_main_rows_by_name(catalog: Catalog, *names: str) -> DataFrame:
    """Return the rows of :func:`main_spec_rows` whose name is in ``names``.

    Decoding with a large vocabulary takes several passes, so lines are filtered first.
    """
    terms = catalog.require("main_lines", "main_terms").main_terms
    if not will_broadcast(terms):
        ids = stage(
            terms.where(col("text").isin(*names)).selectExpr("id AS hdrid").distinct()
        )
        lines = skew_join(catalog.main_lines, ids, "hdrid", "left_semi")
        catalog = catalog.replace(main_lines=stage(lines))
    return main_spec_rows(catalog).where(col("name").isin(*names))


def get_product_categories(catalog: Catalog) -> DataFrame:
    """Return ``prodid, category`` for categorized products, taking the minimum per product."""
    category_rows = get_main_rows_by_name(catalog, CATEGORY_NAME).where(
        "lines IS NOT NULL"
    )
    return category_rows.groupBy("prodid").agg(expr("min(lines) AS category"))


def get_referenced_term_ids(lines: DataFrame, id_cols: Collection[str]) -> DataFrame:
    """Return the distinct term ``id`` values referenced in any of ``id_cols``."""
    # Section and name pairs have low cardinality, so deduplicate them before exploding.
    label_cols = [column for column in id_cols if column != "bodyid"]
    ids = (
        lines.select(*label_cols)
        .distinct()
        .select(explode(array(*label_cols)).alias("id"))
    )
    if "bodyid" in id_cols:
        ids = ids.unionByName(lines.selectExpr("bodyid AS id"))
    return ids.distinct()


def _get_section_sources(
    catalog: Catalog, section: Section
) -> tuple[DataFrame, DataFrame, Mapping[str, str]]:
    if section is MAIN_SPEC:
        return catalog.main_lines, catalog.main_terms, MAIN_ROLES
    return catalog.ext_lines, catalog.ext_terms, EXT_ROLES


def _decode_terms(
    lines: DataFrame, terms: DataFrame, roles: Mapping[str, str], how: str = "inner"
) -> DataFrame:
    """Join each term id column to its text, minimizing shuffle for the vocabulary's size.

    A vocabulary grows with the catalog, but most lines use a small subset: the sections, names and
    most frequent values. When the full vocabulary is too large to broadcast, that subset is staged
    so that its actual size is known. Only the remaining lines are shuffled, with salting if they
    are still skewed. After a ``left`` join, ``has_<role>`` is null for an unknown id.
    """
    lines = lines.where("prodid IS NOT NULL")

    def build_lookup(vocabulary: DataFrame, column: str) -> DataFrame:
        role = roles[column]
        return vocabulary.selectExpr(
            f"id AS {column}", f"text AS {role}", f"true AS has_{role}"
        )

    def join_terms(
        df: DataFrame, vocabulary: DataFrame, columns: Iterable[str]
    ) -> DataFrame:
        for column in columns:
            df = skew_join(
                df, build_lookup(vocabulary, column), column, how, like=lines
            )
        return df

    def get_used_terms(columns: Collection[str]) -> DataFrame:
        return stage(
            terms.join(
                stage(get_referenced_term_ids(lines, columns)), "id", "left_semi"
            )
        )

    if few_rows_expected() or will_broadcast(terms):
        return join_terms(lines, terms, roles)
    if is_small(lines):
        return join_terms(lines, get_used_terms(roles), roles)

    label_cols = [column for column in roles if column != "bodyid"]
    labelled = join_terms(lines, get_used_terms(label_cols), label_cols)
    values = build_lookup(terms, "bodyid")
    hot = find_hot_keys(lines, ["bodyid"], share=_FREQUENT_SHARE)
    if hot is None:
        return labelled.join(values, "bodyid", how)
    hot_values = stage(hot.only(values))
    frequent = skew_join(
        hot.only(labelled), hot_values, "bodyid", how, like=hot.only(lines)
    )
    infrequent = skew_join(
        hot.without(labelled), values, "bodyid", how, like=hot.without(lines)
    )
    return frequent.unionByName(infrequent)
