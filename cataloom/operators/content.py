"""Extracts marketing text, selling points, box contents and features from the stored XML.

Each document is parsed once, before it is joined to the products that share it. Content that is
null, has a DOCTYPE or is not a single well-formed document produces no text.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from cataloom.codes import (
    BOX_CONTENTS,
    KEY_SELLING_POINTS,
    MARKETING_TEXT,
    PRODUCT_FEATURES,
    XML_TYPES,
)
from cataloom.functions.ordering import SortOrder
from cataloom.functions.xml_text import xml_escape, parse_xml_nodes
from cataloom.operators.sections import Section, aggregate_sections
from cataloom.plans.sizing import repartition_for_parallelism
from cataloom.plans.skew import bloom_filter_join, skew_join
from cataloom.sources.catalog import Catalog

Pairing = Literal["pad", "cycle"]

# All display text is located along this path: marketing text directly under body, list entries
# under li, and feature names under strong.
TEXT_PATH = "/body/ul/li/strong"
BODY_DEPTH, ITEM_DEPTH, NAME_DEPTH = 1, 3, 4

TEXT_TABLES = ("links", "content")
LINE_TYPES = (MARKETING_TEXT, KEY_SELLING_POINTS, BOX_CONTENTS)

_DOCUMENT_ORDER = SortOrder(ascending=("contentguid", "pos"))
TEXT_SECTIONS = {
    MARKETING_TEXT: Section("marketing", _DOCUMENT_ORDER, ("lines",)),
    KEY_SELLING_POINTS: Section("selling_points", _DOCUMENT_ORDER, ("lines",)),
    BOX_CONTENTS: Section("box", _DOCUMENT_ORDER, ("lines",)),
    PRODUCT_FEATURES: Section("features", _DOCUMENT_ORDER, ("name", "lines")),
}


def filter_media_types(df: DataFrame, media_types: Iterable[int]) -> DataFrame:
    """Return the rows whose ``mediatypeid`` is in ``media_types``."""
    return df.where(f"mediatypeid IN ({', '.join(map(str, media_types))})")


def join_product_links(catalog: Catalog, asset_rows: DataFrame) -> DataFrame:
    """Join to the product links on ``contentguid``, adding ``prodid`` with one row per link."""
    return skew_join(
        catalog.links.dropna(), asset_rows, "contentguid", like=catalog.links
    )


def join_matching_links(
    catalog: Catalog, asset_rows: DataFrame, how: str = "inner"
) -> DataFrame:
    """Like :func:`join_product_links` for a subset of assets; unmatched links skip the shuffle."""
    return bloom_filter_join(
        catalog.links.dropna(), asset_rows, "contentguid", how, like=catalog.links
    )


def get_product_content(
    catalog: Catalog, media_types: Iterable[int] = XML_TYPES
) -> DataFrame:
    """Return each product's unparsed XML as ``prodid, contentguid, mediatypeid, content``."""
    catalog.require(*TEXT_TABLES)
    linked = join_product_links(
        catalog, filter_media_types(catalog.content, media_types)
    )
    return linked.selectExpr("prodid", "contentguid", "mediatypeid", "content")


def parse_content(
    content: DataFrame, media_types: Iterable[int] = XML_TYPES
) -> DataFrame:
    """Parse each document, adding ``nodes`` and the display text arrays ``names`` and ``texts``.

    Only feature documents have names. All three columns are null for content that fails to parse.
    """
    documents = repartition_for_parallelism(
        filter_media_types(content, media_types), "contentguid"
    )
    return _with_texts(documents, parse_xml_nodes("content", TEXT_PATH))


def extract_display_text(
    content: DataFrame, media_types: Iterable[int] = XML_TYPES
) -> DataFrame:
    """Return ``contentguid, text``: each document's display text, unescaped and space-separated."""
    parsed = parse_content(content, media_types)
    return parsed.selectExpr("contentguid", "concat_ws(' ', names, texts) AS text")


def explode_text_lines(parsed: DataFrame) -> DataFrame:
    """Explode the texts from :func:`parse_content` into ``contentguid, mediatypeid, pos, line``."""
    lines = parsed.selectExpr(
        "contentguid", "mediatypeid", "posexplode(texts) AS (pos, line)"
    )
    return lines.withColumn("line", xml_escape("line"))


def extract_feature_pairs(content: DataFrame, pairing: Pairing = "pad") -> DataFrame:
    """Pair feature names and texts by position, returning ``contentguid, pos, name, lines``.

    Positions span the whole document, so an item without a name shifts all subsequent pairs.
    ``pad`` fills the shorter list with nulls; ``cycle`` repeats both lists up to the least common
    multiple of their lengths.
    """
    pairs = _escape_pairs(
        _explode_pairs(parse_content(content, [PRODUCT_FEATURES]), pairing)
    )
    return pairs.where("pos IS NOT NULL").selectExpr(
        "contentguid", "pos", "name", "lines"
    )


def join_parsed_content(
    catalog: Catalog, media_types: Iterable[int], how: str = "inner"
) -> DataFrame:
    """Join product links to their parsed documents, scanning the content store once.

    A ``left`` join also keeps links that have no matching document.
    """
    parsed = parse_content(catalog.require(*TEXT_TABLES).content, media_types)
    links = catalog.links.where("prodid IS NOT NULL")
    return bloom_filter_join(
        links, parsed.drop("content", "nodes"), "contentguid", how, catalog.links
    )


def parse_content_per_link(catalog: Catalog, media_types: Iterable[int]) -> DataFrame:
    """Like a left :func:`join_parsed_content`, but parse each document once per link.

    This is inefficient for a full catalog, but lets a ``prodid`` filter skip parsing unrelated XML.
    """
    documents = filter_media_types(catalog.require(*TEXT_TABLES).content, media_types)
    linked = catalog.links.where("prodid IS NOT NULL").join(
        documents, "contentguid", "left"
    )
    # Referencing prodid stops the optimizer from pushing the parsing below the join with links.
    content = expr("IF(length(prodid) >= 0, content, NULL)")
    return _with_texts(linked, parse_xml_nodes(content, TEXT_PATH, movable=True))


def build_text_entries(
    links: DataFrame,
    media_types: Iterable[int],
    pairing: Pairing = "pad",
    plain_text: bool = False,
) -> DataFrame:
    """Build ``TEXT_SECTIONS`` entries for the given media types from :func:`join_parsed_content`.

    A link without text produces a row of null entries. Text is XML-escaped unless ``plain_text``
    is set.
    """

    def build_entry(media_type: int) -> Column:
        section = TEXT_SECTIONS[media_type]
        has_text = f"mediatypeid = {media_type} AND pos >= 0"
        return when(expr(has_text), section.entry()).alias(section.name)

    pairs = _explode_pairs(links, pairing)
    return (pairs if plain_text else _escape_pairs(pairs)).select(
        "prodid", *map(build_entry, media_types)
    )


def build_product_texts(
    catalog: Catalog,
    media_types: Iterable[int],
    pairing: Pairing = "pad",
    plain_text: bool = False,
) -> DataFrame:
    """Aggregate :func:`build_text_entries` into arrays by ``prodid``, for products with text."""
    sections = {media_type: TEXT_SECTIONS[media_type] for media_type in media_types}
    entries = build_text_entries(
        join_parsed_content(catalog, sections), sections, pairing, plain_text
    )
    non_null_entries = entries.dropna(
        "all", subset=[section.name for section in sections.values()]
    )
    return aggregate_sections([non_null_entries], list(sections.values()))


def _with_texts(documents: DataFrame, nodes: Column) -> DataFrame:
    def texts_at_depth(depth: str) -> Column:
        return expr(
            f"filter(nodes, node -> node.depth = {depth} AND node.text IS NOT NULL).text"
        )

    return documents.withColumn("nodes", nodes).withColumns(
        {
            "names": texts_at_depth(
                f"IF(mediatypeid = {PRODUCT_FEATURES}, {NAME_DEPTH}, NULL)"
            ),
            "texts": texts_at_depth(
                f"IF(mediatypeid = {MARKETING_TEXT}, {BODY_DEPTH}, {ITEM_DEPTH})"
            ),
        }
    )


def _escape_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {column: xml_escape(column) for column in ("name", "lines")}
    )


def _explode_pairs(documents: DataFrame, pairing: Pairing) -> DataFrame:
    """Add ``pos, name, lines``, with one row per feature pair, or per text for other media types.

    A document with no pairs or texts produces a single row with all three columns null.
    """
    if pairing == "pad":
        explode_expr = "posexplode_outer(arrays_zip(names, texts)) AS (pos, pair)"
        pairs = documents.selectExpr("*", explode_expr)
        return pairs.selectExpr("*", "pair.names AS name", "pair.texts AS lines")
    if pairing != "cycle":
        raise ValueError(f"pairing must be 'pad' or 'cycle', not {pairing!r}")
    # Explode the texts once per cycle to avoid materializing the full repeated array.
    cycles_expr = """sequence(0, coalesce(array_min(filter(
        transform(names, (name, i) -> i + 1L), n -> n * size(texts) % size(names) = 0)), 1) - 1)"""
    texts_expr = (
        f"IF(mediatypeid <> {PRODUCT_FEATURES} OR size(names) > 0, texts, NULL)"
    )
    return (
        documents.selectExpr("*", f"explode({cycles_expr}) AS lap")
        .selectExpr("*", f"posexplode_outer({texts_expr}) AS (step, lines)")
        .selectExpr("*", "CAST(lap * size(texts) + step AS int) AS pos")
        .selectExpr("*", "get(names, try_mod(pos, size(names))) AS name")
    )
