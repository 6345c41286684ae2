"""Builds each product's image gallery from coded image attributes.

A *rendition* is one image asset: an image at one size. A product's renditions with the same image
id form one *image*. A *variant* is an image's widest rendition together with its two thumbnails,
and a product's variants make up its gallery. Duplicate input rows are kept and fan out throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence, struct, when

from cataloom.codes import IMAGE, IMAGE_ATTRIBUTES, THUMBNAIL_WIDTHS
from cataloom.functions.ordering import SortOrder
from cataloom.functions.scalars import strict_int
from cataloom.operators.sections import Section, aggregate_sections
from cataloom.plans.pivot import pivot_all
from cataloom.plans.reshape import union_all
from cataloom.plans.sizing import will_broadcast
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import stage_if_large
from cataloom.plans.windows import OrderedGroups, with_group_totals
from cataloom.sources.catalog import Catalog

IMAGE_TABLES = ("assets", "links", "attributes", "attribute_values")
NUMERIC_ATTRIBUTES = ("width", "height", "weight")
IMAGE_KEY = ("prodid", "imageid")

RENDITION_ORDER = SortOrder(
    descending=("weight", "width"),
    ascending=("imageid", "contentguid", "url", "height"),
)
GALLERY = Section(
    "images",
    SortOrder(
        descending=("weight", "w"),
        ascending=("imageid", "full", "h", *THUMBNAIL_WIDTHS),
    ),
    fields=("full", "w", "h", *THUMBNAIL_WIDTHS),
)

# Variant columns, selected from one struct for the widest rendition and one for each thumbnail.
_VARIANT_COLUMNS = (
    *IMAGE_KEY,
    "widest.weight AS weight",
    "widest.url AS `full`",
    "widest.width AS w",
    "widest.height AS h",
    *(f"{thumbnail}.url AS {thumbnail}" for thumbnail in THUMBNAIL_WIDTHS),
)

_HAS_IMAGE_ID_AND_WIDTH = "imageid IS NOT NULL AND width IS NOT NULL"


def get_image_assets(catalog: Catalog) -> DataFrame:
    """Return ``contentguid, url`` for the image rows in the asset registry."""
    images = catalog.assets.where(f"mediatypeid = {IMAGE} AND contentguid IS NOT NULL")
    return images.drop("mediatypeid")


def get_image_attributes(catalog: Catalog) -> DataFrame:
    """Return the rows for the four attributes that renditions use."""
    attribute_ids = tuple(IMAGE_ATTRIBUTES.values())
    return catalog.attributes.where(
        f"metaatrid IN {attribute_ids} AND contentguid IS NOT NULL"
    )


def validate_renditions(catalog: Catalog) -> DataFrame:
    """Return the :func:`build_image_renditions` columns and ``bad_numbers`` for every combination.

    ``bad_numbers`` lists the non-integer values, such as ``width=75px``, or is null if none exist.
    """
    catalog.require(*IMAGE_TABLES)
    asset_rows = union_all([catalog.assets, catalog.attributes])
    linked = skew_join(
        catalog.links.dropna(),
        _pivot_asset_values(
            _get_asset_values(catalog), ["contentguid"], like=asset_rows
        ),
        "contentguid",
        like=catalog.links,
        lookup_like=asset_rows,
    )
    return linked.selectExpr(
        *IMAGE_KEY, "contentguid", "url", *NUMERIC_ATTRIBUTES, "bad_numbers"
    )


def validate_renditions_per_link(catalog: Catalog) -> DataFrame:
    """Like :func:`validate_renditions`, but pivot each asset once per linked product.

    This is inefficient for a full catalog, but lets a ``prodid`` filter skip unrelated assets.
    """
    catalog.require(*IMAGE_TABLES)
    link_counts = catalog.links.dropna().groupBy("prodid", "contentguid").count()
    pivoted = _pivot_asset_values(
        link_counts.join(_get_asset_values(catalog), "contentguid"), link_counts.columns
    )
    linked = pivoted.withColumn("link", explode(sequence(lit(1), "count")))
    return linked.selectExpr(
        *IMAGE_KEY, "contentguid", "url", *NUMERIC_ATTRIBUTES, "bad_numbers"
    )


def build_image_renditions(catalog: Catalog, strict: bool = False) -> DataFrame:
    """Return ``prodid, imageid, contentguid, url, width, height, weight`` per linked image asset.

    An asset must have all four attributes. A rendition with an invalid number such as ``75px`` is
    dropped so that one bad value cannot fail the whole catalog; see :func:`dropped_renditions`.
    With ``strict`` it fails the job instead, but only if it is linked to a product in the catalog.
    """
    return filter_valid_renditions(validate_renditions(catalog), strict)


def filter_valid_renditions(validated: DataFrame, strict: bool = False) -> DataFrame:
    """Keep the rows of :func:`validate_renditions` that have no invalid numeric attributes."""
    is_valid = "bad_numbers IS NULL"
    if strict:
        # Referencing prodid prevents predicate pushdown below the join with links.
        message = "concat('Image ', contentguid, ' of product ', prodid, ' has ', bad_numbers)"
        is_valid = f"IF({is_valid}, true, raise_error({message}))"
    return validated.where(is_valid).drop("bad_numbers")


def dropped_renditions(catalog: Catalog) -> DataFrame:
    """Return ``prodid, contentguid, bad_numbers, rendition_count`` for invalid renditions."""
    dropped = validate_renditions(catalog).where("bad_numbers IS NOT NULL")
    return dropped.groupBy("prodid", "contentguid", "bad_numbers").agg(
        expr("count(*) AS rendition_count")
    )


def rendition_order(renditions: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` within each product, ordered by weight then width, descending."""
    groups = OrderedGroups.of(
        stage_if_large(renditions), "prodid", RENDITION_ORDER.columns()
    )
    numbered = groups.with_running_total("position", lit(1)).rows
    return numbered.selectExpr(*renditions.columns, "CAST(position AS int) AS position")


def widest_rendition(renditions: DataFrame) -> DataFrame:
    """Return the widest rendition of each image, including all ties."""
    eligible = stage_if_large(renditions.where(_HAS_IMAGE_ID_AND_WIDTH))
    with_max_width = with_group_totals(
        eligible, IMAGE_KEY, {"greatest_width": F.max("width")}
    )
    return with_max_width.where("width = greatest_width").drop("greatest_width")


def build_image_variants(
    renditions: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Return ``prodid, imageid, weight, full, w, h, s200, p75`` for images with both thumbnails.

    There is one row per combination of a widest rendition and the two thumbnails. If the catalog's
    ``links`` are given, hot keys are detected from them, which avoids staging the renditions.
    """
    eligible = renditions.where(_HAS_IMAGE_ID_AND_WIDTH).drop("contentguid")
    if links is None:
        eligible = stage_if_large(eligible)
    skew_reference = eligible if links is None else links
    candidates = (
        with_group_totals(
            eligible, IMAGE_KEY, {"greatest_width": F.max("width")}, skew_reference
        )
        .where(f"width = greatest_width OR width IN {tuple(THUMBNAIL_WIDTHS.values())}")
        .selectExpr(
            *IMAGE_KEY, "struct(width, greatest_width, height, weight, url) AS value"
        )
    )
    widths = {"widest": "value.greatest_width", **THUMBNAIL_WIDTHS}
    conditions = {name: f"value.width = {width}" for name, width in widths.items()}
    return pivot_all(candidates, IMAGE_KEY, conditions, skew_reference).selectExpr(
        *_VARIANT_COLUMNS
    )


def build_image_gallery(variants: DataFrame) -> DataFrame:
    """Return ``prodid, images``, with each product's variants collected in gallery order."""
    return aggregate_sections([GALLERY.entries(variants)], [GALLERY])


def standard_image(renditions: DataFrame) -> DataFrame:
    """Return ``prodid, full, w, h, s200, p75`` for the first image in each product's gallery.

    Only ``min`` aggregations are used, so no gallery is built and duplicate rows do not fan out.
    """
    widest_first = SortOrder(
        descending=("width", "weight"), ascending=("url", "height")
    )
    url_sort_key = SortOrder(ascending=("url",)).entry()
    thumbnails = [
        F.min(when(expr(f"width = {width}"), url_sort_key)).alias(thumbnail)
        for thumbnail, width in THUMBNAIL_WIDTHS.items()
    ]
    first_variants = (
        renditions.where(_HAS_IMAGE_ID_AND_WIDTH)
        .groupBy(*IMAGE_KEY)
        .agg(F.min(widest_first.entry("width", "weight")).alias("widest"), *thumbnails)
        .dropna(subset=list(THUMBNAIL_WIDTHS))
        .selectExpr(*_VARIANT_COLUMNS)
    )
    first_images = first_variants.groupBy("prodid").agg(
        F.min(GALLERY.entry()).alias("image")
    )
    return first_images.selectExpr(
        "prodid", *(f"image.`{field}`" for field in GALLERY.fields)
    )


def count_gallery_images(renditions: DataFrame) -> DataFrame:
    """Count each image's variants without building them, as ``prodid, imageid, image_count``."""
    width_counts = (
        renditions.where(_HAS_IMAGE_ID_AND_WIDTH).groupBy(*IMAGE_KEY, "width").count()
    )
    factors = [
        f"sum(IF(width = {width}, count, 0))" for width in THUMBNAIL_WIDTHS.values()
    ]
    return width_counts.groupBy(*IMAGE_KEY).agg(
        expr(f"max_by(count, width) * {' * '.join(factors)} AS image_count")
    )


def _get_asset_values(catalog: Catalog) -> DataFrame:
    """Return ``contentguid`` and a ``value`` struct for each URL and each decoded attribute."""
    values = catalog.attribute_values.withColumn("number", strict_int("metavaluename"))
    if not will_broadcast(values):
        # A small lookup table filtered from a combined dump inherits the full dump's size estimate.
        values = stage_if_large(values)
    # Keep the text only where the output needs it: image ids and invalid numbers.
    needs_text = f"metaatrid = {IMAGE_ATTRIBUTES['imageid']} OR number IS NULL"
    decoded = skew_join(
        get_image_attributes(catalog), values, "metavalueid"
    ).selectExpr(
        "contentguid",
        "metaatrid",
        "number",
        f"IF({needs_text}, metavaluename, NULL) AS text",
    )
    # Pivot the URL as an attribute with a null metaatrid to avoid an extra join.
    urls = get_image_assets(catalog).withColumnRenamed("url", "text")
    return union_all([decoded, urls]).withColumn(
        "value", struct("metaatrid", "number", "text")
    )


def _pivot_asset_values(
    asset_values: DataFrame, keys: list[str], like: DataFrame | None = None
) -> DataFrame:
    """Pivot to one row per key and combination of URL and attribute values."""
    conditions = {
        name: f"value.metaatrid = {code}" for name, code in IMAGE_ATTRIBUTES.items()
    }
    conditions["url"] = "value.metaatrid IS NULL"

    error_exprs = ", ".join(f"'{name}=' || {name}.text" for name in NUMERIC_ATTRIBUTES)
    return pivot_all(asset_values, keys, conditions, like).selectExpr(
        *keys,
        "url.text AS url",
        "imageid.text AS imageid",
        *(f"{name}.number AS {name}" for name in NUMERIC_ATTRIBUTES),
        f"nullif(concat_ws('; ', {error_exprs}), '') AS bad_numbers",
    )
