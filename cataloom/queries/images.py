"""Queries for image renditions and galleries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cataloom.functions.json_text import json_value
from cataloom.operators import images
from cataloom.operators.layout import PICTURE_MEMBERS, render_document_members
from cataloom.plans.reports import observe_count
from cataloom.sources.catalog import read_catalog

# Decoded attribute values. `number` is NULL unless the text parses as a 32-bit integer.
ATTRIBUTE_VALUES_SQL = r"""
SELECT contentguid, metaatrid, metavaluename AS text,
       try_cast(regexp_extract(text, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT) AS number
FROM cds_digcontent_meta JOIN cds_digcontent_meta_valvoc USING (metavalueid)
"""

CHECKED_RENDITIONS_SQL = f"""
WITH attribute AS (SELECT *, IF(number IS NULL, text, NULL) AS bad FROM ({ATTRIBUTE_VALUES_SQL}))
SELECT prodid, picture.text AS imageid, contentguid, url,
       width.number AS width, height.number AS height, weight.number AS weight,
       concat_ws('; ', 'width=' || width.bad, 'height=' || height.bad, 'weight=' || weight.bad)
           AS bad_numbers
FROM cds_digcontent_links
JOIN (FROM cds_digcontent WHERE mediatypeid = 15) USING (contentguid)
JOIN (FROM attribute WHERE metaatrid = 3) width USING (contentguid)
JOIN (FROM attribute WHERE metaatrid = 4) height USING (contentguid)
JOIN (FROM attribute WHERE metaatrid = 7) weight USING (contentguid)
JOIN (FROM attribute WHERE metaatrid = 8) picture USING (contentguid)
WHERE prodid IS NOT NULL
"""


def image_renditions(spark: SparkSession, location: str) -> DataFrame:
    """Decode the attributes of each product's image assets and pivot them into columns.

    Renditions with invalid numeric attributes are dropped and counted for
    :func:`~cataloom.plans.reports.collect_reports`. Use :func:`dropped_renditions` to list them.
    """
    validated = images.validate_renditions(read_catalog(spark, location))
    dropped_count = count("bad_numbers")
    return images.filter_valid_renditions(
        observe_count(validated, "dropped_renditions", dropped_count)
    )


IMAGE_RENDITIONS_SQL = f"""
SELECT * EXCLUDE (bad_numbers) FROM ({CHECKED_RENDITIONS_SQL}) WHERE bad_numbers = ''
"""


def dropped_renditions(spark: SparkSession, location: str) -> DataFrame:
    """List renditions excluded from galleries for a non-integer width, height or weight."""
    return images.dropped_renditions(read_catalog(spark, location))


DROPPED_RENDITIONS_SQL = f"""
SELECT prodid, contentguid, bad_numbers, count(*) AS rendition_count
FROM ({CHECKED_RENDITIONS_SQL}) WHERE bad_numbers <> '' GROUP BY ALL
"""


def rendition_order(spark: SparkSession, location: str) -> DataFrame:
    """Rank each product's renditions by weight, then by width, both descending."""
    return images.rendition_order(_load_renditions(spark, location))


RENDITION_ORDER_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY prodid
    ORDER BY weight DESC NULLS FIRST, width DESC NULLS FIRST, imageid, contentguid, url, height
)::INT AS position
FROM ({IMAGE_RENDITIONS_SQL})
"""


def widest_rendition(spark: SparkSession, location: str) -> DataFrame:
    """Return the widest rendition of each product image."""
    return images.widest_rendition(_load_renditions(spark, location))


WIDEST_RENDITION_SQL = f"""
SELECT * FROM ({IMAGE_RENDITIONS_SQL}) WHERE imageid IS NOT NULL
QUALIFY width = max(width) OVER (PARTITION BY prodid, imageid)
"""


def image_variants(spark: SparkSession, location: str) -> DataFrame:
    """Return each image's widest rendition with its two thumbnail URLs."""
    return images.build_image_variants(_load_renditions(spark, location))


IMAGE_VARIANTS_SQL = f"""
WITH rendition AS ({IMAGE_RENDITIONS_SQL})
SELECT prodid, imageid, weight, url AS "full", width AS w, height AS h, s200, p75
FROM ({WIDEST_RENDITION_SQL})
NATURAL JOIN (SELECT prodid, imageid, url AS s200 FROM rendition WHERE width = 200)
NATURAL JOIN (SELECT prodid, imageid, url AS p75 FROM rendition WHERE width = 75)
"""

_GALLERY_ORDER = (
    'ORDER BY weight DESC NULLS FIRST, w DESC, imageid, "full", h, s200, p75'
)


def image_gallery(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's image gallery as an ordered JSON array."""
    return _load_galleries(spark, location).select(
        "prodid", json_value("images").alias("images")
    )


IMAGE_GALLERY_SQL = f"""
SELECT prodid,
       to_json(list(struct_pack("full", w, h, s200, p75) {_GALLERY_ORDER}))::VARCHAR AS images
FROM ({IMAGE_VARIANTS_SQL}) GROUP BY prodid
"""


def standard_image(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's primary image for use in listings."""
    return images.standard_image(_load_renditions(spark, location))


STANDARD_IMAGE_SQL = f"""
SELECT prodid, "full", w, h, s200, p75 FROM ({IMAGE_VARIANTS_SQL})
QUALIFY row_number() OVER (PARTITION BY prodid {_GALLERY_ORDER}) = 1
"""


def gallery_sections(spark: SparkSession, location: str) -> DataFrame:
    """Render each document's three image members, for consumers that refresh only images."""
    members = render_document_members(
        _load_galleries(spark, location), keys=PICTURE_MEMBERS
    )
    return members.toDF("prodid", "tiled_gallery", "gallery", "standard_image")


GALLERY_SECTIONS_SQL = f"""
SELECT prodid, json_object('images', images::JSON)::VARCHAR AS tiled_gallery,
       tiled_gallery AS gallery,
       json_object('json_array_elements', json_extract(images, 0))::VARCHAR AS standard_image
FROM ({IMAGE_GALLERY_SQL})
"""


def _load_renditions(spark: SparkSession, location: str) -> DataFrame:
    return images.build_image_renditions(read_catalog(spark, location))


def _load_galleries(spark: SparkSession, location: str) -> DataFrame:
    catalog = read_catalog(spark, location)
    variants = images.build_image_variants(
        images.build_image_renditions(catalog), catalog.links
    )
    return images.build_image_gallery(variants)
