"""Queries for product descriptions and specifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloom.functions.json_text import json_value
from cataloom.operators import specs
from cataloom.sources.catalog import read_catalog


def standard_description(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's standard description, which is also used as the product name."""
    descriptions = specs.get_standard_description(read_catalog(spark, location))
    return descriptions.selectExpr(
        "prodid", "description AS standard_desc", "description AS product_name"
    )


STANDARD_DESCRIPTION_SQL = """
SELECT prodid, min(description) AS standard_desc, min(description) AS product_name
FROM cds_stdnez WHERE prodid IS NOT NULL GROUP BY prodid
"""


def main_spec_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return main specification rows with their ids resolved to names and values."""
    return specs.main_spec_rows(read_catalog(spark, location))


MAIN_SPEC_ROWS_SQL = """
SELECT prodid, displayorder, header.text AS name, body.text AS lines
FROM cds_mspecez, cds_mvocez header, cds_mvocez body
WHERE prodid IS NOT NULL AND header.id = hdrid AND body.id = bodyid
"""


def main_spec(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's main specification as a JSON array in display order."""
    specs_df = specs.main_spec(read_catalog(spark, location))
    return specs_df.select("prodid", json_value("main_spec").alias("items"))


MAIN_SPEC_SQL = f"""
SELECT prodid,
       to_json(list(struct_pack(name, lines) ORDER BY displayorder, name, lines))::VARCHAR AS items
FROM ({MAIN_SPEC_ROWS_SQL}) GROUP BY prodid
"""


def ext_spec_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return extended specification rows with their ids resolved to sections, names and values."""
    return specs.ext_spec_rows(read_catalog(spark, location))


EXT_SPEC_ROWS_SQL = """
SELECT prodid, section.text AS head, header.text AS name, body.text AS lines
FROM cds_especez, cds_evocez section, cds_evocez header, cds_evocez body
WHERE prodid IS NOT NULL AND section.id = sectid AND header.id = hdrid AND body.id = bodyid
"""


def ext_spec(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's extended specification as a JSON array with one block per section."""
    specs_df = specs.ext_spec(read_catalog(spark, location))
    return specs_df.select("prodid", json_value("ext_spec").alias("blocks"))


EXT_SPEC_SQL = f"""
SELECT prodid, to_json(list(struct_pack(head, items) ORDER BY head))::VARCHAR AS blocks
FROM (
    SELECT prodid, head, list(struct_pack(name, lines) ORDER BY name, lines) AS items
    FROM ({EXT_SPEC_ROWS_SQL}) GROUP BY prodid, head
) GROUP BY prodid
"""
