"""Queries for caller-supplied JSON objects with arbitrary keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from cataloom.functions.json_text import json_string
from cataloom.operators import json_tables
from cataloom.operators.requests import deduplicate_requests
from cataloom.operators.specs import MAIN_SPEC, main_spec_rows
from cataloom.plans.reports import observe_count
from cataloom.queries.specs import MAIN_SPEC_ROWS_SQL
from cataloom.sources.catalog import read_catalog, read_table
from cataloom.sources.schemas import REQUESTS

_JSON_COLUMNS = ("context_json", "extra_json")

# One row per request and non-null JSON column. DuckDB accepts trailing commas, NaN and Infinity,
# so these are rejected explicitly.
REQUEST_JSON_SQL = r"""
SELECT DISTINCT request_id, column_name, json,
       json_valid(json) AND regexp_matches(json, '^\s*\{') AND NOT regexp_matches(
           regexp_replace(json, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'
       ) AS is_object
FROM document_requests UNPIVOT (json FOR column_name IN (context_json, extra_json))
"""

# Extract the members of each valid JSON object by splitting on top-level commas.
REQUEST_MEMBERS_SQL = rf"""
WITH token AS (
    SELECT request_id, column_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n
    FROM (SELECT *, trim(json, e' \t\r\n')[2:-2] AS inside,
                 regexp_extract_all(inside, '(?s)"(?:[^"\\]|\\.)*"|.') AS tokens
          FROM ({REQUEST_JSON_SQL}) WHERE is_object)
), cut AS (
    SELECT *, token = ',' AND
        sum((token IN ('{{', '['))::INT - (token IN ('}}', ']'))::INT) OVER so_far = 0 AS is_cut
    FROM token WINDOW so_far AS (PARTITION BY request_id, column_name ORDER BY n)
), member AS (
    SELECT request_id, column_name, pos, regexp_extract(
        string_agg(token, '' ORDER BY n), '(?s)("(?:[^"\\]|\\.)*")\s*:\s*(.*\S)', ['k', 'v']
    ) AS part
    FROM (SELECT *, count_if(is_cut) OVER (PARTITION BY request_id, column_name ORDER BY n) AS pos
          FROM cut)
    GROUP BY ALL
)
SELECT request_id, column_name, pos::INT AS pos,
       json_extract_string(nullif(part.k, ''), '$') AS member_key, part.v AS member_value
FROM member WHERE part.k <> ''
"""

# Serialize each request's extra_json members as a JSON fragment to append to a document.
APPENDED_MEMBERS_SQL = f"""
SELECT request_id,
       string_agg(',' || to_json(member_key) || ':' || member_value, '' ORDER BY pos) AS tail
FROM ({REQUEST_MEMBERS_SQL}) WHERE column_name = 'extra_json' GROUP BY request_id
"""


def json_merge(spark: SparkSession, location: str) -> DataFrame:
    """Append the members of each request's ``extra_json`` to its ``context_json``."""
    requests = deduplicate_requests(
        read_table(spark, location, REQUESTS), *_JSON_COLUMNS
    )
    return json_tables.json_merge(requests, _JSON_COLUMNS).drop(*_JSON_COLUMNS)


JSON_MERGE_SQL = f"""
SELECT request_id, IF(rejected, NULL, '{{' || members || '}}') AS merged, rejected
FROM (
    SELECT DISTINCT request_id,
           request_id IN (SELECT request_id FROM ({REQUEST_JSON_SQL}) WHERE NOT is_object) rejected
    FROM document_requests
) LEFT JOIN (
    SELECT request_id,
           string_agg(to_json(member_key) || ':' || member_value ORDER BY column_name, pos) members
    FROM ({REQUEST_MEMBERS_SQL}) GROUP BY request_id
) USING (request_id)
"""


def json_members(spark: SparkSession, location: str) -> DataFrame:
    """Explode each request's ``extra_json`` into one row per top-level member.

    Inputs that are not valid JSON objects are counted for
    :func:`~cataloom.plans.reports.collect_reports`. Use :func:`json_rejects` to list them.
    """
    requests = deduplicate_requests(read_table(spark, location, REQUESTS), "extra_json")
    parsed = json_tables.parse_objects(requests, ["extra_json"]).drop("extra_json")
    return json_tables.explode_members(
        observe_count(parsed, "json_rejects", count_if("rejected"))
    )


JSON_MEMBERS_SQL = f"""
SELECT * EXCLUDE (column_name) FROM ({REQUEST_MEMBERS_SQL}) WHERE column_name = 'extra_json'
"""


def json_rejects(spark: SparkSession, location: str) -> DataFrame:
    """List inputs that are not valid JSON objects, each with the caller to notify."""
    requests = deduplicate_requests(
        read_table(spark, location, REQUESTS), "caller", *_JSON_COLUMNS
    )
    return json_tables.json_rejects(requests, _JSON_COLUMNS)


JSON_REJECTS_SQL = f"""
SELECT DISTINCT request_id, caller, column_name, json
FROM ({REQUEST_JSON_SQL}) JOIN document_requests USING (request_id) WHERE NOT is_object
"""


def json_from_members(spark: SparkSession, location: str) -> DataFrame:
    """Serialize each product's main specification as a flat JSON object of names and values."""
    members = main_spec_rows(read_catalog(spark, location)).withColumns(
        {"member_key": col("name"), "member_value": json_string("lines")}
    )
    objects = json_tables.json_from_members(members, ["prodid"], MAIN_SPEC.order)
    return objects.withColumnRenamed("json", "attributes")


JSON_FROM_MEMBERS_SQL = f"""
SELECT prodid, '{{' || string_agg(
    to_json(name) || ':' || coalesce(to_json(lines), 'null') ORDER BY displayorder, name, lines
) || '}}' AS attributes, count(*)::INT AS member_count
FROM ({MAIN_SPEC_ROWS_SQL}) WHERE name IS NOT NULL GROUP BY prodid
"""


def json_key_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile the keys and value types in requests, including keys that would collide on merge."""
    requests = deduplicate_requests(
        read_table(spark, location, REQUESTS), *_JSON_COLUMNS
    )
    profile = json_tables.profile_keys(requests, _JSON_COLUMNS)
    return profile.withColumnRenamed("object_count", "request_count")


JSON_KEY_PROFILE_SQL = f"""
SELECT member_key,
       CASE json_type(member_value) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS value_type,
       count(*) AS member_count, count(DISTINCT request_id) AS request_count,
       count(DISTINCT request_id) FILTER (uses > 1) AS clash_count
FROM (SELECT *, count(*) OVER (PARTITION BY request_id, member_key) AS uses
      FROM ({REQUEST_MEMBERS_SQL}))
WHERE request_id NOT IN (SELECT request_id FROM ({REQUEST_JSON_SQL}) WHERE NOT is_object)
GROUP BY ALL
"""
