"""Matches delivered files to the asset registry and validates them for loading.

Deliveries are rows of ``delivery_id, path, modified_at, file_bytes``, read from the delivery log or
from a download directory. An invalid file never fails the job; it gets a reject reason instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.codes import MAX_GUID_LENGTH, XML_DIRECTORIES, XML_TYPES
from cataloom.functions.scalars import utc_date
from cataloom.functions.xml_text import is_well_formed, strip_xml_declaration
from cataloom.operators.content import filter_media_types
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import stage, stage_if_large
from cataloom.plans.windows import OrderedGroups

_DIRECTORY_CASES = " ".join(
    f"WHEN {code} THEN '{name}'" for code, name in XML_DIRECTORIES.items()
)
_MEDIA_TYPE_CASES = " ".join(
    f"WHEN '{name}' THEN {code}" for code, name in XML_DIRECTORIES.items()
)
_PATH_EXPR = (
    f"concat(CASE mediatypeid {_DIRECTORY_CASES} END, '/', contentguid, '.xml') AS path"
)
_REJECT_REASON_EXPR = "IF(mediatypeid IS NULL, 'unlisted', fault)"


def build_content_manifest(assets: DataFrame) -> DataFrame:
    """Return ``contentguid, mediatypeid, path`` for every XML file listed in the registry."""
    xml_assets = (
        filter_media_types(assets, XML_TYPES)
        .selectExpr("contentguid", "mediatypeid")
        .distinct()
    )
    return xml_assets.selectExpr("*", _PATH_EXPR)


def with_path_parts(deliveries: DataFrame) -> DataFrame:
    """Filter to paths matching ``DIRECTORY/<contentguid>.xml`` and add the id and media type."""
    parsed = deliveries.where("endswith(path, '.xml')").selectExpr(
        "*",
        f"CASE substring_index(path, '/', 1) {_MEDIA_TYPE_CASES} END AS mediatypeid",
        r"regexp_extract(path, r'(?s)/(.*)\.xml\z', 1) AS contentguid",
    )
    return parsed.where("mediatypeid IS NOT NULL")


def join_latest_deliveries(assets: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the manifest with the latest ``file_bytes, delivery_id, modified_at`` for each path.

    These columns are null for paths with no delivery. Both sides are aggregated to one row per
    asset id, with one entry per media type, so the file bytes are shuffled only once and stay
    partitioned by asset id.
    """
    latest_exprs = [
        f"max(IF(mediatypeid = {code}, struct(modified_at, delivery_id, file_bytes), NULL))"
        for code in XML_TYPES
    ]
    map_entries = ", ".join(
        f"{code}, {expr}" for code, expr in zip(XML_TYPES, latest_exprs)
    )
    files_by_type = F.expr(f"map({map_entries}) AS files")
    latest_deliveries = (
        with_path_parts(deliveries).groupBy("contentguid").agg(files_by_type)
    )
    grouped_assets = filter_media_types(assets, XML_TYPES).groupBy("contentguid")
    expected_types = grouped_assets.agg(F.expr("collect_set(mediatypeid) AS types"))
    return (
        expected_types.join(latest_deliveries, "contentguid", "left")
        .selectExpr("contentguid", "files", "explode(types) AS mediatypeid")
        .selectExpr(
            "contentguid", "mediatypeid", "try_element_at(files, mediatypeid) AS file"
        )
        .selectExpr("contentguid", "mediatypeid", _PATH_EXPR, "file.*")
    )


def compute_file_checksums(assets: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the manifest with ``size_bytes`` and ``sha256``, null for missing or empty files."""
    return join_latest_deliveries(assets, deliveries).selectExpr(
        "contentguid",
        "mediatypeid",
        "path",
        "nullif(CAST(length(file_bytes) AS bigint), 0) AS size_bytes",
        "IF(length(file_bytes) > 0, sha2(file_bytes, 256), NULL) AS sha256",
    )


def validate_files(assets: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Validate every manifest row, setting either ``content`` or ``reject_reason``.

    In addition to the reasons in :func:`validate_deliveries`, an id that is valid under several
    media types is rejected as ``repeated_key`` for all but the lowest, so accepted rows are unique
    by ``contentguid``.
    """
    validated = _with_key_error(
        _with_file_error(join_latest_deliveries(assets, deliveries))
    )
    min_valid_type = (
        "min(IF(fault IS NULL, mediatypeid, NULL)) OVER (PARTITION BY contentguid)"
    )
    reason_expr = (
        f"coalesce(fault, IF(mediatypeid > {min_valid_type}, 'repeated_key', NULL))"
    )
    return _with_validation_result(validated, reason_expr).drop("file_bytes")


def validate_deliveries(manifest: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Validate each delivery independently.

    Adds ``contentguid``, ``mediatypeid`` and ``size_bytes``. ``reject_reason`` is the first of
    ``unlisted``, ``bad_key``, ``missing_or_empty``, ``bad_utf8`` and ``bad_xml`` that applies.
    For valid deliveries, ``content`` is the text without its byte-order mark and XML declaration.
    """
    joined = _with_file_error(skew_join(deliveries, manifest, "path", "left"))
    return _with_validation_result(_with_key_error(joined), _REJECT_REASON_EXPR)


def summarize_delivery_outcomes(
    manifest: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return ``delivery_day, directory, outcome, delivery_count, total_bytes`` by UTC day.

    The outcome is ``good`` or a reject reason from :func:`validate_deliveries`. Files are validated
    and pre-aggregated during the scan, so even a heavily repeated path contributes only a few rows
    to the manifest join.
    """
    daily_counts = stage(
        _with_file_error(deliveries)
        .groupBy("path", utc_date("modified_at").alias("delivery_day"), "fault")
        .agg(F.expr("count(*) AS files"), F.expr("sum(size_bytes) AS bytes"))
    )
    return (
        _with_key_error(skew_join(daily_counts, manifest, "path", "left"))
        .groupBy(
            "delivery_day",
            F.expr("left(path, instr(path, '/') - 1) AS directory"),
            F.expr(f"coalesce({_REJECT_REASON_EXPR}, 'good') AS outcome"),
        )
        .agg(
            F.expr("sum(files) AS delivery_count"), F.expr("sum(bytes) AS total_bytes")
        )
    )


def compare_with_store(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the output of :func:`validate_files` with ``stored`` and add the merge action.

    ``action`` is ``inserted``, ``updated`` or ``unchanged``, and null for a rejected file.
    """
    existing = stored.selectExpr(
        "contentguid", "struct(mediatypeid, content) AS before"
    )
    action_expr = """CASE
        WHEN reject_reason IS NOT NULL THEN NULL
        WHEN before IS NULL THEN 'inserted'
        WHEN before = struct(mediatypeid, content) THEN 'unchanged'
        ELSE 'updated'
    END"""
    return files.join(existing, "contentguid", "left").selectExpr(
        *files.columns, f"{action_expr} action"
    )


def build_version_history(deliveries: DataFrame) -> DataFrame:
    """Return ``path, version, valid_from, valid_to, delivery_count, sha256`` per file version.

    A version is a run of consecutive deliveries with identical bytes. Files are hashed during the
    scan, so only their digests are shuffled.
    """
    digests = deliveries.selectExpr("*", "sha2(file_bytes, 256) AS sha256").drop(
        "file_bytes"
    )
    is_new_version = "sha256 IS DISTINCT FROM previous"
    versioned = (
        OrderedGroups.of(
            stage_if_large(digests), "path", ["modified_at", "delivery_id"]
        )
        .with_previous("previous", "sha256")
        .with_running_total("number", F.expr(f"IF({is_new_version}, 1, 0)"))
        .rows
    )
    # The first delivery of a version also supplies valid_to for the previous version.
    versions_expr = (
        f"IF({is_new_version} AND number > 1, array(number, number - 1), array(number))"
    )
    return (
        versioned.selectExpr(
            "*", f"explode(CAST({versions_expr} AS array<int>)) AS version"
        )
        .groupBy("path", "version")
        .agg(
            F.expr("min(modified_at) AS valid_from"),
            F.expr("min(modified_at) FILTER (WHERE number > version) AS valid_to"),
            F.expr("count_if(number = version) AS delivery_count"),
            F.expr("min(sha256) FILTER (WHERE number = version) AS sha256"),
        )
    )


def _with_file_error(files: DataFrame) -> DataFrame:
    error_expr = """CASE
        WHEN coalesce(length(file_bytes), 0) = 0 THEN 'missing_or_empty'
        WHEN NOT is_valid_utf8(CAST(file_bytes AS string)) THEN 'bad_utf8'
        WHEN NOT well_formed THEN 'bad_xml'
    END"""
    parsed = files.withColumn("well_formed", is_well_formed("file_bytes"))
    size_expr = "length(file_bytes) AS size_bytes"
    return parsed.selectExpr(*files.columns, size_expr, f"{error_expr} AS fault")


def _with_key_error(files: DataFrame) -> DataFrame:
    is_valid_key = f"length(contentguid) <= {MAX_GUID_LENGTH}"
    return files.withColumn("fault", F.expr(f"IF({is_valid_key}, fault, 'bad_key')"))


def _with_validation_result(files: DataFrame, reason_expr: str) -> DataFrame:
    text = F.expr("IF(reject_reason IS NULL, CAST(file_bytes AS string), NULL)")
    validated = files.withColumn("reject_reason", F.expr(reason_expr))
    return validated.withColumn("content", strip_xml_declaration(text)).drop("fault")
