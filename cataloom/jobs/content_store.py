"""The content store: one XML document per asset id, loaded from delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from cataloom.operators.deliveries import compare_with_store, validate_files
from cataloom.plans.concurrency import run_concurrently
from cataloom.plans.staging import stage, staging_scope
from cataloom.sources.retention import Cleanup
from cataloom.sources.schemas import CATALOG_TABLES, TableSchema
from cataloom.sources.tables import Table

_LINEAGE_COLUMNS = {"delivery_id": "bigint", "modified_at": "timestamp"}

STORE = TableSchema(
    "content",
    {**CATALOG_TABLES["content"].columns, **_LINEAGE_COLUMNS, "provisional": "boolean"},
)
QUARANTINE = TableSchema(
    "quarantine",
    {"contentguid": "string", "mediatypeid": "int", "path": "string"}
    | _LINEAGE_COLUMNS
    | {"reject_reason": "string"},
)
MERGE_ACTIONS = TableSchema(
    "merge_actions", {"contentguid": "string", "action": "string"}
)


class ContentStore:
    """Manages the content store's tables under a single folder.

    Attributes:
        table: the documents, each with the ``delivery_id`` and ``modified_at`` of its source file.
            ``contentguid`` is unique and never null. A row is ``provisional`` if it was written by
            the streaming load, which may still encounter an earlier delivery of the same id.
        quarantine: rejected files, with a ``reject_reason``. A batch load overwrites it, because it
            revalidates all required files; a streaming load appends to it.
        merge_actions: the action taken for each valid file by the last :meth:`merge`.

    Loads take the asset registry, and deliveries from the delivery log or a download folder.
    Each load updates ``table`` in a single write, as its last step.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = Table(
            spark, folder, STORE, key=["contentguid"], partition_by=["mediatypeid"]
        )
        self.quarantine = Table(spark, folder, QUARANTINE)
        self.merge_actions = Table(spark, folder, MERGE_ACTIONS)

    def adopt(self, content: DataFrame) -> ContentStore:
        """Initialize the store from an existing content table, unless it already has a version."""
        if not self.table.version():
            null_lineage = {
                column: lit(None).cast(dtype)
                for column, dtype in _LINEAGE_COLUMNS.items()
            }
            self.table.replace(
                _clear_provisional_flag(content.withColumns(null_lineage))
            )
        return self

    def full_load(
        self, assets: DataFrame, deliveries: DataFrame, label: str | None = None
    ) -> tuple[int, int]:
        """Overwrite the store with the valid files referenced by the asset registry.

        Returns the number of files loaded and the number quarantined.
        """
        observation = Observation()
        metrics = [
            count("content").alias("loaded"),
            count("reject_reason").alias("rejected"),
        ]
        with staging_scope(self.spark):
            files = stage(
                validate_files(assets, deliveries).observe(observation, *metrics)
            )
            self.quarantine.replace(files.where("reject_reason IS NOT NULL"))
            self.table.replace(
                _clear_provisional_flag(files.where("reject_reason IS NULL")), label
            )
        return observation.get.get("loaded", 0), observation.get.get("rejected", 0)

    def append_load(self, assets: DataFrame, deliveries: DataFrame) -> None:
        """Append valid files, quarantining those whose id already exists as ``already_stored``."""
        existing_ids = self.table.read().selectExpr(
            "contentguid", "'already_stored' AS clash"
        )
        joined = validate_files(assets, deliveries).join(
            existing_ids, "contentguid", "left"
        )
        with staging_scope(self.spark):
            reject_reason = coalesce("reject_reason", "clash")
            files = stage(joined.withColumn("reject_reason", reject_reason))
            self.quarantine.replace(files.where("reject_reason IS NOT NULL"))
            self.table.append(
                _clear_provisional_flag(files.where("reject_reason IS NULL"))
            )

    def merge(self, assets: DataFrame, deliveries: DataFrame) -> None:
        """Upsert new and changed valid files. Missing or invalid files leave stored rows intact."""
        with staging_scope(self.spark):
            files = stage(
                compare_with_store(
                    validate_files(assets, deliveries), self.table.read()
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.quarantine.replace(
                    files.where("reject_reason IS NOT NULL")
                ),
                lambda: self.merge_actions.replace(
                    files.where("reject_reason IS NULL")
                ),
            )
            self.table.upsert(
                _clear_provisional_flag(files.where("action <> 'unchanged'"))
            )

    def purge(self, links: DataFrame) -> Cleanup:
        """Delete the documents that no product links to, then call :meth:`clear_superseded`."""
        linked_ids = links.dropna().selectExpr("contentguid").distinct()
        with staging_scope(self.spark):
            existing_ids = self.table.read().select("contentguid")
            orphaned_ids = stage(
                existing_ids.join(linked_ids, "contentguid", "left_anti")
            )
            if not orphaned_ids.isEmpty():
                self.table.delete(orphaned_ids)
        return self.clear_superseded()

    def empty(self) -> Cleanup:
        """Truncate the store, keeping it readable, then call :meth:`clear_superseded`."""
        if not (existing := self.table.read()).isEmpty():
            self.table.replace(existing.limit(0))
        return self.clear_superseded()

    def clear_superseded(self) -> Cleanup:
        """Compact the store to drop replaced and deleted XML, and clean up superseded folders.

        This library only deletes data written by the current process. Superseded folders from
        other runs are reported as ``left``: until they are removed, the old XML stays on disk and
        the compacted copy takes additional space.
        """
        return (
            self.table.clear_superseded()
            | self.quarantine.clear_superseded()
            | self.merge_actions.clear_superseded()
        )


def _clear_provisional_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("provisional", lit(False))
