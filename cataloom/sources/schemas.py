"""Schema definitions for all input tables.

No constraints are assumed beyond the keys noted below: any column may be null, rows may be
duplicated, and referential integrity is not guaranteed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


class CatalogError(ValueError):
    """Raised when an input table is missing or lacks a declared column."""


@dataclass(frozen=True)
class TableSchema:
    """A table's name, and its columns with their Spark SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def match_columns(self, actual_columns: Iterable[str]) -> dict[str, str]:
        """Map each declared column to its case-insensitive match in ``actual_columns``."""
        column_map = {column.lower(): column for column in actual_columns}
        if missing := [column for column in self.columns if column not in column_map]:
            raise CatalogError(
                f"Table {self.name} has no column {', '.join(missing)}; "
                f"its columns are: {', '.join(column_map.values()) or 'none'}."
            )
        return {column: column_map[column] for column in self.columns}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df``, renamed and cast to match the schema."""
        if df.dtypes == list(self.columns.items()):
            return df
        column_map = self.match_columns(df.columns)
        return df.selectExpr(
            *(
                f"CAST(`{column_map[name]}` AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


def _table(name: str, /, **columns: str) -> TableSchema:
    return TableSchema(name, columns)


# The supplier's ten tables, keyed by the logical names used in this library.
CATALOG_TABLES = {
    "assets": _table(
        "cds_digcontent", contentguid="string", mediatypeid="int", url="string"
    ),
    "links": _table("cds_digcontent_links", prodid="string", contentguid="string"),
    "attributes": _table(
        "cds_digcontent_meta",
        contentguid="string",
        metaatrid="int",
        metavalueid="string",
    ),
    "attribute_values": _table(
        "cds_digcontent_meta_valvoc", metavalueid="string", metavaluename="string"
    ),
    # The only catalog table with a primary key: contentguid is unique and never null.
    "content": _table(
        "cds_digcontent_data", contentguid="string", mediatypeid="int", content="string"
    ),
    "descriptions": _table("cds_stdnez", prodid="string", description="string"),
    "main_lines": _table(
        "cds_mspecez",
        prodid="string",
        hdrid="string",
        bodyid="string",
        displayorder="int",
    ),
    "main_terms": _table("cds_mvocez", id="string", text="string"),
    "ext_lines": _table(
        "cds_especez", prodid="string", sectid="string", hdrid="string", bodyid="string"
    ),
    "ext_terms": _table("cds_evocez", id="string", text="string"),
}

# Union of the next dump's tables, excluding content. It has their columns as well as table_name.
NEXT_CATALOG = _table("next_catalog", table_name="string")

# Log of all files delivered to the download folder. No column is null, and delivery_id is unique.
DELIVERIES = _table(
    "content_files",
    delivery_id="bigint",
    path="string",
    modified_at="timestamp",
    file_bytes="binary",
)

# Log of product document requests. Rows with the same request_id are exact duplicates.
REQUESTS = _table(
    "document_requests",
    request_id="bigint",
    requested_at="timestamp",
    caller="string",
    prodid="string",
    context_json="string",
    extra_json="string",
)
