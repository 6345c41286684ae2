"""Aggregate the ordered lists that make up product documents.

Each source converts its rows into entries: structs that sort in the section's order. The entries
of all sections are unioned and grouped by product once, so a document needs one shuffle and no
joins between sections. Only the data that appears in a product's document is collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, isnull, when

from cataloom.functions.ordering import SortOrder
from cataloom.plans.reshape import union_all


@dataclass(frozen=True)
class Section:
    """A per-product list, defined by its column name, sort order and item fields.

    One field produces a list of plain values; several produce a list of structs. If ``block_by``
    is set, it must be the leading sort key, and items are nested in one ``struct<block_by, items>``
    per distinct value.
    """

    name: str
    order: SortOrder
    fields: tuple[str, ...]
    block_by: str | None = None

    def entry(self) -> Column:
        """Build the sortable entry struct for the current row."""
        return self.order.entry(*self.fields)

    def entries(self, df: DataFrame) -> DataFrame:
        """Select ``prodid`` and the entry struct for each row of ``df``."""
        return df.select("prodid", self.entry().alias(self.name))

    def shape(self) -> str:
        """Return SQL that converts the sorted entries to the output list, or to null if empty."""
        list_sql = self._blocks() if self.block_by else self._items(self.name)
        return f"IF(size({self.name}) = 0, NULL, {list_sql})"

    def _items(self, entries: str) -> str:
        if len(self.fields) == 1:
            return f"{entries}.{self.fields[0]}"
        fields = ", ".join(f"entry.`{field}` AS `{field}`" for field in self.fields)
        return f"transform({entries}, entry -> struct({fields}))"

    def _blocks(self) -> str:
        entries, block_key = self.name, self.block_by
        starts = f"""filter(
            sequence(0, size({entries}) - 1),
            i -> i = 0 OR {entries}[i].{block_key} IS DISTINCT FROM {entries}[i - 1].{block_key})"""
        end = f"coalesce(get(starts, n + 1), size({entries}))"
        block = f"slice({entries}, start + 1, {end} - start)"
        # The outer transform runs once; it only binds the block start offsets to a variable.
        return f"""transform(array({starts}), starts -> transform(starts, (start, n) ->
            struct({entries}[start].{block_key} AS {block_key}, {self._items(block)} AS items)))[0]"""


def aggregate_sections(
    entry_dfs: Iterable[DataFrame],
    sections: Sequence[Section],
    *aggregates: Column,
    common: Sequence[DataFrame] = (),
) -> DataFrame:
    """Aggregate entries into one row per product, with each section's list and any ``aggregates``.

    Each DataFrame in ``common`` is a small lookup table mapping one section's distinct entries to
    a ``code``. Those entries are dictionary-encoded before the shuffle and decoded after it.
    """
    df = union_all(entry_dfs)
    dictionaries = {dictionary_df.columns[0]: dictionary_df for dictionary_df in common}
    for name, dictionary_df in dictionaries.items():
        encoded_df = df.join(
            broadcast(dictionary_df.toDF(name, f"{name}_code")), name, "left"
        )
        df = encoded_df.withColumn(name, when(isnull(f"{name}_code"), col(name)))
    # Map-side aggregation would not reduce the shuffle size, so repartition before collecting.
    df = df.repartition("prodid")
    for name, dictionary_df in dictionaries.items():
        df = df.join(
            broadcast(dictionary_df.toDF("_entry", f"{name}_code")),
            f"{name}_code",
            "left",
        )
        df = df.withColumn(name, coalesce(name, "_entry")).drop("_entry")
    sorted_lists = [
        expr(f"sort_array(collect_list({s.name})) AS {s.name}") for s in sections
    ]
    grouped_df = df.groupBy("prodid").agg(*sorted_lists, *aggregates)
    return grouped_df.withColumns(
        {section.name: expr(section.shape()) for section in sections}
    )
