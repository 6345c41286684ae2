"""Total orderings that behave consistently across windows, sorted arrays and ``min``.

Ascending keys sort nulls last and descending keys sort nulls first. Strings compare by UTF-8 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, expr


@dataclass(frozen=True, kw_only=True)
class SortOrder:
    """Sort by the ``descending`` integer columns, then by the ``ascending`` columns."""

    descending: tuple[str, ...] = ()
    ascending: tuple[str, ...] = ()

    def columns(self) -> list[Column]:
        """Return the sort expressions to pass to ``orderBy``."""
        return [
            *map(desc_nulls_first, self.descending),
            *map(asc_nulls_last, self.ascending),
        ]

    def entry(self, *payload_cols: str) -> Column:
        """Build a struct whose natural ordering matches this sort order.

        The struct includes the ``ascending`` columns and ``payload_cols`` under their original
        names. Structs sort null fields first, so each ascending field is preceded by a null flag.
        Descending fields are inverted with bitwise NOT, which unlike negation cannot overflow.
        """
        fields = [f"~`{name}` AS `{name}_inverted`" for name in self.descending]
        fields += [
            f"`{name}` IS NULL AS `{name}_is_null`, `{name}`" for name in self.ascending
        ]
        fields += [f"`{name}`" for name in payload_cols if name not in self.ascending]
        return expr(f"struct({', '.join(fields)})")
