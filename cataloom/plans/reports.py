"""Dropped-row counts, collected as observed metrics without an extra pass over the data."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger(__name__)

_observations: ContextVar[dict[str, Observation] | None] = ContextVar(
    "observations", default=None
)


def observe_count(df: DataFrame, name: str, count_expr: Column) -> DataFrame:
    """Attach ``count_expr`` to ``df`` as the observed metric ``name``, leaving rows unchanged."""
    observation: str | Observation = name
    if (registry := _observations.get()) is not None:
        observation = registry[name] = Observation(name)
    return df.observe(observation, count_expr.alias("count"))


@contextmanager
def collect_reports() -> Iterator[dict[str, int]]:
    """Collect observed counts for a query built and run in the block, and log the nonzero ones."""
    counts: dict[str, int] = {}
    token = _observations.set(registry := {})
    try:
        yield counts
    finally:
        _observations.reset(token)
    for name, observation in registry.items():
        counts[name] = observation.get.get("count", 0)
        if counts[name]:
            log.warning(
                "%d rows were left out; the query %s lists them.", counts[name], name
            )
