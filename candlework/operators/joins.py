"""Dimension lookups with a size-checked broadcast.

A dimension side is broadcast only after counting proves it holds at most
`max_rows` rows; a bigger one joins by shuffle, where adaptive execution can
still switch to a broadcast from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when df holds at most max_rows rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    facts: DataFrame,
    dims: DataFrame,
    on: Column,
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join facts to a dimension table, broadcasting it when proven small."""
    if has_at_most(dims, max_broadcast_rows):
        dims = F.broadcast(dims)
    return facts.join(dims, on, how)
