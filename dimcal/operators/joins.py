"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in rows, that ``broadcast_if_small`` will ship to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap however large the
    table is. Beyond the bound the frame is returned unmarked and the planner falls back to
    a shuffled join (with adaptive execution splitting skewed partitions).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def all_not_null(keys: list[str]) -> F.Column:
    """True when every key column is non-NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
