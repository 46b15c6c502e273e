"""Join helpers that keep hot keys from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have and still be copied to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is small.

    A broadcast side skips the shuffle of the large side entirely, so a hot
    key there (a care site with a sixth of all visits) never concentrates in
    one task. Above ``max_rows`` the join stays a shuffle join, where adaptive
    execution splits skewed partitions instead. Use it for dimension-like
    frames; the count runs one small job over them.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def year_dimension(df: DataFrame) -> DataFrame:
    """Broadcast a frame keyed by calendar year.

    It has one row per year present, so its size is bounded by the span of
    calendar years, not by the data.
    """
    return F.broadcast(df)
