"""Chaining date intervals per key: eras, merged stays, merged periods.

All of them follow one sweep: order a key's intervals by start; an interval
joins the current group when its start is at most ``max_gap`` days after the
latest end seen so far, else it opens a new group.

For scale, intervals are first combined per (key, start day): a key then has at
most one row per calendar day, however many records a hot person or concept
carries, and the sweep is a window over those rows. The running "latest end so
far" is a growing frame (unbounded preceding to the previous row), which
Spark evaluates in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = "_grp"
PREV_END = "_prev_end"


def chain(intervals: DataFrame, keys: list[str], start: str, end: str, max_gap: int,
          aggs: list[Column] | None = None) -> DataFrame:
    """Assign each (keys, start) a group number along the sweep.

    Input rows may repeat starts; they are combined first with ``max(end)`` and
    any extra ``aggs`` (for example a row count). Returns one row per
    (keys, start) with ``end``, the extra aggregates, ``_prev_end`` (latest end
    of all earlier rows of the key, NULL for the first) and ``_grp``.
    """
    per_day = intervals.groupBy(*keys, start).agg(F.max(end).alias(end), *(aggs or []))
    w = Window.partitionBy(*keys).orderBy(start)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    with_prev = per_day.withColumn(PREV_END, prev_end)
    opens = (F.col(PREV_END).isNull() | (F.datediff(F.col(start), F.col(PREV_END)) > max_gap)).cast("int")
    return with_prev.withColumn(GROUP, F.sum(opens).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def newly_covered_days(start: str, end: str) -> Column:
    """Days of [start, end] not covered by earlier intervals of the same key.

    Valid on the output of :func:`chain`: earlier intervals cover every day up
    to ``_prev_end`` that they touch within the group, so only days after it count.
    """
    first_new = F.when(F.col(PREV_END).isNull(), F.col(start)).otherwise(
        F.greatest(F.col(start), F.date_add(F.col(PREV_END), 1)))
    return F.greatest(F.lit(0), F.datediff(F.col(end), first_new) + 1)
