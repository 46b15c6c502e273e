"""Which intervals cover a day, by an equality join instead of a range join.

Days are grouped in blocks of 1, 2, 4, ... days that start at multiples of their length.
Any interval is a union of a few such blocks that do not overlap, two per length at most, and
a day lies in one block of every length. An interval thus meets a day in exactly one
block. Intervals can be combined per block first, so a join moves no more rows for a
key than there are blocks in its calendar, however many intervals it has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONGEST = 23  # blocks of 2 ** 23 days outlast every date


def interval_blocks(start: str, end: str) -> Column:
    """The blocks (level, block) that make up the days from column ``start`` to ``end``; a block has 2 ** level days.

    A reversed interval has none.
    """
    low, high = f"-shiftright(-unix_date({start}), level)", f"shiftright(unix_date({end}) + 1, level)"
    return F.expr(f"""filter(flatten(transform(sequence(0, {LONGEST}), level -> array(
        if({low} < {high} AND {low} & 1 = 1, named_struct('level', level, 'block', {low}), NULL),
        if({low} < {high} AND {high} & 1 = 1, named_struct('level', level, 'block', {high} - 1), NULL)))), b -> b IS NOT NULL)""")


def day_blocks(day: str, levels: list[int]) -> Column:
    """The block of each of the ``levels`` that the day in column ``day`` lies in."""
    return F.array(*(F.struct(F.lit(level).alias("level"), F.shiftright(F.unix_date(day), level).alias("block")) for level in levels))
