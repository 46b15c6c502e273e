"""Small DataFrame helpers shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
