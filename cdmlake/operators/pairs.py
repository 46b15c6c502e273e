"""Counting how many groups hold both items of a pair (co-occurrence).

For each group (a person) the distinct items (concepts, care sites) form a row
of a 0/1 matrix X, and the pair counts are the off-diagonal entries of X^T X.
Each Arrow batch of groups computes its share of X^T X with dense matrix
products over tiles of items, keeps the nonzero upper-triangle entries, and
Spark sums the partial counts by pair. No row per (group, pair) is ever
emitted: a group holding many items costs a matrix product, not a list of
pairs, and partial counts are combined before the shuffle.

A group's item list is bounded by the number of distinct items in the table
(the concept vocabulary, the list of care sites), not by its row count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmlake.session import ship_with_tasks

ship_with_tasks(__name__)

# Cells of one dense tile of X held in memory at a time (float32).
TILE_CELLS = 4_000_000
# Groups combined into one matrix product.
GROUPS_PER_PRODUCT = 4096


def _pair_counts_for(item_lists: list[np.ndarray]) -> pd.DataFrame:
    lengths = np.fromiter((len(x) for x in item_lists), dtype=np.int64, count=len(item_lists))
    if lengths.sum() == 0:
        return pd.DataFrame({"item_a": [], "item_b": [], "together": []})
    flat = np.concatenate(item_lists).astype(np.int64)
    items, col = np.unique(flat, return_inverse=True)
    row = np.repeat(np.arange(len(item_lists)), lengths)
    n, c = len(item_lists), len(items)
    tile = int(max(1, min(c, TILE_CELLS // max(n, 1))))
    a_parts, b_parts, n_parts = [], [], []
    for i0 in range(0, c, tile):
        in_i = (col >= i0) & (col < i0 + tile)
        xi = np.zeros((n, min(tile, c - i0)), dtype=np.float32)
        xi[row[in_i], col[in_i] - i0] = 1.0
        for j0 in range(i0, c, tile):
            if j0 == i0:
                xj = xi
            else:
                in_j = (col >= j0) & (col < j0 + tile)
                xj = np.zeros((n, min(tile, c - j0)), dtype=np.float32)
                xj[row[in_j], col[in_j] - j0] = 1.0
            g = xi.T @ xj
            if j0 == i0:
                g = np.triu(g, 1)
            ai, bj = np.nonzero(g)
            a_parts.append(items[i0 + ai])
            b_parts.append(items[j0 + bj])
            n_parts.append(g[ai, bj].astype(np.int64))
    return pd.DataFrame({
        "item_a": np.concatenate(a_parts), "item_b": np.concatenate(b_parts),
        "together": np.concatenate(n_parts)})


def _batch_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        lists = [np.asarray(x, dtype=np.int64) for x in pdf["items"]]
        for k in range(0, len(lists), GROUPS_PER_PRODUCT):
            out = _pair_counts_for(lists[k:k + GROUPS_PER_PRODUCT])
            if len(out):
                yield out.groupby(["item_a", "item_b"], as_index=False)["together"].sum()


def pair_counts(df: DataFrame, group: str, item: str, min_together: int = 1) -> DataFrame:
    """Pairs (item_a < item_b) of int items held together by at least ``min_together`` groups.

    Returns item_a, item_b and together (the number of groups holding both).
    """
    per_group = df.where(F.col(group).isNotNull() & F.col(item).isNotNull()) \
        .select(group, F.col(item).cast("long").alias("item")).distinct() \
        .groupBy(group).agg(F.collect_list("item").alias("items")) \
        .where(F.size("items") > 1).select("items")
    partial = per_group.mapInPandas(_batch_pairs, "item_a long, item_b long, together long")
    return partial.groupBy("item_a", "item_b").agg(F.sum("together").alias("together")) \
        .where(F.col("together") >= min_together)
