"""Hard negatives: vectors of another label that score just below an anchor's positives.

Anchors that point the same way share one list of candidates. The list is sorted once, by
the highest score that any anchor of the cluster could reach with a candidate: the
candidate's length times the cosine of its angle to the cluster's centre, less the
cluster's radius. Every anchor walks the list until nothing further down can still
enter its result, so results are exact however well the clusters fit.

Candidates are dealt into shards and anchors into slices, both of bounded size. A task
walks one shard's list for one slice, and the best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdmlake.session import checkpoint_root, ship_with_tasks

ship_with_tasks(__name__)

SHARD, SLICE = 4096, 4096  # candidates and anchors that one task holds, about
CLUSTERS = 32
FITTED = 10_000  # anchors that the clusters' centres are fitted to, at most
STRIDE = 512  # candidates taken from a list at a time
LARGEST = 1 << 26  # component with which scores still fit in 64 bits, for up to 2,048 components
TOP = (1 << 63) - 1


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """One row vec_id, label, vector for each id that takes part, the components as whole numbers floor(scale * x)."""
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(scale * x.cast("double")) < LARGEST))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fits, F.lit(False))) \
        .groupBy("vec_id").agg(F.min(F.struct("label", whole.cast("array<int>").alias("vector"))).alias("row")) \
        .select("vec_id", "row.label", "row.vector")


def matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of numbers as one array, shorter ones ending in zeros."""
    out = np.zeros((len(lists), width))
    for i, row in enumerate(lists.combine_chunks()) if len(lists) else ():
        values = row.values.to_numpy()
        out[i, :len(values)] = values
    return out


def units(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def fit_centres(sample: np.ndarray, clusters: int, seed: int) -> np.ndarray:
    """Directions that the sampled anchors gather around."""
    rows = units(sample)
    centres = rows[np.random.default_rng(seed).permutation(len(rows))[:clusters]]
    for _ in range(10):
        own = (rows @ centres.T).argmax(axis=1)
        centres = units(np.array([rows[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centres)]))
    return centres


def walk(anchors: pa.Table, shard: pa.Table, centres: np.ndarray, same: bool, least: int, best: int) -> pa.Table:
    """The ``best`` candidates of one shard for every anchor and each of its limits.

    Candidates have the anchor's label if ``same``, else another one. A score must not exceed the limit
    nor fall below ``least`` per cent of it, where ``least`` is given.
    """
    width = max([centres.shape[1]] + [max(t["vector"].combine_chunks().value_lengths().to_pylist(), default=0) for t in (anchors, shard)])
    mine, theirs = matrix(anchors["vector"], width), matrix(shard["vector"], width)
    ids, labels, own_labels = (c.to_numpy() for c in (shard["vec_id"], shard["label"], anchors["label"]))
    lengths, reach = np.linalg.norm(theirs, axis=1), np.linalg.norm(mine, axis=1)
    centres = np.pad(centres, ((0, 0), (0, width - centres.shape[1])))
    near = units(mine) @ centres.T
    cluster = near.argmax(axis=1)
    angles = np.arccos(np.clip(units(theirs) @ centres.T, -1, 1))
    if np.abs(mine).max(initial=0) * np.abs(theirs).max(initial=0) * width >= 2 ** 53:  # too large for exact sums of doubles
        mine, theirs = mine.astype(np.int64), theirs.astype(np.int64)
    limits = anchors["limits"].combine_chunks()
    anchor_of = np.repeat(np.arange(len(mine)), limits.value_lengths().to_numpy())
    high = limits.flatten().to_numpy()
    turn = np.arange(len(high)) - np.searchsorted(anchor_of, anchor_of)
    need = high // 100 * least - -(high % 100) * least // 100 if least else np.full(len(high), -TOP)
    found = []
    for c in np.unique(cluster):
        members = (cluster == c) & (reach > 0)
        radius = np.arccos(np.clip(near[members, c].min(initial=1), -1, 1)) + 1e-6
        bound = lengths * np.cos(np.maximum(angles[:, c] - radius, 0))
        order = np.argsort(-bound, kind="stable")
        live = np.flatnonzero(cluster[anchor_of] == c)
        kept = np.zeros((3, 0), np.int64)  # anchor and limit, score, candidate
        for start in range(0, len(order), STRIDE):
            live = live[reach[anchor_of[live]] * bound[order[start]] * (1 + 1e-9) + 1e-3 >= need[live]]
            if not len(live):
                break
            block = order[start:start + STRIDE]
            rows, at = np.unique(anchor_of[live], return_inverse=True)
            scores = (mine[rows] @ theirs[block].T).astype(np.int64)
            fits = (own_labels[rows][:, None] == labels[block]) == same
            fits &= anchors["vec_id"].to_numpy()[rows][:, None] != ids[block]
            scores = scores[at]
            hit, candidate = np.nonzero(fits[at] & (scores >= need[live][:, None]) & (scores <= high[live][:, None]))
            kept = np.concatenate([kept, [live[hit], scores[hit, candidate], ids[block][candidate]]], axis=1)
            kept = kept[:, np.lexsort((kept[2], -kept[1], kept[0]))]
            place = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
            kept = kept[:, place < best]
            full = kept[:, place[place < best] == best - 1]
            need[full[0]] = np.maximum(need[full[0]], full[1])
        found.append(kept)
    query, score, candidate = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    return pa.table({"anchor_id": anchors["vec_id"].to_numpy()[anchor_of[query]], "turn": turn[query], "vec_id": candidate, "score": score})


def search(anchors: DataFrame, vectors: DataFrame, centres: np.ndarray, sizes: tuple[int, int], same: bool, least: int, best: int) -> DataFrame:
    """anchor_id, turn (which of its limits), vec_id, score and rank of the best candidates over all shards."""
    slices, shards = (max(1, -(-n // per)) for n, per in zip(sizes, (SLICE, SHARD)))
    dealt = anchors.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int")) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    lists = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")) \
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    # toDF gives the anchors columns of their own, apart from those of the vectors that they come from.
    found = dealt.toDF(*dealt.columns).groupBy("slice", "shard").cogroup(lists.groupBy("slice", "shard")).applyInArrow(
        lambda a, b: walk(a, b, centres, same, least, best), "anchor_id long, turn long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("anchor_id", "turn").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= best)


def mine(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256, seed: int = 5) -> DataFrame:
    """Hard negatives for the best positives of every anchor.

    Scores are inner products of the vectors' components as whole numbers, floor(scale * x). An anchor's positives are
    the ``positives`` best other vectors of its label. For each of them, the result has the ``negatives`` best vectors of
    another label that score no more than it and at least ``least`` per cent as much. Ties go to the smaller vec_id.

    Rows without an id or label take no part, nor do those whose vector is null, has a null or non-finite component, or
    one so large (LARGEST) that scores would not fit in 64 bits. Of rows that share an id, the one with the smallest label, then
    vector, counts. Vectors of different lengths are compared as if the shorter ended in zeros.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = scaled_vectors(vectors, scale).checkpoint()
    anchors = vectors.where(anchor)
    sizes = anchors.count(), vectors.count()
    sample = [r.vector for r in anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED).collect()]
    centres = np.zeros((1, max(map(len, sample), default=1) or 1))
    if sample:
        centres = np.zeros((len(sample), centres.shape[1]))
        for i, vector in enumerate(sample):
            centres[i, :len(vector)] = vector
        centres = fit_centres(centres, CLUSTERS, seed)
    alike = search(anchors.withColumn("limits", F.array(F.lit(TOP))), vectors, centres, sizes, True, 0, positives) \
        .select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    limits = alike.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("best"))
    limited = anchors.join(limits, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", F.col("best.positive_score").alias("limits"))
    others = search(limited, vectors, centres, sizes, False, least, negatives) \
        .select("anchor_id", (F.col("turn") + 1).cast("int").alias("place"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"), "rank")
    return alike.join(others, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
