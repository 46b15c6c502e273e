"""Hard negatives against scoring every pair, on made-up vectors with ties and odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdmlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, limits int"


def scored_in_full(rows, positives=5, negatives=5):
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * float(np.float32(x))) for x in vector]
        usable[vec_id] = min(usable.get(vec_id, (label, whole)), (label, whole))
    out = set()
    for anchor in (i for i in usable if i % 10 == 0):
        score = {i: sum(a * b for a, b in zip(usable[anchor][1], v)) for i, (_, v) in usable.items() if i != anchor}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if usable[i][0] == usable[anchor][0]][:positives]:
            fits = [i for i in best if usable[i][0] != usable[anchor][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(anchor, p, rank, n, score[p], score[n]) for rank, n in enumerate(fits[:negatives], start=1)}
    return out


@pytest.mark.parametrize("size", [1.0, 100_000.0])  # the larger scores are beyond exact doubles
def test_results_equal_scoring_every_pair(spark, monkeypatch, size):
    for name, value in (("SHARD", 90), ("SLICE", 12), ("STRIDE", 16), ("CLUSTERS", 4)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((5, 8))
    rows = []
    for i in range(600):
        vector = centres[i % 5] + rng.standard_normal(8) * 0.4
        rows.append((i, (vector * size / np.abs(vector).max()).tolist(), int(rng.integers(0, 4)), "clash", 0))
    rows += [(600 + i, rows[0][1], i % 3, None, None) for i in range(60)]  # a group of equal vectors
    rows += [(700, None, 1, "", 1), (710, [0.0] * 8, 1, "", 1), (720, [], 2, "", 1), (730, [float("nan")] * 8, 1, "", 1),
             (740, [1.0, None], 1, "", 1), (750, [float("inf")] * 8, 1, "", 1), (760, rows[0][1], None, "", 1),
             (770, [0.5, -0.5], 0, "", 1), (None, rows[0][1], 1, "", 1), rows[10], (20, rows[10][1], 3, "", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine(df, F.col("vec_id") % 10 == 0)
    out = [tuple(r) for r in found.collect()]
    assert len(out) == len(set(out)) and set(out) == scored_in_full(rows)
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_lists_are_left_once_nothing_further_down_can_enter():
    import pyarrow as pa

    def table(ids, rows, **more):
        vectors = pa.array([list(map(int, r)) for r in rows], pa.list_(pa.int32()))
        return pa.table({"vec_id": pa.array(ids, pa.int64()), "label": pa.array([1] * len(ids), pa.int32()), "vector": vectors, **more})

    rng = np.random.default_rng(1)
    close, away = rng.normal([200, 0, 0], 2, (600, 3)), rng.normal([0, 200, 0], 2, (5000, 3))
    anchors = table([9_000], [[200, 0, 0]], limits=pa.array([[hard_negatives.TOP]], pa.list_(pa.int64())))
    seen = []

    class Counting(np.ndarray):
        def __matmul__(self, other):
            seen.append(other.shape[1])
            return np.asarray(self) @ np.asarray(other)

    matrix = hard_negatives.matrix
    hard_negatives.matrix = lambda lists, width: matrix(lists, width).view(Counting)
    try:
        found = hard_negatives.walk(anchors, table(range(5600), np.concatenate([away, close])), np.array([[1.0, 0, 0]]), True, 0, 5)
    finally:
        hard_negatives.matrix = matrix
    assert found.num_rows == 5 and min(found["vec_id"].to_pylist()) >= 5000
    assert sum(n for n in seen if n > 1) <= 2 * hard_negatives.STRIDE
