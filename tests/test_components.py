"""Connected components against small graphs with known answers."""

from __future__ import annotations

import random

import pytest

from cdmlake.operators import components
from cdmlake.operators.components import connected_components


def labels(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r.vertex: r.component for r in connected_components(df).collect()}


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    contract = components._contract
    monkeypatch.setattr(components, "_contract", lambda e: rounds.append(1) or contract(e))
    ids = list(range(1000))
    random.Random(5).shuffle(ids)
    assert labels(spark, list(zip(ids, ids[1:]))) == {i: 0 for i in ids}
    assert len(rounds) <= 24


@pytest.mark.parametrize("edges, expected", [
    ([], {}),
    ([(1, 1), (None, 2), (3, None)], {}),
    ([(5, 3), (3, 5), (3, 5), (9, 8)], {5: 3, 3: 3, 9: 8, 8: 8}),
    ([(i, 0) for i in range(1, 50)] + [(60, 61), (61, 49)], {i: 0 for i in [*range(50), 60, 61]}),
])
def test_small_graphs(spark, edges, expected):
    assert labels(spark, edges) == expected
