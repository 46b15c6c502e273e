"""Mixing by weight against sharing out in plain Python, and joint targets against what they ask for."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cdmlake.llm import mixing


def shared_out(tokens, weights, most):
    """Targets by resharing what capped sources leave, source by source."""
    order = sorted(tokens, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, target, free = sum(tokens.values()), dict.fromkeys(order, 0.0), set(order)
    while left > 1e-9 and free:
        share = left / sum(weight[s] for s in free)
        for s in free:
            target[s] += share * weight[s]
        left = 0.0
        for s in list(free):
            if target[s] >= most * tokens[s]:
                left += target[s] - most * tokens[s]
                target[s] = most * tokens[s]
                free.remove(s)
    return target


def test_sources_come_near_their_shares(spark, monkeypatch):
    monkeypatch.setattr(mixing, "NUMBERED_TOGETHER", 50)  # groups of equal size are numbered in runs
    rng = random.Random(3)
    names = ["hot", "a", "b", "c", "é", "", None, "tiny", "ﬀ", "𝄞"]
    docs = [(i, rng.choice(names[1:]) if i % 3 else "hot", rng.choice([0, 1, 7, 7, 7, 40, 3000]), "clash") for i in range(2000)]
    docs = [d for d in docs if d[1] != "tiny"] + [(5000, "tiny", 2, "x"), (5001, "empty", 0, "x"), (5002, "empty", None, "x")]
    docs += [docs[0]] * 3 + [(None, "a", 7, "x")]
    df = spark.createDataFrame(docs, "doc_id long, group string, n long, cell string")

    def mixed():
        return mixing.mix(df, F.col("n"), F.col("group"), [5, 2, 1]).collect()

    rows = mixed()
    assert Counter(rows) == Counter(mixed())
    assert Counter((r.doc_id, r.source, r.size) for r in rows) == Counter((i, s, n or 0) for i, s, n, _ in docs)
    tokens, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        tokens[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 3
    expected = shared_out(tokens, [5, 2, 1], 3)
    for r in rows:
        assert r.source_size == tokens[r.source] and abs(r.source_target - expected[r.source]) < 1e-6
    assert all(abs(taken[s] - expected[s]) <= 7 for s in tokens)
    assert expected["tiny"] == taken["tiny"] == 6
    assert mixing.mix(df.limit(0), F.col("n"), F.col("group"), [5, 2, 1]).count() == 0


def test_sources_and_languages_are_balanced_together(spark):
    rng = random.Random(8)
    docs = [(i, rng.choice("ab"), rng.choice(["en", "de", None]), rng.randint(1, 60)) for i in range(3000)]
    df = spark.createDataFrame(docs, "doc_id long, source string, lang string, size long")
    total = sum(d[3] for d in docs)
    sources, langs = {"a": 0.7 * total, "b": 0.3 * total}, {"en": 0.5 * total, "de": 0.5 * total, None: 0.0}
    targets = {name: spark.createDataFrame([(g, 0, t) for g, t in aims.items()], "group string, tokens long, target double")
               for name, aims in (("source", sources), ("lang", langs))}
    taken = Counter()
    for r in mixing.balance(df, targets).collect():
        taken[r.source] += r.size * r.copies
        taken["lang", r.lang] += r.size * r.copies
    assert all(abs(taken[s] - t) <= 100 for s, t in sources.items())
    assert all(abs(taken["lang", g] - t) <= 100 for g, t in langs.items())
