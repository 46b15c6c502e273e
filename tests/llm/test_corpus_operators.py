"""Operators that look at the whole corpus, against brute force on small made-up rows."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cdmlake.llm import embedding_neighbors, packing, perplexity, resampling, shingle_join

SCHEMA = "doc_id long, text string, lang string, kept string"


def prose(rng, n, letters="etaoinshr"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("block", [8, 1024])
def test_shingle_join_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rng = random.Random(6)
    words, texts = [f"w{i}" for i in range(2000)], []
    passage = [rng.choice(words) for _ in range(60)]
    for _ in range(30):
        base = [rng.choice(words) for _ in range(rng.choice([1, 3, 8, 12, 20, 150]))] + passage * (rng.random() < 0.3)
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    base = [rng.choice(words) for _ in range(400)]
    for _ in range(60):  # one group in which some pairs are linked and most are just below the threshold
        edits = {rng.randrange(400): rng.choice(words) for _ in range(rng.randint(3, 8))}
        texts.append(" ".join(edits.get(i, w) for i, w in enumerate(base)))
    texts += ["", None, "  \n", "W1 w2 É", "w1  W2\nÉ", "w1 w2 é"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, texts[0])], "doc_id long, text string")
    sets = []
    for t in texts:
        own = re.findall(r"[^ \t-\r]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
        sets.append({tuple(own[i:i + 4]) for i in range(max(1, len(own) - 3))} if own else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    label = smallest_reachable(range(len(texts)), links)
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.components(df, 4, 85).collect() if r.doc_id is not None}
    assert out == {i: (len(sets[i]), label[i]) for i in range(len(texts))}
    assert shingle_join.components(df.limit(0)).count() == 0


def test_common_shingles_are_counted_over_all_documents(spark):
    # 200 made-up passages, each in 30 of 19,980 documents.
    texts = [f"p{i % 666} is a passage" if i % 666 < 200 else f"document {i} stands alone" for i in range(19_980)]
    df = spark.createDataFrame([(i, f"{t} own{i}") for i, t in enumerate(texts)], "doc_id long, text string")
    wanted = [shingle_join.shingle_set(f"p{i} is a passage", 4, shingle_join.WordHashes())[0] for i in range(200)]
    assert sorted(wanted) == shingle_join.common_shingles(shingle_join.keyed_sets(df, 4)).tolist()


@pytest.mark.parametrize("held", [4_000_000, 1_500])
def test_a_passage_spread_thinly_over_all_documents_is_common(spark, monkeypatch, held):
    monkeypatch.setattr(shingle_join, "MOST_HELD", held)
    # Made-up texts: of 16,000, one in 1,600 has the first passage, and one in 2,300 the second, which is too few.
    kinds = {0: "a passage seen everywhere", 1: "a passage seen seldom"}
    texts = [kinds[0] if i % 1_600 == 5 else kinds[1] if i % 2_300 == 7 else f"document {i} stands alone" for i in range(16_000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartitionByRange(8, "doc_id")
    wanted = shingle_join.shingle_set(kinds[0], 4, shingle_join.WordHashes())
    assert shingle_join.common_shingles(df, 4).tolist() == wanted.tolist()


def test_rare_shingles_of_a_short_last_run_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "MOST_HELD", 8_000)
    # Made-up texts: one in 1,000 has the passage. The last 1,999 are a run of their own.
    texts = ["a passage seen everywhere" if i % 1_000 == 5 else f"document {i} stands alone" for i in range(10_000)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    passage = shingle_join.shingle_set(texts[5], 4, shingle_join.WordHashes()).view(np.int64)[0]
    assert dict(map(tuple, shingle_join.counted_in_runs(df, 4).collect())) == {passage: 6, None: 4}


def test_near_duplicate_vectors_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(7)
    vectors = [v for _ in range(150) for base in [rng.standard_normal(16)] for v in [base, *(base + 0.15 * rng.standard_normal((2, 16)))]]
    vectors += [vectors[0] * (1 + i / 100) for i in range(40)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [None] + [1.0] * 15), (9005, [float("nan")] * 16)]
    out = {r.vec_id: r for r in embedding_neighbors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.9
    label = smallest_reachable(range(len(vectors)), list(zip(*np.nonzero(linked))))
    assert [out[i].n_links for i in range(len(vectors))] == list(linked.sum(axis=1) - 1)
    assert [out[i].component_id for i in range(len(vectors))] == [label[i] for i in range(len(vectors))]
    assert all(out[i].n_links == 0 and out[i].kept for i in range(9001, 9006))


def test_pairs_in_a_crowded_region_are_found(spark, monkeypatch):
    monkeypatch.setattr(embedding_neighbors, "WINDOW", 16)
    rng = np.random.default_rng(15)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    crowd = unit(unit(rng.standard_normal(32)) * 0.7 ** 0.5 + unit(rng.standard_normal((1500, 32))) * 0.3 ** 0.5)
    base = np.concatenate([crowd, unit(rng.standard_normal((1500, 32)))])
    partner = unit(base + 0.4 * unit(rng.standard_normal((3000, 32))))
    linked = (base * partner).sum(axis=1) >= 0.9
    rows = [(i, [float(x) for x in v]) for i, v in enumerate([*base, *partner])]
    out = {r.vec_id: r.component_id for r in embedding_neighbors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    found = np.array([out[i] == out[i + 3000] for i in range(3000)])
    assert found[:1500][linked[:1500]].mean() >= 0.99 and found[1500:][linked[1500:]].mean() >= 0.99


def test_boundaries_have_the_least_padding():
    rng = random.Random(8)
    lengths = sorted(rng.choices(range(1, 30), k=60))
    bins = np.array([(n, lengths.count(n), n * lengths.count(n)) for n in sorted(set(lengths))], float)
    cost = lambda bounds: sum(min(b for b in bounds if b >= n) - n for n in lengths)
    best = min(cost((*c, lengths[-1])) for c in itertools.combinations(sorted(set(lengths))[:-1], 2))
    assert cost(packing.best_boundaries(bins, 3)) == best


def test_batches_are_full_and_within_budget(spark):
    rng = random.Random(9)
    df = spark.createDataFrame([(i, prose(rng, rng.randint(0, 90)), "en", "x") for i in range(500)] + [(500, None, None, None)], SCHEMA)
    rows = packing.pack(df, buckets=4, budget=400).collect()
    assert len(rows) == 501 and len({(r.padded_length, r.batch, r.slot) for r in rows}) == 501
    for length in {r.padded_length for r in rows}:
        own = [r for r in rows if r.padded_length == length]
        assert all(r.n_tokens <= length for r in own)
        assert max(r.batch for r in own) == (len(own) - 1) // max(1, 400 // max(length, 1))
    assert packing.pack(df.limit(0)).count() == 0


@pytest.mark.parametrize("text, expected", [
    (None, (0, 0, 0, 0, 0)), ("", (0, 0, 0, 0, 0)), ("é# b\n\n b\n b", (4, 5, 1, 1, 0)), ("a b", (1, 3, 0, 0, 0)),
    ("1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8", (17, 17, 0, 0, 16)), ("a " * 9, (9, 9, 0, 0, 9)),
])
def test_quality_measures(text, expected):
    assert perplexity.measures(text) == expected


def test_model_is_a_distribution_and_finds_odd_text(spark):
    rng = random.Random(10)
    texts = [prose(rng, 60) for _ in range(300)] + ["".join(rng.choice("qxzjkv#|") + " " for _ in range(300)), "short", "", None]
    df = spark.createDataFrame([(i, t, None if i % 2 else "en", "x") for i, t in enumerate(texts)], SCHEMA)
    levels = perplexity.train(df)
    chances = np.exp(perplexity.log_probability(levels, np.arange(1 << 20, dtype=np.int64))).reshape(-1, 32).sum(axis=1)
    assert np.allclose(chances, 1, atol=1e-6)
    out = {r.doc_id: r.kept for r in perplexity.judge(df).collect()}
    assert all(out[i] for i in range(300)) and not any(out[i] for i in range(300, 304))


def test_scoring_rare_ngrams_holds_few_of_them_at_a_time():
    # Made-up text in which nearly every n-gram is new.
    text = "".join(map(chr, np.random.default_rng(1).integers(0x4E00, 0x9FFF, 2_000)))
    batch = pa.RecordBatch.from_arrays([pa.array(range(1_500)), pa.array([text] * 1_500)], ["text_key", "text"])
    none = np.zeros(0, np.int64)
    model = np.zeros(1 << 20), np.ones(0x110000, np.float32), np.zeros(4), none, none, none, none.astype(float)
    tracemalloc.start()
    rows = sum(b.num_rows for b in perplexity.scored(iter([batch]), model))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 1_500 * 2_001 and peak < 100_000_000


@pytest.mark.parametrize("frequent", [1 << 20, 500, 0])
def test_shuffled_letters_are_odd_in_any_script(spark, monkeypatch, frequent):
    monkeypatch.setattr(perplexity, "FREQUENT", frequent)
    rng = random.Random(12)
    words = [prose(rng, 1, "абвгдежзиклмнопрстуфхцчшыэюя") for _ in range(150)]
    texts = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(200)]
    for i in range(0, 200, 20):  # made-up gibberish of the same letters
        texts[i] = " ".join("".join(rng.sample(texts[i].replace(" ", ""), 5)) for _ in range(80))
    rows = [(i, t, "ru", "x") for i, t in enumerate([*texts, texts[1]])]
    out = {r.doc_id: r for r in perplexity.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(out) == 201 and [i for i in range(200) if not out[i].kept] == list(range(0, 200, 20))
    assert out[200].log_perplexity == pytest.approx(out[1].log_perplexity)


def test_resampling_draws_what_looks_good(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, 80) if i % 5 else prose(rng, 80, "qxzjkv"), "en", "x") for i in range(400)] + [(400, None, None, None), (401, "", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in resampling.resample(df, labels).where("kept").collect()}
    assert len([i for i in kept if i < 400 and i % 5 == 0]) <= 4 and len(kept) >= 310
    values = spark.createDataFrame([(float(v % 37),) for v in range(1000)], "v double")
    ranked = sorted((float(v % 37) for v in range(1000)), reverse=True)
    assert [resampling.kth_largest(values, "v", k) for k in (1, 28, 500, 1000)] == [ranked[k - 1] for k in (1, 28, 500, 1000)]


def test_unique_texts_stay_whatever_ids_they_share(spark):
    rng = random.Random(13)
    a, b, c = (prose(rng, 200) for _ in range(3))
    rows = [(1, a), (2, a + " more"), (2, b), (3, c), (3, c), (4, b + " more"), (4, "short"), (None, a), (5, None), (5, None)]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, first string, doc int")
    kept = shingle_join.one_of_each(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, a), (2, b), (3, c), (4, "short"), (0, a), (5, "")])


def test_columns_of_any_name_are_kept(spark):
    rng = random.Random(14)
    names = ["run", "before", "place", "rows", "text_key", "digest", "band", "of", "doc", "sampling_key"]
    rows = [(i, prose(rng, 50), "en", *(f"{n}{i}" for n in names)) for i in range(40)]
    df = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    for out in (packing.pack(df), perplexity.judge(df), resampling.resample(df, labels)):
        assert sorted(map(tuple, out.select(*(f"`{c}`" for c in df.columns)).collect())) == rows
