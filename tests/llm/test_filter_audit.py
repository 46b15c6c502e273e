"""The filter audit against counting every document in every order."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cdmlake.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, mask int"


def failed(text: str, copy: bool) -> set[str]:
    words = re.findall(r"[^ \t-\r]+", text)
    checks = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text), "E": copy}
    return {letter for letter, fails in checks.items() if fails}


def counted(docs, labels):
    """Every part, order and step with its counts, by going through the documents."""
    first, rows, out, removals = {}, [], {}, Counter()
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, lang, *_ in docs:
        copy = doc_id is not None and doc_id > first[text or ""]
        rows.append((lang or "", failed(text or "", copy), (doc_id, 1) in labels["quality"], (doc_id, 1) in labels["toxic"]))
    for part in {r[0] for r in rows}:
        for order in itertools.permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, letter in enumerate(order, start=1):
                fail = [r for r in rows if r[0] == part and letter in r[1]]
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                out[part, "".join(order), step, letter] = [
                    len(left), len(gone), len(fail) - len(gone), sum(r[1] == {letter} for r in fail),
                    sum(r[2] for r in gone), sum(r[3] for r in gone)]
                removals[part, letter] += len(gone)
    return {key: tuple(value + [removals[key[0], key[3]]]) for key, value in out.items()}


def test_every_order_equals_going_through_the_documents(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["É", "ÀB", "C", "#x", "　"]
    texts = [" ".join(rng.choice(words[:rng.choice([20, 305])]) for _ in range(rng.choice([1, 80, 100, 140]))) for _ in range(40)]
    texts += [None, "", " \n\t", "LOUD TEXT", "a|b " * 60, "x" * 200_000]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "clash", 1) for i in range(150)]
    docs += [docs[3], docs[3], (None, texts[0], "en", None, None), (3, "another text", "en", None, None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(4, 1, 0), (None, 1, 1)]
    known = {"quality": {(i, q) for i, q, _ in labels if i is not None}, "toxic": {(i, t) for i, _, t in labels if i is not None}}
    df = spark.createDataFrame(docs, DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    def run(df):
        return filter_audit.audit(df, marks, filter_audit.text_failures(F.col("text")), "E", F.col("lang")).collect()

    out = {(r.part, r.filter_order, r.step, r.filter): tuple(r)[4:] for r in run(df)}
    assert out == counted(docs, known)
    assert run(df.limit(0)) == []


def test_many_parts_pass_the_sessions_row_limit(spark):
    spark.conf.set(filter_audit.ROW_LIMIT, 1000)
    try:
        df = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("one text").alias("text"))
        labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
        out = filter_audit.audit(df, labels, {"A": F.lit(True), "B": F.lit(None).cast("boolean")}, "C", F.col("doc_id"))
        assert out.count() == 50 * 6 * 3
        assert spark.conf.get(filter_audit.ROW_LIMIT) == "1000"
    finally:
        spark.conf.unset(filter_audit.ROW_LIMIT)
