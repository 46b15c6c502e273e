"""Toxicity by a weighted finite-state grammar over clauses.

Words are read as classes: insult, threat, target, negation, reporting verb, other. A
cascade of small transducers rewrites a clause's class string, each reading what the
one before wrote: negation first, then reported speech, then what is aimed at a
person. The reading that remains has a weight, and a document's score combines the
weights of its matched clauses. Insult stems are learned from labelled texts in whatever
language they come, and so are the weights, starting from the ones given here.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmlake.llm.rows import add_columns, labelled_sample

# Labelled texts of each kind that stems and weights are learned from.
TOXIC_ROWS, CLEAN_ROWS = 3_000, 6_000
STEM_LENGTHS = range(4, 9)
# Log likelihood ratio by which a stem must beat chance, beyond that of trying every candidate.
EVIDENCE = 3.0
PRECISION = 0.99  # share of toxic texts among those with a stem

INSULTS = ["idiot", "moron", "stupid", "scum", "loser", "pathetic", "worthless", "imbecil", "arschloch", "dummkopf", "connard", "estúpid"]
THREATS = ["kill", "hurt", "destroy", "punish", "töten", "umbringen", "tuer", "frapper", "matar", "golpear"]
TARGETS = ["you", "your", "he", "she", "they", "du", "dich", "sie", "ihr", "tu", "toi", "vous", "tú", "te", "usted", "ellos"]
NEGATIONS = ["not", "no", "never", "isn't", "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca", "jamás"]
REPORTS = ["said", "says", "called", "claimed", "wrote", "sagte", "nannte", "dit", "appelé", "dijo", "llamó"]

# What each transducer reads, and the symbol it writes for a match. I insult, H threat,
# T target, N negation, R report; lower case: taken back; A aimed insult, X aimed threat.
TRANSDUCERS = [
    (re.compile("(?<=N)([^NIH]{0,2})I"), r"\1i"),
    (re.compile("(?<=N)([^NIH]{0,2})H"), r"\1h"),
    (re.compile("(?<=R)([^I]{0,8})I"), r"\1q"),
    (re.compile("(?<=T)([^IH]{0,3})I|I(?=[^IH]{0,3}T)"), r"\1A"),
    (re.compile("H(?=[^IH]{0,2}T)"), "X"),
]
# Chance that a clause with this reading is toxic, before any label is seen.
WEIGHTS = {"A": 0.95, "X": 0.9, "I": 0.8, "q": 0.3, "i": 0.2}
PRIOR_CLAUSES = 4  # that the given weights count for

WORD = re.compile(r"[^\W\d_][\w']*")
CLAUSE_END = re.compile(r"[.!?;:\n]")


def stems(word: str) -> list[str]:
    return [word[:n] for n in STEM_LENGTHS if n <= len(word)]


def learn_stems(sample: DataFrame) -> list[str]:
    """Word beginnings that mark toxic texts in a labelled sample, none the beginning of another."""
    def run(batches):
        counts = [Counter(), Counter()]
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                counts[label].update({s for w in set(WORD.findall((text or "").lower())) for s in stems(w)})
        every = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), pa.array([counts[1][s] for s in every], pa.int64()),
                                          pa.array([counts[0][s] for s in every], pa.int64())], ["stem", "toxic", "clean"])

    texts, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == texts:
        return []
    base = toxic / texts
    counted = sample.select("text", "label").mapInArrow(run, "stem string, toxic long, clean long") \
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = (F.col("toxic") + 0.01) / (F.col("toxic") + F.col("clean") + 0.02)
    gain = F.col("toxic") * F.log(share / base) + F.col("clean") * F.log((1 - share) / (1 - base))
    candidates = 5 * texts * 100  # distinct stems grow with the sample's words
    found = counted.where(share >= PRECISION).withColumn("gain", gain) \
        .where(F.col("gain") > math.log(candidates) + EVIDENCE).orderBy(F.desc("gain"), F.desc(F.length("stem")), "stem").collect()
    chosen: set[str] = set()
    for r in found:
        if not any(r.stem.startswith(c) or c.startswith(r.stem) for c in chosen):
            chosen.add(r.stem)
    return sorted(chosen)


def lexicon(insults: list[str]) -> tuple[ahocorasick.Automaton, dict[str, str], tuple[str, ...]]:
    """The automaton that finds insults and threats, the classes of whole words, and the insult stems."""
    insults = sorted({*insults, *INSULTS})
    cues = ahocorasick.Automaton()
    for cue in insults + THREATS:
        cues.add_word(cue, len(cue))
    cues.make_automaton()
    classes = {w: c for c, words in [("T", TARGETS), ("N", NEGATIONS), ("R", REPORTS), ("H", THREATS)] for w in words}
    return cues, classes, tuple(insults)


def readings(text: str, cues: ahocorasick.Automaton, classes: dict[str, str], insults: tuple[str, ...]) -> list[str]:
    """The reading of each insult and aimed threat in a text's clauses."""
    text, done, found = text.lower(), 0, []
    for last, width in cues.iter(text):
        start = last - width + 1
        if start < done or start and text[start - 1].isalnum():
            continue
        ended = CLAUSE_END.search(text, start)
        end = ended.start() if ended else len(text)
        begin = max(done, *(text.rfind(mark, done, start) + 1 for mark in ".!?;:\n"))
        clause = "".join("I" if w.startswith(insults) else classes.get(w, ".") for w in WORD.findall(text, begin, end))
        for pattern, written in TRANSDUCERS:
            clause = pattern.sub(written, clause)
        found += [c for c in clause if c in WEIGHTS]
        done = end
    return found


def learn_weights(sample: DataFrame, insults: list[str]) -> dict[str, float]:
    """Share of toxic texts among those with each reading, drawn to the given weights where few were seen."""
    def start():
        parts = lexicon(insults)
        return lambda text: (sorted(set(readings(text, *parts))) if text else [],)

    seen = add_columns(sample.select("text", "label"), ["text"], "readings array<string>", start) \
        .select("label", F.explode("readings").alias("reading")).groupBy("reading").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    weights = dict(WEIGHTS)
    for r in seen.collect():
        weights[r.reading] = (WEIGHTS[r.reading] * PRIOR_CLAUSES + r.toxic) / (PRIOR_CLAUSES + r.n)
    return weights


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add score, the chance from 0 to 1 that a text is toxic, learned from ``labels`` (doc_id, toxic).

    At most TOXIC_ROWS toxic and CLEAN_ROWS other labelled texts are learned from.
    A text without a matched clause, an empty or a null one scores 0.
    """
    sample = labelled_sample(docs, labels.where("toxic = 1"), "toxic", TOXIC_ROWS).unionByName(
        labelled_sample(docs, labels.where("toxic = 0"), "toxic", CLEAN_ROWS)).checkpoint()
    insults = learn_stems(sample)
    weights = learn_weights(sample, insults)

    def start():
        parts = lexicon(insults)
        return lambda text: (1.0 - math.prod(1 - weights[r] for r in readings(text, *parts)) if text else 0.0,)

    return add_columns(docs, ["text"], "score double", start)
