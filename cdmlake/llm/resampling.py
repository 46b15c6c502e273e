"""Quality classifier by importance resampling.

Two bag-of-n-grams models over hashed buckets, one of text known to be good and one
of all raw text, give each document a log importance weight: how much likelier the
good model makes it. Gumbel noise added to the weights turns a plain top-k into a
draw without replacement in proportion to the weights.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmlake.llm.rows import add_columns, labelled_sample

BUCKETS = 1 << 16
TARGET_ROWS = 20_000  # labelled rows that the target model may be fitted on
# A longer text weighs as much as one of this many n-grams, so length does not decide the draw.
FULL_LENGTH = 200
SHRINKAGE = 3.0  # n-grams of evidence that both models share in each bucket


def buckets(text: str | None) -> np.ndarray:
    """Hashed words and word pairs of a text; none for a null or blank text."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    ids = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pairs = ids[:-1] * np.uint32(0x9E3779B1) ^ ids[1:]
    return np.concatenate([ids, (pairs * np.uint32(0x85EBCA6B)) >> np.uint32(3)]) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; BUCKETS numbers reach the driver."""
    def run(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            waiting = [buckets(t) for t in batch.column(0).to_pylist()]
            if waiting:
                total += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit.astype(np.int32)), pa.array(total[hit])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return counts


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of each bucket's target share over its raw share, near 0 where little was seen.

    Raw counts are scaled to the size of the target text first, so a bucket that
    is rare at that size says nothing, however large the corpus.
    """
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + SHRINKAGE) / (expected + SHRINKAGE))


def weigh(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Add log_weight: log chance of the text under ``target`` texts less that under all of ``docs``.

    Of a text of more than FULL_LENGTH n-grams, that many average ones count. A
    text without words weighs 0.
    """
    ratio = docs.sparkSession.sparkContext.broadcast(log_ratio(bucket_counts(target), bucket_counts(docs)))

    def row(text):
        own = buckets(text)
        return (float(ratio.value[own].sum() * min(1.0, FULL_LENGTH / max(len(own), 1))),)

    return add_columns(docs, ["text"], "log_weight double", lambda: row)


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends only on the key and the seed."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, name: str, k: int) -> float:
    """The k-th largest value of a column, found by counting ever finer bins.

    No task sorts the column and the driver sees only bin counts.
    """
    low, high = values.agg(F.min(name), F.max(name)).first()
    bins = 4096
    while k > 0 and low is not None and low < high:
        step = (high - low) / bins
        at = F.least(F.floor((F.col(name) - low) / step), F.lit(bins - 1))
        counted = {r.at: r for r in values.where(F.col(name).between(low, high)).groupBy(at.alias("at")).agg(
            F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).collect()}
        for i in sorted(counted, reverse=True):
            if k <= counted[i].n:
                break
            k -= counted[i].n
        if (counted[i].low, counted[i].high) == (low, high):
            break
        low, high = counted[i].low, counted[i].high
    return low


def resample(docs: DataFrame, labels: DataFrame, seed: int = 7, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Add log_weight and kept: a draw of as many documents as the labels say are good.

    ``labels`` holds doc_id and quality (1: good). The target model is fitted on the
    good ones among at most ``target_rows`` labelled documents; their share among
    these is the share of ``docs`` that is drawn. Documents with equal keys at the
    threshold are all kept, and so is everything when no label says otherwise.
    """
    sample = labelled_sample(docs, labels, "quality", target_rows)
    seen, good = sample.agg(F.count("*"), F.sum("label")).first()
    if not good:
        return add_columns(docs, [], "log_weight double, kept boolean", lambda: lambda: (0.0, True))
    weighed = weigh(docs, sample.where("label = 1"))
    key = F.col("log_weight") + gumbel(F.col("doc_id"), seed)
    keys = weighed.select(key.alias("sampling_key")).checkpoint()
    threshold = kth_largest(keys, "sampling_key", round(keys.count() * good / seen))
    return weighed.withColumn("kept", key >= F.lit(threshold))
