"""Length buckets with the least padding, and token-budget batches inside each bucket.

A batch is padded to its bucket's length, so the choice of bucket boundaries decides
how much of the training compute is spent on padding. The boundaries come from
dynamic programming over the histogram of all lengths and are optimal for it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdmlake.llm.rows import quoted, unused

BUCKETS = 16
TOKEN_BUDGET = 65_536
# Lengths up to this are told apart exactly, longer ones to one part in it.
EXACT = 2048
# Rows numbered together by one task.
RUN_ROWS = 50_000


def words(text: str = "text") -> Column:
    """Words between white space; the stand-in for tokens where no tokenizer's count is at hand."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def histogram(lengths: DataFrame, name: str) -> np.ndarray:
    """Rows (longest length, count, sum of lengths) in order of length.

    Long lengths share bins of at most 1/EXACT of their size, so the driver gets some
    thousand rows for every doubling of the longest length.
    """
    shift = F.greatest(F.floor(F.log2(F.greatest(name, F.lit(1)) / EXACT)) + 1, F.lit(0)).cast("int")
    step = F.pow(F.lit(2.0), shift)
    found = lengths.groupBy((F.ceil(F.col(name) / step) * step).alias("bin")).agg(
        F.max(name).alias("longest"), F.count("*").alias("n"), F.sum(name).alias("total")).collect()
    return np.array(sorted((r.longest, r.n, r.total) for r in found), dtype=np.float64).reshape(-1, 3)


def best_boundaries(bins: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise total padding over the histogram."""
    longest, n, total = bins.T
    count, size = np.concatenate([[0], n.cumsum()]), np.concatenate([[0], total.cumsum()])
    m = len(bins)
    cost = np.concatenate([[0.0], np.full(m, np.inf)])
    choices = []
    for _ in range(min(buckets, m)):
        after, start = np.full(m + 1, np.inf), np.zeros(m + 1, np.int64)
        for j in range(1, m + 1):
            padded = cost[:j] + longest[j - 1] * (count[j] - count[:j]) - (size[j] - size[:j])
            start[j] = padded.argmin()
            after[j] = padded[start[j]]
        choices.append(start)
        cost = after
        if cost[m] == 0:
            break
    bounds, end = [], m
    for start in reversed(choices):
        bounds.append(int(longest[end - 1]))
        end = start[end]
    return bounds[::-1]


def pack(docs: DataFrame, length: Column | None = None, buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Add n_tokens, padded_length, batch and slot to every document.

    ``length`` counts a document's tokens; by default its words. Documents of one
    ``padded_length`` fill batches of ``budget // padded_length`` rows, numbered from
    0 within the bucket; only a bucket's last batch may be short. A document
    longer than the budget has a batch to itself. Null and empty texts have length
    0 and go to the shortest bucket. An empty table gives an empty one.
    """
    sized = docs.withColumn("n_tokens", words() if length is None else F.coalesce(length, F.lit(0)).cast("long"))
    bounds = best_boundaries(histogram(sized.select("n_tokens"), "n_tokens"), buckets) or [0]
    upper = F.lit(bounds[-1])
    for bound in reversed(bounds[:-1]):
        upper = F.when(F.col("n_tokens") <= bound, bound).otherwise(upper)
    # Rows are numbered in runs, spread by id, and each run starts where the ones before it end.
    placed = sized.withColumn("padded_length", upper.cast("long"))
    run, before, place = (unused(name, placed) for name in ("run", "before", "place"))
    runs = max(1, docs.count() // RUN_ROWS)
    placed = placed.withColumn(run, F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(runs)).cast("int"))
    starts = placed.groupBy("padded_length", run).agg(F.count("*").alias("rows")).select(
        "padded_length", run, (F.sum("rows").over(Window.partitionBy("padded_length").orderBy(run)) - F.col("rows")).alias(before))
    numbered = placed.withColumn(place, F.row_number().over(Window.partitionBy("padded_length", run).orderBy("doc_id")) - 1)
    per_batch = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    at = F.col(place) + F.col(before)
    return numbered.join(starts, ["padded_length", run]).select(
        *[quoted(c) for c in docs.columns if c not in ("n_tokens", "padded_length", "batch", "slot")],
        "n_tokens", "padded_length", F.floor(at / per_batch).alias("batch"), (at % per_batch).cast("int").alias("slot"))
