"""What each of several filters removes, in every order in which they could be applied.

Documents are first counted by the set of filters that they fail (their mask), so
the orders are enumerated over at most 2 ** filters cells of a part and never over
documents. A recursive query then extends every sequence of filters by each one that
it has not used yet, and works out that step's counts from the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmlake.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# Applied and failed filters are bits of an integer. A step removes the cells that fail its filter and none before it.
ORDERS_SQL = """
WITH RECURSIVE walk (part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS ARRAY<STRUCT<step: INT, filter: STRING, kept: BIGINT, removed: BIGINT,
         redundant: BIGINT, unique_fails: BIGINT, good_lost: BIGINT, toxic_lost: BIGINT>>)
  FROM {cells}
  UNION ALL
  SELECT walk.part, concat(filter_order, letter), applied | bit, array_append(steps, named_struct(
         'step', size(steps) + 1,
         'filter', letter,
         'kept', aggregate(cells, 0L, (n, c) -> n + if(c.mask & (applied | bit) = 0, c.rows, 0L)),
         'removed', aggregate(cells, 0L, (n, c) -> n + if(c.mask & (applied | bit) = bit, c.rows, 0L)),
         'redundant', aggregate(cells, 0L, (n, c) -> n + if(c.mask & bit != 0 AND c.mask & applied != 0, c.rows, 0L)),
         'unique_fails', aggregate(cells, 0L, (n, c) -> n + if(c.mask = bit, c.rows, 0L)),
         'good_lost', aggregate(cells, 0L, (n, c) -> n + if(c.mask & (applied | bit) = bit, c.good, 0L)),
         'toxic_lost', aggregate(cells, 0L, (n, c) -> n + if(c.mask & (applied | bit) = bit, c.toxic, 0L))))
  FROM (SELECT *, shiftleft(1, at) AS bit FROM walk LATERAL VIEW posexplode(split({letters}, '')) AS at, letter) AS walk
       JOIN {cells} AS counted ON counted.part = walk.part AND applied & bit = 0
)
SELECT part, filter_order, steps FROM walk WHERE length(filter_order) = length({letters})
"""


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions that look at one text: A short, B repetitive, C mostly capitals, D holds symbols. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], copies: str, part: Column) -> DataFrame:
    """One row per part, order of all filters and step, with what that step removes from the part.

    ``failures`` maps one letter to the condition under which a document fails that
    filter; a null condition passes. The filter ``copies`` is added to them: it fails a document whose whole text
    equals that of a smaller doc_id anywhere in the table, whether or not other filters remove that one. Null and
    empty texts are equal. Rows that share the smallest doc_id, and rows without one, pass it. ``labels`` tells good
    (quality 1) and toxic (toxic 1) documents by doc_id; repeated labels count if any says so. ``part`` is the group
    that a document is counted in; null is the empty string.

    Columns: part, filter_order, step (from 1), filter, and counts of documents: kept after the step, removed by it,
    redundant (fail its filter but were gone already), unique_fails (fail no other filter), good_lost and toxic_lost
    among the removed, and shapley, its filter's removals summed over all orders. An empty table has no parts.
    """
    checkpoint_root(docs.sparkSession)
    letters = [*failures, copies]
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    rows = docs.select("doc_id", F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")).checkpoint()
    # Joined by doc_id, not by text: a text with a third of all copies is no hot key here.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.collect_list("digest").alias("first"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    is_first = F.col("doc_id").isNull() | F.coalesce(F.array_contains("first", F.col("digest")), F.lit(False))
    cells = rows.join(first, "doc_id", "left").join(known, "doc_id", "left") \
        .groupBy("part", (F.col("mask") + F.when(is_first, 0).otherwise(1 << len(failures))).alias("mask")) \
        .agg(F.count("*").alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")) \
        .groupBy("part").agg(F.collect_list(F.struct("mask", "rows", "good", "toxic")).alias("cells")).checkpoint()
    orders = enumerate_orders(cells, "".join(letters))
    removals = F.expr("sum(removed) OVER (PARTITION BY part, filter)")
    return orders.select("part", "filter_order", F.inline("steps")).withColumn("shapley", removals)


def enumerate_orders(cells: DataFrame, letters: str) -> DataFrame:
    """Every order of the filters with its steps, for each part in ``cells``. A filter's letter stands at its bit.

    Spark stops a recursive query at a number of rows that the session sets. The rows needed here are
    known, so the limit is raised to them while the query runs.
    """
    spark = cells.sparkSession
    sequences, ways = 1, 1
    for left in range(len(letters), 0, -1):
        ways *= left
        sequences += ways
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, max(int(before), cells.count() * sequences + 1) if int(before) >= 0 else before)
    try:
        return spark.sql(ORDERS_SQL, cells=cells, letters=letters).checkpoint()
    finally:
        spark.conf.set(ROW_LIMIT, before)
