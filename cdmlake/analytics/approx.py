"""Bounded-memory estimates: distinct persons, length-of-stay quantiles, frequent concepts.

* Distinct persons use Spark's HyperLogLog++ (``approx_count_distinct``) with
  1% relative standard error; small groups are counted exactly by its sparse
  encoding.
* Quantiles use Spark's ``percentile_approx`` with accuracy 10 000, whose
  rank error is at most 1/10 000 of the group, and returns values that occur.
* Frequent concepts use Spark's mergeable sketch of frequent items (``approx_top_k``),
  which tracks a fixed number of items. Its estimates are never below the truth.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_persons_per_concept(measurements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct persons per measurement concept."""
    return measurements.groupBy("measurement_concept_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("person_id", rsd).alias("persons_estimate"))


def approx_visit_length_quantiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile length of stay per visit concept (non-reversed rows)."""
    length = F.datediff("visit_end_date", "visit_start_date")
    ok = visits.where(F.col("visit_end_date") >= F.col("visit_start_date")).withColumn("len", length)
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return ok.groupBy("visit_concept_id").agg(F.count(F.lit(1)).alias("visits"), q.alias("q")).select(
        "visit_concept_id", "visits", F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def frequent_items(df: DataFrame, item: str, min_share: float = 0.01, k: int = 2000) -> DataFrame:
    """Items making up at least ``min_share`` of rows, with estimated counts, from one pass.

    Every item at or above ``min_share`` is listed; no item below
    ``min_share - 1/(k+1)`` is; estimates are at most N/(k+1) above the truth.
    """
    tracked = math.ceil(3.5 * (k + 1))  # the sketch errs by 3.5 / tracked at most
    found = df.agg(F.count("*").alias("rows"), F.expr(f"approx_top_k(`{item}`, {tracked}, {tracked})").alias("top"))
    return found.select("rows", F.inline("top")).where(F.col("item").isNotNull() & (F.col("count") >= min_share * F.col("rows"))) \
        .select(F.col("item").alias(item), F.col("count").alias("rows_estimate"))


def approx_top_measurement_concepts(measurements: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Measurement concepts with at least ``min_share`` of all results, with estimated counts."""
    out = frequent_items(measurements, "measurement_concept_id", min_share)
    return out.select(F.col("measurement_concept_id").cast("int").alias("measurement_concept_id"),
                      "rows_estimate")


def sample_persons(measurements: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All rows of a repeatable random sample of persons.

    A person is chosen when a 64-bit hash of (seed, person_id), mapped to
    [0, 1), is below ``fraction``: independent per person, the same for the
    same seed, and a plain filter - no shuffle, no per-person grouping, so a
    person with many rows costs nothing extra.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("person_id")), F.lit(1 << 53)) / F.lit(float(1 << 53)))
    return measurements.where(u < fraction)
