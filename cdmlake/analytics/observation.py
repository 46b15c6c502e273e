"""Observation time: merged periods, person-time and derived periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmlake.operators.intervals import GROUP, chain

START, END = "observation_period_start_date", "observation_period_end_date"


def merged_periods(periods: DataFrame, max_gap: int = 1) -> DataFrame:
    """Each person's periods merged where they overlap or lie within ``max_gap`` days.

    Reversed periods cover nothing and are left out. Returns person_id,
    period_start, period_end and source_periods (rows merged).
    """
    ok = periods.where(F.col(END) >= F.col(START))
    chained = chain(ok, ["person_id"], START, END, max_gap, [F.count(F.lit(1)).alias("n")])
    return chained.groupBy("person_id", GROUP).agg(
        F.min(START).alias("period_start"), F.max(END).alias("period_end"),
        F.sum("n").alias("source_periods")).drop(GROUP)


def observed_years(periods: DataFrame) -> DataFrame:
    """Distinct (person_id, year) for each calendar year a period touches."""
    ok = periods.where(F.col(END) >= F.col(START))
    return ok.select("person_id", F.explode(F.sequence(F.year(START), F.year(END))).alias("year")).distinct()


def observed_persons_by_year(periods: DataFrame) -> DataFrame:
    """Persons under observation on at least one day of each calendar year."""
    return observed_years(periods).groupBy("year").agg(F.count(F.lit(1)).alias("observed_persons"))


def observed_person_days_by_year(periods: DataFrame) -> DataFrame:
    """Persons and person-days under observation per calendar year.

    Periods are merged first, so overlapping or repeated periods count each
    day once; each merged period is then split at year boundaries.
    """
    merged = merged_periods(periods)
    per_year = merged.select(
        "person_id", "period_start", "period_end",
        F.explode(F.sequence(F.year("period_start"), F.year("period_end"))).alias("year"))
    lo = F.greatest(F.col("period_start"), F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    hi = F.least(F.col("period_end"), F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    return per_year.groupBy("year").agg(
        F.countDistinct("person_id").alias("persons"),
        F.sum(F.datediff(hi, lo) + 1).cast("bigint").alias("person_days"))


def derive_observation_periods(event_days: DataFrame, max_gap: int = 365) -> DataFrame:
    """Periods built from event dates, split where records pause over ``max_gap`` days.

    ``event_days`` has person_id and day; repeats are combined first, so a
    person contributes at most one row per calendar day to the sweep.
    """
    days = event_days.where(F.col("day").isNotNull()).select(
        "person_id", F.col("day").alias("start"), F.col("day").alias("end"))
    chained = chain(days, ["person_id"], "start", "end", max_gap)
    return chained.groupBy("person_id", GROUP).agg(
        F.min("start").alias("period_start"), F.max("start").alias("period_end"),
        F.count(F.lit(1)).alias("event_days")).drop(GROUP)
