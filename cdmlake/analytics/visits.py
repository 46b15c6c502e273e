"""Encounters: site activity, lengths of stay, readmissions and merged stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmlake.operators.intervals import GROUP, chain
from cdmlake.operators.joins import broadcast_if_small

INPATIENT = 4003


def visits_per_care_site_month(visits: DataFrame) -> DataFrame:
    """Visits, distinct visits, persons and inpatient visits per care site and month."""
    return visits.groupBy("care_site_id", F.trunc("visit_start_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("visit_occurrence_id").alias("distinct_visits"),
        F.countDistinct("person_id").alias("persons"),
        F.count_if(F.col("visit_concept_id") == INPATIENT).alias("inpatient_visits"),
    )


def visit_length_stats(visits: DataFrame) -> DataFrame:
    """Length-of-stay statistics per visit concept over distinct visit rows."""
    length = F.datediff("visit_end_date", "visit_start_date")
    ok = length >= 0
    return visits.distinct().groupBy("visit_concept_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(length < 0).alias("reversed"),
        F.avg(F.when(ok, length)).alias("mean_days"),
        F.max(F.when(ok, length)).cast("int").alias("max_days"),
        F.coalesce(F.sum(F.when(ok, length)), F.lit(0)).cast("bigint").alias("total_days"),
        F.count_if(length == 0).alias("same_day"),
    )


def visits_by_state(visits: DataFrame, care_sites: DataFrame, locations: DataFrame) -> DataFrame:
    """Visits, persons and care sites per state of the visit's care site.

    The (care site, state) pairs are a dimension: counted, then broadcast, so
    the visits are never shuffled by care site and the hot site stays spread.
    """
    site_states = (
        care_sites.where(F.col("location_id").isNotNull()).select("care_site_id", "location_id")
        .join(locations.where(F.col("state").isNotNull()).select("location_id", "state"), "location_id")
        .select("care_site_id", "state").distinct()
    )
    tagged = visits.select("care_site_id", "person_id").join(
        broadcast_if_small(site_states), "care_site_id", "left")
    return tagged.groupBy("state").agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("person_id").alias("persons"),
        F.countDistinct("care_site_id").alias("care_sites"),
    )


def readmission_30d(visits: DataFrame, window_days: int = 30) -> DataFrame:
    """Share of inpatient stays followed by another inpatient admission within the window.

    For each stay end, the next admission strictly after it is found with a
    running minimum over a person's distinct start and end days, walked from
    the latest day back; each person then holds at most two rows per calendar
    day, and no stay is paired with every other stay.
    """
    stays = visits.where((F.col("visit_concept_id") == INPATIENT)
                         & (F.col("visit_end_date") >= F.col("visit_start_date"))).select(
        "visit_occurrence_id", "person_id", "visit_start_date", "visit_end_date").distinct()
    starts = stays.select("person_id", F.col("visit_start_date").alias("day"), F.lit(0).alias("is_end"))
    ends = stays.select("person_id", F.col("visit_end_date").alias("day"), F.lit(1).alias("is_end"))
    days = starts.unionByName(ends).distinct()
    # Latest day first; on a tie the end comes before the start, so a start on
    # the end day itself is not "after" the end.
    w = Window.partitionBy("person_id").orderBy(F.col("day").desc(), F.col("is_end").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    next_start = F.min(F.when(F.col("is_end") == 0, F.col("day"))).over(w)
    flags = days.withColumn("next_start", next_start).where(F.col("is_end") == 1).select(
        "person_id", F.col("day").alias("visit_end_date"),
        (F.col("next_start").isNotNull()
         & (F.datediff("next_start", "visit_end_date") <= window_days)).alias("readmitted"))
    return stays.join(flags, ["person_id", "visit_end_date"]).groupBy(
        F.year("visit_end_date").alias("year")).agg(
        F.count(F.lit(1)).alias("stays"), F.count_if("readmitted").alias("readmitted")
    ).withColumn("rate", F.col("readmitted") / F.col("stays"))


def time_between_visits(visits: DataFrame) -> DataFrame:
    """Per person: distinct visit days, first and last, largest and mean gap."""
    days = visits.select("person_id", F.col("visit_start_date").alias("day")).distinct()
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("person_id").orderBy("day")))
    per = days.withColumn("gap", gap).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.min("day").alias("first_visit"),
        F.max("day").alias("last_visit"),
        F.max("gap").cast("int").alias("max_gap_days"))
    return per.withColumn(
        "mean_gap_days",
        F.when(F.col("visit_days") > 1,
               F.datediff("last_visit", "first_visit") / (F.col("visit_days") - 1)))


def merge_overlapping_visits(visits: DataFrame) -> DataFrame:
    """Merge each person's overlapping or next-day visits into continuous stays."""
    ok = visits.where(F.col("visit_end_date") >= F.col("visit_start_date"))
    chained = chain(ok, ["person_id"], "visit_start_date", "visit_end_date", max_gap=1)
    stays = chained.groupBy("person_id", GROUP).agg(
        F.min("visit_start_date").alias("stay_start"), F.max("visit_end_date").alias("stay_end"))
    counts = ok.select("person_id", "visit_start_date", "visit_occurrence_id").join(
        chained.select("person_id", "visit_start_date", GROUP), ["person_id", "visit_start_date"]
    ).groupBy("person_id", GROUP).agg(
        F.countDistinct("visit_occurrence_id").alias("visits"), F.count(F.lit(1)).alias("rows"))
    return stays.join(counts, ["person_id", GROUP]).select(
        "person_id", "stay_start", "stay_end", "visits", "rows")


def visit_activity_summary(visits: DataFrame, conditions: DataFrame, drugs: DataFrame,
                           measurements: DataFrame) -> DataFrame:
    """Per visit id: its rows and the diagnoses, drug records and measurements naming it.

    The four tables are stacked into one narrow frame and aggregated once by
    visit id; map-side combining absorbs a visit that carries many records.
    """
    def part(df, v, c, d, m):
        return df.where(F.col("visit_occurrence_id").isNotNull()).select(
            "visit_occurrence_id", F.lit(v).alias("visit_rows"), F.lit(c).alias("conditions"),
            F.lit(d).alias("drugs"), F.lit(m).alias("measurements"))

    stacked = (part(visits, 1, 0, 0, 0).unionByName(part(conditions, 0, 1, 0, 0))
               .unionByName(part(drugs, 0, 0, 1, 0)).unionByName(part(measurements, 0, 0, 0, 1)))
    cols = ["visit_rows", "conditions", "drugs", "measurements"]
    return stacked.groupBy("visit_occurrence_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols]).where(F.col("visit_rows") > 0)
