"""Clinical records that name no visit get the visit during which they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmlake.operators.frames import union_all
from cdmlake.operators.intervals import GROUP, chain
from cdmlake.operators.time_index import day_blocks, interval_blocks
from cdmlake.plans.tables import CONTRACTS, EVENT_DATES
from cdmlake.session import checkpoint_root

START, END = "visit_start_date", "visit_end_date"


def visit_index(visits: DataFrame) -> DataFrame:
    """For each person and block of days, the best visit that covers it and how many distinct visits do.

    Visits that start and end in a block of their own decomposition only meet its days there, so the best of a day is the best
    of its blocks, and its visits are the sum of theirs. Repeated rows of a visit are merged before they are counted.
    """
    best = F.struct(F.datediff(END, START).alias("days"), (-F.unix_date(START)).alias("latest"), "visit_occurrence_id")
    rows = visits.select("person_id", F.explode(interval_blocks(START, END)).alias("at"), best.alias("best"), F.lit(0).alias("n"))
    merged = chain(visits.where(F.col(END) >= F.col(START)), ["person_id", "visit_occurrence_id"], START, END, max_gap=1) \
        .groupBy("person_id", "visit_occurrence_id", GROUP).agg(F.min(START).alias(START), F.max(END).alias(END))
    counted = merged.select("person_id", F.explode(interval_blocks(START, END)).alias("at"),
                            F.lit(None).cast(rows.schema["best"].dataType).alias("best"), F.lit(1).alias("n"))
    return rows.unionByName(counted).groupBy("person_id", "at").agg(F.min("best").alias("best"), F.sum("n").alias("n"))


def visits_on_days(days: DataFrame, visits: DataFrame) -> DataFrame:
    """The best visit of each (person_id, event_date) that any visit covers, and how many distinct visits do.

    The best visit is the one with the fewest days, then the latest start, then the smallest id.
    """
    index = visit_index(visits).checkpoint()
    levels = sorted(r[0] for r in index.select("at.level").distinct().collect()) or [0]  # one per power of two at most
    return days.withColumn("at", F.explode(day_blocks("event_date", levels))).join(index, ["person_id", "at"]) \
        .groupBy("person_id", "event_date").agg(F.min("best").alias("best"), F.sum("n").alias("candidates")) \
        .select("person_id", "event_date", F.col("best.visit_occurrence_id").alias("found"), "candidates")


def assign_visits(tables: dict[str, DataFrame], visits: DataFrame, target) -> DataFrame:
    """Write ``tables`` to ``target`` with missing visits filled in, and return one row per record that named none.

    Records that name a visit, right or wrong, are written as they are. Each person and day is looked up once,
    however many records fall on it. Returned are table_name, record_id, person_id, event_date,
    visit_occurrence_id (NULL if no visit covers the day) and candidates, the number of visits that do.
    """
    checkpoint_root(visits.sparkSession)
    missing = {name: df.where("visit_occurrence_id is null").withColumn("event_date", F.col(EVENT_DATES[name])) for name, df in tables.items()}
    days = union_all([df.select("person_id", "event_date") for df in missing.values()]).distinct()
    found = visits_on_days(days, visits).checkpoint()
    records = []
    for name, df in tables.items():
        filled = missing[name].join(found, ["person_id", "event_date"], "left").withColumn("visit_occurrence_id", F.col("found"))
        target.append(df.where("visit_occurrence_id is not null").unionByName(filled.select(*df.columns)), name)
        records.append(filled.select(
            F.lit(name).alias("table_name"), F.col(CONTRACTS[name].key).alias("record_id"), "person_id", "event_date",
            "visit_occurrence_id", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates")))
    return union_all(records)
