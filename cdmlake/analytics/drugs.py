"""Drug exposures: utilization, eras and concurrent use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmlake.operators.intervals import GROUP, chain, newly_covered_days

START, END = "drug_exposure_start_date", "drug_exposure_end_date"


def covered_end() -> F.Column:
    """Last covered day: the end date, or the start day alone when the end is before it."""
    return F.when(F.col(END) >= F.col(START), F.col(END)).otherwise(F.col(START))


def drug_utilization_by_concept(drugs: DataFrame) -> DataFrame:
    """Records, persons and exposure days per drug concept."""
    ok = F.col(END) >= F.col(START)
    days = F.when(ok, F.datediff(END, START) + 1)
    return drugs.groupBy("drug_concept_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("person_id").alias("persons"),
        F.coalesce(F.sum(days), F.lit(0)).cast("bigint").alias("exposure_days"),
        F.avg(days).alias("mean_days"),
        F.count_if(~ok).alias("reversed_records"),
    )


def drug_era(drugs: DataFrame, max_gap: int = 30) -> DataFrame:
    """Eras of continuous exposure to one concept per person, bridging gaps up to ``max_gap`` days.

    gap_days counts the era's days that no record covers.
    """
    spans = drugs.select("person_id", "drug_concept_id", F.col(START).alias("start"), covered_end().alias("end"))
    chained = chain(spans, ["person_id", "drug_concept_id"], "start", "end", max_gap,
                    [F.count(F.lit(1)).alias("n")])
    eras = chained.withColumn("new_days", newly_covered_days("start", "end")).groupBy(
        "person_id", "drug_concept_id", GROUP).agg(
        F.min("start").alias("drug_era_start_date"), F.max("end").alias("drug_era_end_date"),
        F.sum("n").alias("drug_exposure_count"), F.sum("new_days").alias("covered"))
    length = F.datediff("drug_era_end_date", "drug_era_start_date") + 1
    return eras.select("person_id", "drug_concept_id", "drug_era_start_date", "drug_era_end_date",
                       "drug_exposure_count", (length - F.col("covered")).cast("int").alias("gap_days"))


def concurrent_drugs_per_person(drugs: DataFrame) -> DataFrame:
    """Per person, the most distinct drug concepts covering one day, and the first such day.

    Each concept's records are merged into disjoint spans first (so repeats of
    a concept count once); spans become +1/-1 events, combined per
    (person, day), and a running sum over the person's event days gives the
    number of concepts in use on each day.
    """
    spans = drugs.select("person_id", "drug_concept_id", F.col(START).alias("start"), covered_end().alias("end"))
    chained = chain(spans, ["person_id", "drug_concept_id"], "start", "end", 0)
    merged = chained.groupBy("person_id", "drug_concept_id", GROUP).agg(
        F.min("start").alias("s"), F.max("end").alias("e"))
    events = merged.select("person_id", F.col("s").alias("day"), F.lit(1).alias("delta")).unionByName(
        merged.select("person_id", F.date_add("e", 1).alias("day"), F.lit(-1).alias("delta")))
    per_day = events.groupBy("person_id", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("person_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.withColumn("active", F.sum("delta").over(w))
    # Greatest count first, then the earliest day (largest negated day number).
    best = running.groupBy("person_id").agg(
        F.max(F.struct(F.col("active"), (-F.unix_date("day")).alias("neg_day"))).alias("b"))
    return best.select("person_id", F.col("b.active").cast("bigint").alias("max_concurrent"),
                       F.date_from_unix_date(-F.col("b.neg_day")).alias("first_day"))


def drug_condition_safety_signals(drugs: DataFrame, conditions: DataFrame, days: int = 30) -> DataFrame:
    """How much more often a condition starts within ``days`` after a drug than after other drugs.

    A report is a person, a drug and a condition whose first diagnosis comes 1 to
    ``days`` days after a start of the drug. prr is the proportional reporting ratio
    and prr_lower its lower 95% bound; both are NULL where no other drug has reports of the condition.
    """
    # Dates meet by periods of ``days``, so a person with many records is not compared record by record.
    period = lambda date: F.floor(F.unix_date(date) / days)
    onsets = conditions.groupBy("person_id", "condition_concept_id").agg(F.min("condition_start_date").alias("onset")) \
        .withColumn("period", period("onset"))
    starts = drugs.select("person_id", "drug_concept_id", F.col(START).alias("start")).distinct() \
        .withColumn("period", F.explode(F.array(period("start"), period("start") + 1)))
    reports = onsets.join(starts, ["person_id", "period"]).where(F.datediff("onset", "start").between(1, days)) \
        .select("person_id", "drug_concept_id", "condition_concept_id").distinct()
    pairs = reports.groupBy("drug_concept_id", "condition_concept_id").agg(F.count("*").alias("reports"))
    counted = pairs.withColumns({
        "drug_reports": F.sum("reports").over(Window.partitionBy("drug_concept_id")),
        "condition_reports": F.sum("reports").over(Window.partitionBy("condition_concept_id")),
        "all_reports": pairs.agg(F.sum("reports")).scalar(),
    })
    a, d = F.col("reports"), F.col("drug_reports")
    others, other_reports = F.col("condition_reports") - a, F.col("all_reports") - d
    prr = (a / d) / (others / other_reports)
    spread = F.sqrt(1 / a - 1 / d + 1 / others - 1 / other_reports)
    return counted.withColumns({
        "prr": F.when(others > 0, prr),
        "prr_lower": F.when(others > 0, F.exp(F.log(prr) - 1.96 * spread)),
    }).drop("all_reports")
