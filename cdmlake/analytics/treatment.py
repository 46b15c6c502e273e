"""How treatments run: which drugs follow a diagnosis, and how long persons stay on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmlake.analytics.drugs import START, drug_era
from cdmlake.analytics.observation import merged_periods


def treatment_pathways(conditions: DataFrame, drugs: DataFrame, periods: DataFrame, days: int = 365) -> DataFrame:
    """The orders in which drugs are started within ``days`` after a first diagnosis, and how many persons follow each.

    Persons count who are observed without a pause from that diagnosis to the last of these days. A pathway names
    each drug at its first start: '+' joins drugs of one day, '>' separates days, and '' stands for no drug.
    """
    first = conditions.groupBy("person_id", "condition_concept_id").agg(F.min("condition_start_date").alias("index_date"))
    followed = first.join(merged_periods(periods), "person_id").where(
        (F.col("period_start") <= F.col("index_date")) & (F.col("period_end") >= F.date_add("index_date", days))) \
        .select("person_id", "condition_concept_id", "index_date")
    # Dates meet by stretches of ``days`` + 1, so a person with many records is not compared record by record.
    stretch = lambda date: F.floor(F.unix_date(date) / (days + 1))
    indexes = followed.select("person_id", "index_date").distinct() \
        .withColumn("stretch", F.explode(F.array(stretch("index_date"), stretch("index_date") + 1)))
    starts = drugs.select("person_id", "drug_concept_id", F.col(START).alias("start")).distinct().withColumn("stretch", stretch("start"))
    taken = indexes.join(starts, ["person_id", "stretch"]).where(F.datediff("start", "index_date").between(0, days)) \
        .groupBy("person_id", "index_date", "drug_concept_id").agg(F.min("start").alias("start"))
    by_day = taken.groupBy("person_id", "index_date", "start").agg(
        F.array_join(F.array_sort(F.collect_list("drug_concept_id")).cast("array<string>"), "+").alias("drugs"))
    pathways = by_day.groupBy("person_id", "index_date").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("start", "drugs")))["drugs"], ">").alias("pathway"))
    counted = followed.join(pathways, ["person_id", "index_date"], "left") \
        .groupBy("condition_concept_id", F.coalesce("pathway", F.lit("")).alias("pathway")).agg(F.count("*").alias("persons"))
    everyone = followed.groupBy("condition_concept_id").agg(F.count("*").alias("everyone"))
    return counted.join(everyone, "condition_concept_id").select(
        "condition_concept_id", "pathway", "persons", (F.col("persons") / F.col("everyone")).alias("share"))


def drug_persistence_curves(drugs: DataFrame, periods: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of new users still on each drug after each day on which someone stops.

    A person's first era of a drug counts if its start is observed. Who is still on the drug when
    their observation ends leaves without having stopped.
    """
    eras = drug_era(drugs).groupBy("person_id", "drug_concept_id").agg(
        F.min("drug_era_start_date").alias("start"), F.min_by("drug_era_end_date", "drug_era_start_date").alias("end"))
    users = eras.join(merged_periods(periods), "person_id").where(F.col("start").between(F.col("period_start"), F.col("period_end")))
    per_day = users.groupBy("drug_concept_id", (F.datediff(F.least("end", "period_end"), "start") + 1).alias("day")).agg(
        F.count("*").alias("users"), F.count_if(F.col("end") < F.col("period_end")).alias("stopped"))
    # One row per drug and day at most, so a window holds no more rows than the calendar has days.
    of_drug = Window.partitionBy("drug_concept_id")
    later = of_drug.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = of_drug.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per_day.withColumn("at_risk", F.sum("users").over(later)).where("stopped > 0")
    return at_risk.select("drug_concept_id", "day", "at_risk", "stopped",
                          F.product(1 - F.col("stopped") / F.col("at_risk")).over(earlier).alias("still_on"))
