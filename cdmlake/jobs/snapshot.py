"""A copy of the loaded tables fit for primary and foreign keys: one row per id, no reference that leads nowhere.

Tables are repaired in order of dependence, and each is checked against its parents as
they were written. What each repair removes is counted while the table is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cdmlake.jobs.recovery import LATEST_ORDER
from cdmlake.operators.conform import check_source, field_column, required_present
from cdmlake.plans.contracts import Contract
from cdmlake.plans.tables import LOAD_ORDER

TIME = "extracted_at"
# Optional references and the table that they lead to; one to a visit must also be to the same person's.
REFERENCES = {
    "care_site": ("location_id", "location"),
    "visit_occurrence": ("care_site_id", "care_site"),
    "condition_occurrence": ("visit_occurrence_id", "visit_occurrence"),
    "drug_exposure": ("visit_occurrence_id", "visit_occurrence"),
    "measurement": ("visit_occurrence_id", "visit_occurrence"),
}


def one_per_id(raw: DataFrame, contract: Contract) -> DataFrame:
    """The row to keep for each id of the load's rows, with ``copies``, how many the load returns.

    It is the one extracted last, where the source says so. Among equals it is the greatest by the table's columns in
    order, NULL lowest; measurements follow the order of their merged target.
    """
    check_source(raw, contract)
    time = [F.col(TIME).cast("timestamp").alias(TIME)] if TIME in raw.columns else []
    order = LATEST_ORDER if contract.table == "measurement" else [TIME] * len(time) + contract.columns
    rows = raw.select(*(field_column(raw, f) for f in contract.fields), *time).where(required_present(contract))
    best = rows.groupBy(contract.key).agg(F.count("*").alias("copies"), F.max(F.struct(*order)).alias("best"))
    return best.select(contract.key, *(F.col(f"best.{c}") for c in contract.columns if c != contract.key), "copies") \
        .select(*contract.columns, "copies")


def clean_table(rows: DataFrame, contract: Contract, target) -> tuple:
    """Write the rows whose person exists, without references to missing rows; returns the counts of what was repaired.

    Joins to a parent carry all of its key columns, so rows without a reference spread over tasks by their person.
    """
    spark, table = rows.sparkSession, contract.table
    rows = rows.withColumn("orphan", F.lit(False)).withColumn("cleared", F.lit(False))
    if table != "person" and "person_id" in contract.columns:
        persons = target.read(spark, "person").select("person_id", F.lit(True).alias("known"))
        rows = rows.join(persons, "person_id", "left").withColumn("orphan", F.col("known").isNull()).drop("known")
    if table in REFERENCES:
        column, parent = REFERENCES[table]
        keys = [column, "person_id"] if parent == "visit_occurrence" else [column]
        parents = target.read(spark, parent).select(*keys, F.lit(True).alias("known"))
        rows = rows.join(parents, keys, "left") \
            .withColumn("cleared", ~F.col("orphan") & F.col(column).isNotNull() & F.col("known").isNull()) \
            .withColumn(column, F.when(F.col("known"), F.col(column)))
    seen = Observation(f"snapshot_{table}_{uuid.uuid4().hex[:8]}")
    rows = rows.observe(seen, F.sum("copies").alias("rows_in"), F.count("*").alias("ids"),
                        F.count_if("orphan").alias("orphans"), F.count_if("cleared").alias("cleared"))
    target.append(rows.where(~F.col("orphan")).select(*contract.columns), table)
    found = {name: int(value or 0) for name, value in seen.get.items()}
    return (table, found["rows_in"], found["rows_in"] - found["ids"], found["orphans"], found["cleared"], found["ids"] - found["orphans"])


def consistent_snapshot(spark: SparkSession, sources: dict[str, DataFrame], target) -> DataFrame:
    """Write all eight tables to ``target``, which must not hold them yet, and return one row of counts per table.

    ``sources`` has the raw extract of each table. Of repeated ids one row stays. Then records of unknown persons go, and
    last a reference becomes NULL if it names no remaining row, or another person's visit.
    """
    counts = [clean_table(one_per_id(sources[c.table], c), c, target) for c in LOAD_ORDER]
    return spark.createDataFrame(counts, "table_name string, rows_in bigint, repeats_removed bigint, orphans_removed bigint, "
                                         "refs_cleared bigint, rows_out bigint")
