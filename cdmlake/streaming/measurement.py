"""Measurements arriving as a stream of extract files.

All jobs read new Parquet files from a folder with Structured Streaming and
keep a checkpoint, so a stopped job resumes where it left off. Output is
written exactly once per micro-batch: each batch's data lands in a fresh
attempt folder and is committed by a small marker that records the batch id
(:class:`BatchLedger`). A batch replayed after a crash finds its marker and is
skipped, or - if it never committed - is written again to a new attempt.

* :func:`stream_load_measurement` - conform each batch and append the kept
  rows, with a per-batch audit.
* :func:`stream_measurement_versions` - per measurement id, rows, distinct
  versions and first/last extract time, from a table of versions kept across batches.
* :func:`stream_daily_measurement_counts` - rows and distinct persons per
  (date, concept), late rows included, refreshed after every batch.
* :func:`stream_late_rows_watermark` - daily counts that stop waiting for
  rows older than a watermark and set those rows aside.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmlake.jobs.markers import Markers
from cdmlake.jobs.parted import PartedTable
from cdmlake.jobs.recovery import conformed_with_extract_time
from cdmlake.operators.conform import KEPT, check_source, flag_kept
from cdmlake.plans.tables import MEASUREMENT

MARKER_SCHEMA = "batch_id long, path string, rows_read long, rows_kept long, max_event_date date"


class BatchLedger:
    """Per-batch output folders committed by markers, for exactly-once foreachBatch sinks."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._markers = Markers(spark, f"{self.root}/_batches", MARKER_SCHEMA)

    def is_committed(self, batch_id: int) -> bool:
        return self._markers.written(f"batch-{batch_id:012d}")

    def new_attempt(self, batch_id: int) -> str:
        return f"{self.root}/data/batch-{batch_id:012d}/attempt-{uuid.uuid4().hex}"

    def commit(self, batch_id: int, path: str | None, rows_read: int = 0, rows_kept: int = 0,
               max_event_date=None) -> None:
        self._markers.write(f"batch-{batch_id:012d}", batch_id, path, rows_read, rows_kept, max_event_date)

    def markers(self) -> DataFrame:
        return self._markers.read()

    def newest(self) -> int:
        """The last committed batch; -1 before the first."""
        last = self.markers().agg(F.max("batch_id")).first()[0]
        return -1 if last is None else last

    def paths(self, only: list[int] | None = None) -> list[str]:
        markers = self.markers().where(F.col("path").isNotNull())
        if only is not None:
            markers = markers.where(F.col("batch_id").isin(only))
        return [r["path"] for r in markers.orderBy("batch_id").select("path").collect()]

    def read(self, schema: T.StructType | str, only: list[int] | None = None) -> DataFrame:
        """The rows of all committed batches, or of some."""
        paths = self.paths(only)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def measurement_stream(spark: SparkSession, folder: str, schema: T.StructType,
                       files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of raw measurements under ``folder``, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_load_measurement(spark: SparkSession, folder: str, schema: T.StructType, target_root: str,
                            checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Conform arriving measurement files and append kept rows, once per batch.

    Runs until the files present have been processed, then returns the target.
    Start it again with the same ``target_root`` and ``checkpoint`` to pick up
    files that arrived since; a stop at any point loses or repeats nothing.
    """
    ledger = BatchLedger(spark, target_root)
    probe = spark.createDataFrame([], schema)
    check_source(probe, MEASUREMENT)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        obs = Observation(f"stream_audit_{batch_id}_{uuid.uuid4().hex[:6]}")
        observed = flag_kept(batch, MEASUREMENT).observe(
            obs, F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col(KEPT)).alias("rows_kept"))
        attempt = ledger.new_attempt(batch_id)
        observed.where(F.col(KEPT)).drop(KEPT).write.mode("errorifexists").parquet(attempt)
        m = obs.get
        ledger.commit(batch_id, attempt, int(m.get("rows_read") or 0), int(m.get("rows_kept") or 0))

    _run(measurement_stream(spark, folder, schema, files_per_batch).writeStream.foreachBatch(write_batch),
         checkpoint)
    return ledger.read(MEASUREMENT.output_schema())


def batch_audits(spark: SparkSession, target_root: str) -> DataFrame:
    """Rows read, kept and dropped per committed batch of a streaming load."""
    return BatchLedger(spark, target_root).markers().select(
        "batch_id", "rows_read", "rows_kept", (F.col("rows_read") - F.col("rows_kept")).alias("rows_dropped"))


MERGED_FOLDERS = 8  # of versions, that become one


def batches_merged(batch_id: int) -> int:
    """How many batches, this one last, the versions written with it cover: 1, every 8th time 8, every 64th 64, and so on."""
    covered = 1
    while (batch_id + 1) % (covered * MERGED_FOLDERS) == 0:
        covered *= MERGED_FOLDERS
    return covered


def covering(first: int, last: int) -> list[int]:
    """The batches whose folders together hold the versions of batches ``first`` to ``last``."""
    found = []
    while last >= first:
        found.append(last)
        last -= batches_merged(last)
    return found


def stream_measurement_versions(spark: SparkSession, folder: str, schema: T.StructType, target_root: str,
                                checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Per measurement id: rows, distinct versions and first/last extract time over a stream.

    The state of an id is its distinct versions, each with its number of rows. It is kept in
    files, so it need not fit in memory. A batch writes the versions that it brings; every eighth
    also merges the folders before it, so few are read however many batches there were, and
    a version is rewritten only a few times.
    """
    ledger = BatchLedger(spark, target_root)
    check_source(spark.createDataFrame([], schema), MEASUREMENT)
    columns = [*MEASUREMENT.columns, "extracted_at"]
    state = T.StructType([*MEASUREMENT.output_schema(), T.StructField("extracted_at", T.TimestampType()), T.StructField("n", T.LongType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        versions = conformed_with_extract_time(batch).withColumn("n", F.lit(1).cast("long"))
        earlier = covering(batch_id - batches_merged(batch_id) + 1, batch_id - 1)
        if earlier:
            versions = versions.unionByName(ledger.read(state, earlier))
        attempt = ledger.new_attempt(batch_id)
        versions.groupBy(*columns).agg(F.sum("n").alias("n")).write.mode("errorifexists").parquet(attempt)
        ledger.commit(batch_id, attempt)

    _run(measurement_stream(spark, folder, schema, files_per_batch).writeStream.foreachBatch(write_batch), checkpoint)
    # Dealt by id once, the rows serve both groupings.
    return ledger.read(state, covering(0, ledger.newest())).repartition("measurement_id") \
        .groupBy(*columns).agg(F.sum("n").alias("n")) \
        .groupBy("measurement_id").agg(F.sum("n").alias("rows"), F.count("*").alias("versions"),
                                       F.min("extracted_at").alias("first_extracted_at"), F.max("extracted_at").alias("last_extracted_at"))


PER_PERSON_SCHEMA = "measurement_date date, measurement_concept_id int, person_id int, n bigint"
COUNTS_SCHEMA = "measurement_date date, measurement_concept_id int, rows bigint, persons bigint"


def stream_daily_measurement_counts(spark: SparkSession, folder: str, schema: T.StructType, target_root: str,
                                    checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows and distinct persons per (measurement date, concept), updated after every batch.

    The target keeps one table of rows per (date, concept, person) and one of the counts, both in
    parts of a month. A batch adds its rows to the months that it touches and counts those anew. Late
    rows simply touch older months, and no work grows with the number of earlier batches.
    """
    per_person = PartedTable(spark, f"{target_root}/per_person", PER_PERSON_SCHEMA, "month")
    counts = PartedTable(spark, f"{target_root}/counts", COUNTS_SCHEMA, "month")
    check_source(spark.createDataFrame([], schema), MEASUREMENT)
    keys = ["measurement_date", "measurement_concept_id"]
    month = (F.year("measurement_date") * 12 + F.month("measurement_date") - 1).cast("long")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Batches are numbered from 0 and commit one version each, so a repeated batch finds its version there.
        kept = flag_kept(batch, MEASUREMENT).where(F.col(KEPT))
        new = kept.groupBy(*keys, "person_id").agg(F.count("*").alias("n")).withColumn("month", month)
        if counts.version() > batch_id:
            return
        touched = [r[0] for r in kept.select(month).distinct().collect()]  # bounded by the calendar
        if per_person.version() <= batch_id:
            merged = per_person.read(touched).unionByName(new.drop("month")).groupBy(*keys, "person_id").agg(F.sum("n").alias("n"))
            per_person.replace(merged.withColumn("month", month), touched)
        daily = per_person.read(touched).groupBy(*keys).agg(F.sum("n").alias("rows"), F.count("*").alias("persons"))
        counts.replace(daily.withColumn("month", month), touched)

    _run(measurement_stream(spark, folder, schema, files_per_batch).writeStream.foreachBatch(write_batch), checkpoint)
    return counts.read()


LATE_SCHEMA = "measurement_date date, measurement_concept_id int, on_time bigint, set_aside bigint"


def stream_late_rows_watermark(spark: SparkSession, folder: str, schema: T.StructType, target_root: str,
                               checkpoint: str, delay_days: int = 30,
                               files_per_batch: int | None = None) -> DataFrame:
    """Daily counts per (date, concept) that stop waiting for rows behind a watermark.

    The watermark is the latest measurement date seen in earlier batches minus
    ``delay_days``. A row dated before it arrives too late: it is not added to
    the daily counts but kept aside in ``<target_root>/late`` for review. The
    result counts, per (date, concept), the rows counted on time and the rows
    set aside.
    """
    ledger = BatchLedger(spark, f"{target_root}/batches")
    late_ledger = BatchLedger(spark, f"{target_root}/late")
    probe = spark.createDataFrame([], schema)
    check_source(probe, MEASUREMENT)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        prior = ledger.markers().where(F.col("batch_id") < batch_id).agg(F.max("max_event_date")).first()[0]
        kept = flag_kept(batch, MEASUREMENT).where(F.col(KEPT)).drop(KEPT)
        watermark = F.date_sub(F.lit(prior), delay_days) if prior is not None else F.lit(None).cast("date")
        tagged = kept.withColumn("late", F.coalesce(F.col("measurement_date") < watermark, F.lit(False)))
        if not late_ledger.is_committed(batch_id):
            late_attempt = late_ledger.new_attempt(batch_id)
            tagged.where("late").drop("late").write.mode("errorifexists").parquet(late_attempt)
            late_ledger.commit(batch_id, late_attempt)
        counts = tagged.groupBy("measurement_date", "measurement_concept_id").agg(
            F.count_if(~F.col("late")).alias("on_time"), F.count_if("late").alias("set_aside"))
        attempt = ledger.new_attempt(batch_id)
        counts.write.mode("errorifexists").parquet(attempt)
        max_date = kept.agg(F.max("measurement_date")).first()[0]
        newest = max(d for d in (prior, max_date) if d is not None) if (prior or max_date) else None
        ledger.commit(batch_id, attempt, max_event_date=newest)

    _run(measurement_stream(spark, folder, schema, files_per_batch).writeStream.foreachBatch(write_batch),
         checkpoint)
    return ledger.read(LATE_SCHEMA).groupBy("measurement_date", "measurement_concept_id").agg(
        F.sum("on_time").alias("on_time"), F.sum("set_aside").alias("set_aside"))
