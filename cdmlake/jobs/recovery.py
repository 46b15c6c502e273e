"""Loads that survive being stopped and started again.

All three jobs write data first and commit it second. Data goes to a fresh
attempt folder; a small marker written after the data names that folder. A
reader only follows markers, so a write stopped halfway is never seen: the
restart writes a new attempt and commits that instead. Nothing already
committed is written twice, and no folder is deleted.

* :func:`resume_interrupted_load` - the eight loads; a restart skips committed tables.
* :func:`incremental_load` - measurements extracted since the last run; running again
  adds nothing.
* :func:`merge_latest` / :func:`upsert_measurement_latest` - one row per
  measurement id holding its latest version; merging is idempotent and
  order-free because it keeps a maximum.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmlake.jobs import load as L
from cdmlake.jobs.markers import Markers
from cdmlake.jobs.parted import PartedTable
from cdmlake.operators.conform import field_column, project, required_present
from cdmlake.plans.tables import LOAD_ORDER, MEASUREMENT
from cdmlake.session import new_run_dir
from cdmlake.sources.readers import read_source, source_paths


class CommittedFolders:
    """Tables whose contents are the attempt folder named by a commit marker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.markers = Markers(spark, f"{self.root}/_committed", "name string, path string")

    def is_committed(self, name: str) -> bool:
        return self.markers.written(name)

    def new_attempt(self, name: str) -> str:
        return f"{self.root}/{name}/attempt-{uuid.uuid4().hex}"

    def commit(self, name: str, attempt_path: str) -> None:
        self.markers.write(name, name, attempt_path)

    def committed_paths(self) -> dict[str, str]:
        """Every committed name and its folder, read in one small job."""
        return {r["name"]: r["path"] for r in self.markers.read().collect()}

    def committed_path(self, name: str) -> str:
        return self.markers.read(name).first()["path"]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.committed_path(name))


def resume_interrupted_load(spark: SparkSession, source_dir: str, overrides: dict[str, str] | None = None,
                            target_root: str | None = None,
                            before_commit: Callable[[str], None] | None = None) -> DataFrame:
    """Load the eight tables so that any stop and restart ends with each kept row once.

    Run it again with the same ``target_root`` after a stop: committed tables
    are skipped, and a table stopped mid-write is written again to a new
    attempt. ``before_commit`` is called with each table name after its data
    is written and before it is committed (a hook to test stops).
    Returns rows_in_target per table.
    """
    paths = source_paths(source_dir)
    paths.update(overrides or {})
    store = CommittedFolders(spark, target_root or new_run_dir(spark, "resumable-load"))
    for c in LOAD_ORDER:
        if store.is_committed(c.table):
            continue
        attempt = store.new_attempt(c.table)
        L.conformed(spark, c, paths[c.table]).write.mode("errorifexists").parquet(attempt)
        if before_commit:
            before_commit(c.table)
        store.commit(c.table, attempt)
    committed = store.committed_paths()
    frames = [spark.read.parquet(committed[c.table]).agg(F.count(F.lit(1)).alias("rows_in_target"))
              .select(F.lit(c.table).alias("table_name"), "rows_in_target") for c in LOAD_ORDER]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def incremental_load(spark: SparkSession, source_path: str, cutoffs: list[str], target_root: str,
                     before_commit: Callable[[str], None] | None = None) -> DataFrame:
    """Load the measurements extracted up to the last cut-off that earlier runs have not loaded.

    The target remembers the last loaded cut-off by its value. A run takes the rows
    extracted after it and up to its own last cut-off in one pass over the source;
    cut-offs already passed add nothing. The first run has no lower bound. The
    extract-time filter reaches the Parquet scan. ``before_commit`` is called with
    the new cut-off once its rows are written (a hook to test stops).
    Returns the target: every committed run's kept rows.
    """
    if any(a >= b for a, b in zip(cutoffs, cutoffs[1:])):
        raise ValueError("cut-offs must increase")
    store = CommittedFolders(spark, target_root)
    raw = read_source(spark, source_path)
    L.check_source(raw, MEASUREMENT)
    ts_type = raw.schema["extracted_at"].dataType
    loaded = store.committed_paths()
    # Names sort as the times they stand for.
    names = [datetime.fromisoformat(c).strftime("until-%Y%m%dT%H%M%S.%f") for c in cutoffs]
    last = max(loaded, default="")
    if names and names[-1] > last:
        wanted = F.col("extracted_at") <= F.lit(cutoffs[-1]).cast(ts_type)
        if last:
            since = datetime.strptime(last, "until-%Y%m%dT%H%M%S.%f").isoformat(sep=" ")
            wanted = wanted & (F.col("extracted_at") > F.lit(since).cast(ts_type))
        attempt = store.new_attempt(names[-1])
        project(raw.where(wanted), MEASUREMENT).where(required_present(MEASUREMENT)) \
            .write.mode("errorifexists").parquet(attempt)
        if before_commit:
            before_commit(cutoffs[-1])
        store.commit(names[-1], attempt)
        loaded[names[-1]] = attempt
    if not loaded:
        return spark.createDataFrame([], MEASUREMENT.output_schema())
    return spark.read.schema(MEASUREMENT.output_schema()).parquet(*loaded.values())


def yearly_cutoffs(spark: SparkSession, source_path: str) -> list[str]:
    """Cut-offs at each new year from the first extract to past the last one."""
    r = read_source(spark, source_path).agg(
        F.year(F.min("extracted_at")).alias("lo"), F.year(F.max("extracted_at")).alias("hi")).first()
    if r["lo"] is None:
        return []
    return [f"{y}-01-01 00:00:00" for y in range(r["lo"] + 1, r["hi"] + 2)]


def incremental_load_by_extract_time(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Measurements loaded in two runs, up to the middle year and then up to the last; the final target."""
    src = f"{source_dir.rstrip('/')}/tb_measurement.parquet"
    cutoffs, root = yearly_cutoffs(spark, src), target_root or new_run_dir(spark, "incremental")
    incremental_load(spark, src, cutoffs[:len(cutoffs) // 2], root)
    return incremental_load(spark, src, cutoffs, root)


# Tie-break order among versions of one id that share the latest extract time.
LATEST_ORDER = ("extracted_at", "value_as_concept_id", "visit_occurrence_id", "measurement_concept_id",
                "measurement_type_concept_id", "measurement_date", "person_id")


def conformed_with_extract_time(raw: DataFrame) -> DataFrame:
    """Conformed measurements plus their extract time, as a timestamp."""
    extracted = F.col("extracted_at").cast("timestamp").alias("extracted_at")
    return raw.select(*[field_column(raw, f) for f in MEASUREMENT.fields], extracted) \
        .where(required_present(MEASUREMENT))


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """One row per measurement_id: the version with the greatest extract time.

    Ties go to the greatest value_as_concept_id, then visit, concept, type,
    date and person, NULL below any value. Built on ``max`` of a struct, so it
    is a partial-then-final aggregation: hot ids are combined map-side, and
    merging the same rows again, or in any order, changes nothing.
    """
    rows = incoming if current is None else current.unionByName(incoming)
    best = rows.groupBy("measurement_id").agg(F.max(F.struct(*[F.col(c) for c in LATEST_ORDER])).alias("v"))
    others = [c for c in MEASUREMENT.columns if c != "measurement_id"]
    return best.select("measurement_id", *[F.col(f"v.{c}").alias(c) for c in others],
                       F.col("v.extracted_at").alias("extracted_at"))


ID_RANGE = 1 << 22  # ids in one part of the merged target: 1,024 parts at most, each of a few million rows


def upsert(spark: SparkSession, store_root: str, incoming: DataFrame) -> DataFrame:
    """Merge a batch into the measurement target; returns the new current table.

    Only the id ranges that the batch touches are read and written.
    """
    table = PartedTable(spark, store_root, f"{', '.join(f'{f.name} {f.dtype}' for f in MEASUREMENT.fields)}, extracted_at timestamp", "id_range")
    id_range = F.floor(F.col("measurement_id") / ID_RANGE)
    touched = [r[0] for r in incoming.select(id_range).distinct().collect()]
    if touched:
        table.replace(merge_latest(table.read(touched), incoming).withColumn("id_range", id_range), touched)
    return table.read()


def upsert_measurement_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all measurements into a target keyed by id, in two batches."""
    raw = read_source(spark, f"{source_dir.rstrip('/')}/tb_measurement.parquet")
    L.check_source(raw, MEASUREMENT)
    rows = conformed_with_extract_time(raw)
    half = F.pmod(F.xxhash64(*rows.columns), F.lit(2))
    root = new_run_dir(spark, "upsert")
    upsert(spark, root, rows.where(half == 0))
    return upsert(spark, root, rows.where(half == 1))

