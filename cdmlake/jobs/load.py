"""Loading raw extracts into the data model's tables.

A load is: read the source -> convert and cut columns -> drop rows missing a
required value -> append to the target. The audit (rows read, kept, dropped)
is gathered with ``DataFrame.observe`` during the write itself, so a load reads
its source exactly once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdmlake.functions import casts
from cdmlake.operators.conform import (
    KEPT,
    check_source,
    field_column,
    flag_kept,
    missing_required,
    pad,
    project,
    required_present,
)
from cdmlake.operators.frames import union_all
from cdmlake.plans.contracts import Contract
from cdmlake.plans.tables import CONTRACTS, LOAD_ORDER
from cdmlake.sources.readers import read_source

AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_kept", T.LongType()),
    T.StructField("rows_dropped", T.LongType()),
    T.StructField("error", T.StringType()),
])


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    status: str
    rows_read: int | None = None
    rows_kept: int | None = None
    rows_dropped: int | None = None
    error: str | None = None

    def as_row(self) -> tuple:
        return (self.table_name, self.status, self.rows_read, self.rows_kept, self.rows_dropped, self.error)


def read_checked(spark: SparkSession, contract: Contract, path: str) -> DataFrame:
    """Read a source and check its schema against the contract before any data is read."""
    raw = read_source(spark, path)
    check_source(raw, contract)
    return raw


def conformed(spark: SparkSession, contract: Contract, path: str) -> DataFrame:
    """The rows a load would keep, without writing them (lazy)."""
    raw = read_checked(spark, contract, path)
    return project(raw, contract).where(required_present(contract))


def load_table(spark: SparkSession, contract: Contract, path: str, target) -> LoadResult:
    """Conform one source and append the kept rows to ``target``.

    The audit is observed during the write: one pass over the source.
    """
    raw = read_checked(spark, contract, path)
    obs = Observation(f"audit_{contract.table}_{uuid.uuid4().hex[:8]}")
    observed = flag_kept(raw, contract).observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(KEPT)).alias("rows_kept"),
    )
    target.append(observed.where(F.col(KEPT)).drop(KEPT), contract.table)
    m = obs.get
    read, kept = int(m.get("rows_read") or 0), int(m.get("rows_kept") or 0)
    return LoadResult(contract.table, "loaded", read, kept, read - kept)


def load_tables(spark: SparkSession, sources: list[tuple[str, str]], target,
                on_error: str = "raise") -> DataFrame:
    """Load (table, source path) pairs in order; one audit row per pair.

    ``on_error="raise"`` stops at the first failure. ``"continue"`` records the
    failure (status 'failed', the error text) and goes on with the next pair; a
    failed table may be partly appended, so it is never retried here.
    """
    if on_error not in ("raise", "continue"):
        raise ValueError("on_error must be 'raise' or 'continue'")
    results = []
    for table, path in sources:
        try:
            results.append(load_table(spark, CONTRACTS[table], path, target))
        except Exception as exc:
            if on_error == "raise":
                raise
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            results.append(LoadResult(table, "failed", error=f"{type(exc).__name__}: {message}"))
    return spark.createDataFrame([r.as_row() for r in results], AUDIT_SCHEMA)


def ordered_sources(paths: dict[str, str], contracts: tuple[Contract, ...] = LOAD_ORDER) -> list[tuple[str, str]]:
    """(table, path) pairs in load order, parents first."""
    return [(c.table, paths[c.table]) for c in contracts]



def audit_loads(spark: SparkSession, paths: dict[str, str],
                contracts: tuple[Contract, ...] = LOAD_ORDER) -> DataFrame:
    """Rows each load would read, keep and drop, without writing anything.

    One aggregation per table; Spark runs them as a single job.
    """
    frames = []
    for c in contracts:
        flagged = flag_kept(read_checked(spark, c, paths[c.table]), c)
        frames.append(
            flagged.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col(KEPT)).alias("rows_kept"),
            ).select(
                F.lit(c.table).alias("table_name"),
                "rows_read",
                "rows_kept",
                (F.col("rows_read") - F.col("rows_kept")).alias("rows_dropped"),
            )
        )
    return union_all(frames)


def row_count(df: DataFrame) -> DataFrame:
    """All rows of a table, exactly, as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def source_row_counts(spark: SparkSession, paths: dict[str, str],
                      contracts: tuple[Contract, ...] = LOAD_ORDER) -> DataFrame:
    """Row count of every raw source, repeats and NULLs included."""
    return union_all([
        row_count(read_source(spark, paths[c.table])).select(
            F.lit(c.source_table).alias("table_name"), "row_count")
        for c in contracts
    ])


_TYPE_NAMES = {T.IntegerType: "int", T.DateType: "date", T.TimestampType: "timestamp", T.StringType: "string"}


def describe_schema(spark: SparkSession, paths: dict[str, str],
                    contracts: tuple[Contract, ...] = LOAD_ORDER) -> DataFrame:
    """Each conformed table's columns as data: position, type and required flag.

    Types are those of the conformed frame built over the actual sources.
    """
    rows = []
    for c in contracts:
        schema = project(read_checked(spark, c, paths[c.table]), c).schema
        for pos, (f, sf) in enumerate(zip(c.fields, schema.fields), start=1):
            name = _TYPE_NAMES.get(type(sf.dataType), sf.dataType.simpleString())
            rows.append((c.table, pos, f.name, name, f.required))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, required boolean")


def validate_source_schemas(spark: SparkSession, paths: dict[str, str],
                            contracts: tuple[Contract, ...] = LOAD_ORDER) -> DataFrame:
    """For every source column a load reads: found, its type, and whether it converts.

    Only schemas are read, never data.
    """
    rows = []
    for c in contracts:
        schema = read_source(spark, paths[c.table]).schema
        names = {f.name: f.dataType for f in schema.fields}
        for f in c.fields:
            stype = names.get(f.source_name)
            target = f.dtype if f.convert else "string"
            rows.append((
                c.source_table,
                f.source_name,
                stype is not None,
                stype.simpleString() if stype is not None else None,
                stype is not None and casts.convertible(stype, target),
            ))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, found boolean, source_type string, convertible boolean")


def int_faults(raw: DataFrame, contract: Contract) -> Column:
    """Number of values in a row that do not convert exactly to int (strict rule)."""
    terms = []
    for f in contract.fields:
        if f.dtype == "int" and f.convert:
            stype = raw.schema[f.source_name].dataType
            terms.append(casts.int_fault(F.col(f.source_name), stype).cast("int"))
    if not terms:
        return F.lit(0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def load_tables_strict(spark: SparkSession, paths: dict[str, str], target,
                       contracts: tuple[Contract, ...] = LOAD_ORDER) -> DataFrame:
    """Load under the strict policy: a table with any bad int value is not written.

    Every converted value of every row read is checked first (one aggregation
    per table); a clean table is then loaded as the lenient load does.
    """
    rows = []
    for c in contracts:
        raw = read_checked(spark, c, paths[c.table])
        bad = raw.agg(F.coalesce(F.sum(int_faults(raw, c)), F.lit(0)).alias("n")).first()["n"]
        if bad == 0:
            load_table(spark, c, paths[c.table], target)
        rows.append((c.table, int(bad), "loaded" if bad == 0 else "failed"))
    return spark.createDataFrame(rows, "table_name string, bad_values bigint, status string")


def quarantine_rows(spark: SparkSession, paths: dict[str, str],
                    contracts: tuple[Contract, ...] = LOAD_ORDER) -> DataFrame:
    """Every row a load drops: table, the source id as text, and the missing columns."""
    frames = []
    for c in contracts:
        raw = read_checked(spark, c, paths[c.table])
        first = c.fields[0].source_name
        converted = raw.select(F.col(first).cast("string").alias("source_id"),
                               *[field_column(raw, f) for f in c.fields if f.required])
        frames.append(
            converted.where(~required_present(c)).select(
                F.lit(c.table).alias("table_name"), "source_id",
                missing_required(c).alias("missing"))
        )
    return union_all(frames)


def write_cdm_parquet(spark: SparkSession, paths: dict[str, str], out_root: str,
                      contracts: tuple[Contract, ...] = LOAD_ORDER) -> DataFrame:
    """Write each conformed table at full target width to ``out_root/<table>``.

    Returns, per table, the rows and columns read back and how many padded
    columns are NULL in every row.
    """
    frames = []
    for c in contracts:
        path = f"{out_root.rstrip('/')}/{c.table}"
        pad(conformed(spark, c, paths[c.table]), c).write.mode("errorifexists").parquet(path)
        back = spark.read.parquet(path)
        padded = [n for n, _ in c.unsourced]
        aggs = [F.count(F.lit(1)).alias("rows_written")] + [
            F.count(F.col(n)).alias(f"nn_{i}") for i, n in enumerate(padded)]
        stats = back.agg(*aggs)
        null_only = F.lit(0)
        for i in range(len(padded)):
            null_only = null_only + F.when(F.col(f"nn_{i}") == 0, 1).otherwise(0)
        frames.append(stats.select(
            F.lit(c.table).alias("table_name"), "rows_written",
            F.lit(len(back.columns)).cast("int").alias("columns_written"),
            null_only.cast("int").alias("null_only_columns")))
    return union_all(frames)
