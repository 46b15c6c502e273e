"""Writing conformed tables and exporting datasets.

Targets take a DataFrame and append it to a named table:

* :class:`FolderTarget` keeps each table as a Parquet folder under a root, on
  any file system Spark can write (the shared cluster folder, object storage).
* :class:`JdbcTarget` appends to a database table over JDBC, with the same
  column-by-name semantics as Spark's JDBC writer.

CSV export is a distributed write: every task writes its own part file, so no
table is ever gathered on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps keep their microseconds; the default text form would drop them.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
}

# How an exported folder is read back: header, doubled-quote escapes, records
# that may span lines, every column as text.
CSV_READBACK_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "inferSchema": "false"}


@dataclass
class FolderTarget:
    """Target tables kept as Parquet folders under ``root``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


@dataclass
class JdbcTarget:
    """Target tables in a database reached over JDBC.

    ``schema`` qualifies every table name (``public.person``) when given.
    ``properties`` holds user, password and driver. A missing table is created
    by Spark; target columns the frame leaves out get their defaults.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    schema: str | None = None
    batchsize: int = 10000
    num_partitions: int | None = None

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def append(self, df: DataFrame, table: str) -> None:
        sink_jdbc_append(df, self.url, self.qualified(table), self.properties,
                         batchsize=self.batchsize, num_partitions=self.num_partitions)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, self.qualified(table), properties=self.properties)


def sink_jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str],
                     batchsize: int = 10000, num_partitions: int | None = None) -> None:
    """Append rows to a database table; columns match by name.

    Each task opens its own connection and transaction, so an append is not
    atomic across the table: a failed append may leave some partitions written.
    """
    writer = df.write.mode("append").option("batchsize", str(batchsize))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, mode="append", properties=properties)


def _csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text; the CSV writer cannot hold them."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a DataFrame as a folder of comma-separated parts with a header.

    Integers are plain digits, dates ``yyyy-MM-dd``, timestamps keep
    microseconds, text keeps commas, quotes, line breaks and outer spaces. NULL
    is an empty field and ``''`` a quoted empty field. An existing folder is
    replaced only with ``overwrite=True``.
    """
    _csv_ready(df).write.options(**CSV_WRITE_OPTIONS).mode(
        "overwrite" if overwrite else "errorifexists"
    ).csv(path)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported folder back, every column as text."""
    return spark.read.options(**CSV_READBACK_OPTIONS).csv(path)


def export_csv(spark: SparkSession, parquet_path: str, csv_path: str, overwrite: bool = False) -> None:
    """Convert a Parquet dataset to a CSV folder, every row and column."""
    write_csv(spark.read.parquet(parquet_path), csv_path, overwrite=overwrite)


def export_csv_batch(spark: SparkSession, pairs: list[tuple[str, str]], overwrite: bool = False) -> DataFrame:
    """Export each (parquet source, csv destination) pair and report what landed.

    Destinations must differ, so one pair never overwrites another. Returns one
    row per pair: dataset (source name), rows_written (data rows read back) and
    columns_written (header columns).
    """
    dests = [d.rstrip("/") for _, d in pairs]
    if len(set(dests)) != len(dests):
        raise ValueError("every pair needs its own destination folder")
    reports = []
    for src, dst in pairs:
        export_csv(spark, src, dst, overwrite=overwrite)
        back = read_csv_export(spark, dst)
        name = src.rstrip("/").rsplit("/", 1)[-1]
        name = name[: -len(".parquet")] if name.endswith(".parquet") else name
        reports.append(
            back.agg(F.count(F.lit(1)).alias("rows_written")).select(
                F.lit(name).alias("dataset"),
                "rows_written",
                F.lit(len(back.columns)).cast("int").alias("columns_written"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
