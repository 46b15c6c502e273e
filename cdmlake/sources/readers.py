"""Reading raw source extracts.

Parquet supplies its own schema. Delimited text is read with a header and
every column as text; an empty quoted field stays ``''`` while an empty
unquoted field is NULL, and a doubled quote escapes a quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdmlake.plans.contracts import Contract
from cdmlake.plans.tables import LOAD_ORDER

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
}


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the file's own schema."""
    return spark.read.parquet(path)


def scan_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read delimited text with a header, every column as text.

    ``multiline`` lets a quoted value span lines; it stops Spark splitting a
    single file across tasks, so turn it off for large files known to hold no
    line breaks inside values.
    """
    return spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)


def is_delimited(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".txt", ".tsv"))


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read a source by its path: delimited text for .csv paths, else Parquet."""
    return scan_csv(spark, path) if is_delimited(path) else scan_parquet(spark, path)


def source_paths(source_dir: str, contracts: tuple[Contract, ...] = LOAD_ORDER) -> dict[str, str]:
    """Default layout: one ``<source table>.parquet`` per target table."""
    base = source_dir.rstrip("/")
    return {c.table: f"{base}/{c.source_table}.parquet" for c in contracts}

