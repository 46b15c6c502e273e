"""Shared plumbing: Python row functions over Arrow batches, and bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

SLICE_ROWS = 2_000  # whose results are in memory at once


def quoted(name: str) -> str:
    """A column name safe to pass to Spark whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def unused(name: str, df: DataFrame) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def add_columns(df: DataFrame, inputs: list[str], added: str, start: Callable[[], Callable],
                whole_batches: bool = False) -> DataFrame:
    """Append the columns ``added`` (a DDL string), computed row by row from ``inputs``.

    ``start`` runs once in each task and returns the row function, so tables that
    the function needs are built once a task. Rows stream through in Arrow
    batches; with ``whole_batches`` the function gets lists of all values in a batch and
    returns a list of rows. A column of ``df`` that has the name of an added one is replaced.
    """
    new = _parse_datatype_string(added)
    replaced = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in replaced]
    names = [f.name for f in kept]
    sent = names + [c for c in inputs if c not in names]
    at = [sent.index(c) for c in inputs]
    out = StructType(kept + list(new))
    arrow = to_arrow_schema(out)

    def run(batches):
        row = start()
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
            values = [batch.column(i).to_pylist() for i in at]
            rows = row(*values) if whole_batches else [row(*v) for v in zip(*values)] if at else [row()] * batch.num_rows
            columns = zip(*rows) if rows else [[] for _ in new]
            fresh = [pa.array(c, arrow.field(len(names) + i).type) for i, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).cast(arrow.field(i).type) for i in range(len(names))] + fresh, schema=arrow)

    return df.select(*map(quoted, sent)).mapInArrow(run, out)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, drawn by a hash of their id, with their label.

    The same rows are drawn on every run. The ids are few enough to broadcast, so
    the documents are filtered where they are read.
    """
    drawn = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()) \
        .select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
