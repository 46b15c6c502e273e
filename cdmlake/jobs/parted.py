"""Tables whose parts are replaced one by one.

A table is split by a part column, such as a range of ids or a month. A change writes new
folders for the parts that it touches and commits them with one marker, which lists the current
folder of every part. The newest marker thus describes the whole table, however many
changes came before. Versions are numbered from 1 without gaps, so the newest is found
by trying a few numbers, not by listing them all. One writer may change a table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cdmlake.jobs.markers import Markers


class PartedTable:
    """A table of the given schema below ``root``; ``part`` is a long column that is not part of the schema."""

    def __init__(self, spark: SparkSession, root: str, schema: str, part: str = "part"):
        self.spark, self.root, self.schema, self.part = spark, root.rstrip("/"), schema, part
        self.markers = Markers(spark, f"{self.root}/_versions", "parts map<string,string>")

    def _committed(self, version: int) -> bool:
        return self.markers.written(f"version-{version:012d}")

    def version(self) -> int:
        """The number of the newest version; 0 before the first."""
        high = 1
        while self._committed(high):
            high *= 2
        low = high // 2
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self._committed(middle) else (low, middle)
        return low

    def parts(self) -> dict[int, str]:
        """The folder of every part in the newest version."""
        version = self.version()
        current = self.markers.read(f"version-{version:012d}").first() if version else None
        return {int(part): path for part, path in (current["parts"] or {}).items()} if current else {}

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The table's current rows, or those of some of its parts."""
        paths = [path for part, path in self.parts().items() if only is None or part in only]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, touched: list[int], emptied: list[int] = ()) -> None:
        """Commit a new version in which the ``touched`` parts hold ``rows`` and the ``emptied`` ones nothing.

        Every touched part must get some rows. ``rows`` has the part column beside the table's own.
        """
        version = self.version() + 1
        path = f"{self.root}/data/version-{version:012d}-{uuid.uuid4().hex}"
        if touched:
            rows.repartition(self.part).write.partitionBy(self.part).mode("errorifexists").parquet(path)
        parts = {part: folder for part, folder in self.parts().items() if part not in emptied}
        parts |= {part: f"{path}/{self.part}={part}" for part in touched}
        self.markers.write(f"version-{version:012d}", {str(part): folder for part, folder in parts.items()})
