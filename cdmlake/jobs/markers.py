"""Small files that commit work done before, safe against a stop at any moment.

A marker is one row in a folder of its own, and it counts from the moment its part
file has its final name, which happens only once the file is complete. What a stop
leaves before that is never read, and the restart writes another marker beside it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cdmlake.session import path_matches


class Markers:
    """Markers of one kind below ``root``, each with a name and one row of ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def written(self, name: str = "*") -> bool:
        """Whether the named marker, or by default any, is complete."""
        return path_matches(self.spark, f"{self.root}/{name}/*/part-*")

    def write(self, name: str, *values) -> None:
        self.spark.createDataFrame([values], self.schema).coalesce(1).write.json(f"{self.root}/{name}/{uuid.uuid4().hex}")

    def read(self, name: str = "*") -> DataFrame:
        """The rows of the complete markers."""
        if not self.written(name):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).json(f"{self.root}/{name}/*/part-*")
