"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake.session import new_run_folder


class Workspace:
    """Tables that one run writes below ``spark.checkpoint.dir`` and reads back.

    A stored table cuts the lineage: what reads it does not repeat the work
    above it, and an executor lost later costs only its own tasks.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_run_folder(spark, label)
        self._made: list[tuple[DataFrame, str]] = []

    def save(self, frame: DataFrame) -> DataFrame:
        path = f"{self.folder}/{len(self._made):03d}"
        frame.write.parquet(path)
        stored = self.spark.read.schema(frame.schema).parquet(path)
        self._made.append((stored, path))
        return stored

    def holds(self, frame: DataFrame) -> bool:
        """Whether :meth:`save` gave this very frame, rather than one made from it."""
        return any(frame is stored for stored, _ in self._made)

    def discard(self, stored: DataFrame) -> None:
        """Delete a table made by :meth:`save` that nothing will read again."""
        made = next(path for frame, path in self._made if frame is stored)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
