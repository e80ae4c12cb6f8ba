"""Append-only write history of the layer tables.

Each overwrite of a layer table appends one row to an audit table in the
same root: table name, run time, operation and the rows the write stored.
The row count is observed during the write itself (``DataFrame.observe``),
so no extra pass over the data is needed.  Versions are numbered per table
in commit order when the history is read.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY_DIR = "_write_history"

HISTORY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def history_path(root: str) -> str:
    return os.path.join(root, HISTORY_DIR)


def observed_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("overwrite").save(path)
    return int(obs.get["rows"])


def record_write(spark: SparkSession, root: str, table_name: str, written_at: dt.datetime,
                 rows_written: int, operation: str = "overwrite") -> None:
    """Append one history entry (only after the table write has committed)."""
    record_writes(spark, root, [(table_name, written_at, rows_written)], operation)


def record_writes(spark: SparkSession, root: str,
                  entries: list[tuple[str, dt.datetime, int]], operation: str = "overwrite") -> None:
    """Append several history entries in one small write, in the given order."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(name, at, operation, int(n), now + dt.timedelta(microseconds=i))
            for i, (name, at, n) in enumerate(entries)]
    spark.createDataFrame(rows, HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(history_path(root))


def write_history(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded write, newest first per table, with 0-based versions."""
    hist = spark.read.schema(HISTORY_SCHEMA).parquet(history_path(root))
    w = Window.partitionBy("table_name").orderBy("committed_at", "written_at")
    return (hist.withColumn("version", (F.row_number().over(w) - 1).cast("long"))
            .select("table_name", "version", "written_at", "operation", "rows_written")
            .orderBy("table_name", F.col("version").desc()))
