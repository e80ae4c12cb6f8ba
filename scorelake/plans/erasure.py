"""Erase students from the stored layer tables.

The kept rows of every table that holds one of the students are first stored beside it,
and a record of the erasure is opened; then the tables are overwritten from there.  A run
that finds an open record repeats the overwriting first, so a stop at any point neither
loses kept rows nor leaves a table half erased.  At the end the stored copies are emptied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.operators import reports
from scorelake.operators.quality import table_census
from scorelake.plans.medallion import (ATTENDANCE, BRONZE, DISTRIBUTION, GOLD, GOLD_CENSUS, LAYER_TABLES, QUARANTINE,
                                       SILVER, layer_path)
from scorelake.sources.history import observed_overwrite, record_writes
from scorelake.sources.tables import table_overwrite, table_scan, try_table_scan

STUDENT_TABLES = (BRONZE, SILVER, QUARANTINE, GOLD)
MARKS = 1 << 24  # bits, one for each hash of a student id
OPEN_RECORD = "_erasure"
OPEN_SCHEMA = "table_name string, rows_before long, copied boolean"


def _copy_path(root: str, table: str) -> str:
    return layer_path(root, f"_kept_{table}")


def _sizes(spark: SparkSession, root: str, storage: str) -> dict[str, int]:
    census = table_census(spark, [(t, layer_path(root, t)) for t in (*LAYER_TABLES, QUARANTINE)], storage)
    return {row.table_name: row.row_count for row in census.where("present").collect()}


def _open_record(spark: SparkSession, root: str) -> list:
    record = try_table_scan(spark, layer_path(root, OPEN_RECORD))
    return record.collect() if record is not None else []  # a row per layer table


def split_rows(rows: DataFrame, students: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that surely belong to none of ``students``, and the others, which are few.

    Ids are marked in a table of bits that keeps its size, so that the first rows can stay where they are.
    """
    bit = F.pmod(F.xxhash64("student_id"), F.lit(MARKS))
    marks = (students.select(F.floor(bit / 64).alias("_word"), (bit % 64).cast("int").alias("_bit"))
             .groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))
    marked = (rows.withColumn("_at", F.floor(bit / 64)).join(F.broadcast(marks), F.col("_at") == F.col("_word"), "left")
              .withColumn("_likely", F.coalesce(F.getbit("_bits", (bit % 64).cast("int")) == 1, F.lit(False))))
    return (marked.where("not _likely").select(*rows.columns), marked.where("_likely").select(*rows.columns))


def _copy_kept_rows(spark: SparkSession, root: str, students: DataFrame, storage: str) -> list[str]:
    """Store what stays of each table that holds one of ``students``; return the names of these tables."""
    found = []
    for table in STUDENT_TABLES:
        rows = try_table_scan(spark, layer_path(root, table), storage)
        if rows is None:
            continue
        others, likely = split_rows(rows, students)
        if not likely.join(students, "student_id", "left_semi").isEmpty():
            kept = others.unionByName(likely.join(students, "student_id", "left_anti").select(*rows.columns))
            table_overwrite(kept, _copy_path(root, table), storage)
            found.append(table)
    return found


def _overwrite_tables(spark: SparkSession, root: str, copied: list[str], at: dt.datetime, storage: str) -> None:
    """Put the stored copies in place, renew the summaries of changed Gold rows, and close the record."""
    written = []
    for table in copied:
        rows = observed_overwrite(table_scan(spark, _copy_path(root, table), storage), layer_path(root, table), storage)
        written.append((table, at, rows))
    if GOLD in copied:
        gold = table_scan(spark, layer_path(root, GOLD), storage)
        for table, summary in ((DISTRIBUTION, reports.score_distribution(gold)),
                               (ATTENDANCE, reports.attendance_impact(gold))):
            written.append((table, at, observed_overwrite(summary, layer_path(root, table), storage)))
        census = table_census(spark, [(t, layer_path(root, t)) for t in (GOLD, DISTRIBUTION, ATTENDANCE)], storage)
        observed_overwrite(census, layer_path(root, GOLD_CENSUS), storage)
    record_writes(spark, root, [entry for entry in written if entry[0] in LAYER_TABLES], "erase")
    table_overwrite(spark.createDataFrame([], OPEN_SCHEMA), layer_path(root, OPEN_RECORD))


def erase_students(spark: SparkSession, root: str, students: DataFrame, at: dt.datetime | None = None,
                   storage: str = "parquet") -> DataFrame:
    """Remove all rows of ``students`` (column ``student_id``) from the layer tables below ``root``.

    Bronze, Silver, its quarantine and Gold lose the rows; the Gold summaries then describe the rest.
    Rows without a student id stay.  Each changed layer table gets a history entry.  Ids that are
    null, repeated or unknown change nothing.  Returns the rows of each layer table before and after; a run
    that completes a stopped one reports the sizes from before that one.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    students = students.select("student_id").where("student_id is not null").distinct()
    stopped = _open_record(spark, root)
    if stopped:
        _overwrite_tables(spark, root, [row.table_name for row in stopped if row.copied], at, storage)
    before = {row.table_name: row.rows_before for row in stopped} or _sizes(spark, root, storage)
    copied = _copy_kept_rows(spark, root, students, storage)
    if copied:
        record = [(table, rows, table in copied) for table, rows in before.items()]
        table_overwrite(spark.createDataFrame(record, OPEN_SCHEMA).coalesce(1), layer_path(root, OPEN_RECORD))
        _overwrite_tables(spark, root, copied, at, storage)
    for table in STUDENT_TABLES:
        copy = try_table_scan(spark, _copy_path(root, table), storage)
        if copy is not None:
            table_overwrite(spark.createDataFrame([], copy.schema), _copy_path(root, table), storage)
    after = _sizes(spark, root, storage)
    return spark.createDataFrame([(table, before[table], after[table]) for table in LAYER_TABLES if table in after],
                                 "table_name string, rows_before long, rows_after long")
