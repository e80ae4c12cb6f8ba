"""The layered score job: score rows -> Bronze -> Silver -> Gold tables.

Each step reads what the previous step stored, overwrites its own table in
full, and appends a history entry.  All locations derive from one root, so a
rerun (after a stop at any step) with the same run time rewrites identical
tables.  Steps never overwrite a location they read.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.operators import cleaning, reports, scoring
from scorelake.operators.quality import table_census
from scorelake.policy import DEFAULT_POLICY, ScorePolicy
from scorelake.sources.history import observed_overwrite, record_write, record_writes
from scorelake.sources.tables import (SCORE_ROW_SCHEMA, UPLOAD_CSV_SCHEMA, column_report, csv_scan, table_scan,
                                      temp_view)
from scorelake.sources.uploads import uploaded_score_rows

log = logging.getLogger(__name__)

BRONZE = "bronze_students"
SILVER = "silver_students_clean"
QUARANTINE = "silver_students_quarantine"
GOLD = "student_gpa_gold"
DISTRIBUTION = "score_distribution_gold"
ATTENDANCE = "attendance_impact_gold"
GOLD_CENSUS = "gold_census"
LAYER_TABLES = (BRONZE, SILVER, GOLD, DISTRIBUTION, ATTENDANCE)

RAW_VIEW = "raw_students"
UPLOAD_LINE = ("source_file", "row_no")  # where a row was uploaded
PREVIEW_ROWS = 5


def concurrently(*jobs: Callable[[], int]) -> list[int]:
    """Run independent Spark actions from separate threads; return their results in order.

    Spark schedules jobs submitted from different threads side by side, so
    two writes that read the same stored table do not wait for each other.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def layer_path(root: str, table: str) -> str:
    return os.path.join(root, table)


def lineage_stamp(df: DataFrame, at: dt.datetime, source: str = "source_file") -> DataFrame:
    """Add ``_ingested_at`` (the run time) and ``_source`` (the row's file)."""
    return df.withColumns({"_ingested_at": F.lit(at).cast("timestamp"),
                           "_source": F.col(source)})


def processed_stamp(df: DataFrame, at: dt.datetime) -> DataFrame:
    """Drop lineage columns if present and add ``_processed_at``."""
    drop = [c for c in ("_ingested_at", "_source") if c in df.columns]
    return df.drop(*drop).withColumn("_processed_at", F.lit(at).cast("timestamp"))


def _utc(at: dt.datetime | None) -> dt.datetime:
    at = at or dt.datetime.now(dt.timezone.utc)
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


def bronze_step(spark: SparkSession, score_rows: DataFrame, root: str, at: dt.datetime,
                storage: str = "parquet") -> int:
    """Store the score rows unchanged, with lineage columns."""
    rows = observed_overwrite(lineage_stamp(score_rows, at), layer_path(root, BRONZE), storage)
    record_write(spark, root, BRONZE, at, rows)
    return rows


def silver_step(spark: SparkSession, root: str, at: dt.datetime, policy: ScorePolicy = DEFAULT_POLICY,
                keep: tuple[str, ...] = (), storage: str = "parquet") -> int:
    """Clean and score Bronze rows; store rejected rows next to Silver.  Columns in ``keep`` stay."""
    bronze = table_scan(spark, layer_path(root, BRONZE), storage).drop("_ingested_at", "_source")
    silver = (bronze.transform(cleaning.clean_scores, policy)
              .transform(scoring.silver_rows, policy, keep)
              .transform(processed_stamp, at))
    rows, _ = concurrently(
        lambda: observed_overwrite(silver, layer_path(root, SILVER), storage),
        lambda: observed_overwrite(cleaning.quarantine(bronze, policy), layer_path(root, QUARANTINE), storage))
    record_write(spark, root, SILVER, at, rows)
    return rows


def gold_step(spark: SparkSession, root: str, at: dt.datetime, policy: ScorePolicy = DEFAULT_POLICY,
              keep: tuple[str, ...] = (), storage: str = "parquet") -> int:
    """Label Silver rows, then derive the two aggregate tables from stored Gold."""
    silver = table_scan(spark, layer_path(root, SILVER), storage).drop("_processed_at")
    rows = observed_overwrite(scoring.student_gpa(silver, policy, keep), layer_path(root, GOLD), storage)
    gold = table_scan(spark, layer_path(root, GOLD), storage)
    record_write(spark, root, GOLD, at, rows)
    dist_rows, att_rows = concurrently(
        lambda: observed_overwrite(reports.score_distribution(gold), layer_path(root, DISTRIBUTION), storage),
        lambda: observed_overwrite(reports.attendance_impact(gold), layer_path(root, ATTENDANCE), storage))
    record_writes(spark, root, [(DISTRIBUTION, at, dist_rows), (ATTENDANCE, at, att_rows)])
    census = table_census(spark, [(t, layer_path(root, t)) for t in (GOLD, DISTRIBUTION, ATTENDANCE)], storage)
    observed_overwrite(census, layer_path(root, GOLD_CENSUS), storage)
    return rows


def medallion_etl(spark: SparkSession, score_rows_path: str, root: str,
                  run_time: dt.datetime | None = None,
                  policy: ScorePolicy = DEFAULT_POLICY, fmt: str = "parquet") -> DataFrame:
    """Run Bronze, Silver and Gold in order; return the census of the tables.

    ``fmt`` is the input format: ``parquet`` (default) or ``csv`` (headered score
    files with any of the score-row columns, found by name); either way the fixed schema is
    applied and nothing is inferred.  A row that names no source file is given its own.
    """
    if fmt == "csv":
        score_rows = csv_scan(spark, score_rows_path, SCORE_ROW_SCHEMA, "_file").withColumn(
            "source_file", F.coalesce("source_file", F.element_at(F.split("_file", "/"), -1))).drop("_file")
    else:
        score_rows = spark.read.schema(SCORE_ROW_SCHEMA).format(fmt).load(score_rows_path)
    return medallion_etl_rows(spark, score_rows, root, run_time, policy)


def medallion_etl_rows(spark: SparkSession, score_rows: DataFrame, root: str,
                       run_time: dt.datetime | None = None,
                       policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """The layered job over an already-defined DataFrame of score rows."""
    at = _utc(run_time)
    bronze_step(spark, score_rows, root, at)
    silver_step(spark, root, at, policy)
    gold_step(spark, root, at, policy)
    census = table_census(spark, [(t, layer_path(root, t)) for t in LAYER_TABLES])
    return census.select("table_name", "row_count")


COLUMN_REPORT = "csv_column_report"


def csv_folder_etl(spark: SparkSession, folder: str, root: str, course_pattern: str = r"(\d+)[^/\d]*$",
                   run_time: dt.datetime | None = None, policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """The layered job over a folder of headered score files, one or more per course; returns the Gold table.

    Columns are found by name (see ``csv_scan``).  A file's course is the number that the first group of
    ``course_pattern`` finds in its path below ``folder``, which is kept as its source.  Columns
    that files lack or have besides are stored per file as table ``csv_column_report``.
    """
    column_report(spark, folder, UPLOAD_CSV_SCHEMA).write.mode("overwrite").parquet(layer_path(root, COLUMN_REPORT))
    rows = csv_scan(spark, folder, UPLOAD_CSV_SCHEMA, "_file")
    below = F.element_at(F.split("_file", re.escape(os.path.basename(folder.rstrip("/"))) + "/", 2), 2)
    rows = rows.withColumn("source_file", below).withColumn(
        "course_id", F.regexp_extract("source_file", course_pattern, 1).try_cast("long"))
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCORE_ROW_SCHEMA if f.name not in rows.columns]
    medallion_etl_rows(spark, rows.select("*", *absent).select(*SCORE_ROW_SCHEMA.names), root, run_time, policy)
    return table_scan(spark, layer_path(root, GOLD)).select(*scoring.GOLD_COLUMNS)


def upload_etl(spark: SparkSession, lines: DataFrame, root: str, run_time: dt.datetime | None = None,
               policy: ScorePolicy = DEFAULT_POLICY, storage: str = "parquet") -> DataFrame:
    """The layered job over the raw lines of uploaded CSV files; returns the stored Gold table.

    Every row keeps the file and line it came from.  ``storage`` is the format of the
    layer tables; it must keep column types (``parquet`` or ``orc``).
    """
    at = _utc(run_time)
    temp_view(uploaded_score_rows(lines), RAW_VIEW)
    bronze_step(spark, spark.table(RAW_VIEW), root, at, storage)
    silver_step(spark, root, at, policy, UPLOAD_LINE, storage)
    gold_step(spark, root, at, policy, UPLOAD_LINE, storage)
    report_tables(spark, root, storage)
    columns = [c for c in scoring.GOLD_COLUMNS if c != "course_id"]  # uploads name no course
    return table_scan(spark, layer_path(root, GOLD), storage).select(*UPLOAD_LINE, *columns)


def report_tables(spark: SparkSession, root: str, storage: str = "parquet") -> None:
    """Log the rows, columns and first few rows of every layer table."""
    for table in table_census(spark, [(t, layer_path(root, t)) for t in LAYER_TABLES], storage).collect():
        log.info("%s: %s rows, %s columns", table.table_name, table.row_count, table.column_count)
        for row in reports.preview(table_scan(spark, layer_path(root, table.table_name), storage), PREVIEW_ROWS).collect():
            log.info("  %s", row)
