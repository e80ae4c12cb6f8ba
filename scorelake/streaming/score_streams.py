"""Streaming score ingest, cleaning and per-course summaries.

Each function takes a streaming DataFrame of score rows and starts the
queries that maintain its outputs; it returns the started queries.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelake.functions.numeric import exact_mean_2dp, hundredths, round_half_up
from scorelake.operators import cleaning, scoring
from scorelake.policy import DEFAULT_POLICY, FAIL_LABEL, PASS_LABEL, ScorePolicy
from scorelake.streaming.io import append_to_files, upsert_log

# The state function below runs on executors; ship it by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bronze_ingest(rows: DataFrame, bronze_path: str, checkpoint: str,
                  available_now: bool = True) -> list[StreamingQuery]:
    """Append arriving rows to Bronze with the batch write time and their source file."""
    stamped = rows.withColumns({"_ingested_at": F.current_timestamp(), "_source": F.col("source_file")})
    return [append_to_files(stamped, bronze_path, checkpoint, available_now=available_now)]


def silver_and_quarantine(rows: DataFrame, silver_path: str, quarantine_path: str,
                          checkpoint_root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Append clean, scored rows to Silver and rejected rows (with reason) to quarantine.

    The two sinks use complementary predicates, so each row lands in exactly one.
    """
    silver = scoring.silver_rows(cleaning.clean_scores(rows))
    rejected = cleaning.quarantine(rows)
    return [append_to_files(silver, silver_path, os.path.join(checkpoint_root, "silver"),
                            available_now=available_now),
            append_to_files(rejected, quarantine_path, os.path.join(checkpoint_root, "quarantine"),
                            available_now=available_now)]


def course_distribution(rows: DataFrame, summary_path: str, checkpoint: str,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Keep per-course grade summaries current in an upsert log.

    The aggregation state (counts, exact sum of hundredths, extremes and the
    running variance) lives in the checkpoint, so a restart never counts a
    row twice; each micro-batch writes the courses it changed.
    """
    gold = scoring.student_gpa(scoring.silver_rows(cleaning.clean_scores(rows)))
    agg = gold.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("total_students"),
        F.sum(hundredths(F.col("grade_10"))).alias("_cents"),
        F.min("grade_10").alias("_min"), F.max("grade_10").alias("_max"),
        F.stddev_samp("grade_10").alias("_sd"),
        F.count(F.when(F.col("pass_fail") == PASS_LABEL, F.lit(1))).alias("pass_count"),
        F.count(F.when(F.col("pass_fail") == FAIL_LABEL, F.lit(1))).alias("fail_count"),
        F.count(F.when(F.col("at_risk"), F.lit(1))).alias("at_risk_count"))
    out = agg.select("course_id", "total_students",
                     exact_mean_2dp(F.col("_cents"), F.col("total_students")).alias("avg_grade"),
                     round_half_up(F.col("_min")).alias("min_grade"),
                     round_half_up(F.col("_max")).alias("max_grade"),
                     round_half_up(F.col("_sd")).alias("stddev_grade"),
                     "pass_count", "fail_count", "at_risk_count")
    return [upsert_log(out, summary_path, checkpoint, ["course_id"], available_now=available_now)]


NOTIFICATION = ("course_id long, student_id long, notified_for timestamp, "
                "low_grade boolean, low_lectures boolean, low_labs boolean")
STUDENT_IN_COURSE = ["course_id", "student_id"]


def _first_rows(rows: pa.Table) -> pa.Table:
    others = [name for name in rows.column_names if name not in STUDENT_IN_COURSE]
    first = rows.sort_by("notified_for").group_by(STUDENT_IN_COURSE, use_threads=False).aggregate(
        [(name, "first", pc.ScalarAggregateOptions(skip_nulls=False)) for name in others])
    return first.select([*STUDENT_IN_COURSE, *(f"{name}_first" for name in others)]).rename_columns(
        [*STUDENT_IN_COURSE, *others])


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest row of each student in a course among the rows of a task."""
    found = [_first_rows(pa.Table.from_batches([batch])) for batch in batches]
    if found:
        yield from _first_rows(pa.concat_tables(found)).to_batches()


def risk_notifications(rows: DataFrame, out_path: str, checkpoint: str, policy: ScorePolicy = DEFAULT_POLICY,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Append one notification per course and student, at the first row that puts them at risk.

    Rows have to arrive in order of ``received_at``.  The state of a student in a course is
    one mark that they have been notified, so later rows and corrections raise nothing
    more and withdraw nothing.  Only rows at risk are dealt out; the file sink's commit log and
    the checkpoint keep notifications from being lost or repeated by a restart.
    """
    scored = scoring.silver_rows(cleaning.clean_scores(rows), policy, keep=("received_at",))
    flags = scoring.risk_flags(policy)
    alerts = (scored.withColumns(flags).where("low_grade or low_lectures or low_labs")
              .select("course_id", "student_id", F.col("received_at").alias("notified_for"), *flags))
    # one row per student and course and micro-batch, so that dropping duplicates has nothing to choose
    first = (alerts.repartition(*STUDENT_IN_COURSE).mapInArrow(_earliest, NOTIFICATION)
             .dropDuplicates(STUDENT_IN_COURSE))
    return [append_to_files(first, out_path, checkpoint, available_now=available_now)]
