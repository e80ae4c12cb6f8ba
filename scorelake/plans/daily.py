"""Current results, kept up to date with each day's uploads.

Results are stored in buckets of courses and students; taking in days reads and rewrites
only the buckets that new rows fall into.  One entry in the manifest (see ``incremental``)
switches the results, the summary per course and the daily report together, so readers
never see one without the others, and a stop leaves the last version as it was.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.operators import cleaning, reports, scoring
from scorelake.operators.versions import KEY, SCORE_COLUMNS, ranking_struct
from scorelake.plans import incremental
from scorelake.policy import DEFAULT_POLICY, ScorePolicy

# A result has changed when one of these differs.
OUTCOME = ("grade_10", "letter_grade", "pass_fail", "at_risk", "gpa_trend")
REPORT_SCHEMA = ("day date, received_rows long, new_results long, changed_results long, "
                 "withdrawn_results long, total_results long")


def newest_of_each_day(rows: DataFrame, policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """Gold labels of the newest row of each course, student and ``day``; ``valid`` tells if it passes cleaning."""
    newest = (rows.where("student_id is not null").groupBy(*KEY, "day").agg(F.max(ranking_struct()).alias("_row"))
              .select("day", *[F.col(f"_row.{c}").alias(c) for c in SCORE_COLUMNS])
              .withColumn("valid", cleaning.is_clean(policy)))
    marks = {c: F.when(F.col("valid"), F.col(c)) for c in policy.required[1:]}
    return scoring.student_gpa(scoring.silver_rows(newest.withColumns(marks), policy, ("day", "valid")), policy,
                               ("day", "valid"))


def with_previous(current: DataFrame, newest: DataFrame) -> DataFrame:
    """Each row of ``newest`` and ``current`` with the outcome before it, and whether it is the last of its key."""
    steps = current.withColumns({"day": F.lit(None).cast("date"), "valid": F.lit(True)}).unionByName(newest)
    by_day = Window.partitionBy(*KEY).orderBy(F.col("day").asc_nulls_first())
    outcome = F.when(F.col("valid"), F.struct(*OUTCOME))
    return steps.withColumns({"now": outcome, "before": F.lag(outcome).over(by_day),
                              "is_last": F.lead("valid").over(by_day).isNull()})


def _daily_report(rows: DataFrame, steps: DataFrame, earlier: DataFrame) -> DataFrame:
    """The report of earlier days and of those in ``rows``."""
    received = rows.groupBy("day").agg(F.count("*").alias("received_rows"))
    now, before = F.col("now"), F.col("before")
    counts = steps.where("day is not null").groupBy("day").agg(
        F.count_if(now.isNotNull() & before.isNull()).alias("new_results"),
        F.count_if(now != before).alias("changed_results"),
        F.count_if(now.isNull() & before.isNotNull()).alias("withdrawn_results"))
    days = received.join(counts, "day", "left").na.fill(0)
    to_date = Window.orderBy("day")  # one row per day
    every = earlier.drop("total_results").unionByName(days)
    return every.withColumn("total_results", F.sum(F.col("new_results") - F.col("withdrawn_results")).over(to_date))


def _part(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    reports_entry = incremental.bucket_folders(spark, root).get(None)
    return spark.read.parquet(os.path.join(reports_entry[0], name)) if reports_entry else None


def daily_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per day taken in: rows received, results added, changed and withdrawn, and results after it."""
    report = _part(spark, root, "daily_report")
    return spark.createDataFrame([], REPORT_SCHEMA) if report is None else report


def course_summary(spark: SparkSession, root: str) -> DataFrame | None:
    """Grade summary per course of the current results; None before the first day."""
    return _part(spark, root, "course_summary")


def _results(spark: SparkSession, folders: list[str]) -> DataFrame | None:
    return spark.read.parquet(*folders) if folders else None


def current_results(spark: SparkSession, root: str) -> DataFrame | None:
    """Gold labels of the newest valid results; None before the first day."""
    stored = incremental.bucket_folders(spark, root)
    return _results(spark, [entry[0] for bucket, entry in stored.items() if bucket is not None])


def take_in(spark: SparkSession, root: str, rows: DataFrame, policy: ScorePolicy = DEFAULT_POLICY,
            buckets: int = incremental.BUCKETS) -> DataFrame:
    """Bring the results below ``root`` up to date with ``rows`` received since; return the daily report.

    Only UTC days after the last one taken in count, so taking in a day twice changes nothing and a day has
    to be over before it is taken in.  Several days at once give the same tables as one by one.
    A result whose newest row fails cleaning is withdrawn.  Rows without a student count as received only.
    """
    version, stored = incremental.newest(spark, root)[0], incremental.bucket_folders(spark, root)
    stored.pop(None, None)
    buckets = next((entry[-1] for entry in stored.values()), buckets)
    report = daily_report(spark, root)
    last_day = report.agg(F.max("day")).first()[0]
    if last_day is not None:
        rows = rows.where(F.col("received_at") >= F.lit(last_day + dt.timedelta(days=1)).cast("timestamp"))
    rows = rows.where("received_at is not null").withColumn("day", F.to_date("received_at"))
    if rows.isEmpty():
        return report

    bucket = incremental.bucket_of(buckets)
    newest = newest_of_each_day(rows, policy)
    touched = [row[0] for row in rows.where("student_id is not null").select(bucket).distinct().collect()]  # at most ``buckets``
    current = _results(spark, [stored[b][0] for b in touched if b in stored])
    steps = with_previous(newest.drop("day", "valid").limit(0) if current is None else current, newest)

    target, at = os.path.join(root, f"v-{uuid.uuid4().hex}"), dt.datetime.now(dt.timezone.utc)
    results = os.path.join(target, "results")
    (steps.where("is_last and valid").select(*scoring.GOLD_COLUMNS).withColumn("_bucket", bucket)
     .repartition("_bucket").write.partitionBy("_bucket").parquet(results))
    _daily_report(rows, steps, report).coalesce(1).write.parquet(os.path.join(target, "daily_report"))
    label = f"{last_day or 'first day'} to date"
    for number in touched:
        stored.pop(number, None)  # all results of a bucket may be withdrawn
    written = spark.read.schema("_bucket long").parquet(results).groupBy("_bucket").count().collect()
    for number, count in written:
        stored[number] = (os.path.join(results, f"_bucket={number}"), label, count, at, number, buckets)
    everything = _results(spark, [entry[0] for entry in stored.values()])
    everything = newest.limit(0) if everything is None else everything
    reports.score_distribution(everything, by=("course_id",)).write.parquet(os.path.join(target, "course_summary"))
    total = sum(entry[2] for entry in stored.values())
    incremental.commit(spark, root, [*stored.values(), (target, label, total, at, None, buckets)], version + 1)
    return daily_report(spark, root)
