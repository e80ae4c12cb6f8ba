"""Named score jobs.  Each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Report jobs build Gold rows as one lazy plan from ``score_rows`` (Catalyst
prunes the columns each report does not use); jobs whose purpose is to store
tables write them below a fresh folder of the session's shared root and
return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.operators import cleaning, early_warning, progress, quality, reports, scoring, versions
from scorelake.functions.numeric import exact_mean_2dp, hundredths, percent_1dp
from scorelake.plans import incremental, medallion
from scorelake.policy import MARK_RANGES, PASS_LABEL
from scorelake.session import new_run_folder
from scorelake.sources import uploads
from scorelake.sources.history import observed_overwrite, record_write, write_history as read_history
from scorelake.sources.tables import TABLE_SCHEMAS, read_table, table_path, table_scan

NUMERIC_SCORE_COLUMNS = ["student_id", "age", "quiz1_marks", "quiz2_marks", "quiz3_marks",
                         "midterm_marks", "final_marks", "previous_gpa", "lectures_attended",
                         "labs_attended", "course_id", "row_no"]


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_rows")


def courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "courses")


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, scored rows (Silver) as a lazy plan over score_rows."""
    return scoring.silver_rows(cleaning.clean_scores(score_rows(spark, data_dir)))


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows (Gold) as a lazy plan over score_rows."""
    return scoring.student_gpa(silver_rows(spark, data_dir))


def _stored(spark: SparkSession, result: DataFrame, table: str) -> DataFrame:
    """Overwrite a layer table in a fresh root, record the write and read the table back."""
    root = new_run_folder(spark, table)
    rows = observed_overwrite(result, medallion.layer_path(root, table))
    record_write(spark, root, table, dt.datetime.now(dt.timezone.utc), rows)
    return table_scan(spark, medallion.layer_path(root, table))


def _with_courses(gold: DataFrame, spark: SparkSession, data_dir: str,
                  cols: list[str], how: str) -> DataFrame:
    """Attach course attributes."""
    dim = courses(spark, data_dir).select("course_id", *cols)
    return gold.join(dim, "course_id", how)


# -- layered job and its steps ------------------------------------------------

def medallion_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Bronze, Silver and Gold into a fresh root; report each table's rows."""
    root = new_run_folder(spark, "medallion")
    return medallion.medallion_etl(spark, table_path(data_dir, "score_rows"), root)


def write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the layered job twice into one root and list every table write."""
    root = new_run_folder(spark, "history")
    t1 = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    for at in (t1, t1 + dt.timedelta(hours=1)):
        medallion.medallion_etl(spark, table_path(data_dir, "score_rows"), root, at)
    return read_history(spark, root)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store score rows with lineage columns as Bronze; return the stored table."""
    root = new_run_folder(spark, "bronze")
    at = dt.datetime.now(dt.timezone.utc)
    medallion.bronze_step(spark, score_rows(spark, data_dir), root, at)
    return table_scan(spark, medallion.layer_path(root, medallion.BRONZE))


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze then Silver; return the stored Silver rows without the stamp."""
    root = new_run_folder(spark, "silver")
    at = dt.datetime.now(dt.timezone.utc)
    medallion.bronze_step(spark, score_rows(spark, data_dir), root, at)
    medallion.silver_step(spark, root, at)
    return table_scan(spark, medallion.layer_path(root, medallion.SILVER)).select(*scoring.SILVER_COLUMNS)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, Silver and Gold; return the stored student Gold table."""
    root = new_run_folder(spark, "gold")
    at = dt.datetime.now(dt.timezone.utc)
    medallion.bronze_step(spark, score_rows(spark, data_dir), root, at)
    medallion.silver_step(spark, root, at)
    medallion.gold_step(spark, root, at)
    return table_scan(spark, medallion.layer_path(root, medallion.GOLD)).select(*scoring.GOLD_COLUMNS)


def score_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze and Silver; return the rows stored in quarantine, with the first broken rule."""
    root = new_run_folder(spark, "quarantine")
    at = dt.datetime.now(dt.timezone.utc)
    medallion.bronze_step(spark, score_rows(spark, data_dir), root, at)
    medallion.silver_step(spark, root, at)
    return table_scan(spark, medallion.layer_path(root, medallion.QUARANTINE))


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and size of the input tables plus one absent location."""
    names = ["courses", "score_rows", "score_uploads", "room_members",
             "game_actions", "room_events", "feed_lines", "missing_table"]
    return quality.table_census(spark, [(n, table_path(data_dir, n)) for n in names])


# -- profiling ----------------------------------------------------------------

def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw score rows: type, NULL count and out-of-range mark count."""
    return quality.ingest_quality_report(score_rows(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, NaN count, mean, sample stddev, min and max of every numeric score column."""
    return reports.describe_numeric(score_rows(spark, data_dir), NUMERIC_SCORE_COLUMNS)


def silver_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of total score, grade and previous GPA over Silver rows."""
    return reports.describe_numeric(silver_rows(spark, data_dir),
                                    ["total_score", "grade_10", "previous_gpa"],
                                    with_nan_count=False)


def duplicate_submission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course/student pairs submitted more than once, with versions, files and arrival span."""
    return versions.duplicate_submission_report(score_rows(spark, data_dir))


def unknown_course_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course ids used by score rows but missing from the course table."""
    return versions.unknown_course_report(score_rows(spark, data_dir), courses(spark, data_dir))


def latest_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest row per (course, student), stored as a table and read back."""
    path = new_run_folder(spark, "latest_scores")
    observed_overwrite(versions.latest_score_upsert(score_rows(spark, data_dir)), path)
    return spark.read.schema(TABLE_SCHEMAS["score_rows"]).parquet(path)


def latest_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold labels from the newest row per (course, student) that passes cleaning."""
    latest = versions.latest_score_upsert(score_rows(spark, data_dir))
    gold = scoring.student_gpa(scoring.silver_rows(cleaning.clean_scores(latest)))
    path = new_run_folder(spark, "latest_gold")
    observed_overwrite(gold, path)
    return table_scan(spark, path).select(*scoring.GOLD_COLUMNS)


# -- Gold reports -------------------------------------------------------------

def grade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows per letter-grade band, ordered A to F."""
    return reports.sorted_report(reports.grade_histogram(gold_rows(spark, data_dir)), ["letter_grade"])


def course_grade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows per letter-grade band within each course."""
    return reports.grade_histogram(gold_rows(spark, data_dir), by=("course_id",))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row grade summary of all Gold rows, stored as its Gold table."""
    return _stored(spark, reports.score_distribution(gold_rows(spark, data_dir)), medallion.DISTRIBUTION)


def course_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade summary per course."""
    return reports.score_distribution(gold_rows(spark, data_dir), by=("course_id",))


def at_risk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of Gold rows flagged at risk."""
    return reports.at_risk_rate(gold_rows(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort report: totals, pass/fail/at-risk counts with shares, mean grade."""
    return reports.cohort_summary(gold_rows(spark, data_dir))


def course_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort report per course, with course code and term."""
    summary = reports.cohort_summary(gold_rows(spark, data_dir), by=("course_id",))
    out = _with_courses(summary, spark, data_dir, ["course_code", "term"], "left")
    return out.select("course_id", "course_code", "term", "total", "pass_count", "pass_pct",
                      "fail_count", "fail_pct", "at_risk_count", "at_risk_pct", "avg_grade")


def attendance_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean grade per (lectures, labs) attendance pair, stored as its Gold table."""
    return _stored(spark, reports.attendance_impact(gold_rows(spark, data_dir)), medallion.ATTENDANCE)


def course_attendance_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean grade per attendance pair within each course."""
    return reports.attendance_impact(gold_rows(spark, data_dir), by=("course_id",))


def attendance_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each attendance measure with the grade."""
    return reports.attendance_corr(gold_rows(spark, data_dir))


def top_attendance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty attendance pairs with the highest mean grade."""
    return reports.top_attendance_groups(reports.attendance_impact(gold_rows(spark, data_dir)))


def risk_alert_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-risk students with reasons, stored for the notification consumer."""
    path = new_run_folder(spark, "risk_alerts")
    observed_overwrite(reports.risk_alert_list(gold_rows(spark, data_dir)), path)
    return table_scan(spark, path)


def gpa_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows per GPA-trend label within each course."""
    return reports.gpa_trend_summary(gold_rows(spark, data_dir))


def term_faculty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct students, mean grade, pass and risk shares per term and faculty."""
    gold = _with_courses(gold_rows(spark, data_dir), spark, data_dir, ["term", "faculty"], "inner")
    agg = gold.groupBy("term", "faculty").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("student_id").alias("student_count"),
        F.sum(hundredths(F.col("grade_10"))).alias("_cents"),
        F.count(F.when(F.col("pass_fail") == PASS_LABEL, F.lit(1))).alias("_pass"),
        F.count(F.when(F.col("at_risk"), F.lit(1))).alias("_risk"))
    return agg.select("term", "faculty", "row_count", "student_count",
                      exact_mean_2dp(F.col("_cents"), F.col("row_count")).alias("avg_grade"),
                      percent_1dp(F.col("_pass"), F.col("row_count")).alias("pass_pct"),
                      percent_1dp(F.col("_risk"), F.col("row_count")).alias("at_risk_pct"))


def course_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best students of every course by their best grade."""
    return reports.course_leaderboard(gold_rows(spark, data_dir))


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student across courses: counts, mean/min/max grade, failures, ever at risk."""
    return reports.student_summary(gold_rows(spark, data_dir))


def demographic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade summary per (gender, age) exactly as recorded."""
    return reports.demographic_breakdown(gold_rows(spark, data_dir))


def grade_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of the grade per course."""
    return reports.grade_quantiles_approx(gold_rows(spark, data_dir))


def distinct_students_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct students per term (HyperLogLog++, 1% std. error)."""
    rows = score_rows(spark, data_dir).filter(F.col("student_id").isNotNull())
    joined = _with_courses(rows, spark, data_dir, ["term"], "inner")
    return joined.groupBy("term").agg(
        F.approx_count_distinct("student_id", 0.01).alias("approx_students"))


# -- raw uploads ----------------------------------------------------------------

def csv_score_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed score rows parsed from raw uploaded CSV lines."""
    return uploads.csv_score_ingest(read_table(spark, data_dir, "score_uploads"))


def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: header, blank, data, bad-width and unparsable line counts."""
    return uploads.upload_file_audit(read_table(spark, data_dir, "score_uploads"))


def incremental_score_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge score rows batch by batch (split at received_at quartiles).

    The batches are applied newest first and one is applied twice, to show
    that the stored result does not depend on arrival order or repeats.
    """
    rows = score_rows(spark, data_dir)
    batches = versions.split_batches(rows, incremental.quartile_cutoffs(rows))
    root = new_run_folder(spark, "latest_merge")
    order = list(reversed(range(len(batches)))) + [0]
    for i in order:
        incremental.merge_batch(spark, root, batches[i], f"batch-{i}")
    return incremental.read_latest(spark, root)


def early_warning_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail-risk scores from marks known before the final.

    Gold rows train and evaluate the model; rows whose quizzes and midterm
    are valid but whose final mark is missing or unusable are the students
    to alert, and are scored too (``pending``).
    """
    return early_warning.early_warning(gold_rows_with_marks(spark, data_dir),
                                       new_run_folder(spark, "early_warning_model"),
                                       pending_rows(spark, data_dir))


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows with valid quizzes and midterm but no usable final mark."""
    pre_final = [(c, lo, hi) for c, lo, hi in MARK_RANGES if c != "final_marks"]
    ok = F.col("student_id").isNotNull()
    for c, lo, hi in pre_final:
        ok = ok & F.coalesce(cleaning.mark_in_range(c, lo, hi), F.lit(False))
    final_ok = F.coalesce(cleaning.mark_in_range("final_marks", 0.0, 50.0), F.lit(False))
    return score_rows(spark, data_dir).filter(ok & ~final_ok)


def gold_rows_with_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows (with raw marks) carrying the Gold labels."""
    silver = silver_rows(spark, data_dir)
    return (silver.transform(scoring.letter_grade).transform(scoring.pass_fail)
            .transform(scoring.at_risk).transform(scoring.gpa_trend))


def risk_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: rows, at-risk rows, rows per risk reason and rows at risk by grade alone."""
    return reports.risk_reason_summary(gold_rows(spark, data_dir))


def correction_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose letter band differs between their first and newest submitted row.

    Only keys whose first and newest rows both pass cleaning are compared.
    """
    ends = versions.first_and_latest(score_rows(spark, data_dir)).filter("course_id is not null")
    # both ends are graded as rows of their own and meet again by the key they were grouped by
    rows = ends.select(F.posexplode(F.array("_first", "_last")).alias("newest", "row")).select("newest", "row.*")
    gold = scoring.student_gpa(scoring.silver_rows(cleaning.clean_scores(rows), keep=("newest",)), keep=("newest",))
    end = lambda newest, column: F.max(F.when(F.col("newest") == newest, F.col(column)))
    return (gold.groupBy("course_id", "student_id")
            .agg(end(0, "grade_10").alias("first_grade"), end(0, "letter_grade").alias("first_band"),
                 end(1, "grade_10").alias("newest_grade"), end(1, "letter_grade").alias("newest_band"))
            .filter("first_band <> newest_band"))


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows of the newest submissions in known courses, with the term."""
    latest = versions.latest_score_upsert(score_rows(spark, data_dir))
    gold = scoring.student_gpa(scoring.silver_rows(cleaning.clean_scores(latest)))
    return _with_courses(gold, spark, data_dir, ["term"], "inner")


def risk_flag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How students with and without a risk flag fare in the following term."""
    return progress.risk_flag_outcomes(_results(spark, data_dir))


def course_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier and later courses with shared students: correlation of grades, and failures in each."""
    return progress.course_links(_results(spark, data_dir))
