"""Small operators: shape, NULL profile, range audit, scans, views, filters, preview, rounding."""

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from scorelake.functions.numeric import exact_mean_2dp, percent_1dp, safe_pearson
from scorelake.operators import cleaning, quality, reports, scoring
from scorelake.plans import score_jobs as J
from scorelake.sources import tables
from scorelake.sources.tables import SCORE_ROW_SCHEMA, UPLOAD_CSV_SCHEMA

T0 = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)


def _rows(spark, marks):
    data = []
    for i, m in enumerate(marks):
        q1, q2, q3, mid, fin, gpa, lec, lab = m
        data.append((1000 + i, f"s{i}", 20, "Male", q1, q2, q3, mid, fin, gpa, lec, lab,
                     7100001, "f.csv", i + 1, T0))
    return spark.createDataFrame(data, SCORE_ROW_SCHEMA)


BOUNDARY = [
    # marks, gpa, lectures, labs -> total, grade, band letter, pass, at_risk, trend
    ((10, 10, 10, 30, 35, 3, 3, 2), 85.0, 8.5, "A", "Pass", False, "↑"),
    ((10, 10, 10, 30, 34.9, 3, 12, 2), 84.9, 8.49, "B", "Pass", False, "↑"),
    ((10, 10, 10, 30, 20, 3, 2, 2), 70.0, 7.0, "B", "Pass", True, "↑"),
    ((10, 10, 10, 30, 5, 3, 3, 1), 55.0, 5.5, "C", "Pass", True, "↑"),
    ((10, 10, 10, 30, 0, 3, 3, 2), 50.0, 5.0, "D", "Pass", False, "↑"),
    ((0, 0, 0, 0, 49.9, 3, 3, 2), 49.9, 4.99, "D", "Pass", True, "↑"),
    ((0, 0, 0, 0, 40, 4, 3, 2), 40.0, 4.0, "D", "Pass", True, "→"),
    ((0, 0, 0, 0, 39.9, 4, 3, 2), 39.9, 3.99, "F", "Fail", True, "↓"),
    ((0, 0, 0, 0.1, 39.9, 3, 3, 2), 39.97, 4.0, "D", "Pass", True, "↑"),
    ((5, 5, 5, 10, 40, None, None, None), 61.67, 6.17, "C", "Pass", False, "→"),
    ((5, 5, 5, 10, 40, math.nan, 3, 2), 61.67, 6.17, "C", "Pass", False, "↓"),
]


def test_scoring_boundaries(spark):
    marks = [tuple(float(x) if isinstance(x, (int, float)) and x is not None else x for x in c[0][:6])
             + c[0][6:] for c in BOUNDARY]
    gold = scoring.student_gpa(scoring.silver_rows(cleaning.clean_scores(_rows(spark, marks))))
    got = sorted(gold.collect(), key=lambda r: r.student_id)
    assert len(got) == len(BOUNDARY)
    for r, (_, total, grade, band, result, risk, trend) in zip(got, BOUNDARY):
        assert (r.total_score, r.grade_10, r.letter_grade[0], r.pass_fail, r.at_risk, r.gpa_trend[0]) == \
            (total, grade, band, result, risk, trend)


def test_cleaning_rules_and_quarantine(spark):
    bad = [(None, 1.0, 1.0, 1.0, 1.0), (1, math.nan, 1.0, 1.0, 1.0), (2, -0.1, 1.0, 1.0, 1.0),
           (3, 1.0, 1.0, 30.1, 1.0), (4, 1.0, 1.0, 1.0, 50.1), (5, 1.0, None, 1.0, 1.0),
           (6, 10.0, 10.0, 30.0, 50.0), (6, 10.0, 10.0, 30.0, 50.0)]
    data = [(sid, "n", 20, "F", q, q2, q2, mid, fin, None, 1, 1, 1, "f", i, T0)
            for i, (sid, q, q2, mid, fin) in enumerate(bad)]
    df = spark.createDataFrame(data, SCORE_ROW_SCHEMA)
    clean = cleaning.clean_scores(df)
    assert clean.count() == 2
    reasons = sorted(r.reason for r in cleaning.quarantine(df).collect())
    assert reasons == ["mark_out_of_range"] * 3 + ["missing_mark"] * 2 + ["missing_student_id"]
    assert cleaning.clean_scores(clean).count() == 2


def test_shape_nulls_range_audit(spark, sf001):
    df = J.score_rows(spark, sf001)
    shape = quality.table_shape(df).collect()[0]
    assert shape.row_count == df.count() and shape.column_count == 16
    assert shape.columns[0] == "student_id:bigint"
    nulls = quality.null_profile(df, ["student_id", "quiz1_marks"]).collect()[0]
    assert nulls.student_id == df.filter("student_id is null").count()
    audit = {r.column_name: r.out_of_range_count for r in quality.range_audit(df).collect()}
    assert audit["final_marks"] == df.filter(
        "final_marks is not null and (isnan(final_marks) or final_marks < 0 or final_marks > 50)").count()


def test_csv_scan_and_temp_view(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(folder, "scores.csv")
    with open(path, "w") as f:
        f.write("student_id,name,age,gender,quiz1_marks,quiz2_marks,quiz3_marks,midterm_marks,"
                "final_marks,previous_gpa,lectures_attended,labs_attended\n")
        f.write("1,Ann,20,Female,7,8,9,20,40,3.1,10,5\n2,Bo,21,Male,1,2,3,4,5,,0,0\n")
    typed = tables.csv_scan(spark, path, UPLOAD_CSV_SCHEMA)
    assert typed.schema == UPLOAD_CSV_SCHEMA and typed.count() == 2
    inferred = tables.csv_scan(spark, path)
    assert dict(inferred.dtypes)["quiz1_marks"] == "int"
    tables.temp_view(typed, "uploaded_scores")
    assert spark.sql("SELECT sum(age) AS s FROM uploaded_scores").collect()[0].s == 41
    casted = cleaning.cast_numeric(spark.createDataFrame([("7.5",), ("abc",)], "m string"), ["m"])
    assert [r.m for r in casted.collect()] == [7.5, None]


def test_status_filter_and_preview(spark, sf001):
    gold = J.gold_rows(spark, sf001)
    risky = scoring.status_filter(gold, at_risk_only=True)
    assert risky.filter("not at_risk").count() == 0
    passed = scoring.status_filter(gold, passed=True)
    assert passed.count() + scoring.status_filter(gold, passed=False).count() == gold.count()
    top = reports.preview(gold, 5, ["student_id", "grade_10"], ["student_id", "grade_10"]).collect()
    ids = [r.student_id for r in gold.select("student_id").orderBy("student_id").limit(5).collect()]
    assert [r.student_id for r in top] == ids and len(top[0]) == 2


def test_rounding_helpers(spark):
    df = spark.createDataFrame([(1, 16), (3, 2000), (1, 3), (0, 0), (2, 3)], "c long, n long")
    got = [r.p for r in df.select(percent_1dp(F.col("c"), F.col("n")).alias("p")).collect()]
    assert got == [round(1 / 16 * 100, 1), round(3 / 2000 * 100, 1), round(1 / 3 * 100, 1), None,
                   round(2 / 3 * 100, 1)]
    means = spark.createDataFrame([(1234, 8), (5, 2), (0, 0), (-5, 2)], "s long, n long")
    assert [r.m for r in means.select(exact_mean_2dp(F.col("s"), F.col("n")).alias("m")).collect()] == \
        [1.54, 0.03, None, -0.03]


def test_safe_pearson_constant_and_single(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, 2.0), (2, 1.0, 1.0)], "g int, y double, x double")
    got = {r.g: r.r for r in df.groupBy("g").agg(safe_pearson(F.col("y"), F.col("x")).alias("r")).collect()}
    assert got == {1: None, 2: None}


def test_empty_reports(spark):
    empty = spark.createDataFrame([], SCORE_ROW_SCHEMA)
    gold = scoring.student_gpa(scoring.silver_rows(cleaning.clean_scores(empty)))
    d = reports.score_distribution(gold).collect()
    assert len(d) == 1 and d[0].total_students == 0 and d[0].avg_grade is None
    s = reports.cohort_summary(gold).collect()[0]
    assert (s.total, s.pass_count, s.pass_pct, s.avg_grade) == (0, 0, None, None)
    r = reports.at_risk_rate(gold).collect()[0]
    assert (r.at_risk_count, r.total, r.at_risk_pct) == (0, 0, None)
    corr = reports.attendance_corr(gold).collect()
    assert [(c.n, c.pearson_r) for c in corr] == [(0, None), (0, None)]


def test_result_does_not_depend_on_partitioning(spark, sf001):
    rows = J.score_rows(spark, sf001)
    a = reports.score_distribution
    one = a(scoring.student_gpa(scoring.silver_rows(cleaning.clean_scores(rows.coalesce(1))))).collect()
    many = a(scoring.student_gpa(scoring.silver_rows(cleaning.clean_scores(rows.repartition(7))))).collect()
    assert one == many
