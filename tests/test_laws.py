"""Laws of the score pipeline: monotone scoring, count identities, repeatable writes."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorelake.operators import cleaning, reports, scoring
from scorelake.plans import medallion
from scorelake.plans import score_jobs as J
from scorelake.session import new_run_folder
from scorelake.sources import history, tables
from scorelake.sources.tables import SCORE_ROW_SCHEMA
from tests.helpers import rows_of_spark

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
tenths = st.integers(0, 100).map(lambda v: v / 10)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(tenths, tenths, tenths, st.integers(0, 300).map(lambda v: v / 10),
                          st.integers(0, 500).map(lambda v: v / 10), st.integers(0, 4)),
                min_size=1, max_size=60))
def test_raising_a_mark_never_lowers_the_grade(spark, marks):
    base, raised = [], []
    for i, (q1, q2, q3, mid, fin, which) in enumerate(marks):
        row = [q1, q2, q3, mid, fin]
        up = list(row)
        caps = [10.0, 10.0, 10.0, 30.0, 50.0]
        up[which] = min(caps[which], round(up[which] + 0.1, 1))
        for target, vals in ((base, row), (raised, up)):
            target.append((i, "n", 20, "F", *vals, 3.0, 5, 5, 1, "f", i, T0))
    grade = {}
    for name, data in (("base", base), ("raised", raised)):
        df = spark.createDataFrame(data, SCORE_ROW_SCHEMA)
        grade[name] = {r.student_id: r.grade_10 for r in
                       scoring.silver_rows(cleaning.clean_scores(df)).select("student_id", "grade_10").collect()}
    assert all(grade["raised"][k] >= grade["base"][k] for k in grade["base"])


def test_report_laws(spark, data_root):
    gold = J.gold_rows(spark, f"{data_root}/odd")
    n = gold.count()
    d = reports.score_distribution(gold).collect()[0]
    assert d.pass_count + d.fail_count == d.total_students == n
    assert d.min_grade <= d.avg_grade <= d.max_grade
    assert sum(r.so_sinh_vien for r in reports.grade_histogram(gold).collect()) == n
    assert sum(r.student_count for r in reports.attendance_impact(gold).collect()) == n
    per_course = reports.score_distribution(gold, by=("course_id",))
    assert per_course.filter("pass_count + fail_count <> total_students").count() == 0
    rows = J.score_rows(spark, f"{data_root}/odd")
    assert J.score_quarantine(spark, f"{data_root}/odd").count() + J.silver_rows(
        spark, f"{data_root}/odd").count() == rows.count()
    risk = J.risk_alert_list(spark, f"{data_root}/odd")
    assert risk.filter("not (low_grade or low_lectures or low_labs)").count() == 0


def test_rerun_with_same_clock_gives_identical_tables(spark, sf001):
    root = new_run_folder(spark, "rerun")
    at = dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc)
    src = tables.table_path(sf001, "score_rows")
    first = {}
    for attempt in range(2):
        medallion.medallion_etl(spark, src, root, at)
        snap = {t: rows_of_spark(tables.table_scan(spark, medallion.layer_path(root, t)))
                for t in medallion.LAYER_TABLES}
        if attempt == 0:
            first = snap
    assert snap == first
    hist = history.write_history(spark, root).collect()
    per_table = {}
    for r in hist:
        per_table.setdefault(r.table_name, []).append(r.version)
    assert per_table == {t: [1, 0] for t in medallion.LAYER_TABLES}


def test_overwrite_replaces_schema(spark):
    path = os.path.join(new_run_folder(spark, "schema"), "t")
    tables.table_overwrite(spark.createDataFrame([(1, "a")], "id int, s string"), path)
    tables.table_overwrite(spark.createDataFrame([(2.5,)], "x double"), path)
    back = tables.table_scan(spark, path)
    assert back.columns == ["x"] and back.collect()[0].x == 2.5
    assert tables.try_table_scan(spark, path + "-absent") is None
    assert tables.table_scan(spark, path).select(F.sum("x")).collect()[0][0] == 2.5


def test_census_raises_on_unreadable_table(spark):
    import pytest
    from scorelake.operators import quality
    folder = new_run_folder(spark, "corrupt")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.parquet"), "w") as f:
        f.write("not a parquet file")  # deliberately corrupt, made up for the test
    with pytest.raises(Exception):
        quality.table_census(spark, [("broken", folder)]).collect()
    ok = quality.table_census(spark, [("absent", folder + "-none")]).collect()
    assert [(r.table_name, r.present) for r in ok] == [("absent", False)]


def test_layered_job_from_csv_equals_parquet(spark, sf001):
    src = tables.table_path(sf001, "score_rows")
    csv_dir = os.path.join(new_run_folder(spark, "csv-in"), "scores")
    (spark.read.parquet(src).write.option("header", True)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(csv_dir))
    at = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    from_csv = {r.table_name: r.row_count for r in medallion.medallion_etl(
        spark, csv_dir, new_run_folder(spark, "from-csv"), at, fmt="csv").collect()}
    from_parquet = {r.table_name: r.row_count for r in medallion.medallion_etl(
        spark, src, new_run_folder(spark, "from-parquet"), at).collect()}
    assert from_csv == from_parquet
