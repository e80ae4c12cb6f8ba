"""Score jobs against independent SQL over the same tables."""

import pytest

from scorelake.plans import score_jobs as J
from scorelake.plans import score_sql as S
from tests.helpers import assert_same_rows, duck

CASES = [
    ("silver_rows", S.SILVER_ROWS, 12),
    ("gold_rows", S.GOLD_ROWS, 12),
    ("grade_histogram", S.GRADE_HISTOGRAM, 12),
    ("course_grade_histogram", S.COURSE_GRADE_HISTOGRAM, 12),
    ("score_distribution", S.SCORE_DISTRIBUTION, 12),
    ("course_score_distribution", S.COURSE_SCORE_DISTRIBUTION, 12),
    ("at_risk_rate", S.AT_RISK_RATE, 12),
    ("run_summary", S.RUN_SUMMARY, 12),
    ("course_cohort_summary", S.COURSE_COHORT_SUMMARY, 12),
    ("attendance_impact", S.ATTENDANCE_IMPACT, 12),
    ("course_attendance_impact", S.COURSE_ATTENDANCE_IMPACT, 12),
    ("top_attendance_groups", S.TOP_ATTENDANCE_GROUPS, 12),
    ("attendance_corr", S.ATTENDANCE_CORR, 9),
    ("gpa_trend_summary", S.GPA_TREND_SUMMARY, 12),
    ("risk_alert_list", S.RISK_ALERT_LIST, 12),
    ("term_faculty_summary", S.TERM_FACULTY_SUMMARY, 12),
    ("course_leaderboard", S.COURSE_LEADERBOARD, 12),
    ("student_summary", S.STUDENT_SUMMARY, 12),
    ("demographic_breakdown", S.DEMOGRAPHIC_BREAKDOWN, 12),
    ("score_quarantine", S.SCORE_QUARANTINE, 12),
    ("ingest_quality_report", S.INGEST_QUALITY_REPORT, 12),
    ("describe_columns", S.DESCRIBE_COLUMNS, 6),
    ("silver_describe", S.SILVER_DESCRIBE, 6),
    ("unknown_course_report", S.UNKNOWN_COURSE_REPORT, 12),
    ("duplicate_submission_report", S.DUPLICATE_SUBMISSION_REPORT, 12),
    ("latest_score_upsert", S.LATEST_SCORE_UPSERT, 12),
    ("latest_gold_refresh", S.LATEST_GOLD_REFRESH, 12),
    ("silver_refresh", S.SILVER_ROWS, 12),
    ("gold_refresh", S.GOLD_ROWS, 12),
    ("risk_reason_summary", S.RISK_REASON_SUMMARY, 12),
    ("correction_band_changes", S.CORRECTION_BAND_CHANGES, 12),
    ("medallion_etl", S.MEDALLION_TABLE_COUNTS, 12),
    ("table_census", S.TABLE_CENSUS, 12),
    ("risk_flag_outcomes", S.RISK_FLAG_OUTCOMES, 12),
    ("course_links", S.COURSE_LINKS, 5),
]


@pytest.mark.parametrize("name,sql,places", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, places, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(getattr(J, name)(spark, data_dir), duck(data_dir), sql, places)


def test_histogram_is_ordered_a_to_f(spark, sf001):
    labels = [r.letter_grade for r in J.grade_histogram(spark, sf001).collect()]
    assert labels == sorted(labels)
    assert [lab[0] for lab in labels] == sorted(lab[0] for lab in labels)


def test_medallion_counts(spark, sf001):
    con = duck(sf001)
    got = {r.table_name: r.row_count for r in J.medallion_etl(spark, sf001).collect()}
    n_rows = con.execute("SELECT count(*) FROM score_rows").fetchall()[0][0]
    n_silver = con.execute(f"SELECT count(*) FROM ({S.SILVER_ROWS})").fetchall()[0][0]
    n_pairs = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT lectures_attended, labs_attended FROM ({S.SILVER_ROWS}))").fetchall()[0][0]
    assert got == {"bronze_students": n_rows, "silver_students_clean": n_silver,
                   "student_gpa_gold": n_silver, "score_distribution_gold": 1,
                   "attendance_impact_gold": n_pairs}


def test_write_history_two_versions(spark, sf001):
    hist = J.write_history(spark, sf001).collect()
    assert len(hist) == 10
    by_table = {}
    for r in hist:
        by_table.setdefault(r.table_name, []).append(r)
    for rows in by_table.values():
        assert [r.version for r in rows] == [1, 0]
        assert rows[0].rows_written == rows[1].rows_written
        assert rows[0].written_at > rows[1].written_at
        assert all(r.operation == "overwrite" for r in rows)


def test_table_census_reports_missing(spark, sf001):
    rows = {r.table_name: r for r in J.table_census(spark, sf001).collect()}
    assert rows["missing_table"].present is False and rows["missing_table"].row_count is None
    assert rows["courses"].row_count == 600 and rows["courses"].column_count == 6
    assert rows["score_rows"].column_count == 16


def test_quantiles_within_rank_error(spark, sf01):
    gold = J.gold_rows(spark, sf01).select("course_id", "grade_10").toPandas()
    q = J.grade_quantiles_approx(spark, sf01).toPandas().set_index("course_id")
    for cid, grp in gold.groupby("course_id"):
        vals = grp.grade_10.sort_values().to_numpy()
        n = len(vals)
        row = q.loc[cid]
        assert row.n == n
        for col, p in (("p25", .25), ("p50", .5), ("p75", .75), ("p90", .9)):
            v = row[col]
            lo_rank = (vals < v).sum() + 1
            hi_rank = (vals <= v).sum()
            assert hi_rank >= lo_rank, "value must occur in the course"
            tol = 0.01 * n + 1
            assert lo_rank - tol <= p * n <= hi_rank + tol
        assert row.p25 <= row.p50 <= row.p75 <= row.p90


def test_distinct_students_within_5pct(spark, sf01):
    con = duck(sf01)
    exact = dict(con.execute(
        "SELECT c.term, count(DISTINCT s.student_id) FROM score_rows s JOIN courses c "
        "ON c.course_id = s.course_id WHERE s.student_id IS NOT NULL GROUP BY c.term").fetchall())
    got = {r.term: r.approx_students for r in J.distinct_students_approx(spark, sf01).collect()}
    assert set(got) == set(exact)
    for term, n in exact.items():
        assert abs(got[term] - n) <= 0.05 * n + 1
