"""Daily updates against results computed anew for every day; course difficulty against a dense least-squares solution."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from scorelake.plans import daily, score_sql
from scorelake.session import new_run_folder
from scorelake.sources.tables import read_table
from tests.helpers import duck, rows_of_spark, rows_of_sql


def expected_days(folder):
    """Compares the results of everything received up to each day with those of the day before."""
    con = duck(folder)
    con.execute("CREATE TABLE every_row AS SELECT * FROM score_rows WHERE received_at IS NOT NULL")
    before, out = {}, []
    for day, received in con.execute("SELECT received_at::DATE, count(*) FROM every_row GROUP BY 1 ORDER BY 1").fetchall():
        con.execute(f"CREATE OR REPLACE VIEW score_rows AS SELECT * FROM every_row WHERE received_at::DATE <= DATE '{day}'")
        now = {row[:2]: row[2:] for row in con.execute(
            f"SELECT course_id, student_id, {', '.join(daily.OUTCOME)} FROM ({score_sql.LATEST_GOLD_REFRESH})").fetchall()}
        out.append((day, received, len(now.keys() - before.keys()), sum(now[k] != before[k] for k in now.keys() & before.keys()),
                    len(before.keys() - now.keys()), len(now)))
        before = now
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_days_equal_results_computed_anew(spark, data_root, name):
    folder = f"{data_root}/{name}"
    want = expected_days(folder)
    rows, root = read_table(spark, folder, "score_rows"), new_run_folder(spark, "daily-test")
    middle = want[len(want) // 2][0]
    first = rows.where(F.to_date("received_at") <= F.lit(middle))
    for batch in (first, first, rows, rows):  # days come twice
        report = daily.take_in(spark, root, batch, buckets=4)
    assert sorted(map(tuple, report.collect())) == want
    results = daily.current_results(spark, root)
    assert rows_of_spark(results) == rows_of_sql(duck(folder), score_sql.LATEST_GOLD_REFRESH)
    summary = daily.course_summary(spark, root)
    assert {r.course_id: r.total_students for r in summary.collect()} == {
        r.course_id: r["count"] for r in results.groupBy("course_id").count().collect()}


def test_no_rows_and_withdrawn_results(spark, sf001):
    root = new_run_folder(spark, "daily-empty")
    row = read_table(spark, sf001, "score_rows").where("student_id is not null").limit(1)
    # made-up marks for a student of the table
    marks = {f"quiz{i}_marks": F.lit(5.0) for i in (1, 2, 3)} | {"midterm_marks": F.lit(20.0), "final_marks": F.lit(40.0)}
    on = lambda day, **other: row.withColumns(marks | {"received_at": F.lit(dt.datetime(2026, 1, day))} | other)
    assert daily.take_in(spark, root, row.limit(0)).count() == 0
    daily.take_in(spark, root, on(1))
    report = daily.take_in(spark, root, on(2, final_marks=F.lit(99.0)))
    assert [tuple(r)[1:] for r in report.orderBy("day").collect()] == [(1, 1, 0, 0, 1), (1, 0, 0, 1, 0)]
    assert daily.take_in(spark, root, on(3)).where("new_results = 1").count() == 2
    assert daily.current_results(spark, root).count() == 1


def dense_solution(results):
    """adjusted_avg per course from one dense least-squares problem, and the smallest course of its group."""
    courses, students = (sorted({r[i] for r in results}) for i in (0, 1))
    column = {("c", c): i for i, c in enumerate(courses)} | {("s", s): len(courses) + i for i, s in enumerate(students)}
    matrix, grades = np.zeros((len(results), len(column))), np.array([r[2] for r in results])
    group = {c: c for c in courses}
    by_student = defaultdict(set)
    for i, (course, student, _) in enumerate(results):
        matrix[i, [column["c", course], column["s", student]]] = 1
        by_student[student].add(course)
    for linked in by_student.values():
        joined = {group[c] for c in linked}
        group = {c: min(joined) if g in joined else g for c, g in group.items()}
    solved = np.linalg.lstsq(matrix, grades, rcond=None)[0]
    members = defaultdict(list)
    for course, _, grade in results:
        members[group[course]].append((grade, solved[column["c", course]]))
    means = {g: np.mean(m, axis=0) for g, m in members.items()}
    return {c: (group[c], means[group[c]][0] + solved[column["c", c]] - means[group[c]][1]) for c in courses}
