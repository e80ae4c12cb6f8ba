"""Independent SQL statements of what the score jobs return.

Each constant is one standard-SQL statement over the input tables registered
as views under their own names (score_rows, courses).  They are written for
an embedded SQL engine (DuckDB) and serve as test expectations for the
Spark jobs: rounding is spelled out on exact decimal text rather than on
doubles, so both engines must agree to the last digit.
"""

from __future__ import annotations


def half_up_2(expr: str) -> str:
    """Half-up to 2 places on the shortest decimal text of a double."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


def exact_mean_2(sum_cents: str, n: str) -> str:
    """Half-up mean of whole hundredths, in integers; NULL when n = 0."""
    return (f"CASE WHEN ({n}) > 0 THEN CAST((2 * ({sum_cents}) + ({n})) // (2 * ({n})) AS DOUBLE) / 100.0 END")


def cents(expr: str) -> str:
    return f"CAST(round(({expr}) * 100) AS BIGINT)"


def pct_1(count: str, total: str) -> str:
    """count/total*100 in doubles, rounded half-even on the exact binary value.

    The exact binary expansion is printed with 70 decimals; the digits after
    the first decimal place decide between down, tie and up.
    """
    x = f"(CAST(({count}) AS DOUBLE) / CAST(({total}) AS DOUBLE) * 100.0)"
    s = f"printf('%.70f', {x})"
    head = f"CAST(substr({s}, 1, strpos({s}, '.') + 1) AS DECIMAL(38,1))"
    digit = f"CAST(substr({s}, strpos({s}, '.') + 1, 1) AS INTEGER)"
    rest = f"substr({s}, strpos({s}, '.') + 2)"
    tie = "'5' || repeat('0', 68)"
    up = (f"CASE WHEN {rest} > {tie} THEN 1 WHEN {rest} < {tie} THEN 0 "
          f"WHEN {digit} % 2 = 1 THEN 1 ELSE 0 END")
    return f"CASE WHEN ({total}) > 0 THEN CAST({head} + {up} * 0.1 AS DOUBLE) END"


def _ok(col: str, lo: float, hi: float) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}) AND {col} >= {lo} AND {col} <= {hi})"


MARKS = [("quiz1_marks", 0, 10), ("quiz2_marks", 0, 10), ("quiz3_marks", 0, 10),
         ("midterm_marks", 0, 30), ("final_marks", 0, 50)]
CLEAN_PREDICATE = "student_id IS NOT NULL AND " + " AND ".join(_ok(c, lo, hi) for c, lo, hi in MARKS)

SILVER_CTES = f"""
clean AS (SELECT * FROM score_rows WHERE {CLEAN_PREDICATE}),
comp AS (
  SELECT *, {half_up_2('(quiz1_marks + quiz2_marks + quiz3_marks) / 30.0 * 30.0')} AS quiz_total,
            {half_up_2('midterm_marks / 30.0 * 20.0')} AS midterm_pct,
            {half_up_2('final_marks / 50.0 * 50.0')} AS final_pct
  FROM clean),
tot AS (SELECT *, {half_up_2('quiz_total + midterm_pct + final_pct')} AS total_score FROM comp),
silver AS (
  SELECT student_id, name, age, gender, course_id, quiz1_marks, quiz2_marks, quiz3_marks,
         midterm_marks, final_marks, previous_gpa,
         CAST(lectures_attended AS DOUBLE) AS lectures_attended,
         CAST(labs_attended AS DOUBLE) AS labs_attended,
         quiz_total, midterm_pct, final_pct, total_score,
         {half_up_2('total_score / 10.0')} AS grade_10
  FROM tot)"""

GOLD_CTES = SILVER_CTES + """,
gold AS (
  SELECT student_id, name, age, gender, course_id, quiz_total, midterm_pct, final_pct,
         total_score, grade_10, previous_gpa,
         CASE WHEN grade_10 >= 8.5 THEN 'A - Xuất sắc' WHEN grade_10 >= 7.0 THEN 'B - Giỏi'
              WHEN grade_10 >= 5.5 THEN 'C - Khá' WHEN grade_10 >= 4.0 THEN 'D - Trung bình'
              ELSE 'F - Yếu / Không đạt' END AS letter_grade,
         CASE WHEN grade_10 >= 4.0 THEN 'Pass' ELSE 'Fail' END AS pass_fail,
         (coalesce(grade_10 < 5.0, false) OR coalesce(lectures_attended < 3, false)
          OR coalesce(labs_attended < 2, false)) AS at_risk,
         CASE WHEN grade_10 > previous_gpa THEN '↑ Cải thiện'
              WHEN grade_10 < previous_gpa THEN '↓ Giảm sút' ELSE '→ Ổn định' END AS gpa_trend,
         lectures_attended, labs_attended
  FROM silver)"""

_MEAN = exact_mean_2(f"sum({cents('grade_10')})", "count(*)")

SILVER_ROWS = f"WITH {SILVER_CTES} SELECT * FROM silver"

GOLD_ROWS = f"WITH {GOLD_CTES} SELECT * FROM gold"

GRADE_HISTOGRAM = f"""WITH {GOLD_CTES}
SELECT letter_grade, count(*) AS so_sinh_vien FROM gold GROUP BY letter_grade ORDER BY letter_grade"""

COURSE_GRADE_HISTOGRAM = f"""WITH {GOLD_CTES}
SELECT course_id, letter_grade, count(*) AS so_sinh_vien FROM gold GROUP BY course_id, letter_grade"""


def _distribution(keys: str) -> str:
    sel = f"{keys}, " if keys else ""
    grp = f"GROUP BY {keys}" if keys else ""
    return f"""WITH {GOLD_CTES}
SELECT {sel}count(*) AS total_students, {_MEAN} AS avg_grade,
       {half_up_2('min(grade_10)')} AS min_grade, {half_up_2('max(grade_10)')} AS max_grade,
       {half_up_2('stddev_samp(grade_10)')} AS stddev_grade,
       count(*) FILTER (WHERE pass_fail = 'Pass') AS pass_count,
       count(*) FILTER (WHERE pass_fail = 'Fail') AS fail_count,
       count(*) FILTER (WHERE at_risk) AS at_risk_count
FROM gold {grp}"""


SCORE_DISTRIBUTION = _distribution("")
COURSE_SCORE_DISTRIBUTION = _distribution("course_id")

AT_RISK_RATE = f"""WITH {GOLD_CTES}
SELECT count(*) FILTER (WHERE at_risk) AS at_risk_count, count(*) AS total,
       {pct_1('count(*) FILTER (WHERE at_risk)', 'count(*)')} AS at_risk_pct
FROM gold"""


def _cohort(keys: str) -> str:
    p = "count(*) FILTER (WHERE pass_fail = 'Pass')"
    r = "count(*) FILTER (WHERE at_risk)"
    sel = f"{keys}, " if keys else ""
    grp = f"GROUP BY {keys}" if keys else ""
    return f"""SELECT {sel}count(*) AS total, {p} AS pass_count, {pct_1(p, 'count(*)')} AS pass_pct,
       count(*) - {p} AS fail_count, {pct_1(f'count(*) - {p}', 'count(*)')} AS fail_pct,
       {r} AS at_risk_count, {pct_1(r, 'count(*)')} AS at_risk_pct, {_MEAN} AS avg_grade
FROM gold {grp}"""


RUN_SUMMARY = f"WITH {GOLD_CTES} {_cohort('')}"

COURSE_COHORT_SUMMARY = f"""WITH {GOLD_CTES}, s AS ({_cohort('course_id')})
SELECT s.course_id, c.course_code, c.term, s.total, s.pass_count, s.pass_pct, s.fail_count,
       s.fail_pct, s.at_risk_count, s.at_risk_pct, s.avg_grade
FROM s LEFT JOIN courses c ON c.course_id = s.course_id"""

ATTENDANCE_IMPACT = f"""WITH {GOLD_CTES}
SELECT lectures_attended, labs_attended, count(*) AS student_count, {_MEAN} AS avg_grade
FROM gold GROUP BY lectures_attended, labs_attended"""

COURSE_ATTENDANCE_IMPACT = f"""WITH {GOLD_CTES}
SELECT course_id, lectures_attended, labs_attended, count(*) AS student_count, {_MEAN} AS avg_grade
FROM gold GROUP BY course_id, lectures_attended, labs_attended"""

TOP_ATTENDANCE_GROUPS = f"""WITH {GOLD_CTES}, a AS (
SELECT lectures_attended, labs_attended, count(*) AS student_count, {_MEAN} AS avg_grade
FROM gold GROUP BY lectures_attended, labs_attended)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_grade DESC NULLS LAST,
              lectures_attended ASC NULLS LAST, labs_attended ASC NULLS LAST) AS INTEGER) AS rank,
         lectures_attended, labs_attended, student_count, avg_grade FROM a) t
WHERE rank <= 20"""

ATTENDANCE_CORR = f"""WITH {GOLD_CTES}
SELECT 'lectures_attended' AS factor, count(lectures_attended) AS n,
       CASE WHEN count(lectures_attended) >= 2 AND var_pop(lectures_attended) > 0
            THEN greatest(-1.0, least(1.0, corr(grade_10, lectures_attended))) END AS pearson_r
FROM gold
UNION ALL
SELECT 'labs_attended', count(labs_attended),
       CASE WHEN count(labs_attended) >= 2 AND var_pop(labs_attended) > 0
            THEN greatest(-1.0, least(1.0, corr(grade_10, labs_attended))) END
FROM gold"""

GPA_TREND_SUMMARY = f"""WITH {GOLD_CTES}
SELECT course_id, gpa_trend, count(*) AS student_count FROM gold GROUP BY course_id, gpa_trend"""

RISK_ALERT_LIST = f"""WITH {GOLD_CTES}
SELECT DISTINCT course_id, student_id, name, grade_10, lectures_attended, labs_attended,
       coalesce(grade_10 < 5.0, false) AS low_grade,
       coalesce(lectures_attended < 3, false) AS low_lectures,
       coalesce(labs_attended < 2, false) AS low_labs
FROM gold WHERE at_risk"""

TERM_FACULTY_SUMMARY = f"""WITH {GOLD_CTES}
SELECT c.term, c.faculty, count(*) AS row_count, count(DISTINCT g.student_id) AS student_count,
       {_MEAN} AS avg_grade,
       {pct_1("count(*) FILTER (WHERE pass_fail = 'Pass')", 'count(*)')} AS pass_pct,
       {pct_1('count(*) FILTER (WHERE at_risk)', 'count(*)')} AS at_risk_pct
FROM gold g JOIN courses c ON c.course_id = g.course_id GROUP BY c.term, c.faculty"""

COURSE_LEADERBOARD = f"""WITH {GOLD_CTES}, best AS (
  SELECT course_id, student_id, max(grade_10) AS grade_10 FROM gold GROUP BY course_id, student_id)
SELECT course_id, rank, student_id, grade_10 FROM (
  SELECT course_id, student_id, grade_10,
         CAST(row_number() OVER (PARTITION BY course_id ORDER BY grade_10 DESC, student_id) AS INTEGER) AS rank
  FROM best) t WHERE rank <= 10"""

STUDENT_SUMMARY = f"""WITH {GOLD_CTES}
SELECT student_id, count(DISTINCT course_id) AS course_count, count(*) AS row_count,
       {_MEAN} AS avg_grade, min(grade_10) AS min_grade, max(grade_10) AS max_grade,
       count(*) FILTER (WHERE pass_fail = 'Fail') AS fail_count, bool_or(at_risk) AS ever_at_risk
FROM gold GROUP BY student_id"""

DEMOGRAPHIC_BREAKDOWN = f"""WITH {GOLD_CTES}
SELECT gender, age, count(*) AS total_students, {_MEAN} AS avg_grade,
       count(*) FILTER (WHERE pass_fail = 'Pass') AS pass_count,
       count(*) FILTER (WHERE at_risk) AS at_risk_count
FROM gold GROUP BY gender, age"""

SCORE_QUARANTINE = f"""
SELECT *, CASE WHEN student_id IS NULL THEN 'missing_student_id'
  WHEN {' OR '.join(f'{c} IS NULL OR isnan({c})' for c, _, _ in MARKS)} THEN 'missing_mark'
  ELSE 'mark_out_of_range' END AS reason
FROM score_rows WHERE NOT ({CLEAN_PREDICATE})"""

INGEST_QUALITY_REPORT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND (isnan({c}) OR {c} < {lo} OR {c} > {hi}))"
       if (lo, hi) != (None, None) else "CAST(NULL AS BIGINT)")
    + " AS out_of_range_count FROM score_rows"
    for c, t, lo, hi in [
        ("student_id", "bigint", None, None), ("name", "string", None, None),
        ("age", "int", None, None), ("gender", "string", None, None),
        ("quiz1_marks", "double", 0, 10), ("quiz2_marks", "double", 0, 10),
        ("quiz3_marks", "double", 0, 10), ("midterm_marks", "double", 0, 30),
        ("final_marks", "double", 0, 50), ("previous_gpa", "double", None, None),
        ("lectures_attended", "int", None, None), ("labs_attended", "int", None, None),
        ("course_id", "bigint", None, None), ("source_file", "string", None, None),
        ("row_no", "int", None, None), ("received_at", "timestamp", None, None)])


def _describe(source: str, cols: list[str], with_nan: bool) -> str:
    parts = []
    for c in cols:
        v = f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"
        nan = f"count(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE))) AS nan_count, " if with_nan else ""
        # deviation of values shifted by the column's smallest value, against cancellation
        shift = f"coalesce((SELECT min({v}) FROM {source}), 0)"
        parts.append(f"SELECT '{c}' AS column_name, count({v}) AS value_count, {nan}"
                     f"avg({v}) AS mean, stddev_samp({v} - {shift}) AS stddev, min({v}) AS min_value, "
                     f"max({v}) AS max_value FROM {source}")
    return " UNION ALL ".join(parts)


DESCRIBE_COLUMNS = _describe("score_rows", [
    "student_id", "age", "quiz1_marks", "quiz2_marks", "quiz3_marks", "midterm_marks",
    "final_marks", "previous_gpa", "lectures_attended", "labs_attended", "course_id", "row_no"], True)

SILVER_DESCRIBE = f"WITH {SILVER_CTES} " + _describe("silver", ["total_score", "grade_10", "previous_gpa"], False)

UNKNOWN_COURSE_REPORT = """
SELECT course_id, count(*) AS row_count, count(DISTINCT student_id) AS student_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM score_rows WHERE course_id NOT IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)
GROUP BY course_id"""

DUPLICATE_SUBMISSION_REPORT = """
WITH v AS (SELECT *, count(*) AS copies FROM score_rows WHERE student_id IS NOT NULL
           GROUP BY ALL)
SELECT course_id, student_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_versions,
       count(DISTINCT source_file) AS file_count, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM v GROUP BY course_id, student_id HAVING sum(copies) >= 2"""

LATEST_ORDER = ("received_at DESC NULLS LAST, source_file DESC NULLS LAST, row_no DESC NULLS LAST, "
                 + ", ".join(f"{c} DESC NULLS LAST" for c in [
                     "student_id", "name", "age", "gender", "quiz1_marks", "quiz2_marks",
                     "quiz3_marks", "midterm_marks", "final_marks", "previous_gpa",
                     "lectures_attended", "labs_attended", "course_id"]))

LATEST_SCORE_UPSERT = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY course_id, student_id ORDER BY {LATEST_ORDER}) AS rn
  FROM score_rows WHERE student_id IS NOT NULL) t WHERE rn = 1"""

LATEST_GOLD_REFRESH = GOLD_ROWS.replace(
    "FROM score_rows WHERE", f"FROM ({LATEST_SCORE_UPSERT}) latest WHERE", 1)

RISK_REASON_SUMMARY = f"""WITH {GOLD_CTES}
SELECT course_id, count(*) AS total_rows,
       count(*) FILTER (WHERE at_risk) AS at_risk_rows,
       count(*) FILTER (WHERE grade_10 < 5.0) AS low_grade_rows,
       count(*) FILTER (WHERE lectures_attended < 3) AS low_lectures_rows,
       count(*) FILTER (WHERE labs_attended < 2) AS low_labs_rows,
       count(*) FILTER (WHERE grade_10 < 5.0 AND coalesce(lectures_attended >= 3, true)
                        AND coalesce(labs_attended >= 2, true)) AS grade_only_rows
FROM gold GROUP BY course_id"""

_VERSION_ORDER = LATEST_ORDER

CORRECTION_BAND_CHANGES = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY course_id, student_id ORDER BY {_VERSION_ORDER}) AS newest_rank,
            count(*) OVER (PARTITION BY course_id, student_id) AS n
  FROM score_rows WHERE student_id IS NOT NULL),
ends AS (SELECT * FROM ranked WHERE n >= 2 AND (newest_rank = 1 OR newest_rank = n)),
first_rows AS ({GOLD_ROWS.replace("FROM score_rows WHERE", "FROM (SELECT * EXCLUDE (newest_rank, n) FROM ends WHERE newest_rank = n) s WHERE", 1)}),
last_rows AS ({GOLD_ROWS.replace("FROM score_rows WHERE", "FROM (SELECT * EXCLUDE (newest_rank, n) FROM ends WHERE newest_rank = 1) s WHERE", 1)})
SELECT f.course_id, f.student_id, f.grade_10 AS first_grade, f.letter_grade AS first_band,
       l.grade_10 AS newest_grade, l.letter_grade AS newest_band
FROM first_rows f JOIN last_rows l USING (course_id, student_id)
WHERE f.letter_grade <> l.letter_grade"""

MEDALLION_TABLE_COUNTS = f"""WITH {SILVER_CTES}
SELECT 'bronze_students' AS table_name, (SELECT count(*) FROM score_rows) AS row_count
UNION ALL SELECT 'silver_students_clean', (SELECT count(*) FROM silver)
UNION ALL SELECT 'student_gpa_gold', (SELECT count(*) FROM silver)
UNION ALL SELECT 'score_distribution_gold', 1
UNION ALL SELECT 'attendance_impact_gold',
  (SELECT count(*) FROM (SELECT DISTINCT lectures_attended, labs_attended FROM silver) p)"""

_CENSUS_TABLES = ["courses", "score_rows", "score_uploads", "room_members", "game_actions",
                  "room_events", "feed_lines"]

TABLE_CENSUS = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, true AS present, (SELECT count(*) FROM {t}) AS row_count, "
     f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count" for t in _CENSUS_TABLES]
    + ["SELECT 'missing_table', false, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER)"])

_RESULTS = f"results AS (SELECT g.*, c.term FROM ({LATEST_GOLD_REFRESH}) g JOIN courses c USING (course_id))"

RISK_FLAG_OUTCOMES = f"""WITH {_RESULTS},
terms AS (SELECT term, lead(term) OVER (ORDER BY term) AS next_term FROM (SELECT DISTINCT term FROM results)),
students AS (SELECT term, student_id, bool_or(at_risk) AS flagged, bool_or(pass_fail = 'Fail') AS failed
             FROM results GROUP BY term, student_id),
counted AS (
  SELECT s.term, s.flagged, count(*) AS students, count(n.student_id) AS returned,
         count(*) FILTER (WHERE n.failed) AS failed_next
  FROM students s JOIN terms t ON t.term = s.term AND t.next_term IS NOT NULL
  LEFT JOIN students n ON n.student_id = s.student_id AND n.term = t.next_term
  GROUP BY s.term, s.flagged)
SELECT *, CASE WHEN returned > 0 THEN {pct_1('failed_next', 'returned')} END AS failed_pct FROM counted"""

COURSE_LINKS = f"""WITH {_RESULTS}
SELECT a.course_id AS first_course_id, b.course_id AS second_course_id, count(*) AS shared_students,
       CASE WHEN min(a.grade_10) < max(a.grade_10) AND min(b.grade_10) < max(b.grade_10)
            THEN round(corr(a.grade_10, b.grade_10), 6) END AS grade_corr,
       count(*) FILTER (WHERE a.pass_fail = 'Fail') AS failed_first,
       count(*) FILTER (WHERE b.pass_fail = 'Fail') AS failed_second,
       count(*) FILTER (WHERE a.pass_fail = 'Fail' AND b.pass_fail = 'Fail') AS failed_both
FROM results a JOIN results b ON a.student_id = b.student_id AND a.term < b.term
GROUP BY a.course_id, b.course_id"""
