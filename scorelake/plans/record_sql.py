"""Independent SQL statements of what the student-record jobs return.

Views: score_rows, courses, terms.  Used as test expectations.
"""

from scorelake.plans.score_sql import GOLD_ROWS, LATEST_GOLD_REFRESH, LATEST_ORDER, cents, exact_mean_2

_RESULTS = ("quiz1_marks, quiz2_marks, quiz3_marks, midterm_marks, final_marks, previous_gpa, "
            "lectures_attended, labs_attended")

SCORE_HISTORY = f"""
WITH sent AS (
  SELECT *, row({_RESULTS})::VARCHAR AS results FROM (
    SELECT *, row_number() OVER (PARTITION BY course_id, student_id, received_at ORDER BY {LATEST_ORDER}) AS rn
    FROM score_rows WHERE student_id IS NOT NULL) t WHERE rn = 1),
fresh AS (
  SELECT * FROM (SELECT *, lag(results) OVER (PARTITION BY course_id, student_id ORDER BY received_at) AS before FROM sent) t
  WHERE before IS NULL OR before <> results)
SELECT course_id, student_id, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, lead(received_at) OVER w IS NULL AS is_current, {_RESULTS}, source_file
FROM fresh WINDOW w AS (PARTITION BY course_id, student_id ORDER BY received_at)"""

STUDENT_TRANSCRIPT = f"""
WITH r AS (
  SELECT g.student_id, g.course_id, c.term, c.course_code, c.credits, g.grade_10, g.letter_grade, g.pass_fail,
         {cents('g.grade_10')} * c.credits AS points
  FROM ({LATEST_GOLD_REFRESH}) g JOIN courses c ON c.course_id = g.course_id),
t AS (
  SELECT a.student_id, a.term,
         sum(b.points) FILTER (WHERE b.term = a.term) AS term_points,
         sum(b.credits) FILTER (WHERE b.term = a.term) AS term_credits,
         sum(b.points) AS points, sum(b.credits) AS credits,
         coalesce(sum(b.credits) FILTER (WHERE b.pass_fail = 'Pass'), 0) AS earned
  FROM (SELECT DISTINCT student_id, term FROM r) a JOIN r b ON b.student_id = a.student_id AND b.term <= a.term
  GROUP BY a.student_id, a.term)
SELECT r.student_id, r.course_id, r.term, r.course_code, r.credits, r.grade_10, r.letter_grade,
       {exact_mean_2('t.term_points', 't.term_credits')} AS term_avg,
       {exact_mean_2('t.points', 't.credits')} AS cumulative_avg, CAST(t.earned AS BIGINT) AS credits_earned
FROM r JOIN t ON t.student_id = r.student_id AND t.term = r.term"""

_DATED = """SELECT s.*, c.term, s.received_at > t.grading_deadline AS late
  FROM score_rows s JOIN courses c ON c.course_id = s.course_id JOIN terms t ON t.term = c.term"""
_IN_TIME = f"(SELECT * EXCLUDE (term, late) FROM ({_DATED}) d WHERE NOT late) score_rows"
# every late row is labelled on its own, under a course number that stands for the row
_LATE_GOLD = GOLD_ROWS.replace("FROM score_rows WHERE", "FROM (SELECT * REPLACE (n AS course_id) FROM late_rows) s WHERE", 1)

LATE_UPLOAD_REPORT = f"""
WITH late_rows AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM ({_DATED}) d WHERE late),
labelled AS ({_LATE_GOLD}),
before AS ({LATEST_GOLD_REFRESH.replace("FROM score_rows WHERE", f"FROM {_IN_TIME} WHERE")})
SELECT l.term, l.source_file, count(*) AS late_rows,
       count(*) FILTER (WHERE g.student_id IS NOT NULL AND b.student_id IS NOT NULL AND (g.letter_grade, g.pass_fail, g.at_risk, g.gpa_trend)
                           <> (b.letter_grade, b.pass_fail, b.at_risk, b.gpa_trend)) AS changed_rows
FROM late_rows l LEFT JOIN labelled g ON g.course_id = l.n
LEFT JOIN before b ON b.course_id = l.course_id AND b.student_id = l.student_id
GROUP BY l.term, l.source_file"""
