"""Component scores, total, 0-10 grade and the Gold labels.

Arithmetic is in doubles, in the documented order, with half-up rounding to
two places at every step; labels read the rounded grade and the first
matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.numeric import round_half_up
from scorelake.policy import DEFAULT_POLICY, PASS_LABEL, FAIL_LABEL, ScorePolicy

SILVER_COLUMNS = [
    "student_id", "name", "age", "gender", "course_id",
    "quiz1_marks", "quiz2_marks", "quiz3_marks", "midterm_marks", "final_marks",
    "previous_gpa", "lectures_attended", "labs_attended",
    "quiz_total", "midterm_pct", "final_pct", "total_score", "grade_10",
]

GOLD_COLUMNS = [
    "student_id", "name", "age", "gender", "course_id",
    "quiz_total", "midterm_pct", "final_pct", "total_score", "grade_10",
    "previous_gpa", "letter_grade", "pass_fail", "at_risk", "gpa_trend",
    "lectures_attended", "labs_attended",
]


def component_scores(df: DataFrame, policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """quiz_total (of 30), midterm_pct (of 20) and final_pct (of 50)."""
    q1, q2, q3 = (F.col(c) for c in policy.quiz_cols)
    return df.withColumns({
        "quiz_total": round_half_up((q1 + q2 + q3) / F.lit(policy.quiz_max) * F.lit(policy.quiz_weight)),
        "midterm_pct": round_half_up(F.col("midterm_marks") / F.lit(policy.midterm_max) * F.lit(policy.midterm_weight)),
        "final_pct": round_half_up(F.col("final_marks") / F.lit(policy.final_max) * F.lit(policy.final_weight)),
    })


def total_score(df: DataFrame) -> DataFrame:
    """Sum of the rounded components, out of 100."""
    return df.withColumn("total_score", round_half_up(
        F.col("quiz_total") + F.col("midterm_pct") + F.col("final_pct")))


def grade_10(df: DataFrame, policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """The total rescaled to 0-10."""
    return df.withColumn("grade_10", round_half_up(F.col("total_score") / F.lit(policy.grade_divisor)))


def silver_rows(clean: DataFrame, policy: ScorePolicy = DEFAULT_POLICY,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Score clean rows and project the Silver columns (attendance as double), then those in ``keep``."""
    return (clean
            .withColumns({"lectures_attended": F.col("lectures_attended").cast("double"),
                          "labs_attended": F.col("labs_attended").cast("double")})
            .transform(component_scores, policy)
            .transform(total_score)
            .transform(grade_10, policy)
            .select(*SILVER_COLUMNS, *keep))


def letter_grade(df: DataFrame, policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """One of the labelled bands; a NULL grade falls into the lowest band."""
    g = F.col("grade_10")
    expr = None
    for lower, label in policy.bands:
        expr = (F.when(g >= F.lit(lower), F.lit(label)) if expr is None
                else expr.when(g >= F.lit(lower), F.lit(label)))
    return df.withColumn("letter_grade", expr.otherwise(F.lit(policy.lowest_band)))


def pass_fail(df: DataFrame, policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """'Pass' from the pass mark up, 'Fail' otherwise (NULL grade fails)."""
    return df.withColumn("pass_fail", F.when(F.col("grade_10") >= F.lit(policy.pass_mark),
                                             F.lit(PASS_LABEL)).otherwise(F.lit(FAIL_LABEL)))


def risk_flags(policy: ScorePolicy = DEFAULT_POLICY) -> dict[str, F.Column]:
    """The three risk tests; a NULL input never triggers one."""
    return {
        "low_grade": F.coalesce(F.col("grade_10") < F.lit(policy.risk_grade_below), F.lit(False)),
        "low_lectures": F.coalesce(F.col("lectures_attended") < F.lit(policy.risk_lectures_below), F.lit(False)),
        "low_labs": F.coalesce(F.col("labs_attended") < F.lit(policy.risk_labs_below), F.lit(False)),
    }


def at_risk(df: DataFrame, policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """True on a low grade, few lectures or few labs; never NULL."""
    f = risk_flags(policy)
    return df.withColumn("at_risk", f["low_grade"] | f["low_lectures"] | f["low_labs"])


def gpa_trend(df: DataFrame, policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """Up, down or stable against the previous GPA times ``previous_factor``.

    NULL previous GPA is stable; NaN compares above every number (down).
    """
    up, down, stable = policy.trend_labels
    prev = F.col("previous_gpa") * F.lit(policy.previous_factor)
    return df.withColumn("gpa_trend",
                         F.when(F.col("grade_10") > prev, F.lit(up))
                         .when(F.col("grade_10") < prev, F.lit(down))
                         .otherwise(F.lit(stable)))


def student_gpa(silver: DataFrame, policy: ScorePolicy = DEFAULT_POLICY,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Label Silver rows and project the Gold student table, then the columns in ``keep``."""
    return (silver.transform(letter_grade, policy)
            .transform(pass_fail, policy)
            .transform(at_risk, policy)
            .transform(gpa_trend, policy)
            .select(*GOLD_COLUMNS, *keep))


def status_filter(gold: DataFrame, at_risk_only: bool | None = None,
                  passed: bool | None = None) -> DataFrame:
    """Select at-risk and/or passing (or failing) students."""
    out = gold
    if at_risk_only is not None:
        out = out.filter(F.col("at_risk") == F.lit(at_risk_only))
    if passed is not None:
        out = out.filter(F.col("pass_fail") == F.lit(PASS_LABEL if passed else FAIL_LABEL))
    return out
