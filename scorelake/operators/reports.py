"""Gold reports: histograms, distributions, cohort summaries, attendance.

Every report is one grouped aggregation (partial aggregation on the map side,
then one shuffle on the group keys), so a course holding a large share of
all rows costs one partial row per map task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.numeric import (exact_mean_2dp, hundredths, percent_1dp,
                                         round_half_up, safe_pearson)
from scorelake.operators.scoring import risk_flags
from scorelake.policy import DEFAULT_POLICY, FAIL_LABEL, PASS_LABEL, ScorePolicy


def _n() -> Column:
    return F.count(F.lit(1))


def _mean_grade_parts() -> list[Column]:
    return [F.sum(hundredths(F.col("grade_10"))).alias("_grade_cents"),
            F.count("grade_10").alias("_grade_n")]


def _mean_grade() -> Column:
    return exact_mean_2dp(F.col("_grade_cents"), F.col("_grade_n"))


def _count_if(pred: Column) -> Column:
    return F.count(F.when(pred, F.lit(1)))


def _grouped(df: DataFrame, by: tuple[str, ...] | list[str]):
    return df.groupBy(*by) if by else df.groupBy()


def grade_histogram(gold: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per letter-grade band (``so_sinh_vien``); empty bands are absent."""
    return (gold.groupBy(*by, "letter_grade")
            .agg(_n().alias("so_sinh_vien")))


def sorted_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Order a report by its keys (for the histogram: band A to F)."""
    return df.orderBy(*keys)


def score_distribution(gold: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Count, mean/min/max/sample-stddev of the grade, pass/fail/risk counts."""
    agg = _grouped(gold, by).agg(
        _n().alias("total_students"),
        *_mean_grade_parts(),
        F.min("grade_10").alias("_min"),
        F.max("grade_10").alias("_max"),
        F.stddev_samp("grade_10").alias("_sd"),
        _count_if(F.col("pass_fail") == PASS_LABEL).alias("pass_count"),
        _count_if(F.col("pass_fail") == FAIL_LABEL).alias("fail_count"),
        _count_if(F.col("at_risk")).alias("at_risk_count"),
    )
    return agg.select(
        *by, "total_students",
        _mean_grade().alias("avg_grade"),
        round_half_up(F.col("_min")).alias("min_grade"),
        round_half_up(F.col("_max")).alias("max_grade"),
        round_half_up(F.col("_sd")).alias("stddev_grade"),
        "pass_count", "fail_count", "at_risk_count")


def at_risk_rate(gold: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """At-risk count, total and percentage."""
    agg = _grouped(gold, by).agg(_count_if(F.col("at_risk")).alias("at_risk_count"),
                                 _n().alias("total"))
    return agg.select(*by, "at_risk_count", "total",
                      percent_1dp(F.col("at_risk_count"), F.col("total")).alias("at_risk_pct"))


def cohort_summary(gold: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Total; pass, fail (total - pass) and risk counts with shares; mean grade."""
    agg = _grouped(gold, by).agg(
        _n().alias("total"),
        _count_if(F.col("pass_fail") == PASS_LABEL).alias("pass_count"),
        _count_if(F.col("at_risk")).alias("at_risk_count"),
        *_mean_grade_parts())
    fail = (F.col("total") - F.col("pass_count"))
    return agg.select(
        *by, "total", "pass_count",
        percent_1dp(F.col("pass_count"), F.col("total")).alias("pass_pct"),
        fail.alias("fail_count"),
        percent_1dp(fail, F.col("total")).alias("fail_pct"),
        "at_risk_count",
        percent_1dp(F.col("at_risk_count"), F.col("total")).alias("at_risk_pct"),
        _mean_grade().alias("avg_grade"))


def attendance_impact(gold: DataFrame, keys: tuple[str, ...] = ("lectures_attended", "labs_attended"),
                      by: tuple[str, ...] = ()) -> DataFrame:
    """Row count and exact mean grade per attendance level (NULL is a level)."""
    return (gold.groupBy(*by, *keys)
            .agg(_n().alias("student_count"), *_mean_grade_parts())
            .select(*by, *keys, "student_count", _mean_grade().alias("avg_grade")))


def attendance_corr(gold: DataFrame, factors: tuple[str, ...] = ("lectures_attended", "labs_attended"),
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Pearson r of each attendance column with the grade, one row per factor."""
    aggs = []
    for i, f in enumerate(factors):
        aggs += [F.count(f).alias(f"_n{i}"),
                 safe_pearson(F.col("grade_10"), F.col(f).cast("double")).alias(f"_r{i}")]
    wide = _grouped(gold, by).agg(*aggs)
    stack = ", ".join(f"'{f}', _n{i}, _r{i}" for i, f in enumerate(factors))
    return wide.selectExpr(*by, f"stack({len(factors)}, {stack}) as (factor, n, pearson_r)")


def top_attendance_groups(impact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` attendance groups with the highest mean grade, ranked 1..k."""
    order = [F.col("avg_grade").desc_nulls_last(),
             F.col("lectures_attended").asc_nulls_last(),
             F.col("labs_attended").asc_nulls_last()]
    ranked = impact.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return (ranked.filter(F.col("rank") <= k)
            .select("rank", "lectures_attended", "labs_attended", "student_count", "avg_grade"))


def risk_alert_list(gold: DataFrame, policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """At-risk students with the reason flags; exact repeats collapse."""
    return (gold.filter(F.col("at_risk"))
            .select("course_id", "student_id", "name", "grade_10",
                    "lectures_attended", "labs_attended")
            .distinct()
            .withColumns(risk_flags(policy)))


def gpa_trend_summary(gold: DataFrame, by: tuple[str, ...] = ("course_id",)) -> DataFrame:
    """Rows per GPA trend label within each group."""
    return gold.groupBy(*by, "gpa_trend").agg(_n().alias("student_count"))


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (gap-free ranks).

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a group holding most rows ships only ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def course_leaderboard(gold: DataFrame, k: int = 10) -> DataFrame:
    """Best ``k`` students per course by their highest grade, ties by id."""
    best = gold.groupBy("course_id", "student_id").agg(F.max("grade_10").alias("grade_10"))
    top = top_per_group(best, ["course_id"],
                        [F.col("grade_10").desc(), F.col("student_id").asc()], k)
    return top.select("course_id", "rank", "student_id", "grade_10")


def student_summary(gold: DataFrame) -> DataFrame:
    """Per student across courses: counts, exact mean, extremes, fails, risk."""
    return (gold.groupBy("student_id")
            .agg(F.countDistinct("course_id").alias("course_count"),
                 _n().alias("row_count"), *_mean_grade_parts(),
                 F.min("grade_10").alias("min_grade"),
                 F.max("grade_10").alias("max_grade"),
                 _count_if(F.col("pass_fail") == FAIL_LABEL).alias("fail_count"),
                 F.max(F.col("at_risk").cast("int")).alias("_risk"))
            .select("student_id", "course_count", "row_count",
                    _mean_grade().alias("avg_grade"), "min_grade", "max_grade",
                    "fail_count", (F.col("_risk") == 1).alias("ever_at_risk")))


def demographic_breakdown(gold: DataFrame) -> DataFrame:
    """Grade summary by gender and age exactly as recorded."""
    return (gold.groupBy("gender", "age")
            .agg(_n().alias("total_students"), *_mean_grade_parts(),
                 _count_if(F.col("pass_fail") == PASS_LABEL).alias("pass_count"),
                 _count_if(F.col("at_risk")).alias("at_risk_count"))
            .select("gender", "age", "total_students", _mean_grade().alias("avg_grade"),
                    "pass_count", "at_risk_count"))


def grade_quantiles_approx(gold: DataFrame, by: tuple[str, ...] = ("course_id",),
                           accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles and 90th percentile per group.

    ``percentile_approx`` returns values seen in the data with rank error at
    most n / accuracy; the sketches merge map-side, so no group is gathered.
    """
    q = F.percentile_approx("grade_10", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (gold.groupBy(*by).agg(_n().alias("n"), q.alias("_q"))
            .select(*by, "n", *[F.col("_q")[i].alias(name)
                                for i, name in enumerate(["p25", "p50", "p75", "p90"])]))


def describe_numeric(df: DataFrame, cols: list[str], with_nan_count: bool = True) -> DataFrame:
    """Typed summary per column: count, NaN count, mean, sample stddev, min, max.

    NULL and NaN are left out of the statistics.  One aggregation pass, then
    ``stack`` turns the wide row into one row per column.
    """
    def clean(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v), v)

    aggs = []
    for i, c in enumerate(cols):
        ok = clean(c)
        aggs += [F.count(ok).alias(f"_c{i}"),
                 F.count(F.when(F.isnan(F.col(c).cast("double")), F.lit(1))).alias(f"_nan{i}"),
                 F.avg(ok).alias(f"_m{i}"), F.stddev_samp(ok).alias(f"_s{i}"),
                 F.min(ok).alias(f"_lo{i}"), F.max(ok).alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    if with_nan_count:
        parts = ", ".join(f"'{c}', _c{i}, _nan{i}, _m{i}, _s{i}, _lo{i}, _hi{i}" for i, c in enumerate(cols))
        names = "column_name, value_count, nan_count, mean, stddev, min_value, max_value"
    else:
        parts = ", ".join(f"'{c}', _c{i}, _m{i}, _s{i}, _lo{i}, _hi{i}" for i, c in enumerate(cols))
        names = "column_name, value_count, mean, stddev, min_value, max_value"
    return wide.selectExpr(f"stack({len(cols)}, {parts}) as ({names})")


def preview(df: DataFrame, n: int, cols: list[str] | None = None,
            order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, optionally projected and ordered by a unique key.

    Ordering makes the preview repeatable; Spark runs it as a top-k
    (``TakeOrderedAndProject``) rather than a full sort.
    """
    out = df.select(*cols) if cols else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def risk_reason_summary(gold: DataFrame, by: tuple[str, ...] = ("course_id",),
                        policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per group: at-risk rows and how many carry each risk reason.

    A row can carry several reasons, so the reason counts may sum to more
    than ``at_risk_rows``.
    """
    flags = risk_flags(policy)
    low_grade, low_lectures, low_labs = flags["low_grade"], flags["low_lectures"], flags["low_labs"]
    return (gold.groupBy(*by)
            .agg(_n().alias("total_rows"),
                 _count_if(F.col("at_risk")).alias("at_risk_rows"),
                 _count_if(low_grade).alias("low_grade_rows"),
                 _count_if(low_lectures).alias("low_lectures_rows"),
                 _count_if(low_labs).alias("low_labs_rows"),
                 _count_if(low_grade & ~low_lectures & ~low_labs).alias("grade_only_rows")))
