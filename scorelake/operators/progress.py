"""How students fare from one term to the next.

All reports take results: one Gold row per course and student, with the course's ``term``.
Terms follow each other in the order of their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.numeric import hundredths, percent_1dp
from scorelake.policy import FAIL_LABEL


def risk_flag_outcomes(results: DataFrame) -> DataFrame:
    """Per term and risk flag: students, how many returned in the next term, and how many then failed a course.

    A student is flagged in a term when any result in it is at risk.  The last term has no row.
    """
    failed = F.col("pass_fail") == FAIL_LABEL
    students = results.groupBy("term", "student_id").agg(F.max("at_risk").alias("flagged"), F.max(failed).alias("failed"))
    # one row per term of the calendar
    order = Window.orderBy("term")
    calendar = F.broadcast(results.select("term").distinct().withColumn("next_term", F.lead("term").over(order)))
    later = Window.partitionBy("student_id").orderBy("term")
    followed = (students.withColumns({"_term": F.lead("term").over(later), "_failed": F.lead("failed").over(later)})
                .join(calendar, "term").where("next_term is not null")
                .withColumn("returned", F.coalesce(F.col("_term") == F.col("next_term"), F.lit(False))))
    counted = followed.groupBy("term", "flagged").agg(
        F.count("*").alias("students"), F.count_if("returned").alias("returned"),
        F.count_if(F.col("returned") & F.col("_failed")).alias("failed_next"))
    return counted.withColumn("failed_pct", percent_1dp(F.col("failed_next"), F.col("returned")))


def course_links(results: DataFrame) -> DataFrame:
    """Pairs of courses of different terms with students in both, the earlier course first.

    The correlation of their grades is computed from whole hundredths, so it does not
    depend on the order of summation; it is null where either course's grades are all equal.
    """
    side = lambda name: results.select("student_id", F.col("course_id").alias(f"{name}_course_id"),
                                       F.col("term").alias(f"{name}_term"), hundredths(F.col("grade_10")).alias(name),
                                       (F.col("pass_fail") == FAIL_LABEL).alias(f"{name}_failed"))
    pairs = side("first").join(side("second"), "student_id").where("first_term < second_term")
    total = lambda a, b=None: F.sum((F.col(a) * F.col(b) if b else F.col(a)).cast("decimal(20,0)"))
    sums = pairs.groupBy("first_course_id", "second_course_id").agg(
        F.count("*").alias("shared_students"), total("first").alias("x"), total("second").alias("y"),
        total("first", "first").alias("xx"), total("second", "second").alias("yy"), total("first", "second").alias("xy"),
        F.count_if("first_failed").alias("failed_first"), F.count_if("second_failed").alias("failed_second"),
        F.count_if(F.col("first_failed") & F.col("second_failed")).alias("failed_both"))
    spread = lambda a, b, ab: F.expr(f"cast(shared_students as decimal(19,0)) * cast({ab} as decimal(19,0)) "
                                     f"- cast({a} as decimal(19,0)) * cast({b} as decimal(19,0))").cast("double")
    sizes = F.sqrt(spread("x", "x", "xx")) * F.sqrt(spread("y", "y", "yy"))
    return sums.select("first_course_id", "second_course_id", "shared_students",
                       F.round(F.when(sizes > 0, spread("x", "y", "xy") / sizes), 6).alias("grade_corr"),
                       "failed_first", "failed_second", "failed_both")
