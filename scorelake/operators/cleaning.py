"""Cleaning of raw score rows into Silver candidates, and the quarantine.

Order of the rules: missing student id, then a missing (null or NaN) mark,
then a mark outside its inclusive range.  Rows are dropped, never clamped,
and duplicates are kept.  Every rule is a plain predicate, so the filter is
pushed into the Parquet scan where the format allows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.policy import DEFAULT_POLICY, ScorePolicy


def _present(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col)


def _all(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds)


def _any(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds)


def mark_in_range(col: str, lo: float, hi: float) -> Column:
    """True when the mark lies in [lo, hi]; false for NaN, null for null."""
    c = F.col(col)
    return ~F.isnan(c) & (c >= F.lit(lo)) & (c <= F.lit(hi))


def cast_numeric(df: DataFrame, cols: list[str], to: str = "double") -> DataFrame:
    """Cast columns to a numeric type; unparsable values become NULL."""
    return df.withColumns({c: F.col(c).try_cast(to) for c in cols})


def drop_incomplete(df: DataFrame, policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """Drop rows missing the student id or any mark (NULL or NaN)."""
    preds = [F.col(policy.required[0]).isNotNull()]
    preds += [_present(F.col(c)) for c in policy.required[1:]]
    return df.filter(_all(preds))


def range_filter(df: DataFrame, policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """Keep rows whose marks all lie inside their inclusive ranges."""
    return df.filter(_all([mark_in_range(c, lo, hi) for c, lo, hi in policy.mark_ranges]))


def is_clean(policy: ScorePolicy = DEFAULT_POLICY) -> Column:
    """Predicate of a row that passes all cleaning rules (never NULL)."""
    return F.coalesce(reject_reason(policy).isNull(), F.lit(False))


def reject_reason(policy: ScorePolicy = DEFAULT_POLICY) -> Column:
    """The first cleaning rule a row breaks, or NULL for a clean row."""
    missing_mark = _any([~_present(F.col(c)) for c in policy.required[1:]])
    out_of_range = _any([~mark_in_range(c, lo, hi) for c, lo, hi in policy.mark_ranges])
    return (F.when(F.col(policy.required[0]).isNull(), F.lit("missing_student_id"))
            .when(missing_mark, F.lit("missing_mark"))
            .when(out_of_range, F.lit("mark_out_of_range")))


def clean_scores(df: DataFrame, policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """Drop incomplete rows, then rows with out-of-range marks."""
    return df.transform(drop_incomplete, policy).transform(range_filter, policy)


def quarantine(df: DataFrame, policy: ScorePolicy = DEFAULT_POLICY) -> DataFrame:
    """Rows that cleaning rejects, with the first rule each one breaks."""
    return (df.withColumn("reason", reject_reason(policy))
              .filter(F.col("reason").isNotNull()))
