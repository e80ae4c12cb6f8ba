"""Exact rounding helpers built from plain column expressions.

Three rounding rules appear in the reports:

* scores are rounded half-up on the shortest decimal form of the double,
  which is what Spark's ``round`` does for doubles;
* means of two-decimal grades are taken exactly (sum of whole hundredths as a
  long) and rounded half-up, so the result never depends on summation order
  or partitioning;
* percentages are computed in double arithmetic and rounded to one place,
  half to even on the exact binary value (the rule of Python's ``round``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int = 2) -> Column:
    """Half-up rounding of a double on its shortest decimal form."""
    return F.round(col, places)


def hundredths(col: Column) -> Column:
    """A two-decimal double as a whole number of hundredths (exact)."""
    return round_half_up(col * F.lit(100.0), 0).cast("long")


def exact_mean_2dp(sum_hundredths: Column, n: Column) -> Column:
    """Half-up rounding to 2 places of ``sum_hundredths / 100 / n``.

    Works on integers only: floor((2*S + n) / (2*n)) for S >= 0, and the
    mirror image for negative sums.  Null when ``n`` is 0.
    """
    s = sum_hundredths.cast("long")
    n = n.cast("long")
    pos = F.floor((s * 2 + n) / (n * 2))
    neg = -F.floor((-s * 2 + n) / (n * 2))
    cents = F.when(s >= 0, pos).otherwise(neg)
    return F.when(n > 0, cents.cast("double") / F.lit(100.0))


def _two_sum(a: Column, b: Column) -> tuple[Column, Column]:
    """Knuth's error-free sum: a + b == s + e exactly, s = fl(a + b)."""
    s = a + b
    bb = s - a
    e = (a - (s - bb)) + (b - bb)
    return s, e


def round1_half_even_exact(x: Column) -> Column:
    """Round a double to one decimal place, half to even on its exact value.

    ``10 * x`` is formed exactly as ``s + e`` from the exact products
    ``8 * x`` and ``2 * x``; only when ``s`` is exactly halfway between
    integers does the tiny remainder ``e`` decide the direction.
    """
    s, e = _two_sum(x * F.lit(8.0), x * F.lit(2.0))
    halfway = (s - F.floor(s)) == F.lit(0.5)
    k = (F.when(halfway & (e > 0), F.ceil(s).cast("double"))
         .when(halfway & (e < 0), F.floor(s).cast("double"))
         .otherwise(F.rint(s)))
    return k / F.lit(10.0)


def percent_1dp(count: Column, total: Column) -> Column:
    """count / total * 100 in doubles, rounded as ``round1_half_even_exact``.

    Null when ``total`` is 0 or null.
    """
    pct = count.cast("double") / total.cast("double") * F.lit(100.0)
    return F.when(total > 0, round1_half_even_exact(pct))


def safe_pearson(y: Column, x: Column) -> Column:
    """Pearson correlation that is NULL (not an error) for n < 2 or a constant.

    Uses the regression sums, which skip rows where either side is null, and
    clamps float noise into [-1, 1].
    """
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    # least/greatest skip NULLs, so clamp only a present value
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
