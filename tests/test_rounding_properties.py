"""Rounding helpers against Python's exact arithmetic on many generated inputs."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorelake.functions.numeric import exact_mean_2dp, percent_1dp, round1_half_even_exact

pairs = st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)), min_size=1, max_size=300)


@settings(max_examples=5, deadline=None)
@given(pairs)
def test_percent_matches_python_round(spark, data):
    rows = [(min(c, n), n) for c, n in data]
    df = spark.createDataFrame(rows, "c long, n long")
    got = [r.p for r in df.select(percent_1dp(F.col("c"), F.col("n")).alias("p")).collect()]
    assert got == [round(c / n * 100, 1) for c, n in rows]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(0, 1000, allow_nan=False), min_size=1, max_size=300))
def test_one_place_half_even_on_binary_value(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.r for r in df.select(round1_half_even_exact(F.col("x")).alias("r")).collect()]
    assert got == [round(x, 1) for x in xs]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.integers(0, 1000), min_size=1, max_size=40), min_size=1, max_size=50))
def test_exact_mean_half_up(spark, groups):
    rows = [(i, sum(g), len(g)) for i, g in enumerate(groups)]
    df = spark.createDataFrame(rows, "g int, s long, n long")
    got = {r.g: r.m for r in df.select("g", exact_mean_2dp(F.col("s"), F.col("n")).alias("m")).collect()}
    want = {g: float((Decimal(s) / Decimal(100) / Decimal(n)).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for g, s, n in rows}
    assert got == want


ties = st.integers(-200000, 200000).map(lambda k: k / 1000)
anything = st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(ties, anything, st.sampled_from(
    [1.005, 2.675, 0.285, 1.115, 8.345, 4.35, -1.005, -0.005, 0.0, -0.0, 1e13 + 0.125])),
    min_size=1, max_size=400), st.sampled_from([0, 1, 2]))
def test_fast_half_up_equals_spark_round(spark, xs, places):
    from scorelake.functions.numeric import round_half_up
    df = spark.createDataFrame([(x,) for x in xs] + [(None,), (float("nan"),)], "x double")
    rows = df.select(round_half_up(F.col("x"), places).alias("a"), F.round("x", places).alias("b")).collect()
    for r in rows:
        if r.b is None or r.b != r.b:
            assert (r.a is None) == (r.b is None)
        else:
            assert r.a == r.b
