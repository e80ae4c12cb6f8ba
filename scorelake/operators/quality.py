"""Profiling and data-quality checks that each take one scan of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.policy import MARK_RANGES
from scorelake.sources.tables import try_table_scan


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and the column names with their types."""
    names = [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(names)).alias("column_count"),
        F.array(*[F.lit(n) for n in names]).alias("columns"))


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row holding each column's NULL count (NaN is not NULL)."""
    cols = cols or df.columns
    return df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in cols])


def out_of_range(col: str, lo: float, hi: float) -> F.Column:
    """A present value outside [lo, hi]; NaN is outside, NULL is not."""
    c = F.col(col)
    return c.isNotNull() & (F.isnan(c) | (c < F.lit(lo)) | (c > F.lit(hi)))


def range_audit(df: DataFrame, ranges=MARK_RANGES) -> DataFrame:
    """Rows breaking each range rule, counted independently per rule."""
    wide = df.agg(*[F.count(F.when(out_of_range(c, lo, hi), F.lit(1))).alias(c)
                    for c, lo, hi in ranges])
    stack = ", ".join(f"'{c}', `{c}`" for c, _, _ in ranges)
    return wide.selectExpr(f"stack({len(ranges)}, {stack}) as (column_name, out_of_range_count)")


def ingest_quality_report(df: DataFrame, ranges=MARK_RANGES) -> DataFrame:
    """Per column: type, table row count, NULL count, out-of-range count.

    Everything comes from one aggregation over the scan; the wide result row
    is turned into one row per column with ``stack``.
    """
    bounds = {c: (lo, hi) for c, lo, hi in ranges}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count(F.when(F.col(f.name).isNull(), F.lit(1))).alias(f"_null{i}"))
        if f.name in bounds:
            lo, hi = bounds[f.name]
            aggs.append(F.count(F.when(out_of_range(f.name, lo, hi), F.lit(1))).alias(f"_oor{i}"))
    wide = df.agg(*aggs)
    parts = []
    for i, f in enumerate(df.schema.fields):
        oor = f"_oor{i}" if f.name in bounds else "CAST(NULL AS BIGINT)"
        parts.append(f"'{f.name}', '{f.dataType.simpleString()}', _rows, _null{i}, {oor}")
    return wide.selectExpr(
        f"stack({len(parts)}, {', '.join(parts)}) as "
        "(column_name, data_type, row_count, null_count, out_of_range_count)")


CENSUS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
])


def table_census(spark: SparkSession, tables: list[tuple[str, str]],
                 fmt: str = "parquet") -> DataFrame:
    """Presence, row count and column count for named table locations.

    Only a missing location is reported as absent; any other read error is
    raised.  The counts of all present tables run as one Spark job (a union
    of per-table aggregates).
    """
    parts: list[DataFrame] = []
    missing: list[tuple] = []
    for name, path in tables:
        df = try_table_scan(spark, path, fmt)
        if df is None:
            missing.append((name, False, None, None))
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(True).alias("present"),
            F.col("row_count").cast("long").alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count")))
    out = spark.createDataFrame(missing, CENSUS_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out
