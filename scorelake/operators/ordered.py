"""Ordered computations that stay parallel inside very large groups.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task.  When one key (a crowded room) can hold a large share of all rows,
the running sum is split into fixed-width ``seq`` blocks: each block is
summed on its own, the per-block totals get an exclusive prefix sum (one
small row per block), and each row adds its block's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_WIDTH = 1 << 16


def running_sum(df: DataFrame, key: list[str], order: str, value: str, out: str,
                block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Inclusive running sum of ``value`` per ``key`` in ``order`` (unique per key)."""
    block = F.floor(F.col(order) / F.lit(block_width))
    with_block = df.withColumn("_blk", block)
    w_in = (Window.partitionBy(*key, "_blk").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = with_block.withColumn("_inner", F.sum(value).over(w_in))
    totals = with_block.groupBy(*key, "_blk").agg(F.sum(value).alias("_blk_sum"))
    w_blk = Window.partitionBy(*key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_blk_sum").over(w_blk), F.lit(0)))
    return (inner.join(offsets.select(*key, "_blk", "_offset"), [*key, "_blk"])
            .withColumn(out, (F.col("_inner") + F.col("_offset")).cast("long"))
            .drop("_blk", "_inner", "_offset"))

