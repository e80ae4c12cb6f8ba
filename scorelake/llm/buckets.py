"""Comparing the members of hash buckets in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FILTER_BITS = 1 << 25  # a power of two


def likely_among(ids: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test whether a value occurs in ``column`` of ``ids``, to leave most other rows where they are.

    It is never wrong about values that do.  Of the others some pass, and more the
    more ids there are, since the filter (a bit for each hash) keeps its size.
    """
    passes = likely_hashes(ids.select(F.xxhash64(column)))

    @F.arrow_udf("boolean")
    def test(hashes: pa.Array) -> pa.Array:
        return pa.array(passes(hashes.to_numpy(zero_copy_only=False)))

    return lambda value: test(F.xxhash64(value))


def likely_hashes(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """As :func:`likely_among`, but tests arrays of 64-bit hashes against the only column of ``hashes``."""
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(FILTER_BITS))
    found = (hashes.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 32).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(bit % 32)))").alias("bits")).toPandas())
    words = np.zeros(FILTER_BITS // 32, np.uint32)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).astype(np.uint32)

    def passes(values: np.ndarray) -> np.ndarray:
        at = values & (FILTER_BITS - 1)
        return words[at >> 5] >> (at & 31).astype(np.uint32) & 1 == 1
    return passes


def in_cells(members: DataFrame, bucket: str, item: str, limit: int) -> DataFrame:
    """Deal the rows of each bucket to cells of about ``2 * limit`` rows at most.

    A bucket of up to ``limit`` rows is one cell.  A larger one is cut into
    blocks by the hash of ``item`` and each pair of blocks is a cell.  Any two rows
    of a bucket then have one cell in which they are to be compared: where their
    ``side`` differs, or is 0 for both (see :func:`to_compare`).  Rows arrive in their
    tasks sorted by ``cell``, ready for :func:`whole_cells`.
    """
    large = members.groupBy(F.col(bucket).alias("_bucket")).count().where(F.col("count") > limit)
    blocks = F.coalesce(F.ceil(F.col("count") / limit), F.lit(1))
    mine = F.pmod(F.xxhash64(item), F.col("_n"))
    return (members.join(large, members[bucket] == F.col("_bucket"), "left")
            .withColumn("_n", blocks).withColumn("_mine", mine)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)))
            .withColumn("cell", F.xxhash64(bucket, F.least("_mine", "_other"), F.greatest("_mine", "_other")))
            .withColumn("side", F.when(F.col("_mine") == F.col("_other"), 0)
                        .when(F.col("_mine") < F.col("_other"), 1).otherwise(2))
            .drop("_bucket", "count", "_n", "_mine", "_other")
            .repartition("cell").sortWithinPartitions("cell"))


def whole_cells(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join sorted batches to tables that hold whole cells, with the offsets where the cells begin."""
    held, count = [], 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        cells = table["cell"].to_numpy()
        cut = int(np.searchsorted(cells, cells[-1]))
        if cut:
            yield _with_offsets(table.slice(0, cut))
            held = table.slice(cut).combine_chunks().to_batches()
            count = table.num_rows - cut
    if held:
        yield _with_offsets(pa.Table.from_batches(held))


def to_compare(side: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs of rows of one cell are compared there and not in another cell."""
    return (side[i] != side[j]) | (side[i] == 0)


def _with_offsets(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    cells = table["cell"].to_numpy()
    return table, np.concatenate(([0], np.flatnonzero(cells[1:] != cells[:-1]) + 1, [len(cells)]))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of rows a[i] and b[i]; each label is the smallest row of its set."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels = further
