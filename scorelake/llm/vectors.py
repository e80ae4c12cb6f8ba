"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms) and goes to
the bucket of the coordinate axis it lies nearest to, signs included; two rotations
name a bucket.  Each table also probes the next-nearest buckets.  Pairs that meet
are verified with their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.buckets import in_cells, merge_labels, to_compare, whole_cells
from scorelake.llm.graph import connected_components
from scorelake.llm.workspace import Workspace

COSINE = 0.9
TABLES = 8
PROBES = 4  # buckets looked up in each table, the vector's own included
AXES = 4  # nearest axes of each rotation that probes combine
CELL_ROWS = 2048
ROWS_AT_ONCE = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row (a power of two long), scaled to a rotation."""
    x, width = x.copy(), x.shape[1]
    step = 1
    while step < width:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def probed_buckets(vectors: np.ndarray, seed: int = 3) -> np.ndarray:
    """Bucket numbers by (vector, table, probe); probe 0 is the vector's own bucket."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (TABLES, 2, 3, width))
    axes, out = min(AXES, width), np.zeros((len(vectors), TABLES, PROBES), np.int64)
    for table in range(TABLES):
        near, cost = [], []
        for flips in signs[table]:
            x = padded
            for flip in flips:
                x = hadamard(x * flip)
            size = np.abs(x)
            order = np.argsort(-size, axis=1, kind="stable")[:, :axes]
            top = np.take_along_axis(size, order, axis=1)
            near.append(2 * order + (np.take_along_axis(x, order, axis=1) < 0))
            cost.append((top[:, :1] - top) ** 2)
        both = (near[0][:, :, None] * 2 * width + near[1][:, None, :]).reshape(len(vectors), -1)
        price = (cost[0][:, :, None] + cost[1][:, None, :]).reshape(len(vectors), -1)
        best = np.argsort(price, axis=1, kind="stable")[:, :PROBES]
        out[:, table, :best.shape[1]] = np.take_along_axis(both, best, axis=1)
        out[:, table, best.shape[1]:] = out[:, table, :1]
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):  # vectors of other lengths never meet
            part = batch.filter(pa.array(sizes == size))
            buckets = probed_buckets(_matrix(part["vector"]))
            for table in range(TABLES):
                for probe in range(PROBES):
                    rows = np.arange(part.num_rows) if not probe else np.flatnonzero(
                        buckets[:, table, probe] != buckets[:, table, 0])
                    keys = (buckets[rows, table, probe] * TABLES + table) * 65536 + size
                    some = part.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), some["node"], some["copies"], some["vector"],
                         pa.array(np.full(len(rows), probe == 0))],
                        ["bucket", "node", "copies", "vector", "home"])


def _first_met(probed: np.ndarray, i: np.ndarray, j: np.ndarray, table: int, place: int) -> tuple:
    """Those pairs that meet in no earlier table, and in this one not at a smaller bucket."""
    for t in range(table + 1):
        own_i, own_j = probed[i, t, 0], probed[j, t, 0]
        at_i = (probed[j, t] == own_i[:, None]).any(axis=1)
        at_j = (probed[i, t] == own_j[:, None]).any(axis=1)
        if t == table:
            left = np.minimum(np.where(at_i, own_i, 1 << 62), np.where(at_j, own_j, 1 << 62)) == place
        else:
            left = ~(at_i | at_j)
        i, j = i[left], j[left]
    return i, j


def _linked(cosine: float):
    """Links of each cell: for every vector how many copies it links to, and one tie to its component.

    Two vectors can meet in several buckets.  A link counts only in the first table
    where they meet, at the smaller home bucket of the two that the other one probed.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_cells(batches, 20_000):
            node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
            home, bucket = table["home"].to_numpy(), table["bucket"].to_numpy()
            side, vector = table["side"].to_numpy(), table["vector"].combine_chunks()
            labels, counts = np.arange(len(node)), np.zeros(len(node), np.int64)
            for a, b in zip(offsets[:-1], offsets[1:]):
                if b - a < 2 or not home[a:b].any():
                    continue
                x = _matrix(vector[a:b])
                unit = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
                probed, (place, turn) = None, divmod(int(bucket[a]) // 65536, TABLES)
                for top in range(0, b - a, ROWS_AT_ONCE):
                    i, j = np.nonzero(np.triu(unit[top:top + ROWS_AT_ONCE] @ unit.T >= cosine, top + 1))
                    i += top
                    met = (home[i + a] | home[j + a]) & to_compare(side, i + a, j + a)
                    i, j = i[met], j[met]
                    if not len(i):
                        continue
                    labels = merge_labels(labels, i + a, j + a)
                    probed = probed_buckets(x) if probed is None else probed
                    i, j = _first_met(probed, i, j, turn, place)
                    np.add.at(counts, i + a, copies[j + a])
                    np.add.at(counts, j + a, copies[i + a])
            told = np.flatnonzero((counts > 0) | (labels != np.arange(len(node))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[told]), pa.array(node[labels[told]]), pa.array(counts[told])], ["a", "b", "links"])
    return compare


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    ``vectors`` needs vec_id and embedding (an array of numbers).  Returns one row
    per input row: vec_id, n_links (other vectors linked directly, copies included),
    component_id (the smallest vec_id reachable) and kept (vec_id = component_id).
    Vectors that are null, empty, zero, or hold a null or non-finite number link with
    nothing.  Vectors of different lengths never link.  Different vectors may share a vec_id;
    each keeps its own links.  A null vec_id never names a component that holds others.
    """
    work = Workspace(vectors.sparkSession, "vectors")
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    kind = "array<float>" if single else "array<double>"
    vector = F.col("embedding").cast(kind)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = work.save(vectors.select("vec_id", F.when(usable, vector).alias("vector"))
                     .withColumn("content", F.sha2(F.to_json("vector"), 256)))
    # copies are compared once
    distinct = work.save(rows.where("vector is not null").groupBy("content").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
        .withColumn("node", F.xxhash64("content")))
    dealt = distinct.select("node", "copies", "vector", F.size("vector").alias("size")).mapInArrow(
        _dealt, f"bucket bigint, node bigint, copies bigint, vector {kind}, home boolean")
    links = work.save(in_cells(dealt, "bucket", "node", CELL_ROWS).mapInArrow(
        _linked(cosine), "a bigint, b bigint, links bigint"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    members = connected_components(links.select("a", "b"), work)
    names = (members.join(distinct.select("node", "least"), "node").groupBy("component")
             .agg(F.min("least").alias("name")))
    named = (distinct.select("content", "node", "copies", "least").join(counts, "node", "left")
             .join(members.join(names, "component").select("node", "name"), "node", "left")
             .select("content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("name", "least").alias("component_id")))
    return rows.join(named, "content", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
