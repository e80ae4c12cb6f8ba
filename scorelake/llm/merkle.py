"""A manifest of the corpus as a Merkle tree, with a proof for every document.

Every source has a tree of its own over its documents, and one more tree joins the roots
of the sources.  Up to 16 neighbours have one parent.  Trees are built and stored in aligned
subtrees of up to 4096 leaves, each by one task; the roots of those are the leaves of the
next round.  Inside a subtree digests lie in van Emde Boas order: the upper half of its levels
first, then every subtree of the lower half, each laid out likewise.  Whatever the size of a
cache or page, the way from a leaf to the root then touches few of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.buckets import whole_cells
from scorelake.llm.workspace import Workspace

FANOUT = 16
LEVELS = 3  # of parents in one stored subtree
BLOCK = FANOUT ** LEVELS
DIGEST = 32  # bytes
MOST_BLOCKS = 28  # bits: subtrees side by side in one tree


def parent(digests: bytes) -> bytes:
    """SHA-256 over the hexadecimal text of the children."""
    return hashlib.sha256(digests.hex().encode()).digest()


@lru_cache(maxsize=None)
def addresses(levels: int, depth: int) -> np.ndarray:
    """Places of all nodes at ``depth`` (0: the root), left to right, in a subtree of ``levels`` levels."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth)
    size = lambda n: (FANOUT ** n - 1) // (FANOUT - 1)
    starts = size(upper) + size(levels - upper) * np.arange(FANOUT ** upper)
    return (starts[:, None] + addresses(levels - upper, depth - upper)).ravel()


def _used(leaves: int, parents: int) -> list[np.ndarray]:
    """Addresses in use at each depth where only the first leaves are there."""
    counts = [leaves]
    for _ in range(parents):
        counts.append(-(-counts[-1] // FANOUT))
    return [addresses(parents + 1, depth)[:n] for depth, n in enumerate(reversed(counts))]


def build_subtree(leaves: np.ndarray, parents: int) -> np.ndarray:
    """Digests of a subtree with ``parents`` levels above its leaves; slots not in use are left out."""
    used = _used(len(leaves), parents)
    slots = np.zeros((1 + max(int(a.max()) for a in used), DIGEST), np.uint8)
    slots[used[-1]] = leaves
    for above, below in zip(used[-2::-1], used[:0:-1]):
        for i, place in enumerate(above):
            slots[place] = np.frombuffer(parent(slots[below[FANOUT * i:FANOUT * (i + 1)]].tobytes()), np.uint8)
    return slots[np.sort(np.concatenate(used))]


def siblings(stored: np.ndarray, leaves: int, parents: int) -> list[list[tuple[int, bytes]]]:
    """For each leaf, level by level, its step (see :func:`fold`) and the other children of the same parent."""
    used = _used(leaves, parents)
    slots = np.zeros((1 + max(int(a.max()) for a in used), DIGEST), np.uint8)
    slots[np.sort(np.concatenate(used))] = stored
    ways: list[list[tuple[int, bytes]]] = [[]]
    for below in used[1:]:
        ways_below = []
        for i, way in enumerate(ways):
            run = slots[below[FANOUT * i:FANOUT * (i + 1)]].tobytes()
            others = len(run) // DIGEST - 1
            ways_below += [[(FANOUT * others + k, run[:DIGEST * k] + run[DIGEST * (k + 1):]), *way]
                           for k in range(others + 1)]
        ways = ways_below
    return ways


def fold(leaf: bytes, steps: list[int], others: bytes) -> bytes:
    """The root that follows from a leaf and its proof.

    Each step holds, for one level, 16 times the number of siblings plus the place
    among them; ``others`` holds the siblings' digests on end.
    """
    at = 0
    for step in steps:
        count, place = divmod(int(step), FANOUT)
        cut, end = at + DIGEST * place, at + DIGEST * count
        leaf = parent(others[at:cut] + leaf + others[cut:end])
        at = end
    return leaf


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, DIGEST)


def _built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, offsets in whole_cells(batches):
        first = table.take(pa.array(offsets[:-1]))
        digests, parents = _digests(table["digest"]), first["parents"].to_pylist()
        stored = [build_subtree(digests[a:b], n) for a, b, n in zip(offsets[:-1], offsets[1:], parents)]
        items = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), table["item"].combine_chunks())
        yield pa.RecordBatch.from_arrays(
            [*(first[name].combine_chunks() for name in ("tree", "height", "block", "parents")),
             pa.array([s[0].tobytes() for s in stored], pa.binary()),
             pa.array([s.tobytes() for s in stored], pa.binary()), items],
            ["tree", "height", "block", "parents", "root", "stored", "items"])


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            items = one["items"].flatten()
            tree, block, parents, stored, steps, others = (
                one[name][0].as_py() for name in ("tree", "block", "parents", "stored", "steps", "others"))
            digests = np.frombuffer(stored, np.uint8).reshape(-1, DIGEST)
            ways = siblings(digests, len(items), parents)
            leaves = np.searchsorted(np.sort(np.concatenate(_used(len(items), parents))), _used(len(items), parents)[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(items), tree)), pa.array(block * BLOCK + np.arange(len(items))), items,
                 pa.array([digests[i].tobytes() for i in leaves], pa.binary()),
                 pa.array([[*(step for step, _ in way), *steps] for way in ways], pa.list_(pa.int32())),
                 pa.array([b"".join([*(run for _, run in way), others]) for way in ways], pa.binary())],
                ["tree", "at", "item", "digest", "steps", "others"])


def numbered(rows: DataFrame, order: list[str], work: Workspace) -> DataFrame:
    """``rows`` with their place (from 0) in the order of some columns, nulls first.

    Rows are dealt out by ranges and numbered in their partitions, so no task holds
    more than its share.
    """
    dealt = work.save(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # one row for each partition of the line above
    starts = dealt.groupBy(part.alias("_part")).count().select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    return dealt.join(F.broadcast(starts), part == F.col("_part")).select(
        *rows.columns, (F.col("_start") + F.col("_row").bitwiseAND((1 << 33) - 1)).alias("place"))


def _height(size: str) -> Column:
    """Levels of parents that lead from this many leaves to one root."""
    return sum((F.col(size) > FANOUT ** k).cast("int") for k in range(15))


def build_trees(nodes: DataFrame, work: Workspace) -> list[DataFrame]:
    """Stored subtrees, one table for each round from the leaves upwards.

    ``nodes`` has the leaves of any number of trees: tree (a number), height, at (place from 0),
    digest, and item, which stays with the leaf.
    """
    item = nodes.schema["item"].dataType.simpleString()
    rounds = []
    while True:
        done = LEVELS * len(rounds)
        dealt = (nodes.withColumn("block", F.floor(F.col("at") / BLOCK))
                 .withColumn("parents", F.least(F.lit(LEVELS), F.col("height") - done))
                 .withColumn("cell", F.shiftleft("tree", MOST_BLOCKS) + F.col("block"))
                 .repartition("cell").sortWithinPartitions("cell", "at"))
        rounds.append(work.save(dealt.select("cell", "tree", "height", "block", "parents", "digest", "item").mapInArrow(
            _built, f"tree bigint, height int, block bigint, parents int, root binary, stored binary, items array<{item}>")))
        nodes = rounds[-1].where(F.col("height") > done + LEVELS).select(
            "tree", "height", F.col("block").alias("at"), F.col("root").alias("digest"), F.lit(0).alias("item"))
        item = "int"
        if not nodes.take(1):
            return rounds


def roots(rounds: list[DataFrame]) -> DataFrame:
    """The root of each tree: (tree, root)."""
    found = None
    for turn, blocks in enumerate(rounds):
        ended = blocks.where(F.col("height") <= LEVELS * (turn + 1)).select("tree", "root")
        found = ended if found is None else found.unionByName(ended)
    return found


def trace(rounds: list[DataFrame], above: DataFrame | None, work: Workspace) -> DataFrame:
    """The way of each leaf to the top: tree, at, item, digest, steps and others (see :func:`fold`).

    ``above`` (tree, steps, others) leads on from the roots of the trees.
    """
    ways = None
    for turn in range(len(rounds) - 1, -1, -1):
        blocks, item = rounds[turn], rounds[turn].schema["items"].dataType.elementType.simpleString()
        ended = blocks.where(F.col("height") <= LEVELS * (turn + 1))
        nothing = [F.array().cast("array<int>").alias("steps"), F.lit(b"").alias("others")]
        led = ended.select("*", *nothing) if above is None else ended.join(above, "tree")
        if ways is not None:
            led = led.unionByName(blocks.join(
                ways.select("tree", F.col("at").alias("block"), "steps", "others"), ["tree", "block"]))
        ways = led.select("tree", "block", "parents", "stored", "items", "steps", "others").mapInArrow(
            _traced, f"tree bigint, at bigint, item {item}, digest binary, steps array<int>, others binary")
        if turn:
            ways = work.save(ways)
    return ways


def document_digest(text: str | Column = "text") -> Column:
    """SHA-256 (32 bytes) over doc_id, source, lang, n_chars and ``text``, each with its length in bytes."""
    parts = []
    for value in ("doc_id", "source", "lang", "n_chars", text):
        value = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def manifest(leaves: DataFrame) -> DataFrame:
    """Build the trees over all leaves and return a proof for each.

    ``leaves`` has one row per document: source, doc_id, leaf (its digest) and item, anything
    that should stay with it.  Within a source leaves stand by doc_id (equal ids: by digest),
    sources by name; null comes first in both.  Returns source, item, leaf, subroot (the root
    of its source), root, and the proof: steps and others, to be checked with :func:`fold`.
    An empty table gives no rows.
    """
    work = Workspace(leaves.sparkSession, "merkle")
    placed = work.save(numbered(work.save(leaves.select("source", "doc_id", "leaf", "item")),
                                ["source", "doc_id", "leaf"], work))
    sizes = work.save(placed.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("size")))
    sources = work.save(numbered(sizes, ["source"], work).withColumnRenamed("place", "tree")
                        .withColumnRenamed("source", "name").withColumn("height", _height("size")))
    rounds = build_trees(placed.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", "height", (F.col("place") - F.col("first")).alias("at"), F.col("leaf").alias("digest"), "item"), work)
    subroots = work.save(roots(rounds))
    count = sources.select(F.count("*").alias("size")).withColumn("height", _height("size"))
    top = build_trees(subroots.join(F.broadcast(count.select("height"))).select(  # one row
        F.lit(0).cast("bigint").alias("tree"), "height", F.col("tree").alias("at"), F.col("root").alias("digest"),
        F.lit(0).alias("item")), work)
    root = roots(top).first()
    above = work.save(trace(top, None, work).select(
        F.col("at").alias("tree"), F.col("digest").alias("subroot"), "steps", "others"))
    named = above.select("tree", "subroot").join(sources.select("tree", "name"), "tree")
    return trace(rounds, above.select("tree", "steps", "others"), work).join(named, "tree").select(
        F.col("name").alias("source"), "item", F.col("digest").alias("leaf"), "subroot",
        F.lit(bytes(root["root"]) if root else None).cast("binary").alias("root"), "steps", "others")


def folded(leaf: str | Column, steps: str | Column, others: str | Column) -> Column:
    """The root that follows from each leaf and its proof."""
    @F.arrow_udf("binary")
    def up(leaves: pa.Array, steps: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(map(fold, leaves.to_pylist(), steps.to_pylist(), others.to_pylist()), pa.binary())
    return up(leaf, steps, others)


def check_against_manifest(docs: DataFrame, received: str | Column = "text") -> DataFrame:
    """Enter ``docs`` in a manifest, then check their texts as ``received`` against it.

    ``docs`` needs doc_id, source, lang, n_chars and text; any may be null.  Returns per row
    doc_id, leaf, subroot and root, others (the digests of its proof), folded_root (what
    follows from the received text and the proof) and verified (whether that is the root).
    """
    leaves = docs.select("source", "doc_id", document_digest().alias("leaf"), F.struct(
        "doc_id", document_digest(received).alias("received")).alias("item"))
    return (manifest(leaves).withColumn("folded_root", folded("item.received", "steps", "others"))
            .select("item.doc_id", "leaf", "subroot", "root", "others", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))

