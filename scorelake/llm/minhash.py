"""MinHash signatures, and links between texts whose shingle sets are alike."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.buckets import in_cells, likely_among, merge_labels, to_compare, whole_cells
from scorelake.llm.graph import connected_components
from scorelake.llm.text import first_of_equals, mix64, runs_of_texts, utf8_column
from scorelake.llm.workspace import Workspace

CELL_ROWS = 2048
ROWS_AT_ONCE = 64
AT_ONCE = 1 << 16  # shingles hashed together, so that they stay in the processor's cache
PAIR_BYTES, PAIRS = 1 << 17, 4096  # texts compared together, at most
SMALL_BUCKET = 64  # nodes; the pairs of smaller buckets are chosen by their sketches, all together
KEYS_AT_ONCE = 1 << 20  # band keys dealt out together
CELLS_PER_PARTITION = 8
SKETCH = ["sketch0", "sketch1", "sketch2", "sketch3"]  # 256 bits
SKETCHED = "node bigint, text string, size int, " + ", ".join(f"{name} bigint" for name in SKETCH)
# Among one in SAMPLED nodes, a key with this many is crowded; the rest is dealt out like any other.
SAMPLED, CROWDED, MOST_CROWDED = 1024, 64, 10_000


def permutations(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and shifts of ``count`` universal hash functions on 32-bit numbers."""
    r = np.random.default_rng(seed)
    return (r.integers(0, 1 << 31, count, np.uint32) * np.uint32(2) + np.uint32(1),
            r.integers(0, 1 << 32, count, np.uint32))


def signatures(shingles: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """Least hash of each text's shingles under each function: texts by functions, 32 bits each.

    ``first`` holds where each text's shingles begin, then the end.  A text without
    shingles has the largest value throughout.
    """
    out = np.full((count, len(first) - 1), 0xFFFFFFFF, np.uint32)
    times, plus = permutations(count)
    space = np.empty(AT_ONCE, np.uint32)
    for at in range(0, len(shingles), AT_ONCE):
        part = (shingles[at:at + AT_ONCE] >> np.uint64(32)).astype(np.uint32)
        hashes = space[:len(part)]
        a = int(np.searchsorted(first, at, side="right")) - 1
        b = int(np.searchsorted(first, at + len(part), side="left"))
        filled = a + np.flatnonzero(first[a:b] < first[a + 1:b + 1])
        cuts = np.maximum(first[filled] - at, 0)
        least = np.empty((count, len(filled)), np.uint32)
        for k in range(count):
            np.multiply(part, times[k], out=hashes)
            np.add(hashes, plus[k], out=hashes)
            np.minimum.reduceat(hashes, cuts, out=least[k])
        out[:, filled] = np.minimum(out[:, filled], least)
    return np.ascontiguousarray(out.T)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of each signature; bands get keys of their own."""
    rows = signature.reshape(len(signature), bands, signature.shape[1] // bands).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(rows.shape[2]):
        keys = mix64(keys ^ (rows[:, :, k] + np.uint64(0x9E3779B97F4A7C15)))
    return keys.view(np.int64)


def pair_similarities(a: np.ndarray, at_a: np.ndarray, b: np.ndarray, at_b: np.ndarray) -> np.ndarray:
    """Exact Jaccard similarity of the i-th shingle sets on both sides, of at most ``PAIRS`` pairs.

    ``at_a`` and ``at_b`` hold where each text's shingles begin, then the end.  Two empty sets are alike.
    """
    bits = np.uint64(64 - PAIRS.bit_length() + 1)
    sides = []
    for side, (shingles, at) in enumerate(((a, at_a), (b, at_b))):
        pair = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at))
        # the last bit tells the side, so that one sort brings the same shingles of both together
        sides.append((pair << bits) | (shingles >> (np.uint64(64) - bits)) & ~np.uint64(1) | np.uint64(side))
    count = lambda names: np.bincount((names >> bits).astype(np.int64), minlength=len(at_a) - 1)
    every = np.sort(np.concatenate(sides))
    every = every[first_of_equals(every)]
    both = count(every[1:][every[1:] ^ every[:-1] == 1])
    either = count(every) - both
    return np.where(either > 0, both / np.maximum(either, 1), 1.0)


def _bounded_runs(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive texts (first, end), at most ``PAIRS`` of about ``PAIR_BYTES`` together."""
    return runs_of_texts(offsets + np.arange(len(offsets)) * (PAIR_BYTES // PAIRS), PAIR_BYTES)


def are_alike(left: pa.Array, right: pa.Array, similarity: float, shingles: Callable) -> np.ndarray:
    """Whether the i-th texts on both sides have shingle sets of at least this Jaccard similarity."""
    sides = [utf8_column(texts) for texts in (left, right)]
    near = [np.zeros(0, bool)]
    for first, end in _bounded_runs(sum(offsets for _, offsets in sides)):
        parts = [shingles(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
                 for data, offsets in sides]
        near.append(pair_similarities(*parts[0], *parts[1]) >= similarity)
    return np.concatenate(near)


def alike(similarity: float, shingles: Callable):
    """An Arrow function that keeps the pairs (a, b) whose texts text_a and text_b are alike;
    ``shingles`` gives hashes and where each text's begin."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = are_alike(batch["text_a"], batch["text_b"], similarity, shingles)
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return check


def sketched(shingles: Callable):
    """An Arrow function that adds the size of each text's shingle set and a sketch of it.

    A bit of the sketch tells whether an odd number of shingles fall on it.  So two
    sketches differ in no more bits than the sets in shingles.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch["text"])
            for a, b in _bounded_runs(offsets):
                hashes, first = shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                bits = np.uint64(64 - PAIRS.bit_length() + 1)
                text = np.repeat(np.arange(b - a, dtype=np.uint64), np.diff(first))
                names = np.sort((text << bits) | (hashes >> (np.uint64(64) - bits)))
                names = names[first_of_equals(names)]
                sizes = np.diff(np.searchsorted(names, np.arange(b - a, dtype=np.uint64) << bits), append=len(names))
                places = np.repeat(np.arange(b - a) << 8, sizes)
                places |= (names & np.uint64(255)).view(np.int64)
                odd = np.bincount(places, minlength=(b - a) << 8) & 1
                sketch = np.packbits(odd.astype(np.uint8).reshape(b - a, 256), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[name].slice(a, b - a) for name in ("node", "text")),
                     pa.array(sizes.astype(np.int32)), *(pa.array(part) for part in sketch.T.copy())],
                    ["node", "text", "size", *SKETCH])
    return describe


def most_different(similarity: float) -> float:
    """Share of the shingles of two sets, both sizes added, that at most differ at this Jaccard similarity."""
    return (1 - similarity) / (1 + similarity) + 1e-9


def packed_keys(cells: int, nodes_and_keys: Callable):
    """An Arrow function that deals band keys to ``cells``: rows (cell, keys, nodes) of many keys each.

    ``nodes_and_keys`` turns batches into arrays of nodes and of their keys, a row each.  In its
    cell a key is told by 32 bits; where two keys are taken for one, texts are compared in vain.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for nodes, keys in nodes_and_keys(batches):
            held.append((nodes, keys))
            count += keys.size
            if count >= KEYS_AT_ONCE:
                yield dealt(held)
                held, count = [], 0
        if count:
            yield dealt(held)

    def dealt(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys = np.concatenate([keys for _, keys in held]).view(np.uint64)
        nodes = np.repeat(np.concatenate([nodes for nodes, _ in held]), keys.shape[1])
        keys = keys.ravel()
        cell = ((keys >> np.uint64(32)) % np.uint64(cells)).astype(np.int32)
        order = np.argsort(cell, kind="stable")
        ends = np.cumsum(np.bincount(cell, minlength=cells))
        filled = np.flatnonzero(np.diff(ends, prepend=0))
        pieces = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(
            np.append(0, ends)[filled], ends[filled])], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pieces(keys.astype(np.uint32)[order]),
                                           pieces(nodes[order])], ["cell", "keys", "nodes"])
    return pack


def _shared_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, offsets in whole_cells(batches, 1):
        for a, b in zip(offsets[:-1], offsets[1:]):
            part = table.slice(a, b - a)
            keys, nodes = (np.frombuffer(b"".join(part[name].to_pylist()), kind)
                           for name, kind in (("keys", np.uint32), ("nodes", np.int64)))
            order = np.argsort(keys)
            keys, nodes = keys[order], nodes[order]
            starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            hubs, last = np.minimum.reduceat(nodes, starts), np.maximum.reduceat(nodes, starts)
            sizes = np.diff(starts, append=len(keys))
            several = np.repeat(hubs < last, sizes)
            rows = np.stack((keys[several].astype(np.int64) | part["cell"][0].as_py() << 32,
                             np.repeat(hubs, sizes)[several], nodes[several]))
            rows = rows[:, np.lexsort((rows[2], rows[0]))]
            once = (np.diff(rows[[0, 2]], axis=1, prepend=~rows[[0, 2], :1]) != 0).any(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(column[once]) for column in rows], ["key", "hub", "node"])


def buckets_of_keys(rows: DataFrame, nodes_and_keys: Callable) -> DataFrame:
    """As :func:`shared_buckets`, for keys that :func:`packed_keys` makes where ``rows`` are read.

    Keys and nodes move as packed numbers, 12 bytes a key, so that even all nodes of
    one very frequent key are a small load for a task.
    """
    cells = CELLS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.mapInArrow(packed_keys(cells, nodes_and_keys), "cell int, keys binary, nodes binary")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_shared_in_cells, "key bigint, hub bigint, node bigint"))


def shared_buckets(keys: DataFrame) -> DataFrame:
    """The different rows (key, node) whose key several nodes share, with the smallest of these as ``hub``.

    Rows are dealt out by key once.  Keys that a sample shows to be very frequent go another
    way: their hubs are found by partial minima and sent to the rows, so that no
    task receives all nodes of such a key.
    """
    sampled = keys.where(F.pmod(F.xxhash64("node"), F.lit(SAMPLED)) == 0)
    crowded = (sampled.groupBy("key").count().where(F.col("count") >= CROWDED)
               .orderBy(F.desc("count"), "key").limit(MOST_CROWDED).select("key").collect())
    of_key = Window.partitionBy("key")
    found = lambda rows: rows.where("hub < last").select("key", "hub", "node").distinct()
    if not crowded:
        return found(keys.select("*", F.min("node").over(of_key).alias("hub"), F.max("node").over(of_key).alias("last")))
    named = F.broadcast(keys.sparkSession.createDataFrame(crowded, "key bigint"))
    rare = keys.join(named, "key", "left_anti")
    often = keys.join(named, "key")
    hubs = F.broadcast(often.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")))
    return found(rare.select("*", F.min("node").over(of_key).alias("hub"), F.max("node").over(of_key).alias("last"))
                 .unionByName(often.join(hubs, "key")))


def linked_groups(shared: DataFrame, texts_of: Callable[[DataFrame], DataFrame], similarity: float,
                  shingles: Callable, work: Workspace) -> DataFrame:
    """Components (node, component) of the distinct texts that share a band and are alike.

    ``shared`` is a stored table of :func:`shared_buckets`, deleted once read; ``texts_of``
    turns nodes into a stored table of their texts as :func:`sketched` gives them, deleted like the
    other, or into a part of a table that stays; nodes may repeat there and others may be among
    them; for ``similarity`` and ``shingles`` see :func:`alike`.  Members of a bucket
    are first checked against its smallest one only.  That settles whole groups of
    copies with one pair for each member.  Buckets that still fall into several
    components are then searched for links between those, so that no two components stay
    apart that a link within a bucket joins.  Texts are stored where they are read; pairs are
    chosen by short sketches, and only the texts of likely pairs move.
    """
    texts = texts_of(work.save(shared.select("node").distinct()))
    sketches = work.save(texts.select("node", "size", *SKETCH).dropDuplicates(["node"]))
    side = lambda name: sketches.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("size", *SKETCH)))

    def texts_in(nodes: DataFrame) -> DataFrame:
        wanted = likely_among(nodes, "node")
        return texts.select("node", "text").where(wanted(F.col("node"))).dropDuplicates(["node"])

    def links_among(likely: DataFrame) -> DataFrame:
        found = texts_in(likely.select(F.explode(F.array("a", "b")).alias("node")))
        text = lambda name: found.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
        return work.save(likely.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")
                         .mapInArrow(alike(similarity, shingles), "a bigint, b bigint"))

    pairs = shared.where("hub <> node").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    differing = " + ".join(f"bit_count({name}_a ^ {name}_b)" for name in SKETCH)
    near = links_among(work.save(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(f"greatest({differing}, abs(size_a - size_b)) <= {most_different(similarity)!r}D * (size_a + size_b)")
        .select("a", "b")))
    found = connected_components(near, work)
    component = lambda node, name: found.select(F.col("node").alias(node), F.col("component").alias(name))
    placed = work.save(shared.join(component("node", "own"), "node", "left")
                       .join(component("hub", "hubs"), "hub", "left")
                       .select("key", "hub", "node", F.coalesce("own", "node").alias("own"),
                               F.coalesce("hubs", "hub").alias("hubs")))
    work.discard(shared)
    members = [F.bit_xor(F.xxhash64(F.lit(seed), "node")) for seed in (1, 2)]
    mixed = work.save(placed.groupBy("key").agg(F.count("*").alias("count"), F.max(F.expr("own <> hubs")).alias("open"),
                                                F.struct(*members).alias("members"))
                      .where("open and count > 2")  # a pair has been checked already
                      .groupBy("count", "members").agg(F.min("key").alias("key")).select("key", "count"))  # buckets of the same texts
    rows_of = lambda buckets: placed.join(buckets, "key", "left_semi").select("key", "node", "own")
    few, many = (mixed.where(F.col("count") <= SMALL_BUCKET), mixed.where(F.col("count") > SMALL_BUCKET))
    likely = work.save(rows_of(few).join(sketches, "node").withColumnRenamed("key", "cell")
                       .repartition("cell").sortWithinPartitions("cell")
                       .mapInArrow(likely_pairs(similarity), "a bigint, b bigint").distinct())
    more = links_among(likely)
    if many.take(1):
        large = work.save(rows_of(many))
        more = more.unionByName(work.save(
            in_cells(large.join(texts_in(large), "node"), "key", "node", CELL_ROWS).select("cell", "side", "node", "own", "text")
            .mapInArrow(joining_links(similarity, shingles), "a bigint, b bigint")))
    for stored in filter(work.holds, (texts, sketches, placed)):
        work.discard(stored)
    if not more.take(1):
        return found
    return connected_components(found.toDF("a", "b").unionByName(more), work)


def joining_links(similarity: float, shingles: Callable):
    """An Arrow function over cells of texts that links components (``own``) wherever two texts are alike."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_cells(batches, 20_000):
            node, side = table["node"].to_numpy(), table["side"].to_numpy()
            found = [np.zeros((0, 2), np.int64)]
            for a, b in zip(offsets[:-1], offsets[1:]):
                grams, first = shingles(*utf8_column(table["text"].slice(a, b - a)))
                _, own, sizes = np.unique(table["own"].to_numpy()[a:b], return_inverse=True, return_counts=True)
                labels = np.unique(own, return_index=True)[1][own]
                order = np.argsort(sizes[own], kind="stable")  # members of the largest component come last
                sets = [np.unique(grams[first[i]:first[i + 1]]) for i in order]
                for top in range(0, b - a, ROWS_AT_ONCE):
                    if (labels[order[top:]] == labels[order[top]]).all():
                        break
                    for left in range(top, b - a, ROWS_AT_ONCE):
                        i, j = (order[x:x + ROWS_AT_ONCE] for x in (top, left))
                        apart = (labels[i][:, None] != labels[j]) & to_compare(side, i[:, None] + a, j + a)
                        if not apart.any():
                            continue
                        x, y = np.nonzero(apart & (similarities(*(sets[x:x + ROWS_AT_ONCE] for x in (top, left)))
                                                   >= similarity))
                        labels = merge_labels(labels, i[x], j[y])
                        found.append(np.stack((node[i[x] + a], node[j[y] + a]), axis=1))
            pairs = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return search


def likely_pairs(similarity: float):
    """An Arrow function over small cells of sketches: pairs of nodes in different components that may be alike."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_cells(batches, 20_000):
            node, own, size = (table[name].to_numpy() for name in ("node", "own", "size"))
            row = np.arange(len(node))
            later = np.repeat(offsets[1:], np.diff(offsets)) - row - 1
            i = np.repeat(row, later)
            j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(later) - later, later)
            apart = own[i] != own[j]
            i, j = i[apart], j[apart]
            differing = sum(np.bitwise_count(sketch[i] ^ sketch[j]).astype(np.int64)
                            for sketch in (table[name].to_numpy().view(np.uint64) for name in SKETCH))
            differing = np.maximum(differing, np.abs(size[i] - size[j]))
            likely = differing <= most_different(similarity) * (size[i] + size[j])
            a, b = node[i[likely]], node[j[likely]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
    return search


def similarities(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Exact Jaccard similarity of each set on the left with each on the right (all without repeats)."""
    both = [*left, *right]
    sizes = np.array([len(s) for s in both])
    names, at = np.unique(np.concatenate(both), return_inverse=True)
    common = np.zeros((len(left), len(right)), np.float32)
    holder = np.repeat(np.arange(len(both)), sizes)
    width = max(1, min(len(names), 1 << 14))
    for low in range(0, len(names), width):
        part = np.flatnonzero((at >= low) & (at < low + width))
        held = np.zeros((len(both), width), np.float32)
        held[holder[part], at[part] - low] = 1
        common += held[:len(left)] @ held[len(left):].T
    union = sizes[:len(left)][:, None] + sizes[len(left):] - common
    return np.where(union > 0, common / np.maximum(union, 1), 1)
