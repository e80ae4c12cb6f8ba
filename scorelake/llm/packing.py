"""Packing token sequences of documents into training sequences of a fixed length.

How many pieces there are of each length decides how to pack them, so the plan is
made on that table of at most ``capacity`` counts, however large the corpus:
lengths above an eighth of the capacity are put in groups of equal cardinality and
rounded up to the longest of their group; fill patterns over these few sizes are
chosen and used as often as they can be; actual lengths take the places; short
pieces go where they fit best.  Spark then numbers the pieces of each length and
looks their places up.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.tokens import TokenBytes, default_ranks
from scorelake.llm.workspace import Workspace

CAPACITY = 1024
END_ID = 2
SIZE_GROUPS = 256
SHORT_SHARE = 8  # lengths up to capacity / 8 are short

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, ranks: str | None = None, end_id: int = END_ID,
                 capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty).  Each text's ids, then
    ``end_id``, make one piece, or several of ``capacity`` ids of which the first
    may be shorter.  Returns doc_id, piece, start, length and the CRC-32 of the ids
    as little-endian 32-bit numbers; also the ids themselves if ``with_ids``.
    """
    path = ranks or default_ranks()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = TokenBytes(path), end_id.to_bytes(4, "little")
        for batch in batches:
            rows, ids = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                tokens = memoryview(encode(text.as_py() or "") + end)
                total = len(tokens) // 4
                first = total % capacity or capacity
                starts = [0, *range(first, total, capacity)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                    part = tokens[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part)))
                    if with_ids:
                        ids.append(np.frombuffer(part, np.int32))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_TYPES)] if rows else [
                pa.array([], t) for t in _PIECE_TYPES]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids array<int>" * with_ids)


_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its place: ``sequence_id`` and ``offset`` are added to the columns of ``pieces``.

    ``pieces`` needs ``doc_id``, ``piece``, ``start`` and ``length`` (1 to
    ``capacity``), and is read three times: store it first.  Sequences have no gaps.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = plan_places(counts, capacity)
    roots = pieces.sparkSession.createDataFrame(
        [(length, round(count ** 0.5)) for length, count in counts.items()] or [(0, 1)],
        "length bigint, _parts bigint")
    keys = ["doc_id", "piece", "start"]
    dealt = pieces.join(F.broadcast(roots), "length").withColumn(
        "_part", F.pmod(F.xxhash64(*keys), "_parts")).drop("_parts")
    before = (dealt.groupBy("length", "_part").count().withColumn(
        "_before", F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count"))
        .drop("count"))
    ranked = dealt.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*keys)))
    ranked = ranked.join(before, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_row") - 1)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length, rank):
        import pandas as pd
        first, rank = places[0], rank.to_numpy()
        at = np.searchsorted(first, length.to_numpy() * _RANKS + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": places[1][at] + length.to_numpy() * _RANKS + rank - first[at],
                             "offset": places[2][at]})

    return ranked.withColumn("_place", place("length", "_rank")).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")


_RANKS = 1 << 50


def plan_places(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places for ``counts[length]`` pieces of each length, as sorted runs of ranks.

    A run starts at key length * 2**50 + rank; its pieces go to consecutive
    sequences from the second array's number on, all at the third array's offset.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie from 1 to {capacity}")
    short = capacity // SHORT_SHARE
    large = {n: c for n, c in counts.items() if n > short}
    runs = _fill_patterns(large, capacity)
    runs = _best_fit({n: c for n, c in counts.items() if n <= short}, runs, capacity)
    used, starts, sequence = Counter(), [], 0
    for copies, lengths in runs:
        offset = 0
        for length in lengths:
            starts.append((length * _RANKS + used[length], sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    table = np.array(sorted(starts) or [(0, 0, 0)], np.int64)
    return table[:, 0], table[:, 1], table[:, 2]


Run = tuple[int, list[int]]  # so many sequences, each of these lengths


def _fill_patterns(counts: dict[int, int], capacity: int) -> list[Run]:
    """Linear grouping, patterns over the rounded sizes, then the actual lengths in their places."""
    each = -(-sum(counts.values()) // SIZE_GROUPS)
    groups: list[list[list[int]]] = []  # of [length, count], longest first; the first length is the rounded size
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        if left >= each:  # a length as frequent as a group is one
            groups.append([[length, left]])
            room = 0
            continue
        while left:
            if not room:
                groups.append([])
                room = each
            taken = min(left, room)
            groups[-1].append([length, taken])
            left, room = left - taken, room - taken
    sizes, members = [g[0][0] for g in groups], [sum(c for _, c in g) for g in groups]
    runs: list[Run] = []
    for top in range(len(groups)):
        while members[top]:
            pattern = _fullest(top, sizes, members, capacity)
            copies = min(members[g] // n for g, n in pattern.items())
            for g, n in pattern.items():
                members[g] -= copies * n
            runs += _with_actual(pattern, copies, groups)
    return runs


def _fullest(top: int, sizes: list[int], members: list[int], capacity: int) -> Counter:
    """The pattern that holds one of group ``top`` and leaves the least room free."""
    rest = capacity - sizes[top]
    window, reach, steps = (1 << rest + 1) - 1, 1, []
    for g in range(top, len(sizes)):
        for _ in range(min(members[g] - (g == top), rest // sizes[g])):
            wider = reach | reach << sizes[g] & window
            if wider == reach:
                break
            steps.append((g, reach))
            reach = wider
        if reach >> rest:
            break
    pattern, fill = Counter({top: 1}), reach.bit_length() - 1
    for g, without in reversed(steps):
        if not without >> fill & 1:
            pattern[g] += 1
            fill -= sizes[g]
    return pattern


def _with_actual(pattern: Counter, copies: int, groups: list[list[list[int]]]) -> Iterator[Run]:
    while copies:
        lengths, need = [], Counter()
        for g, n in pattern.items():
            at = 0
            for _ in range(n):
                while groups[g][at][1] <= need[g, at]:
                    at += 1
                need[g, at] += 1
                lengths.append(groups[g][at][0])
        times = min(copies, *(groups[g][at][1] // n for (g, at), n in need.items()))
        for (g, at), n in need.items():
            groups[g][at][1] -= times * n
        for g in pattern:
            groups[g] = [m for m in groups[g] if m[1]]
        copies -= times
        yield times, lengths


def _best_fit(counts: dict[int, int], runs: list[Run], capacity: int) -> list[Run]:
    """Put short lengths, longest first, where the least room is left; open sequences for the rest."""
    free: dict[int, list[Run]] = defaultdict(list)
    for copies, lengths in runs:
        free[capacity - sum(lengths)].append((copies, lengths))
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = next((r for r in range(length, capacity + 1) if free.get(r)), None)
            if room is None:
                times = capacity // length
                if left >= times:
                    free[capacity - times * length].append((left // times, [length] * times))
                if left % times:
                    free[capacity - left % times * length].append((1, [length] * (left % times)))
                break
            copies, lengths = free[room].pop()
            taken = min(copies, left)
            if copies > taken:
                free[room].append((copies - taken, lengths))
            free[room - length].append((taken, [*lengths, length]))
            left -= taken
    return [run for of_room in free.values() for run in of_room]


def packed_documents(docs: DataFrame, ranks: str | None = None, capacity: int = CAPACITY,
                     with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack ``docs``: one row per piece with its ids' checksum and its place.

    An empty table gives no rows; repeated rows are packed each time.
    """
    work = Workspace(docs.sparkSession, "packing")
    return pack(work.save(token_pieces(docs, ranks, capacity=capacity, with_ids=with_ids)), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: sequence_id and ids, from pieces packed ``with_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
