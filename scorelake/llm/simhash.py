"""Near-duplicate documents by SimHash fingerprints compared at covering-code anchors.

Two fingerprints with at most ``MAX_BITS`` = 3 differing bits have at most one
differing bit in their upper or in their lower half.  The 32 bits of a half are
covered by the words of a code: a binary Golay code on 23 bits (covering radius
3), a Hamming code on 7 (radius 1) and the 2 last bits as they are.  The code
words are the anchors.  A fingerprint's home is its nearest anchor, within the
radius; it is also copied to every anchor that lies one bit beyond the radius of
a part, since that may be the home of a fingerprint one bit away.  Each pair is
then compared at the anchor that is home to one of them: 2**18 anchors a half,
some eleven copies a half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.buckets import in_cells, merge_labels, to_compare, whole_cells
from scorelake.llm.graph import connected_components
from scorelake.llm.workspace import Workspace

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
CELL_ROWS = 4096

GOLAY = (23, 0b101011100011)  # bits, generator polynomial
HAMMING = (7, 0b1011)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit as in most XXH64 hashes of its word shingles.

    A-Z count as a-z; repeated shingles count each time; a tie gives 0; a text of
    fewer words is one shingle, and one without words gives 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    joined, at, ends = b" ".join(tokens), 0, []
    for token in tokens:
        at += len(token) + 1
        ends.append(at - 1)
    starts = [0, *(end + 1 for end in ends)]
    digest, ones, count = xxhash.xxh64_digest, np.zeros(64, np.int64), len(tokens) - size + 1
    for first in range(0, count, 65536):
        spans = zip(starts[first:min(first + 65536, count)], ends[first + size - 1:])
        hashes = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch["text"]], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])


def _coset_table(bits: int, generator: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each remainder of division by ``generator``: the lightest error pattern that leaves it,
    and all patterns of weight ``radius + 1`` that do (padded with -1)."""
    remainders = [_remainder(1 << i, generator) for i in range(bits)]
    size = 1 << (generator.bit_length() - 1)
    nearest, beyond = np.full(size, -1, np.int64), [[] for _ in range(size)]
    for weight in range(radius + 2):
        for places in combinations(range(bits), weight):
            left = pattern = 0
            for i in places:
                left ^= remainders[i]
                pattern |= 1 << i
            if weight <= radius:
                nearest[left] = pattern
            else:
                beyond[left].append(pattern)
    width = max(map(len, beyond))
    return nearest, np.array([row + [-1] * (width - len(row)) for row in beyond], np.int64)


def _remainder(value: int, generator: int) -> int:
    while value.bit_length() >= generator.bit_length():
        value ^= generator << (value.bit_length() - generator.bit_length())
    return value


def _remainders(values: np.ndarray, bits: int, generator: int) -> np.ndarray:
    out = np.zeros(len(values), np.int64)
    for i in range(bits):
        out ^= ((values >> i) & 1) * _remainder(1 << i, generator)
    return out


def anchors(halves: np.ndarray, golay: tuple, hamming: tuple) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 32-bit values: the home anchor of each first, then (rows, anchors) one bit beyond the radius."""
    upper, lower, rest = halves >> 9, (halves >> 2) & 127, halves & 3
    coset_u, coset_l = _remainders(upper, *GOLAY), _remainders(lower, *HAMMING)
    home_u, home_l = upper ^ golay[0][coset_u], lower ^ hamming[0][coset_l]
    every = np.arange(len(halves))
    yield every, home_u << 9 | home_l << 2 | rest
    for change in golay[1][coset_u].T:
        rows = np.flatnonzero(change >= 0)
        yield rows, ((upper ^ change) << 9 | home_l << 2 | rest)[rows]
    for change in hamming[1][coset_l].T:
        rows = np.flatnonzero(change >= 0)
        yield rows, (home_u << 9 | (lower ^ change) << 2 | rest)[rows]
    for flip in (1, 2):
        yield every, home_u << 9 | home_l << 2 | (rest ^ flip)


def _at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    golay, hamming = _coset_table(*GOLAY, 3), _coset_table(*HAMMING, 1)
    for batch in batches:
        bits = batch["bits"].to_numpy()
        for half in (0, 1):
            values = (bits >> 32 * half) & 0xFFFFFFFF
            for turn, (rows, anchor) in enumerate(anchors(values, golay, hamming)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor << 1 | half), pa.array(bits[rows]), pa.array(np.full(len(rows), turn == 0))],
                    ["anchor", "bits", "home"])


def _links(max_bits: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_cells(batches):
            bits = table["bits"].to_numpy().view(np.uint64)  # signed values would lose their top bit
            home, side = table["home"].to_numpy(), table["side"].to_numpy()
            labels, rows = np.arange(len(bits)), np.arange(len(bits))
            end, lag = np.repeat(offsets[1:], np.diff(offsets)), 1
            while len(rows := rows[rows + lag < end[rows]]):
                other = rows + lag
                near = np.bitwise_count(bits[rows] ^ bits[other]) <= max_bits
                near &= (home[rows] | home[other]) & to_compare(side, rows, other)
                labels = merge_labels(labels, rows[near], other[near]) if near.any() else labels
                lag += 1
            linked = np.flatnonzero(bits[labels] != bits)
            yield pa.RecordBatch.from_arrays([pa.array(bits[x].view(np.int64)) for x in (linked, labels[linked])], ["a", "b"])
    return compare


def near_duplicate_groups(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_bits`` (up to 3) differing bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id reachable over links.  A null text counts
    as empty; texts without words share the fingerprint zero.  A null doc_id is
    kept and never names a component unless all its members are null.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover up to {MAX_BITS} differing bits")
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.save(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id bigint, bits bigint"))
    distinct = work.save(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    spread = distinct.select("bits").mapInArrow(_at_anchors, "anchor bigint, bits bigint, home boolean")
    links = in_cells(spread, "anchor", "bits", CELL_ROWS).select("cell", "side", "bits", "home").mapInArrow(
        _links(max_bits), "a bigint, b bigint")
    found = connected_components(links, work).withColumnRenamed("node", "bits")
    groups = distinct.join(found, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(least, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    The columns are unchanged.  Rows that share a doc_id are one document and
    stay or go together; rows without a doc_id stay.
    """
    dropped = near_duplicate_groups(docs, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
