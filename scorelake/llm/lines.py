"""Removing lines that repeat, word for word or nearly, anywhere in the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.buckets import likely_among, likely_hashes
from scorelake.llm.minhash import SKETCHED, band_keys, buckets_of_keys, linked_groups, signatures, sketched
from scorelake.llm.text import is_space, mix64, runs_of_texts, span_hashes, utf8_column
from scorelake.llm.workspace import Workspace

SHINGLE = 3  # code points
SIMILARITY = 0.8
# Unrelated lines of one language share many short shingles, so candidates are found by longer ones.
# Edits that leave a similarity of 0.8 leave one of 0.69 or more there: such lines meet with a
# chance of at least 93 %, those of 0.9 with 99.9 %.
KEY_SHINGLE = 5
BANDS, ROWS = 16, 5
BLOCK_BYTES = 1 << 16  # looked at together, so that they stay in the processor's cache
BLOCKS = 16  # whose lines are passed on together
PLACES = ["doc_id", "version", "line", "node"]
LINES = "doc_id bigint, version bigint, line int, " + SKETCHED
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def char_shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` code points inside each span, and where each span's begin.

    A span of fewer code points is one shingle, an empty span has none.  Spans come in order and do not overlap.
    """
    codes, begins, stops = _code_points(data, starts, ends, size)
    lengths = stops - begins
    counts = np.maximum(lengths - size + 1, lengths > 0)
    first = np.concatenate(([0], np.cumsum(counts)))
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    whole = np.zeros(len(short), np.uint64)
    runs = codes[:len(codes) - size].copy()
    for k in range(size):
        if k:
            runs *= FACTOR
            runs += codes[k:k + len(runs)]
        whole = whole * FACTOR + np.where(k < lengths[short], codes[begins[short] + k], np.uint64(0))
    shingles = runs[_inside(begins, begins + counts, len(runs))]
    shingles[first[short]] = whole
    return mix64(shingles), first


def _code_points(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, more: int) -> tuple[np.ndarray, ...]:
    """A number above 0 for each code point, then ``more`` zeros, and the spans' bounds in code points."""
    codes = np.zeros(len(data) + more, np.uint64)
    if not (data & 0x80).any():
        np.add(data, np.uint64(1), out=codes[:len(data)])
        return codes, starts, ends
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    bytes_of = np.diff(heads, append=len(data))
    codes = codes[:len(heads) + more]
    codes[:len(heads)] = data[heads]
    longer = np.arange(len(heads))
    for k in range(1, 4):
        longer = longer[bytes_of[longer] > k]
        codes[longer] = (codes[longer] << np.uint64(8)) | data[heads[longer] + k]
    codes[:len(heads)] += np.uint64(1)
    return codes, np.searchsorted(heads, starts), np.searchsorted(heads, ends)


def _inside(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans, which are in order and apart."""
    bounds = np.concatenate(([0], np.stack((starts, ends), axis=1).ravel(), [size]))
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def _line_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return char_shingles(data, offsets[:-1], offsets[1:], SHINGLE)


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, number (from 0), start and end of each line; lines end at a line feed."""
    feeds = np.flatnonzero(data == 10)
    counts = np.diff(np.searchsorted(feeds, offsets)) + 1
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, ends = np.empty(len(text), np.int64), np.empty(len(text), np.int64)
    begins, last = number == 0, number == counts[text] - 1
    starts[begins], starts[~begins] = offsets[:-1], feeds + 1
    ends[last], ends[~last] = offsets[1:], feeds
    return text, number, starts, ends


def _filled_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Blocks of texts: batch, first text and end, bytes, and text, number, start, end and hash of lines not blank."""
    for batch in batches:
        data, offsets = utf8_column(batch["text"])
        for a, b in runs_of_texts(offsets, BLOCK_BYTES):
            part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            text, number, starts, ends = line_bounds(part, at)
            written = np.concatenate(([0], np.cumsum(~is_space(part))))
            filled = np.flatnonzero(written[ends] > written[starts])
            starts, ends = starts[filled], ends[filled]
            yield batch, a, b, part, text[filled], number[filled], starts, ends, span_hashes(part, starts, ends).view(np.int64)


def _places(blocks: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for batch, a, b, _, text, number, _, _, nodes in blocks:
        yield pa.RecordBatch.from_arrays(
            [*(batch[name].slice(a, b - a).take(pa.array(text)) for name in ("doc_id", "version")),
             pa.array(number.astype(np.int32)), pa.array(nodes)], PLACES)


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    seen: set[int] = set()  # of this task, so that most repeats get no keys
    for _, _, _, part, _, _, starts, ends, nodes in _filled_lines(batches):
        names, first = np.unique(nodes, return_index=True)
        fresh = np.sort(first[[name not in seen for name in names.tolist()]])
        seen.update(nodes[fresh].tolist())
        yield nodes[fresh], band_keys(signatures(
            *char_shingles(part, starts[fresh], ends[fresh], KEY_SHINGLE), BANDS * ROWS), BANDS)


def _texts_of_lines(wanted: Callable[[np.ndarray], np.ndarray], blocks_of: Callable = _filled_lines):
    """An Arrow function that gives each different line (node, text) whose hash ``wanted`` lets pass.

    ``blocks_of`` turns its input into blocks as :func:`_filled_lines` gives them.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, _, _, part, _, _, starts, ends, nodes in blocks_of(batches):
            names, first = np.unique(nodes, return_index=True)
            some = np.sort(first[wanted(names)])
            some = some[[name not in seen for name in nodes[some].tolist()]]
            seen.update(nodes[some].tolist())
            sizes = ends[some] - starts[some]
            offsets = np.append(0, np.cumsum(sizes))
            data = part[_inside(starts[some], ends[some], len(part))]
            texts = pa.LargeStringArray.from_buffers(len(some), pa.py_buffer(offsets), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), texts.cast(pa.string())], ["node", "text"])
    return pick


def _places_and_texts(wanted: Callable[[np.ndarray], np.ndarray]):
    """An Arrow function that gives the places of all lines and, as rows of their own, the sketched texts of those wanted.

    Both come from one look at the documents.  Rows of places have no text, those of texts no place.
    """
    pick, describe = _texts_of_lines(wanted, iter), sketched(_line_shingles)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, again = tee(_filled_lines(batches))
        both = zip(_places(blocks), pick(again))
        while some := list(islice(both, BLOCKS)):
            places, texts = (pa.concat_batches(parts) for parts in zip(*some))
            yield _filled_up(places)
            yield from map(_filled_up, describe(iter([texts])))
    return look


def _filled_up(rows: pa.RecordBatch) -> pa.RecordBatch:
    """The rows with all columns of ``LINES``, null where they lack one."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    columns = dict(column.split() for column in LINES.split(", "))
    return pa.RecordBatch.from_arrays([rows[name] if name in rows.schema.names else pa.nulls(len(rows), kinds[kind])
                                       for name, kind in columns.items()], list(columns))


def _versions(docs: DataFrame) -> DataFrame:
    """Documents with an id and a text; ``version`` tells apart texts that share an id."""
    return docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), "text")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Places (doc_id, version, line from 0) of lines that repeat an earlier one exactly or nearly.

    Lines are linked by the Jaccard similarity of their shingles of ``SHINGLE`` code
    points; of each connected group the first line, by doc_id and place, is not returned.
    Blank lines and documents without a doc_id take no part.  ``version`` is a hash of the
    text: different texts that share a doc_id are documents of their own, equal ones are one.
    """
    work = Workspace(docs.sparkSession, "lines")
    docs = _versions(docs)
    shared = work.save(buckets_of_keys(docs.select("text"), _line_keys))
    stored = []

    def texts_of(nodes: DataFrame) -> DataFrame:
        # only lines that share a key with another leave their place, not whole documents
        stored.append(work.save(docs.mapInArrow(_places_and_texts(likely_hashes(nodes)), LINES)))
        return stored[0].where("text is not null")

    groups = linked_groups(shared, texts_of, similarity, _line_shingles, work)
    lines = stored[0].where("line is not null").select(*PLACES)
    copied = lines.groupBy("node").count().where("count > 1").select("node")
    placed = copied.join(groups, "node", "full").select("node", F.coalesce("component", "node").alias("component"))
    members = work.save(lines.join(placed, "node").select("doc_id", "version", "line", "component"))
    work.discard(stored[0])
    place = F.struct("doc_id", "version", "line")
    # stored, so that Spark can split the join where one group has very many lines
    kept = work.save(members.groupBy("component").agg(F.min(place).alias("kept")))
    return work.save(members.join(kept, "component").where(place != F.col("kept")).select("doc_id", "version", "line").distinct())


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Remove repeated lines from the texts; rows, other columns and their order stay.

    Only the first occurrence of a line, or of a group of nearly equal lines, is
    left.  A document whose lines all repeat keeps its row with an empty text.  Rows
    equal in doc_id and text lose the same lines.  If the table has a column n_chars, it is
    counted anew.  Documents that lose nothing are not moved.
    """
    repeated = repeated_lines(docs, similarity)
    loses = likely_among(repeated, "version")(F.xxhash64("text"))
    dropped = repeated.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        F.collect_list("line").alias("_lines"))
    lines = F.split("text", "\n", -1)
    left = F.array_join(F.filter(lines, lambda _, at: ~F.coalesce(F.array_contains("_lines", at), F.lit(False))), "\n")
    out = docs.where(loses).join(dropped, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left").withColumn(
        "text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(left))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_lines").isNull(), F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns).unionByName(docs.where(~loses))
