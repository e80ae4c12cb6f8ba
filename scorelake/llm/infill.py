"""Fill-in-the-middle texts: the middle of a document moves to its end, between marks.

Marks are put where a text is cut, so that it reads ``<P>`` prefix ``<M>`` middle ``<S>``
suffix.  Two neighbouring segments then change places within the same buffer: a block is
rotated by reversing both of its parts and then the whole.  The same rotation, with the
parts' lengths exchanged, restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.text import utf8_column

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SHARE = 90  # of 100 texts are cut
SUFFIX_FIRST = 20  # of 100 cut texts begin with their suffix
AT_ONCE = 1 << 16  # bytes exchanged at a time


def reverse(data: np.ndarray, start: int, end: int) -> None:
    """Turn the order of bytes start to end around, in place."""
    while end - start > 1:
        step = min(AT_ONCE, (end - start) // 2)
        left = data[start:start + step].copy()
        data[start:start + step] = data[end - step:end][::-1]
        data[end - step:end] = left[::-1]
        start, end = start + step, end - step


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring blocks [start, cut) and [cut, end), in place."""
    data = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, cut), (cut, end), (start, end)):
        reverse(data, a, b)


def unit_starts(text: bytes) -> np.ndarray:
    """Where the units of a UTF-8 text begin: runs of the letters A to Z, and single other code points."""
    data = np.frombuffer(text, np.uint8)
    letter = (data | 32) - np.uint8(97) < 26
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def numbers(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on nothing but the seed and the document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def arrange(text: bytes, first: int, second: int, suffix_first: bool) -> bytearray:
    """Cut ``text`` at two bytes and move its middle to the end, behind marks."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, 0 if suffix_first else middle, suffix, len(buffer))
    return buffer


def restore(text: bytes, form: str) -> bytes:
    """The text that :func:`arrange` was given, from its result and form alone."""
    if form == "plain":
        return text
    buffer = bytearray(text)
    # no mark can begin inside another, so the first ones found are those put there
    if form == "spm":
        start, cut = 0, buffer.index(PREFIX)
    else:
        start = buffer.index(SUFFIX)
        cut = buffer.index(MIDDLE)
    rotate(buffer, start, cut, len(buffer))
    middle = buffer.index(MIDDLE)
    suffix = buffer.index(SUFFIX)
    del buffer[suffix:suffix + len(SUFFIX)], buffer[middle:middle + len(MIDDLE)], buffer[:len(PREFIX)]
    return bytes(buffer)


def _arranged(seed: int, share: int, suffix_first: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch["text"])
            rows = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), offsets[:-1], offsets[1:]):
                text = data[a:b].tobytes()
                starts = unit_starts(text)
                n = len(starts)
                h = numbers(doc_id, seed)
                if not text or h[2] % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, "plain", None, None, text))
                    continue
                first, second = (int(starts[x]) if x < n else len(text) for x in sorted((h[0] % (n + 1), h[1] % (n + 1))))
                form = "spm" if h[3] % 100 < suffix_first else "psm"
                lengths = [len(part.decode()) for part in (text[:first], text[first:second])]
                rows.append((n, form, *lengths, bytes(arrange(text, first, second, form == "spm"))))
            n, form, prefix, middle, output = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return work


def fill_in_middle(docs: DataFrame, seed: int = 1, share: int = SHARE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Rearrange ``share`` of 100 texts so that a model learns to fill in their middle.

    A text is cut at two units drawn from ``seed`` and doc_id, a unit being a run of the
    letters A to Z or any other single code point.  Returns one row per input row: doc_id, n
    (units), form, prefix_chars and middle_chars (code points), and output.  Form ``psm`` is
    prefix, suffix, middle; ``spm`` suffix, prefix, middle; ``plain`` the text as it was, which
    also holds for empty texts and those that contain a mark (both lengths are then null).
    A null text counts as empty; rows without a doc_id all draw the same numbers.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _arranged(seed, share, suffix_first),
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: str | Column, form: str | Column) -> Column:
    """The original text, rebuilt from what :func:`fill_in_middle` made of it."""
    @F.arrow_udf("string")
    def rebuild(texts: pa.Array, forms: pa.Array) -> pa.Array:
        data, offsets = utf8_column(texts)
        return pa.array([restore(data[a:b].tobytes(), form) for a, b, form in
                         zip(offsets[:-1], offsets[1:], forms.to_pylist())], pa.binary()).cast(pa.string())
    return rebuild(output, form)
