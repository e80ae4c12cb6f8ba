"""Fill-in-the-middle texts: against a plain rearrangement, and back again.  All texts are made up."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.llm import infill

TEXTS = [None, "", "a", "one two  three", "ünï çode 😀 текст x", "has a <P> mark", "<S", "a<" * 40, "\n\t ", "<M" * 9,
         "words " * 30_000, *(f"Some short text, number {i}: (x > {i}) ?" for i in range(60))]


def expected(doc_id, text):
    """Units by a regular expression, segments by slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    ends = [0, *(m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text, re.S))]
    n = len(ends) - 1
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((ends[h1 % (n + 1)], ends[h2 % (n + 1)]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_slicing_and_restores(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[3:4], "doc_id bigint, text string, output string, n int")
    made = infill.fill_in_middle(docs)
    found = made.withColumn("restored", infill.restored("output", "form")).collect()
    assert len(found) == len(rows) + 1
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[1:6] == expected(r["doc_id"], TEXTS[r["doc_id"]])
        assert r["restored"] == (TEXTS[r["doc_id"]] or "")


def test_empty_table_and_null_id(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert infill.fill_in_middle(docs).collect() == []
    docs = spark.createDataFrame([(None, "some text here")] * 2, "doc_id bigint, text string")
    first, second = infill.fill_in_middle(docs).collect()
    assert first == second


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=80), st.integers(0, 80), st.integers(0, 80), st.booleans())
def test_any_cut_restores(text, a, b, suffix_first):
    if any(mark in text for mark in (infill.PREFIX, infill.SUFFIX, infill.MIDDLE)):
        return
    a, b = sorted((min(a, len(text)), min(b, len(text))))
    assert infill.restore(bytes(infill.arrange(text, a, b, suffix_first)), "spm" if suffix_first else "psm") == text


def test_rotation_of_long_blocks():
    data = random.Random(1).randbytes(3 * infill.AT_ONCE + 17)
    for cut in (0, 5, infill.AT_ONCE, len(data) - 1, len(data)):
        buffer = bytearray(data)
        infill.rotate(buffer, 0, cut, len(buffer))
        assert buffer == data[cut:] + data[:cut]
