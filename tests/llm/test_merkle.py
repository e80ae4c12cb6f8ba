"""The corpus manifest against a tree built with lists.  All documents are made up."""

import hashlib
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from scorelake.llm import merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, place string, root int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    parts = [row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha("".join("-" if p is None else f"{len(str(p).encode())}:{p}" for p in parts))


def tree(digests):
    """The root, and for each leaf the siblings on its way up."""
    ways, level, members = [[] for _ in digests], list(digests), [[i] for i in range(len(digests))]
    while len(level) > 1:
        above, joined = [], []
        for at in range(0, len(level), 16):
            run = level[at:at + 16]
            for k in range(len(run)):
                for i in members[at + k]:
                    ways[i] += run[:k] + run[k + 1:]
            above.append(sha("".join(run)))
            joined.append([i for k in range(len(run)) for i in members[at + k]])
        level, members = above, joined
    return level[0], ways


def expected(rows):
    name = lambda r: (r["source"] is not None, (r["source"] or "").encode())
    rows = sorted(rows, key=lambda r: (name(r), r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
    groups = [list(g) for _, g in groupby(rows, key=name)]
    below = [tree([leaf(r) for r in g]) for g in groups]
    root, above = tree([r for r, _ in below])
    return sorted((str(r["doc_id"]), leaf(r), subroot, root, sha("".join(way + up)))
                  for g, (subroot, ways), up in zip(groups, below, above) for r, way in zip(g, ways))


def found(docs, received="text"):
    digest = lambda c: F.lower(F.hex(c)).alias(c)
    return merkle.check_against_manifest(docs, received).select(
        "doc_id", digest("leaf"), digest("subroot"), digest("root"),
        F.sha2(F.lower(F.hex("others")), 256).alias("proof"), digest("folded_root"), "verified").collect()


def test_equals_a_tree_of_lists(spark):
    # sources of one, 16, 17, 300 and 5000 documents, and some more sources of one each
    sizes = {"one": 1, None: 17, "": 16, "ünï": 300, "big": 5000, **{f"s{i}": 1 for i in range(20)}}
    rows = [(i * 7 % 100_003, None if i % 11 == 0 else f"Text {i} ä", None if i % 5 else "en", source, None if i % 3 else i, "p", 1)
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [rows[3], rows[3], (None, "no id", None, "big", None, "p", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    result = found(docs)
    assert sorted((str(r[0]), *r[1:5]) for r in result) == expected(docs.collect())
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in result)


def test_changed_texts_are_found(spark):
    docs = spark.createDataFrame([(i, f"Text {i}", "en", f"s{i % 3}", 6, "p", 1) for i in range(100)], SCHEMA)
    changed = F.when(F.col("doc_id") % 10 == 0, F.lit("other")).otherwise(F.col("text"))
    for r in found(docs, changed):
        assert r["verified"] == (r["doc_id"] % 10 != 0) == (r["folded_root"] == r["root"])


def test_few_documents(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []
    docs = spark.createDataFrame([(1, "alone", None, None, None, None, None)], SCHEMA)
    only, = found(docs)
    assert only["leaf"] == only["subroot"] == only["root"] == leaf(docs.first()) and only["verified"]


def test_layout_is_a_permutation_that_keeps_lower_subtrees_together():
    places = np.concatenate([merkle.addresses(4, depth) for depth in range(4)])
    assert sorted(places) == list(range(1 + 16 + 256 + 4096))
    # the two lower levels of four: a node of the third and its children lie side by side
    assert (merkle.addresses(4, 3).reshape(256, 16) == merkle.addresses(4, 2)[:, None] + 1 + np.arange(16)).all()
