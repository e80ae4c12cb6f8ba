"""MinHash fingerprints of documents, and what they tell about similar ones."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.buckets import likely_among
from scorelake.llm.minhash import SKETCHED, band_keys, linked_groups, shared_buckets, signatures, sketched
from scorelake.llm.text import runs_of_texts, utf8_column, word_shingles
from scorelake.llm.workspace import Workspace

SHINGLE_WORDS = 5
SIMILARITY = 0.8
HASHES = 128
BANDS = 16  # of 8 hashes: texts of similarity 0.8 meet with a chance of 95 %, of 0.9 with 99.99 %
BLOCK_BYTES = 1 << 20
BLOCKS_PER_PARTITION = 4


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return word_shingles(data, offsets, SHINGLE_WORDS)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``HASHES`` 16-bit numbers for each text (null: empty)."""
    data, offsets = utf8_column(texts)
    parts = [signatures(*_shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]), HASHES) for a, b in runs_of_texts(offsets, BLOCK_BYTES)]
    return np.concatenate([np.zeros((0, HASHES), np.uint32), *parts]).astype(np.uint16)


def _bytes(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows.astype(">u2")], pa.binary())


def with_edited_neighbour(docs: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """How fingerprints react to an edit, for every document.

    Documents stand in order of falling doc_id (equal ids: by text), the first after
    the last.  In the edited text the last third (rounded down) of the code points
    is replaced by as many from the start of the next document, or all it has.
    Returns per input row doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and near_edited and near_next: the share of equal hashes in
    the fingerprints of the text and its edited version, or the next document.
    ``groups`` (doc_id, component_id), one row for each id, adds component_id: its short
    rows travel with the documents, so that the wide results need no join.
    """
    spark = docs.sparkSession
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    count = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.select(key.alias("k")).agg(
        F.percentile_approx("k", [i / count for i in range(1, count)], 10 * count), F.max("k")).first()
    # each block of consecutive documents begins with one of these
    heads = np.array(sorted({*(found[0] or []), *([found[1]] if found[1] is not None else [])}, reverse=True), np.int64)

    @F.pandas_udf("array<int>")
    def blocks(ids):
        import pandas as pd
        ids = ids.to_numpy()
        own = len(heads) - 1 - np.searchsorted(heads[::-1], ids)
        head = heads[own] == ids
        # a head also goes, as a guest, to the end of the block before
        return pd.Series([[b, -1 - (b - 1) % len(heads)] if h else [b] for b, h in zip(own.tolist(), head)])

    rows = docs.select("doc_id", "text", key.alias("k"), F.lit(None).cast("bigint").alias("component_id"))
    if groups is not None:
        rows = rows.unionByName(groups.where("doc_id is not null and component_id is not null").select(
            "doc_id", F.lit(None).cast("string").alias("text"), F.col("doc_id").alias("k"), "component_id"))
    dealt = (rows.withColumn("b", F.explode(blocks("k"))).where("b >= 0 or component_id is null")
             .withColumn("block", F.when(F.col("b") < 0, -1 - F.col("b")).otherwise(F.col("b")))
             .withColumn("guest", F.col("b") < 0).drop("b")
             .repartition("block").sortWithinPartitions("block", "guest", F.desc("k"), F.desc_nulls_last("component_id"), "text"))
    found = dealt.select("doc_id", "text", "guest", "component_id").mapInArrow(
        _compared, "doc_id bigint, n_chars bigint, edited_sha256 binary, fingerprint binary, "
                   "edited_fingerprint binary, near_edited double, near_next double, component_id bigint")
    return found if groups is not None else found.drop("component_id")


def _with_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Documents with the component_id of the row without a document that comes before those of its doc_id."""
    last = pa.table({"doc_id": pa.array([None], pa.int64()), "component_id": pa.array([None], pa.int64())})
    for batch in batches:
        named = batch["component_id"].is_valid().to_numpy(zero_copy_only=False)
        pairs = pa.table({name: batch[name] for name in ("doc_id", "component_id")})
        groups = pa.concat_tables([last, pairs.filter(pa.array(named))])
        latest = groups.take(pa.array(np.cumsum(named)[~named]))
        table = pa.Table.from_batches([batch]).filter(pa.array(~named))
        own = pc.if_else(pc.equal(latest["doc_id"], table["doc_id"]), latest["component_id"], pa.scalar(None, pa.int64()))
        last = groups.slice(groups.num_rows - 1)
        if table.num_rows:
            yield table.set_column(table.column_names.index("component_id"), "component_id", own)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for table in _with_groups(batches):
        table = pa.concat_tables([held, table]) if held is not None else table
        # the last row waits for the one after it
        yield from _compared_rows(table)
        held = table.slice(table.num_rows - 1)


def _compared_rows(table: pa.Table) -> Iterator[pa.RecordBatch]:
    for at in range(0, table.num_rows - 1, 1000):
        part = table.slice(at, 1001)
        texts = [text or "" for text in part["text"].to_pylist()]
        guest = part["guest"].to_numpy()[:-1]
        prints = fingerprints(pa.array(texts, pa.large_string()))
        edited = [text[:len(text) - len(text) // 3] + after[:len(text) // 3] for text, after in zip(texts, texts[1:])]
        changed = fingerprints(pa.array(edited, pa.large_string()))
        result = pa.table({
            "doc_id": part["doc_id"].slice(0, len(edited)), "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).digest() for t in edited],
            "fingerprint": _bytes(prints[:-1]), "edited_fingerprint": _bytes(changed),
            "near_edited": (prints[:-1] == changed).mean(axis=1), "near_next": (prints[:-1] == prints[1:]).mean(axis=1),
            "component_id": part["component_id"].slice(0, len(edited))})
        yield from result.filter(pa.array(~guest)).to_batches()


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = band_keys(fingerprints(batch["text"]), BANDS)
        yield pa.RecordBatch.from_arrays(
            [batch["content"], pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64()))],
            ["content", "keys"])


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``similarity`` over five-word shingles.

    Signature bands are joined in Spark and every candidate pair is verified on the
    whole texts.  Exact copies are compared once.  Returns doc_id and component_id,
    the smallest doc_id of the group, for each document with an id; null texts count as
    empty.  Different texts that share a doc_id are compared each for itself and have a row each.
    """
    work = Workspace(docs.sparkSession, "minhash")
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("content", F.unhex(F.sha2("text", 256)))
    copies = work.save(docs.select("doc_id", "content"))
    first = work.save(copies.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
                      .withColumn("node", F.monotonically_increasing_id()))
    # keys are made where the texts are read, so that only these short rows are dealt out
    keyed = work.save(docs.select("content", "text").mapInArrow(_keyed, "content binary, keys array<bigint>")
                      .join(first.select("content", "node"), "content").select("node", "keys"))

    def texts_of(nodes: DataFrame) -> DataFrame:
        # only texts that share a band with another leave their place
        wanted = work.save(first.join(nodes, "node"))
        near = docs.where(likely_among(wanted, "content")(F.col("content")))
        return work.save(near.join(wanted, ["doc_id", "content"]).select("node", "text").mapInArrow(sketched(_shingles), SKETCHED))

    shared = work.save(shared_buckets(keyed.select("node", F.explode("keys").alias("key"))))
    work.discard(keyed)
    groups = linked_groups(shared, texts_of, similarity, _shingles, work)
    placed = first.join(groups, "node", "left").select("content", "doc_id", F.coalesce("component", "node").alias("component"))
    named = placed.groupBy("component").agg(F.min("doc_id").alias("component_id")).join(placed, "component")
    return work.save(copies.join(named.select("content", "component_id"), "content").select("doc_id", "component_id"))
