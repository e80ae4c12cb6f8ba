"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  A source is first taken whole as many times
as its budget holds (complete epochs); the rest of the budget goes to documents
drawn with the exponential keys of Efraimidis and Spirakis, so that a document's
quality weight raises its chance, in key order until the budget is met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.text import is_space, runs_of_texts, utf8_column, word_bounds
from scorelake.llm.workspace import Workspace

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in code-point order, repeating
TOTAL_SHARE = 1.5  # of all words
MAX_EPOCHS = 2
KEY_BINS = 4096
LEAST_WEIGHT = 0.1
BLOCK_BYTES = 1 << 22


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each text, and its weight: the share of letters among its visible bytes."""
    letter = np.zeros(256, bool)
    letter[128:] = letter[65:91] = letter[97:123] = True
    for batch in batches:
        data, offsets = utf8_column(batch["text"])
        size, weight = np.zeros(batch.num_rows, np.int64), np.full(batch.num_rows, LEAST_WEIGHT)
        for first, end in runs_of_texts(offsets, BLOCK_BYTES):
            at = offsets[first:end + 1] - offsets[first]
            part = data[offsets[first]:offsets[end]]
            starts, _ = word_bounds(part, at)
            size[first:end] = np.diff(np.searchsorted(starts, at))
            seen, letters = (np.concatenate(([0], np.cumsum(x)))[at] for x in (~is_space(part), letter[part]))
            weight[first:end] += (1 - LEAST_WEIGHT) * np.diff(letters) / np.maximum(np.diff(seen), 1)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["source"], batch["version"], pa.array(size), pa.array(np.round(weight, 6))],
            ["doc_id", "source", "version", "size", "weight"])


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The budget of each source, from one row per source (source, source_size).

    Budgets are proportional to the weights but stop at ``max_epochs`` times a
    source's size; what that leaves over goes to the others.  Sources meet their
    limit in the order of limit / weight, so one pass in that order finds the level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, map(float, weights)))
    ranked = sizes.withColumn("share", F.element_at(
        cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))).withColumn(
        "limit", max_epochs * F.col("source_size").cast("double"))
    filling = Window.orderBy(F.col("limit") / F.col("share"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = total_share * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("share").over(after)
    # the level rises as long as sources meet their limit below it, and falls afterwards
    return ranked.withColumn("level", level).withColumn(
        "target", F.least("limit", F.max("level").over(everything) * F.col("share"))).select(
        "source", "source_size", "target")


def mix(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
        max_epochs: float = MAX_EPOCHS, seed: int = 7, quality: DataFrame | None = None) -> DataFrame:
    """How often the mix takes each document: ``docs`` needs doc_id, text and source.

    ``quality`` holds doc_id and score (0 to 1): within a source, documents are drawn with chances
    in proportion to it, in steps of a tenth and never below ``LEAST_WEIGHT``.  Of repeated ids the best score
    counts.  Documents without a score, or all without ``quality``, are weighed by their share of letters.

    Returns per input row doc_id, source, size (words; null text 0), source_size,
    target (of its source), copies, taken (words taken, repeats counted) and version (a hash of the text).  Whole
    documents are taken, so a source's sum differs from its target by less than one
    document.  Keys come from a hash of ``seed``, doc_id and size: another run takes
    the same documents.  A null source is a source.
    """
    work = Workspace(docs.sparkSession, "mixing")
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    measured = docs.select("doc_id", "source", F.xxhash64("text").alias("version"), "text").mapInArrow(
        _measured, "doc_id bigint, source string, version bigint, size bigint, weight double")
    if quality is not None:
        scores = quality.where("doc_id is not null").groupBy("doc_id").agg(F.max("score").alias("score"))
        graded = F.greatest(F.round("score", 1), F.lit(LEAST_WEIGHT))
        measured = measured.join(scores, "doc_id", "left").withColumn("weight", F.coalesce(graded, "weight")).drop("score")
    rows = work.save(measured.withColumn("key", -F.log(draw) / F.col("weight")).drop("weight")
                     # about as many documents in each bin, since the keys fall off exponentially
                     .withColumn("bin", F.floor(KEY_BINS * (1 - F.exp(-F.col("key"))))))
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    sizes = bins.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, total_share, max_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    edge = (bins.withColumn("upto", upto).alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source"))
            .where("upto > rest").groupBy("t.source")
            .agg(F.min_by(F.struct("bin", (F.col("rest") - F.col("upto") + F.col("words")).alias("room")), "bin")
                 .alias("edge")))
    plan = work.save(targets.alias("t").join(edge.alias("e"), F.expr("t.source <=> e.source"), "left")
                     .select("t.*", "edge.bin", "edge.room").withColumnRenamed("bin", "edge_bin"))
    placed = rows.alias("r").join(plan.alias("p"), F.expr("r.source <=> p.source")).select(
        "r.*", "source_size", "target", "epochs", "edge_bin", "room")
    # only the documents of one bin a source have to be put in order
    at_edge = F.col("bin") == F.col("edge_bin")
    order = Window.partitionBy("source").orderBy("key", "doc_id", "size")
    inside = (placed.where(at_edge).withColumn("end", F.sum("size").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("more", (F.col("end") - F.col("size") / 2 <= F.col("room")).cast("int")).drop("end"))
    outside = placed.where(~F.coalesce(at_edge, F.lit(False))).withColumn(
        "more", (F.col("edge_bin").isNull() & (F.col("epochs") < max_epochs) & (F.col("target") > 0)
                 & (F.col("epochs") * F.col("source_size") < F.col("target"))
                 | F.coalesce(F.col("bin") < F.col("edge_bin"), F.lit(False))).cast("int"))
    return outside.unionByName(inside).withColumn("copies", F.col("epochs") + F.col("more")).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"), "version")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as :func:`mix` takes it, columns unchanged.

    Rows are told apart by doc_id, source and text, nulls included.  Rows equal in all
    three are each taken as often as the one of them that :func:`mix` takes most.
    """
    taken = (mix(docs, **options).where("copies > 0")
             .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("version").alias("_version"))
             .agg(F.max("copies").alias("_copies")))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
                      & (F.xxhash64("text") == F.col("_version")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies").cast("long"))))
            .select(*[docs[c] for c in docs.columns]))
