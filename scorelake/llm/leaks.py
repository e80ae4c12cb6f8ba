"""Passages of benchmark items that occur in documents.

Items are cut into windows of ten words.  A window can only occur in a document that holds
all its shingles (runs of three words), so one of them is enough to find candidates: the
rarest in the corpus.  Where it stands in both tells where the window would begin; if that
leaves room for it, the words themselves are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.workspace import Workspace

WINDOW = 10
SHINGLE = 3
SHARES = 8
FILTER_BITS = 1 << 24
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII characters that no word holds
BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words(text: str | Column) -> Column:
    """Lower-cased runs of digits, letters and characters beyond ASCII; null has none.

    Only A to Z are lower-cased.
    """
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + BETWEEN, LOWER + " " * len(BETWEEN))
    return F.array_remove(F.split(spaced, " "), "")


def _shingle(run: Column, at: Column, size: int) -> Column:
    """Hash of the ``size`` words of ``run`` that begin at ``at`` (from 0)."""
    return F.xxhash64(F.lit(size), *(F.get(run, at + k) for k in range(size)))


def likely_among(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` does not occur in that of ``values``.

    None that does occur is lost.  What is sent to all tasks is one bit for each hash, ``FILTER_BITS``
    at most however many values there are, so that the other rows need not be dealt out.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    words = (values.select(bit.alias("_bit")).groupBy(F.floor(F.col("_bit") / 64).alias("_word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(_bit % 64)))").alias("_bits")))
    marked = rows.withColumn("_at", bit)
    return (marked.join(F.broadcast(words), F.floor(F.col("_at") / 64) == F.col("_word"))
            .where("shiftrightunsigned(_bits, int(_at % 64)) & 1 = 1").select(*rows.columns))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """All runs of ``window`` words of each item (item_id, window); a shorter item is one run."""
    cut = items.select("item_id", words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    return (cut.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("window")).distinct())


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where whole texts of ``docs`` repeat runs of ``window`` words of benchmark ``items``.

    ``docs`` needs doc_id and text, ``items`` item_id and text.  Returns one row per input row:
    doc_id, n_words, spans (ranges of words inside repeated runs, from 0, end exclusive, joined
    where they touch) and items (ids as text, sorted, each once).  An item without an id is
    found but not named.  Null, empty and wordless texts have no spans.
    """
    work = Workspace(docs.sparkSession, "leaks")
    rows = work.save(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words("text").alias("words"))
                     .withColumn("n_words", F.size("words").cast("bigint")))
    named = work.save(item_windows(items, window))
    windows = named.select("window").distinct().withColumn("length", F.size("window"))
    sizes = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]  # at most 3
    # every shingle of every window, and where in the window it stands
    shingles = None
    for size in sizes or [SHINGLE]:
        some = (windows.where(F.least("length", F.lit(SHINGLE)) == size)
                .select("window", "length", F.explode(F.sequence(F.lit(0), F.col("length") - size)).alias("offset"))
                .withColumn("shingle", _shingle(F.col("window"), F.col("offset"), size)))
        shingles = some if shingles is None else shingles.unionByName(some)
    shingles = work.save(shingles)
    # where the corpus has any of them
    placed = rows.select("row", "n_words", "words", F.posexplode("words").alias("at", "word")).drop("word")
    wanted = shingles.select("shingle").distinct()
    found = None
    for size in sizes or [SHINGLE]:
        some = (placed.where(F.col("at") + size <= F.col("n_words"))
                .select("row", "n_words", "at", _shingle(F.col("words"), F.col("at"), size).alias("shingle")))
        some = likely_among(some, "shingle", wanted).join(wanted, "shingle", "left_semi")
        found = some if found is None else found.unionByName(some)
    found = work.save(found)
    rarity = found.groupBy("shingle").count()
    # a window with a shingle that the corpus lacks has no place in it
    rarest = (shingles.join(rarity, "shingle", "left").groupBy("window", "length")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("key"))
              .where("key.count > 0").select("window", "length", "key.shingle", "key.offset"))
    # a passage that very many documents repeat is dealt to several tasks
    rarest = work.save(rarest).withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SHARES - 1).cast("bigint"))))
    start = F.col("at") - F.col("offset")
    candidates = work.save(found.withColumn("share", F.pmod("row", F.lit(SHARES))).join(rarest, ["shingle", "share"])
                           .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
                           .select("row", start.alias("start"), "length", "window"))
    same = F.slice("words", F.col("start") + 1, F.col("length")) == F.col("window")
    few = likely_among(rows.select("row", "words"), "row", candidates)
    leaks = work.save(candidates.join(few, "row").where(same)
                      .select("row", "start", (F.col("start") + F.col("length")).alias("end"), "window"))
    order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (leaks.select("row", "start", "end").distinct()
             .withColumn("fresh", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("fresh").over(order))
             .groupBy("row", "span").agg(F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("at"))
             .groupBy("row").agg(F.array_sort(F.collect_list("at")).alias("spans")))
    hit = (leaks.select("row", "window").distinct().join(named, "window")
           .groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return (rows.select("row", "doc_id", "n_words").join(spans, "row", "left").join(hit, "row", "left")
            .select("doc_id", "n_words", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
