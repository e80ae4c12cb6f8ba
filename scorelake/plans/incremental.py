"""Batch-by-batch upsert of score uploads into a stored latest-score table.

The table is stored in buckets.  A merge reads and rewrites only those that its batch
touches, in a fresh folder, and then appends a new version to the table's manifest, which names
the folder of every bucket; readers take the newest version.  A stop during a merge leaves
an unlisted folder and the previous version untouched, and rerunning the merge completes
it.  The merge itself is ``versions.merge_latest`` - commutative and idempotent - so
batches may arrive in any order or more than once.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.operators import versions
from scorelake.sources.history import observed_overwrite
from scorelake.sources.tables import SCORE_ROW_SCHEMA, try_table_scan

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("version_path", T.StringType()),
    T.StructField("batch_label", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("bucket", T.LongType()),
    T.StructField("buckets", T.LongType()),
])

# Uploads hold few courses, so a course lies in few buckets; it has several so that none holds a huge course.
BUCKETS, BUCKETS_PER_COURSE = 64, 4


def newest(spark: SparkSession, table_root: str) -> tuple[int, str | None]:
    """Number and folder of the newest committed version; 0 and None for an empty table."""
    manifest = try_table_scan(spark, os.path.join(table_root, MANIFEST))
    last = manifest and manifest.orderBy(F.col("version").desc(), "version_path").select("version", "version_path").first()
    return (last[0], last[1]) if last else (0, None)


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest committed version, or None for an empty table."""
    return newest(spark, table_root)[1]


def publish(spark: SparkSession, table_root: str, contents: DataFrame, label: str, parent: int | None = None) -> int:
    """Store ``contents`` as the version after ``parent`` (by default the newest); return its row count.

    Each version number can be committed once: if another writer has published a
    version on the same parent meanwhile, this one fails and nothing is replaced.
    """
    parent = newest(spark, table_root)[0] if parent is None else parent
    target = os.path.join(table_root, f"v-{uuid.uuid4().hex}")
    rows = observed_overwrite(contents, target)
    commit(spark, table_root, [(target, label, rows, dt.datetime.now(dt.timezone.utc), None, None)], parent + 1)
    return rows


def commit(spark: SparkSession, table_root: str, entries: list[tuple], version: int) -> None:
    """Append a version made of ``entries`` to the manifest; fails if that version exists."""
    (spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("error")
     .parquet(os.path.join(table_root, MANIFEST, f"version={version}")))


def bucket_folders(spark: SparkSession, table_root: str) -> dict[int, tuple]:
    """The manifest entry of every bucket in the newest version; entries begin with the folder."""
    manifest = try_table_scan(spark, os.path.join(table_root, MANIFEST))
    if manifest is None:
        return {}
    last = manifest.where(F.col("version") == newest(spark, table_root)[0])
    return {row.bucket: tuple(row) for row in last.select(*MANIFEST_SCHEMA.names).collect()}


def _read(spark: SparkSession, entries: list[tuple]) -> DataFrame:
    if not entries:
        return spark.createDataFrame([], SCORE_ROW_SCHEMA)
    return spark.read.schema(SCORE_ROW_SCHEMA).parquet(*(entry[0] for entry in entries))


def read_latest(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored latest-score table (empty with the score schema when new)."""
    return _read(spark, list(bucket_folders(spark, table_root).values()))


def bucket_of(buckets: int) -> Column:
    """Bucket of a row's course and student."""
    return F.pmod(F.xxhash64("course_id", F.pmod("student_id", F.lit(BUCKETS_PER_COURSE))), F.lit(buckets))


def merge_batch(spark: SparkSession, table_root: str, batch: DataFrame, label: str, buckets: int = BUCKETS) -> int:
    """Upsert ``batch`` into the table as a new version; return the table's row count.

    A table keeps the number of buckets that its first merge gave it.
    """
    parent, stored = newest(spark, table_root)[0], bucket_folders(spark, table_root)
    buckets = next((entry[-1] for entry in stored.values()), buckets)
    bucket = bucket_of(buckets)
    batch = batch.where("student_id is not null")
    touched = [row[0] for row in batch.select(bucket).distinct().collect()]  # at most ``buckets``
    if touched:
        merged = versions.merge_latest(_read(spark, [stored[b] for b in touched if b in stored]), batch, bucket)
        target = os.path.join(table_root, f"v-{uuid.uuid4().hex}")
        merged.write.partitionBy("_bucket").parquet(target)
        at = dt.datetime.now(dt.timezone.utc)
        for number, rows in spark.read.parquet(target).groupBy(F.col("_bucket").cast("long")).count().collect():
            stored[number] = (os.path.join(target, f"_bucket={number}"), label, rows, at, number, buckets)
        commit(spark, table_root, list(stored.values()), parent + 1)
    return sum(entry[2] for entry in stored.values())


def quartile_cutoffs(rows: DataFrame) -> list[dt.datetime]:
    """Three received_at cutoffs at the (approximate) quartiles."""
    secs = F.unix_micros(F.col("received_at"))
    q = rows.agg(F.percentile_approx(secs, [0.25, 0.5, 0.75], 10000).alias("q")).first()["q"]
    out = []
    for micros in sorted(set(q or [])):
        out.append(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(micros)))
    return out
