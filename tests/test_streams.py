"""Streams equal their batch jobs across micro-batches, stops and restarts."""

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pandas as pd
import pyarrow as pa
import pytest

from scorelake.operators import cleaning, scoring
from scorelake.policy import DEFAULT_POLICY
from scorelake.sources.tables import read_table
from scorelake.streaming import score_streams
from pyspark.sql import functions as F


class Arrivals:
    """Cuts a table into ordered chunk files that 'arrive' in a folder."""

    def __init__(self, data_dir, table, order, chunks):
        t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
        t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
        size = -(-t.num_rows // chunks)
        self.parts = [t.slice(i * size, size) for i in range(chunks)]
        self.folder = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
        self.sent = 0

    def deliver(self, n):
        for _ in range(n):
            if self.sent >= len(self.parts):
                return
            path = os.path.join(self.folder, f"part-{self.sent:04d}.parquet")
            pq.write_table(self.parts[self.sent], path)
            os.utime(path, (1_700_000_000 + self.sent, 1_700_000_000 + self.sent))
            self.sent += 1


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def shuffled(spark, sf001, tmp_path_factory):
    """The smallest tables dealt to 130 part files each by a hash, in no order of arrival."""
    folder = str(tmp_path_factory.mktemp("shuffled"))
    for table, key in (("room_events", "seq"), ("score_rows", "student_id")):
        (read_table(spark, sf001, table).withColumn("_part", F.pmod(F.xxhash64(key), F.lit(130)))
         .repartition(130, "_part").drop("_part").write.parquet(f"{folder}/{table}.parquet"))
    return folder


def first_risks(spark, data_dir):
    """Rows at risk at the earliest time for each course and student, in one batch."""
    flags = ["low_grade", "low_lectures", "low_labs"]
    rows = scoring.silver_rows(cleaning.clean_scores(read_table(spark, data_dir, "score_rows")), keep=("received_at",))
    rows = rows.withColumns(scoring.risk_flags(DEFAULT_POLICY)).where("low_grade or low_lectures or low_labs")
    first = rows.groupBy("course_id", "student_id").agg(F.min("received_at").alias("received_at"))
    found = {}
    for r in rows.join(first, ["course_id", "student_id", "received_at"]).select(
            "course_id", "student_id", "received_at", *flags).collect():
        found.setdefault(tuple(r)[:3], set()).add(tuple(r)[3:])
    return found


def assert_notified_once(rows, want):
    got = [tuple(r) for r in rows.collect()]
    assert sorted(r[:3] for r in got) == sorted(want) and all(r[3:] in want[r[:3]] for r in got)


def test_one_call_notifies_about_many_students():
    at = [dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]
    rows = pa.table({"course_id": [1, 1, 1, 2, 2], "student_id": [5, 5, 6, None, None],
                     "notified_for": pa.array([at[1], at[0], at[2], at[2], at[1]], pa.timestamp("us", "UTC")),
                     "low_grade": [True, False, True, True, None], "low_lectures": [False, True, False, False, True],
                     "low_labs": [False] * 5})
    found = [tuple(row.values()) for batch in score_streams._earliest(iter(rows.to_batches(max_chunksize=2))) for row in batch.to_pylist()]
    assert sorted(found, key=str) == [(1, 5, at[0], False, True, False), (1, 6, at[2], True, False, False),
                                      (2, None, at[1], None, True, False)]
