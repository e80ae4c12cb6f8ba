"""Rules for odd input, with expected values written by hand.  All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from scorelake.operators.chat import feed_classify
from scorelake.plans import game_jobs, incremental
from scorelake.sources.uploads import classified_lines


def test_payload_must_be_one_whole_object(spark):
    payloads = ['{"player":"me"}', '{"player":"me"} junk', '{"player":"me"}{"a":1}', '{"player":"x","player":"me"}',
                '{"player":"me"}]', '{"player":"me"},1', "[1]", None]
    feed = spark.createDataFrame([(i, 1, "me", p) for i, p in enumerate(payloads)],
                                 "line_id bigint, room_id bigint, recipient string, payload string")
    labels = [r["label"] for r in feed_classify(feed).orderBy("line_id").collect()]
    assert labels == ["me", "invalid", "invalid", "me", "invalid", "invalid", "invalid", "invalid"]


def test_quotes_count_only_around_a_whole_field(spark):
    lines = {'5,O"Brien,20,M': ["5", 'O"Brien', "20", "M"], '5,"Ann, B",20': ["5", '"Ann, B"', "20"],
             '"a",,"b,c"': ['"a"', "", '"b,c"'], '5,"x\r': ["5", '"x']}
    rows = spark.createDataFrame([("f", i + 2, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no int, line string")
    found = [r["_fields"] for r in classified_lines(rows).orderBy("line_no").collect()]
    assert found == list(lines.values())


def test_only_one_carriage_return_is_removed(spark):
    rows = spark.createDataFrame([("f", 2, "5,x\r\r")], "file_name string, line_no int, line string")
    assert classified_lines(rows).first()["_text"] == "5,x\r"


def test_roster_keeps_both_versions_and_refuses_a_stale_parent(spark, sf001, tmp_path):
    root = os.path.join(str(tmp_path), "table")
    incremental.publish(spark, root, spark.range(2), "first")
    incremental.publish(spark, root, spark.range(3), "second", parent=1)
    with pytest.raises(Exception, match="(?i)exist"):
        incremental.publish(spark, root, spark.range(9), "late", parent=1)
    assert spark.read.parquet(incremental.current_version(spark, root)).count() == 3
    assert game_jobs.roster_update(spark, sf001).where(~F.col("active")).count() > 0
