"""Student records, uploads through the layers and room reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorelake.plans import medallion
from scorelake.session import new_run_folder
from scorelake.sources import uploads
from scorelake.sources.history import write_history
from scorelake.sources.tables import read_table, table_scan


def test_uploads_pass_the_layers_with_their_file_and_line(spark):
    # made-up upload
    lines = [(1, uploads.UPLOAD_HEADER), (2, '7,"Lee, Ann",20,F,8,9,10,24,40,3.1,9,5\r'), (3, "8,Bo,21,M,x,9,10,24,40,3.1,9,5"),
             (4, ""), (5, "7,Ann,20,F,10,10,10,30,50,3.1,1,5")]
    table = spark.createDataFrame([("a.csv", n, line) for n, line in lines], "file_name string, line_no int, line string")
    at, results = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc), []
    for storage in ("parquet", "orc"):
        root = new_run_folder(spark, "upload-test")
        gold = medallion.upload_etl(spark, table, root, at, storage=storage)
        results.append(sorted(map(tuple, gold.select(
            "source_file", "row_no", "student_id", "name", "quiz_total", "midterm_pct", "final_pct", "total_score",
            "grade_10", "pass_fail", "at_risk").collect())))
        assert table_scan(spark, medallion.layer_path(root, medallion.BRONZE), storage).count() == 3
        assert {r.table_name for r in write_history(spark, root).collect()} == set(medallion.LAYER_TABLES)
    assert results[0] == results[1] == [
        ("a.csv", 2, 7, "Lee, Ann", 27.0, 16.0, 40.0, 83.0, 8.3, "Pass", False),
        ("a.csv", 5, 7, "Ann", 30.0, 20.0, 50.0, 100.0, 10.0, "Pass", True)]
