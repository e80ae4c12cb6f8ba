"""The command-line runner finds every job and stores a result."""

import os

from scorelake import cli
from scorelake.session import new_run_folder


def test_cli_writes_result(spark, sf001):
    out = os.path.join(new_run_folder(spark, "cli"), "hist")
    cli.main(["grade_histogram", sf001, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 5
