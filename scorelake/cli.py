"""Command-line runner: run one named job and store or show its result.

    spark-submit --py-files scorelake.zip scorelake/cli.py JOB DATA_DIR [--out PATH] [--format parquet]
    python -m scorelake course_cohort_summary /data/current --out /lake/reports/cohorts

Without ``--out`` the first rows are printed.  Jobs that keep tables of their
own (layered job, merges, streams) write them below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorelake.plans import game_jobs, room_jobs, score_jobs, stream_jobs
from scorelake.session import build_session


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of the job modules, by name."""
    jobs = {}
    for module in (score_jobs, game_jobs, room_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="scorelake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="where to store the result (replaced if present)")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = build_session(f"scorelake-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.format(args.format).mode("overwrite").save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
