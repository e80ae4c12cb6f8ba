"""Erasing students leaves the tables that the layered job writes without them, also after a stop."""

import datetime as dt

import pytest

from scorelake.plans import erasure, medallion
from scorelake.session import new_run_folder
from scorelake.sources.history import write_history
from scorelake.sources.tables import read_table, table_scan
from tests.helpers import rows_of_spark

AT = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
TABLES = (*medallion.LAYER_TABLES, medallion.QUARANTINE, medallion.GOLD_CENSUS)


def contents(spark, root):
    return {t: rows_of_spark(table_scan(spark, medallion.layer_path(root, t))) for t in TABLES}


@pytest.fixture(scope="module")
def rows(spark, data_root):
    return read_table(spark, f"{data_root}/odd", "score_rows")


@pytest.fixture(scope="module")
def asked(rows):
    """Every fifth student, some listed twice, with a null and an id that has no rows."""
    listed = rows.where("student_id % 5 = 0").select("student_id")
    return listed.union(rows.sparkSession.createDataFrame([(None,), (-1,)], "student_id long"))


@pytest.fixture(scope="module")
def wanted(spark, rows):
    root = new_run_folder(spark, "erasure-wanted")
    medallion.medallion_etl_rows(spark, rows.where("student_id is null or student_id % 5 <> 0"), root, AT)
    return contents(spark, root)


def layers(spark, rows):
    root = new_run_folder(spark, "erasure-test")
    medallion.medallion_etl_rows(spark, rows, root, AT)
    return root


def test_tables_are_as_if_the_students_never_came(spark, rows, asked, wanted):
    root = layers(spark, rows)
    before = {t: sum(c.values()) for t, c in contents(spark, root).items()}
    report = {r.table_name: (r.rows_before, r.rows_after) for r in erasure.erase_students(spark, root, asked).collect()}
    assert contents(spark, root) == wanted
    assert report == {t: (before[t], sum(wanted[t].values())) for t in medallion.LAYER_TABLES}
    files = spark.read.option("recursiveFileLookup", True).schema("student_id long").parquet(
        *[medallion.layer_path(root, t) for t in erasure.STUDENT_TABLES], *[erasure._copy_path(root, t) for t in erasure.STUDENT_TABLES])
    assert files.where("student_id % 5 = 0").isEmpty()

    history = rows_of_spark(write_history(spark, root))
    assert {r.table_name for r in write_history(spark, root).where("operation = 'erase'").collect()} == set(medallion.LAYER_TABLES)
    again = erasure.erase_students(spark, root, asked).collect()
    assert all(r.rows_before == r.rows_after for r in again)
    assert contents(spark, root) == wanted and rows_of_spark(write_history(spark, root)) == history


@pytest.mark.parametrize("stop_at", [0, 2, 4])
def test_a_rerun_completes_a_stopped_erasure(spark, rows, asked, wanted, monkeypatch, stop_at):
    root, writes = layers(spark, rows), []
    before = {t: sum(c.values()) for t, c in contents(spark, root).items()}

    def stopping(df, path, fmt="parquet"):
        if len(writes) == stop_at:
            df.limit(0).write.mode("overwrite").parquet(path)  # the table's old rows are gone, the new ones not there
            raise RuntimeError("stopped")
        writes.append(path)
        return write(df, path, fmt)

    write = erasure.observed_overwrite
    with monkeypatch.context() as patch:
        patch.setattr(erasure, "observed_overwrite", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_students(spark, root, asked)
    report = {r.table_name: (r.rows_before, r.rows_after) for r in erasure.erase_students(spark, root, asked).collect()}
    assert contents(spark, root) == wanted
    assert report == {t: (before[t], sum(wanted[t].values())) for t in medallion.LAYER_TABLES}


def test_rows_of_other_students_are_told_apart_without_a_shuffle(spark, rows, asked):
    students = asked.where("student_id is not null").distinct()
    others, likely = erasure.split_rows(rows, students)
    assert rows_of_spark(others.union(likely)) == rows_of_spark(rows)
    assert others.join(students, "student_id", "left_semi").isEmpty()
    assert likely.where("student_id % 5 <> 0").isEmpty()
    with_plan = others._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in with_plan and "BroadcastHashJoin" in with_plan
