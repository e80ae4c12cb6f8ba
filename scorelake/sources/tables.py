"""Typed scans and writes of the input and layer tables.

Every input table is read with an explicit schema so nothing is inferred at
scale, and every layer table is written in full (overwrite) at a path below
one root folder.
"""

from __future__ import annotations

import csv
import os
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCORE_ROW_SCHEMA = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("quiz1_marks", T.DoubleType()),
    T.StructField("quiz2_marks", T.DoubleType()),
    T.StructField("quiz3_marks", T.DoubleType()),
    T.StructField("midterm_marks", T.DoubleType()),
    T.StructField("final_marks", T.DoubleType()),
    T.StructField("previous_gpa", T.DoubleType()),
    T.StructField("lectures_attended", T.IntegerType()),
    T.StructField("labs_attended", T.IntegerType()),
    T.StructField("course_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

COURSE_SCHEMA = T.StructType([
    T.StructField("course_id", T.LongType()),
    T.StructField("course_code", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("faculty", T.StringType()),
    T.StructField("credits", T.IntegerType()),
])

UPLOAD_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

ROOM_MEMBER_SCHEMA = T.StructType([
    T.StructField("room_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("joined_at", T.TimestampType()),
])

GAME_ACTION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("room_id", T.LongType()),
    T.StructField("round_no", T.IntegerType()),
    T.StructField("phase", T.StringType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("target_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
])

ROOM_EVENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("room_id", T.LongType()),
    T.StructField("conn_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("body", T.StringType()),
])

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("room_id", T.LongType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TERM_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("starts_at", T.TimestampType()),
    T.StructField("ends_at", T.TimestampType()),
    T.StructField("grading_deadline", T.TimestampType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "terms": TERM_SCHEMA,
    "score_rows": SCORE_ROW_SCHEMA,
    "courses": COURSE_SCHEMA,
    "score_uploads": UPLOAD_LINE_SCHEMA,
    "room_members": ROOM_MEMBER_SCHEMA,
    "game_actions": GAME_ACTION_SCHEMA,
    "room_events": ROOM_EVENT_SCHEMA,
    "feed_lines": FEED_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table stored as ``<name>.parquet`` in a folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table with its fixed schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


# Fields keep their spaces, doubled quotes stand for one, and quoted fields may hold line breaks.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "recursiveFileLookup": True}


def csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every CSV file at ``path``: (file, header)."""
    lines = (spark.read.option("recursiveFileLookup", True).text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_at")).where("_start = 0"))
    return lines.groupBy("file").agg(F.min_by("value", "_at").alias("header"))


def column_names(header: str) -> list[str]:
    """Names in a CSV header line, without a byte-order mark and outer spaces."""
    return [name.strip() for name in next(csv.reader([header.removeprefix("\ufeff")]), [])]


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             file_column: str | None = None) -> DataFrame:
    """Read headered CSV files; with no schema, column types are inferred.

    With a schema, columns are found by the names in each file's header, so files may
    differ in order and number of columns: a missing column is null, an unknown one is
    left out, and of a repeated name the first counts.  Files with the same header are read together.
    ``file_column`` adds the path of each row's file.  Empty fields are null.
    """
    if schema is None:
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    groups = csv_headers(spark, path).groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    types = {field.name: field.dataType for field in schema}
    added = [] if file_column is None else [F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(file_column)]
    found = spark.createDataFrame([], schema if file_column is None else T.StructType([*schema, T.StructField(file_column, T.StringType())]))
    for group in groups:
        names = column_names(group.header)
        known = {name: i for i, name in reversed(list(enumerate(names))) if name in types}
        read = T.StructType([T.StructField(f"_{i}", types[name] if known.get(name) == i else T.StringType())
                             for i, name in enumerate(names)])
        rows = spark.read.options(**CSV_OPTIONS).schema(read).csv([unquote(file) for file in sorted(group.files)])
        found = found.unionByName(rows.select(
            *(F.col(f"_{known[name]}").alias(name) if name in known else F.lit(None).cast(kind).alias(name)
              for name, kind in types.items()), *added))
    return found


def column_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Per CSV file, the columns of ``schema`` that its header lacks and those that it has besides."""
    headers = csv_headers(spark, path)
    rows = []
    for (header,) in headers.select("header").distinct().collect():
        names = column_names(header)
        rows.append((header, [n for n in schema.names if n not in names], [n for n in names if n not in schema.names]))
    told = spark.createDataFrame(rows, "header string, missing array<string>, unknown array<string>")
    return headers.join(F.broadcast(told), "header").select("file", "missing", "unknown")  # one row per distinct header


# The twelve columns of an uploaded score file, in file order.
UPLOAD_CSV_SCHEMA = T.StructType(SCORE_ROW_SCHEMA.fields[:12])


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current contents of a layer table."""
    return spark.read.format(fmt).load(path)


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: tuple[str, ...] = ()) -> None:
    """Replace a layer table's rows and schema."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL under ``name`` for this session."""
    df.createOrReplaceTempView(name)
    return df


def try_table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Like ``table_scan`` but return None when the location does not exist.

    Any other failure (corrupt files, permissions, bad format) is raised.
    """
    try:
        return table_scan(spark, path, fmt)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
