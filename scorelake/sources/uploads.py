"""Parse raw uploaded score CSV files held one physical line per row.

Uploads arrive as (file_name, line_no, line).  Each line is parsed on its
own with column expressions - no file is ever gathered into one task - and
the file-level facts (line 1 is the header) come from ``line_no``.

Rules: a byte-order mark on line 1 and a trailing carriage return are
removed; line 1, later copies of the header and empty lines give no row;
fields split on commas outside double quotes, and a quoted field loses its
quotes; fields map to the twelve upload columns by position (missing ones
are NULL, extra ones ignored); empty fields are NULL; numeric fields are
trimmed of spaces and must be whole numbers (ids, age, attendance) or
decimal numbers (marks, GPA, where 'NaN' is NaN), else NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.sources.tables import SCORE_ROW_SCHEMA, UPLOAD_CSV_SCHEMA

# Header line of an uploaded score file.
UPLOAD_HEADER = ("student_id,name,age,gender,quiz1_marks,quiz2_marks,quiz3_marks,"
                 "midterm_marks,final_marks,previous_gpa,lectures_attended,labs_attended")

_FIELD = r',([ \t]*"[^"]*"[ \t]*(?=,|$)|[^,]*)'  # after a comma: quoted as a whole, or up to the next comma
_WHOLE = r"^[+-]?[0-9]+(\.0*)?$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_TEXT_COLUMNS = {"name", "gender"}


def normalized_line() -> Column:
    """The line without a leading BOM (line 1 only) and trailing CR."""
    line = F.col("line")
    no_bom = F.when(F.col("line_no") == 1, F.regexp_replace(line, "^\ufeff", "")).otherwise(line)
    return F.regexp_replace(no_bom, r"\r\z", "")


def classified_lines(uploads: DataFrame) -> DataFrame:
    """Lines with ``_text``, ``line_kind`` (header/blank/data) and ``_fields``."""
    text = normalized_line()
    kind = (F.when((F.col("line_no") == 1) | (text == F.lit(UPLOAD_HEADER)), F.lit("header"))
            .when(text == "", F.lit("blank"))
            .otherwise(F.lit("data")))
    return (uploads.withColumn("_text", text).withColumn("line_kind", kind)
            .withColumn("_fields", F.when(F.instr(F.col("_text"), '"') > 0,
                                          F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(_FIELD), 1))
                        .otherwise(F.split(F.col("_text"), ",", -1))))


def _unquote(f: Column) -> Column:
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    return F.when(quoted, f.substr(F.lit(2), F.length(f) - 2)).otherwise(f)


def with_cells(lines: DataFrame) -> DataFrame:
    """Add ``_c0`` .. ``_c11``: the upload fields, unquoted, NULL when absent or empty."""
    cells = []
    for i in range(len(UPLOAD_CSV_SCHEMA.fields)):
        raw = F.when(F.size("_fields") > i, F.get(F.col("_fields"), i))
        cells.append(F.when(F.length(raw) > 0, raw).alias(f"_r{i}"))
    unquoted = [F.when(F.length(_unquote(F.col(f"_r{i}"))) > 0, _unquote(F.col(f"_r{i}"))).alias(f"_c{i}")
                for i in range(len(cells))]
    with_raw = lines.select("*", *cells)
    return with_raw.select(*lines.columns, *unquoted)


def _parsed(name: str, dtype: str, cell: Column) -> Column:
    """Typed value of one unquoted cell (NULL when it does not parse)."""
    if name in _TEXT_COLUMNS:
        return cell
    t = F.trim(cell)
    if dtype in ("bigint", "int"):
        return F.when(t.rlike(_WHOLE), F.regexp_replace(t, r"\.0*$", "").try_cast(dtype))
    return F.when(t.rlike(_DECIMAL) | (t == "NaN"), t.try_cast("double"))


def _typed_columns() -> list[Column]:
    return [_parsed(f.name, f.dataType.simpleString(), F.col(f"_c{i}")).alias(f.name)
            for i, f in enumerate(UPLOAD_CSV_SCHEMA.fields)]


def csv_score_ingest(uploads: DataFrame) -> DataFrame:
    """Typed score rows from the data lines of uploaded files."""
    lines = with_cells(classified_lines(uploads).filter(F.col("line_kind") == "data"))
    return lines.select("file_name", "line_no", *_typed_columns())


def uploaded_score_rows(uploads: DataFrame) -> DataFrame:
    """Parsed uploads as score rows: ``source_file`` and ``row_no`` name the line.

    Uploads tell neither course nor arrival time, so these columns are NULL.
    """
    rows = csv_score_ingest(uploads).withColumnsRenamed({"file_name": "source_file", "line_no": "row_no"})
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in SCORE_ROW_SCHEMA.fields])


def upload_file_audit(uploads: DataFrame) -> DataFrame:
    """Per file: total, header, blank and data lines; bad widths; unparsable numbers."""
    lines = with_cells(classified_lines(uploads))
    n = len(UPLOAD_CSV_SCHEMA.fields)
    typed = lines.select("file_name", "line_kind", "_fields",
                         *[f"_c{i}" for i in range(n)], *_typed_columns())
    bad = F.lit(False)
    for i, f in enumerate(UPLOAD_CSV_SCHEMA.fields):
        if f.name not in _TEXT_COLUMNS:
            bad = bad | (F.col(f"_c{i}").isNotNull() & F.col(f.name).isNull())
    data = F.col("line_kind") == "data"

    def cnt(pred: Column) -> Column:
        return F.count(F.when(pred, F.lit(1)))

    return (typed.withColumn("_bad", F.coalesce(bad, F.lit(False)))
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 cnt(F.col("line_kind") == "header").alias("header_lines"),
                 cnt(F.col("line_kind") == "blank").alias("blank_lines"),
                 cnt(data).alias("data_lines"),
                 cnt(data & (F.size("_fields") != n)).alias("bad_width_lines"),
                 cnt(data & F.col("_bad")).alias("unparsable_lines")))
