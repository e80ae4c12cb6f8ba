"""CSV upload parsing against a plain-Python reading of the same rules."""

import math
import re

import pytest

from scorelake.plans import score_jobs as J
from scorelake.sources.uploads import UPLOAD_HEADER

COLS = UPLOAD_HEADER.split(",")
WHOLE = {"student_id", "age", "lectures_attended", "labs_attended"}


def split_fields(line):
    fields, cur, quotes = [], [], 0
    # a comma splits when an even number of quotes follows it to the end
    for i, ch in enumerate(line):
        if ch == "," and line[i + 1:].count('"') % 2 == 0:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def parse_value(col, raw):
    if raw is None:
        return None, False
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        raw = raw[1:-1]
    if raw == "":
        return None, False
    if col in ("name", "gender"):
        return raw, False
    t = raw.strip(" ")
    if col in WHOLE:
        if re.fullmatch(r"[+-]?[0-9]+(\.0*)?", t):
            v = int(t.split(".")[0])
            lim = 2 ** 63 if col == "student_id" else 2 ** 31
            return (v, False) if -lim <= v < lim else (None, True)
        return None, True
    if t == "NaN":
        return math.nan, False
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return float(t), False
    return None, True


def brute(rows):
    parsed, audit = {}, {}
    for f, n, line in rows:
        a = audit.setdefault(f, [0, 0, 0, 0, 0, 0])
        a[0] += 1
        text = line[1:] if n == 1 and line.startswith("﻿") else line
        text = text[:-1] if text.endswith("\r") else text
        if n == 1 or text == UPLOAD_HEADER:
            a[1] += 1
            continue
        if text == "":
            a[2] += 1
            continue
        a[3] += 1
        fields = split_fields(text)
        a[4] += len(fields) != 12
        values, bad = [], False
        for i, c in enumerate(COLS):
            v, b = parse_value(c, fields[i] if i < len(fields) else None)
            values.append(v)
            bad |= b
        a[5] += bad
        parsed[(f, n)] = tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in values)
    return parsed, {k: tuple(v) for k, v in audit.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_and_audit_match_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    raw = [tuple(r) for r in J.read_table(spark, data_dir, "score_uploads").collect()]
    want_rows, want_audit = brute(raw)
    got_rows = {(r[0], r[1]): tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r[2:])
                for r in J.csv_score_ingest(spark, data_dir).collect()}
    assert got_rows == want_rows
    got_audit = {r[0]: tuple(r[1:]) for r in J.upload_file_audit(spark, data_dir).collect()}
    assert got_audit == want_audit


def test_hand_made_lines(spark):
    from scorelake.sources.tables import UPLOAD_LINE_SCHEMA
    from scorelake.sources import uploads
    # made-up upload lines for the test, with a BOM, quotes, bad numbers and odd widths
    lines = [("f", 1, "﻿" + UPLOAD_HEADER + "\r"),
             ("f", 2, '7, "A, B" ,21.0,M,7,5.5,NaN,30,50,abc,3.0,\r'),
             ("f", 3, ""), ("f", 4, UPLOAD_HEADER),
             ("f", 5, '8,"X, Y",2x,F,"7,5",1,2,3,4,,1,2,extra'),
             ("f", 6, "9,Z"), ("g", 1, UPLOAD_HEADER)]
    df = spark.createDataFrame(lines, UPLOAD_LINE_SCHEMA)
    rows = {r.line_no: r for r in uploads.csv_score_ingest(df).collect()}
    assert set(rows) == {2, 5, 6}
    assert rows[2].student_id == 7 and rows[2].name == ' "A, B" ' and rows[2].age == 21
    assert math.isnan(rows[2].quiz3_marks) and rows[2].previous_gpa is None and rows[2].labs_attended is None
    assert rows[5].name == "X, Y" and rows[5].age is None and rows[5].quiz1_marks is None
    assert rows[6].name == "Z" and rows[6].age is None
    audit = {r.file_name: tuple(r[1:]) for r in uploads.upload_file_audit(df).collect()}
    assert audit["g"] == (1, 1, 0, 0, 0, 0)
    assert audit["f"] == (6, 2, 1, 3, 2, 2)
