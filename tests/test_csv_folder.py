"""CSV files whose columns differ in order and number.  Names and marks are made up."""

import pytest

from scorelake.plans import medallion
from scorelake.sources.tables import UPLOAD_CSV_SCHEMA, column_report, csv_scan, table_scan

FULL = ("student_id,name,age,gender,quiz1_marks,quiz2_marks,quiz3_marks,midterm_marks,final_marks,previous_gpa,"
        "lectures_attended,labs_attended")
FILES = {
    "scores-11.csv": f'{FULL}\n1,"Ann ""A"" Lee, Jr",20,Female,9,9,9,27,45,3.5,10,5\n',
    "more/scores-12.csv": "\ufefffinal_marks,note,student_id,quiz1_marks,quiz2_marks,quiz3_marks,midterm_marks,name\r\n"
                          '40,"see\nbelow",2,8,8,8.5,NaN,  Bo \r\n30,,3,5,5,5,15,\r\n',
    "empty 13+x%.csv": f"{FULL}\n",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "uploads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8", newline="")
    return str(tmp_path / "uploads")


def test_columns_are_found_by_name(spark, folder):
    rows = {r.student_id: r for r in csv_scan(spark, folder, UPLOAD_CSV_SCHEMA, "file").collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].name == 'Ann "A" Lee, Jr' and rows[1].previous_gpa == 3.5 and rows[1].file.endswith("uploads/scores-11.csv")
    assert rows[2].name == "  Bo " and rows[2].quiz3_marks == 8.5 and rows[2].midterm_marks != rows[2].midterm_marks
    assert rows[3].name is None and rows[3].age is None and rows[3].final_marks == 30


def test_report_of_columns(spark, folder):
    told = {r.file.rsplit("/", 1)[1]: (r.missing, r.unknown) for r in column_report(spark, folder, UPLOAD_CSV_SCHEMA).collect()}
    assert told["scores-11.csv"] == ([], []) and len(told) == 3
    assert told["scores-12.csv"] == (["age", "gender", "previous_gpa", "lectures_attended", "labs_attended"], ["note"])


def test_folder_through_the_layers(spark, folder, tmp_path):
    gold = {r.student_id: r for r in medallion.csv_folder_etl(spark, folder, f"{tmp_path}/lake").collect()}
    assert {i: r.course_id for i, r in gold.items()} == {1: 11, 3: 12}  # the second has no midterm
    assert gold[1].total_score == 90 and gold[3].lectures_attended is None
    bronze = table_scan(spark, f"{tmp_path}/lake/bronze_students")
    assert {r._source for r in bronze.collect()} == {"scores-11.csv", "more/scores-12.csv"}


def test_file_of_twelve_columns_keeps_its_name(spark, folder, tmp_path):
    medallion.medallion_etl(spark, f"{folder}/scores-11.csv", f"{tmp_path}/lake", fmt="csv")
    row, = table_scan(spark, f"{tmp_path}/lake/bronze_students").collect()
    assert (row.student_id, row.final_marks, row._source, row.course_id) == (1, 45, "scores-11.csv", None)
    assert table_scan(spark, f"{tmp_path}/lake/student_gpa_gold").first().grade_10 == 9.0


def test_empty_folder_of_files(spark, tmp_path):
    (tmp_path / "none.csv").write_text("")
    assert csv_scan(spark, str(tmp_path), UPLOAD_CSV_SCHEMA).count() == 0
