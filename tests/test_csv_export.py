"""CSV exports by header name. All records are made up for the test."""

import csv
import os

import pytest

from cohort_analytics.schema import ID_RECORD_SCHEMA
from cohort_analytics.sources.records import CSV_OPTIONS, csv_scan

TEXTS = ["plain", " padded ", 'quoted "word", and comma', "back\\slash \\", "two\nlines", "carriage\r\nreturn", "tab\tÜñí ✓", '"', "\\\"", ",", None]


def test_round_trip_keeps_every_value(spark, scratch):
    rows = [(k, text, 0.1 + k, None, 1e-7 * k, 3.0, 250.0, -1.0, None, 1e22, k % 2 == 0, 2.0, None, 0.1 + 0.2, 5.0, text) for k, text in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, ID_RECORD_SCHEMA)
    frame.repartition(3).write.options(**CSV_OPTIONS).csv(f"{scratch}/export")
    found = csv_scan(spark, [f"{scratch}/absent", f"{scratch}/export"])
    assert found.schema == ID_RECORD_SCHEMA
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == rows


def write_csv(path, *rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)


def test_columns_are_found_by_name_and_bad_values_are_null(spark, scratch, caplog):
    path = f"{scratch}/export.csv"
    write_csv(
        path,
        ["math_score", "comment", "final_result", "student_id", "private_tutoring", "age"],
        ["61.5", "dropped", "passed", "7", "TRUE", "eighteen"],
        ["1d", "", "", "1.5", "yes", " 18 "],
        ["NaN", "x", " y ", "", "false", "40,000"],
    )
    with caplog.at_level("WARNING"):
        found = csv_scan(spark, [path])
    assert "gender" in caplog.text and "math_score" not in caplog.text
    rows = found.select("student_id", "gender", "age", "private_tutoring", "math_score", "pass_fail").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        (7, None, None, True, 61.5, "passed"),
        (None, None, 18.0, None, None, None),
        (None, None, None, False, None, " y "),
    ], key=str)


def test_files_with_different_headers_are_refused(spark, scratch):
    os.makedirs(f"{scratch}/export")
    write_csv(f"{scratch}/export/a.csv", ["student_id", "age"], [1, 18])
    write_csv(f"{scratch}/export/b.csv", ["age", "student_id"], [18, 1])
    with pytest.raises(Exception, match="header"):
        csv_scan(spark, [f"{scratch}/export"]).collect()
    with pytest.raises(FileNotFoundError):
        csv_scan(spark, [f"{scratch}/absent"])
