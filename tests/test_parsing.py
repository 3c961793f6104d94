"""Delimited and fixed-width feeds and source files on lines made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from casebook.sources.delimited import Field, parse_delimited, read_delimited, within_budget
from casebook.sources.fixed_width import Slice, parse_fixed_width, write_fixed_width

FIELDS = [Field("name"), Field("born", "date", "yyyy-MM-dd"), Field("score", "int")]


def test_delimited_lines_are_typed_or_set_aside(spark):
    lines = spark.createDataFrame([
        (1, '"DOE,ANN" :2010-02-28: 7 :'), (2, "ROE,BO:2010-02-30:x"), (3, "POE,CY:2011-01-01"), (4, "alone"),
        (5, "a:2010-01-01:1:2"), (6, ": :")], "n int, line string")
    good, rejected = parse_delimited(lines, "line", FIELDS, min_fields=2, keep=["n"])
    assert {tuple(r) for r in good.collect()} == {
        (1, "DOE,ANN", dt.date(2010, 2, 28), 7), (2, "ROE,BO", None, None), (3, "POE,CY", dt.date(2011, 1, 1), None), (6, None, None, None)}
    assert {tuple(r) for r in rejected.collect()} == {
        (4, "alone", "too few fields: 1"), (5, "a:2010-01-01:1:2", "too many fields: 4")}


def test_delimited_files_number_their_lines_from_the_header(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"name:born:score:\r\nDOE:2010-01-01:1:\r\nbad\r\n")
    good, rejected = read_delimited(spark, str(tmp_path), FIELDS)
    assert [(r.line_no, r.name, r.score) for r in good.collect()] == [(2, "DOE", 1)]
    assert [(r.line_no, r.line) for r in rejected.collect()] == [(3, "bad")]


def test_error_budget_counts_rows_and_share():
    assert within_budget(5, 100) and within_budget(5, 100, max_errors=5, max_share=0.05)
    assert not within_budget(6, 100, max_errors=5)
    assert not within_budget(6, 100, max_share=0.05)
    assert within_budget(0, 0, max_share=0.0)


def test_fixed_width_fields_with_gaps_tokens_and_short_lines(spark):
    layout = [Slice("id", 1, 3, "int"), Slice("day", 5, 14, "date"), Slice("code", 16, 18)]
    lines = spark.createDataFrame([("007 02/29/2012 AB ",), ("x1  02/29/2013 NA ",), ("12",), ("",)], "line string")
    assert [tuple(r) for r in parse_fixed_width(lines, "line", layout).collect()] == [
        (7, dt.date(2012, 2, 29), "AB"), (None, None, None), (12, None, None), (None, None, None)]


def test_fixed_width_lines_have_the_exact_width_once_each(spark, tmp_path):
    rows = spark.createDataFrame([("ANNABELLE", 5), ("BO", None), ("BO", None)], "name string, n int")
    path = write_fixed_width(rows, [(F.col("name"), 5), (F.col("n"), 3)], str(tmp_path / "out"))
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["ANNAB5  ", "BO      "]
