"""Joins, filters, orderings and date arithmetic against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casebook.functions.calendar import elapsed, fiscal_calendar, load_id, month_index, period_bounds, reporting_period
from casebook.operators import project as P
from casebook.operators.sets import union_sources
from casebook.operators.windows import flag_sequence, trailing_average

D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(x is None, str(x)) for x in r])


def test_conform_ignores_absent_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = P.conform(df, rename={"a": "x", "missing": "y"}, keep=["c", "x", "gone"], drop=["b", "gone"], constants={"k": "v"})
    assert out.columns == ["c", "x", "k"] and rows(out) == [(3, 1, "v")]


def test_incomplete_rows_hold_null_or_white_space(spark):
    df = spark.createDataFrame([("a", "b"), ("a", "\t "), (None, ""), (None, "b")], "x string, y string")
    assert rows(P.drop_incomplete(df, ["x", "y"])) == [("a", "b")]
    assert rows(P.drop_incomplete(df, ["x", "y"], how="all")) == [("a", "\t "), ("a", "b"), (None, "b")]


def test_dates_are_compared_by_day_and_unreadable_ones_never_pass(spark):
    df = spark.createDataFrame([(1, "01/02/2020"), (2, "13/45/2020"), (3, None), (4, "01/03/2020")], "n int, at string")
    assert [r.n for r in P.filter_dates(df, "at", "<=", "2020-01-02", fmt="MM/dd/yyyy").collect()] == [1]
    assert [r.n for r in P.filter_dates(df, "at", "!=", "2020-01-02", fmt="MM/dd/yyyy").collect()] == [4]
    stamps = spark.createDataFrame([(dt.datetime(2020, 1, 2, 23), D(2020, 1, 2))], "s timestamp, d date")
    assert P.filter_dates(stamps, "s", "=", "d").count() == 1


def test_defaults_replace_what_cannot_be_converted(spark):
    df = spark.createDataFrame([("5", "2020-03-01"), ("x", "1/2/0021"), (" ", None)], "n string, d string")
    out = P.coerce_with_defaults(df, {"n": ("int", -1), "d": ("date", "1900-01-01")}, min_year=1900)
    assert rows(out) == [(-1, D(1900, 1, 1)), (-1, D(1900, 1, 1)), (5, D(2020, 3, 1))]


def test_patterns_include_then_exclude(spark):
    df = spark.createDataFrame([("Case_A",), ("case_old",), ("other",), (None,)], "t string")
    assert rows(P.filter_patterns(df, "t", ["CASE%"], ["%OLD"])) == [("Case_A",)]
    assert rows(P.filter_patterns(df, "t", ["case%"], case_insensitive=False)) == [("case_old",)]
    assert P.filter_patterns(df, "t").count() == 3


def test_union_labels_rows_and_fills_missing_columns(spark):
    a, b = spark.createDataFrame([(1, 2), (1, 2)], "x int, y int"), spark.createDataFrame([(1,)], "x int")
    assert rows(union_sources([a, b], distinct=True, tags=["a", "b"])) == [(1, 2, "a"), (1, None, "b")]


def test_trailing_average_needs_a_full_span(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (4, 60)], "t int, v int")
    out = trailing_average(df.withColumn("k", F.lit("a")), ["k"], "t", "v", n=3, lo=1, avg_col="m", sum_col="s", count_col="c")
    assert rows(out.select("t", "m", "s", "c")) == [(1, None, None, None), (2, None, None, None), (4, 40.0, 80, 2)]


@pytest.mark.parametrize("use_next, want", [(False, [1, 0, 1, 0]), (True, [1, 1, 0, 0])])
def test_conditional_codes_look_at_the_neighbour(spark, use_next, want):
    df = spark.createDataFrame([(1, "rev "), (2, "end"), (3, "END"), (4, None)], "n int, c string").withColumn("k", F.lit(1))
    df = df.withColumn("c", F.when(F.col("n") == 3, "end").otherwise(F.col("c")))
    out = flag_sequence(df, ["k"], ["n"], "c", ["REV"], ["END"], ["END"], use_next=use_next)
    assert [r.flag for r in out.orderBy("n").collect()] == want


def test_fiscal_calendar_and_reporting_periods(spark):
    days = spark.createDataFrame([(D(2024, 8, 31),), (D(2024, 9, 1),), (D(2024, 9, 25),), (D(2024, 9, 30),), (D(2024, 12, 5),), (None,)], "d date")
    out = fiscal_calendar(days, "d", 9).select("d", "fiscal_year", "fiscal_quarter", "q_start", "q_end", reporting_period(F.col("d"), start_month=9).alias("p"))
    got = {r.d: tuple(r)[1:] for r in out.collect()}
    assert got[D(2024, 8, 31)] == (2024, 4, D(2024, 6, 1), D(2024, 8, 31), "FY2024_Q3")
    assert got[D(2024, 9, 1)] == (2025, 1, D(2024, 9, 1), D(2024, 11, 30), "FY2024_Q4")
    assert got[D(2024, 9, 25)][-1] == got[D(2024, 9, 30)][-1] == "FY2024"
    assert got[D(2024, 12, 5)] == (2025, 2, D(2024, 12, 1), D(2025, 2, 28), "FY2025_Q1")
    assert period_bounds("FY2024_Q2", 9) == (D(2023, 12, 1), D(2024, 2, 29))
    assert period_bounds("FY2024", 9) == (D(2023, 9, 1), D(2024, 8, 31))


def test_month_numbers_and_elapsed_time(spark):
    df = spark.createDataFrame([(D(2010, 12, 31), D(2011, 1, 30)), (D(2011, 1, 31), D(2011, 2, 28)), (D(2011, 3, 1), D(2011, 5, 1))], "a date, b date")
    out = df.select(month_index(F.col("a"), 2011, 1, 2), month_index(F.col("b"), 2011, 1), load_id(F.col("a")), elapsed(F.col("a"), F.col("b")),
                    elapsed(F.col("a"), F.col("b"), "hour"))
    assert [tuple(r) for r in out.collect()] == [(None, 1, 132, 0, 720.0), (1, 2, 133, 0, 672.0), (None, 5, 135, 2, 1464.0)]
