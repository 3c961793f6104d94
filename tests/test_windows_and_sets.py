"""Row-relative operators, survivor merges and set differences on small built rows."""

import datetime as dt

from casebook.operators.aggregates import merge_survivors
from casebook.operators.project import filter_under_age
from casebook.operators.sets import table_diff
from casebook.operators.windows import fill_down_up, keep_first, leave_one_out, period_change

D = dt.date


def test_keep_first_orders_nulls_last_and_keeps_null_keys(spark):
    rows = [(1, D(2020, 1, 1), None, 10), (1, D(2020, 1, 1), D(2020, 3, 1), 11),
            (1, D(2020, 1, 1), D(2020, 2, 1), 12), (2, D(2021, 1, 1), None, 13),
            (None, D(2021, 1, 1), D(2021, 5, 1), 14)]
    df = spark.createDataFrame(rows, "person long, entry date, exit date, id long")
    got = {(r.person, r.id) for r in keep_first(df, ["person", "entry"], ["exit", "id"]).collect()}
    assert got == {(1, 12), (2, 13), (None, 14)}


def test_period_change_does_not_jump_gaps(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (4, 40)], "t long, n long")
    got = {r.t: r.prior_count for r in period_change(df, [], "t", "n").collect()}
    assert got == {1: None, 2: 10, 4: None}
    keyed = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 2, 5), ("b", 3, 6)], "k string, t long, n long")
    got = {(r.k, r.t): r.prior_count for r in period_change(keyed, ["k"], "t", "n").collect()}
    assert got == {("a", 1): None, ("a", 2): 1, ("b", 2): None, ("b", 3): 5}


def test_fill_down_then_up(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, 5.0), (1, 3, None), (1, 4, 7.0), (2, 1, None)],
                               "p long, t long, score double")
    got = {(r.p, r.t): r.score for r in fill_down_up(df, ["p"], ["t"], ["score"]).collect()}
    assert got == {(1, 1): 5.0, (1, 2): 5.0, (1, 3): 5.0, (1, 4): 7.0, (2, 1): None}


def test_leave_one_out_against_hand_values(spark):
    df = spark.createDataFrame([("i1", "a", 3.0), ("i1", "b", 1.0), ("i1", "c", 2.0), ("i2", "a", 4.0)],
                               "incident string, staff string, level double")
    got = {(r.incident, r.staff): r.score for r in leave_one_out(df, ["incident"], "level").collect()}
    assert got == {("i1", "a"): 1.5, ("i1", "b"): -1.5, ("i1", "c"): 0.0}


def test_under_age_leap_day_birth(spark):
    # 29 February 2000: the 18th birthday falls on 1 March 2018.
    rows = [(D(2000, 2, 29), D(2018, 2, 28)), (D(2000, 2, 29), D(2018, 3, 1)),
            (None, D(2030, 1, 1)), (D(2004, 2, 29), D(2022, 2, 28))]
    df = spark.createDataFrame(rows, "dob date, at date")
    got = {(r.dob, r.at) for r in filter_under_age(df, "dob", "at").collect()}
    assert got == {(D(2000, 2, 29), D(2018, 2, 28)), (None, D(2030, 1, 1)), (D(2004, 2, 29), D(2022, 2, 28))}


def test_table_diff_set_semantics_with_nulls(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], "id long, v string")
    b = spark.createDataFrame([(2, None), (3, "Z"), (4, "w")], "id long, v string")
    got = sorted((r.side, r.id, r.v) for r in table_diff(a, b, labels=("live", "archive")).collect())
    assert got == [("archive", 3, "Z"), ("archive", 4, "w"), ("live", 1, "x"), ("live", 3, "z")]


def test_merge_survivors_takes_newest_non_null_per_column(spark):
    rows = [("K", 1, "old", None), ("K", 2, None, "b2"), ("K", 3, None, None), (None, 9, "n", "n")]
    df = spark.createDataFrame(rows, "key string, ver long, a string, b string")
    got = merge_survivors(df, ["key"], [("ver", True)], ["ver", "a", "b"]).collect()
    assert [(r.key, r.ver, r.a, r.b) for r in got] == [("K", 3, "old", "b2")]
