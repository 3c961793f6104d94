"""Missing-child outcomes, table usage, equal donors, exact quantiles and panels on small built rows."""

import datetime as dt
import random

import numpy as np

from casebook.jobs import employees
from casebook.operators.neighbours import knn_fill
from casebook.operators.profile import profile
from casebook.plans.care import missing_child_outcomes


def test_events_take_the_first_known_value_by_status(spark):
    # Made-up children: one located under an ACTV and a LOC row, one still missing, one over 18.
    day = dt.date
    rows = [("DOE,ANN", day(2010, 1, 1), day(2024, 9, 3), "ACTV", "Bexar ", None, "a", 2), ("doe, ann", day(2010, 1, 1), day(2024, 9, 3), "loc", None, day(2024, 9, 13), "b", 9),
            ("ROE,BEA", day(2012, 1, 1), day(2024, 10, 1), "ACTV", "NOWHERE", None, "a", 3), ("ROE,BEA", day(2012, 1, 1), day(2024, 10, 1), "ACTV", "NOWHERE", None, "a", 4),
            ("OLD,MAX", day(2000, 1, 1), day(2024, 10, 1), "LOC", "BEXAR", day(2024, 10, 2), "a", 5), ("NIL,X", None, day(2024, 10, 1), "LOC", "BEXAR", None, "a", 6)]
    feed = spark.createDataFrame(rows, "cps_name string, cps_dob date, last_cont date, sts string, county_name string, locate_dte date, file_name string, line_no long")
    regions = spark.createDataFrame([("BEXAR", "08")], "cnty_name string, region string")
    got = sorted(map(tuple, missing_child_outcomes(feed, regions).collect()), key=str)
    assert got == [(2025, 1, "08", 1, 0, 1, 10.0, 10.0), (2025, 1, None, 1, 1, 0, None, None)]


def test_quartiles_are_exact_beside_a_value_that_most_rows_hold(spark):
    draw = random.Random(2)
    values = [5.0] * 700 + [draw.uniform(0, 10) for _ in range(300)]
    frame = spark.createDataFrame([(v, None) for v in values] + [(None, None)], "a double, b double").repartition(5)
    rows = {r["column_name"]: r for r in profile(frame, ["a", "b"]).collect()}
    want = np.quantile(values, [0.25, 0.5, 0.75])
    assert np.allclose([rows["a"][q] for q in ("q25", "q50", "q75")], want)
    assert (rows["a"]["count"], rows["a"]["nulls"], rows["b"]["q50"]) == (1000, 1, None)


def test_nearest_rows_among_many_equal_ones_are_the_lowest_ids(spark):
    rows = [(i, 1.0, float(i), None if i == 50 else 2.0) for i in range(60)]
    rows = [(i, x, None if i in (50, 51) else y, z) for i, x, y, z in rows]
    got = {r["id"]: r["y"] for r in knn_fill(spark.createDataFrame(rows, "id long, x double, y double, z double"), "id", ["x", "y", "z"], k=5).collect()}
    assert got[50] == got[51] == 2.0  # ids 0 to 4


def test_forest_beats_the_majority_class(spark, data_root):
    predicted = employees.churn_random_forest(spark, f"{data_root}/sf0.1")
    known = spark.read.parquet(f"{data_root}/sf0.1/employees.parquet").select("empid", "left")
    right, stayed, gap = predicted.join(known, "empid").selectExpr(
        "avg(int(prediction = left))", "avg(1 - left)", "avg(if(left = 1, probability, null)) - avg(if(left = 0, probability, null))").first()
    assert right > max(stayed, 1 - stayed) + 0.03 and gap > 0.1
