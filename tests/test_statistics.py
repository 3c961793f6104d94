"""Profiles, features and stored check results against numpy, pandas and values worked out by hand."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from casebook.operators import features as FT
from casebook.operators import profile as P
from casebook.plans import validation as V


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(4)
    x = rng.normal(size=60).round(1)
    df = pd.DataFrame({"id": range(60), "g": np.where(np.arange(60) % 3, "a", "b"), "x": x, "y": (2 * x + rng.normal(size=60)).round(1), "z": rng.exponential(size=60)})
    df.loc[[3, 9], "x"] = df.loc[[9, 20], "y"] = np.nan
    df.loc[5, "z"] = 50.0
    return df


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame([tuple(None if v != v else v for v in r) for r in table.itertuples(index=False, name=None)],
                                 "id long, g string, x double, y double, z double")


def test_profile_equals_pandas(rows, table):
    got = {r.column_name: r for r in P.profile(rows, ["x", "y", "z"]).collect()}
    for name, want in table[["x", "y", "z"]].describe().items():
        r = got[name]
        assert (r["count"], r.nulls, r.data_type) == (want["count"], 60 - want["count"], "double")
        assert [r["mean"], r.stddev, r.min, r.q25, r.q50, r.q75, r.max] == pytest.approx(list(want[1:]))


def test_correlation_uses_rows_complete_for_each_pair(rows, table):
    want = table[["x", "y", "z"]].corr()
    got = P.correlation_matrix(rows.selectExpr("*", "1 AS same"), ["x", "y", "z", "same"]).collect()
    assert len(got) == 16
    for r in got:
        assert r["corr"] is None if "same" in (r.col_a, r.col_b) else r["corr"] == pytest.approx(want.loc[r.col_a, r.col_b])


def test_whiskers_end_at_values_inside_the_fences(rows, table):
    got = {r.g: r for r in P.box_stats(rows, "g", "z").collect()}
    for g, z in table.groupby("g")["z"]:
        q1, q2, q3 = z.quantile([.25, .5, .75])
        inside = z[(z >= q1 - 1.5 * (q3 - q1)) & (z <= q3 + 1.5 * (q3 - q1))]
        assert list(got[g][1:6]) == pytest.approx([q1, q2, q3, inside.min(), inside.max()]) and got[g].outliers == len(z) - len(inside)


def test_scores_have_mean_zero_and_population_deviation_one(rows, table):
    got = FT.standardize(rows.selectExpr("id", "x", "7 AS same"), ["x", "same"]).orderBy("id").toPandas()
    assert got["x"].to_numpy() == pytest.approx(((table["x"] - table["x"].mean()) / table["x"].std(ddof=0)).to_numpy(), nan_ok=True)
    assert set(got["same"]) == {0.0}


def test_indicators_leave_out_the_first_level(spark):
    df = spark.createDataFrame([(" Low",), ("high",), ("MEDIUM",), (None,)], "s string")
    got = FT.one_hot(df, "s")
    assert got.columns == ["s", "low", "medium"] and [tuple(r)[1:] for r in got.collect()] == [(1, 0), (0, 0), (0, 1), (0, 0)]


def test_split_does_not_depend_on_partitions_or_other_rows(spark):
    sides = lambda df: {r.id: r.side for r in FT.train_test_split(df, "id").collect()}
    every = sides(spark.range(5000))
    assert sides(spark.range(1000).repartition(7)) == {i: every[i] for i in range(1000)}
    assert 0.17 < sum(s == "test" for s in every.values()) / 5000 < 0.23


def test_distances_of_all_pairs(spark):
    v = {"a": [1., 2., 4.], "b": [2., 0., 1.], "c": [3., 3., 3.]}
    got = FT.pairwise_distances(spark.createDataFrame([(k, *x) for k, x in v.items()], "n string, p double, q double, r double"), "n", ["p", "q", "r"]).collect()
    assert sorted((r.n_a, r.n_b) for r in got) == [("a", "b"), ("a", "c"), ("b", "c")]
    for r in got:
        a, b = np.array(v[r.n_a]), np.array(v[r.n_b])
        assert [r.euclidean, r.manhattan, r.cosine] == pytest.approx([np.linalg.norm(a - b), abs(a - b).sum(), 1 - a @ b / np.linalg.norm(a) / np.linalg.norm(b)])
        assert r.correlation is None if "c" in (r.n_a, r.n_b) else r.correlation == pytest.approx(1 - np.corrcoef(a, b)[0, 1])


def test_column_counts_are_set_against_the_load_before(spark):
    loads = [(1, "a", 1.0), (1, "b", float("nan")), (2, None, 1.0), (2, "b", 1.0), (4, "c", None)]
    got = V.check_column_counts(spark.createDataFrame(loads, "id_time_load long, s string, d double"), 1, 4).collect()
    assert {(r.column_name, r.time_load): (r.count_value, r.prior_count, r.pct_change) for r in got} == {
        ("s", 1): (2, None, None), ("s", 2): (1, 2, -50.0), ("s", 4): (1, None, None),
        ("d", 1): (1, None, None), ("d", 2): (2, 1, 100.0), ("d", 4): (0, None, None)}


def test_yearly_checkpoints_end_with_the_current_load(spark):
    months = spark.createDataFrame([(217 + i, 2018 + i // 12) for i in range(60)], "id_time_load long, nbr_time_calendar_year int")
    # 14 loads before 250 lies in 2019, whose load divisible by 12 is 240.
    assert V.checkpoint_loads(months, 250) == [240, 250]
    assert V.checkpoint_loads(months, 252) == [240, 252]
    assert V.checkpoint_loads(months, 270, lookback=30) == [240, 252, 264, 270]
    assert V.checkpoint_loads(months, 220) == [220]


def test_matrix_takes_the_newest_result_of_each_cell(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    stored = spark.createDataFrame([
        ("t", "COLUMN_COUNT", "c", 1, 10, None, None, "ERROR", day(1), 1), ("t", "COLUMN_COUNT", "c", 1, 11, None, None, "PASS", day(2), 2),
        ("t", "COLUMN_COUNT", "c", 2, 20, 81.8, 30.0, "WARNING", day(2), 3), ("t", "ROW_COUNT", "c", 2, 99, None, None, "ERROR", day(3), 4)],
        "table_name string, validation_type string, column_name string, time_load long, count_value long, pct_change double, pct_change_12month double, "
        "status string, run_date timestamp_ntz, result_id long")
    assert [tuple(r) for r in V.column_count_matrix(stored, [1, 2], "T").collect()] == [("t", "c", 11, 20, 81.8, 30.0, "WARNING", "WARNING")]
    totals = {(r.dimension, r.value): tuple(r)[2:] for r in V.summarize_results(stored, ("overall", "validation_type", "run_day")).collect()}
    assert totals[("overall", "ALL")] == (4, 1, 1, 2, 1) and totals[("run_day", "2024-01-02")] == (2, 1, 1, 0, 1) and len(totals) == 6
