"""Edge cases of generic operators on small built rows."""

import datetime as dt

from casebook.functions.names import normalize_names
from casebook.operators.aggregates import filter_groups
from casebook.operators.windows import fill_down_up
from casebook.session import path_exists


def test_filter_groups_keeps_the_null_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, v int")
    assert {r["v"] for r in filter_groups(df, ["k"], min_count=2).collect()} == {1, 2}


def test_fill_takes_earlier_then_later_values(spark):
    days = [dt.date(2020, 1, d) for d in range(1, 6)]
    df = spark.createDataFrame(list(zip([1] * 5, days, [None, 4, None, 7, None])), "p int, d date, s int")
    got = fill_down_up(df, ["p"], ["d"], ["s"]).orderBy("d").collect()
    assert [r["s"] for r in got] == [4, 4, 4, 7, 7]


def test_path_exists_takes_urls(spark, tmp_path):
    assert path_exists(spark, f"file://{tmp_path}") and path_exists(spark, str(tmp_path))
    assert not path_exists(spark, f"file://{tmp_path}/none")


def test_names_fold_all_latin_letters(spark):
    names = ["Nguy\u1ec5n", "Nguye\u0302\u0303n", " Jos\u00e9 ", "Stra\u1e9eer", "\u0141ukasz", "\t", None]
    df = spark.createDataFrame(list(enumerate(names)), "i int, name string")
    got = normalize_names(df, ["name"], keys=["name"]).orderBy("i").collect()
    assert [r["name"] for r in got] == ["NGUYEN", "NGUYEN", "JOSE", "STRASSER", "LUKASZ", None, None]
    assert got[0]["name_key"] == "NGUYEN"
