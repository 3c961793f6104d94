"""Table sources and sinks on small built files."""

import datetime as dt

import pytest

from casebook.plans.results_store import latest_runs
from casebook.sources.sinks import SNAPSHOT, current_snapshot, read_current, write_snapshot
from casebook.sources.tables import read_csv


def test_null_tokens_do_not_turn_numbers_into_text(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c,d e\n1,NA,x,\nNA,2.5,NULL,\n 3 ,NaN, NA ,\n")
    inferred = read_csv(spark, str(tmp_path))
    assert inferred.dtypes == [("a", "bigint"), ("b", "double"), ("c", "string"), ("d e", "string")]
    assert [tuple(r) for r in inferred.collect()] == [(1, None, "x", None), (None, 2.5, None, None), (3, None, None, None)]
    typed = read_csv(spark, str(tmp_path), "a string, b int, c string, d double")
    assert [tuple(r) for r in typed.collect()] == [("1", None, "x", None), (None, None, None, None), (" 3 ", None, None, None)]


def test_a_failed_write_leaves_the_current_snapshot(spark, tmp_path):
    target = str(tmp_path / "table")
    assert current_snapshot(spark, target) is None
    write_snapshot(spark.range(3), target)
    with pytest.raises(Exception, match="broken"):
        write_snapshot(spark.range(5).selectExpr("if(id < 2, id, raise_error('broken')) AS id"), target, "99990101T000000-x")
    assert (tmp_path / "table" / f"{SNAPSHOT}=99990101T000000-x").exists()
    assert read_current(spark, target).count() == 3
    write_snapshot(spark.range(7), target)
    assert read_current(spark, target).count() == 7


def test_later_runs_of_a_day_replace_what_they_repeat(spark):
    rows = [(1, 1, "2024-05-01 08:00:00", "WH", "A ", "ROW_COUNT"), (2, 1, "2024-05-01 08:00:00", "WH", "b", "ROW_COUNT"),
            (3, 2, "2024-05-01 09:00:00", "wh", "a", "row_count"), (4, 2, "2024-05-01 09:00:00", "wh", "a", "row_count"),
            (5, 3, "2024-05-01 09:00:00", "WH", "A", "ROW_COUNT"), (6, 4, "2024-05-02 07:00:00", "WH", "A", "ROW_COUNT")]
    stored = spark.createDataFrame(rows, "result_id long, run_id long, d string, owner string, table_name string, validation_type string")
    stored = stored.selectExpr("result_id", "run_id", "timestamp(d) AS run_date", "owner", "table_name", "validation_type")
    ids = lambda df: sorted(r["result_id"] for r in df.collect())
    left = latest_runs(stored)
    assert ids(left) == [2, 5, 6] == ids(latest_runs(left))
    assert ids(latest_runs(stored, clear_day=dt.date(2024, 5, 1))) == [6]
