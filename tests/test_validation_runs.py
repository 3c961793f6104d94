"""Validation runs on small built tables: bad rules, reruns and tables without rules."""

import datetime as dt

import pytest

from casebook.jobs import warehouse as W
from casebook.plans import validation as V

RULES = ("config_id int, owner string, table_name string, validation_type string, is_active string, "
         "email_address string, threshold_pct double, group_by_columns string, distinct_count_condition string")


@pytest.fixture(scope="module")
def warehouse_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    snap = spark.createDataFrame(
        [(load, f"c{i}", dt.datetime(2020, load, 1 + i % 2)) for load in (1, 2, 3) for i in range(4)],
        "id_time_load long, code string, dt_load_process timestamp_ntz")
    snap.write.parquet(str(root / "care_snapshots.parquet"))
    rules = [(1, "WH", "care_snapshots", "ROW_COUNT", "Y", "a@example.org", 10.0, None, None),
             (2, "WH", "care_snapshots", "DISTINCT_COUNT", "Y", "a@example.org", 10.0, None, "CAST(code AS INT)"),
             (3, "WH", "care_snapshots", "ROW_COUNT_DT_LOAD", "Y", "a@example.org", 10.0, "dt_load_process", None)]
    spark.createDataFrame(rules, RULES).write.parquet(str(root / "check_rules.parquet"))
    return str(root)


def test_a_rule_failing_at_run_time_gives_one_error_beside_the_others(spark, warehouse_dir):
    rows = W.single_table_validation(spark, warehouse_dir).collect()
    by_type = {t: [r for r in rows if r["validation_type"] == t] for t in {r["validation_type"] for r in rows}}
    assert [r["status"] for r in by_type["DISTINCT_COUNT"]] == ["ERROR"]
    assert [(r["time_load"], r["count_value"], r["status"]) for r in sorted(by_type["ROW_COUNT"], key=lambda r: r["time_load"])] \
        == [(1, 4, "PASS"), (2, 4, "PASS"), (3, 4, "PASS")]
    # Each load has two processing days of its own; none is missed in the next load.
    assert [(r["count_value"], r["status"]) for r in by_type["ROW_COUNT_DT_LOAD"]] == [(2, "PASS")] * 6


def test_a_rerun_for_the_same_date_returns_only_its_own_rows(spark, warehouse_dir):
    date = dt.datetime(2024, 5, 1, 8)
    first = W._run(spark, warehouse_dir, run_date=date)[0].count()
    assert W._run(spark, warehouse_dir, run_date=date)[0].count() == first > 0


def test_a_table_without_rules_has_an_empty_result(spark, warehouse_dir):
    assert W.single_table_validation(spark, warehouse_dir, "episodes").collect() == []


def test_grouped_comparison_reports_loads_empty_on_both_sides(spark):
    t = spark.createDataFrame([(1, "a"), (3, "a")], "id_time_load long, g string")
    got = V.compare_counts(t, t, 1, 3, group_by=["g"]).orderBy("time_load").collect()
    assert [(r["time_load"], r["count_value"], r["compare_count"], r["status"]) for r in got] == [
        (1, 1, 1, "PASS"), (2, 0, 0, "PASS"), (3, 1, 1, "PASS")]
