"""Masking and the findings ledger on ids and names made up for the tests."""

import datetime as dt

import pytest

from casebook.plans import retention as R

NOW = dt.datetime(2024, 5, 1, 12)


def ago(**spell):
    return NOW - dt.timedelta(**spell)


def ledger(spark, *entries):
    """Entries of (id, table, category, status, detected, updated, processed, retries)."""
    return spark.createDataFrame([(i, table, 5, category, None, detected, status, None, processed, None, retries, "a", updated, "a", None, None)
                                  for i, table, category, status, detected, updated, processed, retries in entries], R.LEDGER_SCHEMA)


@pytest.fixture(scope="module")
def purge(spark):
    return spark.createDataFrame([("case ", 1, NOW), ("CASE", 1, NOW), ("PERSON", 7, NOW), ("STAGE", 9, None), ("OTHER", 3, NOW)],
                                 "category string, id_value long, dt_mrs_process timestamp")


@pytest.fixture(scope="module")
def snapshot(spark):
    return spark.createDataFrame([(1, 1, 2, 3, 0, "Ann"), (2, 5, 7, 3, None, "Bo"), (3, 5, 6, 9, 0, "Cy"), (4, 1, 7, 3, 1, "PURGED"), (5, None, None, None, 0, None)],
                                 "n int, id_case long, id_pp_person long, id_stage long, ind_purged int, nm_caregiver string")


def test_masking_covers_processed_ids_of_every_category_and_keeps_all_rows(spark, purge, snapshot):
    masked = R.apply_retention(snapshot, purge)
    assert [(r.n, r.ind_purged, r.nm_caregiver) for r in masked.orderBy("n").collect()] == [
        (1, 1, "PURGED"), (2, 1, "PURGED"), (3, 0, "Cy"), (4, 1, "PURGED"), (5, 0, None)]
    assert R.apply_retention(masked, purge).exceptAll(masked).isEmpty()
    assert {(r.category, r.violations) for r in R.audit_retention(purge, {"T": snapshot}).collect()} == {("CASE", 1), ("PERSON", 1), ("STAGE", 0)}
    assert {r.violations for r in R.audit_retention(purge, {"T": masked}).collect()} == {0}


def test_repair_masks_failing_tables_and_what_they_need(spark, purge, snapshot):
    stored = {}
    clean = snapshot.where("n = 3")
    tables = {"bad": snapshot, "base": clean, "fine": clean}
    got = R.repair_retention(purge, tables, lambda name, df: stored.setdefault(name, df), {"bad": ["BASE"]})
    assert {(r.table_name, r.category, r.before, r.after, r.status) for r in got.collect() if r.before} == {
        ("bad", "CASE", 1, 0, "SUCCESS"), ("bad", "PERSON", 1, 0, "SUCCESS")}
    assert set(stored) == {"bad", "base"}
    trial = R.repair_retention(purge, tables, lambda name, df: pytest.fail("a trial stores nothing"), dry_run=True)
    assert {r.status for r in trial.collect()} == {"SKIPPED"}


def test_findings_update_pending_entries_and_open_new_ones(spark):
    old = ledger(spark, (1, "t", "CASE", "PENDING", ago(minutes=30), None, None, 0), (2, "t", "PERSON", "PROCESSING", ago(minutes=30), None, None, 0),
                 (3, "u", "CASE", "PENDING", ago(hours=2), None, None, 0), (4, "u", "CASE", "COMPLETED", ago(days=91), None, None, 0),
                 (5, "u", "CASE", "COMPLETED", ago(days=100), ago(days=89), None, 0))
    found = spark.createDataFrame([("t", "case", 8), ("t", "PERSON", 8), ("u", "CASE", 9), ("u", "STAGE", 0), ("u", "OTHER", 4)],
                                  "table_name string, category string, violations int")
    got = R.merge_findings(old, found, NOW).collect()
    assert {r.id: (r.error_count, r.status) for r in got if r.id in range(1, 6)} == {
        1: (8, "PENDING"), 2: (5, "PROCESSING"), 3: (5, "PENDING"), 4: (5, "EXPIRED"), 5: (5, "COMPLETED")}
    assert [(r.table_name, r.category, r.error_count, r.status, r.detected_date) for r in got if r.id not in range(1, 6)] == [("u", "CASE", 9, "PENDING", NOW)]


def test_nothing_expires_without_a_new_entry(spark):
    old = ledger(spark, (1, "t", "CASE", "PENDING", ago(minutes=30), None, None, 0), (2, "u", "CASE", "FAILED", ago(days=200), None, None, 0))
    found = spark.createDataFrame([("t", "CASE", 8)], "table_name string, category string, violations int")
    assert {r.id: r.status for r in R.merge_findings(old, found, NOW).collect()} == {1: "PENDING", 2: "FAILED"}


def test_entries_stuck_in_processing_are_tried_again_until_they_fail(spark):
    old = ledger(spark, (1, "t", "CASE", "PROCESSING", ago(days=5), None, ago(hours=25), 0), (2, "t", "CASE", "PROCESSING", ago(days=5), None, ago(hours=23), 0),
                 (3, "t", "CASE", "PROCESSING", ago(days=5), None, None, 2), (4, "t", "CASE", "PENDING", ago(hours=30), None, None, None))
    got = {r.id: (r.status, r.retry_count, r.was_stuck, r.hours_pending) for r in R.age_findings(old, NOW).collect()}
    assert got == {1: ("PENDING", 1, True, None), 2: ("PROCESSING", 0, False, None), 3: ("FAILED", 3, True, None), 4: ("PENDING", None, False, 30.0)}
    assert {r.status for r in R.age_findings(old, NOW, reset_to="MANUAL").where("id = 1").collect()} == {"MANUAL"}


def test_summary_by_status_and_category(spark):
    old = ledger(spark, (1, "t", "CASE", "FAILED", ago(days=5), None, None, 1), (2, "u", "CASE", "FAILED", ago(days=3), None, None, 2))
    assert [tuple(r) for r in R.summarize_findings(old).collect()] == [("FAILED", "CASE", 2, 10, ago(days=5), ago(days=3), 1.5)]
