"""Jobs auditing and repairing retention masking and keeping the findings ledger."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.plans import retention as R
from casebook.session import output_root
from casebook.sources.sinks import current_snapshot, read_current, run_stamp, write_snapshot
from casebook.sources.tables import masked_path, read_table

WAREHOUSE = ("care_snapshots", "care_archive")
#: The archive is rebuilt from the live snapshot, so masking it needs the live table masked too.
PREREQUISITES = {"care_archive": ["care_snapshots"]}


def _root(spark):
    return os.path.join(output_root(spark), "retention")


def _tables(spark, data_dir):
    return {t: read_table(spark, data_dir, t) for t in WAREHOUSE}


def ledger_path(spark: SparkSession) -> str:
    return os.path.join(_root(spark), "findings_ledger")


def current_ledger(spark: SparkSession) -> DataFrame:
    path = ledger_path(spark)
    return R.empty_ledger(spark) if current_snapshot(spark, path) is None else read_current(spark, path)


def _record_findings(spark, audit: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge findings into the ledger and store the result as its new snapshot."""
    merged = R.merge_findings(current_ledger(spark), audit, as_of)
    stamp = run_stamp(as_of)
    write_snapshot(merged, ledger_path(spark), stamp)
    return spark.read.parquet(ledger_path(spark)).filter(F.col("snapshot") == F.lit(stamp)).drop("snapshot")


def retention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed purge ids still unmasked, per category and warehouse table;
    positive counts are enqueued in the findings ledger."""
    audit = R.audit_retention(read_table(spark, data_dir, "purge_list"), _tables(spark, data_dir)).cache()
    _record_findings(spark, audit, dt.datetime.now().replace(microsecond=0))
    return audit


def _store_masked(spark, data_dir, name: str, masked: DataFrame) -> DataFrame:
    """Make ``masked`` the current snapshot of the table; jobs that read masked tables follow it from now on."""
    target = masked_path(spark, data_dir, name)
    write_snapshot(masked, target)
    return read_current(spark, target)


def retention_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The masked snapshot table, stored as the current one.

    Once it is written whole, it retires the unmasked rows for every job in a session with
    ``casebook.read.masked`` on.
    """
    masked = R.apply_retention(read_table(spark, data_dir, "care_snapshots"), read_table(spark, data_dir, "purge_list"))
    return _store_masked(spark, data_dir, "care_snapshots", masked)


def retention_repair(spark: SparkSession, data_dir: str, dry_run: bool = False) -> DataFrame:
    """Audit, mask failing tables and their prerequisite, audit again; before
    and after counts with SUCCESS, FAILED or SKIPPED. Masked tables become current as in
    :func:`retention_masking`."""
    return R.repair_retention(read_table(spark, data_dir, "purge_list"), _tables(spark, data_dir),
                              lambda name, masked: _store_masked(spark, data_dir, name, masked), PREREQUISITES, dry_run)


def retention_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that should be masked and aren't, by the reason why."""
    return R.gap_causes(read_table(spark, data_dir, "purge_list"), _tables(spark, data_dir))


def findings_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and merge the findings into the ledger; returns the new ledger."""
    audit = R.audit_retention(read_table(spark, data_dir, "purge_list"), _tables(spark, data_dir)).cache()
    return _record_findings(spark, audit, dt.datetime.now().replace(microsecond=0))


def stuck_findings_reset(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Hours pending and recovery of entries stuck in processing, over the
    ledger after merging the current audit."""
    ledger = findings_ledger_merge(spark, data_dir)
    return R.age_findings(ledger, dt.datetime.now().replace(microsecond=0), hours)


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger entries, records, oldest, newest and mean retries by status and category."""
    return R.summarize_findings(findings_ledger_merge(spark, data_dir))


# --- reference SQL (DuckDB, tables as views) used to test the jobs above ---------------------

RETENTION_AUDIT_SQL = """
WITH ids AS (SELECT DISTINCT upper(trim(category)) AS category, id_value FROM purge_list
             WHERE dt_mrs_process IS NOT NULL),
cats AS (SELECT * FROM (VALUES ('CASE'), ('PERSON'), ('STAGE')) AS c(category)),
tabs AS (SELECT * FROM (VALUES ('care_snapshots'), ('care_archive')) AS t(table_name)),
rows AS (SELECT 'care_snapshots' AS table_name, id_case, id_pp_person, id_stage FROM care_snapshots
         WHERE ind_purged IS NULL OR ind_purged <> 1
         UNION ALL SELECT 'care_archive', id_case, id_pp_person, id_stage FROM care_archive
         WHERE ind_purged IS NULL OR ind_purged <> 1),
keys AS (SELECT DISTINCT table_name, 'CASE' AS category, id_case AS id_value FROM rows
         UNION SELECT DISTINCT table_name, 'PERSON', id_pp_person FROM rows
         UNION SELECT DISTINCT table_name, 'STAGE', id_stage FROM rows),
hits AS (SELECT k.table_name, k.category, count(*) AS n FROM keys k JOIN ids i USING (category, id_value) GROUP BY 1, 2)
SELECT c.category, t.table_name, coalesce(h.n, 0)::BIGINT AS violations
FROM cats c CROSS JOIN tabs t LEFT JOIN hits h ON h.category = c.category AND h.table_name = t.table_name
"""

RETENTION_GAP_CAUSES_SQL = """
WITH p AS (SELECT upper(trim(category)) AS c, id_value AS v, min(dt_mrs_process) AS at FROM purge_list WHERE dt_mrs_process IS NOT NULL GROUP BY 1, 2),
s AS (SELECT DISTINCT 'care_snapshots' AS t, * FROM care_snapshots UNION ALL SELECT DISTINCT 'care_archive', * FROM care_archive),
d AS (SELECT s.*, least(a.at, b.at, c.at) AS purge, coalesce(ind_purged = 1, false) AS flagged, coalesce(nm_caregiver = 'PURGED', false) AS masked FROM s
      LEFT JOIN p a ON a.c = 'CASE' AND a.v = id_case LEFT JOIN p b ON b.c = 'PERSON' AND b.v = id_pp_person
      LEFT JOIN p c ON c.c = 'STAGE' AND c.v = id_stage),
x AS (SELECT *, CASE WHEN flagged OR masked THEN 'HALF_MASKED' WHEN dt_load_process > purge THEN 'LOADED_LATER' ELSE 'MISSED' END AS cause
      FROM d WHERE purge IS NOT NULL AND NOT (flagged AND (masked OR nm_caregiver IS NULL)))
SELECT t.t, c.c, count(x.t), count(DISTINCT id_pp_person), min(purge)
FROM (VALUES ('care_snapshots'), ('care_archive')) t(t) CROSS JOIN (VALUES ('HALF_MASKED'), ('LOADED_LATER'), ('MISSED')) c(c)
LEFT JOIN x ON x.t = t.t AND x.cause = c.c GROUP BY 1, 2
"""
