"""Jobs validating the monthly warehouse loads of the placement snapshot."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from casebook.plans import validation as V
from casebook.plans.fixed_checks import fixed_checks, month_after
from casebook.plans.payments import county_payments
from casebook.plans.reports import build_reports
from casebook.plans.results_store import latest_runs, run_history
from casebook.plans.rules import plan_validation, union_results
from casebook.session import output_root
from casebook.sources.sinks import read_current, run_stamp, store_run, write_extract, write_snapshot
from casebook.sources.tables import read_table, table_exists

SNAPSHOTS = "care_snapshots"
ARCHIVE = "care_archive"
WAREHOUSE_TABLES = (SNAPSHOTS, ARCHIVE)
RULE_TABLES = (SNAPSHOTS, ARCHIVE, "episodes", "incidents", "employees", "time_loads")
#: Default load range of the placement warehouse: January 2018 .. December 2025.
FIRST_LOAD, LAST_LOAD = 217, 312


def _snap(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOTS)


def _bounds(df: DataFrame, lo, hi):
    if lo is None or hi is None:
        dlo, dhi = V.load_bounds(df)
        lo = dlo if lo is None else lo
        hi = dhi if hi is None else hi
    return int(lo), int(hi)


def results_path(spark: SparkSession) -> str:
    return os.path.join(output_root(spark), "validation_results")


def reports_path(spark: SparkSession) -> str:
    return os.path.join(output_root(spark), "validation_reports")


def _store_and_read(spark, results: DataFrame, run_date) -> DataFrame:
    """Append a run's results to the results store and read that run back.

    The run's own id tells it from a rerun for the same date.
    """
    target = results_path(spark)
    run_id = run_stamp(run_date)
    results = results.withColumn("run_id", F.lit(run_id))
    store_run(results, target)
    # With the schema given, a run without any result reads back as an empty table.
    stored = spark.read.schema(results.schema.add("run_day", DateType())).parquet(target)
    return stored.filter((F.col("run_day") == F.lit(run_date.date()))
                         & (F.col("run_id") == F.lit(run_id))).drop("run_day", "run_id")


def row_count_check(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None,
                    threshold: float = 10.0, store: bool = True) -> DataFrame:
    """Rows per load with the previous load's count, change and grade; the
    graded rows are appended to the results store."""
    df = _snap(spark, data_dir)
    lo, hi = _bounds(df, lo, hi)
    out = V.check_row_counts(df, lo, hi, threshold)
    if not store:
        return out
    run_date = dt.datetime.now().replace(microsecond=0)
    results = V.to_results(out, run_date, "WH", SNAPSHOTS, "ROW_COUNT")
    stored = _store_and_read(spark, results, run_date).filter(
        (F.col("table_name") == SNAPSHOTS) & (F.col("validation_type") == "ROW_COUNT"))
    return stored.select("time_load", "count_value", "prior_count", "pct_change", "status", "severity")


def grouped_row_count_check(spark: SparkSession, data_dir: str, lo: int | None = None,
                            hi: int | None = None, threshold: float = 10.0,
                            group_by: str = "cd_svc_type") -> DataFrame:
    """Rows per load and service code, each group against its own previous load."""
    df = _snap(spark, data_dir)
    lo, hi = _bounds(df, lo, hi)
    return V.check_grouped_counts(df, lo, hi, [group_by], threshold)


def column_count_check(spark: SparkSession, data_dir: str, lo: int | None = None,
                       hi: int | None = None, threshold: float = 10.0) -> DataFrame:
    """Non-null counts per column and load against the prior load and the 12-load mean."""
    df = _snap(spark, data_dir)
    lo, hi = _bounds(df, lo, hi)
    return V.check_column_counts(df, lo, hi, threshold=threshold)


def distinct_count_check(spark: SparkSession, data_dir: str, lo: int | None = None,
                         hi: int | None = None, threshold: float = 10.0,
                         open_only: bool = False) -> DataFrame:
    """Distinct persons per load (optionally only open placements), graded on change."""
    df = _snap(spark, data_dir)
    lo, hi = _bounds(df, lo, hi)
    cond = F.col("dt_exit").isNull() if open_only else None
    return V.check_distinct_counts(df, lo, hi, F.col("id_pp_person"), threshold, cond)


def table_count_compare(spark: SparkSession, data_dir: str, lo: int = FIRST_LOAD, hi: int = LAST_LOAD,
                        where: str | None = None, group_by: list[str] | None = None) -> DataFrame:
    """Row counts per load of the snapshot and its archive under the same filter."""
    out = V.compare_counts(_snap(spark, data_dir), read_table(spark, data_dir, ARCHIVE), lo, hi,
                           where, group_by)
    cols = ["time_load"] + (["group_by_value"] if group_by else []) + [
        "count_value", "compare_count", "match_status", "status"]
    return out.select(*cols)


def archive_count_compare(spark: SparkSession, data_dir: str, lo: int = FIRST_LOAD, hi: int = LAST_LOAD,
                          cur: int | None = None) -> DataFrame:
    """Each load against its archive twin: empty live loads and differences at
    the current or yearly loads."""
    return V.compare_archive(_snap(spark, data_dir), read_table(spark, data_dir, ARCHIVE), lo, hi,
                             current=hi if cur is None else cur)


def assertion_check(spark: SparkSession, data_dir: str, lo: int = FIRST_LOAD, hi: int = LAST_LOAD) -> DataFrame:
    """Per load, placements that end before they start (must be none)."""
    df = _snap(spark, data_dir)
    pred = F.col("dt_exit").isNotNull() & (F.col("dt_exit") < F.col("dt_entry"))
    return V.check_violations(df, pred, lo, hi)


def _warehouse(spark, data_dir):
    return {t: read_table(spark, data_dir, t) for t in WAREHOUSE_TABLES}


def volume_consistency_check(spark: SparkSession, data_dir: str, cur: int = LAST_LOAD,
                             tolerance: float = 0.10) -> DataFrame:
    """PASS per table when each of the last three loads changed by at most the tolerance."""
    return V.check_volume_consistency(_warehouse(spark, data_dir), cur, tolerance).select("table_name", "status")


def current_load_presence(spark: SparkSession, data_dir: str, cur: int = LAST_LOAD) -> DataFrame:
    """Each warehouse table must have rows in the current load."""
    return V.check_current_load(_warehouse(spark, data_dir), cur)


def load_history_compare(spark: SparkSession, data_dir: str, since: int = FIRST_LOAD) -> DataFrame:
    """Per-load fact counts against the archive's since a load; mismatches or one PASS row."""
    return V.compare_load_history(_snap(spark, data_dir), read_table(spark, data_dir, ARCHIVE), since)


def history_checkpoints(spark: SparkSession, data_dir: str, cur: int = LAST_LOAD) -> DataFrame:
    """Row counts at the yearly anchor, every 12th load after it, and the current load."""
    return V.history_checkpoints(_warehouse(spark, data_dir), read_table(spark, data_dir, "time_loads"), cur)


def archive_row_diff(spark: SparkSession, data_dir: str, load: int = 300) -> DataFrame:
    """Rows of one load found in only one of the snapshot and its archive."""
    from casebook.operators.sets import table_diff
    live = _snap(spark, data_dir).filter(F.col("id_time_load") == F.lit(load))
    arch = read_table(spark, data_dir, ARCHIVE).filter(F.col("id_time_load") == F.lit(load))
    return table_diff(live, arch, live.columns, labels=("live", "archive"))


def placement_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct children per load and county."""
    df = _snap(spark, data_dir)
    return (df.groupBy("id_time_load", F.upper(F.trim(F.col("cd_county"))).alias("county"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id_pp_person").alias("persons")))


# --- rule-driven runs -------------------------------------------------------------------------

def _rule_tables(spark, data_dir):
    return {t: read_table(spark, data_dir, t) for t in RULE_TABLES if table_exists(data_dir, t)}


def _current(spark, data_dir) -> int:
    return int(_snap(spark, data_dir).agg(F.max("id_time_load")).first()[0])


def _run(spark, data_dir, only_table=None, current=None, run_date=None, loads=None,
         opening: DataFrame | None = None) -> tuple[DataFrame, dt.datetime]:
    run_date = run_date or dt.datetime.now().replace(microsecond=0)
    current = current or _current(spark, data_dir)
    planned = plan_validation(spark, read_table(spark, data_dir, "check_rules"), _rule_tables(spark, data_dir),
                              current, run_date, only_table=only_table, loads=loads)
    results = union_results(spark, planned)
    if opening is not None:
        results = _as_results(opening, run_date).unionByName(results)
    return _store_and_read(spark, results, run_date), run_date


def _fixed(spark, data_dir, run_date: dt.date) -> DataFrame:
    return fixed_checks(_snap(spark, data_dir), read_table(spark, data_dir, ARCHIVE), WAREHOUSE_TABLES, run_date, FIRST_LOAD)


def fixed_load_checks(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2025, 11, 15)) -> DataFrame:
    """The checks that open every full run, for the month before ``run_date``; the
    results are appended to the results store."""
    found = _fixed(spark, data_dir, run_date)
    _store_and_read(spark, _as_results(found, dt.datetime.combine(run_date, dt.time())), dt.datetime.combine(run_date, dt.time()))
    return found


def _as_results(found: DataFrame, run_date: dt.datetime) -> DataFrame:
    """Fixed checks in the shared result schema, which names table and check by row."""
    return V.to_results(found, run_date, "WH", F.col("table_name"), F.col("validation_type"), message=F.lit("fixed check"))


def monthly_load_validation(spark: SparkSession, data_dir: str, current: int | None = None,
                            run_date: dt.datetime | None = None) -> DataFrame:
    """Run the fixed checks and every active rule, store the graded results and the
    per-recipient reports, and return this run's results."""
    run_date = run_date or dt.datetime.now().replace(microsecond=0)
    current = current or _current(spark, data_dir)
    results, run_date = _run(spark, data_dir, None, current, run_date, opening=_fixed(spark, data_dir, month_after(current)))
    store_run(build_reports(results), reports_path(spark), key_cols=())
    return results


def single_table_validation(spark: SparkSession, data_dir: str, table: str = SNAPSHOTS,
                            current: int | None = None) -> DataFrame:
    """Run the active rules of one table with the same checks and storage."""
    results, _ = _run(spark, data_dir, table, current)
    return results


def results_summary(spark: SparkSession, data_dir: str, table: str = SNAPSHOTS) -> DataFrame:
    """Totals, pass, warning, error and table counts of a run, overall and by dimension."""
    results, _ = _run(spark, data_dir, table)
    return V.summarize_results(results)


def column_count_matrix(spark: SparkSession, data_dir: str, last: int | None = None,
                        width: int = 12) -> DataFrame:
    """Column x load matrix over the last ``width`` loads with the latest changes."""
    df = _snap(spark, data_dir)
    last = last or _current(spark, data_dir)
    lo = last - width + 1
    run_date = dt.datetime.now().replace(microsecond=0)
    res = V.to_results(V.check_column_counts(df, lo - width, last), run_date, "WH", SNAPSHOTS, "COLUMN_COUNT")
    return V.column_count_matrix(res, list(range(lo, last + 1)), SNAPSHOTS)


def validation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One HTML report per recipient and run date, from a full validation run."""
    results, _ = _run(spark, data_dir)
    return build_reports(results)


def validation_store_replace(spark: SparkSession, data_dir: str, clear_day: dt.date | None = None, clear_all: bool = False) -> DataFrame:
    """Rewrite the stored results so that a later run of a day replaces what it repeated.

    The remaining rows become the store's current snapshot in one step; a failed write leaves the
    store as it was. ``clear_day`` empties one day and ``clear_all`` the whole history.
    """
    stored = read_table(spark, data_dir, "validation_results")
    left = stored.where("false") if clear_all else latest_runs(stored, clear_day)
    target = os.path.join(output_root(spark), "validation_history")
    write_snapshot(left.select("result_id", "run_id", "run_date", "owner", "table_name", "validation_type", "time_load", "status"), target)
    return read_current(spark, target)


def validation_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored runs side by side per table and check, with the change in status from run to run."""
    return run_history(read_table(spark, data_dir, "validation_results"))


def county_payment_report(spark: SparkSession, data_dir: str, load: int = LAST_LOAD) -> DataFrame:
    """Payments per county as display text, written as an extract stamped with load and run time."""
    report = county_payments(_snap(spark, data_dir), load)
    target = write_extract(report, report.columns, os.path.join(output_root(spark), "extracts"), "parquet", str(load), name="county_payments")
    return spark.read.parquet(target)


# --- reference SQL (DuckDB, tables as views) used to test the jobs above ---------------------

def _graded_sql(counts_cte: str, lo: str, hi: str) -> str:
    from casebook.functions.grading import sql_grade, sql_pct_change
    status, severity = sql_grade("pct_change")
    return f"""
WITH b AS (SELECT {lo} AS lo, {hi} AS hi),
g AS (SELECT unnest(range(lo, hi + 1)) AS time_load FROM b),
c AS ({counts_cte}),
x AS (SELECT g.time_load, coalesce(c.n, 0)::BIGINT AS count_value FROM g LEFT JOIN c ON c.t = g.time_load),
y AS (SELECT x.time_load, x.count_value, p.count_value AS prior_count
      FROM x LEFT JOIN x AS p ON p.time_load = x.time_load - 1),
z AS (SELECT *, ({sql_pct_change('count_value', 'prior_count')})::DOUBLE AS pct_change FROM y)
SELECT time_load, count_value, prior_count, pct_change, {status} AS status, {severity} AS severity FROM z
"""


ROW_COUNT_CHECK_SQL = _graded_sql(
    "SELECT id_time_load AS t, count(*) AS n FROM care_snapshots GROUP BY 1",
    "(SELECT min(id_time_load) FROM care_snapshots)", "(SELECT max(id_time_load) FROM care_snapshots)")

DISTINCT_COUNT_CHECK_SQL = _graded_sql(
    "SELECT id_time_load AS t, count(DISTINCT id_pp_person) AS n FROM care_snapshots GROUP BY 1",
    "(SELECT min(id_time_load) FROM care_snapshots)", "(SELECT max(id_time_load) FROM care_snapshots)")

GROUPED_ROW_COUNT_CHECK_SQL = """
WITH b AS (SELECT min(id_time_load) AS lo, max(id_time_load) AS hi FROM care_snapshots),
c AS (SELECT id_time_load AS t, cd_svc_type AS g, count(*) AS n FROM care_snapshots GROUP BY 1, 2),
grid AS (SELECT DISTINCT c.g, unnest(range(b.lo, b.hi + 1)) AS time_load FROM c, b),
x AS (SELECT grid.time_load, grid.g, coalesce(c.n, 0)::BIGINT AS count_value
      FROM grid LEFT JOIN c ON c.t = grid.time_load AND c.g IS NOT DISTINCT FROM grid.g),
y AS (SELECT x.*, p.count_value AS prior_count FROM x LEFT JOIN x AS p
      ON p.time_load = x.time_load - 1 AND p.g IS NOT DISTINCT FROM x.g),
z AS (SELECT *, (CASE WHEN prior_count > 0 THEN sign(count_value - prior_count)
      * ((abs(count_value - prior_count) * 20000 + prior_count) // (2 * prior_count)) / 100.0 END)::DOUBLE AS pct_change FROM y)
SELECT time_load, g AS group_by_value, count_value, prior_count, pct_change,
  CASE WHEN pct_change IS NULL OR abs(pct_change) <= 5 THEN 'PASS' WHEN abs(pct_change) <= 10 THEN 'WARNING' ELSE 'ERROR' END AS status,
  CASE WHEN pct_change IS NULL OR abs(pct_change) <= 5 THEN 'LOW' WHEN abs(pct_change) <= 10 THEN 'MEDIUM' ELSE 'HIGH' END AS severity
FROM z
"""

TABLE_COUNT_COMPARE_SQL = """
WITH g AS (SELECT unnest(range(217, 313)) AS time_load),
a AS (SELECT id_time_load AS t, count(*) AS n FROM care_snapshots GROUP BY 1),
b AS (SELECT id_time_load AS t, count(*) AS n FROM care_archive GROUP BY 1)
SELECT g.time_load, coalesce(a.n, 0)::BIGINT AS count_value, coalesce(b.n, 0)::BIGINT AS compare_count,
  CASE WHEN coalesce(a.n, 0) = coalesce(b.n, 0) THEN 'MATCH' ELSE 'NO_MATCH' END AS match_status,
  CASE WHEN coalesce(a.n, 0) = coalesce(b.n, 0) THEN 'PASS' ELSE 'ERROR' END AS status
FROM g LEFT JOIN a ON a.t = g.time_load LEFT JOIN b ON b.t = g.time_load
"""

ARCHIVE_COUNT_COMPARE_SQL = """
WITH g AS (SELECT unnest(range(217, 313)) AS time_load),
a AS (SELECT id_time_load AS t, count(*) AS n FROM care_snapshots GROUP BY 1),
b AS (SELECT id_time_load AS t, count(*) AS n FROM care_archive GROUP BY 1),
x AS (SELECT g.time_load, coalesce(a.n, 0)::BIGINT AS count_value, coalesce(b.n, 0)::BIGINT AS compare_count
      FROM g LEFT JOIN a ON a.t = g.time_load LEFT JOIN b ON b.t = g.time_load),
y AS (SELECT *, CASE WHEN count_value = compare_count AND count_value > 0 THEN 'PASS'
                     WHEN count_value = 0 THEN 'ERROR'
                     WHEN time_load = 312 OR time_load % 12 = 0 THEN 'WARNING' END AS status FROM x)
SELECT time_load, count_value, compare_count, status,
  CASE status WHEN 'PASS' THEN 'LOW' WHEN 'WARNING' THEN 'MEDIUM' ELSE 'HIGH' END AS severity
FROM y WHERE status IS NOT NULL
"""

ASSERTION_CHECK_SQL = """
WITH g AS (SELECT unnest(range(217, 313)) AS time_load),
c AS (SELECT id_time_load AS t, count(*) AS n FROM care_snapshots
      WHERE dt_exit IS NOT NULL AND dt_exit < dt_entry GROUP BY 1)
SELECT g.time_load, coalesce(c.n, 0)::BIGINT AS count_value,
  CASE WHEN coalesce(c.n, 0) = 0 THEN 'PASS' ELSE 'ERROR' END AS status,
  CASE WHEN coalesce(c.n, 0) = 0 THEN 'LOW' ELSE 'HIGH' END AS severity
FROM g LEFT JOIN c ON c.t = g.time_load
"""

CURRENT_LOAD_PRESENCE_SQL = """
SELECT 'care_snapshots' AS table_name, count(*)::BIGINT AS count_value,
  CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'ERROR' END AS status FROM care_snapshots WHERE id_time_load = 312
UNION ALL
SELECT 'care_archive', count(*)::BIGINT, CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'ERROR' END
FROM care_archive WHERE id_time_load = 312
"""

VOLUME_CONSISTENCY_CHECK_SQL = """
WITH s AS (SELECT 'care_snapshots' AS table_name, id_time_load AS t FROM care_snapshots
           UNION ALL SELECT 'care_archive', id_time_load FROM care_archive),
n AS (SELECT table_name, count(*) FILTER (WHERE t = 310) AS n1, count(*) FILTER (WHERE t = 311) AS n2,
             count(*) FILTER (WHERE t = 312) AS n3 FROM s GROUP BY 1)
SELECT table_name, CASE WHEN 10 * abs(n2 - n1) <= n1 AND 10 * abs(n3 - n2) <= n2 THEN 'PASS' ELSE 'ERROR' END AS status
FROM n
"""

LOAD_HISTORY_COMPARE_SQL = """
WITH f AS (SELECT id_time_load AS t, count(*) AS n FROM care_snapshots WHERE id_time_load >= 217 GROUP BY 1),
s AS (SELECT id_time_load AS t, count(*) AS n FROM care_archive WHERE id_time_load >= 217 GROUP BY 1),
bad AS (SELECT f.t AS time_load, f.n::BIGINT AS count_value, s.n::BIGINT AS compare_count, 'ERROR' AS status
        FROM f LEFT JOIN s ON s.t = f.t WHERE s.n IS NULL OR s.n <> f.n)
SELECT * FROM bad
UNION ALL
SELECT NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, 'PASS' WHERE NOT EXISTS (SELECT 1 FROM bad)
"""

ARCHIVE_ROW_DIFF_SQL = """
SELECT 'live' AS side, * FROM (SELECT * FROM care_snapshots WHERE id_time_load = 300
                               EXCEPT SELECT * FROM care_archive WHERE id_time_load = 300)
UNION ALL
SELECT 'archive' AS side, * FROM (SELECT * FROM care_archive WHERE id_time_load = 300
                                  EXCEPT SELECT * FROM care_snapshots WHERE id_time_load = 300)
"""

PLACEMENT_FREQUENCY_SQL = """
SELECT id_time_load, upper(trim(cd_county)) AS county, count(*)::BIGINT AS rows,
       count(DISTINCT id_pp_person)::BIGINT AS persons
FROM care_snapshots GROUP BY 1, 2
"""

VALIDATION_STORE_REPLACE_SQL = """
WITH r AS (SELECT *, run_date::DATE AS day, upper(trim(owner)) AS o, upper(trim(table_name)) AS t, upper(trim(validation_type)) AS v
           FROM validation_results)
SELECT result_id, run_id, run_date, owner, table_name, validation_type, time_load, status FROM r
QUALIFY run_id = first_value(run_id) OVER (PARTITION BY day, o, t, v ORDER BY run_date DESC, run_id DESC
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

VALIDATION_RUN_HISTORY_SQL = """
WITH d AS (SELECT run_id, min(run_date) AS run_date FROM validation_results GROUP BY 1),
r AS (SELECT upper(trim(owner)) AS owner, upper(trim(table_name)) AS table_name, upper(trim(validation_type)) AS validation_type, run_id,
        count(*) AS results, count(*) FILTER (WHERE upper(trim(status)) = 'WARNING') AS warnings,
        count(*) FILTER (WHERE upper(trim(status)) = 'ERROR') AS errors,
        max(CASE upper(trim(status)) WHEN 'ERROR' THEN 3 WHEN 'WARNING' THEN 2 WHEN 'PASS' THEN 1 END) AS level
      FROM validation_results GROUP BY 1, 2, 3, 4),
p AS (SELECT r.*, d.run_date, lag(run_id) OVER w AS previous_run_id, lag(level) OVER w AS before FROM r JOIN d USING (run_id)
      WINDOW w AS (PARTITION BY owner, table_name, validation_type ORDER BY d.run_date, run_id))
SELECT owner, table_name, validation_type, run_id, run_date, results, warnings, errors, ['PASS', 'WARNING', 'ERROR'][level] AS status,
  previous_run_id, ['PASS', 'WARNING', 'ERROR'][before] AS previous_status,
  CASE WHEN level > before THEN 'WORSE' WHEN level < before THEN 'BETTER' WHEN level = before THEN 'SAME' END AS change
FROM p
"""

FIXED_LOAD_CHECKS_SQL = """
WITH c AS (SELECT 'care_snapshots' AS t, id_time_load AS l FROM care_snapshots UNION ALL SELECT 'care_archive', id_time_load FROM care_archive),
n AS (SELECT l, count(*) FILTER (WHERE t = 'care_snapshots') AS a, count(*) FILTER (WHERE t = 'care_archive') AS b FROM c GROUP BY 1),
g AS (SELECT unnest(range(297, 311)) AS l),
arch AS (SELECT g.l, coalesce(a, 0) AS a, coalesce(b, 0) AS b,
           CASE WHEN a = b AND a > 0 THEN 'PASS' WHEN coalesce(a, 0) = 0 THEN 'ERROR' WHEN g.l = 310 OR g.l % 12 = 0 THEN 'WARNING' END AS status
         FROM g LEFT JOIN n ON n.l = g.l),
tables AS (SELECT t, count(*) FILTER (WHERE l = 308) AS n1, count(*) FILTER (WHERE l = 309) AS n2, count(*) FILTER (WHERE l = 310) AS n3 FROM c GROUP BY 1),
bad AS (SELECT l, a, nullif(b, 0) AS b FROM n WHERE l >= 217 AND a > 0 AND a <> b),
r AS (
  SELECT 'ARCH_COMPARE' AS v, 'care_snapshots' AS t, l, a, b, status FROM arch WHERE status IS NOT NULL
  UNION ALL SELECT 'DATA_VOLUME_CONSISTENCY', t, 310, 0, NULL, CASE WHEN 10 * abs(n2 - n1) <= n1 AND 10 * abs(n3 - n2) <= n2 THEN 'PASS' ELSE 'ERROR' END FROM tables
  UNION ALL SELECT 'CURRENT_TL_COUNT', t, 310, n3, NULL, CASE WHEN n3 > 0 THEN 'PASS' ELSE 'ERROR' END FROM tables
  UNION ALL SELECT 'FACT_COMPARE', 'care_snapshots', l, a, b, 'ERROR' FROM bad
  UNION ALL SELECT 'FACT_COMPARE', 'care_snapshots', NULL, NULL, NULL, 'PASS' WHERE NOT EXISTS (SELECT 1 FROM bad))
SELECT *, CASE status WHEN 'PASS' THEN 'LOW' WHEN 'WARNING' THEN 'MEDIUM' ELSE 'HIGH' END FROM r
"""

COUNTY_PAYMENT_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM care_snapshots WHERE id_time_load = 312),
c AS (SELECT coalesce(nullif(upper(trim(cd_county)), ''), 'UNKNOWN') AS county, count(*) AS n,
        sum(round(CASE WHEN amt_payment IS NULL OR isnan(amt_payment) THEN 0 ELSE amt_payment END::VARCHAR::DECIMAL(24, 10), 2)::DECIMAL(20, 2)) AS total
      FROM s GROUP BY 1),
t AS (SELECT *, sum(total) OVER () AS everywhere FROM c)
SELECT county, format('{:,}', n), format('${:,.2f}', total::DOUBLE), format('${:,.2f}', round(total / n, 2)),
  format('{:.1f}%', coalesce(round(100 * total / nullif(everywhere, 0), 1), 0)) FROM t
"""
