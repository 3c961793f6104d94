"""Jobs for the name-match extract, the locate reply feed and reconciliation."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.calendar import fiscal_bounds, period_bounds, reporting_period as period_label
from casebook.functions.names import compact, normalize_name
from casebook.operators.aggregates import merge_survivors
from casebook.operators.joins import enrich
from casebook.operators.project import filter_open_in_period, filter_under_age
from casebook.operators.windows import keep_first
from casebook.plans import care
from casebook.plans import linkage as L
from casebook.session import output_root
from casebook.sources.delimited import within_budget
from casebook.sources.fixed_width import write_fixed_width
from casebook.sources.sinks import read_current, run_stamp, stamp_name, write_snapshot
from casebook.sources.tables import read_table

log = logging.getLogger(__name__)

#: Reporting period resolved by default (the 2025 fiscal year).
DEFAULT_PERIOD = "FY2025"


def _feed(spark, data_dir):
    good, _ = L.parse_locate_feed(read_table(spark, data_dir, "locate_feed"))
    return good


def locate_feed_ingest(spark: SparkSession, data_dir: str, max_reject_share: float = 0.10,
                       max_rejects: int | None = None) -> DataFrame:
    """Parse the reply feed, stage good rows (new snapshot stamped with one
    load time), quarantine rejected lines with a reason, enforce the error
    budget and report lines read, loaded and rejected."""
    lines = read_table(spark, data_dir, "locate_feed")
    good, rejected = L.parse_locate_feed(lines)
    root = output_root(spark)
    stamp = run_stamp()
    load_time = F.current_timestamp().cast("timestamp_ntz")
    _, bad = write_snapshot(rejected.withColumn("load_time", load_time),
                            os.path.join(root, "locate_feed_rejects"), stamp)
    read = lines.filter(F.col("line_no") > 1).count()
    if not within_budget(bad, read, max_rejects, max_reject_share):
        raise RuntimeError(f"locate feed load failed: {bad} of {read} lines rejected")
    _, loaded = write_snapshot(good.withColumn("load_time", load_time),
                               os.path.join(root, "locate_feed_staging"), stamp)
    log.info("locate feed: %d lines read, %d loaded, %d rejected", read, loaded, bad)
    staged = spark.read.parquet(os.path.join(root, "locate_feed_staging"))
    return staged.filter(F.col("snapshot") == F.lit(stamp)).drop("snapshot", "load_time")


def locate_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the locating agency takes to answer, per fiscal quarter; the days of
    every single arrival are written beside it."""
    extracts = read_table(spark, data_dir, "match_extracts")
    days = L.reply_days(extracts, read_table(spark, data_dir, "match_replies"))
    target = os.path.join(output_root(spark), "reply_days")
    write_snapshot(days, target)
    return L.turnaround(extracts, read_current(spark, target))


def care_census_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children in care on each month's last day by region, with entries and exits."""
    return care.care_census(*[read_table(spark, data_dir, t) for t in ("episodes", "time_loads", "county_regions")])


def missing_child_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-child events per fiscal quarter and region, and how they ended."""
    return care.missing_child_outcomes(_feed(spark, data_dir), read_table(spark, data_dir, "county_regions"))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, accent-folded, upper-case names with compact match keys."""
    ep = read_table(spark, data_dir, "episodes")
    first, last = normalize_name(F.col("nm_person_first")), normalize_name(F.col("nm_person_last"))
    return ep.select("id_episode", first.alias("first_name"),
                     normalize_name(F.col("nm_person_middle")).alias("middle_name"), last.alias("last_name"),
                     compact(first).alias("first_key"), compact(last).alias("last_key"))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (surname, given name) spelling variant per episode."""
    from casebook.functions.names import name_variants as variants
    ep = read_table(spark, data_dir, "episodes")
    return variants(ep, "nm_person_first", "nm_person_last").select(
        "id_episode", "last_variant", "first_variant").distinct()


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal year, quarter and their bounds for each episode's entry date."""
    ep = read_table(spark, data_dir, "episodes").filter(F.col("dt_enter_care").isNotNull())
    b = fiscal_bounds(F.col("dt_enter_care"))
    return ep.select("id_episode", *[v.alias(k) for k, v in b.items()])


def reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting-period label for each distinct entry date taken as a run date."""
    ep = read_table(spark, data_dir, "episodes")
    d = ep.select(F.col("dt_enter_care").alias("run_date")).filter(F.col("run_date").isNotNull()).distinct()
    return d.select("run_date", period_label(F.col("run_date")).alias("period"))


def under_age_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply rows dated strictly before the person's 18th birthday."""
    return filter_under_age(_feed(spark, data_dir), "cps_dob", "doe").select(
        "file_name", "line_no", "cps_name", "cps_dob", "doe", "sts")


def open_in_period_filter(spark: SparkSession, data_dir: str, start: str = "2024-09-01",
                          end: str = "2024-11-30") -> DataFrame:
    """Episodes open at some time within a reporting period."""
    ep = read_table(spark, data_dir, "episodes", columns=["id_episode", "id_pp_person", "dt_enter_care", "dt_exit_care"])
    return filter_open_in_period(ep, "dt_enter_care", "dt_exit_care", start, end)


def first_exit_per_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One episode per child and entry date: earliest exit, open last, lowest id."""
    ep = read_table(spark, data_dir, "episodes", columns=["id_episode", "id_pp_person", "dt_enter_care", "dt_exit_care"])
    return keep_first(ep, ["id_pp_person", "dt_enter_care"], [("dt_exit_care", False), ("id_episode", False)])


def feed_roster_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply rows left-joined to children in care on name key and birth date."""
    out = L.link_feed(_feed(spark, data_dir), read_table(spark, data_dir, "episodes")).select(
        "file_name", "line_no", "id_pp_person", "matched")
    unmatched = out.filter(~F.col("matched")).count()
    log.info("feed rows without a matching child: %d", unmatched)
    return out


def locate_survivor_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name and birth date, the newest non-null value of every column."""
    feed = _feed(spark, data_dir).withColumn("cps_name", F.upper(F.col("cps_name")))
    cols = ["doe", "sts", "locate_dte", "clr_can_dte", "county_name", "file_name", "line_no"]
    merged = merge_survivors(feed.select("cps_name", "cps_dob", *cols), ["cps_name", "cps_dob"],
                             [("doe", True), ("file_name", True), ("line_no", True)])
    return merged.select("cps_name", "cps_dob", "doe", "sts", "locate_dte", "clr_can_dte", "county_name")


def county_region_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each episode's legal county and its region."""
    ep = read_table(spark, data_dir, "episodes", columns=["id_episode", "cd_legal_cnty"])
    out = enrich(ep, [(read_table(spark, data_dir, "county_regions"), "cd_legal_cnty", "cnty_name", ["region"])])
    return out.select("id_episode", F.upper(F.trim("cd_legal_cnty")).alias("county"), "region")


def locate_event_resolution(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One resolved locate event per child for a reporting period."""
    start, end = period_bounds(period)
    return L.resolve_events(_feed(spark, data_dir), read_table(spark, data_dir, "episodes"), start, end)


def register_reconciliation(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The three reconciliation outputs, tagged by ``output``.

    The register is the set of episodes open during the period; events are
    persisted once (a checkpoint) because all three outputs read them.
    """
    start, end = period_bounds(period)
    episodes = read_table(spark, data_dir, "episodes")
    events = L.resolve_events(_feed(spark, data_dir), episodes, start, end).checkpoint()
    register = filter_open_in_period(episodes, "dt_enter_care", "dt_exit_care", start, end)
    return L.reconcile(events, register, episodes, read_table(spark, data_dir, "county_regions"))


def match_extract_outbound(spark: SparkSession, data_dir: str, fy: int | None = None,
                           q: int | None = None) -> DataFrame:
    """Build the quarter's outbound extract, write the fixed-width file and the
    roster under names stamped with period and run time, and return the extract.

    Without a period, the latest fiscal quarter present in the episodes is used.
    """
    episodes = read_table(spark, data_dir, "episodes")
    if fy is None or q is None:
        row = episodes.agg(F.max(F.col("rpt_fiscal_yr") * 10 + F.col("rpt_qtr"))).first()[0]
        fy, q = divmod(int(row), 10)
    extract, roster = L.build_match_extract(episodes, fy, q)
    root = os.path.join(output_root(spark), "match_extract")
    period = f"FY{fy}_Q{q}"
    write_fixed_width(extract, L.extract_record_fields(extract), os.path.join(root, stamp_name("outbound", period)))
    roster.write.mode("errorifexists").parquet(os.path.join(root, stamp_name("roster", period)))
    return extract


# --- reference SQL (DuckDB, tables as views) used to test the jobs above ---------------------

FIRST_EXIT_PER_ENTRY_SQL = """
SELECT id_episode, id_pp_person, dt_enter_care, dt_exit_care FROM (
  SELECT *, row_number() OVER (PARTITION BY id_pp_person, dt_enter_care
                               ORDER BY dt_exit_care ASC NULLS LAST, id_episode) AS rn
  FROM episodes) WHERE rn = 1
"""

OPEN_IN_PERIOD_FILTER_SQL = """
SELECT id_episode, id_pp_person, dt_enter_care, dt_exit_care FROM episodes
WHERE dt_enter_care <= DATE '2024-11-30'
  AND (dt_enter_care >= DATE '2024-09-01' OR dt_exit_care IS NULL OR dt_exit_care >= DATE '2024-09-01')
"""

COUNTY_REGION_ENRICH_SQL = """
WITH r AS (SELECT upper(trim(cnty_name)) AS county, min(region) AS region FROM county_regions GROUP BY 1)
SELECT e.id_episode, upper(trim(e.cd_legal_cnty)) AS county, r.region
FROM episodes e LEFT JOIN r ON r.county = upper(trim(e.cd_legal_cnty))
"""

FISCAL_CALENDAR_SQL = """
WITH f AS (SELECT id_episode, dt_enter_care AS d,
  (year(dt_enter_care) + CASE WHEN month(dt_enter_care) >= 9 THEN 1 ELSE 0 END)::INTEGER AS fiscal_year,
  ((month(dt_enter_care) + 3) % 12 // 3 + 1)::INTEGER AS fiscal_quarter
  FROM episodes WHERE dt_enter_care IS NOT NULL)
SELECT id_episode, fiscal_year, fiscal_quarter, make_date(fiscal_year - 1, 9, 1) AS fy_start,
  make_date(fiscal_year, 8, 31) AS fy_end,
  (make_date(fiscal_year - 1, 9, 1) + to_months(3 * (fiscal_quarter - 1)))::DATE AS q_start,
  last_day((make_date(fiscal_year - 1, 9, 1) + to_months(3 * (fiscal_quarter - 1) + 2))::DATE) AS q_end
FROM f
"""

LOCATE_TURNAROUND_SQL = """
WITH e AS (SELECT * FROM match_extracts WHERE dt_sent IS NOT NULL),
d AS (SELECT e.extract_id, date_diff('day', e.dt_sent::DATE, r.dt_arrived::DATE) AS days FROM e JOIN match_replies r USING (extract_id)),
n AS (SELECT extract_id, count(*) AS n FROM d GROUP BY 1)
SELECT rpt_fiscal_yr, rpt_qtr, count(DISTINCT e.extract_id), count(DISTINCT e.extract_id) FILTER (WHERE d.days IS NULL), count(d.days),
  min(d.days), avg(d.days), median(d.days), max(d.days)
FROM e LEFT JOIN d USING (extract_id) GROUP BY 1, 2
"""

CARE_CENSUS_BY_MONTH_SQL = """
WITH r AS (SELECT upper(trim(cnty_name)) AS county, min(region) AS region FROM county_regions GROUP BY 1),
e AS (SELECT id_pp_person AS p, dt_enter_care AS a, dt_exit_care AS b, region FROM episodes LEFT JOIN r ON r.county = upper(trim(cd_legal_cnty))),
g AS (SELECT id_time_load, dt_time_first_day_mo AS first, dt_time_last_day_mo AS last, region FROM time_loads, (SELECT DISTINCT region FROM e))
SELECT id_time_load, last, g.region, count(DISTINCT p) FILTER (WHERE a <= last AND (b IS NULL OR b >= last) AND (b IS NULL OR b >= a)),
  count(*) FILTER (WHERE a BETWEEN first AND last), count(*) FILTER (WHERE b BETWEEN first AND last)
FROM g LEFT JOIN e ON e.region IS NOT DISTINCT FROM g.region GROUP BY 1, 2, 3
"""
