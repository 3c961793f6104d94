"""Jobs scoring staff against their peers in restraint incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.plans import scores as S
from casebook.sources.tables import read_table


def _incidents(spark, data_dir):
    return read_table(spark, data_dir, "incidents")


def incident_peer_score(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Highest level per staff and incident minus the other staff's mean."""
    return S.incident_peer_score(_incidents(spark, data_dir), start, end).select(
        "scm_incident_number", "staff", F.col("lvl").cast("int"), F.col("score").cast("double"))


def subject_peer_score(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per youth and staff, mean level minus the other staff's first-incident levels."""
    return S.subject_peer_score(_incidents(spark, data_dir), start, end).select(
        "youth", "staff", "mean_lvl", F.col("score").cast("double"))


def top_peer_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten staff with the highest mean incident peer score."""
    return S.top_peer_deviations(S.incident_peer_score(_incidents(spark, data_dir)))


def police_engagement_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role counts and ratios per staff and police-involved incident."""
    return S.engagement_score(_incidents(spark, data_dir)).select(
        "staff", "scm_incident_number", "involved", "witness", "not_involved", "ratio_witness", "ratio_not_involved")


def staff_intervention_scorecard(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """One early-intervention line per staff member over all three scores."""
    return S.staff_scorecard(_incidents(spark, data_dir), start, end)


def staff_pattern_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff who keep using more force than their colleagues, month by month."""
    return S.pattern_watch(_incidents(spark, data_dir))


# --- reference SQL (DuckDB, tables as views) used to test the jobs above ---------------------

INCIDENT_PEER_SCORE_SQL = """
WITH r AS (SELECT scm_incident_number, staff,
  CASE upper(trim(int_level)) WHEN 'L0 NONE' THEN 0 WHEN 'L1 VERBAL' THEN 1 WHEN 'L2 ESCORT' THEN 2
    WHEN 'L3 HOLD' THEN 3 WHEN 'L4 SECLUSION' THEN 4 WHEN 'L5 RESTRAINT' THEN 5 WHEN 'L6 MECHANICAL' THEN 6 END AS lvl
  FROM incidents),
m AS (SELECT scm_incident_number, staff, max(lvl) AS lvl FROM r
      WHERE lvl IS NOT NULL AND staff IS NOT NULL GROUP BY 1, 2),
t AS (SELECT scm_incident_number, sum(lvl) AS s, count(*) AS n FROM m GROUP BY 1)
SELECT m.scm_incident_number, m.staff, m.lvl::INTEGER AS lvl, (m.lvl - (t.s - m.lvl) / (t.n - 1))::DOUBLE AS score
FROM m JOIN t USING (scm_incident_number) WHERE t.n >= 2
"""

POLICE_ENGAGEMENT_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM incidents WHERE scm_incident_number LIKE '%/P%' AND staff IS NOT NULL)
SELECT staff, scm_incident_number, coalesce(sum(actual_involved_flag), 0)::BIGINT AS involved,
  coalesce(sum(witness_flag), 0)::BIGINT AS witness, coalesce(sum(not_involved_flag), 0)::BIGINT AS not_involved
FROM d GROUP BY 1, 2
"""

STAFF_PATTERN_WATCH_SQL = f"""
WITH s AS ({INCIDENT_PEER_SCORE_SQL}),
m AS (SELECT scm_incident_number, date_trunc('month', min(incident_date))::DATE AS month FROM incidents GROUP BY 1),
x AS (SELECT staff, month, count(*) AS n, CASE WHEN abs(avg(score)) < 0.000001 THEN 0 ELSE avg(score) END AS score FROM s JOIN m USING (scm_incident_number) GROUP BY 1, 2),
last_low AS (SELECT x.*, (SELECT max(g.month) FROM (SELECT unnest(range(DATE '2000-01-01', x.month + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS month) g
                          WHERE NOT EXISTS (SELECT 1 FROM x y WHERE y.staff = x.staff AND y.month = g.month AND y.score > 0)) AS low FROM x)
SELECT staff, month, n, score, date_diff('month', low, month) FROM last_low
"""

STAFF_INTERVENTION_SCORECARD_SQL = """
WITH l AS (SELECT *, CASE upper(trim(int_level)) WHEN 'L0 NONE' THEN 0 WHEN 'L1 VERBAL' THEN 1 WHEN 'L2 ESCORT' THEN 2 WHEN 'L3 HOLD' THEN 3
             WHEN 'L4 SECLUSION' THEN 4 WHEN 'L5 RESTRAINT' THEN 5 WHEN 'L6 MECHANICAL' THEN 6 END AS lvl FROM (SELECT DISTINCT * FROM incidents) WHERE staff IS NOT NULL),
i AS (SELECT scm_incident_number AS nr, staff, max(lvl) AS v FROM l WHERE lvl IS NOT NULL GROUP BY 1, 2),
i2 AS (SELECT a.staff, a.nr, a.v - avg(b.v) AS score FROM i a JOIN i b ON a.nr = b.nr AND a.staff <> b.staff GROUP BY a.staff, a.nr, a.v),
y AS (SELECT youth, staff, scm_incident_number AS nr, max(lvl) AS v, min(incident_date) AS d FROM l WHERE lvl IS NOT NULL GROUP BY 1, 2, 3),
y1 AS (SELECT youth, staff, avg(v) AS m, min_by(v, (d, nr)) AS f FROM y GROUP BY 1, 2),
y2 AS (SELECT a.staff, a.youth, a.m - avg(b.f) AS score FROM y1 a JOIN y1 b ON a.youth = b.youth AND a.staff <> b.staff GROUP BY a.staff, a.youth, a.m),
p AS (SELECT staff, scm_incident_number, sum(actual_involved_flag) > 0 AS acted, coalesce(sum(witness_flag), 0) > 0 OR coalesce(sum(not_involved_flag), 0) > 0 AS other
      FROM l WHERE scm_incident_number LIKE '%/P%' GROUP BY 1, 2),
e AS (SELECT staff, count(*) FILTER (WHERE acted) / nullif(count(*) FILTER (WHERE other), 0) AS engagement FROM p GROUP BY 1),
s AS (SELECT staff FROM i2 UNION SELECT staff FROM y2 UNION SELECT staff FROM e)
SELECT staff, (SELECT avg(score) FROM y2 WHERE y2.staff = s.staff), (SELECT count(*) FROM y2 WHERE y2.staff = s.staff),
  (SELECT avg(score) FROM i2 WHERE i2.staff = s.staff), (SELECT count(*) FROM i2 WHERE i2.staff = s.staff), engagement
FROM s LEFT JOIN e USING (staff)
"""
