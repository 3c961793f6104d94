"""Peer scores over restraint incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.windows import leave_one_out

#: Intervention levels by their recorded label (trimmed, upper-cased).
INTERVENTION_LEVELS = {"L0 NONE": 0, "L1 VERBAL": 1, "L2 ESCORT": 2, "L3 HOLD": 3,
                       "L4 SECLUSION": 4, "L5 RESTRAINT": 5, "L6 MECHANICAL": 6}
POLICE_MARKER = "/P"


def level_of(col: Column) -> Column:
    """Numeric intervention level; unmapped labels give NULL."""
    m = F.create_map(*[x for k, v in INTERVENTION_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.upper(F.trim(col)))


def scored_rows(incidents: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with a mapped level and a staff member, optionally within a day window."""
    df = incidents.withColumn("lvl", level_of(F.col("int_level")))
    df = df.filter(F.col("lvl").isNotNull() & F.col("staff").isNotNull())
    day = F.to_date(F.col("incident_date"))
    if start is not None:
        df = df.filter(day >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(day <= F.lit(end).cast("date"))
    return df


def incident_peer_score(incidents: DataFrame, start=None, end=None) -> DataFrame:
    """Each staff member's highest level in an incident minus the mean of
    the other staff's highest levels there (incidents with 2+ staff)."""
    per = (scored_rows(incidents, start, end).groupBy("scm_incident_number", "staff")
           .agg(F.max("lvl").cast("int").alias("lvl")))
    return leave_one_out(per, ["scm_incident_number"], "lvl")


def subject_peer_score(incidents: DataFrame, start=None, end=None, peer_basis: str = "first") -> DataFrame:
    """Per youth and staff, the staff's mean highest level with that youth
    minus the other staff's level in their first incident with the youth
    (``peer_basis="mean"`` compares with the others' means instead)."""
    per = (scored_rows(incidents, start, end).groupBy("youth", "scm_incident_number", "staff")
           .agg(F.max("lvl").alias("m"), F.min("incident_date").alias("d")))
    ys = per.groupBy("youth", "staff").agg(
        F.avg("m").alias("mean_lvl"),
        F.min_by(F.col("m"), F.struct("d", "scm_incident_number")).cast("double").alias("first_lvl"))
    peer = "first_lvl" if peer_basis == "first" else "mean_lvl"
    return leave_one_out(ys, ["youth"], "mean_lvl", peer)


def top_peer_deviations(scores: DataFrame, k: int = 10) -> DataFrame:
    """Over incident peer scores: the ``k`` staff with the highest mean incident score."""
    per = scores.groupBy("staff").agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("incidents"))
    top = per.orderBy(F.col("mean_score").desc(), F.col("staff").asc()).limit(k)
    w = Window.orderBy(F.col("mean_score").desc(), F.col("staff").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "staff", "mean_score",
                      F.col("incidents").cast("long"))


def ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half to even in exact decimal arithmetic; NULL on a zero divisor."""
    q = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return F.bround(q, places).cast("double")


def engagement_score(incidents: DataFrame, marker: str = POLICE_MARKER) -> DataFrame:
    """For police-involved incidents, per staff and incident, the three role
    counts and involved / witness and involved / not-involved ratios."""
    df = incidents.filter(F.col("scm_incident_number").contains(marker)).dropDuplicates(["scm_id"])
    df = df.filter(F.col("staff").isNotNull())
    g = df.groupBy("staff", "scm_incident_number").agg(
        F.coalesce(F.sum("actual_involved_flag"), F.lit(0)).cast("long").alias("involved"),
        F.coalesce(F.sum("witness_flag"), F.lit(0)).cast("long").alias("witness"),
        F.coalesce(F.sum("not_involved_flag"), F.lit(0)).cast("long").alias("not_involved"))
    return g.withColumn("ratio_witness", ratio(F.col("involved"), F.col("witness"))).withColumn(
        "ratio_not_involved", ratio(F.col("involved"), F.col("not_involved")))


def engagement_per_actor(incidents: DataFrame, marker: str = POLICE_MARKER) -> DataFrame:
    """At actor grain: involved / (witness + not involved) over all of an actor's incidents."""
    g = engagement_score(incidents, marker).groupBy("staff").agg(
        F.sum("involved").alias("involved"), F.sum("witness").alias("witness"),
        F.sum("not_involved").alias("not_involved"))
    return g.withColumn("ratio", ratio(F.col("involved"), F.col("witness") + F.col("not_involved")))


def staff_scorecard(incidents: DataFrame, start=None, end=None) -> DataFrame:
    """One line per staff member: mean youth-based and incident-based scores with how many there are, and engagement.

    Engagement is the number of police-involved incidents with the person involved, over the number where
    they were a witness or not involved.
    """
    day = F.to_date("incident_date")
    for bound, keep in ((start, lambda b: day >= b), (end, lambda b: day <= b)):
        if bound is not None:
            incidents = incidents.where(keep(F.lit(bound).cast("date")))
    people = incidents.where("staff IS NOT NULL").select("staff").distinct()
    by_youth = subject_peer_score(incidents).groupBy("staff").agg(F.avg("score").alias("youth_score"), F.count("*").alias("youths"))
    by_incident = incident_peer_score(incidents).groupBy("staff").agg(F.avg("score").alias("incident_score"), F.count("*").alias("incidents"))
    engaged = engagement_score(incidents).groupBy("staff").agg(F.try_divide(
        F.count_if(F.col("involved") > 0), F.count_if((F.col("witness") > 0) | (F.col("not_involved") > 0))).alias("engagement"), F.lit(True).alias("any"))
    out = people.join(by_youth, "staff", "left").join(by_incident, "staff", "left").join(engaged, "staff", "left")
    return out.where("youths IS NOT NULL OR incidents IS NOT NULL OR any").select(
        "staff", "youth_score", F.coalesce("youths", F.lit(0)).alias("youths"), "incident_score", F.coalesce("incidents", F.lit(0)).alias("incidents"), "engagement")


def pattern_watch(incidents: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per staff member and month: mean incident score, and for how many months in a row it has been above 0.

    An incident belongs to the month of its earliest row. A month without a score breaks the row.
    """
    months = incidents.groupBy("scm_incident_number").agg(F.trunc(F.min("incident_date"), "month").alias("month"))
    scores = (incident_peer_score(incidents).join(months, "scm_incident_number").groupBy("staff", "month")
              .agg(F.count("*").alias("incidents"), F.avg("score").alias("score")))
    scores = scores.withColumn("score", F.when(F.abs("score") < tolerance, 0.0).otherwise(F.col("score"))).withColumn("high", F.col("score") > 0)
    # Months in a row keep the same distance to their number among the staff member's high months.
    number = F.row_number().over(Window.partitionBy("staff", "high").orderBy("month"))
    run = scores.withColumn("run", F.year("month") * 12 + F.month("month") - number)
    streak = F.row_number().over(Window.partitionBy("staff", "high", "run").orderBy("month"))
    return run.select("staff", "month", "incidents", "score", F.when(F.col("high"), streak).otherwise(0).alias("streak"))
