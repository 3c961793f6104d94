"""Children in care by month, and what became of missing-child events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.calendar import fiscal_quarter, fiscal_year
from casebook.operators.joins import enrich
from casebook.operators.project import eighteenth_birthday
from casebook.plans.linkage import feed_key, status_rank


def care_census(episodes: DataFrame, months: DataFrame, regions: DataFrame) -> DataFrame:
    """Per month and region: children in care on the last day, entries and exits.

    ``months`` is the fixed time dimension. An episode gets one row for each month that it
    touches, so months and episodes meet by equality. Every month has every region of any episode.
    """
    span = months.agg(F.min("dt_time_first_day_mo").alias("first"), F.max("dt_time_last_day_mo").alias("last")).first()
    where = enrich(episodes, [(regions, "cd_legal_cnty", "cnty_name", ["region"])]).select(
        "region", "id_pp_person", F.col("dt_enter_care").alias("entry"), F.col("dt_exit_care").alias("exit"))
    month = lambda day: F.trunc(day, "month")
    touched = where.where("entry IS NOT NULL AND (exit IS NULL OR exit >= entry)").select("*", F.greatest("entry", F.lit(span["first"])).alias("a"),
        F.least(F.coalesce("exit", F.lit(span["last"])), F.lit(span["last"])).alias("b")).where("a <= b")
    present = touched.select("region", "id_pp_person", "exit", F.explode(F.sequence(month("a"), month("b"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    present = present.where(F.col("exit").isNull() | (F.col("exit") >= F.last_day("month")))
    in_care = present.groupBy("region", "month").agg(F.count_distinct("id_pp_person").alias("in_care"))
    moves = (where.select("region", F.explode(F.array(F.struct(month("entry").alias("month"), F.lit(1).alias("entries"), F.lit(0).alias("exits")),
                                                      F.struct(month("exit").alias("month"), F.lit(0).alias("entries"), F.lit(1).alias("exits")))).alias("m"))
             .groupBy("region", "m.month").agg(F.sum("m.entries").alias("entries"), F.sum("m.exits").alias("exits")))
    all_months = F.array(*[F.struct(F.lit(m["id_time_load"]).cast("long").alias("id_time_load"), F.lit(m["dt_time_last_day_mo"]).alias("month_end"))
                           for m in months.select("id_time_load", "dt_time_last_day_mo").collect()])
    grid = where.select("region").distinct().select("region", F.explode(all_months).alias("m")).select("m.*", "region").withColumn("month", month("month_end"))
    for counted in (in_care, moves):
        counted = counted.withColumnsRenamed({"region": "_region", "month": "_month"})
        grid = grid.join(counted, F.col("region").eqNullSafe(F.col("_region")) & (F.col("month") == F.col("_month")), "left").drop("_region", "_month")
    return grid.select("id_time_load", "month_end", "region", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("in_care", "entries", "exits")])


def missing_child_outcomes(feed: DataFrame, regions: DataFrame) -> DataFrame:
    """Per fiscal quarter and region of a missing-child event: how many are still missing or were located, and when.

    An event is a name, birth date and day of last contact before the 18th birthday. Of its reply rows, the
    one with the highest-ranked status counts first, and each column takes the first known value.
    """
    order = F.struct(status_rank(F.col("sts")), "file_name", "line_no")
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c)
    events = (feed.select(feed_key(F.col("cps_name")).alias("name"), "cps_dob", "last_cont", "sts", "county_name", "locate_dte", "file_name", "line_no")
              .where("name IS NOT NULL AND cps_dob IS NOT NULL AND last_cont IS NOT NULL")
              .where(F.col("last_cont") < eighteenth_birthday(F.col("cps_dob")))
              .groupBy("name", "cps_dob", "last_cont").agg(first("sts"), first("county_name"), first("locate_dte")))
    events = enrich(events, [(regions, "county_name", "cnty_name", ["region"])])
    days = F.date_diff("locate_dte", "last_cont")
    return events.groupBy(fiscal_year(F.col("last_cont")).alias("fiscal_year"), fiscal_quarter(F.col("last_cont")).alias("fiscal_quarter"), "region").agg(
        F.count("*").alias("events"), F.count_if(F.upper(F.trim("sts")) == "ACTV").alias("still_missing"), F.count("locate_dte").alias("located"),
        F.avg(days).alias("mean_days"), F.median(days).alias("median_days"))
