"""The store of validation results: what remains after reruns, and how checks developed from run to run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.grading import ERROR, PASS, WARNING

CHECK = ("owner", "table_name", "validation_type")


def _clean(name: str) -> Column:
    return F.upper(F.trim(F.col(name)))


def latest_runs(results: DataFrame, clear_day: dt.date | None = None) -> DataFrame:
    """The stored results without those that a later run of the same day repeated.

    Of a day and check, only the rows of the run with the latest ``run_date`` stay, ties going to the
    highest ``run_id``. A check that the later run did not cover keeps its earlier results. With
    ``clear_day`` no result of that day stays. Doing this again changes nothing.
    """
    day = F.to_date("run_date")
    if clear_day is not None:
        results = results.where(day != F.lit(clear_day))
    keys = {"_day": day, **{f"_{c}": _clean(c) for c in CHECK}}
    marked = results.select("*", *[k.alias(n) for n, k in keys.items()])
    latest = marked.groupBy(*keys).agg(F.max(F.struct("run_date", "run_id"))["run_id"].alias("run_id"))
    return marked.join(latest, [*keys, "run_id"], "left_semi").select(*results.columns)


def run_history(results: DataFrame) -> DataFrame:
    """One row per check and run with results for it: counts, worst status, and the change since the run before."""
    levels = {PASS: 1, WARNING: 2, ERROR: 3}
    status = _clean("status")
    name = lambda level: F.coalesce(*[F.when(level == n, F.lit(s)) for s, n in levels.items()])
    dates = results.groupBy("run_id").agg(F.min("run_date").alias("run_date"))
    runs = (results.groupBy(*[_clean(c).alias(c) for c in CHECK], "run_id")
            .agg(F.count("*").alias("results"), F.count_if(status == WARNING).alias("warnings"), F.count_if(status == ERROR).alias("errors"),
                 F.max(F.coalesce(*[F.when(status == s, n) for s, n in levels.items()])).alias("level"))
            .join(dates, "run_id"))
    order = Window.partitionBy(*CHECK).orderBy("run_date", "run_id")
    runs = runs.withColumn("before", F.lag("level").over(order)).withColumn("previous_run_id", F.lag("run_id").over(order))
    change = F.when(F.col("level") > F.col("before"), "WORSE").when(F.col("level") < F.col("before"), "BETTER").when(F.col("level") == F.col("before"), "SAME")
    return runs.select(*CHECK, "run_id", "run_date", "results", "warnings", "errors", name(F.col("level")).alias("status"),
                       "previous_run_id", name(F.col("before")).alias("previous_status"), change.alias("change"))
