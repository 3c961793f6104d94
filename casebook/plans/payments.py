"""Monthly payments as a report that people read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.plans.validation import LOAD


def dollars(amount: Column) -> Column:
    """``$1,234.50``, with a minus sign before the dollar sign."""
    return F.concat(F.when(amount < 0, "-").otherwise(""), F.lit("$"), F.format_number(F.abs(amount), 2))


def county_payments(snapshots: DataFrame, load: int) -> DataFrame:
    """Placements, payments, mean payment and share of all payments per county, as display text.

    Amounts count in whole cents, missing ones as 0, and a missing county as UNKNOWN. All sums and
    quotients are exact decimals, rounded half away from zero.
    """
    rows = snapshots.where(F.col(LOAD) == load).select("snap_id", "cd_county", "amt_payment").dropDuplicates(["snap_id"])
    county = F.upper(F.trim("cd_county"))
    amount = F.round(F.coalesce(F.nanvl("amt_payment", F.lit(None).cast("double")), F.lit(0.0)).cast("decimal(24,10)"), 2)
    counties = rows.groupBy(F.when(county != "", county).otherwise("UNKNOWN").alias("county")).agg(
        F.count("*").alias("n"), F.sum(amount).cast("decimal(20,2)").alias("total"))
    everywhere = counties.agg(F.sum("total").cast("decimal(20,2)").alias("everywhere"))
    # One row, so the join adds no pairs.
    counties = counties.join(F.broadcast(everywhere))
    share = F.when(F.col("everywhere") == 0, F.lit(0).cast("decimal(20,1)")).otherwise(
        F.round(F.try_divide(100 * F.col("total"), F.col("everywhere")), 1).cast("decimal(20,1)"))
    mean = F.round(F.col("total") / F.col("n").cast("decimal(12,0)"), 2)
    return counties.select("county", F.format_number("n", 0).alias("placements"), dollars(F.col("total")).alias("payments"),
                           dollars(mean).alias("mean_payment"), F.concat(share.cast("string"), F.lit("%")).alias("share"))
