"""County peer comparison: feature rows, distances, clusters and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.features import moments, standardize

PEER_FEATURES = ["placements", "persons", "mean_payment", "open_share"]


def county_features(snapshots: DataFrame, load: int) -> DataFrame:
    """One numeric row per county at one load: placements, distinct persons,
    mean payment (NaN and NULL ignored) and share of open placements."""
    s = snapshots.filter(F.col("id_time_load") == F.lit(load))
    s = s.withColumn("county", F.upper(F.trim(F.col("cd_county")))).filter(F.col("county").isNotNull())
    pay = F.when(~F.isnan(F.col("amt_payment")), F.col("amt_payment"))
    return s.groupBy("county").agg(
        F.count(F.lit(1)).alias("placements"), F.count_distinct("id_pp_person").alias("persons"),
        F.avg(pay).alias("mean_payment"),
        F.avg(F.col("dt_exit").isNull().cast("double")).alias("open_share"))


def standardized_features(features: DataFrame) -> DataFrame:
    """Population z-scores of the peer features (constant columns give 0)."""
    return standardize(features, PEER_FEATURES, moments(features, PEER_FEATURES))
