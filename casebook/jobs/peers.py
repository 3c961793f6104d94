"""Jobs grouping counties with their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import models as M
from casebook.operators.features import pairwise_distances
from casebook.plans import peers as P
from casebook.sources.tables import read_table

#: Load the peer features describe (December 2025).
CURRENT_LOAD = 312


def _z(spark, data_dir, load):
    feats = P.county_features(read_table(spark, data_dir, "care_snapshots"), load)
    return P.standardized_features(feats).cache()


def county_peer_features(spark: SparkSession, data_dir: str, cur: int = CURRENT_LOAD) -> DataFrame:
    """One feature row per county for the current load."""
    f = P.county_features(read_table(spark, data_dir, "care_snapshots"), cur)
    return f.select("county", F.col("placements").cast("long"), F.col("persons").cast("long"),
                    "mean_payment", "open_share")


def county_pairwise_distances(spark: SparkSession, data_dir: str, cur: int = CURRENT_LOAD) -> DataFrame:
    """Euclidean, Manhattan, correlation and cosine distances between county pairs."""
    z = _z(spark, data_dir, cur).fillna(0.0, P.PEER_FEATURES)
    d = pairwise_distances(z, "county", P.PEER_FEATURES)
    return d.select(F.col("county_a"), F.col("county_b"), "euclidean", "manhattan", "correlation", "cosine")


def cluster_peers(spark: SparkSession, data_dir: str, cur: int = CURRENT_LOAD, restarts: int = 25) -> DataFrame:
    """K-means peer groups for k = 2..5 (best of 25 seeded starts): each county's
    label with its unscaled features, and its cluster's centre, size and inertia."""
    z = _z(spark, data_dir, cur).fillna(0.0, P.PEER_FEATURES)
    raw = P.county_features(read_table(spark, data_dir, "care_snapshots"), cur)
    labels, centres = M.cluster_peers(z, "county", P.PEER_FEATURES, (2, 3, 4, 5), restarts, 123)
    out = labels.join(centres, ["k", "cluster"], "left").join(
        raw.select("county", *[F.col(c).alias(f"raw_{c}") for c in P.PEER_FEATURES]), "county", "left")
    return out.select("k", "county", "cluster", "size", "inertia", "centre",
                      *[F.col(f"raw_{c}").alias(c) for c in P.PEER_FEATURES])


def elbow_curve(spark: SparkSession, data_dir: str, cur: int = CURRENT_LOAD, restarts: int = 25) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10."""
    z = _z(spark, data_dir, cur).fillna(0.0, P.PEER_FEATURES)
    return M.elbow_curve(z, "county", P.PEER_FEATURES, 10, restarts)


def silhouette_curve(spark: SparkSession, data_dir: str, cur: int = CURRENT_LOAD, restarts: int = 25) -> DataFrame:
    """Mean Euclidean silhouette for k = 2..10 (singletons score 0)."""
    z = _z(spark, data_dir, cur).fillna(0.0, P.PEER_FEATURES)
    n = z.count()
    ks = [k for k in range(2, 11) if k < n]
    labels, _ = M.cluster_peers(z, "county", P.PEER_FEATURES, ks, restarts, 123, keep=P.PEER_FEATURES)
    return M.silhouette(labels, "county", P.PEER_FEATURES, by=["k"]).select(
        F.col("k").cast("int"), "silhouette")


def pca_projection(spark: SparkSession, data_dir: str, cur: int = CURRENT_LOAD) -> DataFrame:
    """Counties on the first two principal components, with explained-variance ratios."""
    z = _z(spark, data_dir, cur).fillna(0.0, P.PEER_FEATURES)
    proj, ratios = M.pca_project(z, "county", P.PEER_FEATURES, 2)
    return proj.select("county", "pc1", "pc2", F.lit(ratios[0]).cast("double").alias("ratio1"),
                       F.lit(ratios[1]).cast("double").alias("ratio2"))
