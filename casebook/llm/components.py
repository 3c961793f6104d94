"""Connected components of a link table, found by passing the smallest id along."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import checkpoint_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage with files that outlive a lost executor. Later steps read only the
    columns they need.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links`` (``a``, ``b``).

    Each round an id takes the smallest component among its neighbours', then that component's own
    component, so chains shorten by half a round. Both steps are joins and partial aggregates on
    one row per id or link; no group is gathered anywhere.
    """
    links = links.select("a", "b").where("a <> b")
    both = keep(links.union(links.select("b", "a")).distinct(), "links")
    found = keep(both.groupBy("a").agg(F.min("b").alias("b"))
                 .select(F.col("a").alias("id"), F.least("a", "b").alias("component")), "components")
    while True:
        near = (both.join(found.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        nearer = found.join(near, "id").select("id", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = found.select(F.col("id").alias("component"), F.col("component").alias("next"))
        step = keep(nearer.join(jump, "component", "left")
                    .select("id", "before", F.least("component", "next").alias("component")), "components")
        found = step.select("id", "component")
        if step.where("component <> before").isEmpty():
            return found
