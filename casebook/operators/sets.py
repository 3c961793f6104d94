"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sources(frames: Sequence[DataFrame], distinct: bool = False,
                  tags: Sequence[str] | None = None, tag_col: str = "source") -> DataFrame:
    """Stack tables by column name, optionally deduplicated and labelled."""
    if tags is not None:
        frames = [f.withColumn(tag_col, F.lit(t)) for f, t in zip(frames, tags)]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return out.distinct() if distinct else out


def table_diff(left: DataFrame, right: DataFrame, cols: Sequence[str] | None = None,
               labels: tuple[str, str] = ("left", "right"), side_col: str = "side") -> DataFrame:
    """Labelled symmetric difference ``(A - B) UNION ALL (B - A)`` with set semantics.

    One tagged union and one aggregate over all columns (one shuffle instead
    of two ``EXCEPT``s). Grouping treats NULL as equal to NULL and NaN as
    equal to NaN; repeated rows count once.
    """
    cols = list(cols or left.columns)
    a = left.select(*cols).withColumn("_l", F.lit(1)).withColumn("_r", F.lit(0))
    b = right.select(*cols).withColumn("_l", F.lit(0)).withColumn("_r", F.lit(1))
    g = a.unionByName(b).groupBy(*cols).agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    g = g.filter(F.col("_l") != F.col("_r"))
    side = F.when(F.col("_l") == 1, F.lit(labels[0])).otherwise(F.lit(labels[1]))
    return g.select(side.alias(side_col), *cols)
