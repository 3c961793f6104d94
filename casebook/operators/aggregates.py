"""Aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.ordering import OrderItem, priority_key


def frequency(df: DataFrame, keys: Sequence[str], distinct_of: str | None = None,
              count_col: str = "rows", distinct_col: str = "distinct") -> DataFrame:
    """Rows per key, optionally with the distinct count of an entity column."""
    aggs = [F.count(F.lit(1)).alias(count_col)]
    if distinct_of:
        aggs.append(F.count_distinct(F.col(distinct_of)).alias(distinct_col))
    return df.groupBy(*keys).agg(*aggs)


def crosstab(df: DataFrame, row: str, col: str, values: Sequence, prefix: str = "") -> DataFrame:
    """Two-way counts with zeros. ``values`` lists the column levels, so
    the pivot needs no extra job to discover them."""
    out = df.groupBy(row).pivot(col, list(values)).count()
    renamed = [F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(f"{prefix}{v}") for v in values]
    return out.select(F.col(row), *renamed)


def filter_groups(df: DataFrame, keys: Sequence[str], min_count: int | None = None,
                  max_count: int | None = None, distinct: str | None = None) -> DataFrame:
    """Keep rows whose group has between min and max rows (or distinct values)."""
    measure = F.count_distinct(F.col(distinct)) if distinct else F.count(F.lit(1))
    g = df.groupBy(*keys).agg(measure.alias("_n"))
    if min_count is not None:
        g = g.filter(F.col("_n") >= min_count)
    if max_count is not None:
        g = g.filter(F.col("_n") <= max_count)
    g = g.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    return df.join(g, same, "left_semi")


def merge_survivors(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem],
                    columns: Sequence[str] | None = None, drop_null_keys: bool = True) -> DataFrame:
    """Collapse each group to the first non-null value of every column.

    Values may come from different rows: for each column the winner is the
    best-priority row *where that column is non-null*. Each column is a
    ``min_by``/``max_by`` over a priority struct, all in one aggregate.
    """
    if drop_null_keys:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    key, use_max = priority_key(df, order)
    pick = F.max_by if use_max else F.min_by
    cols = [c for c in (columns or df.columns) if c not in keys]
    df = df.withColumn("_prio", key)
    aggs = [pick(F.col(c), F.when(F.col(c).isNotNull(), F.col("_prio"))).alias(c) for c in cols]
    return df.groupBy(*keys).agg(*aggs)


def rate_by_dimensions(df: DataFrame, outcome, dims: Sequence[str],
                       measure: str | None = None, count_col: str = "rows",
                       rate_col: str = "rate") -> DataFrame:
    """Share of rows meeting ``outcome`` (and mean of ``measure``) by each dimension.

    Each row is emitted once per dimension as (dimension, value) and one
    aggregate computes every dimension's breakdown in a single shuffle.
    Only rows with a non-null outcome are counted.
    """
    outcome_col = F.expr(outcome) if isinstance(outcome, str) else outcome
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]))
    base = df.select(outcome_col.alias("_o"),
                     *([F.col(measure).alias("_m")] if measure else []), pairs.alias("_p"))
    base = base.filter(F.col("_o").isNotNull())
    aggs = [F.count(F.lit(1)).alias(count_col),
            F.avg(F.col("_o").cast("int").cast("double")).alias(rate_col)]
    if measure:
        aggs.append(F.avg(F.col("_m")).alias("mean_" + measure))
    return (base.groupBy(F.col("_p.dimension").alias("dimension"), F.col("_p.value").alias("value"))
            .agg(*aggs))
