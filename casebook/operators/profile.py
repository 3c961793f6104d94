"""Profiles behind the exploratory charts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.sources.sinks import materialize


QUARTILES = (0.25, 0.5, 0.75)


def value_counts(df: DataFrame, by: str, value: str) -> DataFrame:
    """``by``, ``value``, ``n`` (rows with it) and ``first`` (its first row's place among the
    group's sorted rows, from 0), with the group's row count ``rows``.

    The distinct values are cut into ranges, whose totals are summed first, so no task
    holds all values of a group. Rows with a NULL group or value are left out.
    """
    counts = df.where(F.col(by).isNotNull() & F.col(value).isNotNull()).groupBy(by, value).agg(F.count("*").alias("n"))
    # Written at once, so that a value stays in the range it was counted in.
    placed = materialize(counts.repartitionByRange(by, value).withColumn("range", F.spark_partition_id()), "value-counts")
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(by, "range").agg(F.sum("n").alias("total"))
    ranges = ranges.select(by, "range", F.sum("total").over(Window.partitionBy(by)).alias("rows"),
                           F.coalesce(F.sum("total").over(earlier(Window.partitionBy(by).orderBy("range"))), F.lit(0)).alias("base"))
    near = F.coalesce(F.sum("n").over(earlier(Window.partitionBy(by, "range").orderBy(value))), F.lit(0))
    return placed.withColumn("near", near).join(ranges, [by, "range"]).select(by, value, "n", (F.col("base") + F.col("near")).alias("first"), "rows")


def quantiles(counts: DataFrame, by: str, value: str, shares: Sequence[float] = QUARTILES) -> DataFrame:
    """``by`` and ``q0``, ``q1``, ...: exact quantiles, interpolated between neighbouring rows, from :func:`value_counts`."""
    aggs, out = [], []
    for i, share in enumerate(shares):
        place = F.lit(share) * (F.col("rows") - 1)
        at = lambda rank: F.max(F.when((rank >= F.col("first")) & (rank < F.col("first") + F.col("n")), F.col(value)))
        aggs += [at(F.floor(place)).alias(f"below{i}"), at(F.ceil(place)).alias(f"above{i}"), F.max(place - F.floor(place)).alias(f"part{i}")]
        out.append(((1 - F.col(f"part{i}")) * F.col(f"below{i}") + F.col(f"part{i}") * F.col(f"above{i}")).alias(f"q{i}"))
    return counts.groupBy(by).agg(*aggs).select(by, *out)


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column type, count, nulls, mean, sample deviation, min, exact
    interpolated quartiles and max."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.count_if(x.isNull()).alias(f"{c}__nulls"),
                 F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__stddev"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    types = dict(df.dtypes)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                     *[F.col(f"{c}__{m}").alias(m) for m in ("count", "nulls", "mean", "stddev", "min", "max")]) for c in cols]
    measures = df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value")
    quartiles = quantiles(value_counts(long, "column_name", "value"), "column_name", "value")
    return measures.join(quartiles, "column_name", "left").select(
        "column_name", "data_type", "count", "nulls", "mean", "stddev", "min", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")


def distribution(df: DataFrame, col: str, lo: float, hi: float, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram over ``[lo, hi]`` (the top edge falls in the last
    bin), every bin present with zeros, per ``by`` group."""
    width = (hi - lo) / bins
    x = F.col(col)
    # Decimal arithmetic puts a value written as 0.3 in the bin starting at 0.3.
    dx = x.cast("decimal(38,18)")
    scale = F.lit(str(bins / (hi - lo))).cast("decimal(38,18)")
    b = F.least(F.floor((dx - F.lit(str(lo)).cast("decimal(38,18)")) * scale), F.lit(bins - 1)).cast("int")
    data = df.filter(x.isNotNull() & (x >= lo) & (x <= hi)).select(*by, b.alias("bin"))
    counts = data.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    groups = df.filter(x.isNotNull()).select(*by).distinct() if by else df.sparkSession.range(1).select()
    grid = groups.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, [*by, "bin"], "left").fillna(0, ["count"])
    return out.select(*by, "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                      (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"), F.col("count").cast("long"))


def density(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian density estimate of each column at ``points`` equal steps from three bandwidths
    below its minimum to three above its maximum (``measure``, ``point`` from 0, ``x``, ``density``).

    The bandwidth is the sample deviation times n^(-1/5). Every value counts at every point; equal
    values are counted first and weighed by their number. NULL and NaN are left out, and a
    column with fewer than two different values gives no rows.
    """
    value = F.col("value")
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "measure", "value")
    counts = long.where(value.isNotNull() & ~F.isnan(value)).groupBy("measure", "value").agg(F.count("*").alias("n"))
    spread = long.where(value.isNotNull() & ~F.isnan(value)).groupBy("measure").agg(
        F.count("*").alias("rows"), F.stddev_samp(value).alias("s"), F.min(value).alias("low"), F.max(value).alias("high")).where("low < high")
    spread = spread.withColumn("h", F.col("s") * F.pow("rows", F.lit(-0.2))).drop("s")
    step = (F.col("high") - F.col("low") + 6 * F.col("h")) / (points - 1)
    placed = (counts.join(F.broadcast(spread), "measure").withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
              .withColumn("x", F.col("low") - 3 * F.col("h") + F.col("point") * step))
    bell = F.exp(-F.pow((F.col("x") - value) / F.col("h"), F.lit(2.0)) / 2) / (F.col("h") * math.sqrt(2 * math.pi))
    return placed.groupBy("measure", "point", "x").agg((F.sum(F.col("n") * bell) / F.max("rows")).alias("density"))


def box_stats(df: DataFrame, by: str, col: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers (the most extreme values inside the
    fences) and the outlier count per class, all from counts of the distinct values."""
    counts = value_counts(df.select(by, F.col(col).cast("double").alias("_x")), by, "_x")
    q = quantiles(counts, by, "_x").withColumn("reach", 1.5 * (F.col("q2") - F.col("q0")))
    low, high = F.col("q0") - F.col("reach"), F.col("q2") + F.col("reach")
    return counts.join(q, by).groupBy(by, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")).agg(
        F.min(F.when(F.col("_x") >= low, F.col("_x"))).alias("lower_whisker"), F.max(F.when(F.col("_x") <= high, F.col("_x"))).alias("upper_whisker"),
        F.sum(F.when((F.col("_x") < low) | (F.col("_x") > high), F.col("n")).otherwise(0)).alias("outliers"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    Uses Spark's numerically stable co-moment aggregates, one aggregate for
    all pairs; NULL with fewer than two rows or a constant column.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            both = xa.isNotNull() & xb.isNotNull()
            tag = f"{i}_{cols.index(b)}"
            aggs += [F.covar_samp(F.when(both, xa), F.when(both, xb)).alias(f"cov_{tag}"),
                     F.var_samp(F.when(both, xa)).alias(f"va_{tag}"),
                     F.var_samp(F.when(both, xb)).alias(f"vb_{tag}")]
            pairs.append((a, b, tag))
    wide = df.agg(*aggs)
    structs = []
    for a, b, tag in pairs:
        den = F.sqrt(F.col(f"va_{tag}") * F.col(f"vb_{tag}"))
        corr = F.when(den > 0, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"cov_{tag}") / den)))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), corr.alias("corr")))
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
