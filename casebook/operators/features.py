"""Feature preparation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes NULL on entry, so every aggregate treats it as missing."""
    out = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            out[f.name] = F.when(~F.isnan(F.col(f.name)), F.col(f.name))
    return df.withColumns(out) if out else df


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Means of non-null values (one scalar aggregate, a handful of numbers)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mean(df: DataFrame, cols: Sequence[str], means: Mapping[str, float] | None = None) -> DataFrame:
    """Fill NULL with the column mean (of ``means`` if given, e.g. training means)."""
    means = means if means is not None else column_means(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")) for c in cols})


def category_levels(df: DataFrame, col: Column) -> list[str]:
    """Distinct levels of a categorical expression (a bounded, small list)."""
    return sorted(r[0] for r in df.select(col.alias("_l")).filter(F.col("_l").isNotNull()).distinct().collect())


def one_hot(df: DataFrame, col: str, levels: Sequence[str] | None = None, drop_first: bool = True,
            normalize: bool = True) -> DataFrame:
    """One 0/1 indicator per level, dropping the alphabetically first level.

    Levels are the trimmed, lower-cased values unless ``normalize`` is False.
    """
    value = F.lower(F.trim(F.col(col))) if normalize else F.col(col)
    levels = sorted(levels) if levels is not None else category_levels(df, value)
    keep = levels[1:] if drop_first else levels
    return df.withColumns({lv: F.when(value == lv, F.lit(1)).otherwise(F.lit(0)) for lv in keep})


def moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[x for c in cols for x in (F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                                             F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, cols: Sequence[str], stats=None) -> DataFrame:
    """Z-scores with the population deviation; a constant column gives 0, NULL stays NULL."""
    stats = stats or moments(df, cols)
    out = {}
    for c in cols:
        m, s = stats[c]
        x = F.col(c).cast("double")
        if s is None or s == 0:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def split_side(key: Column, seed: int = 42, test: float = 0.2, buckets: int = 1_000_000) -> Column:
    """Train/test side from a seeded hash of a stable id, independent of partitioning."""
    h = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(buckets))
    return F.when(h < F.lit(int(round(test * buckets))), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, id_col: str, test: float = 0.2, seed: int = 42,
                     side_col: str = "side") -> DataFrame:
    """A seeded split, stable per id and under any partitioning; sizes are approximate."""
    return df.withColumn(side_col, split_side(F.col(id_col), seed, test))


def stratified_folds(df: DataFrame, label: str, id_col: str, k: int = 5, seed: int = 42,
                     fold_col: str = "fold", buckets: int = 1024) -> DataFrame:
    """Folds stratified by label: within each class, rows ordered by a seeded
    hash are dealt to folds in turn, so class shares match across folds.

    The position of a row within its class is computed without putting a
    class in one task: rows are split by the top bits of the hash into
    ``buckets`` ranges, the (class, range) counts -- at most
    ``classes x buckets`` rows -- give each range its starting offset, and
    the row number inside a range is a window over that range only.
    """
    from pyspark.sql import Window
    h = F.xxhash64(F.col(id_col), F.lit(seed))
    shift = 64 - max(1, (buckets - 1).bit_length())
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), shift))
    counts = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(label, "_b").orderBy("_h", id_col)
    pos = keyed.join(F.broadcast(offsets), [label, "_b"], "left").withColumn(
        "_pos", F.col("_off") + F.row_number().over(inner) - 1)
    return pos.withColumn(fold_col, F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_h", "_b", "_off", "_pos")


def pairwise_distances(df: DataFrame, id_col: str, features: Sequence[str],
                       metrics: Sequence[str] = ("euclidean", "manhattan", "correlation", "cosine")) -> DataFrame:
    """Distances for each pair ``a < b`` of entities.

    The pair set is the output itself (quadratic in the entity count), so
    this is meant for dimension-sized inputs such as counties. Vectors are
    arrays and each metric is an array aggregate, evaluated in codegen.
    """
    v = df.select(F.col(id_col).alias("id"), F.array(*[F.col(c).cast("double") for c in features]).alias("v"))
    a, b = v.alias("a"), v.alias("b")
    pairs = a.join(b, F.col("a.id") < F.col("b.id"))
    va, vb = F.col("a.v"), F.col("b.v")
    n = float(len(features))

    def total(arr):
        return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)

    diff = F.zip_with(va, vb, lambda x, y: x - y)
    out = {"euclidean": F.sqrt(total(F.transform(diff, lambda d: d * d))),
           "manhattan": total(F.transform(diff, lambda d: F.abs(d)))}
    ma, mb = total(va) / n, total(vb) / n
    ca, cb = F.transform(va, lambda x: x - ma), F.transform(vb, lambda x: x - mb)
    cov = total(F.zip_with(ca, cb, lambda x, y: x * y))
    ssa, ssb = total(F.transform(ca, lambda x: x * x)), total(F.transform(cb, lambda x: x * x))
    out["correlation"] = F.when((ssa > 0) & (ssb > 0), F.lit(1.0) - cov / F.sqrt(ssa * ssb))
    dot = total(F.zip_with(va, vb, lambda x, y: x * y))
    na, nb = total(F.transform(va, lambda x: x * x)), total(F.transform(vb, lambda x: x * x))
    out["cosine"] = F.when((na > 0) & (nb > 0), F.lit(1.0) - dot / F.sqrt(na * nb))
    return pairs.select(F.col("a.id").alias(f"{id_col}_a"), F.col("b.id").alias(f"{id_col}_b"),
                        *[out[m].alias(m) for m in metrics])
