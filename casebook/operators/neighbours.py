"""Exact k-nearest-neighbour imputation without comparing all pairs.

Distance between two rows uses only the columns both have:
``sqrt(n / m * sum of squared differences)`` over the ``m`` shared columns
(``n`` = number of columns). In each shared column two rows within distance
``R`` differ by at most ``R * sqrt(m / n)``, so with grid cells twice as wide a
row finds every donor within ``R`` in two cells per shared column. The search
runs in rounds of growing radius.

Donors that agree in every column they share with a recipient are equally far from
it. Of those that also have the same columns, only the ``k + 1`` lowest ids can
count, so the others are dropped before any pairing. A value that most rows hold
therefore costs no more than a rare one.

1. each donor is placed in one cell per recipient pattern (the set of
   columns a recipient has); each recipient probes its cells for every set
   it can share with a donor; the probe is an equi-join on (pattern, shared
   set, cell), never a cross join;
2. pairs farther than ``R`` are dropped; all donors within ``R`` are then
   known exactly, so a missing value with at least ``k`` such donors is
   resolved from its ``k`` nearest (ties by lower id);
3. the rest go to the next round with a larger radius. Each pattern has its
   own radii, as rows lie far closer in some columns than in others: the first
   is where a few times ``k`` donors are expected if rows spread evenly; the
   last spans every column's range, so whatever donors exist are found.

Each round's resolved fills are written to the checkpoint folder, cutting
the lineage. Only the sets of columns that rows have (at most ``2^n``) and a
few figures per column reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.session import checkpoint_dir

#: Cell index of a column a shared set does not contain (equi-joins never match NULL).
_NO_CELL = -(2 ** 62)


def _bit(i) -> F.Column:
    """``1 << i`` for a column-valued ``i``."""
    return F.pow(F.lit(2.0), i).cast("long")


def search_radii(spans: Sequence[float], rows: int, k: int, r_max: float, rounds: int, growth: float,
                 values: Sequence[int] | None = None) -> list[float]:
    """Radii of the search rounds: the first is where about ``k`` donors are expected
    if rows spread evenly over the value box, each further one where ``growth ** 2``
    times as many are, and the last covers everything.

    A column narrower than the radius does not limit the donors, so each
    column counts with its own span. ``values`` has the number of different values
    per column: below their spacing a larger radius finds no more donors.
    Any sequence ending at ``r_max`` gives the same, exact answer.
    """
    def share(radius, span, count):
        return min(1.0, (1 + 2 * (radius * (count - 1) // span)) / count if count else 2 * radius / span)

    def radius_for(donors):
        lo, hi = 0.0, r_max
        for _ in range(60):
            mid = (lo + hi) / 2
            found = rows * math.prod(share(mid, s, c) for s, c in zip(spans, values or [0] * len(spans)) if s > 0)
            lo, hi = (lo, mid) if found >= donors else (mid, hi)
        return max(hi, r_max * 1e-7)

    radii = []
    while k < rows and len(radii) < rounds - 1:
        r = radius_for(k)
        if r >= r_max:
            break
        if r not in radii:
            radii.append(r)
        k *= growth ** 2
    return radii + [r_max]


def knn_fill(df: DataFrame, id_col: str, cols: Sequence[str], k: int = 5, rounds: int = 16,
             growth: float = 4.0) -> DataFrame:
    """Fill each NULL (or NaN) in ``cols`` with the mean of that column over the
    ``k`` nearest rows that have it; present values are kept.

    A value with fewer than ``k`` donors takes the mean of those it has, and
    one with none the column mean. Returns ``id_col`` and ``cols`` as doubles.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = list(cols)
    n = len(cols)
    xs = [f"_x{i}" for i in range(n)]
    present = [F.col(x).isNotNull() for x in xs]
    base = df.select(F.col(id_col).alias("_id"), *[
        F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(x) for c, x in zip(cols, xs)])
    base = base.withColumn("_m", reduce(lambda a, b: a + b,
                                        [F.when(p, F.lit(1 << i)).otherwise(F.lit(0)) for i, p in enumerate(present)]))
    base = base.checkpoint()

    stats = base.agg(*[F.avg(x).alias(f"mean{i}") for i, x in enumerate(xs)],
                     *[(F.max(x) - F.min(x)).alias(f"span{i}") for i, x in enumerate(xs)],
                     *[F.approx_count_distinct(x).alias(f"values{i}") for i, x in enumerate(xs)],
                     F.count(F.lit(1)).alias("rows")).first()
    means = [stats[f"mean{i}"] for i in range(n)]
    spans = [stats[f"span{i}"] or 0.0 for i in range(n)]
    full = 2 ** n - 1
    r_max = math.sqrt(n) * max(spans) * 1.001 + 1e-9
    masks = [r[0] for r in base.select("_m").distinct().collect()]
    radii = {}
    for p in masks:
        if 0 < p < full:
            own = [i for i in range(n) if p >> i & 1]
            scale = math.sqrt(n / len(own))
            radii[p] = [r * scale for r in search_radii(
                [spans[i] for i in own], stats["rows"], 3 * k, r_max / scale, rounds, growth,
                [stats[f"values{i}"] for i in own])][:-1] + [r_max]

    dist_sq = reduce(lambda a, b: a + b, [
        F.when(F.col(f"r.{x}").isNotNull() & F.col(f"d.{x}").isNotNull(),
               F.pow(F.col(f"r.{x}") - F.col(f"d.{x}"), 2)).otherwise(F.lit(0.0)) for x in xs])
    shared_n = F.bit_count(F.col("r._m").bitwiseAND(F.col("d._m")))
    distance = F.sqrt(dist_sq * F.lit(float(n)) / shared_n)

    # Recipients: rows missing something; ``_u`` holds the columns still to fill.
    pending = base.filter(F.col("_m").isin([*radii])).withColumn("_u", F.lit(full) - F.col("_m"))
    # One row for each recipient pattern and donor that has a column it lacks and one it has (``_s``).
    donors = (base.withColumn("_p", F.explode(F.array(*[F.lit(p) for p in radii]).cast("array<int>")))
              .withColumn("_s", F.col("_p").bitwiseAND(F.col("_m")))
              .filter((F.col("_s") > 0) & (F.col("_s") < F.col("_m"))))
    sets = F.array(*[F.lit(s) for s in sorted({p & m for p in radii for m in masks if 0 < p & m < m})]).cast("array<int>")

    def in_set(i):
        return F.col("_s").bitwiseAND(F.lit(1 << i)) > 0

    shared = [F.when(in_set(i), F.col(x)) for i, x in enumerate(xs)]
    alike = F.row_number().over(Window.partitionBy("_p", "_m", *shared).orderBy("_id"))
    donors = donors.withColumn("_n", alike).filter(F.col("_n") <= k + 1).drop("_n").checkpoint()
    filled = []
    for step in range(max(map(len, radii.values()), default=0)):
        patterns = [r[0] for r in pending.select("_m").distinct().collect()]
        if not patterns:
            break
        now = {p: radii[p][min(step, len(radii[p]) - 1)] for p in patterns}

        def radius(pattern, now=now):
            return F.element_at(F.create_map(*[F.lit(v) for item in now.items() for v in item]), F.col(pattern))

        # A little wider than twice the reach, so that rounding never moves a donor out of the two cells.
        width = F.lit(2.002) * radius("_p") * F.sqrt(F.bit_count(F.col("_s")) / F.lit(float(n)))

        # Donor side: one cell per recipient pattern, over the columns it shares with that pattern.
        d = donors.filter(F.col("_p").isin(patterns)).withColumn("_w", width).select("*", *[
            F.when(in_set(i), F.floor(F.col(x) / F.col("_w")).cast("long")).otherwise(F.lit(_NO_CELL)).alias(f"_c{i}")
            for i, x in enumerate(xs)])
        # Recipient side: probe the two cells in reach per column, for every shared set it can have.
        r = (pending.withColumn("_p", F.col("_m"))
             .withColumn("_s", F.explode(F.filter(sets, lambda s: s.bitwiseAND(F.col("_m")) == s))).withColumn("_w", width))
        for i, x in enumerate(xs):
            low = F.floor(F.col(x) / F.col("_w") - 0.5).cast("long")
            r = r.withColumn(f"_c{i}", F.explode(F.when(in_set(i), F.array(low, low + 1)).otherwise(F.array(F.lit(_NO_CELL)))))
        keys = ["_p", "_s"] + [f"_c{i}" for i in range(n)]
        pairs = (r.alias("r").join(d.alias("d"), keys)
                 .filter(F.col("r._id") != F.col("d._id"))
                 .select(F.col("r._id").alias("_id"), F.col("r._u").alias("_u"), F.col("d._id").alias("_did"),
                         F.col("d._m").alias("_dm"), *[F.col(f"d.{x}").alias(f"_v{i}") for i, x in enumerate(xs)],
                         distance.alias("_d"), radius("r._m").alias("_r"))
                 .filter(F.col("_d") <= F.col("_r")))
        # One task per (recipient, missing column), its donors being the pairs that have the column.
        tasks = (pairs.withColumn("_col", F.explode(F.filter(F.sequence(F.lit(0), F.lit(n - 1)),
                                                              lambda i: _bit(i).bitwiseAND(F.col("_u")) > 0)))
                 .filter(_bit(F.col("_col")).bitwiseAND(F.col("_dm")) > 0)
                 .withColumn("_val", F.element_at(F.array(*[F.col(f"_v{i}") for i in range(n)]), F.col("_col") + 1)))
        nearest = tasks.withColumn("_rank", F.row_number().over(
            Window.partitionBy("_id", "_col").orderBy("_d", "_did"))).filter(F.col("_rank") <= k)
        fills = nearest.groupBy("_id", "_col").agg(F.avg("_val").alias("_fill"), F.count(F.lit(1)).alias("_found"),
                                                   F.max("_r").alias("_r"))
        fills = fills.filter((F.col("_found") >= k) | (F.col("_r") >= r_max)).select("_id", "_col", "_fill").checkpoint()
        filled.append(fills)
        done = fills.groupBy("_id").agg(F.sum(_bit(F.col("_col"))).alias("_done"))
        pending = (pending.filter(radius("_m") < r_max).join(done, "_id", "left")
                   .withColumn("_u", F.col("_u") - F.coalesce(F.col("_done"), F.lit(0)))
                   .drop("_done").filter(F.col("_u") > 0).checkpoint())

    if filled:
        all_fills = reduce(lambda a, b: a.unionByName(b), filled)
        wide = all_fills.groupBy("_id").agg(*[F.max(F.when(F.col("_col") == i, F.col("_fill"))).alias(f"_f{i}")
                                              for i in range(n)])
        out = base.join(wide, "_id", "left")
    else:
        out = base.select("*", *[F.lit(None).cast("double").alias(f"_f{i}") for i in range(n)])
    return out.select(F.col("_id").alias(id_col), *[
        F.coalesce(F.col(x), F.col(f"_f{i}"), F.lit(means[i]).cast("double")).alias(c)
        for i, (c, x) in enumerate(zip(cols, xs))])
