"""Row-relative operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.ordering import OrderItem, priority_key, sort_columns


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem]) -> DataFrame:
    """One whole row per key, the first under ``order`` (NULLs last).

    ``order`` must end in a unique tie-break for a deterministic answer. The
    choice is an aggregate over a priority struct, so Spark combines
    map-side and a key holding most of the rows costs no single-task sort.
    Rows with NULL keys form their own groups, as in a SQL GROUP BY.
    """
    key, use_max = priority_key(df, order)
    cols = df.columns
    payload = F.struct(*[F.col(c) for c in cols])
    pick = F.max_by if use_max else F.min_by
    agg = df.groupBy(*keys).agg(pick(payload, key).alias("_row"))
    return agg.select(*[F.col("_row." + c).alias(c) for c in cols])


def period_change(df: DataFrame, keys: Sequence[str], period: str, value: str,
                  prior_col: str = "prior_count") -> DataFrame:
    """The value at exactly ``period - 1`` for the same keys (NULL if absent).

    A bare ``lag`` would jump over gaps, so the prior comes from a range
    frame of width one on the period. Meant for rows already aggregated to
    one per key and period: without keys the window is a single partition
    of at most one row per period, which costs far less than the self-join
    alternative (that would plan, and scan, the aggregated input twice).
    """
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    w = w.orderBy(F.col(period)).rangeBetween(-1, -1)
    return df.withColumn(prior_col, F.max(F.col(value)).over(w))


def trailing_average(df: DataFrame, keys: Sequence[str], period: str, value: str,
                     n: int = 12, lo: int | None = None, avg_col: str = "avg_12month_count",
                     sum_col: str | None = None, count_col: str | None = None) -> DataFrame:
    """Mean of ``value`` over periods ``t-(n-1)..t`` that have rows.

    NULL unless the window start ``t-(n-1)`` is at or after ``lo`` (when
    given), i.e. the range must span ``n`` periods. Optionally also returns
    the window's sum and row count so callers can compute exact changes.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(period)).rangeBetween(-(n - 1), 0)
    ok = F.lit(True) if lo is None else (F.col(period) - (n - 1) >= F.lit(lo))
    out = df.withColumn(avg_col, F.when(ok, F.avg(F.col(value)).over(w)))
    if sum_col:
        out = out.withColumn(sum_col, F.when(ok, F.sum(F.col(value)).over(w)))
    if count_col:
        out = out.withColumn(count_col, F.when(ok, F.count(F.col(value)).over(w)))
    return out


def fill_down_up(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem],
                 cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Carry the last known value forward, then fill leading gaps backward."""
    base = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    down = base.rowsBetween(Window.unboundedPreceding, 0)
    # Where nothing earlier is known, the next known value is the first of the whole group.
    up = base.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for c in cols:
        df = df.withColumn(c + suffix, F.coalesce(
            F.col(c), F.last(F.col(c), ignorenulls=True).over(down),
            F.first(F.col(c), ignorenulls=True).over(up)))
    return df


def flag_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem], code: str,
                  always: Sequence[str], conditional: Sequence[str], context: Sequence[str],
                  flag_col: str = "flag", use_next: bool = False) -> DataFrame:
    """Flag a row whose code is unconditional, or conditional with a context
    code on the previous (or, optionally, next) row of the same keys."""
    w = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    c = F.upper(F.trim(F.col(code)))
    neighbour = F.lead(c).over(w) if use_next else F.lag(c).over(w)
    flag = (c.isin(list(always)) | (c.isin(list(conditional)) & neighbour.isin(list(context))))
    return df.withColumn(flag_col, F.when(flag, F.lit(1)).otherwise(F.lit(0)))


def leave_one_out(df: DataFrame, group: Sequence[str], value: str, peer_value: str | None = None,
                  score_col: str = "score") -> DataFrame:
    """``x`` minus the mean of ``p`` over the group's *other* members.

    Computed as ``x - (sum(p) - p) / (count(p) - 1)`` from one aggregate per
    group joined back, so no group is rescanned per row and a hot group is
    combined map-side. Groups with a single member are dropped.
    """
    p = peer_value or value
    totals = df.groupBy(*group).agg(F.sum(F.col(p)).alias("_sp"), F.count(F.col(p)).alias("_np"))
    out = df.join(totals, list(group), "inner").filter(F.col("_np") >= 2)
    own = F.coalesce(F.col(p).cast("double"), F.lit(0.0))
    own_n = F.when(F.col(p).isNotNull(), F.lit(1)).otherwise(F.lit(0))
    others = (F.col("_sp") - own) / (F.col("_np") - own_n)
    return out.withColumn(score_col, F.col(value) - others).drop("_sp", "_np")


def row_number_within(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem],
                      col: str = "rn") -> Column:
    """Helper for callers that genuinely need a per-group position."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_columns(order)))
