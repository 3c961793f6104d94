"""Validation of periodic warehouse loads.

Every check aggregates its table once per load (partial aggregation on the
executors), so what reaches windows, grids and grading is one row per load
(or per load and group / column) -- bounded by the number of monthly loads
and the configured columns, never by the data volume. Load ranges are
literals, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DoubleType, FloatType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)

from casebook.functions.grading import (ERROR, HIGH, LOW, MEDIUM, PASS, WARNING,
                                        grade, larger_change, pct_change,
                                        pct_change_vs_mean, rank_status,
                                        severity_of, status_rank)
from casebook.operators.windows import period_change, trailing_average

LOAD = "id_time_load"

#: The shared long schema every check's results are stored in.
RESULT_SCHEMA = StructType([
    StructField("result_id", LongType()),
    StructField("run_date", TimestampNTZType()),
    StructField("owner", StringType()),
    StructField("table_name", StringType()),
    StructField("validation_type", StringType()),
    StructField("time_load", LongType()),
    StructField("column_name", StringType()),
    StructField("group_by_value", StringType()),
    StructField("count_value", LongType()),
    StructField("prior_count", LongType()),
    StructField("pct_change", DoubleType()),
    StructField("status", StringType()),
    StructField("message", StringType()),
    StructField("email_address", StringType()),
    StructField("severity", StringType()),
    StructField("compare_table", StringType()),
    StructField("compare_count", LongType()),
    StructField("match_status", StringType()),
    StructField("avg_12month_count", DoubleType()),
    StructField("pct_change_12month", DoubleType()),
])


def load_bounds(df: DataFrame, load_col: str = LOAD) -> tuple[int | None, int | None]:
    """Lowest and highest load of a table (one scalar aggregate)."""
    row = df.agg(F.min(load_col).alias("lo"), F.max(load_col).alias("hi")).first()
    return row["lo"], row["hi"]


def _in_range(df: DataFrame, lo: int, hi: int, load_col: str) -> DataFrame:
    return df.filter((F.col(load_col) >= F.lit(lo)) & (F.col(load_col) <= F.lit(hi)))


def _load_grid(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    return spark.range(lo, hi + 1).select(F.col("id").alias("time_load"))


def _graded(df: DataFrame, threshold) -> DataFrame:
    df = df.withColumn("pct_change", pct_change("count_value", "prior_count"))
    status, severity = grade("pct_change", None if threshold is None else F.lit(threshold))
    return df.withColumn("status", status).withColumn("severity", severity)


def check_row_counts(df: DataFrame, lo: int, hi: int, threshold: float | None = 10.0,
                     dense: bool = True, load_col: str = LOAD) -> DataFrame:
    """Rows per load in ``lo..hi`` with the prior load's count, change and grade.

    Dense mode reports empty loads as 0; sparse mode omits them. The first
    load of the range has no prior even if earlier data exists.
    """
    counts = (_in_range(df.select(load_col), lo, hi, load_col).groupBy(load_col)
              .agg(F.count(F.lit(1)).alias("count_value"))
              .withColumnRenamed(load_col, "time_load"))
    return grade_load_counts(counts, lo, hi, threshold, dense)


def grade_load_counts(counts: DataFrame, lo: int, hi: int, threshold: float | None, dense: bool = True) -> DataFrame:
    """Grade counts per load (``time_load``, ``count_value``) against the previous load."""
    if dense:
        counts = (_load_grid(counts.sparkSession, lo, hi).join(counts, "time_load", "left")
                  .fillna(0, ["count_value"]))
    out = period_change(counts, [], "time_load", "count_value")
    return _graded(out, threshold).select(
        "time_load", "count_value", "prior_count", "pct_change", "status", "severity")


def group_value(cols: Sequence[str]) -> Column:
    """The text form of a group key: the raw value, or values joined by '|'."""
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def check_grouped_counts(df: DataFrame, lo: int, hi: int, group_by: Sequence[Column | str],
                         threshold: float | None = 10.0, load_col: str = LOAD) -> DataFrame:
    """Row counts per group value (each group against its own previous load).

    Every group seen anywhere in the range gets a row for every load in the
    range (0 where absent); a NULL group value is one group. Grouping by a
    derived column such as ``to_date(dt_load_process)`` gives the
    per-processing-day variant.
    """
    gcols = [F.col(g) if isinstance(g, str) else g for g in group_by]
    names = [f"_g{i}" for i in range(len(gcols))]
    base = _in_range(df, lo, hi, load_col).select(
        F.col(load_col).alias("time_load"), *[c.alias(n) for c, n in zip(gcols, names)])
    counts = base.groupBy("time_load", *names).agg(F.count(F.lit(1)).alias("count_value"))
    return grade_group_counts(counts, names, lo, hi, threshold)


def grade_group_counts(counts: DataFrame, names: Sequence[str], lo: int, hi: int, threshold: float | None) -> DataFrame:
    """Grade counts per load and group (columns ``names``), each group against its own previous load."""
    grid = (counts.select(*names).distinct()
            .withColumn("time_load", F.explode(F.sequence(F.lit(lo).cast("long"), F.lit(hi).cast("long")))))
    g, c = grid.alias("g"), counts.alias("c")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"g.{n}").eqNullSafe(F.col(f"c.{n}")) for n in names]
                  + [F.col("g.time_load") == F.col("c.time_load")])
    joined = g.join(c, cond, "left").select(
        F.col("g.time_load").alias("time_load"), *[F.col(f"g.{n}").alias(n) for n in names],
        F.coalesce(F.col("c.count_value"), F.lit(0)).alias("count_value"))
    out = period_change(joined, names, "time_load", "count_value")
    out = out.withColumn("group_by_value", group_value(names))
    return _graded(out, threshold).select(
        "time_load", "group_by_value", "count_value", "prior_count", "pct_change", "status", "severity")


def count_processing_days(df: DataFrame, lo: int, hi: int, processed: str, load_col: str = LOAD) -> DataFrame:
    """Rows per load and processing day.

    A day belongs to one load and has no counterpart in the next, so days
    are counted and not graded against another load.
    """
    return (_in_range(df, lo, hi, load_col)
            .groupBy(F.col(load_col).alias("time_load"), F.to_date(F.col(processed)).cast("string").alias("group_by_value"))
            .agg(F.count(F.lit(1)).alias("count_value"))
            .withColumn("status", F.lit(PASS)))


def countable_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Columns a column-count check covers: all but excluded and large-object ones."""
    skip = {c.lower() for c in exclude}
    return [f.name for f in df.schema.fields
            if f.name.lower() not in skip and not isinstance(f.dataType, BinaryType)]


def non_null(df: DataFrame, name: str) -> Column:
    """A value counts when it is not NULL (and, for floating columns, not NaN)."""
    col = F.col(name)
    cond = col.isNotNull()
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        cond = cond & ~F.isnan(col)
    return cond


def check_column_counts(df: DataFrame, lo: int, hi: int,
                        exclude: Sequence[str] = (LOAD, "dt_load_process"),
                        threshold: float | None = 10.0, load_col: str = LOAD,
                        window: int = 12) -> DataFrame:
    """Non-null count per column and load, against the prior load and the
    trailing ``window``-load mean; graded on the larger absolute change.

    All columns are counted in one aggregate over one pruned scan, then
    unpivoted, so the table is read once however many columns it has.
    """
    cols = countable_columns(df, list(exclude) + [load_col])
    aggs = [F.count(F.when(non_null(df, c), F.lit(1))).alias(c) for c in cols]
    wide = _in_range(df, lo, hi, load_col).groupBy(F.col(load_col).alias("time_load")).agg(*aggs)
    return grade_column_counts(wide.unpivot(["time_load"], cols, "column_name", "count_value"), lo, threshold, window)


def grade_column_counts(counts: DataFrame, lo: int, threshold: float | None, window: int = 12) -> DataFrame:
    """Grade counts per column and load against the previous load and the trailing mean."""
    out = period_change(counts, ["column_name"], "time_load", "count_value")
    out = trailing_average(out, ["column_name"], "time_load", "count_value", n=window, lo=lo,
                           avg_col="avg_12month_count", sum_col="_sum", count_col="_n")
    out = out.withColumn("pct_change", pct_change("count_value", "prior_count"))
    out = out.withColumn("pct_change_12month", pct_change_vs_mean("count_value", "_sum", "_n"))
    status, severity = grade(larger_change("pct_change", "pct_change_12month"),
                             None if threshold is None else F.lit(threshold))
    return out.withColumn("status", status).withColumn("severity", severity).select(
        "column_name", "time_load", F.col("count_value").cast("long").alias("count_value"),
        F.col("prior_count").cast("long").alias("prior_count"), "pct_change",
        F.col("avg_12month_count").cast("double").alias("avg_12month_count"),
        "pct_change_12month", "status", "severity")


def check_distinct_counts(df: DataFrame, lo: int, hi: int, expr: Column | str,
                          threshold: float | None = 10.0, condition: Column | str | None = None,
                          load_col: str = LOAD) -> DataFrame:
    """Exact distinct count of a column or expression per load, graded on change.

    ``condition`` keeps only matching rows (equivalent to a ``CASE WHEN``
    expression that yields NULL otherwise). The distinct aggregate is
    planned as a partial aggregate on (load, value), so a value held by a
    third of the rows is collapsed before the shuffle.
    """
    e = F.expr(expr) if isinstance(expr, str) else expr
    base = _in_range(df, lo, hi, load_col)
    if condition is not None:
        base = base.filter(F.expr(condition) if isinstance(condition, str) else condition)
    counts = (base.groupBy(F.col(load_col).alias("time_load"))
              .agg(F.count_distinct(e).alias("count_value")))
    return grade_load_counts(counts, lo, hi, threshold)


def _counts_by_load(df: DataFrame, lo, hi, where, group_by, load_col, name) -> DataFrame:
    base = df if lo is None else _in_range(df, lo, hi, load_col)
    if where is not None:
        base = base.filter(F.expr(where) if isinstance(where, str) else where)
    keys = [F.col(load_col).alias("time_load")] if load_col in df.columns else [F.lit(None).cast("long").alias("time_load")]
    keys += [F.col(g).alias(g) for g in (group_by or [])]
    return base.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def compare_counts(df: DataFrame, other: DataFrame, lo: int, hi: int, where: str | None = None,
                   group_by: Sequence[str] | None = None, load_col: str = LOAD) -> DataFrame:
    """Row counts of two tables per load (and group) under the same filter.

    Equal counts (0 = 0 included) are MATCH/PASS, anything else NO_MATCH/ERROR.
    Both sides are aggregated before they are compared.
    """
    group_by = list(group_by or [])
    a = _counts_by_load(df, lo, hi, where, group_by, load_col, "count_value")
    b = _counts_by_load(other, lo, hi, where, group_by, load_col, "compare_count")
    return match_counts(a, b, group_by, lo, hi)


def match_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str], lo: int, hi: int) -> DataFrame:
    """Compare ``count_value`` of one table with ``compare_count`` of another, per load and group."""
    group_by = list(group_by)
    if group_by:
        # Every group of either table in every load, so that a load empty on both sides is reported too.
        grid = (a.select(*group_by).unionByName(b.select(*group_by)).distinct()
                .withColumn("time_load", F.explode(F.sequence(F.lit(lo).cast("long"), F.lit(hi).cast("long")))))
        cond_cols = ["time_load"] + group_by
        def on(x, y):
            return reduce(lambda p, q: p & q, [F.col(f"{x}.{c}").eqNullSafe(F.col(f"{y}.{c}")) for c in cond_cols])
        out = (grid.alias("g").join(a.alias("a"), on("g", "a"), "left")
               .select(*[F.col(f"g.{c}").alias(c) for c in cond_cols], F.col("a.count_value")))
        out = (out.alias("o").join(b.alias("b"), on("o", "b"), "left")
               .select(*[F.col(f"o.{c}").alias(c) for c in cond_cols], F.col("o.count_value"),
                       F.col("b.compare_count")))
        out = out.withColumn("group_by_value", group_value(group_by))
    else:
        grid = _load_grid(a.sparkSession, lo, hi)
        out = grid.join(a, "time_load", "left").join(b, "time_load", "left")
        out = out.withColumn("group_by_value", F.lit(None).cast("string"))
    out = out.fillna(0, ["count_value", "compare_count"])
    match = F.col("count_value") == F.col("compare_count")
    return out.select(
        "time_load", "group_by_value", "count_value", "compare_count",
        F.when(match, F.lit("MATCH")).otherwise(F.lit("NO_MATCH")).alias("match_status"),
        F.when(match, F.lit(PASS)).otherwise(F.lit(ERROR)).alias("status"))


def compare_archive(df: DataFrame, archive: DataFrame, lo: int, hi: int, current: int | None = None,
                    history: bool = False, yearly_exempt: bool = False,
                    load_col: str = LOAD) -> DataFrame:
    """Each load of a table against its archive twin.

    Equal and positive is PASS/LOW. An empty live load is ERROR/HIGH (not
    for history tables). Any other difference is WARNING/MEDIUM at the
    current load or a yearly load (divisible by 12, unless exempt), and
    produces no row otherwise.
    """
    current = hi if current is None else current
    n = _counts_by_load(df, lo, hi, None, [], load_col, "count_value")
    a = _counts_by_load(archive, lo, hi, None, [], load_col, "compare_count")
    out = (_load_grid(df.sparkSession, lo, hi).join(n, "time_load", "left").join(a, "time_load", "left")
           .fillna(0, ["count_value", "compare_count"]))
    eq_pos = (F.col("count_value") == F.col("compare_count")) & (F.col("count_value") > 0)
    empty = (F.col("count_value") == 0) & F.lit(not history)
    notable = (F.col("time_load") == F.lit(current))
    if not yearly_exempt:
        notable = notable | (F.pmod(F.col("time_load"), F.lit(12)) == 0)
    status = (F.when(eq_pos, F.lit(PASS)).when(empty, F.lit(ERROR))
              .when(notable, F.lit(WARNING)))
    out = out.withColumn("status", status).filter(F.col("status").isNotNull())
    return out.select("time_load", "count_value", "compare_count", "status",
                      severity_of("status").alias("severity"))


def check_violations(df: DataFrame, predicate: Column | str, lo: int, hi: int,
                     load_col: str = LOAD) -> DataFrame:
    """Per-load form of an assertion: rows breaking a rule, 0 is PASS/LOW, more ERROR/HIGH."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    counts = (_in_range(df, lo, hi, load_col).filter(F.coalesce(pred, F.lit(False)))
              .groupBy(F.col(load_col).alias("time_load")).agg(F.count(F.lit(1)).alias("count_value")))
    out = (_load_grid(df.sparkSession, lo, hi).join(counts, "time_load", "left")
           .fillna(0, ["count_value"]))
    status = F.when(F.col("count_value") == 0, F.lit(PASS)).otherwise(F.lit(ERROR))
    return out.select("time_load", "count_value", status.alias("status"),
                      severity_of(status).alias("severity"))


def check_assertion(spark: SparkSession, query: str, load: int | None = None) -> DataFrame:
    """A query that must return no rows; reports its row count.

    A query that fails to analyse or run is ERROR with count 0 and the
    failure as the message.
    """
    try:
        n = spark.sql(query).count()
        status = PASS if n == 0 else ERROR
        msg = "no violations" if n == 0 else f"{n} rows violate the assertion"
    except Exception as exc:  # the rule's SQL is external input
        n, status, msg = 0, ERROR, f"assertion failed to run: {str(exc).splitlines()[0][:300]}"
    return spark.createDataFrame(
        [(load, n, status, msg)], "time_load long, count_value long, status string, message string"
    ).withColumn("severity", severity_of("status"))


def _load_counts(tables: Mapping[str, DataFrame], loads: Sequence[int], load_col: str = LOAD) -> DataFrame:
    """Row counts of several tables at a few loads, zeros included."""
    spark = next(iter(tables.values())).sparkSession
    frames = []
    for name, df in tables.items():
        c = (df.filter(F.col(load_col).isin(list(loads))).groupBy(F.col(load_col).alias("time_load"))
             .agg(F.count(F.lit(1)).alias("count_value")))
        grid = spark.createDataFrame([(int(x),) for x in loads], "time_load long")
        frames.append(grid.join(c, "time_load", "left").fillna(0, ["count_value"])
                      .withColumn("table_name", F.lit(name.lower())))
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_volume_consistency(tables: Mapping[str, DataFrame], current: int,
                             tolerance: float = 0.10, load_col: str = LOAD) -> DataFrame:
    """PASS when each of the last three loads changed by at most ``tolerance``
    times the previous count, else ERROR; one row per table.

    The comparison runs in exact decimal arithmetic.
    """
    counts = _load_counts(tables, [current - 2, current - 1, current], load_col)
    pivot = counts.groupBy("table_name").agg(
        *[F.max(F.when(F.col("time_load") == F.lit(current - k), F.col("count_value"))).alias(f"n{3 - k}")
          for k in (2, 1, 0)])
    t = F.lit(str(tolerance)).cast("decimal(20,10)")
    ok = ((F.abs(F.col("n2") - F.col("n1")).cast("decimal(38,10)") <= t * F.col("n1").cast("decimal(28,0)"))
          & (F.abs(F.col("n3") - F.col("n2")).cast("decimal(38,10)") <= t * F.col("n2").cast("decimal(28,0)")))
    return pivot.select("table_name", F.when(ok, F.lit(PASS)).otherwise(F.lit(ERROR)).alias("status"),
                        "n1", "n2", "n3")


def check_current_load(tables: Mapping[str, DataFrame], current: int, load_col: str = LOAD) -> DataFrame:
    """Each table must have rows in the current load."""
    counts = _load_counts(tables, [current], load_col)
    return counts.select("table_name", "count_value",
                         F.when(F.col("count_value") > 0, F.lit(PASS)).otherwise(F.lit(ERROR)).alias("status"))


def compare_load_history(fact: DataFrame, summary: DataFrame, since: int,
                         load_col: str = LOAD) -> DataFrame:
    """One ERROR row per load (from ``since``) whose fact count differs
    from the summary's, or a single PASS row with a NULL load.

    Loads found only in the summary are not reported. The PASS row is a
    filtered one-row aggregate, so the result stays lazy.
    """
    f = (fact.filter(F.col(load_col) >= F.lit(since)).groupBy(F.col(load_col).alias("time_load"))
         .agg(F.count(F.lit(1)).alias("count_value")))
    s = (summary.filter(F.col(load_col) >= F.lit(since)).groupBy(F.col(load_col).alias("time_load"))
         .agg(F.count(F.lit(1)).alias("compare_count")))
    bad = (f.join(s, "time_load", "left")
           .filter(F.col("compare_count").isNull() | (F.col("compare_count") != F.col("count_value")))
           .select("time_load", "count_value", "compare_count", F.lit(ERROR).alias("status")))
    ok = (bad.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 0)
          .select(F.lit(None).cast("long").alias("time_load"), F.lit(None).cast("long").alias("count_value"),
                  F.lit(None).cast("long").alias("compare_count"), F.lit(PASS).alias("status")))
    return bad.unionByName(ok)


def checkpoint_loads(time_loads: DataFrame, current: int, lookback: int = 14) -> list[int]:
    """Anchor (the load divisible by 12 in the calendar year of ``current - lookback``),
    every 12th load after it while below ``current``, then ``current``.

    Reads only the small, fixed time dimension.
    """
    row = (time_loads.filter(F.col(LOAD) == F.lit(current - lookback))
           .select("nbr_time_calendar_year").first())
    if row is None:
        return [current]
    year = row[0]
    anchor_row = (time_loads.filter((F.col("nbr_time_calendar_year") == F.lit(year))
                                    & (F.pmod(F.col(LOAD), F.lit(12)) == 0))
                  .agg(F.min(LOAD)).first())
    anchor = anchor_row[0]
    if anchor is None:
        return [current]
    loads = list(range(anchor, current, 12)) + [current]
    return loads


def history_checkpoints(tables: Mapping[str, DataFrame], time_loads: DataFrame, current: int,
                        load_col: str = LOAD) -> DataFrame:
    """Ungraded counts of each table at the yearly checkpoints and the current load."""
    loads = checkpoint_loads(time_loads, current)
    return _load_counts(tables, loads, load_col).select("table_name", "time_load", "count_value")


# --- results, summaries, matrix -------------------------------------------------------------

def to_results(df: DataFrame, run_date, owner: str | None, table_name: str | Column, validation_type: str | Column,
               email: str | None = None, message: Column | None = None,
               compare_table: str | None = None, config_id: int | None = None) -> DataFrame:
    """Project a check's output onto the shared result schema."""
    cols = set(df.columns)
    table_name, validation_type = (x if isinstance(x, Column) else F.lit(x) for x in (table_name, validation_type))

    def opt(name, dtype):
        return F.col(name).cast(dtype) if name in cols else F.lit(None).cast(dtype)

    default_msg = F.concat_ws(" ", validation_type, F.lit("on"), table_name,
                              F.lit("load"), F.coalesce(opt("time_load", "string"), F.lit("-")),
                              F.lit("count"), F.coalesce(opt("count_value", "string"), F.lit("-")),
                              F.lit("change"), F.coalesce(opt("pct_change", "string"), F.lit("-")))
    msg = message if message is not None else (F.coalesce(F.col("message"), default_msg) if "message" in cols else default_msg)
    status = opt("status", "string")
    out = df.select(
        F.lit(run_date).cast("timestamp_ntz").alias("run_date"),
        F.lit(owner).cast("string").alias("owner"),
        table_name.alias("table_name"),
        validation_type.alias("validation_type"),
        opt("time_load", "long").alias("time_load"),
        opt("column_name", "string").alias("column_name"),
        opt("group_by_value", "string").alias("group_by_value"),
        opt("count_value", "long").alias("count_value"),
        opt("prior_count", "long").alias("prior_count"),
        opt("pct_change", "double").alias("pct_change"),
        status.alias("status"),
        msg.alias("message"),
        F.lit(email).cast("string").alias("email_address"),
        F.coalesce(opt("severity", "string"), severity_of(status)).alias("severity"),
        F.lit(compare_table).cast("string").alias("compare_table"),
        opt("compare_count", "long").alias("compare_count"),
        opt("match_status", "string").alias("match_status"),
        opt("avg_12month_count", "double").alias("avg_12month_count"),
        opt("pct_change_12month", "double").alias("pct_change_12month"),
    )
    rid = F.xxhash64(F.lit(config_id), F.col("run_date"), F.col("table_name"), F.col("validation_type"),
                     F.col("time_load"), F.col("column_name"), F.col("group_by_value"))
    return out.withColumn("result_id", rid).select(*[f.name for f in RESULT_SCHEMA.fields])


def error_result(spark: SparkSession, run_date, owner, table_name, validation_type, email,
                 message: str) -> DataFrame:
    """A single ERROR result for a rule that could not run (missing table or column)."""
    df = spark.createDataFrame([(message,)], "message string").withColumn("status", F.lit(ERROR))
    return to_results(df, run_date, owner, table_name, validation_type, email)


def summarize_results(results: DataFrame, by: Sequence[str] = ("overall", "validation_type", "severity",
                                                               "table_name", "email_address", "run_day")) -> DataFrame:
    """Total, pass, warning, error and distinct-table counts, overall and by
    each requested dimension, in one aggregate (rows are emitted once per dimension)."""
    dims = []
    for d in by:
        if d == "overall":
            val = F.lit("ALL")
        elif d == "run_day":
            val = F.to_date(F.col("run_date")).cast("string")
        else:
            val = F.col(d).cast("string")
        dims.append(F.struct(F.lit(d).alias("dimension"), val.alias("value")))
    base = results.select("status", "table_name", F.explode(F.array(*dims)).alias("_d"))
    return (base.groupBy(F.col("_d.dimension").alias("dimension"), F.col("_d.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("status") == PASS).alias("pass_count"),
                 F.count_if(F.col("status") == WARNING).alias("warning_count"),
                 F.count_if(F.col("status") == ERROR).alias("error_count"),
                 F.count_distinct("table_name").alias("tables")))


def column_count_matrix(results: DataFrame, loads: Sequence[int], table_name: str | None = None) -> DataFrame:
    """Column x load matrix of the newest column-count results.

    Each cell takes the newest result (by run date, then result id); the row
    carries the latest load's change and status and an overall status ranked
    ERROR > WARNING > PASS across its loads.
    """
    r = results.filter(F.col("validation_type") == "COLUMN_COUNT").filter(F.col("time_load").isin(list(loads)))
    if table_name:
        r = r.filter(F.lower(F.col("table_name")) == table_name.lower())
    newest = (r.groupBy("table_name", "column_name", "time_load")
              .agg(F.max_by(F.struct("count_value", "pct_change", "pct_change_12month", "status"),
                            F.struct("run_date", "result_id")).alias("_v")))
    latest = max(loads)
    cells = [F.max(F.when(F.col("time_load") == F.lit(x), F.col("_v.count_value"))).alias(f"load_{x}")
             for x in sorted(loads)]
    return (newest.groupBy("table_name", "column_name").agg(
        *cells,
        F.max(F.when(F.col("time_load") == F.lit(latest), F.col("_v.pct_change"))).alias("latest_pct_change"),
        F.max(F.when(F.col("time_load") == F.lit(latest), F.col("_v.pct_change_12month"))).alias("latest_pct_change_12month"),
        F.max(F.when(F.col("time_load") == F.lit(latest), F.col("_v.status"))).alias("latest_status"),
        rank_status(F.max(status_rank(F.col("_v.status")))).alias("row_status")))
