"""All counts that a table's validation rules need, from one scan of the table.

Rules count rows, groups, columns or distinct values of the same table. Each distinct way of
grouping becomes one grouping set of a single aggregate. Values to be counted distinctly are grouping
columns of their own, and a second, small aggregate counts how many there are. What remains has one row
per load and group, and is written once for all rules to read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.plans.validation import LOAD, countable_columns, non_null
from casebook.sources.sinks import materialize


@dataclass(frozen=True)
class Count:
    """One count per load: of rows, by group, of distinct values, or of the non-null values of all columns."""

    keys: tuple[str, ...] = ()   # SQL expressions to group by
    distinct: str | None = None  # SQL expression whose distinct values are counted
    where: str | None = None     # only rows that meet this condition
    columns: bool = False


class TableCounts:
    """The written counts of one table."""

    def __init__(self, rows: DataFrame, sets: dict[tuple, int], keys: list[str], distincts: list[str], wheres: list[str], columns: list[str]):
        self._rows, self._sets, self._keys = rows, sets, keys
        self._distincts, self._wheres, self._columns = distincts, wheres, columns

    def of(self, count: Count, lo: int, hi: int, name: str = "count_value") -> DataFrame:
        """``time_load``, the keys as text (``_g0``, ``_g1``, ...) and the count under ``name``."""
        rows = self._rows.where((F.col("grouping") == self._sets[_grouping(count)]) & F.col("time_load").between(lo, hi))
        if count.columns:
            values = {f"c{i}": column for i, column in enumerate(self._columns)}
            return rows.select("time_load", *[F.col(c).alias(name) for c, name in values.items()]).unpivot(
                ["time_load"], list(values.values()), "column_name", name)
        value = (f"d{self._distincts.index(count.distinct)}" if count.distinct else
                 f"w{self._wheres.index(count.where)}" if count.where else "n")
        out = rows.select("time_load", *[F.col(f"k{self._keys.index(k)}").alias(f"_g{i}") for i, k in enumerate(count.keys)], F.col(value).alias(name))
        # A group without a matching row is no group of the filtered table.
        return out.where(F.col(name) > 0) if count.where else out


def _grouping(count: Count) -> tuple:
    return tuple(sorted(set(count.keys))), count.distinct


def count_table(df: DataFrame, counts: Sequence[tuple[Count, int, int]], exclude: Sequence[str] = (LOAD, "dt_load_process")) -> TableCounts:
    """Measure all ``counts`` (each with its range of loads) in one scan and write the result.

    Only the loads of some range are read. The result is written to the shared scratch folder, so the
    table is scanned once however many rules read from it.
    """
    unique = lambda values: sorted({v for v in values if v})
    keys = unique(k for c, _, _ in counts for k in c.keys)
    distincts, wheres = unique(c.distinct for c, _, _ in counts), unique(c.where for c, _, _ in counts)
    columns = countable_columns(df, exclude) if any(c.columns for c, _, _ in counts) else []
    ranges = sorted({(lo, hi) for _, lo, hi in counts})
    in_range = F.lit(False)
    for lo, hi in ranges:
        in_range = in_range | F.col(LOAD).between(lo, hi)
    rows = df.where(F.col(LOAD).between(min(lo for lo, _ in ranges), max(hi for _, hi in ranges))).where(in_range).select(
        F.col(LOAD).cast("long").alias("time_load"), *[F.expr(k).cast("string").alias(f"k{i}") for i, k in enumerate(keys)],
        *[F.expr(d).alias(f"d{i}") for i, d in enumerate(distincts)], *[F.expr(w).alias(f"w{i}") for i, w in enumerate(wheres)],
        *[non_null(df, c).alias(f"c{i}") for i, c in enumerate(columns)])
    groupings = sorted({_grouping(c) for c, _, _ in counts}, key=str)
    by = ["time_load", *[f"k{i}" for i in range(len(keys))], *[f"d{i}" for i in range(len(distincts))]]
    sets = [["time_load", *[f"k{keys.index(k)}" for k in own], *([f"d{distincts.index(d)}"] if d else [])] for own, d in groupings]
    tallies = [f"w{i}" for i in range(len(wheres))] + [f"c{i}" for i in range(len(columns))]
    found = rows.groupingSets(sets, *by).agg(F.grouping_id().alias("grouping"), F.count("*").alias("n"),
                                             *[F.count_if(F.col(t)).alias(t) for t in tallies])
    totals = found.groupBy("grouping", *by[:len(keys) + 1]).agg(
        F.sum("n").alias("n"), *[F.count(f"d{i}").alias(f"d{i}") for i in range(len(distincts))], *[F.sum(t).alias(t) for t in tallies])
    # The grouping id has a bit for every column that a set leaves out, the first column's being the highest.
    number = lambda own: sum(1 << (len(by) - 1 - i) for i, column in enumerate(by) if column not in own)
    return TableCounts(materialize(totals, "rule-counts"), {g: number(s) for g, s in zip(groupings, sets, strict=True)},
                       keys, distincts, wheres, columns)
