"""Fixed-width files: reading and writing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Slice:
    """A field at 1-based inclusive positions ``start..end``."""
    name: str
    start: int
    end: int
    dtype: str = "string"        # string, int, long, double, date
    fmt: str | None = None       # date pattern


def null_tokens(col: Column, tokens: Sequence[str] = ("NA",)) -> Column:
    t = F.trim(col)
    return F.when((t == "") | t.isin(list(tokens)), F.lit(None)).otherwise(t)


def slice_field(line: Column, s: Slice, tokens: Sequence[str] = ("NA",)) -> Column:
    """Cut one field, trim it, map blanks and tokens to NULL and cast leniently."""
    raw = null_tokens(F.substring(line, s.start, s.end - s.start + 1), tokens)
    if s.dtype == "date":
        return F.try_to_date(raw, s.fmt or "MM/dd/yyyy")
    if s.dtype == "string":
        return raw
    return raw.try_cast(s.dtype)


def parse_fixed_width(lines: DataFrame, line_col: str, layout: Sequence[Slice],
                      keep: Sequence[str] = (), tokens: Sequence[str] = ("NA",)) -> DataFrame:
    """Slice 1-based inclusive positions (gaps allowed) into typed columns."""
    line = F.col(line_col)
    return lines.select(*keep, *[slice_field(line, s, tokens).alias(s.name) for s in layout])


def read_fixed_width(spark: SparkSession, path: str, layout: Sequence[Slice]) -> DataFrame:
    """Fixed-width parsing over text files."""
    return parse_fixed_width(spark.read.text(path), "value", layout)


def fixed_width_line(fields: Sequence[tuple[Column, int]]) -> Column:
    """Concatenate (value, width) pairs, each cut and right-padded to its width."""
    return F.concat(*[F.rpad(F.coalesce(v.cast("string"), F.lit("")), w, " ") for v, w in fields])


def write_fixed_width(df: DataFrame, fields: Sequence[tuple[Column, int]], path: str,
                      distinct: bool = True) -> str:
    """Headerless fixed-width text, one line per (distinct) row.

    ``rpad`` both pads and cuts, so every line has the exact record width.
    """
    out = df.select(fixed_width_line(fields).alias("value"))
    if distinct:
        out = out.distinct()
    out.write.mode("errorifexists").text(path)
    return path
