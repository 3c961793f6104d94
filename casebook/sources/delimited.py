"""Delimited feeds: split, trim, type, and set bad lines aside."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    dtype: str = "string"          # string, date, int, long, double
    fmt: str | None = None         # date pattern


def clean_field(col: Column) -> Column:
    """Trim, strip one pair of surrounding double quotes, and make empty NULL."""
    t = F.trim(col)
    t = F.regexp_replace(t, r'^"(.*)"$', "$1")
    return F.when(t == "", F.lit(None)).otherwise(t)


def typed(col: Column, f: Field) -> Column:
    """Cast a cleaned text field; impossible values become NULL."""
    if f.dtype == "date":
        return F.try_to_date(col, f.fmt or "yyyy-MM-dd")
    if f.dtype == "string":
        return col
    return col.try_cast(f.dtype)


def parse_delimited(lines: DataFrame, line_col: str, fields: Sequence[Field], sep: str = ":",
                    min_fields: int | None = None, trailing_sep: bool = True,
                    keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split text lines into typed fields; returns (good, rejected).

    A separator ending the line closes the last field, so the single empty
    piece after it is dropped. Lines with ``min_fields``..``len(fields)``
    fields are good (missing trailing fields are NULL); other lines go to
    the rejected output with a reason. Both outputs come from one pass:
    the split array is computed once and the outputs are filters of it.
    """
    n = len(fields)
    min_fields = n if min_fields is None else min_fields
    line = F.col(line_col)
    parts = F.split(line, sep, -1)
    if trailing_sep:
        parts = F.when(line.endswith(sep), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    base = lines.select(*keep, line.alias("_line"), parts.alias("_parts"))
    size = F.size(F.col("_parts"))
    ok = (size >= min_fields) & (size <= n)
    good = base.filter(ok).select(
        *keep, *[typed(clean_field(F.try_element_at(F.col("_parts"), F.lit(i + 1))), f).alias(f.name)
                 for i, f in enumerate(fields)])
    reason = (F.when(size < min_fields, F.format_string("too few fields: %d", size))
              .otherwise(F.format_string("too many fields: %d", size)))
    rejected = base.filter(~ok).select(*keep, F.col("_line").alias("line"), reason.alias("reason"))
    return good, rejected


def read_delimited(spark: SparkSession, path: str, fields: Sequence[Field], sep: str = ":",
                   min_fields: int | None = None, header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Delimited feeds over files: one row per line with its file and 1-based line number.

    Files are read whole (``wholetext``) so line numbers are exact and a
    file is never split across tasks; feeds are file drops of modest size.
    """
    raw = (spark.read.text(path, wholetext=True)
           .select(F.col("_metadata.file_path").alias("file_name"), F.col("value")))
    lines = raw.select("file_name", F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n"))
                       .alias("pos", "line"))
    lines = lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
    if header:
        lines = lines.filter(F.col("line_no") > 1)
    return parse_delimited(lines, "line", fields, sep, min_fields, keep=["file_name", "line_no"])


def within_budget(rejected: int, read: int, max_errors: int | None = None,
                  max_share: float | None = None) -> bool:
    """Whether the rejects of a load stay inside its error budget."""
    if max_errors is not None and rejected > max_errors:
        return False
    if max_share is not None and read and rejected / read > max_share:
        return False
    return True
