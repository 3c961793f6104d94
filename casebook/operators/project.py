"""Projections, filters and predicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, rename: Mapping[str, str] | None = None,
            keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            constants: Mapping[str, object] | None = None) -> DataFrame:
    """Rename, reorder and drop columns, ignoring absent ones; add constants."""
    present = set(df.columns)
    if rename:
        df = df.withColumnsRenamed({k: v for k, v in rename.items() if k in present})
    df = df.drop(*[c for c in drop if c in df.columns])
    if keep is not None:
        df = df.select(*[c for c in keep if c in df.columns])
    if constants:
        df = df.withColumns({k: F.lit(v) for k, v in constants.items()})
    return df


def blank(col: Column) -> Column:
    """True when a value is NULL or holds no non-space character (tabs included)."""
    return col.isNull() | ~col.cast("string").rlike(r"\S")


def drop_incomplete(df: DataFrame, cols: Sequence[str], how: str = "any") -> DataFrame:
    """Drop rows where any (or all) of the columns are NULL or white space."""
    flags = [blank(F.col(c)) for c in cols]
    if how == "any":
        bad = flags[0]
        for f in flags[1:]:
            bad = bad | f
    else:
        bad = flags[0]
        for f in flags[1:]:
            bad = bad & f
    return df.filter(~bad)


def eighteenth_birthday(dob: Column, years: int = 18) -> Column:
    """The date of the ``years``-th birthday; a 29 February birth has its
    birthday on 1 March in non-leap years (``add_months`` alone gives 28 February)."""
    leap_day = (F.month(dob) == 2) & (F.dayofmonth(dob) == 29)
    plain = F.add_months(dob, 12 * years)
    shifted = F.when(leap_day & (F.dayofmonth(plain) == 28), F.date_add(plain, 1)).otherwise(plain)
    return shifted


def filter_under_age(df: DataFrame, dob: str, at: str, years: int = 18) -> DataFrame:
    """Keep rows dated strictly before the person's ``years``-th birthday.

    Rows with a NULL birth date or event date are kept.
    """
    b = F.col(dob)
    keep = b.isNull() | F.col(at).isNull() | (F.col(at) < eighteenth_birthday(b, years))
    return df.filter(keep)


def filter_open_in_period(df: DataFrame, opened: str, closed: str, start, end,
                          episode_start: str | None = None, episode_end: str | None = None,
                          event: str | None = None) -> DataFrame:
    """Rows open at some time within ``start..end`` (inclusive).

    Opened by ``end`` and either opened from ``start``, never closed, or
    closed from ``start``. Optionally the event date must lie inside the
    episode (a NULL episode end is open). A NULL opening date never passes.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    o, c = F.col(opened), F.col(closed)
    cond = o.isNotNull() & (o <= e) & ((o >= s) | c.isNull() | (c >= s))
    if event and episode_start:
        ev = F.col(event)
        inside = (F.col(episode_start) <= ev)
        if episode_end:
            inside = inside & (F.col(episode_end).isNull() | (ev <= F.col(episode_end)))
        cond = cond & inside
    return df.filter(cond)


_OPS = {"<": "__lt__", "<=": "__le__", ">": "__gt__", ">=": "__ge__", "=": "__eq__", "!=": "__ne__"}


def date_compare(left: Column, op: str, right: Column) -> Column:
    """Compare two values at day grain; NULL never passes."""
    lhs, rhs = F.to_date(left), F.to_date(right)
    return F.coalesce(getattr(lhs, _OPS[op])(rhs), F.lit(False))


def filter_dates(df: DataFrame, left: str, op: str, right, fmt: str | None = None) -> DataFrame:
    """Keep rows where ``left op right`` at day grain (NULL or unparseable never passes).

    ``right`` is a column name or a literal date string; ``fmt`` parses
    string columns leniently first.
    """
    def parse(c):
        if fmt:
            return F.try_to_date(c.cast("string"), fmt)
        return c
    lhs = parse(F.col(left))
    rhs = parse(F.col(right)) if right in df.columns else F.lit(right).cast("date")
    return df.filter(date_compare(lhs, op, rhs))


def coerce_with_defaults(df: DataFrame, spec: Mapping[str, tuple[str, object]],
                         min_year: int | None = None) -> DataFrame:
    """Replace NULL, empty or unconvertible values with a default per column.

    ``spec`` maps a column to ``(type, default)``. Dates before ``min_year``
    (such as year 0021 from a two-digit entry) also take the default.
    """
    out = {}
    for c, (dtype, default) in spec.items():
        raw = F.nullif(F.trim(F.col(c).cast("string")), F.lit(""))
        if dtype == "date":
            val = F.coalesce(F.try_to_date(raw, "yyyy-MM-dd"), F.try_to_date(raw, "M/d/yyyy"))
            if min_year is not None:
                val = F.when(F.year(val) >= min_year, val)
        else:
            val = raw.try_cast(dtype)
        out[c] = F.coalesce(val, F.lit(default).cast(dtype))
    return df.withColumns(out)


def like_any(col: Column, patterns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in patterns:
        cond = cond | col.like(p)
    return cond


def filter_patterns(df: DataFrame, col: str, include: Sequence[str] = ("%",),
                    exclude: Sequence[str] = (), case_insensitive: bool = True) -> DataFrame:
    """Keep rows matching any include pattern and no exclude pattern (SQL LIKE)."""
    c = F.upper(F.col(col)) if case_insensitive else F.col(col)
    inc = [p.upper() for p in include] if case_insensitive else list(include)
    exc = [p.upper() for p in exclude] if case_insensitive else list(exclude)
    cond = like_any(c, inc)
    if exc:
        cond = cond & ~like_any(c, exc)
    return df.filter(F.coalesce(cond, F.lit(False)))


#: Marker for :func:`recode`: unmapped values keep their own value.
KEEP = object()


def recode(df: DataFrame, col: str, mapping: Mapping[str, object], default=KEEP,
           out: str | None = None) -> DataFrame:
    """Map codes through a literal lookup.

    Unmapped values keep their value (``default=KEEP``), take a constant, or
    become NULL (``default=None``). A NULL code is unmapped. The lookup is a
    literal map in the plan, so it runs inside generated code.
    """
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    hit = F.try_element_at(lookup, F.col(col))
    if default is KEEP:
        value = F.coalesce(hit, F.col(col))
    elif default is None:
        value = hit
    else:
        value = F.coalesce(hit, F.lit(default))
    return df.withColumn(out or col, value)


def flag_codes(df: DataFrame, col: str, code_sets: Mapping[str, Sequence]) -> DataFrame:
    """One 0/1 column per named code set: 1 when the code is in the set; NULL gives 0."""
    return df.withColumns({name: F.when(F.col(col).isin(list(codes)), F.lit(1)).otherwise(F.lit(0))
                           for name, codes in code_sets.items()})


def format_report_columns(df: DataFrame, styles: Mapping[str, str | tuple]) -> DataFrame:
    """Render columns as report text by style.

    Styles: ``("text", width)`` keeps leading zeros by left-padding with
    zeros to ``width``; ``"percent"`` appends a percent sign to the value
    with two decimals, without scaling; ``"decimal"`` two decimals, no
    grouping; ``"thousands"`` whole number with thousands separators;
    ``"currency"`` a dollar sign and two decimals with separators. NULL
    stays NULL.
    """
    out = {}
    for c, style in styles.items():
        x = F.col(c)
        kind, arg = (style if isinstance(style, tuple) else (style, None))
        if kind == "text":
            s = x.cast("string")
            out[c] = F.when(F.char_length(s) < arg, F.lpad(s, arg, "0")).otherwise(s) if arg else s
        elif kind == "percent":
            out[c] = F.concat(F.format_string("%.2f", x.cast("double")), F.lit("%"))
        elif kind == "decimal":
            out[c] = F.format_string("%.2f", x.cast("double"))
        elif kind == "thousands":
            out[c] = F.format_number(x.cast("double"), 0)
        elif kind == "currency":
            neg = x.cast("double") < 0
            body = F.concat(F.lit("$"), F.format_number(F.abs(x.cast("double")), 2))
            out[c] = F.when(neg, F.concat(F.lit("-"), body)).otherwise(body)
        else:
            raise ValueError(f"unknown style {kind!r} for column {c}")
        out[c] = F.when(x.isNotNull(), out[c])
    return df.withColumns(out)
