"""Fiscal calendars, reporting periods, month indices and elapsed time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The fiscal year starts on 1 September and is named for the year it ends in.
FISCAL_START_MONTH = 9


def fiscal_year(date: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    return (F.year(date) + F.when(F.month(date) >= start_month, 1).otherwise(0)).cast("int")


def fiscal_quarter(date: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    return (F.floor(F.pmod(F.month(date) - start_month, F.lit(12)) / 3) + 1).cast("int")


def fiscal_bounds(date: Column, start_month: int = FISCAL_START_MONTH) -> dict[str, Column]:
    """Fiscal year, quarter and the first and last day of both (true month ends)."""
    fy = fiscal_year(date, start_month)
    q = fiscal_quarter(date, start_month)
    fy_start = F.make_date(fy - 1, F.lit(start_month), F.lit(1))
    if start_month == 1:
        fy_start = F.make_date(fy, F.lit(1), F.lit(1))
    fy_end = F.date_sub(F.add_months(fy_start, 12), 1)
    q_start = F.add_months(fy_start, (q - 1) * 3)
    q_end = F.last_day(F.add_months(q_start, 2))
    return {"fiscal_year": fy, "fiscal_quarter": q, "fy_start": fy_start, "fy_end": fy_end,
            "q_start": q_start, "q_end": q_end}


def fiscal_calendar(df: DataFrame, date: str, start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """Add fiscal year, quarter and their bounds for a date column."""
    return df.withColumns(fiscal_bounds(F.col(date), start_month))


def reporting_period(run_date: Column, year_end_from: int = 20, year_end_to: int = 30,
                     start_month: int = FISCAL_START_MONTH) -> Column:
    """The label of the period a run on ``run_date`` reports on.

    Between the 20th and 30th of the fiscal year's first month the whole
    fiscal year just ended (``FY2025``); otherwise the last fiscal quarter
    completed before the run date (``FY2025_Q4``).
    """
    b = fiscal_bounds(run_date, start_month)
    prev = F.date_sub(b["q_start"], 1)
    late = ((F.month(run_date) == start_month) & (F.dayofmonth(run_date) >= year_end_from)
            & (F.dayofmonth(run_date) <= year_end_to))
    whole_year = F.format_string("FY%d", fiscal_year(run_date, start_month) - 1)
    quarter = F.format_string("FY%d_Q%d", fiscal_year(prev, start_month), fiscal_quarter(prev, start_month))
    return F.when(late, whole_year).otherwise(quarter)


def period_bounds(label: str, start_month: int = FISCAL_START_MONTH):
    """First and last day of a period label such as ``FY2025`` or ``FY2025_Q4``."""
    import datetime as dt
    fy = int(label[2:6])
    start = dt.date(fy - 1, start_month, 1)
    if "_Q" not in label:
        return start, dt.date(fy, start_month, 1) - dt.timedelta(days=1)
    q = int(label.split("_Q")[1])
    m = start_month + 3 * (q - 1)
    y = fy - 1 + (m - 1) // 12
    m = (m - 1) % 12 + 1
    qs = dt.date(y, m, 1)
    me = m + 3
    ye = y + (me - 1) // 12
    me = (me - 1) % 12 + 1
    return qs, dt.date(ye, me, 1) - dt.timedelta(days=1)


def month_index(date: Column, origin_year: int, origin_month: int, last: int | None = None) -> Column:
    """Consecutive month number, 1 at the origin month; NULL outside 1..last."""
    idx = (F.year(date) * 12 + F.month(date)) - (origin_year * 12 + origin_month) + 1
    ok = idx >= 1
    if last is not None:
        ok = ok & (idx <= last)
    return F.when(ok, idx)


def load_id(date: Column, first_load: int = 217, first_year: int = 2018, first_month: int = 1) -> Column:
    """Monthly load id of a date (one per month, ``first_load`` at the first month)."""
    return ((F.year(date) * 12 + F.month(date)) - (first_year * 12 + first_month) + first_load).cast("long")


def elapsed(start: Column, end: Column, unit: str = "month") -> Column:
    """Whole months between dates, or hours / minutes to two decimals."""
    if unit == "month":
        return F.timestamp_diff("MONTH", start.cast("timestamp"), end.cast("timestamp"))
    secs = F.unix_seconds(end.cast("timestamp")) - F.unix_seconds(start.cast("timestamp"))
    div = 3600.0 if unit == "hour" else 60.0
    return F.round(secs / F.lit(div), 2)
