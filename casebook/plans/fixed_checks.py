"""The fixed checks that open every full validation run, whatever the rules say."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.grading import ERROR, severity_of
from casebook.plans import validation as V
from casebook.sources.sinks import materialize

#: Load ids count months; this one is December 2025.
DECEMBER_2025 = 312
#: Loads looked back to: a year and a month in November, when the yearly base load is renewed, else two.
YEARLY_LOOKBACK, LOOKBACK = 13, 2


def current_load(run_date: dt.date) -> int:
    """The load that a run validates: that of the month before the run's."""
    return DECEMBER_2025 + 12 * (run_date.year - 2025) + run_date.month - 13


def month_after(load: int) -> dt.date:
    """A run date whose current load is ``load``."""
    months = load - DECEMBER_2025 + 12
    return dt.date(2025 + months // 12, months % 12 + 1, 1)


def base_load(run_date: dt.date) -> int:
    return current_load(run_date) - (YEARLY_LOOKBACK if run_date.month == 11 else LOOKBACK)


def fixed_checks(fact: DataFrame, archive: DataFrame, names: tuple[str, str], run_date: dt.date, since: int) -> DataFrame:
    """Archive match, steady volume, current load, and fact against archive.

    Each check runs on its own; one that fails has a single ERROR result without counts, and the
    others go on. The results are small and already computed when this returns.
    """
    current = current_load(run_date)
    tables = dict(zip(names, (fact, archive), strict=True))
    checks = {
        "ARCH_COMPARE": lambda: V.compare_archive(fact, archive, base_load(run_date), current),
        "DATA_VOLUME_CONSISTENCY": lambda: V.check_volume_consistency(tables, current).withColumn("count_value", F.lit(0)),
        "CURRENT_TL_COUNT": lambda: V.check_current_load(tables, current),
        "FACT_COMPARE": lambda: V.compare_load_history(fact, archive, since),
    }
    out = []
    for kind, check in checks.items():
        try:
            out.append(materialize(_result(check(), kind, names[0], current), kind.lower()))
        except (PySparkException, Py4JJavaError):
            out.append(_result(fact.sparkSession.createDataFrame([(ERROR,)], "status string"), kind, names[0], current))
    return reduce(DataFrame.unionByName, out)


def _result(found: DataFrame, kind: str, table: str, current: int) -> DataFrame:
    given = lambda name, other, type_: (F.col(name) if name in found.columns else F.lit(other)).cast(type_).alias(name)
    return found.select(F.lit(kind).alias("validation_type"), given("table_name", table, "string"), given("time_load", current, "long"),
                        given("count_value", None, "long"), given("compare_count", None, "long"), "status",
                        severity_of(F.col("status")).alias("severity"))
