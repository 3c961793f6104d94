"""Table scans and CSV input."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from casebook.session import output_root
from casebook.sources.sinks import current_snapshot, read_current


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def table_exists(data_dir: str, name: str) -> bool:
    path = table_path(data_dir, name)
    if "://" in path:
        return True
    return os.path.exists(path)


#: With this setting on, a table that was masked is read from its masked snapshot.
READ_MASKED = "casebook.read.masked"


def masked_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the masked snapshots of a data folder's table are kept."""
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(output_root(spark), "retention", folder, name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if spark.conf.get(READ_MASKED, "false").lower() == "true":
        masked = masked_path(spark, data_dir, name)
        if current_snapshot(spark, masked) is not None:
            return read_current(spark, masked)
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str,
               where: Column | str | None = None,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Scan a Parquet table, optionally filtered and projected.

    The filter and projection are declared before any other work so the
    Parquet reader receives them as pushed filters and a pruned read schema.
    """
    df = _table(spark, data_dir, name)
    if where is not None:
        df = df.filter(F.expr(where) if isinstance(where, str) else where)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_period(df: DataFrame, fiscal_year: int | None = None, quarter: int | None = None,
                load: int | None = None, year_col: str = "rpt_fiscal_yr",
                quarter_col: str = "rpt_qtr", load_col: str = "id_time_load") -> DataFrame:
    """Restrict a table to a fiscal year, optional quarter, or one load."""
    if fiscal_year is not None:
        df = df.filter(F.col(year_col) == F.lit(fiscal_year))
    if quarter is not None:
        df = df.filter(F.col(quarter_col) == F.lit(quarter))
    if load is not None:
        df = df.filter(F.col(load_col) == F.lit(load))
    return df


def read_csv(spark: SparkSession, path: str, schema=None,
             null_values: Iterable[str] = ("", "NA", "NULL", "NaN")) -> DataFrame:
    """Header CSV in which any of ``null_values`` stands for NULL.

    Columns are read as text, so a token does not turn a column of numbers into
    text. With a schema they are then cast to its types, a value that doesn't fit
    becoming NULL. Without one, a column is long or double if all its values are.
    """
    text = spark.read.option("header", True).csv(path)
    tokens = [t for t in null_values if t]
    clean = text.select(*[F.when(~F.trim(F.col(f"`{c}`")).isin(*tokens, ""), F.col(f"`{c}`")).alias(c) for c in text.columns])
    if schema is not None:
        types = [(f.name, f.dataType) for f in _struct(schema)]
    else:
        fits = lambda c, kind: F.bool_and(F.trim(F.col(f"`{c}`")).try_cast(kind).isNotNull() | F.col(f"`{c}`").isNull())
        found = clean.agg(*[f(c, k).alias(f"{k}{i}") for i, c in enumerate(clean.columns) for f, k in ((fits, "bigint"), (fits, "double"))],
                          *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(clean.columns)]).first()
        types = [(c, LongType() if found[f"n{i}"] and found[f"bigint{i}"] else DoubleType() if found[f"n{i}"] and found[f"double{i}"] else StringType())
                 for i, c in enumerate(clean.columns)]
    return clean.select(*[F.col(f"`{old}`").alias(new) if isinstance(kind, StringType) else F.trim(F.col(f"`{old}`")).try_cast(kind).alias(new)
                          for old, (new, kind) in zip(clean.columns, types, strict=True)])


def _struct(schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
