"""Sinks: extracts, staging refreshes and result stores.

Nothing here deletes data. A "replaced" table is a new snapshot folder
``<target>/snapshot=<stamp>``. Once it is written whole, an entry in ``<target>/_commits``
makes it the current one in a single step. Readers follow the newest entry, so
the previous files are retired (no longer read) without being removed, and a
failed write changes nothing for them.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.session import scratch_path

SNAPSHOT = "snapshot"


def run_stamp(as_of: dt.datetime | None = None) -> str:
    """A sortable, unique stamp for one run."""
    as_of = as_of or dt.datetime.now()
    return as_of.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def stamp_name(prefix: str, period: str | None = None, as_of: dt.datetime | None = None) -> str:
    """A file or folder name stamped with period and time."""
    as_of = as_of or dt.datetime.now()
    parts = [prefix] + ([period] if period else []) + [as_of.strftime("%Y%m%d_%H%M%S"), uuid.uuid4().hex[:6]]
    return "_".join(parts)


def write_extract(df: DataFrame, columns: Sequence[str], path: str, fmt: str = "csv",
                  period: str | None = None, as_of: dt.datetime | None = None,
                  name: str = "extract") -> str:
    """Export the listed columns that exist, in order, under a stamped name."""
    cols = [c for c in columns if c in df.columns]
    target = os.path.join(path, stamp_name(name, period, as_of))
    writer = df.select(*cols).write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(target)
    else:
        writer.format(fmt).save(target)
    return target


def _commits(spark: SparkSession, target: str):
    """The folder of commit entries and its file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(target, "_commits")
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def commit_snapshot(spark: SparkSession, target: str, stamp: str) -> None:
    """Make a snapshot that is written whole the current one."""
    folder, files = _commits(spark, target)
    entry = spark._jvm.org.apache.hadoop.fs.Path(folder, f"{time.time_ns():020d}_{stamp}")
    files.create(entry, False).close()


def current_snapshot(spark: SparkSession, target: str) -> str | None:
    """Stamp of the current snapshot, None where none was ever committed."""
    folder, files = _commits(spark, target)
    if not files.exists(folder):
        return None
    entries = [status.getPath().getName() for status in files.listStatus(folder)]
    return max(entries).partition("_")[2] if entries else None


def write_snapshot(df: DataFrame, target: str, stamp: str | None = None) -> tuple[str, int]:
    """Write ``df`` as the new current snapshot of ``target``; returns (stamp, rows written).

    The row count is read back from the written files, where Parquet keeps
    it in each file footer, so the data is not scanned a second time. (A
    write-time ``Observation`` would also avoid a second pass, but it leaves
    the session in a state where later MLlib closures cannot be serialized.)
    """
    stamp = stamp or run_stamp()
    path = os.path.join(target, f"{SNAPSHOT}={stamp}")
    df.write.mode("errorifexists").parquet(path)
    commit_snapshot(df.sparkSession, target, stamp)
    return stamp, int(df.sparkSession.read.parquet(path).count())


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current snapshot of a table written by :func:`write_snapshot`."""
    stamp = current_snapshot(spark, target)
    if stamp is None:
        raise FileNotFoundError(f"{target} has no committed snapshot")
    return spark.read.parquet(os.path.join(target, f"{SNAPSHOT}={stamp}"))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared scratch space and read it back.

    Later steps then start from files that outlive a lost executor, and don't
    compute ``df`` again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh_table(df: DataFrame, target: str, exported: int | None = None,
                  stamp: str | None = None) -> dict:
    """Replace a staging table (new snapshot) and report rows exported,
    loaded and rejected."""
    stamp, loaded = write_snapshot(df, target, stamp)
    exported = loaded if exported is None else exported
    return {"target": target, "snapshot": stamp, "exported": exported, "loaded": loaded,
            "rejected": exported - loaded}


def store_run(df: DataFrame, target: str, day_col: str = "run_day", date_col: str = "run_date",
              key_cols: Sequence[str] = ()) -> str:
    """Append results, partitioned by run day (and optional keys such as recipient).

    Replacing one recipient's report for a day appends a newer version;
    :func:`newest_per_key` reads the latest one back.
    """
    out = df.withColumn(day_col, F.to_date(F.col(date_col)))
    out.write.mode("append").partitionBy(day_col, *key_cols).parquet(target)
    return target


def newest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep the newest version of each key (an aggregate, safe under skew)."""
    cols = df.columns
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(version_col)).alias("_r"))
    return agg.select(*[F.col("_r." + c).alias(c) for c in cols])
