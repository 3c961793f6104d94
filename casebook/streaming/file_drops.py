"""Process each arriving feed file once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.session import is_folder

STAGED, REJECTED, ARCHIVED = "staged", "rejected", "archived"
#: Layout of feeds that arrive as Parquet: the numbered lines of the original files.
NUMBERED_LINES = "file_name string, line_no long, line string"


def file_lines(files: DataFrame) -> DataFrame:
    """Whole-file rows (file name, text) to one row per line with a 1-based number."""
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    lines = files.select("file_name", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def ingest_file_drops(spark: SparkSession, source: str, target: str, checkpoint: str,
                      parser: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
                      numbered: bool = False, pattern: str | None = None) -> DataFrame:
    """Parse every feed file that arrived in ``source`` exactly once.

    Plain text files are read whole, one per row. Large feeds arrive as Parquet parts of numbered
    lines instead (``numbered``), so a file of any size is spread over tasks. ``parser`` turns line rows
    into (good, rejected).

    One run takes everything that is new in a single micro-batch. Its good lines, rejected lines and
    the received lines themselves, which are the archive, go to one Parquet sink partitioned by ``outcome``.
    The sink's commit log makes all three visible together, so every processed file is archived, its good
    lines are staged at once, and a restart neither repeats nor loses any. A file that is offered again
    under its name is archived again but staged only the first time.
    """
    if numbered and is_folder(spark, source):
        lines = spark.readStream.schema(NUMBERED_LINES).parquet(source)
    elif numbered:  # a single file; a stream watches its folder
        folder, _, name = source.rpartition("/")
        lines = spark.readStream.schema(NUMBERED_LINES).option("pathGlobFilter", name).parquet(folder)
    else:
        reader = spark.readStream.format("text").option("wholetext", True)
        files = (reader.option("pathGlobFilter", pattern) if pattern else reader).load(source)
        lines = file_lines(files.select(F.col("_metadata.file_name").alias("file_name"), "value"))
    good, bad = parser(lines)
    outcomes = ((good, STAGED), (bad, REJECTED), (lines, ARCHIVED))
    out = None
    for rows, outcome in outcomes:
        rows = rows.withColumn("outcome", F.lit(outcome))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    query = (out.withColumn("load_time", F.current_timestamp().cast("timestamp_ntz"))
             .writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .partitionBy("outcome").trigger(availableNow=True).start(target))
    query.awaitTermination()
    return staged_rows(spark, target)


def _committed(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    return spark.read.parquet(target).filter(F.col("outcome") == outcome)


def staged_rows(spark: SparkSession, target: str) -> DataFrame:
    """The good lines of every file, from the load that first brought the file."""
    rows = _committed(spark, target, STAGED)
    first = rows.groupBy("file_name").agg(F.min("load_time").alias("load_time"))
    return rows.join(first, ["file_name", "load_time"], "left_semi").drop("outcome", "line", "reason", "load_time")


def archived_lines(spark: SparkSession, target: str) -> DataFrame:
    """All processed files as received: ``file_name``, ``line_no``, ``line`` and ``load_time``."""
    return _committed(spark, target, ARCHIVED).select("file_name", "line_no", "line", "load_time")
