"""Retention: audit, masking, repair and the findings ledger.

Masking never updates files in place: it produces a new snapshot in which
due rows carry the purge flag and a masked personal field; the caller
writes it and retires the previous snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from casebook.operators.sizing import broadcast_if_small

#: Purge-list category -> the destination column it matches.
CATEGORY_COLUMNS = {"CASE": "id_case", "PERSON": "id_pp_person", "STAGE": "id_stage"}
FLAG_COLUMN = "ind_purged"
MASKED_FIELDS = {"nm_caregiver": "PURGED"}
MAX_BROADCAST_IDS = 5_000_000

PENDING, PROCESSING, COMPLETED, FAILED, MANUAL, EXPIRED = (
    "PENDING", "PROCESSING", "COMPLETED", "FAILED", "MANUAL", "EXPIRED")

LEDGER_SCHEMA = StructType([
    StructField("id", LongType()), StructField("table_name", StringType()),
    StructField("error_count", LongType()), StructField("category", StringType()),
    StructField("definition_table", StringType()), StructField("detected_date", TimestampNTZType()),
    StructField("status", StringType()), StructField("episode_id", LongType()),
    StructField("processed_date", TimestampNTZType()), StructField("error_message", StringType()),
    StructField("retry_count", IntegerType()), StructField("created_by", StringType()),
    StructField("updated_date", TimestampNTZType()), StructField("updated_by", StringType()),
    StructField("datafix_filename", StringType()), StructField("notes", StringType()),
])


def processed_ids(purge_list: DataFrame) -> DataFrame:
    """Distinct (category, id) pairs whose purge has been processed."""
    return (purge_list.filter(F.col("dt_mrs_process").isNotNull())
            .select(F.upper(F.trim(F.col("category"))).alias("category"), F.col("id_value"))
            .filter(F.col("category").isin(list(CATEGORY_COLUMNS))).distinct())


def unflagged(flag: Column) -> Column:
    return flag.isNull() | (flag != 1)


def audit_retention(purge_list: DataFrame, tables: Mapping[str, DataFrame],
                    categories: Mapping[str, str] = CATEGORY_COLUMNS, flag: str = FLAG_COLUMN) -> DataFrame:
    """Per category and table, distinct processed ids still present on an unmasked row.

    Unmasked rows are exploded to (category, id) pairs, reduced to the ids
    due and only then deduplicated, so the rule's "any column matches" becomes one equi-join
    instead of a disjunctive nested-loop join.
    """
    ids = processed_ids(purge_list)
    spark = purge_list.sparkSession
    frames = []
    for name, df in tables.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(col).cast("long").alias("id_value"))
                                    for c, col in categories.items()]))
        keys = (df.filter(unflagged(F.col(flag))).select(pairs.alias("p"))
                .select("p.category", "p.id_value").filter(F.col("id_value").isNotNull()))
        hits = keys.join(ids, ["category", "id_value"], "left_semi").distinct()
        counts = hits.groupBy("category").agg(F.count(F.lit(1)).alias("violations"))
        grid = spark.createDataFrame([(c,) for c in categories], "category string")
        frames.append(grid.join(counts, "category", "left").fillna(0, ["violations"])
                      .withColumn("table_name", F.lit(name.lower())))
    return reduce(lambda a, b: a.unionByName(b), frames).select(
        "category", "table_name", F.col("violations").cast("long"))


def apply_retention(df: DataFrame, purge_list: DataFrame, categories: Mapping[str, str] = CATEGORY_COLUMNS,
                    flag: str = FLAG_COLUMN, masked: Mapping[str, str] = MASKED_FIELDS) -> DataFrame:
    """Set the purge flag and mask personal fields on every row matching a
    processed id of any category; no row is added or removed.

    Each category's ids are deduplicated and joined on their column; the id
    lists are broadcast after a size check, so the large table is not
    shuffled in the common case. Masking twice equals masking once.
    """
    ids = processed_ids(purge_list)
    out = df
    marks = []
    for i, (cat, col) in enumerate(categories.items()):
        one = ids.filter(F.col("category") == cat).select(F.col("id_value").alias(col), F.lit(True).alias(f"_due{i}"))
        out = out.join(broadcast_if_small(one, MAX_BROADCAST_IDS), col, "left")
        marks.append(F.coalesce(F.col(f"_due{i}"), F.lit(False)))
    due = reduce(lambda a, b: a | b, marks)
    cols = {flag: F.when(due, F.lit(1).cast(df.schema[flag].dataType)).otherwise(F.col(flag))}
    cols.update({c: F.when(due, F.lit(v)).otherwise(F.col(c)) for c, v in masked.items()})
    return out.withColumns(cols).select(*df.columns)


def repair_retention(purge_list: DataFrame, tables: Mapping[str, DataFrame], store: Callable[[str, DataFrame], DataFrame],
                     prerequisites: Mapping[str, Sequence[str]] | None = None,
                     dry_run: bool = False) -> DataFrame:
    """Audit, mask failing tables and their prerequisites, audit again.

    ``store`` writes a masked table under its name and reads it back, so each is written
    once and the second audit sees what was stored. Returns an outcome per table and category: before and after counts with
    SUCCESS (nothing left), FAILED (violations remain) or SKIPPED (nothing
    to do, or a dry run).
    """
    prerequisites = prerequisites or {}
    before = audit_retention(purge_list, tables).cache()
    failing = {r["table_name"] for r in before.filter(F.col("violations") > 0).select("table_name").distinct().collect()}
    to_mask = set()
    for t in failing:
        to_mask.add(t)
        to_mask.update(x.lower() for x in prerequisites.get(t, []))
    after_tables = {name: store(name, apply_retention(df, purge_list)) if not dry_run and name.lower() in to_mask else df
                    for name, df in tables.items()}
    after = audit_retention(purge_list, after_tables)
    j = before.withColumnRenamed("violations", "before").join(
        after.withColumnRenamed("violations", "after"), ["category", "table_name"])
    status = (F.when(F.lit(dry_run) | (F.col("before") == 0), F.lit("SKIPPED"))
              .when(F.col("after") == 0, F.lit("SUCCESS")).otherwise(F.lit("FAILED")))
    return j.select("table_name", "category", "before", "after", status.alias("status"),
                    F.col("table_name").isin(sorted(to_mask)).alias("masked"))


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def merge_findings(ledger: DataFrame, findings: DataFrame, as_of: dt.datetime,
                   user: str = "casebook", expire_days: int = 90, window_hours: int = 1,
                   categories: Sequence[str] = tuple(CATEGORY_COLUMNS)) -> DataFrame:
    """Merge audit findings (table_name, category, violations) into the ledger.

    Each finding is matched on table and category to the newest open entry
    detected within the past hour. A PENDING match takes the new count; a
    PROCESSING match is left alone; no match inserts a PENDING entry.
    Counts <= 0 and unknown categories are ignored. When anything is
    inserted, entries of any status untouched for over 90 days expire. Returns the
    new ledger; findings and ledger are small (tables x categories).
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    f = (findings.select("table_name", F.upper(F.trim("category")).alias("category"),
                         F.col("violations").cast("long").alias("new_count"))
         .filter((F.col("new_count") > 0) & F.col("category").isin(list(categories))))
    recent = ledger.filter(F.col("status").isin(PENDING, PROCESSING)
                           & (F.col("detected_date") >= now - F.expr(f"INTERVAL {window_hours} HOURS")))
    newest = (recent.groupBy("table_name", "category")
              .agg(F.max_by(F.col("id"), F.struct("detected_date", "id")).alias("match_id")))
    fm = f.join(newest, ["table_name", "category"], "left")
    updates = fm.filter(F.col("match_id").isNotNull()).select(F.col("match_id").alias("id"), "new_count")
    inserts = fm.filter(F.col("match_id").isNull())
    led = ledger.join(updates, "id", "left")
    is_upd = F.col("new_count").isNotNull() & (F.col("status") == PENDING)
    led = led.withColumns({
        "error_count": F.when(is_upd, F.col("new_count")).otherwise(F.col("error_count")),
        "updated_date": F.when(is_upd, now).otherwise(F.col("updated_date")),
        "updated_by": F.when(is_upd, F.lit(user)).otherwise(F.col("updated_by")),
    }).drop("new_count")
    n_insert = inserts.count()
    if n_insert:
        stale = (F.col("status") != EXPIRED) & (
            F.coalesce(F.col("updated_date"), F.col("detected_date")) < now - F.expr(f"INTERVAL {expire_days} DAYS"))
        led = led.withColumns({"status": F.when(stale, F.lit(EXPIRED)).otherwise(F.col("status")),
                               "updated_date": F.when(stale, now).otherwise(F.col("updated_date"))})
    new = inserts.select(
        F.xxhash64("table_name", "category", now).alias("id"), "table_name",
        F.col("new_count").alias("error_count"), "category",
        F.lit(None).cast("string").alias("definition_table"), now.alias("detected_date"),
        F.lit(PENDING).alias("status"), F.lit(None).cast("long").alias("episode_id"),
        F.lit(None).cast("timestamp_ntz").alias("processed_date"),
        F.format_string("%d unmasked %s ids in %s", F.col("new_count"), F.col("category"), F.col("table_name")).alias("error_message"),
        F.lit(0).alias("retry_count"), F.lit(user).alias("created_by"), now.alias("updated_date"),
        F.lit(user).alias("updated_by"), F.lit(None).cast("string").alias("datafix_filename"),
        F.lit(None).cast("string").alias("notes"))
    return led.select(*LEDGER_SCHEMA.fieldNames()).unionByName(new)


def age_findings(ledger: DataFrame, as_of: dt.datetime, hours: int = 24, reset_to: str = PENDING,
                 max_retries: int = 3, user: str = "casebook") -> DataFrame:
    """Hours since detection of pending entries, and recovery of entries
    stuck in PROCESSING for more than ``hours``: back to ``reset_to`` (PENDING
    or MANUAL) with one more retry, or FAILED once retries are used up."""
    now = F.lit(as_of).cast("timestamp_ntz")
    since = F.coalesce(F.col("processed_date"), F.col("updated_date"), F.col("detected_date"))
    stuck_hours = (F.unix_seconds(now.cast("timestamp")) - F.unix_seconds(since.cast("timestamp"))) / 3600.0
    stuck = (F.col("status") == PROCESSING) & (stuck_hours > hours)
    retries = F.coalesce(F.col("retry_count"), F.lit(0))
    new_status = F.when(retries + 1 >= max_retries, F.lit(FAILED)).otherwise(F.lit(reset_to))
    out = ledger.withColumns({
        "hours_pending": F.when(F.col("status") == PENDING, F.round(
            (F.unix_seconds(now.cast("timestamp")) - F.unix_seconds(F.col("detected_date").cast("timestamp"))) / 3600.0, 2)),
        "was_stuck": stuck,
        "status": F.when(stuck, new_status).otherwise(F.col("status")),
        "retry_count": F.when(stuck, retries + 1).otherwise(F.col("retry_count")).cast("int"),
        "updated_date": F.when(stuck, now).otherwise(F.col("updated_date")),
        "updated_by": F.when(stuck, F.lit(user)).otherwise(F.col("updated_by")),
    })
    return out


def summarize_findings(ledger: DataFrame) -> DataFrame:
    """Entries, records, oldest, newest and mean retries by status and category."""
    return ledger.groupBy("status", "category").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("error_count").alias("records"),
        F.min("detected_date").alias("oldest"), F.max("detected_date").alias("newest"),
        F.avg("retry_count").alias("mean_retries"))


def gap_causes(purge_list: DataFrame, tables: Mapping[str, DataFrame], categories: Mapping[str, str] = CATEGORY_COLUMNS) -> DataFrame:
    """Why rows of processed purge ids still hold personal data, per table and cause, zeros included.

    ``HALF_MASKED`` rows have only one of flag and masked field, ``LOADED_LATER`` rows were processed after
    the earliest purge that covers them, and ``MISSED`` is the rest.
    """
    due = purge_list.where("dt_mrs_process IS NOT NULL").groupBy(
        F.upper(F.trim("category")).alias("category"), F.col("id_value")).agg(F.min("dt_mrs_process").alias("at"))
    causes = ["HALF_MASKED", "LOADED_LATER", "MISSED"]
    out = []
    for name, df in tables.items():
        rows = df.select("snap_id", "id_pp_person", *[c for c in categories.values() if c != "id_pp_person"], FLAG_COLUMN, "nm_caregiver", "dt_load_process")
        rows = rows.dropDuplicates(["snap_id"])
        for i, (category, column) in enumerate(categories.items()):
            ids = due.where(F.col("category") == category).select(F.col("id_value").alias(column), F.col("at").alias(f"at{i}"))
            rows = rows.join(broadcast_if_small(ids, MAX_BROADCAST_IDS), column, "left")
        flagged = F.coalesce(F.col(FLAG_COLUMN) == 1, F.lit(False))
        masked = F.coalesce(F.col("nm_caregiver") == MASKED_FIELDS["nm_caregiver"], F.lit(False))
        cause = F.when(flagged | masked, causes[0]).when(F.col("dt_load_process") > F.col("purge"), causes[1]).otherwise(causes[2])
        rows = rows.withColumn("purge", F.least(*[f"at{i}" for i in range(len(categories))])).where("purge IS NOT NULL")
        found = rows.where(~(flagged & (masked | F.col("nm_caregiver").isNull()))).groupBy(cause.alias("cause")).agg(
            F.count("*").alias("rows"), F.count_distinct("id_pp_person").alias("persons"), F.min("purge").alias("first_purge"))
        grid = df.sparkSession.createDataFrame([(name.lower(), c) for c in causes], "table_name string, cause string")
        out.append(grid.join(found, "cause", "left").select("table_name", "cause", F.coalesce("rows", F.lit(0)).alias("rows"),
                                                            F.coalesce("persons", F.lit(0)).alias("persons"), "first_purge"))
    return reduce(DataFrame.unionByName, out)
