"""Name-match extract, feed linkage, event resolution and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.names import name_variants
from casebook.operators.aggregates import merge_survivors
from casebook.operators.joins import OPEN_END, enrich, filter_membership, link_records
from casebook.operators.project import drop_incomplete, filter_under_age
from casebook.operators.windows import keep_first
from casebook.sources.delimited import Field, parse_delimited

#: Layout of the locating agency's colon-separated reply feed.
LOCATE_FIELDS = [
    Field("cps_name"), Field("full_name"), Field("cps_dob", "date", "yyyy-MM-dd"),
    Field("s"), Field("r"), Field("e"), Field("doe", "date", "MM/dd/yyyy"),
    Field("last_cont", "date", "MM/dd/yyyy"), Field("hr"), Field("ori"), Field("ori_desc"),
    Field("county_name"), Field("ori_phone"), Field("nic"), Field("sts"),
    Field("locate_dte", "date", "MM/dd/yyyy"), Field("clr_can_dte", "date", "MM/dd/yyyy"),
]
LOCATE_MIN_FIELDS = 12
FEED_COLUMNS = ["file_name", "line_no", *[f.name for f in LOCATE_FIELDS]]
#: Reply status priority: located, still active, cleared, cancelled.
STATUS_PRIORITY = ["LOC", "ACTV", "CLRD", "CANC"]
#: Register legal statuses that mean the child is still in the agency's care.
OPEN_LEGAL_STATUSES = ["TMC", "PMC", "PMC/ RTS NOT TERM", "PMC/ RTS TERM (ALL)",
                       "PMC/ RTS TERM (MOTHER)", "PMC/RTS TERM (FATHER)"]
NAME_WIDTH = 30


def parse_locate_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the reply feed (line 1 of each file is its header); returns (good, rejected)."""
    data = lines.filter(F.col("line_no") > 1)
    return parse_delimited(data, "line", LOCATE_FIELDS, ":", LOCATE_MIN_FIELDS,
                           keep=["file_name", "line_no"])


def feed_key(cps_name: Column) -> Column:
    """Feed match key: the name upper-cased with all white space removed."""
    return F.regexp_replace(F.upper(cps_name), r"\s", "")


def roster_key(last: Column, first: Column, width: int = NAME_WIDTH) -> Column:
    """Roster match key: ``LAST,FIRST`` upper-cased, white space removed, cut to 30."""
    return F.substring(F.regexp_replace(F.concat(F.upper(last), F.lit(","), F.upper(first)), r"\s", ""), 1, width)


def link_feed(feed: DataFrame, episodes: DataFrame) -> DataFrame:
    """On the reply feed: every feed row, once per distinct matching child."""
    return link_records(feed, episodes, feed_key(F.col("cps_name")), "cps_dob",
                        roster_key(F.col("nm_person_last"), F.col("nm_person_first")),
                        "dt_child_birth", "id_pp_person")


def status_rank(col: Column) -> Column:
    c = F.upper(F.trim(col))
    rank = F.lit(len(STATUS_PRIORITY) + 1)
    for i in reversed(range(len(STATUS_PRIORITY))):
        rank = F.when(c == STATUS_PRIORITY[i], F.lit(i + 1)).otherwise(rank)
    return rank


def resolve_events(feed: DataFrame, episodes: DataFrame, start, end) -> DataFrame:
    """Linked, minors only, one event per child within the period.

    1. Link feed rows to episodes on name key and birth date (matched only).
    2. Keep events before the 18th birthday.
    3. Per child and last-contact date, merge rows by status priority
       (LOC, ACTV, CLRD, CANC): every column takes its first non-null value.
    4. Per child, merge to the latest last-contact date the same way.
    5. Keep events inside an episode and open within ``start..end``.
    6. Add the locate-or-clear date.
    Merges are aggregates (partial aggregation absorbs a hot child).
    Ties between several episodes of a child prefer the episode that
    contains the event.
    """
    linked = link_feed(feed, episodes).filter(F.col("matched"))
    minors = filter_under_age(linked, "cps_dob", "doe")
    ep = episodes.select("id_pp_person", "id_episode", "dt_enter_care",
                         F.coalesce("dt_exit_care", F.lit(OPEN_END).cast("date")).alias("dt_exit_care"))
    ev = minors.join(ep, "id_pp_person", "inner")
    ev = ev.withColumn("sts_rank", status_rank(F.col("sts")))
    inside = (F.col("last_cont") >= F.col("dt_enter_care")) & (F.col("last_cont") <= F.col("dt_exit_care"))
    ev = ev.withColumn("in_episode", F.when(inside, 1).otherwise(0))
    cols = ["sts", "sts_rank", "locate_dte", "clr_can_dte", "county_name", "doe", "cps_name", "cps_dob",
            "id_episode", "dt_enter_care", "dt_exit_care", "in_episode", "file_name", "line_no"]
    day = merge_survivors(ev.select("id_pp_person", "last_cont", *cols), ["id_pp_person", "last_cont"],
                          [("sts_rank", False), ("in_episode", True), ("id_episode", False), ("line_no", False)])
    latest = merge_survivors(day, ["id_pp_person"],
                             [("last_cont", True), ("in_episode", True), ("sts_rank", False)])
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    lc = F.col("last_cont")
    no_dates = F.col("locate_dte").isNull() & F.col("clr_can_dte").isNull()
    later = (F.col("locate_dte") >= s) | (F.col("clr_can_dte") >= s)
    in_period = (lc >= s) | ((lc <= s) & no_dates) | ((lc <= s) & F.coalesce(later, F.lit(False)))
    keep = in_period & (lc <= e) & (lc <= F.col("dt_exit_care")) & (lc >= F.col("dt_enter_care"))
    out = latest.filter(keep)
    return out.withColumn("comb_date", F.coalesce("locate_dte", "clr_can_dte"))


def reconcile(events: DataFrame, register: DataFrame, persons: DataFrame, counties: DataFrame,
              open_statuses: Sequence[str] = OPEN_LEGAL_STATUSES) -> DataFrame:
    """The three reconciliation outputs, tagged in an ``output`` column.

    * ``all_events``: every resolved event;
    * ``not_in_register``: events of children absent from the register,
      with county and region;
    * ``register_not_active``: open register rows (not recovered; listed
      or NULL legal status) with no active (ACTV) event.
    The last two carry an empty ``review`` column. Both comparisons are
    anti joins (never ``NOT IN``).
    """
    all_events = events.withColumn("output", F.lit("all_events"))
    reg_ids = register.select(F.col("id_pp_person")).distinct()
    absent = filter_membership(events, reg_ids, ["id_pp_person"], present=False)
    person_cty = persons.groupBy("id_pp_person").agg(
        F.max_by(F.col("cd_legal_cnty"), F.col("id_episode")).alias("cd_legal_cnty"))
    absent = absent.join(person_cty, "id_pp_person", "left")
    absent = enrich(absent, [(counties, "cd_legal_cnty", "cnty_name", ["region"])])
    absent = (absent.withColumn("county", F.upper(F.trim("cd_legal_cnty"))).drop("cd_legal_cnty")
              .withColumn("review", F.lit(None).cast("string")).withColumn("output", F.lit("not_in_register")))
    status = F.upper(F.trim(F.col("legal_status")))
    open_reg = register.filter(F.col("dt_recovered").isNull()
                               & (status.isNull() | status.isin([s.upper() for s in open_statuses])))
    active = events.filter(F.upper(F.trim(F.col("sts"))) == "ACTV").select("id_pp_person").distinct()
    missing = filter_membership(open_reg, active, ["id_pp_person"], present=False)
    missing = (missing.withColumn("review", F.lit(None).cast("string"))
               .withColumn("output", F.lit("register_not_active")))
    return (all_events.unionByName(absent, allowMissingColumns=True)
            .unionByName(missing, allowMissingColumns=True))


def build_match_extract(episodes: DataFrame, fiscal_year: int, quarter: int) -> tuple[DataFrame, DataFrame]:
    """The outbound extract for one fiscal quarter; returns (extract, roster).

    Drops rows lacking an entry date, birth date or name; keeps one episode
    per child and entry date (earliest exit, open last, lowest id); expands
    name variants; forms ``LAST,FIRST`` cut to 30; codes sex as M, F or U;
    and deduplicates.
    """
    ep = episodes.filter((F.col("rpt_fiscal_yr") == F.lit(fiscal_year)) & (F.col("rpt_qtr") == F.lit(quarter)))
    ep = drop_incomplete(ep, ["dt_enter_care", "dt_child_birth", "nm_person_first", "nm_person_last"])
    ep = keep_first(ep, ["id_pp_person", "dt_enter_care"], [("dt_exit_care", False), ("id_episode", False)])
    v = name_variants(ep, "nm_person_first", "nm_person_last")
    g = F.upper(F.trim(F.col("gender")))
    extract = v.select(
        F.substring(F.concat(F.col("last_variant"), F.lit(","), F.col("first_variant")), 1, NAME_WIDTH).alias("name"),
        F.col("dt_child_birth").alias("date_of_birth"),
        F.when(g.isin("M", "F"), g).otherwise(F.lit("U")).alias("sex")).distinct()
    roster = ep.select(F.col("id_pp_person").alias("person_id"),
                       F.col("dt_child_birth").alias("date_of_birth"),
                       F.col("gender").alias("sex"), F.col("nm_person_last").alias("last_name"),
                       F.col("nm_person_first").alias("first_name"), F.col("nm_person_middle").alias("middle_name"),
                       F.col("dt_enter_care").alias("entered_care"), F.col("dt_exit_care").alias("exited_care"))
    return extract, roster


def extract_record_fields(extract: DataFrame):
    """Fixed-width record layout of the outbound file: name 1-30, birth date 31-40, sex 41."""
    return [(F.col("name"), NAME_WIDTH), (F.date_format("date_of_birth", "yyyy-MM-dd"), 10), (F.col("sex"), 1)]


def reply_days(extracts: DataFrame, replies: DataFrame) -> DataFrame:
    """Calendar days from sending an extract to each arrival that answers it; one row per arrival.

    Extracts without a logged send date, and arrivals that answer none of the others, are left out.
    """
    sent = extracts.where("dt_sent IS NOT NULL").select("extract_id", "rpt_fiscal_yr", "rpt_qtr", "dt_sent")
    return sent.join(replies.select("extract_id", "file_name", "dt_arrived"), "extract_id").select(
        "extract_id", "file_name", F.col("rpt_fiscal_yr").alias("fiscal_year"), F.col("rpt_qtr").alias("fiscal_quarter"),
        F.date_diff("dt_arrived", "dt_sent").alias("days"))


def turnaround(extracts: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Sent and unanswered extracts and the spread of :func:`reply_days`, per fiscal quarter."""
    quarter = ["fiscal_year", "fiscal_quarter"]
    sent = extracts.where("dt_sent IS NOT NULL").select("extract_id", F.col("rpt_fiscal_yr").alias("fiscal_year"), F.col("rpt_qtr").alias("fiscal_quarter"))
    answered = arrivals.select("extract_id").distinct().withColumn("answered", F.lit(True))
    counts = sent.join(answered, "extract_id", "left").groupBy(*quarter).agg(
        F.count("*").alias("extracts"), F.count_if(F.col("answered").isNull()).alias("unanswered"))
    days = arrivals.groupBy(*quarter).agg(F.count("*").alias("replies"), F.min("days").alias("min_days"), F.avg("days").alias("mean_days"),
                                          F.median("days").alias("median_days"), F.max("days").alias("max_days"))
    return counts.join(days, quarter, "left").select(*quarter, "extracts", "unanswered", F.coalesce("replies", F.lit(0)).alias("replies"),
                                                     "min_days", "mean_days", "median_days", "max_days")
