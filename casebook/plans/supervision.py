"""What became of supervised cases: the study file, returns, survival without revocation, and the risk score's validity.

The inputs are the parsed court feeds and the dispositions with their revocation flag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.calendar import elapsed
from casebook.operators.windows import fill_down_up, keep_first
from casebook.plans.cohorts import FOLLOW_UP_MONTHS, counted_dispositions

ATTRIBUTES = ["race", "drug", "sex", "arson"]
LINE = ["file_name", "line_no"]


def granted(cases: DataFrame) -> DataFrame:
    """Cases of a known person with a grant date."""
    return cases.where("xnmbr IS NOT NULL AND case_grant_date IS NOT NULL")


def first_assessment(cases: DataFrame, assessments: DataFrame) -> DataFrame:
    """``cases`` with ``scored_on`` and ``score``: the person's earliest scored assessment from grant to close.

    Both tables are put in one order per person, latest first, and each case takes the last assessment
    passed so far. No case is paired with every assessment of its person. An open case has no upper end.
    """
    events = assessments.where("xnmbr IS NOT NULL AND assmnt_date IS NOT NULL AND total_score IS NOT NULL").select(
        "xnmbr", F.col("assmnt_date").alias("_day"), F.struct(F.col("assmnt_date").alias("day"), F.col("total_score").alias("score")).alias("_next"),
        *[F.col(c).alias(f"_{c}") for c in LINE])
    rows = cases.select("xnmbr", F.col("case_grant_date").alias("_day"), F.struct(*cases.columns).alias("_case"))
    # On a day with both, assessments (which have a line) come before the cases that may take them.
    order = Window.partitionBy("xnmbr").orderBy(F.desc("_day"), F.desc_nulls_last("_file_name"), F.desc("_line_no"))
    both = rows.unionByName(events, allowMissingColumns=True)
    taken = both.withColumn("_next", F.last("_next", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))).where("_case IS NOT NULL")
    inside = F.col("_case.sup_close_date").isNull() | (F.col("_next.day") <= F.col("_case.sup_close_date"))
    return taken.select("_case.*", *[F.when(inside, F.col(f"_next.{old}")).alias(new) for old, new in (("day", "scored_on"), ("score", "score"))])


def study_file(cases: DataFrame, assessments: DataFrame, flagged: DataFrame) -> DataFrame:
    """One row per supervised case: completed attributes, months supervised, risk score and revocations.

    Of cases granted to a person on one day the first line stays. A missing attribute comes from the
    person's nearest earlier case that has one, else from the nearest later one.
    """
    kept = keep_first(granted(cases), ["xnmbr", "case_grant_date"], [("file_name", False), ("line_no", False)])
    filled = fill_down_up(kept, ["xnmbr"], [("case_grant_date", False)], ATTRIBUTES)
    number = F.row_number().over(Window.partitionBy("xnmbr").orderBy("case_grant_date"))
    revoked = counted_dispositions(kept, flagged).where("revoked = 1").groupBy(*LINE).agg(F.count("*").alias("revocations"))
    months = F.when(F.col("sup_close_date") >= F.col("case_grant_date"), elapsed(F.col("case_grant_date"), F.col("sup_close_date"))).cast("int")
    return (first_assessment(filled.withColumn("case_no", number), assessments).join(revoked, LINE, "left")
            .select("xnmbr", "case_grant_date", "crt_case_nmbr", "sup_close_date", "cnt_grant_type_ind", "case_no", *ATTRIBUTES,
                    months.alias("months"), "score", F.coalesce("revocations", F.lit(0)).alias("revocations")))


def returns(cases: DataFrame) -> DataFrame:
    """Per grant type and year of a person's first case: people, those granted another case on a later day, and how soon."""
    first = F.min_by("cnt_grant_type_ind", F.struct("case_grant_date", *LINE))
    days = granted(cases).groupBy("xnmbr", "case_grant_date").agg(first.alias("grant_type"))
    # Two days of a person are all that counts.
    turn = F.row_number().over(Window.partitionBy("xnmbr").orderBy("case_grant_date"))
    day = lambda n: F.max(F.when(F.col("turn") == n, F.col("case_grant_date")))
    people = days.withColumn("turn", turn).where("turn <= 2").groupBy("xnmbr").agg(
        F.max(F.when(F.col("turn") == 1, F.col("grant_type"))).alias("grant_type"), day(1).alias("first"), day(2).alias("next"))
    return people.groupBy("grant_type", F.year("first").alias("start_year")).agg(
        F.count("*").alias("people"), F.count("next").alias("returned"), (F.count("next") / F.count("*")).alias("return_rate"),
        F.avg(F.date_diff("next", "first")).alias("mean_days"))


def revocation_survival(cases: DataFrame, flagged: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of cases still unrevoked by months since the grant, per grant type (Kaplan-Meier).

    A case is followed from its grant to its close or ``as_of``. A case that closes leaves the cases
    at risk after that month without counting as revoked.
    """
    followed = cases.where(F.col("crt_case_nmbr").isNotNull() & (F.col("case_grant_date") <= F.lit(as_of)))
    followed = followed.withColumn("until", F.least(F.coalesce("sup_close_date", F.lit(as_of)), F.lit(as_of))).where("until >= case_grant_date")
    dates = flagged.where("revoked = 1").select("crt_case_nmbr", "dispo_date").distinct()
    ended = (followed.join(dates, "crt_case_nmbr").where("dispo_date BETWEEN case_grant_date AND until")
             .groupBy(*LINE).agg(F.min("dispo_date").alias("revoked_on")))
    length = elapsed(F.col("case_grant_date"), F.coalesce("revoked_on", "until")).cast("int")
    by_length = followed.join(ended, LINE, "left").groupBy(F.col("cnt_grant_type_ind").alias("grant_type"), length.alias("month")).agg(
        F.count("*").alias("cases"), F.count("revoked_on").alias("revoked"))
    months = Window.partitionBy("grant_type")
    at_risk = F.sum("cases").over(months.orderBy(F.desc("month")))
    return (by_length.withColumn("at_risk", at_risk).where("revoked > 0")
            .withColumn("survival", F.product(1 - F.col("revoked") / F.col("at_risk")).over(months.orderBy("month")))
            .select("grant_type", "month", "at_risk", "revoked", "survival"))


def score_validity(cases: DataFrame, assessments: DataFrame, flagged: DataFrame) -> DataFrame:
    """How often the risk score ranks a revoked case above another one: for all, and by race and sex.

    ``auc`` comes from the counts per score, so no pair of cases is ever formed.
    """
    scored = first_assessment(granted(cases).where("crt_case_nmbr IS NOT NULL"), assessments).where("score IS NOT NULL")
    dates = flagged.where("revoked = 1").select("crt_case_nmbr", "dispo_date").distinct()
    limit = F.add_months("case_grant_date", FOLLOW_UP_MONTHS)
    hit = (scored.join(dates, "crt_case_nmbr").where((F.col("dispo_date") > F.col("scored_on")) & (F.col("dispo_date") <= limit))
           .select(*LINE).distinct().withColumn("hit", F.lit(1)))
    group: list[Column] = [F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value"))]
    group += [F.struct(F.lit(c).alias("dimension"), F.upper(c).alias("value")) for c in ("race", "sex")]
    counts = (scored.join(hit, LINE, "left").select("score", "hit", F.explode(F.array(*group)).alias("g")).groupBy("g.dimension", "g.value", "score")
              .agg(F.count("hit").alias("revoked"), F.count_if(F.col("hit").isNull()).alias("others")))
    below = Window.partitionBy("dimension", "value").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("revoked") * (F.coalesce(F.sum("others").over(below), F.lit(0)) + F.col("others") / 2)
    return counts.withColumn("ahead", ahead).groupBy("dimension", "value").agg(
        F.sum(F.col("revoked") + F.col("others")).alias("cases"), F.sum("revoked").alias("revoked"),
        F.try_divide(F.sum("ahead"), F.sum("revoked") * F.sum("others")).alias("auc"))
