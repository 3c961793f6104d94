"""Personal data in texts: exact patterns, plus spans that boosted trees add to them.

Strict patterns with checksums find e-mail addresses, IP addresses, card and phone numbers. Loose
generators propose spans in less regular forms, such as ``name (at) host``, phone numbers without
``+`` and cards written with dots. Gradient-boosted trees judge the proposals that could be valid by
their format and context. They learn from confirmed spans, rewritten into such forms where they
stand, and from proposals that fail a checksum or range. A threshold for each kind, set for
precision on rows held back from the training, selects what is added. Everything is DataFrame
functions and MLlib.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.components import keep

KINDS = ("email", "ip", "card", "phone")
#: The strict patterns. Possessive repeats and look-behinds find the same matches as the plain forms
#: but never rescan a long run of letters or digits.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: The generators: what could be personal data in a less regular form.
LOOSE = {
    "email": r"(?<![^\s<>()\"',;:])[^\s<>()\"',;:@]++[\x20]?(?:@|\(at\)|\[at\])[\x20]?[^\s<>()\"',;:@]*[^\s<>()\"',;:@.!?]",
    "ip": r"(?<![0-9])[0-9]++(?:(?:[.,]|\[\.\]|\(\.\))[0-9]++){3,}+",
    "card": r"[0-9](?:[\x20._-]{0,2}+[0-9]){11,}+",
    "phone": r"(?<![0-9])[+(]{0,2}[0-9](?:[\x20()./-]{0,3}+[0-9]){6,}+",
}
IP_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: About as many rows of each kind, confirmed and failed, are trained on at most; a hash chooses them.
MAX_TRAINING_ROWS = 2_500
PRECISION = 0.99
CONTEXT = 24
FEATURES = ("is_email", "is_ip", "is_card", "is_phone", "letters", "blanks", "dots", "dashes", "brackets",
            "glued_before", "glued_after", "cue", "secret")
_SPAN = "struct<start:int,end:int,value:string>"


def located(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of ``start``, ``end`` (exclusive) and ``value``.

    What a split leaves between the matches has their positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, value: F.struct(F.char_length(gap).alias("gap"), value.alias("value")))
    start = lambda done, x: done["at"] + x["gap"]
    return F.aggregate(
        F.filter(pairs, lambda x: x["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans")),
        lambda done, x: F.struct((start(done, x) + F.char_length(x["value"])).alias("at"), F.concat(done["spans"], F.array(F.struct(
            start(done, x).alias("start"), (start(done, x) + F.char_length(x["value"])).alias("end"), x["value"].alias("value")))).alias("spans")),
        lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn checksum."""
    digits = F.reverse(_digits(value))
    doubled = lambda i: F.substring(digits, i, F.lit(1)).try_cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    total = F.aggregate(F.sequence(F.lit(1), F.greatest(F.char_length(digits), F.lit(1))), F.lit(0),
                        lambda done, i: done + F.coalesce(doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0), F.lit(0)))
    return total % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    """The check that a strict match of ``kind`` must pass, as a condition on its span."""
    count = lambda x: F.char_length(_digits(x["value"]))
    return {"email": lambda x: F.lit(True), "ip": lambda x: x["value"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
            "card": lambda x: F.when(count(x).between(12, 19), luhn(x["value"])).otherwise(False),
            "phone": lambda x: count(x).between(9, 15)}[kind]


def _plausible(kind: str, value: Column) -> Column:
    """Whether a loose form of ``kind`` stands for a value that passes the checks."""
    count = F.char_length(_digits(value))
    return {"email": F.regexp_replace(value, r"\x20?(?:@|\(at\)|\[at\])\x20?", "@").rlike(r"^[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}+$"),
            "ip": F.regexp_replace(value, r"[\[(]\.[\])]", ".").rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
            "card": F.when(count.between(12, 19), luhn(value)).otherwise(False), "phone": count.between(9, 15)}[kind]


def _loosened(kind: str, value: Column, form: Column) -> Column:
    """A confirmed value in one of three less regular forms; ``form`` is 1 to 3."""
    one_of = lambda *forms: F.element_at(F.array(*[F.lit(x) if isinstance(x, str) else x for x in forms]), form)
    bare = F.regexp_replace(value, r"^\+", "")
    return {"email": lambda: F.regexp_replace(value, F.lit("@"), one_of(" (at) ", "(at)", " [at] ")),
            "ip": lambda: F.regexp_replace(value, F.lit(r"\."), one_of("[.]", "(.)", "[.]")),
            "card": lambda: F.regexp_replace(_digits(value), F.lit("([0-9]{4})(?=[0-9])"), one_of("$1.", "$1_", "$1. ")),
            "phone": lambda: one_of(bare, F.regexp_replace(bare, "[^0-9]+", "."), F.regexp_replace(bare, r"^[0-9]{1,3}[\x20.-]+(?=.{9})", ""))}[kind]()


def _proposals(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per text its strict spans and loose proposals, without the text; texts are told apart by hashes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                       F.when(text.rlike("[0-9@]|[(\\[]at[)\\]]"), text).otherwise("").alias("text"))
    # The greatest() keeps the cut inside the text; Spark counts characters from 1.
    in_context = lambda spans: F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"),
        F.substring(F.col("text"), F.greatest(x["start"] - CONTEXT + 1, F.lit(1)), F.least(x["start"], F.lit(CONTEXT))).alias("before"),
        F.substring(F.col("text"), x["end"] + 1, F.lit(CONTEXT)).alias("after")))
    for kind in KINDS:
        rows = rows.withColumn(f"strict_{kind}", in_context(F.filter(located(F.col("text"), STRICT[kind]), _valid(kind))))
        rows = rows.withColumn(f"loose_{kind}", in_context(located(F.col("text"), LOOSE[kind])))
    return rows.drop("text")


def _described(proposals: DataFrame) -> DataFrame:
    """Features of the confirmed spans in a loose form (label 1), and of the proposals that overlap none.

    Of these, those that fail their kind's checks have label 0, and the others none: they may be added.
    """
    def tagged(kind: str, group: str) -> Column:
        spans = F.col(f"{group}_{kind}")
        if group == "loose":
            spans = F.filter(spans, lambda x: ~F.exists(F.concat(*[F.col(f"strict_{k}") for k in KINDS]), lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
        return F.transform(spans, lambda x: F.struct(F.lit(kind).alias("kind"), F.lit(group == "strict").alias("strict"), x.alias("span")))

    rows = (proposals.select("id", "text_hash", F.explode(F.concat(*[tagged(k, g) for k in KINDS for g in ("strict", "loose")])).alias("x"))
            .select("id", "text_hash", "x.kind", "x.strict", "x.span.*"))
    by_kind = lambda of: F.coalesce(*[F.when(F.col("kind") == k, of(k)) for k in KINDS])
    form = (F.pmod(F.xxhash64("text_hash", "start", F.lit("form")), F.lit(3)) + 1).cast("int")
    rows = rows.withColumn("label", F.when(F.col("strict"), 1.0).when(~by_kind(lambda k: _plausible(k, F.col("value"))), 0.0))
    rows = rows.withColumn("value", F.when(F.col("strict"), by_kind(lambda k: _loosened(k, F.col("value"), form))).otherwise(F.col("value")))
    count = lambda pattern: F.regexp_count(F.col("value"), F.lit(pattern)).cast("double")
    features = {
        **{f"is_{k}": F.col("kind") == k for k in KINDS}, "letters": count("[A-Za-z]"), "blanks": count(r"\s"), "dots": count(r"\."),
        "dashes": count("[-_]"), "brackets": count(r"[(\[]"),
        "glued_before": F.col("before").rlike("[A-Za-z0-9]$"), "glued_after": F.col("after").rlike("^[A-Za-z0-9]"),
        "cue": F.col("before").rlike(r"(?i)(?:mail|phone|tel|call|card|visa|fax|contact|\bip\b|host)\W*\w{0,4}\W*$"),
        "secret": F.col("before").rlike(r"(?i)(?<![a-z])(?:token|key|hash|sha|version|id)\W*[0-9a-f]*$"),
    }
    return rows.select("id", "text_hash", "kind", "start", "end", "label", *[features[k].cast("double").alias(k) for k in FEATURES])


def _added(rows: DataFrame) -> DataFrame | None:
    """The proposals that the trees add; None where there is nothing to learn from."""
    rows = keep(rows, "proposals")
    # Two of three hashes train, the third sets the thresholds.
    held = F.pmod(F.xxhash64("text_hash", "start"), F.lit(3)) == 0
    known = rows.where("label IS NOT NULL")
    counts = known.where(~held).groupBy("kind", "label").agg(F.count("*").alias("n")).collect()
    if len({r["label"] for r in counts}) < 2:
        return None
    # Each kind and label has its own share, so that a rare kind is not crowded out.
    share = F.coalesce(*[F.when((F.col("kind") == r["kind"]) & (F.col("label") == r["label"]), MAX_TRAINING_ROWS / r["n"]) for r in counts])
    place = F.pmod(F.xxhash64("text_hash", "start", "kind"), F.lit(1 << 30)) / (1 << 30)
    sample = keep(known.where(~held & (place < share)).orderBy("text_hash", "start", "kind").coalesce(1), "training")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=3).fit(assembler.transform(sample).select("features", "label"))
    scored = lambda df: model.transform(assembler.transform(df)).withColumn("score", vector_to_array("probability")[1])
    # Per kind, the lowest tenth of a score from which on the held-back rows are precise enough.
    tenths = scored(known.where(held)).select("kind", "label", F.floor(F.col("score") * 10).alias("tenth"))
    from_tenth = F.explode(F.sequence(F.lit(5), F.lit(9))).alias("threshold")
    limits = (tenths.groupBy("kind", "tenth").agg(F.sum("label").alias("right"), F.count("*").alias("n"))
              .select("kind", "tenth", "right", "n", from_tenth).where("tenth >= threshold")
              .groupBy("kind", "threshold").agg((F.sum("right") / F.sum("n")).alias("precision"))
              .where(F.col("precision") >= PRECISION).groupBy("kind").agg((F.min("threshold") / 10).alias("threshold")))
    return (scored(rows.where("label IS NULL")).join(F.broadcast(limits), "kind").where("score >= threshold")
            .select("id", "text_hash", "kind", "start", "end"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text_hash``, ``strict`` and ``added`` for every row.

    Both are arrays of spans (``start``, ``kind_no``, ``kind``, ``end``; code points, end exclusive) in order of
    start, then kind. A null text counts as empty and has no spans. Of rows that repeat both id
    and text, each gets the same spans. Columns other than the two named ones are not read.
    """
    proposals = keep(_proposals(docs, id_col, text_col), "spans")

    def of(kind: str) -> Column:
        return F.transform(f"strict_{kind}", lambda x: F.struct(
            x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), F.lit(kind).alias("kind"), x["end"].alias("end")))

    found = proposals.select("id", "text_hash", F.array_sort(F.concat(*map(of, KINDS))).alias("strict"))
    added = _added(_described(proposals))
    none = F.array().cast("array<struct<start:int,kind_no:int,kind:string,end:int>>")
    if added is None:
        return found.withColumn("added", none).withColumnRenamed("id", id_col)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    added = added.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("start", order.alias("kind_no"), "kind", "end"))).alias("added"))
    return (found.join(added.withColumnRenamed("id", "added_id").withColumnRenamed("text_hash", "added_hash"),
                       F.col("id").eqNullSafe(F.col("added_id")) & (F.col("text_hash") == F.col("added_hash")), "left")
            .select("id", "text_hash", "strict", F.coalesce("added", none).alias("added")).withColumnRenamed("id", id_col))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, as ``[email]``.

    Overlapping spans are replaced together, under the kind of the first. All columns and rows stay;
    a null text stays null.
    """
    spans = (find_personal_data(docs, id_col, text_col).select(F.col(id_col).alias("span_id"), F.col("text_hash").alias("span_hash"),
             F.array_sort(F.concat("strict", "added")).alias("spans")).where("size(spans) > 0").distinct())
    text = F.col("text")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("span_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("span_hash")), "left")
    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda done, x: F.struct(
        F.greatest(done["at"], x["end"]).alias("at"),
        F.when(x["start"] < done["at"], done["out"]).otherwise(F.concat(
            done["out"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit("["), x["kind"], F.lit("]"))).alias("out")),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    clean = F.when(F.col("spans").isNull(), text).otherwise(clean)
    return joined.select(*[clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
