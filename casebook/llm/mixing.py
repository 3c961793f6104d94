"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. Slot i looks up the golden-ratio point ``i * 0.618... mod 1`` in the
cumulative target shares, so each source comes up evenly all along the mix, at its share. Slots
are ranked within their source, the source's shuffled documents form one stream of words cut
into as many equal blocks as it has slots, and slot and block meet by rank. A source whose target is
above its size repeats its stream.

Sources are planned in a table with one row for each, so there may be any number of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.components import keep
from casebook.operators.sizing import broadcast_if_small

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Words in a slot's block, on average.
BLOCK_WORDS = 1000
GOLDEN = (math.sqrt(5) - 1) / 2
#: Slots that are ranked together: 2 to the power of this.
_CHUNK_BITS = 16
#: Documents whose running totals are taken together.
_ROWS_PER_PART = 4000
#: Sources up to this many are broadcast to joins, about 100 bytes each.
MAX_BROADCAST_SOURCES = 500_000


def plan_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_no``, ``source_size`` and ``target``: the words each source should give.

    ``sources`` has ``source`` and ``size``. By name in code-point order, null last, they take the weights in
    turn. Targets share the size of all sources by weight, at most ``max_repeats`` times a source's own.
    What a full source cannot take is shared among the others, until none is above its limit.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")  # one row for each source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    planned = keep(sources.select("source", F.col("size").alias("source_size"), (F.row_number().over(order) - 1).alias("source_no"))
                   .withColumn("weight", weight), "sources")
    limit = F.col("source_size") * float(max_repeats)
    share, full = 0.0, -1
    while True:  # the share of a unit of weight only grows, so a full source stays full
        above = F.lit(share) * F.col("weight") > limit
        size, taken, open_, now = planned.agg(F.sum("source_size"), F.sum(F.when(above, limit).otherwise(0.0)),
                                              F.sum(F.when(above, 0.0).otherwise(F.col("weight"))), F.count_if(above)).first()
        if now == full or not open_:
            break
        share, full = (size - taken) / open_, now
    return planned.select("source", "source_no", "source_size", F.least(F.lit(share) * F.col("weight"), limit).alias("target"))


def schedule(plan: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``source_no`` and ``slot_rank`` (within the source, from 0) of every slot."""
    order = Window.orderBy("source_no")
    upto = lambda last: F.coalesce(F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, last)), F.lit(0.0))
    shares = keep(plan.where("target > 0").select("source_no", "target", upto(-1).alias("low"), upto(0).alias("high")), "shares")
    count, total = shares.agg(F.count("*"), F.max("high")).first()
    if not count:
        return shares.select(F.lit(0).cast("long").alias("slot"), "source_no", F.lit(0).cast("long").alias("slot_rank"))
    # The last source also takes the point that rounding leaves above the sum.
    high = F.when(F.col("high") == total, 2 * total).otherwise(F.col("high"))
    # Points and shares meet in as many equal bins as there are sources.
    cell = lambda x: F.least(F.floor(x / total * count), F.lit(count - 1))
    ranges = shares.select("source_no", "low", high.alias("high"), F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))).alias("bin"))
    points = plan.sparkSession.range(slots).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1 * total).alias("point"))
    met = (points.withColumn("bin", cell(F.col("point"))).join(broadcast_if_small(ranges, 2 * MAX_BROADCAST_SOURCES), "bin")
           .where("point >= low AND point < high").select("slot", "source_no", F.shiftright("slot", _CHUNK_BITS).alias("chunk")))
    near = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot")) - 1
    met = keep(met.withColumn("near_rank", near), "slots")
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = met.groupBy("chunk", "source_no").agg(F.count("*").alias("n"))
    counts = counts.select("chunk", "source_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return met.join(counts, ["chunk", "source_no"]).select("slot", "source_no", (F.col("base") + F.col("near_rank")).alias("slot_rank"))


def _streams(sized: DataFrame, seed: int, rows: int) -> DataFrame:
    """Where each document starts in its source's shuffled stream.

    The shuffle is the order of a hash. Its leading bits cut a source into parts, whose totals are
    summed first, so no task sorts a whole source.
    """
    bits = max(0, math.ceil(math.log2(max(rows / _ROWS_PER_PART, 1))))
    place = F.xxhash64("id", F.lit(seed))
    placed = sized.withColumn("place", place).withColumn("part", F.shiftright("place", 64 - bits) if bits else F.lit(0).cast("long"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("source_no", "part").agg(F.sum("size").alias("total"))
    parts = parts.select("source_no", "part", F.coalesce(F.sum("total").over(earlier(Window.partitionBy("source_no").orderBy("part"))), F.lit(0)).alias("base"))
    inside = earlier(Window.partitionBy("source_no", "part").orderBy("place", "id"))
    return (placed.withColumn("near", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, ["source_no", "part"])
            .select("id", "source_no", "size", (F.col("base") + F.col("near")).alias("start")))


def _wide(number: str) -> str:
    """As a decimal: the products below grow with the square of a source's target, beyond 64 bits for large ones."""
    return f"cast({number} AS decimal(19, 0))"


def block_of(word: str) -> Column:
    """The block that holds a word, of the ``n_slots`` equal blocks of ``length`` words."""
    return F.expr(f"({_wide(f'{word} + 1')} * cast(n_slots AS decimal(18, 0)) - 1) div {_wide('length')}")


def first_word(block: str) -> Column:
    """The word at which a block begins."""
    return F.expr(f"{_wide(block)} * cast(length AS decimal(18, 0)) div {_wide('n_slots')}")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 1, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The mix, and what it takes of each document.

    The mix has one row for each piece of a document in a slot: ``slot``, the id, ``at`` (its first
    word's place in the source's stream) and ``words``. The second table has the id, ``source_no``,
    ``size`` (words of the text), ``source_size``, ``target`` (of its source) and ``taken``.

    Sources take the weights in turn, by name in code-point order with null last. A null text has
    no words. Rows with a null id are left out; of rows that repeat an id, the longest counts, and
    of equals the last source by name. Reruns give the same mix.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.struct(size.alias("size"), F.col(source_col).alias("source")).alias("x")).where("id IS NOT NULL")
    counted = keep(rows.groupBy("id").agg(F.max("x").alias("x")).select("id", "x.size", "x.source"), "sizes")
    documents, words = counted.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    plan = plan_targets(counted.groupBy("source").agg(F.sum("size").alias("size")), weights)
    slots = -(-words // BLOCK_WORDS)
    planned = keep(schedule(plan, slots), "schedule")
    found = planned.groupBy("source_no").agg(F.count("*").alias("n_slots"))
    plan = keep(plan.join(found, "source_no", "left").select(
        F.col("source").alias("name"), "source_no", "source_size", "target", F.floor("target").alias("length"), "n_slots"), "plan")
    # A source too small to be met by any point gets one slot after all others.
    missed = plan.where("n_slots IS NULL AND length > 0").select((F.col("source_no") + slots).alias("slot"), "source_no", F.lit(0).alias("slot_rank"))
    planned = planned.union(missed)
    plan = broadcast_if_small(plan.fillna(1, ["n_slots"]), MAX_BROADCAST_SOURCES)
    sized = keep(counted.join(plan, F.col("source").eqNullSafe(F.col("name")))
                 .select("id", "size", "source_no", "source_size", "target"), "sized")
    streams = _streams(sized, seed, documents).where("size > 0").join(plan.select("source_no", "source_size", "length", "n_slots"), "source_no")
    # The stream runs on from its start until the source has given its target. Block k of n is
    # [k * length / n, (k + 1) * length / n) in whole words.
    turns = streams.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
    turns = turns.withColumn("start", F.col("start") + F.col("turn") * F.col("source_size")).where("start < length")
    turns = turns.withColumn("stop", F.least(F.col("start") + F.col("size"), "length"))
    pieces = turns.withColumn("slot_rank", F.explode(F.sequence(block_of("start"), block_of("stop - 1"))))
    pieces = pieces.select("source_no", "slot_rank", "id", F.greatest("start", first_word("slot_rank")).alias("at"), F.least("stop", first_word("slot_rank + 1")).alias("to"))
    mix = keep(pieces.join(planned, ["source_no", "slot_rank"]).select("slot", "id", "at", (F.col("to") - F.col("at")).alias("words")).where("words > 0"), "mix")
    taken = mix.groupBy("id").agg(F.sum("words").alias("taken"))
    summary = sized.join(taken, "id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return mix.withColumnRenamed("id", id_col), summary.withColumnRenamed("id", id_col)


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 1, id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as whole documents: each row comes as often as the mix takes its words.

    What is left of a share is rounded by a hash, up as often as the share says, so each source
    keeps its target. A document is an id with its text and source: rows that share an id, or have none,
    are mixed apart, and rows equal in all three are one document. Rows without words are not in the mix.
    """
    key = F.concat_ws(":", F.coalesce(F.col(id_col).cast("string"), F.lit("-")), F.xxhash64(text_col, F.col(source_col).isNull(), source_col))
    rows = docs.select(key.alias("key"), F.col(text_col).alias("text"), F.col(source_col).alias("source"), F.struct(*docs.columns).alias("row"))
    _, summary = mix_sources(rows, weights, seed, "key", "text", "source")
    chance = F.pmod(F.xxhash64("key", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    copies = summary.where("taken > 0").select("key", F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("copies")).where("copies > 0")
    return (rows.select("key", "row").dropDuplicates(["key"]).join(copies, "key")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
