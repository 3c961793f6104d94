"""Merkle fingerprints of texts.

A text is a tree: sections (parted by blank lines) hold paragraphs (lines), which hold pieces
(sentences, cut after 80 characters). Each node's digest covers its children's digests, so equal
roots mean equal texts, and two trees are compared branch by branch to find where texts differ.

A fingerprint is one string: the root digest, a colon, then four digest bytes in hex for every
piece, with ``,`` between paragraphs and ``;`` between sections.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

_PIECE = re.compile(r"[^.!?]{1,80}[.!?]*|[.!?]+")
_BRIEF = 8
#: Rows with neighbouring ids that are worked on together, until there are ``MAX_RANGES`` ranges.
ROWS_PER_RANGE = 1024
MAX_RANGES = 1 << 15


def _node(parts: bytes) -> bytes:
    return blake2b(parts, digest_size=16).digest()


def fingerprint(text: str) -> str:
    """The fingerprint of one text; the empty text has a root and no pieces."""
    sections, briefs = [], []
    for section in text.split("\n\n"):
        paragraphs, brief = [], []
        for paragraph in section.split("\n"):
            pieces = [_node(p.encode()) for p in _PIECE.findall(paragraph)]
            paragraphs.append(_node(b"".join(pieces)))
            brief.append(b"".join([p[:_BRIEF // 2] for p in pieces]).hex())
        sections.append(_node(b"".join(paragraphs)))
        briefs.append(",".join(brief))
    return f"{_node(b''.join(sections)).hex()}:{';'.join(briefs)}"


def _pieces(print_: str) -> Counter:
    joined = print_.partition(":")[2].replace(",", "").replace(";", "")
    return Counter([joined[i:i + _BRIEF] for i in range(0, len(joined), _BRIEF)])


def likeness(left: str, right: str) -> float:
    """Share of pieces that two fingerprints have in common, 0 to 1; 1 for equal roots."""
    if left == right:
        return 1.0
    a, b = _pieces(left), _pieces(right)
    return 2 * (a & b).total() / max(a.total() + b.total(), 1)


def differing_paragraphs(left: str, right: str) -> list[tuple[int, int]]:
    """(section, paragraph) numbers, from 0, at which two fingerprints differ; none for equal roots."""
    trees = [[s.split(",") for s in x.partition(":")[2].split(";")] if left != right else [] for x in (left, right)]
    at = lambda tree, s, p: tree[s][p] if s < len(tree) and p < len(tree[s]) else None
    return [(s, p) for s in range(max(map(len, trees))) for p in range(max(len(t[s]) if s < len(t) else 0 for t in trees))
            if at(trees[0], s, p) != at(trees[1], s, p)]


def _half_replaced(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by range and id; each range ends with the borrowed row that follows it."""
    names = ["id", "n_chars", "fingerprint", "edited_sha256", "edited_fingerprint", "near_edited", "near_next"]
    before = None
    for batch in batches:
        out = []
        for id_, text, borrowed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = text or ""
            if before is None and borrowed:
                continue
            own = fingerprint(text)
            if before is not None:
                edited = _half_replaced(before[1], text)
                print_ = fingerprint(edited)
                out.append((before[0], len(before[1]), before[2], sha256(edited.encode()).hexdigest(), print_,
                            likeness(before[2], print_), likeness(before[2], own)))
            before = None if borrowed else (id_, text, own)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*out, strict=True) if out else [[]] * len(names),
            [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2], strict=True)], names)


def _with_ranges(rows: DataFrame) -> DataFrame:
    """Add ``range``, which parts the rows by id into ranges of about equal size, however the ids lie."""
    count = min(max(rows.count() // ROWS_PER_RANGE, 2), MAX_RANGES)
    bounds = rows.approxQuantile("id", [k / count for k in range(1, count)], 0.25 / count)
    splits = [float("-inf"), *sorted(set(bounds or [0.0])), float("inf")]
    return Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(
        rows.withColumn("place", F.col("id").cast("double"))).drop("place")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every text, and of an edited text whose last half comes from the next row.

    The edited text keeps the first half and ends with as many characters of the next text, in
    order of id (after the last, the first). ``near_edited`` and ``near_next`` say how alike the
    text's fingerprint is to the edited text's and to the next text's. A null text counts as empty.
    Ids are whole numbers; rows with a null id are left out, and rows that repeat one follow each
    other by text. Columns other than the two named ones are not read.

    Rows move once, to ranges of ids; each range also gets the first row of the one that follows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    rows = _with_ranges(rows)
    # One row for each range, of which there are at most MAX_RANGES.
    everywhere = Window.orderBy("range")
    firsts = rows.groupBy("range").agg(F.min("id").alias("id")).select("id", F.coalesce(
        F.lag("range").over(everywhere), F.max("range").over(Window.partitionBy())).alias("lent_to"))
    own = F.struct("range", F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("lent_to").alias("range"), F.lit(True).alias("borrowed"))
    dealt = (rows.join(F.broadcast(firsts), "id", "left")
             .select("id", "text", F.explode(F.when(F.col("lent_to").isNull(), F.array(own)).otherwise(F.array(own, lent))).alias("to"))
             .select("id", "text", "to.*"))
    ordered = dealt.repartition("range").sortWithinPartitions("range", "borrowed", "id", "text").select("id", "text", "borrowed")
    return ordered.mapInArrow(_compare, "id long, n_chars long, fingerprint string, edited_sha256 string, "
                              "edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("id", id_col)
