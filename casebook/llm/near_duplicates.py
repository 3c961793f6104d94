"""Near-duplicate texts by circulant MinHash, banding and exact Jaccard verification.

A text is its set of distinct five-word shingles. Two fixed permutations of the 32-bit hash space
make the whole signature: the first scatters the shingles, the second, shifted circularly by k,
gives coordinate k as its minimum. Texts that agree on all coordinates of a band share a bucket.

Texts with equal sets are one class from the start. In a bucket, each class is first compared with two
pivots, the best connected class and the one with the smallest hash of its id. Pairs whose signatures could belong to alike
sets are checked on the full sets, and links become components. That settles nearly all of a large
group of copies at a cost in proportion to its rows. Only classes that are still apart from their
bucket's largest component are then compared with everything else in the bucket, in blocks, so no
pair of classes that share a bucket is left out unless they are in one component already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.components import keep, smallest_reachable
from casebook.llm.hashing import TextSlice, mix, slices

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
COORDINATES = 128
BAND_ROWS = 4
#: A pair goes on to the exact check if half its coordinates agree; at a similarity of 0.75,
#: fewer agree once in about 10**9 pairs.
SIGNATURE_PERCENT = 50
#: Ids of texts to verify are broadcast up to this many (8 bytes each), else joined by a shuffle.
MAX_BROADCAST_IDS = 2_000_000
#: Classes of a bucket that are still apart are compared in blocks of about so many classes and shingles.
BLOCK_CLASSES = 64
BLOCK_SHINGLES = 1 << 17
_BLOCK = 1 << 14


def shingle_sets(s: TextSlice) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    words = s.words()
    grams, offsets = s.windows(words, SHINGLE_WORDS)
    sets = [np.unique(grams[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    lengths = np.diff(s.word_offsets)
    for d in np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS)):
        own = words[s.word_offsets[d]:s.word_offsets[d + 1]]
        whole = np.uint64(len(own))
        for w in own:
            whole = mix(np.array([whole ^ w]))[0] + np.uint64(1)
        sets[d] = np.array([whole])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """``COORDINATES`` circulant MinHash values of each non-empty set."""
    out = np.full((len(sets), COORDINATES), 0xFFFFFFFF, np.uint32)
    sizes = np.array([len(x) for x in sets])
    first = 0
    while first < len(sets):
        last = max(first + 1, int(np.searchsorted(np.cumsum(sizes[first:]), _BLOCK, "right")) + first)
        # The sets hold mixed hashes already: their upper halves are the first permutation's values.
        items = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.concatenate([[0], np.cumsum(sizes[first:last])[:-1]])
        moved, spare = np.empty_like(items), np.empty_like(items)
        for k in range(COORDINATES):
            np.subtract(items, np.uint32(k), out=moved)
            for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
                np.right_shift(moved, np.uint32(shift), out=spare)
                np.bitwise_xor(moved, spare, out=moved)
                np.multiply(moved, np.uint32(factor), out=moved)
            out[first:last, k] = np.minimum.reduceat(moved, starts)
        first = last
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = mix(np.arange(1, BAND_ROWS + 2, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for s in slices(batch.column(1), lower=True):
            sets = shingle_sets(s)
            some = [x for x in sets if len(x)]
            signed = np.zeros((s.count, COORDINATES), np.uint32)
            filled = np.array([len(x) > 0 for x in sets], bool)
            if some:
                signed[filled] = signatures(some)
            rows = signed.reshape(s.count, -1, BAND_ROWS).astype(np.uint64)
            bands = mix((rows * weights[:BAND_ROWS]).sum(2, dtype=np.uint64) + np.arange(rows.shape[1], dtype=np.uint64) * weights[-1])
            digests = [x.sum(dtype=np.uint64).tobytes() + mix(x).sum(dtype=np.uint64).tobytes() for x in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(s.first, s.count), pa.array([len(x) for x in sets], pa.int64()), pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), pa.array(bands.view(np.int64).ravel())),
                pa.array([row.tobytes() for row in signed.astype(np.uint8)], pa.binary())],
                ["id", "n_shingles", "digest", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in slices(batch.column(1), lower=True):
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(s.first, s.count), pa.array(
                [x.view(np.int64) for x in shingle_sets(s)], pa.list_(pa.int64()))], ["id", "shingles"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of which enough coordinates agree, compared a batch at a time."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, COORDINATES) for k in (2, 3))
        yield batch.select([0, 1]).filter(pa.array(100 * (left == right).sum(1) >= SIGNATURE_PERCENT * COORDINATES))


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """``bucket`` and ``id`` of classes that share a bucket, with its pivots ``best`` and ``drawn``."""
    rows = classes.select("id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    rows = keep(rows.join(shared, "bucket"), "buckets")
    reach = rows.groupBy("id").agg(F.sum("size").alias("reach"))
    # The same classes tend to be pivots of all the buckets of a group, so few distinct pairs arise.
    best = F.max_by("id", F.struct("reach", "id"))
    drawn = F.min_by("id", F.struct(F.xxhash64("id"), "id"))
    pivots = rows.join(reach, "id").groupBy("bucket").agg(best.alias("best"), drawn.alias("drawn"))
    return keep(rows.join(pivots, "bucket").select("bucket", "id", "best", "drawn"), "pivots")


def _pivot_pairs(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of each class with the pivots of its buckets, if their signatures are alike."""
    pairs = (buckets.select("id", F.explode(F.array_distinct(F.array("best", "drawn"))).alias("pivot")).where("id <> pivot")
             .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct())
    sketches = classes.select("id", "sketch")
    return (pairs.join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(_alike, "a long, b long"))


def _block(column: pa.Array, row: int, value: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Ids, components and values of the classes in one block."""
    classes = column[row].values
    return np.asarray(classes.field("id")), np.asarray(classes.field("component")), classes.field(value)


def _alike_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The classes of two blocks that have an alike signature in another component, each once a batch."""
    for batch in batches:
        found = [np.zeros((0, 2), np.int64)]
        for row in range(batch.num_rows):
            (ids, own, left), (others, their, right) = (_block(batch.column(k), row, "sketch") for k in (1, 2))
            left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, COORDINATES) for x in (left, right))
            agree = np.stack([(x == right).sum(1) for x in left])
            alike = (100 * agree >= SIGNATURE_PERCENT * COORDINATES) & (own[:, None] != their[None])
            some = np.union1d(ids[alike.any(1)], others[alike.any(0)])
            found.append(np.stack([np.full(len(some), batch.column(0)[row].as_py()), some], 1))
        rows = np.unique(np.concatenate(found), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["bucket", "id"])


def common_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Sizes of the intersections of all sets of ``left`` with all of ``right``, by matrix products."""
    flat = [(np.repeat(np.arange(len(x)), x.value_lengths()), np.asarray(x.flatten())) for x in (left, right)]
    shared = np.intersect1d(flat[0][1], flat[1][1])
    common = np.zeros((len(left), len(right)), np.int64)
    for first in range(0, len(shared), _BLOCK):
        some = shared[first:first + _BLOCK]
        present = []
        for (owner, items), count in zip(flat, common.shape, strict=True):
            place = np.minimum(np.searchsorted(some, items), len(some) - 1)
            hit = some[place] == items
            present.append(np.zeros((count, len(some)), np.float32))
            present[-1][owner[hit], place[hit]] = 1
        common += (present[0] @ present[1].T).astype(np.int64)
    return common


def _links_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components that a link joins between two blocks, by the full shingle sets."""
    for batch in batches:
        for row in range(batch.num_rows):
            (_, own, left), (_, their, right) = (_block(batch.column(k), row, "shingles") for k in (1, 2))
            common = common_sizes(left, right)
            union = np.asarray(left.value_lengths())[:, None] + np.asarray(right.value_lengths())[None] - common
            x, y = np.nonzero((100 * common >= SIMILAR_PERCENT * union) & (own[:, None] != their[None]))
            joined = np.unique(np.stack([own[x], their[y]], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(joined[:, 0]), pa.array(joined[:, 1])], ["a", "b"])


def _block_pairs(rows: DataFrame, value: str) -> DataFrame:
    """Blocks of the classes outside their bucket's largest component, each with all blocks of the bucket."""
    def blocks(some: DataFrame, name: str) -> DataFrame:
        return (some.groupBy("bucket", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
                .agg(F.collect_list(F.struct("id", "component", value)).alias(name)).drop("block"))

    return blocks(rows.where("component <> largest"), "left").join(blocks(rows, "right"), "bucket").select("bucket", "left", "right")


def _links_still_missing(buckets: DataFrame, classes: DataFrame, found: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between components whose classes share a bucket but weren't compared so far."""
    rows = (buckets.where("id <> best AND id <> drawn").join(classes.select("id", "n_shingles", "sketch"), "id").join(found, "id", "left")
            .select("bucket", "id", F.coalesce("component", "id").alias("component"), "n_shingles", "sketch"))
    parts = rows.groupBy("bucket", "component").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"))
    blocks = F.ceil(F.sum("size") / BLOCK_CLASSES + F.sum("shingles") / BLOCK_SHINGLES)
    apart = (parts.groupBy("bucket").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), blocks.alias("blocks"),
                                         F.count("*").alias("parts")).where("parts > 1").drop("parts"))
    rows = keep(rows.join(apart, "bucket"), "apart")
    alike = keep(_block_pairs(rows, "sketch").mapInArrow(_alike_in_blocks, "bucket long, id long").distinct(), "alike")
    sets = _shingles(texts, alike.select("id").distinct())
    rows = rows.drop("sketch").join(alike, ["bucket", "id"], "left_semi").join(sets, "id")
    return keep(_block_pairs(rows, "shingles").mapInArrow(_links_in_blocks, "a long, b long").distinct(), "missing-links")


def _shingles(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the texts with these ids."""
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return keep(texts.join(ids, "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>"), "shingles")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    sets = _shingles(texts, pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    joined = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    return joined.where(100 * common >= SIMILAR_PERCENT * (F.size("left") + F.size("right") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row with an id.

    Texts are linked when their shingle sets have a Jaccard similarity of 0.75 or more.
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the row that bears
    it. A null or wordless text has no shingles and stays alone. Ids are whole numbers; rows with a
    null id are left out, and rows that repeat an id are linked with each other through it.
    Columns other than the two named ones are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    signed = keep(texts.mapInArrow(_sign, "id long, n_shingles long, digest binary, bands array<long>, sketch binary"), "signed")
    first = (signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first")))
    members = keep(signed.select("id", "n_shingles", "digest").join(first, "digest", "left")
                   .select("id", "n_shingles", F.coalesce("first", "id").alias("first")), "classes")
    classes = signed.where("n_shingles > 0").join(members.where("id = first").select("id"), "id", "left_semi")
    buckets = _shared_buckets(classes)
    found = smallest_reachable(_verified(keep(_pivot_pairs(buckets, classes), "pairs"), texts))
    missing = _links_still_missing(buckets, classes, found, texts)
    if not missing.isEmpty():
        found = smallest_reachable(found.toDF("a", "b").union(missing))
    return (members.join(found.select(F.col("id").alias("first"), "component"), "first", "left")
            .select("id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("id")).withColumnRenamed("id", id_col))
