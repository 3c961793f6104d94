"""Counts of hashes over a whole corpus, as sorted arrays that workers map into memory.

Tasks count the hashes of their own texts and send each range of the hash space as one compressed
block. One task merges the blocks of a range into a sorted array of hashes beside their counts and
writes both to a folder that every worker mounts. Mixed hashes fill equal ranges equally, however
often single ones occur, and the number of ranges grows with the corpus, so memory stays bounded.
A hash's place in the whole array is its number in the corpus.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.components import keep
from casebook.llm.hashing import TextSlice, slices
from casebook.session import checkpoint_dir

#: Hashes that a task counts before it sends a block, and about as many entries a range holds.
TOKENS_PER_BLOCK = 1 << 21
BLOCK_SCHEMA = "part int, keys binary, counts binary"
#: Ranges that a worker keeps mapped at a time.
OPEN_PARTS = 4096


def pack(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane; the planes of small values are all zeros."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(block: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(block[:8], "little")
    planes = np.frombuffer(pa.decompress(block[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Equal ranges of the hash space, in order."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def blocks(keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """Sorted keys and their counts as one compressed row for each range that has any."""
    owner = part_of(keys, parts)
    some = np.unique(owner)
    edges = np.append(np.searchsorted(owner, some), len(keys))
    cuts = list(zip(edges[:-1], edges[1:], strict=True))
    return pa.RecordBatch.from_arrays([
        pa.array(some.astype(np.int32)), pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
        pa.array([pack(counts[a:b].astype(np.uint32)) for a, b in cuts], pa.binary())], ["part", "keys", "counts"])


def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of all blocks of one range."""
    keys = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in table.column("keys").to_pylist()]
    counts = [unpack(x, np.uint32).astype(np.int64) for x in table.column("counts").to_pylist()]
    return summed(np.concatenate(keys), np.concatenate(counts))


def store(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array so that a repeated or parallel attempt leaves the same whole file."""
    draft = os.path.join(folder, f"{name}.{uuid.uuid4().hex}")
    with open(draft, "wb") as out:
        np.save(out, values)
    os.replace(draft, os.path.join(folder, f"{name}.npy"))


def store_counts(folder: str, name: str, table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """Merge and write one range; its number, keys and counts."""
    keys, counts = merged(table)
    part = table.column("part")[0].as_py()
    store(folder, f"{name}-keys-{part}", keys)
    store(folder, f"{name}-counts-{part}", counts.astype(np.uint32) if counts.max(initial=0) < 1 << 32 else counts)
    return part, keys, counts


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, which must be mounted by all workers."""
    path = checkpoint_dir(spark)
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        raise ValueError(f"memory-mapped arrays need a mounted folder in spark.checkpoint.dir, not {path}")
    path = os.path.join(path, f"{name}-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def counted(texts: DataFrame, keys_of: Callable[[], Callable[[TextSlice], np.ndarray]], parts: int, lower: bool) -> DataFrame:
    """Blocks of the counted hashes of all texts (one column); ``keys_of()`` makes a task's hash function."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held, n = keys_of(), [], 0
        for batch in batches:
            for s in slices(batch.column(0), lower=lower):
                held.append(keys(s))
                n += len(held[-1])
                if n >= TOKENS_PER_BLOCK:
                    yield blocks(*np.unique(np.concatenate(held), return_counts=True), parts)
                    held, n = [], 0
        if n:
            yield blocks(*np.unique(np.concatenate(held), return_counts=True), parts)

    return texts.mapInArrow(run, BLOCK_SCHEMA)


def part_count(texts: DataFrame, text_col: str) -> int:
    """Ranges for the words of a corpus, from its bytes."""
    size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    # Words take five bytes or more on average; shorter ones only make the ranges larger.
    return max(1, size // 5 // TOKENS_PER_BLOCK)


class StoredCounts:
    """The mapped files of one array; a range is opened when a key of it is first looked up."""

    def __init__(self, folder: str, name: str, sizes: list[int]):
        self._folder, self._name, self._parts = folder, name, len(sizes)
        self._sizes = sizes
        self._starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self._open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _part(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        if part not in self._open:
            if len(self._open) >= OPEN_PARTS:
                self._open.clear()
            load = lambda kind: np.load(os.path.join(self._folder, f"{self._name}-{kind}-{part}.npy"), mmap_mode="r")
            self._open[part] = load("keys"), load("counts")
        return self._open[part]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the whole array (-1 where absent) and count (0 where absent) of each key."""
        order = np.argsort(keys)
        wanted = keys[order]
        place, count = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        owner = part_of(wanted, self._parts)
        some = np.flatnonzero(np.diff(owner, prepend=-1))
        for a, b in zip(some, np.append(some[1:], len(owner)), strict=True):
            part = int(owner[a])
            if self._sizes[part]:
                own, counts = self._part(part)
                at = np.minimum(np.searchsorted(own, wanted[a:b]), len(own) - 1)
                hit = np.flatnonzero(own[at] == wanted[a:b])
                to = order[a:b][hit]
                place[to], count[to] = at[hit] + self._starts[part], counts[at[hit]]
        return place, count


def count_words(texts: DataFrame, text_col: str, name: str, lower: bool = False) -> tuple[str, list[int]]:
    """Count the distinct words of all texts; the folder of the array ``words`` and the sizes of its ranges."""
    folder, parts = new_folder(texts.sparkSession, name), part_count(texts, text_col)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        part, keys, _ = store_counts(folder, "words", table)
        return pa.table({"part": pa.array([part], pa.int32()), "entries": [len(keys)]})

    found = keep(counted(texts.select(text_col), lambda: TextSlice.words, parts, lower)
                 .groupBy("part").applyInArrow(merge, "part int, entries long"), "words")
    sizes = [0] * parts
    for row in found.collect():
        sizes[row["part"]] = row["entries"]
    return folder, sizes
