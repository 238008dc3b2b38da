"""Documents that contain benchmark items, found by SimHash over item-sized windows.

A window of as many words as an item slides over each document.  Windows in
which enough five-word shingles occur in the benchmark at all get a SimHash
fingerprint.  Fingerprints are cut into blocks, and an index of the items'
blocks with all their one-bit variants returns every item within the radius:
with ten blocks and 19 differing bits some block differs in at most one bit.
The similarity of the shingles, weighted by how often each occurs, is then
computed exactly.  A document shorter than an item is one window for it, and is
compared with every longer item that shares a shingle with it.

The benchmark is a stated query set.  It is held in memory in parts of bounded
size, one pass over the documents for each part.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.lookup import rows_where

SHINGLE = 5
RADIUS = 19
BLOCKS = ((0, 7), (7, 7), (14, 7), (21, 7), (28, 6), (34, 6), (40, 6), (46, 6), (52, 6), (58, 6))
WORD = re.compile(r"[^\W_]+")
MATCH = "doc_id long, item_id long, similarity double, start_word long, words long"


def words_of(text: bytes) -> list[str]:
    """Runs of letters and digits of any script, without regard to case or to how accents are encoded."""
    return WORD.findall(unicodedata.normalize("NFC", text.decode(errors="replace").casefold()))


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of every five consecutive word codes; zero where a word is unknown."""
    count = len(codes) - SHINGLE + 1
    hashes, known = np.zeros(count, dtype=np.uint64), np.ones(count, dtype=bool)
    for at in range(SHINGLE):
        part = codes[at : at + count]
        hashes = mixed(hashes * np.uint64(31) + part + np.uint64(1))
        known &= part > 0
    return np.where(known, hashes, np.uint64(0))


def window_fingerprint(hashes: np.ndarray) -> int:
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared weight of two sets of counted shingles over their joint weight."""
    shared = sum(min(count, b[shingle]) for shingle, count in a.items() if shingle in b)
    return shared / (a.total() + b.total() - shared)


class BenchmarkIndex:
    """Benchmark items by word count and fingerprint block."""

    def __init__(self, items: Iterable[tuple[int, bytes]], threshold: float):
        self.threshold = threshold
        self.codes: dict[str, int] = {}
        self.items: list[tuple[int, int, int, Counter]] = []
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            if len(words) < SHINGLE:
                continue
            codes = np.array([self.codes.setdefault(word, len(self.codes) + 1) for word in words], dtype=np.uint64)
            hashes = shingle_hashes(codes)
            fingerprint = window_fingerprint(hashes)
            for block, (at, size) in enumerate(BLOCKS):
                value = fingerprint >> at & (1 << size) - 1
                for near in (value, *(value ^ 1 << bit for bit in range(size))):
                    self.blocks[len(words), block, near].append(len(self.items))
            self.items.append((item_id, len(words), fingerprint, Counter(hashes.tolist())))
        distinct = [np.fromiter(shingles, np.uint64, len(shingles)) for _, _, _, shingles in self.items]
        holders, held = np.repeat(np.arange(len(distinct)), list(map(len, distinct))), np.concatenate([np.zeros(0, dtype=np.uint64), *distinct])
        #: Items in order of the shingles they hold, one entry for each; ``first`` is where a shingle's items begin.
        self.holders = holders[np.argsort(held, kind="stable")]
        self.shingles, counts = np.unique(held, return_counts=True)
        self.first = np.cumsum([0, *counts])
        self.sizes = sorted({size for _, size, _, _ in self.items})

    def near_items(self, size: int, fingerprint: int) -> set[int]:
        """Items of ``size`` words within the radius of a fingerprint."""
        candidates = {item for block, (at, bits) in enumerate(BLOCKS) for item in self.blocks.get((size, block, fingerprint >> at & (1 << bits) - 1), ())}
        return {item for item in candidates if (self.items[item][2] ^ fingerprint).bit_count() <= RADIUS}

    def longer_items(self, size: int, shingles: np.ndarray) -> set[int]:
        """Items of more than ``size`` words that hold one of the shingles."""
        at = np.searchsorted(self.shingles, shingles)
        found = [self.holders[self.first[place] : self.first[place + 1]] for place in np.unique(at).tolist()]
        return {item for item in np.unique(np.concatenate(found)).tolist() if self.items[item][1] > size}

    def matches(self, text: bytes) -> Iterator[tuple[int, float, int, int]]:
        """(item, similarity, first word, words) of the best window for each item that a text contains."""
        words = words_of(text)
        if len(words) < SHINGLE or not self.items:
            return
        hashes = shingle_hashes(np.fromiter(map(self.codes.get, words, repeat(0)), dtype=np.uint64, count=len(words)))
        known = np.flatnonzero(hashes)
        where = np.minimum(np.searchsorted(self.shingles, hashes[known]), len(self.shingles) - 1)
        hits = np.zeros(len(hashes) + 1, dtype=np.int64)
        shared = known[self.shingles[where] == hashes[known]]
        hits[shared + 1] = 1
        hits = np.cumsum(hits)
        best: dict[int, tuple[float, int]] = {}
        if len(words) < self.sizes[-1] and len(shared) and len(shared) >= self.threshold * len(hashes):
            weights = Counter(hashes.tolist())
            for item in self.longer_items(len(words), hashes[shared]):
                similarity = weighted_similarity(weights, self.items[item][3])
                if similarity >= self.threshold:
                    best[item] = similarity, 0
        for size in self.sizes:
            count = size - SHINGLE + 1
            needed = math.ceil(2 * self.threshold / (1 + self.threshold) * count - 1e-9)
            if hits[-1] < needed:
                break
            for start in np.flatnonzero(hits[count:] - hits[:-count] >= needed).tolist():
                window = hashes[start : start + count]
                near = self.near_items(size, window_fingerprint(window))
                weights = Counter(window.tolist()) if near else None
                for item in near:
                    similarity = weighted_similarity(weights, self.items[item][3])
                    if similarity >= self.threshold and similarity > best.get(item, (0.0, 0))[0]:
                        best[item] = similarity, start
        for item, (similarity, start) in sorted(best.items()):
            yield self.items[item][0], similarity, start, min(self.items[item][1], len(words))


def benchmark_parts(benchmark: DataFrame, threshold: float, part_bytes: int) -> Iterator[Broadcast[BenchmarkIndex]]:
    """Indexes that together hold all items, each of about ``part_bytes`` bytes of text."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkIndex(((row["item_id"], bytes(row["text"])) for row in rows), threshold))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, part_bytes: int = 8 << 20) -> DataFrame:
    """(doc_id, item_id, similarity, start_word, words) for each benchmark item that a document contains.

    Words are compared without regard to case and punctuation.  Items of
    fewer than five words are no evidence and match nothing, like null and empty
    texts.  Repeated documents or items give repeated rows.  ``benchmark``
    (item_id, text) is read in parts of about ``part_bytes`` bytes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def search(index: Broadcast[BenchmarkIndex]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True) for match in index.value.matches(text.as_py() or b"")]
                if found:
                    yield pa.record_batch(list(map(pa.array, zip(*found, strict=True))), names=[field.split()[0] for field in MATCH.split(", ")])

        return texts.mapInArrow(scan, MATCH)

    return reduce(DataFrame.union, map(search, benchmark_parts(benchmark, threshold, part_bytes)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, part_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    for index in benchmark_parts(benchmark, threshold, part_bytes):
        docs = rows_where(docs, lambda text, index=index: next(index.value.matches(text), None) is None)
    return docs
