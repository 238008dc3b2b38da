"""Periodic runs of words: stretches in which a text repeats itself back to back.

A run of period q is a longest stretch of words that are equal q places apart,
where no smaller q would do.  Runs are found from the suffixes of a text,
which start at each word.  Suffixes that share their first words lie side by side
in sorted order, and the neighbours' common lengths are the edges of a graph.
As in Kruskal's algorithm, the edges are taken from the longest common length
down, and each one unites two classes of suffixes, kept as ordered positions.
Two positions that become neighbours within their class, no further apart than
the common length, are one period apart in a run.  The smaller class always
joins the larger, so a text of n words takes about n log n steps.

Only texts in which some stretch of words occurs twice get that far, and all
such texts of a batch are sorted together.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.lookup import slices_by_size

FOUND = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def numbered(texts: list[list[bytes]]) -> np.ndarray:
    """All texts' words as numbers, equal words alike, with a number of its own after each text."""
    numbers: dict[bytes, int] = {}
    words = [numbers.setdefault(word, len(numbers)) for text in texts for word in text]
    ends = np.cumsum(list(map(len, texts)))
    return np.insert(np.array(words, dtype=np.int64), ends, len(numbers) + np.arange(len(texts)))


def dense(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and each key's rank among the distinct ones."""
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return order, ranks


def holds_repeats(stream: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For each text, whether ``length`` words in a row may occur in it twice; never wrong about those where they do."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    hashes = owner.astype(np.uint64)
    padded = np.append(stream, np.arange(-length, 0)).astype(np.uint64)
    for shift in range(length):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * multiplier + padded[shift : shift + len(stream)]
    order = np.argsort(hashes)
    twice = hashes[order[1:]] == hashes[order[:-1]]
    found = np.zeros(owner[-1] + 1, dtype=bool)
    found[owner[order[1:][twice]]] = True
    return found


def common_lengths(stream: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, each text's together, and the words that each shares with the one before it."""
    size = len(stream)
    order, ranks = dense(owner * (stream.max() + 1) + stream)
    levels = [ranks]
    while ranks[order[-1]] < size - 1:
        width = 1 << (len(levels) - 1)
        following = np.zeros(size, dtype=np.int64)
        following[:-width] = ranks[width:] + 1
        order, ranks = dense(ranks * (size + 1) + following)
        levels.append(ranks)
    shared = np.zeros(size, dtype=np.int64)
    first, second = order[:-1].copy(), order[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        inside = np.maximum(first, second) < size
        equal = np.zeros(size - 1, dtype=bool)
        equal[inside] = levels[level][first[inside]] == levels[level][second[inside]]
        step = equal.astype(np.int64) << level
        shared[1:] += step
        first += step
        second += step
    return order, shared


def unite_classes(order: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(position, next position of its class, their common length) whenever two positions become neighbours."""
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def top(node: int) -> int:
        while (above := parent.get(node, node)) != node:
            parent[node] = node = parent.get(above, above)
        return node

    for length, a, b in zip(shared[edges].tolist(), order[edges - 1].tolist(), order[edges].tolist(), strict=True):
        a, b = top(a), top(b)
        large, small = members.pop(a, [a]), members.pop(b, [b])
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        members[a] = large
        for number, position in enumerate(small):
            at = bisect_left(large, position)
            if at and not (number and small[number - 1] == large[at - 1]):
                yield large[at - 1], position, length
            if at < len(large) and (number + 1 == len(small) or small[number + 1] > large[at]):
                yield position, large[at], length
            large.insert(at, position)


def find_runs(texts: list[list[bytes]], shortest: int = 12) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of each text, by start and period.

    A run has at least ``shortest`` words and at least two periods.
    """
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not texts:
        return runs
    # A run's words recur one period on, and all but one period of them do so in a row.
    least = (shortest + 1) // 2
    stream, owner = numbered(texts), np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
    chosen = holds_repeats(stream, owner, least)[owner]
    if not chosen.any():
        return runs
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    places = np.flatnonzero(chosen)
    stream, owner, places = stream[chosen], owner[chosen], places - starts[owner[chosen]]
    before = np.where(places > 0, np.roll(stream, 1), -1 - np.arange(len(stream))).tolist()
    text_of, place_of = owner.tolist(), places.tolist()
    for first, second, length in unite_classes(*common_lengths(stream, owner), least):
        period = second - first
        if period <= length and period + length >= shortest and before[first] != before[second]:
            runs[text_of[first]].append((place_of[first], period + length, period))
    return [sorted(own, key=lambda run: (run[0], run[2])) for own in runs]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of every run only the first period."""
    kept, end = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        if start > end:
            kept += words[end:start]
        end = max(end, stop)
    return b" ".join(kept + words[end:])


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """(doc_id, runs, collapsed) of every document.

    ``runs`` lists start, length and period, in words, of every periodic run of
    at least ``shortest`` words and two periods.  ``collapsed`` is the text with
    only the first period of each, its words joined by single spaces.  Words are
    what stands between ASCII blanks.  Null and empty texts have no runs and
    collapse to an empty text; repeated rows give repeated result rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in slices_by_size(batch, "text"):
                texts = [text.as_py().split() for text in group["text"]]
                runs = find_runs(texts, shortest)
                collapsed = [without_repeats(words, own).decode() for words, own in zip(texts, runs, strict=True)]
                listed = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs]
                yield pa.record_batch({"doc_id": group["doc_id"], "runs": pa.array(listed, pa.list_(RUN)), "collapsed": pa.array(collapsed, pa.string())})

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(scan, FOUND)
