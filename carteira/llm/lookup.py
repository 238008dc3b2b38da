"""Row-wise work on texts: filters by a judgement of each text, finds that must not overlap, and batches cut to a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


class Spans:
    """Places of a text that are already part of a find."""

    def __init__(self, length: int):
        self.taken = bytearray(length)

    def free(self, start: int, end: int) -> bool:
        return self.taken.find(1, start, end) < 0

    def add(self, start: int, end: int) -> None:
        self.taken[start:end] = b"\1" * (end - start)


def rows_where(docs: DataFrame, keep: Callable[[bytes], bool]) -> DataFrame:
    """The rows of ``docs`` whose text ``keep`` accepts; a null text counts as empty.

    Each row is judged by itself, whatever its id.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([keep(text.as_py() or b"") for text in batch["text"].cast(pa.binary())], pa.bool_()))

    return docs.mapInArrow(scan, docs.schema)


def slices_by_size(batch: pa.RecordBatch, column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose texts take up about ``size`` bytes together; one longer text stands alone."""
    part = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(start, end - start) for start, end in pairwise(edges) if end > start)
