"""Packing token sequences: best-two-fit bin packing of whole documents.

Documents are tokenised and only those longer than a sequence are cut.  A
sequence is first filled greedily, always with the longest piece that still
fits.  Then its smallest piece gives way to two unpacked pieces where those two
fill the widened gap more tightly.  Pieces are packed in groups of bounded
size, dealt by a hash of their place, so packing is shared among tasks at any corpus size and
a group wastes at most a few sequences.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carteira.sources.tables import ensure_checkpoint_dir

WORDS_KEPT = 400_000
#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNEVEN_BLANKS = re.compile(r"\s\s|<\||\0")


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: visible ones stand for themselves."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


class WordwiseTokenizer:
    """Token ids of whole texts as little-endian 32-bit values, remembering the ids of words.

    For byte-level vocabularies whose ids follow the order of their merges.
    Their split rule attaches a single space to the word after it and keeps a
    single line end apart, so a text with single blanks only tokenises word by
    word.  Other texts are encoded as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        letters = byte_alphabet()
        ranks = {bytes(letters[letter] for letter in token): number for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items() if all(letter in letters for letter in token)}
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks={token: number for token, number in ranks.items() if token.decode("latin-1") not in special}, special_tokens={})
        self.known: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if UNEVEN_BLANKS.search(text):
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
                continue
            units = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
            if len(self.known) > WORDS_KEPT:
                self.known.clear()
            for unit in set(units).difference(self.known):
                self.known[unit] = np.array(self.words.encode_ordinary(unit), dtype="<u4").tobytes()
            yield b"".join(map(self.known.__getitem__, units))


@cache
def load_tokenizer(path: str) -> WordwiseTokenizer:
    return WordwiseTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_length: int = 1024, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document, ``ids`` as little-endian 32-bit values.

    Each document ends with ``end_id``.  One longer than a sequence is cut
    into full sequences after a first piece that takes the rest.  A null text
    counts as empty and gives the end id alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, end = load_tokenizer(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokenizer.encode_all([text or "" for text in batch["text"].to_pylist()]), strict=True):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % sequence_length or sequence_length, total + 1, sequence_length)] if total > sequence_length else [0, total]
                rows += [(doc_id, n, a, b - a, ids[4 * a : 4 * b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            names = ("doc_id", "piece", "start", "length", "ids")
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], kind) for kind in kinds], names=names)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")


def best_two_fit(lengths: np.ndarray, capacity: int, slack: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, given lengths from 1 to ``capacity``.

    Gaps of up to ``slack`` tokens stay: closing them would use up the small
    pieces that later bins need.
    """
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    next_of = np.concatenate([[0], np.cumsum(left)[:-1]])
    sizes = np.arange(capacity + 1)
    fitting = np.maximum.accumulate(np.where(left > 0, sizes, 0))

    def take(size: int, step: int) -> None:
        """Remove one piece of a size, or put it back; the table of largest fitting sizes follows."""
        left[size] -= step
        if left[size] == (0 if step > 0 else 1):
            above = fitting[size - 1] if step > 0 else size
            changed = slice(size, size + int(np.searchsorted(fitting[size:], fitting[size], side="right")))
            fitting[changed] = above

    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    number = 0
    while largest := int(fitting[capacity]):
        content, gap = [], capacity
        while largest:
            take(largest, 1)
            content.append(largest)
            gap -= largest
            largest = int(fitting[gap])
        if gap > slack and len(content) > 1:
            smallest = content[-1]
            wider = gap + smallest
            first = sizes[1 : wider // 2 + 1][left[1 : wider // 2 + 1] > 0]
            if len(first):
                second = fitting[wider - first]
                valid = (second > first) | (second == first) & (left[first] > 1)
                sums = np.where(valid, first + second, 0)
                best = int(np.argmax(sums))
                if sums[best] > smallest:
                    take(smallest, -1)
                    pair = int(second[best]), int(first[best])
                    for size in pair:
                        take(size, 1)
                    content[-1:] = pair
        offset = 0
        for size in content:
            at = order[next_of[size]]
            next_of[size] += 1
            bins[at], offsets[at] = number, offset
            offset += size
        number += 1
    return bins, offsets


def place_pieces(pieces: DataFrame, sequence_length: int = 1024, group_pieces: int = 30_000) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any more columns) with ``sequence_id`` and ``offset``.

    Groups are dealt by the rows' places in the stored table, so rows that share an id spread as well.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    stored = pieces.checkpoint()
    groups = max(1, -(-stored.count() // group_pieces))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def pack(table: pa.Table) -> pa.Table:
        group = table["_group"][0].as_py()
        table = table.drop_columns(["_group"]).sort_by([("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = best_two_fit(table["length"].to_numpy(), sequence_length)
        return table.append_column("sequence_id", pa.array(bins + (group << 32))).append_column("offset", pa.array(offsets))

    return stored.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("long")).groupBy("_group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 1024) -> DataFrame:
    """Where every piece of every document lies: few sequences of at most ``sequence_length`` tokens.

    The result has ``ids_crc32``, the checksum of a piece's ids, in place of the ids.
    """
    pieces = token_pieces(docs, tokenizer_path, sequence_length)
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), sequence_length)
