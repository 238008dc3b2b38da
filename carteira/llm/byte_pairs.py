"""Byte-level BPE: texts to token ids by merge ranks, and back.

A text is cut into pieces by a split pattern, and each piece is merged on its
own: of all neighbouring tokens whose joined bytes are in the vocabulary, the
pair of least rank, leftmost among equals, becomes one token, until no pair is
left.  A segment tree over the piece's byte positions holds each position's
pair rank and, above them, the least of every span.  Its root therefore names
the next merge, and a merge changes three leaves only, so a piece of n bytes
takes n log n steps, even if the whole text is one piece.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.lookup import slices_by_size

#: Contractions, words, numbers, other signs (each with one space before them) and blanks.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that begin and end where pieces do: all between two blanks, with one space before it, and blanks.
STRETCH = re.compile(f" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")
#: Stands for "no pair here"; above every rank.
NOTHING = 1 << 62


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece of a text."""
    size = len(piece)
    leaves = 1 << (size - 1).bit_length()
    rank_of = ranks.get
    tokens = [piece[at : at + 1] for at in range(size)]
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    # A leaf is the rank of the pair that starts there, then the position, as one number.
    tree = [NOTHING] * leaves
    tree += [rank_of(piece[at : at + 2], NOTHING) * leaves + at for at in range(size - 1)]
    tree += [NOTHING] * (2 * leaves - len(tree))
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    while tree[1] < NOTHING:
        at = tree[1] % leaves
        joined, earlier = after[at], before[at]
        following = after[at] = after[joined]
        token = tokens[at] = tokens[at] + tokens[joined]
        changes = [(joined, NOTHING), (at, NOTHING)]
        if following < size:
            before[following] = at
            changes[1] = at, rank_of(token + tokens[following], NOTHING) * leaves + at
        if earlier >= 0:
            changes.append((earlier, rank_of(tokens[earlier] + token, NOTHING) * leaves + earlier))
        for position, value in changes:
            node = leaves + position
            while node and tree[node] != value:
                tree[node] = value
                other = tree[node ^ 1]
                node >>= 1
                if other < value:
                    value = other
    ids, at = [], 0
    while at < size:
        ids.append(ranks[tokens[at]])
        at = after[at]
    return ids


class Encoder:
    """Texts to token ids; words seen lately are remembered.

    The short pieces of many words are merged side by side, one tree in each row
    of an array; long pieces are merged one by one.
    """

    def __init__(self, ranks: dict[bytes, int], room: int = 300_000, row_bytes: int = 32):
        self.ranks, self.room, self.row_bytes = ranks, room, row_bytes
        self.known: dict[str, bytes] = {}
        self.byte_ids = np.array([ranks[bytes([code])] for code in range(256)])
        joins = sorted(
            (ranks[token[:cut]] * len(ranks) + ranks[token[cut:]], rank) for token, rank in ranks.items() for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks
        )
        self.pairs, self.joined = np.array([*joins, (1 << 62, NOTHING)]).T.copy()

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * len(self.ranks) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.joined[at], NOTHING)

    def merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each piece, by the steps of ``merge_pairs`` in all rows at once."""
        leaves = 1 << (max(map(len, pieces)) - 1).bit_length()
        sizes = np.array(list(map(len, pieces)))
        places = np.arange(leaves)
        tokens = self.byte_ids[np.frombuffer(b"".join([piece.ljust(leaves, b"\0") for piece in pieces]), np.uint8).reshape(-1, leaves)]
        alive = places < sizes[:, None]
        ranks = np.where(alive[:, 1:], self.pair_ranks(tokens[:, :-1], tokens[:, 1:]), NOTHING)
        tree = np.full((len(pieces), 2 * leaves), NOTHING)
        tree[:, leaves:-1] = np.where(ranks < NOTHING, ranks * leaves + places[:-1], NOTHING)
        width = leaves
        while width > 1:
            tree[:, width // 2 : width] = np.minimum(tree[:, width : 2 * width : 2], tree[:, width + 1 : 2 * width : 2])
            width //= 2
        # From here on a position is counted over all rows, and so is a node of the trees.
        before, after = np.tile(places - 1, len(pieces)), np.tile(places + 1, len(pieces))
        nodes, token_at, living = tree.ravel(), tokens.ravel(), alive.ravel()

        def update(row: np.ndarray, at: np.ndarray, values: np.ndarray | int) -> None:
            root, node = row * 2 * leaves, leaves + at
            nodes[root + node] = values
            for _ in range(leaves.bit_length() - 1):
                node = node >> 1
                left = root + 2 * node
                nodes[root + node] = np.minimum(nodes[left], nodes[left + 1])

        def pair(row: np.ndarray, at: np.ndarray, right: np.ndarray) -> np.ndarray:
            ranks = self.pair_ranks(token_at[row * leaves + at], token_at[row * leaves + right])
            return np.where(ranks < NOTHING, ranks * leaves + at, NOTHING)

        row = np.flatnonzero(tree[:, 1] < NOTHING)
        while len(row):
            rank, at = np.divmod(tree[row, 1], leaves)
            here = row * leaves
            joined, earlier = after[here + at], before[here + at]
            following = after[here + at] = after[here + joined]
            token_at[here + at], living[here + joined] = rank, False
            update(row, joined, NOTHING)
            more = following < sizes[row]
            before[here[more] + following[more]] = at[more]
            values = np.full(len(row), NOTHING)
            values[more] = pair(row[more], at[more], following[more])
            update(row, at, values)
            led = earlier >= 0
            update(row[led], earlier[led], pair(row[led], earlier[led], at[led]))
            row = row[tree[row, 1] < NOTHING]
        ids, ends = tokens[alive].astype("<u4").tobytes(), np.cumsum(alive.sum(axis=1)) * 4
        return [ids[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def merge(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Packed token ids by piece; a piece that is a token is not merged."""
        ids: dict[bytes, bytes] = {}
        least = 0
        for most in (8, 16, self.row_bytes):
            rows = [piece for piece in pieces if least < len(piece) <= most and piece not in self.ranks]
            if rows:
                ids |= zip(rows, self.merge_rows(rows), strict=True)
            least = most
        for piece in pieces:
            if piece not in ids:
                ids[piece] = np.array([self.ranks[piece]] if piece in self.ranks else merge_pairs(piece, self.ranks), dtype="<u4").tobytes()
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit token ids of each text."""
        words = [STRETCH.findall(text) for text in texts]
        distinct = set(chain.from_iterable(words))
        if len(self.known) > self.room:
            self.known = {}
        parts = {word: [part.encode() for part in SPLIT.findall(word)] for word in distinct if word not in self.known}
        ids = self.merge(list(set(chain.from_iterable(parts.values()))))
        self.known |= {word: b"".join(map(ids.__getitem__, pieces)) for word, pieces in parts.items()}
        return [b"".join(map(self.known.__getitem__, text)) for text in words]


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks by token, from a file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def shared_encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(read_ranks(path))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) of every document; ``ids`` holds little-endian unsigned 32-bit token ids.

    Null and empty texts have no ids.  Marks such as ``<|endoftext|>`` are
    ordinary text.  Repeated rows give repeated result rows; other columns are
    left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ranks_path)
        for batch in batches:
            for group in slices_by_size(batch, "text", 1 << 20):
                ids = encoder.encode(group["text"].to_pylist())
                yield pa.record_batch({"doc_id": group["doc_id"], "ids": pa.array(ids, pa.binary())})

    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(scan, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) with a column ``decoded``, the bytes that the ids stand for; null for null ids."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
        for batch in batches:
            known = [ids.as_py() for ids in batch["ids"]]
            texts = [None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in known]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": pa.array(texts, pa.binary())})

    return encoded.select("doc_id", "ids").mapInArrow(scan, "doc_id long, ids binary, decoded binary")
