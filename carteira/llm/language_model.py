"""Log-probabilities of texts under a backoff automaton of word n-grams.

A state is a context of up to two words.  Its arcs are the n-grams that occur
at least twice in the training texts, and its failure arc leads to the context
without its first word and costs the context's backoff weight.  The automaton
grows with the corpus, so no process ever holds it.  Texts are cut into chunks,
and each chunk learns the counts and weights of just the n-grams that it holds.

This takes three exchanges.  In each, every chunk sends numbers under the keys
of its distinct n-grams, the numbers of all chunks are added up by range of
keys, and each chunk gets back the sums for its own keys:

1. counts of words and word pairs;
2. counts of triples whose pairs both occur at least twice (no other triple can),
   and how many of each word's occurrences its arcs leave over;
3. how many of each pair's occurrences its arcs leave over.

However common an n-gram is, it enters an exchange once per chunk.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.llm.decontamination import mixed
from carteira.sources.tables import ensure_checkpoint_dir, ensure_schema, overwrite_table

#: The token that ends each text; words hold no blanks, so no word equals it.
END = b" "
CHUNK_TOKENS = 1_000_000
LEAST_COUNT = 2
DISCOUNT = 0.6
SPARE_BITS = 24
#: The key under which chunks add up the number of distinct words.
DISTINCT = np.zeros(1, dtype=np.uint64)
CHUNK = "tokens long, trained long, doc_ids array<long>, learn array<boolean>, lengths array<int>, stream binary, words binary"


def tokens(text: bytes) -> list[bytes]:
    """Words of a text, ASCII letters lower-cased, and the end token."""
    return [*text.lower().split(), END]


def pack(values: np.ndarray) -> bytes:
    """Numbers with equal bytes of all side by side, compressed."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def shortened(numbers: np.ndarray) -> np.ndarray:
    """Fractions rounded to 24 significant bits, so that they pack into half the bytes; whole numbers stay exact."""
    rounded = ((numbers.view(np.int64) + (1 << 28)) >> 29 << 29).view(np.float64)
    return np.where(numbers == np.floor(numbers), numbers, rounded)


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts as word numbers, with a key for each number; the end token has number 0."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    chunk: list[tuple[int | None, bool, np.ndarray]] = []

    def finished() -> pa.RecordBatch:
        doc_ids, learn, texts = zip(*chunk, strict=True)
        lengths = list(map(len, texts))
        row = {
            "tokens": sum(lengths),
            "trained": sum(length for length, used in zip(lengths, learn, strict=True) if used),
            "doc_ids": doc_ids,
            "learn": learn,
            "lengths": lengths,
            "stream": pack(np.concatenate(texts)),
            "words": pack(np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))),
        }
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary())
        return pa.record_batch([pa.array([value], kind) for value, kind in zip(row.values(), kinds, strict=True)], names=list(row))

    size = 0
    for batch in batches:
        for doc_id, learn, text in zip(batch["doc_id"].to_pylist(), batch["learn"].to_pylist(), batch["text"], strict=True):
            numbers[END]
            words = tokens(text.as_py())
            chunk.append((doc_id, learn, np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))))
            size += len(words)
            if size >= CHUNK_TOKENS:
                yield finished()
                numbers.clear()
                chunk.clear()
                size = 0
    if chunk:
        yield finished()


class Automaton:
    """States with arcs by word; a word without an arc is tried again after the state's failure arc.

    An arc's key is its state times ``words`` plus the word.  Scores are decimal logarithms.
    """

    def __init__(self, words: int, keys: np.ndarray, scores: np.ndarray, targets: np.ndarray, failures: np.ndarray, costs: np.ndarray):
        order = np.argsort(keys)
        self.words = words
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.scores, self.targets = scores[order], targets[order]
        self.failures, self.costs = failures, costs

    def walk(self, stream: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read all texts from left to right, side by side, and return the score of each.

        Every text begins in the state of the end token, word 0.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, longest = starts[order], lengths[order]
        states, totals = np.ones(len(order), dtype=np.int64), np.zeros(len(order))
        running = np.searchsorted(-longest, -np.arange(longest[0])) if len(order) else []
        for place, count in enumerate(running):
            words, left = stream[starts[:count] + place], np.arange(count)
            while len(left):
                keys = states[left] * self.words + words[left]
                arcs = np.searchsorted(self.keys, keys)
                found = self.keys[arcs] == keys
                read, arcs = left[found], arcs[found]
                totals[read] += self.scores[arcs]
                states[read] = self.targets[arcs]
                left = left[~found]
                totals[left] += self.costs[states[left]]
                states[left] = self.failures[states[left]]
        scores = np.empty(len(order))
        scores[order] = totals
        return scores


class Chunk:
    """N-grams of a chunk of texts, and what the exchanges so far (``sums_1`` and on) say about them.

    The token stream has an end token before each text too, as the context of its first word.
    """

    def __init__(self, row: dict):
        self.row = row
        self.words = unpack(row["words"], np.uint64)
        lengths = np.array(row["lengths"], dtype=np.int64)
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.stream = np.insert(unpack(row["stream"], np.int32), np.cumsum(lengths) - lengths, 0).astype(np.int64)
        inside = np.ones(len(self.stream), dtype=bool)
        inside[self.starts] = False
        self.places = np.flatnonzero(inside)
        self.learn = np.repeat(np.array(row["learn"], dtype=float), lengths + 1)
        codes, pair_of = np.unique(self.stream[self.places - 1] * len(self.words) + self.stream[self.places], return_inverse=True)
        self.first, self.last = np.divmod(codes, len(self.words))
        self.pairs = mixed(self.words[self.first] * np.uint64(31) + self.words[self.last])
        self.pair_at = np.full(len(self.stream), -1)
        self.pair_at[self.places] = pair_of

    def local(self, at: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        """How often each n-gram occurs in the chunk's training texts."""
        return np.bincount(at, self.learn[places], size)

    def sums(self, exchange: int, keys: np.ndarray) -> np.ndarray:
        """What an exchange gave for ``keys``."""
        sums = np.empty(len(keys))
        sums[np.argsort(keys, kind="stable")] = np.concatenate([unpack(part["sums"], np.float64) for part in self.row[f"sums_{exchange}"]])
        return sums

    def left(self, occurrences: np.ndarray, context: np.ndarray, local: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What arcs leave over of this chunk's occurrences of each context."""
        taken = np.where(counts >= LEAST_COUNT, local * (1 - DISCOUNT / np.maximum(counts, 1)), 0.0)
        return np.maximum(occurrences - np.bincount(context, taken, len(occurrences)), 0.0)

    @cached_property
    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Training counts of words and pairs."""
        sums = self.sums(1, np.concatenate([self.words, self.pairs]))
        return sums[: len(self.words)], sums[len(self.words) :]

    @cached_property
    def triples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys and contexts (pairs) of the triples that may be arcs; where they end in the stream, and which is there."""
        often = np.append(self.counts[1] >= LEAST_COUNT, False)
        places = self.places[often[self.pair_at[self.places]] & often[self.pair_at[self.places - 1]]]
        codes, triple_of = np.unique(self.pair_at[places - 1] * len(self.words) + self.stream[places], return_inverse=True)
        context, last = np.divmod(codes, len(self.words))
        return mixed(self.pairs[context] * np.uint64(31) + self.words[last]), context, places, triple_of

    @cached_property
    def second(self) -> tuple[np.ndarray, np.ndarray, float]:
        """What arcs leave over of each word, counts of triples, and the number of distinct training words."""
        sums = self.sums(2, np.concatenate([DISTINCT, self.words, self.triples[0]]))
        return sums[1 : len(self.words) + 1], sums[len(self.words) + 1 :], round(sums[0])

    def ask_counts(self) -> tuple[np.ndarray, np.ndarray]:
        words = self.local(self.stream[self.places], self.places, len(self.words))
        return np.concatenate([self.words, self.pairs]), np.concatenate([words, self.local(self.pair_at[self.places], self.places, len(self.pairs))])

    def ask_triples(self) -> tuple[np.ndarray, np.ndarray]:
        keys, _, places, triple_of = self.triples
        words, pairs = self.counts
        own = self.local(self.stream[self.places], self.places, len(words))
        distinct = (own / np.maximum(words, 1)).sum(keepdims=True)
        left = self.left(own, self.first, self.local(self.pair_at[self.places], self.places, len(pairs)), pairs)
        return np.concatenate([DISTINCT, self.words, keys]), np.concatenate([distinct, left, self.local(triple_of, places, len(keys))])

    def ask_pair_weights(self) -> tuple[np.ndarray, np.ndarray]:
        keys, context, places, triple_of = self.triples
        often = self.counts[1] >= LEAST_COUNT
        own = self.local(self.pair_at[self.places], self.places, len(self.pairs))
        return self.pairs[often], self.left(own, context, self.local(triple_of, places, len(keys)), self.second[1])[often]

    def scores(self, total: int) -> pa.RecordBatch:
        """One row for each text, given the number of training tokens."""
        (words, pairs), (keys, context, places, triple_of), (left, triples, distinct) = self.counts, self.triples, self.second
        often = pairs >= LEAST_COUNT
        single = (words + 0.5) / (total + 0.5 * (distinct + 1))
        backoff = np.where(words > 0, left / np.maximum(words, 1), 1.0)
        double = np.where(often, (pairs - DISCOUNT) / np.maximum(words[self.first], 1), 0.0) + backoff[self.first] * single[self.last]
        pair_backoff = np.ones(len(pairs))
        pair_backoff[often] = self.sums(3, self.pairs[often]) / pairs[often]
        ends = np.zeros(len(keys), dtype=np.int64)
        ends[triple_of] = self.pair_at[places]
        arcs = np.flatnonzero(triples >= LEAST_COUNT)
        context, ends = context[arcs], ends[arcs]
        triple = (triples[arcs] - DISCOUNT) / pairs[context] + pair_backoff[context] * double[ends]
        # States: 0 without context, then one for each word, then one for each pair.
        size, kept = len(words), np.flatnonzero(often)
        of_pair = 1 + size + np.arange(len(pairs))
        automaton = Automaton(
            size,
            np.concatenate([np.arange(size), (1 + self.first[kept]) * size + self.last[kept], of_pair[context] * size + self.last[ends]]),
            np.log10(np.concatenate([single, double[kept], triple])),
            np.concatenate([1 + np.arange(size), of_pair[kept], of_pair[ends]]),
            np.concatenate([[0], np.zeros(size, dtype=np.int64), 1 + self.last]),
            np.log10(np.concatenate([[1.0], backoff, pair_backoff])),
        )
        lengths = np.array(self.row["lengths"])
        alone, known = np.ones(len(self.stream)), np.zeros(len(self.stream), dtype=np.int64)
        alone[self.places], known[self.places] = single[self.stream[self.places]], words[self.stream[self.places]] > 0
        columns = {
            "doc_id": pa.array(self.row["doc_ids"], pa.int64()),
            "n_tokens": pa.array(self.row["lengths"], pa.int64()),
            "n_known": pa.array(np.add.reduceat(known, self.starts)),
            "train_tokens": pa.array(np.full(len(self.starts), total, dtype=np.int64)),
            "base_score": pa.array(np.add.reduceat(np.log10(alone), self.starts)),
            "score": pa.array(automaton.walk(self.stream, self.starts + 1, lengths)),
        }
        return pa.record_batch(columns)


def add_up(rows: pa.Table) -> pa.Table:
    """Sums over all chunks within one range of keys, for each chunk's own keys."""
    rows = rows.sort_by("chunk")
    keys = [np.cumsum(unpack(part.as_py(), np.uint64)) for part in rows["keys"]]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(place, np.concatenate([unpack(part.as_py(), np.float64) for part in rows["numbers"]]))[place]
    parts = np.split(shortened(sums), np.cumsum(list(map(len, keys)))[:-1])
    return pa.table({"chunk": rows["chunk"], "range": rows["range"], "sums": pa.array(list(map(pack, parts)), pa.binary())})


def exchanged(chunks: DataFrame, exchange: int, ask: Callable[[Chunk], tuple[np.ndarray, np.ndarray]], ranges: int, bits: int) -> DataFrame:
    """(chunk, sums_<exchange>): the sums over all chunks for the keys that ``ask`` names, told apart by their first ``bits`` bits."""
    edges = np.array([(at << 64) // ranges for at in range(ranges)], dtype=np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                keys, numbers = ask(Chunk(row))
                order = np.argsort(keys, kind="stable")
                keys, numbers = keys[order], numbers[order]
                cuts = [(part, a, b) for part, (a, b) in enumerate(pairwise([*np.searchsorted(keys, edges).tolist(), len(keys)])) if a < b]
                yield pa.record_batch(
                    {
                        "chunk": pa.array([row["chunk"]] * len(cuts), pa.int64()),
                        "range": pa.array([part for part, _, _ in cuts], pa.int32()),
                        "keys": pa.array([pack(np.diff(keys[a:b] >> np.uint64(64 - bits), prepend=np.uint64(0))) for _, a, b in cuts], pa.binary()),
                        "numbers": pa.array([pack(shortened(numbers[a:b])) for _, a, b in cuts], pa.binary()),
                    }
                )

    sent = chunks.mapInArrow(send, "chunk long, range int, keys binary, numbers binary")
    sums = sent.groupBy("range").applyInArrow(add_up, "chunk long, range int, sums binary")
    return sums.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("range", "sums"))).alias(f"sums_{exchange}"))


def stored_by_chunk(chunks: DataFrame) -> tuple[DataFrame, str]:
    """The chunks read back from a table of this run, and its name; joins by chunk leave them where they are."""
    ensure_schema(chunks.sparkSession, "carteira_corpus")
    name = f"`carteira_corpus`.`chunks_{uuid.uuid4().hex}`"
    overwrite_table(chunks, name, bucket_by="chunk")
    return chunks.sparkSession.table(name), name


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score all documents under a model of those for which the condition ``learn`` on doc_id holds.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (single words only) and score, both as decimal logarithms.  A
    null text counts as empty and consists of the end token.  Repeated rows are
    scored, and learnt from, each by itself.  Without training documents every
    token is unknown.

    An n-gram's probability is its discounted relative frequency plus the
    context's left-over weight times the probability in the shorter context;
    single words have the add-half estimate.  N-grams are told apart by hashes of
    up to 64 bits.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    numbered = texts.withColumn("learn", F.coalesce(learn, F.lit(False))).mapInArrow(number_words, CHUNK)
    chunks, table = stored_by_chunk(numbered.withColumn("chunk", F.monotonically_increasing_id()))
    tables = [table]
    size, total = chunks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0))).first()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // CHUNK_TOKENS))
    # Two keys of one corpus agree by chance with a probability below 1 in 2 ** SPARE_BITS, whatever its size.
    bits = min(64, size.bit_length() + SPARE_BITS)
    for exchange, ask in enumerate((Chunk.ask_counts, Chunk.ask_triples, Chunk.ask_pair_weights), 1):
        answers = exchanged(chunks, exchange, ask, ranges, bits)
        if exchange < 3:  # The last answers are read once only.
            answers, table = stored_by_chunk(answers)
            tables.append(table)
        chunks = chunks.join(answers, "chunk")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield Chunk(batch.slice(at, 1).to_pylist()[0]).scores(total)

    scores = chunks.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double").checkpoint()
    for table in tables:
        spark.sql(f"DROP TABLE {table}")
    return scores
