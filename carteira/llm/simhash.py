"""SimHash near-duplicates found through Golay-code fuzzy hashing.

A fingerprint has 64 bits, cut into three segments of at most 23 bits.  Two
fingerprints with at most two differing bits agree wholly on one segment and
differ by at most one bit on the segment after it (cyclically).  The first
gives an exact part of a key.  The second is decoded with the perfect binary
Golay code [23, 12]: every word has one nearest codeword, and the codewords
nearest to the segment and to its one-bit neighbours are the few indices under
which a partner can be filed.  Each fingerprint is filed under three keys and
looks under about sixteen; a join meets all partners and the bit distance is
then verified.

A key under which very many distinct fingerprints are filed would make all of
their pairs meet.  Fingerprints under such keys are linked through their
one-bit neighbours instead: two fingerprints differ by at most two bits exactly
when some word is within one bit of both, and no word has over 65 such
fingerprints.  No link is lost on either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.operators.graph import connected_components
from carteira.operators.skew import hashed_slice, spread_lookup
from carteira.sources.tables import ensure_checkpoint_dir

SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY_POLYNOMIAL = 0b110001110101
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text: a bit is set if it is set in over half the shingles' hashes.

    ASCII letters are lower-cased and words are split at ASCII blanks.  Texts
    shorter than a shingle hash as a whole; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    total = len(words) - shingle_words + 1
    bits = np.zeros(64, dtype=np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        span = words[start : start + SHINGLES_AT_ONCE + shingle_words - 1]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(shingle), 42) for shingle in zip(*(span[i:] for i in range(shingle_words)), strict=False)])
        bits += np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > total).tobytes(), "big")


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of single bits, and the error pattern of at most three bits for each remainder."""
    remainders = np.zeros(23, dtype=np.int64)
    for bit in range(23):
        value = 1 << bit
        for high in range(22, 10, -1):
            if value >> high & 1:
                value ^= GOLAY_POLYNOMIAL << (high - 11)
        remainders[bit] = value
    errors = np.zeros(2048, dtype=np.int64)
    for weight in (1, 2, 3):
        for pattern in combinations(range(23), weight):
            errors[np.bitwise_xor.reduce(remainders[list(pattern)])] = sum(1 << bit for bit in pattern)
    return remainders, errors


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the Golay codeword nearest to each 23-bit word."""
    remainders, errors = golay_tables()
    syndrome = np.zeros_like(words)
    for bit in range(23):
        syndrome ^= (words >> bit & 1) * remainders[bit]
    return (words ^ errors[syndrome]) >> 11


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filing keys (n, 3), lookup keys, and the position of the fingerprint that each lookup key is of."""
    values = fingerprints.view(np.uint64)
    segments = [(values >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    filed, looked, owners = [], [], []
    for i, exact in enumerate(segments):
        fuzzy, size = segments[(i + 1) % 3], SEGMENTS[(i + 1) % 3][1]
        base = (i << 40) | (exact << 12)
        own = nearest_codeword(fuzzy)
        filed.append(base | own)
        near = np.stack([own, *(nearest_codeword(fuzzy ^ (1 << bit)) for bit in range(size))], axis=1)
        near.sort(axis=1)
        first = np.ones(near.shape, dtype=bool)
        first[:, 1:] = near[:, 1:] != near[:, :-1]
        owner, column = np.nonzero(first)
        looked.append(base[owner] | near[owner, column])
        owners.append(owner)
    return np.stack(filed, axis=1), np.concatenate(looked), np.concatenate(owners)


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text", id_type: str = "long") -> DataFrame:
    """(doc_id, fingerprint) of every document; a null text counts as empty."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(text.as_py() or b"", shingle_words) for text in batch["text"]], dtype=np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(values.view(np.int64))})

    return docs.select(F.col(id_column).cast(id_type).alias("doc_id"), F.col(text_column).cast("binary").alias("text")).mapInArrow(fingerprints, f"doc_id {id_type}, fingerprint long")


def link_fingerprints(distinct: DataFrame, crowd: int = 64) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column ``fingerprint``, distinct) within two bits."""

    def filing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys = fuzzy_keys(values)[0]
            yield pa.record_batch({"key": pa.array(keys.ravel()), "a": pa.array(np.repeat(values, 3))})

    def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            _, keys, owners = fuzzy_keys(values)
            yield pa.record_batch({"key": pa.array(keys), "b": pa.array(values[owners])})

    filed = distinct.mapInArrow(filing, "key long, a long")
    crowded = filed.groupBy("key").count().where(F.col("count") > crowd).select("key", F.lit(True).alias("crowded"))
    marked = spread_lookup(filed, crowded, ["key"], hashed_slice(filed, "a"))
    sparse = marked.where("crowded is null").select("key", "a")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, 2)
    looked = distinct.mapInArrow(lookups, "key long, b long")
    met = sparse.join(looked, (sparse["key"] == looked["key"]) & near).select("a", "b")

    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long") for bit in range(64)])
    dense = marked.where("crowded").select("a").distinct()
    words = dense.select("a", F.explode(flips).alias("flip")).select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("word"))
    around = words.groupBy("word").agg(F.collect_set("a").alias("members")).where(F.size("members") > 1)
    shared = around.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")
    return met.union(shared)


def find_near_copies(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text", id_type: str = "long") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ by at most two bits are linked, and
    ``component_id`` is the smallest id that links reach.  Documents without
    words (null and empty texts too) have fingerprint zero and are linked like
    any other.  Repeated rows give repeated result rows; an id is null in a
    component only if all of its ids are null.  Copies of a text enter the
    search once, as one fingerprint.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprint_documents(docs, shingle_words, id_column, text_column, id_type).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    labels = connected_components(link_fingerprints(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = spread_lookup(placed, smallest, ["component"], hashed_slice(placed, "fingerprint")).select("fingerprint", "component_id")
    return spread_lookup(prints, named, ["fingerprint"], hashed_slice(prints, "doc_id")).select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest id.

    Rows are told apart by id and text.  A row without an id stays only if no row
    of its group has one.  Of rows with equal id and text any one stays.
    """
    ordered = F.lpad(F.hex(F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(1 << 63)).cast("long"))), 16, "0")
    marked = docs.withColumn("_row_key", F.concat(F.coalesce(ordered, F.lit("~")), F.sha2(F.coalesce("text", F.lit("")), 256)))
    found = find_near_copies(marked, shingle_words, "_row_key", id_type="string").groupBy(F.col("doc_id").alias("_found_key"), "component_id").count().checkpoint()
    same, first = F.col("_row_key") == F.col("_found_key"), F.col("_found_key") == F.col("component_id")
    repeated = found.where(first & (F.col("count") > 1)).select("_found_key")
    single = marked.join(found.where(~first | (F.col("count") > 1)).select("_found_key"), same, "left_anti").drop("_row_key")
    if repeated.isEmpty():
        return single
    return single.unionByName(marked.join(repeated, same, "left_semi").dropDuplicates(["_row_key"]).drop("_row_key"))
