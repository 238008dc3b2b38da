"""Corpus jobs: each reads its tables from a folder and returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm import byte_pairs, chat, decontamination, exact_dedup, language_model, packing, repetition, secrets, simhash, surrogates, toxicity, warc, whitening
from carteira.sources.tables import read_raw


def vocabulary(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(doc_id: str | Column, folds: int) -> Column:
    """Whether a document belongs to the held-out fold; one without an id does not."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == 1, F.lit(False))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts, spans and a digest of the directly matched ones."""
    found = secrets.find_secrets(read_raw(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    matched = secrets.joined_spans(F.filter("secrets", lambda s: s["kind"] != "credential"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(matched, 256).alias("base_sha256"), secrets.joined_spans(F.col("secrets")).alias("spans"), count("credential"), F.array_max("secrets.guesses_log10").alias("hardest_log10"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in training sequences of 1024 tokens."""
    return packing.pack_documents(read_raw(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each text stays."""
    return exact_dedup.find_exact_copies(read_raw(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same fingerprint."""
    found = simhash.find_near_copies(read_raw(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list the archives' records."""
    records = warc.archive_and_resolve(read_raw(spark, data_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.find_benchmark_items(read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents under a model that never saw the labels of the held-out third."""
    docs, labels = read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "labels")
    scored = toxicity.score_documents(docs, toxicity.train_on_labels(docs, labels.where(~in_fold("doc_id", 3))))
    return scored.select("doc_id", in_fold("doc_id", 3).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentences")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of all documents under n-grams of four fifths of them."""
    scored = language_model.score_texts(read_raw(spark, data_dir, "documents"), ~in_fold("doc_id", 5))
    return scored.select("doc_id", in_fold("doc_id", 5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def pseudonymous_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced, under the key in SURROGATE_KEY or else a fixed one for trial runs."""
    key = os.environ.get("SURROGATE_KEY", "trial").encode()
    return surrogates.replace_personal_data(read_raw(spark, data_dir, "documents"), key)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations as training texts, once for each participant."""
    return chat.rotate_perspectives(read_raw(spark, data_dir, "conversations"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(read_raw(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest run, and digests of all runs and of the text without repeats."""
    found = repetition.collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run["length"]).alias("length"), run["start"], run["period"])))
    listed = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_longest.start").alias("start"),
        (-F.col("_longest.length")).alias("length"),
        F.col("_longest.period").alias("period"),
        F.floor(-1000 * F.col("_longest.length") / F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their 32 strongest components, whitened."""
    rows = whitening.whiten_embeddings(read_raw(spark, data_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))
