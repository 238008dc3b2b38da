"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data_dir) and
returns a DataFrame; ``run`` writes every result to the shared work folder as
Parquet and hands the stored rows to the next stage.  All stages but the last
return rows of ``documents`` as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carteira.llm import decontamination, exact_dedup, packing, simhash, toxicity
from carteira.llm.jobs import vocabulary
from carteira.sources.tables import read_raw, work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model lets pass."""
    return toxicity.drop_toxic(docs, read_raw(spark, data_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read_raw(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs, folder = read_raw(spark, data_dir, "documents"), work_dir(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
