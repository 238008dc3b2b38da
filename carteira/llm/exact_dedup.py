"""Exact duplicates by a tree merge of sorted digest runs.

Every partition sorts the digests of its documents into a run and folds equal
neighbours into one entry: the smallest document id and the number of copies.
Runs then merge in rounds.  In each round ``fan_in`` runs become one, cut by
digest so that the merge of a pair of runs is itself shared among tasks, and
equal neighbours fold again.  A text that a third of all documents repeat thus
never brings more than one entry per run to any merge.

Entries are sorted by a 64-bit hash and folded only where the SHA-256 of the
whole normalised text agrees as well, so a hash collision never joins two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.operators.skew import spread_lookup
from carteira.sources.tables import ensure_checkpoint_dir

ENTRY = "run int, text_hash long, text_sha binary, keep_id long, keep_row long, copies long"


def fold_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold equal neighbours of a sorted run, holding one entry between batches."""
    pending = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        new = np.ones(batch.num_rows, dtype=bool)
        same = pc.equal(batch["text_sha"][1:], batch["text_sha"][:-1])
        for column in ("text_hash", "run"):
            same = pc.and_(same, pc.equal(batch[column][1:], batch[column][:-1]))
        new[1:] = ~same.to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        copies = np.add.reduceat(batch["copies"].to_numpy(), starts)
        folded = batch.take(pa.array(starts))
        position = batch.schema.get_field_index("copies")
        # The field stays as it came: batches join only where their fields agree in being nullable too.
        folded = folded.set_column(position, batch.schema.field(position), pa.array(copies))
        yield folded[:-1]
        pending = folded[-1:]
    if pending is not None:
        yield pending


def merge_runs(entries: DataFrame, runs: int, fan_in: int = 8) -> DataFrame:
    """Merge the sorted runs numbered 0 to ``runs`` - 1 into one entry per distinct text."""
    order = ["run", "text_hash", "text_sha", F.asc_nulls_last("keep_id"), "keep_row"]
    merged = entries.sortWithinPartitions(*order).mapInArrow(fold_sorted, ENTRY)
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .repartition("run", "text_hash")
            .sortWithinPartitions(*order)
            .mapInArrow(fold_sorted, ENTRY)
        )
    return merged


def normalised(text_column: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fan_in: int = 8) -> DataFrame:
    """One row per document: which document of equal text stays, and how many are equal.

    Texts are equal when they are identical after every run of ASCII blanks,
    tabs and line ends becomes one space; a null text counts as empty.  Of
    equal texts the smallest id stays.  Of repeated rows with that same id
    exactly one is marked ``kept``.  A null id never wins against a given one.
    An empty table gives an empty result; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    digests = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), normalised(text_column).alias("text"))
        .select(
            "doc_id",
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("text").alias("text_hash"),
            F.unhex(F.sha2("text", 256)).alias("text_sha"),
        )
        .checkpoint()
    )
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    entries = digests.select("run", "text_hash", "text_sha", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("copies"))
    winners = merge_runs(entries, runs, fan_in).drop("run")
    return spread_lookup(digests, winners, ["text_hash", "text_sha"], F.col("run"), "inner").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("text_sha")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text.

    Rows are told apart by id and text, so where rows of one id hold different
    texts each text is judged by itself.  Of rows with equal id and text any one
    stays.
    """
    found = find_exact_copies(docs).where(~F.col("kept"))
    extra = found.select(F.col("doc_id").alias("_copy_id"), F.col("text_sha256").alias("_copy_sha"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("_repeated")).distinct()
    marked = docs.withColumn("_text_sha", F.sha2(normalised("text"), 256))
    same = marked["doc_id"].eqNullSafe(extra["_copy_id"]) & (marked["_text_sha"] == extra["_copy_sha"])
    single = marked.join(extra, same, "left_anti").drop("_text_sha")
    repeated = extra.where("_repeated")
    if repeated.isEmpty():
        return single
    return single.unionByName(marked.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_text_sha"]).drop("_text_sha"))
