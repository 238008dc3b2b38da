"""Joins that stay balanced when one key holds a large share of the rows.

``salted_join`` joins a large table to a table with one row per key that
also knows how many large-side rows each key has.  Keys above ``hot_rows``
are split: their small-side row is replicated once per ``hot_rows`` rows and
their large-side rows are spread over the copies by a deterministic salt, so
no task receives more than about ``hot_rows`` rows of one key, however many
the key has.

Only the list of hot keys is broadcast, and its size is bounded: at most
(total large-side rows) / ``hot_rows`` keys can reach the threshold.

``spread_lookup`` needs no row counts: it splits every key alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    weight: str,
    hot_rows: int = 1_000_000,
) -> DataFrame:
    """Inner equi-join of ``big`` to ``small`` (one row per key) on ``keys``.

    ``weight`` is the small-side column counting the key's rows in ``big``.
    The salt is a hash of the whole large-side row, so a retried task
    routes every row exactly as before.
    """
    is_hot = F.col(weight) >= hot_rows
    salts = F.ceil(F.col(weight) / F.lit(hot_rows)).cast("int") + 1
    hot_keys = small.where(is_hot).select(*keys, salts.alias("_hot"))
    flagged = big.join(F.broadcast(hot_keys), keys, "left")
    salt = F.when(F.col("_hot").isNotNull(), F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]), F.col("_hot"))).otherwise(0)
    salted_big = flagged.withColumn("_salt", salt.cast("int")).drop("_hot")
    copies = F.when(is_hot, F.sequence(F.lit(0), salts - 1)).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_salt", F.explode(copies))
    return salted_big.join(salted_small, [*keys, "_salt"]).drop("_salt")


def spread_lookup(rows: DataFrame, table: DataFrame, keys: list[str], spread: Column, how: str = "left", narrow: DataFrame | None = None) -> DataFrame:
    """Join ``table`` (one row per key) onto ``rows``, splitting every key over slices.

    A plain join sends all rows of one key to one task.  Here each key first
    appears once per slice that holds it, those few rows fetch the table's
    columns, and the rows then join on key and slice.  ``spread`` gives a
    row's slice; it must be the same whenever a task runs again.  No key is
    treated specially, so nothing is broadcast and no threshold is needed.
    ``rows`` is read twice: pass a stored or cheap DataFrame, or give as
    ``narrow`` a stored one with the same rows and the columns that matter here.
    """
    sliced = rows.withColumn("_slice", spread)
    reached = (sliced if narrow is None else narrow.withColumn("_slice", spread)).select(*keys, "_slice").distinct().join(table, keys)
    return sliced.join(reached, [*keys, "_slice"], how).drop("_slice")


def hashed_slice(rows: DataFrame, *columns: str) -> Column:
    """As many slices as the session has shuffle partitions, dealt by a hash of ``columns``."""
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(*columns), F.lit(slices)).cast("int")
