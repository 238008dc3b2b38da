"""Exact ranks, top-k and positional statistics without single-task windows.

A window partitioned by a hot key (or by nothing) puts a whole group into
one task.  These helpers keep each task bounded instead:

* ``top_k_with_ties`` ranks inside salted sub-groups first and only ranks
  the surviving candidates per group.  Any row whose rank within its group
  is <= k also has rank <= k inside its sub-group, so the result is exact.
* ``running_totals`` and ``cumulative_weights`` compute, for distinct values
  with weights, the total weight up to or below each value within its group.  Values are
  range-partitioned into ordered slices, each slice takes a running sum, and
  a small table of slice totals gives every slice its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.sources.tables import ensure_checkpoint_dir


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def top_k_with_ties(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt: Column,
    buckets: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead in ``order``) within their group is <= k.

    ``salt`` spreads each group over ``buckets`` sub-groups; it must be a
    deterministic function of the row.  Ties at the cut are all kept.
    """
    b = buckets or _partitions(df)
    salted = df.withColumn("_bucket", F.pmod(salt, F.lit(b)))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    candidates = salted.withColumn("_local_rank", F.rank().over(local)).where(F.col("_local_rank") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = candidates.withColumn(rank_col, F.rank().over(final).cast("int"))
    return ranked.where(F.col(rank_col) <= k).drop("_bucket", "_local_rank")


def running_totals(df: DataFrame, group_cols: list[str], value: str, weights: list[str]) -> DataFrame:
    """Add ``_through_<weight>`` and ``_total_<weight>`` per row for each weight.

    ``df`` holds distinct (group, value) rows.  ``_through`` sums the weight
    over the group's values up to the row's own, ``_total`` over the group.
    The slice-local running sums are materialized once with ``checkpoint``
    (in the cluster's checkpoint folder) so the slice totals are taken from
    exactly the same slices.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = _partitions(df)
    ranged = df.repartitionByRange(n, *[F.col(c) for c in group_cols], F.col(value)).withColumn(
        "_slice", F.spark_partition_id()
    )
    slice_w = Window.partitionBy("_slice", *group_cols)
    running = slice_w.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns(
        {f"_local_{w}": F.sum(w).over(running) for w in weights} | {f"_slice_{w}": F.sum(w).over(slice_w) for w in weights}
    ).checkpoint()
    totals = local.groupBy("_slice", *group_cols).agg(*[F.first(f"_slice_{w}").alias(f"_slice_{w}") for w in weights])
    group_w = Window.partitionBy(*group_cols)
    earlier = group_w.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_slice").alias("_o_slice"),
        *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(group_cols)],
        *[F.coalesce(F.sum(f"_slice_{w}").over(earlier), F.lit(0)).alias(f"_offset_{w}") for w in weights],
        *[F.sum(f"_slice_{w}").over(group_w).alias(f"_total_{w}") for w in weights],
    )
    cond = F.col("_slice") == F.col("_o_slice")
    for i, c in enumerate(group_cols):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{i}"))
    return local.join(offsets, cond, "inner").select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[(F.col(f"_local_{w}") + F.col(f"_offset_{w}")).alias(f"_through_{w}") for w in weights],
        *[F.col(f"_total_{w}") for w in weights],
    )


def cumulative_weights(df: DataFrame, group_cols: list[str], value: str, weight: str) -> DataFrame:
    """Add ``_below``, ``_through`` and ``_total`` weights per row.

    ``df`` holds distinct (group, value) rows with a non-negative weight.
    ``_below`` is the total weight of the group's strictly smaller values,
    ``_through`` adds the row's own weight, ``_total`` is the group's weight.
    """
    through = F.col(f"_through_{weight}")
    return running_totals(df, group_cols, value, [weight]).select(
        *[F.col(f"`{c}`") for c in df.columns],
        (through - F.col(weight)).alias("_below"),
        through.alias("_through"),
        F.col(f"_total_{weight}").alias("_total"),
    )


def lower_median(values: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Per group: the lower median of ``value`` (position ceil(n/2) ascending).

    Values are first reduced to (group, value, count), so repeated values
    cost nothing; NULL values are ignored.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_w"))
    cum = cumulative_weights(counts, group_cols, value, "_w")
    target = F.ceil(F.col("_total") / 2)
    return cum.where((F.col("_below") < target) & (F.col("_through") >= target)).select(
        *group_cols, F.col(value).alias("median")
    )
