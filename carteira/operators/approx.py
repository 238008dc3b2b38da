"""Cheap estimates with stated error bounds.

Each estimate is a mergeable sketch evaluated as a normal aggregate, so it is
computed map-side and merged after the shuffle: HyperLogLog for distinct
users, a Greenwald-Khanna summary for quantiles, a frequent-items sketch for
heavy hitters.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_daily_active_users(fact: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct paying users per day, from a sketch of 2 ** ``precision`` cells.

    At 14 the relative standard deviation is below 1%, so an error of 5% is
    over five standard deviations away; small counts are nearly exact.
    """
    return (
        fact.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("bigint").alias("approx_users"))
    )


def approx_amount_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile amount per category.

    ``accuracy`` bounds the rank error by 1/accuracy of the group's values;
    the returned quantiles are actual amounts of the group.
    """
    agg = fact.groupBy("product_category").agg(
        F.count("product_amount").cast("bigint").alias("amounts"),
        F.percentile_approx("product_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "product_category",
        "amounts",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


def heavy_hitter_merchants(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of the transactions with a merchant.

    One aggregate counts the rows and keeps a frequent-items sketch of 100 /
    ``share`` tracked merchants, so counts are off by a few hundredths of the
    threshold at most.  Merchants from three quarters of the threshold up are
    returned: none at the threshold is missed, none below half of it appears.
    """
    at_most = math.ceil(4 / (3 * share))
    found = fact.where(F.col("merchant_name").isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k(merchant_name, {at_most}, {min(1_000_000, 100 * at_most)})").alias("_top")
    )
    return (
        found.select("_n", F.inline("_top"))
        .where(F.col("count") >= F.col("_n") * F.lit(0.75 * share))
        .select(F.col("item").alias("merchant_name"), F.col("count").cast("bigint").alias("approx_transactions"))
    )
