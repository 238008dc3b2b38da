"""How generous cashback may be before it eats the fees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.money import money_sum, safe_ratio
from carteira.operators.layers import LAYER_VIEWS_SQL
from carteira.operators.ranking import running_totals


def break_even_cashback_rate(fact: DataFrame) -> DataFrame:
    """Per category, the highest cap on the cashback rate that fees still cover.

    Under a cap r each payment gets the smaller of its cashback and r times its
    amount.  Suppose the payments of lowest rate keep their cashback and all
    others get r times their amount: that total is never below the true one and
    equals it for one choice of the lowest.  So the break-even cap is the largest
    of the caps at which such a total equals the fees, and running totals in
    order of rate give them all.  ``break_even_rate`` is NULL when fees cover
    all cashback and 0 when they cover none.
    """
    capped = (F.col("cashback") > 0) & (F.col("product_amount") > 0)
    rate = F.when(capped, F.col("cashback").cast("double") / F.col("product_amount").cast("double")).otherwise(0.0)
    rates = fact.groupBy("product_category", rate.alias("rate")).agg(
        money_sum("transaction_fee").alias("fees"),
        money_sum("cashback").alias("cashback"),
        money_sum("product_amount").alias("tpv"),
        money_sum(F.when(capped, F.col("cashback"))).alias("given"),
        money_sum(F.when(capped, F.col("product_amount"))).alias("base"),
    )
    summed = running_totals(rates, ["product_category"], "rate", ["fees", "given", "base"])
    fees_left = F.col("_total_fees") - (F.col("_through_given") - F.col("given"))
    cap = safe_ratio(fees_left, F.col("_total_base") - (F.col("_through_base") - F.col("base")))
    return (
        summed.groupBy("product_category")
        .agg(money_sum("fees").alias("interchange"), money_sum("cashback").alias("cashback"), F.sum("tpv").alias("tpv"), F.sum("given").alias("given"), F.max(cap).alias("cap"))
        .select(
            "product_category",
            "interchange",
            "cashback",
            safe_ratio("cashback", "tpv").alias("cashback_tpv_ratio"),
            F.when(F.col("given") > F.col("interchange"), F.greatest("cap", F.lit(0.0))).alias("break_even_rate"),
        )
    )


BREAK_EVEN_CASHBACK_RATE_SQL = (
    LAYER_VIEWS_SQL
    + """, total AS (
  SELECT product_category, coalesce(sum(transaction_fee), 0) AS interchange, coalesce(sum(cashback), 0) AS cashback,
    CAST(coalesce(sum(cashback), 0) AS DOUBLE) / nullif(CAST(coalesce(sum(product_amount), 0) AS DOUBLE), 0) AS cashback_tpv_ratio
  FROM fact GROUP BY product_category),
paid AS (
  SELECT product_category, CAST(cashback AS DOUBLE) AS given, CAST(product_amount AS DOUBLE) AS base,
    CAST(cashback AS DOUBLE) / CAST(product_amount AS DOUBLE) AS rate
  FROM fact WHERE cashback > 0 AND product_amount > 0),
step AS (
  SELECT r.product_category, r.rate, sum(least(p.given, r.rate * p.base)) AS spent, sum(CASE WHEN p.rate > r.rate THEN p.base ELSE 0 END) AS above
  FROM (SELECT DISTINCT product_category, rate FROM paid UNION SELECT DISTINCT product_category, 0 FROM paid) r
  JOIN paid p ON p.product_category IS NOT DISTINCT FROM r.product_category GROUP BY r.product_category, r.rate),
last AS (
  SELECT t.product_category, max_by(s.rate + (t.interchange - s.spent) / nullif(s.above, 0), s.rate) AS rate, count(*) FILTER (WHERE s.above = 0) AS covered
  FROM total t JOIN step s ON s.product_category IS NOT DISTINCT FROM t.product_category
  WHERE s.spent <= t.interchange + 1e-7 GROUP BY t.product_category)
SELECT t.product_category, t.interchange, t.cashback, t.cashback_tpv_ratio,
  CASE WHEN l.covered > 0 THEN NULL
       WHEN l.covered IS NULL AND t.interchange >= 0 AND NOT EXISTS (SELECT 1 FROM paid p WHERE p.product_category IS NOT DISTINCT FROM t.product_category) THEN NULL
       ELSE coalesce(l.rate, 0) END AS break_even_rate
FROM total t LEFT JOIN last l ON l.product_category IS NOT DISTINCT FROM t.product_category"""
)
