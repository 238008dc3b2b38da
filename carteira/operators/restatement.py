"""What happened to a month's figures after its books closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.functions.money import MONEY_DIFF, money_sum, month_start
from carteira.operators.events import batch_day, delivery_order


def month_close_restatement(raw: DataFrame, updates: DataFrame, grace_days: int = 2) -> DataFrame:
    """Each month's paid volume and margin at its close and today.

    A month closes ``grace_days`` after its end, at midnight UTC.  Its closed
    state knows only the records and status changes received by then.  Every
    record therefore has a first month whose close it precedes (``known``).
    Records and changes are reduced to one per payment and such month before they
    meet, so all closes are computed in one pass and a payment never brings more
    than one record per month of the data.
    """
    known = month_start(F.date_sub(batch_day("received_at"), grace_days)).alias("known")
    delivery = F.max(F.struct(*delivery_order(raw.columns))).alias("row")
    deliveries = (
        raw.groupBy("transaction_id", known)
        .agg(delivery)
        .select("transaction_id", F.struct("known", *[f"row.{name}" for name in ("transaction_date", "product_amount", "transaction_fee", "cashback", "status")]).alias("row"))
        .groupBy("transaction_id")
        .agg(F.collect_list("row").alias("deliveries"))
    )
    changes = (
        updates.where("status is not null")
        .groupBy("transaction_id", known)
        .agg(F.max(F.struct("updated_at", "received_at", "event_id", "status")).alias("row"))
        .groupBy("transaction_id")
        .agg(F.collect_list(F.struct("row", "known")).alias("changes"))
    )
    months = F.array_distinct(F.transform("deliveries", lambda row: month_start(row["transaction_date"])))
    payments = deliveries.join(changes, "transaction_id", "left").select("deliveries", "changes", F.explode(months).alias("month")).where("month is not null")

    def counted(at_close: bool) -> Column:
        """The payment if it counts for the month, else NULL."""
        last = [F.array_max(F.filter(name, lambda row: (row["known"] <= F.col("month")) | F.lit(not at_close))) for name in ("deliveries", "changes")]
        status = F.when(last[1].isNotNull(), last[1]["row"]["status"]).otherwise(last[0]["status"])
        return F.when((month_start(last[0]["transaction_date"]) == F.col("month")) & (F.lower(F.trim(status)) == "paid"), last[0])

    def measures(state: str) -> list[Column]:
        fees, cashback = money_sum(f"{state}.transaction_fee"), money_sum(f"{state}.cashback")
        return [
            F.count(state).alias(f"{state}_transactions"),
            money_sum(f"{state}.product_amount").alias(f"{state}_tpv"),
            (fees - cashback).cast(MONEY_DIFF).alias(f"{state}_net_revenue"),
        ]

    states = payments.select("month", counted(True).alias("closed"), counted(False).alias("final"))
    return (
        states.where("closed is not null or final is not null")
        .groupBy("month")
        .agg(
            *measures("closed"),
            *measures("final"),
            F.count_if(F.col("closed").isNull()).alias("added"),
            F.count_if(F.col("final").isNull()).alias("removed"),
        )
        .withColumn("restated_net_revenue", (F.col("final_net_revenue") - F.col("closed_net_revenue")).cast("decimal(30,2)"))
    )


MONTH_CLOSE_RESTATEMENT_SQL = """
WITH m AS (
  SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
    CAST(date_trunc('month', transaction_date) + INTERVAL 1 MONTH + INTERVAL 2 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS closes
  FROM raw_transactions WHERE transaction_date IS NOT NULL),
states AS (SELECT month, 'closed' AS state, closes FROM m UNION ALL SELECT month, 'final', TIMESTAMPTZ '9999-01-01 00:00:00+00' FROM m),
d AS (
  SELECT s.month, s.state, r.*, row_number() OVER (PARTITION BY s.month, s.state, transaction_id ORDER BY received_at DESC, status DESC NULLS LAST,
    user_id DESC NULLS LAST, transaction_date DESC NULLS LAST, product_category DESC NULLS LAST, product_name DESC NULLS LAST,
    merchant_name DESC NULLS LAST, payment_method DESC NULLS LAST, product_amount DESC NULLS LAST, transaction_fee DESC NULLS LAST,
    cashback DESC NULLS LAST, loyalty_points DESC NULLS LAST) AS place
  FROM states s JOIN raw_transactions r ON r.received_at < s.closes),
e AS (
  SELECT s.month, s.state, u.transaction_id, u.status,
    row_number() OVER (PARTITION BY s.month, s.state, transaction_id ORDER BY updated_at DESC, received_at DESC, event_id DESC, status DESC) AS place
  FROM states s JOIN status_updates u ON u.received_at < s.closes WHERE u.status IS NOT NULL),
p AS (
  SELECT d.month, d.state, d.transaction_id, d.product_amount, d.transaction_fee, d.cashback
  FROM d LEFT JOIN e ON e.month = d.month AND e.state = d.state AND e.transaction_id = d.transaction_id AND e.place = 1
  WHERE d.place = 1 AND date_trunc('month', d.transaction_date) = d.month
    AND lower(trim(CASE WHEN e.transaction_id IS NULL THEN d.status ELSE e.status END)) = 'paid'),
c AS (SELECT * FROM p WHERE state = 'closed'),
f AS (SELECT * FROM p WHERE state = 'final')
SELECT coalesce(c.month, f.month) AS month,
  count(c.month) AS closed_transactions, coalesce(sum(c.product_amount), 0) AS closed_tpv,
  coalesce(sum(c.transaction_fee), 0) - coalesce(sum(c.cashback), 0) AS closed_net_revenue,
  count(f.month) AS final_transactions, coalesce(sum(f.product_amount), 0) AS final_tpv,
  coalesce(sum(f.transaction_fee), 0) - coalesce(sum(f.cashback), 0) AS final_net_revenue,
  count(*) FILTER (WHERE c.month IS NULL) AS added, count(*) FILTER (WHERE f.month IS NULL) AS removed,
  coalesce(sum(f.transaction_fee), 0) - coalesce(sum(f.cashback), 0) - coalesce(sum(c.transaction_fee), 0) + coalesce(sum(c.cashback), 0) AS restated_net_revenue
FROM c FULL JOIN f ON c.month = f.month AND c.transaction_id = f.transaction_id GROUP BY 1"""
