"""An append-only ledger of settled payments.

A payment's amount, fee and cashback are booked on the day on which it is first
known as paid, and taken back on the day on which it no longer is.  Entries of
a day rest on what had landed by its end, so they never change afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carteira.operators.events import batch_day, delivery_order
from carteira.streaming.state import VersionedTable

BOOKED = {"tpv": "product_amount", "interchange": "transaction_fee", "cashback": "cashback"}
LEDGER = "transaction_id string, booked_on date, tpv decimal(19,2), interchange decimal(19,2), cashback decimal(19,2), net_revenue decimal(20,2)"
_EPOCH = dt.date(1970, 1, 1)


def ledger_entries(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """All entries: one per payment and UTC day on which its booked values changed.

    The latest delivery and the latest status change of each payment are first
    found per day, so a payment has one row for each day on which something of it
    landed, however often it was delivered.
    """
    deliveries = raw.groupBy("transaction_id", batch_day("received_at").alias("booked_on")).agg(F.max(F.struct(*delivery_order(raw.columns))).alias("_delivery"))
    changes = (
        updates.where("status is not null")
        .groupBy("transaction_id", batch_day("received_at").alias("booked_on"))
        .agg(F.max(F.struct("updated_at", "received_at", "event_id", "status")).alias("_change"))
    )
    days = deliveries.join(changes, ["transaction_id", "booked_on"], "full_outer")
    payment = Window.partitionBy("transaction_id").orderBy("booked_on")
    known = days.withColumns({name: F.max(name).over(payment) for name in ("_delivery", "_change")})
    status = F.when(F.col("_change").isNotNull(), F.col("_change.status")).otherwise(F.col("_delivery.status"))
    paid = F.col("_delivery").isNotNull() & (F.lower(F.trim(status)) == "paid")
    booked = known.select("transaction_id", "booked_on", *[F.when(paid, F.coalesce(f"_delivery.{column}", F.lit(0))).otherwise(0).cast("decimal(18,2)").alias(name) for name, column in BOOKED.items()])
    entries = booked.select("transaction_id", "booked_on", *[(F.col(name) - F.lag(name, 1, 0).over(payment).cast("decimal(18,2)")).cast("decimal(19,2)").alias(name) for name in BOOKED])
    changed = entries.where(" or ".join(f"{name} <> 0" for name in BOOKED))
    return changed.withColumn("net_revenue", (F.col("interchange") - F.col("cashback")).cast("decimal(20,2)"))


def settlement_ledger(spark: SparkSession, raw: DataFrame, updates: DataFrame, ledger_dir: str, through: dt.date | None = None) -> DataFrame:
    """Append the entries of all days since the last run up to ``through``, and return the ledger.

    ``through`` is the last UTC day that has ended (default: the newest on which
    anything landed).  Only payments of which something landed since the last
    run are computed again.  A repeated run appends nothing.
    """
    table = VersionedTable(spark, ledger_dir)
    version, done = table.last_commit()
    if through is None:
        newest = [rows.agg(F.max(batch_day("received_at"))).first()[0] for rows in (raw, updates)]
        through = max((day for day in newest if day is not None), default=None)
    if through is not None and (through - _EPOCH).days > (done if version else -1):
        end = F.lit(dt.datetime.combine(through + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
        raw, updates = (rows.where(F.col("received_at") < end) for rows in (raw, updates))
        if version:
            since = F.col("received_at") >= F.lit(dt.datetime.combine(_EPOCH + dt.timedelta(days=done + 1), dt.time(), dt.timezone.utc))
            touched = raw.where(since).select("transaction_id").union(updates.where(since).select("transaction_id")).distinct()
            raw, updates = (rows.join(touched, "transaction_id", "left_semi") for rows in (raw, updates))
        entries = ledger_entries(raw, updates)
        if version:
            entries = entries.where(F.unix_date("booked_on") > done)
        table.append(entries, (through - _EPOCH).days, lambda ledger: ledger)
    stored = table.current()
    return spark.createDataFrame([], LEDGER) if stored is None else stored


# Reference SQL (DuckDB): the state of every payment at the end of every day on which something of it landed.
SETTLEMENT_LEDGER_SQL = """
WITH days AS (
  SELECT transaction_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM raw_transactions
  UNION SELECT transaction_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) FROM status_updates),
d AS (
  SELECT days.day, r.*, row_number() OVER (PARTITION BY r.transaction_id, day ORDER BY received_at DESC, status DESC NULLS LAST,
    user_id DESC NULLS LAST, transaction_date DESC NULLS LAST, product_category DESC NULLS LAST, product_name DESC NULLS LAST,
    merchant_name DESC NULLS LAST, payment_method DESC NULLS LAST, product_amount DESC NULLS LAST, transaction_fee DESC NULLS LAST,
    cashback DESC NULLS LAST, loyalty_points DESC NULLS LAST) AS place
  FROM days JOIN raw_transactions r ON r.transaction_id = days.transaction_id AND CAST(r.received_at AT TIME ZONE 'UTC' AS DATE) <= day),
e AS (
  SELECT days.day, u.transaction_id, u.status, row_number() OVER (PARTITION BY u.transaction_id, day ORDER BY updated_at DESC, received_at DESC, event_id DESC) AS place
  FROM days JOIN status_updates u ON u.transaction_id = days.transaction_id AND CAST(u.received_at AT TIME ZONE 'UTC' AS DATE) <= day WHERE u.status IS NOT NULL),
b AS (
  SELECT d.transaction_id, d.day, lower(trim(CASE WHEN e.transaction_id IS NULL THEN d.status ELSE e.status END)) = 'paid' AS paid, product_amount, transaction_fee, cashback
  FROM d LEFT JOIN e ON e.transaction_id = d.transaction_id AND e.day = d.day AND e.place = 1 WHERE d.place = 1),
v AS (
  SELECT transaction_id, day, CASE WHEN paid THEN coalesce(product_amount, 0) ELSE 0 END AS a, CASE WHEN paid THEN coalesce(transaction_fee, 0) ELSE 0 END AS f,
    CASE WHEN paid THEN coalesce(cashback, 0) ELSE 0 END AS c FROM b),
x AS (
  SELECT transaction_id, day AS booked_on, a - lag(a, 1, 0) OVER w AS tpv, f - lag(f, 1, 0) OVER w AS interchange, c - lag(c, 1, 0) OVER w AS cashback
  FROM v WINDOW w AS (PARTITION BY transaction_id ORDER BY day))
SELECT *, interchange - cashback AS net_revenue FROM x WHERE tpv <> 0 OR interchange <> 0 OR cashback <> 0"""
