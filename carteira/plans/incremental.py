"""Incremental maintenance of the gold fact, one landing day at a time.

Raw records are grouped into batches by the UTC date on which they landed.
Each run takes the next uncommitted batch days, picks per upper-cased
transaction id the latest delivery among its own rows, appends those to the
state and the run to the commit log.  A crash before the commit leaves the
previous version current, so a restart resumes at the first uncommitted day;
re-applying a committed batch changes nothing because "latest delivery" is an
idempotent maximum.

A run reads and writes its own days only.  The latest delivery among all runs
is picked when the fact is read, and stored now and then.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators import layers
from carteira.operators.events import _DELIVERY_ORDER_SQL, batch_day, delivery_order
from carteira.operators.layers import _ratio4_sql
from carteira.streaming.state import VersionedTable

_EPOCH = _dt.date(1970, 1, 1)
STATE_KEY = "_key"


def last_commit(spark: SparkSession, state_dir: str) -> tuple[int, _dt.date | None]:
    """(version, last committed batch day) of a state folder; (0, None) when new."""
    version, day = VersionedTable(spark, state_dir).last_commit()
    return version, (_EPOCH + _dt.timedelta(days=day) if version > 0 else None)


def _midnight(day: _dt.date) -> Column:
    """The instant at which a UTC day begins; a plain bound that reaches the scan."""
    return F.lit(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc))


def landed_between(raw: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Records that landed from the start of one UTC day to the end of another."""
    return raw.where((F.col("received_at") >= _midnight(first)) & (F.col("received_at") < _midnight(last + _dt.timedelta(days=1))))


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """The latest delivery per upper-cased id, of new or stored rows.

    Every row carries the stamp of the run that took it in; of equal
    deliveries the one with the later stamp stays.
    """
    columns = [c for c in rows.columns if c not in (STATE_KEY, "_stamp")]
    order = [*delivery_order(columns), "transaction_id", "_stamp"]
    best = rows.groupBy(F.upper("transaction_id").alias(STATE_KEY)).agg(F.max(F.struct(*[F.col(f"`{c}`") for c in order])).alias("_r"))
    return best.select(STATE_KEY, *[F.col(f"_r.`{c}`").alias(c) for c in [*columns, "_stamp"]])


def incremental_fact_merge(
    spark: SparkSession,
    raw: DataFrame,
    state_dir: str,
    at=None,
    days_per_run: int = 1,
    max_runs: int | None = None,
    fold_after: int = 32,
) -> DataFrame:
    """Apply uncommitted landing days to the fact state and return the fact.

    ``days_per_run`` groups consecutive batch days into one run (the result
    does not depend on the grouping); ``max_runs`` stops early, as a
    scheduler would between runs.  After ``fold_after`` runs the state is
    rewritten with one row per id.
    """
    stamp = layers.stamp_value(at)
    table = VersionedTable(spark, state_dir, fold_after)
    _, done = last_commit(spark, state_dir)
    landed = raw.withColumn("_batch", batch_day("received_at"))
    pending = landed.select("_batch").distinct()
    if done is not None:
        pending = landed.where(F.col("received_at") >= _midnight(done + _dt.timedelta(days=1))).select("_batch").distinct()
    days = [r["_batch"] for r in pending.orderBy("_batch").collect()]
    runs = [days[i : i + days_per_run] for i in range(0, len(days), days_per_run)]
    if max_runs is not None:
        runs = runs[:max_runs]
    for run in runs:
        batch = landed_between(raw, run[0], run[-1]).withColumn("_stamp", stamp)
        table.append(latest_deliveries(batch), (run[-1] - _EPOCH).days, latest_deliveries)
    return fact_from_state(spark, state_dir)


def fact_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The gold fact built from the latest committed state version."""
    state = VersionedTable(spark, state_dir).current()
    if state is None:
        raise FileNotFoundError(f"no committed fact state under {state_dir}")
    silver = layers.silver_transactions(latest_deliveries(state).drop(STATE_KEY))
    return layers.fact_transactions(silver, at=F.col("_stamp")).select(*layers.FACT_COLUMNS)


def _incremental_fact_sql() -> str:
    return f"""
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY upper(transaction_id) ORDER BY {_DELIVERY_ORDER_SQL}) AS rn
    FROM raw_transactions) WHERE rn = 1)
SELECT upper(transaction_id) AS transaction_id, upper(user_id) AS user_id, transaction_date,
  upper(product_category) AS product_category, upper(product_name) AS product_name,
  upper(merchant_name) AS merchant_name, upper(payment_method) AS payment_method,
  product_amount, transaction_fee, cashback, loyalty_points, transaction_fee - cashback AS net_revenue,
  {_ratio4_sql('cashback', 'transaction_fee')} AS cashback_fee_ratio,
  {_ratio4_sql('cashback', 'product_amount')} AS cashback_tpv_ratio,
  TIMESTAMPTZ '2025-08-31 00:00:00+00' AS _gold_processing_timestamp
FROM d"""


# Reference SQL (DuckDB) for the final fact state, used by tests to check the job.
INCREMENTAL_FACT_MERGE_SQL = _incremental_fact_sql()
