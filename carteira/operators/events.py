"""Re-deliveries, resends and the status-change feed.

Raw payment records can arrive more than once (exact re-deliveries) or be
resent later with another status; status changes arrive as a separate feed
with its own re-deliveries and late events.  These operators pick one row per
key with a ``max`` over a struct: a map-side-combined aggregate, so no key --
however hot -- is collected into one task, and the result does not depend on
row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.functions.cleaning import DEFAULT_AS_OF, _as_of_col

RAW_TX_COLUMNS = [
    "transaction_id",
    "user_id",
    "transaction_date",
    "product_category",
    "product_name",
    "merchant_name",
    "payment_method",
    "product_amount",
    "transaction_fee",
    "cashback",
    "loyalty_points",
    "status",
    "received_at",
]

VALID_RAW_STATUSES = ["paid", "failed", "pending"]


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def delivery_order(columns: list[str], key: str = "transaction_id") -> list[str]:
    """Tie-break order of deliveries: received_at, status, then the rest in table order."""
    lead = [c for c in ("received_at", "status") if c in columns]
    return lead + [c for c in columns if c not in lead and c != key]


def pick_delivery(raw: DataFrame, latest: bool = True, key: str = "transaction_id", key_col: Column | None = None, hot_rows: int = 1_000_000) -> DataFrame:
    """One row per key: the latest (or earliest) delivery.

    Order: received_at, then status, then the remaining columns in table
    order; strings compare in byte order and NULL is lowest.  Struct ordering
    gives exactly that lexicographic order, so a single max/min aggregate
    picks the row.  Unless ``key_col`` alters the key, the result stays grouped
    by it, so that a join on the key doesn't shuffle the rows again.

    Rows are sorted before the shuffle, to combine copies there, only if some
    key has ``hot_rows`` of them; otherwise that would combine next to nothing.
    """
    order = delivery_order(raw.columns, key)
    pick = F.max if latest else F.min
    k = key_col if key_col is not None else _q(key)
    keyed = raw.withColumn("_key", k)
    if keyed.groupBy(F.xxhash64("_key")).count().where(F.col("count") >= hot_rows).isEmpty():
        keyed = keyed.repartition("_key")
    own_key = [] if key_col is None else [_q(key).alias("_orig_key")]
    agg = keyed.groupBy("_key").agg(pick(F.struct(*[_q(c) for c in order], *own_key)).alias("_row"))
    kept_key = F.col("_key" if key_col is None else "_row._orig_key").alias(key)
    return agg.select(*[kept_key if c == key else F.col(f"_row.`{c}`").alias(c) for c in raw.columns])


def dedupe_transactions(raw: DataFrame) -> DataFrame:
    """One row per exact transaction_id: its latest delivery, columns unchanged."""
    return pick_delivery(raw, latest=True)


def current_transaction_status(updates: DataFrame) -> DataFrame:
    """Current status per transaction from the status-change feed.

    NULL-status events are ignored; re-delivered events count once.  The
    current event is the latest by updated_at, received_at, then event_id.
    """
    ev = updates.where(F.col("status").isNotNull())
    latest = F.max(F.struct("updated_at", "received_at", "event_id", "status")).alias("_cur")
    agg = ev.groupBy("transaction_id").agg(latest, F.count_distinct("event_id").alias("events"))
    return agg.select(
        "transaction_id",
        F.lower(F.trim(F.col("_cur.status"))).alias("status"),
        F.col("_cur.updated_at").alias("updated_at"),
        F.col("_cur.event_id").alias("event_id"),
        F.col("events").cast("bigint").alias("events"),
    )


def apply_status_updates(deduped: DataFrame, current: DataFrame) -> DataFrame:
    """Upsert the feed's current status into one-row-per-id transactions.

    Both inputs are already grouped by transaction_id, so the left join
    reuses their partitioning.  Feed events for unknown ids are ignored.
    """
    cur = current.select(
        F.col("transaction_id").alias("_tid"),
        F.col("status").alias("_feed_status"),
        F.col("updated_at").alias("status_updated_at"),
    )
    joined = deduped.join(cur, deduped["transaction_id"] == cur["_tid"], "left")
    cols = [
        F.when(F.col("_tid").isNotNull(), F.col("_feed_status")).otherwise(F.col("status")).alias("status")
        if c == "status"
        else F.col(f"`{c}`")
        for c in deduped.columns
    ]
    return joined.select(*cols, "status_updated_at")


def quarantine_reasons(df: DataFrame) -> Column:
    """Names of every bronze row rule a raw transaction fails, in rule order."""
    rules = [
        ("missing_transaction_id", F.col("transaction_id").isNull()),
        ("missing_user_id", F.col("user_id").isNull()),
        ("missing_amount", F.col("product_amount").isNull()),
        ("missing_date", F.col("transaction_date").isNull()),
    ]
    if "status" in df.columns:
        rules.append(("bad_status", F.col("status").isNotNull() & ~F.col("status").isin(*VALID_RAW_STATUSES)))
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their reasons); together they are the input."""
    tagged = raw.withColumn("reasons", quarantine_reasons(raw))
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return clean, bad


def _utc_midnight(d) -> Column:
    """Instant of 00:00 UTC on a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * 86400)


def late_arrivals(raw: DataFrame, grace_days: int = 2) -> DataFrame:
    """Per business date: rows, late rows, late share and worst delay in days."""
    day0 = _utc_midnight(F.col("transaction_date"))
    delay_s = F.unix_micros(F.col("received_at")) - F.unix_micros(day0)
    late = F.col("received_at") >= F.timestamp_seconds((F.unix_date("transaction_date").cast("bigint") + 1 + grace_days) * 86400)
    agg = (
        raw.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.max(delay_s).alias("_max_delay_us"),
        )
    )
    return agg.select(
        "transaction_date",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
        F.floor(F.col("_max_delay_us") / F.lit(86_400_000_000)).cast("int").alias("max_delay_days"),
    )


def pending_aging(applied: DataFrame, as_of=None) -> DataFrame:
    """Payments still pending after status updates, with age and an age bucket."""
    as_of_c = _as_of_col(as_of if as_of is not None else DEFAULT_AS_OF)
    pending = applied.where((F.lower(F.trim("status")) == "pending") & F.col("transaction_date").isNotNull())
    age = F.datediff(as_of_c, F.col("transaction_date"))
    return pending.select(
        "transaction_id",
        "user_id",
        "transaction_date",
        "product_amount",
        age.cast("int").alias("age_days"),
        F.when(age <= 2, "0-2").when(age <= 7, "3-7").when(age <= 30, "8-30").otherwise("31+").alias("age_bucket"),
    )


def failed_rate_by_payment_method(applied: DataFrame) -> DataFrame:
    """Failure and reversal rates per trimmed, upper-cased payment method."""
    st = F.lower(F.trim("status"))
    agg = applied.groupBy(F.upper(F.trim("payment_method")).alias("payment_method")).agg(
        F.count("status").alias("with_status"),
        F.count_if(st == "failed").alias("failed"),
        F.count_if(st.isin("refunded", "chargeback")).alias("reversed"),
    )
    return agg.select(
        "payment_method",
        F.col("with_status").cast("bigint").alias("with_status"),
        F.col("failed").cast("bigint").alias("failed"),
        F.col("reversed").cast("bigint").alias("reversed"),
        F.when(F.col("with_status") > 0, F.col("failed") / F.col("with_status")).alias("failed_rate"),
        F.when(F.col("with_status") > 0, F.col("reversed") / F.col("with_status")).alias("reversal_rate"),
    )


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two independent hashes (96 bits) of a whole row and of where its NULLs are.

    Rows are only compared within one id, so a fingerprint clash would need
    two different copies of the same id to collide on both hashes.
    """
    cols = [_q(c) for c in df.columns]
    nulls = [c.isNull() for c in cols]
    return [F.xxhash64(*cols, *nulls).alias("_h1"), F.hash(*cols, *nulls).alias("_h2")]


def duplicate_transaction_ids(raw: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once and how their copies differ.

    Step one groups by (id, row fingerprint, status) -- a map-side-combined
    aggregate of compact rows -- and step two rolls those up per id.
    """
    status = _q("status") if "status" in raw.columns else F.lit(None).cast("string")
    per_row = raw.groupBy("transaction_id", *row_fingerprint(raw), status.alias("_status")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    agg = per_row.groupBy("transaction_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("_status").alias("statuses"),
        F.min("_first").alias("first_received_at"),
        F.max("_last").alias("last_received_at"),
    )
    return agg.where(F.col("rows") > 1).select(
        "transaction_id",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.col("statuses").cast("bigint").alias("statuses"),
        "first_received_at",
        "last_received_at",
    )


def duplicate_user_ids(raw_users: DataFrame) -> DataFrame:
    """User ids registered more than once: exact copies vs conflicting rows."""
    per_row = raw_users.groupBy("id_usuario", *row_fingerprint(raw_users)).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_row.groupBy("id_usuario").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return agg.where(F.col("rows") > 1).select(
        "id_usuario",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )


def batch_day(received_at) -> Column:
    """UTC calendar date on which a record landed."""
    c = F.col(received_at) if isinstance(received_at, str) else received_at
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views raw_transactions and status_updates, used
# by tests to check the jobs.
# ---------------------------------------------------------------------------

_DELIVERY_ORDER_SQL = (
    "received_at DESC NULLS LAST, status DESC NULLS LAST, user_id DESC NULLS LAST, transaction_date DESC NULLS LAST, "
    "product_category DESC NULLS LAST, product_name DESC NULLS LAST, merchant_name DESC NULLS LAST, "
    "payment_method DESC NULLS LAST, product_amount DESC NULLS LAST, transaction_fee DESC NULLS LAST, "
    "cashback DESC NULLS LAST, loyalty_points DESC NULLS LAST"
)

DEDUPE_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_DELIVERY_ORDER_SQL}) AS rn
  FROM raw_transactions) WHERE rn = 1"""

CURRENT_TRANSACTION_STATUS_SQL = """
WITH e AS (SELECT DISTINCT * FROM status_updates WHERE status IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, received_at DESC, event_id DESC) AS rn,
        count(DISTINCT event_id) OVER (PARTITION BY transaction_id) AS events FROM e)
SELECT transaction_id, lower(trim(status)) AS status, updated_at, event_id, events FROM r WHERE rn = 1"""

_APPLIED_SQL = f"""
WITH d AS ({DEDUPE_TRANSACTIONS_SQL}),
c AS ({CURRENT_TRANSACTION_STATUS_SQL})
SELECT d.transaction_id, d.user_id, d.transaction_date, d.product_category, d.product_name, d.merchant_name,
  d.payment_method, d.product_amount, d.transaction_fee, d.cashback, d.loyalty_points,
  CASE WHEN c.transaction_id IS NOT NULL THEN c.status ELSE d.status END AS status, d.received_at,
  c.updated_at AS status_updated_at
FROM d LEFT JOIN c ON d.transaction_id = c.transaction_id"""

APPLY_STATUS_UPDATES_SQL = _APPLIED_SQL

PENDING_AGING_SQL = f"""
SELECT transaction_id, user_id, transaction_date, product_amount,
  CAST(DATE '2025-08-31' - transaction_date AS INTEGER) AS age_days,
  CASE WHEN DATE '2025-08-31' - transaction_date <= 2 THEN '0-2' WHEN DATE '2025-08-31' - transaction_date <= 7 THEN '3-7'
       WHEN DATE '2025-08-31' - transaction_date <= 30 THEN '8-30' ELSE '31+' END AS age_bucket
FROM ({_APPLIED_SQL}) WHERE lower(trim(status)) = 'pending' AND transaction_date IS NOT NULL"""

FAILED_RATE_BY_PAYMENT_METHOD_SQL = f"""
SELECT upper(trim(payment_method)) AS payment_method, count(status) AS with_status,
  count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failed,
  count(*) FILTER (WHERE lower(trim(status)) IN ('refunded', 'chargeback')) AS reversed,
  (count(*) FILTER (WHERE lower(trim(status)) = 'failed')) / nullif(count(status), 0) AS failed_rate,
  (count(*) FILTER (WHERE lower(trim(status)) IN ('refunded', 'chargeback'))) / nullif(count(status), 0) AS reversal_rate
FROM ({_APPLIED_SQL}) GROUP BY 1"""

PAID_ONLY_KPIS_SQL = f"""
WITH p AS (SELECT * FROM ({_APPLIED_SQL}) WHERE lower(trim(status)) = 'paid')
SELECT count(*) AS transactions, coalesce(sum(product_amount), 0) AS tpv, coalesce(sum(transaction_fee), 0) AS interchange,
  coalesce(sum(cashback), 0) AS cashback, CAST(coalesce(sum(loyalty_points), 0) AS BIGINT) AS loyalty_points,
  coalesce(sum(transaction_fee), 0) - coalesce(sum(cashback), 0) AS net_revenue,
  CAST(coalesce(sum(cashback), 0) AS DOUBLE) / nullif(CAST(coalesce(sum(transaction_fee), 0) AS DOUBLE), 0) AS cashback_fee_ratio,
  CAST(coalesce(sum(cashback), 0) AS DOUBLE) / nullif(CAST(coalesce(sum(product_amount), 0) AS DOUBLE), 0) AS cashback_tpv_ratio,
  (count(*) FILTER (WHERE transaction_fee - cashback < 0)) / nullif(count(transaction_id), 0) AS negative_share,
  count(DISTINCT user_id) AS active_users,
  CAST(coalesce(sum(product_amount), 0) AS DOUBLE) / nullif(count(DISTINCT user_id), 0) AS average_ticket
FROM p"""

QUARANTINE_TRANSACTIONS_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id' END,
      CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
      CASE WHEN product_amount IS NULL THEN 'missing_amount' END,
      CASE WHEN transaction_date IS NULL THEN 'missing_date' END,
      CASE WHEN status IS NOT NULL AND status NOT IN ('paid', 'failed', 'pending') THEN 'bad_status' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM raw_transactions) WHERE len(reasons) > 0"""

LATE_ARRIVALS_SQL = """
SELECT transaction_date, count(*) AS rows,
  count(*) FILTER (WHERE received_at >= CAST(transaction_date + 3 AS TIMESTAMP) AT TIME ZONE 'UTC') AS late_rows,
  (count(*) FILTER (WHERE received_at >= CAST(transaction_date + 3 AS TIMESTAMP) AT TIME ZONE 'UTC')) / count(*) AS late_share,
  CAST(floor(max(epoch(received_at) - epoch(CAST(transaction_date AS TIMESTAMP))) / 86400) AS INTEGER) AS max_delay_days
FROM raw_transactions WHERE transaction_date IS NOT NULL GROUP BY transaction_date"""

DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT transaction_id, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_transactions r2 WHERE r2.transaction_id = r.transaction_id)) AS distinct_rows,
  count(DISTINCT status) AS statuses, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM raw_transactions r GROUP BY transaction_id HAVING count(*) > 1"""

DUPLICATE_USER_IDS_SQL = """
WITH d AS (SELECT id_usuario, count(*) AS n FROM (SELECT DISTINCT * FROM raw_users) GROUP BY id_usuario),
c AS (SELECT id_usuario, count(*) AS rows FROM raw_users GROUP BY id_usuario HAVING count(*) > 1)
SELECT c.id_usuario, c.rows, d.n AS distinct_rows, d.n > 1 AS conflicting FROM c JOIN d ON c.id_usuario = d.id_usuario"""
