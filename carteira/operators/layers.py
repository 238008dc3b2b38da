"""Bronze, silver and gold layer transformations.

Pure DataFrame -> DataFrame functions; writing is done by the pipeline.  All
layers except the user dimension are narrow projections (no shuffle).  The
dimension aggregates transactions per user before its one join, so the join
sees one metrics row per user however skewed the transactions are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.functions.cleaning import (
    STATE_TO_UF,
    age_band,
    clean_marital_status,
    normalize_gender,
    normalize_phone,
    normalize_state,
    uppercase_strings,
)
from carteira.functions.money import cashback_fee_ratio, cashback_tpv_ratio, money_sum, net_revenue

DEFAULT_AT = _dt.datetime(2025, 8, 31, 0, 0, 0, tzinfo=_dt.timezone.utc)

BRONZE_STAMP = "_bronze_ingestion_timestamp"
SILVER_STAMP = "_silver_processing_timestamp"
GOLD_STAMP = "_gold_processing_timestamp"

# Raw Portuguese user columns and their silver (English) names, in order.
USER_RENAMES = {
    "id_usuario": "user_id",
    "nome": "name",
    "email": "email",
    "telefone": "phone",
    "data_nascimento": "birth_date",
    "genero": "gender",
    "estado_civil": "marital_status",
    "ocupacao": "occupation",
    "faixa_renda": "income_range",
    "estado": "state",
    "dispositivo": "device",
    "data_ativacao": "activation_date",
}

TRANSACTION_COLUMNS = [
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
]

FACT_COLUMNS = TRANSACTION_COLUMNS + ["net_revenue", "cashback_fee_ratio", "cashback_tpv_ratio", GOLD_STAMP]

SILVER_USER_COLUMNS = list(USER_RENAMES.values()) + ["faixa_etaria"]

USER_METRICS = [
    "tpv_lifetime",
    "total_cashback",
    "total_loyalty_points",
    "ticket_medio",
    "total_transactions",
    "first_transaction_date",
    "last_transaction_date",
]

DESCRIPTIONS = {
    "bronze.users": "Raw user registrations copied one to one, stamped with the ingestion time.",
    "bronze.transactions": "Raw payment records copied one to one, stamped with the ingestion time.",
    "silver.users": "Cleaned users: English column names, normalized phone, gender, marital status and state, "
    "an age band, and upper-cased text.",
    "silver.transactions": "Payment records restamped with every text column upper-cased.",
    "gold.dim_users": "One row per registered user: who they are, and what all their payments add up to.",
    "gold.fact_transactions": "Transaction fact with net revenue and cashback ratios.",
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a layer job needs."""


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")


def stamp_value(at=None) -> Column:
    """The run's processing timestamp as a literal (defaults to the fixed run time)."""
    if at is None:
        at = DEFAULT_AT
    if isinstance(at, Column):
        return at
    if isinstance(at, str):
        at = _dt.datetime.fromisoformat(at)
    if isinstance(at, _dt.datetime) and at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def stamp_layer(df: DataFrame, column: str, at=None) -> DataFrame:
    """Append (or replace) a layer's audit timestamp column."""
    return df.withColumn(column, stamp_value(at))


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove stamps and scratch columns (absent names are ignored)."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns in one projection."""
    return df.withColumnsRenamed(mapping)


def select_columns(df: DataFrame, cols) -> DataFrame:
    """Fixed, ordered output column list."""
    return df.select(*cols)


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def bronze_users(raw: DataFrame, at=None) -> DataFrame:
    """Raw users one to one, plus _bronze_ingestion_timestamp."""
    return stamp_layer(raw, BRONZE_STAMP, at)


def bronze_transactions(raw: DataFrame, at=None) -> DataFrame:
    """Raw transactions one to one, plus _bronze_ingestion_timestamp."""
    return stamp_layer(raw, BRONZE_STAMP, at)


def silver_users(
    bronze: DataFrame,
    as_of=None,
    at=None,
    full_words: bool = False,
    fold_states: bool = False,
    unknown_age_label: str | None = None,
    keep_case=(),
) -> DataFrame:
    """Clean bronze users.

    Order matters and is kept: rename; normalize phone, gender and marital
    status; add the age band and stamp; map state names to UF codes; and only
    then upper-case every string column.  So "/a" is removed before
    upper-casing and states are matched before it.
    """
    require_columns(bronze, USER_RENAMES.keys(), "bronze users")
    df = rename_columns(drop_columns(bronze, BRONZE_STAMP), USER_RENAMES)
    df = df.withColumns(
        {
            "phone": normalize_phone("phone"),
            "gender": normalize_gender("gender", full_words=full_words),
            "marital_status": clean_marital_status("marital_status"),
        }
    )
    df = df.withColumn("faixa_etaria", age_band("birth_date", as_of, unknown_age_label))
    df = stamp_layer(df, SILVER_STAMP, at)
    df = df.withColumn("state", normalize_state("state", fold=fold_states))
    return uppercase_strings(df, exclude=keep_case)


def silver_transactions(bronze: DataFrame, at=None, keep_case=()) -> DataFrame:
    """Drop the bronze stamp, add the silver stamp, upper-case all text."""
    require_columns(bronze, ["transaction_id"], "bronze transactions")
    df = stamp_layer(bronze.drop(BRONZE_STAMP), SILVER_STAMP, at)
    return uppercase_strings(df, exclude=keep_case)


def user_lifetime_metrics(tx: DataFrame) -> DataFrame:
    """Per user: volume, cashback and points sums (0 when all NULL), row count,
    average ticket and first/last transaction date, in one aggregate."""
    m = tx.groupBy("user_id").agg(
        money_sum("product_amount").alias("tpv_lifetime"),
        money_sum("cashback").alias("total_cashback"),
        F.coalesce(F.sum("loyalty_points"), F.lit(0)).cast("bigint").alias("total_loyalty_points"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    return m.withColumn(
        "ticket_medio",
        F.when(
            F.col("total_transactions") > 0,
            F.col("tpv_lifetime").cast("double") / F.col("total_transactions"),
        ).otherwise(F.lit(0.0)),
    )


def enrich_users(users: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join of user rows to one metrics row per user_id."""
    return users.join(metrics.where(F.col("user_id").isNotNull()), "user_id", "left")


def dim_users(users: DataFrame, tx: DataFrame, at=None, fill_inactive: bool = False) -> DataFrame:
    """Gold user dimension: each silver user row with its lifetime metrics.

    Users without transactions get NULL metrics (``fill_inactive`` zero-fills
    the five numeric ones).  Transactions of unknown users appear nowhere.
    """
    require_columns(users, SILVER_USER_COLUMNS, "silver users")
    require_columns(tx, ["user_id", "product_amount", "cashback", "loyalty_points", "transaction_date"], "silver transactions")
    df = select_columns(enrich_users(users, user_lifetime_metrics(tx)), SILVER_USER_COLUMNS + USER_METRICS)
    if fill_inactive:
        df = df.fillna(0, subset=["tpv_lifetime", "total_cashback", "total_loyalty_points", "ticket_medio", "total_transactions"])
    return stamp_layer(df, GOLD_STAMP, at)


def fact_transactions(tx: DataFrame, at=None) -> DataFrame:
    """Gold transaction fact: fixed columns plus net revenue and two ratios."""
    require_columns(tx, TRANSACTION_COLUMNS, "silver transactions")
    return tx.select(
        *TRANSACTION_COLUMNS,
        net_revenue("transaction_fee", "cashback").alias("net_revenue"),
        cashback_fee_ratio("cashback", "transaction_fee").alias("cashback_fee_ratio"),
        cashback_tpv_ratio("cashback", "product_amount").alias("cashback_tpv_ratio"),
        stamp_value(at).alias(GOLD_STAMP),
    )


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first n rows in a repeatable order (all columns ascending, NULLs first)."""
    keys = order_by if order_by is not None else df.columns
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in keys]).limit(n)


def _state_case_sql(column: str) -> str:
    arms = " ".join(f"WHEN '{name}' THEN '{uf}'" for name, uf in STATE_TO_UF.items())
    return f"coalesce(CASE {column} {arms} END, {column})"


def _ratio4_sql(num: str, den: str) -> str:
    """Round-half-away-from-zero 4-decimal ratio of two cent amounts (den > 0)."""
    n = f"CAST(round({num} * 100) AS BIGINT)"
    d = f"CAST(round({den} * 100) AS BIGINT)"
    return f"CASE WHEN {den} > 0 THEN sign({n}) * ((abs({n}) * 20000 + {d}) // (2 * {d})) / 10000.0 END"


# Reference SQL (DuckDB) for the layer chain over views raw_users and
# raw_transactions, used by tests to check the Spark jobs.  Every query's
# reference SQL starts with this WITH clause.
LAYER_VIEWS_SQL = f"""
WITH users_prep AS (
  SELECT *, regexp_replace(telefone, '[^0-9]', '', 'g') AS _d,
         date_diff('day', data_nascimento, DATE '2025-08-31') / 365.25 AS _age
  FROM raw_users
),
silver_users AS (
  SELECT upper(id_usuario) AS user_id, upper(nome) AS name, upper(email) AS email,
    upper(CASE WHEN _d LIKE '550%' THEN '55' || substr(_d, 4)
               WHEN _d LIKE '55%' AND length(_d) IN (12, 13) THEN _d
               WHEN _d LIKE '0%' AND length(_d) IN (10, 11) THEN '55' || substr(_d, 2)
               WHEN length(_d) IN (10, 11) THEN '55' || _d
               ELSE _d END) AS phone,
    data_nascimento AS birth_date,
    CASE WHEN upper(genero) IN ('F', 'FEM') THEN 'FEMININO'
         WHEN upper(genero) IN ('M', 'MASC') THEN 'MASCULINO' ELSE 'OUTRO' END AS gender,
    upper(replace(estado_civil, '/a', '')) AS marital_status,
    upper(ocupacao) AS occupation, upper(faixa_renda) AS income_range,
    upper({_state_case_sql('estado')}) AS state,
    upper(dispositivo) AS device, data_ativacao AS activation_date,
    CASE WHEN _age < 18 THEN 'MENOR_18' WHEN _age <= 25 THEN '18-25' WHEN _age <= 35 THEN '26-35'
         WHEN _age <= 45 THEN '36-45' WHEN _age <= 60 THEN '46-60' ELSE '60+' END AS faixa_etaria,
    TIMESTAMPTZ '2025-08-31 00:00:00+00' AS _silver_processing_timestamp
  FROM users_prep
),
fact AS (
  SELECT upper(transaction_id) AS transaction_id, upper(user_id) AS user_id, transaction_date,
    upper(product_category) AS product_category, upper(product_name) AS product_name,
    upper(merchant_name) AS merchant_name, upper(payment_method) AS payment_method,
    product_amount, transaction_fee, cashback, loyalty_points,
    transaction_fee - cashback AS net_revenue,
    {_ratio4_sql('cashback', 'transaction_fee')} AS cashback_fee_ratio,
    {_ratio4_sql('cashback', 'product_amount')} AS cashback_tpv_ratio,
    TIMESTAMPTZ '2025-08-31 00:00:00+00' AS _gold_processing_timestamp
  FROM raw_transactions
),
silver_transactions AS (
  SELECT upper(transaction_id) AS transaction_id, upper(user_id) AS user_id, transaction_date,
    product_amount, upper(status) AS status
  FROM raw_transactions
),
user_metrics AS (
  SELECT user_id, coalesce(sum(product_amount), 0) AS tpv_lifetime, coalesce(sum(cashback), 0) AS total_cashback,
    CAST(coalesce(sum(loyalty_points), 0) AS BIGINT) AS total_loyalty_points, count(*) AS total_transactions,
    min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date
  FROM fact GROUP BY user_id
),
dim AS (
  SELECT u.user_id, u.name, u.email, u.phone, u.birth_date, u.gender, u.marital_status, u.occupation,
    u.income_range, u.state, u.device, u.activation_date, u.faixa_etaria,
    m.tpv_lifetime, m.total_cashback, m.total_loyalty_points,
    CAST(m.tpv_lifetime AS DOUBLE) / m.total_transactions AS ticket_medio,
    m.total_transactions, m.first_transaction_date, m.last_transaction_date,
    TIMESTAMPTZ '2025-08-31 00:00:00+00' AS _gold_processing_timestamp
  FROM silver_users u LEFT JOIN user_metrics m ON u.user_id = m.user_id
)
"""

DIM_USERS_SQL = LAYER_VIEWS_SQL + "SELECT * FROM dim"
FACT_TRANSACTIONS_SQL = LAYER_VIEWS_SQL + "SELECT * FROM fact"
SILVER_USERS_SQL = LAYER_VIEWS_SQL + "SELECT * FROM silver_users"
PREVIEW_ROWS_SQL = (
    LAYER_VIEWS_SQL
    + "SELECT * FROM fact ORDER BY transaction_id, user_id NULLS FIRST, transaction_date NULLS FIRST, "
    "product_category NULLS FIRST, product_name NULLS FIRST, merchant_name NULLS FIRST, payment_method NULLS FIRST, "
    "product_amount NULLS FIRST, transaction_fee NULLS FIRST, cashback NULLS FIRST, loyalty_points NULLS FIRST LIMIT 5"
)

BRONZE_USERS_SQL = "SELECT *, TIMESTAMPTZ '2025-08-31 00:00:00+00' AS _bronze_ingestion_timestamp FROM raw_users"
BRONZE_TRANSACTIONS_SQL = "SELECT *, TIMESTAMPTZ '2025-08-31 00:00:00+00' AS _bronze_ingestion_timestamp FROM raw_transactions"
SILVER_TRANSACTIONS_SQL = """
SELECT upper(transaction_id) AS transaction_id, upper(user_id) AS user_id, transaction_date,
  upper(product_category) AS product_category, upper(product_name) AS product_name,
  upper(merchant_name) AS merchant_name, upper(payment_method) AS payment_method,
  product_amount, transaction_fee, cashback, loyalty_points, upper(status) AS status, received_at,
  TIMESTAMPTZ '2025-08-31 00:00:00+00' AS _silver_processing_timestamp
FROM raw_transactions"""

CLEAN_PHONES_SQL = """
WITH p AS (SELECT id_usuario, telefone, regexp_replace(telefone, '[^0-9]', '', 'g') AS d FROM raw_users)
SELECT id_usuario, telefone, d AS phone_digits,
  CASE WHEN d LIKE '550%' THEN '55' || substr(d, 4)
       WHEN d LIKE '55%' AND length(d) IN (12, 13) THEN d
       WHEN d LIKE '0%' AND length(d) IN (10, 11) THEN '55' || substr(d, 2)
       WHEN length(d) IN (10, 11) THEN '55' || d ELSE d END AS phone_normalized,
  CAST(CASE WHEN d LIKE '550%' THEN 1 WHEN d LIKE '55%' AND length(d) IN (12, 13) THEN 2
       WHEN d LIKE '0%' AND length(d) IN (10, 11) THEN 3 WHEN length(d) IN (10, 11) THEN 4 ELSE 5 END AS INTEGER) AS rule
FROM p"""

USER_AGE_BANDS_SQL = """
WITH a AS (SELECT id_usuario, data_nascimento, date_diff('day', data_nascimento, DATE '2025-08-31') / 365.25 AS age_years
           FROM raw_users)
SELECT id_usuario, data_nascimento, age_years,
  CASE WHEN age_years < 18 THEN 'MENOR_18' WHEN age_years <= 25 THEN '18-25' WHEN age_years <= 35 THEN '26-35'
       WHEN age_years <= 45 THEN '36-45' WHEN age_years <= 60 THEN '46-60' ELSE '60+' END AS faixa_etaria
FROM a"""

LAYER_ROW_COUNTS_SQL = """
SELECT t.table_name, CASE WHEN t.table_name LIKE '%users' THEN (SELECT count(*) FROM raw_users)
                          ELSE (SELECT count(*) FROM raw_transactions) END AS row_count
FROM (VALUES ('raw.users'), ('raw.transactions'), ('bronze.users'), ('bronze.transactions'), ('silver.users'),
             ('silver.transactions'), ('gold.dim_users'), ('gold.fact_transactions')) AS t(table_name)"""
