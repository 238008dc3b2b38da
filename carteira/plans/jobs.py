"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the raw Parquet tables ``raw_users``,
``raw_transactions`` and ``status_updates``.  Analytics build the layer chain
lazily from the raw tables; jobs whose purpose is to write tables (layers,
quarantine, merges, the full refresh) write to the session catalog under
``DEFAULT_NAMESPACE`` or to a fresh folder under the cluster's checkpoint
location, and return what they wrote.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions.cleaning import age_band, age_years, digits_only, normalize_phone_digits, phone_rule
from carteira.operators import (
    accounts,
    analytics,
    approx,
    collusion,
    dependencies,
    drift,
    effects,
    events,
    identities,
    incentives,
    kpis,
    layers,
    ledger,
    lifetime,
    models,
    names,
    profiling,
    quality,
    restatement,
)
from carteira.plans import incremental, pipeline
from carteira.plans.chain import LayerChain
from carteira.sources.tables import ensure_checkpoint_dir, merge_into_table, read_raw, read_table, work_dir, write_layer_table

DEFAULT_NAMESPACE = "carteira"

log = logging.getLogger(__name__)


def _chain(spark: SparkSession, data_dir: str) -> LayerChain:
    return LayerChain(spark, data_dir)


def _write_and_read(spark, df, layer, table, description, namespace=DEFAULT_NAMESPACE) -> DataFrame:
    name = write_layer_table(spark, df, namespace, layer, table, description)
    return read_table(spark, name)


# --- layer jobs -------------------------------------------------------------


def bronze_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze users table (raw rows plus stamp) and return it."""
    c = _chain(spark, data_dir)
    return _write_and_read(spark, c.bronze_users, "bronze", "users", layers.DESCRIPTIONS["bronze.users"])


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze transactions table (raw rows plus stamp) and return it."""
    c = _chain(spark, data_dir)
    return _write_and_read(spark, c.bronze_transactions, "bronze", "transactions", layers.DESCRIPTIONS["bronze.transactions"])


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned silver users table and return it."""
    c = _chain(spark, data_dir)
    return _write_and_read(spark, c.silver_users, "silver", "users", layers.DESCRIPTIONS["silver.users"])


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the upper-cased silver transactions table and return it."""
    c = _chain(spark, data_dir)
    return _write_and_read(spark, c.silver_transactions, "silver", "transactions", layers.DESCRIPTIONS["silver.transactions"])


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold user dimension and return it."""
    c = _chain(spark, data_dir)
    return _write_and_read(spark, c.dim_users, "gold", "dim_users", layers.DESCRIPTIONS["gold.dim_users"])


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold transaction fact and return it."""
    c = _chain(spark, data_dir)
    return _write_and_read(spark, c.fact_transactions, "gold", "fact_transactions", layers.DESCRIPTIONS["gold.fact_transactions"])


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all six tables in layer order, then return silver and gold check results.

    The gate verdict is logged; ``python -m carteira.plans.refresh`` turns a
    failed gate into a failed job.
    """
    c = _chain(spark, data_dir)
    res = pipeline.full_refresh_run(spark, c.raw_users, c.raw_transactions, DEFAULT_NAMESPACE)
    verdict = res.summary.first()
    passed = verdict["gate_passed"]
    log.log(logging.INFO if passed else logging.WARNING, "quality gate %s: %s", "passed" if passed else "failed", verdict.asDict())
    return res.results


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the layers, then count rows of the raw and every layer table."""
    c = _chain(spark, data_dir)
    pipeline.write_layers(spark, c.raw_users, c.raw_transactions, DEFAULT_NAMESPACE)
    return pipeline.layer_row_counts(spark, c.raw_users, c.raw_transactions, DEFAULT_NAMESPACE)


# --- cleaning views ---------------------------------------------------------


def clean_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw user's phone: digits, normalized number and the rule that applied."""
    raw = read_raw(spark, data_dir, "raw_users")
    d = digits_only("telefone")
    return raw.select("id_usuario", "telefone", d.alias("phone_digits")).select(
        "id_usuario",
        "telefone",
        "phone_digits",
        normalize_phone_digits("phone_digits").alias("phone_normalized"),
        F.when(F.col("phone_digits").isNotNull(), phone_rule("phone_digits")).otherwise(F.lit(5)).cast("int").alias("rule"),
    )


def user_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw user's fractional age at the reference date and age band."""
    raw = read_raw(spark, data_dir, "raw_users")
    return raw.select(
        "id_usuario",
        "data_nascimento",
        age_years("data_nascimento").cast("double").alias("age_years"),
        age_band("data_nascimento").alias("faixa_etaria"),
    )


# --- quality ----------------------------------------------------------------


def quality_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze suite (10 checks) over the bronze layer."""
    c = _chain(spark, data_dir)
    return quality.quality_bronze(spark, lambda: c.bronze_users, lambda: c.bronze_transactions)


def quality_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver suite (21 checks) over the silver layer."""
    c = _chain(spark, data_dir)
    return quality.quality_silver(spark, lambda: c.silver_users, lambda: c.silver_transactions)


def quality_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold suite (29 checks) over the dimension and the fact."""
    c = _chain(spark, data_dir)
    return quality.quality_gold(spark, lambda: c.dim_users, lambda: c.fact_transactions)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate summary of a full refresh's silver and gold check results."""
    return quality.quality_summary(full_refresh_run(spark, data_dir))


def accepted_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw gender, state, occupation and income value is cleaned and whether it is accepted."""
    return profiling.accepted_value_audit(read_raw(spark, data_dir, "raw_users"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values per column of the three raw tables."""
    out = None
    for name in ("raw_users", "raw_transactions", "status_updates"):
        p = profiling.column_profile(read_raw(spark, data_dir, name), name)
        out = p if out is None else out.unionByName(p)
    return out


def schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the raw tables carry the columns and types the layer jobs need."""
    tables = {n: read_raw(spark, data_dir, n) for n in ("raw_users", "raw_transactions")}
    return profiling.schema_validation(spark, tables)


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once and how their copies differ."""
    return events.duplicate_transaction_ids(read_raw(spark, data_dir, "raw_transactions"))


def duplicate_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids registered more than once: exact copies vs conflicting registrations."""
    return events.duplicate_user_ids(read_raw(spark, data_dir, "raw_users"))


# --- deliveries and status feed ---------------------------------------------


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw transaction id: its latest delivery."""
    return events.dedupe_transactions(read_raw(spark, data_dir, "raw_transactions"))


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined raw rows to two tables; return the quarantined."""
    clean, bad = events.split_quarantine(read_raw(spark, data_dir, "raw_transactions"))
    write_layer_table(spark, clean, DEFAULT_NAMESPACE, "bronze", "transactions_clean", "Raw payment records passing every bronze row rule.")
    return _write_and_read(
        spark, bad, "bronze", "transactions_quarantine", "Raw payment records failing a bronze row rule, with the rules failed."
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business date: late records (beyond the 2-day grace) and the worst delay."""
    return events.late_arrivals(read_raw(spark, data_dir, "raw_transactions"))


def current_transaction_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status per transaction from the status-change feed."""
    return events.current_transaction_status(read_raw(spark, data_dir, "status_updates"))


def _applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated transactions with the current status from the feed."""
    deduped = events.dedupe_transactions(read_raw(spark, data_dir, "raw_transactions"))
    current = events.current_transaction_status(read_raw(spark, data_dir, "status_updates"))
    return events.apply_status_updates(deduped, current)


def _dataset_namespace(data_dir: str) -> str:
    """Namespace of tables that accumulate state for one input folder."""
    return f"{DEFAULT_NAMESPACE}_{hashlib.sha256(os.path.normpath(data_dir).encode()).hexdigest()[:16]}"


def apply_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge current statuses into the deduplicated transactions table; return it.

    The merged table keeps state between runs, so it lives in a namespace of
    its input folder: merging another data set never mixes in its rows.
    """
    return merge_into_table(
        spark,
        _applied(spark, data_dir),
        _dataset_namespace(data_dir),
        "silver",
        "transactions_current",
        "transaction_id",
        "One row per transaction id: latest delivery with the current status from the change feed.",
    )


def pending_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments still pending after status updates, with age and age bucket."""
    return events.pending_aging(_applied(spark, data_dir))


def failed_rate_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure and reversal rates per payment method after status updates."""
    return events.failed_rate_by_payment_method(_applied(spark, data_dir))


def paid_only_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main KPIs over transactions whose current status is paid."""
    applied = _applied(spark, data_dir)
    paid = applied.where(F.lower(F.trim("status")) == "paid")
    return kpis.overall_kpis(paid, negative_col=(F.col("transaction_fee") - F.col("cashback")) < 0)


def incremental_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact incrementally by landing day in a fresh state folder.

    Landing days are applied in runs of 92 days (the final state does not
    depend on how days are grouped into runs).
    """
    state_dir = work_dir(spark, "incremental_fact", uuid.uuid4().hex)
    raw = read_raw(spark, data_dir, "raw_transactions")
    return incremental.incremental_fact_merge(spark, raw, state_dir, days_per_run=92)


# --- KPIs and reports -------------------------------------------------------


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven executive-dashboard KPIs in one row."""
    c = _chain(spark, data_dir)
    return kpis.executive_summary(c.fact_transactions, c.dim_users)


def incentive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees, cashback, points, margin, ratios and loss share in one row."""
    return kpis.incentive_summary(_chain(spark, data_dir).fact_transactions)


def loss_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories ranked by their share of loss-making transactions."""
    return kpis.loss_by_category(_chain(spark, data_dir).fact_transactions)


def loss_by_income_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin loss per user income range."""
    c = _chain(spark, data_dir)
    return kpis.loss_by_income_range(c.fact_transactions, c.dim_users)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact transactions per product category, largest first."""
    return kpis.category_distribution(_chain(spark, data_dir).fact_transactions)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five repeatable sample rows of the gold fact."""
    return layers.preview(_chain(spark, data_dir).fact_transactions, 5)


def kpi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment KPIs per calendar month."""
    return kpis.kpi_by_month(_chain(spark, data_dir).fact_transactions)


def kpi_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment KPIs per payment method."""
    return kpis.kpi_by_payment_method(_chain(spark, data_dir).fact_transactions)


def kpi_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment KPIs per user state."""
    c = _chain(spark, data_dir)
    return kpis.kpi_by_state(c.fact_transactions, c.dim_users)


def kpi_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment KPIs per user age band."""
    c = _chain(spark, data_dir)
    return kpis.kpi_by_age_band(c.fact_transactions, c.dim_users)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, margin and active users over every subset of month, category and method."""
    return kpis.kpi_cube(_chain(spark, data_dir).fact_transactions)


def monthly_new_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's share of paying users activated that month."""
    c = _chain(spark, data_dir)
    return analytics.monthly_new_user_share(c.fact_transactions, c.dim_users)


def rolling_7d_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and trailing seven-day distinct paying users."""
    return analytics.rolling_active_users(_chain(spark, data_dir).fact_transactions, 7)


def amount_median_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median, min and max amount per category."""
    return analytics.amount_median_by_category(_chain(spark, data_dir).fact_transactions)


def top_merchants_by_tpv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 merchants with the most volume and their share of it."""
    return analytics.top_merchants_by_tpv(_chain(spark, data_dir).fact_transactions, 20)


def merchant_incentive_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose cashback exceeds the fees they earn."""
    return analytics.merchant_incentive_losses(_chain(spark, data_dir).fact_transactions)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most bought products per category, ties kept."""
    return analytics.top_products_per_category(_chain(spark, data_dir).fact_transactions, 5)


def user_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending, cashback and margin per user and month."""
    return analytics.user_monthly_spend(_chain(spark, data_dir).fact_transactions)


def running_user_tpv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and cumulative volume per user."""
    return analytics.running_user_tpv(_chain(spark, data_dir).fact_transactions)


def user_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days and mean/longest gap between a user's paying days."""
    return analytics.user_purchase_gaps(_chain(spark, data_dir).fact_transactions)


def first_purchase_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category of each user's first purchase."""
    return analytics.first_purchase_category(_chain(spark, data_dir).fact_transactions)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activation cohorts and the share paying in each later month."""
    c = _chain(spark, data_dir)
    return analytics.cohort_retention(c.fact_transactions, c.dim_users)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) per paying user."""
    return analytics.rfm_scores(_chain(spark, data_dir).fact_transactions)


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction users missing from the user dimension, with their volume."""
    c = _chain(spark, data_dir)
    return analytics.orphan_transactions(c.fact_transactions, c.dim_users)


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users without transactions and days since activation."""
    c = _chain(spark, data_dir)
    return analytics.inactive_users(c.dim_users, c.fact_transactions)


def loss_making_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 users on whom the wallet loses most."""
    return analytics.loss_making_users(_chain(spark, data_dir).fact_transactions, 100)


def payment_method_mix_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each age band's split of transactions across payment methods."""
    c = _chain(spark, data_dir)
    return analytics.payment_method_mix_by_age_band(c.fact_transactions, c.dim_users)


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, confidence and lift of categories bought by the same users."""
    return analytics.category_pair_affinity(_chain(spark, data_dir).fact_transactions, 1)


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments far above the user's own usual amount (z-score above 3)."""
    return analytics.spend_anomalies(_chain(spark, data_dir).fact_transactions)


def customer_profile_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users per state, gender and age band."""
    return analytics.customer_profile_mix(_chain(spark, data_dir).silver_users)


def reconcile_dim_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact volume reconciled against dimension volume and orphan volume."""
    c = _chain(spark, data_dir)
    return analytics.reconcile_dim_fact(c.dim_users, c.fact_transactions)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying users per day (HyperLogLog++)."""
    return approx.approx_daily_active_users(_chain(spark, data_dir).fact_transactions)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 amount per category."""
    return approx.approx_amount_quantiles(_chain(spark, data_dir).fact_transactions)


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants with at least 1% of the transactions."""
    return approx.heavy_hitter_merchants(_chain(spark, data_dir).fact_transactions, 0.01)


# --- models -------------------------------------------------------------------


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means behavioural segments of paying users."""
    return models.user_segments(_chain(spark, data_dir).fact_transactions)


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of not paying in the next 60 days, for every paying or registered user."""
    c = _chain(spark, data_dir)
    return models.with_silent_users(models.churn_scores(c.fact_transactions), c.dim_users)


def tpv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume forecast per category for the next 30 days."""
    return models.tpv_forecast(_chain(spark, data_dir).fact_transactions, 30)


# --- added reports ----------------------------------------------------------


def kpi_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment KPIs per user occupation."""
    c = _chain(spark, data_dir)
    return kpis.kpi_by_occupation(c.fact_transactions, c.dim_users)


def kpi_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment KPIs per signup device."""
    c = _chain(spark, data_dir)
    return kpis.kpi_by_device(c.fact_transactions, c.dim_users)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment KPIs per transaction date."""
    return kpis.daily_kpis(_chain(spark, data_dir).fact_transactions)


def merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of volume held by the top 1%, 5% and 10% of merchants."""
    return analytics.merchant_concentration(_chain(spark, data_dir).fact_transactions)


def incentive_roi_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin won per real of first cashback, by product category."""
    return analytics.incentive_roi_by_category(_chain(spark, data_dir).fact_transactions)


def cashback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: activity in the 30 days before and after their first cashback of R$10 or more."""
    return analytics.cashback_sensitivity(_chain(spark, data_dir).fact_transactions)


def break_even_cashback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the highest cap on the cashback rate that fees still cover."""
    return incentives.break_even_cashback_rate(_chain(spark, data_dir).fact_transactions)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts connected through shared phones or e-mails, and the cashback they collect together."""
    c = _chain(spark, data_dir)
    return accounts.linked_accounts(c.silver_users, c.fact_transactions)


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's paid volume and margin changed after its books closed."""
    c = _chain(spark, data_dir)
    return restatement.month_close_restatement(c.raw_transactions, c.status_updates)


def payment_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each recent payment fails or is reversed."""
    c = _chain(spark, data_dir)
    return models.payment_risk(c.raw_transactions, c.status_updates)


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver transactions under standard names; return every spelling with its standard name."""
    silver = _chain(spark, data_dir).silver_transactions
    ensure_checkpoint_dir(spark)
    found = names.standard_names(silver).checkpoint()
    description = "Silver transactions with one spelling for each category, payment method and merchant."
    write_layer_table(spark, names.with_standard_names(silver, found), DEFAULT_NAMESPACE, "silver", "transactions_standard_names", description)
    return found


# --- signals over time --------------------------------------------------------


def cashback_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the later volume that cashback brought."""
    return effects.cashback_effect(_chain(spark, data_dir).fact_transactions)


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume that each user will bring in the next 90 days."""
    return lifetime.lifetime_value(_chain(spark, data_dir).fact_transactions)


def same_person_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of people registered more than once under different contacts."""
    ensure_checkpoint_dir(spark)
    return identities.same_person_accounts(_chain(spark, data_dir).silver_users)


def collusion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense groups of accounts and merchants with repeated cashback."""
    return collusion.collusion_groups(_chain(spark, data_dir).silver_transactions)


def landing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing days whose values differ from the month before, from summaries in a fresh folder."""
    return drift.landing_drift(spark, _chain(spark, data_dir).raw_transactions, work_dir(spark, "landing_drift", uuid.uuid4().hex))


def column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw tables that determine others."""
    c = _chain(spark, data_dir)
    return dependencies.column_rules(c.raw_users, "raw_users").unionByName(dependencies.column_rules(c.raw_transactions, "raw_transactions"))


def settlement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of settled payments, written to a fresh folder."""
    c = _chain(spark, data_dir)
    return ledger.settlement_ledger(spark, c.raw_transactions, c.status_updates, work_dir(spark, "settlement_ledger", uuid.uuid4().hex))
