"""Business KPIs over the gold transaction fact.

The eleven wallet KPIs are ratios of sums, never averages of per-row ratios,
and are recomputed at each grain because ratios and distinct-user counts do
not add up across groups.

Every grouped KPI runs in two stages: first per (group, user) partial sums,
then a roll-up per group.  The first stage is a map-side-combined aggregate,
so a single hot account collapses to one row per group before any shuffle,
and distinct users become a plain count of the per-user rows.  When the group
is a user attribute (state, income range, age band), the per-user partials
are joined to one row per user, so the join never sees the raw fact rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.functions.cleaning import DEFAULT_AS_OF, _as_of_col
from carteira.functions.money import MONEY_DIFF, money_sum, month_start, safe_ratio
from carteira.operators.layers import LAYER_VIEWS_SQL

KPI_COLUMNS = [
    "transactions",
    "tpv",
    "interchange",
    "cashback",
    "loyalty_points",
    "net_revenue",
    "cashback_fee_ratio",
    "cashback_tpv_ratio",
    "negative_share",
    "active_users",
    "average_ticket",
]


def user_partials(fact: DataFrame, group_cols=(), negative_col: Column | None = None) -> DataFrame:
    """Per (group, user_id) partial sums of the KPI measures.

    ``negative_col`` marks a row as losing money; by default the fact's own
    net_revenue < 0.  Sums keep NULL when every value is NULL so the roll-up
    can tell "no value" from 0.
    """
    neg = negative_col if negative_col is not None else (F.col("net_revenue") < 0)
    return fact.groupBy(*group_cols, "user_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("transaction_id").alias("_ids"),
        F.sum("product_amount").alias("_tpv"),
        F.sum("transaction_fee").alias("_fee"),
        F.sum("cashback").alias("_cb"),
        F.sum("loyalty_points").alias("_pts"),
        F.count_if(neg).alias("_neg"),
    )


def rollup_measures() -> list[Column]:
    """Aggregate expressions turning per-user partials into the KPI columns."""
    return [
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("transactions"),
        money_sum("_tpv").alias("tpv"),
        money_sum("_fee").alias("interchange"),
        money_sum("_cb").alias("cashback"),
        F.coalesce(F.sum("_pts"), F.lit(0)).cast("bigint").alias("loyalty_points"),
        F.sum("_neg").alias("_neg"),
        F.sum("_ids").alias("_ids"),
        F.count("user_id").alias("active_users"),
    ]


def finish_kpis(agg: DataFrame, keys=()) -> DataFrame:
    """Derive margin, ratios and ticket from rolled-up sums."""
    return agg.select(
        *keys,
        F.col("transactions").cast("bigint").alias("transactions"),
        "tpv",
        "interchange",
        "cashback",
        "loyalty_points",
        (F.col("interchange") - F.col("cashback")).cast(MONEY_DIFF).alias("net_revenue"),
        safe_ratio("cashback", "interchange").alias("cashback_fee_ratio"),
        safe_ratio("cashback", "tpv").alias("cashback_tpv_ratio"),
        safe_ratio("_neg", "_ids").alias("negative_share"),
        F.col("active_users").cast("bigint").alias("active_users"),
        safe_ratio("tpv", "active_users").alias("average_ticket"),
    )


def grouped_kpis(fact: DataFrame, group_cols=(), negative_col: Column | None = None) -> DataFrame:
    """All KPI columns per value of fact-level grouping columns."""
    partials = user_partials(fact, group_cols, negative_col)
    return finish_kpis(partials.groupBy(*group_cols).agg(*rollup_measures()), group_cols)


def overall_kpis(fact: DataFrame, negative_col: Column | None = None) -> DataFrame:
    """One row of KPIs over the whole fact (also correct on an empty fact)."""
    partials = user_partials(fact, (), negative_col)
    return finish_kpis(partials.agg(*rollup_measures()))


def one_row_per_user(dim: DataFrame, attr: str) -> DataFrame:
    """Reduce the dimension to one row per user_id with the smallest attribute."""
    return dim.groupBy("user_id").agg(F.min(attr).alias(attr))


def kpis_by_user_attribute(fact: DataFrame, dim: DataFrame, attr: str) -> DataFrame:
    """KPIs per user attribute; unmatched and NULL users form the NULL group."""
    partials = user_partials(fact)
    users = one_row_per_user(dim, attr)
    joined = partials.join(users, "user_id", "left")
    return finish_kpis(joined.groupBy(attr).agg(*rollup_measures()), [attr])


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def activation_by_user(dim: DataFrame) -> DataFrame:
    """Earliest activation date per user over its dimension rows."""
    return dim.groupBy("user_id").agg(F.min("activation_date").alias("activation_date"))


def executive_summary(fact: DataFrame, dim: DataFrame, as_of=None, by=()) -> DataFrame:
    """The eleven dashboard KPIs in one row (or one row per ``by`` group).

    new_user_share: active users activated in the calendar month of
    ``as_of`` over active users; a user's activation date is the earliest
    over its dimension rows and unmatched users are never new.
    """
    by = list(by)
    as_of_month = F.trunc(_as_of_col(as_of if as_of is not None else DEFAULT_AS_OF), "month")
    partials = user_partials(fact, by)
    act = activation_by_user(dim)
    joined = partials.join(act, "user_id", "left").withColumn(
        "_new",
        F.when(F.col("user_id").isNotNull() & (month_start("activation_date") == as_of_month), F.lit(1)),
    )
    measures = [*rollup_measures(), F.count("_new").alias("_new_users")]
    agg = joined.groupBy(*by).agg(*measures) if by else joined.agg(*measures)
    agg = agg.withColumn("new_user_share", safe_ratio("_new_users", "active_users"))
    k = finish_kpis(agg, [*by, "new_user_share"])
    return k.select(*by, *[c for c in KPI_COLUMNS if c != "transactions"], "new_user_share")


def incentive_summary(fact: DataFrame, by=()) -> DataFrame:
    """Incentive efficiency in one row (or per ``by`` group), with a flag for
    cashback above fees."""
    by = list(by)
    k = grouped_kpis(fact, by) if by else overall_kpis(fact)
    return k.select(
        *by,
        "interchange",
        "cashback",
        "loyalty_points",
        "net_revenue",
        "cashback_fee_ratio",
        "cashback_tpv_ratio",
        "negative_share",
        (F.col("cashback") > F.col("interchange")).alias("cashback_exceeds_fees"),
    )


def _kpi(name: str):
    def run(fact: DataFrame, by=()) -> DataFrame:
        by = list(by)
        k = grouped_kpis(fact, by) if by else overall_kpis(fact)
        return k.select(*by, name)

    run.__name__ = f"kpi_{name}"
    run.__doc__ = f"The {name} KPI over the fact, overall or per ``by`` group."
    return run


kpi_tpv = _kpi("tpv")
kpi_interchange = _kpi("interchange")
kpi_cashback = _kpi("cashback")
kpi_loyalty_points = _kpi("loyalty_points")
kpi_net_revenue = _kpi("net_revenue")
kpi_cashback_fee_ratio = _kpi("cashback_fee_ratio")
kpi_cashback_tpv_ratio = _kpi("cashback_tpv_ratio")
kpi_negative_share = _kpi("negative_share")
kpi_active_users = _kpi("active_users")
kpi_average_ticket = _kpi("average_ticket")


def kpi_new_user_share(fact: DataFrame, dim: DataFrame, as_of=None, by=()) -> DataFrame:
    """Share of active users activated in the month of ``as_of``."""
    by = list(by)
    return executive_summary(fact, dim, as_of, by).select(*by, "new_user_share")


def loss_by_category(fact: DataFrame) -> DataFrame:
    """Categories ranked by their share of loss-making transactions."""
    k = grouped_kpis(fact, ["product_category"])
    return k.select("product_category", "transactions", "net_revenue", "cashback_fee_ratio", "negative_share").orderBy(
        F.col("negative_share").desc_nulls_last(), F.col("product_category").asc_nulls_last()
    )


def loss_by_income_range(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Margin loss per user income range; unmatched users form the NULL group."""
    k = kpis_by_user_attribute(fact, dim, "income_range")
    return k.select("income_range", "transactions", "net_revenue", "cashback_fee_ratio", "negative_share")


def category_distribution(fact: DataFrame) -> DataFrame:
    """Transactions per product category, largest first."""
    return (
        fact.groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("transactions"))
        .orderBy(F.col("transactions").desc(), F.col("product_category").asc_nulls_last())
    )


def kpi_by_month(fact: DataFrame) -> DataFrame:
    """KPIs per calendar month of transaction_date (first day of month)."""
    return grouped_kpis(fact.withColumn("month", month_start("transaction_date")), ["month"])


def kpi_by_payment_method(fact: DataFrame) -> DataFrame:
    """KPIs per payment method value as it stands in the fact."""
    return grouped_kpis(fact, ["payment_method"])


def kpi_by_state(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """KPIs per user state."""
    return kpis_by_user_attribute(fact, dim, "state")


def kpi_by_age_band(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """KPIs per user age band."""
    return kpis_by_user_attribute(fact, dim, "faixa_etaria")


def kpi_cube(fact: DataFrame) -> DataFrame:
    """Volume, margin and active users over all 8 subsets of (month, category, method).

    grouping_level is 4 if month is rolled up + 2 if category is + 1 if the
    payment method is, so subtotal NULLs differ from real NULL values.  Sums are
    rolled up from one row per (month, category, method).  For the users, each
    one's combinations are gathered as a set, the only thing shuffled in
    proportion to the fact, and rolled up within it: a user counts once per group.
    """
    dims = ["month", "product_category", "payment_method"]
    base = fact.withColumn("month", month_start("transaction_date"))

    def level(number: int, values: Column) -> Column:
        kept = [F.when(F.lit(not number & 4 >> i), values[c]).alias(c) for i, c in enumerate(dims)]
        return F.struct(F.lit(number).alias("grouping_level"), *kept)

    sums = base.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("product_amount").alias("_tpv"), F.sum("transaction_fee").alias("_fee"), F.sum("cashback").alias("_cb")
    )
    measured = sums.withColumn("_level", F.explode(F.array(*[level(number, F.struct(*dims)) for number in range(8)])))
    per_user = base.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(F.struct(*dims)).alias("_paid"))
    reached = [F.array_distinct(F.transform("_paid", partial(level, number))) for number in range(8)]
    users = per_user.select(F.explode(F.flatten(F.array(*reached))).alias("_level")).groupBy("_level").agg(F.count(F.lit(1)).alias("_users"))
    cubed = measured.unionByName(users, allowMissingColumns=True).groupBy(*[F.col(f"_level.{c}").alias(c) for c in ("grouping_level", *dims)]).agg(
        F.sum("_rows").cast("bigint").alias("transactions"),
        money_sum("_tpv").alias("tpv"),
        money_sum("_fee").alias("_fee"),
        money_sum("_cb").alias("_cb"),
        F.coalesce(F.sum("_users"), F.lit(0)).alias("active_users"),
    )
    return cubed.select(
        "grouping_level",
        *dims,
        "transactions",
        "tpv",
        (F.col("_fee") - F.col("_cb")).cast(MONEY_DIFF).alias("net_revenue"),
        F.col("active_users").cast("bigint").alias("active_users"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports, used by tests to check the jobs.
# ---------------------------------------------------------------------------



def _kpi_measures_sql(prefix: str = "") -> str:
    p = prefix
    tpv = f"coalesce(sum({p}product_amount), 0)"
    fee = f"coalesce(sum({p}transaction_fee), 0)"
    cb = f"coalesce(sum({p}cashback), 0)"
    users = f"count(DISTINCT {p}user_id)"
    return f"""count(*) AS transactions, {tpv} AS tpv, {fee} AS interchange, {cb} AS cashback,
  CAST(coalesce(sum({p}loyalty_points), 0) AS BIGINT) AS loyalty_points, {fee} - {cb} AS net_revenue,
  CAST({cb} AS DOUBLE) / nullif(CAST({fee} AS DOUBLE), 0) AS cashback_fee_ratio,
  CAST({cb} AS DOUBLE) / nullif(CAST({tpv} AS DOUBLE), 0) AS cashback_tpv_ratio,
  (count(*) FILTER (WHERE {p}net_revenue < 0)) / nullif(count({p}transaction_id), 0) AS negative_share,
  {users} AS active_users, CAST({tpv} AS DOUBLE) / nullif({users}, 0) AS average_ticket"""


def _by_user_attribute_sql(attr: str) -> str:
    return (
        LAYER_VIEWS_SQL
        + f""", attr AS (SELECT user_id, min({attr}) AS {attr} FROM dim GROUP BY user_id)
SELECT a.{attr}, {_kpi_measures_sql('f.')}
FROM fact f LEFT JOIN attr a ON f.user_id = a.user_id GROUP BY a.{attr}"""
    )


EXECUTIVE_SUMMARY_SQL = (
    LAYER_VIEWS_SQL
    + f""", act AS (SELECT user_id, min(activation_date) AS activation_date FROM dim GROUP BY user_id),
k AS (SELECT {_kpi_measures_sql()} FROM fact),
n AS (SELECT count(DISTINCT f.user_id) AS new_users FROM fact f JOIN act a ON f.user_id = a.user_id
      WHERE date_trunc('month', a.activation_date) = DATE '2025-08-01')
SELECT tpv, interchange, cashback, loyalty_points, net_revenue, cashback_fee_ratio, cashback_tpv_ratio,
  negative_share, active_users, average_ticket, new_users / nullif(active_users, 0) AS new_user_share
FROM k, n"""
)

INCENTIVE_SUMMARY_SQL = (
    LAYER_VIEWS_SQL
    + f""", k AS (SELECT {_kpi_measures_sql()} FROM fact)
SELECT interchange, cashback, loyalty_points, net_revenue, cashback_fee_ratio, cashback_tpv_ratio, negative_share,
  cashback > interchange AS cashback_exceeds_fees FROM k"""
)

LOSS_BY_CATEGORY_SQL = (
    LAYER_VIEWS_SQL
    + f""", k AS (SELECT product_category, {_kpi_measures_sql()} FROM fact GROUP BY product_category)
SELECT product_category, transactions, net_revenue, cashback_fee_ratio, negative_share FROM k"""
)

LOSS_BY_INCOME_RANGE_SQL = (
    "SELECT income_range, transactions, net_revenue, cashback_fee_ratio, negative_share FROM ("
    + _by_user_attribute_sql("income_range")
    + ")"
)

CATEGORY_DISTRIBUTION_SQL = (
    LAYER_VIEWS_SQL
    + "SELECT product_category, count(*) AS transactions FROM fact GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST"
)

KPI_BY_MONTH_SQL = (
    LAYER_VIEWS_SQL
    + f"SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, {_kpi_measures_sql()} FROM fact GROUP BY 1"
)

KPI_BY_PAYMENT_METHOD_SQL = LAYER_VIEWS_SQL + f"SELECT payment_method, {_kpi_measures_sql()} FROM fact GROUP BY 1"

KPI_BY_STATE_SQL = _by_user_attribute_sql("state")

KPI_BY_AGE_BAND_SQL = _by_user_attribute_sql("faixa_etaria")

KPI_CUBE_SQL = (
    LAYER_VIEWS_SQL
    + """, f AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, * FROM fact)
SELECT CAST(grouping(month, product_category, payment_method) AS INTEGER) AS grouping_level,
  month, product_category, payment_method, count(*) AS transactions,
  coalesce(sum(product_amount), 0) AS tpv,
  coalesce(sum(transaction_fee), 0) - coalesce(sum(cashback), 0) AS net_revenue,
  count(DISTINCT user_id) AS active_users
FROM f GROUP BY CUBE (month, product_category, payment_method)"""
)


def kpi_by_occupation(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """KPIs per user occupation (smallest occupation per user; unmatched users form the NULL group)."""
    return kpis_by_user_attribute(fact, dim, "occupation")


def kpi_by_device(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """KPIs per signup device (smallest device per user; unmatched users form the NULL group)."""
    return kpis_by_user_attribute(fact, dim, "device")


def daily_kpis(fact: DataFrame) -> DataFrame:
    """KPIs per transaction date over the whole fact (every delivery counts)."""
    return grouped_kpis(fact.where(F.col("transaction_date").isNotNull()), ["transaction_date"])


KPI_BY_OCCUPATION_SQL = _by_user_attribute_sql("occupation")
KPI_BY_DEVICE_SQL = _by_user_attribute_sql("device")
DAILY_KPIS_SQL = (
    LAYER_VIEWS_SQL
    + f"SELECT transaction_date, {_kpi_measures_sql()} FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1"
)
