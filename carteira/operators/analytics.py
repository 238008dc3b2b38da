"""User, merchant and category analytics over the gold tables.

Shape rules used throughout: aggregate to one row per user (or per user and
day/month) before any join or window, so a hot account costs one row; join
the dimension only after reducing it to one row per user; and keep windows
on bounded partitions (a user's distinct days, a category's candidates).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.cleaning import DEFAULT_AS_OF, _as_of_col
from carteira.functions.money import MONEY_DIFF, MONEY_SUM, money_sum, month_start, safe_ratio
from carteira.operators.kpis import activation_by_user, one_row_per_user
from carteira.operators.layers import LAYER_VIEWS_SQL
from carteira.operators.ranking import cumulative_weights, lower_median, top_k_with_ties
from carteira.operators.skew import salted_join


def _as_of(as_of) -> Column:
    return _as_of_col(as_of if as_of is not None else DEFAULT_AS_OF)


def _user_days(fact: DataFrame) -> DataFrame:
    """Distinct (user_id, transaction_date) pairs with both non-NULL."""
    return (
        fact.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("user_id", "transaction_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )


def _day_span(fact: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest transaction_date."""
    span = fact.agg(F.min("transaction_date").alias("_lo"), F.max("transaction_date").alias("_hi"))
    return span.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias("day"))


def rolling_active_users(fact: DataFrame, window_days: int = 7) -> DataFrame:
    """Daily and trailing-window distinct paying users for every day of the span.

    An active day makes its user count from then until the window has passed
    or the user's next active day takes over.  So each user-day adds one user on
    its day and takes one away where its turn ends; a running total of these
    daily changes is the number of distinct users.
    """
    following = F.lead("transaction_date").over(Window.partitionBy("user_id").orderBy("transaction_date"))
    turns = _user_days(fact).select("transaction_date", F.least(following, F.date_add("transaction_date", window_days)).alias("_end"))

    def change(day: str, starts: int, ends: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(starts).alias("_starts"), F.lit(ends).alias("_ends"))

    changes = turns.select(F.inline(F.array(change("transaction_date", 1, 0), change("_end", 0, 1))))
    daily = changes.groupBy("day").agg(F.sum("_starts").alias("_starts"), F.sum("_ends").alias("_ends"))
    running = F.sum(F.coalesce("_starts", F.lit(0)) - F.coalesce("_ends", F.lit(0))).over(Window.orderBy("day"))
    return _day_span(fact).join(daily, "day", "left").select(
        "day",
        F.coalesce("_starts", F.lit(0)).cast("bigint").alias("active_users_1d"),
        running.cast("bigint").alias("active_users_7d"),
    )


def monthly_new_user_share(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per month: active users, those activated that same month, and activations."""
    act = activation_by_user(dim).select("user_id", month_start("activation_date").alias("_act_month"))
    months = (
        fact.where(F.col("transaction_date").isNotNull())
        .groupBy(month_start("transaction_date").alias("month"), "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_month = (
        months.join(act, "user_id", "left")
        .groupBy("month")
        .agg(
            F.count("user_id").alias("active_users"),
            F.count_if(F.col("user_id").isNotNull() & (F.col("_act_month") == F.col("month"))).alias("new_active_users"),
        )
    )
    activations = act.where(F.col("_act_month").isNotNull()).groupBy(F.col("_act_month").alias("month")).agg(
        F.count(F.lit(1)).alias("activations")
    )
    return per_month.join(activations, "month", "left").select(
        "month",
        F.col("active_users").cast("bigint").alias("active_users"),
        F.col("new_active_users").cast("bigint").alias("new_active_users"),
        safe_ratio("new_active_users", "active_users").alias("new_user_share"),
        F.coalesce("activations", F.lit(0)).cast("bigint").alias("activations"),
    )


def amount_median_by_category(fact: DataFrame) -> DataFrame:
    """Exact lower median, min and max amount per product category."""
    stats = fact.groupBy("product_category").agg(
        F.count("product_amount").alias("amounts"),
        F.min("product_amount").alias("min_amount"),
        F.max("product_amount").alias("max_amount"),
    )
    med = lower_median(fact.select("product_category", "product_amount"), ["product_category"], "product_amount")
    med = med.select(F.col("product_category").alias("_mc"), F.col("median").alias("median_amount"))
    joined = stats.join(med, stats["product_category"].eqNullSafe(med["_mc"]), "left")
    return joined.select(
        "product_category",
        F.col("amounts").cast("bigint").alias("amounts"),
        "median_amount",
        "min_amount",
        "max_amount",
    )


def _merchant_totals(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("merchant_name").isNotNull())
        .groupBy("merchant_name")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            money_sum("product_amount").alias("tpv"),
            money_sum("transaction_fee").alias("interchange"),
            money_sum("cashback").alias("cashback"),
        )
    )


def top_merchants_by_tpv(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k merchants with the most volume and their share of all volume.

    ``orderBy().limit(k)`` runs as a distributed top-k; the total volume is a
    scalar subquery over the whole fact.
    """
    total = fact.agg(money_sum("product_amount")).scalar()
    top = _merchant_totals(fact).orderBy(F.col("tpv").desc(), F.col("merchant_name").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("tpv").desc(), F.col("merchant_name").asc())).cast("int")
    )
    return ranked.select(
        "rank",
        "merchant_name",
        "tpv",
        F.col("transactions").cast("bigint").alias("transactions"),
        (F.col("interchange") - F.col("cashback")).cast(MONEY_DIFF).alias("net_revenue"),
        safe_ratio(F.col("tpv"), total).alias("share_of_tpv"),
    )


def merchant_incentive_losses(fact: DataFrame) -> DataFrame:
    """Merchants whose cashback paid out exceeds the fees earned."""
    m = _merchant_totals(fact).where(F.col("cashback") > F.col("interchange"))
    return m.select(
        "merchant_name",
        F.col("transactions").cast("bigint").alias("transactions"),
        "interchange",
        "cashback",
        (F.col("interchange") - F.col("cashback")).cast(MONEY_DIFF).alias("net_revenue"),
        safe_ratio("cashback", "interchange").alias("cashback_fee_ratio"),
    )


def top_products_per_category(fact: DataFrame, k: int = 5) -> DataFrame:
    """Most bought products per category (ties at the cut kept)."""
    counts = (
        fact.where(F.col("product_name").isNotNull())
        .groupBy("product_category", "product_name")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    top = top_k_with_ties(
        counts,
        ["product_category"],
        [F.col("transactions").desc()],
        k,
        salt=F.xxhash64("product_name"),
    )
    return top.select(
        "product_category", "product_name", F.col("transactions").cast("bigint").alias("transactions"), "rank"
    )


def user_monthly_spend(fact: DataFrame) -> DataFrame:
    """Per user and calendar month: transactions, volume, cashback and margin."""
    agg = (
        fact.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("user_id", month_start("transaction_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            money_sum("product_amount").alias("tpv"),
            money_sum("cashback").alias("cashback"),
            money_sum("transaction_fee").alias("_fee"),
        )
    )
    return agg.select(
        "user_id",
        "month",
        F.col("transactions").cast("bigint").alias("transactions"),
        "tpv",
        "cashback",
        (F.col("_fee") - F.col("cashback")).cast(MONEY_DIFF).alias("net_revenue"),
    )


def running_user_tpv(fact: DataFrame) -> DataFrame:
    """Per user and paying day: the day's volume and the cumulative volume so far."""
    days = (
        fact.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("user_id", "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("day_transactions"),
            money_sum("product_amount").alias("day_tpv"),
        )
    )
    w = Window.partitionBy("user_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "user_id",
        "transaction_date",
        F.col("day_transactions").cast("bigint").alias("day_transactions"),
        "day_tpv",
        F.sum("day_transactions").over(w).cast("bigint").alias("cumulative_transactions"),
        F.sum("day_tpv").over(w).cast("decimal(38,2)").alias("cumulative_tpv"),
    )


def user_purchase_gaps(fact: DataFrame) -> DataFrame:
    """Active days, mean and longest gap between a user's distinct paying days."""
    ud = _user_days(fact).select("user_id", "transaction_date")
    w = Window.partitionBy("user_id").orderBy("transaction_date")
    gaps = ud.withColumn("_gap", F.datediff("transaction_date", F.lag("transaction_date").over(w)))
    agg = gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.max("_gap").alias("max_gap_days"),
    )
    return agg.where(F.col("active_days") >= 2).select(
        "user_id",
        F.col("active_days").cast("bigint").alias("active_days"),
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") / (F.col("active_days") - 1)).cast("double").alias("mean_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
    )


def first_purchase_category(fact: DataFrame) -> DataFrame:
    """Category of each user's first purchase (by date, then transaction id)."""
    first_row = F.struct(
        F.col("transaction_id"), F.col("product_category").isNull().alias("_cat_null"), F.col("product_category")
    )
    per_day = (
        fact.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("user_id", "transaction_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(first_row).alias("_first"))
    )
    per_user = per_day.groupBy("user_id").agg(F.min(F.struct("transaction_date", "_n", "_first")).alias("_f"))
    return per_user.select(
        "user_id",
        F.col("_f.transaction_date").alias("first_transaction_date"),
        F.col("_f._first.product_category").alias("first_category"),
        F.col("_f._n").cast("bigint").alias("first_day_transactions"),
    )


def cohort_retention(fact: DataFrame, dim: DataFrame, as_of=None) -> DataFrame:
    """Monthly activation cohorts and the share paying k months later."""
    cohorts = (
        activation_by_user(dim)
        .where(F.col("activation_date").isNotNull())
        .select("user_id", month_start("activation_date").alias("cohort_month"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_k = F.months_between(F.trunc(_as_of(as_of), "month"), F.col("cohort_month")).cast("int")
    spine = sizes.where(last_k >= 0).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), last_k)).alias("months_since")
    )
    paying = (
        fact.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("user_id", month_start("transaction_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    active = (
        paying.join(cohorts, "user_id", "inner")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    out = spine.join(active, ["cohort_month", "months_since"], "left")
    return out.select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        (F.coalesce("active_users", F.lit(0)) / F.col("cohort_size")).cast("double").alias("retention"),
    )


def rfm_scores(fact: DataFrame, as_of=None, hot_rows: int = 1_000_000) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 per paying user.

    r = 1 + users strictly worse on the measure; score = 1 + floor(5 (r-1) / N).
    The three measures are stacked as groups of one distributed cumulative
    count over their distinct values, so the "strictly worse" counts never
    need a window over all users.
    """
    users = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("transaction_date").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum("product_amount").alias("monetary"),
        )
        .where(F.col("_last").isNotNull())
        .select("user_id", F.datediff(_as_of(as_of), "_last").alias("recency_days"), "frequency", "monetary")
    )
    value = "decimal(38,2)"
    stacked = users.select(
        "user_id",
        F.inline(
            F.array(
                F.struct(F.lit("r").alias("_m"), F.col("recency_days").cast(value).alias("_v")),
                F.struct(F.lit("f").alias("_m"), F.col("frequency").cast(value).alias("_v")),
                F.struct(F.lit("m").alias("_m"), F.col("monetary").cast(value).alias("_v")),
            )
        ),
    )
    counts = stacked.groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_w"))
    cum = cumulative_weights(counts, ["_m"], "_v", "_w")
    # Worse means a larger recency, or a smaller frequency or spend.
    worse = F.when(F.col("_m") == "r", F.col("_total") - F.col("_through")).otherwise(F.col("_below"))
    n = users.agg(F.count(F.lit(1))).scalar()
    ranks = cum.select("_m", "_v", "_w", worse.alias("_worse"))
    scored = salted_join(stacked, ranks, ["_m", "_v"], "_w", hot_rows).withColumn(
        "_score", (F.floor(F.col("_worse") * 5 / n) + 1).cast("int")
    )
    per_user = scored.groupBy("user_id").agg(
        F.max(F.when(F.col("_m") == "r", F.col("_score"))).alias("r_score"),
        F.max(F.when(F.col("_m") == "f", F.col("_score"))).alias("f_score"),
        F.max(F.when(F.col("_m") == "m", F.col("_score"))).alias("m_score"),
    )
    return users.join(per_user, "user_id").select(
        "user_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias("rfm"),
    )


def _fact_users(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            money_sum("product_amount").alias("tpv"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def orphan_transactions(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact users missing from the dimension, with their volume."""
    known = dim.select("user_id").distinct()
    return _fact_users(fact).join(known, "user_id", "left_anti").select(
        "user_id", F.col("transactions").cast("bigint").alias("transactions"), "tpv", "first_date", "last_date"
    )


def inactive_users(dim: DataFrame, fact: DataFrame, as_of=None) -> DataFrame:
    """Registered users without any transaction and days since activation."""
    users = dim.groupBy("user_id").agg(F.min("activation_date").alias("activation_date"), F.count(F.lit(1)).alias("dim_rows"))
    paying = fact.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.join(paying, "user_id", "left_anti").select(
        "user_id",
        "activation_date",
        F.datediff(_as_of(as_of), "activation_date").cast("int").alias("days_since_activation"),
        F.col("dim_rows").cast("bigint").alias("dim_rows"),
    )


def loss_making_users(fact: DataFrame, k: int = 100) -> DataFrame:
    """The k users with the most negative margin (cashback above fees)."""
    per_user = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            money_sum("transaction_fee").alias("interchange"),
            money_sum("cashback").alias("cashback"),
            F.count(F.lit(1)).alias("transactions"),
        )
        .withColumn("net_revenue", (F.col("interchange") - F.col("cashback")).cast(MONEY_DIFF))
        .where(F.col("net_revenue") < 0)
    )
    order = [F.col("net_revenue").asc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "net_revenue",
        "interchange",
        "cashback",
        F.col("transactions").cast("bigint").alias("transactions"),
    )


def payment_method_mix_by_age_band(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each age band's split of transactions across payment methods."""
    per_user = fact.groupBy("user_id", "payment_method").agg(F.count(F.lit(1)).alias("_n"))
    bands = one_row_per_user(dim, "faixa_etaria")
    mix = per_user.join(bands, "user_id", "left").groupBy("faixa_etaria", "payment_method").agg(F.sum("_n").alias("transactions"))
    band_total = F.sum("transactions").over(Window.partitionBy("faixa_etaria"))
    return mix.select(
        "faixa_etaria",
        "payment_method",
        F.col("transactions").cast("bigint").alias("transactions"),
        (F.col("transactions") / band_total).cast("double").alias("share"),
    )


def category_pair_affinity(fact: DataFrame, min_users: int = 1) -> DataFrame:
    """Support, confidence and lift of product categories bought by the same users.

    Each user's basket (its distinct categories, bounded by the number of
    categories) is built with a map-side-combined ``collect_set``; identical
    baskets are then counted once with a weight, and pairs are generated only
    from distinct baskets.
    """
    baskets = (
        fact.where(F.col("user_id").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("product_category")).alias("basket"))
    )
    weighted = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("_users"))
    users_total = weighted.agg(F.sum("_users")).scalar()
    singles = weighted.select(F.explode("basket").alias("category"), "_users").groupBy("category").agg(
        F.sum("_users").alias("_cat_users")
    )
    pairs = weighted.select(
        F.explode(
            F.flatten(
                F.transform(
                    "basket",
                    lambda a: F.transform(F.filter("basket", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))),
                )
            )
        ).alias("p"),
        "_users",
    )
    both = pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.sum("_users").alias("users_both")
    )
    both = both.where(F.col("users_both") >= min_users)
    sa = singles.select(F.col("category").alias("category_a"), F.col("_cat_users").alias("users_a"))
    sb = singles.select(F.col("category").alias("category_b"), F.col("_cat_users").alias("users_b"))
    out = both.join(sa, "category_a").join(sb, "category_b")
    total = users_total.cast("double")
    support = F.col("users_both") / total
    return out.select(
        "category_a",
        "category_b",
        F.col("users_a").cast("bigint").alias("users_a"),
        F.col("users_b").cast("bigint").alias("users_b"),
        F.col("users_both").cast("bigint").alias("users_both"),
        support.alias("support"),
        (F.col("users_both") / F.col("users_a")).cast("double").alias("confidence_a_b"),
        (F.col("users_both") / F.col("users_b")).cast("double").alias("confidence_b_a"),
        (support / ((F.col("users_a") / total) * (F.col("users_b") / total))).alias("lift"),
    )


def spend_anomalies(
    fact: DataFrame, min_rows: int = 5, threshold: float = 3.0, hot_rows: int = 1_000_000
) -> DataFrame:
    """Transactions whose amount is more than ``threshold`` population standard
    deviations above the user's own mean (users with >= ``min_rows`` amounts).

    The per-user statistics are one row per user.  Joining them back to the
    transactions is salted for users with at least ``hot_rows`` observations,
    so one account holding a large share of the payments is spread over many
    tasks.
    """
    obs = fact.where(F.col("user_id").isNotNull() & F.col("product_amount").isNotNull()).select(
        "transaction_id", "user_id", "transaction_date", "product_amount"
    )
    amt = F.col("product_amount").cast("double")
    stats = (
        obs.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg(amt).alias("user_mean"), F.stddev_pop(amt).alias("user_std"))
        .where((F.col("_n") >= min_rows) & (F.col("user_std") > 0))
    )
    z = (F.col("product_amount").cast("double") - F.col("user_mean")) / F.col("user_std")
    return (
        salted_join(obs, stats, ["user_id"], "_n", hot_rows)
        .select("transaction_id", "user_id", "transaction_date", "product_amount", "user_mean", "user_std", z.alias("z_score"))
        .where(F.col("z_score") > threshold)
    )


def customer_profile_mix(silver_users: DataFrame) -> DataFrame:
    """Registered users and rows per (state, gender, age band)."""
    return silver_users.groupBy("state", "gender", "faixa_etaria").agg(
        F.count_distinct("user_id").cast("bigint").alias("users"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def reconcile_dim_fact(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact volume = dimension volume (each user once) + orphan volume."""
    per_user = fact.groupBy("user_id").agg(F.sum("product_amount").alias("_tpv"))
    known = dim.select(F.col("user_id").alias("_known")).distinct()
    matched = per_user.join(known, per_user["user_id"] == known["_known"], "left")
    fact_side = matched.agg(
        money_sum("_tpv").alias("fact_tpv"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_tpv"))), F.lit(0)).cast(MONEY_SUM).alias("orphan_tpv"),
    )
    dim_row_tpv = dim.agg(F.coalesce(F.sum(F.coalesce("tpv_lifetime", F.lit(0))), F.lit(0)).cast("decimal(38,2)")).scalar()
    dim_tpv = (
        dim.groupBy("user_id")
        .agg(F.max("tpv_lifetime").alias("_t"))
        .agg(F.coalesce(F.sum(F.coalesce("_t", F.lit(0))), F.lit(0)).cast("decimal(38,2)"))
        .scalar()
    )
    diff = (F.col("fact_tpv") - F.col("dim_tpv") - F.col("orphan_tpv")).cast("decimal(38,2)")
    return (
        fact_side.withColumns({"dim_row_tpv": dim_row_tpv, "dim_tpv": dim_tpv})
        .withColumn("difference", diff)
        .select(
            "fact_tpv",
            F.col("dim_row_tpv").cast("decimal(38,2)").alias("dim_row_tpv"),
            F.col("dim_tpv").cast("decimal(38,2)").alias("dim_tpv"),
            "orphan_tpv",
            "difference",
            (F.col("difference") == 0).alias("balanced"),
            (F.col("dim_row_tpv") - F.col("dim_tpv")).cast("decimal(38,2)").alias("duplicate_overcount"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by tests to check the jobs.
# ---------------------------------------------------------------------------

ROLLING_7D_ACTIVE_USERS_SQL = (
    LAYER_VIEWS_SQL
    + """, ud AS (SELECT DISTINCT user_id, transaction_date AS d FROM fact
           WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY)) AS DATE) AS day
         FROM fact)
SELECT day,
  (SELECT count(*) FROM ud WHERE ud.d = days.day) AS active_users_1d,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.d BETWEEN days.day - 6 AND days.day) AS active_users_7d
FROM days"""
)

MONTHLY_NEW_USER_SHARE_SQL = (
    LAYER_VIEWS_SQL
    + """, act AS (SELECT user_id, CAST(date_trunc('month', min(activation_date)) AS DATE) AS am FROM dim GROUP BY user_id),
m AS (SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS month, user_id FROM fact
      WHERE transaction_date IS NOT NULL),
per AS (SELECT m.month, count(m.user_id) AS active_users,
          count(m.user_id) FILTER (WHERE act.am = m.month) AS new_active_users
        FROM m LEFT JOIN act ON m.user_id = act.user_id GROUP BY m.month)
SELECT month, active_users, new_active_users, new_active_users / nullif(active_users, 0) AS new_user_share,
  (SELECT count(*) FROM act WHERE act.am = per.month) AS activations
FROM per"""
)

AMOUNT_MEDIAN_BY_CATEGORY_SQL = (
    LAYER_VIEWS_SQL
    + """SELECT product_category, count(product_amount) AS amounts,
  quantile_disc(product_amount, 0.5) AS median_amount, min(product_amount) AS min_amount,
  max(product_amount) AS max_amount
FROM fact GROUP BY product_category"""
)

_MERCHANTS_SQL = """, m AS (SELECT merchant_name, count(*) AS transactions, coalesce(sum(product_amount), 0) AS tpv,
  coalesce(sum(transaction_fee), 0) AS interchange, coalesce(sum(cashback), 0) AS cashback
  FROM fact WHERE merchant_name IS NOT NULL GROUP BY merchant_name)
"""

TOP_MERCHANTS_BY_TPV_SQL = (
    LAYER_VIEWS_SQL
    + _MERCHANTS_SQL
    + """, total AS (SELECT coalesce(sum(product_amount), 0) AS t FROM fact)
SELECT CAST(row_number() OVER (ORDER BY tpv DESC, merchant_name) AS INTEGER) AS rank, merchant_name, tpv,
  transactions, interchange - cashback AS net_revenue, CAST(tpv AS DOUBLE) / nullif(CAST(t AS DOUBLE), 0) AS share_of_tpv
FROM m, total ORDER BY tpv DESC, merchant_name LIMIT 20"""
)

MERCHANT_INCENTIVE_LOSSES_SQL = (
    LAYER_VIEWS_SQL
    + _MERCHANTS_SQL
    + """SELECT merchant_name, transactions, interchange, cashback, interchange - cashback AS net_revenue,
  CAST(cashback AS DOUBLE) / nullif(CAST(interchange AS DOUBLE), 0) AS cashback_fee_ratio
FROM m WHERE cashback > interchange"""
)

TOP_PRODUCTS_PER_CATEGORY_SQL = (
    LAYER_VIEWS_SQL
    + """, c AS (SELECT product_category, product_name, count(*) AS transactions FROM fact
           WHERE product_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY product_category ORDER BY transactions DESC) AS INTEGER) AS rank FROM c)
SELECT product_category, product_name, transactions, rank FROM r WHERE rank <= 5"""
)

USER_MONTHLY_SPEND_SQL = (
    LAYER_VIEWS_SQL
    + """SELECT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS transactions,
  coalesce(sum(product_amount), 0) AS tpv, coalesce(sum(cashback), 0) AS cashback,
  coalesce(sum(transaction_fee), 0) - coalesce(sum(cashback), 0) AS net_revenue
FROM fact WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2"""
)

RUNNING_USER_TPV_SQL = (
    LAYER_VIEWS_SQL
    + """, d AS (SELECT user_id, transaction_date, count(*) AS day_transactions,
  coalesce(sum(product_amount), 0) AS day_tpv FROM fact
  WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT user_id, transaction_date, day_transactions, day_tpv,
  CAST(sum(day_transactions) OVER w AS BIGINT) AS cumulative_transactions,
  sum(day_tpv) OVER w AS cumulative_tpv
FROM d WINDOW w AS (PARTITION BY user_id ORDER BY transaction_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)

USER_PURCHASE_GAPS_SQL = (
    LAYER_VIEWS_SQL
    + """, d AS (SELECT DISTINCT user_id, transaction_date FROM fact
           WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL),
g AS (SELECT *, transaction_date - lag(transaction_date) OVER (PARTITION BY user_id ORDER BY transaction_date) AS gap FROM d)
SELECT user_id, count(*) AS active_days, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
  (max(transaction_date) - min(transaction_date)) / (count(*) - 1) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY user_id HAVING count(*) >= 2"""
)

FIRST_PURCHASE_CATEGORY_SQL = (
    LAYER_VIEWS_SQL
    + """, f AS (SELECT * FROM fact WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL),
r AS (SELECT user_id, transaction_date, product_category,
        row_number() OVER (PARTITION BY user_id ORDER BY transaction_date, transaction_id, product_category NULLS LAST) AS rn
      FROM f)
SELECT r.user_id, r.transaction_date AS first_transaction_date, r.product_category AS first_category,
  (SELECT count(*) FROM f WHERE f.user_id = r.user_id AND f.transaction_date = r.transaction_date) AS first_day_transactions
FROM r WHERE rn = 1"""
)

COHORT_RETENTION_SQL = (
    LAYER_VIEWS_SQL
    + """, u AS (SELECT user_id, CAST(date_trunc('month', min(activation_date)) AS DATE) AS cohort_month FROM dim
           GROUP BY user_id HAVING min(activation_date) IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY 1),
spine AS (SELECT cohort_month, cohort_size,
            unnest(range(0, date_diff('month', cohort_month, DATE '2025-08-01') + 1)) AS months_since FROM sizes),
pay AS (SELECT DISTINCT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM fact
        WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL),
act AS (SELECT u.cohort_month, date_diff('month', u.cohort_month, pay.month) AS k, count(*) AS n
        FROM pay JOIN u ON pay.user_id = u.user_id GROUP BY 1, 2)
SELECT s.cohort_month, CAST(s.months_since AS INTEGER) AS months_since, s.cohort_size,
  coalesce(act.n, 0) AS active_users, coalesce(act.n, 0) / s.cohort_size AS retention
FROM spine s LEFT JOIN act ON s.cohort_month = act.cohort_month AND s.months_since = act.k"""
)

RFM_SCORES_SQL = (
    LAYER_VIEWS_SQL
    + """, u AS (SELECT user_id, CAST(DATE '2025-08-31' - max(transaction_date) AS INTEGER) AS recency_days,
           count(*) AS frequency, coalesce(sum(product_amount), 0) AS monetary
         FROM fact WHERE user_id IS NOT NULL GROUP BY user_id HAVING max(transaction_date) IS NOT NULL),
n AS (SELECT count(*) AS n FROM u),
s AS (SELECT user_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (count(*) OVER (ORDER BY recency_days DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
     - count(*) OVER (PARTITION BY recency_days)) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (count(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
     - count(*) OVER (PARTITION BY frequency)) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (count(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
     - count(*) OVER (PARTITION BY monetary)) / n) AS INTEGER) AS m_score
  FROM u, n)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s"""
)

ORPHAN_TRANSACTIONS_SQL = (
    LAYER_VIEWS_SQL
    + """SELECT user_id, count(*) AS transactions, coalesce(sum(product_amount), 0) AS tpv,
  min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM fact WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim) GROUP BY user_id"""
)

INACTIVE_USERS_SQL = (
    LAYER_VIEWS_SQL
    + """SELECT user_id, min(activation_date) AS activation_date,
  CAST(DATE '2025-08-31' - min(activation_date) AS INTEGER) AS days_since_activation, count(*) AS dim_rows
FROM dim WHERE user_id NOT IN (SELECT user_id FROM fact WHERE user_id IS NOT NULL) GROUP BY user_id"""
)

LOSS_MAKING_USERS_SQL = (
    LAYER_VIEWS_SQL
    + """, u AS (SELECT user_id, coalesce(sum(transaction_fee), 0) AS interchange, coalesce(sum(cashback), 0) AS cashback,
           count(*) AS transactions FROM fact WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY interchange - cashback, user_id) AS INTEGER) AS rank, user_id,
  interchange - cashback AS net_revenue, interchange, cashback, transactions
FROM u WHERE interchange - cashback < 0 ORDER BY net_revenue, user_id LIMIT 100"""
)

PAYMENT_METHOD_MIX_BY_AGE_BAND_SQL = (
    LAYER_VIEWS_SQL
    + """, b AS (SELECT user_id, min(faixa_etaria) AS faixa_etaria FROM dim GROUP BY user_id),
c AS (SELECT b.faixa_etaria, f.payment_method, count(*) AS transactions
      FROM fact f LEFT JOIN b ON f.user_id = b.user_id GROUP BY 1, 2)
SELECT faixa_etaria, payment_method, transactions,
  transactions / sum(transactions) OVER (PARTITION BY faixa_etaria) AS share FROM c"""
)

CATEGORY_PAIR_AFFINITY_SQL = (
    LAYER_VIEWS_SQL
    + """, b AS (SELECT DISTINCT user_id, product_category AS c FROM fact
           WHERE user_id IS NOT NULL AND product_category IS NOT NULL),
t AS (SELECT count(DISTINCT user_id) AS total FROM b),
s AS (SELECT c, count(*) AS n FROM b GROUP BY c),
p AS (SELECT x.c AS category_a, y.c AS category_b, count(*) AS users_both
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.c < y.c GROUP BY 1, 2)
SELECT category_a, category_b, sa.n AS users_a, sb.n AS users_b, users_both,
  users_both / total AS support, users_both / sa.n AS confidence_a_b, users_both / sb.n AS confidence_b_a,
  (users_both / total) / ((sa.n / total) * (sb.n / total)) AS lift
FROM p JOIN s sa ON p.category_a = sa.c JOIN s sb ON p.category_b = sb.c, t"""
)

SPEND_ANOMALIES_SQL = (
    LAYER_VIEWS_SQL
    + """, o AS (SELECT * FROM fact WHERE user_id IS NOT NULL AND product_amount IS NOT NULL),
s AS (SELECT user_id, avg(CAST(product_amount AS DOUBLE)) AS user_mean, stddev_pop(CAST(product_amount AS DOUBLE)) AS user_std
      FROM o GROUP BY user_id HAVING count(*) >= 5)
SELECT o.transaction_id, o.user_id, o.transaction_date, o.product_amount, s.user_mean, s.user_std,
  (CAST(o.product_amount AS DOUBLE) - s.user_mean) / s.user_std AS z_score
FROM o JOIN s ON o.user_id = s.user_id
WHERE s.user_std > 0 AND (CAST(o.product_amount AS DOUBLE) - s.user_mean) / s.user_std > 3"""
)

CUSTOMER_PROFILE_MIX_SQL = (
    LAYER_VIEWS_SQL
    + """SELECT state, gender, faixa_etaria, count(DISTINCT user_id) AS users, count(*) AS rows
FROM silver_users GROUP BY 1, 2, 3"""
)

RECONCILE_DIM_FACT_SQL = (
    LAYER_VIEWS_SQL
    + """, ft AS (SELECT coalesce(sum(product_amount), 0) AS fact_tpv FROM fact),
dr AS (SELECT coalesce(sum(coalesce(tpv_lifetime, 0)), 0) AS dim_row_tpv FROM dim),
du AS (SELECT coalesce(sum(coalesce(t, 0)), 0) AS dim_tpv FROM (SELECT user_id, max(tpv_lifetime) AS t FROM dim GROUP BY user_id)),
o AS (SELECT coalesce(sum(product_amount), 0) AS orphan_tpv FROM fact
      WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM dim))
SELECT fact_tpv, dim_row_tpv, dim_tpv, orphan_tpv, fact_tpv - dim_tpv - orphan_tpv AS difference,
  fact_tpv - dim_tpv - orphan_tpv = 0 AS balanced, dim_row_tpv - dim_tpv AS duplicate_overcount
FROM ft, dr, du, o"""
)


def merchant_concentration(fact: DataFrame, tops=(0.01, 0.05, 0.10)) -> DataFrame:
    """Per month: share of volume held by the top 1%, 5% and 10% of merchants.

    Merchants (non-NULL names) are ranked within the month by volume, ties by
    name; the top p% are the first ceil(p * merchants) of them.  Ranks come
    from distributed cumulative counts, not from a window over a whole month.
    """
    per = (
        fact.where(F.col("merchant_name").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy(month_start("transaction_date").alias("month"), "merchant_name")
        .agg(money_sum("product_amount").alias("_tpv"))
    )
    ordered = per.withColumns({"_order": F.struct((-F.col("_tpv")).alias("neg_tpv"), F.col("merchant_name")), "_one": F.lit(1)})
    ranked = cumulative_weights(ordered, ["month"], "_order", "_one")
    measures = [
        F.count(F.lit(1)).cast("bigint").alias("merchants"),
        F.sum("_tpv").cast(MONEY_SUM).alias("tpv"),
    ]
    for p in tops:
        top = F.col("_below") < F.ceil(F.col("_total") * F.lit(p))
        measures.append(F.sum(F.when(top, F.col("_tpv"))).alias(f"_top{round(p * 100)}"))
    agg = ranked.groupBy("month").agg(*measures)
    return agg.select(
        "month",
        "merchants",
        "tpv",
        *[safe_ratio(F.coalesce(f"_top{round(p * 100)}", F.lit(0)), "tpv").alias(f"top{round(p * 100)}_share") for p in tops],
    )


MERCHANT_CONCENTRATION_SQL = (
    LAYER_VIEWS_SQL
    + """, m AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, merchant_name,
             coalesce(sum(product_amount), 0) AS tpv
           FROM fact WHERE merchant_name IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY tpv DESC, merchant_name) AS rn,
        count(*) OVER (PARTITION BY month) AS n FROM m)
SELECT month, count(*) AS merchants, sum(tpv) AS tpv,
  CAST(coalesce(sum(tpv) FILTER (WHERE rn <= ceil(n * 0.01)), 0) AS DOUBLE) / nullif(CAST(sum(tpv) AS DOUBLE), 0) AS top1_share,
  CAST(coalesce(sum(tpv) FILTER (WHERE rn <= ceil(n * 0.05)), 0) AS DOUBLE) / nullif(CAST(sum(tpv) AS DOUBLE), 0) AS top5_share,
  CAST(coalesce(sum(tpv) FILTER (WHERE rn <= ceil(n * 0.10)), 0) AS DOUBLE) / nullif(CAST(sum(tpv) AS DOUBLE), 0) AS top10_share
FROM r GROUP BY month"""
)


def incentive_roi_by_category(fact: DataFrame, window_days: int = 30) -> DataFrame:
    """What a user's first cashback in a category changed, per real spent.

    Compares each such user's payments in all categories in the ``window_days``
    before and after that day; only days with both windows inside the data
    count.  Payments are first summed per user and day, so the join meets a few
    hundred rows for a user at most.
    """
    rows = fact.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    nothing = F.lit(0).cast("decimal(28,2)")
    days = rows.groupBy("user_id", F.col("transaction_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.coalesce(F.sum("transaction_fee"), nothing) - F.coalesce(F.sum("cashback"), nothing)).alias("_margin"),
    )
    given = rows.where("cashback > 0").groupBy("user_id", "product_category", "transaction_date").agg(F.sum("cashback").alias("_spent"))
    first = given.groupBy("user_id", "product_category").agg(F.min("transaction_date").alias("_on"), F.min_by("_spent", "transaction_date").alias("_spent"))
    span = rows.agg(F.min("transaction_date").alias("_lo"), F.max("transaction_date").alias("_hi"))
    counted = first.join(F.broadcast(span), (F.date_sub("_on", window_days) >= F.col("_lo")) & (F.date_add("_on", window_days) <= F.col("_hi"))).drop("_lo", "_hi")
    offset = F.date_diff("_day", "_on")
    near = counted.join(days, "user_id").where(F.abs(offset) <= window_days)

    def measured(side: Column, name: str) -> list[Column]:
        return [F.coalesce(F.sum(F.when(side, F.col("_rows"))), F.lit(0)).alias(f"transactions_{name}"), F.coalesce(F.sum(F.when(side, F.col("_margin"))), nothing).alias(f"margin_{name}")]

    per_user = near.groupBy("user_id", "product_category").agg(F.first("_spent").alias("_spent"), *measured(offset < 0, "before"), *measured(offset > 0, "after"))
    total = per_user.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("_spent").cast("decimal(28,2)").alias("cashback_spent"),
        *[F.sum(f"transactions_{name}").cast("bigint").alias(f"transactions_{name}") for name in ("before", "after")],
        *[F.sum(f"margin_{name}").cast("decimal(29,2)").alias(f"margin_{name}") for name in ("before", "after")],
    )
    gained = (F.col("margin_after") - F.col("margin_before")).cast("decimal(30,2)")
    return total.withColumns({"incremental_margin": gained, "roi": gained.cast("double") / F.col("cashback_spent").cast("double")})


def cashback_sensitivity(fact: DataFrame, min_cashback: float = 10.0, window_days: int = 30) -> DataFrame:
    """Did a big cashback buy activity?  Per user, the ``window_days`` before
    and after the first payment with cashback >= ``min_cashback``.

    One row per non-NULL user with such a payment: the date of the first one
    (``trigger_date``), and transactions, volume and net revenue in the
    ``window_days`` days before it and in the ``window_days`` days from the
    day after it.  The trigger day itself belongs to neither side.  Work runs
    on per-user-day aggregates, so a hot account contributes at most one row
    per day to the join.
    """
    rows = fact.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    days = rows.groupBy("user_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("product_amount").alias("_tpv"),
        F.sum("transaction_fee").alias("_fee"),
        F.sum("cashback").alias("_cb"),
        F.max("cashback").alias("_max_cb"),
    )
    triggers = (
        days.where(F.col("_max_cb") >= F.lit(min_cashback))
        .groupBy("user_id")
        .agg(F.min("transaction_date").alias("trigger_date"))
    )
    offset = F.datediff("transaction_date", "trigger_date")
    before = (offset < 0) & (offset >= -window_days)
    after = (offset > 0) & (offset <= window_days)
    joined = days.join(triggers, "user_id")

    def side(cond, name):
        return [
            F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint").alias(f"transactions_{name}"),
            F.coalesce(F.sum(F.when(cond, F.col("_tpv"))), F.lit(0)).cast(MONEY_SUM).alias(f"tpv_{name}"),
            (
                F.coalesce(F.sum(F.when(cond, F.col("_fee"))), F.lit(0)) - F.coalesce(F.sum(F.when(cond, F.col("_cb"))), F.lit(0))
            ).cast(MONEY_DIFF).alias(f"net_revenue_{name}"),
        ]

    return joined.groupBy("user_id", "trigger_date").agg(*side(before, "before"), *side(after, "after"))


CASHBACK_SENSITIVITY_SQL = (
    LAYER_VIEWS_SQL
    + """, f AS (SELECT * FROM fact WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL),
t AS (SELECT user_id, min(transaction_date) AS trigger_date FROM f WHERE cashback >= 10 GROUP BY user_id),
j AS (SELECT f.*, t.trigger_date, date_diff('day', t.trigger_date, f.transaction_date) AS k FROM f JOIN t USING (user_id))
SELECT user_id, trigger_date,
  count(*) FILTER (WHERE k < 0 AND k >= -30) AS transactions_before,
  coalesce(sum(product_amount) FILTER (WHERE k < 0 AND k >= -30), 0) AS tpv_before,
  coalesce(sum(transaction_fee) FILTER (WHERE k < 0 AND k >= -30), 0)
    - coalesce(sum(cashback) FILTER (WHERE k < 0 AND k >= -30), 0) AS net_revenue_before,
  count(*) FILTER (WHERE k > 0 AND k <= 30) AS transactions_after,
  coalesce(sum(product_amount) FILTER (WHERE k > 0 AND k <= 30), 0) AS tpv_after,
  coalesce(sum(transaction_fee) FILTER (WHERE k > 0 AND k <= 30), 0)
    - coalesce(sum(cashback) FILTER (WHERE k > 0 AND k <= 30), 0) AS net_revenue_after
FROM j GROUP BY user_id, trigger_date"""
)
