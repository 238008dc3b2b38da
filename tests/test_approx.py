"""Estimates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from wallet_helpers import data_dir

from carteira.operators import analytics, approx
from carteira.plans.chain import LayerChain


@pytest.fixture(scope="module")
def fact(spark):
    return LayerChain(spark, data_dir("sf0.01")).fact_transactions.cache()


def test_daily_active_users_within_five_percent(fact):
    est = {r["transaction_date"]: r["approx_users"] for r in approx.approx_daily_active_users(fact).collect()}
    exact = {r["day"]: r["active_users_1d"] for r in analytics.rolling_active_users(fact).collect()}
    dated = {r[0] for r in fact.where(F.col("transaction_date").isNotNull()).select("transaction_date").distinct().collect()}
    assert set(est) == dated
    for day, n in est.items():
        assert abs(n - exact[day]) <= 0.05 * exact[day]


def test_quantiles_within_rank_error(fact):
    values = {}
    for r in fact.select("product_category", "product_amount").where(F.col("product_amount").isNotNull()).collect():
        values.setdefault(r[0], []).append(r[1])
    for row in approx.approx_amount_quantiles(fact).collect():
        vals = sorted(values.get(row["product_category"], []))
        assert row["amounts"] == len(vals)
        if not vals:
            assert row["p50"] is None
            continue
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            assert below <= (q + 0.01) * len(vals) and at_most >= (q - 0.01) * len(vals)


def test_heavy_hitters_bounds(fact):
    named = fact.where(F.col("merchant_name").isNotNull())
    n = named.count()
    true = {r[0]: r[1] for r in named.groupBy("merchant_name").count().collect()}
    got = {r["merchant_name"]: r["approx_transactions"] for r in approx.heavy_hitter_merchants(fact, 0.01).collect()}
    for m, c in true.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.005 * n:
            assert m not in got
    for m, c in got.items():
        assert abs(c - true[m]) <= 0.005 * n
