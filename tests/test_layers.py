"""Layer jobs and KPIs on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from wallet_helpers import data_dir

from carteira.operators import kpis, layers
from carteira.plans.chain import LayerChain

AS_OF = dt.date(2025, 8, 31)
DAY = dt.date(2025, 8, 10)
AT = dt.datetime(2025, 8, 31, tzinfo=dt.timezone.utc)


def tx_row(tid, uid, amount, fee, cb, points=1, date=DAY, status="paid", category="Farmácia"):
    return (tid, uid, date, category, "Produto", "Loja", "Pix", amount, fee, cb, points, status, AT)


def test_missing_columns_are_reported(spark):
    df = spark.createDataFrame([("x",)], "transaction_id string")
    with pytest.raises(layers.MissingColumnsError):
        layers.fact_transactions(df)


def test_grouped_summaries_add_up_to_the_overall_summary(spark):
    c = LayerChain(spark, data_dir("odd"))
    overall = kpis.executive_summary(c.fact_transactions, c.dim_users).first()
    per_method = kpis.executive_summary(c.fact_transactions, c.dim_users, by=["payment_method"]).collect()
    assert sum(r["tpv"] for r in per_method) == overall["tpv"]
    assert sum(r["cashback"] for r in per_method) == overall["cashback"]
    assert all(r["new_user_share"] is None or 0 <= r["new_user_share"] <= 1 for r in per_method)
    incentive = kpis.incentive_summary(c.fact_transactions, by=["product_category"]).collect()
    assert sum(r["interchange"] for r in incentive) == overall["interchange"]
    assert kpis.kpi_tpv(c.fact_transactions).first()["tpv"] == overall["tpv"]
    assert {r["payment_method"] for r in kpis.kpi_active_users(c.fact_transactions, by=["payment_method"]).collect()} == {
        r["payment_method"] for r in per_method
    }


def test_cube_shuffles_rows_by_user_once_and_without_amounts(spark, capsys):
    columns = "transaction_date date, product_category string, payment_method string, user_id string, transaction_id string, product_amount decimal(18,2), transaction_fee decimal(18,2), cashback decimal(18,2), loyalty_points long, net_revenue decimal(19,2)"
    kpis.kpi_cube(spark.createDataFrame([], columns)).explain()
    by_user = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line and "user_id" in line]
    assert len(by_user) == 1
