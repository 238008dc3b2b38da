"""Physical-plan checks: narrow layers stay narrow and JVM-side, scans are pruned."""

from __future__ import annotations

from wallet_helpers import data_dir

from carteira.operators import kpis
from carteira.plans.chain import LayerChain


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _chain(spark):
    return LayerChain(spark, data_dir("sf0.001"))


def test_narrow_layers_have_no_shuffle_and_no_python(spark):
    c = _chain(spark)
    for df in (c.bronze_users, c.bronze_transactions, c.silver_users, c.silver_transactions, c.fact_transactions):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dimension_has_one_join_and_no_python(spark):
    plan = _plan(_chain(spark).dim_users)
    assert "EvalPython" not in plan
    assert plan.count("Join") == 1


def test_kpi_scan_reads_only_needed_columns(spark):
    plan = _plan(kpis.kpi_by_month(_chain(spark).fact_transactions))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read, plan
    schema = read[0].split("ReadSchema:")[1]
    for unused in ("product_name", "merchant_name", "payment_method", "received_at", "status"):
        assert unused not in schema
