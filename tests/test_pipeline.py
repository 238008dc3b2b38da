"""Full refresh: six tables in layer order, descriptions, reruns and the gate."""

from __future__ import annotations

import uuid

from wallet_helpers import assert_same_rows, data_dir

from carteira.plans import pipeline, refresh
from carteira.plans.chain import LayerChain
from carteira.sources.tables import read_table, table_comment


def test_full_refresh_writes_describes_and_is_rerunnable(spark):
    ns = "r" + uuid.uuid4().hex[:8]
    chain = LayerChain(spark, data_dir("sf0.001"))
    first = pipeline.full_refresh_run(spark, chain.raw_users, chain.raw_transactions, ns)
    results1 = [tuple(r) for r in first.results.collect()]
    snapshot = {k: [tuple(r) for r in read_table(spark, name).collect()] for k, name in first.tables.items()}
    assert set(first.tables) == {f"{layer}.{table}" for layer, table in pipeline.LAYER_TABLES}
    for name in first.tables.values():
        assert table_comment(spark, name)
    assert len(results1) == 21 + 29
    summary = first.summary.first()
    assert summary["gate_passed"] is False and summary["total_checks"] == 50

    second = pipeline.full_refresh_run(spark, chain.raw_users, chain.raw_transactions, ns, include_bronze_checks=True)
    assert len(second.results.collect()) == 60
    for k, name in second.tables.items():
        assert_same_rows([tuple(r) for r in read_table(spark, name).collect()], snapshot[k])

    counts = {r["table_name"]: r["row_count"] for r in pipeline.layer_row_counts(spark, chain.raw_users, chain.raw_transactions, ns).collect()}
    assert len({counts[t] for t in ("raw.users", "bronze.users", "silver.users", "gold.dim_users")}) == 1
    assert len({counts[t] for t in ("raw.transactions", "bronze.transactions", "silver.transactions", "gold.fact_transactions")}) == 1


def test_refresh_command_fails_the_gate_after_reporting(spark, capsys):
    code = refresh.main(["--data", data_dir("sf0.001"), "--namespace", "c" + uuid.uuid4().hex[:8]])
    assert code == 1
    assert "gate_passed" in capsys.readouterr().out


def test_reports_run_on_stored_tables_like_on_the_chain(spark):
    from carteira.operators import kpis
    from carteira.plans.chain import StoredLayers

    ns = "s" + uuid.uuid4().hex[:8]
    chain = LayerChain(spark, data_dir("sf0.001"))
    pipeline.write_layers(spark, chain.raw_users, chain.raw_transactions, ns)
    stored = StoredLayers(spark, ns)
    assert_same_rows(
        [tuple(r) for r in kpis.kpi_by_state(stored.fact_transactions, stored.dim_users).collect()],
        [tuple(r) for r in kpis.kpi_by_state(chain.fact_transactions, chain.dim_users).collect()],
    )


def test_run_command_writes_a_job_result(spark, scratch_dir):
    import os

    from carteira.plans import run

    out = os.path.join(scratch_dir, "run-" + uuid.uuid4().hex)
    assert "kpi_cube" in run.available_jobs()
    assert run.main(["kpi_by_month", "--data", data_dir("sf0.001"), "--out", out, "--explain"]) == 0
    assert spark.read.parquet(out).count() > 0
