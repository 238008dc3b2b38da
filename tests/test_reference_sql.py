"""Every job with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest
from wallet_helpers import assert_same_rows, data_dir, duck

from carteira.operators import  quality
from carteira.plans import jobs

ORDERED = {"preview_rows", "loss_by_category", "category_distribution", "top_merchants_by_tpv", "loss_making_users"}


QUALITY_CASES = {
    "quality_bronze": quality.QUALITY_BRONZE_SQL,
    "quality_silver": quality.QUALITY_SILVER_SQL,
    "quality_gold": quality.QUALITY_GOLD_SQL,
    "full_refresh_run": quality.FULL_REFRESH_CHECKS_SQL,
    "quality_gate": quality.QUALITY_GATE_SQL,
}


@pytest.mark.parametrize("name", sorted(QUALITY_CASES))
def test_quality_matches_reference_sql(spark, name):
    path = data_dir("odd")
    df = getattr(jobs, name)(spark, path)
    got = [tuple(r) for r in df.collect()]
    con = duck(path)
    cur = con.execute(QUALITY_CASES[name])
    assert df.columns == [d[0] for d in cur.description]
    assert_same_rows(got, [tuple(r) for r in cur.fetchall()])
