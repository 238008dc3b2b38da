"""Deliveries, the status feed, upserts and the incremental fact."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from wallet_helpers import assert_same_rows, data_dir
from pyspark.sql import functions as F

from carteira.operators import events, layers
from carteira.plans import incremental
from carteira.sources.tables import merge_into_table, read_raw

UTC = dt.timezone.utc


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_dedupe_is_idempotent_and_keeps_one_row_per_id(spark):
    raw = read_raw(spark, data_dir("odd"), "raw_transactions")
    once = events.dedupe_transactions(raw)
    assert once.count() == raw.select("transaction_id").distinct().count()
    assert_same_rows(_rows(events.dedupe_transactions(once)), _rows(once))


def test_quarantine_splits_every_row_once(spark):
    raw = read_raw(spark, data_dir("odd"), "raw_transactions")
    clean, bad = events.split_quarantine(raw)
    assert clean.count() + bad.count() == raw.count()
    assert bad.where(F.size("reasons") == 0).count() == 0
    assert_same_rows(_rows(clean.unionByName(bad.drop("reasons"))), _rows(raw))


def test_deliveries_are_not_sorted_before_the_shuffle(spark):
    raw = spark.createDataFrame([(f"t{at % 7}", at) for at in range(20)], "transaction_id string, loyalty_points long")
    plan = events.pick_delivery(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning") :]


def test_a_join_on_the_key_leaves_deliveries_where_they_are(spark):
    raw = spark.createDataFrame([(f"t{at % 7}", at) for at in range(20)], "transaction_id string, loyalty_points long")
    other = spark.createDataFrame([("t1", "paid")], "transaction_id string, now string")
    plan = events.pick_delivery(raw).join(other.hint("merge"), "transaction_id", "left")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_a_key_of_many_deliveries_is_combined_before_the_shuffle(spark):
    raw = spark.createDataFrame([(f"t{at % 7}", at) for at in range(20)], "transaction_id string, loyalty_points long")
    combined = events.pick_delivery(raw, hot_rows=3)
    plan = combined._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan[plan.index("Exchange hashpartitioning") :]
    assert sorted(_rows(combined)) == sorted(_rows(events.pick_delivery(raw))) == sorted((f"t{at % 7}", at) for at in range(13, 20))


def test_merge_into_table_is_rerunnable(spark):
    ns = "t" + uuid.uuid4().hex[:8]
    base = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    merge_into_table(spark, base, ns, "silver", "kv", "k", "test table")
    upd = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    first = _rows(merge_into_table(spark, upd, ns, "silver", "kv", "k", "test table"))
    again = _rows(merge_into_table(spark, upd, ns, "silver", "kv", "k", "test table"))
    assert sorted(first) == sorted(again) == [("a", 1), ("b", 20), ("c", 30)]


def _expected_incremental_fact(raw):
    best = events.pick_delivery(raw, latest=True, key_col=F.upper("transaction_id"))
    return layers.fact_transactions(layers.silver_transactions(best))


def test_incremental_fact_resumes_and_ignores_run_grouping(spark, scratch_dir):
    raw = read_raw(spark, data_dir("odd"), "raw_transactions")
    expected = _rows(_expected_incremental_fact(raw))
    state = os.path.join(scratch_dir, "inc-" + uuid.uuid4().hex)
    incremental.incremental_fact_merge(spark, raw, state, days_per_run=40, max_runs=2)
    version, done = incremental.last_commit(spark, state)
    assert version == 2 and done is not None
    resumed = _rows(incremental.incremental_fact_merge(spark, raw, state, days_per_run=150))
    assert_same_rows(resumed, expected)
    rerun = _rows(incremental.incremental_fact_merge(spark, raw, state, days_per_run=150))
    assert_same_rows(rerun, expected)
    one_go = os.path.join(scratch_dir, "inc-" + uuid.uuid4().hex)
    assert_same_rows(_rows(incremental.incremental_fact_merge(spark, raw, one_go, days_per_run=1000)), expected)
