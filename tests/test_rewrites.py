"""Tables and state survive new sessions, restarts and folders of the same name."""

from __future__ import annotations

import os
import subprocess
import sys
import uuid

import pytest
from pyspark.sql import functions as F
from wallet_helpers import assert_same_rows, data_dir

from carteira.operators.skew import salted_join
from carteira.plans import incremental, jobs
from carteira.sources.tables import ensure_schema, overwrite_table, read_raw

RUN = """
import sys
from pyspark.sql import SparkSession
from carteira.plans import jobs
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").config("spark.sql.warehouse.dir", sys.argv[1]).getOrCreate()
counts = [getattr(jobs, name)(spark, sys.argv[2]).count() for name in ("bronze_users", "quarantine_transactions", "apply_status_updates")]
print("COUNTS", counts)
"""


def test_writing_jobs_rerun_in_a_new_process(tmp_path):
    command = [sys.executable, "-c", RUN, str(tmp_path / "warehouse"), data_dir("sf0.001")]
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    runs = [subprocess.run(command, capture_output=True, text=True, env=env, cwd=tmp_path) for _ in range(2)]
    counts = [[line for line in run.stdout.splitlines() if line.startswith("COUNTS")] for run in runs]
    assert counts[0] and counts[0] == counts[1], runs[1].stderr[-2000:]


def test_a_table_can_be_overwritten_from_itself(spark):
    database = "t" + uuid.uuid4().hex[:8]
    ensure_schema(spark, database)
    overwrite_table(spark.range(3), f"`{database}`.`numbers`")
    overwrite_table(spark.table(f"{database}.numbers").withColumn("double", F.col("id") * 2), f"`{database}`.`numbers`")
    assert sorted(map(tuple, spark.table(f"{database}.numbers").collect())) == [(0, 0), (1, 2), (2, 4)]


def test_a_run_of_the_incremental_fact_writes_its_own_days_only(spark, scratch_dir):
    root = os.path.join(scratch_dir, "fact-" + uuid.uuid4().hex)
    raw = read_raw(spark, data_dir("sf0.001"), "raw_transactions")
    last = raw.select(F.to_date(F.max("received_at"))).first()[0]
    before = raw.where(F.col("received_at") < F.lit(last))
    incremental.incremental_fact_merge(spark, before, root, days_per_run=1000)
    incremental.incremental_fact_merge(spark, raw, root)
    newest = spark.read.parquet(os.path.join(root, "v=2-*"))
    assert newest.count() == incremental.landed_between(raw, last, last).select(F.upper("transaction_id")).distinct().count()


@pytest.mark.parametrize("fold_after", [1, 2, 100])
def test_the_incremental_fact_does_not_depend_on_folding(spark, scratch_dir, fold_after):
    root = os.path.join(scratch_dir, "fact-" + uuid.uuid4().hex)
    raw = read_raw(spark, data_dir("odd"), "raw_transactions")
    want = incremental.incremental_fact_merge(spark, raw, root + "-whole", days_per_run=10_000)
    got = incremental.incremental_fact_merge(spark, raw, root, days_per_run=100, fold_after=fold_after)
    stamp = "_gold_processing_timestamp"
    assert_same_rows(got.drop(stamp).collect(), want.drop(stamp).collect())


def test_folders_of_one_name_keep_their_tables_apart():
    assert jobs._dataset_namespace("/a/current") != jobs._dataset_namespace("/b/current")
    assert jobs._dataset_namespace("/a/current/") == jobs._dataset_namespace("/a/current")


def test_incremental_batches_reach_the_scan_as_a_time_range(spark, capsys):
    raw = read_raw(spark, data_dir("sf0.001"), "raw_transactions")
    day = raw.select(F.to_date(F.min("received_at"))).first()[0]
    incremental.landed_between(raw, day, day).explain()
    assert "GreaterThanOrEqual(received_at" in capsys.readouterr().out


@pytest.mark.parametrize("rows", [100, 1000])
def test_salts_grow_with_the_key(spark, rows):
    big = spark.range(rows).select(F.lit("hot").alias("k"), "id")
    small = big.groupBy("k").agg(F.count("*").alias("n"))
    joined = salted_join(big, small, ["k"], "n", hot_rows=rows // 10)
    assert joined.count() == rows
    assert_same_rows(joined.select("k", "id").collect(), big.collect())
