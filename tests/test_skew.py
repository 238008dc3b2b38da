"""Salted joins give the plain join's rows whatever the hot-key threshold."""

from __future__ import annotations

from wallet_helpers import assert_same_rows, data_dir
from pyspark.sql import functions as F

from carteira.operators import analytics
from carteira.operators.skew import salted_join
from carteira.plans.chain import LayerChain


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([("hot", i) for i in range(200)] + [("cold", i) for i in range(3)] + [(None, 1)], "k string, v int")
    small = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("top"))
    plain = [tuple(r) for r in big.join(small, ["k"]).collect()]
    for hot_rows in (1, 10, 10_000):
        salted = [tuple(r) for r in salted_join(big, small, ["k"], "n", hot_rows=hot_rows).select(*big.join(small, ["k"]).columns).collect()]
        assert_same_rows(salted, plain)


def test_skew_paths_do_not_change_results(spark):
    fact = LayerChain(spark, data_dir("odd")).fact_transactions
    assert_same_rows(
        [tuple(r) for r in analytics.spend_anomalies(fact, hot_rows=5).collect()],
        [tuple(r) for r in analytics.spend_anomalies(fact).collect()],
    )
    assert_same_rows(
        [tuple(r) for r in analytics.rfm_scores(fact, hot_rows=3).collect()],
        [tuple(r) for r in analytics.rfm_scores(fact).collect()],
    )
