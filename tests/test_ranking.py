"""Ranking helpers against brute-force answers on generated data."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carteira.operators.ranking import cumulative_weights, lower_median, top_k_with_ties


def _brute_top_k(rows, k):
    out = {}
    for g in {r[0] for r in rows}:
        items = [r for r in rows if r[0] == g]
        for r in items:
            rank = 1 + sum(1 for o in items if o[2] > r[2])
            if rank <= k:
                out[(g, r[1])] = rank
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.integers(0, 6)), min_size=0, max_size=60, unique_by=lambda r: (r[0], r[1])), st.integers(1, 4))
def test_top_k_with_ties_matches_brute_force(spark, rows, k):
    df = spark.createDataFrame(rows, "g string, item int, n int")
    got = top_k_with_ties(df, ["g"], [F.col("n").desc()], k, salt=F.xxhash64("item"), buckets=3).collect()
    assert {(r["g"], r["item"]): r["rank"] for r in got} == _brute_top_k(rows, k)


def test_cumulative_weights_and_median_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", None]), rng.randint(-5, 30)) for _ in range(500)]
    rows += [("hot", 7)] * 300
    df = spark.createDataFrame(rows, "g string, v int")
    counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    got = {(r["g"], r["v"]): (r["_below"], r["_through"], r["_total"]) for r in cumulative_weights(counts, ["g"], "v", "w").collect()}
    for (g, v), (below, through, total) in got.items():
        vals = [x for gg, x in rows if gg == g]
        assert below == sum(1 for x in vals if x < v)
        assert through == sum(1 for x in vals if x <= v)
        assert total == len(vals)
    med = {r["g"]: r["median"] for r in lower_median(df, ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(x for gg, x in rows if gg == g)
        assert med[g] == vals[(len(vals) + 1) // 2 - 1]


def test_global_cumulative_without_groups(spark):
    df = spark.createDataFrame([(v, 1) for v in [5, 1, 1, 9, 3, 3, 3]], "v int, w int").groupBy("v").agg(F.sum("w").alias("w"))
    got = {r["v"]: r["_below"] for r in cumulative_weights(df, [], "v", "w").collect()}
    assert got == {1: 0, 3: 2, 5: 5, 9: 6}


@pytest.mark.parametrize("k", [1, 2])
def test_top_k_keeps_every_tie_at_the_cut(spark, k):
    df = spark.createDataFrame([("c", i, 5) for i in range(6)], "g string, item int, n int")
    got = top_k_with_ties(df, ["g"], [F.col("n").desc()], k, salt=F.col("item"), buckets=4).collect()
    assert len(got) == 6 and {r["rank"] for r in got} == {1}
