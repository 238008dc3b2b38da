"""Expected volume per user, by its error on months that the model has not seen."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from wallet_helpers import data_dir

from carteira.operators.lifetime import lifetime_value
from carteira.plans.chain import LayerChain

SCHEMA = "user_id string, transaction_date date, product_amount decimal(18,2)"


def test_expected_volume_beats_the_average_and_ignores_the_future(spark):
    columns = ["user_id", "transaction_date", "product_amount"]
    fact = LayerChain(spark, data_dir("sf0.1")).fact_transactions.select(*columns).cache()
    rows = lifetime_value(fact).collect()
    expected, actual = [row["expected_tpv"] for row in rows], [float(row["actual_tpv"]) for row in rows]
    mean = sum(actual) / len(actual)
    error = sum(abs(a - b) for a, b in zip(expected, actual, strict=True))
    assert error < 0.8 * sum(abs(mean - b) for b in actual)
    assert sum(expected) == pytest.approx(sum(actual), rel=0.3)

    known = fact.where("transaction_date < '2025-06-01'")
    changed = known.union(fact.where("transaction_date >= '2025-06-01'").withColumn("product_amount", F.lit(7).cast("decimal(18,2)")).limit(1000))
    assert {row["user_id"]: row["expected_tpv"] for row in lifetime_value(changed).collect()} == pytest.approx({row["user_id"]: row["expected_tpv"] for row in rows})
    assert lifetime_value(known).where("actual_tpv is not null").isEmpty()


def test_volume_after_the_cutoff_is_counted_to_the_day(spark):
    day = dt.date
    rows = [
        ("a", day(2025, 5, 22), 30),
        ("a", day(2025, 6, 1), 5),
        ("a", day(2025, 6, 10), 7),
        ("a", day(2025, 6, 10), 7),
        ("a", day(2025, 6, 11), 100),
        ("b", day(2025, 5, 31), None),
        ("b", day(2025, 6, 3), None),
        ("c", day(2025, 5, 1), -4),
        ("new", day(2025, 6, 1), 9),
        (None, day(2025, 5, 1), 9),
        ("a", None, 9),
    ]
    fact = spark.createDataFrame(rows, SCHEMA.replace("decimal(18,2)", "int")).withColumn("product_amount", F.col("product_amount").cast("decimal(18,2)"))
    found = {row["user_id"]: (row["expected_tpv"], row["actual_tpv"]) for row in lifetime_value(fact, day(2025, 6, 1), 10).collect()}
    # Nobody paid between May 22 and May 31 after an earlier payment, so all keep their usual pace.
    assert found == {"a": (30, 19), "b": (0, 0), "c": (0, 0)}
    assert lifetime_value(fact.limit(0)).count() == 0


def test_little_history_gives_finite_values(spark):
    rows = [("a", dt.date(2025, month, 1), 10) for month in range(1, 6)]
    fact = spark.createDataFrame(rows, SCHEMA.replace("decimal(18,2)", "int")).withColumn("product_amount", F.col("product_amount").cast("decimal(18,2)"))
    (row,) = lifetime_value(fact).collect()
    assert 0 <= row["expected_tpv"] < 1000 and row["actual_tpv"] is None
