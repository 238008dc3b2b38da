"""Hand-worked answers for small inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carteira.operators import analytics, approx, events, kpis, quality

FACT = "user_id string, transaction_date date, product_category string, transaction_fee decimal(18,2), cashback decimal(18,2)"


def day(number: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(days=number - 1)


def test_a_value_in_the_next_column_makes_another_row(spark):
    users = spark.createDataFrame([("u", "x", None), ("u", None, "x"), ("v", "a", "b"), ("v", "a", "b")], "id_usuario string, nome string, email string")
    found = {row["id_usuario"]: (row["rows"], row["distinct_rows"]) for row in events.duplicate_user_ids(users).collect()}
    assert found == {"u": (2, 2), "v": (2, 1)}


def test_rolling_users_hold_for_seven_days_and_count_once(spark):
    fact = spark.createDataFrame([("a", day(1)), ("a", day(1)), ("a", day(3)), ("b", day(2)), ("c", day(12)), (None, day(1))], "user_id string, transaction_date date")
    rows = analytics.rolling_active_users(fact).orderBy("day").collect()
    assert [row["active_users_1d"] for row in rows] == [1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1]
    assert [row["active_users_7d"] for row in rows] == [1, 2, 2, 2, 2, 2, 2, 2, 1, 0, 0, 1]


def test_incentive_return_compares_the_windows_around_the_first_cashback(spark):
    fact = spark.createDataFrame(
        [
            ("a", day(1), "Books", Decimal("1.00"), None),
            ("a", day(5), "Books", Decimal("2.00"), Decimal("4.00")),
            ("a", day(6), "Games", Decimal("3.00"), Decimal("0.50")),
            ("a", day(9), "Books", Decimal("9.00"), Decimal("1.00")),
            ("b", day(10), None, Decimal("1.00"), Decimal("0.00")),
        ],
        FACT,
    )
    (row,) = [row for row in analytics.incentive_roi_by_category(fact, window_days=4).collect() if row["product_category"] == "Books"]
    assert (row["users"], row["cashback_spent"], row["transactions_before"], row["transactions_after"]) == (1, Decimal("4.00"), 1, 2)
    assert (row["margin_before"], row["margin_after"], row["incremental_margin"], row["roi"]) == (Decimal("1.00"), Decimal("10.50"), Decimal("9.50"), 2.375)


def test_an_unreadable_table_gives_one_error_row(spark, tmp_path):
    spark.range(10).coalesce(1).write.parquet(str(tmp_path / "numbers"))
    (part,) = (tmp_path / "numbers").glob("part-*.parquet")
    content = bytearray(part.read_bytes())
    content[4:40] = bytes(36)
    part.write_bytes(content)
    (tmp_path / "numbers" / f".{part.name}.crc").unlink()
    suites = [("broken", lambda: spark.read.schema("id long").parquet(str(tmp_path / "numbers")), [quality.check_between("id", 0, 3)]), ("sound", spark.range(3), [quality.check_not_null("id")])]
    rows = quality.run_suites(spark, suites).collect()
    assert [(row["table_name"], row["success"], row["error"] is None) for row in rows] == [("broken", False, False), ("sound", True, True)]


def test_strictly_greater_pairs(spark):
    pairs = spark.createDataFrame([(1, 1), (2, 1), (None, 1)], "a int, b int")
    for or_equal, unexpected in ((True, 0), (False, 1)):
        (row,) = quality.run_suites(spark, [("pairs", pairs, [quality.check_pair_greater("a", "b", or_equal)])]).collect()
        assert (row["unexpected_count"], row["error"]) == (unexpected, None)


def test_heavy_hitters_of_a_small_table(spark):
    fact = spark.createDataFrame([("big",)] * 60 + [("half",)] * 35 + [("small",)] * 5 + [(None,)] * 50, "merchant_name string")
    assert {tuple(row) for row in approx.heavy_hitter_merchants(fact, 0.3).collect()} == {("big", 60), ("half", 35)}


@pytest.mark.parametrize("measure", ["transactions"])
def test_totals_of_nothing_are_zero(spark, measure):
    none = spark.createDataFrame([], "_rows long, _tpv decimal(28,2), _fee decimal(28,2), _cb decimal(28,2), _pts long, _neg long, _ids long, user_id string")
    assert none.agg(*kpis.rollup_measures()).first()[measure] == 0
