"""Hand-worked answers for linked accounts, cashback caps, month closes, names and payment risk."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from wallet_helpers import data_dir
from pyspark.sql import functions as F

from carteira.operators import accounts, incentives, names, restatement
from carteira.operators.graph import connected_components

RAW = "transaction_id string, user_id string, transaction_date date, product_amount decimal(18,2), transaction_fee decimal(18,2), cashback decimal(18,2), status string, received_at timestamp"
UPDATES = "event_id long, transaction_id string, status string, updated_at timestamp, received_at timestamp"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_accounts_are_linked_through_others(spark):
    # Made-up accounts: a-b share a phone, b-c an e-mail; d and e share only junk.
    users = spark.createDataFrame(
        [("C", None, " X@EXAMPLE.COM"), ("B", "5511900000001", "X@EXAMPLE.COM "), ("A", "5511900000001", "-"), ("A", None, None), ("D", "5511", "SEM EMAIL"), ("E", "5511", "SEM EMAIL")],
        "user_id string, phone string, email string",
    )
    fact = spark.createDataFrame([("A", Decimal("1.50")), ("A", Decimal("2.00")), ("B", None), ("D", Decimal("9.00"))], "user_id string, cashback decimal(18,2)")
    zero, all_of_it = Decimal("0.00"), Decimal("3.50")
    found = sorted(map(tuple, accounts.linked_accounts(users, fact).collect()))
    assert found == [("A", "A", 3, all_of_it, all_of_it), ("B", "A", 3, zero, all_of_it), ("C", "A", 3, zero, all_of_it)]
    assert accounts.linked_accounts(users.limit(0), fact).isEmpty()


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(n, n + 1) for n in range(1, 40)]
    star = [(100, n) for n in range(101, 160)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()))
    assert found == {n: 1 for n in range(1, 41)} | {n: 100 for n in range(100, 160)}


def test_break_even_caps_each_payment_by_itself(spark):
    fact = spark.createDataFrame(
        [
            ("split", "100.00", "4.00", "1.00"),
            ("split", "100.00", "2.00", "20.00"),
            ("covered", "100.00", "5.00", "5.00"),
            ("no fees", "100.00", "-1.00", "5.00"),
            ("free", "100.00", "0.00", "5.00"),
            (None, None, None, None),
        ],
        "product_category string, product_amount string, transaction_fee string, cashback string",
    ).select("product_category", *[F.col(name).cast("decimal(18,2)").alias(name) for name in ("product_amount", "transaction_fee", "cashback")])
    found = {row["product_category"]: row["break_even_rate"] for row in incentives.break_even_cashback_rate(fact).collect()}
    assert found == {"split": pytest.approx(0.05), "covered": None, "no fees": 0.0, "free": 0.0, None: None}


def test_a_month_is_restated_by_late_records_and_reversals(spark):
    january, amount = dt.date(2025, 1, 10), Decimal("10.00")
    money = (amount, Decimal("1.00"), Decimal("0.25"))
    raw = spark.createDataFrame(
        [
            ("kept", "u", january, *money, " Paid", at("2025-01-10")),
            ("reversed", "u", january, *money, "paid", at("2025-01-10")),
            ("late", "u", january, *money, "paid", at("2025-02-03")),
            ("just in time", "u", january, *money, "paid", at("2025-02-02T23:59:59")),
            ("moved", "u", january, *money, "paid", at("2025-01-10")),
            ("moved", "u", dt.date(2025, 2, 1), *money, "paid", at("2025-02-05")),
        ],
        RAW,
    )
    updates = spark.createDataFrame([(1, "reversed", "refunded", at("2025-01-20"), at("2025-03-20"))], UPDATES)
    found = [tuple(row) for row in restatement.month_close_restatement(raw, updates).orderBy("month").collect()]
    assert found == [
        (dt.date(2025, 1, 1), 4, 4 * amount, Decimal("3.00"), 3, 3 * amount, Decimal("2.25"), 1, 2, Decimal("-0.75")),
        (dt.date(2025, 2, 1), 1, amount, Decimal("0.75"), 1, amount, Decimal("0.75"), 0, 0, Decimal("0.00")),
    ]


def test_names_take_their_most_frequent_spelling(spark):
    silver = spark.createDataFrame(
        [("1", "u", "FARMÁCIA "), ("2", "u", "FARMÁCIA"), ("3", "u", "FARMACIA"), ("4", "u", "CAFE"), ("5", "u", "CAFÉ"), ("6", None, None)],
        "transaction_id string, user_id string, product_category string",
    )
    found = names.standard_names(silver, ["product_category"])
    assert {row["value"]: (row["standard_name"], row["rows"]) for row in found.collect()} == {
        "FARMÁCIA ": ("FARMÁCIA", 1),
        "FARMÁCIA": ("FARMÁCIA", 1),
        "FARMACIA": ("FARMÁCIA", 1),
        "CAFE": ("CAFÉ", 1),
        "CAFÉ": ("CAFÉ", 1),
    }
    renamed = names.with_standard_names(silver, found, ["product_category"])
    assert renamed.columns == silver.columns
    assert [row["product_category"] for row in renamed.orderBy("transaction_id").collect()] == ["FARMÁCIA"] * 3 + ["CAFÉ"] * 2 + [None]


def test_rows_are_shuffled_only_for_columns_of_many_names(spark, capsys):
    silver = spark.createDataFrame([("1", "u", "CAFE"), ("2", "u", "CAFÉ"), ("3", "u", "CAFÉ"), ("4", None, None)], "transaction_id string, user_id string, product_category string")
    found = names.standard_names(silver, ["product_category"]).checkpoint()
    looked_up = names.with_standard_names(silver, found, ["product_category"])
    looked_up.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    shuffled = names.with_standard_names(silver, found, ["product_category"], broadcast_names=0)
    assert sorted(map(str, looked_up.collect())) == sorted(map(str, shuffled.collect()))
