"""Cashback effects, bursts, people, drift, column rules, the ledger and stored tables, on made-up data."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from wallet_helpers import assert_same_rows, data_dir, duck

from carteira.operators import drift, effects, identities, ledger
from carteira.plans import check
from carteira.plans.chain import LayerChain
from carteira.plans.pipeline import write_layers
from carteira.sources.tables import ensure_schema, merge_into_table, overwrite_table

UTC = dt.timezone.utc


def test_cashback_effect_is_found_among_different_users(spark):
    """Heavy payers get cashback more often; each treated user then pays 40 more in April."""
    chance = np.random.default_rng(8)
    rows = []
    for user in range(3_000):
        level, pace = chance.choice([10.0, 100.0]), chance.choice([0.2, 0.5])
        days = np.flatnonzero(chance.random(92) < pace)
        start = next((day for day in days if 31 <= day < 61), None)
        treated = start is not None and chance.random() < (0.7 if level > 50 else 0.3)
        rows += [(f"u{user}", dt.date(2025, 3, 1) + dt.timedelta(days=int(day)), float(level * chance.lognormal(0, 0.3)), float(treated and day == start)) for day in days]
        if treated:
            rows.append((f"u{user}", dt.date(2025, 3, 1) + dt.timedelta(days=int(start + chance.integers(1, 30))), 40.0, 0.0))
    rows += [(None, dt.date(2025, 4, 1), 5.0, 1.0), ("u1", None, 5.0, 1.0)]
    fact = spark.createDataFrame(rows, "user_id string, transaction_date date, product_amount double, cashback double")
    found = {row["month"].month: row for row in effects.cashback_effect(fact).collect()}
    assert sorted(found) == [3, 4]
    april = found[4]
    assert april["treated_mean"] - april["untreated_mean"] > 150
    assert abs(april["effect"] - 40) < 4 * april["standard_error"] < 100
    assert found[3]["treated_users"] == 0 and found[3]["effect"] is None
    assert effects.cashback_effect(fact.limit(0)).count() == 0


def at(hour: float) -> dt.datetime:
    return dt.datetime(2025, 5, 31, tzinfo=UTC) + dt.timedelta(hours=hour)


def test_one_person_under_several_accounts(spark):
    """Every tenth user registers again with a misspelt name; namesakes with other traits stay apart."""
    chance = np.random.default_rng(2)
    letters = list("ABCDEFGHIJKLMNOPRSTUVZ")
    columns = ["user_id", "name", "birth_date", "state", "gender", "marital_status", "occupation", "income_range"]

    def person(number: int) -> list:
        name = f"{''.join(chance.choice(letters, 6))} {''.join(chance.choice(letters, 7))}"
        return [f"U{number:05}", name, dt.date(1960, 1, 1) + dt.timedelta(days=int(chance.integers(15_000))), *(str(chance.integers(size)) for size in (27, 2, 4, 6, 3))]

    people = [person(number) for number in range(1_000)]
    again = [[f"X{row[0]}", f"{row[1][:3]}Q{row[1][4:]}", *row[2:]] for row in people[::10]]
    odd = [["N1", None, None, None, None, None, None, None], ["N2", None, None, None, None, None, None, None], people[5]]
    schema = ", ".join(f"{name} {'date' if name == 'birth_date' else 'string'}" for name in columns)
    found = identities.same_person_accounts(spark.createDataFrame([*people, *again, *odd], schema)).collect()
    assert {(row["user_id"], row["person_id"], row["person_accounts"]) for row in found} == {(user, row[0], 2) for row in people[::10] for user in (row[0], f"X{row[0]}")}
    assert identities.same_person_accounts(spark.createDataFrame([], schema)).count() == 0


def test_drift_by_stored_summaries(spark, scratch_dir):
    """Fees double on the last day; half of all points are missing on the day before."""
    chance = np.random.default_rng(4)
    rows = []
    for day in range(12):
        for _ in range(800):
            fee = float(chance.lognormal()) * (2 if day == 11 else 1)
            rows.append((dt.datetime(2025, 3, 1, 12, tzinfo=UTC) + dt.timedelta(days=day), 1.0, fee, 0.0, None if day == 10 and chance.random() < 0.5 else int(chance.integers(5))))
    raw = spark.createDataFrame(rows, "received_at timestamp, product_amount double, transaction_fee double, cashback double, loyalty_points long")
    folder = f"{scratch_dir}/drift-{uuid.uuid4().hex}"
    drift.landing_drift(spark, raw.where("received_at < '2025-03-08'"), folder)
    found = drift.landing_drift(spark, raw, folder).collect()
    assert len(found) == 44
    assert {(row["landing_date"].day, row["column_name"]) for row in found if row["drifted"]} == {(11, "loyalty_points"), (12, "transaction_fee")}
    frame = pd.DataFrame(rows, columns=["at", "product_amount", "transaction_fee", "cashback", "loyalty_points"])
    for row in found:
        values = frame[row["column_name"]].astype(float).fillna(-np.inf)
        day = frame["at"].dt.date
        own, before = (np.sort(values[chosen]) for chosen in (day == row["landing_date"], day < row["landing_date"]))
        points = np.concatenate([own, before])
        exact = np.abs(np.searchsorted(own, points, "right") / len(own) - np.searchsorted(before, points, "right") / len(before)).max()
        assert abs(row["distance"] - exact) < 0.01


def rules_by_definition(rows: list[tuple], names: list[str]) -> set[tuple]:
    rows, found = list(set(rows)), set()

    def counts(determinant, column):
        groups = defaultdict(Counter)
        for row in rows:
            if row[column] is not None and all(row[at] is not None for at in determinant):
                groups[tuple(row[at] for at in determinant)][row[column]] += 1
        sizes = [(sum(group.values()), max(group.values())) for group in groups.values()]
        kept = [(size, most) for size, most in sizes if size > 1 or not determinant]
        return sum(size for size, _ in kept), sum(size - most for size, most in kept)

    for column in range(len(names)):
        smaller = []
        for width in (0, 1, 2):
            for determinant in combinations([at for at in range(len(names)) if at != column], width):
                size, broken = counts(determinant, column)
                if not any(set(part) <= set(determinant) for part in smaller) and size >= 0.1 * len(rows) and broken <= 0.05 * size:
                    smaller.append(determinant)
                    if determinant:
                        found.add((",".join(sorted(names[at] for at in determinant)), names[column], size, broken))
    return found


def test_ledger_grows_day_by_day(spark, scratch_dir):
    folder = data_dir("sf0.001")
    chain = LayerChain(spark, folder)
    path = f"{scratch_dir}/ledger-{uuid.uuid4().hex}"
    first = ledger.settlement_ledger(spark, chain.raw_transactions, chain.status_updates, path, dt.date(2025, 2, 3)).collect()
    whole = [tuple(row) for row in ledger.settlement_ledger(spark, chain.raw_transactions, chain.status_updates, path).collect()]
    assert set(map(tuple, first)) < set(whole)
    assert_same_rows(whole, duck(folder).execute(ledger.SETTLEMENT_LEDGER_SQL).fetchall())
    assert ledger.settlement_ledger(spark, chain.raw_transactions, chain.status_updates, path).count() == len(whole)


@pytest.mark.parametrize("stop", ["before the drop", "before the rename"])
def test_a_stopped_write_loses_no_rows(spark, stop):
    ensure_schema(spark, "stopped_layer")
    database, name = "stopped_layer", f"t{uuid.uuid4().hex[:8]}"
    table = f"`{database}`.`{name}`"
    overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), table)
    overwrite_table(spark.createDataFrame([(1, "a"), (2, "new")], "k int, v string"), f"`{database}`.`{name}__incoming`")
    if stop == "before the rename":
        spark.sql(f"DROP TABLE {table}")
    merged = merge_into_table(spark, spark.createDataFrame([(3, "c")], "k int, v string"), "stopped", "layer", name, "k", "made up for the test")
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "b" if stop == "before the drop" else "new"), (3, "c")]


def test_stored_tables_are_checked_as_they_stand(spark, capsys):
    chain = LayerChain(spark, data_dir("sf0.001"))
    namespace = f"n{uuid.uuid4().hex[:8]}"
    write_layers(spark, chain.raw_users, chain.raw_transactions, namespace)
    spark.sql(f"DROP TABLE {namespace}_silver.users")
    tables = {row["database"]: spark.catalog.listTables(row["database"]) for row in [{"database": f"{namespace}_{layer}"} for layer in ("bronze", "silver", "gold")]}
    assert check.main(["--namespace", namespace]) == 1
    assert "silver.users" in capsys.readouterr().out
    assert tables == {database: spark.catalog.listTables(database) for database in tables}
