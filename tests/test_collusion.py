"""Groups that collect cashback among themselves, on made-up payments."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal
from itertools import chain, combinations

import numpy as np

from carteira.operators import collusion

PAYMENTS = "transaction_id string, user_id string, merchant_name string, cashback decimal(18,2)"


def test_planted_group_is_found_whole(spark):
    """12 accounts pay 3 times at each of 4 merchants; others pay anywhere, a tenth of them at one popular merchant."""
    chance = np.random.default_rng(4)
    pairs = [(f"ring{a}", f"front{m}") for a in range(12) for m in range(4) for _ in range(3)]
    for user in range(400):
        shops = [0 if chance.random() < 0.1 else int(chance.integers(1, 300)) for _ in range(2)]
        pairs += [(f"u{user}", f"shop{shop}") for shop in shops for _ in range(2)]
    pairs += [("ring0", "shop5")] * 4
    rows = [(f"t{number}", account, merchant, Decimal(2)) for number, (account, merchant) in enumerate(pairs)]
    odd = [("x1", None, "front0", Decimal(9)), ("x2", "ring1", None, Decimal(9)), ("x3", "ring1", "front1", None), ("x4", "u1", "front1", Decimal(0))]
    found = collusion.collusion_groups(spark.createDataFrame(rows + rows[:100] + odd, PAYMENTS), groups=1).collect()
    assert {row["member"] for row in found} == {f"ring{a}" for a in range(12)} | {f"front{m}" for m in range(4)}
    by_name = {row["member"]: row for row in found}
    assert (by_name["ring0"]["links"], by_name["ring0"]["payments"], by_name["ring0"]["cashback"]) == (4, 12, 24)
    assert by_name["ring0"]["inside_share"] == 0.75
    assert by_name["ring1"]["inside_share"] == 1
    assert (by_name["front0"]["links"], by_name["front0"]["member_type"]) == (12, "merchant")


def test_density_is_near_the_greatest_of_all_parts(spark):
    chance = np.random.default_rng(9)
    for _ in range(2):
        links = sorted({(f"a{chance.integers(6)}", f"m{chance.integers(5)}") for _ in range(14)})
        ends = Counter(chain.from_iterable(links))
        weights = {link: 1 / math.log(ends[link[0]] + 5) / math.log(ends[link[1]] + 5) for link in links}
        members = sorted(ends)
        greatest = 0.0
        for size in range(2, len(members) + 1):
            for part in map(set, combinations(members, size)):
                weight = sum(weight for link, weight in weights.items() if set(link) <= part)
                greatest = max(greatest, weight / size)
        density, part = collusion.densest(collusion.weighted(spark.createDataFrame(links, "account string, merchant string")).checkpoint())
        assert greatest / (2 + 2 * collusion.SLACK) - 1e-9 <= density <= greatest + 1e-9
        inside = [(row["account"], row["merchant"]) for row in part.collect()]
        assert math.isclose(density, sum(map(weights.get, inside)) / len(set(chain.from_iterable(inside))))


def test_no_links_give_no_groups(spark):
    assert collusion.collusion_groups(spark.createDataFrame([], PAYMENTS)).count() == 0
    once = spark.createDataFrame([("t1", "a", "m", Decimal(1)), ("t1", "a", "m", Decimal(1))], PAYMENTS)
    assert collusion.collusion_groups(once).count() == 0
