"""What cashback changed: users who got it against similar users who did not.

Users are compared month by month at their first payment day, when some get
cashback and some don't.  Those with about the same volume before that day
form a group, and within each group a regression on the untreated users'
payments so far tells what the treated ones would have paid without
cashback.  Only counts, means and covariances of each group leave the
aggregation, so the comparison costs the same for any number of users.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What is known of a user at the start: payments and volume of that day and of the time before, and the day.
TRAITS = ("payments", "amount", "past_payments", "past_amount", "day")
#: Untreated users that a group needs before it is compared by itself.
LEAST_UNTREATED = 20
EFFECT = "month date, treated_users bigint, untreated_users bigint, treated_mean double, untreated_mean double, effect double, standard_error double"


def monthly_starts(fact: DataFrame, window_days: int = 30, history_days: int = 90) -> DataFrame:
    """Each user's first payment day of each month: traits, whether it brought cashback, and the volume after it.

    Payments are first added up by day, so a user's window holds days, not payments.
    """
    paid = fact.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    days = paid.groupBy("user_id", "transaction_date").agg(
        F.count(F.lit(1)).cast("double").alias("payments"),
        F.coalesce(F.sum("product_amount"), F.lit(0)).cast("double").alias("amount"),
        F.coalesce(F.max(F.col("cashback") > 0), F.lit(False)).alias("treated"),
    )
    by_day = Window.partitionBy("user_id").orderBy("_day")
    before, after = by_day.rangeBetween(-history_days, -1), by_day.rangeBetween(1, window_days)
    month = F.trunc("transaction_date", "month")
    seen = days.withColumns({"_day": F.unix_date("transaction_date"), "month": month, "day": F.dayofmonth("transaction_date").cast("double")}).withColumns(
        {
            "past_payments": F.coalesce(F.sum("payments").over(before), F.lit(0.0)),
            "past_amount": F.coalesce(F.sum("amount").over(before), F.lit(0.0)),
            "outcome": F.coalesce(F.sum("amount").over(after), F.lit(0.0)),
            "_earlier": F.lag("month").over(by_day),
        }
    )
    return seen.where(F.col("_earlier").isNull() | (F.col("_earlier") < F.col("month"))).select("user_id", "month", "treated", "outcome", *TRAITS)


@dataclass
class Summary:
    """Number, means and covariances of the traits and outcomes of some users."""

    users: int
    means: np.ndarray
    covariances: np.ndarray

    def __add__(self, other: Summary) -> Summary:
        users = self.users + other.users
        means = (self.users * self.means + other.users * other.means) / users
        spread = [part.users * (part.covariances + np.outer(part.means - means, part.means - means)) for part in (self, other)]
        return Summary(users, means, sum(spread) / users)


def compared_groups(groups: list[dict[bool, Summary]]) -> Iterator[tuple[Summary, Summary]]:
    """Treated and untreated users of like volume; neighbouring groups are joined while untreated users are few."""
    joined: list[dict[bool, Summary]] = []
    for group in groups:
        if False not in group:
            continue
        if joined and (True not in joined[-1] or joined[-1][False].users < max(LEAST_UNTREATED, joined[-1][True].users / 4)):
            joined[-1] = {kind: reduce(add, [part[kind] for part in (joined[-1], group) if kind in part]) for kind in joined[-1] | group}
        else:
            joined.append(group)
    if len(joined) > 1 and joined[-1][False].users < LEAST_UNTREATED:
        last = joined.pop()
        joined[-1] = {kind: reduce(add, [part[kind] for part in (joined[-1], last) if kind in part]) for kind in joined[-1] | last}
    return ((group[True], group[False]) for group in joined if True in group)


def compare(treated: Summary, untreated: Summary) -> tuple[float, float]:
    """Effect among similar users, and the square of its standard error.

    The regression is held back by one part in the number of untreated users, so
    a few of them shift the comparison little.
    """
    size = len(TRAITS)
    spread = np.diag(untreated.covariances)[:-1]
    # A trait in which the untreated users do not differ says nothing about their outcomes.
    scale = np.sqrt(np.where(spread > 1e-9, spread, np.inf))
    steady = untreated.covariances[:-1, :-1] / np.outer(scale, scale) + np.eye(size) * size / untreated.users
    slopes = np.append(np.linalg.solve(steady, untreated.covariances[:-1, -1] / scale) / scale, -1.0)
    distance = (treated.means - untreated.means)[:-1] / scale
    effect = slopes @ (untreated.means - treated.means)
    reach = distance @ np.linalg.solve(steady, distance)
    noise = [slopes @ group.covariances @ slopes * group.users / max(group.users - size - 1, 1) for group in (treated, untreated)]
    return float(effect), float(noise[0] / treated.users + noise[1] * (1 + reach) / untreated.users)


def effect_of_month(rows: pd.DataFrame) -> pd.DataFrame:
    """The effect in one month, from the summaries of its groups."""
    size = len(TRAITS) + 1
    groups: dict[int, dict[bool, Summary]] = {}
    for row in rows.sort_values("volume").itertuples():
        groups.setdefault(row.volume, {})[row.treated] = Summary(row.users, np.array(row.means), np.reshape(row.covariances, (size, size)))
    totals = {kind: reduce(add, own) if (own := [group[kind] for group in groups.values() if kind in group]) else None for kind in (True, False)}
    pairs = [(treated.users, *compare(treated, untreated)) for treated, untreated in compared_groups(list(groups.values()))]
    compared = sum(users for users, _, _ in pairs)
    row = {
        "month": rows["month"].iloc[0],
        "treated_users": totals[True].users if totals[True] else 0,
        "untreated_users": totals[False].users if totals[False] else 0,
        "treated_mean": totals[True].means[-1] if totals[True] else None,
        "untreated_mean": totals[False].means[-1] if totals[False] else None,
        "effect": sum(users * effect for users, effect, _ in pairs) / compared if compared else None,
        "standard_error": sum(users**2 * variance for users, _, variance in pairs) ** 0.5 / compared if compared else None,
    }
    return pd.DataFrame([row])


def cashback_effect(fact: DataFrame, window_days: int = 30) -> DataFrame:
    """Per month: mean volume in the ``window_days`` after the start with and without cashback, and the effect.

    A user starts at its first payment day of the month and is treated if that
    day brought cashback.  ``effect`` is the treated users' mean outcome less what
    similar untreated users lead to expect; treated users without any untreated
    one of about their past volume are left out of it.  Months count once their
    last start has a whole window behind it.  Rows without a user or date are
    left out; repeated rows count; an empty fact gives no rows.
    """
    starts = monthly_starts(fact, window_days)
    last = fact.where(F.col("user_id").isNotNull()).agg(F.max("transaction_date")).scalar()
    complete = starts.where(F.date_add(F.last_day("month"), window_days) <= last)
    volume = F.when(F.col("past_amount") > 1, F.floor(F.log2("past_amount") / 2)).otherwise(-1)
    measured = (*TRAITS, "outcome")
    groups = complete.groupBy("month", volume.alias("volume"), "treated").agg(
        F.count(F.lit(1)).alias("users"),
        F.array(*[F.avg(trait) for trait in measured]).alias("means"),
        F.array(*[F.covar_pop(a, b) for a in measured for b in measured]).alias("covariances"),
    )
    return groups.groupBy("month").applyInPandas(effect_of_month, EFFECT)
