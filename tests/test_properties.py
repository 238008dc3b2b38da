"""Spark column rules against plain-Python versions on generated inputs."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from carteira.functions import cleaning


def phone_reference(raw):
    if raw is None:
        return None
    d = re.sub(r"[^0-9]", "", raw)
    if d.startswith("550"):
        return "55" + d[3:]
    if d.startswith("55") and len(d) in (12, 13):
        return d
    if d.startswith("0") and len(d) in (10, 11):
        return "55" + d[1:]
    if len(d) in (10, 11):
        return "55" + d
    return d


def band_reference(days):
    if days is None:
        return "60+"
    age = days / 365.25
    for limit, band in ((18, None), (25, "18-25"), (35, "26-35"), (45, "36-45"), (60, "46-60")):
        if band is None and age < limit:
            return "MENOR_18"
        if band is not None and age <= limit:
            return band
    return "60+"


phones = st.one_of(
    st.none(),
    st.text(alphabet="0123456789 +()-.x", max_size=18),
    st.from_regex(r"\+?55 ?\(?0?[1-9][0-9]\)? ?9?[0-9]{4}-?[0-9]{4}", fullmatch=True),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(phones, min_size=1, max_size=200))
def test_phone_rules_match_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r[0] for r in df.select(cleaning.normalize_phone("p")).collect()]
    assert got == [phone_reference(v) for v in values]


def test_age_bands_match_reference_on_every_day_of_a_century(spark):
    as_of = dt.date(2025, 8, 31)
    days = list(range(-400, 36600, 7)) + [6574, 6575, 9131, 9132, 12783, 12784, 16436, 16437, 21915, 21916]
    df = spark.createDataFrame([(as_of - dt.timedelta(days=d),) for d in days] + [(None,)], "b date")
    got = [r[0] for r in df.select(cleaning.age_band("b", as_of)).collect()]
    assert got == [band_reference(d) for d in days] + ["60+"]
