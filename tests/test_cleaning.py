"""Cleaning rules on hand-picked edge values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carteira.functions import cleaning


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


# Phone numbers below are made up for the test.
PHONES = [
    ("+55 (011) 91234-5678", "5511912345678", 1),
    ("+55 11 91234-5678", "5511912345678", 2),
    ("011 3123-4567", "551131234567", 3),
    ("0113123456", "55113123456", 3),
    ("(21) 91234-5678", "5521912345678", 4),
    ("(55) 3123-4567", "555531234567", 4),
    ("011 91234-5678", "011912345678", 5),
    ("n/a", "", 5),
    ("", "", 5),
    ("3123-4567", "31234567", 5),
]


@pytest.mark.parametrize("raw,expected,rule", PHONES)
def test_phone_rules(spark, raw, expected, rule):
    assert _one(spark, cleaning.normalize_phone, raw) == expected
    assert _one(spark, lambda c: cleaning.phone_rule(cleaning.digits_only(c)), raw) == rule


def test_phone_null_stays_null(spark):
    assert _one(spark, cleaning.normalize_phone, None) is None


@pytest.mark.parametrize(
    "raw,expected",
    [("f", "FEMININO"), ("Fem", "FEMININO"), ("m", "MASCULINO"), ("masc", "MASCULINO"), ("Feminino", "OUTRO"), (" F", "OUTRO"), (None, "OUTRO"), ("outro", "OUTRO")],
)
def test_gender(spark, raw, expected):
    assert _one(spark, cleaning.normalize_gender, raw) == expected


def test_gender_full_words_option(spark):
    assert _one(spark, lambda c: cleaning.normalize_gender(c, full_words=True), "Feminino") == "FEMININO"


@pytest.mark.parametrize("raw,expected", [("Solteiro/a", "Solteiro"), ("CASADO/A", "CASADO/A"), ("Viúvo/a", "Viúvo"), (None, None)])
def test_marital_status(spark, raw, expected):
    assert _one(spark, cleaning.clean_marital_status, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("SÃO PAULO", "SP"), ("São Paulo", "São Paulo"), ("SAO PAULO", "SAO PAULO"), ("sp", "sp"), ("ACRE", "AC"), (None, None), ("Exterior", "Exterior")],
)
def test_state_exact_lookup(spark, raw, expected):
    assert _one(spark, cleaning.normalize_state, raw) == expected


@pytest.mark.parametrize("raw,expected", [("São Paulo", "SP"), (" sao paulo ", "SP"), ("sp", "SP"), ("Exterior", "Exterior")])
def test_state_folded_lookup(spark, raw, expected):
    assert _one(spark, lambda c: cleaning.normalize_state(c, fold=True), raw) == expected


AS_OF = dt.date(2025, 8, 31)


@pytest.mark.parametrize(
    "days,band",
    [(0, "MENOR_18"), (6574, "MENOR_18"), (6575, "18-25"), (9131, "18-25"), (9132, "26-35"), (12783, "26-35"),
     (12784, "36-45"), (16436, "36-45"), (16437, "46-60"), (21915, "46-60"), (21916, "60+"), (-30, "MENOR_18")],
)
def test_age_band_boundaries(spark, days, band):
    birth = AS_OF - dt.timedelta(days=days)
    assert _one(spark, lambda c: cleaning.age_band(c, AS_OF), birth, "date") == band


def test_age_band_null_birth_is_60_plus_unless_labelled(spark):
    assert _one(spark, lambda c: cleaning.age_band(c, AS_OF), None, "date") == "60+"
    assert _one(spark, lambda c: cleaning.age_band(c, AS_OF, "DESCONHECIDA"), None, "date") == "DESCONHECIDA"


def test_age_is_fractional(spark):
    birth = AS_OF - dt.timedelta(days=9132)
    assert _one(spark, lambda c: cleaning.age_years(c, AS_OF), birth, "date") == pytest.approx(9132 / 365.25)


def test_uppercase_strings_touches_only_strings(spark):
    df = spark.createDataFrame([("ação", 1, "tx_ab")], "a string, n int, b string")
    out = cleaning.uppercase_strings(df, exclude=("b",)).first()
    assert tuple(out) == ("AÇÃO", 1, "tx_ab")
    twice = cleaning.uppercase_strings(cleaning.uppercase_strings(df))
    assert twice.first()["a"] == "AÇÃO"
