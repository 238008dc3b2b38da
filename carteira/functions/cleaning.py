"""Column-level cleaning rules for raw wallet user data.

Every function maps Columns to a Column, so the rules run inside Spark's
generated code with no Python per row.  The rules reproduce the wallet's
established silver-layer behaviour exactly, including its known quirks; the
optional keyword arguments switch on corrections without changing defaults.
"""

from __future__ import annotations

import datetime as _dt
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Full upper-case, accented Brazilian state names and their two-letter UF codes.
STATE_TO_UF = {
    "ACRE": "AC",
    "ALAGOAS": "AL",
    "AMAPÁ": "AP",
    "AMAZONAS": "AM",
    "BAHIA": "BA",
    "CEARÁ": "CE",
    "DISTRITO FEDERAL": "DF",
    "ESPÍRITO SANTO": "ES",
    "GOIÁS": "GO",
    "MARANHÃO": "MA",
    "MATO GROSSO": "MT",
    "MATO GROSSO DO SUL": "MS",
    "MINAS GERAIS": "MG",
    "PARÁ": "PA",
    "PARAÍBA": "PB",
    "PARANÁ": "PR",
    "PERNAMBUCO": "PE",
    "PIAUÍ": "PI",
    "RIO DE JANEIRO": "RJ",
    "RIO GRANDE DO NORTE": "RN",
    "RIO GRANDE DO SUL": "RS",
    "RONDÔNIA": "RO",
    "RORAIMA": "RR",
    "SANTA CATARINA": "SC",
    "SÃO PAULO": "SP",
    "SERGIPE": "SE",
    "TOCANTINS": "TO",
}

# Age bands: (exclusive upper bound for the first band, inclusive for the rest).
AGE_BANDS = ("MENOR_18", "18-25", "26-35", "36-45", "46-60", "60+")

DEFAULT_AS_OF = _dt.date(2025, 8, 31)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c) -> Column:
    """Delete every character outside 0-9; NULL stays NULL."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def phone_rule(digits) -> Column:
    """Number (1-5) of the first phone rule that matches a digit string."""
    d = _col(digits)
    n = F.length(d)
    return (
        F.when(d.startswith("550"), F.lit(1))
        .when(d.startswith("55") & n.isin(12, 13), F.lit(2))
        .when(d.startswith("0") & n.isin(10, 11), F.lit(3))
        .when(n.isin(10, 11), F.lit(4))
        .otherwise(F.lit(5))
    )


def normalize_phone_digits(digits) -> Column:
    """Apply the five ordered phone rules to a digit-only string.

    1. starts with "550": "55" + digits from the 4th on (drops a trunk 0);
    2. starts with "55" with 12 or 13 digits: already international;
    3. starts with "0" with 10 or 11 digits: "55" + digits from the 2nd on;
    4. 10 or 11 digits: "55" + digits;
    5. anything else is kept, so junk gives "" and NULL gives NULL.

    The rules are not idempotent; apply them once per raw value.
    """
    d = _col(digits)
    n = F.length(d)
    return (
        F.when(d.startswith("550"), F.concat(F.lit("55"), F.substring(d, 4, 1 << 30)))
        .when(d.startswith("55") & n.isin(12, 13), d)
        .when(d.startswith("0") & n.isin(10, 11), F.concat(F.lit("55"), F.substring(d, 2, 1 << 30)))
        .when(n.isin(10, 11), F.concat(F.lit("55"), d))
        .otherwise(d)
    )


def normalize_phone(c) -> Column:
    """Raw phone text to country code 55 + area code + number."""
    return normalize_phone_digits(digits_only(c))


def normalize_gender(c, full_words: bool = False) -> Column:
    """F/FEM -> FEMININO, M/MASC -> MASCULINO (ignoring case), else OUTRO.

    Values are not trimmed, so " F" is OUTRO.  With ``full_words`` the words
    FEMININO and MASCULINO are also recognised.
    """
    u = F.upper(_col(c))
    fem = ["F", "FEM"] + (["FEMININO"] if full_words else [])
    masc = ["M", "MASC"] + (["MASCULINO"] if full_words else [])
    return F.when(u.isin(*fem), F.lit("FEMININO")).when(u.isin(*masc), F.lit("MASCULINO")).otherwise(F.lit("OUTRO"))


def clean_marital_status(c) -> Column:
    """Delete every lower-case "/a" (so "Casado/A" keeps its "/A")."""
    return F.replace(_col(c), F.lit("/a"), F.lit(""))


def _as_of_col(as_of) -> Column:
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def age_years(birth, as_of=None) -> Column:
    """Fractional age: days from birth to ``as_of`` / 365.25, not floored."""
    return F.datediff(_as_of_col(as_of), _col(birth)) / F.lit(365.25)


def age_band(birth, as_of=None, unknown_label: str | None = None) -> Column:
    """Age band of a birth date at ``as_of``.

    <18 MENOR_18, <=25 18-25, <=35 26-35, <=45 36-45, <=60 46-60, else 60+.
    A NULL birth date falls through to 60+ unless ``unknown_label`` is given.
    """
    age = age_years(birth, as_of)
    band = (
        F.when(age < 18, F.lit("MENOR_18"))
        .when(age <= 25, F.lit("18-25"))
        .when(age <= 35, F.lit("26-35"))
        .when(age <= 45, F.lit("36-45"))
        .when(age <= 60, F.lit("46-60"))
    )
    if unknown_label is not None:
        band = band.when(age.isNull(), F.lit(unknown_label))
    return band.otherwise(F.lit("60+"))


def _fold_text(s: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFD", s.upper()) if unicodedata.category(ch) != "Mn")


def normalize_state(c, fold: bool = False) -> Column:
    """Exact full state name -> UF code; any other value is left unchanged.

    With ``fold`` the lookup ignores case, accents and surrounding blanks and
    also accepts the UF codes themselves.
    """
    x = _col(c)
    if not fold:
        lookup = F.create_map(*[F.lit(v) for kv in STATE_TO_UF.items() for v in kv])
        return F.coalesce(F.try_element_at(lookup, x), x)
    folded = {}
    for name, uf in STATE_TO_UF.items():
        folded[_fold_text(name)] = uf
        folded[uf] = uf
    lookup = F.create_map(*[F.lit(v) for kv in folded.items() for v in kv])
    key = F.upper(F.trim(F.translate(x, "ÁÀÂÃÉÊÍÓÔÕÚÇáàâãéêíóôõúç", "AAAAEEIOOOUCaaaaeeiooouc")))
    return F.coalesce(F.try_element_at(lookup, key), x)


def uppercase_strings(df, exclude=()):
    """Upper-case every top-level string column in one projection."""
    cols = {
        f.name: F.upper(F.col(f"`{f.name}`"))
        for f in df.schema.fields
        if isinstance(f.dataType, StringType) and f.name not in set(exclude)
    }
    return df.withColumns(cols) if cols else df
