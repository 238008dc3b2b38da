"""One standard spelling for names that differ only in accents or outer blanks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carteira.operators.skew import hashed_slice, spread_lookup

NAME_COLUMNS = ["product_category", "payment_method", "merchant_name"]


def plain(name: str) -> str:
    """A name without accents."""
    return "".join(letter for letter in unicodedata.normalize("NFD", name) if unicodedata.category(letter) != "Mn")


@F.pandas_udf(StringType())
def without_accents(names: pd.Series) -> pd.Series:
    return names.map(plain, na_action="ignore")


def standard_names(silver: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, value, standard_name, rows) for each distinct value of the name columns.

    The standard name is the spelling that most rows have once outer spaces are
    removed; of equally frequent ones the last in byte order.  Accents are
    removed from distinct values only, never row by row.
    """
    values = silver.select(*(columns or NAME_COLUMNS)).unpivot([], columns or NAME_COLUMNS, "column_name", "value")
    counted = values.where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    named = counted.withColumns({"_name": F.trim(without_accents("value")), "_spelling": F.trim("value")})
    spellings = named.groupBy("column_name", "_name", "_spelling").agg(F.sum("rows").alias("_rows"))
    standard = spellings.groupBy("column_name", "_name").agg(F.max(F.struct("_rows", "_spelling"))["_spelling"].alias("standard_name"))
    return named.join(standard, ["column_name", "_name"]).select("column_name", "value", "standard_name", "rows")


def with_standard_names(silver: DataFrame, names: DataFrame, columns: list[str] | None = None, broadcast_names: int = 200_000) -> DataFrame:
    """``silver`` with the standard names in place of the spellings; NULL stays NULL.

    A column with up to ``broadcast_names`` spellings is looked up where its rows
    lie; only for one with more are the rows shuffled.
    """
    renamed = silver
    spread = hashed_slice(silver, "transaction_id", "user_id")
    spellings = {row["column_name"]: row["count"] for row in names.groupBy("column_name").count().collect()}
    for column in columns or NAME_COLUMNS:
        table = names.where(F.col("column_name") == column).select(F.col("value").alias(column), F.col("standard_name").alias("_standard"))
        if spellings.get(column, 0) <= broadcast_names:
            renamed = renamed.join(F.broadcast(table), column, "left")
        else:
            renamed = spread_lookup(renamed, table, [column], spread, narrow=silver)
        renamed = renamed.withColumn(column, F.col("_standard")).drop("_standard")
    return renamed.select(*silver.columns)


STANDARDIZE_NAMES_SQL = """
WITH v AS (
  SELECT 'product_category' AS column_name, upper(product_category) AS value FROM raw_transactions
  UNION ALL SELECT 'payment_method', upper(payment_method) FROM raw_transactions
  UNION ALL SELECT 'merchant_name', upper(merchant_name) FROM raw_transactions),
c AS (SELECT column_name, value, trim(strip_accents(value), ' ') AS k, trim(value, ' ') AS spelling, count(*) AS n
      FROM v WHERE value IS NOT NULL GROUP BY ALL),
s AS (SELECT column_name, k, spelling, row_number() OVER (PARTITION BY column_name, k ORDER BY sum(n) DESC, spelling DESC) AS place
      FROM c GROUP BY column_name, k, spelling)
SELECT c.column_name, c.value, s.spelling AS standard_name, c.n AS rows
FROM c JOIN s ON c.column_name = s.column_name AND c.k = s.k AND s.place = 1"""
