"""Full refresh of the six layer tables followed by the quality suites.

Each layer reads the table the previous layer wrote, so each job is a short
plan over stored data and a lost executor only redoes its own stage.  Checks
run after all writes; a failing check never blocks or undoes a write.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators import layers, quality
from carteira.sources.tables import ensure_schema, layer_database, read_table, table_name, write_layer_table

LAYER_TABLES = [
    ("bronze", "users"),
    ("bronze", "transactions"),
    ("silver", "users"),
    ("silver", "transactions"),
    ("gold", "dim_users"),
    ("gold", "fact_transactions"),
]


@dataclass
class RefreshResult:
    tables: dict[str, str]
    results: DataFrame
    summary: DataFrame


def write_layers(
    spark: SparkSession,
    raw_users: DataFrame,
    raw_transactions: DataFrame,
    namespace: str,
    as_of=None,
    at=None,
) -> dict[str, str]:
    """Write bronze, silver and gold tables in layer order; return their names.

    Each layer reads what the previous layer wrote.  The two tables of one
    layer do not depend on each other and are written as concurrent jobs.
    """
    names: dict[str, str] = {}
    for layer in ("bronze", "silver", "gold"):
        ensure_schema(spark, layer_database(namespace, layer))

    def write(layer: str, table: str, build) -> DataFrame:
        key = f"{layer}.{table}"
        names[key] = write_layer_table(spark, build(), namespace, layer, table, layers.DESCRIPTIONS[key])
        return read_table(spark, names[key])

    def both(first, second):
        with ThreadPoolExecutor(max_workers=2) as pool:
            a, b = pool.submit(write, *first), pool.submit(write, *second)
            return a.result(), b.result()

    bu, bt = both(
        ("bronze", "users", lambda: layers.bronze_users(raw_users, at)),
        ("bronze", "transactions", lambda: layers.bronze_transactions(raw_transactions, at)),
    )
    su, st = both(
        ("silver", "users", lambda: layers.silver_users(bu, as_of, at)),
        ("silver", "transactions", lambda: layers.silver_transactions(bt, at)),
    )
    both(
        ("gold", "dim_users", lambda: layers.dim_users(su, st, at)),
        ("gold", "fact_transactions", lambda: layers.fact_transactions(st, at)),
    )
    return {k: names[k] for k in (f"{layer}.{table}" for layer, table in LAYER_TABLES)}


def _loader(spark: SparkSession, name: str):
    return lambda: spark.table(name)


def run_checks(spark: SparkSession, namespace: str, include_bronze_checks: bool = False) -> DataFrame:
    """Silver then gold (and optionally bronze) check results over written tables, as they stand."""
    def t(layer, table):
        return _loader(spark, table_name(namespace, layer, table))

    parts = [
        quality.quality_silver(spark, t("silver", "users"), t("silver", "transactions")),
        quality.quality_gold(spark, t("gold", "dim_users"), t("gold", "fact_transactions")),
    ]
    if include_bronze_checks:
        parts.append(quality.quality_bronze(spark, t("bronze", "users"), t("bronze", "transactions")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh_run(
    spark: SparkSession,
    raw_users: DataFrame,
    raw_transactions: DataFrame,
    namespace: str,
    as_of=None,
    at=None,
    include_bronze_checks: bool = False,
) -> RefreshResult:
    """Rebuild all six layer tables, then check them and summarize the gate."""
    names = write_layers(spark, raw_users, raw_transactions, namespace, as_of, at)
    results = run_checks(spark, namespace, include_bronze_checks)
    return RefreshResult(names, results, quality.quality_summary(results))


def layer_row_counts(spark: SparkSession, raw_users: DataFrame, raw_transactions: DataFrame, namespace: str) -> DataFrame:
    """Row counts of the raw tables and of the six written layer tables."""
    parts = [
        raw_users.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("raw.users").alias("table_name"), "row_count"),
        raw_transactions.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("raw.transactions").alias("table_name"), "row_count"
        ),
    ]
    for layer, table in LAYER_TABLES:
        df = read_table(spark, table_name(namespace, layer, table))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(f"{layer}.{table}").alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint").alias("row_count"))


run_pipeline = full_refresh_run
