"""Declarative data-quality checks with a pass/fail gate.

A suite is a list of checks per table.  All row-level checks of one table are
evaluated in a single fused aggregate (one scan); each uniqueness check adds
one grouping on its column.  Each check yields one result row:

    (table_name, check, column_name, element_count, unexpected_count, success, error)

NULL handling: ``in_set``, ``between`` and ``unique`` skip NULLs; ``unique``
counts every row of a repeated value; ``pair_greater_or_equal`` skips rows
where either side is NULL.  success means zero unexpected rows, so an empty
table passes.  A table that cannot be read or checked yields one error row and
the other tables are still checked.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from carteira.operators.layers import LAYER_VIEWS_SQL

RESULT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("check", StringType()),
        StructField("column_name", StringType()),
        StructField("element_count", LongType()),
        StructField("unexpected_count", LongType()),
        StructField("success", BooleanType()),
        StructField("error", StringType()),
    ]
)

AGE_BANDS = ["MENOR_18", "18-25", "26-35", "36-45", "46-60", "60+"]
GENDERS = ["MASCULINO", "FEMININO", "OUTRO"]
UF_CODES = [
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
]
OCCUPATIONS = ["APOSENTADO", "DESEMPREGADO", "AUTÔNOMO", "ESTUDANTE", "EMPREGADO"]
INCOME_RANGES = ["ALTA", "BAIXA", "MÉDIA"]
RAW_STATUSES = ["paid", "failed", "pending"]
SILVER_STATUSES = ["PAID", "FAILED", "PENDING"]

# Accepted silver values per cleaned user column.
ACCEPTED_USER_VALUES = {
    "faixa_etaria": AGE_BANDS,
    "gender": GENDERS,
    "state": UF_CODES,
    "occupation": OCCUPATIONS,
    "income_range": INCOME_RANGES,
}


@dataclass(frozen=True)
class Check:
    """One expectation on a column (or a pair of columns)."""

    check: str
    column: str
    values: tuple = field(default=())
    lo: object = None
    hi: object = None
    other: str | None = None
    or_equal: bool = True
    if_present: bool = False

    @property
    def column_name(self) -> str:
        return f"{self.column},{self.other}" if self.other else self.column

    def columns(self) -> list[str]:
        return [self.column] + ([self.other] if self.other else [])

    def unexpected(self) -> Column:
        """Predicate that is true exactly on an unexpected row."""
        c = F.col(f"`{self.column}`")
        if self.check == "not_null":
            return c.isNull()
        if self.check == "in_set":
            return c.isNotNull() & ~c.isin(*self.values)
        if self.check == "between":
            cond = F.lit(False)
            if self.lo is not None:
                cond = cond | (c < F.lit(self.lo))
            if self.hi is not None:
                cond = cond | (c > F.lit(self.hi))
            return c.isNotNull() & cond
        if self.check in ("pair_greater_or_equal", "pair_greater"):
            o = F.col(f"`{self.other}`")
            return (c < o) if self.or_equal else (c <= o)
        raise ValueError(f"unknown row check {self.check}")


def check_not_null(col: str, if_present: bool = False) -> Check:
    return Check("not_null", col, if_present=if_present)


def check_unique(col: str) -> Check:
    return Check("unique", col)


def check_in_set(col: str, values, if_present: bool = False) -> Check:
    return Check("in_set", col, values=tuple(values), if_present=if_present)


def check_between(col: str, lo=None, hi=None) -> Check:
    return Check("between", col, lo=lo, hi=hi)


def check_pair_greater(a: str, b: str, or_equal: bool = True) -> Check:
    return Check("pair_greater_or_equal" if or_equal else "pair_greater", a, other=b, or_equal=or_equal)


def check_if_present(check: Check) -> Check:
    """The same check, applied only when its column(s) exist."""
    return replace(check, if_present=True)


def evaluate_checks(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """Result rows of a table's checks (lazy).

    Row checks are fused into one aggregate and unpivoted with ``inline``;
    each unique check is one grouping whose row counts also give the table's
    element count.  Checks marked ``if_present`` are skipped when their
    column is absent.
    """
    active = [c for c in checks if not c.if_present or all(x in df.columns for x in c.columns())]
    row_checks = [c for c in active if c.check != "unique"]
    parts: list[DataFrame] = []
    if row_checks or not active:
        aggs = [F.count(F.lit(1)).alias("_n")] + [
            F.count_if(c.unexpected()).alias(f"_u{i}") for i, c in enumerate(row_checks)
        ]
        fused = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(active.index(c)).alias("_pos"),
                F.lit(c.check).alias("check"),
                F.lit(c.column_name).alias("column_name"),
                F.col(f"_u{i}").alias("unexpected_count"),
            )
            for i, c in enumerate(row_checks)
        ]
        if entries:
            parts.append(fused.select(F.col("_n").alias("element_count"), F.inline(F.array(*entries))))
    for c in active:
        if c.check != "unique":
            continue
        col = F.col(f"`{c.column}`")
        counts = df.groupBy(col.alias("_v")).agg(F.count(F.lit(1)).alias("_k"))
        parts.append(
            counts.agg(
                F.coalesce(F.sum("_k"), F.lit(0)).alias("element_count"),
                F.coalesce(F.sum(F.when(F.col("_v").isNotNull() & (F.col("_k") > 1), F.col("_k"))), F.lit(0)).alias(
                    "unexpected_count"
                ),
            ).select(
                "element_count",
                F.lit(active.index(c)).alias("_pos"),
                F.lit("unique").alias("check"),
                F.lit(c.column_name).alias("column_name"),
                "unexpected_count",
            )
        )
    if not parts:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(table_name).alias("table_name"),
        "check",
        "column_name",
        F.col("element_count").cast("bigint").alias("element_count"),
        F.col("unexpected_count").cast("bigint").alias("unexpected_count"),
        (F.col("unexpected_count") == 0).alias("success"),
        F.lit(None).cast("string").alias("error"),
        "_pos",
    )


def _error_row(table_name: str, exc: BaseException) -> tuple:
    msg = str(exc).strip() or exc.__class__.__name__
    return (table_name, None, None, None, None, False, msg)


def _evaluate_isolated(table_name: str, source, checks: list[Check]) -> list[tuple]:
    try:
        df = source() if callable(source) else source
        got = evaluate_checks(df, table_name, checks).orderBy("_pos").drop("_pos").collect()
        return [tuple(r) for r in got]
    except (PySparkException, Py4JJavaError, ValueError, OSError) as exc:
        return [_error_row(table_name, exc)]


def run_suites(
    spark: SparkSession,
    suites: list[tuple[str, Callable[[], DataFrame] | DataFrame, list[Check]]],
) -> DataFrame:
    """Evaluate each table's checks in isolation and return all result rows.

    Each table's few result rows are computed inside its own ``try``, so a
    table that cannot be read, or fails at run time, becomes one error row.
    The tables are independent Spark jobs and are submitted concurrently;
    rows come back in suite order.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(suites))) as pool:
        parts = list(pool.map(lambda suite: _evaluate_isolated(*suite), suites))
    return spark.createDataFrame([row for part in parts for row in part], RESULT_SCHEMA)


quality_isolated = run_suites


def bronze_suite() -> dict[str, list[Check]]:
    """Bronze checks: ten in total (status only when the column exists)."""
    return {
        "bronze.users": [
            check_not_null("id_usuario"),
            check_unique("id_usuario"),
            check_not_null("email"),
            check_not_null("nome"),
        ],
        "bronze.transactions": [
            check_not_null("transaction_id"),
            check_unique("transaction_id"),
            check_not_null("user_id"),
            check_not_null("product_amount"),
            check_not_null("transaction_date"),
            check_if_present(check_in_set("status", RAW_STATUSES)),
        ],
    }


def silver_suite() -> dict[str, list[Check]]:
    """Silver checks: 15 on users and 6 on transactions."""
    return {
        "silver.users": [
            check_not_null("user_id"),
            check_unique("user_id"),
            check_not_null("email"),
            check_not_null("phone"),
            check_not_null("name"),
            check_not_null("faixa_etaria"),
            check_in_set("faixa_etaria", AGE_BANDS),
            check_not_null("gender"),
            check_in_set("gender", GENDERS),
            check_not_null("state"),
            check_in_set("state", UF_CODES),
            check_not_null("occupation"),
            check_in_set("occupation", OCCUPATIONS),
            check_not_null("income_range"),
            check_in_set("income_range", INCOME_RANGES),
        ],
        "silver.transactions": [
            check_not_null("transaction_id"),
            check_unique("transaction_id"),
            check_not_null("user_id"),
            check_not_null("product_amount"),
            check_not_null("transaction_date"),
            check_if_present(check_in_set("status", SILVER_STATUSES)),
        ],
    }


def gold_suite() -> dict[str, list[Check]]:
    """Gold checks: 20 on the dimension and 9 on the fact."""
    return {
        "gold.dim_users": [
            check_not_null("user_id"),
            check_unique("user_id"),
            check_not_null("email"),
            check_not_null("activation_date"),
            check_not_null("_gold_processing_timestamp"),
            check_not_null("tpv_lifetime"),
            check_not_null("total_cashback"),
            check_not_null("total_loyalty_points"),
            check_not_null("ticket_medio"),
            check_not_null("total_transactions"),
            check_not_null("first_transaction_date"),
            check_not_null("last_transaction_date"),
            check_between("tpv_lifetime", lo=0),
            check_between("total_cashback", lo=0),
            check_between("total_loyalty_points", lo=0),
            check_between("ticket_medio", lo=0),
            check_between("total_transactions", lo=0),
            check_not_null("faixa_etaria"),
            check_in_set("faixa_etaria", AGE_BANDS),
            check_pair_greater("last_transaction_date", "first_transaction_date"),
        ],
        "gold.fact_transactions": [
            check_not_null("transaction_id"),
            check_unique("transaction_id"),
            check_not_null("user_id"),
            check_not_null("product_amount"),
            check_not_null("transaction_date"),
            check_not_null("net_revenue"),
            check_not_null("_gold_processing_timestamp"),
            check_between("cashback_fee_ratio", lo=0, hi=1),
            check_between("cashback_tpv_ratio", lo=0, hi=1),
        ],
    }


def _suite_run(spark, suite: dict[str, list[Check]], sources: dict) -> DataFrame:
    return run_suites(spark, [(name, sources[name], checks) for name, checks in suite.items()])


def quality_bronze(spark: SparkSession, users, transactions) -> DataFrame:
    """Bronze suite over bronze users and transactions (DataFrames or loaders)."""
    return _suite_run(spark, bronze_suite(), {"bronze.users": users, "bronze.transactions": transactions})


def quality_silver(spark: SparkSession, users, transactions) -> DataFrame:
    """Silver suite over silver users and transactions."""
    return _suite_run(spark, silver_suite(), {"silver.users": users, "silver.transactions": transactions})


def quality_gold(spark: SparkSession, dim, fact) -> DataFrame:
    """Gold suite over the user dimension and the transaction fact."""
    return _suite_run(spark, gold_suite(), {"gold.dim_users": dim, "gold.fact_transactions": fact})


def quality_summary(results: DataFrame) -> DataFrame:
    """Totals, success rate and the gate verdict of a set of check results.

    Error rows are not checks; any failed check or errored table fails the gate.
    """
    is_check = F.col("error").isNull()
    agg = results.agg(
        F.count_if(is_check).alias("total_checks"),
        F.count_if(is_check & F.col("success")).alias("passed"),
        F.count_if(is_check & ~F.col("success")).alias("failed"),
        F.count_if(~is_check).alias("errored_tables"),
    )
    rate = F.when(
        F.col("total_checks") > 0,
        F.round(F.col("passed").cast("decimal(20,0)") * 100 / F.col("total_checks").cast("decimal(20,0)"), 1),
    ).cast("double")
    return agg.select(
        F.col("total_checks").cast("bigint").alias("total_checks"),
        F.col("passed").cast("bigint").alias("passed"),
        F.col("failed").cast("bigint").alias("failed"),
        F.col("errored_tables").cast("bigint").alias("errored_tables"),
        rate.alias("success_rate"),
        ((F.col("failed") == 0) & (F.col("errored_tables") == 0)).alias("gate_passed"),
    )


class QualityGateFailed(RuntimeError):
    """Raised after reporting when the gate verdict is a failure."""


def enforce_gate(summary: DataFrame) -> None:
    """Fail the job (raise) when the gate did not pass."""
    row = summary.first()
    if row is None or not row["gate_passed"]:
        raise QualityGateFailed(
            f"data quality gate failed: {row['failed'] if row else '?'} failed checks, "
            f"{row['errored_tables'] if row else '?'} errored tables"
        )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the suites, generated from the check lists above
# over the views of the layer chain; used by tests to check the counting.
# ---------------------------------------------------------------------------


_SQL_VIEWS = {
    "bronze.users": "raw_users",
    "bronze.transactions": "raw_transactions",
    "silver.users": "silver_users",
    "silver.transactions": "silver_transactions",
    "gold.dim_users": "dim",
    "gold.fact_transactions": "fact",
}


def _sql_literal(v) -> str:
    return "'" + str(v).replace("'", "''") + "'"


def _check_sql(table: str, c: Check) -> str:
    view = _SQL_VIEWS[table]
    col = c.column
    if c.check == "unique":
        unexpected = (
            f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {view} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING count(*) > 1))"
        )
    else:
        if c.check == "not_null":
            cond = f"{col} IS NULL"
        elif c.check == "in_set":
            cond = f"{col} IS NOT NULL AND {col} NOT IN ({', '.join(_sql_literal(v) for v in c.values)})"
        elif c.check == "between":
            parts = ([f"{col} < {c.lo}"] if c.lo is not None else []) + ([f"{col} > {c.hi}"] if c.hi is not None else [])
            cond = f"{col} IS NOT NULL AND ({' OR '.join(parts)})"
        else:
            cond = f"{col} {'<' if c.or_equal else '<='} {c.other}"
        unexpected = f"(SELECT count(*) FILTER (WHERE {cond}) FROM {view})"
    return (
        f"SELECT {_sql_literal(table)} AS table_name, {_sql_literal(c.check)} AS \"check\", "
        f"{_sql_literal(c.column_name)} AS column_name, (SELECT count(*) FROM {view}) AS element_count, "
        f"CAST({unexpected} AS BIGINT) AS unexpected_count, CAST({unexpected} AS BIGINT) = 0 AS success, "
        "CAST(NULL AS VARCHAR) AS error"
    )


def _suite_sql(*suites: dict[str, list[Check]]) -> str:
    selects = [_check_sql(t, c) for suite in suites for t, checks in suite.items() for c in checks]
    return LAYER_VIEWS_SQL + "\nUNION ALL\n".join(selects)


QUALITY_BRONZE_SQL = _suite_sql(bronze_suite())
QUALITY_SILVER_SQL = _suite_sql(silver_suite())
QUALITY_GOLD_SQL = _suite_sql(gold_suite())
FULL_REFRESH_CHECKS_SQL = _suite_sql(silver_suite(), gold_suite())
QUALITY_GATE_SQL = f"""
SELECT count(*) FILTER (WHERE error IS NULL) AS total_checks,
  count(*) FILTER (WHERE error IS NULL AND success) AS passed,
  count(*) FILTER (WHERE error IS NULL AND NOT success) AS failed,
  count(*) FILTER (WHERE error IS NOT NULL) AS errored_tables,
  round(100.0 * (count(*) FILTER (WHERE error IS NULL AND success)) / nullif(count(*) FILTER (WHERE error IS NULL), 0), 1)
    AS success_rate,
  (count(*) FILTER (WHERE error IS NULL AND NOT success)) = 0 AND (count(*) FILTER (WHERE error IS NOT NULL)) = 0
    AS gate_passed
FROM ({FULL_REFRESH_CHECKS_SQL})"""
