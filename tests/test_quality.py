"""Quality suites: counting rules, optional checks, error isolation, the gate."""

from __future__ import annotations

from pyspark.sql import functions as F

from carteira.operators import quality


def test_counts_follow_null_and_uniqueness_rules(spark):
    df = spark.createDataFrame([("a", "paid"), ("a", "PAID"), ("b", None), (None, "x"), ("c", "failed")], "id string, status string")
    checks = [
        quality.check_not_null("id"),
        quality.check_unique("id"),
        quality.check_in_set("status", ["paid", "failed", "pending"]),
    ]
    rows = quality.run_suites(spark, [("t", df, checks)]).collect()
    got = {(r["check"], r["column_name"]): (r["element_count"], r["unexpected_count"], r["success"]) for r in rows}
    assert got[("not_null", "id")] == (5, 1, False)
    assert got[("unique", "id")] == (5, 2, False)
    assert got[("in_set", "status")] == (5, 2, False)


def test_between_and_pair_skip_nulls(spark):
    df = spark.createDataFrame([(1.5, 2, 1), (-1.0, 1, 2), (None, None, 3), (0.5, 5, None)], "r double, a int, b int")
    checks = [quality.check_between("r", 0, 1), quality.check_pair_greater("a", "b")]
    rows = {r["check"]: r for r in quality.run_suites(spark, [("t", df, checks)]).collect()}
    assert rows["between"]["unexpected_count"] == 2
    assert rows["pair_greater_or_equal"]["unexpected_count"] == 1
    assert rows["pair_greater_or_equal"]["column_name"] == "a,b"


def test_empty_table_passes_and_optional_check_is_skipped(spark):
    empty = spark.createDataFrame([], "transaction_id string, user_id string, product_amount decimal(18,2), transaction_date date")
    rows = quality.quality_bronze(spark, empty.selectExpr("transaction_id AS id_usuario", "user_id AS email", "user_id AS nome"), empty).collect()
    assert len(rows) == 4 + 5
    assert all(r["success"] and r["element_count"] == 0 for r in rows)


def test_unreadable_table_becomes_one_error_row(spark):
    good = spark.createDataFrame([("a", "x", "n")], "id_usuario string, email string, nome string")

    def missing():
        return spark.table("no_such_db.no_such_table")

    rows = quality.quality_bronze(spark, good, missing).collect()
    errors = [r for r in rows if r["error"] is not None]
    assert len(errors) == 1 and errors[0]["table_name"] == "bronze.transactions"
    assert errors[0]["check"] is None and errors[0]["success"] is False
    assert len([r for r in rows if r["table_name"] == "bronze.users"]) == 4


def test_gate_summary(spark):
    results = spark.createDataFrame(
        [("t", "not_null", "a", 3, 0, True, None), ("t", "unique", "a", 3, 2, False, None), ("u", None, None, None, None, False, "boom")],
        quality.RESULT_SCHEMA,
    )
    s = quality.quality_summary(results).first()
    assert (s["total_checks"], s["passed"], s["failed"], s["errored_tables"]) == (2, 1, 1, 1)
    assert s["success_rate"] == 50.0 and s["gate_passed"] is False
    none = quality.quality_summary(results.where(F.lit(False))).first()
    assert none["success_rate"] is None and none["gate_passed"] is True


def test_success_rate_rounds_half_up(spark):
    rows = [("t", "c", str(i), 1, 0 if i < 2 else 1, i < 2, None) for i in range(3)] + [("t", "c", "x", 1, 1, False, None)] * 5
    s = quality.quality_summary(spark.createDataFrame(rows, quality.RESULT_SCHEMA)).first()
    assert s["success_rate"] == 25.0
    rows = [("t", "c", str(i), 1, 0, True, None) for i in range(1)] + [("t", "c", "y", 1, 1, False, None)] * 7
    assert quality.quality_summary(spark.createDataFrame(rows, quality.RESULT_SCHEMA)).first()["success_rate"] == 12.5
