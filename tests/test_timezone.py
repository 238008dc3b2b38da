"""Date and lateness rules give the same answer in any session time zone."""

from __future__ import annotations

from wallet_helpers import assert_same_rows, data_dir

from carteira.plans import jobs


def _rows_in_zone(spark, zone, job):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = job(spark, data_dir("odd"))
        return [tuple(r) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_lateness_and_dates_do_not_follow_the_session_zone(spark):
    for job in (jobs.late_arrivals, jobs.pending_aging, jobs.kpi_by_month, jobs.executive_summary):
        assert_same_rows(_rows_in_zone(spark, "America/Sao_Paulo", job), _rows_in_zone(spark, "UTC", job))
