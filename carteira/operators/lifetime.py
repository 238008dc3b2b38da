"""The payment volume that each user will still bring."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.sources.tables import ensure_checkpoint_dir

#: Rates, not totals: a total grows with the length of the history, which differs between learning and scoring.
TRAITS = ["log_usual", "log_recent", "log_pace", "log_recency"]


def histories(fact: DataFrame, dates: dict[str, dt.date], horizon_days: int) -> DataFrame:
    """One row per user with, for each named date, a struct of its history before it and its volume after it.

    All dates share one pass over the payments, and only sums, counts and dates of
    a user are shuffled, so an account with a large share of them is no burden.
    """
    day, width = F.col("transaction_date"), dt.timedelta(days=horizon_days)

    def volume(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("product_amount"))), F.lit(0)).cast("decimal(28,2)")

    columns = [
        F.struct(
            F.min(F.when(day < at, day)).alias("first"),
            F.max(F.when(day < at, day)).alias("last"),
            F.count_if(day < at).alias("payments"),
            volume(day < at).alias("volume"),
            volume((day >= at - width) & (day < at)).alias("recent"),
            volume((day >= at) & (day < at + width)).alias("later"),
        ).alias(name)
        for name, at in dates.items()
    ]
    return fact.where(F.col("user_id").isNotNull() & day.isNotNull()).groupBy("user_id").agg(*columns)


def traits(users: DataFrame, name: str, at: dt.date, horizon_days: int) -> DataFrame:
    """What was known at a date of the users who had paid before it, and their later volume, ``later``."""
    known = users.where(f"{name}.first is not null").select("user_id", f"{name}.*")
    horizons = F.date_diff(F.lit(at), "first") / horizon_days
    usual = F.greatest(F.col("volume").cast("double"), F.lit(0.0)) / horizons
    return known.select(
        "user_id",
        "later",
        usual.alias("usual"),
        F.log1p(usual).alias("log_usual"),
        F.log1p(F.greatest(F.col("recent").cast("double"), F.lit(0.0))).alias("log_recent"),
        F.log1p(F.col("payments") / horizons).alias("log_pace"),
        F.log1p(F.date_diff(F.lit(at), "last")).alias("log_recency"),
    )


def lifetime_value(fact: DataFrame, cutoff: dt.date = dt.date(2025, 6, 1), horizon_days: int = 90) -> DataFrame:
    """Expected and actual volume of each user in the ``horizon_days`` days from ``cutoff`` on.

    A Poisson regression learns how history turns into later volume from the
    last whole horizon before ``cutoff``; its expected total equals the true one
    there, so a few heavy payers cannot shift the level of all others.  Rows dated
    from ``cutoff`` on reach ``actual_tpv`` only.  Where the time before has no
    volume to learn from, users are expected to keep their usual pace.

    One row per user with a payment before ``cutoff``.  Rows without a user or date
    are left out, null amounts count as 0 and repeated rows count.  ``actual_tpv``
    is null for all users while the horizon is not over in the data.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    learnt = cutoff - dt.timedelta(days=horizon_days)
    users = histories(fact, {"earlier": learnt, "now": cutoff}, horizon_days).checkpoint()
    past = traits(users, "earlier", learnt, horizon_days).withColumn("label", F.greatest(F.col("later").cast("double"), F.lit(0.0)))
    now = traits(users, "now", cutoff, horizon_days)
    if past.where("label > 0").isEmpty():
        expected = now.withColumn("expected", F.col("usual"))
    else:
        regression = GeneralizedLinearRegression(family="poisson", link="log", regParam=0.001, predictionCol="expected")
        expected = Pipeline(stages=[VectorAssembler(inputCols=TRAITS, outputCol="features"), regression]).fit(past).transform(now)
    last = fact.where(F.col("user_id").isNotNull()).agg(F.max("transaction_date")).first()[0]
    over = last is not None and last >= cutoff + dt.timedelta(days=horizon_days - 1)
    actual = F.col("later") if over else F.lit(None).cast("decimal(28,2)")
    return expected.select("user_id", F.round("expected", 2).alias("expected_tpv"), actual.alias("actual_tpv"))
