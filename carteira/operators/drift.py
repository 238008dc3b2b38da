"""Landing days whose payment values differ from the month before.

Each landing day leaves a small summary of its values, and days are compared by
their summaries alone: rows that landed earlier are never read again.  A summary
holds ``POINTS`` quantiles, so the shares it gives are right within 1 in 400.
"""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.operators.events import batch_day
from carteira.streaming.state import VersionedTable

MEASURES = ("product_amount", "transaction_fee", "cashback", "loyalty_points")
POINTS = 401
DRIFT = "landing_date date, column_name string, rows bigint, history_rows bigint, distance double, drifted boolean"
_EPOCH = dt.date(1970, 1, 1)


def daily_summaries(raw: DataFrame) -> DataFrame:
    """(landing_date, column_name, rows, nulls, points) for each UTC day on which records landed."""
    steps = F.array(*[F.lit(step / (POINTS - 1)) for step in range(POINTS)])
    summaries = [
        F.struct(F.lit(name).alias("column_name"), F.count_if(F.col(name).isNull()).alias("nulls"), F.percentile_approx(F.col(name).cast("double"), steps, 10_000).alias("points"))
        for name in MEASURES
    ]
    days = raw.groupBy(batch_day("received_at").alias("landing_date")).agg(F.count(F.lit(1)).alias("rows"), F.array(*summaries).alias("_columns"))
    return days.select("landing_date", "rows", F.explode("_columns").alias("_column")).select("landing_date", "_column.column_name", "rows", "_column.nulls", "_column.points")


def largest_distance(day: tuple, history: list[tuple]) -> float:
    """Largest difference, over all numbers, between the shares of values up to it; NULL counts below every number.

    A day is (rows, nulls, points).
    """
    values, weights = [], []
    for sign, days in ((1, [day]), (-1, history)):
        total = sum(rows for rows, _, _ in days)
        for rows, nulls, points in days:
            if nulls:
                values.append([-math.inf])
                weights.append([sign * nulls / total])
            if points is not None and len(points):
                values.append(points)
                weights.append(np.full(len(points), sign * (rows - nulls) / total / len(points)))
    values, weights = np.concatenate(values), np.concatenate(weights)
    order = np.argsort(values, kind="stable")
    last = np.append(values[order][1:] != values[order][:-1], True)
    return float(np.abs(np.cumsum(weights[order])[last]).max())


def judge_days(summaries: DataFrame, history_days: int = 30, min_shift: float = 0.05) -> DataFrame:
    """Compare each summarised day with the ``history_days`` days before it, column by column.

    ``drifted`` allows for chance: few rows differ more by themselves.
    """

    def judge(column: pd.DataFrame) -> pd.DataFrame:
        column = column.sort_values("landing_date")
        dates = column["landing_date"].tolist()
        days = list(zip(column["rows"], column["nulls"], column["points"], strict=True))
        judged = []
        for at, date in enumerate(dates):
            history = days[bisect_left(dates, date - dt.timedelta(days=history_days)) : at]
            if history:
                rows, earlier = int(days[at][0]), int(sum(rows for rows, _, _ in history))
                distance = largest_distance(days[at], history)
                judged.append((date, column["column_name"].iloc[0], rows, earlier, distance, distance > min_shift + 1.95 * math.sqrt(1 / rows + 1 / earlier)))
        return pd.DataFrame(judged, columns=["landing_date", "column_name", "rows", "history_rows", "distance", "drifted"])

    return summaries.groupBy("column_name").applyInPandas(judge, DRIFT)


def landing_drift(spark: SparkSession, raw: DataFrame, state_dir: str, history_days: int = 30, min_shift: float = 0.05) -> DataFrame:
    """Summarise the days that landed since the last run, and judge all days by the stored summaries.

    The newest day is taken as complete: run this after a day has ended.  A day
    needs rows in the ``history_days`` days before it to be judged.  A repeated
    run adds nothing.  Without any rows there is no result.
    """
    table = VersionedTable(spark, state_dir)
    version, done = table.last_commit()
    if version:
        raw = raw.where(F.col("received_at") >= F.lit(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=done + 1)))
    newest = raw.agg(F.max(batch_day("received_at"))).first()[0]
    if newest is not None:
        table.append(daily_summaries(raw), (newest - _EPOCH).days, lambda summaries: summaries)
    stored = table.current()
    return spark.createDataFrame([], DRIFT) if stored is None else judge_days(stored, history_days, min_shift)
