"""Forecasts the next day's mean temperature from the days before it.

One linear model serves all cities: it learns how the next change depends on the last one, on how
far the day lies from the averages of the past week and month, and on the season.  Its sums are
added up where the data are; only a small matrix reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weight of the assumption that a day is like the one before; it rules as long as few days are known.
CAUTION = 100.0
TERMS = ("one", "change", "week", "month", "sine", "cosine")


def day_terms(daily: DataFrame) -> DataFrame:
    """``city, date, last`` and the model's terms for each date whose day before has a mean.

    ``daily`` has one row per ``city, date`` with its ``mean``.  No term depends on the date itself or later ones.
    """
    day = F.date_diff("date", F.lit("1970-01-01").cast("date"))
    known = daily.where("mean is not null").withColumn("day", day)

    def past(first: int, last: int = 0) -> F.Column:
        return F.avg("mean").over(Window.partitionBy("city").orderBy("day").rangeBetween(-first, -last))

    season = 2 * math.pi * F.dayofyear(F.date_add("date", 1)) / 365.25
    return known.select(
        "city",
        F.date_add("date", 1).alias("date"),
        F.col("mean").alias("last"),
        F.lit(1.0).alias("one"),
        F.coalesce(F.col("mean") - past(1, 1), F.lit(0.0)).alias("change"),
        (past(6) - F.col("mean")).alias("week"),
        (past(29) - F.col("mean")).alias("month"),
        F.sin(season).alias("sine"),
        F.cos(season).alias("cosine"),
    )


def learn_changes(daily: DataFrame) -> list[float] | None:
    """The weight of each term, by penalised least squares over all of ``daily``; None without any day to learn from."""
    target = F.col("mean") - F.col("last")
    known = day_terms(daily).join(daily.where("mean is not null").select("city", "date", "mean"), ["city", "date"])
    squares = [F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a in TERMS for b in TERMS]
    sums = known.agg(*squares, *(F.sum(F.col(a) * target).alias(a) for a in TERMS)).first()
    if sums["one"] is None:
        return None if daily.where("mean is not null").isEmpty() else [0.0] * len(TERMS)
    matrix = np.array([[sums[f"{a}_{b}"] for b in TERMS] for a in TERMS])
    return np.linalg.solve(matrix + CAUTION * np.eye(len(TERMS)), np.array([sums[a] for a in TERMS])).tolist()


def forecasts(daily: DataFrame, weights: Sequence[float] | None, bounds: tuple[float, float]) -> DataFrame:
    """``city, date, forecast`` for every date whose day before has a mean, within ``bounds``; null without ``weights``."""
    if weights is None:
        value = F.lit(None).cast("double")
    else:
        change = sum((F.lit(w) * F.col(t) for t, w in zip(TERMS, weights, strict=True)), F.lit(0.0))
        value = F.greatest(F.lit(bounds[0]), F.least(F.lit(bounds[1]), F.col("last") + change))
    return day_terms(daily).select("city", "date", value.alias("forecast"))
