"""Compares the shapes of daily curves that may run ahead of or behind each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def warped_distance(a: np.ndarray, b: np.ndarray, band: int) -> float:
    """The least mean difference per day when days may be matched up to ``band`` days apart, in order.

    Curves that differ in length by more than ``band`` can't be matched; their distance is infinite.
    """
    before = np.full(len(b) + 1, np.inf)
    before[0] = 0.0
    for i, value in enumerate(a):
        now = np.full(len(b) + 1, np.inf)
        for j in range(max(0, i - band), min(len(b), i + band + 1)):
            now[j + 1] = abs(value - b[j]) + min(before[j], before[j + 1], now[j])
        before = now
    return float(before[-1] / max(len(a), len(b), 1))


def filled(days: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Daily values from the first to the last day, gaps filled in a straight line, less their mean."""
    order = np.argsort(days)
    every = np.interp(np.arange(days.min(), days.max() + 1), days[order], values[order])
    return every - every.mean()


def most_alike(daily: DataFrame, band: int = 7, least_days: int = 60) -> DataFrame:
    """``city, quarter, year, like_year, distance``: the earlier year whose curve has the most similar shape.

    ``daily`` has one row per ``city, date`` with its ``mean``.  Quarters with fewer than ``least_days`` known days don't count.
    Only the shape matters: a year that was warmer throughout is as close as any.
    """
    curve = F.collect_list(F.struct(F.date_diff("date", F.trunc("date", "quarter")).alias("day"), "mean"))
    curves = (
        daily.where("mean is not null")
        .groupBy("city", F.quarter("date").alias("quarter"), F.year("date").alias("year"))
        .agg(curve.alias("curve"))
        .where(F.size("curve") >= least_days)
    )
    earlier = curves.withColumnsRenamed({"year": "like_year", "curve": "other"})
    pairs = curves.join(earlier, ["city", "quarter"]).where("like_year < year")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def shape(cells: list) -> np.ndarray:
            return filled(np.array([c["day"] for c in cells]), np.array([c["mean"] for c in cells]))

        for rows in batches:
            distance = [warped_distance(shape(a), shape(b), band) for a, b in zip(rows["curve"], rows["other"], strict=True)]
            yield rows[["city", "quarter", "year", "like_year"]].assign(distance=distance)

    found = pairs.mapInPandas(run, "city string, quarter int, year int, like_year int, distance double").where("distance < double('inf')")
    best = F.min(F.struct("distance", "like_year"))
    return found.groupBy("city", "quarter", "year").agg(best.alias("best")).select("city", "quarter", "year", "best.like_year", "best.distance")
