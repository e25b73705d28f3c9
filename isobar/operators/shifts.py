"""Finds the date on which the level of a daily series changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Squares this small, in kelvin, are what rounding leaves of a series without any variation.
ROUNDING = 1e-18


def level_shifts(daily: DataFrame, least_days: int = 30) -> DataFrame:
    """``city, shift_date, shift, explained``: the step that best explains each city's ``daily`` values.

    ``daily`` has ``city, date, value`` with one row per city and date.  The series is fitted by a level for each
    calendar month and one step; ``explained`` is the share of the squared error of the levels alone that the
    step removes.  At least ``least_days`` dates lie before the step and as many from it on.  Cities without
    such a date, or without any error to explain, have no row.

    Once the monthly means are taken out, the error that a step removes follows from two running sums over the
    later dates: that of the values, and how unevenly the step splits the months.  So all dates are tried in one
    sorted pass over a city's days.
    """
    month = Window.partitionBy("city", "month")
    later = Window.partitionBy("city").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    days, after = F.count("*").over(month), F.row_number().over(month.orderBy(F.desc("date")))
    left = (
        daily.where("value is not null")
        .withColumn("month", F.month("date"))
        .select("city", "date", (F.col("value") - F.avg("value").over(month)).alias("left"), ((days - 2 * after + 1) / days).alias("gain"))
    )
    sums = left.select(
        "city",
        "date",
        F.sum("left").over(later).alias("moved"),
        F.sum("gain").over(later).alias("split"),
        F.count("*").over(later).alias("since"),
        F.count("*").over(Window.partitionBy("city")).alias("days"),
        F.sum(F.col("left") * F.col("left")).over(Window.partitionBy("city")).alias("error"),
    )
    # A month with dates on both sides adds at least a half to the split; without any it is zero.
    possible = (F.col("split") > 0.25) & (F.col("since") >= least_days) & (F.col("days") - F.col("since") >= least_days)
    removed = F.col("moved") * F.col("moved") / F.col("split")
    return (
        sums.where(possible & (F.col("error") > F.col("days") * ROUNDING))
        .groupBy("city")
        .agg(F.max(F.struct(removed.alias("removed"), "date", "moved", "split", "error")).alias("best"))
        .select(
            "city",
            F.col("best.date").alias("shift_date"),
            (F.col("best.moved") / F.col("best.split")).alias("shift"),
            F.least(F.col("best.removed") / F.col("best.error"), F.lit(1.0)).alias("explained"),
        )
    )
