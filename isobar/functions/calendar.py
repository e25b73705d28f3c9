"""Calendar parts and local-time arithmetic on reading timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_parts(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``year``, ``month`` (1-12), ``day`` (of month) and ``hour`` (0-23)."""
    c = F.col(ts)
    return df.withColumns(
        {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c), "hour": F.hour(c)}
    )


def local_hour(hour: Column, utc_offset: Column) -> Column:
    """Hour of day at the zone: UTC hour plus offset, wrapped into 0-23."""
    return F.pmod(hour + utc_offset, F.lit(24))


def local_hour_as_written(hour: Column, utc_offset: Column) -> Column:
    """The literal preset's shift: offset subtracted, remainder keeps the sign.

    ``(hour - offset) % 24`` can be negative, e.g. -9 for hour 0 at +9.
    """
    return (hour - utc_offset) % F.lit(24)


def season_bucket(month: Column, cold_months: tuple[int, ...], warm_months: tuple[int, ...]) -> Column:
    """0 for a cold-season month, 1 for a warm-season month, else null."""
    return F.when(month.isin(*cold_months), F.lit(0)).when(month.isin(*warm_months), F.lit(1))


def local_time(ts: Column, utc_offset: Column) -> Column:
    """Wall-clock time at the zone, for whole-hour offsets."""
    return ts + F.make_dt_interval(hours=utc_offset)


def hours_in_month(year: Column, month: Column) -> Column:
    """Number of hours in a calendar month."""
    first = F.make_date(year, month, F.lit(1))
    return (F.dayofmonth(F.last_day(first)) * 24).cast("long")


def hour_start(ts: str) -> Column:
    """A wall-clock time cut to the hour, without passing through a time zone."""
    return F.col(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.extract(F.lit("SECOND"), F.col(ts)))
