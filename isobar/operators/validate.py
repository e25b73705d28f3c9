"""Validation of delivered export cells into typed readings.

A delivered cell (``source_file, datetime, raw, city, received_at``) is kept
when its time text names a real time and its value passes the rule of its
measure; otherwise it is rejected with the first reason that applies:

1. ``bad_datetime``: the time text is null or fails ``reading_time``.
2. ``unknown_measure``: the file's measure has no rule.
3. ``missing``: no value (null cell, or a placeholder label).
4. ``not_a_number``: a numeric measure whose text is not a finite decimal.
5. ``out_of_range``: a number outside the measure's inclusive bounds.

Every row gets exactly one outcome, so kept plus rejected rows account for the
whole input.  Nothing is repaired: a bad cell is dropped, never guessed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.parsing import (
    decimal_number,
    file_prefix_filter,
    measure_from_file,
    reading_time,
    year_prefix_filter,
)

# Inclusive bounds of the numeric measures: humidity in percent, temperature
# in kelvin, pressure in hPa.
MEASURE_BOUNDS: Mapping[str, tuple[float, float]] = {
    "humidity": (0.0, 100.0),
    "temperature": (170.0, 345.0),
    "pressure": (850.0, 1100.0),
}

# The measure whose cells are weather labels rather than numbers.
LABEL_MEASURE = "weather_description"

# Label cells that mean "no value": the text null and two single quotes.
MISSING_LABELS: tuple[str, ...] = ("null", "''")

NUMERIC_MEASURES: tuple[str, ...] = ("humidity", "pressure", "temperature")
ALL_MEASURES: tuple[str, ...] = (*NUMERIC_MEASURES, LABEL_MEASURE)

REASONS: tuple[str, ...] = (
    "bad_datetime",
    "unknown_measure",
    "missing",
    "not_a_number",
    "out_of_range",
)

CLEAN_COLUMNS = ["measure", "ts", "city", "value", "weather"]


def classify_cells(
    raw: DataFrame,
    bounds: Mapping[str, tuple[float, float]] = MEASURE_BOUNDS,
    label_measure: str = LABEL_MEASURE,
    missing_labels: Sequence[str] = MISSING_LABELS,
) -> DataFrame:
    """Add ``measure, ts, value, weather`` and ``reason`` (null when kept)."""
    measure = F.col("measure")
    text = F.col("raw")
    numeric = measure.isin(*bounds) if bounds else F.lit(False)
    is_label = measure == F.lit(label_measure)

    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for m, (a, b) in bounds.items():
        lo = F.when(measure == m, F.lit(float(a))).otherwise(lo)
        hi = F.when(measure == m, F.lit(float(b))).otherwise(hi)

    # The parsed fields are produced by a one-row generator.  Later filters on
    # them (``reason IS NULL``, year or month tests) cannot be pushed below a
    # generator, so each text is parsed once per row instead of being
    # re-inlined into every predicate that mentions it.
    measure_expr = measure_from_file(F.col("source_file"))
    numeric_expr = measure_expr.isin(*bounds) if bounds else F.lit(False)
    parsed = F.inline(
        F.array(
            F.struct(
                measure_expr.alias("measure"),
                reading_time(F.col("datetime")).alias("ts"),
                F.when(numeric_expr, decimal_number(text)).alias("_number"),
            )
        )
    )
    typed = raw.select(*raw.columns, parsed)

    number = F.col("_number")
    reason = (
        F.when(F.col("ts").isNull(), F.lit("bad_datetime"))
        .when(~(numeric | is_label), F.lit("unknown_measure"))
        .when(text.isNull() | (is_label & text.isin(*missing_labels)), F.lit("missing"))
        .when(numeric & number.isNull(), F.lit("not_a_number"))
        .when(numeric & ~number.between(lo, hi), F.lit("out_of_range"))
    )
    return typed.withColumns(
        {
            "value": number,
            "weather": F.when(is_label, text),
            "reason": reason,
        }
    ).drop("_number")


def _restrict(raw: DataFrame, measures: Sequence[str] | None, years: Sequence[int] | None) -> DataFrame:
    if measures is not None:
        raw = raw.where(file_prefix_filter(F.col("source_file"), list(measures)))
    if years is not None:
        raw = raw.where(year_prefix_filter(F.col("datetime"), list(years)))
    return raw


def clean_readings(
    raw: DataFrame,
    measures: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    with_received: bool = False,
) -> DataFrame:
    """Kept cells as typed readings: ``measure, ts, city, value, weather``.

    ``measures`` and ``years`` narrow the result and are also turned into
    filters the Parquet scan can apply, so a query over one measure and two
    years reads only those row groups.  Repeated cells stay repeated.
    """
    kept = classify_cells(_restrict(raw, measures, years)).where(F.col("reason").isNull())
    if measures is not None:
        kept = kept.where(F.col("measure").isin(*measures))
    if years is not None:
        kept = kept.where(F.year("ts").isin(*years))
    cols = CLEAN_COLUMNS + (["received_at"] if with_received else [])
    return kept.select(*cols)


def rejected_cells(raw: DataFrame) -> DataFrame:
    """Rejected cells with their five delivered columns and ``reason``."""
    return (
        classify_cells(raw)
        .where(F.col("reason").isNotNull())
        .select("source_file", "datetime", "raw", "city", "received_at", "reason")
    )


def validation_outcomes(raw: DataFrame) -> DataFrame:
    """Rows per export file and outcome (``kept`` or the rejection reason)."""
    return (
        classify_cells(raw)
        .groupBy("source_file", "measure", F.coalesce("reason", F.lit("kept")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def reading_times(raw: DataFrame) -> DataFrame:
    """Each distinct non-null time text with the time it names, or null."""
    return (
        raw.select("datetime")
        .where(F.col("datetime").isNotNull())
        .distinct()
        .select("datetime", reading_time(F.col("datetime")).alias("ts"))
    )
