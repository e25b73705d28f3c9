"""Parsing of the text fields readings arrive with.

All rules are plain Spark expressions, so they stay inside whole-stage
code generation and tolerate ANSI mode (``try_`` variants, no exceptions).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text accepted as a reading time: the whole text is
# year-month-day hour:minute:second, a 4-digit year and 1- or 2-digit fields.
READING_TIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"

# A finite decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# White space trimmed from both ends of a value: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def reading_time(text: Column) -> Column:
    """The timestamp (without zone) a reading's time text names, else null.

    Unpadded fields are accepted; ISO ``T`` forms, day-first dates, trailing
    text and impossible calendar times (Feb 30, hour 24, second 60) give null.
    The pattern test fixes the shape and the cast rejects impossible times
    without raising.  The value is read as wall-clock time, so the session time
    zone never shifts it.
    """
    return F.when(text.rlike(READING_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def trimmed(text: Column) -> Column:
    """Text without surrounding white space."""
    return F.trim(text, F.lit(WHITE_SPACE))


def decimal_number(text: Column) -> Column:
    """The finite double a text spells after trimming, else null.

    Rejects ``NaN``, infinities, units (``281.5K``), decimal commas and
    anything Spark's lenient cast would accept beyond plain decimals.
    """
    clean = trimmed(text)
    number = F.when(clean.rlike(DECIMAL_PATTERN), clean.try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def measure_from_file(source_file: Column) -> Column:
    """The export's measure: its file name without the last extension."""
    return F.regexp_replace(source_file, r"\.[^.]*$", "")


def file_prefix_filter(source_file: Column, measures: list[str]) -> Column:
    """A scan-level filter that keeps only exports of the given measures.

    ``measure_from_file`` is not visible to Parquet, but a measure ``m`` can
    only come from a file named ``m`` or ``m.<ext>``, which is a prefix test
    the scan can push down.
    """
    cond = None
    for m in measures:
        c = source_file.startswith(m + ".") | (source_file == m)
        cond = c if cond is None else (cond | c)
    return cond


def year_prefix_filter(datetime_text: Column, years: list[int]) -> Column:
    """A scan-level filter on the year of accepted reading times.

    Accepted texts start with the 4-digit year and a dash, so this prefix test
    keeps every reading of those years and can be pushed to Parquet.
    """
    cond = None
    for y in years:
        c = datetime_text.startswith(f"{int(y):04d}-")
        cond = c if cond is None else (cond | c)
    return cond
