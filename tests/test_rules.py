"""Hand-built cases for the validation, calendar, geometry and ranking rules.

Every input row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions.calendar import local_hour, local_hour_as_written
from isobar.functions.geometry import ring_contains
from isobar.functions.parsing import decimal_number, measure_from_file, reading_time
from isobar.operators import geo
from isobar.operators import stats as st
from isobar.operators.validate import classify_cells
from isobar.sources.tables import WEATHER_RAW_SCHEMA, ZONES_SCHEMA

T0 = dt.datetime(2016, 3, 1, 13, 0)


def raw_rows(spark, rows):
    return spark.createDataFrame([(*r, T0) for r in rows], WEATHER_RAW_SCHEMA)


def test_reading_time_rule(spark):
    cases = {
        "2016-3-1 2:0:0": dt.datetime(2016, 3, 1, 2, 0),
        "2016-03-01 02:00:00": dt.datetime(2016, 3, 1, 2, 0),
        "2016-03-01": None,
        "2017-02-30 05:00:00": None,
        "2016-03-01 24:00:00": None,
        "2016-03-01 02:00:60": None,
        "2016-03-01T02:00:00": None,
        "2016-03-01 02:00:00 UTC": None,
        "01/03/2016 02:00": None,
        "not-a-date": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["ts"] for r in df.select("d", reading_time(F.col("d")).alias("ts")).collect()}
    assert got == cases


def test_decimal_rule(spark):
    cases = {"281.5": 281.5, " 2.8e2 ": 280.0, "-9999": -9999.0, "281.5K": None, "281,5": None,
             "NaN": None, "Infinity": None, "N/A": None, "-": None, "50d": None, "1e400": None, ".5": 0.5}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", decimal_number(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_measure_from_file(spark):
    df = spark.createDataFrame([("temperature.csv",), ("temperature.backup.csv",), ("Temperature.csv",), ("plain",)], "f string")
    got = [r[0] for r in df.select(measure_from_file(F.col("f"))).collect()]
    assert got == ["temperature", "temperature.backup", "Temperature", "plain"]


def test_validation_reasons(spark):
    rows = [
        ("humidity.csv", "2016-03-01 12:00:00", "0", "A"),
        ("humidity.csv", "2016-03-01 12:00:00", "100", "A"),
        ("humidity.csv", "2016-03-01 12:00:00", "-0.1", "A"),
        ("humidity.csv", "2016-03-01 12:00:00", "100.1", "A"),
        ("humidity.csv", "2016-03-01 12:00:00", "NaN", "A"),
        ("pressure.csv", "2016-03-01 12:00:00", "850", "A"),
        ("pressure.csv", "2016-03-01 12:00:00", "1101", "A"),
        ("weather_description.csv", "2016-03-01 12:00:00", "mist", "A"),
        ("weather_description.csv", "2016-03-01 12:00:00", None, "A"),
        ("weather_description.csv", "2016-03-01 12:00:00", "null", "A"),
        ("weather_description.csv", "2016-03-01 12:00:00", "''", "A"),
        ("wind.csv", "2016-03-01 12:00:00", "3", "A"),
        ("temperature.csv", "bad", "280", "A"),
        ("temperature.csv", None, None, "A"),
        ("temperature.csv", "2016-03-01 12:00:00", None, "A"),
    ]
    got = [r["reason"] for r in classify_cells(raw_rows(spark, rows)).collect()]
    assert got == [None, None, "out_of_range", "out_of_range", "not_a_number", None, "out_of_range", None,
                   "missing", "missing", "missing", "unknown_measure", "bad_datetime", "bad_datetime", "missing"]


ZONES = [
    (0, "enclave", 3, [(20.0, 10.0), (30.0, 20.0), (20.0, 30.0), (10.0, 20.0)]),
    (1, "bowtie", -7, [(-120.0, 10.0), (-80.0, 50.0), (-120.0, 50.0), (-80.0, 10.0)]),
    (2, "west", -5, [(-150.0, -40.0), (-30.0, -40.0), (-30.0, 70.0), (-150.0, 70.0)]),
    (3, "east", 9, [(0.0, -50.0), (150.0, -50.0), (150.0, 0.0), (80.0, 0.0), (80.0, 70.0), (0.0, 70.0)]),
    (4, "dot", 4, [(60.0, 15.0), (60.0, 15.0)]),
    (5, "east", 1, [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0)]),
]


def zones_df(spark):
    return spark.createDataFrame(ZONES, ZONES_SCHEMA)


def test_zone_lookup_priority_borders_and_gaps(spark):
    points = {
        (20, 20): "enclave", (-100, 45): "bowtie", (-100, 15): "bowtie", (-115, 30): "west",
        (-150, 0): "west", (-60, -40): "west", (100, -20): "east", (100, 30): "", (-30, 0): "",
        (-60, 70): "", (60, 15): "east",
    }
    cities = spark.createDataFrame(
        [(f"c{i}", str(lat), str(lon)) for i, (lon, lat) in enumerate(points)]
        + [("City", "Latitude", "Longitude"), ("nowhere", "n/a", "3"), ("c0", "20", "20")],
        "city string, latitude string, longitude string",
    )
    got = {(r["city"], r["lat"], r["lon"]): (r["zone"], r["utc_offset"]) for r in
           geo.city_zones(cities, zones_df(spark)).collect()}
    for i, ((lon, lat), zone) in enumerate(points.items()):
        expected_offset = {"enclave": 3, "bowtie": -7, "west": -5, "east": 9, "": 0}[zone]
        assert got[(f"c{i}", float(lat), float(lon))] == (zone, expected_offset)
    assert got[("nowhere", None, 3.0)] == (None, 0)
    assert ("City", None, None) not in got
    assert len(got) == len(points) + 1


def test_ring_contains_edges(spark):
    square = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0)]
    pts = [(0.0, 5.0, True), (10.0, 5.0, False), (5.0, 0.0, True), (5.0, 10.0, False), (5.0, 5.0, True)]
    df = spark.createDataFrame(
        [(square, x, y) for x, y, _ in pts],
        T.StructType([T.StructField("ring", ZONES_SCHEMA["ring"].dataType), T.StructField("x", T.DoubleType()),
                      T.StructField("y", T.DoubleType())]),
    )
    got = [r[0] for r in df.select(ring_contains(F.col("ring"), F.col("x"), F.col("y"))).collect()]
    assert got == [p[2] for p in pts]


def test_invalid_zones(spark):
    got = sorted(tuple(r) for r in geo.invalid_zones(zones_df(spark)).collect())
    assert got == [(4, "dot", "degenerate_ring"), (5, "east", "shadowed_name")]


def test_local_hour_presets(spark):
    df = spark.createDataFrame([(9, 3), (19, -7), (0, 9)], "h int, o int")
    got = df.select(local_hour(F.col("h"), F.col("o")), local_hour_as_written(F.col("h"), F.col("o"))).collect()
    assert [tuple(r) for r in got] == [(12, 6), (12, 2), (9, -9)]


def test_population_stdev_and_merge(spark):
    vals = [2.0, 4, 4, 4, 5, 5, 7, 9]
    df = spark.createDataFrame([("m", f"c{i % 3}", 2016, float(v)) for i, v in enumerate(vals)],
                               "measure string, city string, year int, value double")
    direct = st.grouped_stats(df, ["measure"]).first()
    assert (direct["n"], direct["mean"], direct["stdev"], direct["min"], direct["max"]) == (8, 5.0, 2.0, 2.0, 9.0)
    merged = st.merge_moments(st.partial_moments(df, ["measure", "city"]), ["measure"]).first()
    assert merged["n"] == 8 and math.isclose(merged["mean"], 5.0) and math.isclose(merged["stdev"], 2.0)
    one = st.merge_moments(st.partial_moments(df.limit(1), ["measure", "city"]), []).first()
    assert one["stdev"] == 0.0
