"""Late deliveries, stopped merges, odd names and labels, and other time zones; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from isobar.operators import geo
from isobar.plans.reports import climate_report
from isobar.sources.tables import CITY_ATTRIBUTES_SCHEMA, WEATHER_RAW_SCHEMA, ZONES_SCHEMA

SQUARE = [{"lon": 0.0, "lat": 0.0}, {"lon": 10.0, "lat": 0.0}, {"lon": 10.0, "lat": 10.0}, {"lon": 0.0, "lat": 10.0}]


def delivered(spark, *cells):
    rows = [("temperature.csv", time, raw, city, dt.datetime(2016, 3, day)) for time, raw, city, day in cells]
    return spark.createDataFrame(rows, WEATHER_RAW_SCHEMA)


def test_huge_coordinate_leaves_other_cities_placed(spark):
    cities = spark.createDataFrame([("Far", "1e12", "5"), ("Near", "5", "5"), ("Out", "50", "5")], CITY_ATTRIBUTES_SCHEMA)
    zones = spark.createDataFrame([(0, "Square", 2, SQUARE)], ZONES_SCHEMA)
    found = {r["city"]: (r["zone"], r["utc_offset"]) for r in geo.city_zones(cities, zones).collect()}
    assert found == {"Far": ("", 0), "Near": ("Square", 2), "Out": ("", 0)}
