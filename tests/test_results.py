"""Whole jobs over a few made-up deliveries, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math
from pathlib import Path

import pytest

from isobar.catalog import JOBS
from isobar.sources.tables import CITY_ATTRIBUTES_SCHEMA, WEATHER_RAW_SCHEMA, ZONES_SCHEMA

SQUARE = [(0.0, 0.0), (40.0, 0.0), (40.0, 40.0), (0.0, 40.0)]
CITIES = [("City", "Latitude", "Longitude"), ("Twice", "20", "20"), ("Twice", "20.0", "20"), ("Once", "30", "30"), ("Sea", "-50", "30"), ("Lost", "n/a", "3")]


@pytest.fixture
def folder(spark, tmp_path):
    """Writes deliveries of (file, time, text, city, delay in hours) with the city list as a data folder."""

    def write(cells, cities=CITIES):
        rows = [
            (name, time, text, city, dt.datetime.fromisoformat(time) + dt.timedelta(hours=delay)) for name, time, text, city, delay in cells
        ]
        for name, table in (
            ("weather_raw", spark.createDataFrame(rows, WEATHER_RAW_SCHEMA)),
            ("city_attributes", spark.createDataFrame(cities, CITY_ATTRIBUTES_SCHEMA)),
            ("zones", spark.createDataFrame([(0, "z", 2, SQUARE)], ZONES_SCHEMA)),
        ):
            table.coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def temperatures(*cells):
    return [("temperature.csv", time, str(value), city, 1) for time, value, city in cells]


MARCH = temperatures(
    ("2016-03-01 00:00:00", 280, "Twice"), ("2016-03-31 23:00:00", 284, "Twice"), ("2016-03-05 10:00:00", 290, "Once"),
    ("2016-03-05 10:00:00", 300, "Unlisted"), ("2016-03-05 10:00:00", 270, "Lost"), ("2016-03-05 10:00:00", 275, "Sea"),
    ("2016-04-01 00:00:00", 260, "Once"),
)
# A city that is listed twice counts twice: 280, 280, 284, 284, 290 have mean 283.6 and variance 67.2 / 5.
MARCH_STATS = {
    ("temperature", "z", 2016, 3): (283.6, math.sqrt(13.44), 280, 290),
    ("temperature", "z", 2016, 4): (260, 0, 260, 260),
    ("temperature", "", 2016, 3): (275, 0, 275, 275),
    ("temperature", None, 2016, 3): (270, 0, 270, 270),
}


def assert_stats(rows, expected):
    found = {(r["measure"], r["zone"], r["year"], r["month"]): (r["mean"], r["stdev"], r["min"], r["max"]) for r in rows}
    assert set(found) == set(expected)
    for key, values in expected.items():
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(found[key], values, strict=True)), key


def test_monthly_statistics_of_listed_cities(spark, folder):
    assert_stats(JOBS["monthly_zone_stats"](spark, folder(MARCH)).collect(), MARCH_STATS)


STATS = [
    ("pressure", "b", 2016, 4, 1000.5, 0.5, 1000.0, 1001.0), ("humidity", "b", 2016, 3, 45.0, 5.0, 40.0, 50.0),
    ("humidity", "a", 2017, 1, 50.0, 0.0, 50.0, 50.0), ("humidity", None, 2016, 12, 1.0, 0.0, 1.0, 1.0),
]


def lines_of(path: str) -> list[str]:
    return [line for file in sorted(Path(path).glob("part-*")) for line in file.read_text().splitlines()]


def test_revisions_show_what_late_readings_changed(spark, folder):
    """March is published on the second day of April; one reading arrives later, February only afterwards."""
    cells = [
        ("humidity.csv", "2016-03-10 00:00:00", "40", "Once", 1), ("humidity.csv", "2016-03-31 23:00:00", "50", "Once", 24),
        ("humidity.csv", "2016-03-31 23:00:00", "90", "Once", 25), ("humidity.csv", "2016-02-01 00:00:00", "30", "Once", 2000),
    ]
    found = {r["month"]: tuple(r)[4:] for r in JOBS["monthly_stats_revisions"](spark, folder(cells)).collect()}
    assert found == {3: (2, 45.0, 3, 60.0), 2: (0, None, 1, 30.0)}


def test_misfiled_readings_fill_holes_only(spark, folder):
    cells = [
        ("Temperature.csv", "2016-03-01 00:00:00", "280", "Once", 1), ("temperature.backup.csv", "2016-03-01 00:00:00", "281", "Once", 2),
        ("temperature.backup.csv", "2016-03-01 01:00:00", "282", "Once", 1), ("temperature.csv", "2016-03-01 01:00:00", "290", "Once", 1),
        ("temperature.backup.csv", "2016-03-01 02:00:00", "9", "Once", 1), ("wind_speed.csv", "2016-03-01 03:00:00", "3", "Once", 1),
    ]
    found = JOBS["recover_misfiled_readings"](spark, folder(cells)).collect()
    assert [(r["measure"], r["city"], r["ts"].hour, r["value"]) for r in found] == [("temperature", "Once", 0, 281.0)]


def test_heat_waves_and_outages_by_hand(spark, folder):
    """Forty days at 280 K with three hot ones in a row, two more apart, and ten days without readings."""
    first = dt.datetime(2016, 3, 1, 10)
    hot = {5: 300, 6: 301, 7: 299, 20: 305}
    cells = temperatures(*((str(first + dt.timedelta(i)), hot.get(i, 280), "Once") for i in range(50) if not 30 <= i < 40))
    data = folder(cells)
    waves = JOBS["heat_waves"](spark, data).collect()
    assert [(r["start_date"], r["days"], r["peak"], r["threshold"]) for r in waves] == [(dt.date(2016, 3, 6), 3, 301.0, 280.0)]
    assert JOBS["cold_spells"](spark, data).count() == 0
    gaps = JOBS["reading_gap_summary"](spark, data).first()
    # 38 pauses of 23 hours and one of 263.
    assert (gaps["outage_hours"], gaps["longest_outage"]) == (38 * 23 + 263, 263)


def test_anomalies_stand_out_from_a_learnt_cycle(spark, folder):
    first = dt.datetime(2016, 1, 1)
    cells = []
    for i in range(0, 366 * 24, 5):
        ts = first + dt.timedelta(hours=i)
        value = 285 + 10 * math.sin(2 * math.pi * i / 8766) + 3 * math.cos(2 * math.pi * ts.hour / 24) + (i % 7) / 10
        cells.append((str(ts), 320 if i == 5000 else value, "Once"))
    found = JOBS["temperature_anomaly_model"](spark, folder(temperatures(*cells))).collect()
    assert [(r["ts"], r["value"]) for r in found] == [(first + dt.timedelta(hours=5000), 320.0)]
