"""Readers for the weather tables and the CSV files they arrive as."""

from isobar.sources.tables import (
    CITY_ATTRIBUTES_SCHEMA,
    WEATHER_RAW_SCHEMA,
    ZONES_SCHEMA,
    WeatherTables,
    read_city_attributes,
    read_weather_raw,
    read_zones,
)

__all__ = [
    "CITY_ATTRIBUTES_SCHEMA",
    "WEATHER_RAW_SCHEMA",
    "ZONES_SCHEMA",
    "WeatherTables",
    "read_city_attributes",
    "read_weather_raw",
    "read_zones",
]
