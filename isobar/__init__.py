"""isobar: Spark jobs for per-city hourly weather readings.

Wide per-measure exports are reshaped into validated long readings, cities are
placed in time zones with a point-in-polygon join, and the readings feed
climate statistics, clear-sky reports and seasonal temperature rankings.

Every function builds a lazy DataFrame plan from Spark's own functions; the
caller's action runs it.  Layout:

- ``sources``: table readers and CSV scans.
- ``functions``: column expressions (parsing, calendar, geometry, text).
- ``operators``: DataFrame -> DataFrame transformations.
- ``sinks``: writers for text, CSV, JSON Lines and keyed tables.
- ``plans``: end-to-end jobs that read a folder of tables.
- ``streaming``: Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
