"""SQL building blocks for the cross-check statements of the jobs.

The statements read the tables as views named ``weather_raw``,
``city_attributes`` and ``zones``.  They restate the validation and zone
rules in portable SQL (no Spark-specific functions), so they can run on an
embedded engine and check the Spark plans.
"""

# Every delivered cell with its measure, parsed time, typed value and the
# first rejection reason (null when kept).
CELLS_SQL = r"""
SELECT source_file, datetime, raw, city, received_at, measure, ts,
       CASE WHEN measure IN ('humidity', 'pressure', 'temperature') THEN num END AS value,
       CASE WHEN measure = 'weather_description' THEN raw END AS weather,
       CASE
         WHEN ts IS NULL THEN 'bad_datetime'
         WHEN measure NOT IN ('humidity', 'pressure', 'temperature', 'weather_description') THEN 'unknown_measure'
         WHEN raw IS NULL OR (measure = 'weather_description' AND raw IN ('null', '''''')) THEN 'missing'
         WHEN measure <> 'weather_description' AND num IS NULL THEN 'not_a_number'
         WHEN measure <> 'weather_description' AND NOT (num BETWEEN lo AND hi) THEN 'out_of_range'
       END AS reason
FROM (
  SELECT *,
         CASE measure WHEN 'humidity' THEN 0 WHEN 'temperature' THEN 170 WHEN 'pressure' THEN 850 END AS lo,
         CASE measure WHEN 'humidity' THEN 100 WHEN 'temperature' THEN 345 WHEN 'pressure' THEN 1100 END AS hi,
         CASE WHEN measure IN ('humidity', 'pressure', 'temperature')
                   AND regexp_full_match(trimmed, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                   AND isfinite(TRY_CAST(trimmed AS DOUBLE))
              THEN TRY_CAST(trimmed AS DOUBLE) END AS num
  FROM (
    SELECT *,
           regexp_replace(source_file, '\.[^.]*$', '') AS measure,
           CASE WHEN regexp_full_match(datetime, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts,
           regexp_replace(raw, '^\s+|\s+$', '', 'g') AS trimmed
    FROM weather_raw
  ) parsed
) typed
"""

# Kept cells as typed readings.
CLEAN_SQL = f"""
SELECT measure, ts, city, value, weather, received_at
FROM ({CELLS_SQL}) cells
WHERE reason IS NULL
"""

# Listed cities with zone and offset: one row per distinct city list row
# except the header line; the first containing ring in priority order wins.
CITY_ZONES_SQL = r"""
SELECT c.city, c.lat, c.lon,
       CASE WHEN c.lat IS NULL OR c.lon IS NULL THEN NULL ELSE COALESCE(m.zone, '') END AS zone,
       CASE WHEN c.lat IS NULL OR c.lon IS NULL OR m.zone IS NULL THEN 0 ELSE COALESCE(o.utc_offset, 0) END AS utc_offset
FROM (
  SELECT city, latitude, longitude,
         CASE WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon
  FROM (SELECT DISTINCT city, latitude, longitude FROM city_attributes) d
  WHERE NOT (city = 'City' AND latitude = 'Latitude' AND longitude = 'Longitude')
) c
LEFT JOIN (
  SELECT latitude, longitude, city, arg_min(zone, priority) AS zone
  FROM (
    SELECT c2.city, c2.latitude, c2.longitude, z.zone, z.priority,
           (SELECT count(*) FROM (
              SELECT z.ring[i] AS a, z.ring[CASE WHEN i = len(z.ring) THEN 1 ELSE i + 1 END] AS b
              FROM range(1, len(z.ring) + 1) t(i)) e
            WHERE ((e.a.lat > c2.lat) <> (e.b.lat > c2.lat))
              AND c2.lon < e.a.lon + (c2.lat - e.a.lat) * (e.b.lon - e.a.lon) / (e.b.lat - e.a.lat)) AS crossings
    FROM (
      SELECT DISTINCT city, latitude, longitude,
             TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) AS lat,
             TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) AS lon
      FROM city_attributes
    ) c2, zones z
  ) hits
  WHERE crossings % 2 = 1
  GROUP BY latitude, longitude, city
) m ON m.city = c.city AND m.latitude IS NOT DISTINCT FROM c.latitude AND m.longitude IS NOT DISTINCT FROM c.longitude
LEFT JOIN (SELECT zone, arg_min(utc_offset, priority) AS utc_offset FROM zones GROUP BY zone) o ON o.zone = m.zone
"""


def with_clean(body: str) -> str:
    """A statement with the ``clean`` and ``cells`` relations in scope."""
    return f"WITH cells AS ({CELLS_SQL}), clean AS ({CLEAN_SQL}) {body}"


def with_clean_and_zones(body: str) -> str:
    """As ``with_clean``, plus ``city_zones`` and ``joined`` (clean readings
    of listed cities, once per distinct listed row)."""
    return (
        f"WITH cells AS ({CELLS_SQL}), clean AS ({CLEAN_SQL}), city_zones AS ({CITY_ZONES_SQL}), "
        "joined AS (SELECT r.*, z.zone, z.utc_offset, z.lat, z.lon FROM clean r JOIN city_zones z ON r.city = z.city) "
        f"{body}"
    )
