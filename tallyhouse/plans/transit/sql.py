"""DuckDB reference queries for the transit jobs, run against `passages`."""

_VALID_DEPARTURES = """(
    SELECT *, departure_ts::DATE AS day, hour(departure_ts)::INTEGER AS hour FROM passages
    WHERE mode IN ('tram', 'bus') AND stop_name IS NOT NULL AND departure_ts IS NOT NULL)"""
_COUNTS_BY_MODE = (
    "count(*) FILTER (mode = 'tram') AS n_tram, count(*) FILTER (mode = 'bus') AS n_bus"
)


def _build_top_stops_sql(modes: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, stop_name) AS pos, stop_name, count(*) AS n
    FROM passages WHERE mode IN ({modes}) AND stop_name IS NOT NULL GROUP BY stop_name QUALIFY pos <= 10"""


TRANSIT_STOP_HOURLY = f"SELECT line, day, hour, count(*) AS n FROM {_VALID_DEPARTURES} WHERE stop_name = 'OCCITANIE' GROUP BY ALL"

TRANSIT_DAILY_BY_MODE = f"SELECT stop_name, day, {_COUNTS_BY_MODE} FROM {_VALID_DEPARTURES} GROUP BY stop_name, day"

TRANSIT_TRAFFIC_LEVELS = f"""
SELECT stop_name, day, hour, {_COUNTS_BY_MODE},
       CASE WHEN n_tram >= 5 THEN 'fort' WHEN n_tram >= 2 THEN 'moyen' ELSE 'faible' END AS x_tram,
       CASE WHEN n_bus >= 5 THEN 'fort' WHEN n_bus >= 2 THEN 'moyen' ELSE 'faible' END AS x_bus
FROM {_VALID_DEPARTURES} GROUP BY stop_name, day, hour"""

TRANSIT_TOP_TRAM_STOPS = _build_top_stops_sql("'tram'")
TRANSIT_TOP_BUS_STOPS = _build_top_stops_sql("'bus'")
TRANSIT_TOP_STOPS = _build_top_stops_sql("'tram', 'bus'")

TRANSIT_HEADWAYS = """
SELECT stop_name, line, direction, day, count(*) AS n_departures, avg(gap) AS mean_gap_s, max(gap) AS max_gap_s
FROM (
    SELECT *, (micros - lag(micros) OVER (PARTITION BY stop_name, line, direction, day ORDER BY micros)) / 1e6 AS gap
    FROM (SELECT DISTINCT stop_name, line, direction, departure_ts::DATE AS day, epoch_us(departure_ts) AS micros
          FROM passages)
    WHERE stop_name IS NOT NULL AND line IS NOT NULL AND direction IS NOT NULL AND day IS NOT NULL)
GROUP BY stop_name, line, direction, day"""

TRANSIT_TRAM_TO_BUS_WAITS = f"""
SELECT stop_name, count(*) AS n_trams, count(*) FILTER (wait <= 1800) AS n_connected,
       avg(wait) FILTER (wait <= 1800) AS mean_wait_s
FROM (
    SELECT tram.stop_name, (epoch_us(bus.departure_ts) - epoch_us(tram.departure_ts)) / 1e6 AS wait
    FROM (SELECT * FROM {_VALID_DEPARTURES} WHERE mode = 'tram') tram
    ASOF LEFT JOIN (SELECT * FROM {_VALID_DEPARTURES} WHERE mode = 'bus') bus
        ON tram.stop_name = bus.stop_name AND tram.departure_ts <= bus.departure_ts)
GROUP BY stop_name"""

TRANSIT_FEWEST_LINES = """
WITH RECURSIVE served AS (
    SELECT DISTINCT stop_name, line FROM passages WHERE stop_name IS NOT NULL AND line IS NOT NULL),
walks(stop_name, n) AS (
    SELECT stop_name, 0 FROM served WHERE stop_name = 'OCCITANIE'
    UNION
    SELECT there.stop_name, n + 1 FROM walks JOIN served here USING (stop_name) JOIN served there USING (line)
    WHERE n < (SELECT count(DISTINCT line) FROM served))
SELECT stop_name, min(n) AS n_lines FROM (SELECT DISTINCT stop_name FROM served) LEFT JOIN walks USING (stop_name)
GROUP BY stop_name"""

# Traverse a time-expanded graph of (stop, time) events, with edges to the next event of the same journey or stop.
TRANSIT_EARLIEST_ARRIVAL = """
WITH RECURSIVE calls AS (
    SELECT DISTINCT stop_name, journey_id, departure_ts AS moment,
           dense_rank() OVER (PARTITION BY journey_id ORDER BY departure_ts) AS step
    FROM passages WHERE stop_name IS NOT NULL AND journey_id IS NOT NULL AND departure_ts IS NOT NULL),
outset AS (SELECT 'OCCITANIE' AS stop_name, TIMESTAMP '2025-03-06 07:00:00' AS moment),
moves AS (
    SELECT here.stop_name, here.moment, there.stop_name AS next_stop, there.moment AS next_moment
    FROM calls here JOIN calls there ON there.journey_id = here.journey_id AND there.step = here.step + 1
    UNION ALL
    SELECT stop_name, moment, stop_name, lead(moment) OVER (PARTITION BY stop_name ORDER BY moment)
    FROM (SELECT stop_name, moment FROM calls UNION SELECT * FROM outset)),
visits AS (SELECT * FROM outset UNION SELECT next_stop, next_moment FROM visits JOIN moves USING (stop_name, moment))
SELECT stop_name, min(moment) AS arrival_ts FROM visits GROUP BY stop_name"""
