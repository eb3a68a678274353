"""DuckDB reference queries for the taxi jobs, run against `taxi_trips` and `taxi_zones`."""

_TRIPS_WITH_DAY = (
    "(SELECT *, pickup_ts::DATE AS day FROM taxi_trips WHERE pickup_ts IS NOT NULL)"
)
_BOTH_ZONES_KNOWN = "pickup_zone IN (SELECT zone_id FROM taxi_zones) AND dropoff_zone IN (SELECT zone_id FROM taxi_zones)"

TAXI_PEAK_HOURS = f"""
SELECT hour(pickup_ts)::INTEGER AS hour, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS place
FROM {_TRIPS_WITH_DAY} GROUP BY 1"""

TAXI_BUSIEST_DAYS = f"""
SELECT date_trunc('month', day)::DATE AS month,
       row_number() OVER (PARTITION BY month ORDER BY n DESC, day) AS pos, day, n
FROM (SELECT day, count(*) AS n FROM {_TRIPS_WITH_DAY} GROUP BY day) QUALIFY pos <= 3"""

TAXI_TOP_PAYMENT_BY_DAY = f"""
SELECT day, payment_type, count(*) AS n FROM {_TRIPS_WITH_DAY} WHERE payment_type IS NOT NULL GROUP BY day, payment_type
QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, payment_type) = 1"""

TAXI_TOP_ZONES = """
SELECT role, row_number() OVER (PARTITION BY role ORDER BY n DESC, zone_id) AS pos,
       zone_id, zone_name, latitude, longitude, n
FROM (
    SELECT 'pickup' AS role, pickup_zone AS zone_id, count(*) AS n FROM taxi_trips GROUP BY pickup_zone
    UNION ALL SELECT 'dropoff', dropoff_zone, count(*) FROM taxi_trips GROUP BY dropoff_zone)
JOIN taxi_zones USING (zone_id) QUALIFY pos <= 10"""

TAXI_TWO_PASSENGER_SHARE = """
SELECT count(*) AS n_trips, count(*) FILTER (passenger_count = 2) AS n_two, n_two / nullif(n_trips, 0) AS share,
       2 * n_two > n_trips AS is_majority
FROM taxi_trips"""

TAXI_DISPUTES_BY_DAY = f"SELECT day, count(*) FILTER (payment_type = 4) AS n_disputes FROM {_TRIPS_WITH_DAY} GROUP BY day"

TAXI_ZONE_FLOWS = f"""
SELECT pickup_zone, dropoff_zone, count(*) AS n, n / sum(n) OVER (PARTITION BY pickup_zone) AS share,
       avg(trip_distance) AS avg_distance, median(fare_amount::DOUBLE) AS median_fare
FROM taxi_trips WHERE {_BOTH_ZONES_KNOWN} GROUP BY pickup_zone, dropoff_zone"""

TAXI_TIP_PERCENTAGE = """
SELECT count(*) AS n_trips, 100 * sum(tip_amount)::DOUBLE / nullif(sum(fare_amount), 0)::DOUBLE AS tip_pct
FROM taxi_trips WHERE fare_amount IS NOT NULL AND tip_amount IS NOT NULL"""

TAXI_AVG_DISTANCE = "SELECT count(trip_distance) AS n_trips, avg(trip_distance) AS avg_distance FROM taxi_trips"

TAXI_FARE_MEAN_MEDIAN = """
SELECT count(fare_amount) AS n_trips, avg(fare_amount) AS mean_fare, median(fare_amount::DOUBLE) AS median_fare
FROM taxi_trips"""

TAXI_FARE_QUANTILES = """
SELECT pickup_zone, level AS "percent", len(fares) AS n, fares[(len(fares) * level + 99) // 100] AS fare
FROM (SELECT pickup_zone, list(fare_amount ORDER BY fare_amount) AS fares FROM taxi_trips
      WHERE fare_amount IS NOT NULL GROUP BY pickup_zone),
     (VALUES (50), (90), (99)) AS levels(level)"""

TAXI_VALIDATE_TRIPS = f"""
SELECT pickup_ts::DATE AS day,
       CASE WHEN copy_no > 1 THEN 'repeat'
            WHEN pickup_ts IS NULL OR dropoff_ts IS NULL OR dropoff_ts < pickup_ts THEN 'bad_time'
            WHEN pickup_ts < TIMESTAMP '2018-01-01' OR pickup_ts >= TIMESTAMP '2018-04-01' THEN 'out_of_period'
            WHEN coalesce(fare_amount, -1) < 0 OR coalesce(trip_distance, -1) < 0 THEN 'bad_measure'
            WHEN is_known THEN 'ok' ELSE 'unknown_zone' END AS verdict,
       count(*) AS n
FROM (SELECT *, {_BOTH_ZONES_KNOWN} AS is_known, row_number() OVER (PARTITION BY trip) AS copy_no FROM taxi_trips trip)
GROUP BY day, verdict"""
