"""DuckDB reference queries that compute each streaming job's expected final table from the full input."""

from tallyhouse.functions.sql import parse_id, parse_unsigned_int, parse_point_decimal
from tallyhouse.plans.text.sql import LONG_WORD_OCCURRENCES
from tallyhouse.plans.warehouse.sql import MONTHLY_SERVICE_REVENUE

STREAM_WORD_COUNT = f"SELECT word, count(*) AS n FROM ({LONG_WORD_OCCURRENCES}) GROUP BY word HAVING n >= 2"

STREAM_REVENUE_BY_SERVICE = MONTHLY_SERVICE_REVENUE

STREAM_LOAD_ORDERS = f"""
SELECT {parse_id("f[1]")} AS o_orderkey, {parse_id("f[2]")} AS o_custkey, f[3] AS o_orderstatus,
       {parse_point_decimal("f[4]", 2)} AS o_totalprice,
       CASE WHEN regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND f[5] NOT LIKE '0000%'
            THEN try_cast(f[5] AS DATE) END AS o_orderdate,
       f[6] AS o_orderpriority, f[7] AS o_clerk, {parse_unsigned_int("f[8]")} AS o_shippriority, f[9] AS o_comment
FROM (SELECT *, [nullif(field, '') FOR field IN string_split(line, '|')] AS f FROM file_lines
      WHERE folder = 'join' AND NOT contains(file_name, 'customers') AND regexp_full_match(line, '([^|]*[|]){{9}}'))
WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL AND (f[4] IS NULL) = (o_totalprice IS NULL)
  AND (f[5] IS NULL) = (o_orderdate IS NULL) AND (f[8] IS NULL) = (o_shippriority IS NULL)
QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY file_name DESC, line_no DESC) = 1"""

# The stream takes a customer's name from the first micro-batch containing its id; this query assumes a single batch.
STREAM_DISTINCT_CUSTOMERS = """
SELECT customer_id, min(customer_name) AS customer_name FROM superstore WHERE customer_id IS NOT NULL GROUP BY ALL"""

STREAM_TRANSIT_HOURLY = """
SELECT stop_name, date_trunc('hour', departure_ts) AS hour_start, count(*) FILTER (mode = 'tram') AS n_tram,
       count(*) FILTER (mode = 'bus') AS n_bus
FROM (SELECT DISTINCT * FROM passages)
WHERE mode IN ('tram', 'bus') AND stop_name IS NOT NULL AND departure_ts IS NOT NULL GROUP BY stop_name, hour_start"""

STREAM_TAXI_ZONE_DEMAND = """
SELECT pickup_zone, time_bucket(INTERVAL 30 MINUTES, pickup_ts) - to_minutes(back) AS period_start, count(*) AS n_trips,
       count(*) FILTER (payment_type = 4) AS n_disputes, coalesce(sum(fare_amount), 0)::DECIMAL(28,2) AS fares
FROM taxi_trips, (VALUES (0), (30)) AS starts(back)
WHERE pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL GROUP BY pickup_zone, period_start"""
