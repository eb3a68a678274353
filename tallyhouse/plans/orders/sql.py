"""DuckDB reference queries for the customer and order jobs, over `file_lines`. Field indexes are 1-based."""

from tallyhouse.functions.sql import parse_id, parse_unsigned_int, parse_point_decimal

_JOIN_INPUT_CTES = f"""
WITH split AS (
    SELECT contains(file_name, 'customers') AS is_customer, string_split(rtrim(line, '|'), '|') AS f
    FROM file_lines WHERE folder = 'join'),
customer_lines AS (
    SELECT {parse_id("f[1]")} AS custkey, f[2] AS name FROM split
    WHERE is_customer AND custkey IS NOT NULL AND len(f) >= 2),
order_lines AS (
    SELECT {parse_id("f[2]")} AS custkey, {parse_point_decimal("f[4]", 2)} AS price, f[9] AS comment FROM split
    WHERE NOT is_customer AND custkey IS NOT NULL),
named AS (SELECT custkey, max(name) AS name FROM customer_lines WHERE name <> '' GROUP BY custkey)"""

JOIN_CUSTOMER_ORDERS = f"""{_JOIN_INPUT_CTES}
SELECT custkey, name, comment FROM order_lines JOIN named USING (custkey) WHERE comment IS NOT NULL"""

JOIN_SUM_BY_CUSTOMER = f"""{_JOIN_INPUT_CTES}
SELECT custkey, name, sum(price)::DECIMAL(28,2) AS total FROM order_lines JOIN named USING (custkey)
GROUP BY custkey, name HAVING total <> 0"""

PAIR_CUSTOMER_ORDER_LINES = f"""{_JOIN_INPUT_CTES}
SELECT custkey, name, comment FROM order_lines JOIN customer_lines USING (custkey) WHERE comment IS NOT NULL"""

CUSTOMER_ORDER_COVERAGE = f"""{_JOIN_INPUT_CTES}
SELECT custkey,
       CASE WHEN o.n IS NULL THEN 'no_orders' WHEN c.n IS NULL THEN 'no_customer' WHEN c.name = '' THEN 'no_name' END
           AS problem,
       coalesce(c.n, 0) AS n_customer_lines, coalesce(o.n, 0) AS n_order_lines
FROM (SELECT custkey, count(*) AS n, max(name) AS name FROM customer_lines GROUP BY custkey) c
FULL JOIN (SELECT custkey, count(*) AS n FROM order_lines GROUP BY custkey) o USING (custkey)
WHERE problem IS NOT NULL"""

LOAD_CUSTOMERS_TBL = f"""
SELECT file_name, line_no, {parse_id("f[1]")} AS c_custkey, f[2] AS c_name, f[3] AS c_address,
       {parse_unsigned_int("f[4]")} AS c_nationkey, f[5] AS c_phone, {parse_point_decimal("f[6]", 2)} AS c_acctbal,
       f[7] AS c_mktsegment, f[8] AS c_comment
FROM (SELECT *, [nullif(field, '') FOR field IN string_split(line, '|')] AS f FROM file_lines
      WHERE folder = 'join' AND contains(file_name, 'customers') AND regexp_full_match(line, '([^|]*[|]){{8}}'))
WHERE c_custkey IS NOT NULL AND (f[4] IS NULL) = (c_nationkey IS NULL) AND (f[6] IS NULL) = (c_acctbal IS NULL)"""
