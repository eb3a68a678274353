"""DuckDB reference queries for the retail jobs, over `file_lines` and `superstore`. Field indexes are 1-based."""

from tallyhouse.functions.sql import parse_id, parse_point_decimal

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

# Well-formed data lines from the store files, with the unquoted field values in `f`.
_STORE_SUBQUERY = f"""(
    SELECT * FROM (
        SELECT file_name, line_no, line,
               [CASE WHEN piece LIKE '"%' THEN replace(piece[2:-2], '""', '"') ELSE piece END
                FOR piece IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS f
        FROM file_lines WHERE folder = 'store' AND line_no <> 1 AND regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'))
    WHERE len(f) = 21)"""

_SALES, _QUANTITY, _DISCOUNT, _PROFIT = (
    parse_point_decimal(f"f[{position}]", 4) for position in (18, 19, 20, 21)
)


def _build_totals_query(keys: str, measure: str, name: str) -> str:
    sum_expr = f"sum({measure})::DECIMAL(28,4) AS {name}"
    return f"SELECT {keys}, {sum_expr} FROM {_STORE_SUBQUERY} WHERE {measure} IS NOT NULL GROUP BY ALL"


def _parse_date(expr: str) -> str:
    matches_format = f"regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND {expr} NOT LIKE '%/0000'"
    return (
        f"(CASE WHEN {matches_format} THEN try_strptime({expr}, '%m/%d/%Y')::DATE END)"
    )


ORDER_LINES_AND_QUANTITY = _build_totals_query(
    "f[2] AS order_id, count(*) AS n_lines", _QUANTITY, "quantity"
)
PROFIT_BY_CUSTOMER = _build_totals_query("f[6] AS customer_id", _PROFIT, "profit")
SALES_BY_STATE_DATE = _build_totals_query(
    "f[11] AS state, f[3] AS order_date", _SALES, "sales"
)
SALES_BY_CATEGORY_DATE = _build_totals_query(
    "f[15] AS category, f[3] AS order_date", _SALES, "sales"
)
SALES_BY_CUSTOMER_NAME = _build_totals_query("f[7] AS customer_name", _SALES, "sales")

DISTINCT_CUSTOMERS = f"SELECT f[6] AS customer_id, min(f[7]) AS customer_name FROM {_STORE_SUBQUERY} GROUP BY ALL"

SORT_STORE_LINES = f"""
SELECT row_number() OVER (ORDER BY f[2] DESC, file_name, line_no) AS pos, f[2] AS sort_key, file_name, line_no
FROM {_STORE_SUBQUERY}"""

SORT_STORE_LINES_ASCENDING = f"""
SELECT row_number() OVER (ORDER BY f[2], file_name, line_no) AS pos, f[2] AS sort_key, file_name, line_no
FROM {_STORE_SUBQUERY}"""

LOAD_STORE_CSV = f"""
SELECT * EXCLUDE (f) FROM (
    SELECT f, file_name, line_no, {parse_id("f[1]")} AS row_id, f[2] AS order_id, {_parse_date("f[3]")} AS order_date,
           {_parse_date("f[4]")} AS ship_date, f[5] AS ship_mode, f[6] AS customer_id, f[7] AS customer_name,
           f[8] AS segment, f[9] AS country, f[10] AS city, f[11] AS state, f[12] AS postal_code, f[13] AS region,
           f[14] AS product_id, f[15] AS category, f[16] AS sub_category, f[17] AS product_name, {_SALES} AS sales,
           {_QUANTITY} AS quantity, {_DISCOUNT} AS discount, {_PROFIT} AS profit
    FROM (SELECT file_name, line_no, [nullif(field, '') FOR field IN f] AS f FROM {_STORE_SUBQUERY}))
WHERE (f[1] IS NULL) = (row_id IS NULL) AND (f[3] IS NULL) = (order_date IS NULL)
  AND (f[4] IS NULL) = (ship_date IS NULL) AND (f[18] IS NULL) = (sales IS NULL)
  AND (f[19] IS NULL) = (quantity IS NULL) AND (f[20] IS NULL) = (discount IS NULL)
  AND (f[21] IS NULL) = (profit IS NULL)"""

UPSERT_STORE_ORDERS = f"""
WITH delivered AS (
    SELECT {parse_id("f[1]")} AS row_id, f[2] AS order_id, nullif(f[14], '') AS product_id, {_SALES} AS sales
    FROM {_STORE_SUBQUERY} WHERE row_id IS NOT NULL AND order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id, row_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT *, 'delivered' AS origin FROM delivered
UNION ALL
SELECT row_id, order_id, product_id, sales, 'stored' FROM superstore ANTI JOIN delivered USING (order_id)"""

SHIFTED_FIELD_AUDIT = f"""
SELECT category, count(*) AS n_lines, count(*) FILTER (raw IS NULL) AS n_lost,
       count(*) FILTER (raw <> exact) AS n_misread, sum(exact)::DECIMAL(28,4) AS sales,
       coalesce(sum(raw), 0)::DECIMAL(28,4) AS raw_sales
FROM (SELECT f[15] AS category, {_SALES} AS exact, {parse_point_decimal("string_split(line, ',')[18]", 4)} AS raw
      FROM {_STORE_SUBQUERY})
WHERE exact IS NOT NULL GROUP BY category"""

RAW_ORDER_FIELDS = """
SELECT file_name, line_no, f[2] AS order_id, f[6] AS customer_id, f[19] AS quantity
FROM (SELECT *, string_split(line, ',') AS f FROM file_lines WHERE folder = 'store' AND line_no <> 1)"""

LINES_WITH_VALID_QUANTITY = f"""
SELECT file_name, line_no, f[2] AS order_id, {_QUANTITY} AS quantity FROM {_STORE_SUBQUERY} WHERE quantity IS NOT NULL"""

ORDER_DISTINCT_PRODUCTS = """
SELECT order_id, count(DISTINCT nullif(product_id, '')) AS n_products, sum(quantity)::DECIMAL(28,4) AS quantity
FROM superstore GROUP BY order_id"""

PROFIT_BY_ORDER = """
SELECT order_id, sum(profit)::DECIMAL(28,4) AS profit FROM superstore GROUP BY order_id HAVING sum(profit) <> 0"""

STATE_DATE_LABELS = (
    "SELECT row_id, concat(state, '-', order_date) AS label, sales FROM superstore"
)

SORT_BY_SHIP_DATE = """
SELECT 'asc' AS direction, row_number() OVER (ORDER BY ship_date ASC NULLS LAST, row_id) AS pos,
       row_id, order_id, customer_id, ship_date
FROM superstore
UNION ALL
SELECT 'desc', row_number() OVER (ORDER BY ship_date DESC NULLS LAST, row_id), row_id, order_id, customer_id, ship_date
FROM superstore"""

SORT_CUSTOMERS_BY_PROFIT = """
SELECT row_number() OVER (ORDER BY sum(profit) DESC, customer_id NULLS LAST, customer_name NULLS LAST) AS pos,
       customer_id, customer_name, sum(profit)::DECIMAL(28,4) AS profit
FROM superstore WHERE profit IS NOT NULL GROUP BY customer_id, customer_name"""

TOPK_CUSTOMERS_BY_PROFIT = f"SELECT * FROM ({SORT_CUSTOMERS_BY_PROFIT}) WHERE pos <= 10"

SORT_PRODUCTS_BY_SALES = """
SELECT row_number() OVER (ORDER BY sum(sales) DESC NULLS LAST, product_id NULLS LAST) AS pos,
       product_id, sum(sales)::DECIMAL(28,4) AS sales
FROM superstore GROUP BY product_id"""

TOPK_ROWS_BY_PROFIT = """
SELECT row_number() OVER (ORDER BY profit DESC, row_id) AS pos, row_id, order_id, customer_id, product_id, sales, profit
FROM superstore WHERE profit IS NOT NULL QUALIFY pos <= 10"""

STORE_SALES_CUBE = """
SELECT grouping(state, category, month)::INTEGER AS merged, state, category, month, count(*) AS n_lines,
       count(DISTINCT nullif(order_id, '')) AS n_orders, sum(sales)::DECIMAL(28,4) AS sales,
       sum(profit)::DECIMAL(28,4) AS profit
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM superstore)
GROUP BY CUBE (state, category, month) HAVING count(*) > 0"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM superstore WHERE order_id <> '' AND product_id <> ''),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM held)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.support * b.support) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support HAVING count(*) >= 2"""
