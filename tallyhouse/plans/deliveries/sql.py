"""DuckDB reference queries for the intake jobs, over `file_lines`."""

from tallyhouse.functions.sql import parse_point_decimal

ROUTE_FILES_BY_NAME = r"""
SELECT folder, file_name,
       coalesce([route FOR route IN ['customers', 'orders', 'facturation', 'actifs', 'superstore']
                 IF contains(file_name, route)][1],
                CASE WHEN folder = 'join' THEN 'orders' END) AS source,
       n_lines, n_blank
FROM (SELECT folder, file_name, count(*) AS n_lines, count(*) FILTER (regexp_full_match(line, '[ \t-\r]*')) AS n_blank
      FROM file_lines GROUP BY folder, file_name)"""

REJECT_WRONG_WIDTH_LINES = """
WITH widths(priority, source, fewest, most) AS (
    VALUES (1, 'facturation', 11, 17), (2, 'actifs', 10, 16), (3, 'incident', 12, 15), (4, 'monitoring', 13, 15))
SELECT file_name, line_no, source, n_fields, CASE WHEN n_fields < fewest THEN 'short' ELSE 'wide' END AS reason, line
FROM (
    SELECT *, coalesce(len(string_split(nullif(rtrim(line, ','), ''), ',')), 0)::INTEGER AS n_fields
    FROM file_lines JOIN widths ON contains(file_name, source) WHERE folder = 'warehouse' AND line_no <> 1
    QUALIFY priority = min(priority) OVER (PARTITION BY file_name))
WHERE n_fields NOT BETWEEN fewest AND most"""

_LEDGER_SUBQUERY = """(
    SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM file_lines WHERE folder = 'ledger' AND len(f) = 2)"""

TWO_FIELD_LEDGER_LINES = f"SELECT file_name, line_no, line FROM {_LEDGER_SUBQUERY}"

REAGGREGATE_LEDGER = f"""
SELECT *, rank() OVER (ORDER BY total DESC) AS place
FROM (SELECT f[1] AS label, sum({parse_point_decimal("f[2]", 2)})::DECIMAL(28,2) AS total FROM {_LEDGER_SUBQUERY} GROUP BY ALL)
WHERE total <> 0"""

RANK_RESULTS = """
SELECT f[1] AS label, try_cast(trim(f[2], ' ') AS DOUBLE) AS total, rank() OVER (ORDER BY total DESC) AS place
FROM (SELECT string_split(line, chr(9)) AS f FROM file_lines WHERE folder = 'ledger')
WHERE regexp_full_match(f[2], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') AND isfinite(total)"""
