"""DuckDB equivalents of the numeric parsers, shared by the jobs' reference SQL queries."""


def parse_id(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN CAST({expr} AS BIGINT) END)"


def parse_unsigned_int(expr: str, digits: int = 9) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,{digits}}}') THEN CAST({expr} AS INTEGER) END)"


def parse_point_decimal(expr: str, scale: int) -> str:
    pattern = f"-?[0-9]{{1,12}}([.][0-9]{{1,{scale}}})?"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN CAST({expr} AS DECIMAL(18,{scale})) END)"


def parse_comma_decimal(expr: str, scale: int = 2) -> str:
    pattern = f"-?([0-9]{{1,12}}|[0-9]{{0,12}},[0-9]{{1,{scale}}})"
    value = f"CAST(replace({expr}, ',', '.') AS DECIMAL(18,{scale}))"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {value} END)"
