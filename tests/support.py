"""Shared test helpers for comparing results with DuckDB, building tables and inspecting run directories."""

import io
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from importlib import import_module
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.cli import JOBS
from tallyhouse.operators.skew import BROADCAST_LIMIT_CONF_KEY
from tallyhouse.sources.tables import get_table_schema

# Force large-data code paths on small inputs: multi-partition sorts and no broadcast of dimension tables.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_CONF_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).repartition(partitions)


def make_numbered_lines_df(
    spark: SparkSession, *lines: str, file_name: str = "file"
) -> DataFrame:
    rows = [(file_name, line_no, line) for line_no, line in enumerate(lines, 1)]
    return make_df(spark, rows, "file_name string, line_no bigint, line string")


def write_table(
    directory: Path, name: str, rows: Iterable[Mapping], part: int = 0
) -> None:
    """Write one Parquet part file to an input table, filling missing columns with nulls."""
    schema = to_arrow_schema(get_table_schema(name))
    (directory / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        directory / f"{name}.parquet" / f"part-{part}.parquet",
    )


def write_files(directory: Path, files: Mapping[str, Iterable[str]]) -> str:
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats are only used as tiebreakers because of rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame's rows match the expected rows, ignoring order."""
    actual = sort_rows(df.collect())
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(directory: object) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for table in Path(directory).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's reference query from its package's `sql` module, or None if it has none."""
    package, _, _ = JOBS[job_name].__module__.rpartition(".")
    return getattr(import_module(f"{package}.sql"), job_name.upper(), None)


def assert_matches_sql(df: DataFrame, sql: str, directory: object) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    with connect_duckdb(directory) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        columns = [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        assert df.dtypes == columns, f"{df.dtypes} != {columns}"
        rows = expected.fetchall()
    assert_rows_equal(df, rows)
    return len(rows)


class SimulatedInterruption(Exception):
    """Raised to simulate an interrupted job."""


@contextmanager
def stopped_at(
    owner: type, method: str, when: Callable[..., bool] = lambda *_, **__: True
) -> Iterator[None]:
    """Patch `method` to raise whenever its arguments satisfy `when`, and assert that this interrupts the block."""
    original = getattr(owner, method)

    def maybe_interrupt(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedInterruption("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, maybe_interrupt), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def snapshot_files(directory: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def largest_partition_share(df: DataFrame) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_single_run_dir(output: Path) -> Path:
    (run_dir,) = (path for path in output.iterdir() if not path.name.startswith("."))
    return run_dir


def read_output_lines(directory: Path) -> list[str]:
    """Read all lines from the directory's part files, in file name order."""
    return [
        line
        for part in sorted(directory.glob("part-*"))
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
