"""Locate and read a job's inputs from its source directory.

Each input is stored either as the Parquet table `<name>.parquet` or as raw files in their delivered format.
The table takes precedence, so the same job supports both. Invalid raw lines are always quarantined.
"""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from tallyhouse.sources import schemas
from tallyhouse.sources.delimited import (
    rename_reserved_fields,
    parse_csv_lines,
    parse_headed_lines,
)
from tallyhouse.sources.exports import (
    match_export_name,
    export_name_column,
    parse_for_reports,
)
from tallyhouse.sources.lines import scan_numbered_lines, scan_text_lines
from tallyhouse.sources.loading import read_loaded_rows
from tallyhouse.sources.runs import REJECTED, Run, set_aside
from tallyhouse.sources.screening import LINEAGE_COLUMNS
from tallyhouse.storage import Location

# Landing directories for raw files.
STORE_FILES = "store"
ORDER_FILES = "join"
WAREHOUSE_FILES = "warehouse"
LEDGER_FILES = "ledger"
# Raw line tables: one for the warehouse dimensions and bridge, and one for everything else.
FILE_LINES = "file_lines"
EXPORT_LINES = "export_lines"
STORE_DATE_FORMAT = "M/d/yyyy"
# Exports that are delivered daily and therefore have a date_export column.
DAILY_EXPORTS = ("facturation", "actifs", "utilisateurs_dynamique")
# Load jobs whose output directory can serve as a table's source.
LOAD_JOB_BY_TABLE = {
    "passages": "load_timetable_files",
    "taxi_trips": "load_trip_files",
}

_LINE_COLUMNS = (*LINEAGE_COLUMNS, "line")


def get_table_location(spark: SparkSession, source: str, name: str) -> Location:
    return Location(spark, source) / f"{name}.parquet"


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    return get_table_location(spark, source, name).exists()


def get_table_schema(name: str) -> StructType:
    """Return the declared schema of a Parquet input. Warehouse tables store amounts as the exported strings."""
    if name not in schemas.WAREHOUSE_SCHEMAS:
        return StructType.fromDDL(schemas.TABLE_SCHEMAS[name])
    fields = [
        StructField(
            field.name,
            StringType() if isinstance(field.dataType, DecimalType) else field.dataType,
        )
        for field in StructType.fromDDL(schemas.WAREHOUSE_SCHEMAS[name])
    ]
    return StructType(
        [*fields, StructField("date_export", DateType())]
        if name in DAILY_EXPORTS
        else fields
    )


def read_parquet_table(spark: SparkSession, source: str, name: str) -> DataFrame | None:
    """Read the named Parquet table, or return None if it doesn't exist in the source."""
    location = get_table_location(spark, source, name)
    return (
        spark.read.schema(get_table_schema(name)).parquet(str(location))
        if location.exists()
        else None
    )


def resolve_raw_dir(
    spark: SparkSession, source: str, delivery: str | None = None
) -> str:
    """Return the directory to read as text. Raise if it contains Parquet tables, as the required one is missing."""
    folder = (
        _resolve_delivery_dir(spark, source, delivery)
        if delivery
        else Location(spark, source)
    )
    if folder.holds("*.parquet"):
        raise FileNotFoundError(
            f"{folder} holds Parquet tables, but not the one that this job reads"
        )
    return str(folder)


def read_text_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read (file_name, line) from the `text_lines` table, or from every file in the directory."""
    if (df := read_parquet_table(spark, source, "text_lines")) is not None:
        return df.select("file_name", "line")
    return scan_text_lines(spark, resolve_raw_dir(spark, source))


def read_all_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read (folder, file_name, line_no, line) from the `file_lines` table, or recursively from raw files."""
    if (df := read_parquet_table(spark, source, FILE_LINES)) is not None:
        return df
    return scan_numbered_lines(
        spark, resolve_raw_dir(spark, source), recursive=True
    ).select("folder", *_LINE_COLUMNS)


def read_raw_lines(
    spark: SparkSession,
    source: str,
    folder: str,
    named: Sequence[str] = (),
    table: str = FILE_LINES,
) -> DataFrame:
    """Read (file_name, line_no, line) for `folder` from the raw line table `table`, or from raw files.

    If `named` is given, read only files whose name contains one of its substrings.
    """
    if (lines := read_parquet_table(spark, source, table)) is not None:
        name_matches = (
            reduce(or_, map(col("file_name").contains, named)) if named else lit(True)
        )
        return lines.filter((col("folder") == folder) & name_matches).select(
            *_LINE_COLUMNS
        )
    if not named:
        return raw_lines(spark, resolve_raw_dir(spark, source, folder))
    files = _list_raw_files(_resolve_delivery_dir(spark, source, folder))
    paths = [
        path
        for name, path in files.items()
        if any(substring in name for substring in named)
    ]
    return raw_lines(spark, paths)


def raw_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read (file_name, line_no, line) from the given files, or from every file in a directory."""
    return scan_numbered_lines(spark, paths).select(*_LINE_COLUMNS)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a transit or taxi table from Parquet, its load job's output, or `<name>*.csv` files mapped by header."""
    schema = get_table_schema(name)
    if (parquet_df := read_parquet_table(spark, source, name)) is not None:
        return parquet_df
    df = (
        read_loaded_rows(
            spark, source, LOAD_JOB_BY_TABLE[name], rename_reserved_fields(schema)
        )
        if name in LOAD_JOB_BY_TABLE
        else None
    )
    if df is None:
        lines = raw_lines(spark, str(Location(spark, source) / f"{name}*.csv"))
        df = set_aside(
            parse_headed_lines(lines, schemas.TABLE_SCHEMAS[name]),
            f"{REJECTED}_{name}_lines",
        )
    return df.select(*rename_reserved_fields(schema).names).toDF(*schema.names)


def read_sales(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read `columns` (default: all) from the `superstore` table, or from raw retail lines where they are valid."""
    columns = columns or get_table_schema("superstore").names
    if (df := read_parquet_table(spark, source, "superstore")) is None:
        df = set_aside(
            parse_sales_lines(read_raw_lines(spark, source, STORE_FILES), *columns),
            f"{REJECTED}_store_lines",
        )
    return df.select(*columns)


def parse_sales_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Parse and validate `columns` (default: all) in raw retail lines. Other fields are not validated."""
    selected_fields = [
        field
        for field in get_table_schema("superstore")
        if field.name in columns or not columns
    ]
    return parse_csv_lines(
        lines,
        schemas.SUPERSTORE_SCHEMA,
        StructType(selected_fields).toDDL(),
        STORE_DATE_FORMAT,
    )


def with_lineage(df: DataFrame) -> DataFrame:
    """Add `file_name` and `line_no` to a batch or streaming Parquet scan. Rows from raw files already have them."""
    if set(LINEAGE_COLUMNS) <= set(df.columns):
        return df
    return df.withColumns(
        {
            "file_name": col("_metadata.file_path"),
            "line_no": col("_metadata.row_index") + 1,
        }
    )


class ExportReader:
    """Reader for the warehouse inputs in a source directory. Raw files are listed once and read on demand."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark, self.source = spark, source

    def paths(self, name: str) -> list[str]:
        """Return the paths that `rows` reads for this export."""
        if has_table(self.spark, self.source, name):
            return [str(get_table_location(self.spark, self.source, name))]
        if name not in self._files:
            raise FileNotFoundError(
                f"{self.source} holds neither {name}.parquet nor export files of {name}"
            )
        return self._files[name]

    def all_paths(self) -> list[str]:
        """Return the paths of all tables and raw files that contain warehouse data."""
        names = (FILE_LINES, EXPORT_LINES, *schemas.WAREHOUSE_SCHEMAS)
        tables = (get_table_location(self.spark, self.source, name) for name in names)
        return [str(table) for table in tables if table.exists()] + sum(
            self._files.values(), []
        )

    def rows(self, name: str, run: Run | None = None) -> DataFrame:
        """Read a warehouse table from Parquet or from its raw export files.

        Rows from raw files have typed amounts, `file_name`, `line_no`, and the file's date as `date_export`.
        Rejected lines are quarantined, in `run` if provided.
        """
        if (df := read_parquet_table(self.spark, self.source, name)) is not None:
            return df
        screened = parse_for_reports(self.dated_lines(name), name)
        return (run.screen if run else set_aside)(screened, f"{REJECTED}_{name}_lines")

    def delivered_rows(self, name: str) -> DataFrame:
        """Like `rows`, for an export delivered only as lines. Read `file_lines`, falling back to raw files."""
        if not has_table(self.spark, self.source, FILE_LINES):
            return self.rows(name)
        lines = read_raw_lines(self.spark, self.source, WAREHOUSE_FILES, [name]).filter(
            export_name_column() == name
        )
        return set_aside(parse_for_reports(lines, name), f"{REJECTED}_{name}_lines")

    def dated_lines(self, name: str) -> DataFrame:
        """Read (file_name, line_no, line, date_export) for an export that has no Parquet table."""
        return scan_numbered_lines(self.spark, self.paths(name)).drop("folder")

    def delivered_lines(self) -> dict[str, DataFrame]:
        """Return the raw lines of each delivered export, keyed by export name."""
        lines = {
            name: raw_lines(self.spark, paths) for name, paths in self._files.items()
        }
        for table in (FILE_LINES, EXPORT_LINES):
            if has_table(self.spark, self.source, table):
                table_df = read_raw_lines(
                    self.spark, self.source, WAREHOUSE_FILES, table=table
                )
                for name in (
                    table_df.select("file_name")
                    .distinct()
                    .agg(collect_set(export_name_column()))
                    .first()[0]
                ):
                    export_df = table_df.filter(export_name_column() == name)
                    lines[name] = (
                        lines[name].union(export_df) if name in lines else export_df
                    )
        return lines

    @cached_property
    def _files(self) -> dict[str, list[str]]:
        paths_by_export: dict[str, list[str]] = {}
        for name, path in _list_raw_files(
            _resolve_delivery_dir(self.spark, self.source, WAREHOUSE_FILES)
        ).items():
            if export := match_export_name(name):
                paths_by_export.setdefault(export, []).append(path)
        return paths_by_export


def read_export(
    spark: SparkSession, source: str, name: str, run: Run | None = None
) -> DataFrame:
    """Read a single export. Convenience wrapper around `ExportReader.rows`."""
    return ExportReader(spark, source).rows(name, run)


def _resolve_delivery_dir(spark: SparkSession, source: str, delivery: str) -> Location:
    """Return the delivery's subdirectory if it exists, otherwise the source directory."""
    subfolder = Location(spark, source) / delivery
    return subfolder if subfolder.is_folder() else Location(spark, source)


def _list_raw_files(folder: Location) -> dict[str, str]:
    """Map file names to paths, skipping hidden files and Parquet tables."""
    if not folder.is_folder():
        raise FileNotFoundError(f"{folder} is not a folder")
    file_names = (
        name
        for name in folder.names()
        if not name.startswith((".", "_")) and not name.endswith(".parquet")
    )
    return {name: str(folder / name) for name in file_names}
