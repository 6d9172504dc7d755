"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType

from claimloom import PlanTables
from claimloom.operators.skew import ROWS_PER_TASK_SETTING
from claimloom.schemas import TABLE_SPECS

# These settings force small tables through the code paths meant for very large, skewed tables.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_TASK_SETTING: "20",
}


def sample_folder(scale: str) -> str:
    """Return the path of the sample data folder for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_rows(columns: str, *values: Sequence) -> list[dict]:
    """Build row dicts from whitespace-separated column names and one tuple of values per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema. Omitted columns are null; dates and decimals may be strings."""
    schema = TABLE_SPECS[table_name].schema

    def cast_value(column: str, value):
        data_type = schema[column].dataType
        if isinstance(data_type, DateType) and isinstance(value, str):
            return date.fromisoformat(value)
        return (
            Decimal(value)
            if isinstance(data_type, DecimalType) and value is not None
            else value
        )

    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SPECS[table_name].schema
    )


def make_plan_tables(spark: SparkSession, **rows: Iterable[Mapping]) -> PlanTables:
    """Build ``PlanTables`` from the given rows. Unspecified tables are empty."""
    return PlanTables(
        lambda table_name: make_df(spark, table_name, rows.get(table_name, []))
    )


def write_folder(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write the given rows to a data folder as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SPECS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement over the tables of a data folder."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table_name in TABLE_SPECS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def collect_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, preserving row order."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values, then by their float values, with nulls first."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (False, 0) if value is None or isinstance(value, float) else (True, value)
            for value in row
        ]
        return [exact_key, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that a result has exactly the expected rows, including duplicates. Floats use a 1e-9 relative tolerance."""
    normalize = list if ordered else in_order
    actual_rows = normalize(collect_tuples(actual))
    expected_rows = normalize(map(tuple, expected))

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame, folder: str, statement: str, ordered: bool = False
) -> int:
    """Assert that a result matches a SQL statement's column names, types and rows. Return the row count."""
    actual = result.toArrow()
    expected = run_sql(folder, statement)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, collect_tuples(expected), ordered)
    return actual.num_rows


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
