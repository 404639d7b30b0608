"""Helpers for comparing the schema and rows of a Spark result with a DuckDB result or another Spark result."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapemill.schemas import INPUT_TABLES

RELATIVE_TOLERANCE = 1e-9

# These columns subtract nearly equal numbers, so their rounding error scales with the operands, not the result.
COLUMN_ABSOLUTE_TOLERANCES = {
    "macd": 1e-9,
    "z_return": 1e-9,
    "z_rsi": 1e-9,
    "z_score": 1e-9,
}
DEFAULT_ABSOLUTE_TOLERANCE = 1e-12


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the schemas and rows match, ignoring row order and allowing for floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _layout(actual) == _layout(
        expected
    ), f"{_layout(actual)} != {_layout(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(name, actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(field: pa.Field) -> str:
        return "instant" if getattr(field.type, "tz", None) else str(field.type)

    return [(field.name, get_type_name(field)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(column_name: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        absolute_tolerance = COLUMN_ABSOLUTE_TOLERANCES.get(
            column_name, DEFAULT_ABSOLUTE_TOLERANCE
        )
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=absolute_tolerance
        )
    return actual == expected
