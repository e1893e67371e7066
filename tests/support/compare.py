"""Table comparisons that ignore row order and tolerate floating-point error."""

import math
from collections.abc import Mapping, Sequence
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmeter.schema import TABLE_SCHEMAS

Table = DataFrame | pa.Table | Sequence[Mapping[str, Any]]


def run_sql(data_dir: str, sql: str, **tables: DataFrame | pa.Table) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir`` and any tables passed as keyword arguments."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if name in sql and name not in tables:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        for name, table in tables.items():
            connection.register(name, as_arrow(table))
        return connection.sql(sql).to_arrow_table()


def as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    """Convert a table to Arrow with timezone-naive UTC timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def collect_rows(table: Table) -> list[dict[str, Any]]:
    """Return the table's rows as dictionaries."""
    return (
        as_arrow(table).to_pylist()
        if isinstance(table, DataFrame | pa.Table)
        else list(map(dict, table))
    )


def _sort_key(row: Mapping[str, Any]) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual: Table, expected: Table, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same columns and rows. Empty tables fail, to avoid a vacuous pass."""
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    assert expected, "nothing is expected"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    assert list(actual[0]) == list(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        mismatches = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ: {actual_row} instead of {expected_row}"
