"""Helpers to compare results as multisets of rows and to run reference SQL against a data folder."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from deskwatch.schema import TABLE_SCHEMAS

TOLERANCE = 1e-9
# A square root near zero amplifies rounding error, so distances use a looser tolerance.
DISTANCE_TOLERANCE = 1e-7


def collect_records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    rows = collect_records(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, dict) and isinstance(actual, dict):
        return actual.keys() == expected.keys() and all(
            is_close(actual[name], expected[name], tolerance) for name in actual
        )
    if isinstance(expected, (list, tuple)) and isinstance(actual, (list, tuple)):
        return len(actual) == len(expected) and all(
            is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _round_floats(value, digits: int | None):
    """Recursively round floats, or replace them with None if ``digits`` is None."""
    if isinstance(value, dict):
        return [_round_floats(value[name], digits) for name in sorted(value)]
    if isinstance(value, (list, tuple)):
        return [_round_floats(item, digits) for item in value]
    if isinstance(value, float):
        return digits and round(value, digits) + 0.0
    return value


def assert_same_rows(
    actual: list, expected: list, tolerance: float = TOLERANCE
) -> None:
    def sort_key(row):
        return repr(_round_floats(row, None)), repr(_round_floats(row, 6))

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r:.1500} != {expected_row!r:.1500}"
    assert len(actual) == len(expected)


def _to_spark_type(sql_type: str) -> str:
    if sql_type.endswith("[]"):
        return f"array<{_to_spark_type(sql_type.removesuffix('[]'))}>"
    return {"VARCHAR": "string", "INTEGER": "int"}.get(sql_type, sql_type.lower())


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[dict]]:
    """Run a query in DuckDB and return its schema, as (column name, Spark type) pairs, and its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(sql)
        dtypes = [
            (name, _to_spark_type(str(sql_type)))
            for name, sql_type in zip(result.columns, result.types)
        ]
        return dtypes, [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    is_distance = "statistic" in expected_dtypes and "p_value" not in expected_dtypes
    assert_same_rows(
        collect_records(df),
        expected_rows,
        DISTANCE_TOLERANCE if is_distance else TOLERANCE,
    )
