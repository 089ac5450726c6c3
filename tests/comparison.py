"""Compare Spark results against equivalent DuckDB queries."""

import json
import math
import re
from collections.abc import Collection
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-13)
    return found == expected


def assert_same_rows(found: list, expected: list, ordered: bool = False) -> None:
    found, expected = [tuple(row) for row in found], [tuple(row) for row in expected]
    if not ordered:
        found, expected = sorted(found, key=_sort_key), sorted(expected, key=_sort_key)
    for found_row, expected_row in zip(found, expected):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        )
        assert rows_match, f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, json_columns: Collection[str] = ()
) -> None:
    """Assert that schemas and rows match, including row order if ``sql`` ends with ORDER BY."""
    relation = connect_duckdb(data_dir).sql(sql)
    types = [
        SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in relation.types
    ]
    expected_columns = list(zip(relation.columns, types))
    assert (
        result_df.dtypes == expected_columns
    ), f"found {result_df.dtypes}, expected {expected_columns}"

    def normalize_row(row) -> list:
        return [
            (
                json.dumps(json.loads(value), sort_keys=True)
                if name in json_columns
                else value
            )
            for name, value in zip(relation.columns, row)
        ]

    ordered = re.match("ORDER BY", sql.strip().splitlines()[-1]) is not None
    assert_same_rows(
        [normalize_row(row) for row in result_df.collect()],
        [normalize_row(row) for row in relation.fetchall()],
        ordered,
    )
