"""Compare tables as multisets of rows, with a floating-point tolerance."""

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from flatlens.sources.schemas import SOURCE_COLUMNS


def _sort_key(row: Sequence) -> tuple:
    non_floats = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_floats, tuple(
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def run_sql(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SOURCE_COLUMNS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    if expected:
        assert df.columns == list(expected[0])
    assert_same_rows(df.collect(), [row.values() for row in expected])


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.select(name).collect()]


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
