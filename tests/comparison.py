"""Helpers for comparing results row by row with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aerocohort.plans.sql import build_statement


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run a named SQL statement against the tables in ``data_dir``."""
    return run_query(build_statement(name), data_dir)


def run_query(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(query).to_arrow_table()


def strip_timezones(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to timezone-naive UTC."""
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    table = strip_timezones(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that two results contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            collect_rows(result) if isinstance(result, DataFrame) else result,
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that a job's schema and rows match the result of its SQL statement."""
    actual = strip_timezones(result_df.toArrow())
    expected = strip_timezones(run_sql(name, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-7)
    return actual == expected


def _sort_key(row: Sequence) -> list[tuple]:
    """Sort by non-float columns first, so floating-point error rarely affects row order."""
    exact = [
        (index, repr(item))
        for index, item in enumerate(row)
        if not isinstance(item, float)
    ]
    return [exact, [round(item, 9) for item in row if isinstance(item, float)]]
