"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same dataset."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from devpulse.catalogue import Query
from devpulse.definitions import with_shared_relations
from devpulse.session import map_concurrently


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def run_reference_query(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL that may reference the definitions' shared relations, and return the sorted rows."""
    return collect_sorted_rows(run_sql(data_dir, with_shared_relations(sql)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(map(_normalize_value, column.to_pylist()) for column in table.columns),
        strict=True,
    )
    indices_floats_last = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    return sorted(
        rows, key=lambda row: [_get_sort_key(row[i]) for i in indices_floats_last]
    )


def assert_matches_sql(
    spark: SparkSession, query: Query, sql: str, data_dirs: list[str]
) -> None:
    """Assert that a query matches the SQL on each dataset, concurrently in separate sessions."""

    def compare_on_dataset(data_dir: str) -> None:
        try:
            actual = query(spark.newSession(), data_dir)
            expected = run_sql(data_dir, sql)
            assert actual.columns == expected.column_names
            assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
        except Exception as error:
            error.add_note(f"on the dataset {data_dir}")
            raise

    map_concurrently(spark, compare_on_dataset, data_dirs)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists of rows are equal, allowing for floating-point rounding."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_estimates_within_tolerance(
    estimates: list[int], exact_counts: list[int]
) -> None:
    """Assert that 99% of estimates are within 5% or 2 of the exact count, and all within 15% or 5."""
    errors = [
        (abs(estimate - n), n)
        for estimate, n in zip(estimates, exact_counts, strict=True)
    ]
    assert all(error <= max(5, 0.15 * n) for error, n in errors)
    assert sum(error > max(2, 0.05 * n) for error, n in errors) <= 0.01 * len(errors)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _get_sort_key(value) -> tuple:
    return value is None, repr(value) if isinstance(value, dict | list) else value


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
