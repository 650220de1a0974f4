"""Assertion helpers that compare DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

# Two correctly rounded results can differ by one unit in the sixth decimal place.
TOLERANCE = 1.000001e-6

SPARK_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string"}


class Result(NamedTuple):
    """Collected rows with their column names and Spark types."""

    rows: list[tuple]
    columns: list[tuple[str, str]]

    @classmethod
    def of(cls, df: "DataFrame | Result") -> "Result":
        return df if isinstance(df, cls) else cls(df.collect(), df.dtypes)

    def to_pandas(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=[name for name, _ in self.columns])


def run_sql(query: str, data_dir: str) -> Result:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return Result(result.fetchall(), list(zip(result.columns, types)))


def assert_matches_sql(df: DataFrame | Result, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the query result."""
    actual = Result.of(df)
    expected = run_sql(query, data_dir)
    assert (
        actual.columns == expected.columns
    ), f"{actual.columns} are not {expected.columns}"
    assert_rows(actual, expected.rows)


def assert_rows(df: DataFrame | Result, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has the expected rows in any order, comparing floats with a tolerance."""
    actual = sorted(Result.of(df).rows, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def _row_sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=TOLERANCE)
    return found == wanted
