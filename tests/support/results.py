"""Compare results regardless of row order."""

from contextlib import redirect_stdout
from io import StringIO

import pyarrow as pa
import pytest


def sort_rows(tuples):
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def rows(table, *columns):
    """Return the rows of a DataFrame or an Arrow table as sorted tuples."""
    if columns:
        table = table.select(list(columns))
    if not isinstance(table, pa.Table):
        table = table.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_tables_equal(actual, expected):
    """Assert that column names, types and values match, comparing doubles with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    exact_columns = [
        field.name for field in expected.schema if field.type != pa.float64()
    ]
    assert rows(actual, *exact_columns) == rows(expected, *exact_columns)
    sort_keys = [(name, "ascending") for name in exact_columns]
    for name in set(expected.column_names) - set(exact_columns):
        actual_col, expected_col = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert actual_col.is_null() == expected_col.is_null()
        expected_approx = pytest.approx(
            expected_col.drop_null().to_pylist(), rel=1e-9, abs=1e-6
        )
        assert actual_col.drop_null().to_pylist() == expected_approx


def get_physical_plan(df):
    """Return the physical plan as text."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_optimized_plan(df):
    """Return the optimized plan as text, including the source plan of each cached table."""
    return df._jdf.queryExecution().optimizedPlan().toString()
