"""Shared test helpers."""

import datetime
import math
import sys
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest

from starsift.queries import catalog


def utc(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def table(spark, schema, rows, **defaults):
    """Build a DataFrame from partial row dicts; the first column defaults to the row index."""
    filled_rows = [
        {schema.names[0]: index, **defaults, **row} for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [tuple(row.get(name) for name in schema.names) for row in filled_rows], schema
    )


def values(df, *columns):
    """Collect rows as a sorted list of tuples, with timestamps in UTC."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def get_reference_sql():
    """Return the reference SQL of each query that defines one, keyed by query name."""
    sql_by_name = {
        name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
        for name, query in catalog().items()
    }
    return {name: sql for name, sql in sql_by_name.items() if sql}


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` matches the DuckDB result in column names, non-nested types and rows; return the row count."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type == expected_field.type or actual_field.type.num_fields
        ), f"{actual_field} is {expected_field.type} in SQL"
    assert_same_rows(
        *(
            [tuple(row.values()) for row in result.to_pylist()]
            for result in (actual, expected)
        )
    )
    return actual.num_rows


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner, method, after=False):
    """Inject a failure just before (or just after) the first call to `method` and expect the block to raise it."""
    original_method = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after:
            original_method(*args, **kwargs)
        raise SimulatedJobFailure("stopped by the test")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _is_close(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs


def _sort_key(row):
    key_parts = [
        (value is not None, value)
        for value in row
        if not isinstance(value, (float, list, dict))
    ]
    return [
        (is_not_null, type(value).__name__, value if is_not_null else 0)
        for is_not_null, value in key_parts
    ]
