"""Helpers for building column expressions."""

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    concat,
    crc32,
    explode,
    expr,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per SQL expression, e.g. ``agg(*named_exprs(reviews="count(*)"))``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM as one JSON string and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(value)), data_type)


def sql_string_literal(text: str) -> str:
    """Return SQL for a string literal, hex-encoded so that no characters need escaping."""
    return f"string(X'{text.encode().hex()}')"


def evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return transform(array(value), func)[0]


def explode_once(values: ColumnOrName) -> Column:
    """Explode an array that is expensive to compute without re-evaluating it.

    For a plain column Spark infers a non-empty filter, which evaluates the array two more times.
    """
    return explode(concat(values))


def count_up_to(sorted_array: ColumnOrName, value: ColumnOrName) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), exponent)
        return when(
            get(sorted_array, candidate - 1) <= column(value), candidate
        ).otherwise(count)

    return aggregate(
        sequence(log2(size(sorted_array) + 1).cast("int"), lit(0)), lit(0), search_step
    )


def run_length_sql(sorted_array: str, value: str, lookback: int = 64) -> str:
    """Return SQL for the run length of ``value`` at index ``i`` of a sorted array; null unless ``i`` ends the run.

    Unlike a higher-order function, this supports codegen. The search for the start of the run is limited to
    the previous ``lookback`` elements, unless the run is longer.
    """
    start = f"IF({value} = get({sorted_array}, i - {lookback}), 0, greatest(i - {lookback}, 0))"
    search_slice = f"slice({sorted_array}, {start} + 1, i - {start} + 1)"
    return f"""CASE WHEN {value} = get({sorted_array}, i + 1) THEN NULL
                    WHEN {value} = get({sorted_array}, i - 1) THEN i - {start} + 2 - array_position({search_slice}, {value})
                    ELSE 1L END"""


def dictionary(
    entries: Mapping[str, Any], value_type: str
) -> Callable[[Column], Column]:
    """Build a constant-time lookup function for string keys that returns null for unknown keys.

    Spark scans map literals linearly, so the entries are hashed into many small buckets using CRC32,
    which gives the same result in Python and Spark.
    """
    buckets: list[dict[str, Any]] = [
        {} for _ in range(min(len(entries), 1024) + len(entries) // 8 + 1)
    ]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_maps = nested_literal(buckets, f"array<map<string,{value_type}>>")
    return lambda key: bucket_maps[crc32(key) % len(buckets)][key]
