"""Reader for landed feed files that isolates corrupt lines, so a bad download does not affect valid records."""

import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.types import ArrayType

from starsift import schemas
from starsift.functions.expressions import evaluate_once
from starsift.sources.files import find_first_data_file, read_dataset

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}


def read_feed(
    spark: SparkSession, paths: str | Sequence[str], file_format: str | None = None
) -> DataFrame:
    """Read feed records and corrupt lines from files, directories with per-app subdirectories, or glob patterns.

    A JSON Lines line that is not exactly one complete object yields a row with only ``corrupt_line``, ``file``
    and the ``app_id`` taken from its directory name. ``corrupt_line`` and ``file`` are null for valid records.
    """
    if not isinstance(paths, str):
        return reduce(
            DataFrame.unionByName,
            (read_feed(spark, path, file_format) for path in paths),
        )
    sample_file = find_first_data_file(spark, paths)
    if not sample_file or (file_format or sample_file.file_format) != "json":
        records_df = read_dataset(spark, paths, schemas.REVIEW_FEED, file_format)
        return records_df.selectExpr(
            "*", "string(NULL) AS corrupt_line", "string(NULL) AS file"
        )

    lines_df = spark.read.text(paths, recursiveFileLookup=True).select(
        "value", "_metadata.file_path"
    )
    parsed_df = lines_df.withColumn(
        "record", explode(array(_parse_json_line(col("value"))))
    )
    is_valid = isnotnull("record")
    columns = {name: col("record")[name] for name in schemas.REVIEW_FEED.names}
    for name in set(re.findall(r"/(\w+)=", sample_file.path)) & set(columns):
        partition_value = _extract_path_part(f"/{name}=([^/]*)/").try_cast(
            schemas.REVIEW_FEED[name].dataType
        )
        columns[name] = when(is_valid, coalesce(columns[name], partition_value))
    path_app_id = coalesce(
        _extract_path_part("/app_id=([^/]*)/"), _extract_path_part("([^/]*)/[^/]*$")
    )
    columns["app_id"] = when(is_valid, columns["app_id"]).otherwise(path_app_id)
    columns |= {
        "corrupt_line": when(~is_valid, col("value")),
        "file": when(~is_valid, col("file_path")),
    }
    return parsed_df.select(*(column.alias(name) for name, column in columns.items()))


def _parse_json_line(line: Column) -> Column:
    """Parse a line into a feed record, or return null if it is not exactly one JSON object."""
    # from_json returns partial results for truncated input and ignores trailing content. Parsing the
    # line in an array, followed by a sentinel object, verifies that it ends exactly where its object does.
    sentinel = uuid.uuid4().hex
    array_type = ArrayType(
        schemas.record(schemas.REVIEW_FEED, **{sentinel: schemas.INT})
    )
    parsed = from_json(
        concat(lit("["), line, lit(f',{{"{sentinel}":1}}]')),
        array_type,
        _STRICT_JSON_OPTIONS,
    )
    return evaluate_once(
        parsed, lambda objects: when(get(objects, 1)[sentinel] == 1, get(objects, 0))
    )


def _extract_path_part(pattern: str) -> Column:
    """Extract part of ``file_path`` and URL-decode it twice, since it is escaped as a directory name and as a URI."""
    part = nullif(regexp_extract("file_path", pattern, 1), lit(""))
    for _ in range(2):
        part = try_url_decode(replace(part, lit("+"), lit("%2B")))
    return part
