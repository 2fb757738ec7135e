"""Readers and writers for Parquet, CSV and JSON Lines datasets. Reads always use an explicit schema."""

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starsift import schemas
from starsift.errors import (
    InputError,
    MissingColumnsError,
    MissingInputError,
    OutputError,
)
from starsift.functions.expressions import nested_literal
from starsift.sources.filesystem import Folder

FORMATS = ("parquet", "csv", "json")

# Use RFC 4180 quoting and no trimming: by default Spark escapes with backslashes and strips surrounding whitespace.
_CSV_DIALECT = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_STRICT_READ_OPTIONS = {"timeZone": "UTC", "mode": "FAILFAST"}
_WRITE_OPTIONS = {
    # Multiline CSV files are not splittable (one task reads each file), so cap the records per file.
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_OPTIONS, "maxRecordsPerFile": 1_000_000},
    "json": _TIMESTAMP_OPTIONS,
}
_READ_OPTIONS = {
    # Spark also reads "" as null unless nullValue is set to a string that never occurs in the data.
    "csv": {
        **_CSV_DIALECT,
        **_STRICT_READ_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    },
    "json": _STRICT_READ_OPTIONS,
}
# Alternative CSV header names accepted for schema columns.
_HEADER_ALIASES = {"review_date": "date", "posted_at": "date"}
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-.*|_SUCCESS.*|_temporary|spark-staging-.*)"
)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    return literal_dataframe(spark, [], schema).limit(0)


def literal_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from literal values. Unlike ``createDataFrame``, this needs no Python workers."""
    return spark.tvf.inline(nested_literal(rows, f"array<{schema.simpleString()}>"))


class DataFile(NamedTuple):
    """A data file's path, and whether it is nested in subdirectories other than ``column=value`` partitions."""

    path: str
    nested: bool

    @property
    def file_format(self) -> str:
        name = self.path.rpartition("/")[2]
        return (
            "csv"
            if ".csv" in name
            else "json" if re.search(r"\.(nd)?json", name) else "parquet"
        )


def find_first_data_file(spark: SparkSession, path: str) -> DataFile | None:
    """Return the first data file for a file path, directory or glob pattern, or None if there is none."""
    matches = Folder(spark, path).matches()
    if not matches:
        raise MissingInputError(f"Input {path} does not exist")
    stack = [
        (match, 0, False)
        for match in reversed(matches)
        if match == path or not _is_hidden(match)
    ]
    while stack:
        current_path, depth, nested = stack.pop()
        folder = Folder(spark, current_path)
        if folder.is_file():
            return DataFile(current_path, nested)
        names = folder.names()
        if "_temporary" in names and "_SUCCESS" not in names:
            raise InputError(
                f"Input {current_path} is still being written, or its job was stopped"
            )
        nested = nested or (depth > 0 and "=" not in current_path.rpartition("/")[2])
        stack += [
            (f"{current_path}/{name}", depth + 1, nested)
            for name in reversed(names)
            if not _is_hidden(name)
        ]
    return None


def read_dataset(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    file_format: str | None = None,
) -> DataFrame:
    """Read files, directories or glob patterns into one DataFrame. By default, the file extension sets the format."""
    if not isinstance(paths, str):
        return reduce(
            DataFrame.unionByName,
            (read_dataset(spark, path, schema, file_format) for path in paths),
        )
    sample = find_first_data_file(spark, paths)
    if not sample:
        return empty_dataframe(spark, schema)
    file_format = file_format or sample.file_format
    if file_format == "csv":
        return read_csv(spark, paths, schema)
    if file_format == "parquet":
        # Spark would silently read a column missing from the files as all nulls.
        _require_columns(
            paths,
            schema.names,
            spark.read.parquet(paths, recursiveFileLookup=sample.nested).columns,
        )
    return (
        _build_reader(spark, schema, file_format)
        .load(paths, recursiveFileLookup=sample.nested)
        .select(*schema.names)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV whose header contains all schema columns, in any order; extra columns are ignored.

    An empty field is null and ``""`` is an empty string. Placeholders such as ``N/A`` are not treated as null.
    """
    sample = find_first_data_file(spark, path)
    if not sample:
        return empty_dataframe(spark, schema)
    first_row = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=sample.nested
    ).head()
    header = (
        [name.strip('"') for name in first_row.value.strip("\ufeff\r").split(",")]
        if first_row
        else []
    )
    header += list(first_row.asDict())[1:] if first_row else []
    aliases = {
        alias: name
        for name, alias in _HEADER_ALIASES.items()
        if name in schema.names and name not in header
    }
    columns = [aliases.get(name, name) for name in header]
    _require_columns(path, schema.names, columns)

    # Read INT columns as DOUBLE: tools that convert nullable integers to floats write a rating as 4.0.
    types = {
        field.name: schemas.DOUBLE if field.dataType == schemas.INT else field.dataType
        for field in schema
    }
    csv_schema = schemas.record(
        **{
            raw_name: types.get(name, schemas.STRING)
            for raw_name, name in zip(header, columns)
        }
    )
    line_sep = "\r\n" if first_row.value.endswith("\r") else "\n"
    df = (
        _build_reader(spark, csv_schema, "csv")
        .load(path, lineSep=line_sep, recursiveFileLookup=sample.nested)
        .toDF(*columns)
    )
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def write_dataset(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Overwrite a dataset. Raise ``OutputError`` if the directory contains anything other than Spark output."""
    unexpected = [
        name
        for name in Folder(df.sparkSession, path).names()
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise OutputError(
            f"{path} is not overwritten, because it holds other files, such as {unexpected[0]}"
        )
    df.write.save(
        path,
        format=file_format,
        mode="overwrite",
        **_WRITE_OPTIONS.get(file_format, {}),
    )


def write_and_reload(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite a dataset and read it back, so that downstream steps do not recompute it."""
    write_dataset(df, path, file_format)
    return _build_reader(df.sparkSession, df.schema, file_format).load(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if Folder(spark, path).exists()
        else empty_dataframe(spark, schema)
    )


class BatchLog:
    """A Parquet table partitioned by batch. Writing a batch again overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self.path = path
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int | str) -> None:
        write_dataset(df.select(*self._schema.names), f"{self.path}/batch={batch_id}")

    def append(self, df: DataFrame) -> None:
        """Append rows as a new batch.

        Spark's append mode would also commit task output left behind by a killed job, duplicating those rows.
        """
        self.write(df, uuid.uuid4().hex)

    def rows(self) -> DataFrame:
        """Return all rows without the ``batch`` partition column."""
        return self.read().drop("batch")

    def read(self) -> DataFrame:
        """Return all rows, including the ``batch`` partition column."""
        return read_or_empty(
            self._spark, self.path, schemas.record(self._schema, batch=schemas.STRING)
        )

    def read_batch(self, batch_id: int | str) -> DataFrame:
        return read_or_empty(self._spark, f"{self.path}/batch={batch_id}", self._schema)

    def read_others(self, batch_id: int | str) -> DataFrame:
        """Return the rows of all batches except ``batch_id``, so that a retry of that batch sees the same rows."""
        return self.read().filter(col("batch") != str(batch_id)).drop("batch")


def _build_reader(
    spark: SparkSession, schema: StructType, file_format: str
) -> DataFrameReader:
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS.get(file_format, {}))
    )


def _require_columns(path: str, required: Sequence[str], actual: Sequence[str]) -> None:
    missing = [name for name in required if name not in actual]
    if missing:
        raise MissingColumnsError(
            f"{path} lacks the columns {missing}; it has {actual}"
        )


def _is_hidden(path: str) -> bool:
    return path.rpartition("/")[2].startswith(("_", "."))
