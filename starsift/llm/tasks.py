"""How Arrow code is run inside Spark tasks, with bounded memory, and joined to the caller's columns."""

import ctypes
import pickle
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources.scratch import materialize

SLICE_BYTES = 2 * 2**20
BLOCK_BYTES = 8 * 2**20
_ROW_OVERHEAD_BYTES = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text() -> Column:
    """The documents' text, as a string even if the column holds nothing but nulls."""
    return col("text").cast("string").alias("text")


def ddl_to_arrow_schema(fields: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(fields))


def to_record_batch(columns: Iterable[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Lists, NumPy or Arrow arrays as the columns of this schema."""
    typed = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(typed, schema=schema)


def release_memory() -> None:
    """Hand freed memory back to the system.

    Spark keeps idle workers for later tasks, and Arrow's and C's allocators would each hold on to their peak.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releasing(
    compute: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """A function of a group that leaves none of its working memory with the worker."""

    @wraps(compute)
    def run(group: pa.Table) -> pa.Table:
        result = compute(group)
        release_memory()
        return result

    return run


def slice_by_bytes(texts: pa.Array, size: int) -> list[slice]:
    """Consecutive rows with about ``size`` bytes in all. No text is cut."""
    lengths = (
        pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    cuts = [
        0,
        *(np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in zip(cuts, cuts[1:])]


def blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """A task's rows, regrouped so that each batch holds about ``size`` bytes of ``text``."""
    parts, held = [], 0
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], size // 8 + 1):
            parts.append(batch[rows])
            held += parts[-1].nbytes
            if held >= size:
                yield pa.concat_batches(parts)
                parts, held = [], 0
    if parts:
        yield pa.concat_batches(parts)
    release_memory()


def make_text_udf(
    compute: Callable[..., Sequence[Any]], fields: str
) -> Callable[..., Column]:
    """A function of a text column, and any further ones, that gives a struct of these fields.

    ``compute`` gets a few megabytes of texts at a time and returns one column per field.
    """
    schema = ddl_to_arrow_schema(fields)

    def run(*columns: pa.Array) -> pa.Array:
        parts = (
            compute(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0], SLICE_BYTES)
        )
        result = pa.concat_arrays(
            [to_record_batch(part, schema).to_struct_array() for part in parts]
        )
        release_memory()
        return result

    run.__name__ = compute.__name__.lstrip("_")
    return arrow_udf(run, StructType.fromDDL(fields))


def temp_column_name() -> str:
    """A column name that no input has."""
    return f"_{uuid.uuid4().hex[:12]}"


def with_temp_column(
    rows: DataFrame, value: Column, use: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    """``use(rows, value)`` with the value computed once per row, however many filters and columns need it."""
    name = temp_column_name()
    return use(rows.withColumn(name, explode(array(value))), col(name)).drop(name)


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, in place of any that have their names."""
    name = temp_column_name()
    extended = rows.withColumn(name, explode(array(struct)))
    return (
        extended.drop(*extended.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def replace_text(docs: DataFrame, rewritten: Column) -> DataFrame:
    """Take the rewritten text wherever it is not null, and bring an integer ``n_chars`` up to date."""

    def rewrite(rows: DataFrame, new: Column) -> DataFrame:
        changes = {"text": coalesce(new, "text")}
        if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
            changes["n_chars"] = coalesce(length(new), "n_chars")
        return rows.withColumns(changes)

    return with_temp_column(docs, rewritten, rewrite)


class _DeferredCall:
    """Unpickles as the result of a call."""

    def __init__(self, function: Callable[[Any], Any], argument: Any):
        self._call = function, (argument,)

    def __reduce__(self) -> tuple:
        return self._call


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object whose size the caller has bounded.

    It travels compressed and with its classes, so executors need no copy of the package.
    """
    packed = zlib.compress(cloudpickle.dumps(value), 1)
    release_memory()
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, _DeferredCall(zlib.decompress, packed))
    )


def broadcast_table(rows: DataFrame, prepare: Callable[[pa.Table], Any]) -> Broadcast:
    """Broadcast what ``prepare`` makes of a table whose size the caller has bounded.

    Tasks compress the rows and each worker unpacks them, so this process holds only the compressed bytes.
    """
    schema = to_arrow_schema(rows.schema.toNullable())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"packed": [zlib.compress(batch.cast(schema).serialize(), 1)]}
            )

    def unpack(parts: list[bytes]) -> Any:
        batches = [
            pa.ipc.read_record_batch(zlib.decompress(part), schema) for part in parts
        ]
        return prepare(pa.Table.from_batches(batches, schema))

    packed = [part for (part,) in rows.mapInArrow(pack, "packed binary").collect()]
    return broadcast_object(rows.sparkSession, _DeferredCall(unpack, packed))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark release each query's shuffle files when it ends, not at some later garbage collection."""
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows as a table in the shared folder; the shuffles that led to them are released."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, label)
