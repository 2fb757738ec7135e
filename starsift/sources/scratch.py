"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starsift.errors import OutputError
from starsift.sources.filesystem import Folder
from starsift.sources.sizes import fits_broadcast

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"

_temp_dirs: ContextVar[list[Folder]] = ContextVar("short_lived")


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may go without."""
    checkpoint_dir = (
        spark.conf.get(SCRATCH_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise OutputError(
            f"Set {SCRATCH_DIR_CONF_KEY} to a folder that all executors share"
        )
    return _local_scratch_dir()


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="starsift-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, for outputs with no caller-specified location."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the rows to a temporary Parquet table, deleted on application exit, and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    folder = Folder(spark, path)
    folder.create_for_this_run()
    _temp_dirs.get([]).append(folder)
    rows.write.parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created in the block. Streams need this for each micro-batch."""
    token = _temp_dirs.set([])
    try:
        yield
    finally:
        for folder in _temp_dirs.get():
            folder.end_run()
        _temp_dirs.reset(token)


def with_size_stats(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a likely small DataFrame, if needed, so that the planner can tell whether to broadcast it.

    The planner estimates a filtered or aggregated DataFrame to be as large as its input.
    """
    return rows if fits_broadcast(rows) else materialize(rows, prefix)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
