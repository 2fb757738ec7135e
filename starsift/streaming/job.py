"""Base class for streaming jobs with an explicit input schema, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.errors import MissingInputError
from starsift.sources.files import write_dataset
from starsift.sources.filesystem import Folder
from starsift.sources.scratch import short_lived_tables


class StreamJob(ABC):
    """Stream Parquet files from a directory, storing output tables and the checkpoint under ``output_dir``."""

    input_schema: ClassVar[StructType]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark can replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, landing_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``. If unset, process available files and stop."""
        if not Folder(self.spark, landing_dir).matches():
            raise MissingInputError(f"Landing folder {landing_dir} does not exist")
        reader = self.spark.readStream.schema(self.input_schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        writer = self.prepare(reader.parquet(landing_dir)).writeStream.outputMode(
            self.output_mode
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        write_batch = short_lived_tables()(self.store)
        return writer.foreachBatch(write_batch).start(
            checkpointLocation=f"{self.output_dir}/_checkpoint"
        )

    def catch_up(self, landing_dir: str, max_files: int | None = None) -> None:
        """Process all available files, then stop."""
        self.start(landing_dir, max_files=max_files).awaitTermination()

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Backfill by writing each historical batch to a landing directory and processing it; return the result.

        Each batch directory is named by index, row count and checksum, so rerunning an interrupted
        or completed backfill does not ingest any batch twice.
        """
        landing_dir = f"{self.output_dir}/replayed"
        already_written = False
        for index, batch_df in enumerate(batches):
            row_count, checksum = batch_df.selectExpr(
                "count(*)", "bit_xor(xxhash64(*))"
            ).first()
            batch_dir = (
                f"{landing_dir}/delivery-{index}-{row_count}-{abs(checksum or 0):x}"
            )
            already_written = "_SUCCESS" in Folder(self.spark, batch_dir).names()
            if not already_written:
                write_dataset(batch_df, batch_dir)
                self.catch_up(f"{landing_dir}/*")
        if already_written:
            self.catch_up(f"{landing_dir}/*")
        return self.result()
