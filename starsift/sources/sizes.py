"""DataFrame size estimates for broadcast and repartitioning decisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# The minimum input size worth a task, and the per-core size above which a scan already has enough splits.
_MIN_TASK_BYTES = 64 * 2**10
_LARGE_SCAN_BYTES = 256 * 2**20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planner will broadcast the table, by ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across the cores before expensive text processing; ``key`` is a unique column.

    A few small files, or a few large row groups, would leave most cores idle. Other input is not shuffled.
    """
    size_bytes = estimated_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if num_tasks < 2 or size_bytes > num_tasks * _LARGE_SCAN_BYTES:
        return df
    active_partitions = df.rdd.getNumPartitions()
    if 2 * active_partitions > num_tasks >= 2 * len(df.inputFiles()):
        # A Parquet split is empty unless it contains a row group. Counting non-empty splits reads only footers.
        active_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(num_tasks, key) if 2 * active_partitions <= num_tasks else df
