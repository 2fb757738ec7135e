"""Ranking, row numbering and range splitting without shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, xxhash64

from starsift.functions.expressions import ColumnOrName, nested_literal
from starsift.sources.scratch import materialize

# Spark pushes a window group limit below the shuffle only for limits up to this threshold.
_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_SAMPLE_PER_SLICE = 100


def top_of_small_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based ``rank`` column. Use only for groups of bounded size."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(f"{rank} <= {limit:d}")


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank: str,
) -> DataFrame:
    """Like ``top_of_small_groups``, but for groups of any size. ``order`` must not produce ties.

    Each input partition contributes its local top rows, and a first shuffle prunes these candidates across
    all reducers. The task that ranks a hot key therefore reads from the reducers, not from every input split.
    If ``limit`` exceeds Spark's window group limit threshold, candidates are pruned in two extra stages,
    with 1,024 and then 32 buckets.
    """
    bucket_exprs = ["_part"]
    if limit > int(rows.sparkSession.conf.get(_GROUP_LIMIT_CONF)):
        bucket_exprs += ["_part % 1024", "_part % 32"]
    candidates = rows.withColumn("_part", spark_partition_id())
    for bucket_expr in bucket_exprs:
        candidates = top_of_small_groups(
            candidates.withColumn("_part", expr(bucket_expr)),
            [*group, "_part"],
            order,
            limit,
            rank,
        )
    return top_of_small_groups(
        candidates.drop("_part", rank), group, order, limit, rank
    )


def top_n_rows(
    rows: DataFrame, sort_exprs: Sequence[str], limit: int, rank: str
) -> DataFrame:
    """Return the first ``limit`` rows in ascending order of the SQL ``sort_exprs``, with a 1-based ``rank`` column."""
    top_rows = rows.orderBy(*map(expr, sort_exprs)).limit(limit)
    collected = top_rows.selectExpr(
        f"sort_array(collect_list(struct({', '.join(sort_exprs)}, struct(*) AS row))).row AS rows"
    )
    return collected.selectExpr("posexplode(rows) AS (i, row)").selectExpr(
        "row.*", f"i + 1 AS {rank}"
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[ColumnOrName], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order``, which must not produce ties.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of the
    preceding partitions. The sorted rows are materialized first because Spark could choose different
    partition boundaries on recomputation.
    """
    sorted_rows = rows.orderBy(*order).selectExpr(
        "*", "spark_partition_id() AS _slice", "monotonically_increasing_id() AS _tick"
    )
    sorted_rows = materialize(sorted_rows, "numbered")
    partition_stats = sorted(
        sorted_rows.groupBy("_slice").agg(F.min("_tick"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_row_number = start
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_id
        next_row_number += row_count
    offset = nested_literal(offsets, "array<bigint>")[col("_slice")]
    return sorted_rows.withColumn(output_col, col("_tick") + offset).drop(
        "_slice", "_tick"
    )


def approx_range_bounds(rows: DataFrame, key: str, num_splits: int) -> list[int]:
    """Return inclusive upper bounds for all but the last of ``num_splits`` roughly equal-sized ranges of ``key``.

    ``key`` must be a non-null integer column. The values with the lowest hashes are used as the sample,
    so the bounds are deterministic across reruns.
    """
    sample = sorted(
        value
        for (value,) in rows.select(key)
        .orderBy(xxhash64(key))
        .take(_SAMPLE_PER_SLICE * num_splits)
    )
    return [
        sample[(len(sample) - 1) * i // num_splits] if sample else 0
        for i in range(1, num_splits)
    ]


def split_by_range(rows: DataFrame, key: str, num_splits: int) -> list[DataFrame]:
    """Split rows into ``num_splits`` roughly equal-sized DataFrames by ascending ``key``, a non-null integer column."""
    if num_splits == 1:
        return [rows]
    bounds = approx_range_bounds(rows, key, num_splits)
    key_col = col(key)
    inner_ranges = [
        (key_col > low) & (key_col <= high) for low, high in zip(bounds, bounds[1:])
    ]
    return [
        rows.filter(condition)
        for condition in (key_col <= bounds[0], *inner_ranges, key_col > bounds[-1])
    ]
