"""Partition a corpus into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Splitters come from exact counts instead of sampling. Each pass over a narrow table of keys and sizes counts
the bytes below a set of probe keys, and the next pass refines the probes wherever a splitter still misses
its target. The documents themselves are shuffled only once.
"""

import math
import os
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    lpad,
    octet_length,
    row_number,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starsift.errors import InputError
from starsift.functions.expressions import nested_literal, count_up_to
from starsift.llm.tasks import (
    get_shuffle_partitions,
    temp_column_name,
    stored,
    text,
    expand_struct,
)

ROW_OVERHEAD_BYTES = 16

_PROBES_PER_PASS = 2**14
_MAX_KEY_SENTINEL = "G"


class Bucket(NamedTuple):
    """Key range, total size and row count of the rows between two adjacent probe keys."""

    lowest: str
    highest: str
    size: int
    rows: int


def assign_shards(
    docs: DataFrame, shards: int, order_by: str | None = None, tolerance: float = 0.001
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and contiguous zero-based ``slot`` within that shard.

    The size is the UTF-8 length of the text (0 if null) plus 16. Shards are range partitioned by ``order_by``,
    nulls first; integer columns are compared numerically and all others as strings. The default sort key is
    a hash of the text, which randomizes the order and keeps identical texts adjacent. Ties are broken by
    ``doc_id``, so a group too large for one shard is split across several.

    Each shard boundary is within ``tolerance`` times the mean shard size of its target, or at the nearest
    document boundary. Rows with the same key and id get consecutive slots in the same shard. Shards are
    empty only when the documents are too few or too large to fill them all.
    """
    if shards < 1:
        raise InputError("There must be at least one shard")
    key_col = temp_column_name()
    size_col = temp_column_name()
    partition_col = temp_column_name()
    size_bytes = (
        coalesce(octet_length(text()), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )
    sort_key = (
        _encode_sort_key(docs, order_by)
        if order_by
        else _to_sortable_hex(xxhash64(text()))
    )
    keyed_df = docs.withColumns(
        {
            key_col: concat(sort_key, lit("."), _encode_sort_key(docs, "doc_id")),
            size_col: size_bytes,
        }
    )

    # Sort each shard in several partitions so that the shard count does not limit parallelism.
    partitions_per_shard = math.ceil(get_shuffle_partitions(docs.sparkSession) / shards)
    num_partitions = shards * partitions_per_shard
    tolerances = [
        tolerance / shards if i % partitions_per_shard == 0 else 0.25 / num_partitions
        for i in range(1, num_partitions)
    ]
    splitters, row_offsets = find_splitters(
        stored(keyed_df.select(key_col, size_col).toDF("key", "size"), "keys"),
        tolerances,
    )
    row_offsets = [0, *row_offsets]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    assigned_df = keyed_df.withColumn(
        partition_col, count_up_to(nested_literal(splitters, "array<string>"), key_col)
    )
    repartitioned_df = assigned_df.repartitionById(num_partitions, partition_col)
    ranked_df = repartitioned_df.withColumn(
        key_col, row_number().over(Window.partitionBy(partition_col).orderBy(key_col))
    )
    assignment = struct(
        col(size_col).alias("size"),
        floor(col(partition_col) / partitions_per_shard).cast("int").alias("shard"),
        (
            nested_literal(slot_offsets, "array<bigint>")[col(partition_col)]
            + col(key_col)
            - 1
        ).alias("slot"),
    )
    return expand_struct(ranked_df, assignment).drop(key_col, size_col, partition_col)


def write_shards(
    docs: DataFrame, path: str, shards: int, order_by: str | None = None
) -> None:
    """Write the documents and their slots as Parquet, partitioned by shard. ``path`` must not already exist."""
    assign_shards(docs, shards, order_by).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def find_splitters(
    keys: DataFrame, tolerances: list[float]
) -> tuple[list[str], list[int]]:
    """Return the keys that split ``(key, size)`` rows into equal-size partitions, and the exact row count below each.

    ``tolerances`` gives each splitter's allowed error as a fraction of the total size. The probes are
    fixed-length key prefixes, so each pass is a simple aggregation that Spark combines map-side.
    """
    buckets = _build_prefix_histogram(keys, [""])
    while True:
        byte_offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        boundaries, buckets_to_refine = [], set()
        for i, tolerance in enumerate(tolerances, 1):
            target = byte_offsets[-1] * i / (len(tolerances) + 1)
            bucket_index = bisect_right(byte_offsets, target) - 1
            boundary = min(
                bucket_index,
                min(bucket_index + 1, len(buckets)),
                key=lambda candidate: abs(byte_offsets[candidate] - target),
            )
            boundaries.append(boundary)
            if (
                abs(byte_offsets[boundary] - target) > tolerance * byte_offsets[-1]
                and buckets[bucket_index].lowest != buckets[bucket_index].highest
            ):
                buckets_to_refine.add(buckets[bucket_index])
        if not buckets_to_refine:
            start_keys = [*(bucket.lowest for bucket in buckets), _MAX_KEY_SENTINEL]
            row_offsets = [0, *accumulate(bucket.rows for bucket in buckets)]
            return [start_keys[boundary] for boundary in boundaries], [
                row_offsets[boundary] for boundary in boundaries
            ]
        prefix_length = min(
            len(os.path.commonprefix([bucket.lowest, bucket.highest]))
            for bucket in buckets_to_refine
        )
        refined_buckets = _build_prefix_histogram(
            keys, [bucket.lowest[:prefix_length] for bucket in buckets_to_refine]
        )
        buckets = sorted(
            [
                *(bucket for bucket in buckets if bucket not in buckets_to_refine),
                *refined_buckets,
            ]
        )


def _build_prefix_histogram(keys: DataFrame, prefixes: list[str]) -> list[Bucket]:
    """Bucket the keys that match ``prefixes`` by their next few hex digits. All prefixes must have the same length."""
    prefix_length = len(prefixes[0])
    extra_digits = max(1, int(math.log(_PROBES_PER_PASS / len(prefixes), 16)))
    prefixes_df = keys.sparkSession.range(1).select(
        explode(nested_literal(prefixes, "array<string>")).alias("prefix")
    )
    matched_df = keys.join(
        broadcast(prefixes_df),
        substring("key", 1, prefix_length) == col("prefix"),
        "left_semi",
    )
    grouped = matched_df.groupBy(substring("key", 1, prefix_length + extra_digits))
    histogram_df = grouped.agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    return sorted(Bucket(*row[1:]) for row in histogram_df.collect())


def _encode_sort_key(docs: DataFrame, column_name: str) -> Column:
    """Encode a column as an order-preserving hex string."""
    value = docs[column_name]
    if isinstance(docs.select(value).schema[0].dataType, IntegralType):
        return coalesce(_to_sortable_hex(value.cast("long")), lit(""))
    return coalesce(concat(lit("1"), F.hex(value.cast("string"))), lit(""))


def _to_sortable_hex(value: Column) -> Column:
    return lpad(F.hex(value.bitwiseXOR(lit(-(2**63)))), 16, "0")
