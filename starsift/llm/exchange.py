"""Sharded counting of all n-grams in a corpus, and n-gram lookups against corpus-sized tables.

A join would shuffle one row per n-gram, and frequent n-grams would skew it by sending all their occurrences
to one task. Instead, each block of documents makes one request per distinct n-gram. Its requests to each
shard of the key space are packed into one message, and the responses come back in the same order to be
combined with the block's saved state. This takes two shuffles of a few bytes per n-gram, and each key occurs
at most once per block.

If there are more shards than n-grams in a block, messages degrade to single records and cost as much as the join.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from starsift.llm.tasks import (
    BLOCK_BYTES,
    ddl_to_arrow_schema,
    to_record_batch,
    blocks,
    releasing,
    get_shuffle_partitions,
)
from starsift.llm.words import from_byte_buffer, to_byte_buffer, mix, lengths_to_offsets
from starsift.sources.sizes import estimated_bytes

MAX_SHARDS = 2**23

_MESSAGES = "topic int, shard int, block long, records long, body binary"
_SCHEMA = pa.schema(
    {
        "topic": pa.int32(),
        "shard": pa.int32(),
        "block": pa.int64(),
        "records": pa.int64(),
        "body": pa.binary(),
    }
)
_NOTES_TOPIC = -1
_NO_BLOCK = -1
_INPUT_BYTES_PER_SHARD = 8 * 2**20
_FACTS_PER_SEND = 2**20
# Messages with fewer records than this are not worth the compression overhead.
_COMPRESS_FROM = 64
# Values at or above this threshold are stored separately from the small ones.
_WIDE = 0xFF0000


class ShardedRecords(NamedTuple):
    """Records of 64-bit fields and the destination shard of each, sorted by shard."""

    records: np.ndarray
    shards: np.ndarray


class RequestHandler(NamedTuple):
    """Handler for one request type. ``answer(shard, requests, lookup_records)`` returns one response per request."""

    question: np.dtype
    reply: np.dtype
    answer: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
    fact: np.dtype = np.dtype(np.int64)


def compute_shard_count(
    *dfs: DataFrame, shard_bytes: int = _INPUT_BYTES_PER_SHARD
) -> int:
    """Return a shard count that divides evenly among reducers, targeting at most ``shard_bytes`` of input per shard."""
    num_reducers = get_shuffle_partitions(dfs[0].sparkSession)
    shards_per_reducer = (
        sum(map(estimated_bytes, dfs)) // (num_reducers * shard_bytes) + 1
    )
    # Cap the count because the planner can greatly overestimate the size of a join.
    return min(num_reducers * min(shards_per_reducer, 256), MAX_SHARDS)


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition hashes into equal-width shards, so that sorted hashes map to sorted shard ids."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.min_scalar_type(shards)
    )


def map_reduce_texts(
    docs: DataFrame,
    map_fn: Callable[[pa.Array], ShardedRecords],
    record_dtype: np.dtype,
    reduce_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block of texts, shuffle the records by shard, and apply ``reduce_fn`` to each shard."""
    schema = ddl_to_arrow_schema(output_ddl)
    block_bytes = BLOCK_BYTES

    def map_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches, block_bytes):
            yield _build_messages(0, _NO_BLOCK, map_fn(rows["text"]))

    def reduce_shard(messages: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                to_record_batch(
                    reduce_fn(_deserialize_records(messages, record_dtype)), schema
                )
            ]
        )

    return _group_by_shard(docs.mapInArrow(map_blocks, _MESSAGES)).applyInArrow(
        reduce_shard, output_ddl
    )


def build_lookup_messages(
    lookup_df: DataFrame, topic: int, shard_fn: Callable[[pa.Table], ShardedRecords]
) -> DataFrame:
    """Pack the rows of a lookup table into messages for the shards that serve requests for them."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= _FACTS_PER_SEND:
                yield _build_messages(
                    topic, _NO_BLOCK, shard_fn(pa.Table.from_batches(buffered))
                )
                buffered = []
        if buffered:
            yield _build_messages(
                topic, _NO_BLOCK, shard_fn(pa.Table.from_batches(buffered))
            )

    return lookup_df.mapInArrow(pack_batches, _MESSAGES)


def scatter_gather(
    docs: DataFrame,
    request_fn: Callable[
        [pa.Array], tuple[Sequence[np.ndarray], Iterable[ShardedRecords]]
    ],
    topics: Sequence[RequestHandler],
    finalize_fn: Callable[[int, list[np.ndarray], list[np.ndarray]], Sequence[Any]],
    output_ddl: str,
    lookup_dfs: Sequence[DataFrame] = (),
    block_bytes: int | None = None,
) -> DataFrame:
    """Run sharded lookups and return the columns of ``docs`` except ``text``, followed by those in ``output_ddl``.

    ``request_fn(texts)`` returns a block's state, as integer arrays, and its requests for each topic.
    ``finalize_fn(num_rows, state, responses)`` receives that state with each topic's responses, and returns
    one column per output field.
    """
    schema, block_bytes = ddl_to_arrow_schema(output_ddl), block_bytes or BLOCK_BYTES

    def send_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in enumerate(
            blocks(batches, block_bytes), TaskContext.get().partitionId() << 32
        ):
            state, requests = request_fn(rows["text"])
            body = pickle.dumps(
                (
                    rows.drop_columns("text"),
                    [_compress(array.astype(np.int64)) for array in state],
                )
            )
            state_shard = hash_to_shard(mix(np.array([block])), MAX_SHARDS)
            yield to_record_batch(
                [[_NOTES_TOPIC], state_shard, [block], [len(rows)], [body]], _SCHEMA
            )
            for topic, sharded in enumerate(requests):
                yield _build_messages(topic, block, sharded)

    @releasing
    def handle_requests(messages: pa.Table) -> pa.Table:
        topic = messages["topic"][0].as_py()
        shard = messages["shard"][0].as_py()
        if topic == _NOTES_TOPIC:
            return messages
        handler = topics[topic]
        is_lookup = pc.field("block") == _NO_BLOCK
        requests = messages.filter(~is_lookup)
        responses = handler.answer(
            shard,
            _deserialize_records(requests, handler.question),
            _deserialize_records(messages.filter(is_lookup), handler.fact),
        )
        return requests.drop_columns("body").append_column(
            "body", _serialize_records(responses, requests["records"].to_numpy())
        )

    @releasing
    def gather_responses(messages: pa.Table) -> pa.Table:
        state_message = messages.filter(pc.field("topic") == _NOTES_TOPIC).to_pylist()[
            0
        ]
        passthrough, state = pickle.loads(state_message["body"])
        responses = [
            _deserialize_records(
                messages.filter(pc.field("topic") == topic).sort_by("shard"),
                handler.reply,
            )
            for topic, handler in enumerate(topics)
        ]
        state = [
            np.frombuffer(_decompress(compressed), np.int64) for compressed in state
        ]
        result = to_record_batch(
            finalize_fn(state_message["records"], state, responses), schema
        )
        return pa.table(
            [*passthrough.columns, *result.columns],
            names=[*passthrough.schema.names, *schema.names],
        )

    # Sort so that a task retried after executor loss produces the same blocks.
    messages_df = docs.sortWithinPartitions(*docs.columns).mapInArrow(
        send_requests, _MESSAGES
    )
    for lookup_df in lookup_dfs:
        messages_df = messages_df.union(lookup_df)
    responses_df = _group_by_shard(messages_df).applyInArrow(handle_requests, _MESSAGES)
    return responses_df.groupBy("block").applyInArrow(
        gather_responses,
        StructType(
            [*docs.drop("text").schema, *StructType.fromDDL(output_ddl)]
        ).toNullable(),
    )


def _group_by_shard(messages_df: DataFrame) -> GroupedData:
    """Group by shard and topic, assigning shards round-robin because hashing so few keys would skew the reducers."""
    return messages_df.repartitionById(
        get_shuffle_partitions(messages_df.sparkSession), "shard"
    ).groupBy("shard", "topic")


def _build_messages(topic: int, block: int, sharded: ShardedRecords) -> pa.RecordBatch:
    shard_starts = np.flatnonzero(np.diff(sharded.shards, prepend=-1))
    counts = np.diff(shard_starts, append=len(sharded.shards))
    header = [
        np.full(len(shard_starts), topic),
        sharded.shards[shard_starts],
        np.full(len(shard_starts), block),
        counts,
    ]
    return to_record_batch(
        [*header, _serialize_records(sharded.records, counts)], _SCHEMA
    )


def _compress(records: np.ndarray) -> bytes:
    """Compress records with zstd, splitting each field into byte planes so that small values form long runs.

    The first field is delta-encoded if it is sorted. Large values are stored separately, as they would break the runs.
    """
    values = (
        np.frombuffer(records.tobytes(), np.uint64)
        .reshape(-1, records.itemsize // 8)
        .T.copy()
    )
    if is_sorted := bool((values[0, 1:] >= values[0, :-1]).all()):
        values[0, 1:] = np.diff(values[0])
    narrow = (
        np.minimum(values, _WIDE)
        .astype(np.uint32)
        .view(np.uint8)
        .reshape(*values.shape, 4)
    )
    wide = values[values >= _WIDE].view(np.uint8).reshape(-1, 8)
    planes = narrow.transpose(0, 2, 1)[:, :3].tobytes(), wide.T.tobytes()
    return pickle.dumps(
        (*values.shape, is_sorted, *(zstandard.compress(part, 1) for part in planes))
    )


def _decompress(body: bytes) -> bytes:
    num_fields, num_records, is_sorted, *planes = pickle.loads(body)
    narrow, wide = (
        np.frombuffer(zstandard.decompress(part), np.uint8) for part in planes
    )
    low, middle, high = (
        narrow.reshape(num_fields, 3, num_records).transpose(1, 0, 2).astype(np.uint32)
    )
    values = (low | middle << 8 | high << 16).astype(np.uint64)
    values[values == _WIDE] = np.frombuffer(wide.reshape(8, -1).T.tobytes(), np.uint64)
    if is_sorted:
        values[0] = np.cumsum(values[0])
    return values.T.tobytes()


def _serialize_records(records: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(counts)
    should_compress = counts >= _COMPRESS_FROM
    bodies = from_byte_buffer(
        np.frombuffer(records.tobytes(), np.uint8), offsets * records.itemsize
    ).cast(pa.binary())
    compressed = [
        _compress(records[offsets[i] : offsets[i + 1]])
        for i in np.flatnonzero(should_compress)
    ]
    return pc.replace_with_mask(
        bodies, should_compress, pa.array(compressed, pa.binary())
    )


def _deserialize_records(messages: pa.Table, kind: np.dtype) -> np.ndarray:
    bodies = messages["body"].combine_chunks()
    is_compressed = messages["records"].to_numpy() >= _COMPRESS_FROM
    decompressed = [
        _decompress(body) for body in bodies.filter(is_compressed).to_pylist()
    ]
    return to_byte_buffer(
        pc.replace_with_mask(bodies, is_compressed, pa.array(decompressed, bodies.type))
    )[0].view(kind)
