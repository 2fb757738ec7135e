import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import exchange

INT64_STRATEGY = (
    st.integers(-(2**63), 2**63 - 1)
    | st.integers(0, 300)
    | st.integers(exchange._WIDE - 1, exchange._WIDE + 1)
)
RECORD_DTYPE = np.dtype([("word", np.int64), ("n", np.int64), ("weight", np.float64)])


@given(
    st.lists(st.tuples(INT64_STRATEGY, INT64_STRATEGY, st.floats()), min_size=1),
    st.lists(st.integers(1, 200)),
    st.booleans(),
)
@settings(deadline=None, database=None)
def test_small_and_large_messages_round_trip_losslessly(rows, sizes, ascending):
    records = np.resize(np.array(rows, RECORD_DTYPE), sum(sizes))
    if ascending:
        records = records[np.argsort(records["word"].astype(np.uint64))]
    messages = exchange._build_messages(
        0, 0, exchange.ShardedRecords(records, np.repeat(np.arange(len(sizes)), sizes))
    )
    assert messages["records"].to_pylist() == sizes
    assert (
        exchange._deserialize_records(
            pa.Table.from_batches([messages]), RECORD_DTYPE
        ).tobytes()
        == records.tobytes()
    )


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, exchange.MAX_SHARDS))
@settings(deadline=None, database=None)
def test_hash_to_shard_is_monotonic_and_spans_shard_range(hashes, num_shards):
    shard_ids = exchange.hash_to_shard(
        np.array([0, *sorted(hashes), 2**64 - 1], np.uint64), num_shards
    ).tolist()
    assert shard_ids == sorted(shard_ids) and (shard_ids[0], shard_ids[-1]) == (
        0,
        num_shards - 1,
    )
