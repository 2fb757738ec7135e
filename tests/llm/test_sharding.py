import random
from itertools import accumulate, groupby

import pytest

from starsift.errors import InputError
from starsift.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_only_adds_columns,
    documents,
    get_executed_plan,
    generate_text,
    edge_case_documents,
)
from tests.support import settings


def collect_shard_layout(sharded_df):
    """Return rows sorted by shard and slot, asserting that each shard's slots are contiguous from zero."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    for _, shard_rows in groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))
    return rows


def test_shard_boundaries_are_within_tolerance_with_many_duplicate_texts(spark):
    texts = ["the same text"] * 2000 + [
        generate_text(seed, seed % 9) for seed in range(4000)
    ]
    docs = documents(spark, texts)
    with settings(spark, {"spark.sql.shuffle.partitions": "30"}):
        sharded_df = assign_shards(docs, 12, tolerance=0.005)
        assert (
            get_executed_plan(sharded_df).count("Exchange")
            == get_executed_plan(docs).count("Exchange") + 1
        )
        rows = collect_shard_layout(sharded_df)
    assert sorted((row.doc_id, row.size) for row in rows) == [
        (i, len(text.encode()) + 16) for i, text in enumerate(texts)
    ]
    boundaries = list(
        accumulate(
            sum(row.size for row in shard_rows)
            for _, shard_rows in groupby(rows, lambda row: row.shard)
        )
    )
    assert len(boundaries) == 12
    assert all(
        abs(boundary - i * boundaries[-1] / 12) <= 0.005 * boundaries[-1] / 12
        for i, boundary in enumerate(boundaries, 1)
    )


def test_zero_tolerance_gives_optimal_shard_boundaries(spark):
    ids = random.Random(0).sample(range(-(10**12), 10**12), 300)
    docs = documents(spark, ["é" * (i * 37 % 500) for i in range(300)], ids)
    rows = collect_shard_layout(assign_shards(docs, 7, order_by="doc_id", tolerance=0))
    assert [row.doc_id for row in rows] == sorted(ids)
    offsets = [0, *accumulate(row.size for row in rows)]
    for shard in range(1, 7):
        target = offsets[-1] * shard / 7
        assert abs(sum(row.size for row in rows if row.shard < shard) - target) == min(
            abs(offset - target) for offset in offsets
        )


def test_string_sort_key_orders_nulls_first_and_breaks_ties_by_id(spark, tmp_path):
    langs = [
        random.Random(seed).choice([None, "", "a", "ab", "b", "é"])
        for seed in range(90)
    ]
    write_shards(
        documents(spark, ["text"] * 90, lang=langs),
        str(tmp_path / "shards"),
        9,
        order_by="lang",
    )
    rows = collect_shard_layout(spark.read.parquet(str(tmp_path / "shards")))
    assert [row.doc_id for row in rows] == sorted(
        range(90), key=lambda i: (langs[i] is not None, langs[i] or "", i)
    )
    assert [row.shard for row in rows] == [i // 10 for i in range(90)]


@pytest.mark.parametrize("shards", [1, 40])
def test_assigns_shard_and_slot_to_all_edge_case_rows(spark, shards):
    docs = edge_case_documents(spark)
    sharded_df = assign_shards(docs, shards)
    assert_only_adds_columns(sharded_df, docs, ["size", "shard", "slot"])
    assert all(0 <= row.shard < shards for row in collect_shard_layout(sharded_df))


def test_rejects_zero_shards(spark):
    with pytest.raises(InputError):
        assign_shards(documents(spark, []), 0)
