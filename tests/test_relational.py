"""Test joins, ranking and graph algorithms against brute-force results, with skewed keys and many partitions."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from starsift.operators.boxplot import box_stats
from starsift.operators.graphs import connected_components
from starsift.operators.ranking import split_by_range, add_row_numbers, top_per_group
from starsift.operators.relational import skew_safe_join
from starsift.sources.sizes import repartition_small_scan
from tests.support import settings, values


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Disable broadcast joins and AQE partition coalescing to simulate cluster-scale execution."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


def test_skew_safe_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "IF(id < 6000, 0, id) AS key")
    lookup_df = spark.range(8000).selectExpr("id AS key", "-id AS name")
    joined_df = skew_safe_join(skewed_df, lookup_df, "key", spread_by="id", how="left")
    rows = values(
        joined_df.withColumn("task", spark_partition_id()), "id", "name", "task"
    )
    assert [name for _, name, _ in rows] == [0] * 6000 + [
        -n for n in range(6000, 8000)
    ] + [None] * 1000
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 9000 / 4


@pytest.mark.parametrize("row_groups, shuffled", [(1, True), (200, False)])
def test_scan_is_repartitioned_only_when_cores_would_be_idle(
    spark, tmp_path, row_groups, shuffled
):
    if spark.sparkContext.defaultParallelism < 2:
        pytest.skip("needs several cores")
    path = str(tmp_path / "ids.parquet")
    pq.write_table(
        pa.table({"id": np.arange(200_000)}), path, row_group_size=200_000 // row_groups
    )
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        df = spark.read.parquet(path)
        assert (repartition_small_scan(df, "id") is not df) == shuffled


def test_top_per_group_uses_salted_prefilter_for_large_limit(spark, capsys):
    df = spark.range(0, 60_000, numPartitions=40).selectExpr(
        "id", "IF(id % 10 = 0, id % 7, 7) AS app"
    )
    top_df = top_per_group(df, ["app"], [desc("id")], 1200, "place")
    top_df.explain()
    assert "% 32" in capsys.readouterr().out
    expected_ids = [n for n in reversed(range(60_000)) if n % 10][:1200]
    assert values(top_df.filter("app = 7"), "place", "id") == list(
        enumerate(expected_ids, 1)
    )
    assert top_df.filter("app < 7").count() == 6000


def test_split_by_range_is_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id * id AS id")
    sizes = [
        [part.count() for part in split_by_range(df.repartition(partitions), "id", 3)]
        for partitions in (1, 7)
    ]
    assert sizes[0] == sizes[1] and sum(sizes[0]) == 5000


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_under_any_partitioning(spark, partitions):
    keys = [*random.Random(3).sample(range(-(2**61), 2**61), 500), *range(500)]
    df = spark.createDataFrame([(key,) for key in keys], "key long").repartition(
        partitions
    )
    assert values(add_row_numbers(df, ["key"], "n"), "n", "key") == list(
        enumerate(sorted(keys))
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_handles_skewed_group(spark, limit):
    df = spark.range(0, 4002, numPartitions=7).selectExpr("id", "id < 4000 AS hot")
    top_rows = values(
        top_per_group(df, ["hot"], [desc("id")], limit, "place"), "hot", "place", "id"
    )
    assert top_rows == [
        (False, 1, 4001),
        (False, 2, 4000),
        *((True, n, 4000 - n) for n in range(1, limit + 1)),
    ]


def test_split_by_range_preserves_key_order_and_all_rows(spark):
    splits = [
        values(part)
        for part in split_by_range(spark.range(900).selectExpr("id * id AS k"), "k", 3)
    ]
    assert sum(splits, []) == [(n * n,) for n in range(900)]
    assert min(map(len, splits)) > 200


def test_connected_components_of_long_chain_star_and_pair(spark):
    groups = [list(range(150)), list(range(1000, 1200)), [-1, -2]]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((1000, leaf) for leaf in groups[1][1:]),
        (-1, -2),
    ]
    component_by_node = dict(
        values(connected_components(spark.createDataFrame(edges, "a long, b long")))
    )
    assert [len({component_by_node[node] for node in group}) for group in groups] == [
        1,
        1,
        1,
    ]
    assert len(set(component_by_node.values())) == 3


def test_quartiles_are_exact_across_buckets(spark):
    rng = random.Random(8)
    groups = {
        1: [-0.9, 0.6, 0.7, 0.8, 0.9, 1.0],
        2: [0.25],
        3: [0.0] * 700 + [rng.uniform(-1, 1) for _ in range(1002)],
        5: [0.9999 + rng.random() * 1e-9 for _ in range(3000)],
    }
    rows = [(rating, value) for rating, group in groups.items() for value in group]
    stats = values(
        box_stats(
            spark.createDataFrame(rows, "rating int, normalized_sentiment double")
        )
    )
    assert stats[0] == pytest.approx((1, 6, 0.625, 0.75, 0.875, 0.6, 1.0, 1))
    for row, group in zip(stats, groups.values(), strict=True):
        assert row[2:5] == pytest.approx(
            np.quantile(group, [0.25, 0.5, 0.75]), rel=1e-15, abs=1e-15
        )
