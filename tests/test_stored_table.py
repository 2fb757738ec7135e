"""Test atomic writes to versioned tables."""

import pytest
from pyspark.sql.functions import raise_error

from starsift import schemas
from starsift.errors import OutputError
from starsift.sources.stored_table import VersionedTable
from tests.support import settings, values

KEY_VALUE_SCHEMA = schemas.record(key=schemas.BIGINT, value=schemas.STRING)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), KEY_VALUE_SCHEMA).coalesce(
        1
    )


def test_reader_keeps_snapshot_after_overwrite(reopen, rows):
    reopen().overwrite(rows((1, "old")))
    snapshot_df = reopen().read()
    reopen().overwrite(rows((2, "new")))
    assert (values(snapshot_df), values(reopen().read())) == (
        [(1, "old")],
        [(2, "new")],
    )
    assert len(reopen().obsolete_folders()) == 1


@pytest.mark.parametrize("large", [True, False])
def test_upsert_rewrites_only_affected_files_of_large_table(spark, reopen, rows, large):
    table = reopen()
    table.append(rows((1, "a"), (2, "b")))
    unaffected_files = set(table.files)
    table.append(rows((3, "c"), (4, "d")))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"} if large else {}
    ):
        table.merge(rows((3, None), (5, "e")), ["key"])
    assert values(reopen().read()) == [
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, "d"),
        (5, "e"),
    ]
    assert (unaffected_files < set(table.files)) == large


def test_merge_is_idempotent_per_batch(reopen, rows):
    for _ in range(2):
        reopen().merge(
            rows((1, "a")),
            ["key"],
            lambda existing, updates: existing.union(updates),
            batch="7",
        )
    assert values(reopen().read()) == [(1, "a")]


def test_failed_write_leaves_table_unchanged(reopen, rows):
    reopen().overwrite(rows((1, "kept")))
    with pytest.raises(Exception, match="lost executor"):
        reopen().overwrite(
            rows((2, "b")).withColumn(
                "value", raise_error("lost executor").cast("string")
            )
        )
    assert values(reopen().read()) == [(1, "kept")]


def test_concurrent_write_is_rejected(reopen, rows):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(rows((1, "a")))
    with pytest.raises(OutputError, match="another job"):
        second_writer.append(rows((2, "b")))
    assert values(reopen().read()) == [(1, "a")]
