"""Tests for file readers and writers."""

import csv
import datetime
import random
from unittest import mock

import pytest

from starsift import schemas
from starsift.errors import InputError, MissingInputError, OutputError
from starsift.sources.files import (
    BatchLog,
    read_csv,
    read_dataset,
    write_and_reload,
    write_dataset,
)
from starsift.sources.scratch import materialize, get_scratch_dir
from starsift.sources.summary_csv import read_summary_csv
from tests.support import table, utc, values


@pytest.fixture(scope="module")
def awkward(spark):
    # Synthetic texts built from characters and tokens that are edge cases for CSV parsers.
    fragments = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "\0",
        "\ufeff",
        "\x85",
        "😀",
        "N/A",
        "null",
    ]
    rng = random.Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(2000)),
    ]
    rows = [{"review_text": text, "bank": text} for text in texts]
    return table(
        spark,
        schemas.RAW_REVIEWS,
        [*rows, {"rating": 3, "posted_at": utc("2024-03-01T23:59:59.000001")}],
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_round_trip_preserves_values(awkward, tmp_path, file_format):
    assert values(
        write_and_reload(awkward, str(tmp_path / "out"), file_format)
    ) == values(awkward)


def test_csv_output_is_compatible_with_stdlib_reader(awkward, tmp_path):
    write_dataset(awkward, str(tmp_path), "csv")
    texts_by_seq = {}
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            texts_by_seq |= {
                int(row["ingest_seq"]): row["review_text"]
                for row in csv.DictReader(csv_file)
            }
    assert texts_by_seq == {
        key: text or "" for key, text in values(awkward, "ingest_seq", "review_text")
    }


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "cleaned.csv"
    path.write_bytes(
        b'bank,review_id,note,review,rating,date,source\r\nAsh,0,x,"a\r\nb",5.0,2024-03-01,Store\r\n'
    )
    row = read_dataset(spark, str(path), schemas.CLEANED_REVIEWS).first()
    assert row == (0, "a\r\nb", 5, datetime.date(2024, 3, 1), "Store", "Ash")


def test_read_csv_reports_missing_columns_and_missing_path(spark, tmp_path):
    (tmp_path / "a.csv").write_text("review_id,text\n1,hello\n")
    with pytest.raises(InputError, match="lacks the columns.*'review'"):
        read_csv(spark, str(tmp_path), schemas.CLEANED_REVIEWS)
    with pytest.raises(MissingInputError, match="nowhere"):
        read_csv(spark, str(tmp_path / "nowhere"), schemas.CLEANED_REVIEWS)


def test_parquet_input_with_missing_columns_raises(spark, tmp_path):
    write_dataset(spark.range(1).toDF("review_id"), str(tmp_path))
    with pytest.raises(InputError, match="lacks the columns.*'review'"):
        read_dataset(spark, str(tmp_path), schemas.CLEANED_REVIEWS)


def test_partially_written_input_raises(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(InputError, match="still being written"):
        read_dataset(spark, str(tmp_path), schemas.CLEANED_REVIEWS)


def test_multiple_inputs_are_unioned(spark, tmp_path):
    paths = [str(tmp_path / file_format) for file_format in ("json", "parquet")]
    for path, file_format in zip(paths, ("json", "parquet")):
        write_dataset(
            table(spark, schemas.REVIEW_FEED, [{"content": file_format}]),
            path,
            file_format,
        )
    assert values(read_dataset(spark, paths, schemas.REVIEW_FEED), "content") == [
        ("json",),
        ("parquet",),
    ]


def test_overwrite_replaces_output_but_refuses_to_delete_unrelated_files(
    spark, tmp_path
):
    write_dataset(spark.range(5), str(tmp_path), "csv")
    assert write_and_reload(spark.range(2), str(tmp_path), "csv").count() == 2
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(OutputError, match="notes.txt"):
        write_dataset(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_batch_log_overwrites_existing_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), schemas.record(id=schemas.BIGINT))
    assert log.read().count() == 0
    for batch_id, row_count in [(0, 1), (1, 5), (1, 2)]:
        log.write(spark.range(row_count), batch_id)
    assert values(log.read()) == [(0, "0"), (0, "1"), (1, "1")]
    assert values(log.read_others(1)) == [(0,)]


def test_append_ignores_task_output_from_killed_job(spark, tmp_path):
    spark.range(5).write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_0_0000_m_000000")
    )
    log = BatchLog(spark, str(tmp_path), schemas.record(id=schemas.BIGINT))
    for _ in range(2):
        log.append(spark.range(1))
    assert values(log.rows()) == [(0,), (0,)]


def test_summary_csv_parses_single_quoted_values(spark, tmp_path):
    path = tmp_path / "summary.csv"
    path.write_text(
        "bank,theme_distribution,top_keywords\n"
        'Ash,"{\'General/Other\': 85.2, \'A, B & C\': 14.8}","[\'best\', ""it\'s""]"\n'
    )
    row = read_summary_csv(spark, str(path)).first()
    assert row.theme_distribution == [("General/Other", 85.2), ("A, B & C", 14.8)]
    assert row.top_keywords == ["best", "it's"]


def test_summary_csv_does_not_evaluate_cells(spark, tmp_path):
    path = tmp_path / "summary.csv"
    marker_dir = tmp_path / "trace"
    # Synthetic code injection payload that would create a directory if evaluated.
    path.write_text(
        f"bank,theme_distribution,top_keywords\nAsh,__import__('os').mkdir('{marker_dir}'),[]\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_summary_csv(spark, str(path)).collect()
    assert not marker_dir.exists()


def test_missing_summary_logs_warning(spark, tmp_path, caplog):
    assert read_summary_csv(spark, str(tmp_path / "nowhere")).count() == 0
    assert "no themes summary" in caplog.text


def test_materialize_writes_to_checkpoint_dir(spark):
    assert get_scratch_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        get_scratch_dir(spark) in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        conf={}, sparkContext=mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(OutputError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)
