"""End-to-end tests that run and chain CLI commands as a user would."""

import pytest

from starsift import cli, schemas
from starsift.cli import main
from starsift.models.scorers import ModelScorer
from starsift.plans.warehouse import Warehouse
from tests.support import table, utc, values


@pytest.fixture
def starsift(spark, odd_dir, tmp_path):
    return lambda command: main(command.format(data=odd_dir, out=tmp_path).split())


def test_pipeline_stages_run_end_to_end_via_csv(spark, starsift, tmp_path):
    for command in (
        "collect --feed {data}/review_feed.parquet --registry {data}/app_registry.parquet --output {out} --per-app 50",
        "analyze --input {out}/cleaned_reviews --output {out} --lexicon {data}/sentiment_lexicon.parquet",
        "create-warehouse --registry {data}/app_registry.parquet --warehouse {out}/warehouse",
        "load --input {out}/analyzed_reviews --warehouse {out}/warehouse",
        "report --input {out}/analyzed_reviews --output {out}/report --summary {out}/no_summary_here",
        "outline --input {out}/analyzed_reviews --output {out}/outline",
        "verify --warehouse {out}/warehouse",
        "retag --warehouse {out}/warehouse --rules {data}/theme_rules.parquet",
        "backfill --warehouse {out}/warehouse",
        "archive --warehouse {out}/warehouse --output {out}/archive",
    ):
        assert starsift(command) == 0
    facts_df = Warehouse.open(spark, str(tmp_path / "warehouse")).reviews.read()
    assert 50 < facts_df.filter("identified_theme IS NOT NULL").count() <= 100
    assert (
        spark.read.csv(
            str(tmp_path / "report" / "speed_complaints"), header=True
        ).count()
        == 4
    )
    assert (
        next((tmp_path / "outline").glob("part-*"))
        .read_text()
        .startswith("# Customer experience report\n")
    )


@pytest.mark.parametrize(
    "line, saved",
    [
        (
            "ingest --input {data}/fetch_responses.parquet --registry {data}/app_registry.parquet",
            "raw_reviews",
        ),
        (
            "clean --input {data}/raw_reviews.parquet --format parquet",
            "cleaned_reviews",
        ),
        (
            "score --input {data}/scored_reviews.parquet --lexicon {data}/sentiment_lexicon.parquet",
            "",
        ),
    ],
)
def test_standalone_job_writes_output(spark, starsift, tmp_path, line, saved):
    assert starsift(line + " --output {out}/result") == 0
    assert spark.read.parquet(str(tmp_path / "result" / saved)).count() > 100


def test_stream_processes_input_directory_in_bounded_micro_batches(
    spark, starsift, odd_dir, tmp_path
):
    command = (
        "stream speed-alerts --input {out}/landing --output {out}/alerts --max-files 1"
    )
    assert starsift(command) == 2
    spark.read.parquet(f"{odd_dir}/raw_reviews.parquet").repartition(2).write.parquet(
        str(tmp_path / "landing")
    )
    assert starsift(command) == 0
    assert len(list((tmp_path / "alerts" / "events").glob("data-*"))) == 2


def test_quality_check_sets_exit_code(starsift, tmp_path, capsys):
    (tmp_path / "good.csv").write_text(
        "review_id,review,rating,review_date,source,bank\n0,N/A,5,2024-03-01,s,A\n"
    )
    assert starsift("check --input {out}/good.csv --min-rows 1") == 0
    assert starsift("check --input {data}/scored_reviews.parquet --min-rows 1") == 1
    capsys.readouterr()
    assert starsift("check --input {out}/missing") == 1
    assert [
        line for line in capsys.readouterr().out.splitlines() if "FAILED" in line
    ] == ["FAILED min_rows: 0"]


def test_missing_warehouse_prints_error_to_stderr(starsift, capsys):
    assert starsift("verify --warehouse {out}/missing") == 2
    assert "error: There is no warehouse at" in capsys.readouterr().err


def test_named_query_writes_output(spark, starsift, tmp_path):
    assert starsift("query verify_warehouse {data} --output {out}/result") == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_run_processes_entire_feed_and_save_writes_full_results(
    spark, starsift, tmp_path
):
    apps = [{"bank": f"Bank {i}", "app_id": f"app{i}"} for i in range(60)]
    table(spark, schemas.APP_REGISTRY, apps).write.parquet(str(tmp_path / "apps"))
    records = [
        {"app_id": f"app{max(i - 450, 0)}", "content": f"fee {i}"} for i in range(510)
    ]
    feed_df = table(
        spark,
        schemas.REVIEW_FEED,
        records,
        lang="en",
        country="us",
        score=3,
        posted_at=utc("2025-01-01T12:00"),
    )
    feed_df.write.parquet(str(tmp_path / "feed"))
    table(
        spark, schemas.THEME_RULES, [{"theme": "Fees", "keywords": ["fee"]}]
    ).write.parquet(str(tmp_path / "rules"))
    for command in (
        "run --feed {out}/feed --registry {out}/apps --lexicon {data}/sentiment_lexicon.parquet --output {out}/run",
        "verify --warehouse {out}/run/warehouse --save {out}/verified",
        "retag --warehouse {out}/run/warehouse --rules {out}/rules --save {out}/retagged",
    ):
        assert starsift(command) == 0
    assert values(spark.read.parquet(str(tmp_path / "verified")), "review_count") == [
        (1,)
    ] * 59 + [(451,)]
    assert spark.read.parquet(str(tmp_path / "retagged")).count() == 510


def test_ingested_reviews_are_cleaned_checked_scored_once_and_analyzed(
    spark, starsift, tmp_path, monkeypatch
):
    # Synthetic responses; the second contains a duplicate of a review in the first.
    format_record = (
        '{{"content": "{}", "score": 4, "at": "2025-01-01T12:00:00Z"}}'.format
    )
    rows = [
        {"body": f"[{format_record('b')}, {format_record('a')}]"},
        {"body": f"[{format_record('a')}, {format_record('c')}]"},
    ]
    responses_df = table(
        spark,
        schemas.FETCH_RESPONSES,
        rows,
        app_id="app.quiet",
        lang="en",
        country="us",
    )
    responses_df.write.parquet(str(tmp_path / "landed"))
    scorers = iter(
        [
            ModelScorer(lambda texts: [("NEGATIVE", 0.9)] * len(texts)),
            ModelScorer(lambda texts: 1 / 0),
        ]
    )
    monkeypatch.setattr(cli, "_scorer", lambda *_: next(scorers))
    for command in (
        "ingest --input {out}/landed --registry {data}/app_registry.parquet --output {out}",
        "clean --input {out}/raw_reviews --output {out}",
        "check --input {out}/cleaned_reviews --min-rows 3",
        "score --input {out}/cleaned_reviews --output {out}/scores",
        "analyze --input {out}/cleaned_reviews --scores {out}/scores --output {out} --format parquet",
    ):
        assert starsift(command) == 0
    actual = values(
        spark.read.parquet(str(tmp_path / "analyzed_reviews")),
        "review_id",
        "review",
        "final_sentiment",
    )
    assert actual == [(0, "b", "Negative"), (1, "a", "Negative"), (2, "c", "Negative")]
