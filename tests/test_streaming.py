"""Test streaming jobs with late data, duplicates, failures and restarts."""

import datetime
from pathlib import Path

import pytest

from starsift import schemas
from starsift.models.scorers import LexiconScorer
from starsift.plans.incremental import BankTotals
from starsift.plans.warehouse import Warehouse, load_staged
from starsift.queries.tables import Tables
from starsift.sources.scratch import get_scratch_dir
from starsift.streaming import monitors, stages
from tests.support import (
    assert_matches_sql,
    get_reference_sql,
    stopped_at,
    table,
    utc,
    values,
)

NOON = utc("2025-01-01T12:00")


def loading(tables, folder):
    warehouse = Warehouse(tables.spark, folder)
    if not warehouse.reviews.version:
        warehouse.replace(tables.read("banks"), tables.read("warehouse_reviews"))
    return stages.WarehouseLoading(warehouse, tables.rules)


# Query name -> (source table, job factory). The factory builds a new job instance, as a restarted process would.
JOBS = {
    "stream_ingest_responses": (
        "fetch_responses",
        lambda t, folder: stages.ResponseIngestion(
            t.spark, folder, t.read("app_registry")
        ),
    ),
    "stream_clean_reviews": (
        "raw_reviews",
        lambda t, folder: stages.ReviewCleaning(t.spark, folder),
    ),
    "stream_analyze_feed": (
        "review_feed",
        lambda t, folder: stages.FeedAnalysis(
            t.spark, folder, t.read("app_registry"), t.scorer, t.rules
        ),
    ),
    "stream_load_warehouse": ("staged_reviews", loading),
    "stream_daily_sentiment": (
        "scored_reviews",
        lambda t, folder: monitors.DailySentiment(t.spark, folder),
    ),
    "stream_quality_monitor": (
        "review_feed",
        lambda t, folder: monitors.FeedQuality(t.spark, folder, t.read("app_registry")),
    ),
    "stream_newest_rating": (
        "review_feed",
        lambda t, folder: monitors.RecentRating(t.spark, folder),
    ),
    "stream_slow_complaint_alerts": (
        "raw_reviews",
        lambda t, folder: monitors.SpeedAlerts(t.spark, folder),
    ),
    "stream_complaint_bursts": (
        "raw_reviews",
        lambda t, folder: monitors.ComplaintBursts(t.spark, folder),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_batch_written_but_not_checkpointed_is_applied_exactly_once(
    spark, odd_dir, tmp_path, name
):
    tables = Tables(spark, odd_dir)
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    source, make_job = JOBS[name]
    first_batch, second_batch = tables.deliveries(source, 2)
    first_batch.write.parquet(landing_dir)
    job = make_job(tables, output_dir)
    with stopped_at(job, "store", after=True):
        job.catch_up(landing_dir)

    second_batch.write.parquet(landing_dir, mode="append")
    job = make_job(tables, output_dir)
    job.catch_up(landing_dir)
    assert_matches_sql(job.result(), get_reference_sql()[name], odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_rerun_of_interrupted_replay_matches_clean_run(spark, odd_dir, tmp_path, name):
    tables = Tables(spark, odd_dir)
    source, make_job = JOBS[name]
    job = make_job(tables, str(tmp_path))
    with stopped_at(job, "catch_up", after=True):
        job.replay(tables.deliveries(source, 2))
    assert_matches_sql(
        make_job(tables, str(tmp_path)).replay(tables.deliveries(source, 2)),
        get_reference_sql()[name],
        odd_dir,
    )


def test_recreated_warehouse_clears_state_and_reloads_same_files(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    landing_dir = str(tmp_path / "landing")
    tables.read("staged_reviews").write.parquet(landing_dir)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    totals_per_run = []
    totals = BankTotals(warehouse)
    for _ in range(2):
        warehouse.create(tables.read("app_registry"))
        assert all(
            df.isEmpty()
            for df in (
                totals.read(),
                warehouse.last_verification(),
                warehouse.quarantine.rows(),
            )
        )
        stages.WarehouseLoading(warehouse, tables.rules).catch_up(landing_dir)
        totals.refresh()
        totals_per_run.append(values(totals.read().drop("rating_sum")))
        load_staged(warehouse, landing_dir, tables.rules)
    assert (
        totals_per_run[0]
        == totals_per_run[1]
        == values(warehouse.last_verification())
        != []
    )


def test_batch_cleans_up_scratch_tables(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    scratch_dir = Path(get_scratch_dir(spark))
    join_scorer = LexiconScorer(tables.read("sentiment_lexicon"), inline_bytes=0)
    job = stages.FeedAnalysis(
        spark, str(tmp_path), tables.read("app_registry"), join_scorer, tables.rules
    )
    paths_before = set(scratch_dir.iterdir())
    assert job.replay([tables.read("review_feed")]).count() > 0
    assert set(scratch_dir.iterdir()) == paths_before


def test_redelivered_response_is_deduplicated(spark, tmp_path):
    # Synthetic responses; the second one is corrupt.
    rows = [{"body": '[{"content": "fine"}]'}, {"body": "<html>"}]
    responses = table(
        spark, schemas.FETCH_RESPONSES, rows, app_id="a", lang="en", country="us"
    )
    job = stages.ResponseIngestion(
        spark, str(tmp_path), table(spark, schemas.APP_REGISTRY, [{"app_id": "a"}])
    )
    assert values(job.replay([responses, responses]), "review_text") == [("fine",)]
    assert values(job.quarantine.read(), "response_id", "reason") == [(1, "corrupt")]


def test_speed_complaints_are_written_to_separate_table(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    job = JOBS["stream_analyze_feed"][1](tables, str(tmp_path))
    flagged = job.replay([tables.read("review_feed")]).filter("slow_complaint")
    assert values(job.complaints.read(), *flagged.columns) == values(flagged) != []


def test_late_review_merges_two_bursts(spark, tmp_path):
    def make_reviews(*minutes):
        rows = [{"posted_at": NOON + datetime.timedelta(minutes=m)} for m in minutes]
        return table(spark, schemas.RAW_REVIEWS, rows, bank="A", rating=1)

    job = monitors.ComplaintBursts(spark, str(tmp_path))
    assert [
        row[-1] for row in values(job.replay([make_reviews(0, 60, 180, 240.001)]))
    ] == [2, 1, 1]
    bursts = values(job.replay([make_reviews(120, 60)]))
    assert (
        bursts[0] == ("A", NOON, NOON + datetime.timedelta(hours=3), 4)
        and len(bursts) == 2
    )


def test_late_record_enters_window_only_if_recent_enough(spark, tmp_path):
    def make_records(*days):
        rows = [
            {"ingest_seq": day, "score": day, "posted_at": NOON.replace(day=day)}
            for day in days
        ]
        return table(
            spark, schemas.REVIEW_FEED, rows, app_id="a", lang="en", country="us"
        )

    job = monitors.RecentRating(spark, str(tmp_path), size=2)
    result = job.replay([make_records(2, 5), make_records(1, 4)])
    assert values(result) == [("a", 2, 4.5, NOON.replace(day=4), NOON.replace(day=5))]


def test_running_stream_updates_output_table(spark, tmp_path):
    day = NOON.date()
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = monitors.DailySentiment(spark, str(tmp_path / "output"))
    query = job.start(str(landing_dir), every="100 milliseconds")
    try:
        for rating, expected in [(5, (0, 1, 0, 5.0)), (2, (0, 2, 0, 3.5))]:
            review = table(
                spark,
                schemas.SCORED_REVIEWS,
                [{"rating": rating}],
                bank="A",
                review_date=day,
            )
            review.coalesce(1).write.parquet(str(landing_dir), mode="append")
            # Wait twice: the first call may return after a directory listing that began before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
            assert values(job.result()) == [("A", day, *expected)]
    finally:
        query.stop()
