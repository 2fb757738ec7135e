"""Tests for batch job outputs, invalid input handling, failure recovery and idempotency."""

import datetime
from pathlib import Path

import pytest

from starsift import schemas
from starsift.errors import InputError, MissingInputError
from starsift.functions.themes import BANKING_THEMES, ThemeRules
from starsift.models.scorers import ModelScorer
from starsift.operators.cleaning import cleaning_kpis
from starsift.plans import analyze, collect, end_to_end, maintenance, report
from starsift.plans.incremental import BankTotals, CleanedReviews, CurrentReviews
from starsift.plans.live_report import LiveReport
from starsift.plans.warehouse import IDS_PER_PARTITION, Warehouse, load_staged
from starsift.queries import collection, reports
from starsift.queries.tables import Tables
from starsift.sources.files import write_dataset
from starsift.sources.filesystem import CommitLog
from starsift.sources.stored_table import VersionedTable, partition_by_range
from tests.support import assert_matches_sql, stopped_at, table, utc, values


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse seeded with one bank and one review (id 0)."""
    seed_review = {
        "bank_id": 0,
        "review_text": "quick fee",
        "rating": 4,
        "review_date": datetime.date(2024, 1, 1),
    }
    seeded_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    seeded_warehouse.replace(
        table(spark, schemas.BANKS, [{"bank_name": "A"}]),
        table(spark, schemas.BASE_FACTS, [seed_review]),
    )
    return seeded_warehouse


def staged(spark, *rows):
    defaults = {
        "bank": "A",
        "review": "text",
        "rating": 1.0,
        "review_date": "2024-03-01",
        "source": "Store",
    }
    return table(spark, schemas.STAGED_REVIEWS, rows, **defaults)


def list_data_files(directory):
    return {path for path in Path(directory).rglob("part-*")}


def test_cleaning_keeps_first_duplicate_and_preserves_edge_case_values(
    spark, tables, tmp_path
):
    posted_at = utc("2024-03-01T10:00")
    rows = [
        {"review_text": "Slow", "rating": 2, "source": "first"},
        {"review_text": "Slow", "rating": 2, "source": "a copy"},
        {"review_text": "Slow", "rating": 2, "posted_at": utc("2024-03-01T18:00")},
        {"review_text": None, "rating": 5},
        {"review_text": " \t\xa0", "rating": 5},
        {"review_text": " ok ", "rating": None},
        {"review_text": "ጥሩ", "rating": 6, "posted_at": None},
    ]
    raw_df = table(
        spark, schemas.RAW_REVIEWS, rows, posted_at=posted_at, source="s", bank="A"
    )
    write_dataset(raw_df, str(tmp_path / "raw"))
    cleaned_df = collect.clean_snapshot(spark, str(tmp_path / "raw"), str(tmp_path))
    assert values(cleaned_df.drop("bank")) == [
        (0, "Slow", 2, posted_at.date(), "first"),
        (1, "Slow", 2, posted_at.date(), "s"),
        (2, " ok ", None, posted_at.date(), "s"),
        (3, "ጥሩ", 6, None, "s"),
    ]
    assert values(cleaning_kpis(raw_df, tables.read("app_registry"))) == [
        pytest.approx((7, 2000, 1, 1, 1, 4, 3 / 7, 1 / 5))
    ]


def test_invalid_responses_are_quarantined_in_full(spark, tables, tmp_path):
    # Synthetic responses: one valid, one truncated and one with a fetch error.
    rows = [
        {"body": '[{"content": "fine"}]'},
        {"body": '[{"content": "cut'},
        {"body": "[{}]", "failure": "timed out"},
    ]
    responses_df = table(
        spark,
        schemas.FETCH_RESPONSES,
        rows,
        app_id="app.quiet",
        lang="en",
        country="us",
    )
    write_dataset(responses_df.union(responses_df), str(tmp_path / "landed"))
    raw_df = collect.ingest_responses(
        spark, str(tmp_path / "landed"), tables.read("app_registry"), str(tmp_path)
    )
    assert values(raw_df, "bank", "review_text") == [("Quiet Bank", "fine")]
    rejected_df = spark.read.parquet(str(tmp_path / collect.REJECTED_RESPONSES))
    assert values(rejected_df, "reason", "body") == [
        ("corrupt", rows[1]["body"]),
        ("failed", "[{}]"),
    ]


def test_missing_input_fails_stage_before_writing(spark, tables, warehouse, tmp_path):
    missing_path = str(tmp_path / "missing")
    output_dir = str(tmp_path / "out")
    paths_before = set(tmp_path.rglob("*"))
    for stage in (
        lambda: collect.collect_and_clean(
            spark, missing_path, tables.read("app_registry"), output_dir
        ),
        lambda: analyze.analyze(
            spark,
            missing_path,
            output_dir,
            tables.scorer,
            tables.rules,
            tables.tokenizer,
        ),
        lambda: load_staged(warehouse, missing_path, tables.rules),
        lambda: report.report(spark, missing_path, output_dir),
    ):
        with pytest.raises(MissingInputError, match="missing does not exist"):
            stage()
    assert set(tmp_path.rglob("*")) == paths_before


def test_report_is_skipped_for_empty_input(spark, empty_dir, tmp_path, caplog):
    metrics_df = report.report(
        spark,
        f"{empty_dir}/scored_reviews.parquet",
        str(tmp_path / "out"),
        BANKING_THEMES,
    )
    assert metrics_df.count() == 0 and not (tmp_path / "out").exists()
    assert "no report is written" in caplog.text


def test_load_without_banks_raises(spark, tmp_path):
    with pytest.raises(InputError, match="has no banks"):
        Warehouse(spark, str(tmp_path / "warehouse")).load(
            staged(spark, {"review_id": 1})
        )
    assert not list(tmp_path.iterdir())


def test_create_warehouse_discards_existing_data(tables, warehouse):
    rejected_df = warehouse.create(tables.read("app_registry"))
    assert values(rejected_df, "entry_id", "reason") == [
        (10, "bank_name_too_long"),
        (40, "app_listed_before"),
    ]
    assert values(warehouse.banks.read(), "bank_id", "app_name") == [
        (1, "app.elan"),
        (2, "app.ash"),
        (3, "app.quiet"),
    ]
    assert (
        warehouse.reviews.read().count() == 0
        and warehouse.reviews.read().schema == schemas.FACTS
    )


def test_load_recovers_from_interruption_and_is_idempotent(spark, warehouse):
    staged_df = staged(
        spark,
        {"review_id": 0},
        {"review_id": 1, "sentiment_score": 0.99995},
        {"review_id": 1},
        {"review_id": 2, "bank": "B"},
        {"review_id": 3, "rating": None, "sentiment_score": 10.0},
        {"review_id": 3, "sentiment_score": -0.12345},
    )
    with stopped_at(CommitLog, "write"):
        warehouse.load(staged_df)
    warehouse = Warehouse.open(spark, warehouse.path)
    assert warehouse.reviews.read().count() == 1

    assert warehouse.load(staged_df) == {
        "staged": 6,
        "inserted": 2,
        "conflicting": 2,
        "rejected": 1,
        "unknown_bank": 1,
    }
    quarantined_rows = values(
        warehouse.quarantine.read(), "arrival_seq", "outcome", "reasons"
    )
    assert quarantined_rows == [
        (3, "unknown_bank", None),
        (4, "rejected", "rating,sentiment_score"),
    ]
    assert warehouse.load(staged_df)["inserted"] == 0
    scores_df = warehouse.reviews.read().selectExpr(
        "review_id", "string(sentiment_score)"
    )
    assert values(scores_df) == [(0, None), (1, "1.0000"), (3, "-0.1235")]


def test_bank_totals_apply_loads_and_rewrites_exactly_once(spark, warehouse):
    BankTotals(warehouse).refresh()
    warehouse.load(staged(spark, {"review_id": 1, "rating": 1.9}))
    with stopped_at(CommitLog, "write"):
        BankTotals(warehouse).refresh()
    maintenance.backfill_analysis(warehouse.reviews, BANKING_THEMES)
    for _ in range(2):
        BankTotals(warehouse).refresh()
    assert values(BankTotals(warehouse).read()) == [("A", 2, 5, 2.5)]


def test_backfill_and_retag_recover_from_interruption_and_are_idempotent(
    spark, warehouse
):
    fact_table = warehouse.reviews
    with stopped_at(CommitLog, "write"):
        maintenance.backfill_analysis(fact_table, BANKING_THEMES)
    assert values(
        Warehouse.open(spark, warehouse.path).reviews.read(), "identified_theme"
    ) == [(None,)]
    maintenance.backfill_analysis(fact_table, BANKING_THEMES)
    non_theme_values = values(fact_table.read().drop("identified_theme"))

    rules = BANKING_THEMES.changed(["ui"], {"Fees": ["fee"]})
    assert values(maintenance.retag(fact_table, rules)) == [
        (0, 0, "User Interface & Experience", "Fees")
    ]
    assert values(fact_table.read(), "identified_theme") == [("Fees",)]
    assert values(fact_table.read().drop("identified_theme")) == non_theme_values

    version = fact_table.version
    maintenance.backfill_analysis(fact_table, BANKING_THEMES)
    assert (
        maintenance.retag(fact_table, rules).count() == 0
        and fact_table.version == version
    )


def test_archive_overwrites_and_reads_only_target_month_partition(
    spark, tables, tmp_path
):
    facts_df = tables.read("warehouse_reviews")
    archive = maintenance.MonthlyArchive(spark, str(tmp_path), schemas.BASE_FACTS)
    archive.write(facts_df)
    december_files = list_data_files(tmp_path / "review_month=2024-12-01")
    archive.replace_month(facts_df.filter("rating = 5"), datetime.date(2025, 1, 15))
    assert december_files and december_files == list_data_files(
        tmp_path / "review_month=2024-12-01"
    )

    # Corrupt the December partition so the read fails unless it is pruned.
    for path in december_files:
        path.write_bytes(b"made-up damage")
    january_df = archive.read(
        datetime.date(2025, 1, 2), datetime.date(2025, 1, 30)
    ).drop("review_month")
    assert (
        values(january_df)
        == values(facts_df.filter("rating = 5 AND review_date = '2025-01-30'"))
        != []
    )


def test_replace_month_with_empty_input_clears_partition(spark, tables, tmp_path):
    facts_df = tables.read("warehouse_reviews")
    archive = maintenance.MonthlyArchive(spark, str(tmp_path), schemas.BASE_FACTS)
    archive.write(facts_df)
    archive.replace_month(facts_df.limit(0), datetime.date(2025, 1, 15))
    assert (
        archive.read().count()
        == facts_df.filter("trunc(review_date, 'month') != '2025-01-01'").count()
        < facts_df.count()
    )


def test_theme_name_containing_comma_is_not_split(spark, tables, tmp_path):
    rules = ThemeRules({"Fees, Charges": ("fee",), "Speed": ("slow",)})
    cleaned_df = table(
        spark,
        schemas.CLEANED_REVIEWS,
        [{"review": "fee"}, {"review": "slow fee"}],
        bank="A",
    )
    write_dataset(cleaned_df, str(tmp_path / "in"))
    scorer = ModelScorer(lambda texts: [("NEGATIVE", 0.9)] * len(texts))
    analyze.analyze(
        spark,
        str(tmp_path / "in"),
        str(tmp_path),
        scorer,
        rules,
        tables.tokenizer,
        file_format="parquet",
    )
    pain_points_df = report.REPORT_TABLES["pain_points"](
        report.read_analyzed(spark, str(tmp_path / analyze.ANALYZED_REVIEWS))
    )
    assert values(pain_points_df, "theme", "mentions") == [
        ("Fees, Charges", 1),
        ("Speed", 1),
    ]


@pytest.mark.parametrize(
    "folder, pattern", [("{}", ""), ("app_id={}", ""), ("app_id={}", "*/*.jsonl")]
)
def test_corrupt_feed_lines_are_quarantined_and_counted(
    spark, tmp_path, folder, pattern
):
    # Synthetic feed files. In the first file, all lines except the first and last are deliberately malformed.
    def make_line(app_id, ingest_seq):
        app_id_field = "" if "=" in folder else f'"app_id": "{app_id}", '
        return f'{{{app_id_field}"ingest_seq": {ingest_seq}, "lang": "en", "country": "us", "score": "x", "content": " a\\n"}}'

    corrupt_lines = [
        make_line("a+b c", 2)[:-9],
        make_line("a+b c", 3) + "x",
        f"[{make_line('a+b c', 4)}]",
        f"{make_line('a+b c', 5)},{{}}",
        "null",
        "7",
    ]
    for app_id, lines in {
        "a+b c": [make_line("a+b c", 1), *corrupt_lines, make_line("a+b c", 6)],
        "other": [make_line("other", 7)],
    }.items():
        (tmp_path / "feed" / folder.format(app_id)).mkdir(parents=True)
        (tmp_path / "feed" / folder.format(app_id) / "day.jsonl").write_text(
            "\n".join(lines)
        )
    registry_df = table(
        spark,
        schemas.APP_REGISTRY,
        [{"app_id": "a+b c", "bank": "A"}, {"app_id": "silent", "bank": "B"}],
    )
    raw_df = collect.ingest_feed(
        spark, str(tmp_path / "feed" / pattern), registry_df, str(tmp_path)
    )
    assert values(raw_df, "ingest_seq", "review_text", "rating") == [
        (1, " a\n", None),
        (6, " a\n", None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / collect.CORRUPT_LINES)).filter(
        "file LIKE '%/day.jsonl'"
    )
    assert values(quarantine_df, "corrupt_line") == sorted(
        (text,) for text in corrupt_lines
    )
    counts_by_app = values(spark.read.parquet(str(tmp_path / collect.LINES_BY_APP)))
    assert counts_by_app == [
        ("a+b c", True, 2, 6),
        ("other", False, 1, 0),
        ("silent", True, 0, 0),
    ]
    assert (
        collect.clean_snapshot(
            spark, str(tmp_path / collect.RAW_REVIEWS), str(tmp_path)
        ).count()
        == 1
    )


def test_late_arriving_rows_scan_only_affected_partitions(spark, warehouse, tmp_path):
    def make_raw_reviews(*days):
        return table(
            spark,
            schemas.RAW_REVIEWS,
            [{"posted_at": utc(f"{day}T12:00")} for day in days],
            review_text="r",
        )

    cleaned_table = CleanedReviews(spark, str(tmp_path / "cleaned"))
    cleaned_table.add(make_raw_reviews("1970-01-02", "1970-01-09", "2025-06-01"))
    warehouse.load(
        staged(
            spark,
            {"review_id": IDS_PER_PARTITION},
            {"review_id": 2 * IDS_PER_PARTITION},
        )
    )
    # Corrupt the middle partition of both tables so reads fail unless it is pruned.
    middle_partition_files = list(tmp_path.rglob("part=1/part-*"))
    for path in middle_partition_files:
        path.write_bytes(b"made-up damage")
    cleaned_table.add(make_raw_reviews("1970-01-02", "2025-06-01", "2025-06-02"))
    counts = warehouse.load(
        staged(spark, {"review_id": 0}, {"review_id": 2 * IDS_PER_PARTITION + 1})
    )
    assert (len(middle_partition_files), counts["conflicting"], counts["inserted"]) == (
        2,
        1,
        1,
    )


def test_file_count_stays_bounded_over_fifty_appends(spark, tmp_path):
    versioned_table = VersionedTable(
        spark,
        str(tmp_path),
        schemas.record(id=schemas.BIGINT),
        partition_by_range("id", 1000),
    )
    for batch in range(50):
        versioned_table.append(spark.range(batch, 2000, 1000, numPartitions=1))
        assert len(versioned_table.files) <= 16
    assert values(versioned_table.read()) == [
        (start + batch,) for start in (0, 1000) for batch in range(50)
    ]


def test_live_report_retracts_counts_on_edit_and_scores_only_new_texts(spark, tmp_path):
    def make_live_report(*scorable_texts):
        predictions = dict.fromkeys(scorable_texts, ("NEGATIVE", 0.9))
        scorer = ModelScorer(lambda batch: [predictions[text] for text in batch])
        registry_df = table(
            spark, schemas.APP_REGISTRY, [{"app_id": "a", "bank": "A"}] * 2
        )
        return LiveReport(spark, str(tmp_path), registry_df, scorer, BANKING_THEMES)

    def make_batch(day, *records):
        rows = [
            dict(zip(("store_review_id", "content", "score"), record))
            for record in records
        ]
        return table(
            spark,
            schemas.REVIEW_FEED,
            rows,
            app_id="a",
            lang="en",
            country="us",
            posted_at=utc(f"{day}T12:00"),
        )

    first_batch = make_batch(
        "2025-01-01",
        ("x", "slow", 1),
        ("y", "bad", 1),
        ("z", "bad", 1),
        (None, "no id", 1),
    )
    second_batch = make_batch(
        "2025-01-02", ("x", "slow", 5), ("y", "worse", 1), ("z", " ", 1)
    )
    make_live_report("slow", "bad").refresh(first_batch)
    live_report = make_live_report("worse")
    with stopped_at(live_report.versions, "changes_since"):
        live_report.refresh(second_batch)
    live_report = make_live_report()
    assert values(live_report.counts(), "rating", "reviews", "slow_complaints") == [
        (1, 1, 1),
        (1, 2, 0),
    ]
    for replayed_batch in (second_batch, first_batch):
        live_report.refresh(replayed_batch)
    assert values(live_report.counts(), "rating", "reviews", "slow_complaints") == [
        (1, 1, 0),
        (5, 1, 0),
    ]
    assert values(live_report.unidentified.read(), "content") == [("no id",)]


def test_rerun_completes_partially_appended_batch(spark, tables, tmp_path):
    raw_df = tables.read("raw_reviews")
    cleaned_table = CleanedReviews(spark, str(tmp_path / "cleaned"))
    cleaned_table.add(raw_df.filter("bank = 'Ash Bank'"))
    cleaned_table.add(raw_df)
    assert_matches_sql(
        cleaned_table.read().drop("review_date"),
        collection.INCREMENTAL_CLEAN_LOAD_SQL,
        tables.data_dir,
    )


def test_upsert_handles_out_of_order_replayed_and_interrupted_batches(
    spark, tables, tmp_path
):
    first_batch, second_batch = tables.deliveries("review_feed", 2)
    CurrentReviews(spark, str(tmp_path)).merge(second_batch)
    rows_before = values(CurrentReviews(spark, str(tmp_path)).read())
    with stopped_at(CommitLog, "write"):
        CurrentReviews(spark, str(tmp_path)).merge(first_batch)
    current_table = CurrentReviews(spark, str(tmp_path))
    assert values(current_table.read()) == rows_before

    current_table.merge(first_batch)
    current_table.merge(second_batch)
    assert_matches_sql(
        current_table.read(), collection.UPSERT_EDITED_REVIEWS_SQL, tables.data_dir
    )
    assert values(current_table.unidentified()) == values(
        tables.read("review_feed").filter("store_review_id IS NULL")
    )


def test_restart_skips_completed_stages_and_reruns_interrupted_stage(
    spark, tables, tmp_path
):
    dependencies = (
        tables.read("app_registry"),
        tables.scorer,
        tables.rules,
        tables.tokenizer,
        tables.read("banks"),
    )
    pipeline = end_to_end.EndToEndPipeline(
        spark, tables.path("review_feed"), str(tmp_path), *dependencies
    )
    with pytest.raises(InputError, match="needs stage collect"):
        pipeline.run("load")
    with stopped_at(end_to_end, "load_analyzed", after=True):
        pipeline.run()
    assert pipeline.finished() == ["collect", "analyze"]
    analyzed_files = list_data_files(tmp_path / analyze.ANALYZED_REVIEWS)

    pipeline.run()
    assert analyzed_files == list_data_files(tmp_path / analyze.ANALYZED_REVIEWS)
    assert {path.name for path in (tmp_path / "report").iterdir()} >= set(
        report.REPORT_TABLES
    )
    assert spark.read.parquet(str(tmp_path / "quality_checks")).count() == 7
    assert pipeline.warehouse().load_counts.read().count() == 1
    assert_matches_sql(pipeline.funnel(), reports.FEED_TO_REPORT_SQL, tables.data_dir)

    with stopped_at(end_to_end, "analyze"):
        pipeline.run("analyze")
    assert pipeline.finished() == ["collect"]
