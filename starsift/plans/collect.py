"""Stage one: ingest app store reviews, clean them and assign review ids."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.errors import MissingColumnsError
from starsift.operators import cleaning, feed, responses
from starsift.operators.feed import REVIEWS_PER_APP, Locale
from starsift.operators.quality import quality_checks
from starsift.plans.concurrency import run_concurrently
from starsift.sources.feed_files import read_feed
from starsift.sources.files import read_dataset, write_and_reload, write_dataset
from starsift.sources.scratch import cached

log = logging.getLogger(__name__)

RAW_REVIEWS = "raw_reviews"
CLEANED_REVIEWS = "cleaned_reviews"
COLLECTION_KPIS = "collection_kpis"
REJECTED_RESPONSES = "refused_responses"
CORRUPT_LINES = "corrupt_lines"
LINES_BY_APP = "lines_by_app"
QUALITY_CHECKS = "quality_checks"


@dataclass(frozen=True)
class CollectionResult:
    """The saved cleaned reviews and the run's ``cleaning_kpis`` metrics."""

    cleaned: DataFrame
    kpis: dict[str, float]


def ingest_responses(
    spark: SparkSession,
    responses_path: str,
    registry: DataFrame,
    output_dir: str,
    locale: Locale = Locale(),
) -> DataFrame:
    """Extract, save and return the raw reviews in app store responses. Quarantine failed and corrupt responses."""
    responses_df = read_dataset(spark, responses_path, schemas.FETCH_RESPONSES)
    with cached(
        responses.parse_responses(responses.deduplicate_responses(responses_df, locale))
    ) as parsed:
        write_dataset(
            responses.refused_responses(parsed), f"{output_dir}/{REJECTED_RESPONSES}"
        )
        return write_and_reload(
            responses.extract_reviews(parsed, registry), f"{output_dir}/{RAW_REVIEWS}"
        )


def ingest_feed(
    spark: SparkSession,
    feed_paths: str | Sequence[str],
    registry: DataFrame,
    output_dir: str,
    locale: Locale = Locale(),
    feed_format: str | None = None,
    per_app: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the feed files, then save and return the raw reviews of registered apps.

    Corrupt lines are quarantined with their source file name. Per-app line counts are also saved,
    to show which downloads were corrupt or missing.
    """
    feed_df = read_feed(spark, feed_paths, feed_format)
    collected = feed.collect_reviews(
        feed_df.filter("corrupt_line IS NULL"), registry, locale, per_app
    )
    corrupt = feed_df.filter("corrupt_line IS NOT NULL").select(
        "app_id", "file", "corrupt_line"
    )
    raw, *_ = run_concurrently(
        spark,
        lambda: write_and_reload(collected, f"{output_dir}/{RAW_REVIEWS}", file_format),
        lambda: write_dataset(corrupt, f"{output_dir}/{CORRUPT_LINES}"),
        lambda: write_dataset(
            feed.lines_by_app(feed_df, registry), f"{output_dir}/{LINES_BY_APP}"
        ),
    )
    return raw


def collect_and_clean(
    spark: SparkSession,
    feed_paths: str | Sequence[str],
    registry: DataFrame,
    output_dir: str,
    locale: Locale = Locale(),
    per_app: int | None = REVIEWS_PER_APP,
    file_format: str = "csv",
    feed_format: str | None = None,
) -> CollectionResult:
    """Snapshot each registered app's latest reviews, then clean them and save the result.

    Review ids are assigned in registry order, then from newest to oldest within each app.
    """
    raw = ingest_feed(
        spark,
        feed_paths,
        registry,
        output_dir,
        locale,
        feed_format,
        per_app,
        file_format,
    )

    def clean_and_save() -> DataFrame:
        cleaned = cleaning.clean(
            raw,
            arrival=["entry_id", "ingest_seq"],
            order=["entry_id", *feed.newest_first_order()],
        )
        return write_and_reload(cleaned, f"{output_dir}/{CLEANED_REVIEWS}", file_format)

    return _clean_with_kpis(
        clean_and_save,
        cleaning.cleaning_kpis(raw, registry, per_app or REVIEWS_PER_APP),
        output_dir,
    )


def ingest_and_clean(
    spark: SparkSession,
    responses_path: str,
    registry: DataFrame,
    output_dir: str,
    locale: Locale = Locale(),
) -> CollectionResult:
    """Ingest reviews from app store responses, clean them, and save the quality check results.

    Review ids are assigned in registry order, then by response id and record number. Each review
    keeps those two columns for lineage.
    """
    raw = ingest_responses(spark, responses_path, registry, output_dir, locale)

    def clean_and_check() -> DataFrame:
        cleaned = clean_snapshot(spark, f"{output_dir}/{RAW_REVIEWS}", output_dir)
        write_dataset(quality_checks(cleaned), f"{output_dir}/{QUALITY_CHECKS}")
        return cleaned

    return _clean_with_kpis(
        clean_and_check, cleaning.cleaning_kpis(raw, registry), output_dir
    )


def clean_snapshot(
    spark: SparkSession, raw_path: str, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Clean a full raw snapshot and return the saved result.

    Review ids follow ingestion order or, for a snapshot built from responses, entry, response and record order.
    """
    try:
        cleaned = cleaning.clean(read_dataset(spark, raw_path, schemas.RAW_REVIEWS))
    except MissingColumnsError as raw_schema_error:
        try:
            ingested = read_dataset(spark, raw_path, schemas.INGESTED_REVIEWS)
        except MissingColumnsError:
            raise raw_schema_error from None
        order_cols = ["entry_id", "response_id", "record_no"]
        cleaned = cleaning.clean(ingested, order_cols, order_cols, keep=order_cols[1:])
    return write_and_reload(cleaned, f"{output_dir}/{CLEANED_REVIEWS}", file_format)


def _clean_with_kpis(
    clean_fn: Callable[[], DataFrame], kpis: DataFrame, output_dir: str
) -> CollectionResult:
    """Run ``clean_fn`` while concurrently computing and saving the KPIs."""

    def save_kpis() -> dict[str, float]:
        return (
            write_and_reload(kpis, f"{output_dir}/{COLLECTION_KPIS}", "json")
            .first()
            .asDict()
        )

    result = CollectionResult(*run_concurrently(kpis.sparkSession, clean_fn, save_kpis))
    log.info(
        "Collected %(raw_count)d reviews against a target of %(target_count)d; "
        "%(clean_count)d are clean, a loss rate of %(loss_rate).4f",
        result.kpis,
    )
    return result
