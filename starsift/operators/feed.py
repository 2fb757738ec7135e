"""Transforms on the typed review feed, which has one record per review per fetch."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    expr,
    sha2,
    struct,
    unhex,
    when,
)

from starsift import schemas
from starsift.functions.expressions import named_exprs
from starsift.functions.ratings import is_valid_rating
from starsift.operators.ranking import add_row_numbers, top_per_group
from starsift.operators.relational import skew_safe_join

# The source app store, and the target number of most recent reviews to collect per app.
STORE = "Google Play"
REVIEWS_PER_APP = 400


class Locale(NamedTuple):
    """The language and country of a store listing. Both must match exactly."""

    lang: str = "en"
    country: str = "us"

    def matches(self) -> Column:
        return (col("lang") == self.lang) & (col("country") == self.country)


def newest_first_order() -> list[Column]:
    """Return the store listing's sort order: newest first, null timestamps last, ties in ingestion order."""
    return [desc_nulls_last("posted_at"), asc("ingest_seq")]


def get_latest_per_app(feed: DataFrame, limit: int = REVIEWS_PER_APP) -> DataFrame:
    """Return the latest records per app and locale, with their ``recency_rank``. Records are not cleaned first."""
    return top_per_group(
        feed, ["app_id", "lang", "country"], newest_first_order(), limit, "recency_rank"
    )


def collect_reviews(
    feed: DataFrame,
    registry: DataFrame,
    locale: Locale = Locale(),
    per_app: int | None = REVIEWS_PER_APP,
) -> DataFrame:
    """Return raw reviews for each registry entry: its app's latest ``per_app`` records, or all of them if None."""
    records = feed.filter(locale.matches())
    if per_app is not None:
        records = get_latest_per_app(records, per_app)
    return skew_safe_join(
        records, registry, "app_id", spread_by="ingest_seq"
    ).selectExpr(
        "ingest_seq",
        "content AS review_text",
        "score AS rating",
        "posted_at",
        f"'{STORE}' AS source",
        "bank",
        "entry_id",
    )


def lines_by_app(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Count intact and corrupt lines per app that is ``registered`` or has landed data. Both are 0 without data."""
    line_counts = named_exprs(
        intact_lines="count_if(corrupt_line IS NULL)",
        corrupt_lines="count(corrupt_line)",
    )
    registered_apps = registry.selectExpr("app_id", "true AS registered").distinct()
    return (
        registered_apps.join(
            landed.groupBy("app_id").agg(*line_counts), "app_id", "full"
        )
        .fillna(False)
        .fillna(0)
    )


def summarize_rating_changes(records: DataFrame) -> DataFrame:
    """Count each app's reviews and edits, and how many edits raised, lowered or kept a valid rating.

    Records of a review with the same text, rating and timestamp count as one version. Versions are numbered
    globally and matched to their predecessors, so no single task has to hold a review's full history.
    """
    key_cols = ["app_id", "store_review_id"]
    text_hash = unhex(sha2("content", 256)).alias("text")
    versions = records.filter("store_review_id IS NOT NULL").groupBy(
        *key_cols, text_hash, "score", "posted_at"
    )
    versions = versions.agg(F.min("ingest_seq").alias("ingest_seq")).drop("text")
    numbered = add_row_numbers(
        versions, [*key_cols, "posted_at", "ingest_seq"], "place"
    )
    # Emulate lag(): emit each version at its own row number, and as lag 1 and lag 2 at the next two.
    windows = numbered.selectExpr("*", "explode(array(0, 1, 2)) AS back").groupBy(
        *key_cols, expr("place + back")
    )
    valid_rating = when(is_valid_rating("score"), col("score"))
    new_rating, old_rating = (
        F.max(when(col("back") == lag, valid_rating)) for lag in (0, 1)
    )
    changes = windows.agg(
        *named_exprs(nearest="min(back)", earlier="max(back)"),
        (new_rating - old_rating).alias("change"),
    )
    return (
        changes.filter("nearest = 0")
        .groupBy("app_id")
        .agg(
            *named_exprs(
                reviews="count_if(earlier = 0)",
                edited_reviews="count_if(earlier = 1)",
                edits="count_if(earlier > 0)",
                raised="count_if(change > 0)",
                lowered="count_if(change < 0)",
                unchanged="count_if(change = 0)",
                unrated="count_if(earlier > 0) - count(change)",
                avg_change="avg(change)",
            )
        )
    )


def get_latest_versions(
    records: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per store review: the ``columns`` of its latest version and ``aggregates`` over all its records.

    Versions are ordered by timestamp, with nulls treated as oldest. Ties go to the last record ingested.
    """
    latest = F.max(struct("posted_at", "ingest_seq", *columns)).alias("_latest")
    records_with_id = records.filter("store_review_id IS NOT NULL")
    return (
        records_with_id.groupBy("store_review_id")
        .agg(latest, *aggregates)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def to_review_versions(feed: DataFrame) -> DataFrame:
    """Convert feed records to the schema of the current reviews table."""
    fetched_at = col("fetched_at")
    versions = feed.withColumns(
        {"first_fetched_at": fetched_at, "last_fetched_at": fetched_at}
    )
    return versions.select(*schemas.CURRENT_REVIEWS.names)


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merge versions into current reviews. The result is independent of input order, batching and duplicates."""
    fetch_range = named_exprs(
        first_fetched_at="min(first_fetched_at)", last_fetched_at="max(last_fetched_at)"
    )
    current = get_latest_versions(
        versions, ["app_id", "content", "score"], *fetch_range
    )
    return current.select(*schemas.CURRENT_REVIEWS.names)
