"""Data-quality checks on cleaned reviews and on the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from starsift.functions.dates import MICROS_PER_DAY, to_utc_date
from starsift.functions.expressions import named_exprs
from starsift.functions.ratings import is_valid_rating
from starsift.functions.text import has_text
from starsift.operators.cleaning import deduplicate_reviews
from starsift.operators.feed import REVIEWS_PER_APP
from starsift.operators.relational import skew_safe_join

# Minimum number of cleaned reviews required for analysis, and the columns that must not be null.
MIN_REVIEWS = 1200
CRITICAL_COLUMNS = ("review_id", "review", "rating", "review_date", "bank")


def quality_checks(cleaned: DataFrame, min_rows: int = MIN_REVIEWS) -> DataFrame:
    """Run the row count, not-null and rating range checks in a single pass, returning one row per check."""
    observed = cleaned.agg(
        *named_exprs(
            min_rows="count(*)",
            **{f"not_null_{c}": f"count_if({c} IS NULL)" for c in CRITICAL_COLUMNS},
        ),
        count_if(~is_valid_rating("rating")).alias("rating_bounds"),
    )
    return observed.unpivot([], None, "check_name", "observed").selectExpr(
        "*",
        f"IF(check_name = 'min_rows', observed >= {min_rows:d}, observed = 0) AS passed",
    )


def collection_coverage(
    raw: DataFrame, registry: DataFrame, target: int = REVIEWS_PER_APP
) -> DataFrame:
    """Check clean reviews against the target count and quality rules for each bank in the registry or raw data."""
    reviews = deduplicate_reviews(raw).withColumns(
        {"kept": has_text("review_text"), "rated": is_valid_rating("rating")}
    )
    bank_stats = reviews.groupBy("bank").agg(
        *named_exprs(
            raw_count="sum(copies)",
            clean_count="count_if(kept)",
            bad_ratings="count_if(kept AND NOT rated)",
            missing_dates="count_if(kept AND posted_at IS NULL)",
        ),
        to_utc_date(expr("min(IF(kept, posted_at, NULL))")).alias("first_date"),
        to_utc_date(expr("max(IF(kept, posted_at, NULL))")).alias("last_date"),
    )
    registered_banks = registry.selectExpr("bank", "true AS registered").distinct()
    return (
        bank_stats.join(registered_banks, "bank", "full")
        .fillna(0)
        .selectExpr(
            "bank",
            "registered IS NOT NULL AS registered",
            "raw_count",
            "clean_count",
            f"greatest({target:d} - clean_count, 0) AS shortfall",
            "bad_ratings",
            "missing_dates",
            "first_date",
            "last_date",
            f"clean_count >= {target:d} AND bad_ratings = 0 AND missing_dates = 0 AS passed",
        )
    )


def feed_quality_by_day(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Count total, incomplete, late (by more than a day) and unregistered records per UTC fetch date.

    ``feed`` may be a streaming DataFrame.
    """
    registered_apps = registry.selectExpr("app_id", "true AS registered").distinct()
    return (
        skew_safe_join(
            feed, registered_apps, "app_id", spread_by="ingest_seq", how="left"
        )
        .groupBy(to_utc_date("fetched_at").alias("fetch_date"))
        .agg(
            count("*").alias("records"),
            count_if(~has_text("content")).alias("missing_text"),
            count_if(~is_valid_rating("score")).alias("bad_rating"),
            *named_exprs(
                missing_time="count_if(posted_at IS NULL)",
                late_records=f"count_if(unix_micros(fetched_at) - unix_micros(posted_at) > {MICROS_PER_DAY})",
                unregistered="count_if(registered IS NULL)",
            ),
        )
    )
