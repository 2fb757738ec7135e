"""Time-series metrics. Windows run over daily, hourly or monthly aggregates, so the date range bounds their size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, floor, size, unix_seconds, window

from starsift.functions.dates import MICROS_PER_MINUTE, month_start
from starsift.functions.expressions import named_exprs
from starsift.functions.ratings import is_low_rating, mean_valid_rating
from starsift.functions.themes import RELIABILITY_THEME, ThemeRules
from starsift.operators.feed import get_latest_versions
from starsift.operators.sentiment import negative_reviews
from starsift.operators.themes import mentions, tag

BURST_GAP_MINUTES = 60


def monthly_trend(classified: DataFrame) -> DataFrame:
    """Return the review count, mean rating and negative share per bank and month.

    The previous calendar month's rating and negative share are included for comparison.
    """
    monthly = (
        classified.filter("review_date IS NOT NULL")
        .groupBy("bank", month_start("review_date").alias("review_month"))
        .agg(
            count("*").alias("reviews"),
            mean_valid_rating("rating").alias("avg_rating"),
            expr(
                "count_if(final_sentiment = 'Negative') / count(*) * 100 AS negative_pct"
            ),
        )
    )
    prev_month_window = """PARTITION BY bank ORDER BY year(review_month) * 12 + month(review_month)
                      RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    return monthly.selectExpr(
        "*",
        *(
            f"max({name}) OVER ({prev_month_window}) AS prev_{name}"
            for name in ("avg_rating", "negative_pct")
        ),
    )


def rolling_rating(facts: DataFrame, banks: DataFrame, days: int = 30) -> DataFrame:
    """Return the rolling ``days``-day and cumulative mean rating for each bank and day with reviews."""
    daily_by_id = facts.groupBy("bank_id", "review_date").agg(
        *named_exprs(day_reviews="count(*)", stars="sum(rating)")
    )
    daily = (
        daily_by_id.join(banks, "bank_id")
        .repartition("bank_name")
        .groupBy("bank_name", "review_date")
        .agg(*named_exprs(day_reviews="sum(day_reviews)", stars="sum(stars)"))
    )
    cumulative_window = "PARTITION BY bank_name ORDER BY unix_date(review_date)"
    rolling_window = (
        f"{cumulative_window} RANGE BETWEEN {days - 1:d} PRECEDING AND CURRENT ROW"
    )
    return daily.selectExpr(
        "bank_name",
        "review_date",
        "day_reviews",
        f"sum(day_reviews) OVER ({rolling_window}) AS reviews_{days}d",
        f"sum(stars) OVER ({rolling_window}) / sum(day_reviews) OVER ({rolling_window}) AS avg_rating_{days}d",
        f"sum(stars) OVER ({cumulative_window}) / sum(day_reviews) OVER ({cumulative_window}) AS avg_rating_to_date",
    )


def complaint_spikes(
    analyzed: DataFrame, days: int = 28, factor: int = 4, min_complaints: int = 5
) -> DataFrame:
    """Count daily complaints per bank and theme, and flag spikes.

    A spike has at least ``min_complaints`` and at least ``factor`` times the mean of the previous ``days`` days.
    """
    complaints = mentions(negative_reviews(analyzed).filter("review_date IS NOT NULL"))
    daily = complaints.groupBy("bank", "theme", "review_date").agg(
        count("*").alias("complaints")
    )
    baseline_window = f"""PARTITION BY bank, theme ORDER BY unix_date(review_date)
                 RANGE BETWEEN {days:d} PRECEDING AND 1 PRECEDING"""
    return daily.selectExpr(
        "*",
        f"coalesce(sum(complaints) OVER ({baseline_window}), 0) AS prior_complaints",
    ).selectExpr(
        "*",
        f"complaints >= {min_complaints:d} AND {days:d} * complaints >= {factor:d} * prior_complaints AS is_spike",
    )


def version_reliability(feed: DataFrame, rules: ThemeRules) -> DataFrame:
    """Return the rate of low-rating reliability complaints for each app version and its previous version."""
    # Tag before deduplicating edits, so that only a flag is shuffled instead of the review text.
    tagged = tag(feed, rules.only(RELIABILITY_THEME), text="content")
    flagged = tagged.withColumn("bug", is_low_rating("score") & (size("themes") > 0))
    version_stats = (
        get_latest_versions(flagged, ["app_id", "app_version", "bug"])
        .filter("app_version IS NOT NULL AND posted_at IS NOT NULL")
        .groupBy("app_id", "app_version")
        .agg(
            *named_exprs(
                first_posted_at="min(posted_at)",
                reviews="count(*)",
                bug_complaints="count_if(bug)",
            )
        )
        .selectExpr("*", "bug_complaints / reviews AS bug_rate")
    )
    release_window = "PARTITION BY app_id ORDER BY first_posted_at, app_version"
    return version_stats.selectExpr(
        "*",
        f"lag(app_version) OVER ({release_window}) AS prev_version",
        f"lag(bug_rate) OVER ({release_window}) AS prev_bug_rate",
    )


def sliding_counts(
    events: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Count ``complaints`` per bank and sliding window over ``posted_at``. Windows are aligned to UTC midnight."""
    counts = events.groupBy(
        "bank", window("posted_at", window_duration, slide_duration)
    ).agg(count("*").alias("complaints"))
    return counts.selectExpr(
        "bank", "window.start AS window_start", "window.end AS window_end", "complaints"
    )


def activity_spans(
    events: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Return the first and last ``posted_at`` and the review count per bank and ``gap_minutes`` time bucket.

    Events in the same bucket always belong to the same burst, so bursts can be built from these aggregates.
    """
    time_bucket = floor(unix_seconds("posted_at") / (60 * gap_minutes)).alias("stretch")
    spans = events.groupBy("bank", time_bucket).agg(
        *named_exprs(
            first_at="min(posted_at)", last_at="max(posted_at)", reviews="count(*)"
        )
    )
    return spans.drop("stretch")


def merge_spans(spans: DataFrame, gap_minutes: int = BURST_GAP_MINUTES) -> DataFrame:
    """Sessionize each bank's spans into bursts, merging those that overlap or are at most ``gap_minutes`` apart."""
    span_window = "PARTITION BY bank ORDER BY first_at, last_at"
    prev_max_end = f"max(last_at) OVER ({span_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr(
            "*", f"unix_micros(first_at) - unix_micros({prev_max_end}) AS pause"
        )
        .selectExpr(
            "*",
            f"count_if(pause > {gap_minutes * MICROS_PER_MINUTE:d}) OVER ({span_window}) AS burst",
        )
        .groupBy("bank", "burst")
        .agg(
            *named_exprs(
                first_at="min(first_at)", last_at="max(last_at)", reviews="sum(reviews)"
            )
        )
        .drop("burst")
    )


def extend_bursts(
    bursts: DataFrame, spans: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Merge new spans into existing bursts. Only bursts on days within the gap of a new span are re-sorted."""

    def explode_days(df: DataFrame, margin_micros: int) -> DataFrame:
        micros_per_day = 24 * 60 * MICROS_PER_MINUTE
        first_day = f"(unix_micros(first_at) - {margin_micros}) DIV {micros_per_day}"
        last_day = f"(unix_micros(last_at) + {margin_micros}) DIV {micros_per_day}"
        return df.selectExpr(
            "bank", "first_at", f"explode(sequence({first_day}, {last_day})) AS day"
        )

    affected_days = explode_days(spans, gap_minutes * MICROS_PER_MINUTE).drop(
        "first_at"
    )
    affected_keys = (
        explode_days(bursts, 0)
        .join(affected_days, ["bank", "day"], "left_semi")
        .drop("day")
    )
    affected, unaffected = (
        bursts.join(affected_keys, ["bank", "first_at"], how)
        for how in ("left_semi", "left_anti")
    )
    return unaffected.unionByName(merge_spans(affected.unionByName(spans), gap_minutes))
