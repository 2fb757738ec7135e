"""Aggregations for the customer experience report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    expr,
    size,
)

from starsift.functions.expressions import nested_literal, named_exprs
from starsift.functions.ratings import mean_valid_rating
from starsift.functions.themes import (
    ACCESS_THEME,
    RELIABILITY_THEME,
    ThemeRules,
    is_speed_complaint,
)
from starsift.operators.ranking import add_row_numbers, top_per_group, top_n_rows
from starsift.operators.relational import filter_without_pushdown
from starsift.operators.sentiment import negative_reviews
from starsift.operators.themes import mentions, tag
from starsift.operators.tokens import Tokenizer

ALL_BANKS = "All banks"


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per bank and rating, excluding null ratings."""
    return (
        reviews.filter("rating IS NOT NULL")
        .groupBy("bank", "rating")
        .agg(count("*").alias("reviews"))
    )


def speed_complaints(reviews: DataFrame) -> DataFrame:
    """Count low-rated speed complaints per bank, including banks with none, and add the overall total."""
    complaint_count = count_if(is_speed_complaint("review", "rating")).alias(
        "complaints"
    )
    bank_counts = reviews.groupBy("bank").agg(complaint_count)
    return bank_counts.withColumn(
        "total_complaints", bank_counts.agg(F.sum("complaints")).scalar()
    )


def pain_points(
    analyzed: DataFrame, min_themes: int = 2, top_themes: int = 8
) -> DataFrame:
    """Count each bank's mentions of the top themes in Negative reviews with at least ``min_themes`` themes."""
    counts = (
        negative_reviews(analyzed)
        .selectExpr(
            f"explode(IF(size(themes) >= {min_themes:d}, themes, NULL)) AS theme",
            "bank",
        )
        .filter("theme IS NOT NULL")
        .groupBy("theme", "bank")
        .agg(count("*").alias("mentions"))
    )
    totals = counts.groupBy("theme").agg(F.sum("mentions").alias("theme_total"))
    return counts.join(
        top_n_rows(totals, ["-theme_total", "theme"], top_themes, "theme_rank"), "theme"
    )


def build_scorecard(classified: DataFrame, rules: ThemeRules) -> DataFrame:
    """Compute each bank's average rating and rank, sentiment shares, and speed and reliability complaint rates."""
    is_negative = col("final_sentiment") == "Negative"
    conditions = {
        "positive_pct": col("final_sentiment") == "Positive",
        "negative_pct": is_negative,
        "slow_complaint_pct": is_speed_complaint("review", "rating"),
        "bug_complaint_pct": is_negative & (size("themes") > 0),
    }
    tagged = tag(classified, rules.only(RELIABILITY_THEME))
    flagged = tagged.select(
        "bank", "rating", *(flag.alias(name) for name, flag in conditions.items())
    )
    bank_metrics = flagged.groupBy("bank").agg(
        count("*").alias("reviews"),
        mean_valid_rating("rating").alias("avg_rating"),
        *named_exprs(
            **{name: f"count_if({name}) / count(*) * 100" for name in conditions}
        ),
    )
    numbered = add_row_numbers(
        bank_metrics, [desc_nulls_last("avg_rating"), "bank"], "place", start=1
    )
    rank_expr = "int(min(place) OVER (PARTITION BY avg_rating))"
    return numbered.selectExpr(
        *bank_metrics.columns,
        f"IF(avg_rating IS NULL, NULL, {rank_expr}) AS rating_rank",
    )


def get_top_themes(analyzed: DataFrame, rules: ThemeRules) -> DataFrame:
    """Return each bank's most frequent theme in Positive and in Negative reviews, breaking ties by rule order."""
    counts = (
        analyzed.select(
            "bank", "final_sentiment", explode_outer("themes").alias("theme")
        )
        .groupBy("bank", "final_sentiment", "theme")
        .agg(count("*").alias("reviews"))
        .withColumn("position", rules.position("theme"))
    )
    top_sql = "max(struct(reviews, -position, theme)) FILTER (WHERE theme IS NOT NULL AND final_sentiment = '{}')"
    banks = counts.groupBy("bank").agg(
        *named_exprs(praise=top_sql.format("Positive"), pain=top_sql.format("Negative"))
    )
    return banks.selectExpr(
        "bank",
        "praise.theme AS driver_theme",
        "coalesce(praise.reviews, 0) AS driver_reviews",
        "pain.theme AS pain_theme",
        "coalesce(pain.reviews, 0) AS pain_reviews",
    )


def compare_with_peers(analyzed: DataFrame, rules: ThemeRules) -> DataFrame:
    """Compare each bank's complaint rate per theme with that of all other banks, using a two-proportion z-score."""
    complaint_themes = expr("IF(final_sentiment = 'Negative', themes, NULL) AS raised")
    counts = (
        analyzed.groupBy("bank", complaint_themes)
        .agg(count("*").alias("n"))
        .withColumn("theme", explode(nested_literal(rules.names, "array<string>")))
        .groupBy("bank", "theme")
        .agg(
            *named_exprs(
                reviews="sum(n)",
                complaints="sum(IF(array_contains(raised, theme), n, 0))",
            )
        )
    )
    rates = counts.selectExpr(
        "*",
        "sum(reviews) OVER (PARTITION BY theme) - reviews AS peer_reviews",
        "sum(complaints) OVER (PARTITION BY theme) - complaints AS peer_complaints",
    ).selectExpr(
        "*",
        "complaints / reviews AS complaint_rate",
        "try_divide(peer_complaints, peer_reviews) AS peer_rate",
        "(complaints + peer_complaints) / (reviews + peer_reviews) AS pooled",
    )
    standard_error = (
        "sqrt(pooled * (1 - pooled) * (1 / reviews + try_divide(1, peer_reviews)))"
    )
    return rates.selectExpr(
        *counts.columns,
        "complaint_rate",
        "peer_rate",
        f"try_divide(complaint_rate - peer_rate, {standard_error}) AS z_score",
    )


def select_negative_quotes(analyzed: DataFrame, per_theme: int = 3) -> DataFrame:
    """Return the most negative reviews per bank and theme, deduplicated by text."""
    most_negative = expr(
        "min(struct(normalized_sentiment, review_id, rating)) AS quote"
    )
    deduped = (
        mentions(negative_reviews(analyzed))
        .groupBy("review", "bank", "theme")
        .agg(most_negative)
    )
    order = ["normalized_sentiment", "review_id"]
    ranked = top_per_group(
        deduped.select("*", "quote.*"),
        ["bank", "theme"],
        order,
        per_theme,
        "quote_rank",
    )
    return ranked.select(
        "bank",
        "theme",
        "quote_rank",
        "review_id",
        "review",
        "rating",
        "normalized_sentiment",
    )


def find_recurring_complaints(
    classified: DataFrame,
    rules: ThemeRules,
    tokenizer: Tokenizer,
    themes: Sequence[str] = (ACCESS_THEME, RELIABILITY_THEME),
    per_theme: int = 100,
) -> DataFrame:
    """Return the most frequently repeated complaints per theme, ignoring case, punctuation and stop words."""
    complaints = mentions(tag(negative_reviews(classified), rules.only(*themes)))
    non_empty = filter_without_pushdown(
        tokenizer.tokenize(complaints), col("processed_review") != ""
    )
    counts = non_empty.groupBy("theme", col("processed_review").alias("complaint")).agg(
        *named_exprs(
            reviews="count(*)",
            bank_count="count(DISTINCT bank)",
            example_review_id="min(review_id)",
        )
    )
    order = [desc("reviews"), "complaint"]
    ranked = top_per_group(
        counts.filter("reviews >= 2"), ["theme"], order, per_theme, "complaint_rank"
    )
    return ranked.select(
        "theme",
        "complaint",
        "complaint_rank",
        "reviews",
        "bank_count",
        "example_review_id",
    )


def combine_report_figures(
    ratings: DataFrame,
    sentiment: DataFrame,
    box_stats: DataFrame,
    pain_counts: DataFrame,
    complaints: DataFrame,
) -> DataFrame:
    """Union the five report tables in long format: ``figure``, ``bank``, ``item`` and ``amount``."""
    total = complaints.select("total_complaints").distinct()
    figures = [
        ratings.selectExpr("'ratings'", "bank", "string(rating)", "double(reviews)"),
        sentiment.selectExpr(
            "'sentiment'",
            "bank",
            "stack(3, 'Negative', negative_pct, 'Neutral', neutral_pct, 'Positive', positive_pct)",
        ),
        box_stats.unpivot(
            "rating",
            ["q1", "q2", "q3", "whisker_low", "whisker_high"],
            "figure",
            "amount",
        ).selectExpr("figure", f"'{ALL_BANKS}'", "string(rating)", "amount"),
        pain_counts.selectExpr("'pain_points'", "bank", "theme", "double(mentions)"),
        complaints.selectExpr(
            "'slow_complaints'", "bank", "'complaints' AS item", "double(complaints)"
        ),
        total.selectExpr(
            "'slow_complaints_total'",
            f"'{ALL_BANKS}'",
            "'complaints'",
            "double(total_complaints)",
        ),
    ]
    combined = figures[0].toDF("figure", "bank", "item", "amount")
    for figure in figures[1:]:
        combined = combined.union(figure)
    return combined
