"""Sentiment classification, per-bank aggregates and agreement with star ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, isnotnull

from starsift.functions.expressions import named_exprs
from starsift.functions.ratings import is_valid_rating, mean_valid_rating
from starsift.functions.sentiment import (
    SENTIMENT_CLASSES,
    NEUTRAL_THRESHOLD,
    rating_to_sentiment,
    sentiment_class,
    signed_sentiment,
)


def classify(scored: DataFrame, threshold: float = NEUTRAL_THRESHOLD) -> DataFrame:
    """Add the signed ``normalized_sentiment`` and its class, ``final_sentiment``."""
    signed = scored.withColumn(
        "normalized_sentiment", signed_sentiment("sentiment_label", "sentiment_score")
    )
    return signed.withColumn(
        "final_sentiment", sentiment_class("normalized_sentiment", threshold)
    )


def negative_reviews(classified: DataFrame) -> DataFrame:
    """Return the reviews classified as Negative."""
    return classified.filter("final_sentiment = 'Negative'")


def class_counts() -> list[Column]:
    """Return aggregate expressions that count reviews per class, named ``negative``, ``neutral`` and ``positive``."""
    return named_exprs(
        **{
            name.lower(): f"count_if(final_sentiment = '{name}')"
            for name in SENTIMENT_CLASSES
        }
    )


def sentiment_shares(classified: DataFrame) -> DataFrame:
    """Compute the count and percentage of each sentiment class per bank, with 0 for absent classes."""
    classes = [name.lower() for name in SENTIMENT_CLASSES]
    shares = [
        f"{name} / ({' + '.join(classes)}) * 100 AS {name}_pct" for name in classes
    ]
    return classified.groupBy("bank").agg(*class_counts()).selectExpr("*", *shares)


def daily_sentiment(classified: DataFrame) -> DataFrame:
    """Compute class counts and the mean valid rating per bank and day. ``classified`` may be a streaming DataFrame."""
    grouped = classified.filter("review_date IS NOT NULL").groupBy(
        "bank", "review_date"
    )
    return grouped.agg(*class_counts(), mean_valid_rating("rating").alias("avg_rating"))


def sentiment_cube(classified: DataFrame) -> DataFrame:
    """Aggregate sentiment by bank and rating with all subtotals. ``grain`` distinguishes subtotals from null keys."""
    # Pre-aggregate to the finest grain, because the cube expands each input row into four grouping sets.
    pre_aggregated = classified.groupBy("bank", "rating").agg(
        *class_counts(),
        *named_exprs(
            reviews="count(*)",
            total="sum(normalized_sentiment)",
            known="count(normalized_sentiment)",
        ),
    )
    cube = pre_aggregated.cube("bank", "rating").agg(
        *named_exprs(
            grain="array('bank_rating', 'bank', 'rating', 'all')[grouping_id()]",
            reviews="sum(reviews)",
            negative="sum(negative)",
            positive="sum(positive)",
            avg_sentiment="try_divide(sum(total), sum(known))",
        )
    )
    return cube.select(
        "grain", "bank", "rating", "reviews", "negative", "positive", "avg_sentiment"
    )


def rating_agreement(classified: DataFrame) -> DataFrame:
    """Count agreements and contradictions between sentiment and star rating per bank, and compute their correlation."""
    valid_reviews = classified.filter(
        is_valid_rating("rating") & isnotnull("normalized_sentiment")
    )
    # Avoid corr(), which raises an error in ANSI mode when a column is constant.
    correlation = """
        IF(min(rating) < max(rating) AND min(normalized_sentiment) < max(normalized_sentiment),
           try_divide(covar_pop(rating, normalized_sentiment),
                      stddev_pop(rating) * stddev_pop(normalized_sentiment)),
           NULL)"""
    return (
        valid_reviews.withColumn("implied", rating_to_sentiment("rating"))
        .groupBy("bank")
        .agg(
            *named_exprs(
                reviews="count(*)",
                agreeing="count_if(final_sentiment = implied)",
                harsh_text="count_if(final_sentiment = 'Negative' AND implied = 'Positive')",
                kind_text="count_if(final_sentiment = 'Positive' AND implied = 'Negative')",
                correlation=correlation,
            )
        )
    )


def threshold_sweep(
    classified: DataFrame, min_pct: int = 50, max_pct: int = 99
) -> DataFrame:
    """Compute class counts and agreement with star ratings for each neutral threshold, in steps of 0.01.

    Reviews are pre-aggregated by the highest threshold they exceed, so only a few hundred rows are
    exploded across the thresholds rather than every review.
    """
    rated = classified.filter(is_valid_rating("rating")).select(
        sentiment_class("normalized_sentiment", 0.0).alias("leaning"),
        rating_to_sentiment("rating").alias("implied"),
        expr("least(abs(coalesce(normalized_sentiment, 0)), 2) AS strength"),
    )
    max_exceeded_pct = expr(
        "rint(strength * 100) - IF(rint(strength * 100) / 100 < strength, 0, 1) AS exceeds"
    )
    reclassified = (
        rated.groupBy("leaning", "implied", max_exceeded_pct)
        .agg(count("*").alias("reviews"))
        .selectExpr(
            "*", f"explode(sequence({min_pct:d}, {max_pct:d})) AS threshold_pct"
        )
        .selectExpr("*", "IF(threshold_pct <= exceeds, leaning, 'Neutral') AS class")
    )
    count_exprs = {
        name.lower(): f"sum(IF(class = '{name}', reviews, 0))"
        for name in SENTIMENT_CLASSES
    }
    counts = reclassified.groupBy("threshold_pct").agg(
        *named_exprs(**count_exprs, agreeing="sum(IF(class = implied, reviews, 0))")
    )
    thresholds = classified.sparkSession.range(min_pct, max_pct + 1, numPartitions=1)
    return (
        thresholds.selectExpr("int(id) AS threshold_pct")
        .join(counts, "threshold_pct", "left")
        .fillna(0)
    )
