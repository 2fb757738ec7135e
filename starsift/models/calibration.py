"""Calibrate model confidence scores into customer satisfaction probabilities."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsift.functions.expressions import named_exprs
from starsift.functions.ratings import is_valid_rating
from starsift.sources.scratch import materialize


def calibrate(classified_df: DataFrame, buckets_per_unit: int = 100) -> DataFrame:
    """Estimate the probability of a four- or five-star rating per sentiment bucket, constrained to be non-decreasing.

    The isotonic regression is fitted on bucket aggregates only, at most ``2 * buckets_per_unit + 1`` rows.
    """
    buckets_df = (
        classified_df.filter(
            is_valid_rating("rating") & expr("normalized_sentiment BETWEEN -1 AND 1")
        )
        .groupBy(
            *named_exprs(
                bucket=f"int(floor(normalized_sentiment * {buckets_per_unit:d}))"
            )
        )
        .agg(*named_exprs(reviews="count(*)", satisfied="count_if(rating >= 4)"))
    )
    training_df = materialize(buckets_df, "buckets").selectExpr(
        "*", "double(bucket) AS level", "satisfied / reviews AS share"
    )
    if training_df.isEmpty():
        return training_df.selectExpr(*buckets_df.columns, "share AS probability")
    regression = IsotonicRegression(
        featuresCol="level",
        labelCol="share",
        weightCol="reviews",
        predictionCol="probability",
    )
    return (
        regression.fit(training_df.coalesce(1))
        .transform(training_df)
        .select(*buckets_df.columns, "probability")
    )
