"""Convert a model's label and confidence to a signed sentiment score and a sentiment class."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from starsift.functions.expressions import ColumnOrName, column, nested_literal

# Sentiment classes in chart order, and the largest absolute signed score classified as Neutral.
SENTIMENT_CLASSES = ("Negative", "Neutral", "Positive")
NEUTRAL_THRESHOLD = 0.5


def signed_sentiment(label: ColumnOrName, score: ColumnOrName) -> Column:
    """Return ``score`` for ``POSITIVE``, ``-score`` for ``NEGATIVE`` and 0 for any other label.

    Non-finite scores become null: Spark orders NaN above every number, so it would
    otherwise be classified as Positive.
    """
    label, score = column(label), column(score)
    finite_score = when(F.abs(score) < float("inf"), score)
    return (
        when(label == "POSITIVE", finite_score)
        .when(label == "NEGATIVE", -finite_score)
        .otherwise(0.0)
    )


def sentiment_class(
    score: ColumnOrName, threshold: float = NEUTRAL_THRESHOLD
) -> Column:
    """Classify a signed score: Positive above ``threshold``, Negative below ``-threshold``, else Neutral.

    Null scores are Neutral.
    """
    score = column(score)
    return (
        when(score > threshold, "Positive")
        .when(score < -threshold, "Negative")
        .otherwise("Neutral")
    )


def sentiment_sort_order(sentiment: ColumnOrName) -> Column:
    """Return 1 for Negative, 2 for Neutral, 3 for Positive and null for anything else."""
    return nested_literal(
        {name: rank for rank, name in enumerate(SENTIMENT_CLASSES, 1)},
        "map<string,int>",
    )[column(sentiment)]


def rating_to_sentiment(rating: ColumnOrName) -> Column:
    """Map a star rating to a sentiment class: Negative below three, Neutral at three, Positive above."""
    rating = column(rating)
    return (
        when(rating < 3, "Negative")
        .when(rating == 3, "Neutral")
        .when(rating > 3, "Positive")
    )
