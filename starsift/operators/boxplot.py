"""Exact box-plot statistics of signed sentiment per star rating.

Spark's exact ``percentile`` holds all of a group's distinct values in one task, and there are only
five ratings. This module instead sorts the distinct values and splits them into slices. Cumulative
slice counts identify the few slices that contain a quartile, and only those are ranked.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starsift.functions.expressions import named_exprs
from starsift.operators.relational import skew_safe_join
from starsift.sources.scratch import materialize, with_size_stats
from starsift.sources.sizes import estimated_bytes

# Distance from the box to the outlier fences, as a multiple of the interquartile range (IQR).
WHISKER_IQR_MULTIPLIER = 1.5

# True if the index range [start, start + reviews) contains the floor or ceiling of `position`.
_CONTAINS_POSITION_SQL = "start <= ceil(position) AND floor(position) < start + reviews"


def box_stats(classified: DataFrame) -> DataFrame:
    """Return the linearly interpolated quartiles, whiskers and outlier count for each rating.

    A whisker is the most extreme value within its fence, but never inside the box.
    """
    value_counts = _partition_value_counts(classified)
    flagged = skew_safe_join(
        value_counts, _compute_quartiles(value_counts), "rating", spread_by="value"
    ).selectExpr(
        "*",
        f"value < q1 - {WHISKER_IQR_MULTIPLIER} * (q3 - q1) AS below",
        f"value > q3 + {WHISKER_IQR_MULTIPLIER} * (q3 - q1) AS above",
    )
    stats = flagged.groupBy("rating", "q1", "q2", "q3").agg(
        *named_exprs(
            reviews="sum(reviews)",
            whisker_low="least(min(IF(below, NULL, value)), q1)",
            whisker_high="greatest(max(IF(above, NULL, value)), q3)",
            outliers="sum(IF(below OR above, reviews, 0))",
        )
    )
    return stats.select(
        "rating", "reviews", "q1", "q2", "q3", "whisker_low", "whisker_high", "outliers"
    )


def outliers(classified: DataFrame) -> DataFrame:
    """Return the reviews outside the whiskers for their rating, with ``side`` set to ``low`` or ``high``."""
    whiskers = with_size_stats(
        box_stats(classified).select("rating", "whisker_low", "whisker_high"),
        "whiskers",
    )
    points = _filter_plottable(classified).select(
        "review_id", "bank", "rating", "normalized_sentiment"
    )
    return (
        skew_safe_join(points, whiskers, "rating", spread_by="review_id")
        .filter("normalized_sentiment NOT BETWEEN whisker_low AND whisker_high")
        .selectExpr(
            *points.columns,
            "IF(normalized_sentiment < whisker_low, 'low', 'high') AS side",
        )
    )


def _filter_plottable(classified: DataFrame) -> DataFrame:
    return classified.filter("rating IS NOT NULL AND normalized_sentiment IS NOT NULL")


def _partition_value_counts(classified: DataFrame) -> DataFrame:
    """Count ``reviews`` per rating and distinct value, then split the sorted counts into numbered slices."""
    grouped = _filter_plottable(classified).groupBy(
        "rating", col("normalized_sentiment").alias("value")
    )
    sorted_counts = grouped.agg(count("*").alias("reviews")).orderBy("rating", "value")
    # A slice size near the square root of the input size keeps both the size and the number of slices small.
    slice_size = 2 ** min(estimated_bytes(classified).bit_length() // 2, 23)
    return materialize(
        sorted_counts.selectExpr(
            "*", f"monotonically_increasing_id() DIV {slice_size} AS slice"
        ),
        "values",
    )


def _compute_quartiles(value_counts: DataFrame) -> DataFrame:
    slice_counts = value_counts.groupBy("rating", "slice").agg(
        F.sum("reviews").alias("reviews")
    )
    quartile_slices = (
        slice_counts.selectExpr(
            "*",
            "sum(reviews) OVER (PARTITION BY rating ORDER BY slice) - reviews AS start",
            "sum(reviews) OVER (PARTITION BY rating) AS total",
        )
        .selectExpr("*", "explode(array(1, 2, 3)) AS quarter")
        .selectExpr("*", "quarter * (total - 1) / 4 AS position")
        .filter(_CONTAINS_POSITION_SQL)
        .select("rating", "slice", "quarter", "position", "start")
    )
    offset_in_slice_sql = "sum(reviews) OVER (PARTITION BY rating, slice, quarter ORDER BY value) - reviews"
    bounding_values = (
        value_counts.join(
            with_size_stats(quartile_slices, "quartile-slices"), ["rating", "slice"]
        )
        .withColumn("start", expr(f"start + {offset_in_slice_sql}"))
        .filter(_CONTAINS_POSITION_SQL)
    )

    def interpolate(quartile: int) -> str:
        low, high, fraction = (
            f"{aggregate} FILTER (WHERE quarter = {quartile})"
            for aggregate in (
                "min(value)",
                "max(value)",
                "max(position - floor(position))",
            )
        )
        return f"{low} + ({high} - {low}) * {fraction}"

    quartiles = bounding_values.groupBy("rating").agg(
        *named_exprs(**{f"q{n}": interpolate(n) for n in (1, 2, 3)})
    )
    return with_size_stats(quartiles, "quartiles")
