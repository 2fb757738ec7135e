"""Approximate aggregations with bounded error, using fixed-size sketches where exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from starsift.functions.dates import month_start, to_utc_date
from starsift.functions.expressions import named_exprs
from starsift.operators.tfidf import explode_terms

# Number of intermediate tasks that merge per-partition sketches before the final single-task merge.
_MERGE_TASKS = 64


def approx_quartiles(classified: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Return the exact min and max of signed sentiment per bank and rating, and quartiles within ``rank_error``."""
    non_null = classified.filter(
        "rating IS NOT NULL AND normalized_sentiment IS NOT NULL"
    )
    stats = non_null.groupBy("bank", "rating").agg(
        *named_exprs(
            reviews="count(*)",
            lowest="min(normalized_sentiment)",
            q=f"percentile_approx(normalized_sentiment, array(0.25, 0.5, 0.75), {round(1 / rank_error)})",
            highest="max(normalized_sentiment)",
        )
    )
    return stats.selectExpr(
        "bank",
        "rating",
        "reviews",
        "lowest",
        "q[0] AS q1",
        "q[1] AS q2",
        "q[2] AS q3",
        "highest",
    )


def approx_distinct_reviews(feed: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Count records and estimate monthly and cumulative distinct store reviews per app and fetch month.

    Cumulative counts are a running union of monthly HyperLogLog sketches. The default error is about 0.6%.
    """
    monthly_sketches = (
        feed.filter("store_review_id IS NOT NULL")
        .groupBy("app_id", month_start(to_utc_date("fetched_at")).alias("fetch_month"))
        .agg(
            *named_exprs(
                records="count(*)",
                ids=f"hll_sketch_agg(xxhash64(store_review_id), {log2_registers:d})",
            )
        )
    )
    return monthly_sketches.selectExpr(
        "app_id",
        "fetch_month",
        "records",
        "hll_sketch_estimate(ids) AS month_reviews",
        "hll_sketch_estimate(hll_union_agg(ids) OVER (PARTITION BY app_id ORDER BY fetch_month))"
        " AS reviews_to_date",
    )


def approx_frequent_terms(
    tokenized: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return every term with at least ``1 / inverse_support`` of all T occurrences.

    Slightly rarer terms may also be included. Each task keeps a fixed-size frequent-items sketch, so
    memory use and shuffle size are independent of the vocabulary size. Counts are never underestimated,
    and are overestimated by less than ``T / (7 * inverse_support)``.
    """
    max_tracked = 20 * inverse_support
    sketches = (
        explode_terms(tokenized)
        .withColumn("merger", spark_partition_id() % _MERGE_TASKS)
        .groupBy("merger")
        .agg(
            *named_exprs(
                sketch=f"approx_top_k_accumulate(term, {max_tracked:d})",
                seen="count(*)",
            )
        )
    )
    # Group by a constant because combining zero sketches raises an error on empty input.
    merged = sketches.groupBy(lit(True)).agg(
        *named_exprs(
            sketch=f"approx_top_k_combine(sketch, {max_tracked:d})",
            total_occurrences="sum(seen)",
        )
    )
    # Fewer than 2 * inverse_support terms can reach the threshold, so the top-k list includes all of them.
    top_terms = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * inverse_support:d})) AS (term, occurrences)",
        "total_occurrences",
    )
    return top_terms.filter(f"occurrences >= total_occurrences / {inverse_support:d}")
