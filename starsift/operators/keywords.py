"""Keyword rankings per bank, theme or month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, explode_outer, expr

from starsift.functions.dates import month_start
from starsift.functions.expressions import named_exprs
from starsift.functions.themes import DEFAULT_THEME
from starsift.operators import tfidf
from starsift.operators.ranking import top_of_small_groups, top_per_group
from starsift.operators.relational import skew_safe_join
from starsift.operators.tfidf import ANY_TERM, term_counts
from starsift.sources.scratch import materialize, with_size_stats

KEYWORDS_PER_GROUP = 15
MIN_REVIEWS = 3


def top_keywords(
    weights: DataFrame,
    by: Sequence[str],
    limit: int = KEYWORDS_PER_GROUP,
    vocabulary_size: int = tfidf.VOCABULARY_SIZE,
) -> DataFrame:
    """Return the top terms per group, ranked by the sum of their TF-IDF ``weights``."""
    scores = weights.groupBy(*by, "term").agg(
        *named_exprs(score="sum(weight)", reviews="count(*)")
    )
    rank_fn = (
        top_of_small_groups
        if vocabulary_size <= tfidf.MAX_VOCABULARY_SIZE
        else top_per_group
    )
    ranked = rank_fn(scores, by, _score_desc_order("score"), limit, "keyword_rank")
    return ranked.select(*by, "term", "keyword_rank", "score", "reviews")


def bank_keywords(
    tokenized: DataFrame,
    limit: int = KEYWORDS_PER_GROUP,
    vocabulary_size: int = tfidf.VOCABULARY_SIZE,
) -> DataFrame:
    """Return the top keywords per bank, using a single vocabulary fitted on all banks."""
    weights = tfidf.term_weights(
        tfidf.materialize_tokens(tokenized, "bank"), ["bank"], vocabulary_size
    )
    return top_keywords(weights, ["bank"], limit, vocabulary_size).drop("reviews")


def theme_keywords(analyzed: DataFrame, limit: int = KEYWORDS_PER_GROUP) -> DataFrame:
    """Return the top keywords per theme and sentiment class, grouping untagged reviews under ``DEFAULT_THEME``."""
    keep_cols = ["themes", "final_sentiment"]
    weights = tfidf.term_weights(
        tfidf.materialize_tokens(analyzed, *keep_cols), keep_cols
    ).withColumn("theme", explode_outer("themes"))
    return top_keywords(
        weights.fillna(DEFAULT_THEME, ["theme"]), ["theme", "final_sentiment"], limit
    )


def distinctive_keywords(
    tokenized: DataFrame,
    limit: int = KEYWORDS_PER_GROUP,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return each bank's terms with the highest share of reviews relative to all other banks."""
    counts = _count_reviews_per_term(tokenized, "bank").selectExpr(
        "*", "sum(reviews) OVER (PARTITION BY term) - reviews AS baseline"
    )
    ranked = _rank_against_baseline(counts, "bank", limit, min_reviews)
    return ranked.withColumnsRenamed(
        {"reviews": "bank_reviews", "baseline": "other_reviews"}
    )


def emerging_keywords(
    tokenized: DataFrame,
    limit: int = KEYWORDS_PER_GROUP,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return each month's terms with the highest growth in share of reviews over the previous calendar month."""
    dated = tokenized.filter("review_date IS NOT NULL").withColumn(
        "review_month", month_start("review_date")
    )
    prev_month_window = """PARTITION BY term ORDER BY year(review_month) * 12 + month(review_month)
                      RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    counts = _count_reviews_per_term(dated, "review_month").selectExpr(
        "*", f"coalesce(sum(reviews) OVER ({prev_month_window}), 0) AS baseline"
    )
    ranked = _rank_against_baseline(
        counts, "review_month", limit, min_reviews, min_baseline=1
    )
    return ranked.withColumnsRenamed({"baseline": "prev_reviews", "ratio": "growth"})


def _score_desc_order(score_col: str) -> list[Column]:
    # Round to six decimals for a deterministic order: later digits depend on the summation order across tasks.
    return [expr(f"floor({score_col} * 1e6 + 0.5D)").desc(), asc("term")]


def _count_reviews_per_term(tokenized: DataFrame, group: str) -> DataFrame:
    """Count the reviews containing each term (document frequency) per group, with no vocabulary limit."""
    review_terms = term_counts(tokenized, [group], with_any_term=True).filter(
        "occurrences > 0"
    )
    return review_terms.groupBy(group, "term").agg(count("*").alias("reviews"))


def _rank_against_baseline(
    counts: DataFrame, group: str, limit: int, min_reviews: int, min_baseline: int = 0
) -> DataFrame:
    """Rank terms by the ratio of their smoothed share of reviews in the group to that in the baseline."""
    candidates = materialize(
        counts.filter(f"reviews >= {min_reviews:d}"), "term-counts"
    )
    is_total = col("term") == ANY_TERM
    totals = candidates.filter(is_total & (col("baseline") >= min_baseline)).selectExpr(
        group, "reviews AS all_reviews", "baseline AS all_baseline"
    )
    scored = skew_safe_join(
        candidates.filter(~is_total),
        with_size_stats(totals, "group-totals"),
        group,
        spread_by="term",
    )
    scored = scored.selectExpr(
        "*",
        "((reviews + 1) / (all_reviews + 2)) / ((baseline + 1) / (all_baseline + 2)) AS ratio",
    )
    ranked = top_per_group(
        scored, [group], _score_desc_order("ratio"), limit, "keyword_rank"
    )
    return ranked.select(group, "term", "keyword_rank", "reviews", "baseline", "ratio")
