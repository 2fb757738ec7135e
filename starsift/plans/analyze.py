"""Stage two: add sentiment and themes to each review, and build a per-bank summary."""

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.functions.sentiment import NEUTRAL_THRESHOLD
from starsift.functions.themes import ThemeRules
from starsift.models.scorers import Scorer
from starsift.operators import keywords, sentiment, tfidf, themes
from starsift.operators.tokens import Tokenizer
from starsift.plans.concurrency import run_concurrently
from starsift.plans.modelling import score_reviews
from starsift.sources.files import BatchLog, read_dataset, write_and_reload
from starsift.sources.sizes import repartition_small_scan
from starsift.sources.summary_csv import write_summary_csv

ANALYZED_REVIEWS = "analyzed_reviews"
THEMES_SUMMARY = "themes_summary"
THEMES_SUMMARY_CSV = "themes_summary_csv"


def enrich(
    reviews: DataFrame,
    scorer: Scorer,
    rules: ThemeRules,
    threshold: float = NEUTRAL_THRESHOLD,
) -> DataFrame:
    """Score and classify each review's sentiment, and tag its themes."""
    return themes.tag(sentiment.classify(scorer.score(reviews), threshold), rules)


def build_themes_summary(
    reviews: DataFrame, rules: ThemeRules, tokenizer: Tokenizer
) -> DataFrame:
    """Return each bank's theme distribution and top keywords."""
    tokenized = tokenizer.tokenize(themes.tag(reviews, rules))
    tokenized = tfidf.materialize_tokens(
        tokenized, "review_id", "bank", "identified_theme"
    )
    return themes.themes_summary(
        tokenized,
        keywords.top_keywords(tfidf.term_weights(tokenized, ["bank"]), ["bank"]),
    )


def save_summary(
    reviews: DataFrame, rules: ThemeRules, tokenizer: Tokenizer, output_dir: str
) -> DataFrame:
    """Overwrite the stored summary and return it."""
    return write_and_reload(
        build_themes_summary(reviews, rules, tokenizer),
        f"{output_dir}/{THEMES_SUMMARY}",
    )


def analyze(
    spark: SparkSession,
    cleaned_path: str,
    output_dir: str,
    scorer: Scorer,
    rules: ThemeRules,
    tokenizer: Tokenizer,
    threshold: float = NEUTRAL_THRESHOLD,
    file_format: str = "csv",
) -> DataFrame:
    """Write the analyzed reviews and the per-bank summary, and return the reviews.

    The summary is always written as Parquet to preserve its types; CSV runs also export it with JSON-encoded
    fields. Parquet output also keeps each review's ``themes`` array, because the label cannot be split
    reliably when a theme name contains a comma.
    """
    cleaned = repartition_small_scan(
        read_dataset(spark, cleaned_path, schemas.CLEANED_REVIEWS), "review_id"
    )
    enriched = enrich(cleaned, scorer, rules, threshold).select(
        *schemas.TAGGED_REVIEWS.names
    )
    return _save_with_summary(
        enriched, tokenizer.tokenize(cleaned), output_dir, file_format
    )


def analyze_with_saved_scores(
    spark: SparkSession,
    cleaned_path: str,
    scores_path: str,
    output_dir: str,
    scorer: Scorer,
    rules: ThemeRules,
    tokenizer: Tokenizer,
    threshold: float = NEUTRAL_THRESHOLD,
    file_format: str = "csv",
) -> DataFrame:
    """Like ``analyze``, but score only the reviews missing from ``scores_path`` and append their scores there.

    The ``origin`` column is ``saved`` for an existing score, ``scored`` for a new one, or ``none`` if unscored.
    """
    cleaned = read_dataset(spark, cleaned_path, schemas.CLEANED_REVIEWS)
    saved_ids = (
        BatchLog(spark, scores_path, schemas.SENTIMENT_SCORES)
        .rows()
        .selectExpr("review_id", "'saved' AS origin")
    )
    scores = score_reviews(cleaned, scorer, scores_path).join(
        saved_ids, "review_id", "left"
    )
    cleaned = repartition_small_scan(cleaned, "review_id")
    enriched = themes.tag(
        sentiment.classify(cleaned.join(scores, "review_id", "left"), threshold), rules
    ).selectExpr(
        *schemas.TAGGED_REVIEWS.names,
        "IF(sentiment_label IS NULL, 'none', coalesce(origin, 'scored')) AS origin",
    )
    return _save_with_summary(
        enriched, tokenizer.tokenize(cleaned), output_dir, file_format
    )


def _save_with_summary(
    enriched: DataFrame, tokenized: DataFrame, output_dir: str, file_format: str
) -> DataFrame:
    """Write the reviews and rank keywords concurrently, then write the summary using the saved theme labels."""
    output_df = enriched if file_format == "parquet" else enriched.drop("themes")
    analyzed, ranked_keywords = run_concurrently(
        enriched.sparkSession,
        lambda: write_and_reload(
            output_df, f"{output_dir}/{ANALYZED_REVIEWS}", file_format
        ),
        lambda: keywords.bank_keywords(tokenized),
    )
    summary = write_and_reload(
        themes.themes_summary(analyzed, ranked_keywords),
        f"{output_dir}/{THEMES_SUMMARY}",
    )
    if file_format == "csv":
        write_summary_csv(summary, f"{output_dir}/{THEMES_SUMMARY_CSV}")
    return analyzed.drop("themes")
