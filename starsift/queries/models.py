"""Queries that train and apply models on review data."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from starsift.models.theme_effects import estimate_theme_effects
from starsift.models.theme_profiles import suggest_themes
from starsift.models.topics import discover_topics
from starsift.models.word_meanings import propose_keywords
from starsift.operators.sentiment import classify
from starsift.operators.themes import tag
from starsift.plans import modelling
from starsift.queries import shared_sql as sql
from starsift.queries.tables import TRAINING_CUTOFF, Tables
from starsift.sources.scratch import new_scratch_path


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a lightweight classifier on pre-cutoff labels and predict sentiment for newer and unscored reviews."""
    reviews_df = Tables(spark, data_dir).texts()
    return modelling.distill_sentiment(
        reviews_df, cutoff, new_scratch_path(spark, "classifier")
    ).predictions


def predict_rating_from_text(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict ratings from text for newer reviews and those with a missing or invalid rating."""
    reviews_df = Tables(spark, data_dir).texts()
    return modelling.train_rating_model(
        reviews_df, cutoff, new_scratch_path(spark, "rating-model")
    ).predictions


def cluster_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group Negative reviews into eight clusters by text similarity."""
    tables = Tables(spark, data_dir)
    return modelling.cluster_complaints(
        classify(tables.texts()), tables.tokenizer, new_scratch_path(spark, "clusters")
    )


def suggest_themes_for_untagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most similar theme for each review that matches no theme rule."""
    tables = Tables(spark, data_dir)
    return suggest_themes(tables.texts(), tables.rules, tables.tokenizer)


SUGGEST_THEMES_FOR_UNTAGGED_SQL = f"""
    WITH {sql.MENTIONS_CTE}, {sql.WEIGHTS_CTE},
    profiles AS (
        SELECT theme, term, sum(weight) / sqrt(sum(sum(weight) ** 2) OVER (PARTITION BY theme)) AS pull
        FROM mentions JOIN weights USING (review_id) GROUP BY theme, term),
    best AS (
        SELECT review_id, theme AS suggested_theme, sum(weight * pull) AS similarity
        FROM weights JOIN profiles USING (term) JOIN theme_rules USING (theme) GROUP BY review_id, theme, theme_id
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY round(similarity, 6) DESC, theme_id) = 1)
    SELECT review_id, bank, suggested_theme, similarity
    FROM analyzed LEFT JOIN best USING (review_id) WHERE len(themes) = 0"""


def rating_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of mentioning each theme on the star rating, per bank."""
    tables = Tables(spark, data_dir)
    return estimate_theme_effects(tag(tables.texts(), tables.rules), tables.rules)


def discover_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in untagged reviews and return their top terms and each bank's topic shares."""
    tables = Tables(spark, data_dir)
    return discover_topics(tables.texts(), tables.rules, tables.tokenizer)


def expand_theme_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose synonyms and misspellings of each theme's keywords, learned from all reviews, to extend the rules."""
    tables = Tables(spark, data_dir)
    return propose_keywords(tables.texts(), tables.rules, tables.tokenizer)
