"""Jobs that fit, save and apply models."""

import datetime
import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit, when

from starsift import schemas
from starsift.functions.expressions import named_exprs
from starsift.models.clustering import cluster_reviews
from starsift.models.scorers import Scorer
from starsift.models.text_models import RatingPredictor, SentimentClassifier
from starsift.operators.ranking import split_by_range
from starsift.operators.sentiment import negative_reviews
from starsift.operators.tfidf import Vocabulary, fit_vocabulary, materialize_tokens
from starsift.operators.tokens import Tokenizer
from starsift.sources.files import BatchLog, write_and_reload, write_dataset
from starsift.sources.scratch import materialize, short_lived_tables

log = logging.getLogger(__name__)

MIN_COMMITS = 8


@dataclass(frozen=True)
class EvaluationResult:
    """The saved predictions for held-out reviews and their evaluation metrics."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def score_reviews(
    reviews: DataFrame, scorer: Scorer, path: str, rows_per_commit: int = 5_000_000
) -> DataFrame:
    """Append scores for reviews not yet scored at ``path`` and return all scores. Null text gets null scores.

    Results are committed by id range, so a failure loses at most an eighth of the work or about
    ``rows_per_commit`` reviews, whichever is less. Existing ids are checked once per run: unscored reviews
    are materialized with range partitioning on id, so each batch reads only its own files.
    """
    spark = reviews.sparkSession
    scores = BatchLog(spark, path, schemas.SENTIMENT_SCORES)
    pending = reviews.select("review_id", "review").join(
        scores.rows(), "review_id", "left_anti"
    )
    if num_pending := pending.count():
        num_commits = max(
            min(num_pending, MIN_COMMITS), math.ceil(num_pending / rows_per_commit)
        )
        num_files = num_commits * min(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_pending / num_commits / 1000),
        )
        masked_cols = {
            name: when(isnotnull("review"), col(name))
            for name in schemas.SENTIMENT_PREDICTION.names
        }
        with short_lived_tables():
            partitioned = materialize(
                pending.repartitionByRange(num_files, "review_id"), "unscored"
            )
            for batch_df in split_by_range(partitioned, "review_id", num_commits):
                scores.append(scorer.score(batch_df).withColumns(masked_cols))
    return scores.rows()


def split_by_date(
    reviews: DataFrame, cutoff: datetime.date, is_eligible: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (eligible reviews before ``cutoff``) and a holdout set (the rest, even if undated)."""
    before_cutoff = col("review_date") < cutoff
    is_training = coalesce(
        before_cutoff if is_eligible is None else before_cutoff & is_eligible,
        lit(False),
    )
    return reviews.filter(is_training), reviews.filter(~is_training)


def save_vocabulary(reviews: DataFrame, tokenizer: Tokenizer, path: str) -> Vocabulary:
    """Fit a vocabulary, save it with its IDF weights, and return the reloaded copy."""
    return Vocabulary.from_table(
        write_and_reload(fit_vocabulary(tokenizer.tokenize(reviews)), path)
    )


def distill_sentiment(
    scored: DataFrame, cutoff: datetime.date, output_dir: str
) -> EvaluationResult:
    """Train a classifier on sentiment labels before ``cutoff``, save it, and predict labels for the holdout set."""
    training, holdout = split_by_date(
        scored.filter("review IS NOT NULL"), cutoff, SentimentClassifier.has_target()
    )
    SentimentClassifier.fit(training).save(f"{output_dir}/model")
    predictions = SentimentClassifier.load(f"{output_dir}/model").predict(holdout)
    return _evaluate(
        predictions.select(
            "review_id", "sentiment_label", "predicted_label", "positive_probability"
        ),
        SentimentClassifier.has_target(),
        output_dir,
        accuracy="avg(double(predicted_label = sentiment_label))",
    )


def train_rating_model(
    reviews: DataFrame, cutoff: datetime.date, output_dir: str
) -> EvaluationResult:
    """Train a model on ratings before ``cutoff``, save it, and predict ratings for the holdout set.

    The baseline always predicts the mean rating of the training reviews.
    """
    training, holdout = split_by_date(
        reviews.filter("review IS NOT NULL"), cutoff, RatingPredictor.has_target()
    )
    RatingPredictor.fit(training).save(f"{output_dir}/model")
    predictions = RatingPredictor.load(f"{output_dir}/model").predict(holdout)
    mean_rating = training.agg(avg("rating")).first()[0] or 3.0
    return _evaluate(
        predictions.select("review_id", "rating", "predicted_rating"),
        RatingPredictor.has_target(),
        output_dir,
        rmse="sqrt(avg(pow(predicted_rating - rating, 2)))",
        baseline_rmse=f"sqrt(avg(pow({mean_rating!r}D - rating, 2)))",
    )


def cluster_complaints(
    classified: DataFrame, tokenizer: Tokenizer, output_dir: str, k: int = 8
) -> DataFrame:
    """Cluster Negative reviews using TF-IDF fitted on all reviews. Save cluster summaries and return assignments."""
    tokenized = materialize_tokens(
        tokenizer.tokenize(classified), "review_id", "bank", "final_sentiment"
    )
    vocabulary = Vocabulary.fit(tokenized)
    complaints = vocabulary.vectorize(negative_reviews(tokenized))
    clustering = cluster_reviews(complaints, vocabulary, k)
    write_dataset(clustering.clusters, f"{output_dir}/clusters")
    return clustering.members


def _evaluate(
    predictions: DataFrame, has_target: Column, output_dir: str, **metric_exprs: str
) -> EvaluationResult:
    saved = write_and_reload(predictions, f"{output_dir}/predictions")
    metrics_df = saved.filter(has_target).agg(
        *named_exprs(held_out="count(*)", **metric_exprs)
    )
    evaluation = EvaluationResult(
        saved,
        write_and_reload(metrics_df, f"{output_dir}/metrics", "json").first().asDict(),
    )
    log.info("Held-out evaluation: %s", evaluation.metrics)
    return evaluation
