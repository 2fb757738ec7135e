"""Lightweight models that use only the review text. Feature hashing avoids building a vocabulary."""

from __future__ import annotations

import logging

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from starsift.functions.ratings import is_valid_rating
from starsift.functions.text import append_bigrams, extract_words_and_emoji
from starsift.sources.scratch import cached

log = logging.getLogger(__name__)


class SentimentClassifier:
    """Naive Bayes classifier on unigrams and bigrams, trained in a single pass on another model's labels."""

    def __init__(self, model: NaiveBayesModel):
        self._model = model

    @staticmethod
    def has_target() -> Column:
        return col("sentiment_label").isin("NEGATIVE", "POSITIVE")

    @classmethod
    def fit(cls, scored: DataFrame, num_features: int = 2**17) -> SentimentClassifier:
        examples = scored.filter(cls.has_target()).selectExpr(
            "review", "double(sentiment_label = 'POSITIVE') AS label"
        )
        # Add one empty example per class so the model has both classes even if the training data has only one.
        placeholders = scored.sparkSession.range(2, numPartitions=1).selectExpr(
            "'' AS review", "double(id) AS label"
        )
        return cls(
            NaiveBayes().fit(cls._features(examples.union(placeholders), num_features))
        )

    @classmethod
    def load(cls, path: str) -> SentimentClassifier:
        return cls(NaiveBayesModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory. An existing model may be in use, so it is never overwritten."""
        self._model.save(path)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and ``positive_probability`` columns."""
        predictions = self._model.transform(
            self._features(reviews, self._model.numFeatures)
        )
        return predictions.withColumn(
            "positive_probability", vector_to_array(col("probability"))[1]
        ).select(
            *reviews.columns,
            expr(
                "IF(positive_probability >= 0.5, 'POSITIVE', 'NEGATIVE') AS predicted_label"
            ),
            "positive_probability",
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add ``sentiment_label`` and ``sentiment_score``, as a drop-in replacement for the labelling model."""
        sentiment_columns = {
            "sentiment_label": col("predicted_label"),
            "sentiment_score": expr(
                "greatest(positive_probability, 1 - positive_probability)"
            ),
        }
        return (
            self.predict(reviews)
            .withColumns(sentiment_columns)
            .drop("predicted_label", "positive_probability")
        )

    @staticmethod
    def _features(reviews: DataFrame, num_features: int) -> DataFrame:
        return _hash_features(
            reviews, append_bigrams(extract_words_and_emoji("review")), num_features
        )


class RatingPredictor:
    """Ridge regression model that predicts the star rating from the words of a review."""

    def __init__(self, model: LinearRegressionModel):
        self._model = model

    @staticmethod
    def has_target() -> Column:
        return is_valid_rating("rating")

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        num_features: int = 2**16,
        reg_param: float = 0.5,
        max_iter: int = 12,
    ) -> RatingPredictor:
        examples = reviews.filter(cls.has_target()).select("review", "rating")
        if examples.isEmpty():
            log.warning(
                "There are no rated reviews to learn from, so every prediction is three stars"
            )
            examples = reviews.sparkSession.range(1).selectExpr(
                "'' AS review", "3 AS rating"
            )
        regression = LinearRegression(
            labelCol="rating", solver="l-bfgs", regParam=reg_param, maxIter=max_iter
        )
        # Cache the input, because fit() scans it several times before persisting its own copy.
        with cached(
            cls._features(examples, num_features).select("rating", "features")
        ) as training_data:
            return cls(regression.fit(training_data))

    @classmethod
    def load(cls, path: str) -> RatingPredictor:
        return cls(LinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory. An existing model may be in use, so it is never overwritten."""
        self._model.save(path)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add a ``predicted_rating`` column, clamped to between one and five stars."""
        predictions = self._model.transform(
            self._features(reviews, self._model.numFeatures)
        )
        return predictions.select(
            *reviews.columns,
            expr("least(greatest(prediction, 1), 5) AS predicted_rating"),
        )

    @staticmethod
    def _features(reviews: DataFrame, num_features: int) -> DataFrame:
        return _hash_features(reviews, extract_words_and_emoji("review"), num_features)


def _hash_features(reviews: DataFrame, tokens: Column, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(reviews.withColumn("_words", tokens))
