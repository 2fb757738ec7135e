"""Scorers that add a ``sentiment_label`` and a confidence, ``sentiment_score``, to each review."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, pandas_udf, xxhash64

from starsift import schemas
from starsift.functions.expressions import named_exprs
from starsift.functions.text import extract_alpha_tokens
from starsift.operators.ranking import top_per_group
from starsift.operators.sentiment import classify
from starsift.operators.word_lists import MAX_INLINE_BYTES, WordList

BatchModel = Callable[[list[str]], Iterable[tuple[str, float]]]


class Scorer(Protocol):
    def score(self, reviews_df: DataFrame) -> DataFrame:
        """Add or overwrite the sentiment prediction columns for the text in ``review``."""


class LexiconScorer:
    """A rule-based substitute for a trained model that sums word polarities entirely in the JVM.

    A net polarity of 0 or more is ``POSITIVE``. The confidence, ``1 - 0.5 / (|net| + 1)``, is at least 0.5.
    """

    def __init__(self, lexicon: DataFrame, inline_bytes: int = MAX_INLINE_BYTES):
        self._polarities = WordList(lexicon, "polarity", inline_bytes)

    def score(self, reviews_df: DataFrame) -> DataFrame:
        tokenized_df = reviews_df.withColumn("_net", extract_alpha_tokens("review"))
        polarities_df = self._polarities.replace(
            tokenized_df, "_net", default=lambda _: lit(0)
        )
        prediction_cols = {
            "sentiment_label": expr("IF(_net >= 0, 'POSITIVE', 'NEGATIVE')"),
            "sentiment_score": expr("1 - 0.5D / (abs(_net) + 1)"),
        }
        net_polarity_df = polarities_df.withColumn(
            "_net", expr("aggregate(_net, 0L, (net, polarity) -> net + polarity)")
        )
        return net_polarity_df.withColumns(prediction_cols).drop("_net")

    def in_batches(self, batch_size: int = 1024) -> Scorer:
        """Return an equivalent Python batch scorer, or ``self`` if the lexicon is too large to send to every task."""
        entries = self._polarities.entries
        return (
            self if entries is None else ModelScorer(LexiconModel(entries), batch_size)
        )


@dataclass(frozen=True)
class LexiconModel:
    """The ``LexiconScorer`` rule as a batch model, for running inference jobs without a trained model."""

    polarities: Mapping[str, int]

    def __call__(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        for text in texts:
            net_polarity = sum(
                self.polarities.get(word, 0)
                for word in re.findall("[a-z]+", text.lower())
            )
            yield "POSITIVE" if net_polarity >= 0 else "NEGATIVE", 1 - 0.5 / (
                abs(net_polarity) + 1
            )


@dataclass(frozen=True)
class ModelScorer:
    """Run batch inference with any picklable ``model`` that maps a list of texts to one ``(label, score)`` each.

    The model receives untruncated texts in batches of at most ``batch_size``, grouped by similar length. Null
    texts get a null prediction, and duplicate texts within an Arrow batch are scored only once.
    """

    model: BatchModel
    batch_size: int = 64

    def score(self, reviews_df: DataFrame) -> DataFrame:
        @pandas_udf(schemas.SENTIMENT_PREDICTION)
        def predict_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            return map(self._verdicts, batches)

        # Mark the UDF as non-deterministic so that the optimizer does not duplicate it in downstream filters.
        scored_df = reviews_df.withColumn(
            "_verdict", predict_udf.asNondeterministic()("review")
        )
        return (
            scored_df.drop(*schemas.SENTIMENT_PREDICTION.names)
            .select("*", "_verdict.*")
            .drop("_verdict")
        )

    def _verdicts(self, texts: pd.Series) -> pd.DataFrame:
        distinct_texts = sorted(set(texts.dropna()), key=lambda text: (len(text), text))
        predictions = {None: (None, None)}
        for start in range(0, len(distinct_texts), self.batch_size):
            batch = distinct_texts[start : start + self.batch_size]
            predictions.update(zip(batch, self.model(batch), strict=True))
        return pd.DataFrame(
            [predictions[text] for text in texts],
            columns=["sentiment_label", "sentiment_score"],
        )


def estimate_negative_share(
    reviews_df: DataFrame, scorer: Scorer, samples_per_bank: int = 400, seed: int = 0
) -> DataFrame:
    """Estimate each bank's percentage of negative reviews by scoring only a uniform sample.

    The sample takes the reviews with the lowest id hashes, so it is deterministic across partitionings and retries.
    """
    texts_df = reviews_df.where("review IS NOT NULL").select(
        "bank", "review_id", "review"
    )
    hashed_df = texts_df.withColumn("lot", xxhash64(lit(seed), "review_id"))
    sample_df = top_per_group(
        hashed_df, ["bank"], ["lot", "review_id"], samples_per_bank, "draw"
    )
    estimates_df = (
        classify(scorer.score(sample_df))
        .groupBy("bank")
        .agg(
            *named_exprs(
                sampled="int(count(*))",
                negative_pct="count_if(final_sentiment = 'Negative') / count(*) * 100",
            )
        )
    )
    return (
        texts_df.groupBy("bank")
        .agg(count("*").alias("reviews"))
        .join(estimates_df, "bank")
    )
