"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

The priors, updates, tolerance and random sampling match MLlib's ``LDA``, so the same seed gives the same topics
in both. MLlib runs inference one document at a time, which is mostly overhead for short texts; here each task
vectorizes it over thousands of documents. Spark samples the mini-batches and sums their sufficient statistics by word.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from starsift.sources.scratch import cached

# A document has converged once the mean absolute change in its topic weights is at most this value.
_TOLERANCE = 1e-3
# Exponent that controls how fast the learning rate decays across mini-batches.
_LEARNING_DECAY = 0.51
# Weights are initialized from a gamma distribution with this shape and a mean of 1.
_GAMMA_SHAPE = 100.0
# The seed that MLlib's fitted models use to initialize every document, regardless of the training seed.
_TOPIC_DISTRIBUTION_SEED = 1_421_925_485
# Inference runs on blocks of about this many non-zero word counts, which bounds memory use per task.
_BLOCK_WORDS = 2**14


@dataclass(frozen=True)
class TopicModel:
    """An LDA model. ``word_weights`` is the topic-by-feature matrix and ``prior`` is the document-topic prior.

    Each document is a row whose ``features`` column is a sparse vector of word counts, with at least one word.
    """

    word_weights: np.ndarray
    prior: np.ndarray

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        num_features: int,
        topics: int,
        steps: int,
        fraction: float,
        offset: float,
        seed: int,
    ) -> TopicModel:
        """Train on ``steps`` mini-batches, each a ``fraction`` of the documents; ``offset`` downweights early ones."""
        spark = documents_df.sparkSession
        rng = spark._jvm.java.util.Random(seed)
        (word_weights,) = _random_initial_weights(
            spark, [rng.nextLong()], topics * num_features
        )
        model = cls(
            word_weights.reshape(topics, num_features), np.full(topics, 1 / topics)
        )
        with cached(_word_counts(documents_df)) as counts_df:
            num_documents, iteration = counts_df.count(), 0
            scale = num_documents / math.ceil(fraction * num_documents)
            # Sample the Java RDD, since DataFrame.sample would pick different rows than MLlib for the same seed.
            java_rdd = counts_df._jdf.javaRDD()
            schema = counts_df._jdf.schema()
            for _ in range(steps):
                sampled_rdd = java_rdd.sample(True, float(fraction), rng.nextLong())
                if sampled_rdd.isEmpty():
                    continue
                iteration, base_seed = iteration + 1, rng.nextLong()
                initial_weights = _random_initial_weights(
                    spark,
                    range(base_seed, base_seed + sampled_rdd.getNumPartitions()),
                    topics,
                )
                batch_df = DataFrame(
                    spark._jsparkSession.createDataFrame(sampled_rdd, schema), spark
                )
                model = model._learn(
                    batch_df,
                    initial_weights,
                    scale,
                    rate=(offset + iteration) ** -_LEARNING_DECAY,
                )
        return model

    def leading_features(self, top_n: int) -> list[list[int]]:
        """Return the indices of each topic's ``top_n`` features, in descending order of weight."""
        return np.argsort(-self.word_weights, kind="stable")[:, :top_n].tolist()

    def mixes(self, documents_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and each document's topic distribution, ``mix``, which sums to 1."""
        spark = documents_df.sparkSession
        prior = self.prior
        word_probs_broadcast = spark.sparkContext.broadcast(self._word_chances())
        (initial_weights,) = _random_initial_weights(
            spark, [_TOPIC_DISTRIBUTION_SEED], len(prior)
        )

        def infer_distributions(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _split_into_blocks(batches):
                weights = _infer_topic_weights(
                    block, word_probs_broadcast.value, prior, initial_weights
                )
                proportions = (weights / weights.sum(axis=0)).T.ravel()
                distributions = pa.ListArray.from_arrays(
                    np.arange(0, len(proportions) + 1, len(prior)), proportions
                )
                yield block.drop_columns(["_words", "_counts"]).append_column(
                    "mix", distributions
                )

        schema = StructType(
            [
                *documents_df.select(*keep_cols).schema,
                StructField("mix", ArrayType(DoubleType())),
            ]
        )
        return _word_counts(documents_df, *keep_cols).mapInArrow(
            infer_distributions, schema
        )

    def _word_chances(self) -> np.ndarray:
        return np.array(
            [np.exp(_dirichlet_expectation(topic)) for topic in self.word_weights]
        )

    def _learn(
        self,
        batch_df: DataFrame,
        initial_weights: np.ndarray,
        scale: float,
        rate: float,
    ) -> TopicModel:
        """Return the model after one update with learning rate ``rate``, scaling the batch's word counts by ``scale``."""
        topic_word_counts, mean_log_proportions = self._statistics(
            batch_df, initial_weights
        )
        word_weights = (1 - rate) * self.word_weights + rate * (
            topic_word_counts * scale + 1 / len(self.prior)
        )
        # Update the prior with one Newton step, discarding the update unless all values stay positive.
        gradient = mean_log_proportions - _dirichlet_expectation(self.prior)
        hessian_diag = -_trigamma(self.prior)
        correction = np.sum(gradient / hessian_diag) / (
            1 / _trigamma(self.prior.sum()) + np.sum(1 / hessian_diag)
        )
        prior = self.prior - rate * (gradient - correction) / hessian_diag
        return TopicModel(word_weights, prior if np.all(prior > 0) else self.prior)

    def _statistics(
        self, batch_df: DataFrame, initial_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected topic-word counts and the expected log topic proportions averaged over documents.

        ``initial_weights`` has one row per partition, holding the initial topic weights for its documents.
        """
        spark, prior, (topics, num_features) = (
            batch_df.sparkSession,
            self.prior,
            self.word_weights.shape,
        )
        word_probs_broadcast = spark.sparkContext.broadcast(self._word_chances())
        topic_cols = [f"topic_{topic}" for topic in range(topics)]

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Two extra feature slots accumulate the log topic proportions and the document count.
            sums = np.zeros((topics, num_features + 2))
            for block in _split_into_blocks(batches):
                weights = _infer_topic_weights(
                    block,
                    word_probs_broadcast.value,
                    prior,
                    initial_weights[TaskContext.get().partitionId()],
                )
                word_ids = block["_words"].flatten().to_numpy()
                for topic_sums, expected_counts in zip(
                    sums,
                    _allocate_word_counts(
                        weights, *_flatten_block(block, word_probs_broadcast.value)
                    ),
                ):
                    np.add.at(topic_sums, word_ids, expected_counts)
                sums[:, num_features] += _dirichlet_expectation(weights).sum(axis=1)
                sums[:, num_features + 1] += len(block)
            nonzero_features = np.flatnonzero(sums.any(axis=0))
            yield pa.record_batch(
                [nonzero_features, *sums.take(nonzero_features, axis=1)],
                ["feature", *topic_cols],
            )

        partial_sums_df = batch_df.mapInArrow(
            aggregate_partition,
            ", ".join(["feature bigint", *(f"{name} double" for name in topic_cols)]),
        )
        features, *columns = (
            partial_sums_df.groupBy("feature").sum(*topic_cols).toArrow().columns
        )
        word_probs_broadcast.destroy()
        totals = np.zeros((topics, num_features + 2))
        totals[:, features.to_numpy()] = [column.to_numpy() for column in columns]
        return (
            totals[:, :num_features],
            totals[:, num_features] / totals[:, num_features + 1],
        )


def _word_counts(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    vector_struct = unwrap_udt("features")
    return documents_df.select(
        *keep_cols,
        vector_struct["indices"].alias("_words"),
        vector_struct["values"].alias("_counts"),
    )


def _random_initial_weights(
    spark: SparkSession, seeds: Sequence[int], size: int
) -> np.ndarray:
    """Sample one row of ``size`` initial weights per seed, using the same random number generator as MLlib."""
    jvm_class = partial(getattr, spark._jvm)
    gamma = jvm_class("breeze.stats.distributions.Gamma")
    rand_basis = jvm_class("breeze.stats.distributions.RandBasis")
    mersenne_twister = jvm_class("org.apache.commons.math3.random.MersenneTwister")
    double_tag = jvm_class("scala.reflect.ClassTag").Double()
    # Pass each seed as two 32-bit ints; otherwise a small seed would resolve to the 32-bit constructor overload.
    seed_parts = spark.sparkContext._gateway.new_array(jvm_class("int"), 2)
    # Py4J transfers a byte array in one call, whereas a numeric array takes one call per element.
    buffer = jvm_class("java.nio.ByteBuffer").allocate(8 * size)
    samples = np.empty((len(seeds), size))
    for row, seed in zip(samples, seeds):
        seed_parts[0], seed_parts[1] = struct.unpack(
            ">ii", struct.pack(">Q", seed % 2**64)
        )
        weights = gamma(
            _GAMMA_SHAPE, 1 / _GAMMA_SHAPE, rand_basis(mersenne_twister(seed_parts))
        ).samplesVector(size, double_tag)
        buffer.asDoubleBuffer().put(weights.data())
        row[:] = np.frombuffer(buffer.array(), ">f8")
    return samples


def _split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``_BLOCK_WORDS`` words, without splitting any document."""
    for batch in batches:
        end_offsets = np.cumsum(batch["_words"].value_lengths().to_numpy())
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // _BLOCK_WORDS)) + 1).tolist(),
            len(batch),
        ]
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def _flatten_block(
    block: pa.RecordBatch, word_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a block into per-topic word probabilities, word counts and the number of distinct words per document."""
    block_probs = word_probs.take(block["_words"].flatten().to_numpy(), axis=1)
    return (
        block_probs,
        block["_counts"].flatten().to_numpy(),
        block["_words"].value_lengths().to_numpy(),
    )


def _infer_topic_weights(
    block: pa.RecordBatch,
    word_probs: np.ndarray,
    prior: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Infer one column of topic weights per document, iterating each document to convergence independently."""
    block_probs, counts, lengths = _flatten_block(block, word_probs)
    converged_weights = np.empty((len(prior), len(block)))
    active_docs = np.arange(len(block))
    weights = np.tile(initial_weights[:, None], len(block))
    while len(active_docs):
        new_weights = np.add.reduceat(
            _allocate_word_counts(weights, block_probs, counts, lengths),
            lengths.cumsum() - lengths,
            axis=1,
        )
        new_weights += prior[:, None]
        is_active = np.abs(new_weights - weights).mean(axis=0) > _TOLERANCE
        weights = new_weights
        if not is_active.all():
            converged_weights[:, active_docs[~is_active]] = weights[:, ~is_active]
            doc_indices = np.flatnonzero(is_active)
            word_indices = np.flatnonzero(is_active.repeat(lengths))
            active_docs = active_docs[doc_indices]
            lengths = lengths[doc_indices]
            weights = weights.take(doc_indices, axis=1)
            counts = counts[word_indices]
            block_probs = block_probs.take(word_indices, axis=1)
    return converged_weights


def _allocate_word_counts(
    weights: np.ndarray,
    block_probs: np.ndarray,
    counts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Distribute each word's count across topics in proportion to the document-topic and topic-word probabilities."""
    expected_counts = np.repeat(
        np.exp(_dirichlet_expectation(weights)), lengths, axis=1
    )
    expected_counts *= block_probs
    expected_counts *= counts / (expected_counts.sum(axis=0) + 1e-100)
    return expected_counts


def _dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Compute E[log(theta)] for Dirichlet distributions, one per column of ``weights``."""
    return _digamma(weights) - _digamma(weights.sum(axis=0))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma by the asymptotic series at ``x + 6``, minus six recurrence terms summed in pairs."""
    shifted, pair_product = x + 6, x * (x + 5)
    recurrence_sum = (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    f = 1 / (shifted * shifted)
    series = f * (
        1 / 12
        - f
        * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f * (1 / 132 - f * (691 / 32760)))))
    )
    return np.log(shifted) - 0.5 / shifted - series - recurrence_sum


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Approximate trigamma by the asymptotic series at ``x + 50``, plus 50 recurrence terms."""
    f = 1 / (x + 50)
    return (
        f
        + f**2 / 2
        + f**3 / 6
        - f**5 / 30
        + f**7 / 42
        + sum(1 / (x + n) ** 2 for n in range(50))
    )
