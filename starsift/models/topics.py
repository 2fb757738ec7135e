"""Topic modelling on untagged reviews, to find candidates for new themes."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline

from starsift.functions.expressions import nested_literal, named_exprs
from starsift.functions.themes import ThemeRules
from starsift.models.lda import TopicModel
from starsift.operators.tfidf import cells, materialize_tokens
from starsift.operators.themes import filter_untagged
from starsift.operators.tokens import Tokenizer

NUM_TOP_TERMS = 10
# Number of mini-batches for online LDA, and the total number of passes they make over the reviews.
_STEPS, _PASSES = 20, 3
# The hash space has at least four features per distinct word, clamped to this range of powers of two.
_MIN_BITS, _MAX_BITS = 12, 18


def discover_topics(
    reviews: DataFrame,
    rules: ThemeRules,
    tokenizer: Tokenizer,
    topics: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Fit an LDA model to the untagged reviews and return one row per bank and topic.

    ``reviews`` counts the bank's untagged reviews in which the topic is dominant, and ``share_pct`` is the
    topic's share of the bank's total topic weight. Every review with a token is used for fitting and assigned
    a topic. No words are dropped, because feature hashing bounds the model size instead of a vocabulary limit.
    Reviews without tokens are grouped under a null topic, so each bank's shares sum to 100.
    """
    tokenized = materialize_tokens(
        tokenizer.tokenize(filter_untagged(reviews, rules)), "bank"
    )
    word_counts = (
        tokenized.select(explode("tokens").alias("word")).groupBy("word").count()
    )
    hash_bits = min(max(word_counts.count().bit_length() + 2, _MIN_BITS), _MAX_BITS)
    hashing_tf = HashingTF(
        numFeatures=2**hash_bits, inputCol="tokens", outputCol="features"
    )
    documents = hashing_tf.transform(tokenized.filter("size(tokens) > 0"))

    top_terms: list[list[str]] = []
    empty_documents = tokenized.filter("size(tokens) = 0")
    weights = empty_documents.selectExpr(
        "bank", "int(NULL) AS topic_id", "1D AS weight", "true AS heaviest"
    )
    if not documents.isEmpty():
        model = TopicModel.fit(
            documents,
            2**hash_bits,
            topics,
            _STEPS,
            _PASSES / _STEPS,
            offset=2.0,
            seed=seed,
        )
        top_indices = model.leading_features(NUM_TOP_TERMS)
        hashed = hashing_tf.transform(
            word_counts.withColumn("tokens", array("word"))
        ).select("*", inline(cells("features")))
        top_words = hashed.filter(
            col("index").isin([index for indices in top_indices for index in indices])
        )
        word_by_index = dict(
            top_words.groupBy("index")
            .agg(expr("max(struct(count, word)).word"))
            .collect()
        )
        top_terms = [
            [word_by_index[index] for index in indices if index in word_by_index]
            for indices in top_indices
        ]
        weights = weights.union(
            model.mixes(documents, ["bank"])
            .selectExpr("bank", "mix", "posexplode_outer(mix) AS (topic_id, weight)")
            .selectExpr(
                "bank",
                "topic_id",
                "weight",
                "topic_id + 1 = array_position(mix, array_max(mix))",
            )
        )
    return (
        weights.groupBy("bank", "topic_id")
        .agg(*named_exprs(reviews="count_if(heaviest)", weight="sum(weight)"))
        .withColumn(
            "leading_terms",
            nested_literal(top_terms, "array<array<string>>")[col("topic_id")],
        )
        .withColumn(
            "share_pct", expr("weight / sum(weight) OVER (PARTITION BY bank) * 100")
        )
        .select("bank", "topic_id", "leading_terms", "reviews", "share_pct")
    )
