"""Frequent itemset mining, treating each review as a basket of words."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from starsift.functions.expressions import explode_once
from starsift.operators.relational import skew_safe_join
from starsift.operators.word_lists import WordList
from starsift.sources.scratch import materialize
from starsift.sources.sizes import repartition_small_scan


def build_word_baskets(tokenized: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty token set, with a ``basket`` ID, sorted ``words`` and ``reviews`` count."""
    baskets = (
        tokenized.groupBy(sort_array(array_distinct("tokens")).alias("words"))
        .agg(count("*").alias("reviews"))
        .withColumn("basket", monotonically_increasing_id())
    )
    return repartition_small_scan(
        materialize(baskets, "baskets").filter("size(words) > 0"), "basket"
    )


def frequent_word_sets(
    tokenized: DataFrame,
    max_size: int = 4,
    min_reviews: int = 5,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Return all frequent itemsets of two to ``max_size`` words, regardless of word order or distance.

    Itemsets are extended one word at a time, using only words already found to be frequent with the same
    prefix. MLlib's FP-Growth has no itemset size limit, so a single frequently repeated 30-word text would
    make it enumerate a billion itemsets.
    """
    baskets = build_word_baskets(tokenized)
    total_reviews = baskets.agg(F.sum("reviews")).first()[0] or 1
    min_count = max(min_reviews, math.ceil(total_reviews * min_support))

    def find_frequent_words(df: DataFrame, *keys: str) -> DataFrame:
        exploded = df.select(*keys, explode_once("words").alias("word"), "reviews")
        return (
            exploded.groupBy(*keys, "word")
            .agg(F.sum("reviews").alias("reviews"))
            .filter(f"reviews >= {min_count}")
        )

    # Each row is a frequent prefix in a basket, with the basket's subsequent words that can extend it.
    candidates = (
        WordList(find_frequent_words(baskets))
        .keep(baskets, "words")
        .selectExpr("*", "string(NULL) AS prefix")
    )
    levels = []
    for size in range(2, max_size + 1):
        candidates = candidates.selectExpr(
            "*", "posexplode(concat(words)) AS (i, word)"
        ).selectExpr(
            "basket",
            "reviews",
            "concat_ws(' ', prefix, word) AS prefix",
            "slice(words, i + 2, size(words)) AS words",
        )
        level = materialize(
            find_frequent_words(candidates, "prefix").withColumn("set_size", lit(size)),
            "word-sets",
        )
        levels.append(level)
        extensions = level.groupBy("prefix").agg(
            sort_array(collect_list("word")).alias("followers")
        )
        candidates = skew_safe_join(
            candidates, extensions, "prefix", spread_by="basket"
        )
        candidates = candidates.withColumn(
            "words", array_intersect("followers", "words")
        )
    return reduce(DataFrame.union, levels).selectExpr(
        "concat_ws(' ', prefix, word) AS word_set",
        "set_size",
        "reviews",
        f"reviews / {total_reviews} AS support",
    )
