"""Suggest themes for untagged reviews based on their text similarity to tagged reviews."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starsift.functions.expressions import nested_literal
from starsift.functions.themes import ThemeRules
from starsift.models.vectors import sum_vectors_by_group, inner_products
from starsift.operators.tfidf import Vocabulary, materialize_tokens
from starsift.operators.themes import mentions, tag
from starsift.operators.tokens import Tokenizer


def suggest_themes(
    reviews: DataFrame, rules: ThemeRules, tokenizer: Tokenizer
) -> DataFrame:
    """For each untagged review, suggest the theme whose summed TF-IDF vector has the highest cosine similarity.

    Ties are broken by rule order. A review that shares no term with any theme gets a null suggestion.
    """
    tokenized = materialize_tokens(
        tokenizer.tokenize(tag(reviews, rules)), "review_id", "bank", "themes"
    )
    vocabulary = Vocabulary.fit(tokenized)
    sums = sum_vectors_by_group(
        mentions(vocabulary.vectorize(tokenized.filter("size(themes) > 0"))),
        "theme",
        len(vocabulary),
    )
    theme_names = [theme for theme in rules.names if theme in sums]
    profiles = [sums[theme] / np.linalg.norm(sums[theme]) for theme in theme_names]

    untagged = vocabulary.vectorize(tokenized.filter("size(themes) = 0"))
    argmax_sql = "array_min(transform(products, (cosine, i) -> struct(-round(cosine, 6), i AS i))).i"
    return (
        inner_products(untagged, ["review_id", "bank"], profiles)
        .withColumn("best", expr(f"IF(array_max(products) > 0, {argmax_sql}, NULL)"))
        .withColumn(
            "suggested_theme", nested_literal(theme_names, "array<string>")[col("best")]
        )
        .selectExpr(
            "review_id", "bank", "suggested_theme", "products[best] AS similarity"
        )
    )
