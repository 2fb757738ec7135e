"""Compare review vectors with a small set of dense vectors, such as theme profiles or cluster centroids."""

from collections.abc import Hashable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline_outer, zeroifnull

from starsift.functions.expressions import nested_literal
from starsift.operators.tfidf import cells, sum_vectors


def sum_vectors_by_group(
    vectorized: DataFrame, group_col: str, num_features: int
) -> dict[Hashable, np.ndarray]:
    """Sum the vectors of each group. Use with few groups: each collects ``num_features`` values to the driver."""
    sums: dict[Hashable, np.ndarray] = {}
    for key, index, score in (
        sum_vectors(vectorized, [group_col]).drop("reviews").collect()
    ):
        sums.setdefault(key, np.zeros(num_features))[index] = score
    return sums


def inner_products(
    vectorized: DataFrame, key_cols: Sequence[str], dense_vectors: Sequence[np.ndarray]
) -> DataFrame:
    """Return each review's dot products with the dense vectors as ``products``. ``key_cols`` identify a review."""
    index, weight = col("index"), col("weight")
    dot_products = (
        F.sum(weight * nested_literal(vector.tolist(), "array<double>")[index])
        for vector in dense_vectors
    )
    entries = vectorized.select(*key_cols, inline_outer(cells("features")))
    return entries.groupBy(*key_cols).agg(
        array(*map(zeroifnull, dot_products)).cast("array<double>").alias("products")
    )
