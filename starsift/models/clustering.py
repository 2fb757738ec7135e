"""K-means clustering of reviews by their TF-IDF vectors."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import ArrayType, MapType

from starsift.functions.expressions import nested_literal, named_exprs
from starsift.models.vectors import sum_vectors_by_group, inner_products
from starsift.operators.tfidf import Vocabulary, cells
from starsift.schemas import BIGINT, DOUBLE, INT, STRING, record
from starsift.sources.files import literal_dataframe
from starsift.sources.scratch import cached, materialize

# Clustering has converged once at most this fraction of reviews is closer to another cluster's centroid.
MAX_UNCONVERGED_FRACTION = 0.01
# Squared distances below this are floating-point noise.
_EPSILON = 1e-12

CLUSTER_SCHEMA = record(
    cluster_id=INT,
    reviews=BIGINT,
    leading_terms=ArrayType(STRING),
    mean=MapType(STRING, DOUBLE),
)


@dataclass(frozen=True)
class ClusteringResult:
    """``members`` has each review's ``cluster_id`` and ``distance``; ``clusters`` has one summary row per cluster."""

    members: DataFrame
    clusters: DataFrame


@dataclass
class _Cluster:
    labels: list[int]
    size: int
    mean: np.ndarray


def cluster_reviews(
    vectorized_df: DataFrame, vocabulary: Vocabulary, k: int = 8, seed: int = 0
) -> ClusteringResult:
    """Group reviews with a non-empty vector into ``k`` non-empty clusters, or one per distinct vector if fewer.

    MLlib's k-means provides the initial assignment. It may stop early or leave a cluster empty, so the
    result is checked against the recomputed centroids and refined until it converges with no empty clusters.
    Each iteration lowers the sum of squared distances, which guarantees termination. Cluster ids are
    assigned in order of each cluster's smallest ``review_id``.
    """
    vectors_df = materialize(
        vectorized_df.select("review_id", "bank", "features"), "vectors"
    )
    points_df = vectors_df.filter(F.size(cells("features")) > 0)
    labeled_df = _run_kmeans(points_df, k, seed)
    while True:
        clusters = _collect_clusters(labeled_df, len(vocabulary))
        members_df = materialize(
            _compute_centroid_distances(labeled_df, clusters), "members"
        )
        num_unconverged, farthest_point = members_df.selectExpr(
            f"count_if(squared > nearest_squared + {_EPSILON})",
            f"max(struct(squared, review_id)) FILTER (WHERE squared > {_EPSILON})",
        ).first()
        if len(clusters) < k and farthest_point:
            new_centroid = (
                points_df.filter(col("review_id") == farthest_point.review_id)
                .first()
                .features.toArray()
            )
            members_df = _compute_centroid_distances(
                labeled_df, [*clusters, _Cluster([], 0, new_centroid)]
            )
        elif num_unconverged <= MAX_UNCONVERGED_FRACTION * sum(
            cluster.size for cluster in clusters
        ):
            break
        labeled_df = points_df.join(
            members_df.selectExpr("review_id", "nearest AS label"), "review_id"
        )

    summaries = [
        _summarize_cluster(cluster_id, cluster, vocabulary)
        for cluster_id, cluster in enumerate(clusters)
    ]
    return ClusteringResult(
        members_df.selectExpr(
            "review_id", "bank", "cluster_id", "sqrt(greatest(squared, 0)) AS distance"
        ),
        literal_dataframe(vectorized_df.sparkSession, summaries, CLUSTER_SCHEMA),
    )


def _run_kmeans(points_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a k-means ``label``. Fits on deduplicated vectors because MLlib fails without k distinct initial centroids."""
    with cached(
        points_df.groupBy("features").agg(count("*").alias("copies"))
    ) as distinct_df:
        k = min(k, distinct_df.count())
        if k < 2:
            return points_df.withColumn("label", lit(0))
        kmeans = KMeans(
            k=k,
            initMode="random",
            weightCol="copies",
            tol=0.01,
            seed=seed,
            predictionCol="label",
        )
        return kmeans.fit(distinct_df).transform(points_df)


def _collect_clusters(labeled_df: DataFrame, num_features: int) -> list[_Cluster]:
    """Collect the non-empty clusters, ordered by smallest ``review_id``, merging labels with the same centroid."""
    vector_sums = sum_vectors_by_group(labeled_df, "label", num_features)
    label_stats = (
        labeled_df.groupBy("label")
        .agg(*named_exprs(first="min(review_id)", size="count(*)"))
        .collect()
    )
    clusters: list[_Cluster] = []
    for label, _, size in sorted(label_stats, key=lambda row: row.first):
        centroid = vector_sums[label] / size
        matching_cluster = next(
            (
                cluster
                for cluster in clusters
                if np.allclose(cluster.mean, centroid, 0, _EPSILON)
            ),
            None,
        )
        if matching_cluster:
            matching_cluster.labels.append(label)
            matching_cluster.size += size
        else:
            clusters.append(_Cluster([label], size, centroid))
    return clusters


def _compute_centroid_distances(
    labeled_df: DataFrame, clusters: list[_Cluster]
) -> DataFrame:
    """Return each review's assigned and nearest clusters, with squared distances from its unit vector to both centroids."""
    label_to_cluster_id = {
        label: cluster_id
        for cluster_id, cluster in enumerate(clusters)
        for label in cluster.labels
    }
    assigned_df = labeled_df.withColumn(
        "cluster_id",
        nested_literal(label_to_cluster_id, "map<string,int>")[expr("string(label)")],
    )
    squared_distance_exprs = (
        f"1 - 2 * products[{n}] + {float(c.mean @ c.mean)!r}D"
        for n, c in enumerate(clusters)
    )
    keep_cols = ["review_id", "bank", "cluster_id"]
    return (
        inner_products(assigned_df, keep_cols, [cluster.mean for cluster in clusters])
        .selectExpr(
            *keep_cols,
            f"CAST(array({', '.join(squared_distance_exprs)}) AS ARRAY<DOUBLE>) AS squares",
        )
        .selectExpr(
            *keep_cols,
            "squares[cluster_id] AS squared",
            "int(array_position(squares, array_min(squares))) AS nearest",
            "array_min(squares) AS nearest_squared",
        )
    )


def _summarize_cluster(
    cluster_id: int, cluster: _Cluster, vocabulary: Vocabulary, num_top_terms: int = 10
) -> dict:
    ranked_indices = np.argsort(-cluster.mean, kind="stable")[
        : np.count_nonzero(cluster.mean)
    ]
    term_weights = {
        vocabulary.terms[index]: float(cluster.mean[index]) for index in ranked_indices
    }
    return {
        "cluster_id": cluster_id,
        "reviews": cluster.size,
        "leading_terms": list(term_weights)[:num_top_terms],
        "mean": term_weights,
    }
