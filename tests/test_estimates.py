"""Tests that sketch-based and sampled estimates stay within their error bounds."""

import math
from collections import defaultdict

import pytest

from starsift.models.scorers import LexiconModel, ModelScorer, estimate_negative_share
from starsift.operators import sketches
from starsift.queries import collection, keywords, sentiment
from starsift.queries.tables import Tables
from tests.support import connect_duckdb, values


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = defaultdict(list)
    non_null_df = (
        Tables(spark, data_dir)
        .classified()
        .select("bank", "rating", "normalized_sentiment")
        .dropna()
    )
    for bank, rating, value in values(non_null_df):
        groups[bank, rating].append(value)
    rows = values(sentiment.approx_sentiment_quartiles(spark, data_dir))
    assert len(rows) == len(groups)
    for bank, rating, count, min_value, *quartiles, max_value in rows:
        sorted_values = sorted(groups[bank, rating])
        assert (count, min_value, max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_approx_distinct_reviews_monthly_and_cumulative(spark, data_dir):
    ids_by_app_month = defaultdict(list)
    feed_df = (
        Tables(spark, data_dir)
        .read("review_feed")
        .select("app_id", "fetched_at", "store_review_id")
        .dropna()
    )
    for app, fetched_at, review_id in values(feed_df):
        ids_by_app_month[app, fetched_at.date().replace(day=1)].append(review_id)
    rows = values(collection.approx_distinct_reviews(spark, data_dir))
    cumulative_ids = defaultdict(set)
    assert len(rows) == len(ids_by_app_month)
    for app, month, count, monthly_estimate, cumulative_estimate in rows:
        cumulative_ids[app].update(ids_by_app_month[app, month])
        assert count == len(ids_by_app_month[app, month])
        assert (monthly_estimate, cumulative_estimate) == pytest.approx(
            (len(set(ids_by_app_month[app, month])), len(cumulative_ids[app])),
            rel=0.05,
            abs=2,
        )


def test_approx_distinct_reviews_when_cardinality_exceeds_sketch_size(spark):
    feed_df = spark.range(600_000).selectExpr(
        "'app' AS app_id",
        "string(id % 400000) AS store_review_id",
        "timestamp_seconds(id * 8) AS fetched_at",
    )
    _, february_row = values(sketches.approx_distinct_reviews(feed_df))
    assert february_row[2:] == pytest.approx((265_200, 265_200, 400_000), rel=0.03)


def assert_frequent_terms(rows, true_counts, total):
    estimated_counts = {term: count for term, count, _ in rows}
    assert {row[2] for row in rows} == {total}
    assert {
        term for term, count in true_counts.items() if count >= total / 1000
    } <= set(estimated_counts)
    for term, estimate in estimated_counts.items():
        assert true_counts[term] >= total / 2000
        assert abs(estimate - true_counts[term]) <= math.ceil(total / 5000)


def test_frequent_terms(spark, data_dir):
    exact_sql = f"SELECT term, sum(occurrences) FROM ({keywords.REVIEW_TERM_COUNTS_SQL}) GROUP BY term"
    counts = dict(connect_duckdb(data_dir).sql(exact_sql).fetchall())
    assert_frequent_terms(
        values(keywords.approx_frequent_terms(spark, data_dir)),
        counts,
        sum(counts.values()),
    )


def test_frequent_terms_when_rare_terms_exceed_sketch_capacity(spark):
    word_expr = "IF(id % 4 = 0, concat('common', id % 800), concat('rare', id))"
    reviews_df = spark.range(0, 400_000, numPartitions=3).selectExpr(
        f"array({word_expr}) AS tokens"
    )
    counts = {f"common{i}": 500 for i in range(0, 800, 4)}
    assert_frequent_terms(
        values(sketches.approx_frequent_terms(reviews_df)), counts, 400_000
    )


def test_empty_input_returns_no_frequent_terms(spark, empty_dir):
    assert values(keywords.approx_frequent_terms(spark, empty_dir)) == []


def test_sampled_shares_are_exact_for_small_banks_and_approximate_for_large(
    spark, data_dir
):
    exact_sql = f"""SELECT bank, count(*), 100 * avg((final_sentiment = 'Negative')::INT)
                FROM ({sentiment.ANALYZE_REVIEWS_SQL}) WHERE review NOTNULL GROUP BY bank"""
    rows = values(sentiment.sampled_sentiment_share(spark, data_dir))
    for row, (bank, review_count, share) in zip(
        rows, sorted(connect_duckdb(data_dir).sql(exact_sql).fetchall()), strict=True
    ):
        assert row[:3] == (bank, review_count, min(review_count, 400))
        assert row[3] == pytest.approx(share, abs=1e-9 if review_count <= 400 else 6)


def test_scores_only_sampled_rows_independent_of_row_order_and_partitioning(spark):
    scored_count = spark.sparkContext.accumulator(0)
    lexicon = LexiconModel({"bad": -1})

    def counting_model(texts):
        scored_count.add(len(texts))
        return lexicon(texts)

    review_expr = "IF(id < 6000, 'bad', '') || id AS review"
    reviews_df = spark.range(20_000).selectExpr(
        "id AS review_id", "'A' AS bank", review_expr
    )
    shares = [
        values(
            estimate_negative_share(
                reviews_df.repartition(n), ModelScorer(counting_model)
            )
        )
        for n in (1, 7)
    ]
    assert shares[0] == shares[1] == [("A", 20_000, 400, pytest.approx(30, abs=6))]
    assert scored_count.value == 2 * 400
