"""Tests for report, theme, trend and warehouse metrics against hand-computed values, independent of the SQL."""

import datetime
import math
import random
from collections import Counter
from itertools import combinations

from pytest import approx

from starsift import schemas
from starsift.functions.themes import RELIABILITY_THEME, ThemeRules
from starsift.models.calibration import calibrate
from starsift.models.scorers import LexiconScorer
from starsift.operators import (
    boxplot,
    feed,
    insights,
    loading,
    sentences,
    sentiment,
    themes,
    trends,
)
from starsift.operators.tokens import Tokenizer, default_stop_words
from starsift.operators.word_graph import word_centrality
from starsift.operators.word_sets import frequent_word_sets
from tests.support import table, utc, values

RULES = ThemeRules(
    {"Fees": ("fee",), "Speed": ("slow",), RELIABILITY_THEME: ("crash",)}
)
day = datetime.date.fromisoformat


def analyzed(spark, *rows):
    """Build classified, theme-tagged reviews from ``(bank, text, rating, signed_score[, date])`` tuples."""
    scored_rows = [
        {
            "bank": bank,
            "review": text,
            "rating": rating,
            "sentiment_label": "NEGATIVE" if signed_score < 0 else "POSITIVE",
            "sentiment_score": float(abs(signed_score)),
            "review_date": day(*optional_date) if optional_date else None,
        }
        for bank, text, rating, signed_score, *optional_date in rows
    ]
    return themes.tag(
        sentiment.classify(table(spark, schemas.SCORED_REVIEWS, scored_rows)), RULES
    )


def two_bank_reviews(spark):
    return analyzed(
        spark,
        ("A", "slow fee", 1, -0.9),
        ("A", "slow crash", 1, -0.8),
        ("A", "fee", 2, -0.7),
        ("A", "slow fee", 4, 0.9),
        ("B", "slow fee", 3, -0.6),
        ("B", "slow fee", 5, -0.5),
        ("B", "fine", None, 0.6),
        ("B", None, 9, 0.7),
    )


def test_chart_aggregates(spark):
    reviews_df = two_bank_reviews(spark)
    assert values(insights.rating_distribution(reviews_df)) == [
        ("A", 1, 2),
        ("A", 2, 1),
        ("A", 4, 1),
        ("B", 3, 1),
        ("B", 5, 1),
        ("B", 9, 1),
    ]
    assert values(sentiment.sentiment_shares(reviews_df)) == [
        ("A", 3, 0, 1, 75, 0, 25),
        ("B", 1, 1, 2, 25, 25, 50),
    ]
    assert values(insights.speed_complaints(reviews_df)) == [("A", 2, 3), ("B", 1, 3)]
    assert values(insights.pain_points(reviews_df, top_themes=2)) == [
        ("Fees", "A", 1, 2, 2),
        ("Fees", "B", 1, 2, 2),
        ("Speed", "A", 2, 3, 1),
        ("Speed", "B", 1, 3, 1),
    ]


def test_boxplot_flags_outliers_beyond_whiskers(spark):
    # The quartiles are 0.525, 0.65 and 0.775, so the 1.5 * IQR fences are 0.15 and 1.15.
    reviews_df = analyzed(
        spark,
        *(("A", "", 5, score) for score in (-0.9, 0.5, 0.6, 0.7, 0.8, 1)),
        ("A", "", 1, -1),
    )
    assert values(boxplot.box_stats(reviews_df))[1] == approx(
        (5, 6, 0.525, 0.65, 0.775, 0.5, 1, 1)
    )
    assert values(boxplot.outliers(reviews_df), "review_id", "side") == [(0, "low")]


def test_bank_comparison_metrics(spark):
    reviews_df = two_bank_reviews(spark)
    assert values(insights.build_scorecard(reviews_df, RULES)) == [
        ("A", 4, 2, 25, 75, 50, 25, 2),
        ("B", 4, 4, 50, 25, 25, 0, 1),
    ]
    assert values(insights.get_top_themes(reviews_df, RULES)) == [
        ("A", "Fees", 1, "Fees", 2),
        ("B", None, 0, "Fees", 1),
    ]
    z_score = (2 / 4 - 1 / 4) / math.sqrt(3 / 8 * 5 / 8 * (1 / 4 + 1 / 4))
    fee_rows = values(
        insights.compare_with_peers(reviews_df, RULES).filter("theme = 'Fees'"),
        "bank",
        "peer_rate",
        "z_score",
    )
    assert fee_rows == [("A", 0.25, approx(z_score)), ("B", 0.5, approx(-z_score))]
    quotes_df = insights.select_negative_quotes(reviews_df, per_theme=1).filter(
        "bank = 'A'"
    )
    assert values(quotes_df, "theme", "review_id") == [
        ("Fees", 0),
        (RELIABILITY_THEME, 1),
        ("Speed", 0),
    ]


def test_theme_cooccurrence(spark):
    negative_df = themes.cooccurrence(two_bank_reviews(spark), RULES).filter(
        "final_sentiment = 'Negative'"
    )
    assert values(negative_df.drop("final_sentiment")) == [
        ("Fees", "Speed", 2, 3, 3, approx(2 * 4 / 9)),
        ("Speed", RELIABILITY_THEME, 1, 3, 1, approx(4 / 3)),
    ]


def test_keyword_audit_counts_exclusive_and_mid_word_matches(spark):
    reviews_df = table(
        spark,
        schemas.CLEANED_REVIEWS,
        [{"review": text} for text in ("Coffee", "fee or cost", "fees")],
    )
    audit_df = themes.audit_keywords(
        reviews_df, ThemeRules({"Fees": ("fee", "cost", "price")})
    )
    assert values(audit_df.drop("theme")) == [
        ("cost", 1, 0, 0),
        ("fee", 3, 2, 1),
        ("price", 0, 0, 0),
    ]


def test_calibration_pools_non_monotonic_bins(spark):
    ratings_by_score = {-0.75: [1, 1], 0.5: [5, 5, 1], 0.75: [2], 1: [4, 6]}
    reviews_df = analyzed(
        spark,
        *(
            ("A", "", rating, score)
            for score, ratings in ratings_by_score.items()
            for rating in ratings
        ),
    )
    assert values(calibrate(reviews_df)) == [
        (-75, 2, 0, 0),
        (50, 3, 2, 0.5),
        (75, 1, 0, 0.5),
        (100, 1, 1, 1),
    ]


def test_monthly_trend_compares_only_consecutive_calendar_months(spark):
    reviews_df = analyzed(
        spark,
        ("A", "", 1, -1, "2024-12-31"),
        ("A", "", 4, 1, "2024-12-01"),
        ("A", "", 5, 1, "2025-01-01"),
        ("A", "", 0, -1, "2025-03-01"),
    )
    assert [row[2:] for row in values(trends.monthly_trend(reviews_df))] == [
        (2, 2.5, 50, None, None),
        (1, 5, 0, 2.5, 50),
        (1, None, 100, None, None),
    ]


def test_rolling_rating_uses_30_day_window(spark):
    ratings_by_date = {"2025-01-01": 1, "2025-01-30": 2, "2025-01-31": 6}
    facts_df = table(
        spark,
        schemas.FACTS,
        [
            {"review_date": day(date), "rating": rating}
            for date, rating in ratings_by_date.items()
        ],
        bank_id=0,
    )
    rolling_df = trends.rolling_rating(
        facts_df, table(spark, schemas.BANKS, [{"bank_name": "A"}])
    )
    assert [row[2:] for row in values(rolling_df)] == [
        (1, 1, 1, 1),
        (1, 2, 1.5, 1.5),
        (1, 2, 4, 3),
    ]


def test_spike_requires_five_complaints_and_four_times_trailing_mean(spark):
    daily_counts = {"2025-01-01": 35, "2025-01-28": 5, "2025-01-29": 5, "2025-01-30": 4}
    reviews_df = analyzed(
        spark,
        *(
            ("A", "fee", 1, -1, date)
            for date, count in daily_counts.items()
            for _ in range(count)
        ),
    )
    assert [row[3:] for row in values(trends.complaint_spikes(reviews_df))] == [
        (35, 0, True),
        (5, 35, True),
        (5, 40, False),
        (4, 10, False),
    ]


def records(spark, *rows):
    """Build feed records from ``(store_review_id, day_of_month, content, score[, app_version])`` tuples."""
    fields = ("store_review_id", "posted_at", "content", "score", "app_version")
    feed_rows = [
        dict(
            zip(
                fields,
                (review_id, day_of_month and utc(f"2025-01-{day_of_month:02}"), *rest),
            )
        )
        for review_id, day_of_month, *rest in rows
    ]
    return table(spark, schemas.REVIEW_FEED, feed_rows, app_id="a")


def test_version_reliability_uses_latest_edit_per_review(spark):
    feed_df = records(
        spark,
        ("x", 1, "crash", 1, "9"),
        ("y", 2, "crash", 1, "9"),
        ("y", 3, "crash", 5, "10"),
        ("z", 4, "crash", 3, "10"),
    )
    version_rows = values(
        trends.version_reliability(feed_df, RULES),
        "app_version",
        "bug_rate",
        "prev_version",
        "prev_bug_rate",
    )
    assert version_rows == [("10", 0.5, "9", 1), ("9", 1, None, None)]


def test_rating_changes_compare_each_edit_with_previous_version(spark):
    edit_history = [
        ("x", 3, "b", 5),
        ("x", 1, "a", 1),
        ("x", 1, "a", 1),
        ("x", 3, "c", 4),
        ("x", 4, "d", 4),
        ("x", 5, "d", 0),
    ]
    other_rows = [
        ("y", None, None, 2),
        ("y", 1, None, 5),
        ("z", 1, "a", 3),
        (None, 1, "a", 3),
    ]
    assert values(
        feed.summarize_rating_changes(records(spark, *edit_history, *other_rows))
    ) == [("a", 3, 2, 5, 2, 1, 1, 1, 1.5)]


def test_load_audit_reconciles_counts_and_id_collisions_are_reported(spark):
    banks_df = table(spark, schemas.BANKS, [{"bank_name": "A"}, {"bank_name": "Idle"}])
    existing_df = table(
        spark,
        schemas.FACTS,
        [{}],
        bank_id=0,
        review_text="old",
        rating=2,
        review_date=day("2025-01-01"),
    )
    rows = [
        {"review_id": 0},
        {"review_id": 0, "review": "new", "rating": 3.0},
        {"review_id": 1},
        {},
        {"bank": "a"},
    ]
    staged_df = table(
        spark,
        schemas.STAGED_REVIEWS,
        rows,
        bank="A",
        review="old",
        rating=2.9,
        review_date="2025-01-01",
        source="s",
    )
    assert values(loading.load_audit(staged_df, banks_df, existing_df)) == [
        ("A", 0, 4, 1, 2, 1, 0, 1, 2),
        ("Idle", 1, 0, 0, 0, 0, 0, 0, 0),
        ("a", None, 1, 0, 0, 0, 1, 0, 0),
    ]
    assert values(loading.find_id_collisions(staged_df, banks_df, existing_df)) == [
        (1, 0, "review,rating", "new", "old")
    ]


def test_word_centrality_after_one_iteration(spark):
    tokenized_df = spark.createDataFrame(
        [(["a", "hub", "a", "a"],), (["hub", "b"],)], "tokens array<string>"
    )
    # Each word starts at rank 1/3 with damping 0.85. The leaves contribute only to the hub, which splits 2:1 between a and b.
    assert values(
        word_centrality(tokenized_df, iterations=1), "word", "strength", "centrality"
    ) == [
        ("a", 2, approx(0.05 + 0.85 * 2 / 9)),
        ("b", 1, approx(0.05 + 0.85 / 9)),
        ("hub", 3, approx(0.05 + 0.85 * 2 / 3)),
    ]


def test_frequent_word_sets_match_brute_force_counts(spark):
    token_lists = [
        random.Random(seed).choices("abcdefghi", k=seed % 8) for seed in range(120)
    ]
    subset_counts = Counter(
        " ".join(s)
        for words in token_lists
        for size in (2, 3, 4)
        for s in combinations(sorted(set(words)), size)
    )
    word_sets_df = frequent_word_sets(
        spark.createDataFrame(
            [(words,) for words in token_lists], "tokens array<string>"
        )
    )
    assert values(word_sets_df, "word_set", "reviews") == sorted(
        (subset, n) for subset, n in subset_counts.items() if n >= 5
    )


def test_feature_request_spans_trigger_phrase_to_sentence_end(spark):
    reviews_df = analyzed(
        spark,
        (
            "A",
            "PLEASE ADD dark mode! we need the dark mode\nhow about cards? we need it",
            5,
            1,
        ),
        ("A", "awe need lamps. We needed lamps", 5, 1),
        ("B", "we need: dark mode", 5, 1),
    )
    assert values(
        sentences.extract_feature_requests(
            reviews_df, Tokenizer(default_stop_words(spark))
        )
    ) == [
        ("A", "cards", 1, 0, 1),
        ("A", "dark mode", 1, 0, 2),
        ("B", "dark mode", 1, 2, 2),
    ]


def test_sentiment_is_scored_per_theme_within_review(spark):
    scorer = LexiconScorer(
        spark.createDataFrame([("fair", 1), ("slow", -1)], schemas.SENTIMENT_LEXICON)
    )
    reviews_df = analyzed(
        spark, ("A", "Fair fee! Slow. Slow\r\nslow but fair fee? Fair", 3, 1)
    )
    assert values(
        sentences.theme_sentiment(reviews_df, RULES, scorer.score).drop(
            "review_id", "bank"
        )
    ) == [("Fees", 0, 1, 1, "Positive"), ("Speed", 2, 1, 0, "Negative")]
