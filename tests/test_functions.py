"""Tests for column expressions against hand-computed expected values."""

import datetime
import random
from decimal import Decimal

from pyspark.sql.functions import col, lit

from starsift import schemas
from starsift.functions import dates, ratings, sentiment, text
from starsift.functions.expressions import dictionary
from starsift.functions.themes import (
    BANKING_THEMES,
    ThemeRules,
    is_speed_complaint,
    parse_theme_label,
)
from starsift.operators.themes import tag
from tests.support import settings, utc


def assert_cases(spark, schema, expression, cases):
    """Assert the expression's result for each case, given as a tuple of ``(*inputs, expected)``."""
    input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
    results = input_df.select(expression).toArrow().column(0).to_pylist()
    assert [(*case[:-1], result) for case, result in zip(cases, results)] == cases


def test_has_text_treats_unicode_whitespace_as_blank(spark):
    cases = [
        (None, False),
        ("", False),
        (" \t\xa0\u3000", False),
        ("\x1c\x85", False),
        ("\u200b", True),
        (" a", True),
    ]
    assert_cases(spark, "t string", text.has_text("t"), cases)


def test_words_normalizes_and_tokenizes_text(spark):
    cases = [
        (None, []),
        ("Doesn't WORK!", ["doesnt", "work"]),
        ("slow,bad", ["slowbad"]),
        ("see http://x.example/a @team #fail now", ["see", "now"]),
        ("mail someone@host.example http #", ["mail", "someone", "http"]),
        ("Très ጥሩነው ❤️ cafe\u0301 a_1 ok", ["très", "ጥሩነው", "cafe", "a_1"]),
        (
            "I cannot\xa0gonna wannabe can-not",
            ["can", "not", "gon", "wannabe", "can", "not"],
        ),
        ("𝓪𝓫 𝓪𝓫𝓬 ΟΔΟΣ", ["𝓪𝓫𝓬", "οδος"]),
    ]
    assert_cases(spark, "t string", text.words("t"), cases)


def test_append_bigrams_joins_adjacent_tokens(spark):
    cases = [([], []), (["a"], ["a"]), (["a", "b", "a"], ["a", "b", "a", "a b", "b a"])]
    assert_cases(spark, "t array<string>", text.append_bigrams("t"), cases)


def test_dictionary_lookup_supports_unicode_keys(spark):
    lookup = dictionary({"fee": 1, "ጥሩ": 2, "👍": 3, "": 4}, "int")
    cases = [("fee", 1), ("ጥሩ", 2), ("👍", 3), ("", 4), ("fees", None), (None, None)]
    assert_cases(spark, "w string", lookup(col("w")), cases)


def test_signed_sentiment(spark):
    cases = [
        ("POSITIVE", 0.99, 0.99),
        ("NEGATIVE", 0.5001, -0.5001),
        ("POSITIVE", float("nan"), None),
        ("NEGATIVE", float("-inf"), None),
        ("POSITIVE", None, None),
        ("positive", 0.9, 0.0),
        (None, None, 0.0),
    ]
    assert_cases(
        spark,
        "label string, score double",
        sentiment.signed_sentiment("label", "score"),
        cases,
    )


def test_sentiment_class_is_neutral_at_threshold(spark):
    cases = [
        (0.5001, "Positive"),
        (0.5, "Neutral"),
        (-0.5, "Neutral"),
        (-0.5001, "Negative"),
        (None, "Neutral"),
    ]
    assert_cases(spark, "v double", sentiment.sentiment_class("v"), cases)


def test_sentiment_sort_order(spark):
    cases = [("Negative", 1), ("Neutral", 2), ("Positive", 3), ("positive", None)]
    assert_cases(spark, "c string", sentiment.sentiment_sort_order("c"), cases)


def test_themes_match_substrings_in_rule_order(spark):
    expected_labels = {
        "Crash after slow LOGIN": "Account Access Issues, Transaction Performance, Reliability & Bugs",
        "quick": "User Interface & Experience",
        "not working": "Reliability & Bugs",
        "not-working": "General/Other",
        None: "General/Other",
    }
    tagged_df = tag(
        spark.createDataFrame(
            [(review,) for review in expected_labels], "review string"
        ),
        BANKING_THEMES,
    )
    rows = tagged_df.withColumn(
        "restored", parse_theme_label("identified_theme")
    ).collect()
    assert {row.review: row.identified_theme for row in rows} == expected_labels
    assert all(row.restored == row.themes for row in rows)


def test_tagging_with_20k_keywords_matches_naive_substring_search(spark):
    rng = random.Random(0)

    def random_text(min_length, max_length):
        return "".join(
            rng.choices("abcdefgé👍 .\n", k=rng.randint(min_length, max_length))
        )

    theme_keywords = {
        f"theme {i}": [random_text(4, 9) for _ in range(10)] for i in range(2000)
    }
    theme_keywords |= {"short": ["é", "ab", "👍.g"], "always": [""], "never": []}
    rows = [
        (-i, theme, [*keywords, None])
        for i, (theme, keywords) in enumerate(reversed(theme_keywords.items()))
    ]
    table_rules = ThemeRules.from_table(
        spark.createDataFrame(rows, schemas.THEME_RULES)
    )
    reviews_df = spark.createDataFrame(
        [(None,), ("",), *((random_text(1, 300).upper(),) for _ in range(60))],
        "review string",
    )
    for rules in (table_rules, ThemeRules(theme_keywords)):
        for review, themes in (
            tag(reviews_df, rules).select("review", "themes").collect()
        ):
            lowered = (review or "").lower()
            expected = [
                theme
                for theme, keywords in theme_keywords.items()
                if any(word in lowered for word in keywords)
            ]
            assert themes == ([] if review is None else expected)
    assert table_rules.names == list(theme_keywords)


def test_rule_change_is_idempotent():
    change = {"remove_keywords": ["ui"], "add": {"Fees": ["fee"], "Looks": ["font"]}}
    updated_rules = ThemeRules({"Looks": ("ui", "design")}).changed(**change)
    assert list(updated_rules.keywords.items()) == [
        ("Looks", ("design", "font")),
        ("Fees", ("fee",)),
    ]
    assert updated_rules.changed(**change) == updated_rules


def test_is_speed_complaint(spark):
    cases = [
        ("SLOW", 3, True),
        ("Downloading", 0, True),
        ("slow", 4, False),
        ("transaction failed", 1, False),
        ("takes  time", 1, False),
        (None, 1, False),
        ("slow", None, False),
    ]
    assert_cases(spark, "t string, r int", is_speed_complaint("t", "r"), cases)


def test_percentage_rounds_half_to_even(spark):
    cases = [(341, 85.2), (23, 5.8), (10, 2.5), (5, 1.2), (3, 0.8), (1, 0.2)]
    assert_cases(spark, "n int", ratings.rounded_percentage("n", lit(400)), cases)


def test_mean_rounds_half_away_from_zero(spark):
    cases = [
        (201, 200, Decimal("1.01")),
        (-201, 200, Decimal("-1.01")),
        (1_004_999_999_999, 10**12, Decimal("1.00")),
        (0, 0, None),
    ]
    assert_cases(spark, "total long, n long", ratings.rounded_mean("total", "n"), cases)


def test_date_functions_ignore_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        timestamp_cases = [
            ("2024-03-01T01:30:00+03:00", utc("2024-02-29T22:30")),
            ("2024-03-01T01:30:00", utc("2024-03-01T01:30")),
            ("2024-02-30T01:30:00Z", None),
            ("2024-03-01T24:00:00Z", None),
            ("2024-03-01", None),
        ]
        assert_cases(spark, "t string", dates.parse_timestamp("t"), timestamp_cases)
        date_cases = [
            (utc("2024-02-29T22:30"), datetime.date(2024, 2, 29)),
            (utc("1969-12-31T23:59:59.5"), datetime.date(1969, 12, 31)),
        ]
        assert_cases(spark, "t timestamp", dates.to_utc_date("t"), date_cases)
