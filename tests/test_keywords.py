"""Tests for tokenization, TF-IDF and word graph connected components on synthetic text."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from starsift import schemas
from starsift.functions.themes import BANKING_THEMES
from starsift.models.scorers import LexiconScorer
from starsift.operators import tfidf, word_graph
from starsift.operators.keywords import bank_keywords
from starsift.operators.tfidf import fit_vocabulary, term_counts
from starsift.operators.tokens import Tokenizer, default_stop_words
from starsift.operators.word_graph import find_word_components
from starsift.plans.analyze import build_themes_summary
from starsift.queries.tables import Tables
from tests.support import assert_same_rows, table, values


def tokenized(spark, token_lists):
    return spark.createDataFrame(
        list(enumerate(token_lists)), "review_id long, tokens array<string>"
    )


def test_keyword_scores_match_hand_computed_values(spark):
    rows = [
        ("A", "Slow transfer, slow!"),
        ("A", "the login error"),
        ("B", "slow app login"),
    ]
    reviews_df = Tokenizer(default_stop_words(spark)).tokenize(
        spark.createDataFrame(rows, "bank string, review string")
    )
    assert values(
        bank_keywords(reviews_df, limit=4),
        "bank",
        "keyword_rank",
        "term",
        F.round("score", 6),
    ) == [
        ("A", 1, "slow", 0.659857),
        ("A", 2, "error", 0.622766),
        ("A", 3, "login error", 0.622766),
        ("A", 4, "login", 0.47363),
        ("B", 1, "slow login", 0.680919),
        ("B", 2, "login", 0.517856),
        ("B", 3, "slow", 0.517856),
    ]


def test_term_counts_match_python_counter(spark):
    rng = random.Random(2)
    token_lists = [
        rng.choices(["aa", "bb", "aab", "x"], k=length)
        for length in [0, 1, 1, 2, 3, 5, 8, 40, 5000]
    ]
    expected = Counter()
    for review_id, tokens in enumerate(token_lists):
        unigrams = [token for token in tokens if token != "x"]
        expected.update(
            (review_id, term)
            for term in [*unigrams, *map(" ".join, zip(unigrams, unigrams[1:]))]
        )
    counts = values(term_counts(tokenized(spark, token_lists), ["review_id"]))
    assert counts == sorted((*key, count) for key, count in expected.items())


def test_vocabulary_size_limit_breaks_ties_by_code_point(spark):
    vocabulary_df = fit_vocabulary(
        tokenized(spark, [["𝓪𝓪"], ["ｚｚ"], ["zz"], ["x"], []]), size=2
    )
    # The IDF document count is 4: every review with a token counts, even the one that yields no terms.
    assert values(vocabulary_df, "term_rank", "term", F.round("idf", 6)) == [
        (1, "zz", 1.916291),
        (2, "ｚｚ", 1.916291),
    ]


def test_join_fallback_for_large_word_lists_matches_inline_lookup(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    reviews_df = tables.read("scored_reviews").select("review_id", "review")
    join_tokenizer = Tokenizer(
        tables.read("stop_words"), tables.read("word_lemmas"), inline_bytes=2
    )
    assert values(join_tokenizer.tokenize(reviews_df)) == values(
        tables.tokenizer.tokenize(reviews_df)
    )
    join_scorer = LexiconScorer(tables.read("sentiment_lexicon"), inline_bytes=2)
    assert values(join_scorer.score(reviews_df)) == values(
        tables.scorer.score(reviews_df)
    )


def test_large_lemma_dictionary_is_applied_without_shuffle(spark, capsys):
    lemmas_df = spark.range(200_000).selectExpr(
        "'form' || id AS word", "'lemma' || id AS lemma"
    )
    reviews_df = table(
        spark, schemas.CLEANED_REVIEWS, [{"review": "Form0 the form199999 form200000"}]
    ).coalesce(1)
    tokens_df = (
        Tokenizer(default_stop_words(spark), lemmas_df)
        .tokenize(reviews_df)
        .select("tokens")
    )
    tokens_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert tokens_df.first().tokens == ["lemma0", "lemma199999", "form200000"]


def test_two_word_lemma_and_identical_bigram_count_as_one_term(spark):
    reviews_df = tokenized(spark, [["log in", "log", "in"]])
    assert values(term_counts(reviews_df).filter("term = 'log in'")) == [("log in", 2)]
    assert values(fit_vocabulary(reviews_df, size=1)) == [("log in", 1, 2, 1, 1.0)]


def test_join_fallback_for_oversized_vocabulary_gives_same_result(
    spark, odd_dir, monkeypatch
):
    reviews_df = Tables(spark, odd_dir).tokenized()
    expected = values(bank_keywords(reviews_df, vocabulary_size=50))
    monkeypatch.setattr(tfidf, "MAX_VOCABULARY_SIZE", 10)
    assert_same_rows(values(bank_keywords(reviews_df, vocabulary_size=50)), expected)


def test_themes_summary_handles_corpus_without_tokens(spark):
    reviews_df = table(
        spark,
        schemas.CLEANED_REVIEWS,
        [{"bank": "B", "review": "good app"}, {"bank": "A"}],
    )
    shares = [{"identified_theme": "General/Other", "share_pct": 100.0}]
    summary_df = build_themes_summary(
        reviews_df, BANKING_THEMES, Tokenizer(default_stop_words(spark))
    )
    assert values(summary_df) == [("A", 2, shares, []), ("B", 1, shares, [])]


def test_word_components_match_brute_force_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(word_graph, "GATHERED_PARTNERS", 600)
    rng = random.Random(4)
    topics = [[f"t{topic}w{word}" for word in range(6)] for topic in range(40)]
    topics_per_review = [1, 1, 2, 6] * 9 + [35]
    token_lists = [
        [
            word
            for topic in rng.sample(topics, rng.choice(topics_per_review))
            for word in rng.sample(topic, 2)
        ]
        for _ in range(400)
    ]
    doc_freq = Counter(word for words in token_lists for word in words)
    pair_counts = Counter(
        pair for words in token_lists for pair in combinations(sorted(words), 2)
    )
    components = {}
    for (a, b), pair_count in pair_counts.items():
        if pair_count >= 3 and 5 * pair_count >= doc_freq[a] + doc_freq[b] - pair_count:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    assert len(components) > 50
    expected = sorted(
        (word, min(component), len(component), doc_freq[word])
        for word, component in components.items()
    )
    assert values(find_word_components(tokenized(spark, token_lists))) == expected


def test_large_duplicated_review_forms_component_without_pair_explosion(spark):
    words = [f"w{i:05}" for i in range(30_000)]
    components_df = find_word_components(
        tokenized(spark, [words, words, [*words, "extra"]])
    )
    assert values(components_df.drop("word").distinct()) == [("w00000", 30_000, 3)]
