import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from starsift.llm import exchange, katz, queries
from starsift.llm.katz import KatzModel, good_turing_discounts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    blank_words,
    documents,
    collect_by_doc_id,
    edge_case_documents,
)

END = ""


def reference_tokenize(text):
    return [*blank_words(ascii_lower(text)), END]


class ReferenceKatzModel:
    """Dictionary-based Katz backoff model that derives backoff weights from the leftover probability mass."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.discounts = [
            good_turing_discounts(
                Counter(
                    n
                    for c, counts in self.followers.items()
                    if len(c) == k
                    for n in counts.values()
                )
            )
            for k in range(order)
        ]
        self.shares = cache(self.shares)

    def events(self, text):
        padded = [END] * (self.order - 1) + reference_tokenize(text)
        return [
            (tuple(padded[i : i + self.order - 1]), word)
            for i, word in enumerate(reference_tokenize(text))
        ]

    def shares(self, context):
        counts = self.followers[context]
        discounted = {
            word: n - self.discounts[len(context)][min(n, 6)]
            for word, n in counts.items()
        }
        total = counts.total() + (discounted == dict(counts))
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return {word: n / total for word, n in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def probability(self, context, word):
        probabilities, backoff_weight = self.shares(context)
        return probabilities.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))


def zipf_texts(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60)))
        for _ in range(count)
    ]


def test_discounts_match_formula_and_sum_to_singleton_mass():
    frequencies = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 43}
    discounts = good_turing_discounts(frequencies)
    assert 1 - discounts[1] == pytest.approx((600 / 1000 - 0.258) / (1 - 0.258))
    assert sum(
        discounts[count] * n for count, n in frequencies.items()
    ) == pytest.approx(1000)
    assert good_turing_discounts({2: 5}) == [0, 0.5, 0.5, 0.5, 0.5, 0.5, 0]


@pytest.mark.parametrize("order, common_words", [(1, 0), (2, 10**6), (3, 20)])
def test_scores_match_normalized_reference_model(
    spark, tmp_path, monkeypatch, order, common_words
):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 8000)
    train_texts = [
        *zipf_texts(0, 300),
        *["always these words"] * 9,
        *EDGE_CASE_TEXTS[:8],
    ]
    texts = [
        *train_texts[::5],
        *zipf_texts(1, 60),
        "always other words",
        *EDGE_CASE_TEXTS,
    ]
    reference = ReferenceKatzModel(train_texts, order)
    for context, _ in reference.events("always these w1 w2 unheard w1 w1"):
        assert sum(
            reference.probability(context, word)
            for word in [*reference.followers[()], "?"]
        ) == pytest.approx(1)

    path = str(tmp_path / "model")
    assert katz.fit(
        documents(spark, train_texts), path, order, common_words
    ) == KatzModel.load(spark, path)
    scored_df = katz.score(documents(spark, texts), KatzModel.load(spark, path))
    unigram_counts = reference.followers[()]
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    for text, actual in zip(
        texts,
        collect_by_doc_id(scored_df, "n_tokens", "n_known", "base_score", "score"),
        strict=True,
    ):
        token_counts = [unigram_counts[token] for token in reference_tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        assert actual == pytest.approx(
            (
                len(token_counts),
                sum(map(bool, token_counts)),
                base_score,
                reference.score(text),
            ),
            rel=1e-9,
        )


def test_held_out_likelihood_exceeds_unigram_baseline(spark, medium_dir):
    held_out_df = queries.katz_scores(spark, medium_dir).filter("held_out")
    score, base_score = held_out_df.selectExpr("sum(score)", "sum(base_score)").first()
    assert base_score < score < 0


def test_empty_model_scores_all_edge_case_rows(spark, tmp_path):
    docs_df = edge_case_documents(spark)
    scored_rows = katz.score(
        docs_df, katz.fit(docs_df.limit(0), str(tmp_path / "model"))
    ).collect()
    assert Counter(
        (row.doc_id, row.n_known, row.score) for row in scored_rows
    ) == Counter((row.doc_id, 0, 0) for row in docs_df.collect())
