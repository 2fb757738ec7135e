"""Test fitted models against brute-force references, synthetic data and held-out reviews."""

import datetime
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array

from starsift import schemas
from starsift.functions.themes import BANKING_THEMES, ThemeRules
from starsift.models.lda import TopicModel
from starsift.models.text_models import SentimentClassifier
from starsift.models.topics import discover_topics
from starsift.models.word_meanings import propose_keywords
from starsift.operators.sentiment import classify
from starsift.operators.tokens import Tokenizer, default_stop_words
from starsift.plans import modelling
from starsift.queries import keywords, models
from starsift.queries import shared_sql as sql
from starsift.queries.tables import TRAINING_CUTOFF, Tables
from tests.support import connect_duckdb, table, values

BEFORE_CUTOFF = TRAINING_CUTOFF - datetime.timedelta(days=1)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(default_stop_words(spark))


def held_out_ids(data_dir, label_filter):
    train_filter = (
        f"coalesce(review_date < '{TRAINING_CUTOFF}' AND {label_filter}, false)"
    )
    query = f"SELECT review_id FROM scored_reviews WHERE review NOTNULL AND NOT {train_filter} ORDER BY 1"
    return [
        review_id for (review_id,) in connect_duckdb(data_dir).sql(query).fetchall()
    ]


def test_classifier_matches_held_out_labels(spark, medium_dir):
    rows = values(models.train_sentiment_classifier(spark, medium_dir))
    assert [row[0] for row in rows] == held_out_ids(
        medium_dir, "sentiment_label IN ('POSITIVE', 'NEGATIVE')"
    )
    assert all(
        0 <= prob <= 1 and (predicted == "POSITIVE") == (prob >= 0.5)
        for *_, predicted, prob in rows
    )
    assert (
        np.mean(
            [
                label == predicted
                for _, label, predicted, _ in rows
                if label in ("POSITIVE", "NEGATIVE")
            ]
        )
        > 0.9
    )


def test_classifier_trains_only_on_reviews_before_cutoff(spark, tmp_path):
    train_rows = [
        {"review": "awful", "sentiment_label": "NEGATIVE", "review_date": BEFORE_CUTOFF}
    ] * 3
    held_out_rows = [
        {
            "review": "awful",
            "sentiment_label": "POSITIVE",
            "review_date": TRAINING_CUTOFF,
        }
    ] * 20
    reviews = table(
        spark, schemas.SCORED_REVIEWS, [*train_rows, *held_out_rows, {"review": ""}, {}]
    )
    evaluation = modelling.distill_sentiment(reviews, TRAINING_CUTOFF, str(tmp_path))
    assert evaluation.metrics == {"held_out": 20, "accuracy": 0.0}
    assert evaluation.predictions.filter("positive_probability < 0.5").count() == 21
    prediction = (
        SentimentClassifier.load(str(tmp_path / "model")).score(reviews).first()
    )
    assert prediction.sentiment_label == "NEGATIVE" and prediction.sentiment_score > 0.5


def test_rating_model_beats_mean_baseline(spark, medium_dir):
    rows = values(models.predict_rating_from_text(spark, medium_dir))
    assert [row[0] for row in rows] == held_out_ids(
        medium_dir, "rating BETWEEN 1 AND 5"
    )
    assert all(1 <= predicted <= 5 for *_, predicted in rows)
    actual, predicted = np.array([row[1:] for row in rows if row[1] in range(1, 6)]).T
    assert np.sqrt(np.mean((actual - predicted) ** 2)) < 0.85 * actual.std()


def test_rating_model_predicts_three_without_training_data(spark, tmp_path):
    reviews = table(spark, schemas.SCORED_REVIEWS, [{"review": "undated", "rating": 5}])
    evaluation = modelling.train_rating_model(reviews, TRAINING_CUTOFF, str(tmp_path))
    assert values(evaluation.predictions) == [(0, 5, 3.0)]
    assert evaluation.metrics == {"held_out": 1, "rmse": 2.0, "baseline_rmse": 2.0}


def test_theme_effects_match_numpy_ridge_regression(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    theme_names = tables.rules.names
    rows_by_bank = defaultdict(list)
    for bank, rating, themes in values(
        tables.analyzed().filter("rating BETWEEN 1 AND 5"), "bank", "rating", "themes"
    ):
        rows_by_bank[bank].append(
            [1, *(name in themes for name in theme_names), rating]
        )
    fitted = {
        (bank, theme): rest
        for bank, theme, *rest in values(
            models.rating_driver_regression(spark, odd_dir)
        )
    }
    assert len(fitted) == len(rows_by_bank) * len(theme_names)
    for bank, rows in rows_by_bank.items():
        augmented = np.vstack(
            [rows, np.eye(len(theme_names), len(theme_names) + 2, k=1)]
        )
        intercept, *effects = np.linalg.lstsq(
            augmented[:, :-1], augmented[:, -1], rcond=None
        )[0]
        for name, mentions, effect in zip(
            theme_names, np.sum(rows, axis=0)[1:], effects
        ):
            assert fitted[bank, name] == pytest.approx(
                [mentions, effect, intercept], abs=1e-9
            )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clusters_converge_with_exact_centroid_distances(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ids_sql = f"WITH {sql.CLASSIFIED_CTE} SELECT review_id FROM classified WHERE final_sentiment = 'Negative'"
    tfidf = (
        connect_duckdb(data_dir)
        .sql(f"FROM ({keywords.TFIDF_WEIGHTS_SQL}) WHERE review_id IN ({ids_sql})")
        .df()
    )
    matrix = tfidf.pivot(index="review_id", columns="term", values="weight").fillna(0)
    ids, _, clusters, distances = map(
        np.array, zip(*values(models.cluster_complaints(spark, data_dir)))
    )
    assert list(ids) == list(matrix.index)
    assert list(dict.fromkeys(clusters)) == list(range(8))

    points = matrix.to_numpy()
    centroid_dists = np.array(
        [
            np.linalg.norm(points - points[clusters == n].mean(axis=0), axis=1)
            for n in range(8)
        ]
    )
    assert distances == pytest.approx(
        centroid_dists[clusters, np.arange(len(ids))], abs=1e-6
    )
    assert np.mean(distances <= centroid_dists.min(axis=0) + 1e-6) >= 0.99
    assert np.sum(distances**2) <= 0.97 * np.sum((points - points.mean(axis=0)) ** 2)


def test_one_cluster_per_distinct_vector_when_fewer_than_k(spark, tokenizer, tmp_path):
    texts = ["slow login", "crash", "Slow, login!", "the", "crash", "hidden fees"]
    rows = [
        {"review": text, "sentiment_label": "NEGATIVE", "sentiment_score": 0.9}
        for text in texts
    ]
    reviews = classify(table(spark, schemas.SCORED_REVIEWS, rows, bank="A"))
    assignments = modelling.cluster_complaints(reviews, tokenizer, str(tmp_path))
    assert values(assignments, "review_id", "cluster_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (4, 1),
        (5, 2),
    ]
    saved = (
        spark.read.parquet(str(tmp_path / "clusters")).filter("cluster_id = 1").first()
    )
    assert (saved.reviews, saved.leading_terms, saved["mean"]) == (
        2,
        ["crash"],
        {"crash": 1.0},
    )


def test_discover_topics_recovers_synthetic_topics(spark, tokenizer):
    rng = random.Random(6)
    vocab = {
        "A": "fee charge price costly rate".split(),
        "B": "dark mode colour font theme".split(),
    }
    rows = [
        {"bank": bank, "review": " ".join(rng.sample(vocab[bank], 4))}
        for bank in "AB" * 150
    ]
    edge_cases = [
        {"bank": "C", "review": "login fee price rate"},
        {"bank": "C", "review": "fee 👍"},
        {"bank": "D"},
    ]
    shares = discover_topics(
        table(spark, schemas.CLEANED_REVIEWS, rows + edge_cases),
        BANKING_THEMES,
        tokenizer,
        topics=2,
    )
    dominant = values(
        shares.filter("share_pct > 80"),
        "bank",
        "reviews",
        sort_array(F.slice("leading_terms", 1, 5)),
    )
    assert dominant == [
        *((bank, 150, sorted(words)) for bank, words in vocab.items()),
        ("C", 1, sorted(vocab["A"])),
        ("D", 1, None),
    ]


def test_topics_cover_all_untagged_reviews(spark, odd_dir):
    totals = (
        models.discover_review_topics(spark, odd_dir)
        .groupBy("bank")
        .agg(F.sum("reviews"), F.sum("share_pct"))
    )
    untagged = (
        Tables(spark, odd_dir)
        .analyzed()
        .filter("size(themes) = 0")
        .groupBy("bank")
        .count()
    )
    assert values(totals) == [(*row, pytest.approx(100)) for row in values(untagged)]


@pytest.mark.parametrize("count, longest, seed", [(3, 5, 1), (600, 30_000, 0)])
def test_blockwise_lda_matches_mllib_topics_and_distributions(
    spark, count, longest, seed
):
    # With 3 documents, some mini-batches and partitions are empty. With 600, the longest exceeds the block size.
    rng, num_features = random.Random(count), 2**15
    texts = [
        [f"w{n % 3 * 8 + rng.randrange(12)}" for _ in range(rng.randint(1, 9))]
        for n in range(count)
    ]
    texts[1] = [f"w{n}" for n in range(longest)]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(enumerate(texts), 4),
        "id int, tokens array<string>",
    )
    documents = HashingTF(
        numFeatures=num_features, inputCol="tokens", outputCol="features"
    ).transform(df)

    expected = LDA(
        k=3, maxIter=5, subsamplingRate=0.3, learningOffset=2.0, seed=seed
    ).fit(documents)
    model = TopicModel.fit(
        documents, num_features, topics=3, steps=5, fraction=0.3, offset=2.0, seed=seed
    )
    np.testing.assert_allclose(
        model.word_weights.T, expected.topicsMatrix().toArray(), rtol=1e-6
    )
    np.testing.assert_allclose(
        model.prior, expected.estimatedDocConcentration().toArray(), rtol=1e-6
    )
    assert model.leading_features(10) == [
        topic.termIndices for topic in sorted(expected.describeTopics().collect())
    ]
    mllib_df = expected.transform(documents).select(
        "id", vector_to_array(col("topicDistribution"))
    )
    assert values(model.mixes(documents, ["id"])) == [
        (n, pytest.approx(dist, abs=1e-7)) for n, dist in values(mllib_df)
    ]


def test_topic_inference_is_vectorized(spark, tokenizer, monkeypatch, capsys):
    monkeypatch.setattr(
        LDA, "fit", lambda *_: pytest.fail("MLlib's fit infers one review at a time")
    )
    reviews = table(
        spark, schemas.CLEANED_REVIEWS, [{"bank": "A", "review": "dark mode"}]
    )
    shares = discover_topics(reviews, BANKING_THEMES, tokenizer, topics=2)
    shares.explain()
    assert "MapInArrow" in capsys.readouterr().out
    assert values(shares.agg(F.sum("reviews"), F.sum("share_pct"))) == [
        (1, pytest.approx(100))
    ]


def test_propose_keywords_finds_synonyms_and_misspellings(spark, tokenizer):
    # The misspellings are synthetic.
    counts = {
        "forgot password reset link": 40,
        "forgot passcode reset link": 10,
        "forgot pasword reset link": 3,
        "forgot passwrod reset link": 1,
        "forgot passwords reset link": 10,
        "money transfer arrived late": 40,
        "money payment arrived late": 10,
        "lovely green colours": 40,
        "rude call center staff": 20,
        "rude call cneter staff": 2,
        "rude hotline staff": 10,
        "rude cal center staff": 1,
        "my cneter": 1,
        "no otp came today": 20,
        "no opt came today": 2,
        "nice ui overall": 20,
        "nice layout overall": 5,
        "trasnfer": 1,
        "us": 1,
        None: 1,
    }
    reviews = table(
        spark,
        schemas.CLEANED_REVIEWS,
        [{"review": text} for text, n in counts.items() for _ in range(n)],
    )
    rules = ThemeRules(
        {
            "Access": ("password", "never seen", "otp"),
            "Other": ("transfer", "call center", "ui"),
        }
    )
    proposals = propose_keywords(reviews, rules, tokenizer)
    assert values(proposals, "keyword", "kind", "proposal_rank", "proposal") == [
        ("call center", "misspelling", 1, "call cneter"),
        ("call center", "misspelling", 2, "cal center"),
        ("call center", "synonym", 1, "hotline"),
        ("otp", "misspelling", 1, "opt"),
        ("password", "misspelling", 1, "pasword"),
        ("password", "misspelling", 2, "passwrod"),
        ("password", "synonym", 1, "passcode"),
        ("transfer", "misspelling", 1, "trasnfer"),
        ("transfer", "synonym", 1, "payment"),
        ("ui", "synonym", 1, "layout"),
    ]


def test_proposals_are_unique_and_exclude_existing_keywords(spark, odd_dir):
    existing = [
        keyword
        for group in Tables(spark, odd_dir).rules.keywords.values()
        for keyword in group
    ]
    proposed = [
        word
        for (word,) in values(models.expand_theme_keywords(spark, odd_dir), "proposal")
    ]
    assert proposed and len(proposed) == len(set(proposed))
    assert not any(keyword in word for word in proposed for keyword in existing)
