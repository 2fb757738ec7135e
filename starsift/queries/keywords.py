"""Queries for tokenization, TF-IDF keyword extraction and complaint term analysis."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import (
    keywords,
    sentences,
    sketches,
    tfidf,
    word_graph,
    word_sets,
)
from starsift.operators.sentiment import classify, negative_reviews
from starsift.plans.modelling import save_vocabulary, split_by_date
from starsift.queries import shared_sql as sql
from starsift.queries.tables import TRAINING_CUTOFF, Tables
from starsift.sources.scratch import new_scratch_path

_COMPLAINT_TOKENS = f"""{sql.CLASSIFIED_CTE}, {sql.TOKENS_CTE},
    complaint_tokens AS (
        SELECT tokens.* FROM tokens JOIN classified USING (review_id) WHERE final_sentiment = 'Negative'),
    held AS (SELECT DISTINCT review_id, token AS word FROM complaint_tokens)"""


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lemmatized tokens, with URLs, punctuation and stop words removed."""
    return (
        Tables(spark, data_dir)
        .tokenized()
        .select("review_id", "tokens", "processed_review")
    )


REVIEW_TOKENS_SQL = f"""
    WITH {sql.TOKENS_CTE}
    SELECT review_id, coalesce(listed, []) AS tokens, coalesce(array_to_string(listed, ' '), '') AS processed_review
    FROM scored_reviews
         LEFT JOIN (SELECT review_id, list(token ORDER BY place) AS listed FROM tokens GROUP BY review_id)
         USING (review_id)"""


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram per review."""
    counts_df = tfidf.term_counts(Tables(spark, data_dir).tokenized(), ["review_id"])
    return counts_df.selectExpr(
        "review_id", "term", "IF(contains(term, ' '), 2, 1) AS words", "occurrences"
    )


REVIEW_TERM_COUNTS_SQL = f"WITH {sql.TERMS_CTE} SELECT * FROM terms"


def keyword_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent terms with their inverse document frequencies."""
    return tfidf.fit_vocabulary(Tables(spark, data_dir).tokenized())


KEYWORD_VOCABULARY_SQL = f"WITH {sql.WEIGHTS_CTE} SELECT * FROM vocabulary"


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sparse document-term matrix of TF-IDF weights, L2-normalized per review."""
    tokenized_df = Tables(spark, data_dir).tokenized()
    return tfidf.term_weights(
        tfidf.materialize_tokens(tokenized_df, "review_id"), ["review_id"]
    )


TFIDF_WEIGHTS_SQL = f"WITH {sql.WEIGHTS_CTE} SELECT * FROM weights"


def top_keywords_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's top 15 keywords by summed TF-IDF weight."""
    return keywords.bank_keywords(Tables(spark, data_dir).tokenized())


TOP_KEYWORDS_BY_BANK_SQL = f"WITH {sql.BANK_KEYWORDS_CTE} SELECT * FROM bank_keywords"


def top_keywords_by_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top keywords per theme and sentiment; keywords from untagged reviews reveal gaps in the rules."""
    tables = Tables(spark, data_dir)
    return keywords.theme_keywords(tables.tokenizer.tokenize(tables.analyzed()))


TOP_KEYWORDS_BY_THEME_SQL = f"""
    WITH {sql.ANALYZED_CTE}, {sql.WEIGHTS_CTE}
    SELECT theme, final_sentiment, term,
           (row_number() OVER (PARTITION BY theme, final_sentiment ORDER BY round(sum(weight), 6) DESC, term))::INT
               AS keyword_rank,
           sum(weight) AS score, count(*) AS reviews
    FROM (SELECT *, unnest(if(len(themes) > 0, themes, ['General/Other'])) AS theme FROM analyzed)
         JOIN weights USING (review_id)
    GROUP BY theme, final_sentiment, term QUALIFY keyword_rank <= 15"""


def apply_saved_vocabulary(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Weight newer reviews with a vocabulary saved from pre-cutoff reviews and count out-of-vocabulary terms."""
    tables = Tables(spark, data_dir)
    train_df, holdout_df = split_by_date(tables.texts(), cutoff)
    vocabulary = save_vocabulary(
        train_df, tables.tokenizer, new_scratch_path(spark, "vocabulary")
    )
    return vocabulary.coverage(tables.tokenizer.tokenize(holdout_df))


APPLY_SAVED_VOCABULARY_SQL = f"""
    WITH {sql.weights(fitted_on=f"review_date < '{TRAINING_CUTOFF}'")}
    SELECT review_id, count(weight)::INT AS known_terms, (count(term) - count(weight))::INT AS unknown_terms,
           first(term ORDER BY round(weight, 6) DESC, term) FILTER (weight NOTNULL) AS top_term,
           first(weight ORDER BY round(weight, 6) DESC, term) FILTER (weight NOTNULL) AS top_weight
    FROM scored_reviews ANTI JOIN fitted USING (review_id)
         LEFT JOIN terms USING (review_id) LEFT JOIN weights USING (review_id, term)
    GROUP BY review_id"""


def distinctive_keywords_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms most overrepresented in each bank's reviews relative to all other banks."""
    return keywords.distinctive_keywords(Tables(spark, data_dir).tokenized())


DISTINCTIVE_KEYWORDS_BY_BANK_SQL = f"""
    WITH {sql.TERMS_CTE},
    used AS (SELECT bank, review_id, term FROM terms JOIN scored_reviews USING (review_id)),
    sizes AS (SELECT bank, count(DISTINCT review_id) AS n, sum(n) OVER () - n AS m FROM used GROUP BY bank),
    counts AS (
        SELECT bank, term, count(*) AS bank_reviews,
               (sum(count(*)) OVER (PARTITION BY term) - count(*))::BIGINT AS other_reviews
        FROM used GROUP BY bank, term)
    SELECT bank, term,
           (row_number() OVER (PARTITION BY bank ORDER BY round(ratio, 6) DESC, term))::INT AS keyword_rank,
           bank_reviews, other_reviews, ratio
    FROM (SELECT *, ((bank_reviews + 1) / (n + 2)) / ((other_reviews + 1) / (m + 2)) AS ratio
          FROM counts JOIN sizes USING (bank) WHERE bank_reviews >= 3)
    QUALIFY keyword_rank <= 15"""


def emerging_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms with the highest month-over-month growth in share of reviews."""
    return keywords.emerging_keywords(Tables(spark, data_dir).tokenized())


EMERGING_KEYWORDS_SQL = f"""
    WITH {sql.TERMS_CTE},
    used AS (
        SELECT date_trunc('month', review_date)::DATE AS review_month, review_id, term
        FROM terms JOIN scored_reviews USING (review_id)),
    sizes AS (SELECT review_month, count(DISTINCT review_id) AS n FROM used GROUP BY ALL),
    counts AS (SELECT review_month, term, count(*) AS reviews FROM used GROUP BY ALL),
    compared AS (
        SELECT c.*, coalesce(p.reviews, 0) AS prev_reviews,
               ((c.reviews + 1) / (now.n + 2)) / ((prev_reviews + 1) / (earlier.n + 2)) AS growth
        FROM counts c JOIN sizes now USING (review_month)
             JOIN sizes earlier ON earlier.review_month + INTERVAL 1 MONTH = c.review_month
             LEFT JOIN counts p ON p.review_month = earlier.review_month AND p.term = c.term
        WHERE c.reviews >= 3)
    SELECT review_month, term,
           (row_number() OVER (PARTITION BY review_month ORDER BY round(growth, 6) DESC, term))::INT AS keyword_rank,
           reviews, prev_reviews, growth
    FROM compared QUALIFY keyword_rank <= 15"""


def feature_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract feature requests per bank, with the number of reviews that make each request."""
    tables = Tables(spark, data_dir)
    return sentences.extract_feature_requests(tables.texts(), tables.tokenizer)


FEATURE_REQUESTS_SQL = f"""
    WITH {sql.SENTENCES_CTE},
    wishes AS MATERIALIZED (
        SELECT row_number() OVER () AS review_id, review_id AS asker, bank,
               regexp_extract(lower(review), '(?s)(?:^|[^a-z])(?:{"|".join(sentences.REQUEST_CUES)})($|[^a-z].*)', 1)
                   AS review
        FROM sentences),
    {sql.tokens("wishes")},
    requests AS (SELECT review_id, string_agg(token, ' ' ORDER BY place) AS request FROM tokens GROUP BY review_id)
    SELECT bank, request, count(DISTINCT asker) AS reviews, min(asker) AS example_review_id,
           (sum(count(DISTINCT asker)) OVER (PARTITION BY request))::BIGINT AS total_reviews
    FROM requests JOIN wishes USING (review_id) WHERE request != '' GROUP BY bank, request"""


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that account for at least 0.1% of all occurrences, in one pass with bounded memory."""
    return sketches.approx_frequent_terms(Tables(spark, data_dir).tokenized())


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the words in Negative reviews by weighted PageRank over the word adjacency graph."""
    return word_graph.word_centrality(_tokenized_complaints(spark, data_dir))


KEYWORD_CENTRALITY_SQL = f"""
    WITH RECURSIVE {_COMPLAINT_TOKENS},
    adjacent AS (
        SELECT token AS a, lead(token) OVER (PARTITION BY review_id ORDER BY place) AS b FROM complaint_tokens),
    links AS (
        SELECT a, b, count(*) AS weight FROM (FROM adjacent UNION ALL SELECT b, a FROM adjacent)
        WHERE a != b GROUP BY ALL),
    nodes AS (
        SELECT a AS word, count(*) AS neighbours, sum(weight)::BIGINT AS strength, count(*) OVER () AS v
        FROM links GROUP BY a),
    ranks(step, word, centrality) AS (
        SELECT 0, word, 1 / v FROM nodes
        UNION ALL
        SELECT step + 1, b, 0.15 / v + 0.85 * sum(centrality * weight / strength)
        FROM ranks JOIN nodes USING (word) JOIN links ON a = word WHERE step < 20 GROUP BY step, b, v)
    SELECT word, neighbours, strength, centrality FROM ranks JOIN nodes USING (word) WHERE step = 20"""


def keyword_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate themes as connected components of the word co-occurrence graph of Negative reviews."""
    return word_graph.find_word_components(_tokenized_complaints(spark, data_dir))


KEYWORD_GROUPS_SQL = f"""
    WITH RECURSIVE {_COMPLAINT_TOKENS},
    counted AS (SELECT *, count(*) OVER (PARTITION BY word) AS reviews FROM held QUALIFY reviews >= 3),
    links AS (
        SELECT a.word, a.reviews, b.word AS other
        FROM counted a JOIN counted b USING (review_id) WHERE a.word != b.word
        GROUP BY a.word, a.reviews, b.word, b.reviews
        HAVING count(*) >= 3 AND 5 * count(*) >= a.reviews + b.reviews - count(*)),
    reached(word, reviews, other) AS (
        FROM links UNION SELECT r.word, r.reviews, l.other FROM reached r JOIN links l ON l.word = r.other)
    SELECT word, min(other) AS group_word, count(*) AS group_size, reviews FROM reached GROUP BY ALL"""


def frequent_complaint_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four words from Negative reviews, ignoring word order."""
    return word_sets.frequent_word_sets(_tokenized_complaints(spark, data_dir))


FREQUENT_COMPLAINT_WORD_SETS_SQL = f"""
    WITH RECURSIVE {_COMPLAINT_TOKENS},
    total AS (SELECT count(DISTINCT review_id) AS n FROM held),
    grown(review_id, word_set, last_word, set_size) AS (
        SELECT review_id, word, word, 1 FROM held
        UNION ALL
        SELECT review_id, word_set || ' ' || word, word, set_size + 1
        FROM grown JOIN held USING (review_id) WHERE word > last_word AND set_size < 4
        QUALIFY count(*) OVER (PARTITION BY word_set, word) >= greatest(5, (FROM total) / 200))
    SELECT word_set, set_size, count(*) AS reviews, count(*) / (FROM total) AS support
    FROM grown WHERE set_size >= 2 GROUP BY word_set, set_size"""


def _tokenized_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return tables.tokenizer.tokenize(negative_reviews(classify(tables.texts())))
