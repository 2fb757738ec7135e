"""DuckDB SQL fragments shared by the query modules' ``*_SQL`` statements."""

_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def has_text(text: str) -> str:
    return f"coalesce(regexp_matches({text}, '[^{_WHITESPACE_CHARS}]'), false)"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def is_speed_complaint(text: str, rating: str) -> str:
    return f"coalesce({rating} <= 3 AND regexp_matches({text}, '(?i)slow|loading|transfer|takes time|delay'), false)"


def rounded_mean(total: str, count: str) -> str:
    """Build an expression for the mean to two decimals, rounding half away from zero with integer arithmetic."""
    hundredths = (
        f"sign({total}) * ((200 * abs({total}) + {count}) // (2 * nullif({count}, 0)))"
    )
    return f"(({hundredths})::DECIMAL(18, 0) * 0.01)::DECIMAL(12, 2)"


def classified(source: str) -> str:
    """Build a query that adds normalized_sentiment and final_sentiment to ``source``."""
    return f"""
        SELECT *,
               CASE sentiment_label WHEN 'POSITIVE' THEN if(isfinite(sentiment_score), sentiment_score, NULL)
                                    WHEN 'NEGATIVE' THEN if(isfinite(sentiment_score), -sentiment_score, NULL)
                                    ELSE 0 END AS normalized_sentiment,
               CASE WHEN normalized_sentiment > 0.5 THEN 'Positive'
                    WHEN normalized_sentiment < -0.5 THEN 'Negative' ELSE 'Neutral' END AS final_sentiment
        FROM {source}"""


def tagged_sql(source: str, text: str = "review", rules: str = "theme_rules") -> str:
    """Build a query that adds themes and identified_theme to ``source``."""
    return f"""
        SELECT s.*, coalesce(m.found, []) AS themes,
               coalesce(array_to_string(m.found, ', '), 'General/Other') AS identified_theme
        FROM {source} s LEFT JOIN (
            SELECT body, list(theme ORDER BY theme_id) AS found
            FROM (SELECT DISTINCT {text} AS body, theme_id, theme
                  FROM {source} JOIN (SELECT theme_id, theme, unnest(keywords) AS keyword FROM {rules})
                       ON contains(lower({text}), keyword))
            GROUP BY body) m ON m.body = s.{text}"""


def lexicon_scored_sql(source: str) -> str:
    """Build a query that adds the lexicon-based sentiment_label and sentiment_score to ``source``."""
    return f"""
        SELECT s.*, if(coalesce(net, 0) >= 0, 'POSITIVE', 'NEGATIVE') AS sentiment_label,
               1 - 0.5::DOUBLE / (abs(coalesce(net, 0)) + 1) AS sentiment_score
        FROM {source} s LEFT JOIN (
            SELECT body, sum(polarity) AS net
            FROM (SELECT body, unnest(regexp_extract_all(lower(body), '[a-z]+')) AS word
                  FROM (SELECT DISTINCT review AS body FROM {source})) JOIN sentiment_lexicon USING (word)
            GROUP BY body) n ON n.body = s.review"""


def cleaned_feed_ctes(max_per_app: int | None) -> str:
    """Build the ``collected`` and ``cleaned`` CTEs: feed records of registered apps before and after cleaning."""
    return f"""
        collected AS (
            SELECT entry_id, bank, content, score, posted_at,
                   row_number() OVER (PARTITION BY entry_id ORDER BY posted_at DESC NULLS LAST, ingest_seq) AS place
            FROM review_feed JOIN app_registry USING (app_id)
            WHERE lang = 'en' AND country = 'us'
            QUALIFY {f"place <= {max_per_app}" if max_per_app else "true"}),
        cleaned AS (
            SELECT row_number() OVER (ORDER BY entry_id, place) - 1 AS review_id, content AS review, score AS rating,
                   {utc_date("posted_at")} AS review_date, 'Google Play' AS source, bank
            FROM (SELECT * FROM collected WHERE {has_text("content")}
                  QUALIFY row_number() OVER (PARTITION BY content, bank, score, posted_at
                                             ORDER BY entry_id, place) = 1))"""


CLASSIFIED_CTE = f"classified AS ({classified('scored_reviews')})"
ANALYZED_CTE = f"{CLASSIFIED_CTE}, analyzed AS ({tagged_sql('classified')})"
MENTIONS_CTE = (
    f"{ANALYZED_CTE}, mentions AS (SELECT *, unnest(themes) AS theme FROM analyzed)"
)

SENTENCES_CTE = r"""
    sentences AS (
        SELECT review_id, bank, unnest(regexp_split_to_array(review, '[.!?\r\n]')) AS review FROM scored_reviews)"""


def tokens(source: str) -> str:
    """Build the CTEs ending in ``tokens``, which has one row per review token in ``source``, with its position."""
    return rf"""
    split_reviews AS (
        SELECT review_id,
               regexp_extract_all(
                   regexp_replace(regexp_replace(lower(review), '(http|www|@|#)[^{_WHITESPACE_CHARS}]+', '', 'g'),
                                  '[^\p{{L}}\p{{N}}_{_WHITESPACE_CHARS}]', '', 'g'),
                   '[^{_WHITESPACE_CHARS}]+') AS whole,
               flatten([if(w IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'), [w[:3], w[4:]], [w])
                        FOR w IN whole]) AS words
        FROM {source}),
    tokens AS (
        SELECT review_id, place, coalesce(lemma, word) AS token
        FROM (SELECT review_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split_reviews)
             LEFT JOIN word_lemmas USING (word)
        WHERE length(word) > 2 AND word NOT IN (SELECT word FROM stop_words))"""


TOKENS_CTE = tokens("scored_reviews")
TERMS_CTE = f"""{TOKENS_CTE},
    occurring AS (
        SELECT review_id, token AS term, 1 AS words FROM tokens WHERE length(token) > 1
        UNION ALL
        SELECT review_id, token || ' ' || lead(token) OVER (PARTITION BY review_id ORDER BY place), 2
        FROM tokens WHERE length(token) > 1),
    terms AS (SELECT review_id, term, words, count(*) AS occurrences FROM occurring WHERE term NOTNULL GROUP BY ALL)"""


def weights(fitted_on: str = "true") -> str:
    """Build the TF-IDF CTEs ending in ``weights``, fitting ``vocabulary`` on reviews that match ``fitted_on``."""
    return f"""{TERMS_CTE},
        fitted AS (SELECT review_id FROM scored_reviews WHERE {fitted_on}),
        vocabulary AS (
            SELECT term, (row_number() OVER (ORDER BY sum(occurrences) DESC, term))::INT AS term_rank,
                   sum(occurrences)::BIGINT AS occurrences, count(*) AS review_count,
                   ln((1 + (SELECT count(DISTINCT review_id) FROM tokens JOIN fitted USING (review_id)))
                      / (1 + count(*))) + 1 AS idf
            FROM terms JOIN fitted USING (review_id) GROUP BY term QUALIFY term_rank <= 1000),
        weights AS (
            SELECT review_id, term,
                   t.occurrences * idf / sqrt(sum((t.occurrences * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
            FROM terms t JOIN vocabulary USING (term))"""


WEIGHTS_CTE = weights()

BANK_KEYWORDS_CTE = f"""{WEIGHTS_CTE},
    bank_keywords AS (
        SELECT bank, term,
               (row_number() OVER (PARTITION BY bank ORDER BY round(sum(weight), 6) DESC, term))::INT AS keyword_rank,
               sum(weight) AS score
        FROM weights JOIN scored_reviews USING (review_id) GROUP BY bank, term QUALIFY keyword_rank <= 15)"""

RAW_DUPLICATES_CTE = f"""
    copies AS (
        SELECT *, min(ingest_seq) OVER (PARTITION BY review_text, bank, rating, posted_at) AS first_seq,
               ingest_seq = first_seq AND {has_text("review_text")} AS survives
        FROM raw_reviews)"""
