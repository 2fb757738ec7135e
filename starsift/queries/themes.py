"""Queries for keyword-based theme tagging and the per-bank summary."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import themes
from starsift.plans.analyze import save_summary, build_themes_summary
from starsift.queries import shared_sql as sql
from starsift.queries.tables import Tables
from starsift.sources.scratch import new_scratch_path
from starsift.sources.summary_csv import read_summary_csv, write_summary_csv

_DISTRIBUTION = f"""{sql.ANALYZED_CTE},
    distribution AS (
        SELECT bank, identified_theme, count(*) AS reviews,
               round_even(count(*) / sum(count(*)) OVER (PARTITION BY bank) * 100 * 10, 0) / 10 AS share_pct
        FROM analyzed GROUP BY bank, identified_theme)"""


def tag_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each review with its themes, both as an array and as the stored comma-separated label."""
    tables = Tables(spark, data_dir)
    return themes.tag(tables.texts(), tables.rules).select(
        "review_id", "themes", "identified_theme"
    )


TAG_THEMES_SQL = (
    f"WITH {sql.ANALYZED_CTE} SELECT review_id, themes, identified_theme FROM analyzed"
)


def theme_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each bank's reviews for every theme combination."""
    tables = Tables(spark, data_dir)
    return themes.theme_distribution(themes.tag(tables.texts(), tables.rules)).drop(
        "first_review_id"
    )


THEME_DISTRIBUTION_SQL = f"WITH {_DISTRIBUTION} SELECT * FROM distribution"


def theme_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review and theme, with bank, rating and sentiment class for drill-down."""
    mentions = themes.mentions(Tables(spark, data_dir).analyzed())
    return mentions.select(
        "review_id", "theme", "bank", "rating", "final_sentiment", "theme_count"
    )


THEME_MENTIONS_SQL = f"""
    WITH {sql.MENTIONS_CTE}
    SELECT review_id, theme, bank, rating, final_sentiment, len(themes)::INT AS theme_count FROM mentions"""


def theme_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for theme pairs per sentiment class."""
    tables = Tables(spark, data_dir)
    return themes.cooccurrence(tables.analyzed(), tables.rules)


THEME_COOCCURRENCE_SQL = f"""
    WITH {sql.MENTIONS_CTE},
    counted AS (
        SELECT review_id, final_sentiment, theme, theme_id, count(*) OVER (PARTITION BY final_sentiment, theme) AS n
        FROM mentions JOIN theme_rules USING (theme))
    SELECT final_sentiment, a.theme AS theme_a, b.theme AS theme_b, count(*) AS both_reviews,
           a.n AS a_reviews, b.n AS b_reviews, count(*) * total / (a.n * b.n) AS lift
    FROM counted a JOIN counted b USING (review_id, final_sentiment)
         JOIN (SELECT final_sentiment, count(*) AS total FROM classified GROUP BY ALL) USING (final_sentiment)
    WHERE a.theme_id < b.theme_id GROUP BY final_sentiment, a.theme, b.theme, a.n, b.n, total"""


def theme_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews where each rule keyword matches, is its theme's only match, or matches only mid-word."""
    tables = Tables(spark, data_dir)
    return themes.audit_keywords(tables.texts(), tables.rules)


THEME_KEYWORD_AUDIT_SQL = """
    WITH listed AS (
        SELECT DISTINCT * FROM (SELECT theme, unnest(keywords) AS keyword FROM theme_rules) WHERE keyword != ''),
    found AS (
        SELECT theme, keyword, review_id, count(*) OVER (PARTITION BY theme, review_id) = 1 AS sole,
               regexp_matches(lower(review), '(^|[^a-z])' || regexp_escape(keyword)) AS starts_word
        FROM scored_reviews JOIN listed ON contains(lower(review), keyword))
    SELECT theme, keyword, count(review_id) AS hits, count(*) FILTER (sole) AS sole_hits,
           count(*) FILTER (NOT starts_word) AS mid_word_hits
    FROM listed LEFT JOIN found USING (theme, keyword) GROUP BY ALL"""


def themes_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return one row per bank with its theme distribution and top 15 keywords."""
    tables = Tables(spark, data_dir)
    return save_summary(
        tables.texts(),
        tables.rules,
        tables.tokenizer,
        new_scratch_path(spark, "summary"),
    )


THEMES_SUMMARY_SQL = f"""
    WITH {_DISTRIBUTION}, {sql.BANK_KEYWORDS_CTE}
    SELECT bank, (row_number() OVER (ORDER BY first_id))::INT AS bank_order, theme_distribution,
           coalesce(terms, []) AS top_keywords
    FROM (SELECT bank, min(review_id) AS first_id FROM scored_reviews GROUP BY bank)
         JOIN (SELECT bank, list(struct_pack(identified_theme, share_pct) ORDER BY reviews DESC, identified_theme)
                      AS theme_distribution
               FROM distribution GROUP BY bank) USING (bank)
         LEFT JOIN (SELECT bank, list(term ORDER BY keyword_rank) AS terms FROM bank_keywords GROUP BY bank)
              USING (bank)"""


def summary_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-bank summary to CSV with JSON columns, read it back as typed data and explode its entries."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "summary-csv")
    write_summary_csv(
        build_themes_summary(tables.texts(), tables.rules, tables.tokenizer), path
    )
    return themes.explode_summary(read_summary_csv(spark, path))


SUMMARY_CSV_ROUND_TRIP_SQL = f"""
    WITH {_DISTRIBUTION}, {sql.BANK_KEYWORDS_CTE}
    SELECT bank, 'theme' AS kind, identified_theme AS item, share_pct, NULL::INT AS keyword_rank FROM distribution
    UNION ALL
    SELECT bank, 'keyword', term, NULL, keyword_rank FROM bank_keywords"""
