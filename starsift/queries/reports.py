"""Queries for the customer experience report and the comparisons that support its recommendations."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import insights
from starsift.operators.sentiment import classify
from starsift.plans.end_to_end import EndToEndPipeline
from starsift.plans.report import report, write_outline
from starsift.plans.live_report import LiveReport
from starsift.queries import shared_sql as sql
from starsift.queries.sentiment import BOXES, SHARES
from starsift.queries.tables import Tables
from starsift.sources.scratch import new_scratch_path

_PAINS = """
    pains AS (
        SELECT *, (dense_rank() OVER (ORDER BY theme_total DESC, theme))::INT AS theme_rank
        FROM (SELECT theme, bank, count(*) AS mentions, (sum(count(*)) OVER (PARTITION BY theme))::BIGINT AS theme_total
              FROM mentions WHERE final_sentiment = 'Negative' AND len(themes) >= 2 GROUP BY theme, bank)
        QUALIFY theme_rank <= 8)"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by bank and star rating."""
    return insights.rating_distribution(Tables(spark, data_dir).read("scored_reviews"))


RATING_DISTRIBUTION_SQL = """
    SELECT bank, rating, count(*) AS reviews FROM scored_reviews WHERE rating NOTNULL GROUP BY ALL"""


def slow_complaints_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low-rated reviews that complain about speed, per bank and overall (the report's headline metric)."""
    return insights.speed_complaints(Tables(spark, data_dir).read("scored_reviews"))


SLOW_COMPLAINTS_BY_BANK_SQL = f"""
    SELECT bank, count(*) FILTER ({sql.is_speed_complaint("review", "rating")}) AS complaints,
           (sum(complaints) OVER ())::BIGINT AS total_complaints
    FROM scored_reviews GROUP BY bank"""


def pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bank's mentions of the top themes in Negative reviews tagged with multiple themes."""
    return insights.pain_points(Tables(spark, data_dir).analyzed())


PAIN_POINTS_SQL = f"WITH {sql.MENTIONS_CTE}, {_PAINS} SELECT * FROM pains"


def insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage four: save the metrics for the four charts and the complaint counts, and return them in long format."""
    tables = Tables(spark, data_dir)
    return report(
        spark,
        tables.path("scored_reviews"),
        new_scratch_path(spark, "report"),
        tables.rules,
    )


INSIGHT_REPORT_SQL = f"""
    WITH {sql.MENTIONS_CTE}, {SHARES}, {BOXES}, {_PAINS}, slow AS ({SLOW_COMPLAINTS_BY_BANK_SQL})
    SELECT 'ratings' AS figure, bank, rating::VARCHAR AS item, reviews::DOUBLE AS amount
    FROM ({RATING_DISTRIBUTION_SQL})
    UNION ALL SELECT 'sentiment', bank, unnest(['Negative', 'Neutral', 'Positive']),
                     unnest([negative_pct, neutral_pct, positive_pct]) FROM shares
    UNION ALL SELECT unnest(['q1', 'q2', 'q3', 'whisker_low', 'whisker_high']), 'All banks', rating::VARCHAR,
                     unnest([q1, q2, q3, whisker_low, whisker_high]) FROM boxes
    UNION ALL SELECT 'pain_points', bank, theme, mentions FROM pains
    UNION ALL SELECT 'slow_complaints', bank, 'complaints', complaints FROM slow
    UNION ALL SELECT DISTINCT 'slow_complaints_total', 'All banks', 'complaints', total_complaints FROM slow"""


def feed_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on the full feed and return each bank's review count at every stage."""
    tables = Tables(spark, data_dir)
    pipeline = EndToEndPipeline(
        spark,
        feed_paths=tables.path("review_feed"),
        output_dir=new_scratch_path(spark, "run"),
        registry=tables.read("app_registry"),
        banks=tables.read("banks"),
        scorer=tables.scorer,
        rules=tables.rules,
        tokenizer=tables.tokenizer,
    )
    pipeline.run()
    return pipeline.funnel()


FEED_TO_REPORT_SQL = f"""
    WITH {sql.cleaned_feed_ctes(None)}, scored AS ({sql.lexicon_scored_sql("cleaned")}),
    judged AS (
        SELECT *, if(review_date NOTNULL AND bank IN (SELECT bank_name FROM banks), rating, NULL) AS loaded_rating
        FROM ({sql.classified("scored")}))
    SELECT bank, (SELECT count(*) FROM collected c WHERE c.entry_id = r.entry_id) AS collected,
           count(review_id) AS cleaned, count(loaded_rating) AS loaded,
           {sql.rounded_mean("sum(loaded_rating)", "count(loaded_rating)")} AS avg_rating,
           count(*) FILTER (final_sentiment = 'Negative') AS negative_reviews,
           count(*) FILTER ({sql.is_speed_complaint("review", "rating")}) AS slow_complaints
    FROM app_registry r LEFT JOIN judged USING (bank) GROUP BY entry_id, bank"""


def refresh_report_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the report counts from feed batches, replaying the first batch to exercise idempotency."""
    tables = Tables(spark, data_dir)
    live_report = LiveReport(
        spark,
        new_scratch_path(spark, "live-report"),
        tables.read("app_registry"),
        tables.scorer,
        tables.rules,
    )
    batches = tables.deliveries("review_feed")
    for batch in [*batches, batches[0]]:
        live_report.refresh(batch)
    return live_report.counts()


REFRESH_REPORT_FROM_FEED_SQL = f"""
    WITH latest AS (
        SELECT app_id, content AS review, score AS rating
        FROM review_feed WHERE lang = 'en' AND country = 'us' AND store_review_id NOTNULL
        QUALIFY row_number() OVER (PARTITION BY store_review_id
                                   ORDER BY posted_at DESC NULLS LAST, ingest_seq DESC) = 1),
    scored AS ({sql.lexicon_scored_sql("latest")}), classified AS ({sql.classified("scored")})
    SELECT bank, rating, final_sentiment, identified_theme, count(*) AS reviews,
           count(*) FILTER ({sql.is_speed_complaint("review", "rating")}) AS slow_complaints
    FROM ({sql.tagged_sql("classified")}) JOIN (SELECT DISTINCT app_id, bank FROM app_registry) USING (app_id)
    WHERE {sql.has_text("review")} GROUP BY ALL"""


def bank_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all banks on rating, sentiment, speed complaints and reliability complaints."""
    tables = Tables(spark, data_dir)
    return insights.build_scorecard(classify(tables.texts()), tables.rules)


BANK_SCORECARD_SQL = f"""
    WITH {sql.ANALYZED_CTE}
    SELECT bank, count(*) AS reviews, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating,
           100 * avg((final_sentiment = 'Positive')::INT) AS positive_pct,
           100 * avg((final_sentiment = 'Negative')::INT) AS negative_pct,
           100 * avg({sql.is_speed_complaint("review", "rating")}::INT) AS slow_complaint_pct,
           100 * avg((final_sentiment = 'Negative' AND 'Reliability & Bugs' IN themes)::INT) AS bug_complaint_pct,
           if(avg_rating ISNULL, NULL, rank() OVER (ORDER BY avg_rating DESC NULLS LAST))::INT AS rating_rank
    FROM analyzed GROUP BY bank"""


def drivers_and_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's most frequent theme in Positive reviews and in Negative reviews."""
    tables = Tables(spark, data_dir)
    return insights.get_top_themes(tables.analyzed(), tables.rules)


DRIVERS_AND_PAIN_POINTS_SQL = f"""
    WITH {sql.MENTIONS_CTE},
    leaders AS (
        SELECT bank, final_sentiment, theme, count(*) AS n
        FROM mentions JOIN theme_rules USING (theme) GROUP BY bank, final_sentiment, theme, theme_id
        QUALIFY row_number() OVER (PARTITION BY bank, final_sentiment ORDER BY n DESC, theme_id) = 1)
    SELECT bank, praise.theme AS driver_theme, coalesce(praise.n, 0) AS driver_reviews,
           pain.theme AS pain_theme, coalesce(pain.n, 0) AS pain_reviews
    FROM (SELECT DISTINCT bank FROM scored_reviews)
         LEFT JOIN (FROM leaders WHERE final_sentiment = 'Positive') praise USING (bank)
         LEFT JOIN (FROM leaders WHERE final_sentiment = 'Negative') pain USING (bank)"""


def report_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report outline as Markdown, with the headline metric and a section for each bank."""
    tables = Tables(spark, data_dir)
    return write_outline(
        tables.analyzed(), tables.rules, new_scratch_path(spark, "outline")
    )


REPORT_OUTLINE_SQL = f"""
    WITH slow AS ({SLOW_COMPLAINTS_BY_BANK_SQL}),
    sections AS (
        SELECT DISTINCT 0 AS place,
               ['# Customer experience report', '',
                total_complaints || ' reviews with three stars or fewer complain about speed.'] AS lines
        FROM slow
        UNION ALL
        SELECT row_number() OVER (ORDER BY complaints DESC, bank),
               ['', '## ' || bank, '', '- Speed complaints: ' || complaints,
                '- Most praised: ' || coalesce(printf('%s (%d)', driver_theme, driver_reviews), 'no theme'),
                '- Main pain point: ' || coalesce(printf('%s (%d)', pain_theme, pain_reviews), 'no theme')]
        FROM slow JOIN ({DRIVERS_AND_PAIN_POINTS_SQL}) USING (bank))
    SELECT (row_number() OVER (ORDER BY place, i))::INT AS line_no, line
    FROM (SELECT place, generate_subscripts(lines, 1) AS i, unnest(lines) AS line FROM sections)"""


def theme_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bank's complaint rate per theme with all other banks using a two-proportion z-score."""
    tables = Tables(spark, data_dir)
    return insights.compare_with_peers(tables.analyzed(), tables.rules)


THEME_PEER_COMPARISON_SQL = f"""
    WITH {sql.ANALYZED_CTE},
    counts AS (
        SELECT bank, theme, count(*) AS n, count(*) FILTER (final_sentiment = 'Negative' AND theme IN themes) AS c,
               nullif(sum(n) OVER by_theme - n, 0) AS m, sum(c) OVER by_theme - c AS d,
               sum(c) OVER by_theme / sum(n) OVER by_theme AS p
        FROM (SELECT *, unnest((SELECT list(theme) FROM theme_rules)) AS theme FROM analyzed)
        GROUP BY bank, theme WINDOW by_theme AS (PARTITION BY theme))
    SELECT bank, theme, n AS reviews, c AS complaints, c / n AS complaint_rate, d / m AS peer_rate,
           (c / n - d / m) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / m)), 0) AS z_score
    FROM counts"""


def representative_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three most negative reviews per bank and theme as example quotes."""
    return insights.select_negative_quotes(Tables(spark, data_dir).analyzed())


REPRESENTATIVE_COMPLAINTS_SQL = f"""
    WITH {sql.MENTIONS_CTE}
    SELECT bank, theme,
           (row_number() OVER (PARTITION BY bank, theme ORDER BY normalized_sentiment, review_id))::INT AS quote_rank,
           review_id, review, rating, normalized_sentiment
    FROM (FROM mentions WHERE final_sentiment = 'Negative'
          QUALIFY row_number() OVER (PARTITION BY bank, theme, review ORDER BY normalized_sentiment, review_id) = 1)
    QUALIFY quote_rank <= 3"""


def chatbot_complaint_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent account access and reliability complaints as candidates for chatbot support."""
    tables = Tables(spark, data_dir)
    return insights.find_recurring_complaints(
        classify(tables.texts()), tables.rules, tables.tokenizer
    )


CHATBOT_COMPLAINT_CANDIDATES_SQL = f"""
    WITH {sql.MENTIONS_CTE}, {sql.TOKENS_CTE}
    SELECT theme, complaint,
           (row_number() OVER (PARTITION BY theme ORDER BY count(*) DESC, complaint))::INT AS complaint_rank,
           count(*) AS reviews, count(DISTINCT bank) AS bank_count, min(review_id) AS example_review_id
    FROM mentions
         JOIN (SELECT review_id, string_agg(token, ' ' ORDER BY place) AS complaint FROM tokens GROUP BY review_id)
         USING (review_id)
    WHERE final_sentiment = 'Negative' AND theme IN ('Account Access Issues', 'Reliability & Bugs')
    GROUP BY theme, complaint HAVING count(*) >= 2 QUALIFY complaint_rank <= 100"""
