"""Queries for rating and complaint trends over time."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import trends
from starsift.queries import shared_sql as sql
from starsift.queries.tables import Tables


def monthly_bank_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month trend in review count, mean rating and negative share per bank."""
    return trends.monthly_trend(Tables(spark, data_dir).classified())


MONTHLY_BANK_TREND_SQL = f"""
    WITH {sql.CLASSIFIED_CTE},
    monthly AS (
        SELECT bank, date_trunc('month', review_date)::DATE AS review_month, count(*) AS reviews,
               avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating,
               100 * avg((final_sentiment = 'Negative')::INT) AS negative_pct
        FROM classified WHERE review_date NOTNULL GROUP BY ALL)
    SELECT m.*, p.avg_rating AS prev_avg_rating, p.negative_pct AS prev_negative_pct
    FROM monthly m LEFT JOIN monthly p ON p.bank = m.bank AND p.review_month + INTERVAL 1 MONTH = m.review_month"""


def rolling_bank_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day rolling and cumulative mean ratings per bank."""
    tables = Tables(spark, data_dir)
    return trends.rolling_rating(tables.read("warehouse_reviews"), tables.read("banks"))


ROLLING_BANK_RATING_SQL = """
    SELECT DISTINCT bank_name, review_date, count(*) OVER (PARTITION BY bank_name, review_date) AS day_reviews,
           count(*) OVER recent AS reviews_30d, avg(rating) OVER recent AS avg_rating_30d,
           avg(rating) OVER (PARTITION BY bank_name ORDER BY review_date) AS avg_rating_to_date
    FROM warehouse_reviews JOIN banks USING (bank_id)
    WINDOW recent AS (PARTITION BY bank_name ORDER BY review_date RANGE INTERVAL 29 DAYS PRECEDING)"""


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a bank's complaints about a theme spike above the recent baseline, e.g. during an outage."""
    return trends.complaint_spikes(Tables(spark, data_dir).analyzed())


COMPLAINT_SPIKES_SQL = f"""
    WITH {sql.MENTIONS_CTE},
    daily AS (
        SELECT bank, theme, review_date, count(*) AS complaints
        FROM mentions WHERE final_sentiment = 'Negative' AND review_date NOTNULL GROUP BY ALL)
    SELECT d.*, coalesce(sum(p.complaints), 0)::BIGINT AS prior_complaints,
           d.complaints >= 5 AND 7 * d.complaints >= prior_complaints AS is_spike
    FROM daily d LEFT JOIN daily p
         ON p.bank = d.bank AND p.theme = d.theme AND d.review_date - p.review_date BETWEEN 1 AND 28
    GROUP BY d.bank, d.theme, d.review_date, d.complaints"""


def app_version_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app version's crash and bug complaint rate alongside the previous version's rate."""
    tables = Tables(spark, data_dir)
    return trends.version_reliability(tables.read("review_feed"), tables.rules)


APP_VERSION_RELIABILITY_SQL = f"""
    WITH latest AS (
        FROM review_feed WHERE store_review_id NOTNULL
        QUALIFY row_number() OVER (PARTITION BY store_review_id
                                   ORDER BY posted_at DESC NULLS LAST, ingest_seq DESC) = 1),
    versions AS (
        SELECT app_id, app_version, min(posted_at) AS first_posted_at, count(*) AS reviews,
               count(*) FILTER (score <= 3 AND 'Reliability & Bugs' IN themes) AS bug_complaints,
               bug_complaints / reviews AS bug_rate
        FROM ({sql.tagged_sql("latest", "content")}) WHERE app_version NOTNULL AND posted_at NOTNULL
        GROUP BY app_id, app_version)
    SELECT *, lag(app_version) OVER releases AS prev_version, lag(bug_rate) OVER releases AS prev_bug_rate
    FROM versions WINDOW releases AS (PARTITION BY app_id ORDER BY first_posted_at, app_version)"""
