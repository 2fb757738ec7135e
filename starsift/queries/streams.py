"""Queries that backfill the streaming jobs by replaying a full table as a sequence of batches."""

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import shared_sql as sql
from starsift.queries.collection import INGEST_FETCH_RESPONSES_SQL
from starsift.queries.tables import Tables
from starsift.queries.warehouse import LOAD_WAREHOUSE_SQL
from starsift.sources.scratch import new_scratch_path
from starsift.streaming import monitors, stages


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw reviews from a stream of app store responses, processing each response once."""
    tables = Tables(spark, data_dir)
    job = stages.ResponseIngestion(
        spark, new_scratch_path(spark, "ingest-stream"), tables.read("app_registry")
    )
    return job.replay(tables.deliveries("fetch_responses"))


STREAM_INGEST_RESPONSES_SQL = INGEST_FETCH_RESPONSES_SQL


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of raw reviews, dropping blank reviews and deduplicating across batches."""
    job = stages.ReviewCleaning(spark, new_scratch_path(spark, "clean-stream"))
    return job.replay(Tables(spark, data_dir).deliveries("raw_reviews"))


STREAM_CLEAN_REVIEWS_SQL = f"""
    WITH {sql.RAW_DUPLICATES_CTE}
    SELECT review_text AS review, bank, rating, posted_at, {sql.utc_date("posted_at")} AS review_date, source
    FROM copies WHERE survives"""


def stream_analyze_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and tag a stream of feed records for registered apps, and flag speed complaints."""
    tables = Tables(spark, data_dir)
    job = stages.FeedAnalysis(
        spark,
        new_scratch_path(spark, "analyze-stream"),
        tables.read("app_registry"),
        tables.scorer,
        tables.rules,
    )
    return job.replay(tables.deliveries("review_feed"))


STREAM_ANALYZE_FEED_SQL = f"""
    WITH records AS (
        SELECT bank, ingest_seq, content AS review, score AS rating, {sql.utc_date("posted_at")} AS review_date
        FROM review_feed JOIN app_registry USING (app_id)
        WHERE lang = 'en' AND country = 'us' AND {sql.has_text("content")}),
    scored AS ({sql.lexicon_scored_sql("records")}), classified AS ({sql.classified("scored")})
    SELECT bank, ingest_seq, rating, review_date, normalized_sentiment, final_sentiment, identified_theme,
           {sql.is_speed_complaint("review", "rating")} AS slow_complaint
    FROM ({sql.tagged_sql("classified")})"""


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of staged reviews into a copy of the fact table."""
    tables = Tables(spark, data_dir)
    job = stages.WarehouseLoading(tables.warehouse_copy(), tables.rules)
    return job.replay(tables.deliveries("staged_reviews"))


STREAM_LOAD_WAREHOUSE_SQL = LOAD_WAREHOUSE_SQL


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate scored reviews into daily sentiment counts and mean rating per bank."""
    job = monitors.DailySentiment(spark, new_scratch_path(spark, "daily-sentiment"))
    return job.replay(Tables(spark, data_dir).deliveries("scored_reviews"))


STREAM_DAILY_SENTIMENT_SQL = f"""
    WITH {sql.CLASSIFIED_CTE}
    SELECT bank, review_date, count(*) FILTER (final_sentiment = 'Negative') AS negative,
           count(*) FILTER (final_sentiment = 'Neutral') AS neutral,
           count(*) FILTER (final_sentiment = 'Positive') AS positive,
           avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
    FROM classified WHERE review_date NOTNULL GROUP BY ALL"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count incomplete, invalid, late and unregistered feed records per fetch date."""
    tables = Tables(spark, data_dir)
    job = monitors.FeedQuality(
        spark, new_scratch_path(spark, "feed-quality"), tables.read("app_registry")
    )
    return job.replay(tables.deliveries("review_feed"))


STREAM_QUALITY_MONITOR_SQL = f"""
    SELECT {sql.utc_date("fetched_at")} AS fetch_date, count(*) AS records,
           count(*) FILTER (NOT {sql.has_text("content")}) AS missing_text,
           count(*) - count(*) FILTER (score BETWEEN 1 AND 5) AS bad_rating,
           count(*) - count(posted_at) AS missing_time,
           count(*) FILTER (fetched_at > posted_at + INTERVAL 24 HOURS) AS late_records,
           count(*) FILTER (app_id NOT IN (SELECT app_id FROM app_registry)) AS unregistered
    FROM review_feed GROUP BY fetch_date"""


def stream_newest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each app's mean rating over its latest 400 feed records."""
    job = monitors.RecentRating(spark, new_scratch_path(spark, "newest-rating"))
    return job.replay(Tables(spark, data_dir).deliveries("review_feed"))


STREAM_NEWEST_RATING_SQL = """
    SELECT app_id, count(*)::INT AS reviews, avg(score) FILTER (score BETWEEN 1 AND 5) AS avg_rating,
           min(posted_at) AS oldest_at, max(posted_at) AS newest_at
    FROM (FROM review_feed WHERE lang = 'en' AND country = 'us'
          QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY posted_at DESC NULLS LAST, ingest_seq) <= 400)
    GROUP BY app_id"""


def stream_slow_complaint_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count speed complaints per bank in sliding 24-hour windows, flagging windows with five or more."""
    job = monitors.SpeedAlerts(spark, new_scratch_path(spark, "speed-alerts"))
    return job.replay(Tables(spark, data_dir).deliveries("raw_reviews"))


STREAM_SLOW_COMPLAINT_ALERTS_SQL = f"""
    WITH {sql.RAW_DUPLICATES_CTE}
    SELECT bank, to_timestamp(step * 21600) AS window_start, to_timestamp((step + 4) * 21600) AS window_end,
           count(*) AS complaints, count(*) >= 5 AS is_alert
    FROM (SELECT bank, floor(epoch(posted_at) / 21600) - unnest([0, 1, 2, 3]) AS step
          FROM copies WHERE survives AND posted_at NOTNULL AND {sql.is_speed_complaint("review_text", "rating")})
    GROUP BY bank, step"""


def stream_complaint_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bank's low ratings into session windows that show an incident's start and duration."""
    job = monitors.ComplaintBursts(spark, new_scratch_path(spark, "bursts"))
    return job.replay(Tables(spark, data_dir).deliveries("raw_reviews"))


STREAM_COMPLAINT_BURSTS_SQL = f"""
    WITH {sql.RAW_DUPLICATES_CTE},
    paused AS (
        SELECT bank, posted_at,
               posted_at > lag(posted_at) OVER (PARTITION BY bank ORDER BY posted_at) + INTERVAL 60 MINUTES AS opens
        FROM copies WHERE ingest_seq = first_seq AND posted_at NOTNULL AND rating <= 3)
    SELECT bank, min(posted_at) AS first_at, max(posted_at) AS last_at, count(*) AS reviews
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bank ORDER BY posted_at) AS burst FROM paused)
    GROUP BY bank, burst"""
