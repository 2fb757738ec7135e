"""Queries for review ingestion, cleaning and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.operators import cleaning, feed, quality, responses, sketches
from starsift.plans import collect
from starsift.plans.check import check_reviews
from starsift.plans.incremental import CleanedReviews, CurrentReviews
from starsift.queries import shared_sql as sql
from starsift.queries.tables import Tables
from starsift.sources.files import read_csv, write_dataset
from starsift.sources.scratch import new_scratch_path

_RESPONSES = """
    parsed AS (
        SELECT DISTINCT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'ARRAY', body, NULL) END AS listing
        FROM fetch_responses WHERE lang = 'en' AND country = 'us'),
    responses AS (
        SELECT *, json_extract(listing, '$[*]') AS elements,
               CASE WHEN failure NOTNULL THEN 'failed'
                    WHEN listing ISNULL OR len([e FOR e IN elements IF json_type(e) = 'OBJECT']) < len(elements)
                         THEN 'corrupt'
                    WHEN len(elements) = 0 THEN 'empty' ELSE 'filled' END AS outcome
        FROM parsed)"""


def ingest_fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw reviews from the app store responses for all registered apps, quarantining bad responses."""
    tables = Tables(spark, data_dir)
    return collect.ingest_responses(
        spark,
        tables.path("fetch_responses"),
        tables.read("app_registry"),
        new_scratch_path(spark, "ingest"),
    ).drop("entry_id")


_INGESTED = rf"""
    WITH {_RESPONSES},
    records AS (
        SELECT entry_id, bank, response_id,
               (generate_subscripts(elements, 1) - 1)::INT AS record_no, unnest(elements) AS e
        FROM responses JOIN app_registry USING (app_id) WHERE outcome = 'filled')
    SELECT entry_id, bank, response_id, record_no,
           if(json_type(e, '$.content') = 'VARCHAR', e ->> 'content', NULL) AS review_text,
           if(json_type(e, '$.score') IN ('BIGINT', 'UBIGINT'), try_cast(e ->> 'score' AS INT), NULL) AS rating,
           try_cast(CASE WHEN regexp_full_match(e ->> 'at',
                                                '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
                         THEN rpad(e ->> 'at', greatest(length(e ->> 'at'), 20)::INT, 'Z') END
                    AS TIMESTAMPTZ) AS posted_at,
           'Google Play' AS source
    FROM records"""
INGEST_FETCH_RESPONSES_SQL = f"SELECT * EXCLUDE (entry_id) FROM ({_INGESTED})"


def clean_fetched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage one on app store responses: clean the reviews, assign IDs and run quality checks."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "ingest")
    result = collect.ingest_and_clean(
        spark, tables.path("fetch_responses"), tables.read("app_registry"), output_dir
    )
    return result.cleaned


CLEAN_FETCHED_REVIEWS_SQL = f"""
    SELECT row_number() OVER (ORDER BY entry_id, response_id, record_no) - 1 AS review_id, review_text AS review,
           rating, {sql.utc_date("posted_at")} AS review_date, source, bank, response_id, record_no
    FROM (FROM ({_INGESTED}) WHERE {sql.has_text("review_text")}
          QUALIFY row_number() OVER (PARTITION BY review_text, bank, rating, posted_at
                                     ORDER BY entry_id, response_id, record_no) = 1)"""


def fetch_outcomes_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed, corrupt, empty and non-empty fetch responses for each registered bank."""
    tables = Tables(spark, data_dir)
    return responses.summarize_fetch_outcomes(
        tables.texts("fetch_responses"), tables.read("app_registry")
    )


FETCH_OUTCOMES_BY_BANK_SQL = f"""
    WITH {_RESPONSES}
    SELECT bank, app_id,
           count(*) FILTER (outcome = 'failed') AS failed_responses,
           count(*) FILTER (outcome = 'corrupt') AS corrupt_responses,
           count(*) FILTER (outcome = 'empty') AS empty_responses,
           count(*) FILTER (outcome = 'filled') AS filled_responses,
           coalesce(sum(len(elements)) FILTER (outcome = 'filled'), 0)::BIGINT AS records,
           max(fetched_at) FILTER (outcome = 'filled') AS last_filled_at
    FROM app_registry LEFT JOIN responses USING (app_id) GROUP BY entry_id, bank, app_id"""


def newest_reviews_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 400 feed records for each app and locale."""
    latest_df = feed.get_latest_per_app(Tables(spark, data_dir).read("review_feed"))
    return latest_df.select(
        "app_id",
        "lang",
        "country",
        "recency_rank",
        "ingest_seq",
        "content",
        "score",
        "posted_at",
    )


NEWEST_REVIEWS_PER_APP_SQL = """
    SELECT app_id, lang, country,
           (row_number() OVER (PARTITION BY app_id, lang, country
                               ORDER BY posted_at DESC NULLS LAST, ingest_seq))::INT AS recency_rank,
           ingest_seq, content, score, posted_at
    FROM review_feed QUALIFY recency_rank <= 400"""


def collect_and_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage one: snapshot each registered app's latest reviews, clean them, assign IDs and write CSV."""
    tables = Tables(spark, data_dir)
    return collect.collect_and_clean(
        spark,
        tables.path("review_feed"),
        tables.read("app_registry"),
        new_scratch_path(spark, "collect"),
    ).cleaned


COLLECT_AND_CLEAN_REVIEWS_SQL = (
    f"WITH {sql.cleaned_feed_ctes(400)} SELECT * FROM cleaned"
)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw snapshot, drop empty reviews, derive review dates and assign IDs in ingestion order."""
    return collect.clean_snapshot(
        spark,
        Tables(spark, data_dir).path("raw_reviews"),
        new_scratch_path(spark, "clean"),
    )


CLEAN_REVIEWS_SQL = f"""
    WITH {sql.RAW_DUPLICATES_CTE}
    SELECT row_number() OVER (ORDER BY ingest_seq) - 1 AS review_id, review_text AS review, rating,
           {sql.utc_date("posted_at")} AS review_date, source, bank
    FROM copies WHERE survives"""


def cleaning_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the clean review count with the collection target and count dropped rows by reason."""
    tables = Tables(spark, data_dir)
    return cleaning.cleaning_kpis(
        tables.read("raw_reviews"), tables.read("app_registry")
    )


CLEANING_KPIS_SQL = f"""
    WITH {sql.RAW_DUPLICATES_CTE}
    SELECT count(*) AS raw_count, (SELECT 400 * count(*) FROM app_registry) AS target_count,
           count(*) FILTER (ingest_seq > first_seq) AS duplicate_count,
           count(*) FILTER (ingest_seq = first_seq AND review_text ISNULL) AS null_count,
           count(review_text) FILTER (ingest_seq = first_seq AND NOT survives) AS blank_count,
           count(*) FILTER (survives) AS clean_count,
           1 - clean_count / greatest(raw_count, 1) AS loss_rate,
           1 - clean_count / greatest(clean_count + blank_count, 1) AS blank_rate
    FROM copies"""


def dropped_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw review dropped during cleaning, with the reason."""
    return cleaning.get_dropped_reviews(Tables(spark, data_dir).texts("raw_reviews"))


DROPPED_REVIEW_AUDIT_SQL = f"""
    WITH {sql.RAW_DUPLICATES_CTE}
    SELECT ingest_seq, bank,
           CASE WHEN ingest_seq > first_seq THEN 'duplicate'
                WHEN review_text ISNULL THEN 'null_text' ELSE 'blank_text' END AS reason,
           nullif(first_seq, ingest_seq) AS first_seq
    FROM copies WHERE NOT survives"""


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each bank's clean reviews against the target count and quality rules, including banks with no reviews."""
    tables = Tables(spark, data_dir)
    return quality.collection_coverage(
        tables.read("raw_reviews"), tables.read("app_registry")
    )


COLLECTION_COVERAGE_SQL = f"""
    WITH {sql.RAW_DUPLICATES_CTE}
    SELECT bank, count(entry_id) > 0 AS registered, count(ingest_seq) AS raw_count,
           count(*) FILTER (survives) AS clean_count, greatest(0, 400 - clean_count) AS shortfall,
           count(*) FILTER (survives AND coalesce(rating NOT BETWEEN 1 AND 5, true)) AS bad_ratings,
           count(*) FILTER (survives AND posted_at ISNULL) AS missing_dates,
           min({sql.utc_date("posted_at")}) FILTER (survives) AS first_date,
           max({sql.utc_date("posted_at")}) FILTER (survives) AS last_date,
           shortfall + bad_ratings + missing_dates = 0 AS passed
    FROM copies FULL JOIN app_registry USING (bank) GROUP BY bank"""


def data_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check cleaned reviews for a minimum row count, nulls in required columns and out-of-range ratings."""
    return check_reviews(spark, Tables(spark, data_dir).path("scored_reviews"))


DATA_QUALITY_GATE_SQL = """
    SELECT check_name, observed, if(check_name = 'min_rows', observed >= 1200, observed = 0) AS passed
    FROM (SELECT count(*) AS min_rows, count(*) - count(review_id) AS not_null_review_id,
                 count(*) - count(review) AS not_null_review, count(*) - count(rating) AS not_null_rating,
                 count(*) - count(review_date) AS not_null_review_date, count(*) - count(bank) AS not_null_bank,
                 count(*) - count(*) FILTER (rating BETWEEN 1 AND 5) AS rating_bounds
          FROM scored_reviews)
    UNPIVOT (observed FOR check_name IN (COLUMNS(*)))"""


def review_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw reviews to CSV and read them back without data loss."""
    path = new_scratch_path(spark, "raw-csv")
    write_dataset(Tables(spark, data_dir).texts("raw_reviews"), path, "csv")
    return read_csv(spark, path, schemas.RAW_REVIEWS)


REVIEW_CSV_ROUND_TRIP_SQL = "SELECT * FROM raw_reviews"


def incremental_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a cleaned table keyed by content hash, replaying the last batch to exercise idempotency."""
    table = CleanedReviews(spark, new_scratch_path(spark, "cleaned"))
    batches = Tables(spark, data_dir).deliveries("raw_reviews")
    for batch in [*batches, batches[-1]]:
        table.add(batch)
    return table.read().drop("review_date")


INCREMENTAL_CLEAN_LOAD_SQL = f"""
    WITH {sql.RAW_DUPLICATES_CTE}
    SELECT sha256(concat(epoch_us(posted_at), '|', rating, '|', length(bank), '|', bank, '|', review_text))
               AS review_key,
           ingest_seq, review_text AS review, rating, posted_at, source, bank
    FROM copies WHERE survives"""


def upsert_edited_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert successive feed batches and return the latest version of each store review."""
    table = CurrentReviews(spark, new_scratch_path(spark, "current"))
    for batch in Tables(spark, data_dir).deliveries("review_feed"):
        table.merge(batch)
    return table.read()


UPSERT_EDITED_REVIEWS_SQL = """
    SELECT store_review_id, ingest_seq, app_id, content, score, posted_at,
           min(fetched_at) OVER (PARTITION BY store_review_id) AS first_fetched_at,
           max(fetched_at) OVER (PARTITION BY store_review_id) AS last_fetched_at
    FROM review_feed WHERE store_review_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY store_review_id ORDER BY posted_at DESC NULLS LAST, ingest_seq DESC) = 1"""


def rating_changes_after_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often review edits raise or lower the rating for each app."""
    return feed.summarize_rating_changes(Tables(spark, data_dir).read("review_feed"))


RATING_CHANGES_AFTER_EDIT_SQL = """
    WITH versions AS (
        SELECT app_id, store_review_id, content, score, posted_at, min(ingest_seq) AS first_seq,
               if(score BETWEEN 1 AND 5, score, NULL) AS stars
        FROM review_feed WHERE store_review_id NOTNULL GROUP BY ALL),
    steps AS (
        SELECT app_id, row_number() OVER history AS number, stars - lag(stars) OVER history AS change
        FROM versions
        WINDOW history AS (PARTITION BY app_id, store_review_id ORDER BY posted_at NULLS FIRST, first_seq))
    SELECT app_id, count(*) FILTER (number = 1) AS reviews, count(*) FILTER (number = 2) AS edited_reviews,
           count(*) FILTER (number > 1) AS edits, count(*) FILTER (change > 0) AS raised,
           count(*) FILTER (change < 0) AS lowered, count(*) FILTER (change = 0) AS unchanged,
           count(*) FILTER (number > 1 AND change ISNULL) AS unrated, avg(change) AS avg_change
    FROM steps GROUP BY app_id"""


def approx_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative counts of distinct store reviews fetched for each app."""
    return sketches.approx_distinct_reviews(Tables(spark, data_dir).read("review_feed"))
