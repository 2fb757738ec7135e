"""Queries that create, load, verify and maintain the warehouse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import schemas
from starsift.operators import loading, themes
from starsift.plans import maintenance, publish
from starsift.plans.incremental import BankTotals
from starsift.plans.warehouse import Warehouse, load_staged
from starsift.queries import shared_sql as sql
from starsift.queries.tables import Tables
from starsift.sources.database import Database
from starsift.sources.scratch import new_scratch_path
from starsift.sources.stored_table import VersionedTable

DATABASE_SETTING = "spark.starsift.database.url"

# The proposed rule change: 'ui' mostly matches inside other words, and fees have no theme yet.
RETIRED_KEYWORDS = ("ui",)
PROPOSED_THEMES = {"Fees & Charges": ("fee", "charge")}

_OUTCOMES = r"""
    checked AS (
        SELECT s.*, bank_id,
               concat_ws(',', if(review_id ISNULL, 'review_id', NULL), if(review ISNULL, 'review', NULL),
                         if(try_cast(trunc(rating) AS INT) ISNULL, 'rating', NULL),
                         if(regexp_full_match(review_date, '\d{4}-\d\d-\d\d')
                            AND try_cast(review_date AS DATE) >= '0001-01-01', NULL, 'review_date'),
                         if(length(sentiment_label) > 50, 'sentiment_label', NULL),
                         if(abs(sentiment_score) >= 9.99995 AND NOT isnan(sentiment_score), 'sentiment_score', NULL),
                         if(length(source) <= 50, NULL, 'source')) AS faults
        FROM staged_reviews s LEFT JOIN banks ON bank = bank_name),
    outcomes AS (
        SELECT *, CASE WHEN bank_id ISNULL THEN 'unknown_bank'
                       WHEN faults != '' THEN 'rejected'
                       WHEN review_id IN (SELECT review_id FROM warehouse_reviews) THEN 'conflict'
                       WHEN arrival_seq > min(arrival_seq) FILTER (bank_id NOTNULL AND faults = '')
                                          OVER (PARTITION BY review_id) THEN 'conflict'
                       ELSE 'inserted' END AS outcome
        FROM checked),
    inserted AS (FROM outcomes WHERE outcome = 'inserted')"""


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new warehouse from the app registry and return its bank dimension."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.create(Tables(spark, data_dir).read("app_registry"))
    return warehouse.banks.read()


CREATE_WAREHOUSE_SQL = """
    SELECT row_number() OVER (ORDER BY entry_id) AS bank_id, bank AS bank_name, app_id AS app_name
    FROM (FROM app_registry WHERE length(bank) <= 100 AND length(app_id) <= 255
          QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY entry_id) = 1)"""


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage three: validate and load the staged reviews into a warehouse copy, and return its fact table."""
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse_copy()
    load_staged(warehouse, tables.path("staged_reviews"), tables.rules)
    return warehouse.reviews.read()


LOAD_WAREHOUSE_SQL = f"""
    WITH {_OUTCOMES}, classified AS ({sql.classified("inserted")})
    SELECT review_id, bank_id, review AS review_text, trunc(rating)::INT AS rating, review_date::DATE AS review_date,
           sentiment_label, try_cast(sentiment_score::VARCHAR AS DECIMAL(5, 4)) AS sentiment_score,
           try_cast(normalized_sentiment::VARCHAR AS DECIMAL(5, 4)) AS normalized_sentiment,
           final_sentiment, identified_theme, source
    FROM ({sql.tagged_sql("classified")})
    UNION ALL BY NAME
    FROM warehouse_reviews"""


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored review count and mean rating per bank."""
    tables = Tables(spark, data_dir)
    return loading.verification(tables.read("warehouse_reviews"), tables.read("banks"))


VERIFY_WAREHOUSE_SQL = f"""
    SELECT bank_name, count(*) AS review_count, {sql.rounded_mean("sum(rating)", "count(*)")} AS avg_rating
    FROM warehouse_reviews JOIN banks USING (bank_id) GROUP BY bank_name"""


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and return each staged review's outcome, with the violated constraints for rejected rows."""
    outcomes_df = loading.assign_load_outcomes(*_read_load_inputs(spark, data_dir))
    return outcomes_df.select("arrival_seq", "review_id", "outcome", "reasons")


LOAD_OUTCOMES_SQL = f"""
    WITH {_OUTCOMES}
    SELECT arrival_seq, review_id, outcome, if(outcome = 'rejected', faults, NULL) AS reasons FROM outcomes"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a load per bank: staged row counts by outcome, and stored row counts before and after."""
    return loading.load_audit(*_read_load_inputs(spark, data_dir))


LOAD_AUDIT_SQL = f"""
    WITH {_OUTCOMES}
    SELECT coalesce(bank, bank_name) AS bank, b.bank_id, count(outcome) AS staged,
           count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome = 'conflict') AS conflicting,
           count(*) FILTER (outcome = 'rejected') AS rejected,
           count(*) FILTER (outcome = 'unknown_bank') AS unknown_bank, coalesce(n, 0) AS stored_before,
           stored_before + count(*) FILTER (outcome = 'inserted') AS stored_after
    FROM outcomes FULL JOIN banks b ON bank = bank_name
         LEFT JOIN (SELECT bank_id, count(*) AS n FROM warehouse_reviews GROUP BY bank_id) w ON w.bank_id = b.bank_id
    GROUP BY 1, 2, n"""


def warehouse_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged reviews that a load would discard because a different stored review has the same ID."""
    return loading.find_id_collisions(*_read_load_inputs(spark, data_dir))


WAREHOUSE_ID_COLLISIONS_SQL = f"""
    WITH {_OUTCOMES}
    SELECT arrival_seq, review_id,
           concat_ws(',', if(s.bank_id IS DISTINCT FROM w.bank_id, 'bank', NULL),
                     if(review != review_text, 'review', NULL), if(trunc(s.rating) != w.rating, 'rating', NULL),
                     if(try_cast(s.review_date AS DATE) != w.review_date, 'review_date', NULL)) AS differences,
           review AS staged_review, review_text AS stored_review
    FROM outcomes s JOIN warehouse_reviews w USING (review_id) WHERE outcome = 'conflict' AND differences != ''"""


def match_unknown_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged bank names missing from the bank dimension, with a suggested match where one is found."""
    tables = Tables(spark, data_dir)
    return loading.find_unknown_banks(
        tables.read("staged_reviews"), tables.read("banks")
    )


MATCH_UNKNOWN_BANKS_SQL = r"""
    SELECT bank, staged, if(count(*) = 1, min(bank_id), NULL) AS suggested_bank_id,
           if(count(*) = 1, min(bank_name), NULL) AS suggested_bank_name
    FROM (SELECT bank, count(*) AS staged FROM staged_reviews GROUP BY bank)
         LEFT JOIN banks ON regexp_extract_all(lower(bank), '[\pL\pN]')
                            = regexp_extract_all(lower(bank_name), '[\pL\pN]')
    WHERE bank NOT IN (SELECT bank_name FROM banks) GROUP BY bank, staged"""


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored tables against the key, NOT NULL and length constraints that a database would enforce."""
    tables = Tables(spark, data_dir)
    return loading.count_constraint_violations(
        tables.read("warehouse_reviews"), tables.read("banks")
    )


CHECK_WAREHOUSE_CONSTRAINTS_SQL = """
    SELECT *, violations = 0 AS passed FROM (
        SELECT 'unique_bank_id' AS constraint_name, count(*) - count(DISTINCT bank_id) AS violations FROM banks
        UNION ALL SELECT 'unique_bank_name', count(*) - count(DISTINCT bank_name) FROM banks
        UNION ALL SELECT 'unique_app_name', count(*) - count(DISTINCT app_name) FROM banks
        UNION ALL SELECT 'name_lengths', count(*) FROM banks WHERE length(bank_name) > 100 OR length(app_name) > 255
        UNION ALL SELECT 'unique_review_id', count(*) - count(DISTINCT review_id) FROM warehouse_reviews
        UNION ALL SELECT 'required_values', count(*) FROM warehouse_reviews
                  WHERE review_text ISNULL OR rating ISNULL OR review_date ISNULL OR source ISNULL
        UNION ALL SELECT 'label_lengths', count(*) FROM warehouse_reviews
                  WHERE length(sentiment_label) > 50 OR length(source) > 50
        UNION ALL SELECT 'known_bank_id', count(bank_id) FROM warehouse_reviews ANTI JOIN banks USING (bank_id))"""


def refresh_bank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged reviews in batches and return the per-bank totals, refreshed incrementally after each batch."""
    tables = Tables(spark, data_dir)
    warehouse = tables.warehouse_copy()
    totals = BankTotals(warehouse)
    totals.refresh()
    for batch in tables.deliveries("staged_reviews"):
        warehouse.load(batch)
        totals.refresh()
    return totals.read()


REFRESH_BANK_TOTALS_SQL = f"""
    WITH {_OUTCOMES}
    SELECT bank_name, count(*) AS review_count, sum(rating)::BIGINT AS rating_sum,
           {sql.rounded_mean("sum(rating)", "count(*)")} AS avg_rating
    FROM (SELECT bank_id, rating FROM warehouse_reviews UNION ALL SELECT bank_id, trunc(rating)::INT FROM inserted)
         JOIN banks USING (bank_id)
    GROUP BY bank_name"""


def backfill_warehouse_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill normalized sentiment, sentiment class and themes in a copy of the fact table, and return it."""
    tables = Tables(spark, data_dir)
    fact_table = _create_fact_table(tables.read("warehouse_reviews"))
    maintenance.backfill_analysis(fact_table, tables.rules)
    return fact_table.read()


BACKFILL_WAREHOUSE_ANALYSIS_SQL = f"""
    WITH classified AS ({sql.classified("warehouse_reviews")})
    SELECT review_id, bank_id, review_text, rating, review_date, sentiment_label, sentiment_score,
           normalized_sentiment::DECIMAL(5, 4) AS normalized_sentiment, final_sentiment, identified_theme, source
    FROM ({sql.tagged_sql("classified", "review_text")})"""


def retag_after_rule_change(
    spark: SparkSession,
    data_dir: str,
    remove_keywords: Sequence[str] = RETIRED_KEYWORDS,
    add: Mapping[str, Sequence[str]] = PROPOSED_THEMES,
) -> DataFrame:
    """Apply a rule change to a tagged copy of the fact table and return the theme labels that changed."""
    tables = Tables(spark, data_dir)
    fact_table = _create_fact_table(
        themes.tag(tables.texts("warehouse_reviews"), tables.rules, text="review_text")
    )
    return maintenance.retag(fact_table, tables.rules.changed(remove_keywords, add))


RETAG_AFTER_RULE_CHANGE_SQL = f"""
    WITH new_rules AS (
        SELECT theme_id, theme, [k FOR k IN keywords IF k != 'ui'] AS keywords FROM theme_rules
        UNION ALL
        SELECT coalesce(max(theme_id), 0) + 1, 'Fees & Charges', ['fee', 'charge'] FROM theme_rules)
    SELECT review_id, a.bank_id, a.identified_theme AS old_theme, b.identified_theme AS new_theme
    FROM ({sql.tagged_sql("warehouse_reviews", "review_text")}) a
         JOIN ({sql.tagged_sql("warehouse_reviews", "review_text", "new_rules")}) b USING (review_id)
    WHERE old_theme != new_theme"""


def archive_reviews_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the fact table by month, refresh the latest (still open) month and return the archive manifest."""
    facts_df = Tables(spark, data_dir).read("warehouse_reviews")
    archive = maintenance.MonthlyArchive(
        spark, new_scratch_path(spark, "archive"), schemas.BASE_FACTS
    )
    archive.write(facts_df)
    if latest_date := facts_df.agg(F.max("review_date")).first()[0]:
        archive.replace_month(facts_df, latest_date)
    return archive.manifest()


ARCHIVE_REVIEWS_BY_MONTH_SQL = """
    SELECT date_trunc('month', review_date)::DATE AS review_month, count(*) AS reviews,
           count(DISTINCT bank_id) AS bank_count, min(review_id) AS first_review_id,
           max(review_id) AS last_review_id, sum(rating)::BIGINT AS rating_sum,
           sum(length(review_text))::BIGINT AS text_length
    FROM warehouse_reviews GROUP BY review_month"""


def publish_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reviews to a relational database twice, to exercise idempotency, and read them back.

    ``spark.starsift.database.url`` selects the database. If it is unset, an embedded in-process database
    is used, which only works in local mode.
    """
    tables = Tables(spark, data_dir)
    database = _get_database(spark)
    for _ in range(2):
        publish.publish(
            database,
            tables.read("banks"),
            tables.read("warehouse_reviews"),
            strict=False,
        )
    return publish.published_reviews(database).select(
        "review_id",
        "bank_name",
        "review_text",
        "rating",
        "review_date",
        "sentiment_label",
        "sentiment_score",
        "source",
    )


PUBLISH_TO_DATABASE_SQL = """
    SELECT review_id, bank_name, review_text, rating, review_date, sentiment_label, sentiment_score, source
    FROM warehouse_reviews w LEFT JOIN banks USING (bank_id) WHERE w.bank_id ISNULL OR bank_name NOTNULL"""


def load_and_verify_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage three twice against a relational database and return the review count and mean rating per bank.

    The database is selected as in ``publish_to_database`` and seeded with the banks in the app registry.
    """
    tables = Tables(spark, data_dir)
    database = _get_database(spark)
    publish.create_tables(database)
    publish.add_banks(
        database,
        loading.build_bank_dimension(
            loading.validate_registry(tables.read("app_registry"))
        ),
    )
    quarantine_path = new_scratch_path(spark, "quarantine")
    for _ in range(2):
        load_result = publish.load_database(
            database, tables.read("staged_reviews"), tables.rules, quarantine_path
        )
    return load_result.verification


LOAD_AND_VERIFY_DATABASE_SQL = f"""
    WITH banks AS ({CREATE_WAREHOUSE_SQL}), warehouse_reviews AS (SELECT 0 AS review_id WHERE false), {_OUTCOMES}
    SELECT bank_id, bank AS bank_name, count(*) AS review_count,
           {sql.rounded_mean("sum(trunc(rating)::INT)", "count(*)")} AS avg_rating
    FROM inserted GROUP BY bank_id, bank"""


def _get_database(spark: SparkSession) -> Database:
    url = spark.conf.get(DATABASE_SETTING, None)
    return (
        Database(spark, url)
        if url
        else Database.embedded(spark, new_scratch_path(spark, "database"))
    )


def _read_load_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = Tables(spark, data_dir)
    return [
        tables.read(name) for name in ("staged_reviews", "banks", "warehouse_reviews")
    ]


def _create_fact_table(df: DataFrame) -> VersionedTable:
    fact_table = VersionedTable(
        df.sparkSession, new_scratch_path(df.sparkSession, "facts"), schemas.FACTS
    )
    fact_table.overwrite(df)
    return fact_table
