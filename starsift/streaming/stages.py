"""Streaming jobs for the ingestion, cleaning, analysis and warehouse load stages."""

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.functions.dates import to_utc_date
from starsift.functions.text import has_text
from starsift.functions.themes import ThemeRules, is_speed_complaint
from starsift.models.scorers import Scorer
from starsift.operators import feed, responses
from starsift.operators.feed import Locale
from starsift.plans.analyze import enrich
from starsift.plans.incremental import CleanedReviews
from starsift.plans.warehouse import Warehouse
from starsift.sources.files import BatchLog
from starsift.sources.scratch import cached
from starsift.sources.stored_table import VersionedTable, partition_by_range
from starsift.streaming.job import StreamJob

ANALYZED_RECORDS_SCHEMA = schemas.record(
    bank=schemas.STRING,
    ingest_seq=schemas.BIGINT,
    review=schemas.STRING,
    rating=schemas.INT,
    review_date=schemas.DATE,
    normalized_sentiment=schemas.DOUBLE,
    final_sentiment=schemas.STRING,
    identified_theme=schemas.STRING,
    slow_complaint=schemas.BOOLEAN,
)


class ResponseIngestion(StreamJob):
    """Deduplicate app store responses, parse them into raw reviews and quarantine invalid responses."""

    input_schema = schemas.FETCH_RESPONSES

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        registry: DataFrame,
        locale: Locale = Locale(),
    ):
        super().__init__(spark, output_dir)
        self._registry, self._locale = registry, locale
        self.reviews = BatchLog(
            spark, f"{output_dir}/raw_reviews", schemas.INGESTED_REVIEWS
        )
        self.quarantine = BatchLog(
            spark, f"{output_dir}/refused_responses", schemas.REJECTED_RESPONSES
        )
        id_schema = schemas.record(response_id=schemas.BIGINT)
        self._seen = VersionedTable(
            spark,
            f"{output_dir}/seen_responses",
            id_schema,
            partition_by_range("response_id", 2**22),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Response IDs are committed last, so a batch is either complete or retried against the same seen IDs.
        if self._seen.last_batch == str(batch_id):
            return
        seen_ids_df = self._seen.read_beside(batch_df)
        new_df = responses.deduplicate_responses(batch_df, self._locale).join(
            seen_ids_df, "response_id", "left_anti"
        )
        with cached(responses.parse_responses(new_df)) as parsed_df:
            self.reviews.write(
                responses.extract_reviews(parsed_df, self._registry), batch_id
            )
            self.quarantine.write(responses.refused_responses(parsed_df), batch_id)
            self._seen.append(parsed_df, str(batch_id))

    def result(self) -> DataFrame:
        return self.reviews.rows().drop("entry_id")


class ReviewCleaning(StreamJob):
    """Append raw reviews that have text, dropping duplicates no matter how late they arrive."""

    input_schema = schemas.RAW_REVIEWS

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._cleaned = CleanedReviews(spark, f"{output_dir}/cleaned_reviews")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._cleaned.add(batch_df)

    def result(self) -> DataFrame:
        return self._cleaned.read().select(
            "review", "bank", "rating", "posted_at", "review_date", "source"
        )


class FeedAnalysis(StreamJob):
    """Add sentiment and themes to feed records of registered apps. Also write speed complaints to a separate table."""

    input_schema = schemas.REVIEW_FEED

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        registry: DataFrame,
        scorer: Scorer,
        rules: ThemeRules,
        locale: Locale = Locale(),
    ):
        super().__init__(spark, output_dir)
        self._registry = registry
        self._scorer = scorer
        self._rules = rules
        self._locale = locale
        self.analyzed = BatchLog(
            spark, f"{output_dir}/analyzed_records", ANALYZED_RECORDS_SCHEMA
        )
        self.complaints = BatchLog(
            spark, f"{output_dir}/speed_complaints", ANALYZED_RECORDS_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(self._locale.matches() & has_text("content"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_df = feed.collect_reviews(
            batch_df, self._registry, self._locale, per_app=None
        )
        enriched_df = enrich(
            raw_df.withColumnRenamed("review_text", "review"), self._scorer, self._rules
        ).withColumns(
            {
                "review_date": to_utc_date("posted_at"),
                "slow_complaint": is_speed_complaint("review", "rating"),
            }
        )
        self.analyzed.write(enriched_df, batch_id)
        self.complaints.write(
            self.analyzed.read_batch(batch_id).filter("slow_complaint"), batch_id
        )

    def result(self) -> DataFrame:
        return self.analyzed.rows().drop("review")


class WarehouseLoading(StreamJob):
    """Load each micro-batch of staged reviews into the warehouse under the load name ``<name>-<batch id>``."""

    input_schema = schemas.STAGED_REVIEWS

    def __init__(self, warehouse: Warehouse, rules: ThemeRules, name: str = "stream"):
        super().__init__(warehouse.spark, warehouse.derived_path(f"streams/{name}"))
        self._warehouse = warehouse
        self._rules = rules
        self._name = name

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._warehouse.load(batch_df, self._rules, name=f"{self._name}-{batch_id}")

    def result(self) -> DataFrame:
        return self._warehouse.reviews.read()
