"""Streaming jobs that update metrics incrementally as reviews arrive."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import ArrayType

from starsift import schemas
from starsift.functions.dates import to_utc_date
from starsift.functions.expressions import named_exprs
from starsift.functions.ratings import is_low_rating, mean_valid_rating
from starsift.functions.themes import is_speed_complaint
from starsift.operators import cleaning, feed, quality, sentiment, trends
from starsift.operators.feed import REVIEWS_PER_APP, Locale
from starsift.operators.ranking import top_per_group
from starsift.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    record,
)
from starsift.sources.scratch import materialize
from starsift.sources.stored_table import VersionedTable, partition_by_week
from starsift.streaming.job import StreamJob

DAILY_SENTIMENT_SCHEMA = record(
    bank=STRING,
    review_date=DATE,
    negative=BIGINT,
    neutral=BIGINT,
    positive=BIGINT,
    avg_rating=DOUBLE,
)
FEED_QUALITY_SCHEMA = record(
    fetch_date=DATE,
    records=BIGINT,
    missing_text=BIGINT,
    bad_rating=BIGINT,
    missing_time=BIGINT,
    late_records=BIGINT,
    unregistered=BIGINT,
)
EVENTS_SCHEMA = record(
    review_key=STRING, bank=STRING, posted_at=TIMESTAMP, review_date=DATE
)
ALERTS_SCHEMA = record(
    bank=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    complaints=BIGINT,
    is_alert=BOOLEAN,
)
BURSTS_SCHEMA = record(
    bank=STRING, first_at=TIMESTAMP, last_at=TIMESTAMP, reviews=BIGINT
)
RECENT_RATING_SCHEMA = record(
    app_id=STRING,
    reviews=INT,
    avg_rating=DOUBLE,
    oldest_at=TIMESTAMP,
    newest_at=TIMESTAMP,
    members=ArrayType(record(ingest_seq=BIGINT, score=INT, posted_at=TIMESTAMP)),
)


class DailySentiment(StreamJob):
    """Aggregate sentiment counts and mean rating per bank and day. Late reviews update their review date's row."""

    input_schema = schemas.SCORED_REVIEWS
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._days = VersionedTable(
            spark, f"{output_dir}/daily_sentiment", DAILY_SENTIMENT_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return sentiment.daily_sentiment(sentiment.classify(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.merge(batch_df, ["bank", "review_date"])

    def result(self) -> DataFrame:
        return self._days.read()


class FeedQuality(StreamJob):
    """Count incomplete, invalid, late and unregistered feed records per fetch date."""

    input_schema = schemas.REVIEW_FEED
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str, registry: DataFrame):
        super().__init__(spark, output_dir)
        self._registry = registry
        self._days = VersionedTable(
            spark, f"{output_dir}/feed_quality", FEED_QUALITY_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return quality.feed_quality_by_day(stream_df, self._registry)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.merge(batch_df, ["fetch_date"])

    def result(self) -> DataFrame:
        return self._days.read()


class RecentRating(StreamJob):
    """Track each app's mean rating over its latest ``size`` records, which are stored in the same row as state."""

    input_schema = schemas.REVIEW_FEED

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        size: int = REVIEWS_PER_APP,
        locale: Locale = Locale(),
    ):
        super().__init__(spark, output_dir)
        self._size, self._locale = size, locale
        self._apps = VersionedTable(
            spark, f"{output_dir}/newest_rating", RECENT_RATING_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(self._locale.matches()).select(
            "app_id", "ingest_seq", "score", "posted_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._apps.merge(batch_df, ["app_id"], self._slide, batch=str(batch_id))

    def result(self) -> DataFrame:
        return self._apps.read().drop("members")

    def _slide(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        candidates_df = existing_df.selectExpr("app_id", "inline(members)").unionByName(
            updates_df
        )
        latest_df = top_per_group(
            candidates_df, ["app_id"], feed.newest_first_order(), self._size, "place"
        )
        return latest_df.groupBy("app_id").agg(
            mean_valid_rating("score").alias("avg_rating"),
            *named_exprs(
                reviews="int(count(*))",
                oldest_at="min(posted_at)",
                newest_at="max(posted_at)",
                members="collect_list(struct(ingest_seq, score, posted_at))",
            ),
        )


class EventMonitor(StreamJob):
    """Base class for monitors that count matching timestamped raw reviews, deduplicated across batches."""

    input_schema = schemas.RAW_REVIEWS

    def __init__(
        self, spark: SparkSession, output_dir: str, metrics_table: VersionedTable
    ):
        super().__init__(spark, output_dir)
        self.figures = metrics_table
        self._events = VersionedTable(
            spark,
            f"{output_dir}/events",
            EVENTS_SCHEMA,
            partition_by_week("review_date"),
        )

    @abstractmethod
    def is_event(self) -> Column:
        """Return the predicate that selects the raw reviews to count."""

    @abstractmethod
    def add(self, events_df: DataFrame, batch_id: str) -> None:
        """Merge this batch's new events into the metrics table."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.filter(isnotnull("posted_at") & self.is_event())
        return events_df.select(
            cleaning.review_key().alias("review_key"),
            "bank",
            "posted_at",
            to_utc_date("posted_at").alias("review_date"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Events are committed last, so a retry either finds the same new events or skips the completed batch.
        if self._events.last_batch == str(batch_id):
            return
        new_events_df = materialize(
            batch_df.distinct().join(
                self._events.read_beside(batch_df), "review_key", "left_anti"
            ),
            "events",
        )
        self.add(new_events_df, str(batch_id))
        self._events.append(new_events_df, str(batch_id))

    def result(self) -> DataFrame:
        return self.figures.read()


class SpeedAlerts(EventMonitor):
    """Count speed complaints per bank in 24-hour windows sliding every six hours; alert at ``alert_threshold``."""

    def __init__(self, spark: SparkSession, output_dir: str, alert_threshold: int = 5):
        super().__init__(
            spark,
            output_dir,
            VersionedTable(spark, f"{output_dir}/speed_alerts", ALERTS_SCHEMA),
        )
        self._alert_at = alert_threshold

    def is_event(self) -> Column:
        return is_speed_complaint("review_text", "rating")

    def add(self, events_df: DataFrame, batch_id: str) -> None:
        def merge_counts(existing_df: DataFrame, counts_df: DataFrame) -> DataFrame:
            grouped = (
                existing_df.drop("is_alert")
                .unionByName(counts_df)
                .groupBy("bank", "window_start", "window_end")
            )
            return grouped.agg(
                *named_exprs(
                    complaints="sum(complaints)",
                    is_alert=f"sum(complaints) >= {self._alert_at:d}",
                )
            )

        self.figures.merge(
            trends.sliding_counts(events_df),
            ["bank", "window_start"],
            merge_counts,
            batch_id,
        )


class ComplaintBursts(EventMonitor):
    """Sessionize each bank's low ratings into bursts with no gap over ``gap_minutes``. Late reviews can merge bursts."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap_minutes: int = trends.BURST_GAP_MINUTES,
    ):
        super().__init__(
            spark,
            output_dir,
            VersionedTable(spark, f"{output_dir}/complaint_bursts", BURSTS_SCHEMA),
        )
        self._gap = gap_minutes

    def is_event(self) -> Column:
        return is_low_rating("rating")

    def add(self, events_df: DataFrame, batch_id: str) -> None:
        def merge_bursts(bursts_df: DataFrame, spans_df: DataFrame) -> DataFrame:
            return trends.extend_bursts(bursts_df, spans_df, self._gap)

        self.figures.merge(
            trends.activity_spans(events_df, self._gap),
            ["bank"],
            merge_bursts,
            batch_id,
        )
