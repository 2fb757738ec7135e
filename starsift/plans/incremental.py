"""Incrementally updated tables. Updates are idempotent, so a batch can be safely replayed or retried."""

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.functions.dates import to_utc_date
from starsift.operators import cleaning, feed, loading
from starsift.plans.concurrency import run_concurrently
from starsift.plans.warehouse import Warehouse
from starsift.sources.stored_table import (
    VersionedTable,
    partition_by_range,
    partition_by_week,
)


class CleanedReviews:
    """A table of cleaned reviews, keyed by content rather than by sequential id.

    Sequential ids restart with every collection run; content keys let multiple runs share a table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, schemas.KEYED_REVIEWS, partition_by_week("review_date")
        )

    def add(self, raw: DataFrame) -> None:
        """Append new reviews, scanning only the matching weekly partitions for duplicates."""
        existing = self._table.read_beside(
            raw.select(to_utc_date("posted_at").alias("review_date"))
        )
        self._table.append(cleaning.get_new_reviews(raw, existing))

    def read(self) -> DataFrame:
        return self._table.read()


class UnidentifiedRecords:
    """A quarantine table for feed records with no store review id, deduplicated across batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, schemas.REVIEW_FEED, partition_by_range("ingest_seq", 2**26)
        )

    def set_aside(self, records: DataFrame) -> None:
        missing_id_df = records.filter("store_review_id IS NULL")
        self._table.append(
            missing_id_df.join(
                self._table.read_beside(missing_id_df), "ingest_seq", "left_anti"
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()


class CurrentReviews:
    """The latest version of every store review, regardless of the order in which batches arrive."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._unidentified = UnidentifiedRecords(spark, f"{path}/unidentified")
        self._table = VersionedTable(spark, f"{path}/current", schemas.CURRENT_REVIEWS)

    def merge(self, records: DataFrame) -> None:
        """Upsert a batch of feed records, quarantining those with no store review id."""
        versions = feed.to_review_versions(
            records.filter("store_review_id IS NOT NULL")
        )
        run_concurrently(
            self._spark,
            lambda: self._table.merge(versions, ["store_review_id"], self._combine),
            lambda: self._unidentified.set_aside(records),
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def unidentified(self) -> DataFrame:
        """Return the quarantined feed records that have no store review id."""
        return self._unidentified.read()

    @staticmethod
    def _combine(existing: DataFrame, versions: DataFrame) -> DataFrame:
        # Fetches mostly return recent reviews, so range partitioning by ingestion order avoids rewriting old files.
        return feed.merge_versions(existing.unionByName(versions)).repartitionByRange(
            "ingest_seq"
        )


class BankTotals:
    """Each bank's review count and mean rating, maintained incrementally without a full fact table scan."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self._warehouse.spark,
            self._warehouse.derived_path("bank_totals"),
            schemas.BANK_TOTALS,
        )

    def refresh(self) -> None:
        """Add the totals of fact files added since the last refresh, and subtract those of removed files.

        The totals are committed with the fact table version they cover, so no load is double-counted.
        """
        facts = self._warehouse.reviews
        added, removed = map(
            loading.totals_by_bank_id,
            facts.changes_since(int(self._table.last_batch or 0)),
        )
        deltas = added.union(
            removed.selectExpr("bank_id", "-review_count", "-rating_sum")
        )
        self._table.merge(deltas, ["bank_id"], self._add, batch=str(facts.version))

    def read(self) -> DataFrame:
        """Return the stored totals with bank names and mean ratings."""
        return loading.join_bank_names(self._table.read(), self._warehouse.banks.read())

    @staticmethod
    def _add(existing: DataFrame, deltas: DataFrame) -> DataFrame:
        return loading.merge_partial_totals(existing.unionByName(deltas), "bank_id")
