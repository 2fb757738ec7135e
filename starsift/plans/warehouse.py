"""Stage three: load a warehouse with a bank dimension and a review fact table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.errors import InputError, MissingInputError
from starsift.functions.themes import ThemeRules
from starsift.operators import loading, sentiment, themes
from starsift.plans.concurrency import run_concurrently
from starsift.sources.files import (
    BatchLog,
    literal_dataframe,
    empty_dataframe,
    read_or_empty,
    read_dataset,
    write_and_reload,
)
from starsift.sources.scratch import cached
from starsift.sources.stored_table import VersionedTable, partition_by_range

log = logging.getLogger(__name__)

IDS_PER_PARTITION = 2**22


class Warehouse:
    """The ``banks`` and ``reviews`` tables and per-load ``quarantine`` and ``load_counts`` logs under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.banks = VersionedTable(spark, f"{path}/banks", schemas.BANKS)
        self.reviews = VersionedTable(
            spark,
            f"{path}/reviews",
            schemas.FACTS,
            partition_by_range("review_id", IDS_PER_PARTITION),
        )

    @property
    def quarantine(self) -> BatchLog:
        return BatchLog(
            self.spark, self.derived_path("quarantine"), schemas.REJECTED_REVIEWS
        )

    @property
    def load_counts(self) -> BatchLog:
        return BatchLog(
            self.spark, self.derived_path("load_counts"), schemas.LOAD_COUNTS
        )

    def derived_path(self, name: str) -> str:
        """Return the path of a derived dataset. Replacing the warehouse starts a new, empty generation of these."""
        return f"{self.path}/generation-{self.banks.version}/{name}"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Warehouse:
        """Open an existing warehouse, raising ``MissingInputError`` if there is none."""
        warehouse = cls(spark, path)
        if not warehouse.reviews.version:
            raise MissingInputError(f"There is no warehouse at {path}")
        return warehouse

    def replace(self, banks: DataFrame, reviews: DataFrame | None = None) -> None:
        """Overwrite both tables. The fact table is emptied if ``reviews`` is omitted."""
        facts = (
            empty_dataframe(self.spark, schemas.FACTS) if reviews is None else reviews
        )
        run_concurrently(
            self.spark,
            lambda: self.reviews.overwrite(facts),
            lambda: self.banks.overwrite(banks),
        )

    def create(self, registry: DataFrame) -> DataFrame:
        """Reset the warehouse to the registry's banks. Save and return the rejected entries with their reasons."""
        entries = loading.validate_registry(registry)
        _, rejected = run_concurrently(
            self.spark,
            lambda: self.replace(loading.build_bank_dimension(entries)),
            lambda: write_and_reload(
                entries.filter("reason IS NOT NULL"), f"{self.path}/refused_entries"
            ),
        )
        return rejected

    def load(
        self,
        staged: DataFrame,
        rules: ThemeRules | None = None,
        name: str | None = None,
    ) -> dict[str, int]:
        """Append valid new staged rows, quarantine invalid ones, and return row counts by outcome.

        If ``rules`` is given, new rows are classified and tagged; otherwise they keep their existing analysis.

        The facts are committed last, atomically. Retrying a failed load under the same ``name`` therefore
        sees the same table state and rewrites identical quarantine and count records. Retrying a committed
        load is a no-op. By default, a load is named after the table version it creates.
        """
        banks = self.banks.read()
        if banks.isEmpty():
            raise InputError(
                f"The warehouse at {self.path} has no banks; create it first"
            )
        name = name or f"version-{self.reviews.version + 1}"
        if self.reviews.last_batch == name:
            return self.load_counts.read_batch(name).first().asDict()

        existing = self.reviews.read_beside(staged)
        with cached(loading.assign_load_outcomes(staged, banks, existing)) as outcomes:
            counts = outcomes.agg(*loading.outcome_counts()).first().asDict()
            run_concurrently(
                self.spark,
                lambda: self.quarantine.write(
                    loading.get_quarantined_rows(outcomes), name
                ),
                lambda: self.load_counts.write(
                    literal_dataframe(self.spark, [counts], schemas.LOAD_COUNTS), name
                ),
            )
            analyzed = (
                themes.tag(sentiment.classify(outcomes), rules) if rules else outcomes
            )
            self.reviews.append(loading.build_new_facts(analyzed), name)
        log.info("Load %s: %s", name, counts)
        return counts

    def verify(self) -> DataFrame:
        """Return the review count and mean rating for each bank."""
        return loading.verification(self.reviews.read(), self.banks.read())

    def last_verification(self) -> DataFrame:
        """Return the ``verify`` result saved by the latest load, or an empty DataFrame if there is none."""
        return read_or_empty(
            self.spark, self.derived_path("verification"), self.verify().schema
        )


@dataclass(frozen=True)
class LoadReport:
    """Staged row counts by outcome, and each bank's review count and mean rating after the load."""

    counts: dict[str, int]
    verification: DataFrame


def load_staged(
    warehouse: Warehouse, staged_path: str, rules: ThemeRules
) -> LoadReport:
    """Classify and tag staged reviews, load them and verify the result."""
    staged = read_dataset(warehouse.spark, staged_path, schemas.STAGED_REVIEWS)
    return _load_and_verify(warehouse, staged, rules)


def load_analyzed(warehouse: Warehouse, analyzed_path: str) -> LoadReport:
    """Load the output of stage two with its existing sentiment classes and themes, and verify the result."""
    analyzed = read_dataset(warehouse.spark, analyzed_path, schemas.ANALYZED_REVIEWS)
    return _load_and_verify(warehouse, loading.stage(analyzed))


def _load_and_verify(
    warehouse: Warehouse, staged: DataFrame, rules: ThemeRules | None = None
) -> LoadReport:
    counts = warehouse.load(staged, rules)
    return LoadReport(
        counts,
        write_and_reload(warehouse.verify(), warehouse.derived_path("verification")),
    )
