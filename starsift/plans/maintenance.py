"""Fact table maintenance: backfills, retagging after rule changes, and monthly archiving."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, last_day, lit, struct
from pyspark.sql.types import StructType

from starsift import schemas
from starsift.functions.dates import month_start
from starsift.functions.expressions import named_exprs
from starsift.functions.sentiment import NEUTRAL_THRESHOLD
from starsift.functions.themes import ThemeRules
from starsift.operators import loading, sentiment, themes
from starsift.operators.relational import filter_without_pushdown
from starsift.sources.files import (
    empty_dataframe,
    read_or_empty,
    write_and_reload,
    write_dataset,
)
from starsift.sources.sizes import repartition_small_scan
from starsift.sources.stored_table import FILE_COLUMN, VersionedTable


def backfill_analysis(
    facts: VersionedTable, rules: ThemeRules, threshold: float = NEUTRAL_THRESHOLD
) -> None:
    """Backfill missing signed sentiment, sentiment class and themes, rewriting only the affected files."""

    def fill_missing(df: DataFrame) -> DataFrame:
        existing = repartition_small_scan(df, "review_id").withColumn(
            "held", struct(*schemas.DERIVED_FACT_COLUMNS)
        )
        derived = themes.tag(
            sentiment.classify(existing, threshold), rules, text="review_text"
        )
        filled_cols = {
            name: coalesce(f"held.{name}", name)
            for name in schemas.DERIVED_FACT_COLUMNS
        }
        return loading.cast_to_fact_schema(derived.withColumns(filled_cols))

    facts.rewrite(
        facts.read_located().filter(
            "final_sentiment IS NULL OR identified_theme IS NULL"
        ),
        fill_missing,
    )


def retag(facts: VersionedTable, rules: ThemeRules) -> DataFrame:
    """Recompute the stored theme labels using ``rules`` and return the reviews whose label changed.

    Before the rewrite, the changes are saved permanently as ``retagged-<source version>`` in the table directory.
    """

    def relabel(df: DataFrame) -> DataFrame:
        return themes.tag(
            repartition_small_scan(df, "review_id"), rules, text="review_text"
        )

    comparison = relabel(
        facts.read_located().withColumn("old_theme", col("identified_theme"))
    ).selectExpr(
        "review_id",
        "bank_id",
        "old_theme",
        "identified_theme AS new_theme",
        FILE_COLUMN,
    )
    changes = filter_without_pushdown(comparison, expr("NOT old_theme <=> new_theme"))
    changes = write_and_reload(changes, f"{facts.path}/retagged-{facts.version}")
    facts.rewrite(changes, relabel)
    return changes.drop(FILE_COLUMN)


class MonthlyArchive:
    """A Parquet fact archive partitioned by month. Files are sorted by bank and rating for data skipping."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = schemas.FACTS
    ):
        self._spark = spark
        self._path = path
        self._schema = schema

    def write(self, facts: DataFrame) -> None:
        """Overwrite only the monthly partitions present in ``facts``."""
        with_month = facts.select(
            *self._schema.names, month_start("review_date").alias("review_month")
        )
        # Rebalancing coalesces a small month into one file and splits a large month across tasks.
        sorted_df = with_month.hint("rebalance", "review_month").sortWithinPartitions(
            "review_month", "bank_id", "rating"
        )
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._path, mode="overwrite", partitionBy="review_month")

    def replace_month(self, facts: DataFrame, day: datetime.date) -> None:
        """Overwrite the partition containing ``day`` with that month's rows in ``facts``, even if there are none."""
        first_day = day.replace(day=1)
        month_df = facts.filter(
            col("review_date").between(first_day, last_day(lit(first_day)))
        )
        if month_df.isEmpty():
            write_dataset(
                empty_dataframe(self._spark, self._schema),
                f"{self._path}/review_month={first_day}",
            )
        else:
            self.write(month_df)

    def read(
        self,
        start_date: datetime.date | None = None,
        end_date: datetime.date | None = None,
    ) -> DataFrame:
        """Read the facts in an inclusive date range, with ``review_month``. Other partitions are pruned."""
        facts = read_or_empty(
            self._spark,
            self._path,
            schemas.record(self._schema, review_month=schemas.DATE),
        )
        if start_date:
            facts = facts.filter(
                (col("review_month") >= start_date.replace(day=1))
                & (col("review_date") >= start_date)
            )
        if end_date:
            facts = facts.filter(
                (col("review_month") <= end_date) & (col("review_date") <= end_date)
            )
        return facts

    def manifest(self) -> DataFrame:
        """Return control totals for each monthly partition."""
        return (
            self.read()
            .groupBy("review_month")
            .agg(
                *named_exprs(
                    reviews="count(*)",
                    bank_count="count(DISTINCT bank_id)",
                    first_review_id="min(review_id)",
                    last_review_id="max(review_id)",
                    rating_sum="sum(rating)",
                    text_length="sum(length(review_text))",
                )
            )
        )
