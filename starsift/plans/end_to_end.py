"""A resumable pipeline of all four stages, from the raw feed to the warehouse and the report."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from starsift import schemas
from starsift.errors import InputError
from starsift.functions.sentiment import NEUTRAL_THRESHOLD
from starsift.functions.themes import ThemeRules, is_speed_complaint
from starsift.models.scorers import Scorer
from starsift.operators.feed import Locale
from starsift.operators.tokens import Tokenizer
from starsift.plans.analyze import ANALYZED_REVIEWS, analyze
from starsift.plans.check import check_reviews
from starsift.plans.collect import (
    CLEANED_REVIEWS,
    QUALITY_CHECKS,
    RAW_REVIEWS,
    collect_and_clean,
)
from starsift.plans.report import report
from starsift.plans.warehouse import Warehouse, load_analyzed
from starsift.sources.files import read_dataset, write_dataset
from starsift.sources.filesystem import CommitLog

log = logging.getLogger(__name__)

STAGES = ("collect", "analyze", "load", "report")


@dataclass(frozen=True)
class EndToEndPipeline:
    """Inputs and settings for a pipeline run. Each stage reads upstream output from ``output_dir``.

    If ``banks`` is not provided, the bank dimension is built from the registry.
    """

    spark: SparkSession
    feed_paths: str | Sequence[str]
    output_dir: str
    registry: DataFrame
    scorer: Scorer
    rules: ThemeRules
    tokenizer: Tokenizer
    banks: DataFrame | None = None
    locale: Locale = Locale()
    per_app: int | None = None
    threshold: float = NEUTRAL_THRESHOLD
    feed_format: str | None = None

    def run(self, stage: str | None = None) -> None:
        """Run all incomplete stages, or run only ``stage`` even if it has already completed.

        A stage is marked complete only after all its outputs are saved. Rerunning it invalidates that
        stage and all downstream stages, so partial or stale output is never read.
        """
        for name in [stage] if stage else STAGES[len(self.finished()) :]:
            upstream_stages = list(STAGES[: STAGES.index(name)])
            completed_stages = self.finished()
            if len(completed_stages) < len(upstream_stages):
                raise InputError(
                    f"Stage {name} needs stage {STAGES[len(completed_stages)]}, which has not finished"
                )
            if completed_stages != upstream_stages:
                self._record(upstream_stages)
            log.info("Running stage %s", name)
            {
                "collect": self._collect,
                "analyze": self._analyze,
                "load": self._load,
                "report": self._report,
            }[name]()
            self._record([*upstream_stages, name])

    def finished(self) -> list[str]:
        """Return the stages whose outputs are complete and up to date."""
        progress_log = self._progress()
        latest_version = progress_log.latest()
        return progress_log.read(latest_version) if latest_version else []

    def funnel(self) -> DataFrame:
        """Return each stage's output review count and the summary metrics for each registry entry."""
        raw = read_dataset(
            self.spark, self._path(RAW_REVIEWS), schemas.COLLECTED_REVIEWS
        )
        analyzed = read_dataset(
            self.spark, self._path(ANALYZED_REVIEWS), schemas.ANALYZED_REVIEWS
        )
        stage_metrics = [
            raw.groupBy("bank").agg(count("*").alias("collected")),
            analyzed.groupBy("bank").agg(
                count("*").alias("cleaned"),
                expr("count_if(final_sentiment = 'Negative') AS negative_reviews"),
                count_if(is_speed_complaint("review", "rating")).alias(
                    "slow_complaints"
                ),
            ),
            self.warehouse().verify().toDF("bank", "loaded", "avg_rating"),
        ]
        funnel_df = self.registry.select("bank")
        for metrics_df in stage_metrics:
            funnel_df = funnel_df.join(metrics_df, "bank", "left")
        count_cols = [
            "collected",
            "cleaned",
            "loaded",
            "negative_reviews",
            "slow_complaints",
        ]
        return funnel_df.fillna(0, count_cols).select(
            "bank", *count_cols[:3], "avg_rating", *count_cols[3:]
        )

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._path("warehouse"))

    def _collect(self) -> None:
        settings = self.locale, self.per_app, "parquet", self.feed_format
        collect_and_clean(
            self.spark, self.feed_paths, self.registry, self.output_dir, *settings
        )
        write_dataset(
            check_reviews(self.spark, self._path(CLEANED_REVIEWS)),
            self._path(QUALITY_CHECKS),
        )

    def _analyze(self) -> None:
        settings = self.scorer, self.rules, self.tokenizer, self.threshold
        analyze(
            self.spark,
            self._path(CLEANED_REVIEWS),
            self.output_dir,
            *settings,
            file_format="parquet",
        )

    def _load(self) -> None:
        warehouse = self.warehouse()
        if self.banks is None:
            warehouse.create(self.registry)
        else:
            warehouse.replace(self.banks)
        load_analyzed(warehouse, self._path(ANALYZED_REVIEWS))

    def _report(self) -> None:
        report(self.spark, self._path(ANALYZED_REVIEWS), self._path("report"))

    def _path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def _progress(self) -> CommitLog:
        return CommitLog(self.spark, self._path("_progress"))

    def _record(self, completed_stages: list[str]) -> None:
        progress_log = self._progress()
        progress_log.write(progress_log.latest() + 1, completed_stages)
