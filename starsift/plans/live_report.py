"""Incrementally maintained report counts. Only new or changed review text is analyzed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starsift.functions.expressions import named_exprs
from starsift.functions.text import has_text
from starsift.functions.themes import ThemeRules, is_speed_complaint
from starsift.models.scorers import Scorer
from starsift.operators.feed import Locale, get_latest_versions
from starsift.operators.relational import skew_safe_join
from starsift.plans.analyze import enrich
from starsift.plans.concurrency import run_concurrently
from starsift.plans.incremental import UnidentifiedRecords
from starsift.schemas import BIGINT, INT, STRING, TIMESTAMP, record
from starsift.sources.scratch import materialize, short_lived_tables
from starsift.sources.sizes import repartition_small_scan
from starsift.sources.stored_table import VersionedTable

ANALYSIS_SCHEMA = record(final_sentiment=STRING, identified_theme=STRING)
VERSIONS_SCHEMA = record(
    ANALYSIS_SCHEMA,
    store_review_id=STRING,
    posted_at=TIMESTAMP,
    ingest_seq=BIGINT,
    app_id=STRING,
    review=STRING,
    rating=INT,
)
COUNTS_SCHEMA = record(
    ANALYSIS_SCHEMA, app_id=STRING, rating=INT, reviews=BIGINT, slow_complaints=BIGINT
)


class LiveReport:
    """The latest version and analysis of each store review, plus counts aggregated over those versions.

    Batches may arrive out of order or more than once. Counts are stored per app and joined to the
    registry's bank names at read time, so registry changes require no recomputation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        registry: DataFrame,
        scorer: Scorer,
        rules: ThemeRules,
        locale: Locale = Locale(),
    ):
        self._spark = spark
        self._registry = registry
        self._scorer = scorer
        self._rules = rules
        self._locale = locale
        self.unidentified = UnidentifiedRecords(spark, f"{path}/unidentified")
        self.versions = VersionedTable(spark, f"{path}/versions", VERSIONS_SCHEMA)
        self._counts = VersionedTable(spark, f"{path}/counts", COUNTS_SCHEMA)

    def refresh(self, batch_df: DataFrame) -> None:
        """Ingest a batch of feed records. If interrupted, the previous counts remain until a rerun completes."""
        records = batch_df.filter(self._locale.matches())
        with short_lived_tables():
            run_concurrently(
                self._spark,
                lambda: self._store_newer(records),
                lambda: self.unidentified.set_aside(records),
            )
        # The counts are committed with the source table version they cover, so each change is applied exactly once.
        added, removed = self.versions.changes_since(int(self._counts.last_batch or 0))
        deltas = _aggregate_counts(
            _count_deltas(added, 1).union(_count_deltas(removed, -1)), "app_id"
        )
        self._counts.merge(
            deltas,
            ["app_id"],
            lambda old, new: _aggregate_counts(old.unionByName(new), "app_id"),
            str(self.versions.version),
        )

    def counts(self) -> DataFrame:
        """Return ``reviews`` and ``slow_complaints`` counts by bank, rating, sentiment class and theme label."""
        banks = self._registry.select("app_id", "bank").distinct()
        return _aggregate_counts(
            skew_safe_join(
                self._counts.read(), banks, "app_id", spread_by="identified_theme"
            ),
            "bank",
        )

    def _store_newer(self, records: DataFrame) -> None:
        latest = get_latest_versions(records, ["app_id", "content", "score"])
        latest = latest.withColumnsRenamed({"content": "review", "score": "rating"})
        existing = self.versions.read().selectExpr(
            "store_review_id", "struct(*) AS held"
        )
        newer = latest.join(existing, "store_review_id", "left").filter(
            "held IS NULL OR struct(posted_at, ingest_seq) > struct(held.posted_at, held.ingest_seq)"
        )
        text_changed = has_text("review") & ~col("review").eqNullSafe(
            col("held.review")
        )
        prior_analysis = (
            when(has_text("review"), col("held")[name]).alias(name)
            for name in ANALYSIS_SCHEMA.names
        )
        newer = materialize(
            newer.select(
                *latest.columns, *prior_analysis, text_changed.alias("changed")
            ),
            "versions",
        )
        if newer.isEmpty():
            return
        analyzed = enrich(
            repartition_small_scan(newer.filter("changed"), "store_review_id"),
            self._scorer,
            self._rules,
        )
        updates = analyzed.select(*VERSIONS_SCHEMA.names).union(
            newer.filter("NOT changed").select(*VERSIONS_SCHEMA.names)
        )
        self.versions.merge(updates, ["store_review_id"])


def _count_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Return each version's count deltas, multiplied by ``sign``. Blank reviews have no analysis and are skipped."""
    complaint_flag = is_speed_complaint("review", "rating").cast("long")
    delta_cols = {
        "reviews": lit(sign).cast("long"),
        "slow_complaints": sign * complaint_flag,
    }
    return versions.filter("final_sentiment IS NOT NULL").withColumns(delta_cols)


def _aggregate_counts(counts: DataFrame, group_col: str) -> DataFrame:
    sums = named_exprs(reviews="sum(reviews)", slow_complaints="sum(slow_complaints)")
    return (
        counts.groupBy(group_col, "rating", *ANALYSIS_SCHEMA.names)
        .agg(*sums)
        .filter("reviews != 0 OR slow_complaints != 0")
    )
