"""Clean and deduplicate raw reviews, and report on the dropped rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, struct, unhex, when

from starsift import schemas
from starsift.functions.dates import to_utc_date
from starsift.functions.expressions import ColumnOrName, named_exprs
from starsift.functions.text import has_text
from starsift.operators.feed import REVIEWS_PER_APP
from starsift.operators.ranking import add_row_numbers
from starsift.operators.relational import skew_safe_join
from starsift.sources.scratch import materialize

# Rows that match on these columns (null-safe) are duplicates. Timestamps are compared at full precision.
DEDUP_KEY_COLUMNS = ("posted_at", "bank", "rating", "review_text")


def review_key() -> Column:
    """Return a deterministic SHA-256 hash of a raw review's deduplication key."""
    # The length of `bank` marks where the text begins; a null text omits the last separator.
    numeric_fields = (
        f"coalesce(string({expr}), '')"
        for expr in ("unix_micros(posted_at)", "rating", "length(bank)")
    )
    return F.expr(
        f"sha2(concat_ws('|', {', '.join(numeric_fields)}, bank, review_text), 256)"
    )


def deduplicate_reviews(
    raw: DataFrame, arrival: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Keep the first row of each review, ordered by the ``arrival`` columns, with its row count in ``copies``."""
    first_row = F.min(struct(*arrival, "source")).alias("first")
    reviews = raw.groupBy(*DEDUP_KEY_COLUMNS).agg(first_row, count("*").alias("copies"))
    return reviews.select(*DEDUP_KEY_COLUMNS, "first.*", "copies")


def get_clean_reviews(
    raw: DataFrame, arrival: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Drop null or blank texts, deduplicate, and add the UTC ``review_date``. Texts are not trimmed."""
    return deduplicate_reviews(raw.filter(has_text("review_text")), arrival).withColumn(
        "review_date", to_utc_date("posted_at")
    )


def clean(
    raw: DataFrame,
    arrival: Sequence[str] = ("ingest_seq",),
    order: Sequence[ColumnOrName] = ("ingest_seq", "bank"),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return cleaned reviews with consecutive ids in ``order``, plus any ``arrival`` columns listed in ``keep``.

    Rows with missing or invalid ratings or dates are retained.
    """
    numbered = add_row_numbers(
        get_clean_reviews(raw, arrival).drop("copies"), order, "review_id"
    )
    return numbered.withColumnRenamed("review_text", "review").select(
        *schemas.CLEANED_REVIEWS.names, *keep
    )


def get_new_reviews(raw: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the cleaned reviews whose content hash, ``review_key``, is not already in ``existing``."""
    keyed = get_clean_reviews(raw).withColumn("review_key", review_key())
    new_reviews = keyed.join(existing.select("review_key"), "review_key", "left_anti")
    return new_reviews.withColumnRenamed("review_text", "review").select(
        *schemas.KEYED_REVIEWS.names
    )


def cleaning_kpis(
    raw: DataFrame, registry: DataFrame, reviews_per_app: int = REVIEWS_PER_APP
) -> DataFrame:
    """Return one row with the raw, target and clean counts, the dropped counts by reason, and two loss rates.

    ``loss_rate`` is the fraction of all raw rows that are dropped. ``blank_rate`` is the fraction of blank
    texts among the rows that remain after removing duplicates and null texts.
    """
    counts = deduplicate_reviews(raw, arrival=()).agg(
        *named_exprs(
            raw_count="coalesce(sum(copies), 0)",
            reviews="count(*)",
            texts="count(review_text)",
        ),
        count_if(has_text("review_text")).alias("clean_count"),
    )
    return counts.selectExpr(
        "raw_count",
        f"bigint({registry.count() * reviews_per_app:d}) AS target_count",
        "raw_count - reviews AS duplicate_count",
        "reviews - texts AS null_count",
        "texts - clean_count AS blank_count",
        "clean_count",
        "1 - clean_count / greatest(raw_count, 1) AS loss_rate",
        "1 - clean_count / greatest(texts, 1) AS blank_rate",
    )


def get_dropped_reviews(raw: DataFrame) -> DataFrame:
    """Return every raw row that cleaning drops, with the ``reason`` and, for a duplicate, its first occurrence."""
    text_error = when(isnull("review_text"), "null_text").when(
        ~has_text("review_text"), "blank_text"
    )
    digest = unhex(review_key()).alias("digest")
    hashed_rows = materialize(
        raw.select("ingest_seq", "bank", digest, text_error.alias("fault")), "digests"
    )
    key_counts = hashed_rows.groupBy("digest").agg(
        *named_exprs(first_seq="min(ingest_seq)", copies="count(*)")
    )
    duplicate_keys = key_counts.filter("copies > 1").drop("copies")
    with_reasons = skew_safe_join(
        hashed_rows, duplicate_keys, "digest", spread_by="ingest_seq", how="left"
    ).selectExpr(
        "ingest_seq",
        "bank",
        "IF(first_seq < ingest_seq, 'duplicate', fault) AS reason",
        "nullif(first_seq, ingest_seq) AS first_seq",
    )
    return with_reasons.filter("reason IS NOT NULL")
