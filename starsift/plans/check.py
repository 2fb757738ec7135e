"""The data-quality gate between cleaning and analysis."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.errors import MissingInputError
from starsift.operators.quality import MIN_REVIEWS, quality_checks
from starsift.sources.files import empty_dataframe, read_dataset

log = logging.getLogger(__name__)


def check_reviews(
    spark: SparkSession, cleaned_path: str, min_rows: int = MIN_REVIEWS
) -> DataFrame:
    """Run ``quality_checks`` on saved reviews. Missing input is treated as empty, so it fails the checks."""
    try:
        cleaned = read_dataset(spark, cleaned_path, schemas.CLEANED_REVIEWS)
    except MissingInputError as error:
        log.warning("%s; it is checked as an empty table", error)
        cleaned = empty_dataframe(spark, schemas.CLEANED_REVIEWS)
    return quality_checks(cleaned, min_rows)
