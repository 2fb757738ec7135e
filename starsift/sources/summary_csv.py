"""Read and write the per-bank summary as CSV, with JSON-encoded theme distribution and keyword columns."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, map_entries

from starsift import schemas
from starsift.errors import MissingInputError
from starsift.sources.files import empty_dataframe, read_csv, write_dataset

log = logging.getLogger(__name__)

_CSV_SCHEMA = schemas.record(
    bank=schemas.STRING, theme_distribution=schemas.STRING, top_keywords=schemas.STRING
)
_JSON_CELL_OPTIONS = {"allowSingleQuotes": "true", "mode": "FAILFAST"}


def write_summary_csv(summary_df: DataFrame, path: str) -> None:
    """Overwrite the summary CSV, encoding themes as a label-to-percentage JSON object and keywords as a JSON array."""
    csv_df = summary_df.sortWithinPartitions("bank_order").selectExpr(
        "bank",
        "to_json(map_from_entries(theme_distribution)) AS theme_distribution",
        "to_json(top_keywords) AS top_keywords",
    )
    write_dataset(csv_df, path, "csv")


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the summary CSV into typed columns. Values are parsed as single- or double-quoted JSON, never evaluated.

    The summary is an optional input, so a missing file logs a warning and returns an empty DataFrame.
    """
    try:
        csv_df = read_csv(spark, path, _CSV_SCHEMA)
    except MissingInputError:
        log.warning("There is no themes summary at %s", path)
        csv_df = empty_dataframe(spark, _CSV_SCHEMA)
    theme_entries = map_entries(
        from_json("theme_distribution", "map<string,double>", _JSON_CELL_OPTIONS)
    )
    return csv_df.select(
        "bank",
        theme_entries.cast(schemas.THEMES_SUMMARY["theme_distribution"].dataType).alias(
            "theme_distribution"
        ),
        from_json("top_keywords", "array<string>", _JSON_CELL_OPTIONS).alias(
            "top_keywords"
        ),
    )
