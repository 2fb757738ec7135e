"""Stage four: build the tables for the report's four charts and its complaint counts."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from starsift import schemas
from starsift.errors import MissingColumnsError
from starsift.functions.themes import ThemeRules, parse_theme_label
from starsift.operators import boxplot, insights, sentiment, themes
from starsift.operators.outline import outline
from starsift.plans.concurrency import run_concurrently
from starsift.sources.files import (
    empty_dataframe,
    read_dataset,
    write_and_reload,
    write_dataset,
)
from starsift.sources.summary_csv import read_summary_csv

log = logging.getLogger(__name__)

FIGURES_SCHEMA = schemas.record(
    figure=schemas.STRING,
    bank=schemas.STRING,
    item=schemas.STRING,
    amount=schemas.DOUBLE,
)
# Table builders keyed by output directory. The order must match the parameters of insights.combine_report_figures.
REPORT_TABLES = {
    "rating_distribution": insights.rating_distribution,
    "sentiment_shares": sentiment.sentiment_shares,
    "sentiment_by_rating": boxplot.box_stats,
    "pain_points": insights.pain_points,
    "speed_complaints": insights.speed_complaints,
}


def read_analyzed(
    spark: SparkSession, path: str, rules: ThemeRules | None = None
) -> DataFrame:
    """Read the output of stage two or, if ``rules`` is given, read scored reviews and classify and tag them."""
    if rules is not None:
        return themes.tag(
            sentiment.classify(read_dataset(spark, path, schemas.SCORED_REVIEWS)), rules
        )
    parsed_themes = parse_theme_label("identified_theme")
    try:
        return read_dataset(spark, path, schemas.TAGGED_REVIEWS).withColumn(
            "themes", coalesce("themes", parsed_themes)
        )
    except MissingColumnsError:
        return read_dataset(spark, path, schemas.ANALYZED_REVIEWS).withColumn(
            "themes", parsed_themes
        )


def report(
    spark: SparkSession,
    reviews_path: str,
    output_dir: str,
    rules: ThemeRules | None = None,
    summary_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the report tables and return all their metrics as one long-format DataFrame.

    ``rules`` is passed to ``read_analyzed``. Nothing is written for empty input. If ``summary_path``
    is given, the summary CSV is added as an appendix.
    """
    analyzed = read_analyzed(spark, reviews_path, rules)
    if analyzed.isEmpty():
        log.warning("There are no reviews in %s, so no report is written", reviews_path)
        return empty_dataframe(spark, FIGURES_SCHEMA)

    def save_table(name: str) -> DataFrame:
        return write_and_reload(
            REPORT_TABLES[name](analyzed), f"{output_dir}/{name}", file_format
        )

    tables = run_concurrently(
        spark, *(partial(save_table, name) for name in REPORT_TABLES)
    )
    if summary_path:
        appendix = themes.explode_summary(read_summary_csv(spark, summary_path))
        write_dataset(appendix, f"{output_dir}/themes_and_keywords", file_format)
    return insights.combine_report_figures(*tables)


def write_outline(analyzed: DataFrame, rules: ThemeRules, path: str) -> DataFrame:
    """Write the report outline as a single Markdown file under ``path`` and return its numbered lines."""
    lines = outline(
        insights.speed_complaints(analyzed), insights.get_top_themes(analyzed, rules)
    )
    write_dataset(
        lines.coalesce(1).sortWithinPartitions("line_no").select("line"), path, "text"
    )
    return lines
