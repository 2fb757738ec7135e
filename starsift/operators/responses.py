"""Parsing of raw app store responses. Failed or corrupt responses are labelled without failing the batch."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    when,
)

from starsift import schemas
from starsift.functions.dates import parse_timestamp
from starsift.functions.expressions import evaluate_once, named_exprs
from starsift.operators.feed import STORE, Locale
from starsift.operators.relational import skew_safe_join

# Variants preserve the JSON type, so a type mismatch in one field is detected without invalidating the record.
RECORD_SCHEMA = "struct<content:variant,score:variant,at:string>"
OUTCOMES = ("failed", "corrupt", "empty", "filled")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def deduplicate_responses(responses: DataFrame, locale: Locale = Locale()) -> DataFrame:
    """Filter responses to ``locale`` and deduplicate by ``response_id``. Rows sharing an id are assumed identical."""
    return responses.filter(locale.matches()).dropDuplicates(["response_id"])


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and typed ``records``, which is null for failed or corrupt responses."""
    parsed = responses.withColumn(
        "records", when(isnull("failure"), _parse_records(col("body")))
    )
    return parsed.selectExpr(
        "*",
        """CASE WHEN failure IS NOT NULL THEN 'failed'
                WHEN records IS NULL THEN 'corrupt'
                WHEN size(records) = 0 THEN 'empty'
                ELSE 'filled' END AS outcome""",
    )


def extract_reviews(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Explode responses into raw reviews, one per record and matching registry entry."""
    responses = parsed.select("app_id", "response_id", "records")
    registered = skew_safe_join(
        responses,
        registry.select("app_id", "entry_id", "bank"),
        "app_id",
        spread_by="response_id",
    )
    records = registered.select("*", posexplode("records").alias("record_no", "record"))
    return records.selectExpr(
        "entry_id",
        "bank",
        "response_id",
        "record_no",
        "record.*",
        f"'{STORE}' AS source",
    )


def refused_responses(parsed: DataFrame) -> DataFrame:
    """Return failed and corrupt responses in full, with the outcome as the rejection ``reason``."""
    rejected = parsed.filter("outcome IN ('failed', 'corrupt')").withColumnRenamed(
        "outcome", "reason"
    )
    return rejected.select(*schemas.REJECTED_RESPONSES.names)


def summarize_fetch_outcomes(
    responses: DataFrame, registry: DataFrame, locale: Locale = Locale()
) -> DataFrame:
    """Return response counts by outcome, the record count and the last non-empty fetch time per registry entry."""
    # Deduplicate after parsing to avoid shuffling response bodies.
    summaries = (
        parse_responses(responses.filter(locale.matches()))
        .selectExpr(
            "response_id",
            "app_id",
            "fetched_at",
            "outcome",
            "array_size(records) AS records",
        )
        .distinct()
    )
    counts = {
        f"{outcome}_responses": f"count_if(outcome = '{outcome}')"
        for outcome in OUTCOMES
    }
    per_app = summaries.groupBy("app_id").agg(
        *named_exprs(
            **counts,
            records="sum(records)",
            last_filled_at="max(IF(outcome = 'filled', fetched_at, NULL))",
        )
    )
    entries = registry.join(per_app, "app_id", "left").fillna(0, [*counts, "records"])
    return entries.select("bank", "app_id", *counts, "records", "last_filled_at")


def _parse_records(body: Column) -> Column:
    """Parse ``body`` into typed records, or return null unless it is exactly one JSON array of objects."""
    # from_json ignores trailing content after the first value. To detect it, wrap the body in an
    # outer array and check that a sentinel element directly follows it.
    sentinel = uuid.uuid4().hex
    wrapped = concat(lit("["), body, lit(f',[{{"content":"{sentinel}"}}]]'))

    def validate_and_cast(arrays: Column) -> Column:
        records = get(arrays, 0)
        trailer = get(get(arrays, 1), 0)
        is_valid = (trailer["content"].try_cast("string") == sentinel) & forall(
            records, isnotnull
        )
        return when(is_valid, transform(records, _cast_record))

    return evaluate_once(
        from_json(wrapped, f"array<array<{RECORD_SCHEMA}>>", _STRICT_JSON_OPTIONS),
        validate_and_cast,
    )


def _cast_record(record: Column) -> Column:
    def cast_field(name: str, json_type: str, sql_type: str) -> Column:
        value = record[name]
        return when(schema_of_variant(value) == json_type, value.try_cast(sql_type))

    return struct(
        cast_field("content", "STRING", "string").alias("review_text"),
        cast_field("score", "BIGINT", "int").alias("rating"),
        parse_timestamp(record["at"]).alias("posted_at"),
    )
