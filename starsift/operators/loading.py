"""Warehouse load logic: constraint validation, key assignment and reconciliation totals.

Parquet does not enforce constraints, so each one is an explicit check that records why a row was rejected.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starsift import schemas
from starsift.functions.dates import parse_date
from starsift.functions.expressions import named_exprs
from starsift.functions.ratings import rounded_mean
from starsift.functions.text import normalize_name
from starsift.operators.ranking import add_row_numbers
from starsift.operators.relational import skew_safe_join

# Maximum string lengths in the dimension and fact tables, in code points.
MAX_BANK_NAME_LENGTH = 100
MAX_APP_NAME_LENGTH = 255
MAX_LABEL_LENGTH = 50

# SQL predicates that match staged values that are invalid for the fact table, in reporting order.
REJECTION_RULES = {
    "review_id": "review_id IS NULL",
    "review": "review IS NULL",
    "rating": "rating IS NULL OR NOT (rating > -2147483649D AND rating < 2147483648D)",
    "review_date": "review_day IS NULL",
    "sentiment_label": f"length(sentiment_label) > {MAX_LABEL_LENGTH}",
    "sentiment_score": "NOT isnan(sentiment_score) AND abs(sentiment_score) >= 9.99995D",
    "source": f"source IS NULL OR length(source) > {MAX_LABEL_LENGTH}",
}


def validate_registry(registry: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for overlong names and duplicate apps or banks, accepting the first valid entry."""
    length_check = f"""CASE WHEN length(bank) > {MAX_BANK_NAME_LENGTH} THEN 'bank_name_too_long'
                        WHEN length(app_id) > {MAX_APP_NAME_LENGTH} THEN 'app_name_too_long' END"""
    entries = registry.withColumn("reason", expr(length_check))
    for key, reason in (
        ("app_id", "app_listed_before"),
        ("bank", "bank_listed_before"),
    ):
        first_id = f"min(IF(reason IS NULL, entry_id, NULL)) OVER (PARTITION BY {key})"
        entries = entries.withColumn(
            "reason",
            expr(f"coalesce(reason, IF(entry_id > {first_id}, '{reason}', NULL))"),
        )
    return entries


def build_bank_dimension(validated_registry: DataFrame) -> DataFrame:
    """Build the bank dimension from accepted entries, assigning ``bank_id`` from 1 in registry order."""
    accepted = add_row_numbers(
        validated_registry.filter("reason IS NULL"), ["entry_id"], "bank_id", start=1
    )
    return accepted.selectExpr("bank_id", "bank AS bank_name", "app_id AS app_name")


def stage(analyzed: DataFrame) -> DataFrame:
    """Convert analyzed reviews to the loosely typed staging schema, using ``review_id`` as the arrival order."""
    return analyzed.withColumns(
        {
            "arrival_seq": col("review_id"),
            "rating": col("rating").cast("double"),
            "review_date": col("review_date").cast("string"),
        }
    )


def validate_staged_rows(staged: DataFrame, banks: DataFrame) -> DataFrame:
    """Add ``bank_id``, the parsed ``review_day``, the invalid column names as ``reasons``, and a ``loadable`` flag."""
    reason_exprs = ", ".join(
        f"IF({predicate}, '{name}', NULL)"
        for name, predicate in REJECTION_RULES.items()
    )
    return (
        skew_safe_join(
            staged,
            _build_bank_id_lookup(banks),
            "bank",
            spread_by="arrival_seq",
            how="left",
        )
        .withColumn("review_day", parse_date("review_date"))
        .selectExpr(
            "*",
            f"IF(bank_id IS NULL, NULL, nullif(concat_ws(',', {reason_exprs}), '')) AS reasons",
        )
        .selectExpr("*", "bank_id IS NOT NULL AND reasons IS NULL AS loadable")
    )


def assign_load_outcomes(
    staged: DataFrame, banks: DataFrame, existing: DataFrame
) -> DataFrame:
    """Validate each staged row and add its ``outcome``: unknown_bank, rejected, conflict or inserted.

    Existing rows are never overwritten. If loadable staged rows share a new id, only the first to arrive is inserted.
    """
    validated = validate_staged_rows(staged, banks)
    first_arrivals = (
        validated.filter("loadable")
        .groupBy("review_id")
        .agg(F.min("arrival_seq").alias("arrival_seq"))
    )
    inserts = first_arrivals.join(
        existing.select("review_id"), "review_id", "left_anti"
    )
    # Join back on the unique arrival_seq so that a heavily duplicated review_id does not cause skew.
    flagged = validated.join(
        inserts.selectExpr("arrival_seq", "true AS wins"), "arrival_seq", "left"
    )
    outcome = """CASE WHEN bank_id IS NULL THEN 'unknown_bank'
                      WHEN NOT loadable THEN 'rejected'
                      WHEN wins THEN 'inserted'
                      ELSE 'conflict' END"""
    return flagged.withColumn("outcome", expr(outcome)).drop("wins", "loadable")


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count staged rows in total and per outcome."""
    return named_exprs(
        staged="count(*)",
        inserted="count_if(outcome = 'inserted')",
        conflicting="count_if(outcome = 'conflict')",
        rejected="count_if(outcome = 'rejected')",
        unknown_bank="count_if(outcome = 'unknown_bank')",
    )


def get_quarantined_rows(outcomes: DataFrame) -> DataFrame:
    """Return rejected and unknown-bank rows with their original staged values, outcome and reasons."""
    return outcomes.filter("outcome IN ('rejected', 'unknown_bank')").select(
        *schemas.REJECTED_REVIEWS.names
    )


def build_new_facts(outcomes: DataFrame) -> DataFrame:
    """Cast inserted rows to the fact schema, truncating ratings toward zero and rounding scores to four decimals."""
    inserted = outcomes.filter("outcome = 'inserted'").drop("review_date")
    return cast_to_fact_schema(
        inserted.withColumnsRenamed(
            {"review": "review_text", "review_day": "review_date"}
        )
    )


def cast_to_fact_schema(df: DataFrame) -> DataFrame:
    """Select and cast the fact table's columns. Missing columns and NaN values become null."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({field.name if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS {field.name}"
            for field in schemas.FACTS
        )
    )


def load_audit(staged: DataFrame, banks: DataFrame, existing: DataFrame) -> DataFrame:
    """Count rows by outcome, and stored rows before and after the load, for each staged or known bank name."""
    load_counts = (
        assign_load_outcomes(staged, banks, existing)
        .groupBy("bank")
        .agg(*outcome_counts())
    )
    existing_counts = existing.groupBy("bank_id").agg(count("*").alias("stored_before"))
    known_banks = _build_bank_id_lookup(banks).join(existing_counts, "bank_id", "left")
    count_cols = [*schemas.LOAD_COUNTS.names, "stored_before"]
    audit = load_counts.join(known_banks, "bank", "full").fillna(0, count_cols)
    return audit.selectExpr(
        "bank", "bank_id", *count_cols, "stored_before + inserted AS stored_after"
    )


def find_id_collisions(
    staged: DataFrame, banks: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return loadable rows whose id belongs to a different existing review, listing the columns that differ."""
    lookup = existing.selectExpr(
        "review_id", "struct(bank_id, review_text, rating, review_date) AS stored"
    )
    joined = skew_safe_join(
        validate_staged_rows(staged, banks).filter("loadable"),
        lookup,
        "review_id",
        spread_by="arrival_seq",
    )
    compared = joined.selectExpr(
        "arrival_seq",
        "review_id",
        """concat_ws(',', IF(bank_id <=> stored.bank_id, NULL, 'bank'),
                          IF(review <=> stored.review_text, NULL, 'review'),
                          IF(try_cast(rating AS INT) <=> stored.rating, NULL, 'rating'),
                          IF(review_day <=> stored.review_date, NULL, 'review_date')) AS differences""",
        "review AS staged_review",
        "stored.review_text AS stored_review",
    )
    return compared.filter("differences != ''")


def find_unknown_banks(staged: DataFrame, banks: DataFrame) -> DataFrame:
    """Return staged bank names missing from the dimension, with their row counts and a suggested match.

    Matching ignores case, whitespace and punctuation. A bank is suggested only if it is the only match.
    """
    name_counts = staged.groupBy("bank").agg(count("*").alias("staged"))
    unknown = name_counts.join(banks, col("bank") == col("bank_name"), "left_anti")
    matches = banks.groupBy(normalize_name("bank_name").alias("spelling")).agg(
        *named_exprs(
            suggested_bank_id="IF(count(*) = 1, min(bank_id), NULL)",
            suggested_bank_name="IF(count(*) = 1, min(bank_name), NULL)",
        )
    )
    return (
        unknown.withColumn("spelling", normalize_name("bank"))
        .join(matches, "spelling", "left")
        .drop("spelling")
    )


def count_constraint_violations(facts: DataFrame, banks: DataFrame) -> DataFrame:
    """Return one row per fact or dimension table constraint, with the number of rows that violate it."""
    bank_checks = banks.select(
        *named_exprs(
            unique_bank_id="count(*) - count(DISTINCT bank_id)",
            unique_bank_name="count(*) - count(DISTINCT bank_name)",
            unique_app_name="count(*) - count(DISTINCT app_name)",
            name_lengths=f"count_if(length(bank_name) > {MAX_BANK_NAME_LENGTH} OR length(app_name) > {MAX_APP_NAME_LENGTH})",
        )
    )
    fact_checks = facts.select(
        *named_exprs(
            unique_review_id="count(*) - count(DISTINCT review_id)",
            required_values="count(*) - count(review_text, rating, review_date, source)",
            label_lengths=f"count_if(length(sentiment_label) > {MAX_LABEL_LENGTH} OR length(source) > {MAX_LABEL_LENGTH})",
        )
    )
    orphans = totals_by_bank_id(facts).join(banks, "bank_id", "left_anti")
    fk_check = orphans.select(
        *named_exprs(known_bank_id="coalesce(sum(review_count), 0)")
    )
    checks = (
        df.unpivot([], None, "constraint_name", "violations")
        for df in (bank_checks, fact_checks, fk_check)
    )
    return reduce(DataFrame.union, checks).selectExpr("*", "violations = 0 AS passed")


def totals_by_bank_id(facts: DataFrame) -> DataFrame:
    """Compute the review count and rating sum per bank id, including out-of-range ratings."""
    with_bank_id = facts.filter("bank_id IS NOT NULL")
    return with_bank_id.groupBy("bank_id").agg(
        *named_exprs(review_count="count(*)", rating_sum="sum(rating)")
    )


def merge_partial_totals(partial_totals: DataFrame, key: str) -> DataFrame:
    """Sum partial totals per ``key``, dropping banks whose net review count is zero."""
    sums = named_exprs(review_count="sum(review_count)", rating_sum="sum(rating_sum)")
    return partial_totals.groupBy(key).agg(*sums).filter("review_count != 0")


def join_bank_names(totals: DataFrame, banks: DataFrame) -> DataFrame:
    """Aggregate the totals of known banks by name and add the mean rating, rounded to two decimals."""
    by_name = merge_partial_totals(totals.join(banks, "bank_id"), "bank_name")
    return by_name.withColumn("avg_rating", rounded_mean("rating_sum", "review_count"))


def verification(facts: DataFrame, banks: DataFrame) -> DataFrame:
    """Return the review count and mean rating for each bank that has reviews."""
    return join_bank_names(totals_by_bank_id(facts), banks).drop("rating_sum")


def _build_bank_id_lookup(banks: DataFrame) -> DataFrame:
    """Map each bank name to one id so that duplicate names in the dimension cannot cause join fan-out."""
    return banks.groupBy("bank_name").agg(F.min("bank_id")).toDF("bank", "bank_id")
