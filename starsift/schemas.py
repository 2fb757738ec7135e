"""Explicit schemas for every dataset that the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
STORED_SCORE_TYPE = DecimalType(5, 4)


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the keyword ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Configuration and dimensions
APP_REGISTRY = record(entry_id=BIGINT, bank=STRING, app_id=STRING)
BANKS = record(bank_id=BIGINT, bank_name=STRING, app_name=STRING)
THEME_RULES = record(theme_id=BIGINT, theme=STRING, keywords=ArrayType(STRING))
STOP_WORDS = record(word=STRING)
WORD_LEMMAS = record(word=STRING, lemma=STRING)
SENTIMENT_LEXICON = record(word=STRING, polarity=INT)

# Collection
FETCH_RESPONSES = record(
    response_id=BIGINT,
    app_id=STRING,
    lang=STRING,
    country=STRING,
    fetched_at=TIMESTAMP,
    failure=STRING,
    body=STRING,
)
INGESTED_REVIEWS = record(
    entry_id=BIGINT,
    bank=STRING,
    response_id=BIGINT,
    record_no=INT,
    review_text=STRING,
    rating=INT,
    posted_at=TIMESTAMP,
    source=STRING,
)
REJECTED_RESPONSES = record(FETCH_RESPONSES, reason=STRING)
REVIEW_FEED = record(
    ingest_seq=BIGINT,
    store_review_id=STRING,
    app_id=STRING,
    lang=STRING,
    country=STRING,
    content=STRING,
    score=INT,
    posted_at=TIMESTAMP,
    app_version=STRING,
    fetched_at=TIMESTAMP,
)
CURRENT_REVIEWS = record(
    store_review_id=STRING,
    ingest_seq=BIGINT,
    app_id=STRING,
    content=STRING,
    score=INT,
    posted_at=TIMESTAMP,
    first_fetched_at=TIMESTAMP,
    last_fetched_at=TIMESTAMP,
)

# Cleaning
RAW_REVIEWS = record(
    ingest_seq=BIGINT,
    review_text=STRING,
    rating=INT,
    posted_at=TIMESTAMP,
    source=STRING,
    bank=STRING,
)
COLLECTED_REVIEWS = record(RAW_REVIEWS, entry_id=BIGINT)
CLEANED_REVIEWS = record(
    review_id=BIGINT,
    review=STRING,
    rating=INT,
    review_date=DATE,
    source=STRING,
    bank=STRING,
)
KEYED_REVIEWS = record(
    review_key=STRING,
    ingest_seq=BIGINT,
    review=STRING,
    rating=INT,
    posted_at=TIMESTAMP,
    review_date=DATE,
    source=STRING,
    bank=STRING,
)

# Analysis
SENTIMENT_PREDICTION = record(sentiment_label=STRING, sentiment_score=DOUBLE)
SENTIMENT_SCORES = record(record(review_id=BIGINT), SENTIMENT_PREDICTION)
SCORED_REVIEWS = record(CLEANED_REVIEWS, SENTIMENT_PREDICTION)
ANALYZED_REVIEWS = record(
    SCORED_REVIEWS,
    normalized_sentiment=DOUBLE,
    final_sentiment=STRING,
    identified_theme=STRING,
)
TAGGED_REVIEWS = record(ANALYZED_REVIEWS, themes=ArrayType(STRING))
THEMES_SUMMARY = record(
    bank=STRING,
    bank_order=INT,
    theme_distribution=ArrayType(record(identified_theme=STRING, share_pct=DOUBLE)),
    top_keywords=ArrayType(STRING),
)
VOCABULARY = record(
    term=STRING, term_rank=INT, occurrences=BIGINT, review_count=BIGINT, idf=DOUBLE
)

# Warehouse
STAGED_REVIEWS = record(
    arrival_seq=BIGINT,
    review_id=BIGINT,
    review=STRING,
    rating=DOUBLE,
    review_date=STRING,
    source=STRING,
    bank=STRING,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
)
FACTS = record(
    review_id=BIGINT,
    bank_id=BIGINT,
    review_text=STRING,
    rating=INT,
    review_date=DATE,
    sentiment_label=STRING,
    sentiment_score=STORED_SCORE_TYPE,
    normalized_sentiment=STORED_SCORE_TYPE,
    final_sentiment=STRING,
    identified_theme=STRING,
    source=STRING,
)
DERIVED_FACT_COLUMNS = ("normalized_sentiment", "final_sentiment", "identified_theme")
BASE_FACTS = StructType(
    [field for field in FACTS if field.name not in DERIVED_FACT_COLUMNS]
)
REJECTED_REVIEWS = record(STAGED_REVIEWS, outcome=STRING, reasons=STRING)
LOAD_COUNTS = record(
    staged=BIGINT,
    inserted=BIGINT,
    conflicting=BIGINT,
    rejected=BIGINT,
    unknown_bank=BIGINT,
)
BANK_TOTALS = record(bank_id=BIGINT, review_count=BIGINT, rating_sum=BIGINT)
