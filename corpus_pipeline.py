"""Corpus preprocessing: language ID, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the
full output of the previous stage. All but the last preserve the columns of ``docs``, including extra ones.
Every stage handles nulls in any column, duplicate rows and texts of any length, and returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import decontamination, jaccard, language, secrets
from starsift.llm.piece_model import PieceModel
from starsift.llm.queries import encode_and_verify, read_table
from starsift.llm.tasks import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language, dropping texts that are null, have no letters or are ambiguous."""
    return language.filter_by_language_score(docs, language.LanguageModel.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped; those without secrets are unchanged."""
    return secrets.redact_secrets(docs, secrets.learn_dictionary(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the ids decode back to its text."""
    return encode_and_verify(docs, PieceModel.load())


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
