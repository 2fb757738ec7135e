"""Build a vocabulary of frequent words that is small enough to broadcast but covers nearly all of the corpus."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, length, log2

from starsift.llm.tasks import (
    ddl_to_arrow_schema,
    to_record_batch,
    blocks,
    stored,
    text,
)

MAX_VOCABULARY_SIZE = 2**19
MAX_VOCABULARY_WORD_BYTES = 32


def word_counts(docs: DataFrame, tokenize: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Return a materialized table of each distinct ``word`` (binary) and its occurrence count ``n``."""
    schema_ddl = "word binary, n long"
    schema = ddl_to_arrow_schema(schema_ddl)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield to_record_batch(
                tokenize(block["text"]).value_counts().flatten(), schema
            )

    return stored(
        docs.select(text())
        .mapInArrow(count_words, schema_ddl)
        .groupBy("word")
        .agg(F.sum("n").alias("n")),
        "words",
    )


def most_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words of at most 32 bytes. Ties at the cutoff are broken arbitrarily.

    The cutoff comes from a histogram of the counts, so no single task has to merge every partition's top words.
    """
    short_words = counts.filter(length("word") <= MAX_VOCABULARY_WORD_BYTES)
    freq_bucket = floor(16 * log2("n"))
    for cutoff, num_words in sorted(
        short_words.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        if num_words > limit:
            return short_words.filter(freq_bucket > cutoff).union(
                short_words.filter(freq_bucket == cutoff)
                .sample(limit / num_words, 0)
                .limit(limit)
            )
        limit -= num_words
    return short_words
