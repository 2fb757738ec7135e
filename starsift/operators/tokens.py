"""Tokenization, stop word removal and lemmatization of review text for keyword ranking."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from starsift.functions.expressions import nested_literal
from starsift.functions.text import words
from starsift.operators.word_lists import MAX_INLINE_BYTES, WordList

# Words too common in banking app reviews to be informative. Add the short names of your own banks.
DOMAIN_STOP_WORDS = "bank app mobile banking it use get can one would like good".split()


def default_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's English stop words and the banking stop words as a DataFrame."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english") + DOMAIN_STOP_WORDS
    return spark.tvf.explode(nested_literal(stop_words, "array<string>")).toDF("word")


class Tokenizer:
    """Splits reviews into words, removes stop words and lemmatizes the remaining tokens.

    Lemmatization runs after stop word removal, so ``banks`` is kept as ``bank``.
    """

    def __init__(
        self,
        stop_words: DataFrame,
        lemmas: DataFrame | None = None,
        inline_bytes: int = MAX_INLINE_BYTES,
    ):
        self.stop_words = WordList(stop_words, inline_bytes=inline_bytes)
        self._lemmas = (
            None if lemmas is None else WordList(lemmas, "lemma", inline_bytes)
        )

    def tokenize(self, reviews: DataFrame, text_col: str = "review") -> DataFrame:
        """Add ``tokens`` (in text order, never null) and ``processed_review`` (the tokens joined by spaces)."""
        tokenized = self.lemmatize(
            self.stop_words.remove(
                reviews.withColumn("tokens", words(text_col)), "tokens"
            )
        )
        return tokenized.withColumn("processed_review", array_join("tokens", " "))

    def lemmatize(self, df: DataFrame) -> DataFrame:
        """Replace the words in ``tokens`` with their lemmas."""
        return (
            self._lemmas.replace(df, "tokens", default=lambda word: word)
            if self._lemmas
            else df
        )
