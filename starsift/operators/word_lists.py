"""Filtering and mapping arrays of words with a lookup table of any size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    posexplode,
    transform,
)

from starsift.functions.expressions import dictionary
from starsift.operators.relational import skew_safe_join
from starsift.sources.scratch import materialize

MAX_INLINE_BYTES = 16 * 2**20
# Lists with at most this many words are collected directly, without a separate size query.
_SHORT_LIST_MAX_WORDS = 10_000


class WordList:
    """A lookup table with a ``word`` column and an optional value column, e.g. stop words, lemmas or polarities.

    A table of up to ``inline_bytes`` (by default enough for a full dictionary) is inlined in the plan as a
    literal, which avoids a shuffle, and is exposed as ``entries``. A larger table is joined to the exploded
    arrays, which are then reassembled.
    """

    def __init__(
        self,
        table: DataFrame,
        value: str | None = None,
        inline_bytes: int = MAX_INLINE_BYTES,
    ):
        self._table = table.selectExpr("word", f"{value or 'true'} AS value")
        with_sizes = self._table.withColumn(
            "size", expr("octet_length(word || to_json(array(value))) + 2")
        )
        head = with_sizes.take(_SHORT_LIST_MAX_WORDS + 1)
        is_short = len(head) <= _SHORT_LIST_MAX_WORDS
        total_bytes = (
            sum(row.size for row in head)
            if is_short
            else with_sizes.agg(F.sum("size")).first()[0]
        )
        self.entries = self._find = None
        if total_bytes <= inline_bytes:
            rows = (
                [row.asDict(recursive=True) for row in head]
                if is_short
                else self._table.toArrow().to_pylist()
            )
            self.entries = {row["word"]: row["value"] for row in rows}
            self._find = dictionary(
                self.entries, self._table.schema["value"].dataType.simpleString()
            )

    def keep(self, df: DataFrame, array_col: str) -> DataFrame:
        """Keep only the listed words in ``array_col``, preserving order and duplicates."""
        return self._filter(df, array_col, isnotnull)

    def remove(self, df: DataFrame, array_col: str) -> DataFrame:
        """Remove the listed words from ``array_col``."""
        return self._filter(df, array_col, isnull)

    def replace(
        self, df: DataFrame, array_col: str, default: Callable[[Column], Column]
    ) -> DataFrame:
        """Replace each word in ``array_col`` with its lookup value, falling back to ``default(word)``."""
        if self._find:
            return df.withColumn(
                array_col,
                transform(array_col, lambda w: coalesce(self._find(w), default(w))),
            )
        values = transform(
            array_col, lambda pair: coalesce(pair["value"], default(pair["word"]))
        )
        return self._with_values(df, array_col).withColumn(array_col, values)

    def _filter(
        self, df: DataFrame, array_col: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        if self._find:
            return df.withColumn(
                array_col, F.filter(array_col, lambda word: predicate(self._find(word)))
            )
        filtered_words = F.filter(array_col, lambda pair: predicate(pair["value"]))[
            "word"
        ]
        return self._with_values(df, array_col).withColumn(array_col, filtered_words)

    def _with_values(self, df: DataFrame, array_col: str) -> DataFrame:
        """Join to the lookup table to convert each word in ``array_col`` to ``struct<_at, word, value>``."""
        with_ids = materialize(
            df.withColumn("_row", monotonically_increasing_id()), "word-arrays"
        )
        words = with_ids.select("_row", posexplode(array_col).alias("_at", "word"))
        joined = skew_safe_join(
            words,
            self._table.dropDuplicates(["word"]),
            "word",
            spread_by="_row",
            how="left",
        )
        arrays = joined.groupBy("_row").agg(
            expr("sort_array(collect_list(struct(_at, word, value))) AS _pairs")
        )
        reassembled = with_ids.join(arrays, "_row", "left").withColumn(
            array_col, expr("coalesce(_pairs, array())")
        )
        return reassembled.drop("_row", "_pairs")
