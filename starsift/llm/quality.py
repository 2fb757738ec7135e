"""Quality filtering with threshold rules learned from labelled documents.

Statistics, training and prediction use only built-in Spark functions. Statistics are computed per row,
so texts are never shuffled. Words are runs of characters other than ASCII whitespace. A null or empty
text has no words, all its statistics are 0, and it fails the base rules. Texts are never truncated,
and duplicate rows get the same result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from starsift.functions.expressions import evaluate_once, named_exprs
from starsift.llm.decision_list import DecisionList, learn_decision_list
from starsift.llm.tasks import text, expand_struct

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features used to learn the rules, in addition to the word count.
RATIO_EXPRESSIONS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "upper_case_share": "n_upper_case / greatest(word_chars, 1)",
    "letter_share": "n_letters / greatest(word_chars, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}
FEATURES = (*RATIO_EXPRESSIONS, "n_words")

_REPEAT_NGRAM_SIZE = 3


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, line and character class counts, plus the ratios in ``RATIO_EXPRESSIONS``.

    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any trigram that occurs more than once in the text.
    """
    content = coalesce(text(), lit(""))
    lines = F.filter(split(content, "\n"), lambda line: line.rlike(WORD))

    def count_chars(char_class: str) -> Column:
        return length(content) - length(regexp_replace(content, f"{char_class}+", ""))

    def compute_counts(parsed: Column) -> Column:
        counts = {
            "n_words": size(parsed["words"]),
            "word_chars": length(array_join(parsed["words"], "")),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(parsed["lines"])
            - size(array_distinct(parsed["lines"])),
            "n_repeat_words": _count_repeated_words(parsed["words"]),
            "n_distinct_words": size(array_distinct(parsed["words"])),
            "n_lines": size(parsed["lines"]),
            "n_upper_case": count_chars(r"\p{Lu}"),
            "n_letters": count_chars(r"\p{L}"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    parsed = struct(
        regexp_extract_all(content, lit(WORD), 0).alias("words"), lines.alias("lines")
    )
    return expand_struct(
        expand_struct(docs, evaluate_once(parsed, compute_counts)),
        struct(*named_exprs(**RATIO_EXPRESSIONS)),
    )


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn a decision list from all documents whose ``doc_id`` has a ``quality`` label of 1 (good) or 0 (bad).

    A document with conflicting labels counts as bad. Without labels, the list is empty and accepts every document.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.min(col("quality").cast("int")) > 0).alias("good")
    )
    return learn_decision_list(
        statistics.select("doc_id", *FEATURES).join(doc_labels, "doc_id"),
        FEATURES,
        "good",
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), ``kept`` and the learned ``rule`` that matched, if any."""
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    result = struct(
        base_failed.alias("base_failed"),
        (~base_failed & rules.verdict()).alias("kept"),
        rules.reason().alias("rule"),
    )
    return expand_struct(statistics, result)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Integers are cheap to sort, so n-grams are matched by hash first and only the candidates are compared by text.
    """

    def pack_hash_and_position(word: Column, position: Column) -> Column:
        next_words = (
            words[position + offset] for offset in range(1, _REPEAT_NGRAM_SIZE)
        )
        return shiftleft(F.hash(word, *next_words).cast("long"), 32) + position

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            array_join(F.slice(words, position + 1, _REPEAT_NGRAM_SIZE), " ").alias(
                "words"
            ),
            position.alias("place"),
        )

    start_words = F.slice(
        words, 1, greatest(size(words) - _REPEAT_NGRAM_SIZE + 1, lit(0))
    )
    candidates = _filter_duplicate_keys(
        transform(start_words, pack_hash_and_position),
        lambda packed: shiftright(packed, 32),
    )
    repeated_ngrams = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    covered_positions = transform(
        repeated_ngrams,
        lambda ngram: sequence(ngram["place"], ngram["place"] + _REPEAT_NGRAM_SIZE - 1),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the array elements whose key occurs more than once. The key must be a prefix of their sort order."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: key(value).isin(
                *(key(get(sorted_values, i + offset)) for offset in (-1, 1))
            ),
        )

    return evaluate_once(sort_array(values), filter_adjacent_duplicates)
