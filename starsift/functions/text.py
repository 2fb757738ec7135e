"""Normalization and tokenization of review text."""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from starsift.functions.expressions import (
    ColumnOrName,
    evaluate_once,
    column,
    nested_literal,
)

# Unicode whitespace and the separators U+001C to U+001F. Spark's trim() and \s match far fewer characters.
WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
# Unicode letters and numbers, plus the underscore. The leading a-z range is only a fast path.
WORD_CHARACTERS = r"a-z\p{L}\p{N}_"
# Prefixes of URLs, mentions and hashtags. A match extends to the next whitespace.
LINK_PREFIXES = ("http", "www", "@", "#")
# English contractions that are split into two tokens after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

_LINK_PATTERN = rf"(?:{'|'.join(LINK_PREFIXES)})[^{WHITESPACE_CHARS}]+"
_PUNCTUATION_PATTERN = rf"[^{WORD_CHARACTERS}{WHITESPACE_CHARS}]"
# Most characters cannot start either pattern, so excluding them with a lookahead speeds up matching.
_SAFE_CHARS = "".join(
    sorted(set(ascii_lowercase + " ") - {prefix[0] for prefix in LINK_PREFIXES})
)
_NOISE_PATTERN = rf"(?![{_SAFE_CHARS}])(?:{_LINK_PATTERN}|{_PUNCTUATION_PATTERN})"


def has_text(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    text = column(text)
    return text.isNotNull() & text.rlike(f"[^{WHITESPACE_CHARS}]")


def lowercase(text: ColumnOrName) -> Column:
    """Lowercase the text, treating null as an empty string."""
    return lower(coalesce(text, lit("")))


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase the text and remove non-alphanumeric characters, for loose name matching."""
    return regexp_replace(lowercase(text), r"[^\p{L}\p{N}]", "")


def strip_noise(lowercase_text: ColumnOrName) -> Column:
    """Remove URLs, mentions, hashtags and punctuation without inserting a space: ``a,b`` becomes ``ab``."""
    return regexp_replace(lowercase_text, _NOISE_PATTERN, "")


def words(text: ColumnOrName, shortest: int = 3) -> Column:
    """Return the lowercase words of at least ``shortest`` characters, in order, excluding links and punctuation."""
    contractions = nested_literal(CONTRACTIONS, "array<string>")

    def extract_words(clean_text: Column) -> Column:
        return regexp_extract_all(
            clean_text, lit(f"[{WORD_CHARACTERS}]{{{shortest:d},}}"), 0
        )

    def split_contractions(tokens: Column) -> Column:
        prefix_pattern = f"(?<![^ ])(?=(?:{'|'.join(CONTRACTIONS)})(?![^ ]))..."
        split_tokens = extract_words(
            regexp_replace(array_join(tokens, " "), prefix_pattern, "$0 ")
        )
        return when(arrays_overlap(tokens, contractions), split_tokens).otherwise(
            tokens
        )

    return evaluate_once(
        extract_words(strip_noise(lowercase(text))), split_contractions
    )


def sentences(text: ColumnOrName) -> Column:
    """Split the text into sentences on ``.``, ``!``, ``?`` and line breaks, even inside URLs."""
    return split(text, r"[.!?\r\n]+")


def extract_alpha_tokens(text: ColumnOrName) -> Column:
    """Extract all ``[a-z]+`` tokens from the lowercased text."""
    return regexp_extract_all(lowercase(text), lit("[a-z]+"), 0)


def extract_words_and_emoji(text: ColumnOrName) -> Column:
    """Extract all lowercased words and emoji as model features, since ``not`` or a thumbs-up carries sentiment."""
    return regexp_extract_all(
        lowercase(text), lit(rf"[{WORD_CHARACTERS}\p{{M}}]+|\p{{So}}"), 0
    )


def append_bigrams(tokens: ColumnOrName) -> Column:
    """Return the tokens followed by their space-separated bigrams."""

    def with_bigrams(unigrams: Column) -> Column:
        next_tokens = F.slice(unigrams, 2, size(unigrams))
        return concat(
            unigrams,
            transform(next_tokens, lambda word, i: concat(unigrams[i], lit(" "), word)),
        )

    return evaluate_once(tokens, with_bigrams)


def filter_keyword_tokens(tokens: ColumnOrName) -> Column:
    """Drop single-character tokens, which lemmatization can produce, before keyword extraction."""
    return F.filter(tokens, lambda token: length(token) > 1)
