"""Propose keywords for the theme rules using distributional similarity and edit distance.

Each word is represented by a vector of its positive pointwise mutual information (PPMI) with its context words
(Levy, Goldberg and Dagan, 2015). Contexts include their relative position, so two words are similar if they are
interchangeable, not if they merely co-occur. Unlike word2vec, this needs only counts and joins, is
deterministic, and never holds the vocabulary in a single process.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, regexp_replace

from starsift.functions.expressions import named_exprs
from starsift.functions.text import lowercase, words
from starsift.functions.themes import ThemeRules
from starsift.operators.ranking import top_per_group
from starsift.operators.relational import skew_safe_join
from starsift.operators.themes import filter_untagged
from starsift.operators.tokens import Tokenizer
from starsift.sources.scratch import materialize, with_size_stats

# Smoothing exponent that reduces PMI's bias towards rare context words.
CONTEXT_SMOOTHING = 0.75

# A word at least this many times rarer than a keyword can be proposed as a misspelling, but not as a synonym.
RARITY_FACTOR = 10
MIN_SYNONYM_SIMILARITY = 0.45
# For keywords this short, almost any typo is another real word, so a misspelling must also share a context.
SHORT_WORD_LENGTH = 3

# True if `word` is at edit distance 1 from `meant`, or differs from it by two transposed letters.
_IS_TYPO_SQL = """
    CASE levenshtein(word, meant, 2) WHEN 1 THEN true
    WHEN 2 THEN sort_array(split(word, '')) = sort_array(split(meant, '')) END"""


def context_counts(tokenized: DataFrame, window_size: int = 2) -> DataFrame:
    """Count each ``word`` in each ``context``, such as ``-1 my``. The empty context holds the word's total count."""
    offsets = range(-window_size, window_size + 1)
    contexts_sql = ", ".join(
        f"'{offset} ' || get(tokens, i + {offset})" if offset else "''"
        for offset in offsets
    )
    pairs = tokenized.selectExpr(
        "tokens", "posexplode(concat(tokens)) AS (i, word)"
    ).selectExpr("word", f"explode(array({contexts_sql})) AS context")
    return materialize(
        pairs.dropna().groupBy("word", "context").agg(count("*").alias("n")), "contexts"
    )


def word_vectors(counts: DataFrame) -> DataFrame:
    """Return sparse, L2-normalised PPMI vectors as rows of ``word``, ``context`` and ``weight``."""
    entries = counts.filter("context != ''")
    context_totals = entries.groupBy("context").agg(
        F.pow(F.sum("n"), CONTEXT_SMOOTHING).alias("pull")
    )
    context_totals = materialize(context_totals, "context-totals")
    smoothed_total = context_totals.agg(F.sum("pull")).first()[0] or 1.0
    word_totals = materialize(
        entries.groupBy("word").agg(F.sum("n").alias("total")), "word-totals"
    )
    entries = skew_safe_join(
        skew_safe_join(entries, word_totals, "word", spread_by="context"),
        context_totals,
        "context",
        spread_by="word",
    )
    entries = entries.selectExpr(
        "word", "context", f"ln(n / total / pull * {smoothed_total!r}D) AS weight"
    ).filter("weight > 0")
    entries = materialize(entries, "word-vectors")
    norms = materialize(
        entries.groupBy("word").agg(*named_exprs(length="sqrt(sum(weight * weight))")),
        "lengths",
    )
    return skew_safe_join(entries, norms, "word", spread_by="context").selectExpr(
        "word", "context", "weight / length AS weight"
    )


def propose_keywords(
    reviews: DataFrame,
    rules: ThemeRules,
    tokenizer: Tokenizer,
    max_per_keyword: int = 10,
) -> DataFrame:
    """Return the most likely misspellings and synonyms of each keyword, among terms that no rule matches yet.

    Keywords of any length are supported. A phrase gets a single vector, and a typo may be in any of its words.
    Each term is proposed once, for its most similar keyword. Misspellings are ranked by frequency and synonyms
    by cosine similarity, which is 0 when there is no shared context.
    """

    def tokenize(df: DataFrame, text_col: str) -> DataFrame:
        return tokenizer.lemmatize(
            df.withColumn(
                "tokens", words(_join_keyword_phrases(text_col, rules), shortest=1)
            )
        )

    counts = context_counts(tokenize(reviews, "review"))
    occurrences = counts.filter("context = ''").selectExpr("word", "n AS occurrences")
    keywords = rules.as_table(reviews.sparkSession).selectExpr(
        "theme", "explode(keywords) AS keyword"
    )
    seeds = tokenize(keywords, "keyword").selectExpr(
        "theme", "keyword", "array_join(tokens, '_') AS seed"
    )
    seeds = materialize(
        seeds.join(occurrences.toDF("seed", "seed_occurrences"), "seed"), "seeds"
    )
    similarities = materialize(
        _cosine_similarities(word_vectors(counts), seeds), "similarities"
    )

    typos = (
        _find_typos(counts, seeds)
        .join(similarities, ["seed", "word"], "left")
        .fillna(0.0, ["similarity"])
    )
    typos = typos.filter(f"length(keyword) > {SHORT_WORD_LENGTH} OR similarity > 0")
    synonyms = (
        similarities.filter(
            (col("similarity") >= MIN_SYNONYM_SIMILARITY)
            & col("word").rlike(r"^\p{L}{2,}$")
        )
        .join(seeds, "seed")
        .join(occurrences, "word")
        .filter(f"occurrences * {RARITY_FACTOR} > seed_occurrences")
        .selectExpr("*", "'synonym' AS kind", "word AS proposal")
    )
    candidates = synonyms.unionByName(typos.select(*synonyms.columns)).withColumn(
        "tokens", array("proposal")
    )
    candidates = filter_untagged(
        tokenizer.stop_words.remove(candidates, "tokens").filter("size(tokens) > 0"),
        rules,
        "proposal",
    )
    best_matches = candidates.groupBy("proposal").agg(
        *named_exprs(best="max(struct(similarity, kind, theme, keyword, occurrences))")
    )
    proposals = best_matches.select(
        "best.theme",
        "best.keyword",
        "best.kind",
        "proposal",
        "best.similarity",
        "best.occurrences",
    )
    order_by = [
        expr("IF(kind = 'synonym', similarity, occurrences)").desc(),
        "proposal",
    ]
    return top_per_group(
        proposals,
        ["theme", "keyword", "kind"],
        order_by,
        max_per_keyword,
        "proposal_rank",
    )


def _join_keyword_phrases(text_col: str, rules: ThemeRules) -> Column:
    """Lowercase the text and replace the spaces inside multi-word keywords with underscores."""
    patterns = [
        f"(?<={re.escape(keyword[: space.end()])})(?={re.escape(keyword[space.end() :])})"
        for theme_keywords in rules.keywords.values()
        for keyword in theme_keywords
        for space in re.finditer(r"(?<=\w) (?=\w)", keyword)
    ]
    return (
        regexp_replace(lowercase(text_col), f" (?:{'|'.join(patterns)})", "_")
        if patterns
        else lowercase(text_col)
    )


def _cosine_similarities(vectors: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the cosine similarity of each ``seed`` to every ``word`` that shares a context with it."""
    seed_vectors = with_size_stats(
        vectors.toDF("seed", "context", "pull").join(seeds, "seed", "left_semi"),
        "seed-vectors",
    )
    shared_contexts = skew_safe_join(vectors, seed_vectors, "context", spread_by="word")
    return shared_contexts.groupBy("seed", "word").agg(
        *named_exprs(similarity="round(sum(weight * pull), 6)")
    )


def _find_typos(counts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find rare words one typo away from a word of a keyword. For phrases, the adjacent word must also match.

    Uses symmetric delete: such words are equal after deleting at most one letter from each, allowing an equi-join.
    """

    def explode_deletions(col_name: str) -> str:
        deletions_sql = f"transform(sequence(1, length({col_name}) + 1), at -> overlay({col_name}, '', at, 1))"
        return f"explode(array_distinct({deletions_sql})) AS shortened"

    seed_words = seeds.selectExpr("*", "split(seed, '_') AS parts").selectExpr(
        "*", "posexplode(parts) AS (i, meant)"
    )
    context_sql = (
        "coalesce('-1 ' || get(parts, i - 1), '1 ' || get(parts, i + 1), '') AS context"
    )
    seed_words = materialize(
        seed_words.selectExpr("*", context_sql, explode_deletions("meant")),
        "seed-words",
    )
    corpus_words = counts.join(seed_words, "context", "left_semi").selectExpr(
        "*", explode_deletions("word")
    )
    candidates = skew_safe_join(
        corpus_words, seed_words, ["context", "shortened"], spread_by="word"
    )
    return candidates.filter(
        f"n * {RARITY_FACTOR} <= seed_occurrences AND {_IS_TYPO_SQL}"
    ).selectExpr(
        "*",
        "n AS occurrences",
        "'misspelling' AS kind",
        "array_join(transform(parts, (part, j) -> IF(j = i, word, part)), ' ') AS proposal",
    )
