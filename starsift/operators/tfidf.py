"""Term counts and TF-IDF weights. Terms are unigrams and bigrams of tokens with at least two characters.

Terms are counted and weighted within each review's row, so the document-term matrix is never
shuffled. Only per-term totals are shuffled, after a map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    unwrap_udt,
)

from starsift.errors import InputError
from starsift.functions.expressions import (
    ColumnOrName,
    column,
    nested_literal,
    named_exprs,
    run_length_sql,
)
from starsift.functions.text import filter_keyword_tokens, append_bigrams
from starsift.operators.ranking import add_row_numbers
from starsift.operators.relational import skew_safe_join
from starsift.sources.scratch import materialize

VOCABULARY_SIZE = 1000
# A ``Vocabulary`` is sent to every task, so larger vocabularies stay in a DataFrame and are joined instead.
MAX_VOCABULARY_SIZE = 200_000
# Sentinel term added to every review, so that terms and reviews can be counted in a single pass.
ANY_TERM = ""


def materialize_tokens(tokenized: DataFrame, *keep: str) -> DataFrame:
    """Materialize ``tokens`` and the ``keep`` columns, so that fitting and weighting tokenize each text only once."""
    return materialize(tokenized.select(*keep, "tokens"), "tokens")


def explode_terms(tokenized: DataFrame) -> DataFrame:
    """Return one row per ``term`` occurrence."""
    return (
        tokenized.select(filter_keyword_tokens("tokens").alias("tokens"))
        .selectExpr("tokens", "posexplode_outer(tokens) AS (i, token)")
        .selectExpr(
            "explode(array(token, concat(token, ' ', get(tokens, i + 1)))) AS term"
        )
        .filter("term IS NOT NULL")
    )


def term_counts(
    tokenized: DataFrame, keep: Sequence[str] = (), with_any_term: bool = False
) -> DataFrame:
    """Return one row per review and distinct ``term``, with its ``occurrences`` and the ``keep`` columns.

    ``with_any_term`` adds an ``ANY_TERM`` row for every review with a token; its count is the number of unigrams.

    Each review's terms are sorted and run-length encoded, with the count emitted at the end of each run.
    """
    count_exprs = [f"found, {run_length_sql('terms', 'found')}"]
    if with_any_term:
        count_exprs.append(
            f"'{ANY_TERM}', IF(has_tokens AND coalesce(i, 0) = 0, (size(terms) + 1) DIV 2, NULL)"
        )
    terms = sort_array(append_bigrams(filter_keyword_tokens("tokens"))).alias("terms")
    return (
        tokenized.select(*keep, expr("size(tokens) > 0 AS has_tokens"), terms)
        .selectExpr("*", "posexplode_outer(terms) AS (i, found)")
        .selectExpr(
            *keep,
            f"stack({len(count_exprs)}, {', '.join(count_exprs)}) AS (term, occurrences)",
        )
        .filter("term IS NOT NULL AND occurrences IS NOT NULL")
    )


def fit_vocabulary(tokenized: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the ``size`` most frequent terms with their ``idf``, breaking ties in code point order.

    ``idf`` is ``ln((1 + N) / (1 + document frequency)) + 1``, where N is the number of reviews with
    at least one token. MLlib's own fit lacks the final ``+ 1`` and the tie-break.
    """
    counts = term_counts(tokenized, with_any_term=True)
    totals = counts.groupBy("term").agg(
        *named_exprs(occurrences="sum(occurrences)", review_count="count(*)")
    )
    # No term is more frequent than the sentinel, so it sorts first and its review count provides N.
    sort_keys = [desc("occurrences"), "term"]
    if size <= MAX_VOCABULARY_SIZE:
        ranked = (
            totals.orderBy(*sort_keys)
            .limit(size + 1)
            .selectExpr(
                "sort_array(collect_list(struct(-occurrences, term, occurrences, review_count))) AS top"
            )
            .selectExpr(
                "get(top, 0).review_count AS reviews",
                "posexplode(top) AS (term_rank, entry)",
            )
            .select("*", "entry.*")
        )
    else:
        ranked = add_row_numbers(totals, sort_keys, "term_rank")
        ranked = ranked.withColumn(
            "reviews", lit(ranked.agg(F.max("review_count")).first()[0])
        )
    return ranked.filter(f"term_rank BETWEEN 1 AND {size:d}").selectExpr(
        "term",
        "int(term_rank) AS term_rank",
        "occurrences",
        "review_count",
        "ln((1 + reviews) / (1 + review_count)) + 1 AS idf",
    )


def term_weights(
    tokenized: DataFrame, keep: Sequence[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Fit a vocabulary and return the sparse TF-IDF matrix in long format: ``keep`` columns, ``term`` and ``weight``.

    The input is scanned twice; see ``materialize_tokens``.
    """
    vocab_df = fit_vocabulary(tokenized, size)
    if size <= MAX_VOCABULARY_SIZE:
        return Vocabulary.from_table(vocab_df).weights(tokenized, keep)
    with_ids = materialize_tokens(
        tokenized.withColumn("_row", monotonically_increasing_id()), *keep, "_row"
    )
    with_idf = skew_safe_join(
        term_counts(with_ids, [*keep, "_row"]),
        vocab_df.select("term", "idf"),
        "term",
        spread_by="_row",
    )
    l2_norm = "sqrt(sum(pow(occurrences * idf, 2)) OVER (PARTITION BY _row))"
    return with_idf.selectExpr(
        *keep, "term", f"occurrences * idf / {l2_norm} AS weight"
    )


@dataclass(frozen=True)
class Vocabulary:
    """Fitted terms in code point order, with their inverse document frequencies."""

    terms: Sequence[str]
    idf: Sequence[float]

    @classmethod
    def fit(cls, tokenized: DataFrame, size: int = VOCABULARY_SIZE) -> Vocabulary:
        return cls.from_table(fit_vocabulary(tokenized, size))

    @classmethod
    def from_table(cls, vocab_df: DataFrame) -> Vocabulary:
        """Load the output of ``fit_vocabulary``, either newly computed or read from storage."""
        rows = sorted(vocab_df.select("term", "idf").take(MAX_VOCABULARY_SIZE + 1))
        if len(rows) > MAX_VOCABULARY_SIZE:
            raise InputError(
                f"Vectors have at most {MAX_VOCABULARY_SIZE} terms; term_weights takes any number"
            )
        return cls([term for term, _ in rows], [idf for _, idf in rows])

    def __len__(self) -> int:
        return len(self.terms)

    def term_at(self, index: ColumnOrName) -> Column:
        return nested_literal(list(self.terms), "array<string>")[column(index)]

    def count(self, tokenized: DataFrame) -> DataFrame:
        """Add all of a review's ``terms``, and the ``counts`` of in-vocabulary terms as an MLlib vector."""
        return self._counter.transform(
            tokenized.withColumn(
                "terms", append_bigrams(filter_keyword_tokens("tokens"))
            )
        )

    def vectorize(self, tokenized: DataFrame) -> DataFrame:
        """Add ``terms``, ``counts`` and L2-normalized TF-IDF ``features`` (empty if no term is in the vocabulary)."""
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf or [1.0]),
            inputCol="counts",
            outputCol="_raw",
        )
        normalizer = Normalizer(inputCol="_raw", outputCol="features")
        return normalizer.transform(idf_scaler.transform(self.count(tokenized))).drop(
            "_raw"
        )

    def weights(
        self, tokenized: DataFrame, keep: Sequence[str] = ("review_id",)
    ) -> DataFrame:
        """Return the sparse TF-IDF matrix in long format: ``keep`` columns, ``term`` and ``weight``."""
        matrix = self.vectorize(tokenized).select(*keep, inline(cells("features")))
        return matrix.select(*keep, self.term_at("index").alias("term"), "weight")

    def coverage(self, tokenized: DataFrame) -> DataFrame:
        """Return each review's distinct in- and out-of-vocabulary term counts and its highest-weighted term."""
        stats = (
            self.vectorize(tokenized)
            .withColumn("cells", cells("features"))
            .selectExpr(
                "review_id",
                "size(cells) AS known_terms",
                "size(array_distinct(terms)) - size(cells) AS unknown_terms",
                "array_min(transform(cells, cell -> struct(-round(cell.weight, 6), cell AS cell))).cell AS top",
            )
        )
        top_term_cols = {
            "top_term": self.term_at("top.index"),
            "top_weight": col("top.weight"),
        }
        return stats.withColumns(top_term_cols).drop("top")

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # Avoid from_vocabulary(), which makes two JVM calls per term. MLlib rejects an empty vocabulary,
        # but here it splits into just the sentinel term, which matches nothing.
        jvm = SparkSession.active()._jvm
        java_terms = jvm.java.util.regex.Pattern.compile("\0").split(
            "\0".join(self.terms)
        )
        model = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
        )
        return model.setInputCol("terms").setOutputCol("counts")


def cells(vector: ColumnOrName) -> Column:
    """Convert a sparse MLlib vector to ``array<struct<index, weight>>``."""
    unwrapped = unwrap_udt(vector)
    return arrays_zip(
        unwrapped["indices"].alias("index"), unwrapped["values"].alias("weight")
    )


def sum_vectors(vectorized: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the summed weight (``score``) and document frequency (``reviews``) per group and term ``index``."""
    matrix = vectorized.select(*group_cols, inline(cells("features")))
    return matrix.groupBy(*group_cols, "index").agg(
        *named_exprs(score="sum(weight)", reviews="count(*)")
    )
