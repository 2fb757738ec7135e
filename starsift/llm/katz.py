"""Word n-gram language models with Katz backoff (Katz, 1987).

An n-gram seen in training gets its Good-Turing discounted count divided by its context total. An unseen
n-gram gets its lower-order probability times a backoff weight that normalises the context's probabilities
to exactly 1. The mass discounted from unigrams goes to the unknown word. No n-gram is pruned, and the tables
are neither collected nor broadcast: they are stored partitioned and queried with sharded lookups.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end-of-text token appended. A null or empty
text contains only that token. Texts are never truncated. Duplicate rows are each counted and get the same
score. A model fitted on empty input contains only the unknown word and scores every text as 0.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from starsift.errors import InputError
from starsift.functions.expressions import nested_literal
from starsift.llm.exchange import (
    ShardedRecords,
    RequestHandler,
    scatter_gather,
    build_lookup_messages,
    compute_shard_count,
    hash_to_shard,
    map_reduce_texts,
)
from starsift.llm.tasks import freeing_shuffles, broadcast_object, text
from starsift.llm.vocabulary import (
    MAX_VOCABULARY_SIZE,
    most_frequent_words,
    word_counts,
)
from starsift.llm.words import (
    NOT_BLANK,
    StringIndex,
    Words,
    mix,
    factorize,
    lengths_to_offsets,
    string_hashes,
)
from starsift.sources.filesystem import Folder

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Additive smoothing for the unigram baseline, applied to every word including the unknown word.
BASE_SMOOTHING = 0.1

# Code of the end-of-text token, also used to pad the context before a text's first word.
_BOUNDARY_CODE = 0
_METADATA_FILE = "model.json"


def good_turing_discounts(count_frequencies: Mapping[int, int]) -> list[float]:
    """Return the discount to subtract from each count from 0 to 6, given the number of n-grams per count.

    Falls back to a discount of 0.5 when the frequencies are too irregular to give a ratio between 0 and 1.
    """
    max_count = MAX_DISCOUNTED_COUNT
    singletons = count_frequencies.get(1, 0)
    correction = (
        (max_count + 1) * count_frequencies.get(max_count + 1, 0) / singletons
        if singletons
        else 1
    )
    discounts = [0.0] * (max_count + 2)
    for count in range(1, max_count + 1):
        discount_ratio = 0.0
        if correction < 1 and count_frequencies.get(count):
            adjusted_count = (
                (count + 1)
                * count_frequencies.get(count + 1, 0)
                / count_frequencies[count]
            )
            discount_ratio = (adjusted_count / count - correction) / (1 - correction)
        discounts[count] = (
            count * (1 - discount_ratio) if 0 < discount_ratio < 1 else 0.5
        )
    return discounts


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored under ``path``. Frequent words are encoded by rank, all others by hash.

    ``counts/order=k`` holds the k-grams ``w1..wk`` with their count ``n``. ``contexts/order=k`` holds their
    first k - 1 words with the ``total`` that normalises those counts and the ``backoff`` weight.
    """

    path: str
    order: int
    tokens: int
    distinct_tokens: int
    discounts: list[list[float]]
    unigram_total: int
    unknown: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        return cls(**Folder(spark, path).read_json(_METADATA_FILE) | {"path": path})

    def probability(
        self, counts: list[np.ndarray], contexts: list[np.ndarray]
    ) -> np.ndarray:
        """Return each token's probability from its n-gram counts and context records, both lowest order first."""
        raw_counts = counts[-1]
        discounted_counts = raw_counts - np.take(
            self.discounts[len(counts) - 1], raw_counts, mode="clip"
        )
        if not contexts:
            return np.where(
                raw_counts > 0, discounted_counts / self.unigram_total, self.unknown
            )
        total = contexts[-1]["total"]
        backoff_probs = np.where(
            total > 0, contexts[-1]["backoff"], 1
        ) * self.probability(counts[:-1], contexts[:-1])
        return np.divide(
            discounted_counts, total, out=backoff_probs, where=raw_counts > 0
        )


def fit(
    docs: DataFrame,
    path: str,
    order: int = 2,
    max_vocabulary_size: int = MAX_VOCABULARY_SIZE,
) -> KatzModel:
    """Fit a model on all texts and write it to ``path``, which must be a new location.

    ``max_vocabulary_size`` limits the broadcast vocabulary of rank-encoded words; it does not affect probabilities.
    """
    if order < 1:
        raise InputError("The order of a model is at least 1")
    spark = docs.sparkSession

    def materialise(df: DataFrame, name: str) -> DataFrame:
        with freeing_shuffles(spark):
            df.write.parquet(f"{path}/{name}", compression="zstd")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    materialise(
        most_frequent_words(
            word_counts(docs, lambda texts: Words.of(texts, NOT_BLANK).strings()),
            max_vocabulary_size,
        ),
        "words",
    )
    counts = {
        order: materialise(
            _ngram_counts(docs, _broadcast_vocabulary(spark, path), order),
            f"counts/order={order}",
        )
    }
    for length in range(order - 1, 0, -1):
        suffixes_df = (
            counts[length + 1].drop("w1").toDF(*_word_column_names(length), "n")
        )
        counts[length] = materialise(
            suffixes_df.groupBy(*_word_column_names(length)).agg(F.sum("n").alias("n")),
            f"counts/order={length}",
        )

    count_frequencies = [
        dict(
            counts[length]
            .groupBy(least("n", lit(MAX_DISCOUNTED_COUNT + 2)))
            .count()
            .collect()
        )
        for length in range(1, order + 1)
    ]
    discounts = [
        good_turing_discounts(frequencies) for frequencies in count_frequencies
    ]
    num_tokens = counts[1].agg(F.sum("n")).first()[0] or 0
    leftover_mass = sum(
        discount * count_frequencies[0].get(count, 0)
        for count, discount in enumerate(discounts[0])
    )
    unigram_total = num_tokens + (not leftover_mass)
    lower_order_totals: DataFrame | int = unigram_total
    for length in range(2, order + 1):
        weights_df = _backoff_weights(
            counts[length],
            counts[length - 1],
            lower_order_totals,
            discounts[length - 2 : length],
        )
        lower_order_totals = materialise(weights_df, f"contexts/order={length}")
    model = KatzModel(
        path,
        order,
        num_tokens,
        sum(count_frequencies[0].values()),
        discounts,
        unigram_total,
        (leftover_mass or 1) / unigram_total,
    )
    Folder(spark, path).publish_json(_METADATA_FILE, asdict(model))
    return model


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the text: ``base_score`` under a unigram baseline with add-0.1
    smoothing, and ``score`` under the Katz model.
    """
    spark = docs.sparkSession
    broadcast_vocabulary = _broadcast_vocabulary(spark, model.path)
    # The model tables and, for each, the slice of a token's n-gram window that forms its lookup key.
    table_names = [f"counts/order={length}" for length in range(1, model.order + 1)]
    table_names += [f"contexts/order={length}" for length in range(2, model.order + 1)]
    key_slices = [slice(-length, None) for length in range(1, model.order + 1)]
    key_slices += [slice(-length, -1) for length in range(2, model.order + 1)]
    tables = [spark.read.parquet(f"{model.path}/{name}") for name in table_names]
    docs = docs.select(col("doc_id").cast("long"), text())
    num_shards = compute_shard_count(docs, *tables)

    def build_requests(
        texts: pa.Array,
    ) -> tuple[Sequence[np.ndarray], Iterator[ShardedRecords]]:
        encoded = _encode_texts(texts, broadcast_vocabulary.value)
        return encoded, (
            _build_lookup_requests(
                encoded[0],
                _ngram_columns(*encoded[1:], model.order)[key_slice],
                num_shards,
            )[0]
            for key_slice in key_slices
        )

    def compute_scores(
        _: int, encoded: list[np.ndarray], responses: list[np.ndarray]
    ) -> list[np.ndarray]:
        codes, tokens, lengths = encoded
        windows = _ngram_columns(tokens, lengths, model.order)
        lookup_results = [
            response.take(
                _build_lookup_requests(codes, windows[key_slice], num_shards)[1]
            )
            for key_slice, response in zip(key_slices, responses)
        ]
        counts = [result["n"] for result in lookup_results[: model.order]]
        base_probs = (counts[0] + BASE_SMOOTHING) / (
            model.tokens + BASE_SMOOTHING * (model.distinct_tokens + 1)
        )
        token_metrics = [
            np.sign(counts[0]),
            np.log10(base_probs),
            np.log10(model.probability(counts, lookup_results[model.order :])),
        ]
        return [
            lengths,
            *(
                np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
                for values in token_metrics
            ),
        ]

    handlers, lookup_messages = zip(
        *(
            _build_table_lookup(table, handler_id, num_shards)
            for handler_id, table in enumerate(tables)
        )
    )
    return scatter_gather(
        docs,
        build_requests,
        handlers,
        compute_scores,
        "n_tokens long, n_known long, base_score double, score double",
        lookup_messages,
    )


def _word_column_names(length: int) -> list[str]:
    return [f"w{position}" for position in range(1, length + 1)]


def _backoff_weights(
    counts: DataFrame,
    lower_order_counts: DataFrame,
    lower_order_totals: DataFrame | int,
    discounts: list[list[float]],
) -> DataFrame:
    """Compute each context's backoff weight: its leftover mass divided by the lower-order mass of its unseen words.

    A context with no leftover mass has its total incremented by 1 so that no word gets zero probability. For
    numerical stability, both masses are sums of discounts and exact integers, never 1 minus a rounded sum. The
    joins are between aggregates with one row per distinct n-gram; adaptive query execution handles remaining skew.
    """
    word_cols = counts.columns[:-1]

    def get_discount(count_col: str, level: int) -> Column:
        return nested_literal(discounts[level], "array<double>")[
            least(count_col, lit(MAX_DISCOUNTED_COUNT + 1)).cast("int")
        ]

    joined_df = counts.join(
        lower_order_counts.toDF(*word_cols[1:], "shorter_n").hint("shuffle_hash"),
        word_cols[1:],
    )
    context_sums_df = joined_df.groupBy(*word_cols[:-1]).agg(
        F.sum("n").alias("n"),
        F.sum(get_discount("n", 1)).alias("freed"),
        F.sum("shorter_n").alias("shorter_n"),
        F.sum(get_discount("shorter_n", 0)).alias("shorter_freed"),
    )
    if isinstance(lower_order_totals, int):
        context_sums_df = context_sums_df.withColumn(
            "shorter_total", lit(lower_order_totals)
        )
    else:
        context_sums_df = context_sums_df.join(
            lower_order_totals.drop("backoff").toDF(*word_cols[1:-1], "shorter_total"),
            word_cols[1:-1],
        )
    unseen_mass_expr = "(shorter_total - shorter_n + shorter_freed) / shorter_total"
    return context_sums_df.selectExpr(
        *word_cols[:-1],
        "n + int(freed = 0) AS total",
        f"IF(freed = 0, 1, freed) / total / ({unseen_mass_expr}) AS backoff",
    )


def _broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Load and broadcast the stored vocabulary, indexed by frequency rank."""
    words = (
        spark.read.parquet(f"{path}/words")
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    return broadcast_object(spark, StringIndex(words["word"].combine_chunks()))


def _encode_texts(
    texts: pa.Array, vocabulary: StringIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's sorted distinct word codes, its tokens as indices into them, and each text's token count."""
    words = Words.of(texts, NOT_BLANK)
    encoded_words = words.strings().dictionary_encode()
    ranks = vocabulary.find(encoded_words.dictionary)
    hash_codes = (string_hashes(encoded_words.dictionary) >> np.uint64(2)).astype(
        np.int64
    ) + 2**62
    codes, code_indices = np.unique(
        np.append(np.where(ranks < 0, hash_codes, ranks + 1), _BOUNDARY_CODE),
        return_inverse=True,
    )
    tokens = np.insert(
        code_indices.astype(np.int32)[encoded_words.indices.to_numpy()],
        words.offsets[1:],
        0,
    )
    return codes, tokens, words.counts + 1


def _ngram_columns(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the n-gram of the given ``order`` ending at each token, as one array per n-gram position."""
    columns = [tokens]
    text_starts = lengths_to_offsets(lengths)[:-1]
    while len(columns) < order:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][text_starts] = 0
    return columns


def _distinct_ngrams(
    codes: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct n-grams as columns of codes, and the index of each token's n-gram."""
    ngrams, ngram_indices = [codes], columns[0]
    for column in columns[1:]:
        pairs, ngram_indices = factorize(
            ngram_indices.astype(np.int64) * len(codes) + column
        )
        prefix_indices, word_indices = np.divmod(pairs, len(codes))
        ngrams = [*(values[prefix_indices] for values in ngrams), codes[word_indices]]
    return ngrams, ngram_indices


def _ngram_counts(
    docs: DataFrame, broadcast_vocabulary: Broadcast, order: int
) -> DataFrame:
    """Count all n-grams, sharded and sorted within each shard. Batches are pre-aggregated before the shuffle."""
    column_names = [*_word_column_names(order), "n"]
    num_shards = compute_shard_count(docs)

    def count_batch(texts: pa.Array) -> ShardedRecords:
        codes, tokens, lengths = _encode_texts(texts, broadcast_vocabulary.value)
        ngrams, ngram_indices = _distinct_ngrams(
            codes, _ngram_columns(tokens, lengths, order)
        )
        return _sort_by_shard(ngrams, [np.bincount(ngram_indices)], num_shards)[0]

    def merge_counts(records: np.ndarray) -> list[np.ndarray]:
        codes, code_indices = np.unique(
            [records[word_col] for word_col in column_names[:-1]], return_inverse=True
        )
        ngrams, ngram_indices = _distinct_ngrams(codes, code_indices.reshape(order, -1))
        return [*ngrams, np.bincount(ngram_indices, records["n"]).astype(np.int64)]

    record_dtype = np.dtype([(name, np.int64) for name in column_names])
    schema = ", ".join(f"{name} long" for name in column_names)
    return map_reduce_texts(
        docs.select(text()), count_batch, record_dtype, merge_counts, schema
    )


def _sort_by_shard(
    keys: Sequence[np.ndarray], values: Sequence[np.ndarray], num_shards: int
) -> tuple[ShardedRecords, np.ndarray]:
    """Hash-partition records by key and return them sorted by shard, along with their original indices."""
    shard_ids = hash_to_shard(
        reduce(
            lambda hashes, key: mix(hashes + key.view(np.uint64)), keys, np.uint64(0)
        ),
        num_shards,
    )
    sort_indices = np.argsort(shard_ids, kind="stable")
    return (
        ShardedRecords(
            np.rec.fromarrays([column[sort_indices] for column in (*keys, *values)]),
            shard_ids[sort_indices],
        ),
        sort_indices,
    )


def _build_lookup_requests(
    codes: np.ndarray, columns: Sequence[np.ndarray], num_shards: int
) -> tuple[ShardedRecords, np.ndarray]:
    """Return a batch's deduplicated lookup requests for one table, and the index of each token's request."""
    ngrams, ngram_indices = _distinct_ngrams(codes, columns)
    requests, sort_indices = _sort_by_shard(ngrams, (), num_shards)
    request_indices = np.empty_like(sort_indices)
    request_indices[sort_indices] = np.arange(len(sort_indices))
    return requests, request_indices[ngram_indices]


def _build_table_lookup(
    table: DataFrame, handler_id: int, num_shards: int
) -> tuple[RequestHandler, DataFrame]:
    """Return a request handler for the table, and the table's rows as lookup messages.

    The handler joins on the word columns and returns the remaining columns, or zeros for unmatched keys.
    """
    fields = [
        (name, np.float64 if spark_type == "double" else np.int64)
        for name, spark_type in table.dtypes
    ]
    key_cols = [name for name in table.columns if name.startswith("w")]
    request_dtype = np.dtype(fields[: len(key_cols)])
    response_dtype = np.dtype(fields[len(key_cols) :])

    def shard_rows(rows: pa.Table) -> ShardedRecords:
        sort_indices = np.argsort(rows[0].to_numpy(), kind="stable")
        values = [column.to_numpy()[sort_indices] for column in rows.columns]
        return _sort_by_shard(
            values[: len(key_cols)], values[len(key_cols) :], num_shards
        )[0]

    def handle_requests(
        _: int, requests: np.ndarray, lookup_records: np.ndarray
    ) -> np.ndarray:
        request_table, lookup_table = (
            pa.table(
                {
                    **{key_col: rows[key_col] for key_col in key_cols},
                    name: np.arange(len(rows)),
                }
            )
            for name, rows in (("question", requests), ("fact", lookup_records))
        )
        matches = request_table.join(
            lookup_table, key_cols, join_type="inner", use_threads=False
        )
        responses = np.zeros(len(requests), response_dtype)
        for name in response_dtype.names:
            responses[name][matches["question"].to_numpy()] = lookup_records[name][
                matches["fact"].to_numpy()
            ]
        return responses

    return RequestHandler(
        request_dtype, response_dtype, handle_requests, np.dtype(fields)
    ), build_lookup_messages(table, handler_id, shard_rows)
