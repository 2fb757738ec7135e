"""Reduce each text to the shingles it shares with other texts.

A shingle unique to one text counts towards that text's set size but never towards an intersection. With exact
document frequencies, each text therefore reduces to a profile: its shingle count and a much smaller set of
shared shingles. Most texts share too few shingles to reach the threshold and are pruned here. Exact
duplicates, and texts that differ only in words unique to them, get the same profile and are searched once.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from starsift.llm.exchange import (
    MAX_SHARDS,
    ShardedRecords,
    RequestHandler,
    scatter_gather,
    compute_shard_count,
    hash_to_shard,
)
from starsift.llm.words import NOT_BLANK, Words, to_list_array, lengths_to_offsets

_CENSUS = np.dtype([("shingle", np.uint64), ("texts", np.int64)])
_TOKEN = np.dtype(np.int64)
# Nearly all shingles are unique, so counting them takes about 20x the text's memory and larger batches gain little.
CENSUS_BYTES = 4 * 2**20


def build_shingle_profiles(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, the shared shingles as ``tokens``, and a ``profile`` hash of both.

    Tokens are sorted from the rarest shingle to the most frequent. A text that cannot reach the threshold with
    any other text gets a null profile and no tokens. Shingles are identified by 64-bit hashes.
    """
    num_shards = compute_shard_count(docs, shard_bytes=CENSUS_BYTES)

    def build_requests(
        texts: pa.Array,
    ) -> tuple[list[np.ndarray], list[ShardedRecords]]:
        row_indices, hashes = _hash_shingles(texts, width)
        distinct_hashes, shingle_indices = np.unique(hashes, return_inverse=True)
        postings = np.sort(shingle_indices * len(texts) + row_indices)
        shingle_indices, posting_rows = np.divmod(
            postings[np.diff(postings, prepend=-1) > 0], len(texts)
        )
        shingle_counts = np.rec.fromarrays(
            [distinct_hashes, np.bincount(shingle_indices)], dtype=_CENSUS
        )
        return [shingle_counts["texts"], posting_rows], [
            ShardedRecords(shingle_counts, hash_to_shard(distinct_hashes, num_shards))
        ]

    def build_profiles(
        num_rows: int, state: list[np.ndarray], responses: list[np.ndarray]
    ) -> tuple:
        doc_counts, posting_rows = state
        tokens = np.repeat(responses[0], doc_counts)
        sizes = np.bincount(posting_rows, minlength=num_rows)
        shared_counts = np.bincount(posting_rows[tokens > 0], minlength=num_rows)
        shared_counts[
            shared_counts * threshold.denominator < sizes * threshold.numerator
        ] = 0
        keep_mask = (tokens > 0) & (shared_counts[posting_rows] > 0)
        tokens, posting_rows, offsets = (
            tokens[keep_mask],
            posting_rows[keep_mask],
            lengths_to_offsets(shared_counts),
        )
        tokens = tokens[np.lexsort((tokens, posting_rows))]
        profiles = [
            (
                xxhash.xxh3_128_digest(tokens[start:end], seed=size)
                if end > start
                else None
            )
            for start, end, size in zip(
                offsets.tolist(), offsets[1:].tolist(), sizes.tolist()
            )
        ]
        return sizes, profiles, to_list_array(offsets, tokens)

    schema_ddl = "n_shingles long, profile binary, tokens array<long>"
    return scatter_gather(
        docs,
        build_requests,
        [RequestHandler(_CENSUS, _TOKEN, _tokens)],
        build_profiles,
        schema_ddl,
        block_bytes=CENSUS_BYTES,
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle. A text with 1 to ``width - 1`` words forms a single shingle."""
    words = Words.of(texts, NOT_BLANK)
    starts, hashes = words.windows(width)
    row_indices = [words.rows[starts]]
    hashes = [hashes]
    for word_count in np.unique(
        words.counts[(words.counts > 0) & (words.counts < width)]
    ):
        row_indices.append(np.flatnonzero(words.counts == word_count))
        hashes.append(
            Words.of(texts.take(row_indices[-1]), NOT_BLANK).windows(word_count)[1]
        )
    return np.concatenate(row_indices), np.concatenate(hashes)


def _tokens(shard: int, census: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Map each shingle to a unique token whose high bits grow with document frequency, or 0 if only one text has it."""
    _, shingle_indices = np.unique(census["shingle"], return_inverse=True)
    doc_freqs = np.bincount(shingle_indices, census["texts"])
    freq_buckets = np.ceil(4 * np.log2(doc_freqs)).astype(np.int64)
    return np.where(
        doc_freqs > 1,
        (freq_buckets * MAX_SHARDS + shard << 32) + np.cumsum(doc_freqs > 1),
        0,
    )[shingle_indices]
