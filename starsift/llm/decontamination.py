"""Detect and remove evaluation benchmark contamination in training text.

Texts are tokenized into words: A-Z is lower-cased, and ASCII characters other than letters and digits
are delimiters. An n-gram is ``width`` consecutive words of a benchmark item, or the whole item if it is
shorter. Benchmark n-grams are broadcast as a hash set, every n-gram of every document is looked up in it,
and each hash hit is verified by exact string comparison. The corpus is never shuffled.

Null or empty documents have no words and are treated as clean; null or empty items produce no n-grams.
Duplicate documents are checked independently. Items that share an id count as one. Items with a null id
are matched but not listed in ``item_ids``.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)

from starsift.errors import InputError
from starsift.functions.expressions import evaluate_once
from starsift.llm.tasks import (
    broadcast_object,
    temp_column_name,
    stored,
    text,
    make_text_udf,
    expand_struct,
    replace_text,
)
from starsift.llm.words import NOT_PUNCTUATION, StringIndex, Words, to_list_array

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_INDEX_BYTES = 64 * 2**20

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ENTRY_BYTES = 48
_HITS_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"


def extract_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return distinct pairs of ``item_id`` (cast to string) and ``window`` (a space-joined n-gram)."""
    if width < 1:
        raise InputError("A window needs at least one word")

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, width), " ")
        )

    words = regexp_extract_all(
        translate(text(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        lit(WORD_PATTERN),
        0,
    )
    ngrams_df = benchmark.select(
        col("item_id").cast("string"),
        explode(evaluate_once(words, build_ngrams)).alias("window"),
    )
    return ngrams_df.filter("window != ''").distinct()


class NgramIndex:
    """Index of benchmark n-grams: a hash bitmap that rejects most non-matches, backed by an exact string lookup."""

    def __init__(self, ngrams: pa.Table):
        strings = ngrams["window"].combine_chunks()
        self._exact = StringIndex(strings)
        self._items = ngrams["item_ids"].combine_chunks()
        words = Words.of(strings, NOT_PUNCTUATION)
        self._widths = np.unique(words.counts).tolist()
        hash_bits = max(len(strings).bit_length() + 4, 20)
        self._shift = np.uint64(64 - hash_bits)
        self._possible = np.zeros(2**hash_bits, bool)
        for width in self._widths:
            starts, hashes = words.windows(width)
            self._possible[
                hashes[words.counts[words.rows[starts]] == width] >> self._shift
            ] = True

    def scan(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Return a per-word difference array (match starts minus match ends) and the matched item ids per row."""
        deltas = np.zeros(len(words.starts) + 1, np.int32)
        item_ids_by_row = defaultdict(set)
        for width in self._widths:
            starts, hashes = words.windows(width)
            starts = starts[self._possible[hashes >> self._shift]]
            candidate_words = words.strings(
                (starts[:, None] + np.arange(width)).ravel()
            ).cast(pa.binary())
            matches = self._exact.find(
                pc.binary_join(
                    to_list_array(np.arange(len(starts) + 1) * width, candidate_words),
                    b" ",
                )
            )
            starts = starts[matches >= 0]
            matches = matches[matches >= 0]
            deltas[starts] += 1
            deltas[starts + width] -= 1
            rows, matches = np.unique(np.stack([words.rows[starts], matches]), axis=1)
            for row, item_ids in zip(
                rows.tolist(), self._items.take(matches).to_pylist()
            ):
                item_ids_by_row[row].update(item_ids)
        return deltas, item_ids_by_row


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and the ``spans`` of matched words.

    Spans are zero-based and end-exclusive. Each broadcast is limited to roughly ``index_bytes`` of n-grams,
    so a larger benchmark is processed in multiple passes.
    """
    scanned_df, hits_col = _add_hits_column(docs, benchmark, width, index_bytes)
    return expand_struct(scanned_df, col(hits_col)).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the documents that contain no benchmark n-gram, unchanged."""
    scanned_df, hits_col = _add_hits_column(docs, benchmark, width, index_bytes)
    return scanned_df.filter(col(hits_col)["n_hit"] == 0).drop(hits_col)


def redact_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    index_bytes: int = MAX_INDEX_BYTES,
    marker: str = "[removed]",
) -> DataFrame:
    """Return all documents, with each span of matched words replaced by ``marker``.

    A marker that contains a word prevents the words on either side of a redaction from forming a new n-gram.
    """

    def redact_spans(texts: pa.Array, spans: pa.Array) -> list[list[str | None]]:
        redacted: list[str | None] = [None] * len(texts)
        for row in np.flatnonzero(spans.value_lengths().to_numpy()):
            original, words = texts[row].as_py().encode(), Words.of(
                texts[row : row + 1], NOT_PUNCTUATION
            )
            clean_starts = [
                0,
                *(words.ends[span["end"] - 1] for span in spans[row].as_py()),
            ]
            clean_ends = [
                *(words.starts[span["start"]] for span in spans[row].as_py()),
                len(original),
            ]
            redacted[row] = marker.join(
                original[start:end].decode()
                for start, end in zip(clean_starts, clean_ends)
            )
        return [redacted]

    scanned_df, hits_col = _add_hits_column(docs, benchmark, width, index_bytes)
    return replace_text(
        scanned_df,
        make_text_udf(redact_spans, "text string")(text(), col(hits_col)["spans"])[
            "text"
        ],
    ).drop(hits_col)


def _add_hits_column(
    docs: DataFrame, benchmark: DataFrame, width: int, index_bytes: int
) -> tuple[DataFrame, str]:
    """Add a temporary struct column of benchmark hits, and return the DataFrame and the column name."""
    ngrams_df = stored(extract_benchmark_ngrams(benchmark, width), "windows")
    total_bytes = ngrams_df.agg(
        F.sum(octet_length(concat_ws("", "window", "item_id")) + _ENTRY_BYTES)
    ).first()[0]
    num_passes = (total_bytes or 0) // index_bytes + 1
    hits_col = temp_column_name()
    docs = docs.withColumn(hits_col, lit(None).cast(f"struct<{_HITS_SCHEMA}>"))
    for pass_idx in range(num_passes):
        bucket_df = ngrams_df.filter(
            pmod(xxhash64("window", "item_id"), lit(num_passes)) == pass_idx
        )
        index = NgramIndex(
            bucket_df.groupBy("window")
            .agg(collect_list("item_id").alias("item_ids"))
            .toArrow()
        )
        prev_df = stored(docs, "scanned") if pass_idx else docs
        docs = prev_df.withColumn(
            hits_col,
            explode(array(_find_and_merge_hits(prev_df, index, col(hits_col)))),
        )
    return docs, hits_col


def _find_and_merge_hits(
    docs: DataFrame, index: NgramIndex, prev_hits: Column
) -> Column:
    """Return a column of this pass's hits merged with the hits from previous passes."""
    broadcast_index = broadcast_object(docs.sparkSession, index)

    def find_benchmark_hits(
        texts: pa.Array, prev_item_ids: pa.Array, prev_spans: pa.Array
    ) -> tuple:
        words = Words.of(texts, NOT_PUNCTUATION)
        deltas, item_ids_by_row = broadcast_index.value.scan(words)
        row_offsets = words.offsets[prev_spans.value_parent_indices().to_numpy()]
        for boundary, delta in (("start", 1), ("end", -1)):
            deltas[
                row_offsets + prev_spans.flatten().field(boundary).to_numpy()
            ] += delta
        item_ids = [
            sorted(item_ids_by_row.get(row, set()).union(prev or ()))
            for row, prev in enumerate(prev_item_ids.to_pylist())
        ]

        hit_positions = np.flatnonzero(np.cumsum(deltas))
        rows = words.rows[hit_positions]
        # Adding the row index leaves a gap between consecutive texts, so spans never merge across documents.
        run_starts = np.flatnonzero(np.diff(hit_positions + rows, prepend=-2) > 1)
        starts = hit_positions[run_starts] - words.offsets[rows[run_starts]]
        spans = pa.StructArray.from_arrays(
            [starts, starts + np.diff(run_starts, append=len(hit_positions))],
            ["start", "end"],
        )
        spans_per_row = to_list_array(
            np.searchsorted(rows[run_starts], np.arange(len(texts) + 1)), spans
        )
        return (
            words.counts,
            np.bincount(rows, minlength=len(texts)),
            item_ids,
            spans_per_row,
        )

    return make_text_udf(find_benchmark_hits, _HITS_SCHEMA)(
        text(), prev_hits["item_ids"], prev_hits["spans"]
    )
