"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is represented by a reference text sampled from labelled documents. A document is greedily
parsed, left to right, into the longest phrases that occur in a reference, using a suffix automaton that takes
one step per byte. The document's own language needs the fewest phrases. Each phrase costs the bits needed to
encode an offset into its reference, so a language with more reference text has no advantage.

Texts are lower-cased and each run of non-letter characters is replaced with one space. They are never
truncated, but are split into 512-byte chunks that are parsed together with vectorised operations.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    dense_rank,
    explode,
    lit,
    regexp_extract_all,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from starsift.errors import InputError
from starsift.llm.tasks import (
    broadcast_object,
    text,
    make_text_udf,
    with_temp_column,
    expand_struct,
)
from starsift.llm.words import to_byte_buffer, expand_run_lengths
from starsift.operators.ranking import top_per_group

UNDETERMINED = "und"
CHUNK_BYTES = 512
MAX_LANGUAGES = 1000

# A text that costs more bits per byte than this under every reference is considered an unknown language.
_UNKNOWN_BITS = 7.5
_NUM_PASSAGES = 256
# This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF


def normalise_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return the per-state transitions of an automaton that, from state 0, accepts exactly the reference's substrings."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0
    for byte in reference:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last_state] = target = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[last_state] = suffix_links[target] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


class PhraseCounter:
    """A suffix automaton stored as a dense transition table, in which a mismatch starts the next phrase.

    The table has one column per distinct reference byte, one for all other bytes and one for padding. Its first
    rows are restart states, entered on the first byte of a phrase, so counting visits to them counts phrases.
    """

    def __init__(self, reference: bytes):
        transitions = build_suffix_automaton(reference)
        alphabet = list(transitions[0])
        self._columns = np.full(256, len(alphabet), np.uint8)
        self._columns[[*alphabet, _PADDING_BYTE]] = [
            *range(len(alphabet)),
            len(alphabet) + 1,
        ]
        self._root = len(alphabet) + 1
        states = [
            *(transitions[transitions[0][byte]] for byte in alphabet),
            {},
            {},
            *transitions[1:],
        ]
        restart_states = np.arange(
            self._root + 1, dtype=np.min_scalar_type(len(states))
        )
        self._table = np.tile(restart_states, (len(states), 1))
        source_states, _ = expand_run_lengths(
            np.array([len(state) for state in states])
        )
        column_indices = self._columns[[byte for state in states for byte in state]]
        self._table[source_states, column_indices] = [
            self._root + target for state in states for target in state.values()
        ]

    def count(self, chunks: np.ndarray) -> np.ndarray:
        """Count the phrases in each chunk, given a byte matrix with one chunk per column."""
        state = np.full(chunks.shape[1], self._root)
        phrase_counts = np.zeros(chunks.shape[1], np.int16)
        for current_bytes in chunks:
            state = self._table.take(
                state.astype(np.intp) * self._table.shape[1]
                + self._columns.take(current_bytes)
            )
            phrase_counts += state < self._root
        return phrase_counts


class LanguageModel:
    """Holds the reference text for each language. The automata are built lazily on the workers."""

    def __init__(self, references: Mapping[str, bytes]):
        self.references = dict(sorted(references.items()))

    @classmethod
    def fit(cls, docs: DataFrame, reference_bytes: int = 32_000) -> "LanguageModel":
        """Fit a model on the ``text`` and ``lang`` columns, ignoring rows that have no label or no letters.

        ``reference_bytes`` limits the sample size per language. All texts are split into passages and those with
        the lowest hashes are selected, so the sample is independent of ids, row order, partitioning and duplicates.
        """
        passages = regexp_extract_all(
            text(), lit(f"(?s).{{1,{2 * reference_bytes // _NUM_PASSAGES + 1}}}"), 0
        )
        passages_df = docs.select(
            col("lang").cast("string"), explode(passages).alias("passage")
        )
        valid_df = passages_df.filter(
            (col("lang") != UNDETERMINED) & col("passage").rlike(r"\p{L}")
        )
        hashed_df = valid_df.withColumns(
            {"draw": xxhash64("passage"), "split": spark_partition_id()}
        )
        partition_rank = dense_rank().over(
            Window.partitionBy("lang", "split").orderBy("draw")
        )
        candidates_df = (
            hashed_df.withColumn("place", partition_rank)
            .filter(col("place") <= _NUM_PASSAGES)
            .drop("place", "split")
        )
        sampled_df = top_per_group(
            candidates_df.distinct(),
            ["lang"],
            ["draw", "passage"],
            _NUM_PASSAGES,
            "place",
        )
        sample_text = array_join(
            sort_array(collect_list(struct("place", "passage")))["passage"], " "
        )
        samples = (
            sampled_df.groupBy("lang")
            .agg(sample_text.alias("sample"))
            .limit(MAX_LANGUAGES + 1)
            .toArrow()
        )
        if len(samples) > MAX_LANGUAGES:
            raise InputError(
                f"lang has over {MAX_LANGUAGES} different values; it should hold language codes"
            )
        texts = normalise_texts(samples["sample"]).to_pylist()
        return cls(
            {
                lang: sample.encode()[:reference_bytes]
                for lang, sample in zip(samples["lang"].to_pylist(), texts)
            }
        )

    @cached_property
    def _counters(self) -> list[PhraseCounter]:
        return [PhraseCounter(reference) for reference in self.references.values()]

    def phrases(self, normalised_texts: pa.Array) -> np.ndarray:
        """Return phrase counts as a matrix with one row per language and one column per text."""
        data, offsets = to_byte_buffer(normalised_texts)
        text_indices, chunk_indices = expand_run_lengths(
            -(-np.diff(offsets) // CHUNK_BYTES)
        )
        starts = offsets[text_indices] + chunk_indices * CHUNK_BYTES
        padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
        chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts]
        chunks[
            np.arange(CHUNK_BYTES) >= (offsets[text_indices + 1] - starts)[:, None]
        ] = _PADDING_BYTE
        chunk_columns = np.ascontiguousarray(chunks.T)
        return np.array(
            [
                np.bincount(
                    text_indices, counter.count(chunk_columns), len(normalised_texts)
                )
                for counter in self._counters
            ]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and its probability, normalised over all languages plus an unknown one."""
        if not self.references:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        normalised_texts = normalise_texts(pc.fill_null(texts, ""))
        pointer_bits = np.log2(
            [len(reference) + 256 for reference in self.references.values()]
        )
        language_bits = self.phrases(normalised_texts) * pointer_bits[:, None]
        candidate_bits = np.vstack(
            [
                language_bits,
                _UNKNOWN_BITS * pc.binary_length(normalised_texts).to_numpy(),
            ]
        )
        scores = np.exp2(
            -np.logaddexp2.reduce(language_bits.min(axis=0) - candidate_bits)
        )
        best_languages = np.array(list(self.references), object)[
            language_bits.argmin(axis=0)
        ]
        has_letter = np.asarray(
            pc.match_substring_regex(normalised_texts, r"\pL"), bool
        )
        return np.where(has_letter, best_languages, UNDETERMINED), np.where(
            has_letter, scores, 0.0
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, both of which depend only on the text.

    Texts that are null or have no letters get ``und`` with score 0, as does every text if the model has no
    languages. Ties are broken alphabetically.
    """
    return expand_struct(docs, _predict_language(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``, and set ``lang`` to that language.

    A model with no languages cannot classify anything, so every text containing a letter is kept unchanged.
    """
    if not model.references:
        return docs.filter(text().rlike(r"\p{L}"))

    def filter_and_relabel(df: DataFrame, prediction: Column) -> DataFrame:
        is_confident = (prediction["lang_pred"] != UNDETERMINED) & (
            prediction["score"] >= min_score
        )
        return df.filter(is_confident).withColumn("lang", prediction["lang_pred"])

    return with_temp_column(docs, _predict_language(docs, model), filter_and_relabel)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = broadcast_object(
        docs.sparkSession, LanguageModel(model.references)
    )

    def predict_language(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return broadcast_model.value.predict(texts)

    return make_text_udf(predict_language, "lang_pred string, score double")(text())
