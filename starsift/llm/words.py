"""Vectorized tokenization and hashing of text batches, using flat NumPy arrays to avoid per-word Python loops."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables marking which byte values are part of a word. Bytes of non-ASCII characters always are.
NOT_BLANK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    mixed = values.astype(np.uint64) + _ODD
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and the position within that run for each element of consecutive runs."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices of an array of non-negative integers.

    Packing each value's index into the low bits and sorting is several times faster than an argsort.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)
    packed = np.sort(values << index_bits | np.arange(len(values)))
    sorted_values = packed >> index_bits
    is_first = np.diff(sorted_values, prepend=-1) > 0
    inverse = np.empty_like(values)
    inverse[packed & (2**index_bits - 1)] = np.cumsum(is_first) - 1
    return sorted_values[is_first], inverse


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    strings = pc.fill_null(strings.cast(pa.large_binary()), b"")
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix(
        uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    span_indices, chunk_indices = expand_run_lengths((lengths[long_spans] - 1) // 8)
    span_indices = long_spans[span_indices]
    byte_offsets = 8 * chunk_indices + 8
    tail_chunks = (
        uint64_view[starts[span_indices] + byte_offsets]
        & _LOW_BYTES[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    np.add.at(hashes, span_indices, mix(tail_chunks ^ mix(byte_offsets)))
    return mix(hashes)


@dataclass
class Words:
    """A tokenized batch of texts, with ASCII lowercased. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes) -> "Words":
        lowercased = pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), ""))
        data, text_starts = to_byte_buffer(
            pc.binary_join_element_wise(lowercased, "", " ")
        )
        is_word_byte = np.frombuffer(
            b"\0" + data.tobytes().translate(word_byte_table), bool
        )
        return cls(
            data, text_starts, np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        )

    @property
    def starts(self) -> np.ndarray:
        return self.edges[::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` as byte strings, or all words by default."""
        indices = np.arange(len(self.starts)) if indices is None else indices
        return from_byte_buffer(self.data, np.append(self.edges, len(self.data))).take(
            2 * indices
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words that lies within a single text."""
        num_windows = max(len(self.starts) - width + 1, 0)
        hashes = self.hashes[:num_windows].copy()
        for offset in range(1, width):
            hashes *= _ODD
            hashes += self.hashes[offset : offset + num_windows]
        start_indices = np.flatnonzero(
            self.rows[:num_windows] == self.rows[width - 1 :]
        )
        return start_indices, hashes[start_indices]


class StringIndex:
    """Exact-match index of distinct byte strings. Only the strings are broadcast; workers hash them lazily."""

    def __init__(self, strings: pa.Array):
        self.strings = strings.cast(pa.large_binary())

    @cached_property
    def _order(self) -> np.ndarray:
        return np.argsort(string_hashes(self.strings)).astype(np.int32)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return string_hashes(self.strings)[self._order]

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the position of each string in the index, or -1 if it is not found."""
        strings = strings.cast(pa.large_binary())
        hashes = string_hashes(strings)
        positions = np.full(len(strings), -1)
        pending = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[pending])
        while len(pending):
            hash_matches = slots < len(self._hashes)
            hash_matches[hash_matches] = (
                self._hashes[slots[hash_matches]] == hashes[pending[hash_matches]]
            )
            pending = pending[hash_matches]
            slots = slots[hash_matches]
            is_equal = np.asarray(
                pc.equal(self.strings.take(self._order[slots]), strings.take(pending)),
                bool,
            )
            positions[pending[is_equal]] = self._order[slots[is_equal]]
            pending = pending[~is_equal]
            slots = slots[~is_equal] + 1
        return positions


def string_hashes(strings: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])
