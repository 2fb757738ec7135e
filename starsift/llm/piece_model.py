"""Load a SentencePiece model as a table of pieces, and pre-tokenise text at boundaries that no piece can span."""

import io
import os
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starsift.errors import InputError
from starsift.llm.words import from_byte_buffer, to_byte_buffer, expand_run_lengths

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# Text with no safe split point is force-split at this length, which bounds the size of a word's lattice.
MAX_WORD_BYTES = 1024

_SPACE_MARK = "▁"
_INFINITE_RANK = 2**31 - 1
# Protobuf field numbers and enum values in the model file, for settings that the library does not expose.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_KIND, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_KIND, _UNIGRAM, _BPE = 3, 1, 2
_WHITESPACE_AS_SUFFIX_FIELD = 24
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_SQUEEZES_SPACES = 4


@dataclass(frozen=True)
class WordSplitter:
    """Normalises texts and splits them between adjacent characters that never occur together in a piece.

    ``may_cut`` is indexed by a pair of adjacent bytes. ``rules`` is the serialised model if its normaliser
    rewrites text, otherwise None.
    """

    may_cut: np.ndarray
    prefix: str
    rules: bytes | None

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words as a flat binary array, and the offsets that delimit each text's words."""
        data, text_starts = to_byte_buffer(self._normalise(pc.fill_null(texts, "")))
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = self.may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_word_start[text_starts] = True
        starts = np.flatnonzero(is_word_start)
        oversized_words = np.flatnonzero(np.diff(starts) > MAX_WORD_BYTES)
        if len(oversized_words):
            word_indices, split_indices = expand_run_lengths(
                (starts[oversized_words + 1] - starts[oversized_words] - 1)
                // MAX_WORD_BYTES
            )
            forced_splits = (
                starts[oversized_words][word_indices]
                + (split_indices + 1) * MAX_WORD_BYTES
            )
            for _ in range(3):
                forced_splits -= _is_utf8_continuation(data[forced_splits])
            starts = np.union1d(starts, forced_splits)
        return from_byte_buffer(data, starts), np.searchsorted(starts, text_starts)

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self.rules:
            texts = pa.array(self._rewriter.normalize(texts.to_pylist()), pa.string())
        else:
            texts = pc.if_else(
                pc.equal(texts, ""),
                texts,
                pc.binary_join_element_wise(self.prefix, texts, ""),
            )
        return pc.replace_substring(texts, _SPACE_MARK, " ")

    @cached_property
    def _rewriter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.rules)


class PieceModel:
    """A unigram or BPE vocabulary. Pieces use literal spaces instead of the SentencePiece whitespace marker."""

    def __init__(self, content: bytes):
        processor = SentencePieceProcessor(model_proto=content)
        model_fields = _parse_protobuf_fields(content)
        trainer_spec, normaliser_spec = (
            dict(_parse_protobuf_fields(dict(model_fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER)
        )
        piece_types = {
            dict(_parse_protobuf_fields(entry)).get(_PIECE_KIND)
            for field_number, entry in model_fields
            if field_number == _PIECE
        }
        if trainer_spec.get(_MODEL_KIND, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise InputError("Only unigram and BPE models are supported")
        if trainer_spec.get(_WHITESPACE_AS_SUFFIX_FIELD) or piece_types & {
            _USER_DEFINED,
            _UNUSED,
        }:
            raise InputError(
                "Models with trailing space marks, or user-defined or unused pieces, are not supported"
            )
        self.is_bpe = trainer_spec.get(_MODEL_KIND) == _BPE
        self.prefix = " " if normaliser_spec.get(_ADDS_PREFIX, True) else ""
        self.unknown_id = processor.unk_id()
        self._rules = (
            content
            if normaliser_spec.get(_CHARACTER_MAP)
            or normaliser_spec.get(_SQUEEZES_SPACES, True)
            else None
        )
        self.surfaces: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        self._pieces: dict[str, tuple[int, float]] = {}
        for piece_id in range(processor.get_piece_size()):
            if processor.is_byte(piece_id):
                surface = bytes.fromhex(processor.id_to_piece(piece_id)[3:-1])
                self.byte_ids[surface[0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surface = processor.decode([piece_id]).encode()
            else:
                surface = (
                    processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
                )
                self._pieces[surface.decode()] = piece_id, processor.get_score(piece_id)
            self.surfaces.append(surface)
        self.longest = max(map(len, self._pieces), default=1)
        self.unknown_score = (
            min((score for _, score in self._pieces.values()), default=0.0) - 10
        )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a local model file, defaulting to the 32,000-piece model in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE), "rb"
        ) as file:
            return cls(file.read())

    def splitter(self) -> WordSplitter:
        can_split = np.tile(~_is_utf8_continuation(np.arange(256)), 256)
        encoded_pieces = [piece.encode() for piece in self._pieces]
        can_split[
            list(
                {
                    left << 8 | right
                    for data in encoded_pieces
                    for left, right in zip(data, data[1:])
                }
            )
        ] = False
        return WordSplitter(can_split, self.prefix, self._rules)

    @cached_property
    def table(self) -> pa.Table:
        """The vocabulary table: ``piece`` and ``id``, plus ``score`` (unigram) or the ``_build_merge_rules`` columns (BPE)."""
        if not self.is_bpe:
            rows = [(piece, *entry) for piece, entry in self._pieces.items()]
            column_types = {"score": pa.float64()}
        else:
            scores = sorted({score for _, score in self._pieces.values()}, reverse=True)
            rank_by_score = {score: rank for rank, score in enumerate(scores, 1)}
            rules = _build_merge_rules(
                {
                    piece: rank_by_score[score]
                    for piece, (_, score) in self._pieces.items()
                }
            )
            rows = [
                (piece, piece_id, *rules[piece])
                for piece, (piece_id, _) in self._pieces.items()
                if piece in rules
            ]
            column_types = dict.fromkeys(("tail", "place", "first", "last"), pa.int32())
        schema = pa.schema({"piece": pa.string(), "id": pa.int32(), **column_types})
        return pa.table(
            [
                [row[column_index] for row in rows]
                for column_index in range(len(schema))
            ],
            schema=schema,
        )


class Merge(NamedTuple):
    """The final BPE merge of a piece, whose merge sequence is the same wherever it occurs. Lower ranks apply first.

    The merge joins ``head`` and ``tail`` at the effective rank ``due``. Up to rank ``tail_free`` the tail is
    still a separate symbol, and could merge with the text after the piece instead.
    """

    head: str
    tail: str
    due: int
    tail_free: int


def _find_last_merge(piece: str, ranks: dict[str, int]) -> Merge | None:
    """Run BPE on a piece and return the final merge, or None if it is a single character or BPE cannot build it."""
    symbols = list(piece)
    ready_ranks = [0] * len(piece)
    tail_free_ranks = {}
    merge = None
    while len(symbols) > 1:
        rank, index = min(
            (ranks.get(left + right, _INFINITE_RANK), index)
            for index, (left, right) in enumerate(pairwise(symbols))
        )
        if rank == _INFINITE_RANK:
            return None
        tail_free_ranks[symbols[-1]] = max(tail_free_ranks.get(symbols[-1], 0), rank)
        # A merge can have higher priority than the merges that build its parts; it is then deferred until its tail exists.
        effective_rank = (
            max(rank, ready_ranks[index + 1])
            if ready_ranks[index + 1] >= ready_ranks[index]
            else rank
        )
        merge = Merge(
            symbols[index],
            symbols[index + 1],
            effective_rank,
            tail_free_ranks[symbols[-1]],
        )
        symbols[index : index + 2] = [merge.head + merge.tail]
        ready_ranks[index : index + 2] = [max(rank, *ready_ranks[index : index + 2])]
    return merge


def _build_merge_rules(ranks: dict[str, int]) -> dict[str, tuple[int, int, int, int]]:
    """Map each piece that BPE can build to its ``tail`` length, its ``place`` and a ``first`` to ``last`` range.

    ``place`` is the piece's pre-order index in a forest where each piece is a child of its tail. A piece forms when
    the text before its tail, tokenised on its own, ends in a piece whose index is in the range: either its head, or
    a piece that would merge with the head too late to take precedence. Visiting children in descending
    ``tail_free`` order makes those indices contiguous.
    """
    merges = {
        piece: merge for piece in ranks if (merge := _find_last_merge(piece, ranks))
    }
    children = defaultdict(list)
    for piece in sorted(merges, key=lambda piece: -merges[piece].tail_free):
        children[merges[piece].tail].append(piece)
    preorder_indices, subtree_ends = {}, {}

    def index_subtree(piece: str) -> None:
        preorder_indices[piece] = len(preorder_indices)
        for child in children[piece]:
            index_subtree(child)
        subtree_ends[piece] = len(preorder_indices) - 1

    for character in sorted(set("".join(ranks))):
        index_subtree(character)
    rules = {piece: (0, index, 0, 0) for piece, index in preorder_indices.items()}
    for piece, (head, tail, effective_rank, _) in merges.items():
        num_later_merges = bisect_left(
            children[head], -effective_rank, key=lambda child: -merges[child].tail_free
        )
        range_end = (
            subtree_ends[children[head][num_later_merges - 1]]
            if num_later_merges
            else preorder_indices[head]
        )
        rules[piece] = (
            len(tail),
            preorder_indices[piece],
            preorder_indices[head],
            range_end,
        )
    return rules


def _parse_protobuf_fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into ``(field number, raw value)`` pairs."""
    stream, fields = io.BytesIO(message), []

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        fields.append(
            (
                field_number,
                (
                    stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
                    if wire_type
                    else read_varint()
                ),
            )
        )
    return fields


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
