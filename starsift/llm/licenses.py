"""Licence detection using templates with optional and replaceable regions.

Templates use the markup of the SPDX licence list. ``<<beginOptional>>...<<endOptional>>`` may be absent and
may be nested. ``<<var;name="...";match="a|b c">>`` matches one of the listed alternatives; any other pattern
matches up to 16 arbitrary words. All remaining words are mandatory, so a single changed word prevents a match.
Case (A-Z), ASCII punctuation and whitespace are ignored.

Each template is compiled into a word-level NFA. Hashes of the template prefixes select a few candidate
positions, which the automaton then verifies against the actual words. No shuffle is needed.
A null or empty text has no words and no matches, and texts are never truncated.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.errors import InputError
from starsift.llm.license_templates import LICENSE_PHRASES, TEMPLATES
from starsift.llm.tasks import broadcast_object, text, make_text_udf, expand_struct
from starsift.llm.words import NOT_PUNCTUATION, Words

MAX_REPLACED_WORDS = 16

Match = tuple[int, str, int, int, float]
_MATCHES_SCHEMA = (
    "array<struct<template: int, label: string, start: long, end: long, score: double>>"
)
_PREFIX_WORDS = 3
_FILTER_BITS = 20
_WILDCARD = None


class TemplateAutomaton:
    """A template compiled to an NFA with word, wildcard and epsilon transitions, which only lead to later states."""

    def __init__(self, template: str):
        self._moves: list[dict[bytes | None, list[int]]] = [{}]
        self._skips: list[list[int]] = [[]]
        optional_starts = []
        for index, part in enumerate(re.split(r"<<(.*?)>>", template, flags=re.DOTALL)):
            if index % 2 == 0:
                self._chain(self._last, _words(part))
            elif part.startswith("beginOptional"):
                optional_starts.append(self._last)
            elif part == "endOptional" and optional_starts:
                self._join([optional_starts.pop(), self._last])
            elif var_match := re.fullmatch(r'var;.*?match="(.*)"', part, re.DOTALL):
                self._replaceable(var_match[1])
            else:
                raise InputError(f"Unexpected <<{part}>> in a licence template")
        if optional_starts:
            raise InputError("An optional region of a licence template does not end")

    def openings(self) -> set[tuple[bytes, ...]]:
        """Return every possible prefix of a match, up to three words or the first wildcard.

        A match must start with a literal word, so a leading wildcard region is treated as empty.
        """
        prefixes = set()
        stack = [((), self._reach({0: 0}))]
        while stack:
            prefix, states = stack.pop()
            next_words = {word for state in states for word in self._moves[state]}
            if self._last in states and not prefix:
                raise InputError("A licence template needs mandatory wording")
            if (
                len(prefix) == _PREFIX_WORDS
                or self._last in states
                or (prefix and _WILDCARD in next_words)
            ):
                prefixes.add(prefix)
            else:
                stack += [
                    ((*prefix, word), self._step(states, word, False))
                    for word in next_words - {_WILDCARD}
                ]
        return prefixes

    def match(self, words: Iterable[bytes]) -> tuple[int, int] | None:
        """Return the length and literal word count of the best match at the start of ``words``, or None."""
        best_match, states = None, self._reach({0: 0})
        for length, word in enumerate(words, 1):
            states = self._step(states, word, length > 1)
            if not states:
                break
            if states.get(self._last, 0) > (best_match[1] if best_match else 0):
                best_match = length, states[self._last]
        return best_match

    @property
    def _last(self) -> int:
        return len(self._moves) - 1

    def _new_state(self) -> int:
        self._moves.append({})
        self._skips.append([])
        return self._last

    def _chain(self, state: int, words: Sequence[bytes | None]) -> int:
        for word in words:
            self._moves[state].setdefault(word, []).append(self._new_state())
            state = self._last
        return state

    def _join(self, states: Iterable[int]) -> None:
        join_state = self._new_state()
        for state in states:
            self._skips[state].append(join_state)

    def _replaceable(self, pattern: str) -> None:
        start = self._last
        if re.search(r"[\\()\[\]{}*+?]", pattern):
            self._join(
                range(start, self._chain(start, [_WILDCARD] * MAX_REPLACED_WORDS) + 1)
            )
        else:
            self._join(
                [
                    self._chain(start, _words(alternative))
                    for alternative in pattern.split("|")
                ]
            )

    def _step(
        self, states: dict[int, int], word: bytes, allow_wildcard: bool
    ) -> dict[int, int]:
        """Consume one word and return the next states, each with the highest literal word count of any path to it."""
        next_states: dict[int, int] = {}
        for state, literal_count in states.items():
            for symbol, increment in (
                ((word, 1), (_WILDCARD, 0)) if allow_wildcard else ((word, 1),)
            ):
                for target in self._moves[state].get(symbol, ()):
                    next_states[target] = max(
                        next_states.get(target, 0), literal_count + increment
                    )
        return self._reach(next_states)

    def _reach(self, states: dict[int, int]) -> dict[int, int]:
        stack = list(states)
        while stack:
            state = stack.pop()
            for target in self._skips[state]:
                if states.get(target, -1) < states[state]:
                    states[target] = states[state]
                    stack.append(target)
        return states


class TemplateSet:
    """Compiled templates, indexed by the hashes of their prefixes."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self._labels = [label for label, _ in templates]
        self._automata = [TemplateAutomaton(template) for _, template in templates]
        self._by_opening: dict[int, set[int]] = {}
        self._widths = set()
        for template_id, automaton in enumerate(self._automata):
            for prefix in automaton.openings():
                _, hashes = Words.of(
                    pa.array([b" ".join(prefix)]), NOT_PUNCTUATION
                ).windows(len(prefix))
                self._by_opening.setdefault(int(hashes[0]), set()).add(template_id)
                self._widths.add(len(prefix))
        self._possible = np.zeros(2**_FILTER_BITS, bool)
        self._possible[
            [prefix_hash >> (64 - _FILTER_BITS) for prefix_hash in self._by_opening]
        ] = True

    def scan(self, words: Words) -> list[list[Match]]:
        """Return each text's matches, sorted by start position and then by template index."""
        candidates = defaultdict(set)
        for width in self._widths:
            positions, hashes = words.windows(width)
            is_candidate = self._possible[hashes >> np.uint64(64 - _FILTER_BITS)]
            for position, prefix_hash in zip(
                positions[is_candidate].tolist(), hashes[is_candidate].tolist()
            ):
                candidates[position].update(self._by_opening.get(prefix_hash, ()))
        data = words.data.tobytes()
        starts = words.starts
        ends = words.ends
        matches: list[list[Match]] = [[] for _ in words.counts]
        for position, template_id in sorted(
            (position, template_id)
            for position, template_ids in candidates.items()
            for template_id in template_ids
        ):
            row = words.rows[position]
            remaining_words = (
                data[starts[word_index] : ends[word_index]]
                for word_index in range(position, words.offsets[row + 1])
            )
            if match := self._automata[template_id].match(remaining_words):
                (length, literal_count), start = match, position - int(
                    words.offsets[row]
                )
                matches[row].append(
                    (
                        template_id,
                        self._labels[template_id],
                        start,
                        start + length,
                        literal_count / length,
                    )
                )
        return matches


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = (*LICENSE_PHRASES, *TEMPLATES),
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all matches of the ``(label, template)`` pairs.

    Each match has the ``template`` index, its ``label``, the ``start`` and ``end`` word positions (zero-based,
    end exclusive), and a ``score``: the fraction of those words matched literally rather than by a wildcard.
    Matches may overlap; for each template and start position, only the one with the most literal words is returned.
    """
    broadcast_templates = broadcast_object(docs.sparkSession, TemplateSet(templates))

    def match_licenses(texts: pa.Array) -> tuple[np.ndarray, list[list[Match]]]:
        words = Words.of(texts, NOT_PUNCTUATION)
        return words.counts, broadcast_templates.value.scan(words)

    return expand_struct(
        docs,
        make_text_udf(match_licenses, f"n_words long, licenses {_MATCHES_SCHEMA}")(
            text()
        ),
    )


def _words(template_text: str) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", template_text.encode().lower())
