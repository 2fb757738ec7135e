import random

import pyarrow as pa
import pytest

from starsift.errors import InputError
from starsift.llm import queries
from starsift.llm.license_templates import TEMPLATES
from starsift.llm.licenses import TemplateSet, find_licenses
from starsift.llm.words import NOT_PUNCTUATION, Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_only_adds_columns,
    document_table,
    collect_by_doc_id,
    plain_words,
    save_tables,
    edge_case_documents,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The copyright holder is fictional.
BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
 *  Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
 {}
THIS SOFTWARE IS PROVIDED BY EXAMPLE WIDGETS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""
ENDORSEMENT_CLAUSE = """3. Neither the name of Example Widgets, Inc. nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""


def matches(templates, *texts):
    matches_by_text = TemplateSet(templates).scan(
        Words.of(pa.array(texts), NOT_PUNCTUATION)
    )
    return [[match[1:] for match in text_matches] for text_matches in matches_by_text]


def test_allows_optional_and_variable_regions_but_requires_mandatory_words():
    template = """Use <<beginOptional>>and <<beginOptional>>freely<<endOptional>> share<<endOptional>> this
        <<var;name="kind";original="work";match="work|source code">> of <<var;name="owner";match=".+">> at will."""
    texts = [
        "use this work of at will",
        "So: USE and share this source-code of Jo Doe, at will!",
    ]
    texts += [
        "use freely share this work of X at will",
        "use this code of X at will",
        "use this work of X at whim",
    ]
    texts += [
        f"use and freely share this work of {'x ' * count}at will" for count in (16, 17)
    ]
    assert matches([("own", template)], *texts, "use this work", "of X at will") == [
        [("own", 0, 6, 1)],
        [("own", 1, 12, 9 / 11)],
        [],
        [],
        [],
        [("own", 0, 25, 9 / 25)],
        [],
        [],
        [],
    ]


def test_leading_and_trailing_variable_regions_consume_no_words():
    placeholder = '<<var;name="x";match=".*">>'
    assert matches(
        [("own", f"{placeholder} grants {placeholder}")], "someone grants nothing"
    ) == [[("own", 1, 2, 1)]]


def test_distinguishes_related_licenses_and_rejects_modified_text():
    texts = [
        BSD_LICENSE_TEXT.format(""),
        BSD_LICENSE_TEXT.format(ENDORSEMENT_CLAUSE),
        BSD_LICENSE_TEXT.format("").replace("are permitted", "are not permitted"),
    ]
    texts += [
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 3"
    ]
    texts += [
        "the GNU General Public Licence v2",
        "// SPDX-License-Identifier: AGPL-3.0-only",
    ]
    labels = [
        [label for label, *_ in text_matches]
        for text_matches in matches(TEMPLATES, *texts)
    ]
    assert labels == [
        ["bsd-2-clause"],
        ["bsd-3-clause"],
        [],
        ["lgpl-3"],
        ["gpl-2"],
        ["agpl-3"],
    ]


@pytest.mark.parametrize(
    "template",
    [
        "",
        "a <<endOptional>>",
        "a <<beginOptional>> b",
        "a <<other>>",
        "<<beginOptional>>a<<endOptional>>",
    ],
)
def test_rejects_invalid_template(template):
    with pytest.raises(InputError):
        TemplateSet([("own", template)])


def test_license_scan_counts_all_phrase_occurrences(spark, tmp_path):
    fragments = [
        "Under the",
        "MIT",
        "License,",
        "apache",
        "Version",
        "2.0",
        "20",
        "CC",
        "BY-NC",
        "by_nc",
        "é",
        "mit-license",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(random.Random(seed).choices(fragments, k=seed * 5))
            for seed in range(150)
        ),
    ]
    result_df = queries.license_scan(
        spark, save_tables(tmp_path, documents=document_table(texts))
    )
    for text, (*phrase_stats, labels, score) in zip(
        texts, collect_by_doc_id(result_df, *result_df.columns[1:]), strict=True
    ):
        words = plain_words(text)
        occurrences = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in occurrences]
        expected_labels = sorted({label for _, label in occurrences})
        assert phrase_stats == [
            len(words),
            len(occurrences),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(expected_labels),
        ]
        assert set(expected_labels) <= set(labels.split(",")) and score == bool(labels)


def test_preserves_edge_case_rows(spark):
    docs_df = edge_case_documents(spark)
    assert_only_adds_columns(find_licenses(docs_df), docs_df, ["n_words", "licenses"])
