import random
from collections import Counter
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.errors import InputError
from starsift.llm import jaccard, shingle_profiles
from starsift.llm.divide_skip import InvertedIndex, merge_skip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    blank_words,
    documents,
    collect_by_doc_id,
    generate_text,
    edge_case_documents,
)
from tests.support import settings as spark_settings
from tests.support import values

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=12
)


@given(SETS_STRATEGY, st.integers(1, 12))
@settings(deadline=None, database=None)
def test_merge_skip_finds_all_ids_meeting_min_weight(posting_lists, min_weight):
    weights = [1 + i % 3 for i in range(len(posting_lists))]
    totals = Counter(
        set_id
        for ids, weight in zip(posting_lists, weights)
        for set_id in [*ids] * weight
    )
    expected = {
        set_id: total for set_id, total in totals.items() if total >= min_weight
    }
    assert (
        merge_skip([sorted(ids) for ids in posting_lists], weights, min_weight)
        == expected
    )


@given(SETS_STRATEGY, st.sets(st.integers(0, 30), min_size=1), st.integers(1, 8))
@settings(deadline=None, database=None)
def test_divide_skip_finds_all_sets_meeting_min_overlap(sets, query, min_overlap):
    index = InvertedIndex(
        np.array([token for tokens in sets for token in tokens]),
        np.array([*map(len, sets)]),
    )
    expected = {
        set_id: len(tokens & query)
        for set_id, tokens in enumerate(sets)
        if len(tokens & query) >= min_overlap
    }
    assert dict(zip(*index.search(np.array(sorted(query)), min_overlap))) == expected


def brute_force_components(texts, shingle_size, threshold):
    tokenized = [blank_words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and overlap >= threshold * (len(a) + len(b) - overlap)

    neighbors = [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    components = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbors[node]
    return [
        (len(shingle_sets[i]), components[i], len(neighbors[i]))
        for i in range(len(texts))
    ]


def near_duplicate_texts():
    """Generate star and chain clusters near the threshold, a heavily duplicated text, boilerplate and low-vocabulary texts."""
    rng = random.Random(0)

    def mutate_text(text, num_edits, use_unique_words):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = (
                f"own{rng.random()}" if use_unique_words else rng.choice("abc")
            )
        return " ".join(words[: len(words) - rng.randrange(3)])

    texts = [*EDGE_CASE_TEXTS, "ONE", "two words", *[generate_text("hot")] * 60]
    texts += [
        mutate_text(generate_text(i % 3), rng.randrange(4), use_unique_words=i % 2)
        for i in range(180)
    ]
    chain = [generate_text("chain", 120)]
    for _ in range(40):
        chain.append(mutate_text(chain[-1], 1, use_unique_words=True))
    texts += [
        *chain,
        *(
            f"{generate_text('footer', 40)} {generate_text(i + 10, i % 8)}"
            for i in range(50)
        ),
    ]
    texts += [" ".join(rng.choices("xy", k=rng.randrange(14))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, cramped", [(3, "0.9", False), (5, "0.8", True), (2, "0.5", True)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, threshold, cramped
):
    if cramped:
        monkeypatch.setattr(jaccard, "CELL_TOKENS", 700)
        monkeypatch.setattr(shingle_profiles, "CENSUS_BYTES", 5000)
    texts = near_duplicate_texts()
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1" if width == 5 else "10m"}
    ):
        clustered_df = jaccard.cluster_similar_documents(
            documents(spark, texts), width, float(threshold)
        )
        actual = collect_by_doc_id(
            clustered_df, "n_shingles", "component_id", "n_links"
        )
    assert actual == brute_force_components(texts, width, Fraction(threshold))


@pytest.mark.parametrize("crowded_cells", [2, jaccard.CROWDED_CELLS])
def test_skipping_already_connected_pairs_preserves_components(
    spark, monkeypatch, crowded_cells
):
    monkeypatch.setattr(jaccard, "CROWDED_CELLS", crowded_cells)
    monkeypatch.setattr(jaccard, "CELL_TOKENS", 40)
    # Subsets of a small vocabulary share their rarest tokens with many sets, but true matches are sparse and far apart.
    texts = [
        *near_duplicate_texts(),
        *(
            " ".join(random.Random(seed).sample("defghijklmnopqrstu", 9))
            for seed in range(500)
        ),
    ]
    component_ids = sorted(
        {
            component
            for _, component, _ in brute_force_components(texts, 1, Fraction("0.8"))
        }
    )
    with mock.patch.object(jaccard, "_forests", wraps=jaccard._forests) as forests_spy:
        assert collect_by_doc_id(
            jaccard.drop_near_duplicates(documents(spark, texts), 1, 0.8), "text"
        ) == [texts[i] for i in component_ids]
    assert forests_spy.call_count == 2


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    prefix = "a b c d e f g h i"
    clustered_df = jaccard.cluster_similar_documents(
        documents(spark, [f"{prefix} x", f"{prefix} y", prefix, f"{prefix} v w"]),
        1,
        0.9,
    )
    assert collect_by_doc_id(clustered_df, "component_id", "n_links") == [
        (0, 1),
        (0, 1),
        (0, 2),
        (3, 0),
    ]


def test_clusters_null_ids_and_duplicate_rows_as_regular_documents(spark):
    docs_df = documents(
        spark, ["a b", "a b", "a b", "c", "d", "d"], [None, 7, 7, None, 7, 9]
    )
    assert values(
        jaccard.cluster_similar_documents(docs_df), "doc_id", "component_id", "n_links"
    ) == [(None, None, 0), (None, 7, 2), (7, 7, 1), (7, 7, 2), (7, 7, 2), (9, 7, 1)]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = edge_case_documents(spark)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    duplicate_id = len(EDGE_CASE_TEXTS) - 4
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(deduplicated_df.collect()) == Counter(
        {row for row in docs_df.collect() if row.doc_id != duplicate_id}
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(InputError):
        jaccard.cluster_similar_documents(documents(spark, []), threshold=0)
