import random

import pytest

from starsift.llm import decontamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_only_adds_columns,
    documents,
    collect_by_doc_id,
    plain_words,
    get_executed_plan,
    generate_text,
    edge_case_documents,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def naive_contamination_search(text, items, ngram_size):
    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("index_bytes", [decontamination.MAX_INDEX_BYTES, 2000])
def test_single_and_multi_pass_results_match_naive_search(spark, index_bytes):
    rng = random.Random(0)

    def random_text(num_words):
        return "".join(
            rng.choice("abcdÉéB") + rng.choice([" ", "-", "_\n"])
            for _ in range(num_words)
        )

    items = [(i % 12, random_text(3 + i % 9)) for i in range(24)]
    items += [
        (50, None),
        (51, " ... "),
        (None, "Two words"),
        (52, "same"),
        (52, "same"),
        (53, generate_text("long", 9)),
    ]
    texts = [*EDGE_CASE_TEXTS, *(random_text(i) for i in range(150))]
    result_df = decontamination.find_contamination(
        documents(spark, texts), benchmark(spark, items), 4, index_bytes
    )
    for text, (n_words, n_hit, item_ids, spans) in zip(
        texts, collect_by_doc_id(result_df, *result_df.columns[-4:]), strict=True
    ):
        hit_positions = [
            position for span in spans for position in range(span["start"], span["end"])
        ]
        assert (n_words, hit_positions, item_ids) == naive_contamination_search(
            text, items, 4
        ) and n_hit == len(hit_positions)


def test_drops_documents_without_shuffle_and_redacts_spans(spark):
    item_text = "one two three four five six seven eight nine ten eleven"
    nine_words = " ".join(item_text.split()[:9])
    docs_df = documents(
        spark,
        [
            f"Voilà: {item_text.upper().replace(' ', ', ')}! Fin {item_text}",
            nine_words,
            "ten eleven",
            None,
        ],
    )
    items_df = benchmark(spark, [(1, item_text)])
    clean_df = decontamination.drop_contaminated(docs_df, items_df)
    redacted_df = decontamination.redact_contamination(docs_df, items_df)
    assert clean_df.columns == redacted_df.columns == docs_df.columns
    assert (
        get_executed_plan(clean_df).count("Exchange"),
        get_executed_plan(clean_df).count("EvalPython"),
    ) == (get_executed_plan(docs_df).count("Exchange"), 1)
    assert collect_by_doc_id(clean_df, "text") == [nine_words, "ten eleven", None]
    assert collect_by_doc_id(redacted_df, "text") == [
        "Voilà: [removed]! Fin [removed]",
        nine_words,
        "ten eleven",
        None,
    ]


def test_preserves_edge_case_rows_with_empty_benchmark(spark):
    docs_df = edge_case_documents(spark)
    result_df = decontamination.find_contamination(
        docs_df, benchmark(spark, [])
    ).filter("n_hit = 0")
    assert_only_adds_columns(
        result_df, docs_df, ["n_words", "n_hit", "item_ids", "spans"]
    )
