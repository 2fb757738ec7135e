import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.language import (
    CHUNK_BYTES,
    LanguageModel,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_only_adds_columns,
    documents,
    collect_by_doc_id,
    generate_text,
    edge_case_documents,
)


def greedy_phrases(data, reference):
    num_phrases = 0
    for chunk in (
        data[start : start + CHUNK_BYTES] for start in range(0, len(data), CHUNK_BYTES)
    ):
        while chunk:
            length = 1
            while length < len(chunk) and chunk[: length + 1] in reference:
                length += 1
            chunk = chunk[length:]
            num_phrases = num_phrases + 1
    return num_phrases


@given(
    st.text("abé ", max_size=60),
    st.lists(st.text("abcé ", max_size=40), min_size=1, max_size=4),
    st.integers(1, 40),
)
@settings(deadline=None, database=None, max_examples=60)
def test_automaton_phrase_counts_match_naive_longest_match(reference, texts, repeats):
    texts = [texts[0] * repeats, *texts[1:]]
    phrase_counts = LanguageModel({"only": reference.encode()}).phrases(pa.array(texts))
    assert phrase_counts.tolist() == [
        [greedy_phrases(text.encode(), reference.encode()) for text in texts]
    ]


def labeled_documents(spark, counts, copies=1):
    langs = [lang for lang, count in zip(SYLLABLES, counts) for _ in range(count)]
    return documents(
        spark,
        [generate_text(seed, 150, lang) for seed, lang in enumerate(langs)] * copies,
        lang=langs * copies,
    )


def test_prediction_uses_full_text_and_handles_class_imbalance(spark):
    model = LanguageModel.fit(labeled_documents(spark, (200, 1, 5)))
    mostly_south = f"{generate_text(0, 1000)} {generate_text(1, 5000, 'south')}"
    texts = [
        *(generate_text("new", 12, lang).upper() for lang in SYLLABLES),
        mostly_south,
        None,
        "",
        "12 😀 !",
        "漢字だけの文章",
    ]
    *predictions, unseen_lang_prediction = collect_by_doc_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert [lang for lang, _ in predictions] == [
        *SYLLABLES,
        "south",
        "und",
        "und",
        "und",
    ]
    assert [round(score) for _, score in predictions] == [1, 1, 1, 1, 0, 0, 0]
    assert unseen_lang_prediction[0] in SYLLABLES and unseen_lang_prediction[1] < 0.01
    assert collect_by_doc_id(
        filter_by_language_score(documents(spark, texts, lang=None), model), "lang"
    ) == [*SYLLABLES, "south"]


def test_reference_sample_is_bounded_and_independent_of_duplicates_and_partitioning(
    spark,
):
    baseline_model = LanguageModel.fit(
        labeled_documents(spark, (40, 40, 1)), reference_bytes=3000
    )
    model_with_duplicates = LanguageModel.fit(
        labeled_documents(spark, (40, 40, 1), copies=3).repartition(7),
        reference_bytes=3000,
    )
    assert baseline_model.references == model_with_duplicates.references
    assert [
        len(reference) == 3000 for reference in baseline_model.references.values()
    ] == [False, True, True]


def test_breaks_ties_alphabetically():
    languages, scores = LanguageModel({"b": b"some words", "a": b"some words"}).predict(
        pa.array(["some words"])
    )
    assert (languages[0], round(scores[0], 6)) == ("a", 0.5)


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, ["words", "123", None], lang=None)
    model = LanguageModel.fit(docs_df)
    assert (
        collect_by_doc_id(identify_languages(docs_df, model), "lang_pred", "score")
        == [("und", 0)] * 3
    )
    assert collect_by_doc_id(filter_by_language_score(docs_df, model), "text") == [
        "words"
    ]


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    predictions_df = (
        queries.language_id(spark, medium_dir)
        .filter("held_out")
        .join(queries.read_table(spark, medium_dir), "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_preserves_edge_case_rows(spark):
    docs_df = edge_case_documents(spark)
    assert_only_adds_columns(
        identify_languages(docs_df, LanguageModel.fit(docs_df)),
        docs_df,
        ["lang_pred", "score"],
    )
