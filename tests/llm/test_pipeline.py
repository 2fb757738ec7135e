import pyarrow as pa

import corpus_pipeline
from starsift.llm.piece_model import PieceModel
from starsift.llm.sentence_pieces import decode
from tests.llm.corpus import (
    document_table,
    generate_text,
    save_tables,
    edge_case_documents,
)
from tests.support import values

BENCHMARK = pa.table({"item_id": [1], "text": [generate_text("question", 30)]})


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [
        generate_text(seed, 200, "south" if seed % 2 else "north") for seed in range(8)
    ]
    # The password is a dummy value, not a real credential.
    text_with_secret = f"{generate_text('leak')} password = 'correct-horse-9'"
    rejected_texts = [
        None,
        "12345",
        clean_texts[0],
        f"{clean_texts[2]} and more",
        f"{generate_text('answer')} {generate_text('question', 12).upper()}",
    ]
    langs = ["north", "south"] * 4 + [None] * 6
    docs = document_table([*clean_texts, text_with_secret, *rejected_texts], lang=langs)
    encoded_df = corpus_pipeline.run(
        spark, save_tables(tmp_path, documents=docs, benchmark=BENCHMARK)
    )
    expected = [*clean_texts, f"{generate_text('leak')} password = '[REDACTED]'"]
    actual = values(
        encoded_df,
        "doc_id",
        decode("ids", PieceModel.load()).alias("text"),
        "round_trip",
    )
    assert actual == [(doc_id, text, True) for doc_id, text in enumerate(expected)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = save_tables(
        tmp_path, documents=document_table([]), benchmark=BENCHMARK[:0]
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    docs = edge_case_documents(spark)
    data_dir = save_tables(tmp_path, benchmark=BENCHMARK)
    *filtered_dfs, encoded_df = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    for result_df in filtered_dfs:
        assert result_df.dtypes == docs.dtypes and {
            row.score for row in result_df.collect()
        } == {"theirs"}
    assert [row.round_trip for row in encoded_df.collect()] == [True] * docs.count()
