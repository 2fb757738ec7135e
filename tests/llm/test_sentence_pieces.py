import itertools
import os
import random
import re
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from starsift.errors import InputError
from starsift.llm import queries
from starsift.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel
from starsift.llm.sentence_pieces import decode, encode, segment_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_only_adds_columns,
    documents,
    collect_by_doc_id,
    edge_case_documents,
)

UNIGRAM, BPE, WORD = 1, 2, 3


@pytest.fixture(scope="module")
def model_file():
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_FILE).read_bytes()


def build_model_proto(model_type, scores, squeeze_spaces=False):
    """Serialize a SentencePiece model protobuf with <unk>, the given pieces, the model type and the whitespace flag."""

    def encode_field(field_number, payload):
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    pieces = [
        encode_field(1, piece.encode()) + struct.pack("<Bf", 2 * 8 + 5, score)
        for piece, score in scores.items()
    ]
    vocab_bytes = b"".join(
        encode_field(1, piece)
        for piece in [encode_field(1, b"<unk>") + bytes([3 * 8, 2]), *pieces]
    )
    return (
        vocab_bytes
        + encode_field(2, bytes([3 * 8, model_type]))
        + encode_field(3, bytes([4 * 8, squeeze_spaces]))
    )


def assert_matches_sentencepiece(spark, model_proto, texts, common_words):
    reference_tokenizer = SentencePieceProcessor(model_proto=model_proto)
    actual = collect_by_doc_id(
        encode(documents(spark, texts), PieceModel(model_proto), common_words), "ids"
    )
    assert actual == [
        None if text is None else reference_tokenizer.encode(text) for text in texts
    ]


def test_token_ids_match_sentencepiece_for_common_and_rare_words(
    spark, small_dir, model_file
):
    piece_texts = [
        surface.decode() for surface in PieceModel(model_file).surfaces[259:]
    ]
    random_texts = [
        "".join(random.Random(seed).choices(piece_texts, k=60)) for seed in range(150)
    ]
    char_runs = [
        f"a{character * count}b" for character in " =.\r▁" for count in range(1, 40)
    ]
    sample_texts = collect_by_doc_id(queries.read_table(spark, small_dir), "text")
    texts = [
        *sample_texts,
        *random_texts,
        *char_runs,
        *(text for text in EDGE_CASE_TEXTS if text != "x" * 70_000),
    ]
    assert_matches_sentencepiece(spark, model_file, texts, common_words=2000)


@pytest.mark.parametrize("seed", [0, 1])
def test_bpe_matches_sentencepiece_with_random_merge_order_and_ties(spark, seed):
    rng = random.Random(seed)
    pieces = [
        "".join(letters)
        for length in range(1, 7)
        for letters in itertools.product("ab▁", repeat=length)
    ]
    scores = {
        piece: -rng.randrange(8 + 500 * seed)
        for piece in pieces
        if len(piece) == 1 or rng.random() < 0.6
    }
    texts = [
        "".join(rng.choices("aaabbb  ?", k=rng.randrange(40))) for _ in range(2000)
    ]
    assert_matches_sentencepiece(
        spark, build_model_proto(BPE, scores), texts, common_words=100 * seed
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(0)
    pieces = [
        "".join(letters)
        for length in range(1, 4)
        for letters in itertools.permutations("abcdefé▁", length)
    ]
    scores = {
        piece: -rng.uniform(1, 9)
        for piece in pieces
        if len(piece) == 1 or rng.random() < 0.5
    }
    texts = [
        f"  {''.join(rng.sample('abcdefé', 7))}{'??' * (i % 2)} " for i in range(500)
    ]
    model_proto = build_model_proto(UNIGRAM, scores, squeeze_spaces=True)
    assert_matches_sentencepiece(spark, model_proto, texts, common_words=50)


def test_merge_rules_are_not_inlined_in_plan_or_copied_into_rows(
    spark, model_file, capsys
):
    model = PieceModel(model_file)
    words_df = spark.range(3).selectExpr("concat('word', id) AS word")
    segment_words(
        words_df,
        ["word"],
        spark.createDataFrame(model.table.select(["piece", "id"])),
        model,
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert len(plan) < len(model.surfaces)
    assert not re.search(r"AS by_id#", plan)


def test_edge_case_rows_and_long_words_round_trip(spark, model_file):
    long_word_df = documents(spark, ["é" * 3000 + "a" + "😀" * 900])
    docs = edge_case_documents(spark).unionByName(
        long_word_df, allowMissingColumns=True
    )
    model = PieceModel(model_file)
    encoded_df = encode(docs, model)
    assert_only_adds_columns(
        encoded_df.filter(decode("ids", model).eqNullSafe(encoded_df["text"])),
        docs,
        ["ids"],
    )


def test_decode_skips_control_and_invalid_ids_and_replaces_malformed_utf8(
    spark, model_file
):
    model = PieceModel(model_file)
    hello_ids = SentencePieceProcessor(model_proto=model_file).encode("hello")
    ids_df = spark.createDataFrame(
        [([1, *hello_ids, None, -1, 10**6, model.byte_ids[0xC3], 2],), ([],), (None,)],
        "ids array<int>",
    )
    assert [text for (text,) in ids_df.select(decode("ids", model)).collect()] == [
        "hello�",
        "",
        None,
    ]


def test_rejects_unsupported_model_type():
    with pytest.raises(InputError):
        PieceModel(build_model_proto(WORD, {"▁a": -1}))
