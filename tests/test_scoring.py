"""Test batch inference over reviews with a user-supplied model."""

import json
import math
import struct

import pytest

from starsift import schemas
from starsift.errors import InputError
from starsift.models.scorers import ModelScorer
from starsift.models.transformer import TransformerModel
from starsift.plans.modelling import score_reviews
from starsift.queries.sentiment import MODEL_FOLDER_SETTING, score_sentiment_pretrained
from tests.support import settings, table, values


def test_model_receives_untruncated_texts_in_bounded_batches(spark):
    def stub_model(texts):
        return [(f"{len(texts) <= 2} {text[-3:]}", len(text)) for text in texts]

    texts = [" a ", None, "", "x" * 50_000 + "end", " a ", "b"]
    reviews = table(
        spark,
        schemas.SCORED_REVIEWS,
        [{"review": text} for text in texts],
        sentiment_label="stale",
    )
    scored = ModelScorer(stub_model, batch_size=2).score(reviews.coalesce(1))
    assert [
        row[1:]
        for row in values(scored, "review_id", "sentiment_label", "sentiment_score")
    ] == [
        (None, None) if text is None else (f"True {text[-3:]}", len(text))
        for text in texts
    ]


def test_failed_run_resumes_without_rescoring_saved_reviews(spark, tmp_path):
    def failing_model(texts):
        if "89" in texts:
            raise RuntimeError("out of memory")
        return [("first run", 1.0)] * len(texts)

    reviews = spark.range(90).selectExpr("id AS review_id", "string(id) AS review")
    path = str(tmp_path / "scores")
    with pytest.raises(Exception, match="out of memory"):
        score_reviews(reviews, ModelScorer(failing_model), path)
    retry_scorer = ModelScorer(lambda texts: [("second run", 1.0)] * len(texts))
    rows = values(score_reviews(reviews, retry_scorer, path))
    assert [row[0] for row in rows] == list(range(90))
    assert {row[1] for row in rows[:75]} == {"first run"} and {
        row[1] for row in rows[80:]
    } == {"second run"}


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message, to avoid depending on the onnx package."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number * 8) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number * 8 + 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    """Write a toy ONNX model in the export layout. Its logits count 'bad' and 'best' under the attention mask."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    model_dir = tmp_path_factory.mktemp("model")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"bad": 0, "best": 1, "?": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": {"0": "negative", "1": "positive"}})
    )

    float32, int64 = 1, 7

    def make_value_info(name, elem_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, elem_type)))))
        )

    def make_node(op_type, inputs, output, *attribute_fields):
        attributes = (
            [(5, encode_protobuf(*attribute_fields))] if attribute_fields else []
        )
        return encode_protobuf(
            *((1, name) for name in inputs), (2, output), (4, op_type), *attributes
        )

    graph = encode_protobuf(
        (1, make_node("Gather", ["votes", "input_ids"], "cast_votes")),
        (
            1,
            make_node(
                "Cast", ["attention_mask"], "mask", (1, "to"), (3, float32), (20, 2)
            ),
        ),
        (
            1,
            make_node(
                "Einsum",
                ["mask", "cast_votes"],
                "logits",
                (1, "equation"),
                (4, "bt,btc->bc"),
                (20, 3),
            ),
        ),
        (2, "word_votes"),
        (
            5,
            encode_protobuf(
                (1, 3),
                (1, 2),
                (2, float32),
                (8, "votes"),
                (9, struct.pack("<6f", 1, 0, 0, 1, 0, 0)),
            ),
        ),
        (11, make_value_info("input_ids", int64)),
        (11, make_value_info("attention_mask", int64)),
        (12, make_value_info("logits", float32)),
    )
    (model_dir / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    return str(model_dir)


def sigmoid(x):
    return 1 / (1 + math.exp(-x))


def test_long_text_is_scored_across_all_token_windows(model_folder):
    model = TransformerModel(model_folder, max_tokens=4, windows_per_call=3)
    assert model(["best", "fine " * 4 + "bad " * 8]) == [
        ("POSITIVE", pytest.approx(sigmoid(1))),
        ("NEGATIVE", pytest.approx((0.5 + 2 * sigmoid(4)) / 3)),
    ]


def test_exported_model_scores_every_review(spark, odd_dir, model_folder):
    with pytest.raises(InputError, match=MODEL_FOLDER_SETTING):
        score_sentiment_pretrained(spark, odd_dir)
    with settings(spark, {MODEL_FOLDER_SETTING: model_folder}):
        scores = score_sentiment_pretrained(spark, odd_dir)
    reviews = spark.read.parquet(f"{odd_dir}/scored_reviews.parquet").select(
        "review_id", "review"
    )
    rows = values(reviews.join(scores, "review_id"))
    predictions = {review: (label, score) for _, review, label, score in rows}
    assert len(rows) == reviews.count()
    assert predictions["bad bad bad"] == ("NEGATIVE", pytest.approx(sigmoid(3)))
    assert predictions["best banks ever"] == ("POSITIVE", pytest.approx(sigmoid(1)))
    assert predictions[None] == (None, None)
