"""Batch inference with a pretrained transformer for ``ModelScorer``. Requires onnxruntime and tokenizers."""

import json
from pathlib import Path

import numpy as np


class TransformerModel:
    """A sequence classifier exported to ONNX, such as DistilBERT fine-tuned on SST-2.

    ``model_dir`` must contain ``model.onnx``, ``tokenizer.json`` and ``config.json`` (for ``id2label``), and
    must exist on every executor; ``spark-submit --archives`` can distribute it. Files are loaded lazily on
    first use in a task. A text longer than ``max_tokens`` is split into windows rather than truncated, and
    the window probabilities are averaged, weighted by length.
    """

    def __init__(
        self, model_dir: str, max_tokens: int = 512, windows_per_call: int = 64
    ):
        self._folder = Path(model_dir)
        self._max_tokens = max_tokens
        self._windows_per_call = windows_per_call
        self._labels = self._tokenizer = self._session = None

    def __reduce__(self) -> tuple:
        """Pickle only the constructor arguments, so the loaded model is not sent to executors."""
        return type(self), (str(self._folder), self._max_tokens, self._windows_per_call)

    def __call__(self, texts: list[str]) -> list[tuple[str, float]]:
        if self._session is None:
            self._load()
        windows = [
            (text_index, window.ids)
            for text_index, encoding in enumerate(map(self._tokenizer.encode, texts))
            for window in (encoding, *encoding.overflowing)
        ]
        weighted_probs = np.zeros((len(texts), len(self._labels)))
        for start in range(0, len(windows), self._windows_per_call):
            text_indices, token_ids = zip(
                *windows[start : start + self._windows_per_call]
            )
            lengths = np.array([[max(len(window), 1)] for window in token_ids])
            np.add.at(
                weighted_probs,
                list(text_indices),
                self._probabilities(token_ids) * lengths,
            )
        return [
            (self._labels[row.argmax()], float(row.max() / row.sum()))
            for row in weighted_probs
        ]

    def _probabilities(self, windows: tuple[list[int], ...]) -> np.ndarray:
        input_ids = np.zeros((len(windows), max(1, *map(len, windows))), dtype=np.int64)
        attention_mask = np.zeros_like(input_ids)
        for row, window in enumerate(windows):
            input_ids[row, : len(window)] = window
            attention_mask[row, : len(window)] = 1
        inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask,
            "token_type_ids": np.zeros_like(input_ids),
        }
        logits = self._session.run(
            None, {spec.name: inputs[spec.name] for spec in self._session.get_inputs()}
        )[0]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _load(self) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        id2label = json.loads((self._folder / "config.json").read_text())["id2label"]
        self._labels = [id2label[str(index)].upper() for index in range(len(id2label))]
        self._tokenizer = Tokenizer.from_file(str(self._folder / "tokenizer.json"))
        self._tokenizer.no_padding()
        # Truncated tokens are returned as additional windows in ``overflowing``.
        self._tokenizer.enable_truncation(self._max_tokens)
        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            self._folder / "model.onnx", options, ["CPUExecutionProvider"]
        )
