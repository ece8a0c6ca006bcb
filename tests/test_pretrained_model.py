"""Tests the ONNX adapter against a per-text reference calculation with no padding or batching."""

import os

import numpy as np
from tokenizers import Tokenizer

from calltone.models.pretrained import onnx_model
from calltone.operators.classifier import classify_blocks
from calltone.sources.archive import load
from calltone.vocabulary import LABELS
from tests.builders import values
from tests.compare import assert_same_rows
from tests.onnx_graph import build_bag_of_tokens_graph


def test_classification_uses_first_256_subword_tokens(spark, archive, tmp_path):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    blocks_df = load(spark, archive, "clean_blocks")
    # Multiples of 1/64 sum exactly in the graph's single-precision arithmetic.
    weights = (
        np.random.default_rng(0).integers(-8, 9, (tokenizer.get_vocab_size(), 3)) / 64
    )
    bias = np.array([0, 0.25, 0])
    (tmp_path / "model.onnx").write_bytes(build_bag_of_tokens_graph(weights, bias))
    expected, max_token_count = [], 0
    for row_id, text in values(blocks_df, "row_id", "clean_text"):
        if not (text or "").strip():
            expected.append((row_id, "neutral", 0.0))
            continue
        token_ids = tokenizer.encode(text).ids
        max_token_count = max(max_token_count, len(token_ids))
        logits = bias + weights[token_ids[:256]].sum(axis=0)
        confidence = 1 / np.exp(logits - logits.max()).sum()
        expected.append((row_id, LABELS[logits.argmax()], float(confidence)))

    result_df = classify_blocks(
        blocks_df, onnx_model(spark, f"{tmp_path}/model.onnx", tokenizer_file, LABELS)
    )
    assert max_token_count > 256
    assert_same_rows(
        values(result_df, "row_id", "finbert_sentiment", "finbert_confidence"), expected
    )
