"""Tests for BPE-dropout: parity with SentencePiece and a naive reference, and lossless round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from calltone.llm import queries
from calltone.llm.hashing import mix
from calltone.llm.sentence_pieces import (
    DEFAULT_MODEL,
    Vocabulary,
    decode_pieces,
    encode_pieces,
)
from tests.llm.samples import make_documents_df, get_executed_plan

MODEL = sentencepiece.SentencePieceProcessor(
    os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
)
VOCABULARY = Vocabulary.load()
SYLLABLES = [
    "the",
    "ing",
    "er",
    "a",
    " ",
    "   ",
    "\n",
    "é",
    "😀",
    "\U0010ffff",
    "<s>",
    "12",
    "ab" * 20,
]
TEXTS = st.lists(st.sampled_from(SYLLABLES), max_size=30).map("".join)


def encode(texts, dropout, key=0):
    return VOCABULARY.encode(
        pa.array(texts, pa.string()), np.full(len(texts), key), dropout
    )


def reference_bpe(text, dropout, key):
    """Apply the text's highest-scoring non-dropped merge until none remain, then yield piece IDs."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    while True:
        candidates = []
        for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = MODEL.piece_to_id(left + right)
            if (
                piece_id > 258
                and mix(np.array([key + (offset << 32) + piece_id]))[0]
                >= dropout * 2**64
            ):
                candidates.append((-MODEL.get_score(piece_id), i, offset, left + right))
        if not candidates:
            break
        _, i, offset, merged = min(candidates)
        symbols[i : i + 2] = [(offset, merged)]
    for _, symbol in symbols:
        pieces = (
            [symbol]
            if MODEL.piece_to_id(symbol)
            else [f"<0x{b:02X}>" for b in symbol.encode()]
        )
        yield from MODEL.piece_to_id(pieces)


@settings(deadline=None)
@given(
    st.lists(
        TEXTS | st.text().filter(lambda text: "▁" not in text), min_size=1, max_size=5
    )
)
@example([" " * 200, "a" * 333])
def test_ids_match_sentencepiece_without_dropout(texts):
    assert encode(texts, 0).to_pylist() == MODEL.encode(texts)


@settings(deadline=None, max_examples=50)
@given(
    st.lists(TEXTS, min_size=1, max_size=3),
    st.sampled_from([0.1, 0.5, 1]),
    st.integers(0, 2**40),
)
@example(["the" * 40 + " " * 90], 0.3, 1)
def test_dropout_matches_reference_bpe(texts, dropout, key):
    expected = [list(reference_bpe(text, dropout, key)) for text in texts]
    assert encode(texts, dropout, key).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.none() | TEXTS | st.text(), min_size=1), st.floats(0, 1))
@example(["▁", " ▁ a", "\ufeff\0"], 0.1)
def test_encoding_round_trips_at_any_dropout(texts, dropout):
    assert VOCABULARY.decode(encode(texts, dropout)).to_pylist() == texts


def test_segmentations_vary_with_seed_and_id_but_not_with_partitions(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, "international understanding " * 20) for doc_id in range(8)]
    )

    def collect_segmentations(df, seed):
        return {
            (row.doc_id, tuple(row.piece_ids))
            for row in encode_pieces(df, seed=seed).collect()
        }

    baseline = collect_segmentations(docs_df, 1)
    assert baseline == collect_segmentations(docs_df.repartition(3), 1)
    assert len({ids for _, ids in baseline | collect_segmentations(docs_df, 2)}) == 16


def test_handles_edge_case_rows(spark):
    rows = [
        (None, " a"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "long text " * 200_000),
    ]
    df = make_documents_df(spark, [(*row, "old") for row in rows], ", piece_ids string")
    encoded_df = encode_pieces(df)
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert decode_pieces(encoded_df.drop("text")).drop("piece_ids").collect() == rows
    assert decode_pieces(encode_pieces(df.limit(0))).collect() == []
    with pytest.raises(ValueError, match="dropout"):
        encode_pieces(df, dropout=2)


def test_long_text_without_whitespace_round_trips():
    texts = ["-" * 3_000_000, "acgt" * 100_000]
    assert VOCABULARY.decode(encode(texts, 0.1, key=-5)).to_pylist() == texts


def test_unknown_ids_and_invalid_utf8_decode_to_replacement_character():
    # Deliberately invalid IDs: out of range, null, and a truncated two-byte UTF-8 sequence.
    ids = pa.array(
        [[1, -4, None, 99_999, MODEL.piece_to_id("<0xC3>"), 2]], pa.list_(pa.int32())
    )
    assert VOCABULARY.decode(ids).to_pylist() == ["\ufffd" * 4]


def test_query_round_trips_every_document(spark, archive):
    result = queries.sentence_pieces(spark, archive)
    assert (
        result.filter("round_trip").count()
        == queries.load(spark, archive, "documents").count()
    )


def test_query_matches_reference_bpe(spark, archive):
    # The reference implementation takes quadratic time, so only compare short documents.
    short_docs_df = queries.load(spark, archive, "documents").filter(
        "length(text) < 150"
    )
    keyed_df = short_docs_df.withColumn("key", xxhash64(lit(0).cast("long"), "doc_id"))
    rows = queries.sentence_pieces(spark, archive).join(keyed_df, "doc_id").collect()
    assert len(rows) > 20
    assert all(
        row.piece_ids == list(reference_bpe(row.text, 0.1, row.key)) for row in rows
    )
