"""Encode and decode text with a SentencePiece BPE model, using seeded BPE-dropout.

The vocabulary is loaded once and broadcast, so encoding does not require a shuffle.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from calltone.llm.documents import run_kernel
from calltone.llm.hashing import to_list_array, positions_within_groups
from calltone.llm.merge_dropout import ABSORBED, NO_MERGE_PRIORITY, Merger, MergeTable

DROPOUT = 0.1
DEFAULT_MODEL = "piece_bpe_32k.model"
# Maximum vocabulary size to broadcast.
MAX_PIECES = 1_000_000

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def encode_pieces(
    documents: DataFrame,
    model_path: str | None = None,
    dropout: float = DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each text into ``piece_ids``, skipping each merge with probability ``dropout``.

    Whether a merge is skipped depends only on the seed, the ``doc_id``, the position in the text
    and the piece. Task retries and duplicate rows therefore produce the same ids, while a new seed
    gives a new segmentation. Without dropout the ids match SentencePiece's, except that a literal
    whitespace marker (U+2581) is encoded as bytes so that texts containing it round-trip.

    The model defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``. Null text returns null, empty text
    an empty array, and empty input an empty DataFrame. A null ``doc_id`` is a valid dropout key.
    Texts are never truncated; an unbroken run of n characters takes O(n log n) time.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    vocabulary = Vocabulary.load(model_path)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        vocabulary.as_plain_data()
    )

    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return Vocabulary(*broadcast_vocab.value).encode(
            texts, keys.to_numpy(), dropout
        )

    key = xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"))
    return documents.withColumn(
        "piece_ids", run_kernel(encode, "array<int>", col("text"), key)
    )


def decode_pieces(
    encoded: DataFrame, model_path: str | None = None, output: str = "text"
) -> DataFrame:
    """Decode ``piece_ids`` into the ``output`` column, reproducing the original text exactly.

    Null input returns null. Control pieces decode to empty strings. Null ids, unknown ids and
    invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        Vocabulary.load(model_path).as_plain_data()
    )

    def decode(piece_ids: pa.Array) -> pa.Array:
        return Vocabulary(*broadcast_vocab.value).decode(piece_ids)

    return encoded.withColumn(output, run_kernel(decode, "string", col("piece_ids")))


class Vocabulary(NamedTuple):
    """A SentencePiece model stored as arrays. One extra final id marks out-of-vocabulary input."""

    spellings: pa.Array
    char_ids: np.ndarray
    byte_ids: np.ndarray
    prefix: str
    merges: tuple

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a model, rejecting it if it is too large or cannot round-trip text losslessly."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = "A  \N{LATIN SMALL LIGATURE FI}\t"
        is_lossless = (
            all(map(model.is_byte, byte_ids))
            and model.decode(model.encode(probe)) == probe
        )
        if not is_lossless or size > MAX_PIECES:
            raise ValueError(
                f"{path} is too large, lacks byte fallback or normalises its input"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(size)
            if not any(check(piece_id) for check in special_checks)
        }
        id_to_bytes = dict.fromkeys(
            [model.unk_id(), size], "\N{REPLACEMENT CHARACTER}".encode()
        )
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        id_to_bytes |= {piece_id: text.encode() for text, piece_id in ids.items()}
        codepoint_to_id = {
            ord(text): piece_id for text, piece_id in ids.items() if len(text) == 1
        }
        char_ids = np.full(max(codepoint_to_id) + 2, size, np.int32)
        char_ids[list(codepoint_to_id)] = list(codepoint_to_id.values())
        return cls(
            pa.array([id_to_bytes.get(piece_id, b"") for piece_id in range(size + 1)]),
            char_ids,
            np.array(byte_ids, np.int32),
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else "",
            _build_merge_table(
                ids, np.array([model.get_score(piece_id) for piece_id in range(size)])
            ),
        )

    def as_plain_data(self) -> tuple:
        """Return the fields as plain tuples, since executors may not have these classes installed."""
        return tuple(self._replace(merges=tuple(self.merges)))

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode a batch of texts as piece ids, using one dropout key per text."""
        prefixed = [self.prefix + text if text else "" for text in texts.to_pylist()]
        lengths = np.fromiter(map(len, prefixed), np.int64, len(prefixed))
        # A sentinel character keeps the arrays non-empty; it is not part of any text.
        joined = "".join(prefixed) + "\n"
        codepoints = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        offsets = np.append(0, np.cumsum(lengths))
        position_keys = np.repeat(keys, lengths) + (
            positions_within_groups(lengths) << 32
        )
        char_ids = self.char_ids.take(codepoints, mode="clip")
        pieces = Merger(MergeTable(*self.merges), char_ids, offsets, position_keys).run(
            dropout
        )

        positions = np.flatnonzero(pieces[:-1] != ABSORBED)
        ids = pieces[positions]
        widths = np.ones(len(positions), np.int64)
        oov_indices = np.flatnonzero(ids == len(self.spellings) - 1)
        oov_codepoints = codepoints[positions[oov_indices]]
        widths[oov_indices] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov_codepoints, side="right"
        )
        ids = np.repeat(ids, widths)
        oov_bytes = np.frombuffer(
            oov_codepoints.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == len(self.spellings) - 1] = self.byte_ids[oov_bytes]
        sizes = np.diff(
            np.append(0, np.cumsum(widths))[np.searchsorted(positions, offsets)]
        )
        id_lists = to_list_array(ids, sizes)
        return pa.ListArray.from_arrays(
            id_lists.offsets, id_lists.values, mask=texts.is_null()
        )

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode a batch of piece id lists into texts."""
        oov_id = len(self.spellings) - 1
        ids = piece_ids.flatten().fill_null(oov_id).to_numpy()
        pieces = self.spellings.take(np.where((ids < 0) | (ids > oov_id), oov_id, ids))
        sizes = pc.list_value_length(piece_ids).fill_null(0).to_numpy()
        text_bytes = pc.binary_join(to_list_array(pieces, sizes), b"").to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(self.prefix)
            for text in text_bytes
        ]
        return pc.if_else(piece_ids.is_valid(), pa.array(texts, pa.string()), None)


def _build_merge_table(ids: dict[str, int], scores: np.ndarray) -> MergeTable:
    radix = len(scores) + 1
    adjacent_pairs, merges = {}, {}
    for text, piece_id in ids.items():
        for split in range(1, len(text)):
            if text[split - 1] in ids and text[split] in ids:
                adjacent_pairs[ids[text[split - 1]] * radix + ids[text[split]]] = -1
            if text[:split] in ids and text[split:] in ids:
                merges[ids[text[:split]] * radix + ids[text[split:]]] = piece_id
    pairs = adjacent_pairs | merges
    merged_ids = np.array([*pairs.values(), -1], np.int32)
    priority = np.append(
        np.unique(-scores, return_inverse=True)[1], NO_MERGE_PRIORITY
    ).astype(np.int32)
    return MergeTable(
        radix, pd.Index(list(pairs), np.int64), merged_ids, priority[merged_ids]
    )
