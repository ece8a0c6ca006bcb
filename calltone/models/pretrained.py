"""Run batch inference with pretrained models over a text column.

Spark fetches the model files from any path it can read and distributes them to every executor. The
inference libraries are optional dependencies and are imported only on the executors.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import basename
from typing import Any

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, when
from pyspark.sql.types import ArrayType, DoubleType

from calltone.functions.text import keep_letters
from calltone.operators.cleaning import MIN_TOKEN_LETTERS, with_clean_text

# Each batch is padded to its longest text. To reduce padding, batches are kept small and are
# taken from a larger buffer of texts sorted by length.
BATCH_SIZE = 16
_SORT_BUFFER_SIZE = 2048
# The model's maximum sequence length, in subword tokens.
MAX_INPUT_TOKENS = 256

Predictor = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class BatchModel:
    """Wraps any classifier that maps a list of texts to a matrix of logits.

    ``load`` builds the predictor and is called once per Python worker.
    """

    labels: Sequence[str]
    load: Callable[[], Predictor]
    batch_size: int = BATCH_SIZE

    def with_logits(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        predict_udf = predict_batch_udf(
            self._load_batching,
            return_type=ArrayType(DoubleType()),
            batch_size=_SORT_BUFFER_SIZE,
        )
        # Mark the UDF nondeterministic so Spark does not rerun the model for a filter on its output.
        return df.withColumn(
            output_col, when(text.isNotNull(), predict_udf.asNondeterministic()(text))
        )

    def _load_batching(self) -> Callable[[np.ndarray], np.ndarray]:
        predictor = self.load()

        def predict(texts: np.ndarray) -> np.ndarray:
            sorted_indices = sorted(
                np.flatnonzero(pd.notna(texts)), key=lambda i: len(texts[i])
            )
            logits = np.zeros((len(texts), len(self.labels)))
            for start in range(0, len(sorted_indices), self.batch_size):
                batch_indices = sorted_indices[start : start + self.batch_size]
                logits[batch_indices] = predictor(texts[batch_indices].tolist())
            return logits

        return predict


def onnx_model(
    spark: SparkSession,
    model_file: str,
    tokenizer_file: str,
    labels: Sequence[str],
    max_tokens: int = MAX_INPUT_TOKENS,
    batch_size: int = BATCH_SIZE,
) -> BatchModel:
    """Create a ``BatchModel`` from an ONNX sequence classifier and its ``tokenizer.json``.

    The graph takes ``input_ids`` and, optionally, ``attention_mask`` and ``token_type_ids``.
    Its first output holds the logits.
    """
    for file in (model_file, tokenizer_file):
        spark.sparkContext.addFile(file)
    load = partial(
        _load_onnx, basename(model_file), basename(tokenizer_file), max_tokens
    )
    return BatchModel(tuple(labels), load, batch_size)


@dataclass(frozen=True)
class LanguageModelLemmatizer:
    """Lemmatizes text and removes stop words using a spaCy-style pipeline with part-of-speech tagging.

    ``load`` returns the pipeline and is called once per task.
    """

    load: Callable[[], Any]

    def lemmatize(self, df: DataFrame, text: Column) -> DataFrame:
        @pandas_udf("array<struct<token:string,lemma:string,is_stop:boolean>>")
        def annotate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            nlp = self.load()
            for texts in batches:
                documents = nlp.pipe(texts)
                yield pd.Series(
                    [[(t.text, t.lemma_, t.is_stop) for t in d] for d in documents]
                )

        def is_content_word(word: Column) -> Column:
            return ~word["is_stop"] & word["token"].rlike(
                f"[a-z]{{{MIN_TOKEN_LETTERS}}}"
            )

        annotated_df = df.withColumn("_words", annotate(keep_letters(text)))
        return with_clean_text(
            annotated_df, F.filter("_words", is_content_word)["lemma"]
        ).drop("_words")


def spacy_lemmatizer(name: str) -> LanguageModelLemmatizer:
    """Create a lemmatizer from the named spaCy pipeline, which must be installed on the executors."""
    return LanguageModelLemmatizer(partial(_load_spacy, name))


def _load_spacy(name: str) -> Any:
    import spacy

    # Lemmatization only needs the tagger.
    return spacy.load(name, exclude=["parser", "ner"])


def _load_onnx(model_file: str, tokenizer_file: str, max_tokens: int) -> Predictor:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(tokenizer_file))
    tokenizer.enable_truncation(max_tokens)
    if tokenizer.padding is None:
        tokenizer.enable_padding()
    options = onnxruntime.SessionOptions()
    # Spark already runs one worker per core.
    options.intra_op_num_threads = 1
    available_providers = onnxruntime.get_available_providers()
    providers = [
        p
        for p in ("CUDAExecutionProvider", "CPUExecutionProvider")
        if p in available_providers
    ]
    session = onnxruntime.InferenceSession(
        SparkFiles.get(model_file), options, providers
    )
    encoding_attrs = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }

    def predict(texts: list[str]) -> np.ndarray:
        encodings = tokenizer.encode_batch_fast(texts)
        input_feed = {
            model_input.name: np.array(
                [getattr(e, encoding_attrs[model_input.name]) for e in encodings],
                np.int64,
            )
            for model_input in session.get_inputs()
        }
        return session.run(None, input_feed)[0]

    return predict
