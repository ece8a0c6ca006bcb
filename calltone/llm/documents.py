"""Shared helpers for document operators: tokenization, result columns and batched Arrow kernels."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from calltone.batches import limit_arrow_batches, iter_slices
from calltone.operators.balance import as_lookup, with_shuffle_join_hint

# A word is a maximal sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into words, returning an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def text_hash() -> Column:
    """Hash ``text`` to distinguish different texts that share a ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = unused_column_name(df)
    extended = df.withColumn(temp_name, struct_col)
    fields = extended.schema[temp_name].dataType.names
    return extended.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    build_struct: Callable[[Column], Column],
    unless: Callable[[Column], Column] = lambda result: lit(False),
) -> DataFrame:
    """Left join ``results`` to the documents and add the fields returned by ``build_struct``.

    ``results`` is a materialized table with at most one row per ``doc_id`` and ``text_hash``.
    ``build_struct`` receives each document's result row, or null if there is no match.
    A document is dropped if ``unless`` evaluates to true for its result.
    """
    # Precomputing the hash keeps the text out of the shuffle when nothing else needs it.
    hash_name = unused_column_name(documents)
    keyed = documents.withColumn(hash_name, text_hash())
    result_name = unused_column_name(keyed)
    result = col(result_name)
    result_structs = with_shuffle_join_hint(
        results.select(struct("*").alias(result_name))
    )
    joined = keyed.join(
        result_structs, _document_join_condition(result, col(hash_name)), "left"
    )
    return with_struct_fields(
        joined.filter(~unless(result).eqNullSafe(True)), build_struct(result)
    ).drop(hash_name, result_name)


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti join the documents against a materialized table on ``doc_id`` and ``text_hash``."""
    temp_name = unused_column_name(documents)
    keys = as_lookup(exclusions.select("doc_id", "text_hash")).select(
        struct("*").alias(temp_name)
    )
    return documents.join(
        keys, _document_join_condition(col(temp_name), xxhash64("text")), "left_anti"
    )


def run_kernel(
    kernel: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``kernel`` to the columns as an Arrow UDF, in small slices of whole rows.

    The first column must hold strings or lists, and its size determines the slice boundaries.
    """
    limit_arrow_batches(SparkSession.active())

    @arrow_udf(result_type)
    def apply_to_slices(*arrays: pa.Array) -> pa.Array:
        results = [
            kernel(*[array[row_slice] for array in arrays])
            for row_slice in iter_slices(arrays[0])
        ]
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Spark does not run the kernel again for a filter on its result.
    return apply_to_slices.asNondeterministic()(*columns)


def to_struct_array(**fields: object) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _document_join_condition(result: Column, document_hash: Column) -> Column:
    return col("doc_id").eqNullSafe(result["doc_id"]) & (
        document_hash == result["text_hash"]
    )
