"""Queries that run each operator with its default parameters on the tables of a corpus folder.

The folder contains ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from calltone.llm.decontamination import flag_contamination
from calltone.llm.embedding_dedup import group_similar_vectors
from calltone.llm.importance import resample_by_importance
from calltone.llm.jaccard_join import group_near_duplicates
from calltone.llm.language_id import train_identifier
from calltone.llm.line_dedup import remove_repeated_lines
from calltone.llm.page_archive import archive_pages, audit_archive
from calltone.llm.quality import assess_quality
from calltone.llm.sentence_pieces import decode_pieces, encode_pieces
from calltone.llm.substring_dedup import remove_repeated_passages
from calltone.llm.toxicity import learn_lexicon, score_toxicity
from calltone.operators.balance import as_lookup
from calltone.sources.archive import table_path
from calltone.sources.filesystem import Location
from calltone.sources.scratch import create_scratch_folder

# Spark's minimum input split size. A table with less than this per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 * 2**20


def load(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read one table from a corpus folder."""
    return spark.read.parquet(table_path(corpus, name))


def line_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report their locations."""
    deduplicated = remove_repeated_lines(load(spark, corpus, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "repeated_runs")


def sentence_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Tokenize each document with BPE-dropout and check that its piece ids decode to its text."""
    decoded = decode_pieces(
        encode_pieces(_read_documents(spark, corpus)), output="decoded"
    )
    return decoded.select(
        "doc_id",
        "piece_ids",
        array_size("piece_ids").cast("long").alias("n_pieces"),
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
    )


def substring_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Deduplicate passages and return word counts and a hash of each document's remaining text."""
    single_spaced = regexp_replace(
        coalesce("text", lit("")), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    return remove_repeated_passages(_read_documents(spark, corpus)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(single_spaced), 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a model trained on an 80% split."""
    documents = _read_documents(spark, corpus)
    held_out = _fold_id(5) == 0
    identifier = train_identifier(documents.filter(~held_out))
    return identifier.identify(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        col("confidence").alias("score"),
        "cross_entropy",
        expr("language != best_language").alias("rejected"),
    )


def decontamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    flagged = flag_contamination(
        _read_documents(spark, corpus), load(spark, corpus, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "containment")


def toxicity(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training split's labels."""
    documents = _read_documents(spark, corpus).select("doc_id", "text")
    held_out = _fold_id(3) == 1
    labels = load(spark, corpus, "labels").filter(~held_out).select("doc_id", "toxic")
    lexicon = learn_lexicon(documents.join(as_lookup(labels), "doc_id"))
    return score_toxicity(documents, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
        "matched_terms",
    )


def quality_rules(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's text counts, failed quality rules and ``kept`` flag."""
    base_failed = arrays_overlap("failed_rules", lit(["n_words", "repeat_word_ratio"]))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(_read_documents(spark, corpus)).select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", "failed_rules"
    )


def jaccard_join(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    grouped = group_near_duplicates(_read_documents(spark, corpus))
    return grouped.select("doc_id", "n_shingles", "component_id")


def warc_archive(spark: SparkSession, corpus: str) -> DataFrame:
    """Archive all pages as WARC files and report the stored payload for each page."""
    folder = create_scratch_folder(spark, "warc")
    archive_pages(load(spark, corpus, "pages"), folder)
    return audit_archive(spark, folder)


def embedding_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate vectors by label, count their links and flag the first of each group."""
    grouped = group_similar_vectors(load(spark, corpus, "embeddings"), within="label")
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def importance_resampling(spark: SparkSession, corpus: str) -> DataFrame:
    """Weight documents by unigram similarity to the benchmark and sample 10% of them."""
    target = load(spark, corpus, "benchmark")
    resampled = resample_by_importance(
        _read_documents(spark, corpus), target, seed=2024, max_words=1
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def _read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the documents, repartitioning if the input is too small to use all cores."""
    documents = load(spark, corpus, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        Location(spark, table_path(corpus, "documents")).size()
        < cores * _MIN_SPLIT_BYTES
    )
    return documents.repartition(cores, xxhash64("doc_id")) if is_small else documents


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
