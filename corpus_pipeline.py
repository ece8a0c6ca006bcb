"""Clean and tokenize raw documents into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and
``benchmark`` tables. All but the last return the columns of ``docs``. Every stage handles nulls,
duplicate rows and empty tables as its underlying operator does, and passes other columns through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length

from calltone.llm.decontamination import drop_contaminated
from calltone.llm.jaccard_join import drop_near_duplicates
from calltone.llm.line_dedup import drop_repeated_lines
from calltone.llm.quality import drop_low_quality
from calltone.llm.queries import load
from calltone.llm.resumable import run_stages
from calltone.llm.sentence_pieces import encode_pieces
from calltone.session import build_session
from calltone.sources.scratch import stored
from calltone.sources.tables import InputError


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, drop documents left empty and recompute ``n_chars`` if present."""
    deduped = drop_repeated_lines(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a passage from one."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ids (``piece_ids``); ``decode_pieces`` restores the text.

    ``n_pieces`` is the token count. Both are null for null text and overwrite columns of the same name.
    """
    encoded = encode_pieces(docs).drop("text")
    return encoded.withColumn("n_pieces", array_size("piece_ids").cast("long"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("sentence_pieces", sentence_pieces),
]
# After line deduplication, a near duplicate or a quote may be too short to detect or to keep.
# This order compares full texts first and reapplies the quality rules, at the cost of an extra pass.
THOROUGH_STAGES = [
    ("quality_rules", quality_rules),
    ("decontamination", decontamination),
    ("near_duplicates", near_duplicates),
    ("line_dedup", line_dedup),
    ("quality_of_the_rest", quality_rules),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order. Each result is written as Parquet and read by the next stage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the stages into a folder. After a stop, the same command goes on with the open stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("folder", help="where the result of each stage is kept")
    parser.add_argument(
        "--thorough",
        action="store_true",
        help="delete lines last, and judge quality again",
    )
    args = parser.parse_args()
    stages = THOROUGH_STAGES if args.thorough else STAGES
    spark = build_session("calltone corpus")
    try:
        for table in run_stages(spark, stages, args.corpus, args.folder):
            print(table, flush=True)
    except InputError as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()
