"""Count word occurrences in a text column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, split

from calltone.functions.text import split_lowercase_words


def word_counts(
    blocks: DataFrame,
    keys: Sequence[str],
    text_col: str = "clean_text",
    sums: Sequence[str] = (),
) -> DataFrame:
    """Count ``occurrences`` of each lowercased ``word`` per group, totalling ``sums`` over them.

    The text is first split on plain spaces only, which is cheap. Lowercasing and splitting on
    other whitespace run after pre-aggregation, once per distinct token.
    """
    totals = [F.sum(name).alias(name) for name in sums]
    return (
        blocks.select(*keys, *sums, explode(split(text_col, " ")).alias("piece"))
        .groupBy(*keys, "piece")
        .agg(count("*").alias("occurrences"), *totals)
        .withColumn("word", explode(split_lowercase_words(col("piece"))))
        .groupBy(*keys, "word")
        .agg(F.sum("occurrences").alias("occurrences"), *totals)
    )
