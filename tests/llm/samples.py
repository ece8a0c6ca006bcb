"""Helpers for small test corpora. All texts are synthetic."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession

from calltone.llm import sql
from calltone.sources.archive import table_path
from tests.compare import assert_same_rows

TABLES = ("documents", "benchmark", "labels", "pages", "conversations")


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_ddl: str = ""
) -> DataFrame:
    return spark.createDataFrame(rows, f"doc_id long, text string{extra_ddl}")


def make_random_text(seed: int, num_words: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_statement(result_df: DataFrame, statement: str, corpus: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(corpus, name)).create_view(name)
        expected = connection.sql(statement)
        assert result_df.columns == list(expected.columns)
        rows = [
            tuple(row.asDict(recursive=True).values()) for row in result_df.collect()
        ]
        assert_same_rows(rows, expected.fetchall())


def assert_query_matches_sql(query, spark: SparkSession, corpus: str) -> None:
    assert_matches_statement(
        query(spark, corpus), sql.load_query(query.__name__), corpus
    )
