"""Builders for small test tables. All companies, speakers and passages in the tests are fictional."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from calltone import schemas
from calltone.jobs.end_to_end import Assets
from calltone.models.linear import LinearModel
from calltone.operators.cleaning import TableLemmatizer
from calltone.operators.lexicon import Lexicon
from calltone.reports.tallies import tally_blocks
from calltone.vocabulary import LABELS

CALL = {
    "symbol": "ACME",
    "company_name": "Acme, Inc.",
    "year": 2024,
    "quarter": 4,
    "date": datetime(2025, 1, 14, 16, 30),
}
CEO = "Ada Lane - CEO"
BROKER = "Lee Park - Barclays"
GUEST = "Pat Quinn"

WORD_FORMS = [
    ("the", "the", True),
    ("and", "and", True),
    ("not", "not", True),
    ("are", "be", True),
    ("grew", "grow", False),
    ("grow", "expand", False),
    ("margins", "margin", False),
    ("meeting", "meet", False),
    ("went", "go", False),
    ("ands", "and", False),
]
LEXICON = [
    ("gain", "word", 2.0),
    ("loss", "word", -1.5),
    ("meh", "word", 0.1),
    ("extremely", "booster", 0.293),
    ("slightly", "booster", -0.293),
    ("rarely", "negator", -0.74),
]
WEIGHTS = [("<bias>", 0.0, 0.25, 0.0), ("gain", 0.0, 0.0, 1.0), ("loss", 1.0, 0.0, 0.0)]


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_parquet_file(
    table_dir: Path, schema: StructType, rows: Iterable[dict | tuple]
) -> str:
    """Add one Parquet file to a table directory and return the directory path."""
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(schema, rows), table_dir / file_name)
    return str(table_dir)


def make_block(**overrides: object) -> dict:
    """Build a scored block for the default call."""
    return {
        **CALL,
        "speaker": CEO,
        "speaker_role": "management",
        "clean_text": "revenue gain",
        "block_length": 2,
        "sentiment_vader": 0.5,
        "finbert_sentiment": "positive",
        "finbert_confidence": 0.9,
        **overrides,
    }


def make_labelled_blocks(signs: str, **overrides: object) -> list[dict]:
    """Build one block per character: '+' is positive, '-' negative and '0' neutral."""
    return [
        make_block(finbert_sentiment=LABELS["-0+".index(sign)], **overrides)
        for sign in signs
    ]


def add_row_ids(blocks: Iterable[dict]) -> list[dict]:
    return [{"row_id": row_id, **row} for row_id, row in enumerate(blocks, start=1)]


def make_scored_df(spark: SparkSession, blocks: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.SCORED_BLOCKS, add_row_ids(blocks))


def make_tallies_df(spark: SparkSession, blocks: Iterable[dict]) -> DataFrame:
    return tally_blocks(make_scored_df(spark, blocks))


def make_transcript(transcript_id: int, content: object, **overrides: object) -> dict:
    return {
        "transcript_id": transcript_id,
        **CALL,
        "structured_content": content,
        **overrides,
    }


def make_turn(word: str, speaker: str = CEO, words: int = 30) -> dict:
    """Build a turn that, by default, just meets the minimum block length."""
    return {"speaker": speaker, "text": " ".join([word] * words)}


def make_assets(spark: SparkSession, **options: int) -> Assets:
    return Assets(
        TableLemmatizer(make_df(spark, schemas.WORD_FORMS, WORD_FORMS), **options),
        Lexicon(make_df(spark, schemas.TONE_LEXICON, LEXICON), **options),
        LinearModel(
            make_df(spark, schemas.CLASSIFIER_WEIGHTS, WEIGHTS), LABELS, **options
        ),
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
