"""Declared schemas and key columns of the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Year and quarter are fiscal and cannot be derived from the date, which is wall-clock time.
CALL = struct(
    symbol=StringType(),
    company_name=StringType(),
    year=IntegerType(),
    quarter=IntegerType(),
    date=TimestampNTZType(),
)
TURN = struct(
    speaker=StringType(), name=StringType(), text=StringType(), content=StringType()
)
BLOCK = struct(
    CALL,
    speaker=StringType(),
    speaker_role=StringType(),
    clean_text=StringType(),
    block_length=IntegerType(),
)
LEXICON_SCORE = struct(sentiment_vader=DoubleType())
CLASSIFIER_SCORE = struct(
    finbert_sentiment=StringType(), finbert_confidence=DoubleType()
)
SCORED_BLOCK = struct(BLOCK, LEXICON_SCORE, CLASSIFIER_SCORE)

CALL_FIELDS = tuple(CALL.names)
BLOCK_FIELDS = tuple(BLOCK.names)
QUARTER = ("year", "quarter")
COMPANY_QUARTER = ("symbol", "year", "quarter")

_TRANSCRIPT_ID = struct(transcript_id=LongType())
_ROW_ID = struct(row_id=LongType())

SERIALISED_CALL = struct(CALL, structured_content=StringType())
NESTED_CALL = struct(CALL, structured_content=ArrayType(TURN))
TRANSCRIPTS = struct(_TRANSCRIPT_ID, SERIALISED_CALL)
NESTED_TRANSCRIPTS = struct(_TRANSCRIPT_ID, NESTED_CALL)
TRANSCRIPT_FEED = struct(
    NESTED_TRANSCRIPTS, headline=StringType(), dataset_split=StringType()
)
CLEAN_BLOCKS = struct(_ROW_ID, BLOCK)
LEXICON_SCORED = struct(BLOCK, LEXICON_SCORE)
CLASSIFIER_SCORED = struct(BLOCK, CLASSIFIER_SCORE)
SCORED_BLOCKS = struct(_ROW_ID, SCORED_BLOCK)
SCORED_CSV_FILES = struct(file_id=LongType(), file_name=StringType(), body=StringType())


def _doubles(*names: str) -> StructType:
    return struct(**dict.fromkeys(names, DoubleType()))


_LABEL_MEASURES = _doubles(
    "finbert_mean", "finbert_pos", "finbert_neg", "finbert_neu", "finbert_avg_conf"
)
_ROLE_MEASURES = struct(
    struct(blocks=LongType()),
    _doubles("avg_block_len", "vader_mean", "vader_median"),
    _LABEL_MEASURES,
)
_CALL_MEASURES = struct(
    struct(total_blocks=LongType()),
    _doubles("avg_block_len", "vader_mean"),
    _LABEL_MEASURES,
)
STORED_ROLE_GAPS = ("vader_gap_mgmt_minus_analyst", "finbert_gap_mgmt_minus_analyst")
RELABELLED_GAPS = (
    "vader_gap_mgmt_minus_analyst_v2",
    "finbert_gap_mgmt_minus_analyst_v2",
)

ROLE_METRICS = struct(struct(CALL, speaker_role=StringType()), _ROLE_MEASURES)
ROLE_SECTION_METRICS = struct(
    struct(CALL, speaker_role_v2=StringType(), section=StringType()), _ROLE_MEASURES
)
CALL_METRICS = struct(CALL, _CALL_MEASURES, _doubles(*STORED_ROLE_GAPS))
CALL_METRICS_V2 = struct(CALL, _CALL_MEASURES, _doubles(*RELABELLED_GAPS))
SCORE_HISTOGRAMS = struct(
    CALL,
    speaker_role_v2=StringType(),
    section=StringType(),
    sentiment_vader=DoubleType(),
    **dict.fromkeys(["blocks", "blocks_with_length", "length_sum"], LongType()),
    **dict.fromkeys(["negative", "neutral", "positive"], LongType()),
    confidence_sum=DoubleType(),
)

WORD_FORMS = struct(token=StringType(), lemma=StringType(), is_stop=BooleanType())
TONE_LEXICON = struct(token=StringType(), kind=StringType(), valence=DoubleType())
CLASSIFIER_WEIGHTS = struct(
    token=StringType(),
    w_negative=DoubleType(),
    w_neutral=DoubleType(),
    w_positive=DoubleType(),
)
REPORT_SELECTIONS = struct(
    selection_id=LongType(),
    pick_symbols=ArrayType(StringType()),
    pick_years=ArrayType(IntegerType()),
    pick_quarters=ArrayType(IntegerType()),
    pick_sections=ArrayType(StringType()),
    pick_roles=ArrayType(StringType()),
)
