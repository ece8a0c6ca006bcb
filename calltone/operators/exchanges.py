"""Pair analyst questions with management's answers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnotnull, when

from calltone.functions.scores import settled
from calltone.operators.cleaning import Lemmatizer, clean_turns
from calltone.operators.lexicon import Lexicon
from calltone.operators.roles import ROLE, relabel
from calltone.vocabulary import ANALYST, MANAGEMENT, OPERATOR


def question_answer_exchanges(
    turns: DataFrame, lemmatizer: Lemmatizer, lexicon: Lexicon
) -> DataFrame:
    """Return one row per analyst turn, with the tone of the answers up to the next analyst or operator.

    An exchange is ``defended`` if a negative question gets positive answers. Turns are scored
    before the shuffle to avoid shuffling their text.
    """
    scored = lexicon.score(clean_turns(relabel(turns, "text"), lemmatizer))
    is_question = col(ROLE) == ANALYST
    is_answer = col(ROLE) == MANAGEMENT
    tone = col("sentiment_vader")
    running_window = Window.partitionBy("transcript_id").orderBy("block_idx")
    start_idx = F.max(when(col(ROLE).isin(ANALYST, OPERATOR), col("block_idx"))).over(
        running_window
    )
    is_defended = (col("question_tone") < 0) & (settled("answer_tone") > 0)
    return (
        scored.withColumn("block_idx", start_idx)
        .groupBy("transcript_id", "block_idx")
        .agg(
            F.max(when(is_question, col("speaker"))).alias("analyst"),
            F.max(when(is_question, tone)).alias("question_tone"),
            count_if(is_answer).alias("answer_turns"),
            F.sum(when(is_answer, col("block_length")).otherwise(0)).alias(
                "answer_words"
            ),
            avg(when(is_answer, tone)).alias("answer_tone"),
        )
        .filter(isnotnull("analyst"))
        .withColumn("tone_gap", col("answer_tone") - col("question_tone"))
        .withColumn("defended", is_defended.eqNullSafe(True))
    )
