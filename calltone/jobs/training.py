"""Train lightweight text classifiers on the archive's existing sentiment labels and speaker roles.

Models are trained on fiscal years before ``holdout_year`` and evaluated on the remaining blocks. Each
is saved as a weight table, which the classifier stage accepts like any supplied model.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, when

from calltone import schemas
from calltone.functions.text import has_min_words
from calltone.models.linear import LinearModel
from calltone.models.naive_bayes import train_weights
from calltone.operators.balance import repartition_if_small
from calltone.operators.classifier import predict
from calltone.sources.tables import read_table, require_disjoint_paths, write_table
from calltone.vocabulary import ANALYST, LABELS, MANAGEMENT, OPERATOR

log = logging.getLogger(__name__)

HOLDOUT_YEAR = 2025


@dataclass(frozen=True)
class TrainingTask:
    """A target column, its classes, and the SQL expressions for the output columns."""

    target: str
    classes: Sequence[str]
    results: Sequence[str]


TONE_TASK = TrainingTask(
    "finbert_sentiment", LABELS, ("predicted AS predicted_label", "confidence")
)
ROLE_TASK = TrainingTask(
    "speaker_role",
    (MANAGEMENT, ANALYST, OPERATOR),
    ("predicted AS predicted_role", "coalesce(known, predicted) AS final_role"),
)
TRAINING_TASKS = {"tone": TONE_TASK, "roles": ROLE_TASK}


@dataclass(frozen=True)
class TrainingResult:
    """The predictions for every block with text, and the held-out accuracy per true class."""

    predictions: DataFrame
    accuracy: dict[str, float | None]


def learn(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    output_path: str,
    task: TrainingTask,
    holdout_year: int = HOLDOUT_YEAR,
) -> TrainingResult:
    """Train a model on ``clean_text`` alone, save it, and write predictions from the saved weights."""
    require_disjoint_paths(spark, output_path, source_path, model_path)
    require_disjoint_paths(spark, model_path, source_path)
    target = col(task.target)
    known_label = col("known")
    is_before_holdout = coalesce(col("year") < holdout_year, lit(False))
    blocks = (
        repartition_if_small(read_table(spark, source_path, schemas.SCORED_BLOCK))
        .filter(has_min_words(col("clean_text")))
        .withColumn("known", when(target.isin(*task.classes), target))
        .withColumn("is_training", known_label.isNotNull() & is_before_holdout)
    )
    weights = train_weights(blocks.filter("is_training"), "known", task.classes)
    model = LinearModel(
        write_table(weights, model_path).data, task.classes, max_words=None
    )

    holdout_observation = Observation()
    is_correct = (col("predicted") == known_label).cast("double")
    accuracy_exprs = [
        avg(when(~col("is_training") & (known_label == class_name), is_correct)).alias(
            class_name
        )
        for class_name in task.classes
    ]
    labelled = predict(blocks, model).observe(holdout_observation, *accuracy_exprs)
    key_cols = (
        ["row_id"]
        if "row_id" in labelled.columns
        else [*schemas.CALL_FIELDS, "clean_text"]
    )
    predictions = labelled.selectExpr(*key_cols, "is_training", *task.results)
    result = TrainingResult(
        write_table(predictions, output_path).data, holdout_observation.get
    )
    log.info("Held-out accuracy: %s", result.accuracy)
    return result
