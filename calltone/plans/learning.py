"""Queries that train models on the archive."""

from pyspark.sql import DataFrame, SparkSession

from calltone.jobs import repairs, training
from calltone.models import topics
from calltone.models.clusters import cluster_companies
from calltone.operators.balance import repartition_if_small
from calltone.operators.metrics import block_facts
from calltone.plans.inputs import load_scored_blocks, load_tallies
from calltone.reports.wording import build_domain_lexicon
from calltone.sources.archive import load, table_path
from calltone.sources.scratch import create_scratch_folder


def learn_tone_classifier(spark: SparkSession, archive: str) -> DataFrame:
    """Train a lightweight classifier on the stored labels and predict a label for each block."""
    return _train_and_predict(spark, archive, training.TONE_TASK)


def learn_speaker_roles(spark: SparkSession, archive: str) -> DataFrame:
    """Assign a role to each block, predicting it from the text when no keyword matches."""
    return _train_and_predict(spark, archive, training.ROLE_TASK)


def learn_domain_lexicon(spark: SparkSession, archive: str) -> DataFrame:
    """Derive word ratings from the stored labels and return them alongside the general lexicon's."""
    blocks = repartition_if_small(load_scored_blocks(spark, archive))
    return build_domain_lexicon(blocks, load(spark, archive, "tone_lexicon"))


def learn_lemma_rules(spark: SparkSession, archive: str) -> DataFrame:
    """Infer a lemma for each word in the feed's turns using suffix rules learned from known forms."""
    feed_path, forms_path = (
        table_path(archive, name) for name in ("transcript_feed", "word_forms")
    )
    folder = create_scratch_folder(spark, "lemmas")
    return repairs.extend_word_forms(
        spark, feed_path, forms_path, folder, nested=True
    ).table.data


def company_tone_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Group companies into four clusters by tone profile."""
    return cluster_companies(load_tallies(spark, archive))


def narrative_topics(spark: SparkSession, archive: str) -> DataFrame:
    """Fit a topic model and compute each topic's share and tone per fiscal quarter."""
    blocks = repartition_if_small(load_scored_blocks(spark, archive))
    return topics.topic_trend(block_facts(blocks), topics.learn_topics(blocks))


def _train_and_predict(
    spark: SparkSession, archive: str, lesson: training.TrainingTask
) -> DataFrame:
    source = table_path(archive, "scored_blocks")
    folder = create_scratch_folder(spark, "training")
    model_path = f"{folder}/model"
    output_path = f"{folder}/predictions"
    return training.learn(spark, source, model_path, output_path, lesson).predictions
