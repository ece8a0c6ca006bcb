"""Tests for trained models: held-out accuracy, recovery of synthetic structure and reproducibility."""

import random

import numpy as np
import pytest
from pytest import approx

from calltone import schemas
from calltone.jobs import training
from calltone.models.clusters import PROFILE_FEATURES, k_means
from calltone.models.topics import UNASSIGNED, learn_topics, topic_trend
from calltone.plans.learning import company_tone_clusters
from calltone.sources.archive import table_path
from tests.builders import (
    make_block,
    append_parquet_file,
    make_df,
    add_row_ids,
    make_tallies_df,
    values,
)
from tests.compare import assert_same_table


def learn(spark, source, work_dir, task):
    return training.learn(
        spark, source, str(work_dir / "model"), str(work_dir / "out"), task
    )


def train_on_blocks(spark, blocks, work_dir, task=training.TONE_TASK):
    source = append_parquet_file(
        work_dir / "blocks", schemas.SCORED_BLOCKS, add_row_ids(blocks)
    )
    return learn(spark, source, work_dir, task)


@pytest.mark.parametrize(("lesson", "floor"), [("tone", 0.55), ("roles", 0.8)])
def test_held_out_accuracy(spark, archive, tmp_path, lesson, floor):
    result = learn(
        spark,
        table_path(archive, "scored_blocks"),
        tmp_path,
        training.TRAINING_TASKS[lesson],
    )
    assert np.mean(list(result.accuracy.values())) >= floor


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    train_blocks = [
        make_block(clean_text="gain"),
        make_block(clean_text="loss", finbert_sentiment="negative"),
    ]

    def train_with_held_out_label(label):
        texts = [
            (" LOSS\t", 2025),
            ("x " * 300 + "gain", None),
            (" ", 2025),
            (None, 2025),
        ]
        held_out_blocks = [
            make_block(clean_text=t, year=year, finbert_sentiment=label)
            for t, year in texts
        ]
        return train_on_blocks(spark, train_blocks + held_out_blocks, tmp_path / label)

    result = train_with_held_out_label("negative")
    assert values(
        result.predictions.orderBy("row_id"), "is_training", "predicted_label"
    ) == [
        (True, "positive"),
        (True, "negative"),
        (False, "negative"),
        (False, "positive"),
    ]
    assert result.accuracy == {"negative": 0.5, "neutral": None, "positive": None}
    assert_same_table(
        train_with_held_out_label("neutral").predictions, result.predictions
    )


def test_preserves_known_roles_and_imputes_unknown_roles(spark, tmp_path):
    rows = [
        ("analyst", "wonder", 2020),
        ("operator", "queue", 2020),
        ("operator", "wonder", 2025),
    ]
    rows += [
        ("other", "wonder", 2020),
        ("Analyst", "queue", 2020),
        (None, "queue", 2020),
    ]
    blocks = [
        make_block(speaker_role=role, clean_text=text, year=year)
        for role, text, year in rows
    ]
    predictions_df = train_on_blocks(
        spark, blocks, tmp_path, training.ROLE_TASK
    ).predictions.orderBy("row_id")
    roles = [role for (role,) in values(predictions_df, "final_role")]
    assert roles == [
        "analyst",
        "operator",
        "operator",
        "analyst",
        "operator",
        "operator",
    ]


def test_model_without_training_rows_predicts_uniform_probabilities(spark, tmp_path):
    result = train_on_blocks(spark, [make_block(year=2025)], tmp_path)
    assert values(result.predictions, "is_training", "confidence") == [
        (False, approx(1 / 3))
    ]


def assert_clusters_converged(points, clusters):
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert set(clusters) == {0, 1, 2, 3}
    assert (nearest == clusters).mean() >= 0.95


def test_companies_are_assigned_to_nearest_centroid(spark, archive):
    matrix = np.array(
        values(company_tone_clusters(spark, archive), *PROFILE_FEATURES, "cluster")
    )
    assert_clusters_converged(matrix[:, :-1], matrix[:, -1])


def test_k_means_beats_quartile_baseline_and_is_independent_of_partitioning(spark):
    points = np.random.default_rng(6).random((200, 2))
    points_df = make_df(spark, "x double, y double", map(tuple, points))
    clustered_df = k_means(points_df, ["x", "y"], 4)
    assert_same_table(k_means(points_df.repartition(3), ["x", "y"], 4), clustered_df)
    matrix = np.array(sorted(clustered_df.collect()))
    points, clusters = matrix[:, :2], matrix[:, 2]
    assert_clusters_converged(points, clusters)

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert compute_inertia(points[clusters == n] for n in range(4)) <= compute_inertia(
        np.split(points, 4)
    )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_each_distinct_point_gets_its_own_cluster_when_k_is_large_enough(
    spark, distinct
):
    points = [(0.5, 0.0)] * 50 + [
        (0.5, 0.1**exponent) for exponent in range(1, distinct)
    ]
    clustered_df = k_means(
        make_df(spark, "x double, y double", points), ["x", "y"], 4
    ).distinct()
    assert sorted(row.cluster for row in clustered_df.collect()) == list(
        range(distinct)
    )


def test_recovers_synthetic_topics_with_their_share_and_tone(spark):
    rng = random.Random(7)
    words_by_label = {
        "positive": ["chip", "wafer", "node"],
        "negative": ["loan", "debt", "rate"],
    }
    block_specs = (
        [(1, "positive")] * 45 + [(1, "negative")] * 15 + [(2, "negative")] * 40
    )
    blocks = [
        make_block(
            quarter=quarter,
            finbert_sentiment=label,
            clean_text=" ".join(["revenue", *rng.choices(words_by_label[label], k=30)]),
        )
        for quarter, label in block_specs
    ]
    facts_df = make_tallies_df(
        spark, [*blocks, make_block(clean_text=None), make_block(clean_text="revenue")]
    )
    topics = learn_topics(facts_df, topics=2, max_block_share=0.9, passes=8)
    trend_df = topic_trend(facts_df, topics, shown_words=3)
    actual = {
        (row.quarter, *sorted(row.top_words.split())): (row.share, row.finbert_mean)
        for row in trend_df.filter("share > 0.1").collect()
    }
    assert actual == {
        (1, "chip", "node", "wafer"): approx((0.75, 1), abs=0.1),
        (1, "debt", "loan", "rate"): approx((0.25, -1), abs=0.1),
        (2, "debt", "loan", "rate"): approx((1, -1), abs=0.1),
        (4, "revenue"): (1, 1),
    }
    assert {row.top_words for row in trend_df.collect() if row.topic == UNASSIGNED} == {
        "revenue"
    }


def test_topics_account_for_every_word(spark):
    texts = [
        " ".join(["always", *(f"w{n}x{k}" for k in range(300))]) for n in range(20)
    ]
    facts_df = make_tallies_df(spark, [make_block(clean_text=text) for text in texts])
    word_counts = dict(
        values(
            topic_trend(facts_df, learn_topics(facts_df, passes=1)), "topic", "words"
        )
    )
    assert word_counts[UNASSIGNED] == 20 and sum(word_counts.values()) == approx(
        20 * 301
    )


def test_k_means_logs_when_not_converged(spark, caplog):
    k_means(make_df(spark, "x double", [(0.1,), (0.9,)]), ["x"], 2, max_iterations=1)
    assert "not converged" in caplog.text
