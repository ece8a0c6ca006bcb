"""Tests for operators that handle data skew, checked against simple single-task implementations."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, spark_partition_id

from calltone.operators import balance
from calltone.operators.balance import join_aggregate
from calltone.operators.graph import connected_components
from calltone.operators.merge import merge_scores, unmatched_blocks
from calltone.operators.ranking import (
    running_totals,
    compute_rank_counts,
    top_per_group,
    with_rank_counts,
)
from calltone.plans import dashboard, risk
from calltone.schemas import CLASSIFIER_SCORED, LEXICON_SCORED
from calltone.sources.archive import load
from tests.builders import make_block, get_executed_plan, make_df, values
from tests.compare import assert_same_rows

MERGE_INPUT_SCHEMAS = (LEXICON_SCORED, CLASSIFIER_SCORED)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(0, 20_000, 1, 8).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")


def unmatched(spark, archive):
    input_dfs = [
        load(spark, archive, name) for name in ("lexicon_scored", "classifier_scored")
    ]
    return unmatched_blocks(*input_dfs)


def test_uses_skew_join_when_aggregate_is_too_large_to_broadcast(skewed, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = join_aggregate(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "query", [risk.worst_call_evidence, risk.analyst_adjusted_tone, unmatched]
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, archive, configure, monkeypatch, query
):
    expected = query(spark, archive).collect()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(balance, "MAX_BROADCAST_BYTES", 0)
    shuffled_df = query(spark, archive)
    assert "Broadcast" not in get_executed_plan(shuffled_df)
    assert_same_rows(shuffled_df.collect(), expected)


def test_top_per_group_limits_rows_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], ["id"], 3)
    assert "3, Partial" in get_executed_plan(top_df)
    assert values(top_df.filter("key = 0"), "id", "position") == [
        (0, 1),
        (2, 2),
        (4, 3),
    ]


def test_hot_key_join_output_is_spread_across_all_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicates = [
        make_block(sentiment_vader=n / 1500, finbert_confidence=n / 1500)
        for n in range(1500)
    ]
    input_dfs = [
        make_df(spark, schema, [*duplicates, make_block(speaker=None)])
        for schema in MERGE_INPUT_SCHEMAS
    ]
    merged_df = merge_scores(*input_dfs)
    partition_counts = (
        merged_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) == 4
        and max(count for _, count in partition_counts) < 1500**2 / 2
    )
    assert sum(count for _, count in partition_counts) == 1500**2 + 1


def test_saved_filter_kpis_are_unchanged_without_broadcast(spark, archive, monkeypatch):
    expected = dashboard.kpi_summary(spark, archive).collect()
    monkeypatch.setattr(balance, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(dashboard.kpi_summary(spark, archive).collect(), expected)


def test_running_totals_match_window_function(skewed):
    df = skewed.withColumn("amount", col("id") % 7)
    actual_df = running_totals(df, ["key"], "id", shiftright("id", 8), ["amount"])
    window = Window.partitionBy("key")
    total = F.sum("amount")
    expected_df = df.select("id", total.over(window.orderBy("id")), total.over(window))
    assert_same_rows(
        values(actual_df, "id", "running_amount", "total_amount"), expected_df.collect()
    )


def test_rank_counts_handle_ties_float_error_and_scores_outside_population(spark):
    scores = [-2.0, -1e-12, 0.0, 0.1 + 0.2, 0.3, 0.300001, 2.0, None]
    population_df = make_df(spark, "score double", [(score,) for score in scores])
    extra_scores_df = make_df(spark, "score double", [(-3.0,), (0.3,), (1.0,)])
    rank_counts_df = compute_rank_counts(population_df, [], "score", extra_scores_df)
    ranked_df = with_rank_counts(
        population_df.union(extra_scores_df), [], "score", rank_counts_df
    )
    ranks = zip([*scores, -3.0, 0.3, 1.0], [1, 3, 3, 5, 5, 6, 7, None, 0, 5, 6])
    expected = [(score, rank, None if rank is None else 7) for score, rank in ranks]
    assert_same_rows(ranked_df.collect(), expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(300), 300)
    star = [(1200, leaf) for leaf in range(1000, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = make_df(
        spark, "a long, b long", [*zip(chain, chain[1:]), *star, *cycle, (9000, 9000)]
    )
    non_root_nodes = [*range(1, 300), *range(1001, 1201), 2001, 2002]
    expected = [(node, node // 1000 * 1000) for node in non_root_nodes]
    assert_same_rows(connected_components(edges_df).collect(), expected)


def test_lookup_uses_hash_join_only_when_partitions_fit_in_memory(skewed, monkeypatch):
    def get_join_plan():
        return get_executed_plan(
            skewed.join(balance.as_lookup(skewed.select("id")), "id", "left")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(balance, "MAX_LOOKUP_ROWS", 10)
    assert "ShuffledHashJoin" in get_join_plan()
    monkeypatch.setattr(balance, "MAX_HASHED_BYTES", 1000)
    assert "SortMergeJoin" in get_join_plan()
