"""Tests for metrics from merged histograms, checked against metrics computed directly from blocks."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col

from calltone.operators import histograms, metrics
from calltone.plans import inputs
from tests.builders import make_block, make_scored_df, values
from tests.compare import assert_same_rows, assert_same_table


@pytest.mark.parametrize("table", ["role_section_metrics", "call_metrics_v2"])
def test_merged_partial_histograms_match_full_aggregation(spark, archive, table):
    facts_df = inputs.load_facts(spark, archive)
    partial_dfs = [
        histograms.score_histograms(facts_df.filter(col("row_id") % 3 == part))
        for part in range(3)
    ]
    merged_df = histograms.merge_histograms(
        histograms.merge_histograms(*partial_dfs[:2]), partial_dfs[2]
    )
    assert_same_table(
        getattr(histograms, table)(merged_df), getattr(metrics, table)(facts_df)
    )


def test_histogram_has_one_row_per_distinct_score(spark):
    scores = [0.1] * 500 + [None, float("nan")] + [0.7] * 502
    blocks_df = make_scored_df(
        spark,
        [make_block(sentiment_vader=score, block_length=None) for score in scores],
    )
    histogram_df = histograms.score_histograms(metrics.block_facts(blocks_df))
    assert sorted(values(histogram_df, "sentiment_vader", "blocks")) == [
        (0.0, 2),
        (0.1, 500),
        (0.7, 502),
    ]
    actual = values(
        histograms.role_section_metrics(histogram_df), "vader_median", "avg_block_len"
    )
    assert_same_rows(actual, [(0.4, None)])


@pytest.mark.parametrize("sliced", [False, True])
def test_medians_merge_across_calls(spark, sliced):
    rng = random.Random(6)
    scores_by_symbol = {
        f"S{size}": [round(rng.uniform(-1, 1), 1) for _ in range(size)]
        for size in range(1, 30)
    }
    blocks = [
        make_block(symbol=symbol, year=rng.randrange(5), sentiment_vader=score)
        for symbol, scores in scores_by_symbol.items()
        for score in scores
    ]
    histogram_df = histograms.score_histograms(
        metrics.block_facts(make_scored_df(spark, blocks))
    )
    expected = [
        (symbol, len(scores), statistics.median(scores))
        for symbol, scores in scores_by_symbol.items()
    ]
    assert_same_rows(
        histograms.medians(histogram_df, ["symbol"], sliced).collect(), expected
    )


def test_quantiles_match_numpy_across_slices(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(7)
    probabilities = {
        "least": 0.0,
        "tenth": 0.1,
        "third": 1 / 3,
        "half": 0.5,
        "most": 1.0,
    }
    scores_by_symbol = {
        f"S{size}": [round(rng.uniform(-1, 1), 1) for _ in range(size)]
        for size in range(1, 14)
    }
    scores_by_symbol["HOT"] = [rng.uniform(-1, 1) for _ in range(500)] + [0.0] * 200
    blocks = [
        make_block(symbol=symbol, sentiment_vader=score)
        for symbol, scores in scores_by_symbol.items()
        for score in scores
    ]
    histogram_df = histograms.score_histograms(
        metrics.block_facts(make_scored_df(spark, blocks))
    )
    levels = list(probabilities.values())
    expected = [
        (symbol, len(scores), *np.quantile(scores, levels).tolist())
        for symbol, scores in scores_by_symbol.items()
    ]
    assert_same_rows(
        histograms.quantiles(histogram_df, ["symbol"], probabilities).collect(),
        expected,
    )
    assert histograms.quantiles(histogram_df.limit(0), []).collect() == [
        (0, None, None, None)
    ]
