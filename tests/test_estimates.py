"""Tests for sketch-based approximations, checked against exact results."""

import random
from bisect import bisect_left, bisect_right
from operator import itemgetter

from pyspark.sql.functions import col, count, count_distinct
from pytest import approx

from calltone.reports import estimates, gaps
from tests.builders import BROKER, make_block, make_tallies_df, values
from tests.compare import assert_same_table


def test_quantile_rank_error_is_within_one_percent(spark):
    columns = ["id = 0 AS is_alone", "pow(sin(id), 3) AS sentiment_vader"]
    facts_df = spark.range(30_000).selectExpr(*columns)
    for group in estimates.score_quantiles(facts_df, ["is_alone"]).collect():
        group_df = facts_df.filter(col("is_alone") == group.is_alone)
        scores = sorted(score for (score,) in values(group_df, "sentiment_vader"))
        assert group.blocks == len(scores)
        for probability, estimate in zip((0.1, 0.5, 0.9), group[2:]):
            assert bisect_left(scores, estimate) <= (probability + 0.01) * len(scores)
            assert bisect_right(scores, estimate) >= (probability - 0.01) * len(scores)


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    facts_df = spark.range(120_000).selectExpr(
        "string(id % 1001) AS symbol",
        "'' AS company_name",
        "int(2023 + id % 2) AS year",
        "int(1 + id % 3) AS quarter",
        "timestamp_seconds(id) AS date",
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(id % 50021) END AS speaker",
    )
    count_exprs = [count_distinct(name) for name in ("symbol", "date", "speaker")]
    exact = facts_df.rollup("year", "quarter").agg(count("*"), *count_exprs).collect()
    estimated_df = estimates.distinct_counts(facts_df)
    by_period = {row[:2]: row[2:] for row in estimated_df.collect()}
    assert by_period == {row[:2]: approx(row[2:], rel=0.03) for row in exact}
    with_duplicates_df = estimates.distinct_counts(
        facts_df.union(facts_df).repartition(7)
    )
    assert_same_table(with_duplicates_df.drop("blocks"), estimated_df.drop("blocks"))


def test_gap_percentiles_are_within_one_point_despite_ties(spark):
    rng = random.Random(5)
    blocks = [
        make_block(
            symbol=f"S{index}",
            speaker=speaker,
            sentiment_vader=0.0 if index % 3 == 0 else rng.uniform(-1, 1),
            finbert_sentiment=rng.choice(["positive", "negative", None]),
        )
        for index in range(3000)
        for speaker in (BROKER, make_block()["speaker"])
    ]
    calls_df = make_tallies_df(spark, [*blocks, make_block(symbol="NO GAP")])
    results = [
        report(calls_df).collect()
        for report in (gaps.gap_percentile, estimates.gap_percentile)
    ]
    for scorer in ("vader", "finbert"):
        get_fields = itemgetter(f"{scorer}_gap", "symbol", f"{scorer}_percentile")
        exact, estimated = (sorted(map(get_fields, rows)) for rows in results)
        assert [row[:2] for row in estimated] == [row[:2] for row in exact]
        percentiles = [row[2] for row in estimated]
        assert percentiles == approx([row[2] for row in exact], abs=0.01)
        assert percentiles == sorted(percentiles)
