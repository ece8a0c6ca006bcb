"""Tests for bootstrap confidence intervals against a much larger reference bootstrap and known means."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit, xxhash64

from calltone.operators.metrics import role_section_metrics
from calltone.plans import dashboard, inputs
from calltone.reports.gaps import compute_pooled_role_gaps
from calltone.reports.tallies import roll_up, tally_metrics
from calltone.reports.trends import compute_momentum
from calltone.reports.uncertainty import (
    compute_company_and_quarter_intervals,
    compute_gap_intervals,
    compute_momentum_intervals,
    compute_tone_intervals,
)
from calltone.schemas import CALL_FIELDS
from tests.builders import (
    BROKER,
    CEO,
    make_block,
    make_labelled_blocks,
    make_tallies_df,
    values,
)
from tests.compare import assert_same_rows, assert_same_table


def test_bounds_approximate_reference_bootstrap_quantiles(spark, archive):
    calls_pdf = roll_up(inputs.load_tallies(spark, archive), CALL_FIELDS).toPandas()
    keys_by_scope = {
        "company": calls_pdf.symbol,
        "quarter": calls_pdf.year.astype(str) + "Q" + calls_pdf.quarter.astype(str),
    }
    intervals = dashboard.tone_confidence_intervals(spark, archive).collect()
    assert len(intervals) == sum(keys.nunique() for keys in keys_by_scope.values())
    for row in intervals:
        group_pdf = calls_pdf[keys_by_scope[row.scope] == row.item]
        assert (row.calls, row.blocks) == (len(group_pdf), group_pdf.blocks.sum())
        weights = np.random.default_rng(0).poisson(1, (40_000, len(group_pdf)))
        weights = weights[weights.any(axis=1)]
        for scorer in ("vader", "finbert") * (len(group_pdf) > 1):
            means = weights @ group_pdf[f"{scorer}_sum"] / (weights @ group_pdf.blocks)
            limits = (
                np.quantile(means, [0.005, 0.06, 0.94, 0.995])
                + np.array([-1, 1, -1, 1]) * 1e-9
            )
            assert limits[0] <= row[f"{scorer}_low"] <= limits[1]
            assert limits[2] <= row[f"{scorer}_high"] <= limits[3]
            assert (
                abs(
                    row[f"{scorer}_mean"]
                    - group_pdf[f"{scorer}_sum"].sum() / row.blocks
                )
                < 1e-12
            )


def test_intervals_cover_true_mean_at_nominal_rate(spark):
    num_companies = 300
    calls_per_company = 50
    blocks_per_call = 4
    rng = np.random.default_rng(1)
    call_ids = np.repeat(np.arange(num_companies * calls_per_company), blocks_per_call)
    # Blocks within a call are highly correlated, so resampling blocks would make the intervals far too narrow.
    scores = (
        0.2
        + rng.normal(0, 0.2, num_companies * calls_per_company)[call_ids]
        + rng.normal(0, 0.05, len(call_ids))
    )
    scores_df = spark.createDataFrame(
        pa.table(
            {
                "symbol": call_ids // calls_per_company,
                "date": call_ids,
                "vader_sum": scores,
            }
        )
    )
    constant_columns = dict.fromkeys(
        ["company_name", "year", "quarter", "blocks", "finbert_sum"], lit(1)
    )
    bounds = values(
        compute_tone_intervals(scores_df.withColumns(constant_columns), ["symbol"]),
        "vader_low",
        "vader_high",
    )
    assert 0.90 <= np.mean([low <= 0.2 <= high for low, high in bounds]) <= 0.98


def test_intervals_are_invariant_to_row_order_partitioning_and_grain(spark, archive):
    blocks_df = inputs.load_tallies(spark, archive).withColumn(
        "vader_sum", col("vader_sum") / 3
    )
    shuffled_df = blocks_df.repartition(7).sortWithinPartitions(xxhash64("row_id"))
    original_intervals, shuffled_intervals = (
        sorted(compute_company_and_quarter_intervals(df).collect())
        for df in (blocks_df, shuffled_df)
    )
    assert original_intervals == shuffled_intervals
    role_section_df = tally_metrics(
        role_section_metrics(inputs.load_facts(spark, archive))
    )
    block_intervals_df = dashboard.tone_confidence_intervals(spark, archive)
    assert_same_table(
        compute_company_and_quarter_intervals(role_section_df), block_intervals_df
    )


def test_bounds_are_null_for_one_call_and_span_both_means_for_two(spark):
    blocks = (
        make_labelled_blocks("++", symbol="ONE")
        + make_labelled_blocks("+++")
        + make_labelled_blocks("-", year=2020)
        + [make_block(date=None)]
    )
    intervals_df = compute_tone_intervals(make_tallies_df(spark, blocks), ["symbol"])
    assert_same_rows(
        values(
            intervals_df,
            "symbol",
            "calls",
            "blocks",
            "finbert_mean",
            "finbert_low",
            "finbert_high",
        ),
        [("ONE", 1, 2, 1.0, None, None), ("ACME", 2, 4, 0.5, -1.0, 1.0)],
    )
    assert (
        compute_tone_intervals(make_tallies_df(spark, []), ["symbol"]).collect() == []
    )


def test_shared_call_baseline_does_not_widen_role_gap_interval(spark):
    def make_call_blocks(symbol, gaps, label):
        for year, gap in enumerate(gaps):
            call = {"symbol": symbol, "year": year}
            baseline = year % 3 / 4
            yield make_block(**call, speaker=CEO, sentiment_vader=baseline + gap)
            yield make_block(
                **call,
                speaker=BROKER,
                sentiment_vader=baseline,
                finbert_sentiment=label,
            )

    blocks = [
        *make_call_blocks("SURE", [0.1] * 9, "neutral"),
        *make_call_blocks("MIXED", [0.3, -0.3] * 4, "neutral"),
    ]
    blocks += [
        *make_call_blocks("ONCE", [0.5], "negative"),
        make_block(symbol="ONCE"),
        make_block(symbol="NO ANALYST"),
    ]
    mixed_gap, single_call, constant_gap = sorted(
        compute_gap_intervals(make_tallies_df(spark, blocks), ["symbol"]).collect()
    )
    assert_same_rows(
        [constant_gap], [("SURE", 9, 18, 0.1, 0.1, 0.1, 1.0, 1.0, 1.0, True)]
    )
    assert_same_rows(
        [single_call], [("ONCE", 1, 3, 0.5, None, None, 2.0, None, None, False)]
    )
    assert (
        mixed_gap.vader_low < -0.1 < 0.1 < mixed_gap.vader_high
        and not mixed_gap.is_clear
    )


def test_gap_point_estimates_match_pooled_gaps(spark, archive):
    columns = ["symbol", "vader_gap", "finbert_gap"]
    pooled_df = (
        compute_pooled_role_gaps(inputs.load_tallies(spark, archive), ["symbol"])
        .select(columns)
        .dropna()
    )
    assert_same_table(
        dashboard.gap_confidence_intervals(spark, archive).select(columns), pooled_df
    )


def test_qoq_change_is_significant_only_if_calls_agree_within_each_quarter(spark):
    signs_by_quarter = {
        (2023, 4): "++++",
        (2024, 1): "----",
        (2024, 2): "+-",
        (2024, 3): "+",
        (2025, 1): "--",
    }
    blocks = [
        make_labelled_blocks(
            sign,
            symbol=f"S{i}",
            year=year,
            quarter=quarter,
            sentiment_vader=float(f"{sign}0.5"),
        )[0]
        for (year, quarter), signs in signs_by_quarter.items()
        for i, sign in enumerate(signs)
    ]
    expected = [
        (2024, 1, 4, 4, -1.0, -1.0, -1.0, -2.0, -2.0, -2.0, True),
        (2024, 2, 2, 2, 0.5, 0.0, 1.0, 1.0, 0.0, 2.0, False),
        (2024, 3, 1, 1, 0.5, None, None, 1.0, None, None, False),
    ]
    assert_same_rows(
        compute_momentum_intervals(make_tallies_df(spark, blocks)).collect(), expected
    )


def test_momentum_intervals_match_report_and_reference_bootstrap(spark, archive):
    blocks_df = inputs.load_tallies(spark, archive)
    intervals_df = dashboard.momentum_confidence_intervals(spark, archive)
    columns = ["year", "quarter", "blocks", "vader_qoq", "finbert_qoq"]
    assert_same_table(
        intervals_df.select(columns),
        compute_momentum(blocks_df, by=[]).select(columns).dropna(),
    )
    calls_pdf = roll_up(blocks_df, CALL_FIELDS).toPandas()
    rng = np.random.default_rng(2)

    def bootstrap_means(period):
        quarter_pdf = calls_pdf[calls_pdf.year * 4 + calls_pdf.quarter == period]
        weights = rng.poisson(1, (60_000, len(quarter_pdf)))
        weights = weights[weights.any(axis=1)][:40_000]
        return weights @ quarter_pdf.vader_sum / (weights @ quarter_pdf.blocks)

    rows_with_bounds = intervals_df.where("calls > 1").collect()
    assert rows_with_bounds
    for row in rows_with_bounds:
        period = row.year * 4 + row.quarter
        limits = np.quantile(
            bootstrap_means(period) - bootstrap_means(period - 1),
            [0.005, 0.06, 0.94, 0.995],
        )
        assert limits[0] - 1e-9 <= row.vader_low <= limits[1] + 1e-9
        assert limits[2] - 1e-9 <= row.vader_high <= limits[3] + 1e-9
