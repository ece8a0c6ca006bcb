"""Tests for report edge cases that the sample archive rarely or never exercises."""

import random
from datetime import datetime

import pytest
from pytest import approx

from calltone import schemas
from calltone.operators import metrics
from calltone.plans import dashboard
from calltone.reports import (
    agreement,
    analysts,
    baselines,
    extremes,
    gaps,
    overview,
    trends,
)
from calltone.reports.selections import compute_kpi_summary
from calltone.reports.tallies import tally_blocks, tally_metrics
from calltone.schemas import QUARTER
from calltone.sources.archive import load
from tests.builders import (
    BROKER,
    make_block,
    get_executed_plan,
    make_df,
    make_labelled_blocks,
    make_scored_df,
    make_tallies_df,
    values,
)
from tests.compare import assert_same_rows, assert_same_table


def quarters(*signs):
    """Build one company's blocks for consecutive quarters starting at 2021Q3; '' skips a quarter."""
    periods = (divmod(2021 * 4 + 2 + offset, 4) for offset in range(len(signs)))
    return [
        row
        for (year, quarter), labels in zip(periods, signs)
        for row in make_labelled_blocks(labels, year=year, quarter=quarter + 1)
    ]


def test_reports_from_published_tables_match_reports_from_blocks(spark, archive):
    blocks_df = load(spark, archive, "scored_blocks")
    facts_df = metrics.block_facts(blocks_df)
    block_tallies_df = tally_blocks(blocks_df)
    call_tallies_df = tally_metrics(metrics.call_metrics_v2(facts_df))
    assert_same_table(
        trends.build_momentum_overview(call_tallies_df),
        trends.build_momentum_overview(block_tallies_df),
    )
    role_tallies_df = tally_metrics(metrics.role_section_metrics(facts_df))
    assert_same_table(
        gaps.compute_gaps_per_call(role_tallies_df),
        gaps.compute_gaps_per_call(block_tallies_df),
    )


def test_report_without_roles_prunes_text_column(spark, archive):
    plan = get_executed_plan(dashboard.sentiment_trend(spark, archive))
    assert "clean_text" not in plan
    assert "PushedFilters: [IsNotNull(symbol)" in plan


def test_momentum_spans_year_boundary_but_not_missing_quarter(spark):
    momentum_df = trends.compute_momentum(
        make_tallies_df(spark, quarters("+", "+0", "-", "", "+"))
    )
    assert values(momentum_df.orderBy(*QUARTER), "finbert_qoq") == [
        (None,),
        (-0.5,),
        (-1.5,),
        (None,),
    ]


def test_decline_streak_ends_at_missing_or_flat_quarter(spark):
    history = quarters("+", "+0", "0", "0", "0-", "", "-", "+", "++0", "+0", "-")
    assert_same_rows(
        trends.find_decline_streaks(make_tallies_df(spark, history)).collect(),
        [("ACME", 2021, 4, 2022, 1, 2, -1.0), ("ACME", 2023, 3, 2024, 1, 3, -2.0)],
    )


def test_call_extremes_break_ties_by_block_count_then_key(spark):
    calls = {"A": "+", "C": "++", "B": "++", "D": "-", "E": "---"}
    blocks = [
        row
        for symbol, signs in calls.items()
        for row in make_labelled_blocks(signs, symbol=symbol)
    ]
    actual = values(
        extremes.call_extremes(make_tallies_df(spark, blocks), QUARTER),
        "kind",
        "call_key",
    )
    assert dict(actual) == {"best": "B-20250114-2024Q4", "worst": "E-20250114-2024Q4"}


def test_call_keys_use_wall_clock_date(spark):
    # The test session's time zone skipped this day.
    blocks = [make_block(date=datetime(2011, 12, 30, hour)) for hour in (0, 23, 23)]
    keys = values(
        extremes.call_keys(make_tallies_df(spark, blocks)), "call_key", "calls_with_key"
    )
    assert keys == [("ACME-20111230-2024Q4", 2)] * 2


def test_badge_requires_both_block_count_and_confidence(spark):
    companies = {"A": (200, 0.75), "B": (199, 0.99), "C": (50, 0.6), "D": (500, 0.59)}
    blocks = [
        make_block(symbol=symbol, finbert_confidence=confidence)
        for symbol, (block_count, confidence) in companies.items()
        for _ in range(block_count)
    ]
    actual = values(
        overview.assign_reliability_badges(make_tallies_df(spark, blocks), ["symbol"]),
        "symbol",
        "badge",
    )
    assert dict(actual) == {"A": "High", "B": "Medium", "C": "Medium", "D": "Low"}


def test_selection_filter_edge_cases(spark):
    blocks = [
        make_block(),
        make_block(speaker=BROKER, clean_text="question"),
        make_block(symbol="*"),
    ]
    cases = [
        ({}, (2, 3)),
        ({"pick_symbols": [], "pick_years": [2024, 2024, None]}, (2, 3)),
        ({"pick_symbols": ["ACME", "ACME", None]}, (1, 2)),
        ({"pick_symbols": ["*"]}, (1, 1)),
        ({"pick_symbols": [None]}, (0, 0)),
        ({"pick_symbols": ["acme"]}, (0, 0)),
        ({"pick_sections": ["Q&A"], "pick_roles": ["management"]}, (0, 0)),
    ]
    selection_rows = [
        {"selection_id": selection_id, **filters}
        for selection_id, (filters, _) in enumerate(cases)
    ]
    summary_df = compute_kpi_summary(
        make_tallies_df(spark, blocks),
        make_df(spark, schemas.REPORT_SELECTIONS, selection_rows),
    )
    assert values(summary_df.orderBy("selection_id"), "calls", "blocks") == [
        counts for _, counts in cases
    ]


def test_zero_variance_history_flags_no_calls(spark):
    constant_df = make_tallies_df(spark, quarters(*["+00"] * 7, "-"))
    assert baselines.unusually_negative_calls(constant_df).count() == 0
    varying_df = make_tallies_df(
        spark, quarters("-", "+", "", "", "", "", "+0", "+", "+0", "-")
    )
    flagged = values(
        baselines.unusually_negative_calls(varying_df), "history_calls", "history_mean"
    )
    assert flagged == [(4, 0.75)]


def test_correlation_is_null_for_a_constant_score(spark):
    blocks = make_labelled_blocks(
        "+-0", symbol="FLAT", sentiment_vader=0.1
    ) + make_labelled_blocks("+", symbol="ONE")
    blocks += make_labelled_blocks("+", sentiment_vader=-0.3) + make_labelled_blocks(
        "-", sentiment_vader=0.7
    )
    correlation_df = agreement.model_correlation(
        make_tallies_df(spark, blocks), ["symbol"]
    )
    expected = [("FLAT", None), ("ONE", None), ("ACME", -1.0)]
    assert_same_rows(values(correlation_df, "symbol", "correlation"), expected)


def test_permuted_labels_are_detected(spark):
    scores = {"-": 0.05, "0": -0.05, "+": 0.049}
    blocks = [
        make_labelled_blocks(sign, sentiment_vader=score)[0]
        for sign, score in scores.items()
    ]
    best_rows = (
        agreement.label_order_check(make_scored_df(spark, blocks))
        .filter("is_best")
        .collect()
    )
    assert [tuple(row) for row in best_rows] == [
        ("positive", "negative", "neutral", 3, 3, 1.0, True)
    ]


def test_peer_groups_ignore_placeholders_and_speakers_over_coverage_limit(spark):
    coverage = {"Al - UBS": "CB", "Bo - UBS": "CDE", "Cy - UBS": "AEFG"}
    coverage |= {"Unknown": "AB", None: "AF"}
    blocks = [
        make_block(speaker=speaker, symbol=symbol, clean_text="question " * 21)
        for speaker, symbols in coverage.items()
        for symbol in symbols * 2
    ]
    groups_df = analysts.coverage_peer_groups(
        make_tallies_df(spark, blocks), max_covered=3
    )
    assert dict(values(groups_df, "symbol", "peer_group")) == dict(
        zip("ABCDEFG", "ABBBBFG")
    )


@pytest.mark.parametrize("iterations", [1, 10])
def test_adjusted_tone_matches_per_block_reference(spark, iterations):
    rng = random.Random(4)
    samples = [
        (f"{rng.choice('KLMN')} - UBS", rng.choice("AAABC"), rng.choice([-1, 0, 1, 1]))
        for _ in range(80)
    ]
    global_mean = sum(score for *_, score in samples) / len(samples)
    effects = {name: 0.0 for row in samples for name in row[:2]}
    for factor in [0, 1] * iterations:
        for name in {row[factor] for row in samples}:
            residuals = [
                row[2] - global_mean - effects[row[1 - factor]]
                for row in samples
                if row[factor] == name
            ]
            effects[name] = sum(residuals) / (len(residuals) + 5)

    blocks = [
        make_labelled_blocks("-0+"[score + 1], speaker=speaker, symbol=symbol)[0]
        for speaker, symbol, score in samples
    ]
    blocks += [make_block(), make_block(speaker=None, clean_text="question " * 21)]
    result_df = analysts.analyst_adjusted_tone(
        make_tallies_df(spark, blocks), iterations
    )
    assert dict(values(result_df, "name", "effect")) == approx(effects, abs=1e-12)
