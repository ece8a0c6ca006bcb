"""Tests the reports on eight synthetic blocks against hand-calculated values."""

from datetime import datetime
from math import log

import pytest

from calltone import schemas
from calltone.operators.lexicon import Lexicon
from calltone.operators.roles import ROLE, SECTION
from calltone.reports import (
    agreement,
    baselines,
    charts,
    extremes,
    gaps,
    overview,
    selections,
    trends,
)
from calltone.reports.wording import (
    build_domain_lexicon,
    find_frequent_words,
    compute_hedging_trend,
    find_top_contributing_words,
)
from calltone.schemas import COMPANY_QUARTER
from calltone.vocabulary import PREPARED, QA
from tests.builders import (
    BROKER,
    CEO,
    make_df,
    make_labelled_blocks,
    make_tallies_df,
    values,
)
from tests.compare import assert_same_rows

# Company, quarter of 2024, speaker, section, label, lexicon score and confidence.
BLOCKS = [
    ("ACME", 3, CEO, PREPARED, "+", 0.6, 0.9),
    ("ACME", 3, CEO, PREPARED, "+", 0.4, 0.7),
    ("ACME", 3, CEO, QA, "0", 0.2, 0.8),
    ("ACME", 3, BROKER, QA, "-", -0.4, 0.6),
    ("ACME", 4, CEO, PREPARED, "0", 0.3, 0.5),
    ("ACME", 4, BROKER, QA, "-", 0.1, 0.7),
    ("BOLT", 4, CEO, PREPARED, "+", 0.8, 1.0),
    ("BOLT", 4, BROKER, QA, "+", 0.0, 0.6),
]
ACME_Q3 = ("ACME", 2024, 3)
ACME_Q4 = ("ACME", 2024, 4)
BOLT_Q4 = ("BOLT", 2024, 4)
ACME_Q3_KEY = "ACME-20240930-2024Q3"
ACME_Q4_KEY = "ACME-20241230-2024Q4"
BOLT_Q4_KEY = "BOLT-20241230-2024Q4"


@pytest.fixture(scope="module")
def calls(spark):
    blocks = [
        make_labelled_blocks(
            sign,
            symbol=symbol,
            quarter=quarter,
            date=datetime(2024, 3 * quarter, 30),
            speaker=speaker,
            clean_text="question" if section == QA else "revenue",
            sentiment_vader=score,
            finbert_confidence=confidence,
        )[0]
        for symbol, quarter, speaker, section, sign, score, confidence in BLOCKS
    ]
    return make_tallies_df(spark, blocks)


@pytest.fixture(scope="module")
def saved(spark):
    """Return a saved selection that matches only the fifth block."""
    filters = {
        "pick_symbols": ["ACME"],
        "pick_quarters": [4],
        "pick_roles": ["management"],
    }
    return make_df(spark, schemas.REPORT_SELECTIONS, [{"selection_id": 1, **filters}])


def assert_rows(report_df, *expected):
    assert_same_rows(report_df.collect(), expected)


def test_kpis_are_weighted_by_block_not_by_call(calls):
    assert_rows(overview.compute_kpis(calls), (3, 8, 0.25, 0.25, 0.725))
    assert_rows(
        overview.compute_kpis(calls, [ROLE]),
        ("management", 3, 5, 0.46, 0.6, 0.78),
        ("analyst", 3, 3, -0.1, -1 / 3, 1.9 / 3),
    )


def test_sentiment_distribution_includes_zero_count_labels(calls):
    assert_rows(
        overview.compute_sentiment_distribution(calls, [SECTION]),
        (PREPARED, "positive", 3, 0.75),
        (PREPARED, "neutral", 1, 0.25),
        (PREPARED, "negative", 0, 0.0),
        (QA, "positive", 1, 0.25),
        (QA, "neutral", 1, 0.25),
        (QA, "negative", 2, 0.5),
    )


def test_kpi_cube_counts_distinct_calls_across_sections(calls):
    totals_df = overview.build_kpi_cube(calls).filter(
        "symbol IS NULL AND year IS NULL AND quarter = 4"
    )
    assert_rows(
        totals_df.drop(*COMPANY_QUARTER),
        (None, 2, 4, 0.3, 0.25, 0.7),
        (PREPARED, 2, 2, 0.55, 0.5, 0.75),
        (QA, 2, 2, 0.05, 0.0, 0.65),
    )


def test_sentiment_trend_includes_company_and_total_rows(calls):
    assert_rows(
        trends.sentiment_trend(calls),
        ("company", *ACME_Q3, 1, 4, 0.2, 0.25, 0.75),
        ("company", *ACME_Q4, 1, 2, 0.2, -0.5, 0.6),
        ("company", *BOLT_Q4, 1, 2, 0.4, 1.0, 0.8),
        ("all", "", 2024, 3, 1, 4, 0.2, 0.25, 0.75),
        ("all", "", 2024, 4, 2, 4, 0.3, 0.25, 0.7),
    )


def test_review_queue_flags_declining_company_when_overall_momentum_is_flat(calls):
    assert_rows(
        trends.build_momentum_overview(calls),
        (2024, 3, 1, 4, None, None, 0.5, 0.25, 0.25, ACME_Q3_KEY, ACME_Q3_KEY, "Low"),
        (2024, 4, 2, 4, 0.1, 0.0, 0.5, 0.25, 0.25, BOLT_Q4_KEY, ACME_Q4_KEY, "Low"),
    )
    assert_rows(
        trends.review_queue(calls, min_blocks=2),
        (1, *ACME_Q4, 2, -0.75, ACME_Q4_KEY, -0.5),
    )
    assert_rows(trends.review_queue(calls, min_blocks=3))


def test_pooled_gaps_are_weighted_by_block_and_call_gaps_by_section(calls):
    pooled_df = gaps.compute_pooled_role_gaps(calls, ["symbol"])
    assert_rows(pooled_df, ("ACME", 4, 2, 0.525, 1.5), ("BOLT", 1, 1, 0.8, 0.0))
    assert_rows(
        gaps.gap_percentile(calls).drop("company_name", "date"),
        (*ACME_Q3, 0.75, 1.5, 2 / 3, 1.0, "100th%"),
        (*ACME_Q4, 0.2, 1.0, 1 / 3, 2 / 3, "67th%"),
        (*BOLT_Q4, 0.8, 0.0, 1.0, 1 / 3, "33th%"),
    )


def test_role_tone_is_compared_with_company_mean(calls):
    assert_rows(
        gaps.compare_role_tone(calls, ["symbol"]),
        ("ACME", "management", 4, 0.375, 0.5, 0.175, 0.5),
        ("ACME", "analyst", 2, -0.15, -1.0, -0.35, -1.0),
        ("BOLT", "management", 1, 0.8, 1.0, 0.4, 0.0),
        ("BOLT", "analyst", 1, 0.0, 1.0, -0.4, 0.0),
    )


def test_sentiment_shift_from_prepared_remarks_to_qa(calls):
    assert_rows(
        gaps.compare_sections(calls, ["symbol"]),
        ("ACME", 3, 3, 1.3 / 3, -0.1 / 3, -1.4 / 3, 2 / 3, -2 / 3, -4 / 3),
        ("BOLT", 1, 1, 0.8, 0.0, -0.8, 1.0, 1.0, 0.0),
    )
    qa_pressure_df = gaps.find_qa_pressure_calls(calls).drop(*schemas.CALL_FIELDS)
    assert_rows(qa_pressure_df, (ACME_Q3_KEY, 2, 2, 1.0, -0.5, -1.5))


def test_baseline_uses_full_company_history(calls):
    assert_rows(
        baselines.mix_vs_baseline(calls),
        (*ACME_Q3, 4, 0.5, 0.25, 0.25, 1 / 6, -1 / 12, -1 / 12),
        (*ACME_Q4, 2, 0.0, 0.5, 0.5, -1 / 3, 1 / 6, 1 / 6),
        (*BOLT_Q4, 2, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    )
    assert_rows(
        baselines.tone_vs_company(calls, COMPANY_QUARTER),
        (*ACME_Q3, 4, 0.25, 0.0, 0.25),
        (*ACME_Q4, 2, -0.5, 0.0, -0.5),
        (*BOLT_Q4, 2, 1.0, 1.0, 0.0),
    )


def test_peer_benchmark_excludes_the_company_itself(calls):
    assert_rows(
        baselines.peer_benchmark(calls),
        (*ACME_Q3, 4, 0.25, 0, None, None, 1),
        (*ACME_Q4, 2, -0.5, 1, 1.0, -1.5, 2),
        (*BOLT_Q4, 2, 1.0, 1, -0.5, 1.5, 1),
    )


def test_model_disagreement_depends_on_sign_not_magnitude(calls):
    assert_rows(
        agreement.model_disagreement(calls, COMPANY_QUARTER),
        (*ACME_Q3, 4, 0.2, 0.25, 0.05, False),
        (*ACME_Q4, 2, 0.2, -0.5, -0.7, True),
        (*BOLT_Q4, 2, 0.4, 1.0, 0.6, False),
    )


def test_extremes_drill_down_to_calls_and_passages(calls):
    assert_rows(
        extremes.call_extremes(calls, ["year"]),
        (2024, "best", BOLT_Q4_KEY, 2, 1.0),
        (2024, "worst", ACME_Q4_KEY, 2, -0.5),
    )
    passages_df = extremes.get_worst_call_passages(calls, passages=1)
    assert dict(values(passages_df, "symbol", "row_id")) == {"ACME": 6, "BOLT": 8}


def test_selection_filters_kpis_but_reports_whole_calls(calls, saved):
    assert_rows(selections.compute_kpi_summary(calls, saved), (1, 1, 1, 0.3, 0.0, 0.5))
    selected_df = selections.get_selected_calls(calls, saved).drop(
        "company_name", "date"
    )
    assert_rows(selected_df, (1, *ACME_Q4, 1, 2, 0.2, -0.5))
    expected_extremes = [(1, kind, ACME_Q4_KEY, 2, -0.5) for kind in ("best", "worst")]
    assert_rows(selections.find_selection_extremes(calls, saved), *expected_extremes)


def test_diagnostics_use_both_roles_and_unfiltered_baseline(calls, saved):
    assert_rows(
        selections.compute_role_gap_diagnostics(calls, saved),
        (1, 2, 0.2, 1.0, 2 / 3, "Low"),
    )
    diagnostics_df = selections.compute_baseline_diagnostics(calls, saved)
    assert_rows(diagnostics_df, (1, 1, 0.0, 1.0, 0.0, 0.0, -1 / 3, 2 / 3, -1 / 3, 0.0))


def test_trend_delta_uses_filtered_out_previous_quarter_in_same_bucket(calls, saved):
    charts_df = charts.overview_charts(calls, saved)
    assert_rows(
        charts_df.select("bucket", "chart", "item", "vader_delta", "finbert_delta"),
        ("all", "trend", "2024Q4", -0.1, -2 / 3),
        ("all", "role", "management", 0.0, 0.0),
        ("all", "section", PREPARED, None, None),
        # The previous quarter's call is in the positive bucket, so the deltas are null.
        ("negative", "trend", "2024Q4", None, None),
        ("negative", "role", "management", 0.0, 0.0),
        ("negative", "section", PREPARED, None, None),
    )


def test_gap_coverage_requires_relabelling_analysts_stored_as_management(calls):
    assert_rows(
        gaps.compute_gap_coverage(calls, ["symbol"]),
        ("ACME", 2, 0, 2, 0, 0),
        ("BOLT", 1, 0, 1, 0, 0),
    )


def test_words_are_counted_per_quarter_and_per_label(calls):
    assert_rows(
        compute_hedging_trend(calls, hedges=["question"]),
        (*ACME_Q3, 4, 2, 500.0, None),
        (*ACME_Q4, 2, 1, 500.0, 0.0),
        (*BOLT_Q4, 2, 1, 500.0, None),
    )
    assert_rows(
        find_frequent_words(calls, min_share=0.75),
        ("positive", "revenue", 3, 4),
        ("negative", "question", 2, 2),
    )


def test_words_are_scored_from_lexicon_and_from_labels(spark, calls):
    lexicon_df = make_df(spark, schemas.TONE_LEXICON, [("revenue", "word", 1.5)])
    assert_rows(
        find_top_contributing_words(calls, Lexicon(lexicon_df)),
        ("ACME", "positive", 1, "revenue", 3, 4.5),
        ("BOLT", "positive", 1, "revenue", 1, 1.5),
    )
    assert_rows(
        build_domain_lexicon(calls, lexicon_df, min_blocks=3),
        ("revenue", 3, 0, log(8 / 3), 1.5),
        ("question", 1, 2, log(4 / 9), None),
    )
