"""Tests for precision badges and their thresholds, using synthetic calls with known variance."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from calltone.functions.scores import BADGE_TIERS
from calltone.plans import dashboard
from calltone.reports.precision import (
    estimate_badge_thresholds,
    calibrate_grades,
    assign_precision_badges,
)

BLOCKS_PER_CALL = 50


def build_oscillating_tallies(spark, companies):
    """Build tallies whose scores alternate in sign, from a mapping of symbol to (amplitude, call count)."""
    calls = [
        {
            "symbol": symbol,
            "date": call_idx,
            "vader_sum": BLOCKS_PER_CALL * amplitude * (-1) ** call_idx,
        }
        for symbol, (amplitude, call_count) in companies.items()
        for call_idx in range(call_count)
    ]
    constant_columns = dict.fromkeys(
        ["company_name", "year", "quarter", "finbert_sum"], lit(1)
    )
    calls_df = spark.createDataFrame(pa.Table.from_pylist(calls))
    return calls_df.withColumns({**constant_columns, "blocks": lit(BLOCKS_PER_CALL)})


def test_badge_depends_on_variance_not_block_count(spark):
    companies = {
        "CALM": (0.1, 40),
        "MIXED": (0.5, 40),
        "WILD": (0.9, 40),
        "FEW": (0.0, 9),
        "ONE": (0.0, 1),
    }
    by_symbol = {
        row.symbol: row
        for row in assign_precision_badges(
            build_oscillating_tallies(spark, companies), ["symbol"]
        ).collect()
    }
    assert [by_symbol[symbol].badge for symbol in companies] == [
        "High",
        "Medium",
        "Low",
        "Low",
        "Low",
    ]
    for symbol in ("MIXED", "WILD"):
        amplitude, call_count = companies[symbol]
        assert by_symbol[symbol].margin == pytest.approx(
            1.96 * amplitude / call_count**0.5, rel=0.12
        )
        assert by_symbol[symbol].calls_needed == pytest.approx(
            (1.96 * amplitude / 0.1) ** 2, rel=0.25
        )
    assert [by_symbol[symbol].calls_needed for symbol in ("CALM", "FEW", "ONE")] == [
        10,
        None,
        None,
    ]


def test_thresholds_are_90th_percentile_of_required_blocks(spark, archive):
    companies_pdf = (
        dashboard.measured_confidence_badge(spark, archive).dropna().toPandas()
    )
    thresholds_df = dashboard.badge_thresholds(spark, archive)
    required_blocks = [
        np.ceil(companies_pdf.blocks * (companies_pdf.margin / margin) ** 2)
        for margin in (0.1, 0.2)
    ]
    expected = [
        np.ceil(round(np.quantile(block_counts, 0.9), 9))
        for block_counts in required_blocks
    ]
    assert [grade.min_blocks for grade in calibrate_grades(thresholds_df)] == expected
    assert {row.groups for row in thresholds_df.collect()} == {len(companies_pdf)}


def test_calibration_keeps_default_tiers_without_measurable_groups(spark):
    assert (
        calibrate_grades(
            estimate_badge_thresholds(
                build_oscillating_tallies(spark, {"FEW": (0.5, 4)}), ["symbol"]
            )
        )
        == BADGE_TIERS
    )
