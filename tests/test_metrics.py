"""Tests for computing and exporting the metric tables."""

import csv
import math
import random
from statistics import median

import pytest
from pytest import approx

from calltone import schemas
from calltone.jobs.exports import METRIC_TABLES, export_metrics
from calltone.operators import metrics
from tests.builders import (
    BROKER,
    CEO,
    GUEST,
    make_block,
    append_parquet_file,
    make_scored_df,
    values,
)
from tests.compare import assert_same_rows

FIELDS = ("speaker", "speaker_role", "clean_text", *schemas.SCORED_BLOCK.names[-4:])
# A single call whose gaps differ between the two role labellings and the two weighting schemes.
ONE_CALL = [
    make_block(**dict(zip(FIELDS, row)))
    for row in [
        (CEO, "management", "plan", 30, 0.8, "positive", 0.9),
        (CEO, "management", None, 40, 0.6, "positive", 0.7),
        (CEO, "management", "question", 50, -0.2, "negative", 0.8),
        (BROKER, "analyst", "question", 30, 0.1, "neutral", 0.6),
        (GUEST, "other", "question " * 21, 50, math.nan, "Positive", None),
    ]
]


def make_block_facts(spark, blocks, **options):
    return metrics.block_facts(make_scored_df(spark, blocks), **options)


def test_call_metrics_use_stored_roles(spark):
    (call,) = metrics.call_metrics(make_block_facts(spark, ONE_CALL)).collect()
    assert call[5:] == approx((4, 40, 0.26, 0.2, 0.4, 0.2, 0.2, 0.6, 0.3, 1 / 3))


def test_call_metrics_v2_use_relabelled_roles_and_weight_sections_equally(spark):
    (call,) = metrics.call_metrics_v2(make_block_facts(spark, ONE_CALL)).collect()
    assert call[5:] == approx((5, 40, 0.26, 0.2, 0.4, 0.2, 0.2, 0.6, 0.2, 0.0))


def test_call_without_analysts_is_retained_with_null_gaps(spark):
    (call,) = metrics.compute_call_gaps(make_block_facts(spark, ONE_CALL[:3])).collect()
    assert call[5:] == (None,) * 4


def test_role_metrics_count_only_blocks_with_text(spark):
    roles_df = metrics.role_metrics(
        make_block_facts(spark, [*ONE_CALL, make_block(speaker_role=None)])
    )
    assert_same_rows(
        values(roles_df, "speaker_role", "blocks", "vader_mean", "vader_median"),
        [("management", 2, 0.4, 0.6), ("analyst", 1, 0.1, 0.1), ("other", 1, 0.0, 0.0)],
    )


def test_blocks_with_a_null_call_field_are_dropped(spark):
    blocks = [make_block(**{field: None}) for field in schemas.CALL_FIELDS]
    assert metrics.call_metrics(make_block_facts(spark, blocks)).count() == 0


@pytest.mark.parametrize("sliced", [False, True], ids=["built-in", "sliced"])
def test_medians_are_exact_for_hot_keys_and_small_groups(spark, configure, sliced):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    sizes = {"HOT": 600, "ONE": 1, "TWO": 2, "ODD": 7, None: 10}
    scores_by_symbol = {
        symbol: [
            rng.choice([0.25, rng.uniform(-1, 1), rng.random()]) for _ in range(size)
        ]
        for symbol, size in sizes.items()
    }
    blocks = [
        make_block(symbol=s, sentiment_vader=score)
        for s in scores_by_symbol
        for score in scores_by_symbol[s]
    ]
    facts_df = make_block_facts(spark, blocks, complete_calls_only=False)
    metrics_df = metrics.role_section_metrics(facts_df, sliced)
    assert metrics_df.columns == schemas.ROLE_SECTION_METRICS.names
    expected = [(symbol, median(scores)) for symbol, scores in scores_by_symbol.items()]
    assert_same_rows(values(metrics_df, "symbol", "vader_median"), expected)


@pytest.mark.parametrize("name", METRIC_TABLES)
def test_export_writes_header_sorts_rows_and_overwrites_output(
    spark, tmp_path, configure, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    symbols = ["b", "", "B", "\xc5", "A", "NA"]
    blocks = [make_block(symbol=symbol, block_length=None) for symbol in symbols]
    source = append_parquet_file(tmp_path / "in", schemas.SCORED_BLOCK, blocks)
    output = tmp_path / "out.csv"
    output.mkdir()
    (output / "earlier.csv").write_text("stale\nrow\n")

    result = export_metrics(spark, source, str(output), name)

    file_contents = [
        path.read_text(encoding="utf-8") for path in sorted(output.glob("*.csv"))
    ]
    records = [
        record for text in file_contents for record in csv.DictReader(text.splitlines())
    ]
    assert list(records[0]) == METRIC_TABLES[name].schema.names
    assert [record["symbol"] for record in records] == sorted(symbols)
    assert {(r["date"], r["avg_block_len"]) for r in records} == {
        ("2025-01-14 16:30:00", "")
    }
    assert result.rows == len(symbols)
    assert sorted(row.symbol for row in result.data.collect()) == sorted(symbols)
