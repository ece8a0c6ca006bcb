"""Tests for freshness and partition pruning in published tables and exports."""

import os
from pathlib import Path

import pytest

from calltone import cli, schemas
from calltone.jobs.exports import (
    export_metrics,
    export_path,
    is_stale,
    build_report_from_exports,
)
from calltone.jobs.serving import PublishedTables
from calltone.operators.metrics import (
    block_facts,
    call_metrics_v2,
    role_section_metrics,
)
from calltone.plans import dashboard
from calltone.reports.selections import Selection, compute_kpi_summary
from calltone.reports.tallies import tally_blocks
from calltone.sources.tables import read_table, write_table
from tests.builders import (
    BROKER,
    make_block,
    append_parquet_file,
    make_df,
    make_labelled_blocks,
    make_scored_df,
    values,
)
from tests.compare import assert_same_rows, assert_same_table

EARLY = (
    make_labelled_blocks("++-", year=2023)
    + make_labelled_blocks("+" * 59, symbol="BOLT")
    + [make_block(date=None)]
)
LATE_ARRIVING_BLOCKS = (
    make_labelled_blocks("-", year=2023, speaker=BROKER)
    + make_labelled_blocks("-", symbol="BOLT")
    + make_labelled_blocks("0")
)


def corrupt_files(files):
    """Zero-fill files to make them unreadable, preserving their size and timestamps."""
    files = list(files)
    assert files
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("serving")


@pytest.fixture(scope="module")
def published(spark, folder):
    """Return tables that were published before the late blocks arrived and have since served one request."""
    source = append_parquet_file(folder / "scored_blocks", schemas.SCORED_BLOCK, EARLY)
    tables = PublishedTables(spark, source, str(folder / "published"))
    tables.refresh()
    append_parquet_file(
        folder / "scored_blocks", schemas.SCORED_BLOCK, LATE_ARRIVING_BLOCKS
    )
    tables.compare_companies()
    corrupt_files(Path(source).iterdir())
    return tables


def test_request_refreshes_both_published_tables(spark, published):
    facts_df = block_facts(make_scored_df(spark, EARLY + LATE_ARRIVING_BLOCKS))
    assert_same_table(published.roles(), role_section_metrics(facts_df))
    assert_same_table(published.calls(), call_metrics_v2(facts_df))


@pytest.mark.parametrize(
    "selection, expected",
    [
        (Selection(), [("ACME", 2, 5, 0.0, "Low"), ("BOLT", 1, 60, 58 / 60, "Medium")]),
        (
            Selection(years=[2023, 2023, None], roles=["management"]),
            [("ACME", 1, 3, 1 / 3, "Low")],
        ),
        (
            Selection(symbols=["ACME"], years=[2024], quarters=[3, 4]),
            [("ACME", 1, 1, 0.0, "Low")],
        ),
        (Selection(years=[1999]), []),
        (Selection(symbols=[None], sections=None), []),
    ],
)
def test_selection_is_served_without_reading_source_blocks(
    published, selection, expected
):
    result_df = published.compare_companies(selection)
    assert_same_rows(
        values(result_df, "symbol", "calls", "blocks", "finbert_mean", "badge"),
        expected,
    )


def test_filtered_quartiles_use_histograms_for_selected_year(
    spark, published, folder, tmp_path
):
    input_files = published.histograms(Selection(years=[2023])).inputFiles()
    assert {Path(file).parts[-3] for file in input_files} == {"fiscal_period=2023Q4"}
    table_args = [
        "--source",
        str(folder / "scored_blocks"),
        "--folder",
        str(folder / "published"),
    ]
    request_args = [
        "--years",
        "2023",
        "--per",
        "speaker_role_v2",
        "--save",
        str(tmp_path / "answer"),
    ]
    assert cli.main(["quartiles", *table_args, *request_args]) == 0
    expected = [("management", 3, 0.5, 0.5, 0.5), ("analyst", 1, 0.5, 0.5, 0.5)]
    assert_same_rows(spark.read.parquet(str(tmp_path / "answer")).collect(), expected)


def test_year_filter_reads_only_matching_partitions(spark, published):
    selections_df = make_df(
        spark, schemas.REPORT_SELECTIONS, [{"selection_id": 1, "pick_years": [2023]}]
    )
    analyst_calls_df = published.calls(Selection(years=[2023], roles=["analyst"]))
    for result_df in (
        analyst_calls_df,
        published.compare_companies_for_all(selections_df),
    ):
        assert {Path(file).parts[-3] for file in result_df.inputFiles()} == {
            "fiscal_period=2023Q4"
        }
    assert values(analyst_calls_df, "total_blocks") == [(4,)]


def test_dashboard_reads_only_selected_partitions_of_published_tables(
    spark, folder, published
):
    selection_rows = [
        {"selection_id": 1, "pick_years": [2023], "pick_roles": ["analyst"]}
    ]
    append_parquet_file(
        folder / "report_selections.parquet", schemas.REPORT_SELECTIONS, selection_rows
    )
    calls_df = dashboard.slice_metrics(spark, str(folder))
    assert not any("fiscal_period=2024" in file for file in calls_df.inputFiles())
    assert values(calls_df, "selected_blocks", "total_blocks") == [(1, 4)]


def test_overwritten_blocks_are_republished(spark, tmp_path):
    tables = PublishedTables(
        spark, str(tmp_path / "blocks"), str(tmp_path / "published")
    )
    for signs in ("+++", "-"):
        write_table(
            make_scored_df(spark, make_labelled_blocks(signs)), str(tmp_path / "blocks")
        )
        assert values(tables.compare_companies(), "blocks") == [(len(signs),)]


def test_saved_selections_prune_year_partitions(spark, tmp_path):
    make_scored_df(spark, EARLY).write.partitionBy("year").parquet(
        str(tmp_path / "blocks")
    )
    tallies_df = tally_blocks(
        read_table(spark, str(tmp_path / "blocks"), schemas.SCORED_BLOCK)
    )
    corrupt_files(tmp_path.glob("blocks/year=2024/*.parquet"))
    selection_rows = [
        {"selection_id": 1, "pick_years": [2023]},
        {"selection_id": 2, "pick_years": [2020, None]},
    ]
    summary_df = compute_kpi_summary(
        tallies_df, make_df(spark, schemas.REPORT_SELECTIONS, selection_rows)
    )
    assert sorted(values(summary_df, "selection_id", "blocks")) == [(1, 3), (2, 0)]


def test_reports_use_exports_only_while_fresh(spark, tmp_path):
    folder = str(tmp_path)
    source = append_parquet_file(
        tmp_path / "scored_blocks", schemas.SCORED_BLOCK, make_labelled_blocks("+")
    )
    for name in ("role_section_metrics", "call_metrics_v2"):
        export_metrics(spark, source, export_path(folder, name), name)
    assert not is_stale(spark, folder, "call_metrics_v2")
    assert not any(
        "scored_blocks" in file
        for file in dashboard.confidence_badge(spark, folder).inputFiles()
    )
    append_parquet_file(
        tmp_path / "scored_blocks", schemas.SCORED_BLOCK, make_labelled_blocks("--")
    )
    assert values(dashboard.confidence_badge(spark, folder), "blocks") == [(3,)]
    assert values(build_report_from_exports(spark, folder), "blocks") == [(3,)]
