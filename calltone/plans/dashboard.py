"""Queries for the dashboard's filters, charts and panels."""

from pyspark.sql import DataFrame, SparkSession

from calltone.jobs.exports import export_slicer_totals
from calltone.operators.roles import ROLE, SECTION
from calltone.plans.inputs import cells, load_facts, histograms, load_tallies
from calltone.reports import (
    baselines,
    charts,
    estimates,
    extremes,
    gaps,
    overview,
    precision,
    selections,
    trends,
    uncertainty,
)
from calltone.schemas import COMPANY_QUARTER, QUARTER
from calltone.sources.archive import load, table_path
from calltone.sources.scratch import create_scratch_folder


def slice_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Return the calls matching each saved filter."""
    filters = _load_saved_filters(spark, archive)
    return selections.get_selected_calls(cells(spark, archive, filters), filters)


def kpi_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Compute summary KPIs for each saved filter."""
    filters = _load_saved_filters(spark, archive)
    return selections.compute_kpi_summary(cells(spark, archive, filters), filters)


def selection_score_quartiles(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the exact median and quartiles of the lexicon score for each saved filter."""
    filters = _load_saved_filters(spark, archive)
    return selections.compute_score_quartiles(
        histograms(spark, archive, filters), filters
    )


def overview_charts(spark: SparkSession, archive: str) -> DataFrame:
    """Build trend, role and section chart data for each saved filter and sentiment bucket."""
    return charts.overview_charts(
        cells(spark, archive), _load_saved_filters(spark, archive)
    )


def role_gap_diagnostics(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the pooled role gaps, their percentile and a badge for each saved filter."""
    return selections.compute_role_gap_diagnostics(
        cells(spark, archive), _load_saved_filters(spark, archive)
    )


def baseline_diagnostics(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each saved filter's label distribution and net tone with its companies' baseline."""
    return selections.compute_baseline_diagnostics(
        cells(spark, archive), _load_saved_filters(spark, archive)
    )


def selection_extremes(spark: SparkSession, archive: str) -> DataFrame:
    """Find the most positive and most negative calls matching each saved filter."""
    filters = _load_saved_filters(spark, archive)
    return selections.find_selection_extremes(cells(spark, archive, filters), filters)


def slicer_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Export the KPI cube over company, year, quarter and section."""
    output_path = f"{create_scratch_folder(spark, 'export')}/slicer_totals"
    return export_slicer_totals(
        spark, table_path(archive, "scored_blocks"), output_path
    ).data


def call_key(spark: SparkSession, archive: str) -> DataFrame:
    """Return each call's trace id and the number of calls sharing it."""
    return extremes.call_keys(cells(spark, archive))


def sentiment_trend(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate tone by fiscal quarter, per company and overall."""
    return trends.sentiment_trend(cells(spark, archive))


def role_comparison(spark: SparkSession, archive: str) -> DataFrame:
    """Compute tone KPIs by company and role."""
    return overview.compute_kpis(cells(spark, archive), ["symbol", ROLE])


def section_comparison(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the tone shift from prepared remarks to Q&A per company and year."""
    return gaps.compare_sections(cells(spark, archive), ["symbol", "year"])


def sentiment_mix(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the sentiment label distribution per fiscal quarter and section."""
    return overview.compute_sentiment_distribution(
        cells(spark, archive), [*QUARTER, SECTION]
    )


def context_role_gap(spark: SparkSession, archive: str) -> DataFrame:
    """Compute management tone minus analyst tone per company and year, pooled across calls."""
    return gaps.compute_pooled_role_gaps(cells(spark, archive), ["symbol", "year"])


def role_insights(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each role's tone with the overall tone for the same company and quarter."""
    return gaps.compare_role_tone(cells(spark, archive), COMPANY_QUARTER)


def gap_percentile(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the exact percentile ranks of each call's role gaps across all calls."""
    return gaps.gap_percentile(cells(spark, archive))


def mix_vs_baseline(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each company's quarterly label distribution with its all-time baseline."""
    return baselines.mix_vs_baseline(cells(spark, archive))


def tone_vs_company(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each call's net tone with its company's baseline."""
    return baselines.tone_vs_company(cells(spark, archive))


def qoq_momentum(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each company's change in both scores from the previous fiscal quarter."""
    return trends.compute_momentum(cells(spark, archive))


def quarter_momentum_overview(spark: SparkSession, archive: str) -> DataFrame:
    """Report market tone change, volume, label distribution, extreme calls and badge per fiscal quarter."""
    return trends.build_momentum_overview(cells(spark, archive))


def call_extremes(spark: SparkSession, archive: str) -> DataFrame:
    """Find the most positive and most negative calls in each fiscal quarter."""
    return extremes.call_extremes(cells(spark, archive), QUARTER)


def confidence_badge(spark: SparkSession, archive: str) -> DataFrame:
    """Assign a reliability badge to each company's metrics."""
    return overview.assign_reliability_badges(cells(spark, archive), ["symbol"])


def measured_confidence_badge(spark: SparkSession, archive: str) -> DataFrame:
    """Assign company badges by tone margin of error and estimate the calls needed for the top badge."""
    return precision.assign_precision_badges(load_tallies(spark, archive), ["symbol"])


def badge_thresholds(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the block count at which 90% of companies would meet each badge's precision target."""
    return precision.estimate_badge_thresholds(load_tallies(spark, archive), ["symbol"])


def tone_confidence_intervals(spark: SparkSession, archive: str) -> DataFrame:
    """Compute tone per company and per fiscal quarter, with 95% call-level bootstrap intervals."""
    return uncertainty.compute_company_and_quarter_intervals(cells(spark, archive))


def gap_confidence_intervals(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each company's management-analyst gaps, with 95% confidence intervals and significance."""
    return uncertainty.compute_gap_intervals(cells(spark, archive), ["symbol"])


def momentum_confidence_intervals(spark: SparkSession, archive: str) -> DataFrame:
    """Compute market tone change per fiscal quarter, with 95% confidence intervals and significance."""
    return uncertainty.compute_momentum_intervals(load_tallies(spark, archive))


def approx_score_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the median and spread of the lexicon score per fiscal quarter and role."""
    return estimates.score_quantiles(load_facts(spark, archive), [*QUARTER, ROLE])


def approx_distinct_kpis(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate distinct company, call and speaker counts per quarter, per year and overall."""
    return estimates.distinct_counts(load_facts(spark, archive))


def approx_gap_percentile(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the rank of each call's role gaps across all calls to within one percentile point."""
    return estimates.gap_percentile(load_tallies(spark, archive))


def _load_saved_filters(spark: SparkSession, archive: str) -> DataFrame:
    return load(spark, archive, "report_selections")
