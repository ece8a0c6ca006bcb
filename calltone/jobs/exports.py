"""Jobs that export the tables loaded by the dashboard."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from calltone import schemas
from calltone.operators import metrics
from calltone.operators.roles import ROLE, SECTION
from calltone.reports.company import company_report
from calltone.reports.overview import build_kpi_cube
from calltone.reports.tallies import count_blocks_where, tally_blocks, tally_metrics
from calltone.sources.archive import table_path
from calltone.sources.filesystem import Location
from calltone.sources.listings import fingerprint
from calltone.sources.scratch import materialize
from calltone.sources.tables import (
    RowCountingReader,
    WrittenTable,
    get_committed_table_format,
    read_table,
    require_disjoint_paths,
    write_csv,
    write_table,
)
from calltone.vocabulary import ROLES, SECTIONS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MetricTableSpec:
    """A metric table's build function (applied to block facts), sort keys and schema."""

    build: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    schema: StructType


METRIC_TABLES = {
    "role_metrics": MetricTableSpec(
        metrics.role_metrics, metrics.ROLE_KEYS, schemas.ROLE_METRICS
    ),
    "call_metrics": MetricTableSpec(
        metrics.call_metrics, schemas.CALL_FIELDS, schemas.CALL_METRICS
    ),
    "role_section_metrics": MetricTableSpec(
        metrics.role_section_metrics,
        metrics.ROLE_SECTION_KEYS,
        schemas.ROLE_SECTION_METRICS,
    ),
    "call_metrics_v2": MetricTableSpec(
        metrics.call_metrics_v2, schemas.CALL_FIELDS, schemas.CALL_METRICS_V2
    ),
}


def export_metrics(
    spark: SparkSession, source: str, output: str, name: str
) -> WrittenTable:
    """Aggregate stored scored blocks into one of ``METRIC_TABLES`` and export it."""
    require_disjoint_paths(spark, output, source)
    reader = RowCountingReader(spark)
    source_marker = get_source_marker(spark, source)
    export = publish_metrics(
        metrics.block_facts(reader.read(source, schemas.SCORED_BLOCK)), output, name
    )
    (Location(spark, output) / source_marker).touch()
    return reader.report(export)


def get_source_marker(spark: SparkSession, source: str) -> str:
    """Return the export marker file name for the source's current fingerprint. Call this before reading."""
    get_committed_table_format(spark, source)
    return f"_from-{fingerprint(spark, source)}"


def blocks_path(spark: SparkSession, folder: str) -> str:
    """Return the scored blocks path in a working folder, falling back to the archive layout."""
    stage_path = f"{folder}/scored_blocks"
    return (
        stage_path
        if Location(spark, stage_path).exists()
        else table_path(folder, "scored_blocks")
    )


def is_stale(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the folder has scored blocks that differ from those its export was built from."""
    source = blocks_path(spark, folder)
    export = Location(spark, export_path(folder, name))
    return (
        Location(spark, source).exists()
        and not (export / get_source_marker(spark, source)).exists()
    )


def export_path(folder: str, name: str) -> str:
    """Return the export path for one of ``METRIC_TABLES`` in a working folder."""
    return f"{folder}/exports/{name}.csv"


def read_exported_aggregates(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported table's aggregates; raise ``InputError`` if the table or a column is missing.

    If the export is stale, the table is recomputed from the scored blocks instead.
    """
    path = export_path(folder, name)
    spec = METRIC_TABLES[name]
    if Location(spark, path).exists() and is_stale(spark, folder, name):
        log.warning("%s is behind the scored blocks, so these are read instead", path)
        scored_df = read_table(spark, blocks_path(spark, folder), schemas.SCORED_BLOCK)
        return tally_metrics(spec.build(metrics.block_facts(scored_df)))
    return tally_metrics(read_table(spark, path, spec.schema, keep_empty_text=True))


def build_report_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Build the company report using only a folder's call and role-and-section tables."""
    tables = [
        read_exported_aggregates(spark, folder, name)
        for name in ("call_metrics_v2", "role_section_metrics")
    ]
    return company_report(*map(materialize, tables))


def publish_metrics(facts_df: DataFrame, output: str, name: str) -> WrittenTable:
    """Write a metric table as CSV with headers, sorted by ascending key across files in name order."""
    spec = METRIC_TABLES[name]
    sorted_df = spec.build(facts_df).orderBy(*spec.keys)
    if SECTION not in spec.keys:
        return write_csv(sorted_df, output)
    observation = Observation()
    count_exprs = [
        count_blocks_where(col(column) == value).alias(value)
        for column, values in ((ROLE, ROLES), (SECTION, SECTIONS))
        for value in values
    ]
    export = write_csv(sorted_df.observe(observation, *count_exprs), output)
    log.info("Blocks per role and per section: %s", observation.get)
    return export


def export_slicer_totals(spark: SparkSession, source: str, output: str) -> WrittenTable:
    """Write the KPIs for every combination of the dashboard's four filters."""
    require_disjoint_paths(spark, output, source)
    scored_df = read_table(spark, source, schemas.SCORED_BLOCK)
    return write_table(build_kpi_cube(tally_blocks(scored_df)), output)
