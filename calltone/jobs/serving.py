"""Publish the two report tables and serve filtered queries from them.

    <folder>/generation-N/tables     both tables and their underlying histograms, by fiscal period
    <folder>/generation-N/files      the manifest of scored-block source files
    <folder>/generation-N/progress   checkpoints

Every request first compares the source file listing with the manifest, without opening any source file.
Appended blocks are then upserted into their calls. If blocks were changed or removed, the tables are
rebuilt as the next generation.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from calltone import schemas
from calltone.reports.selections import (
    SELECTION_ID,
    Selection,
    apply_selections,
    compare_companies,
)
from calltone.reports.tallies import tally_metrics
from calltone.sources.filesystem import Location
from calltone.sources.tables import get_committed_table_format, require_disjoint_paths
from calltone.streaming.call_tables import CALLS_PER_RANGE, CallTable
from calltone.streaming.coverage import SourceFileTracker
from calltone.streaming.runner import Target
from calltone.streaming.upserts import upsert_report_tables

log = logging.getLogger(__name__)


class PublishedTables:
    """Call metrics and role-and-section metrics for the scored ``blocks``, refreshed before each read."""

    def __init__(
        self,
        spark: SparkSession,
        blocks: str,
        folder: str,
        range_calls: int = CALLS_PER_RANGE,
    ):
        require_disjoint_paths(spark, folder, blocks)
        self._spark = spark
        self._blocks = blocks
        self._folder = folder
        self._range_calls = range_calls

    def refresh(self) -> str:
        """Create or update both tables and return their output folder."""
        get_committed_table_format(self._spark, self._blocks)
        tracker = SourceFileTracker(self._spark, self._blocks, self._folder)
        target = Target.under(tracker.folder, "tables", range_calls=self._range_calls)
        # Record files before reading them, so deletions are detected even after an interrupted run.
        tracker.record()
        success_marker = Location(
            self._spark, f"{tracker.folder}/_caught-up-{tracker.commit}"
        )
        if not success_marker.exists():
            log.info("The tables in %s are behind %s", tracker.folder, self._blocks)
            upsert_report_tables(self._spark, self._blocks, target)
            success_marker.touch()
        return target.output

    def roles(self, selection: Selection = Selection()) -> DataFrame:
        """Return the matching role-and-section metrics, scanning only the selected periods."""
        rows = self._scan(
            self.refresh(),
            "role_section_metrics",
            schemas.ROLE_SECTION_METRICS,
            selection,
        )
        return rows.filter(selection.passes())

    def calls(self, selection: Selection = Selection()) -> DataFrame:
        """Return metrics for calls with a matching block, scanning only the selected periods."""
        tables_path = self.refresh()
        calls = self._scan(
            tables_path, "call_metrics_v2", schemas.CALL_METRICS_V2, selection
        )
        calls = calls.filter(selection.passes(calls.columns))
        if not (selection.sections or selection.roles):
            return calls
        roles = self._scan(
            tables_path, "role_section_metrics", schemas.ROLE_SECTION_METRICS, selection
        )
        return calls.join(
            roles.filter(selection.passes()), list(schemas.CALL_FIELDS), "left_semi"
        )

    def histograms(self, selection: Selection = Selection()) -> DataFrame:
        """Return score histograms for the matching blocks, scanning only the selected periods."""
        rows = self._scan(
            self.refresh(), "histograms", schemas.SCORE_HISTOGRAMS, selection
        )
        return rows.filter(selection.passes())

    def compare_companies(self, selection: Selection = Selection()) -> DataFrame:
        """Return each company's summary metrics and badge for one filter."""
        return compare_companies(tally_metrics(self.roles(selection)))

    def compare_companies_for_all(self, selections: DataFrame) -> DataFrame:
        """Compare companies for every saved filter, in one scan of the periods any filter selects."""
        tallies = tally_metrics(self.roles(Selection.covering(selections)))
        return compare_companies(apply_selections(tallies, selections), [SELECTION_ID])

    def _scan(
        self,
        tables_path: str,
        table_name: str,
        schema: StructType,
        selection: Selection,
    ) -> DataFrame:
        return CallTable(self._spark, f"{tables_path}/{table_name}").scan(
            schema, selection.years, selection.quarters
        )
