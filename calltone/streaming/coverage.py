"""Track which source files a derived table was built from."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from calltone.sources.filesystem import Location
from calltone.sources.listings import list_file_metadata
from calltone.sources.scratch import materialize
from calltone.streaming.commits import AppendTable


class SourceFileTracker:
    """Compares a snapshot of a source's files with the previously recorded manifest.

    Derived data belongs in ``folder``. As long as files are only added, the folder stays the same and
    ``arrivals`` lists the new files. If a recorded file is modified or deleted, ``folder`` points to a
    new generation in which all files count as new. Previous generations are left untouched.
    """

    def __init__(self, spark: SparkSession, source: str, base_path: str):
        root = Location(spark, base_path)
        current_files = list_file_metadata(spark, source)
        generation = max(root.count("generation-*") - 1, 0)
        manifest = AppendTable(spark, f"{base_path}/generation-{generation}/files")
        self.arrivals = current_files
        self.is_current = False
        if commit_ids := manifest.commits():
            recorded_files = manifest.scan(commit_ids, current_files.schema).select(
                *current_files.columns, lit(-1)
            )
            grouped_files = (
                current_files.withColumn("sign", lit(1))
                .union(recorded_files)
                .groupBy(current_files.columns)
            )
            changes = materialize(
                grouped_files.agg(F.sum("sign").alias("sign")).filter("sign != 0")
            )
            signs = {row.sign for row in changes.select("sign").distinct().collect()}
            if -1 in signs:
                generation, commit_ids = generation + 1, []
            else:
                self.arrivals = changes.drop("sign")
                self.is_current = not signs
        self.folder = f"{base_path}/generation-{generation}"
        self.commit = len(commit_ids)

    def record(self) -> None:
        """Append any new files to the manifest under ``commit``, then increment ``commit``."""
        if not self.is_current:
            manifest = AppendTable(self.arrivals.sparkSession, f"{self.folder}/files")
            manifest.append(self.arrivals.hint("rebalance"), self.commit)
            self.is_current, self.commit = True, self.commit + 1
