"""Splittable reader for CSV files with headers and multiline quoted fields.

Spark's built-in reader uses one task per multiline file, since a line alone does not show whether
it starts a record. This reader splits each file into *ranges* of lines and makes two passes:

1. Each range reports how many records end in it and whether it ends inside a quoted field, for
   both possible initial states (inside or outside quotes). A prefix scan over these summaries
   resolves each range's initial quote state and first record number.
2. Each range parses its records and writes them as Parquet. Only fragments of records that span
   a range boundary are shuffled for reassembly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import chain, groupby, pairwise
from operator import itemgetter
from threading import Lock
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, left, lit
from pyspark.sql.pandas.types import from_arrow_schema

from calltone.batches import limit_arrow_batches, iter_slices
from calltone.session import changed_settings
from calltone.sources.checks import InputError, require_columns
from calltone.sources.csv_records import (
    count_records,
    has_field_count,
    parse_header,
    join_lines,
    read_fields,
)
from calltone.sources.filesystem import SUCCESS_MARKER, Location
from calltone.sources.listings import Layout

# RFC 4180 with a header: embedded quotes are doubled, whitespace is preserved, null is an empty field.
DIALECT = {
    "header": "true",
    "escape": '"',
    # Spark defaults to NUL here, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    # With any other line separator, the reader would rewrite carriage returns inside quoted fields.
    "lineSep": "\n",
}
# Zero-based index of an ingested record, continuous across files in filename order.
RECORD_NO = "_record_no"
# Capped because the range index is broadcast. Covers 250 TB at Spark's default 128 MB split size.
MAX_RANGES = 2_000_000

# Holds unparsed text: either a malformed record or a fragment from the range at offset ``start``.
_CORRUPT_RECORD_COLUMN = "_unparsed"
_CORRUPT_RECORD_TYPE = pa.struct(
    {"file": pa.string(), "start": pa.int64(), "text": pa.binary()}
)
_RANGE_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "header": pa.binary(),
        "records": pa.list_(pa.int64()),
        "leaves_open": pa.list_(pa.bool_()),
    }
)
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_MIN_RANGE_BYTES = 2**17
_SETTINGS_LOCK = Lock()


def ingest_csv(
    spark: SparkSession,
    paths: Sequence[str],
    required: Sequence[str],
    folder: str,
    keep_empty_text: bool = False,
    quarantine: str | None = None,
    records_per_file: int = 0,
) -> DataFrame:
    """Parse CSV files, overwrite the Parquet table at ``folder``, and return its valid records.

    Columns are matched by header name per file, and line endings may be LF or CRLF. All fields are
    strings. Empty fields become null; with ``keep_empty_text``, quoted empty fields become ''.

    A missing column or unterminated quote raises ``InputError`` before anything is written.
    A record with the wrong field count raises it before the success marker is written, unless
    ``quarantine`` names a table to write such records to.
    """
    lines_df = _read_lines(spark, paths)
    with _pin_file_splits(spark):
        range_index = _RangeIndex.of(lines_df, required)
        parser = _RangeParser(range_index, keep_empty_text, spark)
        options = {**_NO_SUCCESS_MARKER_OPTIONS, "maxRecordsPerFile": records_per_file}
        parser.parse_ranges(lines_df).write.save(
            folder, "parquet", "overwrite", **options
        )
    reader = spark.read.schema(from_arrow_schema(range_index.schema))
    if range_index.has_cut_records:
        parser.parse_pieces(reader.parquet(folder)).write.save(
            folder, "parquet", "append", **options
        )
    malformed_df = _unparsed(reader.parquet(folder)).where("start IS NULL")
    malformed_df = malformed_df.select(
        col(RECORD_NO).alias("record_no"), "file", col("text").cast("string")
    )
    if quarantine:
        malformed_df.write.parquet(quarantine, "overwrite")
    elif (
        first := malformed_df.withColumn("text", left("text", lit(200)))
        .orderBy("record_no")
        .first()
    ):
        error = (
            f"Record {first.record_no} in {unquote(first.file)} has a wrong field count"
        )
        raise InputError(f"{error}: {first.text!r}")
    (Location(spark, folder) / SUCCESS_MARKER).touch()
    return records(reader.parquet(folder))


def records(ingested_df: DataFrame) -> DataFrame:
    """Return ``RECORD_NO`` and the fields of each valid record in an ingested table (batch or streaming)."""
    return ingested_df.where(isnull(_CORRUPT_RECORD_COLUMN)).drop(
        _CORRUPT_RECORD_COLUMN
    )


def find_layouts(spark: SparkSession, paths: Sequence[str]) -> list[Layout]:
    """Group files by header, ordered by each group's first file. Data fields are not parsed.

    A file is unreadable if it has no header, line endings other than LF or CRLF, or an
    unterminated quote. Empty files are skipped.
    """
    scans_by_header = defaultdict(list)
    for scan in _scan_files(_read_lines(spark, paths)):
        if scan.problem or scan.names:
            scans_by_header[None if scan.problem else scan.names].append(scan)
    return [
        Layout.of_text(
            (unquote(scan.uri) for scan in scans),
            sum(scan.records for scan in scans),
            names,
        )
        for names, scans in scans_by_header.items()
    ]


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    limit_arrow_batches(spark)
    text_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").cast("binary")
    )


@contextmanager
def _pin_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits identical across both passes, even if executors are added or removed."""
    with _SETTINGS_LOCK:
        min_partitions = (
            spark.conf.get(_MIN_PARTITIONS_KEY) or spark.sparkContext.defaultParallelism
        )
        with changed_settings(
            spark,
            {_MIN_PARTITIONS_KEY: min_partitions, _OPEN_COST_KEY: _MIN_RANGE_BYTES},
        ):
            yield


@dataclass(frozen=True)
class _FileScan:
    """First-pass result for one file. ``entries`` has the same format as in ``_RangeIndex``."""

    uri: str
    names: tuple[str, ...]
    records: int
    entries: dict[tuple[str, int], tuple[bool, int]]
    problem: str | None


def _scan_files(lines_df: DataFrame) -> Iterator[_FileScan]:
    """Run the first pass and prefix-scan its summaries, yielding results in filename order."""
    summaries = lines_df.mapInArrow(
        _summarize_ranges, from_arrow_schema(_RANGE_SUMMARY_SCHEMA)
    ).toArrow()
    if len(summaries) > MAX_RANGES:
        raise InputError(
            f"Over {MAX_RANGES} ranges of CSV; raise spark.sql.files.maxPartitionBytes"
        )
    sorted_summaries = summaries.sort_by(
        [("file", "ascending"), ("start", "ascending")]
    ).to_pylist()
    parse_header_cached = cache(_parse_header_line)
    record_no = 0
    for file, ranges in groupby(sorted_summaries, itemgetter("file")):
        is_open = False
        header = None
        first_record_no = record_no
        entries = {}
        error = None
        for summary in ranges:
            header = header or summary["header"]
            entries[file, summary["start"]] = is_open, record_no
            record_no += summary["records"][is_open] - bool(summary["header"])
            is_open = summary["leaves_open"][is_open]
        names = parse_header_cached(header) if header else ()
        if is_open:
            error = f"Record {record_no} in {unquote(file)} has a quote that is never closed"
        elif header is None and record_no > first_record_no:
            error = f"{unquote(file)} does not begin with a header"
        elif header and not names:
            error = f"{unquote(file)} ends its lines in neither LF nor CRLF"
        yield _FileScan(file, names, record_no - first_record_no, entries, error)


def _parse_header_line(header: bytes) -> tuple[str, ...]:
    """Return the header's column names, or an empty tuple if the line holds more than one record."""
    names = parse_header(header)
    return tuple(names) if has_field_count(pa.array([header]), len(names)).all() else ()


@dataclass(frozen=True)
class _RangeIndex:
    """Per-file ``headers``, plus each range's initial quote state and first record number."""

    headers: dict[str, list[str]]
    entries: dict[tuple[str, int], tuple[bool, int]]
    schema: pa.Schema

    @classmethod
    def of(cls, lines_df: DataFrame, required: Sequence[str]) -> _RangeIndex:
        headers, entries, columns_by_header = {}, {}, {}
        canonical_names = {name.lower(): name for name in required}
        for scan in _scan_files(lines_df):
            if scan.problem:
                raise InputError(scan.problem)
            if scan.names and scan.names not in columns_by_header:
                require_columns(scan.names, required, unquote(scan.uri))
                columns_by_header[scan.names] = [
                    canonical_names.setdefault(name.lower(), name)
                    for name in scan.names
                ]
            headers[scan.uri] = columns_by_header.get(scan.names, [])
            entries |= scan.entries
        if not columns_by_header:
            raise InputError(
                f"No file has a header with the column(s): {', '.join(required)}"
            )
        fields = dict.fromkeys(chain(*columns_by_header.values()), pa.string())
        return cls(
            headers,
            entries,
            pa.schema(
                {
                    RECORD_NO: pa.int64(),
                    **fields,
                    _CORRUPT_RECORD_COLUMN: _CORRUPT_RECORD_TYPE,
                }
            ),
        )

    @property
    def has_cut_records(self) -> bool:
        return any(is_open for is_open, _ in self.entries.values())

    def parsed(
        self,
        file: str,
        record_numbers: np.ndarray,
        raw_records: pa.Array,
        keep_empty_text: bool,
    ) -> pa.Table:
        """Parse complete records from one file into rows, leaving malformed records unparsed."""
        is_valid = has_field_count(raw_records, len(self.headers[file]))
        tables = [
            self.unparsed(
                file, None, record_numbers[~is_valid], raw_records.filter(~is_valid)
            )
        ]
        if is_valid.any():
            fields = read_fields(
                raw_records.filter(is_valid), self.headers[file], keep_empty_text
            )
            tables.append(
                self._rows(
                    record_numbers[is_valid],
                    dict(zip(fields.column_names, fields.columns)),
                )
            )
        return pa.concat_tables(tables)

    def unparsed(
        self,
        file: str,
        start: int | None,
        record_numbers: np.ndarray,
        raw_records: pa.Array,
    ) -> pa.Table:
        source_arrays = [
            pa.array([file] * len(raw_records), pa.string()),
            pa.array([start] * len(raw_records), pa.int64()),
        ]
        unparsed_records = pa.StructArray.from_arrays(
            [*source_arrays, raw_records], fields=list(_CORRUPT_RECORD_TYPE)
        )
        return self._rows(record_numbers, {_CORRUPT_RECORD_COLUMN: unparsed_records})

    def _rows(
        self, record_numbers: np.ndarray, columns: dict[str, pa.Array]
    ) -> pa.Table:
        null_columns = {
            field.name: pa.nulls(len(record_numbers), field.type)
            for field in self.schema
        }
        return pa.table(
            {**null_columns, **columns, RECORD_NO: record_numbers}, self.schema
        )


class _RangeParser:
    """Second pass: parse each range and reassemble records that span range boundaries."""

    def __init__(
        self, range_index: _RangeIndex, keep_empty_text: bool, spark: SparkSession
    ):
        self._shared = spark.sparkContext.broadcast(vars(range_index))
        self._schema = from_arrow_schema(range_index.schema)
        self._keep_empty_text = keep_empty_text

    def parse_ranges(self, lines_df: DataFrame) -> DataFrame:
        broadcast_index = self._shared
        keep_empty_text = self._keep_empty_text

        def parse_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            range_index = _RangeIndex(**broadcast_index.value)
            for (file, start), line_batches in _group_by_range(batches):
                (is_open, record_no), has_header = (
                    range_index.entries[file, start],
                    start == 0,
                )
                for raw_records, is_complete in join_lines(line_batches, is_open):
                    raw_records = raw_records[has_header:]
                    has_header = False
                    record_numbers = record_no + np.arange(len(raw_records))
                    record_no += len(raw_records)
                    if is_complete:
                        yield from range_index.parsed(
                            file, record_numbers, raw_records, keep_empty_text
                        ).to_batches()
                    else:
                        yield from range_index.unparsed(
                            file, start, record_numbers, raw_records
                        ).to_batches()

        return lines_df.mapInArrow(parse_partition, self._schema)

    def parse_pieces(self, ingested_df: DataFrame) -> DataFrame:
        broadcast_index = self._shared
        keep_empty_text = self._keep_empty_text

        def parse_fragments(key: tuple, fragments: pa.Table) -> pa.Table:
            raw_record = pa.array(
                [b"\n".join(fragments.sort_by("start")["text"].to_pylist())]
            )
            file, record_no = (part.as_py() for part in key)
            return _RangeIndex(**broadcast_index.value).parsed(
                file, np.array([record_no]), raw_record, keep_empty_text
            )

        fragments_df = _unparsed(ingested_df).where("start IS NOT NULL")
        return fragments_df.groupBy("file", RECORD_NO).applyInArrow(
            parse_fragments, self._schema
        )


def _unparsed(ingested_df: DataFrame) -> DataFrame:
    return ingested_df.where(isnotnull(f"{_CORRUPT_RECORD_COLUMN}.file")).select(
        RECORD_NO, f"{_CORRUPT_RECORD_COLUMN}.*"
    )


def _summarize_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, start), line_batches in _group_by_range(batches):
        first_batch = next(line_batches)
        leading_records = join_lines([first_batch] * (start == 0), is_open=False)
        header = next(
            (
                raw_records[0].as_py()
                for raw_records, is_complete in leading_records
                if is_complete
            ),
            None,
        )
        summary = (
            file,
            start,
            header,
            *count_records(chain([first_batch], line_batches)),
        )
        yield pa.record_batch([[value] for value in summary], _RANGE_SUMMARY_SCHEMA)


def _group_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.Array]]]:
    """Yield the ``(file, start)`` key and the line batches of each range in a partition."""

    def split_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[tuple[str, int], pa.Array]]:
        files, starts, lines = batch.columns
        is_boundary = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1])
        )
        for begin, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            range_key, range_lines = (
                files[begin].as_py(),
                starts[begin].as_py(),
            ), lines[begin:end].cast(pa.binary())
            yield from (
                (range_key, range_lines[line_slice])
                for line_slice in iter_slices(range_lines)
            )

    for range_key, group in groupby(
        chain.from_iterable(map(split_batch, filter(len, batches))), itemgetter(0)
    ):
        yield range_key, map(itemgetter(1), group)
