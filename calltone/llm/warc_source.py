"""A Spark data source for reading and writing WARC files.

Files are accessed through Arrow, so a path may be local, ``hdfs://``, ``s3://`` or ``gs://``. Paths
without a scheme resolve against the session's default file system, as with Spark's built-in formats.
"""

from __future__ import annotations

import io
import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import responses
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from calltone.batches import limit_arrow_batches
from calltone.llm.warc_records import WarcError, pack_record, scan_records, split_http
from calltone.sources.filesystem import Location, resolve_arrow_path

# Maps column names to WARC header fields.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
# Columns that require reading a record's content block.
BLOCK_COLUMNS = {
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}
COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "headers": "map<string, string>",
    "file": "string",
    "offset": "long",
    **BLOCK_COLUMNS,
}
# Target input partition size, and the size at which the writer rolls over to a new file.
PARTITION_BYTES = 128 * 2**20

_BATCH_BYTES = 4 * 2**20
_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, choices: value in choices,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    partition_bytes: int = PARTITION_BYTES,
    split_files: bool = True,
) -> DataFrame:
    """Read records from a file, or recursively from all ``.warc`` and ``.warc.gz`` files in a directory.

    Columns not in ``COLUMNS`` map to headers: ``warc_ip_address`` reads WARC-IP-Address.
    Predicates on header columns in ``where`` are pushed down and evaluated before a record's block
    is read. Blocks are only read if one of ``BLOCK_COLUMNS`` is selected. Downstream filters are
    evaluated by Spark. ``payload`` is the body of an HTTP message, or the raw block for other
    records, and is read in full regardless of size.

    With ``split_files``, files of at least twice ``partition_bytes`` are split across tasks. A split
    boundary inside a payload that is itself an archive is detected and raises an error.

    Missing headers are null, and an empty directory returns no rows. Corrupt or truncated files
    raise an error.
    """
    _register_data_source(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    schema = ", ".join(f"`{name}` {COLUMNS.get(name, 'string')}" for name in columns)
    min_tasks = spark.sparkContext.defaultParallelism
    options = {
        "partition_bytes": partition_bytes,
        "split_files": split_files,
        "min_tasks": min_tasks,
    }
    records_df = spark.read.load(
        Location(spark, path).uri, "warc", schema, fixed_filters=True, **options
    )
    # Spark shares the most recently pushed filters across all scans of a source. A nondeterministic
    # filter blocks further pushdown, so every scan of this source gets the same filters.
    return records_df.where(where).where("monotonically_increasing_id() >= 0")


def write_warc(
    records_df: DataFrame,
    path: str,
    compress: bool = True,
    file_bytes: int = PARTITION_BYTES,
) -> None:
    """Append records to a directory as new files, which become visible only after all tasks succeed.

    ``records_df`` has a ``record_type`` and any other ``read_warc`` columns; unknown columns are
    ignored. Null fields are omitted, except for the ID, which is derived from the record, and the
    date, which defaults to the current time. Rows with an ``http_status`` are written as HTTP responses.
    """
    _register_data_source(records_df.sparkSession)
    limit_arrow_batches(records_df.sparkSession)
    output_df = records_df.select(
        *[name for name in COLUMNS if name in records_df.columns]
    )
    output_uri = Location(records_df.sparkSession, path).uri
    output_df.write.save(
        output_uri, "warc", "append", compress=compress, file_bytes=file_bytes
    )


def _register_data_source(spark: SparkSession) -> None:
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists("warc")
    ):
        spark.dataSource.register(WarcSource)


class WarcSource(source.DataSource):
    """The ``warc`` format. The ``record_types`` option limits reads to a comma-separated list of types."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        has_fixed_filters = self.options.get("fixed_filters", "false").lower() == "true"
        return (FilteringWarcReader if has_fixed_filters else WarcReader)(
            self.options, schema
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are only ever added to; write to a new folder instead"
            )
        return WarcWriter(self.options)


class _FileSplit(NamedTuple):
    """A split of a file of ``size`` bytes, covering the records that begin in ``[start, end)``."""

    path: str
    size: int
    start: int
    end: int

    @property
    def length(self) -> int:
        return self.end - self.start


class WarcReader(source.DataSourceReader):
    """Splits large files into byte ranges, then bin-packs the splits and small files into partitions."""

    def __init__(self, options: dict, schema: StructType):
        self._options, self._schema = options, schema
        self._tests: list[tuple[str, Callable]] = []
        if types := options.get("record_types"):
            self._tests.append(
                _build_header_predicate(
                    source.In(("record_type",), types.replace(",", " ").split())
                )
            )

    def partitions(self) -> list[source.InputPartition]:
        files = _list_archives(self._options["path"])
        bytes_per_task = sum(size for _, size in files) / int(
            self._options.get("min_tasks", 1)
        )
        target_bytes = int(self._options.get("partition_bytes", PARTITION_BYTES))
        split_files = self._options.get("split_files", "true").lower() == "true"
        splits = []
        for path, size in files:
            num_splits = max(1, size // target_bytes) if split_files else 1
            boundaries = (size * i // num_splits for i in range(num_splits + 1))
            splits += [
                _FileSplit(path, size, start, end)
                for start, end in pairwise(boundaries)
            ]
        groups, group_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: -split.length):
            if groups[-1] and group_bytes + split.length > min(
                bytes_per_task, target_bytes
            ):
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.length
        return [source.InputPartition(group) for group in groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        buffered_bytes = 0
        for split in partition.value:
            try:
                for row in self._rows(*split):
                    rows.append(row)
                    buffered_bytes += 1024 + len(row.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            except (WarcError, zlib.error) as error:
                raise WarcError(f"{split.path} is broken: {error}") from error
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str, size: int, start: int, end: int) -> Iterator[dict]:
        needs_block = not BLOCK_COLUMNS.keys().isdisjoint(self._schema.names)
        header_fields = {
            name: HEADER_COLUMNS.get(name, name.replace("_", "-")).lower()
            for name in ("record_type", *self._schema.names)
            if name in HEADER_COLUMNS or name not in COLUMNS
        }
        filesystem, _ = resolve_arrow_path(self._options["path"])
        with io.BufferedReader(filesystem.open_input_file(path), 2**16) as file:
            for offset, headers, read_block in scan_records(file, size, start, end):
                row = {
                    name: headers.get(field) for name, field in header_fields.items()
                }
                length = int(headers["content-length"])
                row |= {
                    "content_length": length,
                    "headers": headers,
                    "file": path,
                    "offset": offset,
                }
                if all(predicate(row[name]) for name, predicate in self._tests):
                    yield (
                        row | _parse_block(headers, read_block())
                        if needs_block
                        else row
                    )


class FilteringWarcReader(WarcReader):
    """Adds filter pushdown on header columns. Only safe if every scan of the source uses the same filters."""

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        unsupported_filters = []
        for condition in filters:
            if predicate := _build_header_predicate(condition):
                self._tests.append(predicate)
            else:
                unsupported_filters.append(condition)
        return unsupported_filters


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes hidden staging files. Commit publishes those of accepted task attempts and deletes the rest."""

    def __init__(self, options: dict):
        self._path = options["path"]
        self._compress = options.get("compress", "true").lower() == "true"
        self._file_bytes = int(options.get("file_bytes", PARTITION_BYTES))
        self._date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        self._prefix = f"part-{uuid.uuid4().hex}-"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = resolve_arrow_path(self._path)
        filesystem.create_dir(output_dir)
        records = (self._pack(row) for batch in iterator for row in batch.to_pylist())
        file_names = []
        for first_record in records:
            file_names.append(
                f"{self._prefix}{uuid.uuid4().hex}.warc" + ".gz" * self._compress
            )
            with filesystem.open_output_stream(
                f"{output_dir}/.{file_names[-1]}", None, 2**20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, output_dir = resolve_arrow_path(self._path)
        filesystem.create_dir(output_dir)
        for name in (name for message in messages if message for name in message.names):
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")
        self.abort([])

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        """Delete this write's staging files. The prefix is unique, so other writes are unaffected."""
        filesystem, output_dir = resolve_arrow_path(self._path)
        for file_info in filesystem.get_file_info(
            fs.FileSelector(output_dir, allow_not_found=True)
        ):
            if file_info.base_name.startswith(f".{self._prefix}"):
                filesystem.delete_file(file_info.path)

    def _pack(self, row: dict) -> bytes:
        headers = {"WARC-Type": "resource", "WARC-Date": self._date}
        block = row.get("payload") or b""
        if (status := row.get("http_status")) is not None:
            headers["Content-Type"] = "application/http; msgtype=response"
            lines = [f"HTTP/1.1 {status} {responses.get(status, '')}"]
            for name, value in row.get("http_headers") or ():
                if value is not None and name.lower() != "transfer-encoding":
                    lines.append(" ".join(f"{name}: {value}".splitlines()))
            block = "\r\n".join([*lines, "", ""]).encode() + block
        headers |= {
            field: row[name] for name, field in HEADER_COLUMNS.items() if row.get(name)
        }
        reserved_headers = {
            "content-length",
            "warc-record-id",
            *map(str.lower, headers),
        }
        for name, value in row.get("headers") or ():
            if value is not None and name.lower() not in reserved_headers:
                headers[name] = value
        if "WARC-Record-ID" not in headers:
            fingerprint = f"{headers}{zlib.crc32(block)}"
            headers["WARC-Record-ID"] = (
                f"<{uuid.uuid5(uuid.NAMESPACE_URL, fingerprint).urn}>"
            )
        return pack_record(headers, block, self._compress)


def _build_header_predicate(condition: source.Filter) -> tuple[str, Callable] | None:
    """Convert a filter to ``(column name, predicate)``, or None if it cannot be pushed down to the headers."""
    expected = not isinstance(condition, source.Not)
    condition = condition if expected else condition.child
    name, *nested_fields = getattr(condition, "attribute", ("", ""))
    if nested_fields or name in BLOCK_COLUMNS:
        return None
    if isinstance(condition, source.IsNull | source.IsNotNull):
        expects_null = isinstance(condition, source.IsNull) == expected
        return name, lambda value: (value is None) == expects_null
    compare = _COMPARISONS.get(type(condition))
    if compare is None or isinstance(condition, source.In) and None in condition.value:
        return None
    return (
        name,
        lambda value: value is not None and compare(value, condition.value) == expected,
    )


def _parse_block(headers: dict[str, str], block: bytes) -> dict:
    if headers.get("content-type", "").lower().startswith("application/http"):
        return dict(zip(BLOCK_COLUMNS, split_http(block)))
    return {"payload": block}


def _list_archives(path: str) -> list[tuple[str, int]]:
    filesystem, root = resolve_arrow_path(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [(root_info.path, root_info.size)]
    return sorted(
        (file_info.path, file_info.size)
        for file_info in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file_info.is_file
        and file_info.base_name.endswith((".warc", ".warc.gz"))
        and not file_info.base_name.startswith((".", "_"))
    )
