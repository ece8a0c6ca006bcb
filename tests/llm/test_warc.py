"""Tests for the WARC source and sink. All pages and records are synthetic, including the corrupt ones."""

import gzip
import hashlib
import os
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from calltone.llm import queries, warc_records, warc_source
from calltone.llm.page_archive import archive_pages, audit_archive
from calltone.llm.warc_records import pack_record
from calltone.llm.warc_source import (
    FilteringWarcReader,
    WarcReader,
    read_warc,
    write_warc,
)
from tests.compare import assert_same_rows
from tests.llm.samples import assert_query_matches_sql, make_random_text

CHUNKED_RESPONSE = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nno\r\n2\r\npe\r\n0\r\n\r\n"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 10\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-IP-Address:\r\n 192.0.2.1\r\n"
    b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    % (len(CHUNKED_RESPONSE), CHUNKED_RESPONSE),
]


def test_reads_plain_and_compressed_third_party_files(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / ".unfinished.warc").write_bytes(b"WAR")
    columns = ["record_type", "warc_ip_address", "http_status", "payload"]
    records = read_warc(spark, str(tmp_path), columns)
    response = ("response", "192.0.2.1", 404, b"nope")
    info = ("warcinfo", None, None, b"WARC/1.0\r\n")
    assert records.filter("warc_ip_address LIKE '192.%'").collect() == [response] * 3
    assert records.collect() == [info, response] * 3
    assert (
        records.filter("record_type NOT IN ('response', 'request')").collect()
        == [info] * 3
    )
    assert records.filter("http_status = 404").collect() == [response] * 3


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        pack_record({"WARC-Type": "request"}, make_random_text(1, 9000).encode(), True)
    )
    corrupt_record[-2000:-1000] = bytes(1000)
    valid_record = pack_record({"WARC-Type": "resource"}, b"fine", True)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    records = read_warc(spark, str(tmp_path), ["record_type", "payload"])
    pushdown_df = read_warc(
        spark, str(tmp_path), records.columns, where="record_type = 'resource'"
    )
    by_option_df = spark.read.load(
        str(tmp_path), "warc", record_types="resource, revisit"
    ).select(records.columns)
    assert pushdown_df.collect() == by_option_df.collect() == [("resource", b"fine")]
    assert read_warc(spark, str(tmp_path), ["record_type"]).count() == 2
    with pytest.raises(PythonException, match="a.warc.gz is broken"):
        records.collect()


@pytest.mark.parametrize("entry", ["function", "format"])
def test_filters_do_not_leak_between_scans_of_same_source(spark, tmp_path, entry):
    record_types = ["response"] * 5 + ["request"] * 2 + ["metadata"]
    headers = [
        {"WARC-Type": kind, "WARC-Target-URI": f"urn:{i % 5}"}
        for i, kind in enumerate(record_types)
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(pack_record(header, b"", False) for header in headers)
    )
    records = read_warc(spark, str(tmp_path), where="record_type LIKE 're%'")
    if entry == "format":
        records = spark.read.load(str(tmp_path), "warc").filter(
            "record_type LIKE 're%'"
        )
    responses, requests = (
        records.filter(f"record_type = '{kind}'") for kind in ("response", "request")
    )
    assert sorted(
        row.record_type for row in responses.union(requests).collect()
    ) == sorted(record_types[:7])
    assert responses.join(requests, "target_uri").count() == 2
    assert [df.count() for df in (requests, records, responses)] == [2, 7, 5]


def test_failed_write_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / ".part-of-another-write.warc").write_bytes(b"")
    payload_expr = (
        "binary(if(id < 25000, 'x', raise_error('stopped for the test'))) AS payload"
    )
    with pytest.raises(Exception, match="stopped for the test"):
        write_warc(
            spark.range(0, 30_000, 1, 1).selectExpr(payload_expr),
            str(tmp_path),
            compress=False,
        )
    assert [file.name for file in tmp_path.iterdir()] == [".part-of-another-write.warc"]


def test_reader_packs_files_into_partitions_and_rejects_truncated_files(tmp_path):
    for name, size in zip("abcde", (90, 50, 40, 30, 20)):
        (tmp_path / f"{name}.warc").write_bytes(THIRD_PARTY_RECORDS[1][:size])
    options = {"path": str(tmp_path), "partition_bytes": "100"}
    reader = FilteringWarcReader(options, StructType().add("record_type", "string"))
    partitions = reader.partitions()
    assert [
        [split.length for split in partition.value] for partition in partitions
    ] == [[90], [50, 40], [30, 20]]
    payload_filter = datasource.IsNotNull(("payload",))
    assert reader.pushFilters(
        [datasource.EqualTo(("record_type",), "x"), payload_filter]
    ) == [payload_filter]
    with pytest.raises(warc_source.WarcError):
        list(reader.read(partitions[0]))


def read_in_ranges(directory, partition_bytes, **options):
    options |= {"path": str(directory), "partition_bytes": partition_bytes}
    reader = WarcReader(
        options, StructType().add("offset", "long").add("payload", "binary")
    )
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())


@pytest.mark.parametrize("partition_bytes", [1, 7, 150, 1000])
@pytest.mark.parametrize("packing", ["plain", "members", "skippable"])
def test_reads_each_record_once_regardless_of_split_boundaries(
    tmp_path, monkeypatch, packing, partition_bytes
):
    monkeypatch.setattr(warc_records, "_SEARCH_BYTES", 16)
    payloads = [b"\r\n\r\nWARC/1.1\r\n\r\n\x1f\x8b\x08" * i for i in range(15)]
    records = [pack_record({}, payload, packing == "skippable") for payload in payloads]
    if packing == "members":
        records = [gzip.compress(record, 0) for record in records]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    offsets = accumulate(map(len, records), initial=0)
    assert read_in_ranges(tmp_path, partition_bytes) == list(zip(offsets, payloads))


def test_single_member_gzip_file_is_read_by_first_split(tmp_path):
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    assert read_in_ranges(tmp_path, 10) == [(0, b"WARC/1.0\r\n"), (0, b"nope")]


def test_split_inside_nested_archive_raises(tmp_path):
    nested_archive = b"".join(THIRD_PARTY_RECORDS * 5)
    (tmp_path / "a.warc").write_bytes(pack_record({}, nested_archive, False))
    with pytest.raises(warc_source.WarcError, match="imitates a record"):
        read_in_ranges(tmp_path, 300)
    assert read_in_ranges(tmp_path, 300, split_files="false") == [(0, nested_archive)]


def test_large_file_is_split_across_partitions(spark, tmp_path):
    payloads = [make_random_text(i, 50).encode() for i in range(100)]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(pack_record({}, payload, True) for payload in payloads)
    )
    records = read_warc(spark, str(tmp_path), ["payload"], partition_bytes=5000)
    actual_payloads, partition_ids = zip(
        *records.selectExpr("payload", "spark_partition_id()").collect()
    )
    assert sorted(actual_payloads) == sorted(payloads) and len(set(partition_ids)) > 4


@pytest.mark.parametrize("compress", [True, False])
def test_records_round_trip_across_multiple_files(spark, tmp_path, compress):
    rows = [("resource", f"urn:item:{i}", bytes(range(256)) * i) for i in range(20)]
    df = spark.createDataFrame(
        rows, "record_type string, target_uri string, payload binary"
    )
    write_warc(df.coalesce(1), str(tmp_path), compress, file_bytes=2000)
    assert_same_rows(read_warc(spark, str(tmp_path), df.columns).collect(), rows)
    contents = [file.read_bytes() for file in tmp_path.iterdir()]
    assert len(contents) > 2
    assert all(
        (gzip.decompress(c) if compress else c).startswith(b"WARC/1.1\r\n")
        for c in contents
    )


def test_path_without_scheme_is_resolved_by_spark(spark, tmp_path):
    rows = [("resource", b"x")]
    relative_path = os.path.relpath(tmp_path / "my crawl")
    write_warc(
        spark.createDataFrame(rows, "record_type string, payload binary"), relative_path
    )
    assert len(list(tmp_path.glob("my crawl/*.warc.gz"))) == 1
    assert read_warc(spark, relative_path, ["record_type", "payload"]).collect() == rows


def test_duplicate_payloads_become_revisit_records(spark, tmp_path):
    at_limit = "é" * 50
    below_limit = "x" * 99
    long_page = "\r\n\r\nWARC/1.1\r\n" * 200_000
    cases = [
        (5, "http://a.example/\r\nWARC-Type: revisit", at_limit, 2),
        (2, None, at_limit, None),
        (2, None, at_limit, None),
        (None, "", at_limit, None),
        (3, "u", below_limit, None),
        (4, "u", below_limit, None),
        (6, "u", None, None),
        (7, "u", "", None),
        (8, "u", long_page, None),
        (9, "u", long_page, 8),
    ]
    pages = spark.createDataFrame(
        cases, "page_id long, url string, html string, digest int"
    )
    archive_pages(pages, str(tmp_path))
    expected = []
    for page_id, _, html, original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert_same_rows(audit_archive(spark, str(tmp_path)).collect(), expected)


def test_empty_table_produces_empty_archive(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([], "page_id long, url string, html string"),
        f"{tmp_path}/a",
    )
    assert audit_archive(spark, f"{tmp_path}/a").collect() == []


def test_warc_archive_query_matches_sql(spark, archive):
    assert_query_matches_sql(queries.warc_archive, spark, archive)
