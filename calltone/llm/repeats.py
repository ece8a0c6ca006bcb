"""Find every fingerprint that occurs more than once in a corpus.

A corpus has about one fingerprint per word, and nearly all are unique. One row per fingerprint
would make the shuffle several times the size of the text, so they are packed into binary rows
(``parcels``): one per chunk of documents and *bucket*, which is a range of fingerprint values.

Duplicates within a chunk are pre-aggregated into a single entry with a count. Their individual
occurrences are deferred to a per-chunk bucket and joined to the global totals afterwards. This
bounds skew: however frequent a fingerprint is, its bucket receives one entry per chunk, and no
join key has more rows than a chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from calltone.batches import limit_arrow_batches, iter_slices
from calltone.llm.hashing import mix, find_duplicate_candidates
from calltone.sources.scratch import Workspace

# These two limits bound task memory before and after the shuffle, respectively.
CHUNK_ENTRIES = 1_000_000
TEXT_BYTES_PER_BUCKET = 4 * 2**20
# Larger bucket counts use multiple shuffle stages, so that packed rows never become too small.
MAX_FAN_OUT = 2048

_BUCKETS_PER_TASK = 8
_PACKED_ENTRIES_SCHEMA = "bucket long, tag long, fingerprints binary, details binary"
_REPEATS_SCHEMA = (
    "fingerprint long, doc_id long, part int, weight int, is_waiting boolean, "
    "occurrences long, first_doc_id long, first_part int"
)

Fingerprinter = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_repeats(
    documents: DataFrame, fingerprinter: Fingerprinter, workspace: Workspace
) -> DataFrame:
    """Return one row per occurrence of each duplicated fingerprint.

    ``fingerprinter`` maps a batch of ``documents``, whose ids must not be null, to three arrays of
    equal length: the fingerprints, and the ``doc_id`` and ``part`` where each occurs. The result
    has these three columns, the fingerprint's total ``occurrences`` in the corpus, and its
    earliest location as ``first_doc_id`` and ``first_part``.
    """
    spark = documents.sparkSession
    limit_arrow_batches(spark)
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_partitions = max(
        2,
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    buckets = max(min_partitions, text_bytes / TEXT_BYTES_PER_BUCKET)
    n_shuffles = math.ceil(math.log(buckets, MAX_FAN_OUT))
    fan_out = math.ceil(buckets ** (1 / n_shuffles))

    def pack_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, fingerprinter):
            yield from _partition_chunk(chunk, fan_out).to_batches()

    # Sort for determinism, so a retried task produces the same chunks and packed rows.
    parcels = documents.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_fingerprints, _PACKED_ENTRIES_SCHEMA
    )
    for stage in range(1, n_shuffles):
        parcels = _rebucket_entries(
            parcels, fan_out ** (n_shuffles - stage), fan_out ** (stage + 1)
        )
    partitioned = parcels.repartition(
        max(min_partitions, math.ceil(buckets / _BUCKETS_PER_TASK)), "bucket"
    )
    repeats = workspace.store(
        partitioned.groupBy("bucket").applyInArrow(
            _find_bucket_repeats, _REPEATS_SCHEMA
        )
    )

    location_cols = ["doc_id", "part"]
    first_location_cols = ["first_doc_id", "first_part"]
    counted = repeats.where("NOT is_waiting")
    deferred = repeats.where("is_waiting").selectExpr(
        "fingerprint",
        *location_cols,
        "first_doc_id AS sender",
        "first_part AS sender_part",
    )
    global_totals = counted.where("weight > 1").selectExpr(
        "fingerprint",
        "doc_id AS sender",
        "part AS sender_part",
        "occurrences",
        *first_location_cols,
    )
    resolved = deferred.join(global_totals, ["fingerprint", "sender", "sender_part"])
    output_cols = ["fingerprint", *location_cols, "occurrences", *first_location_cols]
    return (
        counted.where("weight = 1")
        .select(output_cols)
        .union(resolved.select(output_cols))
    )


class _Entries(NamedTuple):
    """Fingerprints and their locations. Each entry represents ``weight`` occurrences."""

    fingerprint: np.ndarray
    doc_id: np.ndarray
    part: np.ndarray
    weight: np.ndarray

    def take(self, rows: np.ndarray | slice) -> _Entries:
        return self._make(column[rows] for column in self)

    def totals(self) -> tuple[_Entries, np.ndarray]:
        """Return each fingerprint's total weight and first location, and each entry's group id."""
        group_ids, distinct = pd.factorize(self.fingerprint)
        doc_id = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(doc_id, group_ids, self.doc_id)
        in_first_doc = self.doc_id == doc_id[group_ids]
        part = np.full(len(distinct), np.iinfo(np.int32).max, np.int32)
        np.minimum.at(part, group_ids[in_first_doc], self.part[in_first_doc])
        weight = np.bincount(group_ids, self.weight, len(distinct)).astype(np.int64)
        return self._make([distinct, doc_id, part, weight]), group_ids


def _concatenate(parts: Iterable[tuple]) -> _Entries:
    return _Entries(*map(np.concatenate, zip(*parts)))


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], fingerprinter: Fingerprinter
) -> Iterator[_Entries]:
    buffer, count = [], 0
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            fingerprint, doc_id, part = fingerprinter(batch[rows])
            weight = np.ones(len(fingerprint), np.int32)
            buffer.append(
                (fingerprint, doc_id.astype(np.int64), part.astype(np.int32), weight)
            )
            count += len(fingerprint)
            if count >= CHUNK_ENTRIES:
                chunk, buffer, count = _concatenate(buffer), [], 0
                yield chunk
    if count:
        yield _concatenate(buffer)


def _partition_chunk(chunk: _Entries, buckets: int) -> pa.Table:
    candidates = find_duplicate_candidates(chunk.fingerprint)
    totals, group_ids = chunk.take(candidates).totals()
    duplicates = candidates[totals.weight[group_ids] > 1]
    is_unique = np.ones(len(chunk.weight), bool)
    is_unique[duplicates] = False
    aggregated = totals._replace(weight=totals.weight.astype(np.int32)).take(
        totals.weight > 1
    )
    parcels = _pack_by_bucket(
        _concatenate([chunk.take(is_unique), aggregated]), buckets
    )
    if len(duplicates):
        # Negative bucket ids are reserved for deferred occurrences.
        deferred = _pack(0, chunk.take(duplicates))
        parcels.append({**deferred, "bucket": -1 - deferred["tag"]})
    return pa.Table.from_pylist(parcels)


def _pack_by_bucket(entries: _Entries, buckets: int) -> list[dict]:
    bucket = (entries.fingerprint >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(
        32
    )
    bucket = bucket.astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    rows_by_bucket = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
    return [_pack(int(bucket[rows[0]]), entries.take(rows)) for rows in rows_by_bucket]


def _rebucket_entries(parcels: DataFrame, n_salts: int, buckets: int) -> DataFrame:
    """Redistribute each bucket's entries into finer buckets, one salted group at a time."""

    def rebucket_group(key: tuple, group: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return group.drop_columns("lot")
        return pa.Table.from_pylist(_pack_by_bucket(_unpack(group), buckets))

    salted = parcels.withColumn("lot", col("tag") % n_salts)
    return salted.groupBy("bucket", "lot").applyInArrow(
        rebucket_group, _PACKED_ENTRIES_SCHEMA
    )


def _find_bucket_repeats(key: tuple, parcels: pa.Table) -> pa.Table:
    entries = _unpack(parcels)
    is_candidate = entries.weight > 1
    is_candidate[find_duplicate_candidates(mix(entries.fingerprint))] = True
    entries = entries.take(is_candidate)
    totals, group_ids = entries.totals()
    columns = {
        **entries._asdict(),
        "fingerprint": entries.fingerprint.view(np.int64),
        "is_waiting": np.full(len(group_ids), key[0].as_py() < 0),
        "occurrences": totals.weight[group_ids],
        "first_doc_id": totals.doc_id[group_ids],
        "first_part": totals.part[group_ids],
    }
    return pa.table(columns).filter(columns["occurrences"] > 1)


def _pack(bucket: int, entries: _Entries) -> dict:
    # Document ids increase slowly, so they compress very well when delta-encoded.
    details = b"".join(
        [np.diff(entries.doc_id, prepend=0), entries.part, entries.weight]
    )
    return {
        "bucket": bucket,
        "tag": int(mix(entries.fingerprint ^ entries.doc_id.view(np.uint64)).sum())
        >> 1,
        "fingerprints": entries.fingerprint.tobytes(),
        "details": pa.compress(details, "zstd", asbytes=True),
    }


def _unpack(parcels: pa.Table) -> _Entries:
    parts = []
    for packed, details in zip(parcels["fingerprints"], parcels["details"]):
        fingerprint = np.frombuffer(packed.as_buffer(), np.uint64)
        count = len(fingerprint)
        decompressed = pa.decompress(details.as_buffer(), 16 * count, "zstd")
        part, weight = np.frombuffer(decompressed, np.int32, offset=8 * count).reshape(
            2, count
        )
        parts.append(
            (
                fingerprint,
                np.cumsum(np.frombuffer(decompressed, np.int64, count)),
                part,
                weight,
            )
        )
    return _concatenate(parts)
