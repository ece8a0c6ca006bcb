"""Assign the calls in a micro-batch to range partitions and look up existing assignments.

    fiscal_period=2024Q3/call_range=c<commit>r<number>_<first day>_<last day>_<first symbol>_<last symbol>

The new calls in a commit are sorted by period, day and symbol, and split into *ranges* of bounded
size. A call's assignment never changes. Each commit records its assignments in a narrow Parquet
metadata table. Lookups prune most partitions by name and read eight bytes of metadata per call for
the rest, so no partition is scanned just to locate a call.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    octet_length,
    spark_partition_id,
    str_to_map,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType

from calltone.operators.balance import MAX_BROADCAST_BYTES
from calltone.schemas import struct
from calltone.sources.filesystem import Location
from calltone.sources.scratch import materialize
from calltone.sources.tables import CALL_RANGE, PERIOD
from calltone.streaming.commits import AppendTable

CALL_KEY = "_call"

_METADATA_SCHEMA = struct(new_in=StringType(), digest=LongType())
# Keys used to sort and prune ranges, encoded as strings that are safe in directory names.
_PRUNING_KEY_EXPRESSIONS = {
    "date": "translate(string(date(date)), '+-', '')",
    "symbol": "hex(substring(binary(symbol), 1, 12))",
}


@dataclass(frozen=True)
class PartitionAssignment:
    """Partition assignments for one commit. ``touched`` lists the affected existing partitions.

    ``places`` holds each ``CALL_KEY`` struct, its period and range, and whether it ``is_stored`` there already.
    """

    commit: int
    places: DataFrame
    touched: list[str]


class PartitionAssigner:
    """Assigns calls to partitions of the table at ``path``. Metadata is in ``_places``, which readers ignore."""

    def __init__(
        self, spark: SparkSession, path: str, range_calls: int, keys: Sequence[str]
    ):
        self._keys = list(keys)
        self._range_calls = range_calls
        self._table = Location(spark, path)
        self._notes = AppendTable(spark, f"{path}/_places")
        self._marks = [
            F.expr(f"coalesce({expr}, '')")
            for key, expr in _PRUNING_KEY_EXPRESSIONS.items()
            if key in keys
        ]
        # xxhash64 skips nulls, so hash the null flags too to distinguish which key is missing.
        self._digest = xxhash64(*keys, *map(isnull, keys)).alias("digest")
        self._latest: PartitionAssignment | None = None

    def place(
        self, calls: DataFrame, commit_id: int, returning: bool
    ) -> PartitionAssignment:
        """Assign a commit's calls to partitions. The result is persisted once and reused on replay.

        With ``returning``, a stored call keeps its existing partition unless it has a null key.
        """
        if self._latest is None or self._latest.commit != commit_id:
            lookup = _CallLookup(calls.select(self._keys), self._marks)
            candidates = lookup.suspects(self._table) if returning else []
            existing = (
                self._homes(lookup, candidates, lookup.calls.dropna())
                if candidates
                else None
            )
            proposed = self._choose(lookup, existing, commit_id)
            self._notes.append(proposed, commit_id)
            assigned = self._notes.scan([commit_id], proposed.schema)
            affected = (
                []
                if existing is None
                else _collect_partition_names(
                    assigned.filter("new_in IS NULL"), _folder()
                )
            )
            assigned = assigned.select(
                CALL_KEY, PERIOD, CALL_RANGE, isnull("new_in").alias("is_stored")
            )
            self._latest = PartitionAssignment(
                commit_id, lookup.as_lookup(assigned), affected
            )
        return self._latest

    def folders_with(self, calls: DataFrame) -> list[str]:
        """Return the partition directories assigned to any of the calls, using null-safe key matching."""
        lookup = _CallLookup(calls.select(self._keys), self._marks)
        candidates = lookup.suspects(self._table)
        return (
            _collect_partition_names(
                self._homes(lookup, candidates, lookup.calls), col("new_in")
            )
            if candidates
            else []
        )

    def _homes(
        self, lookup: _CallLookup, candidates: Sequence[str], calls: DataFrame
    ) -> DataFrame:
        """Return the ``digest`` and partition (``new_in``) of each call found in a candidate partition."""
        metadata = self._notes.scan(
            sorted(set(map(made_by, candidates))), _METADATA_SCHEMA
        ).select(_METADATA_SCHEMA.names)
        # The metadata is sorted by this column, so Parquet skips the pages of all other partitions.
        candidate_rows = metadata.filter(
            f"new_in IN ({', '.join(map(repr, candidates))})"
        )
        return candidate_rows.join(
            lookup.as_lookup(calls.select(self._digest)), "digest", "semi"
        )

    def _choose(
        self, lookup: _CallLookup, existing: DataFrame | None, commit_id: int
    ) -> DataFrame:
        """Compute each call's partition. ``new_in`` is its directory, or null if the call is already stored."""
        calls = lookup.calls.withColumns(
            {CALL_KEY: F.struct("*"), PERIOD: _fiscal_period(), "digest": self._digest}
        )
        if existing is None:
            calls = calls.withColumn(CALL_RANGE, lit(None).cast("string"))
        else:
            partition_spec = str_to_map("new_in", lit("/"), lit("="))
            existing = existing.select(
                "digest",
                *[partition_spec[name].alias(name) for name in (PERIOD, CALL_RANGE)],
            )
            calls = calls.join(lookup.as_lookup(existing), ["digest", PERIOD], "left")
        is_new = isnull(CALL_RANGE)
        window = Window.partitionBy(PERIOD, "_number")
        bounds = [
            agg_fn(when(is_new, key)).over(window)
            for key in self._marks
            for agg_fn in (F.min, F.max)
        ]
        name = coalesce(
            CALL_RANGE,
            concat_ws("_", format_string(f"c{commit_id}r%d", "_number"), *bounds),
        )
        return (
            calls.repartitionByRange(
                lookup.count // self._range_calls + 1, PERIOD, *self._marks, CALL_KEY
            )
            .withColumn("_number", spark_partition_id())
            .select(
                "digest",
                CALL_KEY,
                PERIOD,
                name.alias(CALL_RANGE),
                is_new.alias("new_in"),
            )
            .withColumn("new_in", when(col("new_in"), _folder()))
            .sortWithinPartitions("new_in")
        )


def made_by(folder: str) -> int | None:
    """Return the id of the commit that created this partition, or None for a schema-only partition."""
    match = re.search(rf"/{CALL_RANGE}=c(\d+)r", folder)
    return int(match[1]) if match else None


class _CallLookup:
    """The distinct calls in a micro-batch, with min/max pruning key bounds per period and day."""

    def __init__(self, calls: DataFrame, pruning_keys: list[Column]):
        self.calls = materialize(calls.distinct())
        bounds = array(
            *[agg_fn(key) for key in pruning_keys for agg_fn in (F.min, F.max)]
        ).alias("bounds")
        size_bytes = F.sum(octet_length(to_json(F.struct("*")))).alias("bytes")
        zones = self.calls.groupBy(_fiscal_period().alias("period"), *pruning_keys[:-1])
        # Safe to collect: the row count scales with the number of days, not the number of calls.
        self._zones: list[Row] = sorted(
            zones.agg(bounds, count("*").alias("calls"), size_bytes).collect()
        )
        self.count = sum(zone.calls for zone in self._zones)

    def as_lookup(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if the call keys are small enough. It must have at most one narrow row per call."""
        can_broadcast = (
            sum(zone.bytes for zone in self._zones) <= MAX_BROADCAST_BYTES // 2
        )
        return broadcast(df) if can_broadcast else df

    def suspects(self, table: Location) -> list[str]:
        """Return the candidate partitions left after pruning on the bounds in their directory names."""
        candidates = []
        for period, zones in groupby(self._zones, lambda zone: zone.period):
            zone_bounds = np.array([zone.bounds for zone in zones])
            for folder in table.glob(f"{PERIOD}={period}/{CALL_RANGE}=*"):
                bounds = np.array(folder.rpartition("=")[2].split("_")[1:])
                if (
                    (
                        (zone_bounds[:, ::2] <= bounds[1::2])
                        & (zone_bounds[:, 1::2] >= bounds[::2])
                    )
                    .all(axis=1)
                    .any()
                ):
                    candidates.append(folder)
        return candidates


def _fiscal_period() -> Column:
    return concat_ws("", "year", lit("Q"), "quarter")


def _folder() -> Column:
    return format_string(f"{PERIOD}=%s/{CALL_RANGE}=%s", PERIOD, CALL_RANGE)


def _collect_partition_names(rows: DataFrame, folder: Column) -> list[str]:
    return sorted(name for (name,) in rows.select(folder).distinct().collect())
