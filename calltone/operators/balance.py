"""Partitioning and join helpers that handle uneven file layouts and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from calltone.sources.scratch import materialize

# Target rows per side in each tile of a skewed many-to-many join.
JOIN_TILE_SIZE = 256
# Size limit for explicit broadcasts, measured as serialized JSON.
MAX_BROADCAST_BYTES = 64 * 2**20
# Lookup tables have tighter limits because one job may broadcast several.
MAX_LOOKUP_ROWS = 200_000
MAX_LOOKUP_BYTES = 8 * 2**20
# Per-task limit on the build side of a shuffled hash join, since the hash table cannot spill.
MAX_HASHED_BYTES = 64 * 2**20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table across all cores before expensive text processing.

    Large tables already have more input splits than there are cores and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < 0.75 * cores else df


def get_target_partitions(spark: SparkSession) -> int:
    """Return the partition count for high fan-out stages, whose input Spark considers too small to split."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate back to rows whose join keys may be heavily skewed.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. An aggregate on the join keys would keep its partitioning and pin the hot key to
    one task. Repartitioning it avoids that and exposes its actual size, so Spark broadcasts it when
    it is small and otherwise uses a shuffle join with skewed partitions split.
    """
    # Hash partitioning keeps the layout deterministic across task retries.
    return rows.join(aggregated.repartition(xxhash64(*keys)), list(keys), how)


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Measure a table and return whether it is small enough to broadcast."""
    return _measure_size(rows)[1] <= (max_bytes or MAX_BROADCAST_BYTES)


def as_lookup(table: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized lookup table for a join with wide rows, such as text.

    The table is broadcast if its measured size is small, else hinted as in ``with_shuffle_join_hint``.
    """
    row_count, size = _measure_size(table)
    is_small = row_count <= MAX_LOOKUP_ROWS and size <= MAX_LOOKUP_BYTES
    return broadcast(table) if is_small else _hint_join_strategy(table, size)


def with_shuffle_join_hint(table: DataFrame) -> DataFrame:
    """Add a shuffle join hint to a narrow, materialized table that grows with the data.

    Uses a shuffled hash join if the measured size per partition is small, to avoid sorting the wide
    side of the join. Otherwise uses a sort-merge join, which can spill to disk.
    """
    return _hint_join_strategy(table, _measure_size(table)[1])


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``.

    By default, Spark starts shuffling the rows before it knows how small the key set is. Measuring
    the keys first means the rows are shuffled only if the keys are too large to broadcast.
    """
    distinct_keys = materialize(keys.distinct())
    if fits_broadcast(distinct_keys):
        return rows.join(broadcast(distinct_keys), keys.columns, "left_semi")
    return join_aggregate(rows, distinct_keys, keys.columns, "left_semi")


def join_in_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two materialized tables whose join keys may be skewed on both sides.

    AQE detects skew from input size, so it misses small inputs with a large join fan-out.
    Salting both sides splits each hot key's row pairs into a grid of tiles, spread across all tasks.
    """
    spark, keys = left.sparkSession, list(keys)
    tagged_keys = left.select(*keys, lit(0).alias("side")).union(
        right.select(*keys, lit(1))
    )
    counts = [count_if(col("side") == side) for side in (0, 1)]
    grid_shape = array(*[ceil(count / JOIN_TILE_SIZE) for count in counts])
    is_skewed = counts[0].cast("double") * counts[1] > JOIN_TILE_SIZE**2
    skewed_keys = tagged_keys.groupBy(*keys).agg(
        when(is_skewed, grid_shape).alias("_bands")
    )
    skewed_keys = materialize(skewed_keys.filter(isnotnull("_bands")))
    if skewed_keys.isEmpty():
        return left.join(right, keys)
    skewed_keys = as_lookup(skewed_keys)
    num_partitions = get_target_partitions(spark)

    def add_salt(rows: DataFrame, side: int) -> DataFrame:
        buckets, other_buckets = (
            coalesce(col("_bands")[axis], lit(1)) for axis in (side, 1 - side)
        )
        # Sort first so that a retried task assigns each row the same salt.
        return (
            rows.sortWithinPartitions(*rows.columns)
            .withColumn("_draw", monotonically_increasing_id())
            .join(skewed_keys, keys, "left")
            .withColumn(f"_band{side}", pmod(xxhash64("_draw"), buckets))
            .withColumn(
                f"_band{1 - side}", explode(sequence(lit(0), other_buckets - 1))
            )
            .drop("_draw", "_bands")
            .repartition(num_partitions, *keys, "_band0", "_band1")
        )

    joined = add_salt(left, 0).join(add_salt(right, 1), [*keys, "_band0", "_band1"])
    return joined.drop("_band0", "_band1")


def _measure_size(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the size in bytes when serialized as JSON."""
    count, size = rows.agg(
        F.count("*"), F.sum(octet_length(to_json(struct("*"))))
    ).first()
    return count, size or 0


def _hint_join_strategy(table: DataFrame, size: int) -> DataFrame:
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return table.hint(
        "shuffle_hash" if size <= num_partitions * MAX_HASHED_BYTES else "merge"
    )
