"""Arrow batching helpers that bound Python worker memory regardless of a task's input size.

Spark fills an Arrow batch with up to 64 MB, and a text-processing kernel needs many times its
input size in memory. Each Python step of a task has its own worker, so the usage adds up.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Kernels process this much text at a time, so that their arrays fit in the CPU cache.
MAX_SLICE_BYTES = 2**19
_MAX_BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size to bound worker memory. The setting is not restored, as evaluation is lazy."""
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    if (
        java_utils.byteStringAsBytes(spark.conf.get(_BATCH_BYTES_CONF_KEY))
        > _MAX_BATCH_BYTES
    ):
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _MAX_BATCH_BYTES)


def iter_slices(values: pa.Array, slice_size: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into slices of roughly equal size, without splitting any value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // slice_size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def apply_in_slices(
    kernel: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    slice_size: int = MAX_SLICE_BYTES,
) -> pa.Array:
    """Apply ``kernel`` to the texts one slice at a time and concatenate the results."""
    # A slice shares the whole batch's buffers. Copy it so that its buffers hold only its own texts.
    return pa.concat_arrays(
        [
            kernel(pa.concat_arrays([texts[row_slice]]))
            for row_slice in iter_slices(texts, slice_size)
        ]
    )
