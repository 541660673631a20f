"""Run Python code on the executors in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from flowslice.session import distribute_package, temporary_settings

# Small enough for a slice's per-character arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18
BATCH_BYTES = 2 << 20


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(
    sizes: Sequence[int] | np.ndarray, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split rows into contiguous slices that each fit ``target_size``, excluding their last row."""
    boundaries = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return (
        slice(start, stop) for start, stop in pairwise([0, *boundaries, len(sizes)])
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, target_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that passes whole texts to ``func``, about ``target_size`` bytes per call.

    The text columns must not contain nulls.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        sizes = sum(pc.binary_length(column).to_numpy() for column in columns)
        chunks = (
            [column[rows] for column in columns]
            for rows in slice_by_size(sizes, target_size)
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    distribute_package(SparkSession.active())
    return arrow_udf(apply, return_type)


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches sent to Python to `BATCH_BYTES`.

    Both the JVM and Python hold a batch off-heap, where Spark cannot spill it.
    """
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    )


def to_struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
