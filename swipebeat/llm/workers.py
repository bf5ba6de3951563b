"""Helpers for running this package's NumPy code on bounded chunks in Spark's Python workers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from swipebeat.llm.word_arrays import lengths_to_offsets, find_run_starts
from swipebeat.shipping import ship_library

CHUNK_BYTES = 1 << 20


def iter_chunk_slices(
    values: pa.Array | pa.ChunkedArray, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice texts or lists into chunks of about ``chunk_size`` bytes or items; no value is split."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = np.asarray(length_fn(values).fill_null(0), np.int64)
    boundaries = [
        *find_run_starts(lengths_to_offsets(lengths + 1)[:-1] // chunk_size).tolist(),
        len(values),
    ]
    return map(slice, boundaries, boundaries[1:])


def map_chunks(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``column`` in chunks; it must return one value per input value."""
    ship_library(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch, chunk_size):
                yield func(batch[chunk])
                # Arrow's pool would otherwise retain freed memory for as long as the worker is reused.
                pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)(column)
