"""Running NumPy and Arrow code over a DataFrame, a megabyte or so of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast.runtime import distribute_library

SLICE_BYTES = 1 << 20

Columns = Mapping[str, ArrayLike]


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Turn each slice of the rows into output columns. Those that ``work`` leaves out are copied from the slice."""
    distribute_library(rows.sparkSession)
    declared = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_size(batch[sized_by], slice_size):
                made = work(given := batch[part])
                columns = [
                    made[name] if name in made else given[name]
                    for name in declared.names
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(run, declared)


def slice_by_size(values: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Runs of whole values with about ``size`` bytes or list elements each; a larger value ends its run."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    runs = lengths_to_offsets(lengths.to_numpy())[:-1] // size
    return [
        slice(*ends)
        for ends in pairwise(
            [*np.flatnonzero(np.diff(runs, prepend=-1)).tolist(), len(values)]
        )
    ]


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The runs of an array as Arrow binaries, without copying."""
    offsets = bounds.astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (offsets, values))],
    )


def from_binary_array(runs: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``as_binaries``."""
    runs = runs.cast(pa.large_binary())
    _, offsets, data = runs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        runs.offset : runs.offset + len(runs) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]] if data else b"", dtype)
    return values, (offsets - offsets[0]) // values.itemsize
