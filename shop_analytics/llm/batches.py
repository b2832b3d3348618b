"""Helpers for functions that Spark maps over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Text or payload bytes that a task turns into Python objects at a time.
SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that ``column`` holds about ``most`` bytes per slice.

    A single longer value gets a slice of its own.
    """
    for batch in batches:
        values = batch.column(column)
        if isinstance(values.type, pa.ExtensionType):
            values = values.storage
        sizes = values.cast(pa.large_binary()) if pa.types.is_string(values.type) else values
        lengths = np.asarray(sizes.is_valid()) * np.nan_to_num(
            np.asarray(pa.compute.binary_length(sizes).to_numpy(zero_copy_only=False), float)
        )
        groups = (np.cumsum(lengths) // most).astype(np.int64)
        cuts = np.flatnonzero(np.diff(groups)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def binary_column(data: bytes | np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column over one buffer; value ``i`` ends at byte ``ends[i]``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
