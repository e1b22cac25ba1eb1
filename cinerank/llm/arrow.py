"""Reading text columns of Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Rows turned into Python objects at a time, which bounds a task's memory.
ROWS_AT_ONCE = 512


def pieces(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def strings(column: pa.Array) -> list[str]:
    """A string column as text; null is empty."""
    return [value or "" for value in column.to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z in lower case."""
    return text.lower().split()


def hashes(values: list[bytes], hash64: Callable[[bytes], int] = xxhash.xxh3_64_intdigest) -> np.ndarray:
    """A 64-bit hash of each value."""
    return np.fromiter(map(hash64, values), np.uint64, len(values))


def table(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of ``columns`` in the types of ``schema``."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
