"""Neighbourhood vectors, stored as `array<smallint>` or *packed* into `binary` with one unsigned byte per value.

Large vectors are stored packed so that Spark can copy each in one operation instead of element by element.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_MATRIX_ELEMENTS = 1 << 20


def to_arrow(vectors: np.ndarray, packed: bool) -> pa.Array:
    """Convert a byte matrix to an Arrow array with one vector per row."""
    num_vectors, vector_size = vectors.shape
    offsets = np.arange(num_vectors + 1, dtype=np.int32) * vector_size
    if packed:
        values = np.ascontiguousarray(vectors, dtype=np.uint8)
        return pa.Array.from_buffers(
            pa.binary(),
            num_vectors,
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )
    return pa.ListArray.from_arrays(offsets, vectors.astype(np.int16).ravel())


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors, packed or not, to the rows of a byte matrix."""
    if pa.types.is_nested(vectors.type):
        return vectors.flatten().to_numpy().astype(np.uint8).reshape(len(vectors), -1)
    _, offsets, values = vectors.cast(pa.large_binary()).buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [vectors.offset, vectors.offset + len(vectors)]
    ]
    return np.frombuffer(values, np.uint8)[start:end].reshape(len(vectors), -1)


def to_matrix_chunks(vectors: pa.Array) -> list[np.ndarray]:
    """Split the result of `to_matrix` into chunks that stay small when upcast to 64 bits."""
    if not len(vectors):
        return []
    matrix = to_matrix(vectors)
    return np.array_split(
        matrix, min(len(matrix), matrix.size // MAX_MATRIX_ELEMENTS + 1)
    )


def get_packed_value(vectors: Column, index: int) -> Column:
    """Return the value at a zero-based index in each packed vector."""
    return F.conv(F.hex(F.substring(vectors, index + 1, 1)), 16, 10).cast("smallint")


def format_training_line(label: Column, features: Column) -> Column:
    """Format a label and an array-typed vector as `label,v0,v1,...`."""
    return F.concat_ws(",", label.cast("string"), features.cast("array<string>"))
