"""Lossless compression of numeric arrays to reduce shuffle size."""

import numpy as np
import pyarrow as pa


def compress_array(values: np.ndarray) -> tuple:
    """Mask out zeros and compress each byte plane of the remaining values separately, as high bytes rarely vary."""
    nonzero_mask = values != 0
    byte_planes = values[nonzero_mask].view(np.uint8).reshape(-1, values.itemsize).T
    buffers = [np.packbits(nonzero_mask), *np.ascontiguousarray(byte_planes)]
    return (
        values.dtype.str,
        len(values),
        *(pa.compress(buffer, "zstd", asbytes=True) for buffer in buffers),
    )


def decompress_array(compressed: tuple) -> np.ndarray:
    """Restore an array from the output of `compress_array`."""
    dtype, size, compressed_mask, *byte_planes = compressed
    nonzero_mask = np.unpackbits(
        _decompress_bytes(compressed_mask, (size + 7) // 8), count=size
    ).view(bool)
    nonzero_bytes = np.empty(
        (np.count_nonzero(nonzero_mask), len(byte_planes)), np.uint8
    )
    values = np.zeros(size, dtype)
    for byte_index, plane in enumerate(byte_planes):
        nonzero_bytes[:, byte_index] = _decompress_bytes(plane, len(nonzero_bytes))
    values[nonzero_mask] = nonzero_bytes.ravel().view(dtype)
    return values


def _decompress_bytes(compressed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(compressed, size, "zstd", asbytes=True), np.uint8
    )
