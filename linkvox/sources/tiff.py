"""Locate pixel data in uncompressed 8-bit multi-page TIFF files (TIFF 6.0, baseline).

Spark's built-in image source reads only the first page of a file.
"""

import struct
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

_BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}

# Tag IDs from the TIFF specification.
_WIDTH = 256
_HEIGHT = 257
_BITS_PER_SAMPLE = 258
_COMPRESSION = 259
_STRIP_OFFSETS = 273
_SAMPLES_PER_PIXEL = 277
_ROWS_PER_STRIP = 278
_STRIP_BYTES = 279
_TILE_WIDTH = 322

# Compression tag values for LZW, Deflate, PackBits and legacy Deflate.
_LOSSLESS_COMPRESSIONS = {(5,), (8,), (32773,), (32946,)}

# Bytes per value for each field type, and struct format codes for the unsigned integer types.
_TYPE_BYTES = {
    1: 1,
    2: 1,
    3: 2,
    4: 4,
    5: 8,
    6: 1,
    7: 1,
    8: 2,
    9: 4,
    10: 8,
    11: 4,
    12: 8,
}
_INTEGER_CODES = {1: "B", 3: "H", 4: "I"}


class UnreadableStackError(ValueError):
    """The file is not a complete TIFF of equally sized, uncompressed, 8-bit, single-channel pages in strips."""


@dataclass(frozen=True)
class Page:
    """A single image plane. All strips but the last have `rows_per_strip` rows. Compressed rows cannot be read."""

    width: int
    height: int
    rows_per_strip: int
    strip_offsets: tuple[int, ...]
    is_compressed: bool = False

    def read_rows(self, file: pa.NativeFile, start: int, stop: int) -> np.ndarray:
        """Read rows `[start, stop)`, clipped to the page height, into an array indexed `[y, x]`."""
        chunks = []
        row = start
        stop = min(stop, self.height)
        while row < stop:
            strip_index, row_in_strip = divmod(row, self.rows_per_strip)
            num_rows = min(self.rows_per_strip - row_in_strip, stop - row)
            chunks.append(
                file.read_at(
                    num_rows * self.width,
                    self.strip_offsets[strip_index] + row_in_strip * self.width,
                )
            )
            row += num_rows
        return np.frombuffer(b"".join(chunks), np.uint8).reshape(-1, self.width)


def read_pages(file: pa.NativeFile, allow_compressed: bool = False) -> list[Page]:
    """Validate a TIFF file and return its page metadata without reading pixel data."""
    header = _read(file, 0, 8)
    byte_order = _BYTE_ORDERS.get(header[:4])
    if byte_order is None:
        raise UnreadableStackError("not a TIFF file")
    pages, visited_offsets = [], set()
    (offset,) = struct.unpack(f"{byte_order}I", header[4:])
    while offset:
        if offset in visited_offsets:
            raise UnreadableStackError("the pages form a loop")
        visited_offsets.add(offset)
        tags, offset = _read_directory(file, byte_order, offset)
        pages.append(_parse_page(tags, file.size(), allow_compressed))
    if len({(page.width, page.height) for page in pages}) != 1:
        raise UnreadableStackError("no pages, or pages of different sizes")
    return pages


def _read(file: pa.NativeFile, offset: int, length: int) -> bytes:
    _check_bounds(offset + length, file.size())
    return file.read_at(length, offset)


def _check_bounds(end_offset: int, file_size: int) -> None:
    if end_offset > file_size:
        raise UnreadableStackError("the file is cut short")


def _read_directory(
    file: pa.NativeFile, byte_order: str, offset: int
) -> tuple[dict[int, tuple[int, ...]], int]:
    """Read an image file directory (IFD) and return its unsigned integer tags and the next IFD's offset."""
    (num_entries,) = struct.unpack(f"{byte_order}H", _read(file, offset, 2))
    directory = _read(file, offset + 2, 12 * num_entries + 4)
    tags = {}
    for tag, field_type, num_values, content in struct.iter_unpack(
        f"{byte_order}HHI4s", directory[:-4]
    ):
        length = num_values * _TYPE_BYTES.get(field_type, 0)
        if length > 4:
            content = _read(file, struct.unpack(f"{byte_order}I", content)[0], length)
        if num_values and field_type in _INTEGER_CODES:
            tags[tag] = struct.unpack_from(
                f"{byte_order}{num_values}{_INTEGER_CODES[field_type]}", content
            )
    return tags, struct.unpack(f"{byte_order}I", directory[-4:])[0]


def _parse_page(
    tags: dict[int, tuple[int, ...]], file_size: int, allow_compressed: bool
) -> Page:
    is_compressed = tags.get(_COMPRESSION, (1,)) != (1,)
    if is_compressed and not (
        allow_compressed and tags[_COMPRESSION] in _LOSSLESS_COMPRESSIONS
    ):
        raise UnreadableStackError("compressed")
    if tags.get(_BITS_PER_SAMPLE) != (8,) or tags.get(_SAMPLES_PER_PIXEL, (1,)) != (1,):
        raise UnreadableStackError("not 8-bit single-channel")
    if _STRIP_OFFSETS not in tags or _TILE_WIDTH in tags:
        raise UnreadableStackError("not stored in strips")
    width = tags.get(_WIDTH, (0,))[0]
    height = tags.get(_HEIGHT, (0,))[0]
    rows_per_strip = min(tags.get(_ROWS_PER_STRIP, (height,))[0], height)
    offsets = tags[_STRIP_OFFSETS]
    if not (width and rows_per_strip) or len(offsets) != -(-height // rows_per_strip):
        raise UnreadableStackError("the strips do not make up a page")
    expected_lengths = [
        width * min(rows_per_strip, height - start_row)
        for start_row in range(0, height, rows_per_strip)
    ]
    lengths = tags.get(_STRIP_BYTES, () if is_compressed else expected_lengths)
    if (
        len(lengths) != len(expected_lengths)
        or not is_compressed
        and any(
            length < expected for length, expected in zip(lengths, expected_lengths)
        )
    ):
        raise UnreadableStackError("the strips do not make up a page")
    _check_bounds(
        max(offset + length for offset, length in zip(offsets, lengths)), file_size
    )
    if not is_compressed and offsets == tuple(
        accumulate(expected_lengths[:-1], initial=offsets[0])
    ):
        # Merge contiguous strips so they can be fetched in a single read.
        return Page(width, height, height, offsets[:1])
    return Page(width, height, rows_per_strip, offsets, is_compressed)
