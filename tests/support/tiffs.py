"""A minimal writer and reference reader for multi-page TIFF files. Volumes are arrays indexed `[x, y, z]`."""

import struct
from collections.abc import Iterator

import numpy as np


def write_tiff(volume, order="<", rows_per_strip=None, gap=0, tags=None) -> bytes:
    """Encode a volume or a list of `[x, y]` planes as a TIFF file.

    Each strip is followed by `gap` padding bytes, and `tags` overrides the default tag values.
    """
    planes = (
        volume
        if isinstance(volume, list)
        else [volume[:, :, z] for z in range(volume.shape[2])]
    )
    data = bytearray((b"II*\0" if order == "<" else b"MM\0*") + bytes(4))
    ifd_pointer_offset = 4
    for plane in planes:
        width, height = plane.shape
        step = rows_per_strip or height
        offsets, lengths = [], []
        for start_row in range(0, height, step):
            strip = plane[:, start_row : start_row + step].T.astype(np.uint8).tobytes()
            offsets.append(len(data))
            lengths.append(len(strip))
            data += strip + bytes(gap)
        fields = {
            256: [width],
            257: [height],
            258: [8],
            259: [1],
            273: offsets,
            277: [1],
            278: [step],
            279: lengths,
        }
        entries = []
        for tag, values in sorted({**fields, **(tags or {})}.items()):
            field_type, format_char = (3, "H") if max(values) < 256 else (4, "I")
            content = struct.pack(f"{order}{len(values)}{format_char}", *values)
            if len(content) > 4:
                data += content
                content = struct.pack(f"{order}I", len(data) - len(content))
            entries.append(
                struct.pack(f"{order}HHI4s", tag, field_type, len(values), content)
            )
        struct.pack_into(f"{order}I", data, ifd_pointer_offset, len(data))
        data += struct.pack(f"{order}H", len(entries)) + b"".join(entries) + bytes(4)
        ifd_pointer_offset = len(data) - 4
    return bytes(data)


def read_tiff(data: bytes | None) -> np.ndarray | None:
    """Decode a TIFF file into a volume, or return None if it is invalid or compressed."""
    metadata = describe_tiff(data)
    if metadata is None or metadata[3]:
        return None
    pixels = np.frombuffer(
        b"".join(strip for _, strips in _pages(data) for strip in strips), np.uint8
    )
    return pixels.reshape(metadata[2::-1]).T.astype(np.int64)


def describe_tiff(data: bytes | None) -> tuple[int, int, int, bool] | None:
    """Return `(width, height, depth, is_compressed)` for a valid TIFF stack, or None for any other file."""
    try:
        pages = list(_pages(data or b""))
        ((width, height),) = {(tags[256][0], tags[257][0]) for tags, _ in pages}
    except (KeyError, ValueError, struct.error):
        return None
    compressions = [tags.get(259, (1,))[0] for tags, _ in pages]
    for (tags, strips), compression in zip(pages, compressions):
        is_valid = (
            sum(tags[279]) == width * height
            if compression == 1
            else compression in (5, 8, 32773, 32946)
        )
        if not is_valid or (tags.get(258), tags.get(277, (1,)), tags[279]) != (
            (8,),
            (1,),
            tuple(map(len, strips)),
        ):
            return None
    return width, height, len(pages), set(compressions) != {1}


def _pages(data: bytes) -> Iterator[tuple[dict, list[bytes]]]:
    order = {b"II*\0": "<", b"MM\0*": ">"}[data[:4]]
    (ifd_offset,) = struct.unpack_from(f"{order}I", data, 4)
    while ifd_offset:
        tags, (entry_count,) = {}, struct.unpack_from(f"{order}H", data, ifd_offset)
        for entry_offset in range(
            ifd_offset + 2, ifd_offset + 2 + 12 * entry_count, 12
        ):
            tag, field_type, value_count, pointer = struct.unpack_from(
                f"{order}HHII", data, entry_offset
            )
            if field_type in (3, 4):
                fmt = f"{order}{value_count}{'H' if field_type == 3 else 'I'}"
                tags[tag] = struct.unpack_from(
                    fmt, data, pointer if struct.calcsize(fmt) > 4 else entry_offset + 8
                )
        yield tags, [
            data[start : start + length] for start, length in zip(tags[273], tags[279])
        ]
        (ifd_offset,) = struct.unpack_from(
            f"{order}I", data, ifd_offset + 2 + 12 * entry_count
        )
