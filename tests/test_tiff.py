"""Tests for locating pixel data in TIFF files. All files, including corrupt ones, are synthetic."""

import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from linkvox.sources.tiff import UnreadableStackError, read_pages
from tests.support.tiffs import write_tiff

VOLUME = np.arange(60).reshape(5, 4, 3) * 4


def decode(content: bytes, first_row: int = 0) -> np.ndarray:
    reader = pa.BufferReader(content)
    return np.stack(
        [page.read_rows(reader, first_row, page.height) for page in read_pages(reader)]
    ).T


@settings(deadline=None, database=None)
@given(
    volume=arrays(np.uint8, array_shapes(min_dims=3, max_dims=3)),
    order=st.sampled_from("<>"),
    rows_per_strip=st.integers(1, 300),
    gap=st.integers(0, 3),
)
def test_all_layouts_round_trip(volume, order, rows_per_strip, gap):
    content = write_tiff(volume, order, rows_per_strip, gap)
    for first_row in range(volume.shape[1]):
        assert np.array_equal(decode(content, first_row), volume[:, first_row:])


@pytest.mark.parametrize(
    ("tags", "problem"),
    [
        ({259: [5]}, "compressed"),
        ({258: [16]}, "8-bit"),
        ({258: [8, 8, 8], 277: [3]}, "single-channel"),
        ({322: [16]}, "strips"),
        ({256: [0]}, "make up a page"),
        ({279: [19]}, "make up a page"),
        ({273: [10_000]}, "cut short"),
    ],
)
def test_rejects_unsupported_encodings(tags, problem):
    with pytest.raises(UnreadableStackError, match=problem):
        decode(write_tiff(VOLUME, tags=tags))


def test_allow_compressed_accepts_only_lossless_in_bounds_strips():
    def read_compressed_pages(compression: int, strip_bytes: int) -> list:
        content = write_tiff(VOLUME, tags={259: [compression], 279: [strip_bytes]})
        return read_pages(pa.BufferReader(content), allow_compressed=True)

    assert all(
        page.is_compressed
        for compression in (5, 8, 32773, 32946)
        for page in read_compressed_pages(compression, 3)
    )
    for compression, strip_bytes, expected_error in (
        (7, 3, "compressed"),
        (8, 10_000, "cut short"),
    ):
        with pytest.raises(UnreadableStackError, match=expected_error):
            read_compressed_pages(compression, strip_bytes)


def test_rejects_mismatched_cyclic_and_missing_pages():
    with pytest.raises(UnreadableStackError, match="different sizes"):
        decode(write_tiff([VOLUME[:, :, 0], VOLUME[1:, :, 0]]))
    content = write_tiff(VOLUME)
    with pytest.raises(UnreadableStackError, match="loop"):
        decode(content[:-4] + content[4:8])
    with pytest.raises(UnreadableStackError, match="no pages"):
        decode(content[:4] + struct.pack("<I", 0))


def test_rejects_file_truncated_at_any_offset():
    content = write_tiff(VOLUME, rows_per_strip=1)
    for length in range(len(content)):
        with pytest.raises(UnreadableStackError):
            decode(content[:length])


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(0, 255)), max_size=4))
def test_corrupt_file_decodes_or_raises_unreadable_stack_error(mutations):
    content = bytearray(write_tiff(VOLUME, rows_per_strip=2))
    for offset, value in mutations:
        content[offset % len(content)] = value
    try:
        pages = read_pages(pa.BufferReader(content))
    except UnreadableStackError:
        return
    assert decode(content).shape == (pages[0].width, pages[0].height, len(pages))
