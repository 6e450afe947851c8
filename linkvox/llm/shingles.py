"""Word shingle sets, signatures for candidate generation, and pairwise similarity checks within a tile."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linkvox.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    hash_windows,
)
from linkvox.llm.words import split_on_whitespace

# Inclusive upper bound on set size per band. Each set belongs to the first band it fits in.
BAND_LIMITS = np.ceil(8 * 1.5 ** np.arange(50)).astype(np.int64)


class ShingleSets(NamedTuple):
    """A batch of shingle sets. Set `i` is stored as the sorted 64-bit hashes `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of `width`-word shingles. Shorter texts get one shingle, or none without words."""
        words = split_on_whitespace(texts)
        hashes, counts = words.hashes(), words.counts
        windows = np.append(hash_windows(hashes, width), np.zeros(width, np.uint64))
        sizes = np.where(counts < width, np.minimum(counts, 1), counts - width + 1)
        for start, count in zip(words.bounds.tolist(), counts.tolist()):
            if count >= width:
                windows[start : start + count - width + 1].sort()
            elif count:
                windows[start] = hash_windows(hashes[start : start + count], count)[0]
        values = windows[concat_ranges(words.bounds[:-1], sizes)]
        offsets = lengths_to_offsets(sizes)
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[offsets] = True
        unique_idx = np.flatnonzero(is_first)
        return cls(values[unique_idx[:-1]], np.searchsorted(unique_idx, offsets))

    @classmethod
    def unpack(cls, packed: pa.Array) -> "ShingleSets":
        data, offsets = get_bytes_and_offsets(packed)
        return cls(data.view(np.uint64), offsets // 8)

    def pack(self) -> pa.Array:
        return to_binary_array(self.values, self.bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def overlap(self, left: int, right: int) -> int:
        """Return the exact intersection size of two sets."""
        left_values, right_values = (
            self.values[self.bounds[index] : self.bounds[index + 1]]
            for index in (left, right)
        )
        return np.count_nonzero(
            right_values.take(np.searchsorted(right_values, left_values), mode="clip")
            == left_values
        )

    def bitmaps(self) -> np.ndarray:
        """Return one XOR bitmap per set, in which each shingle toggles one bit.

        Shared shingles cancel out, so the Hamming distance is a lower bound on the size of the symmetric difference.
        """
        words_per_bitmap = int(self.sizes.max()) // 32 + 1
        bitmaps = np.zeros(len(self.sizes) * words_per_bitmap, np.uint64)
        word_idx = lengths_to_parent_indices(self.sizes) * words_per_bitmap + (
            (self.values >> 6) % words_per_bitmap
        ).view(np.int64)
        np.bitwise_xor.at(bitmaps, word_idx, 1 << (self.values & 63))
        return bitmaps.reshape(-1, words_per_bitmap)


class Visits(NamedTuple):
    """Assignments of sets to size bands for candidate generation.

    Similar sets are matched in the smaller set's band, so each set is assigned to its own band and those just below.
    Each band hash-partitions the shingles into `parts` partitions. Within a band, the set at index `visitor` differs
    from any match in at most `slack` shingles, hence in at most that many partitions. The rest are identical.
    """

    visitor: np.ndarray
    band: np.ndarray
    parts: np.ndarray
    slack: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, threshold: Fraction) -> "Visits":
        numerator, denominator = threshold.as_integer_ratio()
        min_band, max_band = np.searchsorted(
            BAND_LIMITS, [-(-sizes * numerator // denominator), sizes]
        )
        band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        set_idx = lengths_to_parent_indices(band_counts)
        band = concat_ranges(min_band, band_counts)
        size, limit = sizes[set_idx], BAND_LIMITS[band]
        max_match_size = np.where(size <= limit, size * denominator // numerator, limit)
        # Use more partitions than strictly required so that high-frequency signatures can be skipped.
        num_partitions = limit * (denominator - numerator) // numerator * 6 // 5 + 8
        return cls(
            set_idx,
            band,
            num_partitions,
            (size + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator),
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one signature per assignment and partition: a hash of the band, partition index and its shingles."""
        sizes = sets.sizes[self.visitor]
        offsets = lengths_to_offsets(self.parts)
        values = sets.values[concat_ranges(sets.bounds[self.visitor], sizes)]
        partition_idx = (values >> 33).view(np.int64) * np.repeat(
            self.parts, sizes
        ) >> 31
        sums = concat_ranges(self.band << 40, self.parts).view(np.uint64) * GOLDEN_GAMMA
        np.add.at(sums, np.repeat(offsets[:-1], sizes) + partition_idx, values)
        return mix64(sums).view(np.int64)


def find_similar_pairs(
    sets: ShingleSets,
    threshold: Fraction,
    side: np.ndarray,
    component: np.ndarray | None,
) -> Iterator[tuple[int, int, int]]:
    """Yield `(left, right, overlap)` for similar sets on different sides. Sets must be sorted by ascending size.

    If `component` gives each set's current connected component, only edges that merge two components are searched
    for. A thousand near-duplicates then need about a thousand intersections instead of half a million.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes, bitmaps = sets.sizes, sets.bitmaps()
    labels = np.arange(len(sizes)) if component is None else component.copy()
    for left, stop in enumerate(
        np.searchsorted(sizes, sizes * denominator // numerator, "right")
    ):
        window = slice(left + 1, stop)
        candidates = window.start + np.flatnonzero(
            (labels[window] != labels[left]) & (side[window] != side[left])
        )
        size_sums = sizes[left] + sizes[candidates]
        min_overlaps = -(-size_sums * numerator // (numerator + denominator))
        upper_bounds = (
            size_sums
            - np.bitwise_count(bitmaps[candidates] ^ bitmaps[left]).sum(
                axis=1, dtype=np.int64
            )
        ) // 2
        for right, min_overlap in zip(
            candidates[upper_bounds >= min_overlaps].tolist(),
            min_overlaps[upper_bounds >= min_overlaps].tolist(),
        ):
            if (
                labels[right] != labels[left]
                and (overlap := sets.overlap(left, right)) >= min_overlap
            ):
                yield left, right, overlap
                if component is not None:
                    labels[labels == labels[right]] = labels[left]
