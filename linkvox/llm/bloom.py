"""A size-bounded Bloom filter that is built with Spark and probed on executors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 32
# Filter size ranges from 8 KiB to 32 MiB.
MIN_WORDS = 1 << 10
MAX_WORDS = 1 << 22


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes. It has no false negatives, but false positives rise as it fills.

    Each hash sets three bits within a single element of `words`, so a probe needs only one memory access.
    """

    words: np.ndarray

    @classmethod
    def empty(cls, keys: int) -> "BloomFilter":
        """Create an empty filter sized for the given number of keys, capped at MAX_WORDS words."""
        return cls(
            np.zeros(
                min(max(keys * BITS_PER_KEY // 64, MIN_WORDS), MAX_WORDS), np.uint64
            )
        )

    @classmethod
    def full(cls) -> "BloomFilter":
        """Create a filter that matches every hash."""
        return cls(~np.zeros(1, np.uint64))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, BloomFilter) and np.array_equal(
            self.words, other.words
        )

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, bit_masks = _compute_bit_masks(hashes, len(self.words))
        return self.words.take(word_indices) & bit_masks == bit_masks

    def including(
        self,
        rows: DataFrame,
        hash_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    ) -> "BloomFilter":
        """Return a copy with the hashes of `rows` added. Only filter words are collected, regardless of row count."""
        size = len(self.words)

        def emit_bit_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for hashes in hash_fn(batches):
                word_indices, bit_masks = _compute_bit_masks(hashes, size)
                yield pa.record_batch(
                    {"word": word_indices, "bits": bit_masks.view(np.int64)}
                )

        masks_df = (
            rows.mapInArrow(emit_bit_masks, "word long, bits long")
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        masks_table = masks_df.toArrow()
        words = self.words.copy()
        words[masks_table["word"].to_numpy()] |= (
            masks_table["bits"].to_numpy().view(np.uint64)
        )
        return BloomFilter(words)


def _compute_bit_masks(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    word_indices = ((hashes >> 32) * size >> 32).view(np.int64)
    return word_indices, 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (
        hashes >> 12 & 63
    )
