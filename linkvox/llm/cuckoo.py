"""Cuckoo filters (Fan et al., 2014) with vectorised batch operations."""

from dataclasses import dataclass

import numpy as np

from linkvox.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500


@dataclass(frozen=True)
class CuckooFilter:
    """Approximate membership filter that stores 16-bit fingerprints of unsigned 64-bit hashes.

    Each fingerprint is stored in one of two four-slot buckets; 0 marks an empty slot. There are no false
    negatives, and the false positive rate is at most 1 in 8,000.
    """

    buckets: np.ndarray

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct keys, with capacity for at least twice as many."""
        num_buckets = 1 << (2 * len(keys) // SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo := cls(np.zeros((num_buckets, SLOTS_PER_BUCKET), np.uint16))
        ).insert(keys):
            num_buckets *= 2
        return cuckoo

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self.buckets.astype("<u2").tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        bucket, fingerprints = self._locate(keys)
        candidate_slots = np.hstack(
            [self.buckets[bucket], self.buckets[self._other(bucket, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False on overflow, in which case keys were lost and the filter must be rebuilt."""
        if np.count_nonzero(self.buckets) + len(keys) > self.buckets.size:
            return False
        bucket, fingerprints = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(bucket):
                break
            # Insert one key per bucket. If the bucket is full, evict a random entry to its alternate bucket.
            target, indices = np.unique(bucket, return_index=True)
            is_free = self.buckets[target] == 0
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(target)),
            )
            self.buckets[target, slot], fingerprints[indices] = (
                fingerprints[indices],
                self.buckets[target, slot],
            )
            bucket[indices] = self._other(target, fingerprints[indices])
            bucket = bucket[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        return not len(bucket)

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting a key that was never inserted may remove another key's fingerprint."""
        bucket, fingerprints = self._locate(keys)
        while len(bucket):
            is_in_bucket = (self.buckets[bucket] == fingerprints[:, None]).any(axis=1)
            bucket = np.where(is_in_bucket, bucket, self._other(bucket, fingerprints))
            target, indices = np.unique(bucket, return_index=True)
            matches = self.buckets[target] == fingerprints[indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("a key to delete is not in the filter")
            self.buckets[target, matches.argmax(axis=1)] = 0
            bucket = np.delete(bucket, indices)
            fingerprints = np.delete(fingerprints, indices)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys % len(self.buckets)).astype(np.int64), np.maximum(
            keys >> 48, 1
        ).astype(np.uint16)

    def _other(self, bucket: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return bucket ^ (
            mix64(fingerprints.astype(np.uint64)) % len(self.buckets)
        ).astype(np.int64)
