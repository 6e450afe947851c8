"""b-bit MinHash (Li and König, 2010): sketch shingle sets and estimate their Jaccard similarity."""

from dataclasses import dataclass

import numpy as np

from linkvox.llm.arrays import GOLDEN_GAMMA, mix64
from linkvox.llm.shingles import ShingleSets


@dataclass(frozen=True)
class MinHasher:
    """Computes the minimum hash of a set under each of `hashes` hash functions.

    The full minima are used only to assign an LSH bucket in each of `bands` bands of `rows` minima. The stored
    *signature* holds their lowest `bits` bits, packed by bit plane into 64-bit words. Pairs with an estimated
    similarity below `least_estimate` are discarded without an exact check.
    """

    hashes: int
    bits: int
    rows: int
    bands: int
    least_estimate: float

    @classmethod
    def tuned(
        cls,
        threshold: float,
        hashes: int = 256,
        bits: int = 2,
        false_negative_rate: float = 1e-8,
    ) -> "MinHasher":
        """Build a hasher with the most selective banding and estimate cutoff that `false_negative_rate` allows.

        Each of the two stages misses a pair at `threshold` with at most that probability, and more similar pairs
        far less often. More `hashes` allow longer bands, in which fewer unrelated sets collide: at a threshold
        of 0.8, 256 hashes give five rows per band, and 1,024 give eight.
        """
        if not (
            0 < threshold <= 1
            and 0 < false_negative_rate < 1
            and hashes > 0
            and hashes % 64 == 0
            and 1 <= bits <= 32
        ):
            raise ValueError(
                "need a threshold and a chance up to 1, a multiple of 64 hashes and 1 to 32 bits"
            )
        for rows in range(hashes, 0, -1):
            for bands in range(1, hashes // rows + 1):
                if (1 - threshold**rows) ** bands <= false_negative_rate:
                    min_matches = _binomial_quantile(
                        hashes,
                        threshold + (1 - threshold) / 2**bits,
                        false_negative_rate,
                    )
                    return cls(
                        hashes,
                        bits,
                        rows,
                        bands,
                        _correct_b_bit_agreement(min_matches / hashes, bits),
                    )
        raise ValueError(f"{hashes} hashes are too few for a threshold of {threshold}")

    def sketch(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures and LSH buckets, one row per set. The values for an empty set are meaningless."""
        minima = self._minima(sets)
        bit_planes = [
            np.packbits((minima >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        banded = minima[:, : self.bands * self.rows].reshape(-1, self.bands, self.rows)
        return np.hstack(bit_planes).view(np.uint64), banded.sum(axis=2).view(np.int64)

    def similarities(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of one set to each of the others from their differing signature bits."""
        bit_planes = np.split(other_signatures ^ signature, self.bits, axis=1)
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes)).sum(axis=1)
        return _correct_b_bit_agreement(
            (self.hashes - n_mismatches) / self.hashes, self.bits
        )

    def _minima(self, sets: ShingleSets) -> np.ndarray:
        seeds = mix64(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        values = (sets.values >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(sets.sizes)
        permuted = np.empty_like(values)
        starts = sets.bounds[non_empty]
        minima = np.zeros((len(sets.sizes), self.hashes), np.uint64)
        for column, (multiplier, offset) in enumerate(
            seeds.view(np.uint32).reshape(-1, 2)
        ):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += offset
            minima[non_empty, column] = np.minimum.reduceat(permuted, starts)
        # A product's low bits depend only on the low bits of its factors. Mix so that collisions are independent.
        return mix64(minima + seeds)


def _correct_b_bit_agreement(
    agreement: float | np.ndarray, bits: int
) -> float | np.ndarray:
    """Estimate the fraction of equal minima from low-bit `agreement`, correcting for 1 in 2 ** `bits` chance collisions."""
    return (agreement - 2.0**-bits) / (1 - 2.0**-bits)


def _binomial_quantile(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest k such that the probability of fewer than k successes is at most `tail_prob`."""
    distribution = np.ones(1)
    for _ in range(trials):
        distribution = np.convolve(distribution, [1 - success_prob, success_prob])
    return int(np.searchsorted(np.cumsum(distribution), tail_prob, "right"))
