"""Bit-parallel longest common subsequence (LCS) over hashed words (Hyyrö, 2004)."""

from collections import Counter
from collections.abc import Sequence

import numpy as np


def build_position_masks(words: Sequence[int]) -> dict[int, int]:
    """Map each word to a bitmask of the positions where it occurs."""
    position_masks = {}
    for pos, word in enumerate(words):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    return position_masks


def lcs_length(
    position_masks: dict[int, int], length: int, words: Sequence[int]
) -> int:
    """Return the LCS length of `words` and the `length`-word sequence encoded by `position_masks`."""
    return _compute_lcs_bitmask(position_masks, length, words).bit_count()


def clause_lcs_length(
    passage: Sequence[int], words: Sequence[int], clauses: int
) -> int:
    """Return the total LCS length for the best split of `passage` into `clauses` independently aligned segments.

    The result is capped at the size of the multiset intersection of `passage` and `words`.
    """
    # Entry [start, stop] is the LCS length of `passage[start:stop]` and `words`. One alignment covers every stop.
    lcs_lengths = np.zeros((len(passage) + 1, len(passage) + 1), np.int64)
    for start in range(len(passage)):
        lcs_mask = _compute_lcs_bitmask(
            build_position_masks(passage[start:]), len(passage) - start, words
        )
        lcs_lengths[start, start + 1 :] = np.cumsum(
            [lcs_mask >> pos & 1 for pos in range(len(passage) - start)]
        )
    best_lengths = lcs_lengths[0]
    for _ in range(clauses - 1):
        best_lengths = np.triu(best_lengths[:, None] + lcs_lengths).max(axis=0)
    return min(int(best_lengths[-1]), (Counter(passage) & Counter(words)).total())


def _compute_lcs_bitmask(
    position_masks: dict[int, int], length: int, words: Sequence[int]
) -> int:
    """Return a bitmask of the positions where the LCS of `words` and the encoded sequence's prefix grows by one."""
    unmatched = full_mask = (1 << length) - 1
    for word_mask in filter(None, map(position_masks.get, words)):
        matched = unmatched & word_mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return full_mask ^ unmatched
