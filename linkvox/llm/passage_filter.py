"""Lossless prefix filtering to prune passage pairs that cannot reach the required word overlap."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from linkvox.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    hash_windows,
)
from linkvox.llm.passages import (
    PASSAGE_WORDS,
    STRIDE,
    NUM_TERMS,
    Passages,
    hashes_to_terms,
)

# Maximum distance in words between an answer and a matched passage.
MAX_ANSWER_DISTANCE = 64
# The comparison window is a document passage plus one block on either side.
WINDOW_BLOCKS = 4
# These three settings only affect run time and memory use, never recall.
MIN_HITS = 5
ANSWER_KEY_WORDS = 4
HIT_BATCH_SIZE = 1 << 18

_LOW_32_MASK = (1 << 32) - 1


class PassageFilter:
    """Prefix filter over the query passages in `words`.

    A match requires `min_overlap` shared words, or `min_overlap_with_answer` if the query's answer is nearby.
    A match missing at most `n` of a passage's words must contain at least `k` of its `n + k` rarest, whichever
    words were changed, so only that prefix is indexed. The longer prefixes for near-answer matches are keyed
    by both word and answer, and probed only around occurrences of that answer. Cost scales with the number of
    index hits rather than the number of passage pairs.
    """

    def __init__(
        self,
        words: list[np.ndarray],
        answers: list[np.ndarray],
        min_overlap: np.ndarray,
        min_overlap_with_answer: np.ndarray,
        idf: np.ndarray,
    ):
        answer_prefixes = [answer[:ANSWER_KEY_WORDS] for answer in answers]
        answer_keys = np.concatenate(
            [hash_windows(prefix, len(prefix)) for prefix in answer_prefixes]
        )
        self.keys, key_ids = np.unique(answer_keys, return_inverse=True)
        self.answers = _Postings(hashes_to_terms(self.keys), np.arange(len(self.keys)))
        self.widths = sorted(set(map(len, answer_prefixes)))
        self.reach = np.zeros(len(self.keys), np.int64)
        np.maximum.at(
            self.reach, key_ids, MAX_ANSWER_DISTANCE + np.array(list(map(len, answers)))
        )

        lengths = np.array(list(map(len, words)))
        terms = hashes_to_terms(np.concatenate(words))
        terms = terms[np.lexsort((-idf[terms], lengths_to_parent_indices(lengths)))]
        self.anywhere = _Prefixes(terms, lengths, min_overlap)
        self.near_answer = _Prefixes(
            terms ^ np.repeat(hashes_to_terms(answer_keys), lengths),
            lengths,
            min_overlap_with_answer,
        )

    def candidates(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the document passage index and query passage index of each candidate pair."""
        block_ids, key_ids = self._blocks_near_answers(passages)
        window_batches = [
            np.empty(0, np.int64),
            *self.anywhere.windows(np.arange(len(passages.blocks)), passages.blocks),
            *self.near_answer.windows(
                block_ids,
                passages.blocks[block_ids]
                ^ hashes_to_terms(self.keys[key_ids])[:, None],
            ),
        ]
        windows = np.unique(np.concatenate(window_batches))
        passage_by_last_block = np.full(len(passages.blocks) + WINDOW_BLOCKS, -1)
        passage_by_last_block[passages.first + 2] = np.arange(len(passages.first))
        passage_ids = passage_by_last_block[windows & _LOW_32_MASK]
        return passage_ids[passage_ids >= 0], windows[passage_ids >= 0] >> 32

    def _blocks_near_answers(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted block indices of windows near an answer prefix, and the matching answer key indices."""
        matches = []
        for width in self.widths:
            hashes = hash_windows(passages.words, width)
            hit_positions, starts, counts = self.answers.locate(hashes_to_terms(hashes))
            positions = np.repeat(hit_positions, counts)
            key_ids = self.answers.values[concat_ranges(starts, counts)]
            matches.append(
                np.stack([positions, key_ids])[
                    :, hashes[positions] == self.keys[key_ids]
                ]
            )
        positions, key_ids = np.hstack(matches)
        begin = np.searchsorted(
            passages.start, positions - MAX_ANSWER_DISTANCE - PASSAGE_WORDS
        )
        end = np.searchsorted(passages.start, positions + self.reach[key_ids], "right")
        low, high = np.clip(
            [passages.first[begin] - 1, passages.first[end - 1] + 3],
            0,
            len(passages.blocks),
        )
        return np.divmod(
            np.unique(
                concat_ranges(low, high - low) << 32 | np.repeat(key_ids, high - low)
            ),
            1 << 32,
        )


class _Prefixes:
    """Index of each passage's leading `terms`, sized so that any match of `min_overlap` words hits the prefix."""

    def __init__(self, terms: np.ndarray, lengths: np.ndarray, min_overlap: np.ndarray):
        prefix_lengths = np.minimum(lengths - min_overlap + MIN_HITS, lengths)
        self.postings = _Postings(
            terms[concat_ranges(lengths_to_offsets(lengths)[:-1], prefix_lengths)],
            lengths_to_parent_indices(prefix_lengths),
        )
        self.least_hits = prefix_lengths - (lengths - min_overlap)

    def windows(self, block_ids: np.ndarray, terms: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of windows with enough hits, encoded as `query_id << 32 | last_block_id`.

        `block_ids` must be in ascending order, with one row of `terms` per entry.
        """
        positions, starts, counts = self.postings.locate(terms.ravel())
        block_ids = block_ids[positions // STRIDE]
        for low, high in pairwise(
            [
                *np.unique(
                    block_ids[find_run_starts(np.cumsum(counts) // HIT_BATCH_SIZE)]
                ),
                _LOW_32_MASK,
            ]
        ):
            batch = slice(*np.searchsorted(block_ids, [low, high + WINDOW_BLOCKS - 1]))
            query_ids = self.postings.values.take(
                concat_ranges(starts[batch], counts[batch])
            ).astype(np.int64)
            hits = np.sort(query_ids << 32 | np.repeat(block_ids[batch], counts[batch]))
            last_hit_idx = np.arange(-1, len(hits) - 1) + self.least_hits.take(
                hits >> 32
            )
            last_hits = np.append(hits, np.iinfo(np.int64).max).take(
                last_hit_idx, mode="clip"
            )
            match_idx = np.flatnonzero(last_hits - hits < WINDOW_BLOCKS)
            yield np.unique(
                concat_ranges(
                    last_hits[match_idx],
                    WINDOW_BLOCKS - (last_hits[match_idx] - hits[match_idx]),
                )
            )


class _Postings:
    """Inverted index mapping each of `terms` to its posting list of `values`."""

    def __init__(self, terms: np.ndarray, values: np.ndarray):
        counts = np.bincount(terms, minlength=NUM_TERMS)
        self.is_listed = counts > 0
        self.bounds = lengths_to_offsets(counts).astype(np.int32)
        self.values = values[np.argsort(terms)].astype(np.int32)

    def locate(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of the `terms` found in the index, with their posting list offsets and lengths."""
        positions = np.flatnonzero(self.is_listed.take(terms))
        starts = self.bounds.take(matched_terms := terms.take(positions))
        return positions, starts, self.bounds.take(matched_terms + 1) - starts
