"""Split texts into overlapping passages of hashed terms and compute their TF-IDF weights."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkvox.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from linkvox.llm.batches import slice_batches, sum_partition_arrays
from linkvox.llm.documents import text_or_empty
from linkvox.llm.words import term_words

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
NUM_TERMS = 1 << 20
PADDING = 0


class Passages(NamedTuple):
    """Texts split into `blocks` of 16 terms, where each passage spans two consecutive blocks.

    Passage `i` belongs to `text[i]` and starts at block `first[i]`, or offset `start[i]` in `words`. `words` holds
    the word hashes of all texts, with text offsets in `bounds`. Terms are deduplicated within each block so
    that a heavily repeated word does not dominate.
    """

    words: np.ndarray
    bounds: np.ndarray
    blocks: np.ndarray
    first: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        """Build passages covering every word, padding each text's last one. Texts without words yield none."""
        words = term_words(texts)
        hashes, word_counts = words.hashes(), words.counts
        passage_counts = np.where(
            word_counts > 0, np.maximum((word_counts - 1) // STRIDE, 1), 0
        )
        block_offsets = lengths_to_offsets(passage_counts + (passage_counts > 0))
        terms = np.full(block_offsets[-1] * STRIDE, PADDING, np.int32)
        terms[concat_ranges(block_offsets[:-1] * STRIDE, word_counts)] = (
            hashes_to_terms(hashes)
        )
        blocks = np.sort(terms.reshape(-1, STRIDE), axis=1)
        first_blocks = concat_ranges(block_offsets[:-1], passage_counts)
        text_ids = lengths_to_parent_indices(passage_counts)
        starts = words.bounds[text_ids] + STRIDE * (
            first_blocks - block_offsets[text_ids]
        )
        return cls(
            hashes,
            words.bounds,
            blocks * _is_first_occurrence(blocks),
            first_blocks,
            text_ids,
            starts,
        )

    def terms(self) -> np.ndarray:
        """Return one row of terms per passage."""
        return np.hstack([self.blocks[self.first], self.blocks[self.first + 1]])

    def around(self, passage_id: int, margin: int = 0) -> np.ndarray:
        """Return a passage's word hashes, plus up to `margin` words from the same text on either side."""
        text_id = self.text[passage_id]
        start = self.start[passage_id]
        stop = min(start + PASSAGE_WORDS + margin, self.bounds[text_id + 1])
        return self.words[max(start - margin, self.bounds[text_id]) : stop]


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a term ID other than PADDING."""
    return np.maximum(((hashes >> 32) & (NUM_TERMS - 1)).astype(np.int32), 1)


def count_passage_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the passages in `docs` that contain each term. The PADDING index holds the total passage count."""

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch], counts: np.ndarray
    ) -> None:
        for batch in slice_batches(batches):
            terms = np.sort(Passages.of(batch["text"]).terms(), axis=1)
            np.add.at(counts, terms[_is_first_occurrence(terms)], 1)
            counts[PADDING] += len(terms)

    return sum_partition_arrays(
        docs.select(text_or_empty().alias("text")),
        accumulate_counts,
        (NUM_TERMS,),
        np.int64,
    )


def compute_idf(frequencies: np.ndarray) -> np.ndarray:
    """Return the smoothed IDF of each term: 0 for PADDING and at least 1 otherwise."""
    idf = 1 + np.log((1 + frequencies[PADDING]) / (1 + frequencies), dtype=np.float32)
    idf[PADDING] = 0
    return idf


def compute_tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of the TF-IDF vector for each row of terms."""
    terms = np.sort(terms, axis=1)
    positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
    occurrence_idx = positions - np.maximum.accumulate(
        _is_first_occurrence(terms) * positions, axis=1
    )
    # Square each term frequency using n^2 = 1 + 3 + ... + (2n - 1).
    return np.sqrt((idf.take(terms) ** 2 * (2 * occurrence_idx + 1)).sum(axis=1))


def _is_first_occurrence(terms: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each non-PADDING term in its row. Rows must be sorted."""
    return np.diff(terms, axis=1, prepend=np.int32(PADDING)) != 0
