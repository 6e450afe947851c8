"""Index of benchmark passages that each task uses to search its documents for leaks."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from linkvox.llm.alignment import clause_lcs_length, lcs_length, build_position_masks
from linkvox.llm.cosine_index import CosineIndex
from linkvox.llm.latent_space import LatentSpace
from linkvox.llm.passage_filter import MAX_ANSWER_DISTANCE, PassageFilter
from linkvox.llm.passages import (
    PASSAGE_WORDS,
    STRIDE,
    Passages,
    hashes_to_terms,
    compute_tfidf_norms,
)

PAIRS_AT_ONCE = 1024

# (document passage index, benchmark passage index, matched word count, answer is nearby, matched in order)
Match = tuple[int, int, int, bool, bool]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that decide whether a document leaks a passage of a benchmark item.

    `overlap` is the fraction of the passage's words that appear in the same order in a window of the document. It
    must reach `min_overlap`, or `min_overlap_with_answer` if the item's answer appears nearby. The match must also
    cover at least `min_words` words, or all of a shorter item. Every passage pair that meets these criteria is found.

    To catch paraphrases that reorder clauses, passages with a latent cosine similarity of at least `min_cosine` are
    aligned in up to `max_clauses` parts. Their overlap must reach `min_reordered_overlap`, or
    `min_reordered_overlap_with_answer` if the answer appears nearby. The latent space has `rank` dimensions and is
    fitted on all benchmark and corpus passages.

    An item shorter than `min_item_words` must appear verbatim, with its answer nearby if the benchmark provides
    one. Without an answer, a match of fewer than `min_quote_words` words is indistinguishable from chance.
    """

    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_words: int = 10
    min_cosine: float = 0.4
    max_clauses: int = 4
    min_reordered_overlap: float = 0.8
    min_reordered_overlap_with_answer: float = 0.6
    rank: int = 128
    min_item_words: int = 6
    min_quote_words: int = 4


class LeakIndex:
    """Searchable index of benchmark `passages(item_id, terms, words, answer, is_short, has_own_answer)`.

    Candidate pairs come from two sources: a prefix filter returns every pair that may match in order, and a cosine
    search in the latent `space` returns those that may match out of order. Each candidate is then aligned word by
    word and checked against `rule`.
    """

    def __init__(self, passages: pa.Table, space: LatentSpace, rule: LeakRule):
        self.space = space
        self.rule = rule
        self.item_ids = passages["item_id"].combine_chunks()
        self.words = passages["words"].to_pylist()
        self.answers = passages["answer"].to_pylist()
        self.is_short = passages["is_short"].to_numpy()
        self.has_own_answer = passages["has_own_answer"].to_numpy()
        words, answers = (
            [np.frombuffer(buf, np.uint64) for buf in packed]
            for packed in (self.words, self.answers)
        )
        self.lengths = np.array(list(map(len, words)))
        self.terms = np.full((len(words), PASSAGE_WORDS), -1, np.int32)
        self.terms[np.arange(PASSAGE_WORDS) < self.lengths[:, None]] = hashes_to_terms(
            np.concatenate(words)
        )
        # Number of earlier occurrences of each term within its passage.
        self.repeats = np.tril(self.terms[:, :, None] == self.terms[:, None], -1).sum(
            axis=2, dtype=np.uint8
        )
        # Minimum matched word count per passage, without and with its answer nearby.
        self.least = self._least_words(rule.min_overlap, rule.min_overlap_with_answer)
        self.least_reordered = self._least_words(
            rule.min_reordered_overlap, rule.min_reordered_overlap_with_answer
        )
        self.filter = PassageFilter(words, answers, *self.least.T, space.idf)

        # Projection preserves only part of a passage's norm. Dividing by the squared projected norm still gives a
        # verbatim copy a cosine of 1, while a passage that shares just one rare word scores far lower.
        terms = (
            passages["terms"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, PASSAGE_WORDS)
        )
        vectors = space.project(terms) / compute_tfidf_norms(terms, space.idf)[:, None]
        self.cosines = CosineIndex(
            vectors / np.maximum((vectors**2).sum(axis=1, keepdims=True), 1e-12)
        )

    def search(self, batch: pa.RecordBatch) -> dict:
        """Return evidence columns with one row per match in `batch(document, text)`."""
        passages = Passages.of(batch["text"])
        vectors = self.space.embed(passages)
        matches = list(self._in_order(passages))
        matches += self._reordered(
            passages, vectors, settled={match[:2] for match in matches}
        )
        passage_idx, benchmark_idx, n_matched, has_answer, in_order = (
            np.array(matches, np.int64).reshape(-1, 5).T
        )
        text_idx = passages.text[passage_idx]
        return {
            "document": batch["document"].take(text_idx),
            "item_id": self.item_ids.take(benchmark_idx),
            "in_order": in_order.astype(bool),
            "overlap": n_matched / self.lengths[benchmark_idx],
            "has_answer": has_answer.astype(bool),
            "cosine": np.clip(
                np.vecdot(vectors[passage_idx], self.cosines.vectors[benchmark_idx]),
                -1,
                1,
            ).astype(float),
            "first_word": passages.start[passage_idx] - passages.bounds[text_idx],
        }

    def _in_order(self, passages: Passages) -> Iterator[Match]:
        get_position_masks = lru_cache(1)(
            lambda benchmark_idx: build_position_masks(self._words_of(benchmark_idx))
        )
        for passage_idx, benchmark_idx in self._sharing(
            passages, *self.filter.candidates(passages), self.least
        ):
            window = passages.around(passage_idx, STRIDE)
            context = self._nearby(passages, passage_idx, benchmark_idx)
            n_matched = lcs_length(
                get_position_masks(benchmark_idx),
                int(self.lengths[benchmark_idx]),
                window.tolist(),
            )
            has_answer = self.answers[benchmark_idx] in context
            if n_matched >= self.least[
                benchmark_idx, int(has_answer)
            ] and self._is_quoted(benchmark_idx, window.tobytes(), context):
                yield passage_idx, benchmark_idx, n_matched, has_answer, True

    def _reordered(
        self, passages: Passages, vectors: np.ndarray, settled: set[tuple[int, int]]
    ) -> Iterator[Match]:
        for candidates in self.cosines.search(vectors, self.rule.min_cosine):
            for passage_idx, benchmark_idx in self._sharing(
                passages, *candidates, self.least_reordered
            ):
                if (passage_idx, benchmark_idx) in settled or self.is_short[
                    benchmark_idx
                ]:
                    continue
                window = passages.around(passage_idx, STRIDE).tolist()
                n_matched = clause_lcs_length(
                    self._words_of(benchmark_idx), window, self.rule.max_clauses
                )
                has_answer = self.answers[benchmark_idx] in self._nearby(
                    passages, passage_idx, benchmark_idx
                )
                if n_matched >= self.least_reordered[benchmark_idx, int(has_answer)]:
                    yield passage_idx, benchmark_idx, n_matched, has_answer, False

    def _sharing(
        self,
        passages: Passages,
        passage_idx: np.ndarray,
        benchmark_idx: np.ndarray,
        min_words: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield the pairs that share enough terms in any order, a prefilter that is cheaper than alignment."""
        for start in range(0, len(passage_idx), PAIRS_AT_ONCE):
            passage_chunk = passage_idx[start : start + PAIRS_AT_ONCE]
            benchmark_chunk = benchmark_idx[start : start + PAIRS_AT_ONCE]
            positions = (
                passages.start[passage_chunk]
                + np.arange(-STRIDE, PASSAGE_WORDS + STRIDE)[:, None, None]
            )
            is_equal = (
                hashes_to_terms(passages.words.take(positions, mode="clip"))
                == self.terms[benchmark_chunk].T.copy()
            )
            term_counts = is_equal.view(np.uint8).sum(axis=0, dtype=np.uint8)
            is_candidate = (term_counts.T > self.repeats[benchmark_chunk]).sum(
                axis=1
            ) >= min_words[benchmark_chunk].min(axis=1)
            yield from zip(
                passage_chunk[is_candidate].tolist(),
                benchmark_chunk[is_candidate].tolist(),
            )

    def _is_quoted(self, benchmark_idx: int, window: bytes, context: bytes) -> bool:
        """Check that a short item appears verbatim, with its own answer (if any) outside the quote. Other items pass."""
        if not self.is_short[benchmark_idx]:
            return True
        item = self.words[benchmark_idx]
        answer = self.answers[benchmark_idx]
        has_answer = (
            answer in context.partition(item)[2]
            or answer in context.rpartition(item)[0]
        )
        return item in window and (has_answer or not self.has_own_answer[benchmark_idx])

    def _nearby(
        self, passages: Passages, passage_idx: int, benchmark_idx: int
    ) -> bytes:
        return passages.around(
            passage_idx, MAX_ANSWER_DISTANCE + len(self.answers[benchmark_idx]) // 8
        ).tobytes()

    def _words_of(self, benchmark_idx: int) -> list[int]:
        return np.frombuffer(self.words[benchmark_idx], np.uint64).tolist()

    def _least_words(self, *overlaps: float) -> np.ndarray:
        """Return the minimum matched word count per passage and overlap, or the passage length + 1 if unreachable."""
        word_counts = np.arange(PASSAGE_WORDS + 1)
        lengths = self.lengths[:, None]
        is_below_min = word_counts < np.clip(self.rule.min_words, 1, lengths)
        min_counts = [
            (
                (is_below_min | (word_counts / lengths < overlap))
                & (word_counts <= lengths)
            ).sum(axis=1)
            for overlap in overlaps
        ]
        return np.stack(min_counts, axis=1)
