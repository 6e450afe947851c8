"""Language scoring for batches of texts, based on word and character n-gram features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from linkvox.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    hash_windows,
)
from linkvox.llm.documents import UNDETERMINED_LANGUAGE
from linkvox.llm.words import Words, letter_words

# Gains are fixed-point integers (millionths), so their sums do not depend on summation order.
GAIN_SCALE = 1_000_000
PREDICTION_SCHEMA = "lang_pred string, score double"


class GainTable(NamedTuple):
    """Sparse lookup table from features (hashed words or n-grams) to per-language gains.

    The entries of feature `i` are at `bounds[i]:bounds[i + 1]`. Each holds a language index and a `gain`: the
    log ratio of the feature's frequency in that language to the frequency assigned to unseen features.
    """

    features: pd.Index
    bounds: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "GainTable":
        """Build a table from `entries(feature, language, gain)`."""
        features, language, gain = (
            entries[name].to_numpy() for name in ("feature", "language", "gain")
        )
        starts = find_run_starts(features[order := np.argsort(features)])
        index = pd.Index(features[order[starts]].view(np.uint64))
        return cls(index, np.append(starts, len(order)), language[order], gain[order])

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `features` and return the input position and entry index of each matching entry."""
        feature_idx = self.features.get_indexer(features)
        positions = np.flatnonzero(feature_idx >= 0)
        starts = self.bounds[feature_idx[positions]]
        sizes = self.bounds[feature_idx[positions] + 1] - starts
        return np.repeat(positions, sizes), concat_ranges(starts, sizes)


class LanguageEvidence(NamedTuple):
    """Per-text totals: the `gains` per language, the count of words with a `known` feature, and of all `words`."""

    gains: np.ndarray
    known: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class Scorer:
    """Scores texts against its gain `tables`, whose features must be disjoint."""

    languages: list[str]
    longest_gram: int
    tables: tuple[GainTable, ...]

    def including(self, table: GainTable) -> "Scorer":
        return Scorer(self.languages, self.longest_gram, (*self.tables, table))

    def evidence(self, texts: pa.Array) -> LanguageEvidence:
        """Sum the word gains of each text. Unknown words back off to the mean over their longest known n-grams."""
        words = letter_words(texts)
        codes, unique_idx, hashes = distinct(words.hashes())
        gains, hits = self._gains(hashes, np.arange(len(hashes)), len(hashes))
        for length in range(self.longest_gram, 0, -1):
            unknown_idx = np.flatnonzero(hits == 0)
            word_idx, hashes = hash_char_ngrams(
                words.spelled(unique_idx[unknown_idx]), length
            )
            sums, hits[unknown_idx] = self._gains(hashes, word_idx, len(unknown_idx))
            gains[:, unknown_idx] = sums // np.maximum(hits[unknown_idx], 1)
        return _aggregate_per_text(words, codes, gains, hits)

    def first_evidence(self, texts: pa.Array) -> tuple[LanguageEvidence, pa.Array]:
        """Return the evidence from known words only, and each text's unknown words joined by spaces."""
        words = letter_words(texts)
        codes, _, hashes = distinct(words.hashes())
        gains, hits = self._gains(hashes, np.arange(len(hashes)), len(hashes))
        unknown_idx = np.flatnonzero(hits[codes] == 0)
        unscored_texts = pc.binary_join(
            to_list_array(
                words.spelled(unknown_idx), np.searchsorted(unknown_idx, words.bounds)
            ),
            " ",
        )
        return _aggregate_per_text(words, codes, gains, hits), unscored_texts

    def missing_features(self, unscored_texts: pa.Array) -> np.ndarray:
        """Return the features that could change the evidence for unknown words if another table supplied them."""
        words = letter_words(unscored_texts)
        _, unknown_idx, hashes = distinct(words.hashes())
        missing = [hashes]
        for length in range(self.longest_gram, 0, -1):
            word_idx, hashes = hash_char_ngrams(words.spelled(unknown_idx), length)
            is_known = np.any(
                [table.features.get_indexer(hashes) >= 0 for table in self.tables],
                axis=0,
            )
            missing.append(pd.unique(hashes[~is_known]))
            unknown_idx = np.delete(unknown_idx, word_idx[is_known])
        return np.concatenate(missing).view(np.int64)

    def verdicts(self, evidence: LanguageEvidence, has_letter: np.ndarray) -> dict:
        """Return the predicted language (`lang_pred`) and its `score` for each text."""
        gains = evidence.gains
        word_counts = np.maximum(evidence.words, 1)
        # Words are far from independent, so scale the evidence to grow with the square root of the word count.
        odds = np.exp(
            (gains - gains.max(axis=1, keepdims=True))
            / (GAIN_SCALE * np.sqrt(word_counts)[:, None])
        )
        best_idx = np.where(has_letter, gains.argmax(axis=1), len(self.languages))
        score = has_letter * evidence.known / word_counts / odds.sum(axis=1)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
                best_idx
            ),
            "score": score,
        }

    def _gains(
        self, features: np.ndarray, word_idx: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed feature gains per language and word, and the number of known features per word."""
        sums = np.zeros((max(len(self.languages), 1), num_words), np.int64)
        hits = np.zeros(num_words, np.int64)
        for table in self.tables:
            positions, entry_idx = table.find(features)
            flat_idx = (
                table.language[entry_idx] * np.int64(num_words) + word_idx[positions]
            )
            np.add.at(sums.ravel(), flat_idx, table.gain[entry_idx].astype(np.int64))
            hits += np.bincount(
                word_idx[positions[find_run_starts(positions)]], minlength=num_words
            )
        return sums, hits


def has_letters(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize `values` into codes, the index of one occurrence of each unique value, and the unique values."""
    codes, uniques = pd.factorize(values)
    unique_idx = np.empty(len(uniques), np.int64)
    unique_idx[codes] = np.arange(len(values))
    return codes, unique_idx, uniques


def hash_char_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each n-gram. For `length > 1`, words are padded with a space on each side."""
    padding, separator = (
        pa.scalar(text, words.type) for text in (" " * (length > 1), "")
    )
    padded = pc.binary_join_element_wise(padding, words, padding, separator)
    code_points = np.frombuffer(
        get_bytes_and_offsets(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    sizes = pc.utf8_length(padded).to_numpy()
    counts = np.maximum(sizes - length + 1, 0)
    return (
        lengths_to_parent_indices(counts),
        hash_windows(code_points.astype(np.uint64), length)[
            concat_ranges(lengths_to_offsets(sizes)[:-1], counts)
        ],
    )


def _aggregate_per_text(
    words: Words, codes: np.ndarray, gains: np.ndarray, hits: np.ndarray
) -> LanguageEvidence:
    def sum_per_text(values_by_code: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values_by_code[codes])[words.bounds])

    return LanguageEvidence(
        np.stack(list(map(sum_per_text, gains)), axis=1),
        sum_per_text(hits > 0),
        words.counts,
    )
