"""Vectorized word splitting and 64-bit word hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkvox.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
    concat_ranges,
)

# Translation tables for `bytes.translate` that lowercase A-Z and map word delimiters to spaces.
_WHITESPACE_TO_SPACE = bytes(
    32 if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
_NON_ALPHA_TO_SPACE = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 32 for byte in range(256)
).lower()
_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in one byte buffer.

    Word `i` is the `lengths[i]` bytes at `starts[i]` in `data`. Text `t` spans words `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS.take(self.lengths, mode="clip")
        )
        long_word_idx = np.flatnonzero(self.lengths > 8)
        extra_block_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_block_counts)
        offset = 8 * concat_ranges(1, extra_block_counts)
        extra_blocks = blocks[self.starts[word_idx] + offset] & _LOW_BYTE_MASKS.take(
            self.lengths[word_idx] - offset, mode="clip"
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(extra_blocks + offset.view(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes + self.lengths.view(np.uint64) * GOLDEN_GAMMA

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as strings."""
        lengths = self.lengths[indices]
        return to_binary_array(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        ).cast(pa.string())

    def binaries(self) -> pa.Array:
        """Return all words as a binary array."""
        word_bytes = np.frombuffer(self.data.tobytes().translate(None, b" "), np.uint8)
        return to_binary_array(word_bytes, lengths_to_offsets(self.lengths))

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing A-Z."""
    return split_words(texts, _WHITESPACE_TO_SPACE)


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return split_words(texts, _NON_ALNUM_TO_SPACE)


def letter_words(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of Unicode letters and combining marks."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " "),
        _NON_ALPHA_TO_SPACE,
    )


def term_words(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of letters, marks and digits. Han, kana and Thai are split per character."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts),
        r"[^\x00-\x7f\pL\pM\pN]|([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])",
        r" \1 ",
    )
    return split_words(normalized, _NON_ALNUM_TO_SPACE)


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Apply `translation_table` to the bytes of `texts`, then split on spaces."""
    raw, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(
            pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type)
        )
    )
    data = np.frombuffer(
        raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    is_space = data == 32
    transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = transitions[0::2] + 1
    return Words(
        data,
        starts,
        transitions[1::2] - transitions[0::2],
        np.searchsorted(starts, offsets),
    )
