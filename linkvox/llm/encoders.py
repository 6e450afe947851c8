"""A common interface to public tokenizers, for counting tokens and locating encoding unit (pre-token) boundaries."""

import json
import os
import string
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from linkvox.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_run_starts,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Exceeds any pre-tokenizer's lookahead past the end of a unit.
LOOKAHEAD_CHARS = 8
ENCODE_BATCH_SIZE = 4096

# UTF-8 lead bytes that never start a whitespace character. C2, E1, E2 and E3 are excluded because they can.
_VISIBLE_LEAD_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
_SPACES = list(string.whitespace.encode())
_LETTERS = list(string.ascii_letters.encode())
_BEFORE, _BETWEEN = 1, 2
# Latin, Greek and Cyrillic letters, which are classified consistently across recent Unicode versions.
_SINGLE_UNIT_PATTERN = r"^ ?[^\PL\x{0500}-\x{10FFFF}]+$"


class EncodedUnits(NamedTuple):
    """A text's token `ids` and unit boundaries. Unit `i` starts at code point `starts[i]` and token `first_tokens[i]`."""

    ids: list[int]
    starts: list[int]
    first_tokens: list[int]


class TokenizerFile(NamedTuple):
    """The contents of a `tokenizers` `.json` file or a `sentencepiece` `.model` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read the file on the driver. A bare filename is resolved against the `TOKENIZER_DIR` directory."""
        file = Path(
            path
            if os.sep in path
            else os.path.join(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        )
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(file.suffix, file.read_bytes())

    def encoder(self) -> "JsonEncoder | PieceEncoder":
        return (
            JsonEncoder(self.content)
            if self.suffix == ".json"
            else SentencePieceEncoder(self.content)
        )


class JsonEncoder:
    """Encoder backed by the `tokenizers` library. Its units are the splits produced by the pre-tokenizer."""

    def __init__(self, content: bytes) -> None:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(content)
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.margin = LOOKAHEAD_CHARS + max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        is_plain_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["content"][-1].isspace() or token["content"].strip().isalpha()
                for token in added_tokens
            )
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        )
        self.certain_cuts = (
            _build_safe_split_table([token["content"] for token in added_tokens])
            if is_plain_byte_level
            else None
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text.

        In byte-level BPE, some byte pairs always mark a unit boundary. Splitting there yields mostly
        repeated words, so they are deduplicated and each distinct word is encoded once.
        """
        if self.certain_cuts is None:
            return self._count_each(texts, at_once=1)
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        flags = self.certain_cuts[data[:-1], data[1:]] * ~is_boundary[1:-1]
        is_boundary[1:-1] |= (flags & _BETWEEN) > 0
        is_boundary[:-2] |= (flags & _BEFORE) > 0
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        counts = self._count_words(words.dictionary.cast(pa.string()))
        return np.diff(
            lengths_to_offsets(counts[words.indices.to_numpy()])[
                np.searchsorted(boundaries, offsets)
            ]
        )

    def units(self, text: str) -> EncodedUnits:
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        first_tokens = find_run_starts(np.array(encoding.word_ids)).tolist()
        return EncodedUnits(
            encoding.ids, [offsets[token][0] for token in first_tokens], first_tokens
        )

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word. Alphabetic words are single units, so they use the BPE model directly (5x faster)."""
        is_single_unit = pc.match_substring_regex(words, _SINGLE_UNIT_PATTERN).to_numpy(
            zero_copy_only=False
        )
        counts = np.zeros(len(words), np.int32)
        unit_indices = np.flatnonzero(is_single_unit)
        counts[~is_single_unit] = self._count_each(
            words.filter(~is_single_unit), ENCODE_BATCH_SIZE
        )
        tokenize = self.tokenizer.model.tokenize
        to_byte_level = tokenizers.normalizers.ByteLevel().normalize_str
        for batch_indices in np.split(
            unit_indices, range(ENCODE_BATCH_SIZE, len(unit_indices), ENCODE_BATCH_SIZE)
        ):
            data, offsets = get_bytes_and_offsets(words.take(batch_indices))
            symbols = to_byte_level(data.tobytes().decode())
            counts[batch_indices] = [
                len(tokenize(symbols[start:stop]))
                for start, stop in pairwise(offsets.tolist())
            ]
        return counts

    def _count_each(self, texts: pa.Array, at_once: int) -> np.ndarray:
        batches = (
            texts[start : start + at_once].to_pylist()
            for start in range(0, len(texts), at_once)
        )
        encode = self.tokenizer.encode_batch_fast
        return np.fromiter(
            (
                len(encoding)
                for batch in batches
                for encoding in encode(batch, add_special_tokens=False)
            ),
            np.int32,
        )


def _build_safe_split_table(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of whether a unit starts before or between two adjacent bytes, regardless of context.

    The last whitespace character before a visible one starts a unit, and is a unit by itself unless it is a space.
    A unit of letters ends at any other ASCII character. Pairs that may be inside a special token are never split.
    """
    split_flags = np.zeros((256, 256), np.uint8)
    split_flags[np.ix_(_SPACES, _VISIBLE_LEAD_BYTES)] = _BEFORE | _BETWEEN
    split_flags[ord(" "), _VISIBLE_LEAD_BYTES] = _BEFORE
    split_flags[np.ix_(_LETTERS, np.setdiff1d(range(0x80), _LETTERS))] = _BETWEEN
    for token in special_tokens:
        token_bytes = list(token.encode())
        split_flags[token_bytes[:-1], token_bytes[1:]] = 0
        # The text before a special token is encoded separately, including its trailing whitespace.
        split_flags[_SPACES, token_bytes[0]] = 0
    return split_flags


class SentencePieceEncoder:
    """Encoder backed by `sentencepiece`. A unit is a word with its leading spaces, provided no piece spans two units."""

    margin = LOOKAHEAD_CHARS

    def __init__(self, content: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.pieces = self.processor.id_to_piece(
            list(range(self.processor.get_piece_size()))
        )
        self.has_spaced_units = not any(
            "▁" in piece.lstrip("▁") for piece in self.pieces
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.fromiter(
            (len(self.processor.encode(text.as_py())) for text in texts), np.int64
        )

    def units(self, text: str) -> EncodedUnits:
        encoding = self.processor.encode(text, out_type="offset_mapping")
        ids, pieces = encoding["ids"], encoding["pieces"]
        candidates = range(1, len(ids) if self.has_spaced_units else 0)
        first_tokens = [
            token
            for token in candidates
            if pieces[token][0] == "▁" and pieces[token - 1][-1] != "▁"
        ]
        return EncodedUnits(
            ids, [encoding["offsets"][token][0] for token in first_tokens], first_tokens
        )
