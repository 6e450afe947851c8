"""Weighted lattice of all possible segmentations of texts under a SentencePiece vocabulary."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from linkvox.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    lengths_to_parent_indices,
)

UNKNOWN = -1
NO_PIECE = -2
END = -1

_CODE_POINT_BITS = 21
_NO_CHARACTER = (1 << _CODE_POINT_BITS) - 1
_PAIR_BITS = 20


@dataclass(frozen=True)
class Vocabulary:
    """SentencePiece vocabulary stored as a trie.

    Transition `steps[i]` packs a state and a code point and leads to state `i + 1`. `piece[s]` is the ID of the
    piece ending at state `s`. `scores` holds each piece's log weight, followed by that of an unknown character.
    `is_joined` flags the hash of every character bigram that occurs within a piece.
    """

    steps: pd.Index
    piece: np.ndarray
    scores: np.ndarray
    is_joined: np.ndarray

    @classmethod
    def of(cls, model: SentencePieceProcessor, alpha: float) -> "Vocabulary":
        """Build a vocabulary from the non-special pieces of `model`, scaling their log probabilities by `alpha`.

        Unigram models store log probabilities. BPE models store only integer merge ranks, so probabilities
        are estimated with Zipf's law: a piece's probability is inversely proportional to its rank.
        """
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in special_checks)
        ]
        log_probs = np.array(model.get_score(piece_ids))
        if np.array_equal(log_probs, np.round(log_probs)):
            weights = 1 / (1 + np.argsort(np.argsort(-log_probs, kind="stable")))
            log_probs = np.log(weights / weights.sum())
        scores = np.full(model.get_piece_size() + 1, log_probs.min() - 10)
        scores[piece_ids] = log_probs

        transitions = {}
        piece_by_state = {}
        pieces = model.id_to_piece(piece_ids)
        for piece_id, piece in zip(piece_ids, pieces):
            state = 0
            for character in piece:
                state = transitions.setdefault(
                    state << _CODE_POINT_BITS | ord(character), len(transitions) + 1
                )
            piece_by_state[state] = piece_id
        is_joined = np.zeros(1 << _PAIR_BITS, bool)
        is_within_piece = (
            np.diff(lengths_to_parent_indices([len(piece) for piece in pieces])) == 0
        )
        is_joined[_hash_code_point_pairs(to_code_points(pieces))[is_within_piece]] = (
            True
        )
        state_piece_ids = np.array(
            [
                piece_by_state.get(state, NO_PIECE)
                for state in range(len(transitions) + 1)
            ],
            np.int32,
        )
        return cls(
            pd.Index(list(transitions)), state_piece_ids, alpha * scores, is_joined
        )


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice over texts stored as concatenated code `points`, with text offsets in `bounds`.

    Texts are split into words at boundaries that no piece can span. The word at `word_starts[i]` starts at node
    `roots[i]`. Each node represents a word suffix, so words with a common suffix share nodes. The outgoing edges
    of node `n` are `first[n]:first[n + 1]`, longest first. Each edge emits a `piece` of a given `length` and leads
    to a `target` node or END. `log_chance` is its exact log probability, conditional on reaching its `source`.
    """

    points: np.ndarray
    bounds: np.ndarray
    word_starts: np.ndarray
    roots: np.ndarray
    first: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    log_chance: np.ndarray

    @classmethod
    def of(cls, texts: list[str], vocabulary: Vocabulary) -> "Lattice":
        """Build the lattice for texts already normalised by the model."""
        code_points = to_code_points(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.is_joined.take(
            _hash_code_point_pairs(code_points)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(code_points, boundaries).dictionary_encode()
        data, word_offsets = get_bytes_and_offsets(words.dictionary)
        word_lengths = np.diff(word_offsets) // code_points.itemsize
        chars = np.insert(
            data.view(code_points.dtype),
            word_offsets[1:] // code_points.itemsize,
            _NO_CHARACTER,
        )
        word_ends = np.cumsum(word_lengths + 1) - 1

        node_by_position, node_positions, layer_offsets = _build_suffix_nodes(
            chars, word_ends, word_lengths
        )
        edge_offsets, piece_ids, piece_lengths = _build_edges(
            chars, node_positions, vocabulary
        )
        sources = lengths_to_parent_indices(np.diff(edge_offsets))
        targets = node_by_position.take(node_positions.take(sources) + piece_lengths)

        log_weights = vocabulary.scores.take(piece_ids)
        log_totals = np.zeros(len(node_positions) + 1)
        for start, stop in pairwise(layer_offsets):
            layer = slice(edge_offsets[start], edge_offsets[stop])
            log_weights[layer] += log_totals.take(targets[layer])
            log_totals[start:stop] = np.logaddexp.reduceat(
                log_weights[layer], edge_offsets[start:stop] - layer.start
            )
        roots = node_by_position[word_ends - word_lengths].take(
            words.indices.to_numpy()
        )
        log_probs = log_weights - log_totals.take(sources)
        return cls(
            code_points,
            text_offsets,
            boundaries[:-1],
            roots,
            edge_offsets,
            sources,
            targets,
            piece_ids,
            piece_lengths,
            log_probs,
        )


def to_code_points(texts: list[str]) -> np.ndarray:
    """Return the concatenated code points of all texts."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


def _hash_code_point_pairs(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * 1031 + code_points[1:]) & ((1 << _PAIR_BITS) - 1)


def _build_suffix_nodes(
    chars: np.ndarray, word_ends: np.ndarray, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Assign node IDs to distinct word suffixes, layered by length so that edges point to earlier layers.

    Return the node at each position in `chars`, a representative position per node, and the layer offsets.
    """
    node_by_position = np.full(len(chars), END)
    node_positions = np.empty(len(chars), np.int64)
    layer_offsets = [0]
    positions = word_ends[np.argsort(-word_lengths)]
    for num_active_words in np.cumsum(np.bincount(word_lengths)[:0:-1])[::-1].tolist():
        positions = positions[:num_active_words] - 1
        keys = node_by_position.take(positions + 1) << _CODE_POINT_BITS | chars.take(
            positions
        )
        codes, unique_keys = (
            pd.factorize(keys)
            if num_active_words > 1
            else (np.zeros(1, np.int64), keys)
        )
        node_by_position[positions] = nodes = layer_offsets[-1] + codes
        node_positions[nodes] = positions
        layer_offsets.append(layer_offsets[-1] + len(unique_keys))
    return node_by_position, node_positions[: layer_offsets[-1]], layer_offsets


def _build_edges(
    chars: np.ndarray, node_positions: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Traverse the trie from all `node_positions` at once. Out-of-vocabulary characters get an UNKNOWN edge."""
    nodes = np.arange(len(node_positions))
    matches_by_length = []
    states = np.zeros(len(nodes), np.int64)
    while len(nodes):
        next_chars = chars[len(matches_by_length) :].take(node_positions.take(nodes))
        states = 1 + vocabulary.steps.get_indexer(
            states << _CODE_POINT_BITS | next_chars
        )
        piece_ids = vocabulary.piece.take(states)
        piece_ids = piece_ids if matches_by_length else np.maximum(piece_ids, UNKNOWN)
        match_idx = np.flatnonzero(piece_ids != NO_PIECE)
        active_idx = np.flatnonzero(states != 0)
        matches_by_length.append((nodes.take(match_idx), piece_ids.take(match_idx)))
        nodes = nodes.take(active_idx)
        states = states.take(active_idx)

    out_degree = np.zeros(len(node_positions), np.int64)
    for nodes, _ in matches_by_length:
        np.add.at(out_degree, nodes, 1)
    edge_offsets = lengths_to_offsets(out_degree)
    write_offsets = edge_offsets[1:].copy()
    edge_piece_ids = np.empty(edge_offsets[-1], np.int32)
    edge_lengths = np.empty(edge_offsets[-1], np.uint16)
    for length, (nodes, piece_ids) in enumerate(matches_by_length, 1):
        write_offsets[nodes] = edge_idx = write_offsets.take(nodes) - 1
        edge_piece_ids[edge_idx], edge_lengths[edge_idx] = piece_ids, length
    return edge_offsets, edge_piece_ids, edge_lengths
