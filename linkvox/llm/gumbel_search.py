"""Sample lattice paths without replacement, using A* search with Gumbel noise.

Adding Gumbel noise to the log probability of every path and taking the top k is equivalent to sampling without
replacement (Kool et al., 2019). The noise is drawn top-down (Maddison et al., 2014): a hypothesis is a path
prefix, and its priority is the highest perturbed score of any completion. This is a Gumbel variable located at
the hypothesis's total log probability, which the lattice gives exactly, and truncated at its parent's priority.

One child of each hypothesis inherits its priority and is expanded next. Each pop from the agenda (priority queue)
therefore rolls out to the end of the text and yields a sample, while the other children are pushed onto the
agenda. Words are independent, so rollouts are vectorised across all words of all texts.
"""

from typing import NamedTuple

import numpy as np

from linkvox.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from linkvox.llm.piece_lattice import END, Lattice

# Upper bound on Gumbel noise generated from a 32-bit uniform value.
MAX_GUMBEL_NOISE = 23.0
NO_INDEX = -1


class PathSample(NamedTuple):
    """One sampled path per entry of `texts`. Text `t` uses `edges[bounds[t]:bounds[t + 1]]`, starting at `positions`."""

    texts: np.ndarray
    bounds: np.ndarray
    positions: np.ndarray
    edges: np.ndarray
    log_probability: np.ndarray


class _Hypotheses(NamedTuple):
    """Path prefixes. Each follows sample `parent` of its `text` up to `position`, then branches along `edge`."""

    text: np.ndarray
    priority: np.ndarray
    log_mass: np.ndarray
    parent: np.ndarray
    position: np.ndarray
    edge: np.ndarray

    def take(self, selection: np.ndarray) -> "_Hypotheses":
        return _Hypotheses(*(column[selection] for column in self))

    def ranks(self) -> np.ndarray:
        """Return each hypothesis's zero-based rank within its text. The hypotheses must already be sorted."""
        return concat_ranges(
            0, np.diff(np.append(find_run_starts(self.text), len(self.text)))
        )

    def best_with(self, others: "_Hypotheses", k: int) -> "_Hypotheses":
        """Merge with `others` and return the top `k` hypotheses per text, by descending priority."""
        merged = _Hypotheses(*map(np.concatenate, zip(self, others)))
        merged = merged.take(np.lexsort([-merged.priority, merged.text]))
        return merged.take(merged.ranks() < k)

    def priority_at(self, rank: int, num_texts: int) -> np.ndarray:
        """Return each text's priority at `rank`, or negative infinity if it has no such hypothesis."""
        priorities = np.full(num_texts, -np.inf)
        at_rank = self.take(self.ranks() == rank)
        priorities[at_rank.text] = at_rank.priority
        return priorities


def sample_paths(
    lattice: Lattice, seeds: np.ndarray, num_samples: int
) -> tuple[list[PathSample], np.ndarray]:
    """Return up to `num_samples` distinct paths per text, and its threshold: the next-best path's perturbed score.

    Every random number is a hash of the text's seed and the place where it is used, so a text's samples
    do not depend on the other texts in the batch.
    """
    num_texts = len(seeds)
    search = _GumbelSearch(lattice, seeds)
    unset = np.full(num_texts, NO_INDEX)
    agenda = _Hypotheses(
        np.arange(num_texts),
        _sample_gumbel(seeds),
        np.zeros(num_texts),
        unset,
        lattice.bounds[:-1],
        unset,
    )
    for remaining in range(num_samples, 0, -1):
        is_best = agenda.ranks() == 0
        if is_best.any():
            agenda = search.expand(
                agenda.take(is_best), agenda.take(~is_best), remaining
            )
    return search.samples, agenda.priority_at(0, num_texts)


def log_inclusion_probability(
    log_probability: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Return the log probability that a path is sampled, i.e. that its perturbed score exceeds `threshold`."""
    margin = log_probability - threshold
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -30, 30))))
    )


class _GumbelSearch:
    def __init__(self, lattice: Lattice, seeds: np.ndarray) -> None:
        self.lattice = lattice
        self.samples: list[PathSample] = []
        self.counters = (
            concat_ranges(mix64(~seeds).view(np.int64), np.diff(lattice.bounds)).view(
                np.uint64
            )
            * GOLDEN_GAMMA
        )
        self.chance = np.exp(lattice.log_chance)
        self.chance[lattice.first[1:] - 1] = np.inf

    def expand(
        self, best: _Hypotheses, agenda: _Hypotheses, capacity: int
    ) -> _Hypotheses:
        """Roll out `best` into samples and add the unexplored branches to the agenda, keeping `capacity` per text."""
        lattice = self.lattice
        has_edge = best.edge != NO_INDEX
        path_edges = np.full(len(lattice.points), NO_INDEX, np.int32)
        for sample_index, parent in enumerate(self.samples):
            children = best.take(best.parent == sample_index)
            start = parent.bounds[children.text]
            prefix_indices = concat_ranges(
                start, np.searchsorted(parent.positions, children.position) - start
            )
            path_edges[parent.positions[prefix_indices]] = parent.edges[prefix_indices]
        branch_edge = best.edge[has_edge]
        resume_position = best.position.copy()
        path_edges[resume_position[has_edge]] = branch_edge
        resume_position[has_edge] += lattice.length[branch_edge]

        first_word, end_word = np.searchsorted(
            lattice.word_starts, [resume_position, lattice.bounds[best.text + 1]]
        )
        words = concat_ranges(first_word, end_word - first_word)
        self._dive(lattice.target[branch_edge], resume_position[has_edge], path_edges)
        self._dive(lattice.roots[words], lattice.word_starts[words], path_edges)

        positions = np.flatnonzero(path_edges != NO_INDEX)
        edges = path_edges[positions]
        offsets = np.searchsorted(positions, lattice.bounds)
        log_probability = np.zeros(len(offsets) - 1)
        non_empty = np.flatnonzero(np.diff(offsets))
        log_probability[non_empty] = np.add.reduceat(
            lattice.log_chance.take(edges), offsets[non_empty]
        )
        sample = PathSample(best.text, offsets, positions, edges, log_probability)
        agenda = self._add_turns(
            sample, best, np.searchsorted(positions, resume_position), agenda, capacity
        )
        self.samples.append(sample)
        return agenda

    def _counters(self, position: np.ndarray) -> np.ndarray:
        return self.counters.take(position) ^ mix64(
            np.array([len(self.samples) + 1], np.uint64)
        )

    def _dive(
        self, node: np.ndarray, position: np.ndarray, path_edges: np.ndarray
    ) -> None:
        """Sample edges from each node to the end of its word, recording them in `path_edges` by position."""
        while len(active := np.flatnonzero(node != END)):
            position = position.take(active)
            edge = self.lattice.first.take(node.take(active))
            residual = _sample_uniform(self._counters(position)) - self.chance.take(
                edge
            )
            pending = np.flatnonzero(residual >= 0)
            residual = residual.take(pending)
            while len(pending):
                edge[pending] = next_edge = edge.take(pending) + 1
                residual -= self.chance.take(next_edge)
                still_pending = np.flatnonzero(residual >= 0)
                pending = pending.take(still_pending)
                residual = residual.take(still_pending)
            path_edges[position] = edge
            node = self.lattice.target.take(edge)
            position = position + self.lattice.length.take(edge)

    def _add_turns(
        self,
        sample: PathSample,
        expanded: _Hypotheses,
        cursor: np.ndarray,
        agenda: _Hypotheses,
        capacity: int,
    ) -> _Hypotheses:
        """Add each rollout's branches from token `cursor` on, until even maximum noise cannot reach the agenda cutoff."""
        lattice = self.lattice
        sample_index = len(self.samples)
        num_texts = len(sample.log_probability)
        window_size = 16
        cutoff = agenda.priority_at(capacity - 1, num_texts)
        while len(cursor) and len(sample.edges):
            stop = sample.bounds[expanded.text + 1]
            tokens = cursor[:, None] + np.arange(window_size)
            edge_log_probs = lattice.log_chance.take(
                sample.edges.take(tokens, mode="clip")
            )
            prefix_log_mass = np.cumsum(
                np.column_stack([expanded.log_mass, edge_log_probs]), axis=1
            )
            can_exceed_cutoff = (
                prefix_log_mass[:, :-1] + MAX_GUMBEL_NOISE > cutoff[expanded.text, None]
            )
            rollout, column = np.nonzero((tokens < stop[:, None]) & can_exceed_cutoff)

            branch_point, position, edge = self._other_edges(
                sample, cursor.take(rollout) + column
            )
            rollout, log_mass = rollout.take(branch_point), prefix_log_mass[
                rollout, column
            ].take(branch_point) + lattice.log_chance.take(edge)
            perturbed = log_mass + _sample_gumbel(
                mix64(self._counters(position)) + lattice.length.take(edge)
            )
            branches = _Hypotheses(
                expanded.text[rollout],
                perturbed,
                log_mass,
                np.full(len(edge), sample_index),
                position,
                edge,
            )
            candidates = np.flatnonzero(perturbed > cutoff[branches.text])
            truncated = -np.logaddexp(
                -expanded.priority[rollout[candidates]], -perturbed[candidates]
            )
            agenda = agenda.best_with(
                branches.take(candidates)._replace(priority=truncated), capacity
            )

            cutoff = agenda.priority_at(capacity - 1, num_texts)
            is_active = (cursor + window_size < stop) & (
                prefix_log_mass[:, -1] + MAX_GUMBEL_NOISE > cutoff[expanded.text]
            )
            expanded = expanded._replace(log_mass=prefix_log_mass[:, -1]).take(
                is_active
            )
            cursor = cursor[is_active] + window_size
            window_size *= 2
        return agenda

    def _other_edges(
        self, sample: PathSample, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (index into `tokens`, position, edge) for each alternative to the edges sampled at `tokens`."""
        sampled_edges = sample.edges.take(tokens)
        node = self.lattice.source.take(sampled_edges)
        first_edge = self.lattice.first.take(node)
        num_alternatives = self.lattice.first.take(node + 1) - first_edge - 1
        branch_point = lengths_to_parent_indices(num_alternatives)
        edge = concat_ranges(first_edge, num_alternatives)
        return (
            branch_point,
            sample.positions.take(tokens).take(branch_point),
            edge + (edge >= sampled_edges.take(branch_point)),
        )


def _sample_uniform(counters: np.ndarray) -> np.ndarray:
    return ((mix64(counters) >> 32).view(np.int64) + 0.5) * 2.0**-32


def _sample_gumbel(counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_sample_uniform(counters)))
