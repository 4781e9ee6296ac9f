"""Subword segmentation lattice, with transition probabilities, for a batch of pre-tokens.

A node is a byte position in a distinct pre-token, and an edge is a piece that starts there. A text's lattice
is the concatenation of its pre-token lattices, so duplicate pre-tokens are processed only once.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa

from linkloom.llm.arrays import lengths_to_offsets, concat_ranges, mix64, unpack_bytes
from linkloom.llm.pieces import PieceModel

END = -1

# Below this many pre-tokens, a vectorised step is slower than a plain loop.
_SMALL_BATCH_SIZE = 16


class PieceTrie:
    """A double-array byte trie of a model's pieces, with their log-probabilities scaled by ``alpha``.

    BPE models provide ranks instead of probabilities, so these are derived from the ranks using Zipf's law.
    """

    def __init__(self, model: PieceModel, alpha: float) -> None:
        pieces = model.spellings.to_pylist()
        ordinary_ids = model.ordinary_ids.tolist()
        self.byte_ids = model.byte_ids
        self.lengths = np.array([len(piece) for piece in pieces], np.int32)
        self.is_character = np.zeros(len(pieces), bool)
        self.is_character[ordinary_ids] = [
            len(pieces[piece_id].decode()) == 1 for piece_id in ordinary_ids
        ]
        scores = np.array(model.processor.get_score(ordinary_ids))
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(ordinary_ids) + 1)
            scores = np.log(zipf / zipf.sum())
        self.scores = np.full(len(pieces), alpha * scores.min())
        self.scores[ordinary_ids] = alpha * scores

        transitions = defaultdict(set)
        for piece_id in ordinary_ids:
            for length, byte in enumerate(pieces[piece_id]):
                transitions[pieces[piece_id][:length]].add(byte)
        # A state's child is at base[state] + byte, and is valid only if parent[child] == state.
        size = 2 * 256 + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in transitions.values()
        )
        self._base = np.zeros(size, np.int32)
        self._parent, self.piece = np.full((2, size), -1, np.int32)
        states, next_free = {b"": 0}, 256
        for prefix, next_bytes in transitions.items():
            base = self._base[states[prefix]] = next_free - min(next_bytes)
            next_free = base + max(next_bytes) + 1
            for byte in next_bytes:
                states[prefix + bytes([byte])] = base + byte
                self._parent[base + byte] = states[prefix]
        self.piece[[states[pieces[piece_id]] for piece_id in ordinary_ids]] = (
            ordinary_ids
        )

    def step(
        self, states: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of states with a transition on their byte, and their next states. The root is 0."""
        children = self._base.take(states) + next_bytes
        active = np.flatnonzero(self._parent.take(children) == states)
        return active, children.take(active)


class Lattice:
    """A lattice in which node ``n`` has the outgoing edges ``first[n]`` to ``first[n + 1]``, longest first.

    Edge ``e`` emits ``piece[e]``, of ``length[e]`` bytes, and leads to ``target[e]``, which is ``END``
    after a pre-token's last byte. ``log_chance[e]`` is its log-probability given its source node, so the
    sum along a path is that path's log-probability. Pre-token ``s`` starts at node ``entry[s]``.
    """

    def __init__(self, pre_tokens: pa.Array, trie: PieceTrie) -> None:
        data, offsets = unpack_bytes(pre_tokens)
        # Sort nodes topologically by remaining bytes, so that every edge leads to an earlier level.
        remaining = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(len(data))
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        level_offsets = lengths_to_offsets(np.bincount(remaining))
        node_at = np.empty(len(data) + 1, np.int32)
        node_at[positions] = np.arange(len(data))
        self.entry = node_at[offsets[:-1]]
        self._place = positions
        self._bounds = offsets
        self._node_at = node_at.copy()
        node_at[offsets] = END

        matches = _match_pieces(data, positions, level_offsets, trie)
        degrees = np.bincount(np.concatenate([nodes for nodes, _ in matches]))
        self.first = lengths_to_offsets(degrees)
        self.piece, next_slot = np.empty(self.first[-1], np.int32), self.first[1:] - 1
        for nodes, piece_ids in matches:
            slots = next_slot.take(nodes)
            self.piece[slots], next_slot[nodes] = piece_ids, slots - 1
        self.length = trie.lengths.take(self.piece)
        self.target = node_at.take(np.repeat(positions, degrees) + self.length)

        self.log_chance = trie.scores.take(self.piece)
        backward_scores = np.zeros(len(data) + 1)
        batch_offsets = level_offsets[
            : np.count_nonzero(np.diff(level_offsets) >= _SMALL_BATCH_SIZE) + 1
        ]
        for start, stop in zip(batch_offsets, batch_offsets[1:]):
            edges = slice(self.first[start], self.first[stop])
            weights = self.log_chance[edges] + backward_scores.take(self.target[edges])
            backward_scores[start:stop] = np.logaddexp.reduceat(
                weights, self.first[start:stop] - edges.start
            )
            self.log_chance[edges] = weights - np.repeat(
                backward_scores[start:stop], degrees[start:stop]
            )
        self._normalise_from(batch_offsets[-1], backward_scores)
        self._chance = np.exp(self.log_chance)
        self._chance[self.first[1:] - 1] = np.inf

    def alternatives(self, edge: int) -> list[tuple[int, float]]:
        """Return the other edges that share a source node with ``edge``, with their log-probabilities."""
        next_node = self.first.searchsorted(edge, "right")
        start, stop = self.first[next_node - 1 : next_node + 1].tolist()
        return [
            other
            for other in enumerate(self.log_chance[start:stop].tolist(), start)
            if other[0] != edge
        ]

    def walk(
        self, nodes: np.ndarray, positions: np.ndarray, seeds: np.ndarray, n_bytes: int
    ) -> np.ndarray:
        """Sample a path from each node to ``END``. Return the edge starting at each byte of the batch, or -1.

        Path ``n`` starts at byte ``positions[n]`` of ``n_bytes``. Each random value is a hash of ``seeds[n]``
        plus the current position, so a path does not depend on the other paths.
        """
        sampled_edges = np.full(n_bytes, -1, np.int32)
        while len(nodes) >= _SMALL_BATCH_SIZE:
            sampled_edges[positions] = edges = self._draw(nodes, positions, seeds)
            nodes = self.target.take(edges)
            active = np.flatnonzero(nodes != END)
            positions = positions.take(active) + self.length.take(edges.take(active))
            nodes = nodes.take(active)
            seeds = seeds.take(active)
        # The last few paths may be very long, so sample at all remaining bytes at once, then follow the edges.
        starts = self._place.take(nodes)
        remaining = (
            self._bounds.take(self._bounds.searchsorted(starts, "right")) - starts
        )
        positions = concat_ranges(positions, remaining)
        edges = self._draw(
            self._node_at.take(concat_ranges(starts, remaining)),
            positions,
            np.repeat(seeds, remaining),
        )
        edge_lengths = memoryview(self.length.take(edges))
        is_visited = np.zeros(len(edges), bool)
        cursor = 0
        while cursor < len(edge_lengths):
            is_visited[cursor] = True
            cursor += edge_lengths[cursor]
        sampled_edges[positions[is_visited]] = edges[is_visited]
        return sampled_edges

    def _draw(
        self, nodes: np.ndarray, positions: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        edges = self.first.take(nodes)
        residuals = (
            mix64(seeds + positions.view(np.uint64)) >> 11
        ) * 2.0**-53 - self._chance.take(edges)
        pending = np.flatnonzero(residuals >= 0)
        residuals = residuals.take(pending)
        while len(pending):
            edges[pending] += 1
            residuals -= self._chance.take(edges.take(pending))
            still_pending = np.flatnonzero(residuals >= 0)
            pending = pending.take(still_pending)
            residuals = residuals.take(still_pending)
        return edges

    def _normalise_from(self, start: int, backward_scores: np.ndarray) -> None:
        """Convert scores to log-probabilities node by node, given ``backward_scores`` for nodes before ``start``."""
        edge_offsets, targets, scores, totals = map(
            memoryview, (self.first, self.target, self.log_chance, backward_scores)
        )
        for node in range(start, len(edge_offsets) - 1):
            edges = range(edge_offsets[node], edge_offsets[node + 1])
            totals[node] = reduce(
                _log_add_exp, [scores[edge] + totals[targets[edge]] for edge in edges]
            )
        remaining_edges = slice(edge_offsets[start], None)
        self.log_chance[remaining_edges] += backward_scores.take(
            self.target[remaining_edges]
        )
        self.log_chance[remaining_edges] -= np.repeat(
            backward_scores[start:-1], np.diff(self.first[start:])
        )


def _log_add_exp(first: float, second: float) -> float:
    return max(first, second) + math.log1p(math.exp(-abs(first - second)))


def _match_pieces(
    data: np.ndarray, positions: np.ndarray, level_offsets: np.ndarray, trie: PieceTrie
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return prefix matches as ``(nodes, piece_ids)`` pairs, shortest first. Nodes are unique within a pair."""
    nodes = np.arange(len(data))
    states = np.zeros(len(data), np.int32)
    matches = []
    has_char_piece = np.zeros(len(data), bool)
    for depth in range(min(len(level_offsets) - 1, trie.lengths.max())):
        n_finished = np.searchsorted(nodes, level_offsets[depth])
        active, states = trie.step(
            states[n_finished:], data[depth:].take(positions.take(nodes[n_finished:]))
        )
        nodes = nodes[n_finished:].take(active)
        piece_ids = trie.piece.take(states)
        matched = np.flatnonzero(piece_ids >= 0)
        matches.append((nodes.take(matched), piece_ids.take(matched)))
    for nodes, piece_ids in matches:
        has_char_piece[nodes[trie.is_character.take(piece_ids)]] = True
    # Use byte fallback for characters that have no single-character piece.
    fallback_nodes = np.flatnonzero(~has_char_piece)
    return [(fallback_nodes, trie.byte_ids[data[positions[fallback_nodes]]]), *matches]
