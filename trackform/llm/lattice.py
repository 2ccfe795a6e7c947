"""Subword segmentation lattice over a chunk of texts.

A piece cannot span a byte pair that occurs in no vocabulary piece, so each text's lattice splits at
those pairs into independent units, mostly words. Units are deduplicated within a chunk. Each node
is a byte offset in a unit, and nodes are numbered in order of that offset (their depth), so a
single vectorised operation advances all units by one byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np

from trackform.llm.arrays import (
    Packed,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    splitmix64,
)
from trackform.llm.vocabulary import BOUNDARY_SYMBOL, N_SYMBOLS, Vocabulary

LATTICE_CHUNK_BYTES = 1 << 21


def _find_pieces(
    symbols: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield ``(ends, length, piece_ids)`` for all matches in ``symbols``, then byte fallbacks."""
    positions = np.arange(len(symbols))
    states = np.zeros(len(symbols), np.int64)
    is_covered = symbols == BOUNDARY_SYMBOL
    for length in count(1):
        states = (
            vocabulary.steps.get_indexer(states * N_SYMBOLS + symbols[positions]) + 1
        )
        active = np.flatnonzero(states)
        if not len(active):
            break
        positions = positions[active] + 1
        states = states[active]
        piece_ids = vocabulary.piece_at_state[states]
        matched = np.flatnonzero(piece_ids >= 0)
        ends = positions[matched]
        piece_ids = piece_ids[matched]
        character_ends = ends[vocabulary.is_character[piece_ids]]
        is_covered[character_ends[:, None] - np.arange(1, length + 1)] = True
        yield ends, length, piece_ids
    uncovered = np.flatnonzero(~is_covered)
    yield uncovered + 1, 1, vocabulary.byte_ids[symbols[uncovered]]


class _LatticeSection:
    """Lattice over the units delimited by ``boundaries``; ``texts`` is each unit's text index."""

    def __init__(
        self,
        data: np.ndarray,
        boundaries: np.ndarray,
        texts: np.ndarray,
        vocabulary: Vocabulary,
    ):
        encoded = Packed(data, boundaries).to_arrow().dictionary_encode()
        # For each occurrence of a unit: its dictionary index, start offset and text index.
        self._units = encoded.indices.to_numpy()
        self._starts = boundaries[:-1]
        self.texts = texts
        self._connect(Packed.of(encoded.dictionary), vocabulary)

    def _connect(self, units: Packed, vocabulary: Vocabulary) -> None:
        """Assign node ids and build each node's list of incoming edges, longest piece first."""
        symbols = np.insert(
            units.data.astype(np.uint16), units.offsets[1:], BOUNDARY_SYMBOL
        )
        sizes = np.diff(units.offsets) + 1
        depths = concat_ranges(0 * sizes, sizes).astype(
            np.min_scalar_type(sizes.max(initial=0))
        )
        order = np.argsort(depths, kind="stable")
        node_ids = np.empty_like(order)
        node_ids[order] = np.arange(len(order))
        self._depths, self._last_nodes = depths[order], node_ids[np.cumsum(sizes) - 1]
        self._levels = list(pairwise(np.cumsum(np.bincount(depths)).tolist()))

        edge_groups = [
            (node_ids[ends], node_ids[ends - length], piece_ids)
            for ends, length, piece_ids in _find_pieces(symbols, vocabulary)
        ]
        self._degrees = np.zeros(len(order), np.int64)
        for targets, _, _ in edge_groups:
            self._degrees[targets] += 1
        self._first_edges = lengths_to_offsets(self._degrees)
        self._sources = np.empty(self._first_edges[-1], np.int64)
        self._pieces = np.empty(self._first_edges[-1], np.int32)
        next_edge = self._first_edges.copy()
        for targets, sources, piece_ids in reversed(edge_groups):
            edges = next_edge[targets]
            self._sources[edges], self._pieces[edges], next_edge[targets] = (
                sources,
                piece_ids,
                edges + 1,
            )

    def _forward(self, log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log of the total weight of the paths ending at each node and at each edge."""
        node_scores = np.zeros(len(self._degrees))
        edge_scores = log_weights[self._pieces]
        for low, high in self._levels:
            edges = slice(self._first_edges[low], self._first_edges[high])
            edge_scores[edges] += node_scores[self._sources[edges]]
            # Skip nodes with no incoming edges: no piece ends inside an in-vocabulary character.
            reachable = low + np.flatnonzero(self._degrees[low:high])
            edge_offsets = self._first_edges[reachable] - edges.start
            node_scores[reachable] = np.logaddexp.reduceat(
                edge_scores[edges], edge_offsets
            )
        return node_scores, edge_scores

    def _chances(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each edge's probability, conditional on the path reaching its target node."""
        node_scores, edge_scores = self._forward(log_weights)
        edge_scores -= np.repeat(node_scores, self._degrees)
        return np.exp(edge_scores, out=edge_scores)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        return self._forward(log_probs)[0][self._last_nodes][self._units]

    def expected_counts(
        self, log_probs: np.ndarray, text_weights: np.ndarray
    ) -> np.ndarray:
        edge_counts = self._chances(log_probs)
        node_counts = np.zeros(len(self._degrees))
        node_counts[self._last_nodes] = np.bincount(
            self._units, text_weights[self.texts]
        )
        for low, high in reversed(self._levels):
            edges = slice(self._first_edges[low], self._first_edges[high])
            edge_counts[edges] *= np.repeat(
                node_counts[low:high], self._degrees[low:high]
            )
            node_counts[self._sources[edges]] += edge_counts[edges]
        return np.bincount(self._pieces, edge_counts, len(log_probs))

    def sample(
        self, log_weights: np.ndarray, seeds: np.ndarray, out: np.ndarray
    ) -> None:
        """Backward-sample each unit, writing each piece id to ``out`` at the piece's start byte."""
        edge_probs = self._chances(log_weights)
        # Each node's last edge absorbs any floating-point rounding error.
        edge_probs[self._first_edges[1:][self._degrees > 0] - 1] = np.inf
        nodes = self._last_nodes[self._units]
        starts = self._starts
        counters = (seeds[self.texts] + starts).view(np.uint64)
        while len(nodes):
            edges = self._first_edges[nodes]
            draws = (
                splitmix64(counters + self._depths[nodes]) >> 11
            ) * 2.0**-53 - edge_probs[edges]
            pending = np.flatnonzero(draws >= 0)
            while len(pending):
                edges[pending] += 1
                draws[pending] -= edge_probs[edges[pending]]
                pending = pending[draws[pending] >= 0]
            nodes = self._sources[edges]
            depths = self._depths[nodes]
            out[starts + depths] = self._pieces[edges]
            active = np.flatnonzero(depths)
            nodes = nodes[active]
            starts = starts[active]
            counters = counters[active]


@dataclass(frozen=True)
class Lattice:
    """All possible segmentations of the texts in a chunk.

    The lattice is built ``section_bytes`` at a time to bound memory use. The section size does not
    affect results.
    """

    texts: Packed
    vocabulary: Vocabulary
    section_bytes: int = LATTICE_CHUNK_BYTES

    def _sections(self) -> Iterator[_LatticeSection]:
        data = self.texts.data
        offsets = self.texts.offsets
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.vocabulary.inner_pairs[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        text_indices = offsets_to_parent_indices(np.searchsorted(boundaries, offsets))
        splits = np.searchsorted(
            boundaries, [*range(0, len(data), self.section_bytes), len(data)]
        )
        for start, stop in pairwise(np.unique(splits)):
            yield _LatticeSection(
                data,
                boundaries[start : stop + 1],
                text_indices[start:stop],
                self.vocabulary,
            )

    def log_likelihoods(self, *models: np.ndarray) -> np.ndarray:
        """Return the natural-log likelihood per model and text, marginalised over segmentations."""
        totals = np.zeros((len(models), len(self.texts.offsets) - 1))
        for section in self._sections():
            for total, log_probs in zip(totals, models):
                total += np.bincount(
                    section.texts, section.log_likelihoods(log_probs), len(total)
                )
        return totals

    def expected_counts(
        self, log_probs: np.ndarray, text_weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations of the weighted texts."""
        counts = (
            section.expected_counts(log_probs, text_weights)
            for section in self._sections()
        )
        return sum(counts, np.zeros(len(log_probs)))

    def sample(
        self, log_weights: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one segmentation per text, with probability proportional to its weight.

        Returns the per-text offsets and the flat array of piece ids. Each random draw depends only
        on the text's seed and the position within the text, never on other texts in the chunk.
        """
        piece_ids = np.full(len(self.texts.data), -1, np.int32)
        for section in self._sections():
            section.sample(log_weights, seeds - self.texts.offsets[:-1], piece_ids)
        piece_starts = np.flatnonzero(piece_ids >= 0)
        return (
            np.searchsorted(piece_starts, self.texts.offsets),
            piece_ids[piece_starts],
        )
