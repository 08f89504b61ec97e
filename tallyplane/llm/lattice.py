"""Subword segmentation lattices and the forward algorithm for summing over their paths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tallyplane.llm.batches import (
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_run_ids,
    lengths_to_positions,
    run_lengths,
    slice_by_weight,
)

_BYTES_PER_LATTICE = 1 << 16
# Words longer or less probable than these limits are computed in log space to avoid underflow.
_MAX_LINEAR_SPACE_BYTES = 128
_MIN_LINEAR_SPACE_PROBABILITY = 1e-280


class PieceTrie:
    """Trie of vocabulary pieces. All 256 single bytes are required so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        if any(bytes([byte]) not in piece_ids for byte in range(256)):
            raise ValueError("The vocabulary needs a piece for each of the 256 bytes")
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        # Breadth-first order makes the single bytes the first 256 nodes and keeps edge keys sorted.
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate([b"", *sorted_prefixes], start=-1)
        }
        self.size = len(pieces)
        self._pieces = np.array(
            [piece_ids.get(prefix, -1) for prefix in sorted_prefixes], np.int32
        )
        # One bit per edge key. An edge's rank (the set bits before it) gives its child node.
        edge_keys = np.array(
            [
                node_ids[prefix[:-1]] * 256 + prefix[-1]
                for prefix in sorted_prefixes[256:]
            ],
            int,
        )
        self._edge_bits = np.zeros(4 * len(sorted_prefixes), np.uint64)
        np.bitwise_or.at(
            self._edge_bits, edge_keys >> 6, 1 << (edge_keys & 63).astype(np.uint64)
        )
        self._first_nodes = (
            256 + lengths_to_offsets(np.bitwise_count(self._edge_bits))
        ).astype(np.int32)

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Yield bounded-size lattices, each with the slice of ``words`` that it covers."""
        for row_slice in slice_by_weight(byte_lengths(words), _BYTES_PER_LATTICE):
            yield row_slice, Lattice(self, *flatten_bytes(words[row_slice]))

    def matches(
        self, data: np.ndarray, successors: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield the start, end and id of every piece found in a word, grouped by piece length.

        Byte ``data[i]`` advances from position ``i`` to ``successors[i]``, which is 0 at the end of
        a word.
        """
        starts = np.flatnonzero(successors > 0)
        ends = successors[starts]
        nodes = data[starts].astype(np.int64)
        block_offsets = data >> 6
        byte_masks = (successors > 0).astype(np.uint64) << (data & 63)
        while len(starts):
            piece_ids = self._pieces[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            yield [starts[matched], ends[matched], piece_ids[matched]]
            block_indices = nodes * 4 + block_offsets[ends]
            masks = byte_masks[ends]
            edge_bits = self._edge_bits[block_indices]
            active = np.flatnonzero((edge_bits & masks) != 0)
            ranks = np.bitwise_count((edge_bits & (masks - 1))[active])
            nodes = self._first_nodes[block_indices[active]].astype(np.int64) + ranks
            starts = starts[active]
            ends = successors[ends[active]]


class Lattice:
    """Lattice with a node per byte boundary of each non-empty word and an arc per matching piece.

    Nodes are ordered by depth (byte offset in the word), then by descending word length. Arcs with
    the same length and start depth are therefore contiguous and processed in one vectorized step.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray):
        self._lengths = np.diff(offsets)
        longest_first = np.argsort(-self._lengths)
        nodes_per_depth = np.cumsum(np.bincount(self._lengths)[::-1])[::-1]
        depths = lengths_to_run_ids(nodes_per_depth)
        self._words = longest_first[lengths_to_positions(nodes_per_depth)]
        self._firsts = np.argsort(longest_first)
        self._lasts = lengths_to_offsets(nodes_per_depth)[self._lengths] + self._firsts
        successors = np.arange(len(depths)) + nodes_per_depth[depths]
        successors[self._lasts] = 0

        arcs = list(
            trie.matches(
                data.take(offsets[self._words] + depths, mode="clip"), successors
            )
        )
        self._tails, self._heads, self._pieces = (
            np.concatenate(c, dtype=int) for c in zip(*arcs)
        )
        step_offsets = lengths_to_offsets(
            np.concatenate([run_lengths(depths[tails]) for tails, _, _ in arcs])
        )
        step_depths = depths[self._tails[step_offsets[:-1]]]
        order = np.argsort(step_depths, kind="stable")
        self._steps = np.column_stack([step_offsets[:-1], step_offsets[1:]])[order]
        self._shallow_steps = self._steps[step_depths[order] < _MAX_LINEAR_SPACE_BYTES]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over its segmentations.

        ``log_probs`` has one row per piece. If it has one column per model, so does the result.
        """
        return self._sweep(log_probs).take(self._lasts, axis=0)

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under a single model, weighted by ``word_counts``."""
        forward = self._sweep(log_probs)
        backward = self._sweep(log_probs, direction=-1)
        forward -= forward[self._lasts][self._words]
        posteriors = np.exp(
            forward[self._tails] + log_probs[self._pieces] + backward[self._heads]
        )
        arc_counts = posteriors * word_counts[self._words][self._tails]
        return np.bincount(self._pieces, arc_counts, len(log_probs))

    def _sweep(self, log_probs: np.ndarray, direction: int = 1) -> np.ndarray:
        """Compute each node's forward log probability, or backward if ``direction`` is -1.

        Summing probabilities is several times faster in linear space, so log space is used only for
        words at risk of underflow.
        """
        initial_nodes, final_nodes = (self._firsts, self._lasts)[::direction]
        sources, targets = (self._tails, self._heads)[::direction]
        used_pieces = np.flatnonzero(np.bincount(self._pieces) > 0)
        probs = np.empty(log_probs.shape)
        probs[used_pieces] = np.exp(log_probs[used_pieces])
        sums = np.zeros((len(self._words), *log_probs.shape[1:]))
        sums[initial_nodes] = 1
        for start, stop in self._shallow_steps[::direction].tolist():
            weights = probs.take(self._pieces[start:stop], axis=0)
            _accumulate_path_sums(
                sums, sources[start:stop], targets[start:stop], weights
            )

        needs_log_space = self._lengths > _MAX_LINEAR_SPACE_BYTES
        needs_log_space[
            np.nonzero(sums.take(final_nodes, axis=0) < _MIN_LINEAR_SPACE_PROBABILITY)[
                0
            ]
        ] = True
        with np.errstate(divide="ignore"):
            np.log(sums, out=sums)
        if needs_log_space.any():
            recompute_mask = needs_log_space[self._words]
            sums[recompute_mask], sums[initial_nodes] = -np.inf, 0
            arcs = np.flatnonzero(recompute_mask[sources])
            steps = np.searchsorted(arcs, self._steps[::direction])
            for start, stop in steps[steps[:, 0] < steps[:, 1]]:
                step_arcs = arcs[start:stop]
                path_log_probs = (
                    sums[sources[step_arcs]] + log_probs[self._pieces[step_arcs]]
                )
                step_targets = targets[step_arcs]
                sums[step_targets] = np.logaddexp(sums[step_targets], path_log_probs)
        return sums


def _accumulate_path_sums(
    sums: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> None:
    """Add the weighted sums at ``sources`` to the sums at ``targets``, in place.

    Both index arrays must be ascending and differ by a constant offset.
    """
    if sources[-1] - sources[0] < len(sources):
        sums[targets[0] : targets[-1] + 1] += (
            weights * sums[sources[0] : sources[-1] + 1]
        )
    else:
        sums[targets] = weights * sums.take(sources, axis=0) + sums.take(
            targets, axis=0
        )
