"""Find strings at edit distance 1 using vectorized finite-state composition.

The strings' minimal acceptor ``A`` is composed with an edit transducer ``E`` and with ``A`` again. ``E`` has
two states: it copies characters, makes one edit, and copies the rest. The accepting paths of the
composition are therefore exactly the pairs at edit distance 1. Edit distance is symmetric, so ``E`` only
inserts a character or substitutes a greater one, and each pair is found in one direction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from issuemill.llm import arrays

_LABEL_BITS = 21


@dataclass(frozen=True)
class Acceptor:
    """A deterministic acyclic automaton with one initial state per partition of its strings.

    Arcs are sorted by state and label. An arc's ``skip`` counts the strings accepted from its source state
    that sort before those using the arc, so a path's skips sum to its string's index within the partition.
    """

    initial: np.ndarray
    first_strings: np.ndarray
    is_final: np.ndarray
    arc_offsets: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    skips: np.ndarray

    @classmethod
    def minimal(
        cls, partitions: np.ndarray, characters: np.ndarray, offsets: np.ndarray
    ) -> Acceptor:
        """Build the minimal acceptor for distinct strings sorted by partition and code points."""
        bounds = arrays.run_offsets(partitions)
        lengths = np.diff(offsets)
        n_roots = len(bounds) - 1
        node_ids = np.repeat(np.arange(n_roots), np.diff(bounds))
        starts = [bounds[:-1]]
        heights = [np.maximum.reduceat(lengths, bounds[:-1])]
        arcs = [node_ids[:0]]
        for depth in range(lengths.max()):
            active = np.flatnonzero(lengths > depth)
            arc_keys = (
                node_ids[active] << _LABEL_BITS | characters[offsets[active] + depth]
            )
            runs = arrays.run_offsets(arc_keys)
            node_ids[active] = sum(map(len, starts)) + np.repeat(
                np.arange(len(runs) - 1), np.diff(runs)
            )
            starts.append(active[runs[:-1]])
            heights.append(np.maximum.reduceat(lengths[active], runs[:-1]) - depth - 1)
            arcs.append(arc_keys[runs[:-1]])

        # The arrays form a trie in which arc i leads to node n_roots + i.
        starts, heights, arcs = map(np.concatenate, (starts, heights, arcs))
        parents, labels = np.divmod(arcs, 1 << _LABEL_BITS)
        arc_offsets = arrays.lengths_to_offsets(
            np.bincount(parents, minlength=len(starts))
        )
        is_final = np.bincount(node_ids, minlength=len(starts)) > 0
        skips = starts[n_roots:] - starts[parents]
        trie = cls(
            np.arange(n_roots),
            bounds[:-1],
            is_final,
            arc_offsets,
            labels,
            np.arange(n_roots, len(starts)),
            skips,
        )
        return trie._merge_equivalent_states(heights)

    def near_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs of same-partition strings at edit distance 1, with the shorter or smaller string first."""
        states, (sources, targets, left_skips, right_skips) = self._compose()
        has_edited, left, right = self._unpack(states)
        is_accepting = (has_edited == 1) & self.is_final[left] & self.is_final[right]

        is_coaccessible = is_accepting.copy()
        while (
            newly_marked := is_coaccessible[targets] & ~is_coaccessible[sources]
        ).any():
            is_coaccessible[sources[newly_marked]] = True
        live = np.flatnonzero(is_coaccessible[targets])
        live = live[np.argsort(sources[live])]
        arc_offsets = arrays.lengths_to_offsets(
            np.bincount(sources[live], minlength=len(states))
        )

        frontier = np.searchsorted(states, self._pack(0, self.initial, self.initial))
        matches = []
        pairs = self.first_strings << 32 | self.first_strings
        while len(frontier):
            matches.append(pairs[is_accepting[frontier]])
            paths, arcs = _get_outgoing_arcs(arc_offsets, frontier)
            frontier = targets[live[arcs]]
            pairs = pairs[paths] + (
                left_skips[live[arcs]] << 32 | right_skips[live[arcs]]
            )
        # Deduplicate: a repeated letter can be inserted before or after the original, giving a pair several paths.
        return np.divmod(np.unique(np.concatenate(matches)), 1 << 32)

    def _merge_equivalent_states(self, heights: np.ndarray) -> Acceptor:
        """Minimize bottom-up (Revuz, 1992) by merging states with the same height, finality and transitions."""
        state_map = np.zeros(len(heights), np.int64)
        representatives = []
        for height in range(heights.max() + 1):
            states = np.flatnonzero(heights == height)
            _, arcs = _get_outgoing_arcs(self.arc_offsets, states)
            transitions = (
                state_map[self.targets[arcs]] << _LABEL_BITS | self.labels[arcs]
            )
            signatures = arrays.pack_bytes(
                transitions,
                arrays.lengths_to_offsets(np.diff(self.arc_offsets)[states]),
            )
            class_keys = (
                2 * signatures.dictionary_encode().indices.to_numpy()
                + self.is_final[states]
            )
            _, first_indices, class_ids = np.unique(
                class_keys, return_index=True, return_inverse=True
            )
            state_map[states] = sum(map(len, representatives)) + class_ids
            representatives.append(states[first_indices])
        states = np.concatenate(representatives)
        _, arcs = _get_outgoing_arcs(self.arc_offsets, states)
        arc_offsets = arrays.lengths_to_offsets(np.diff(self.arc_offsets)[states])
        transitions = self.labels[arcs], state_map[self.targets[arcs]], self.skips[arcs]
        return Acceptor(
            state_map[self.initial],
            self.first_strings,
            self.is_final[states],
            arc_offsets,
            *transitions,
        )

    def _compose(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the composition's sorted reachable states and its arcs as (source, target, left skip, right skip)."""
        sources = np.repeat(np.arange(len(self.is_final)), np.diff(self.arc_offsets))
        arc_keys = sources << _LABEL_BITS | self.labels
        states = frontier = np.unique(self._pack(0, self.initial, self.initial))
        arc_batches = []
        while len(frontier):
            unedited = frontier[self._unpack(frontier)[0] == 0]
            arc_batches.append(
                np.hstack([self._copies(frontier, arc_keys), *self._edits(unedited)])
            )
            frontier = np.setdiff1d(arc_batches[-1][1], states)
            states = np.sort(np.concatenate([states, frontier]))
        arcs = np.hstack(arc_batches)
        arcs[:2] = np.searchsorted(states, arcs[:2])
        return states, arcs

    def _copies(self, states: np.ndarray, arc_keys: np.ndarray) -> np.ndarray:
        """Return the arcs on which both sides read the same character."""
        has_edited, left, right = self._unpack(states)
        rows, left_arcs = _get_outgoing_arcs(self.arc_offsets, left)
        lookup_keys = right[rows] << _LABEL_BITS | self.labels[left_arcs]
        right_arcs = np.searchsorted(arc_keys, lookup_keys)
        exists = arc_keys.take(right_arcs, mode="clip") == lookup_keys
        rows = rows[exists]
        left_arcs = left_arcs[exists]
        right_arcs = right_arcs[exists]
        next_states = self._pack(
            has_edited[rows], self.targets[left_arcs], self.targets[right_arcs]
        )
        return np.array(
            [states[rows], next_states, self.skips[left_arcs], self.skips[right_arcs]]
        )

    def _edits(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the insertion arcs and substitution arcs. Before the edit, both sides are in the same state."""
        _, shared_states, _ = self._unpack(states)
        rows, arcs = _get_outgoing_arcs(self.arc_offsets, shared_states)
        next_states = self._pack(1, shared_states[rows], self.targets[arcs])
        insertions = np.array(
            [states[rows], next_states, np.zeros_like(arcs), self.skips[arcs]]
        )
        counts = self.arc_offsets[shared_states[rows] + 1] - arcs - 1
        rows, arcs, greater_arcs = (
            np.repeat(rows, counts),
            np.repeat(arcs, counts),
            arrays.concat_ranges(arcs + 1, counts),
        )
        next_states = self._pack(1, self.targets[arcs], self.targets[greater_arcs])
        return insertions, np.array(
            [states[rows], next_states, self.skips[arcs], self.skips[greater_arcs]]
        )

    def _pack(
        self, has_edited: np.ndarray | int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return (left * len(self.is_final) + right) * 2 + has_edited

    def _unpack(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return states & 1, *np.divmod(states >> 1, len(self.is_final))


def _get_outgoing_arcs(
    arc_offsets: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of (index into ``states``, arc index) for all outgoing arcs."""
    counts = arc_offsets[states + 1] - arc_offsets[states]
    return np.repeat(np.arange(len(states)), counts), arrays.concat_ranges(
        arc_offsets[states], counts
    )
