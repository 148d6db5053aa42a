"""Exact Jaccard similarity join over one bounded tile of sets, using prefix tree traversal."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from billwright.llm.batches import lengths_to_offsets

_MAX_PROBE_CELLS = 2**24
_FIRST_STEP = 48


def prefix_length(size: int, percent: int) -> int:
    """Return the prefix filter length: sets at least ``percent`` similar must share an element in their prefixes."""
    return size - -(-size * percent // 100) + 1


class Sets(NamedTuple):
    """Sets encoded as ascending ``paths`` of small integer IDs. ``sizes`` also count elements unique to one set."""

    paths: Sequence[np.ndarray]
    sizes: np.ndarray

    def take(self, indices: Sequence[int]) -> "Sets":
        return Sets([self.paths[index] for index in indices], self.sizes[indices])


def renumber(sets: Sequence[np.ndarray]) -> tuple[Sets, np.ndarray]:
    """Encode elements found in multiple sets as dense, order-preserving IDs. Return the sets and those elements."""
    sizes = np.array([len(elements) for elements in sets])
    elements, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    dense_ids = (np.cumsum(counts > 1) - 1)[codes]
    is_shared = (counts > 1)[codes]
    paths = [
        dense_ids[start:end][is_shared[start:end]]
        for start, end in pairwise(lengths_to_offsets(sizes).tolist())
    ]
    return Sets(paths, sizes), elements[counts > 1]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


class PrefixTree:
    """A trie in which sets with a common prefix share a branch. A node is a range of the sorted paths and a depth."""

    def __init__(self, sets: Sets, n_elements: int):
        self.places = sorted(
            range(len(sets.paths)),
            key=lambda index: sets.paths[index].astype(">u4").tobytes(),
        )
        self.paths, self.sizes = sets.take(self.places)
        self.lengths = np.array([len(path) for path in self.paths])
        self.forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self.paths)], int
        )
        self.n_elements = n_elements

    def search(
        self, probes: Sets, percent: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, first shared elements) for matches at least ``percent`` similar."""
        batch_size = max(1, _MAX_PROBE_CELLS // max(self.n_elements, 1))
        for start in range(0, len(probes.paths), batch_size):
            batch = Sets(
                probes.paths[start : start + batch_size],
                probes.sizes[start : start + batch_size],
            )
            yield from (
                (set_index, start + matches, first_shared)
                for set_index, matches, first_shared in self._walk(batch, percent)
            )

    def _walk(
        self, probes: Sets, percent: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Traverse the tree depth-first for a batch of probes.

        Overlap with a branch is computed once for all sets below it. A probe is pruned from a subtree when
        its overlap upper bound is too low even for the subtree's smallest set. The bound is the current overlap
        plus the shorter of two remaining suffixes: the probe's and that of the subtree's longest path.
        Long branches are traversed in steps to allow early pruning.
        """
        lengths = [len(path) for path in probes.paths]
        elements = np.concatenate(probes.paths)
        probe_ids = np.repeat(np.arange(len(lengths)), lengths)
        membership = np.zeros((self.n_elements, len(lengths)), np.uint8)
        membership[elements, probe_ids] = 1
        element_keys = probe_ids * self.n_elements + elements
        end_offsets = np.cumsum(lengths)

        stack = [
            (
                0,
                len(self.paths),
                0,
                np.arange(len(lengths)),
                np.zeros(len(lengths), int),
            )
        ]
        while stack:
            low, high, depth, candidates, overlap = stack.pop()
            path = self.paths[low]
            branch_depth = (
                len(path) if high - low == 1 else int(self.forks[low : high - 1].min())
            )
            next_depth = min(branch_depth, 4 * depth + _FIRST_STEP)
            overlap = (
                overlap
                + membership[path[depth:next_depth]].sum(0, np.int32)[candidates]
            )
            suffix_offsets = element_keys.searchsorted(
                candidates * self.n_elements
                + (path[next_depth - 1] + 1 if next_depth else 0)
            )
            max_overlap = overlap + np.minimum(
                end_offsets[candidates] - suffix_offsets,
                self.lengths[low:high].max() - next_depth,
            )
            can_match = (100 + percent) * max_overlap >= percent * (
                probes.sizes[candidates] + self.sizes[low:high].min()
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
            if not len(candidates):
                continue
            if next_depth < branch_depth:
                stack.append((low, high, next_depth, candidates, overlap))
            elif high - low > 1:
                split_points = (
                    low + 1 + np.flatnonzero(self.forks[low : high - 1] == branch_depth)
                )
                stack += [
                    (*branch, branch_depth, candidates, overlap)
                    for branch in pairwise([low, *split_points.tolist(), high])
                ]
            else:
                prefix = path[: prefix_length(self.sizes[low], percent)]
                yield self.places[low], candidates, prefix[
                    membership[prefix][:, candidates].argmax(0)
                ]
