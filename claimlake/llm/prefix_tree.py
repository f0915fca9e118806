"""A trie of sorted sets for batched Jaccard similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

_MEMBERSHIP_BYTES = 32 << 20


@dataclass(slots=True)
class _Node:
    """A path-compressed node that tracks the maximum token count and minimum set size in its subtree."""

    edge: np.ndarray
    most_tokens: int
    least_size: int
    children: dict[int, _Node] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)

    def split(self, length: int) -> None:
        """Keep the first `length` tokens and move everything else into a new child node."""
        child = _Node(
            self.edge[length:],
            self.most_tokens,
            self.least_size,
            self.children,
            self.ending,
        )
        self.edge, self.children, self.ending = (
            self.edge[:length],
            {child.edge[0]: child},
            [],
        )


class PrefixTree:
    """A trie in which sets with a common prefix share a path, whose overlap with a probe is computed once.

    Each set is represented by its tokens in ascending order and its size. The size includes tokens
    that were omitted because they occur in no other set.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        tokens = np.sort(np.concatenate(sets))
        self._vocabulary = tokens[np.diff(tokens, prepend=tokens[0] - 1) != 0]
        self._sizes = sizes
        self._roots: dict[int, _Node] = {}
        for set_index, (tokens, size) in enumerate(zip(sets, sizes.tolist())):
            self._insert(set_index, np.searchsorted(self._vocabulary, tokens), size)

    def _insert(self, set_index: int, tokens: np.ndarray, size: int) -> None:
        children, suffix = self._roots, tokens
        while len(suffix):
            node = children.setdefault(suffix[0], _Node(suffix, len(tokens), size))
            matches = node.edge[: len(suffix)] == suffix[: len(node.edge)]
            prefix_length = int(matches.argmin()) or len(matches)
            if prefix_length < len(node.edge):
                node.split(prefix_length)
            node.most_tokens, node.least_size = max(node.most_tokens, len(tokens)), min(
                node.least_size, size
            )
            children = node.children
            suffix = suffix[prefix_length:]
        node.ending.append(set_index)

    def search(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, overlaps) for probes with Jaccard similarity >= `threshold`."""
        batch_size = max(1, _MEMBERSHIP_BYTES // len(self._vocabulary))
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_index, probe_indices, overlaps in self._traverse(
                probes[batch], sizes[batch], threshold
            ):
                yield set_index, probe_indices + start, overlaps

    def _traverse(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Traverse depth-first with all probes, pruning each from subtrees where it cannot match."""
        vocabulary_size = len(self._vocabulary)
        tokens = np.concatenate(probes)
        probe_indices = np.repeat(np.arange(len(probes)), list(map(len, probes)))
        ranks = np.searchsorted(self._vocabulary, tokens)
        in_vocabulary = self._vocabulary.take(ranks, mode="clip") == tokens
        membership = np.zeros((vocabulary_size, len(probes)), np.uint8)
        membership[ranks[in_vocabulary], probe_indices[in_vocabulary]] = 1
        flat_indices = (
            probe_indices[in_vocabulary] * vocabulary_size + ranks[in_vocabulary]
        )
        probe_ends = np.searchsorted(
            flat_indices, np.arange(1, len(probes) + 1) * vocabulary_size
        )

        def meets_threshold(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
            return (
                overlaps * threshold.denominator
                >= (size_sums - overlaps) * threshold.numerator
            )

        stack = [
            (root, 0, np.arange(len(probes)), np.int64(0))
            for root in self._roots.values()
        ]
        while stack:
            node, depth, active, overlaps = stack.pop()
            depth += len(node.edge)
            overlaps = (
                overlaps + membership[node.edge].sum(axis=0, dtype=np.int32)[active]
            )
            remaining = probe_ends[active] - np.searchsorted(
                flat_indices, active * vocabulary_size + node.edge[-1], side="right"
            )
            max_overlaps = overlaps + np.minimum(remaining, node.most_tokens - depth)
            can_match = meets_threshold(max_overlaps, sizes[active] + node.least_size)
            if can_match.any():
                active, overlaps = active[can_match], overlaps[can_match]
                for set_index in node.ending:
                    is_match = meets_threshold(
                        overlaps, sizes[active] + self._sizes[set_index]
                    )
                    yield set_index, active[is_match], overlaps[is_match]
                stack.extend(
                    (child, depth, active, overlaps) for child in node.children.values()
                )
