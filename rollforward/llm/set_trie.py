"""A prefix tree of sorted sets for batched Jaccard similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from rollforward.llm.words import find, repeat_group_ids

# Long nonbranching paths are split into edges of this many tokens so that the search can prune them early.
_EDGE_TOKENS = 512
_MATRIX_BYTES = 32 << 20

# (stored set index, matching probe indices, intersection size for each matching probe)
Match = tuple[int, np.ndarray, np.ndarray]


@dataclass
class _Node:
    """A trie node with its incoming edge's ``tokens``, its ``depth`` in tokens, and its subtree's set size range."""

    tokens: np.ndarray
    depth: int
    shortest: int
    longest: int
    stored: int | None = None
    children: list[_Node] = field(default_factory=list)


class SetTrie:
    """A trie of non-empty integer sets in ascending order. Common prefixes share a path, and each set has a leaf."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.alphabet, token_ids = np.unique(np.concatenate(sets), return_inverse=True)
        paths = np.split(token_ids, np.cumsum([len(tokens) for tokens in sets])[:-1])
        order = sorted(
            range(len(paths)), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
        )
        paths = [paths[set_id] for set_id in order]
        sizes = [len(path) for path in paths]
        prefix_lengths = [_common_prefix_length(*pair) for pair in pairwise(paths)]

        roots: list[_Node] = []
        stack = [(roots, 0, len(paths), 0)]
        while stack:
            siblings, lo, hi, parent_depth = stack.pop()
            branch_depth = min(prefix_lengths[lo : hi - 1], default=sizes[lo])
            depth = min(branch_depth, parent_depth + _EDGE_TOKENS)
            node = _Node(
                paths[lo][parent_depth:depth],
                depth,
                min(sizes[lo:hi]),
                max(sizes[lo:hi]),
            )
            siblings.append(node)
            if hi - lo == 1 and depth == branch_depth:
                node.stored = order[lo]
            else:
                splits = [
                    i + 1 for i in range(lo, hi - 1) if prefix_lengths[i] == depth
                ]
                stack += [
                    (node.children, *branch, depth)
                    for branch in pairwise([lo, *splits, hi])
                ]
        self.root = roots[0]

    def matches(self, probes: Sequence[np.ndarray], percent: int) -> Iterator[Match]:
        """Yield all matches between stored sets and probes with a Jaccard similarity of at least ``percent`` / 100."""
        batch_size = max(1, _MATRIX_BYTES // len(self.alphabet))
        for offset in range(0, len(probes), batch_size):
            for set_id, probe_ids, overlaps in self._descend(
                probes[offset : offset + batch_size], percent
            ):
                yield set_id, offset + probe_ids, overlaps

    def _descend(self, probes: Sequence[np.ndarray], percent: int) -> Iterator[Match]:
        """Traverse the trie with a batch of probes, computing each prefix's overlap once for its whole subtree."""
        sizes = np.array([len(tokens) for tokens in probes])
        tokens = np.concatenate(probes)
        probe_ids = repeat_group_ids(sizes)
        probe_ends = np.cumsum(sizes)
        in_alphabet, token_ids = find(self.alphabet, tokens)
        membership = np.zeros((len(self.alphabet), len(probes)), np.uint8)
        membership[token_ids, probe_ids[in_alphabet]] = 1
        stride = len(self.alphabet) + 1
        search_keys = probe_ids * stride + np.searchsorted(self.alphabet, tokens)

        stack = [(self.root, np.arange(len(probes)), np.zeros_like(sizes), sizes)]
        while stack:
            node, active, overlaps, remaining = stack.pop()
            if len(node.tokens):
                overlaps = (
                    overlaps
                    + membership[node.tokens].sum(axis=0, dtype=np.uint16)[active]
                )
                remaining = probe_ends[active] - np.searchsorted(
                    search_keys, active * stride + node.tokens[-1], "right"
                )
            # Both sides are sorted, so only probe tokens greater than the edge's last token can still match.
            max_overlap = overlaps + np.minimum(node.longest - node.depth, remaining)
            min_union = sizes[active] + np.maximum(
                node.depth - overlaps, node.shortest - max_overlap
            )
            can_match = 100 * max_overlap >= percent * min_union
            if can_match.any():
                active, overlaps, remaining = (
                    active[can_match],
                    overlaps[can_match],
                    remaining[can_match],
                )
                if node.stored is not None:
                    yield node.stored, active, overlaps
                stack += [
                    (child, active, overlaps, remaining) for child in node.children
                ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
