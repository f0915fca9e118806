"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

Two texts are equal exactly when their root hashes match. If the roots differ, traversing the mismatched
branches locates the edited sentences. This requires only the two trees, not the original texts.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from hashlib import sha256
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import whole_text
from claimlake.llm.workers import vectorize_row_function, with_arrow_columns

_TREE_SCHEMA = "array<struct<digests binary, ends array<int>>>"
_SPANS_SCHEMA = "array<struct<start int, end int>>"
_DIFF_SCHEMA = f"likeness double, removed {_SPANS_SCHEMA}, added {_SPANS_SCHEMA}"

_SENTENCE = re.compile(r"(?=.)[^.!?。\n]*+[.!?。]*+[ \t\r]*+(?:\n\s*+)?", re.DOTALL)
_DIGEST_BYTES = 8
_MEAN_SECTION_PARAGRAPHS = 8

Span = tuple[int, int]


class TreeLevel(NamedTuple):
    """Truncated digests and end offsets of the nodes at one tree depth, in text order."""

    digests: bytes
    ends: Sequence[int]

    def nodes_within(self, spans: Sequence[Span]) -> list[tuple[bytes, Span]]:
        """Return the digest and span of each node contained in one of `spans`."""
        digests, ends = self
        return [
            (
                digests[i * _DIGEST_BYTES : (i + 1) * _DIGEST_BYTES],
                (ends[i - 1] if i else 0, ends[i]),
            )
            for start, end in spans
            for i in range(bisect_right(ends, start), bisect_right(ends, end))
        ]


def _build_parent_nodes(
    prefix: bytes, digests: list[bytes], ends: list[int], boundary_flags: Sequence[bool]
) -> tuple[list[bytes], list[int]]:
    """Hash consecutive nodes into parent nodes, ending each group at a flagged boundary or the last node."""
    splits = [
        i
        for i, is_boundary in enumerate(boundary_flags, 1)
        if is_boundary or i == len(boundary_flags)
    ]
    parent_digests = [
        sha256(prefix + b"".join(digests[start:stop])).digest()
        for start, stop in pairwise([0, *splits])
    ]
    return parent_digests, [ends[stop - 1] for stop in splits]


def merkle_tree(text: str) -> tuple[str, list[TreeLevel]]:
    """Build a Merkle tree and return its root hex digest and its section, paragraph and sentence levels.

    Every code point belongs to one sentence, and a paragraph ends at a newline. A section ends at a blank line or
    after a paragraph selected by its digest (content-defined chunking), so an insertion moves no other boundary.
    """
    sentences = _SENTENCE.findall(text)
    leaves = [sha256(b"\0" + sentence.encode()).digest() for sentence in sentences]
    leaf_ends = list(accumulate(map(len, sentences)))
    paragraphs, paragraph_ends = _build_parent_nodes(
        b"\1", leaves, leaf_ends, ["\n" in sentence for sentence in sentences]
    )
    boundary_flags = [
        digest[0] % _MEAN_SECTION_PARAGRAPHS == 0 or text.count("\n", start, end) > 1
        for digest, (start, end) in zip(paragraphs, pairwise([0, *paragraph_ends]))
    ]
    sections, section_ends = _build_parent_nodes(
        b"\2", paragraphs, paragraph_ends, boundary_flags
    )
    levels = [
        TreeLevel(b"".join([digest[:_DIGEST_BYTES] for digest in digests]), ends)
        for digests, ends in (
            (sections, section_ends),
            (paragraphs, paragraph_ends),
            (leaves, leaf_ends),
        )
    ]
    return sha256(b"\3" + b"".join(sections)).hexdigest(), levels


def _find_unmatched_spans(
    nodes: list[tuple[bytes, Span]], other_nodes: list[tuple[bytes, Span]]
) -> list[Span]:
    """Return the spans of nodes with no one-to-one digest match in `other_nodes`, merging adjacent spans."""
    remaining_counts = Counter(digest for digest, _ in other_nodes)
    spans: list[Span] = []
    for digest, (start, end) in nodes:
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        elif spans and spans[-1][1] == start:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((start, end))
    return spans


def diff_trees(
    old: Sequence[TreeLevel], new: Sequence[TreeLevel]
) -> tuple[float, list[Span], list[Span]]:
    """Return the similarity of two trees, the spans removed from the old text and the spans added in the new one.

    At each level, only the children of unmatched nodes from the level above are compared.
    """
    text_lengths = [max(tree[0].ends, default=0) for tree in (old, new)]
    removed, added = ([(0, length)] for length in text_lengths)
    for old_level, new_level in zip(old, new):
        old_nodes = old_level.nodes_within(removed)
        new_nodes = new_level.nodes_within(added)
        removed, added = _find_unmatched_spans(
            old_nodes, new_nodes
        ), _find_unmatched_spans(new_nodes, old_nodes)
    edited_length = sum(end - start for start, end in removed + added)
    return 1 - edited_length / max(sum(text_lengths), 1), removed, added


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add each document's root hash as `fingerprint` and its Merkle `tree`. Null text is treated as empty."""
    return with_arrow_columns(
        docs,
        vectorize_row_function(merkle_tree),
        f"fingerprint string, tree {_TREE_SCHEMA}",
        whole_text(text),
    )


def compare_trees(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Compare two columns of stored trees, adding `likeness` and the spans `removed` and `added`.

    `likeness` is the fraction of both texts' code points covered by shared subtrees, regardless of
    position: 1 for identical texts, including empty ones, and 0 if no sentence is shared. Spans are in
    code points and end-exclusive. A null tree is treated as the tree of an empty text.
    """

    def compare(*stored_trees: list[dict] | None) -> tuple:
        trees = (
            [TreeLevel(**level) for level in tree] if tree else merkle_tree("")[1]
            for tree in stored_trees
        )
        return diff_trees(*trees)

    return with_arrow_columns(
        df,
        vectorize_row_function(compare),
        _DIFF_SCHEMA,
        F.col(old_col),
        F.col(new_col),
    )


def compare_revisions(
    df: DataFrame, text: str, revision_cols: Sequence[str]
) -> DataFrame:
    """Fingerprint a text and compare it with its revisions in other columns, without storing the trees.

    Adds the text's `fingerprint` and a `differences` array with one entry per revision, in order,
    containing the revision's fingerprint and the fields described in `compare_trees`.
    """

    def compare(original: str, *revisions: str) -> tuple:
        root, tree = merkle_tree(original)
        revision_trees = map(merkle_tree, revisions)
        return root, [
            (other_root, *diff_trees(tree, other_tree))
            for other_root, other_tree in revision_trees
        ]

    schema = f"fingerprint string, differences array<struct<fingerprint string, {_DIFF_SCHEMA}>>"
    return with_arrow_columns(
        df,
        vectorize_row_function(compare),
        schema,
        *map(whole_text, (text, *revision_cols)),
    )
