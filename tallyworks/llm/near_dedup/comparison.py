"""Executor-side comparisons on bounded groups: sketch filtering within a tile and exact verification within a cell.

A node represents one distinct shingle set. Nodes with the same label are already known to be connected. Neither step
emits candidate pairs: filtering assigns nodes to cells, and verification reports which labels to merge.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyworks.llm.near_dedup.sketches import (
    SimilarityConfig,
    pairwise_hamming_distances,
    compute_shingle_sets,
)
from tallyworks.llm.support import arrays


class TileEntry(NamedTuple):
    """A node on one side of a tile, which is a bounded block of an LSH bucket's pairwise comparisons."""

    tile: int
    is_left: bool
    node: int
    label: int
    cell: int
    sketch: list[int]


class CellAssignment(NamedTuple):
    """A node assigned to a cell for exact verification.

    A cell indexes its few build-side nodes in memory and streams any number of probe-side nodes (`is_visitor`)
    against them.
    """

    cell: int
    is_visitor: bool
    label: int
    anchor: int | None
    text: str


def plan_comparisons(
    entries: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Yield `(node, label, is_visitor, cells)` for the nodes to verify, given `TileEntry` rows sorted by tile.

    A left node probes a right node's cell if their labels and cells differ and their sketches are close enough.
    """
    for _, tile_entries in groupby(map(TileEntry._make, entries), attrgetter("tile")):
        left, right = [], []
        for entry in tile_entries:
            (left if entry.is_left else right).append(entry)
        if not left or not right:
            continue
        (left_labels, left_cells, left_sketches), (
            right_labels,
            right_cells,
            right_sketches,
        ) = _entries_to_arrays(left), _entries_to_arrays(right)
        is_unresolved = (left_labels[:, None] != right_labels) & (
            left_cells[:, None] != right_cells
        )
        is_candidate = is_unresolved & (
            pairwise_hamming_distances(left_sketches, right_sketches)
            <= similarity.max_odd_bits
        )
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            yield left[row].node, left[row].label, True, arrays.sorted_distinct(
                right_cells[is_candidate[row]]
            ).tolist()
        for column in np.flatnonzero(is_candidate.any(axis=0)):
            yield right[column].node, right[column].label, False, [right[column].cell]


def verify_candidate_pairs(
    assignments: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield `(label, root)` edges for the labels connected by exact Jaccard matches.

    Expects `CellAssignment` rows sorted by cell, build side first. Build-side nodes are compared with each other only
    if the cell has an anchor. Labels connected to the anchor use it as their root, so that roots are consistent across
    all cells of that anchor.
    """
    for _, cell_rows in groupby(
        map(CellAssignment._make, assignments), attrgetter("cell")
    ):
        index = None
        for is_probe, side_rows in groupby(cell_rows, attrgetter("is_visitor")):
            if not is_probe:
                index = _ShingleIndex(list(side_rows), similarity)
            elif index:
                index.receive(side_rows)
        if index:
            yield from index.links()


def _entries_to_arrays(entries: list[TileEntry]) -> list[np.ndarray]:
    return [
        np.array([getattr(entry, name) for entry in entries], np.int64)
        for name in ("label", "cell", "sketch")
    ]


class _ShingleIndex:
    """In-memory index of build-side shingle sets that intersects a probe set with all of them in one pass."""

    def __init__(self, build_rows: list[CellAssignment], similarity: SimilarityConfig):
        self._similarity = similarity
        self._anchor = build_rows[0].anchor
        shingle_sets = self._sets_of(build_rows)
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._starts = arrays.lengths_to_offsets(self._sizes)[:-1]
        self._shingles, self._codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._labels = [row.label for row in build_rows]
        self._roots = np.array(self._labels)
        # Maps each matched probe-side label to the index of one build-side node that it matches.
        self._visitors: dict[int, int] = {}
        if self._anchor is not None:
            for shingles in shingle_sets:
                if (self._roots != self._roots[0]).any():
                    self._unite(self._linked(shingles))

    def receive(self, probe_rows: Iterable[CellAssignment]) -> None:
        for row in probe_rows:
            matches = self._linked(self._sets_of([row])[0])
            if len(matches):
                self._unite(
                    np.append(matches, self._visitors.setdefault(row.label, matches[0]))
                )

    def links(self) -> set[tuple[int, int]]:
        roots = self._roots.tolist()
        edges = {
            *zip(self._labels, roots),
            *((label, roots[build_idx]) for label, build_idx in self._visitors.items()),
        }
        anchor_roots = {root for label, root in edges if label == self._anchor}
        edges = {
            (label, self._anchor if root in anchor_roots else root)
            for label, root in edges
        }
        return {(label, root) for label, root in edges if label != root}

    def _sets_of(self, rows: list[CellAssignment]) -> list[np.ndarray]:
        return compute_shingle_sets(
            pa.array([row.text for row in rows], pa.large_string()),
            self._similarity.shingle_words,
        )

    def _linked(self, shingles: np.ndarray) -> np.ndarray:
        """Return the indices of build-side nodes whose Jaccard similarity to `shingles` meets the threshold."""
        codes = np.searchsorted(self._shingles, shingles).clip(
            max=len(self._shingles) - 1
        )
        in_probe = np.zeros(len(self._shingles), bool)
        in_probe[codes[self._shingles[codes] == shingles]] = True
        overlap = np.add.reduceat(in_probe[self._codes], self._starts, dtype=np.int64)
        return np.flatnonzero(
            100 * overlap
            >= self._similarity.percent * (self._sizes + len(shingles) - overlap)
        )

    def _unite(self, build_indices: np.ndarray) -> None:
        roots = self._roots[build_indices]
        if (roots != roots[0]).any():
            self._roots[np.isin(self._roots, roots)] = roots.min()
