"""An R-tree over count vectors that finds sets with a large overlap.

A set's elements are hashed into groups, and the number of elements per group
is a point.  Two sets can't share more elements than the sum, over the groups,
of the smaller of their two counts.  A node of the tree keeps the largest count
per group of all points below it, which bounds the overlap with any of them.
"""

from __future__ import annotations

import numpy as np

GROUPS = 64
LEAF = 16


def count_vectors(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of group counts for each set; set i holds elements[bounds[i]:bounds[i + 1]]."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    flat = np.bincount(owner * GROUPS + (elements % np.uint64(GROUPS)).astype(np.int64),
                       minlength=(len(bounds) - 1) * GROUPS)
    return flat.reshape(-1, GROUPS).astype(np.int32)


def least_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray:
    """Shared elements that sets of these sizes need for a Jaccard similarity of `percent` hundredths."""
    return -(-percent * (a + b) // (100 + percent))


class CountTree:
    """Points packed into leaves by their widest coordinate; levels are arrays, searched from the top."""

    def __init__(self, points: np.ndarray, percent: int):
        self.points, self.percent, self.sizes = points, percent, points.sum(1)
        leaves = [np.arange(len(points))]
        while len(leaves[0]) > LEAF:
            halves = []
            for rows in leaves:
                values = points[rows]
                wide = self.sizes[rows] if np.ptp(self.sizes[rows]) > 0.3 * self.sizes[rows].max() else \
                    values[:, np.ptp(values, 0).argmax()]
                order = rows[np.argsort(wide, kind="stable")]
                halves += [order[:(len(order) + 1) // 2], order[(len(order) + 1) // 2:]]
            leaves = halves
        self.order = np.concatenate(leaves)
        starts = np.cumsum([0, *map(len, leaves)])
        highest = np.stack([points[r].max(0) if len(r) else np.zeros(points.shape[1], np.int32) for r in leaves])
        fewest = np.array([self.sizes[r].min() if len(r) else 1 << 40 for r in leaves])
        self.starts, self.levels = starts, [(highest, fewest)]
        while len(highest) > 1:
            highest = np.maximum(highest[::2], highest[1::2])
            fewest = np.minimum(fewest[::2], fewest[1::2])
            self.levels.append((highest, fewest))

    def search(self, point: np.ndarray) -> np.ndarray:
        """Rows whose overlap with a set at this point may suffice."""
        size, nodes = point.sum(), np.zeros(1, int)
        for depth in range(len(self.levels) - 1, -1, -1):
            highest, fewest = self.levels[depth]
            bound = np.minimum(highest[nodes], point).sum(1)
            nodes = nodes[bound >= least_overlap(size, fewest[nodes], self.percent)]
            if not len(nodes):
                return nodes
            if depth:
                nodes = (2 * nodes[:, None] + np.arange(2)).ravel()
        rows = np.concatenate([self.order[self.starts[k]:self.starts[k + 1]] for k in nodes])
        return rows[np.minimum(self.points[rows], point).sum(1) >= least_overlap(size, self.sizes[rows], self.percent)]


def connected(points: np.ndarray, percent: int, linked=None) -> np.ndarray:
    """For each set a label that it shares with all sets it is linked to, directly or over others.

    linked(row, rows) says which of the rows are truly linked to row; without
    it, all that the counts allow are.  Sets already connected aren't compared.
    """
    def links(row: int, rows: np.ndarray) -> np.ndarray:
        return rows if linked is None or not len(rows) else rows[linked(row, rows)]

    sizes = points.sum(1)
    near = np.minimum(points, points[0]).sum(1) >= least_overlap(sizes[0], sizes, percent)
    labels = np.arange(len(points))
    labels[links(0, np.flatnonzero(near))] = 0
    labels[0] = 0
    if (labels == 0).all() or len(points) == 2:
        return labels
    tree = CountTree(points, percent)
    for row in np.flatnonzero(labels):
        rows = tree.search(points[row])
        rows = links(row, rows[labels[rows] != labels[row]])
        joined = np.unique(np.append(labels[rows], labels[row]))
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]
    return labels
