"""Local alignment of many short word sequences at once."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def local_alignments(queries: list[np.ndarray], targets: list[np.ndarray], band: int | None = None
                     ) -> list[tuple[int, int, int, int, int]]:
    """Smith-Waterman alignment of each query with the target at the same place.

    Sequences hold word hashes.  Returns for each pair: equal words on the best
    path, and the aligned stretches of query and target (ends exclusive).  With
    a band, paths stay within that many words of the diagonals through the
    pair's first and last words.
    Pairs of like length are aligned together, a query word at a time.
    """
    out: list = [(0, 0, 0, 0, 0)] * len(queries)
    order = sorted((i for i in range(len(queries)) if len(queries[i]) and len(targets[i])),
                   key=lambda i: (len(targets[i]), len(queries[i])))
    at = 0
    while at < len(order):
        width = len(targets[order[at]])
        group = [order[at]]
        while (len(group) < 512 and at + len(group) < len(order)
               and len(targets[order[at + len(group)]]) <= width + 16
               and len(group) * (width + 16) < 200_000):
            group.append(order[at + len(group)])
        at += len(group)
        for i, found in zip(group, _align([queries[i] for i in group], [targets[i] for i in group], band)):
            out[i] = found
    return out


def _align(queries: list[np.ndarray], targets: list[np.ndarray], band: int | None) -> list[tuple]:
    n, rows, width = len(queries), max(map(len, queries)), max(map(len, targets))
    q, t = np.zeros((n, rows), np.uint64), np.zeros((n, width), np.uint64)
    for i, (a, b) in enumerate(zip(queries, targets)):
        q[i, :len(a)], t[i, :len(b)] = a, b
    used_q = np.arange(rows) < np.array([len(a) for a in queries])[:, None]
    used_t = np.arange(width) < np.array([len(b) for b in targets])[:, None]
    column = np.arange(width + 1)
    longer = np.array([len(b) - len(a) for a, b in zip(queries, targets)])[:, None]
    # A cell's path is one number: score, then equal words, then where the path began, so that one maximum keeps all.
    score = np.zeros((n, width + 1), np.int32)
    path = np.zeros((n, width + 1, 3), np.int32)  # equal words, first query word, first target word
    path[:, :, 2] = column
    best, where = np.zeros(n, np.int32), np.zeros((n, 5), np.int32)
    everyone = np.arange(n)
    for r in range(rows):
        same = (t == q[:, r, None]) & used_t & used_q[:, r, None]
        allowed = used_t & used_q[:, r, None]
        if band is not None:
            shift = column[:-1] - r
            allowed &= (shift >= np.minimum(longer, 0) - band) & (shift <= np.maximum(longer, 0) + band)
        diagonal = score[:, :-1] + np.where(same, MATCH, MISMATCH)
        above = score[:, 1:] + GAP
        new = np.maximum(np.maximum(diagonal, above), 0) * allowed
        moved = np.where((above > diagonal)[:, :, None], path[:, 1:], path[:, :-1])
        moved[:, :, 0] += same & (diagonal >= above)
        fresh = new <= 0
        moved[fresh] = 0
        moved[:, :, 1][fresh] = r + 1
        moved[:, :, 2] = np.where(fresh, column[1:], moved[:, :, 2])
        # A path may also skip target words: the best earlier cell of the row, less a gap for each word skipped.
        reach = new - GAP * column[1:]
        top = np.maximum.accumulate(reach, 1)
        source = np.maximum.accumulate(np.where(reach == top, column[:-1], 0), 1)
        score[:, 1:] = np.maximum(top + GAP * column[1:], 0) * allowed
        path[:, 1:] = np.take_along_axis(moved, source[:, :, None], 1)
        score[:, 0], path[:, 0] = 0, (0, r + 1, 0)
        peak = score.argmax(1)
        height = score[everyone, peak]
        higher = height > best
        best = np.where(higher, height, best)
        ends = path[everyone, peak]
        where[higher] = np.stack([ends[:, 0], ends[:, 1], np.full(n, r + 1), ends[:, 2], peak], 1)[higher]
    return [tuple(map(int, w)) for w in where]
