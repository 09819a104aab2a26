"""Finding known passages in texts: seeds point to where one may stand, an alignment decides."""

from __future__ import annotations

from bisect import bisect
from dataclasses import dataclass

import numpy as np

from armscope.llm.alignment import local_alignments
from armscope.llm.words import Words

#: Longest stretch of text aligned at once, and how far the pieces of a longer one overlap, in lengths of the passage.
#: An alignment spans less than three lengths, since each equal word makes up for two others at most.
PIECE, OVERLAP = 8, 3


@dataclass
class Found:
    """A passage in a text: equal words, their share of the passage, and the stretch of the text in bytes."""

    text: int
    passage: int
    equal: int
    coverage: float
    start: int
    end: int


class PassageIndex:
    """Passages by the seeds they hold; a seed is the hash of `size` neighbouring words."""

    def __init__(self, passages: list[np.ndarray], size: int, seeds: np.ndarray, owners: np.ndarray,
                 places: np.ndarray, band: int | None = None):
        order = np.argsort(seeds, kind="stable")
        self.passages, self.size, self.band = passages, size, band
        self.seeds, self.owners, self.places = seeds[order], owners[order], places[order]
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.seeds >> np.uint64(44)] = True

    def _hits(self, found: Words) -> np.ndarray:
        """Rows text, passage, shift: where each passage would begin, in words of the whole batch."""
        starts, hashes = found.windows(self.size)
        near = self._maybe[hashes >> np.uint64(44)]
        starts, hashes = starts[near], hashes[near]
        first, last = np.searchsorted(self.seeds, hashes), np.searchsorted(self.seeds, hashes, "right")
        n = last - first
        entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        starts = np.repeat(starts, n)
        text = np.searchsorted(found.bounds, starts, "right") - 1
        rows = np.stack([text, self.owners[entry], starts - self.places[entry]], 1)
        return np.unique(rows, axis=0)

    def _stretches(self, found: Words) -> list[tuple[int, int, int, int]]:
        """Text, passage, and first and last word of each stretch of text round the seeds, long ones in pieces."""
        hits = self._hits(found)
        if not len(hits):
            return []
        lengths = np.array([len(p) for p in self.passages])[hits[:, 1]]
        new = np.ones(len(hits), bool)
        new[1:] = ((hits[1:, :2] != hits[:-1, :2]).any(1)) | (hits[1:, 2] - hits[:-1, 2] > lengths[1:] // 2)
        groups = np.flatnonzero(new)
        lows, highs = hits[groups, 2], hits[np.append(groups[1:], len(hits)) - 1, 2]
        slack = self.band if self.band is not None else lengths[groups] // 2
        text, passage, lengths = hits[groups, 0], hits[groups, 1], lengths[groups]
        a = np.maximum(found.bounds[text], lows - slack)
        b = np.minimum(found.bounds[text + 1], highs + lengths + slack)
        return [(t, p, i, min(i + PIECE * n, end))
                for t, p, n, start, end in zip(*(x.tolist() for x in (text, passage, lengths, a, b)))
                for i in range(start, max(end - OVERLAP * n, start + 1), (PIECE - OVERLAP) * n)]

    def find_all(self, found: Words, least: float) -> list[Found]:
        """Every place where a text has at least this share of a passage's words in order.

        Places of one passage don't overlap; where they would, the one with more equal words counts.
        """
        places: list[Found] = []
        todo = self._stretches(found)
        while todo:
            # No alignment has more equal words than the passage has words that occur in the stretch.
            todo = [(t, p, a, b) for t, p, a, b in todo if b - a >= least * len(self.passages[p])
                    and np.isin(self.passages[p], found.hashes[a:b]).sum() >= least * len(self.passages[p])]
            aligned = local_alignments([self.passages[p] for _, p, _, _ in todo],
                                       [found.hashes[a:b] for _, _, a, b in todo],
                                       None if self.band is None else 2 * self.band)
            rest = []
            for (t, p, a, b), (equal, _, _, u, v) in zip(todo, aligned):
                n, offset = len(self.passages[p]), int(found.offsets[t])
                if equal and equal >= least * n:
                    places.append(Found(t, p, equal, equal / n, int(found.starts[a + u]) - offset,
                                        int(found.ends[a + v - 1]) - offset))
                if equal:  # further copies may stand on either side
                    rest += [(t, p, a, a + u), (t, p, a + v, b)]
            todo = rest
        kept: dict[tuple[int, int], list[Found]] = {}
        for f in sorted(places, key=lambda f: (-f.equal, f.start)):
            others = kept.setdefault((f.text, f.passage), [])
            k = bisect(others, f.start, key=lambda o: o.start)
            if (not k or others[k - 1].end <= f.start) and (k == len(others) or f.end <= others[k].start):
                others.insert(k, f)
        return [f for _, others in sorted(kept.items()) for f in others]

    def find(self, found: Words, least: float) -> list[Found]:
        """For each text and passage the best of all places."""
        best: dict[tuple[int, int], Found] = {}
        for f in self.find_all(found, least):
            if (f.text, f.passage) not in best or f.equal > best[f.text, f.passage].equal:
                best[f.text, f.passage] = f
        return list(best.values())
