"""Hard negatives for anchors: rows of another label that score close to, but safely below, a positive.

Scores are inner products of whole numbers, so they are exact.  Anchors and
candidates meet in blocks, and a tree saves most products within one: the
anchors of a block form a spanning tree of short edges, and a candidate's score
at an anchor differs from that at the tree's parent by at most the length of
the edge times the candidate's norm.  Only candidates whose range of possible
scores meets what the anchor still looks for are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armscope.llm.tables import stored

POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these percentages of the positive's score.
LOWEST, HIGHEST = 50, 95
#: Components are scaled by this and rounded down.
SCALE = 256
#: Anchors in one tree, and candidates in one block.
ANCHORS, CANDIDATES = 1024, 4096
_LONG = (1 << 63) - 1


def _packed(vectors: DataFrame, most: int, block: str) -> DataFrame:
    """Rows id, label, values, sought packed into blocks of at most `most` rows, each one binary row."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as out:
                    out.write_batch(part)
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()])], [block])

    return vectors.mapInArrow(pack, f"{block} binary")


def _matrix(values: pa.ListArray) -> np.ndarray:
    """Scaled whole-number vectors, one per row; shorter ones end in zeros."""
    lengths = np.diff(values.offsets.to_numpy())
    flat = np.floor(values.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    out = np.zeros((len(values), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


@dataclass
class Block:
    """Vectors with their ids, labels, norms and largest components, and the scores that each looks for (anchors only)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    largest: np.ndarray
    sought: list

    @classmethod
    def read(cls, packed: bytes) -> Block:
        batch = pa.ipc.open_stream(packed).read_next_batch()
        vectors = _matrix(batch.column(2))
        return cls(batch.column(0).to_numpy(), batch.column(1).to_numpy(), vectors, np.linalg.norm(vectors, axis=1),
                   np.maximum(vectors.max(axis=1, initial=0), -vectors.min(axis=1, initial=0)),
                   batch.column(3).to_pylist() if batch.num_columns > 3 else [])


def products(candidates: Block, rows: np.ndarray, anchors: Block, row: int) -> np.ndarray:
    """Exact inner products of an anchor with these rows; those beyond 64 bits count as the largest such number."""
    width = min(candidates.vectors.shape[1], anchors.vectors.shape[1])
    vectors, anchor = candidates.vectors[:, :width], anchors.vectors[row, :width]
    if width * candidates.largest[rows].max(initial=0) * anchors.largest[row] < 1 << 53:
        # Picking rows out copies them, which takes longer than to multiply them all unless they are few.
        few = len(rows) < len(vectors) // 4
        return (vectors[rows] @ anchor if few else (vectors @ anchor)[rows]).astype(np.int64)
    exact = [sum(int(x) * int(y) for x, y in zip(vector, anchor)) for vector in vectors[rows]]
    return np.array([max(-_LONG, min(_LONG, e)) for e in exact], np.int64)


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """A spanning tree of least total length: row, parent row and length of the edge, parents first (the root's is -1)."""
    away, parent = np.full(len(vectors), np.inf), np.full(len(vectors), -1)
    left = np.ones(len(vectors), bool)
    tree, row = [], 0
    for _ in vectors:
        tree.append((row, int(parent[row]), float(away[row])))
        left[row] = False
        lengths = np.linalg.norm(vectors - vectors[row], axis=1)
        closer = left & (lengths < away)
        away[closer], parent[closer] = lengths[closer], row
        row = int(np.where(left, away, np.inf).argmin())
    return tree


def score_ranges(anchors: Block, tree: list, candidates: Block,
                 wanted: Callable[[int], list[tuple[int, int]]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the candidates (row numbers) whose score may lie in one of its wanted ranges, with exact scores.

    Candidates left out lie in none of them.
    """
    low, high = {}, {}
    last_child = {parent: i for i, (_, parent, _) in enumerate(tree)}
    for i, (row, parent, length) in enumerate(tree):
        if parent < 0:
            least = np.full(len(candidates.ids), -np.inf)
            most = -least
        else:
            # A little wider than exact, since lengths and norms are rounded.
            slack = (length + 1e-9 * (1 + anchors.norms[row] + length)) * candidates.norms + 1e-6
            least, most = low[parent] - slack, high[parent] + slack
            if last_child[parent] == i:
                del low[parent], high[parent]
        meets = np.zeros(len(least), bool)
        for a, b in wanted(row):
            meets |= (most >= a) & (least <= b)
        rows = np.flatnonzero(meets)
        scores = products(candidates, rows, anchors, row)
        if row in last_child:
            least[rows] = most[rows] = scores
            low[row], high[row] = least, most
        yield row, rows, scores


class _Search:
    """The best candidates so far for each anchor of one block and each range of scores that it looks for."""

    def __init__(self, anchors: Block, n: int, same_label: bool):
        self.anchors, self.n, self.same = anchors, n, same_label
        self.tree = spanning_tree(anchors.vectors)
        #: Per anchor: the positive's id and score, the lowest and highest score wanted, and what was found.
        self.goals = [[[g["id"], g["score"], -(-LOWEST * g["score"] // 100), HIGHEST * g["score"] // 100, []] for g in goals]
                      for goals in anchors.sought] or [[[None, None, -_LONG, _LONG, []]] for _ in anchors.ids]

    def add(self, candidates: Block) -> None:
        def wanted(row: int) -> list[tuple[int, int]]:
            return [(low, high) for _, _, low, high, _ in self.goals[row]]

        for row, rows, scores in score_ranges(self.anchors, self.tree, candidates, wanted):
            fits = (candidates.labels[rows] == self.anchors.labels[row]) == self.same
            fits &= candidates.ids[rows] != self.anchors.ids[row]
            ids, scores = candidates.ids[rows][fits], scores[fits]
            for goal in self.goals[row]:
                inside = np.flatnonzero((scores >= goal[2]) & (scores <= goal[3]))
                if len(inside) > self.n:  # repeated rows have equal scores, so count different ones
                    inside = inside[scores[inside] >= np.unique(scores[inside])[-self.n:][0]]
                goal[4] = sorted({*goal[4], *zip((-scores[inside]).tolist(), ids[inside].tolist())})[:self.n]
                if len(goal[4]) == self.n:
                    goal[2] = -goal[4][-1][0]  # an equal score may still win by a smaller id

    def found(self) -> pa.RecordBatch:
        rows = [(row_id, positive, score, other, -s) for row_id, goals in zip(self.anchors.ids.tolist(), self.goals)
                for positive, score, _, _, found in goals for s, other in found]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(_FOUND))], _FOUND)


_FOUND = ["anchor_id", "positive_id", "positive_score", "other_id", "score"]


def _searched(anchors: DataFrame, candidates: DataFrame, n: int, same_label: bool) -> DataFrame:
    """The n best candidates per anchor and range of scores; every block of anchors meets every block of candidates."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, current = None, None
        for batch in batches:
            for anchor_block, block in zip(batch.column(0), batch.column(1)):
                if current is None or anchor_block.as_py() != packed:
                    if current:
                        yield current.found()
                    packed = anchor_block.as_py()
                    current = _Search(Block.read(packed), n, same_label)
                current.add(Block.read(block.as_py()))
        if current:
            yield current.found()

    parts = anchors.crossJoin(candidates).mapInArrow(search, ", ".join(f"{c} long" for c in _FOUND)).distinct()
    best = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("score"), "other_id")
    return parts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Up to NEGATIVES hard negatives for each of an anchor's POSITIVES best-scoring rows of its own label.

    vectors has the columns vec_id (a whole number), embedding and label, and
    is_anchor picks the anchors among its rows.  The result has anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score; higher
    scores come first, ties by smaller vec_id.  Pairs without a negative in the
    range have no row.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part.  Repeated rows count once, and of anchors that share an id
    only the one with the smallest label and vector is used.  Shorter vectors
    count as ending in zeros.  Other columns are ignored.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    anchors = stored(rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                     .select("vec_id", "row.*"), "anchors")
    blocks = max(1, -(-anchors.count() // ANCHORS))
    candidates = stored(_packed(rows.select("vec_id", "label", "embedding"), CANDIDATES, "candidates"), "candidate-blocks")
    positives = _searched(stored(_packed(anchors.repartition(blocks), ANCHORS, "anchors"), "anchor-blocks"),
                          candidates, POSITIVES, True)
    sought = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("sought"))
    seeking = anchors.join(sought, "vec_id").select("vec_id", "label", "embedding", "sought")
    negatives = _searched(stored(_packed(seeking.repartition(blocks), ANCHORS, "anchors"), "anchor-blocks"),
                          candidates, NEGATIVES, False)
    return negatives.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                            F.col("score").alias("negative_score"))
