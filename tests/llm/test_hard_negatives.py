"""Hard negatives against a plain version that scores every pair."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from armscope.llm import hard_negatives as module
from armscope.llm.hard_negatives import hard_negatives


def plain(rows, is_anchor):
    """All rows expected, from (vec_id, label, vector) rows."""
    kept = {(i, lab, tuple(math.floor(256 * x) for x in v)) for i, v, lab in rows
            if i is not None and lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    anchors = {}
    for row in sorted(kept, reverse=True):
        if is_anchor(row[0]):
            anchors[row[0]] = row
    out = set()
    for i, lab, vector in anchors.values():
        scored = sorted({(-sum(a * b for a, b in zip(vector, v)), j, other == lab) for j, other, v in kept if j != i})
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fit = [s for s in scored if not s[2] and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out |= {(i, positive, k + 1, j, -p, -s) for k, (s, j, _) in enumerate(fit)}
    return out


def test_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(module, "ANCHORS", 7)
    monkeypatch.setattr(module, "CANDIDATES", 50)
    rng = random.Random(3)
    centres = [[rng.uniform(-0.4, 0.4) for _ in range(12)] for _ in range(6)]
    rows = []
    for i in range(600):
        c = rng.choice(centres)
        rows.append((i, [float(f"{x + rng.gauss(0, 0.1):.3f}") for x in c], rng.choice([1, 1, 2, 3])))
    rows += rows[:40] + [(i + 1000, v, lab) for i, v, lab in rows[:90]]  # repeated rows, and equal vectors under other ids
    rows += [(None, [1.0], 1), (2000, None, 1), (2001, [1.0, None], 1), (2002, [float("nan")], 2), (2003, [float("inf")], 2),
             (2004, [0.5], None), (2010, [], 1), (2005, [0.5, 0.25], 2), (2030, [-1.0] * 12, 1)]
    table = spark.createDataFrame([(*r, "x", 5) for r in rows], "vec_id long, embedding array<double>, label int, score string, rank int")
    got = [tuple(r) for r in hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == plain(rows, lambda i: i % 10 == 0)


@pytest.mark.parametrize("picked", [[], [3], [0, 3], range(1, 40), range(40)])
def test_products_of_few_rows_and_of_most(picked):
    """Made-up vectors, of which the first is too large for exact floating-point products."""
    rng = np.random.default_rng(1)
    vectors = rng.integers(-300, 300, (40, 6)).astype(float)
    vectors[0] = 2.0 ** 70
    table = pa.table({"vec_id": range(40), "label": [1] * 40, "embedding": (vectors / module.SCALE).tolist()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    block = module.Block.read(sink.getvalue().to_pybytes())
    exact = [sum(int(x) * int(y) for x, y in zip(vectors[i], vectors[7])) for i in picked]
    got = module.products(block, np.array(picked, int), block, 7)
    assert got.tolist() == [max(-(1 << 63) + 1, min((1 << 63) - 1, e)) for e in exact]


def test_scores_beyond_64_bits(spark):
    rows = [(10, [1e30, 0.5], 2), (11, [1e30], 2), (12, [1e-20], 1), (13, [-1e30], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert hard_negatives(table, F.col("vec_id") == 10).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, [0.5], 1)], [(10, [0.5], 1)]])
def test_without_pairs(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert hard_negatives(table, F.col("vec_id") % 10 == 0).collect() == []
