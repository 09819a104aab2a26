"""Packed sequences give back every document's tokens, stay full and rarely cut a document."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from armscope.llm.packing import WINDOW, WordEncoder, combinations, packed, plan, repeat_counts
from tests.llm.texts import odd_docs, odd_rows

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_has_one_place(spark):
    # Made-up texts with contractions, marks at word starts, other blanks and the tokenizer's own special tokens.
    rows = odd_rows() + [(500 + i, t) for i, t in enumerate([
        "It's HE'LL 's don 't x\ty\x1cz", " ̈o é ΣΟΣ İ", "<|endoftext|>a <|startoftext|> b", "1234 a_b --!? \U0001f600",
        "\x01 a\x01 b"])]
    library = Tokenizer.from_file(FILE)
    want = sorted(library.encode(t or "", add_special_tokens=False).ids + [1] for _, t in rows)
    pieces = packed(odd_docs(spark, rows), FILE).collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.token_ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, len(ids)))
        docs[p.doc_id, p.doc_tokens].append((p.start, ids))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *[n for _, n in sorted(parts)]])[:-1].tolist()
    lengths = [sum(n for _, n in parts) for parts in sequences.values()]
    assert max(lengths) <= WINDOW and sum(n < WINDOW for n in lengths) <= 1
    assert sorted(sequences) == list(range(len(sequences)))
    got = []
    for (_, n), parts in docs.items():  # repeated rows have equal pieces
        tokens = [t for _, ids in sorted(parts, key=lambda p: p[0]) for t in ids]
        assert len(tokens) % n == 0
        if len(tokens) == n:
            got.append(tokens)
    assert all(t in want for t in got) and len(got) >= len(rows) - 6
    assert sum(p.length for p in pieces) == sum(map(len, want))


def test_words_are_cut_without_changing_ids():
    # Made-up texts: accents of their own, a capital with a dot, special tokens next to letters and in the wrong case.
    texts = ["\u0130. \u0130, i", "H\u0331. h\u0331", "x<|endoftext|>. <|ENDOFTEXT|>", "don't!? l'\u00c9t\u00e9, a-b_c\u00bb", "", " \n"]
    library, encoder = Tokenizer.from_file(FILE), WordEncoder(FILE)
    want = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.ids(pa.array([*texts, None])).to_pylist() == [*want, b""]
    assert encoder.ids(pa.array(["x", *texts])[1:]).to_pylist() == want
    assert encoder.ids(pa.array([], pa.string())).to_pylist() == []


def test_words_are_learned_once_for_all_cases_and_marks():
    encoder = WordEncoder(FILE)
    encoder.ids(pa.array(["Tiles, tiles. TILES; (tiles) tiles!", "tiles: Tiles?"]))
    assert sum("tiles" in w.lower() for w in encoder._known) <= 2


def test_no_documents(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []


def test_least_squares_conditions():
    """At the best fit no combination could lower the miss, and those in use can't at all."""
    rng = np.random.default_rng(4)
    histogram = np.append(0, rng.integers(0, 50, 63)).astype(float)
    combos = combinations(64, 4)
    assert all(k * n + f == 64 for k, n, f in combos.tolist()) and len({tuple(sorted([n] * k + [f])) for k, n, f in combos.tolist()}) == len(combos)
    x = repeat_counts(histogram, combos, steps=20_000)
    uses = np.zeros((64, len(combos)))
    for j, (k, n, f) in enumerate(combos):
        uses[n, j] += k
        uses[f, j] += f > 0
    slope = uses.T @ (uses @ x - histogram)
    assert (x >= 0).all() and slope.min() > -1e-3 and np.abs(slope[x > 1e-3]).max() < 1e-3


def test_most_rests_stay_whole():
    histogram = np.append(0, np.random.default_rng(5).poisson(30, WINDOW - 1))
    runs = plan(histogram)
    on_line = 0
    for length, rows in runs.groupby("length"):
        ends = np.append(rows["rank"].to_numpy()[1:], histogram[length])
        on_line += (ends - rows["rank"])[rows["on_line"].to_numpy()].sum()
        assert rows["rank"].iloc[0] == 0 and (ends > rows["rank"]).all()
    assert on_line < 0.1 * histogram.sum()
