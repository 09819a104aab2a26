"""Near-duplicate groups and repeated passages equal a comparison of everything with everything."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from armscope.llm import near_duplicates
from armscope.llm.components import components
from armscope.llm.count_tree import CountTree, count_vectors
from armscope.llm.near_duplicates import duplicate_groups
from armscope.llm.repeated_passages import compacted, repeated_paths, text_keys, verified_spans, without_repeats
from tests.llm.texts import WORD, odd_docs, odd_rows


def _groups(rows):
    sets = []
    for _, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = defaultdict(list)
    for (doc_id, _), x in zip(rows, label):
        ids[x].append(doc_id)
    name = {x: min((i for i in v if i is not None), default=None) for x, v in ids.items()}
    return Counter((doc_id, len(s), name[x]) for (doc_id, _), s, x in zip(rows, sets, label))


@pytest.mark.parametrize("cluster_shingles", [4_000_000, 300])
def test_groups_equal_brute_force_whole_and_in_blocks(spark, monkeypatch, cluster_shingles):
    monkeypatch.setattr(near_duplicates, "CLUSTER_SHINGLES", cluster_shingles)
    rows = odd_rows()
    assert Counter(map(tuple, duplicate_groups(odd_docs(spark, rows)).collect())) == _groups(rows)


def test_large_buckets_are_left_to_the_exact_step(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_CLASSES", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = odd_rows(seed=8, n=80)
        assert Counter(map(tuple, duplicate_groups(odd_docs(spark, rows)).collect())) == _groups(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id * 7 % 200 as a", "(id + 1) * 7 % 200 as b")
    rows = components(chain).collect()
    assert len(rows) == 200 and {r.root for r in rows} == {0}


def test_tree_finds_every_overlap_that_suffices():
    rng = np.random.default_rng(1)
    sets = [rng.choice(400, rng.integers(5, 60), replace=False).astype(np.uint64) for _ in range(150)]
    sets += [s[:-1] for s in sets[:40]]
    bounds = np.cumsum([0, *map(len, sets)])
    points = count_vectors(np.concatenate(sets), bounds)
    tree = CountTree(points, 75)
    for i, a in enumerate(sets):
        found = set(tree.search(points[i]).tolist())
        assert {j for j, b in enumerate(sets) if 100 * len({*a} & {*b}) >= 75 * len({*a} | {*b})} <= found


def _removed(rows, window):
    texts = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[j:j + window]) for w in texts for j in range(len(w) - window + 1))
    out = Counter()
    for (doc_id, _), w in zip(rows, texts):
        gone = set()
        for j in range(len(w) - window + 1):
            if seen[tuple(w[j:j + window])] > 1:
                gone.update(range(j, j + window))
        out[doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    return out


@pytest.mark.parametrize("window", [35, 12])
def test_repeated_passages_equal_brute_force(spark, window):
    rows = odd_rows(seed=window)
    assert Counter(map(tuple, without_repeats(odd_docs(spark, rows), window=window).collect())) == _removed(rows, window)


def test_paths_that_always_follow_one_another_become_one(spark):
    """Two texts share 300 words, between words of their own: one span of the source covers them all."""
    shared = [f"s{k}" for k in range(300)]
    rows = [(d, " ".join([f"{d}a{k}" for k in range(40)] + shared + [f"{d}b{k}" for k in range(40)])) for d in range(2)]
    texts = spark.createDataFrame(rows, "id int, text string").select(*text_keys("text"), "text")
    paths = repeated_paths(texts)
    columns = [np.array(c) for c in zip(*paths.first().paths)]
    assert len(columns[0]) > 5
    _, first, last = compacted(np.zeros(len(columns[0]), int), *columns)
    assert len(first) == 1 and 0 < last[0] - first[0] < 300
    spans = {tuple(s) for r in verified_spans(texts, paths).collect() for s in r.spans}
    assert (first[0], last[0] + 35) in spans and min(spans)[0] == 40 and max(b for _, b in spans) == 340


def test_paths_count_only_if_the_source_holds_the_same_words(spark):
    """The made-up paths claim that all three texts repeat each other, as equal hashes would; two do."""
    texts = [" ".join(f"{x}{k}" for k in range(50)) for x in "aab"]
    texts[1] = texts[1].replace(" ", " \n")
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(*text_keys("text"), "text")
    for branching in (False, True):
        path = f"array(named_struct('first', 3, 'last', 10, 'branching', {branching}, 'one_before', true, 'places', 3L))"
        found = verified_spans(rows, rows.selectExpr("text_key", "text_check", f"{path} as paths")).collect()
        same = {r.text_key for r in rows.where("text like 'a%'").collect()}
        assert {r.text_key for r in found} == same and {len(r.spans) for r in found} == {8 if branching else 1}


def test_empty_tables(spark):
    docs = odd_docs(spark, odd_rows()).limit(0)
    assert duplicate_groups(docs).count() == 0
    assert without_repeats(docs).count() == 0
