"""The stages keep clean documents and their columns, and take odd rows and empty tables."""

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from armscope.llm.tables import stored
from tests.llm.texts import odd_docs, odd_rows


def test_stages_return_the_documents_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    own = {name: F.lit("own") for name in ("row", "Leaks", "_row", "_spans")}
    for docs in (odd_docs(spark, odd_rows(n=60)).withColumns(own), odd_docs(spark, odd_rows(n=60)).limit(0)):
        before = docs.count()
        for name, stage in corpus_pipeline.STAGES:
            columns, docs = docs.columns, stored(stage(spark, docs, root), name)
            assert docs.count() <= before
            if name != corpus_pipeline.STAGES[-1][0]:
                assert docs.columns == columns
                assert all(r[c] == "own" for r in docs.collect() for c in own if c in columns)


def test_one_row_of_each_group_stays_whatever_the_ids(spark, data_dir):
    a, b, c, d = (" ".join(f"{letter}{k}" for k in range(40)) for letter in "abcd")
    rows = [(1, a), (2, a + " more"), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a), (4, ""), (4, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_docs(spark, rows), os.path.join(data_dir, "sf0.01"))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, a), (2, b), (3, c), (None, d), (4, ""), (4, None)])
