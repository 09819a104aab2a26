"""Groups of documents whose word shingles overlap by at least a given Jaccard similarity.

Each text becomes the set of its distinct five-word shingles; equal sets are
one class from then on.  The search has three steps:

1. Classes are dealt to buckets by pairs of their smallest shingle hashes.  Two
   classes at the limit share none of the buckets with a chance of about 1e-12,
   less than that of confusing two shingles' hashes.
2. Within a bucket an R-tree over count vectors bounds the overlap.  Pairs that
   the bound allows are candidates, and candidates connect into clusters.
3. Each cluster's texts meet once, where the same tree picks pairs and the sets
   decide.  Clusters too large for one task are dealt out in pairs of blocks,
   so every pair still meets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.llm.components import components
from armscope.llm.count_tree import GROUPS, connected, count_vectors, least_overlap
from armscope.llm.tables import stored
from armscope.llm.words import Spans, mixed, slices, words
from armscope.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
BANDS = 32
_FACTORS = mixed(np.arange(1, 2 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)
#: Shingles of a cluster that one task takes; larger clusters are dealt out in pairs of blocks of half this size.
CLUSTER_SHINGLES = 4_000_000
#: Classes of one bucket that are compared by their counts; a larger bucket is one cluster, judged in step 3.
BUCKET_CLASSES = 20_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts, and the bounds of each text's own.

    A text with fewer words than a shingle has one for all its words, and a
    text without words has none.
    """
    found = words(texts, lower=True)
    starts, hashes = found.windows(SHINGLE_WORDS)
    cuts = np.searchsorted(starts, found.bounds)
    short = np.flatnonzero((found.counts() > 0) & (found.counts() < SHINGLE_WORDS))
    whole = dict(zip(short.tolist(), Spans(found.hashes).hashes(found.bounds[short], found.bounds[short + 1])))
    sets = []
    for i, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
        if b - a > 1:
            part = np.sort(hashes[a:b])
            sets.append(part[np.concatenate([[True], part[1:] != part[:-1]])])
        else:
            sets.append(np.array([whole[i]], np.uint64) if i in whole else hashes[a:b])
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row the size and key of its shingle set, its bucket keys and its group counts."""
    for batch in slices(batches):
        elements, bounds = shingle_sets(batch.column(2))
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        keys, smallest = np.zeros(len(sizes), np.uint64), np.zeros((len(sizes), 2 * BANDS), np.uint64)
        if len(full):
            keys[full] = mixed(np.add.reduceat(mixed(elements), bounds[full]) + sizes[full].astype(np.uint64))
            for k, factor in enumerate(_FACTORS):
                smallest[full, k] = np.minimum.reduceat(elements * factor, bounds[full])
        bands = mixed(smallest[:, ::2] * _FACTORS[0] + smallest[:, 1::2] + np.arange(BANDS, dtype=np.uint64))
        offsets = pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32())
        counts = count_vectors(elements, bounds)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(keys.view(np.int64)),
             pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel())),
             pa.array([c.tobytes() for c in counts], pa.binary())],
            ["doc_id", "row_key", "n_shingles", "set_key", "bands", "counts"])


def _whole_groups(batches: Iterable[pa.RecordBatch], most: int | None = None) -> Iterator[tuple[pa.Table, bool]]:
    """Tables that never part the rows of one group; rows come sorted by group, the first column.

    With `most`, a group with more rows comes in several tables, each led by
    its first row.  Those are marked: their first group is only a part.
    """
    rest: pa.Table | None = None
    part = False
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        groups = rest.column(0).to_numpy()
        cut = int(np.searchsorted(groups, groups[-1]))
        if cut:
            yield rest.slice(0, cut), part
            rest, part = rest.slice(cut), False
        if most and rest.num_rows > most:
            yield rest, True
            rest, part = rest.slice(0, 1), True
    if rest is not None and rest.num_rows:
        yield rest, part


def _links(table: pa.Table, label: Callable[[int, int], np.ndarray]) -> pa.RecordBatch:
    """Links from each row to the first row with its label; label(a, b) labels the group in rows a to b."""
    groups, keys = table.column(0).to_numpy(), table.column(1).to_numpy()
    cuts = np.append(np.flatnonzero(np.diff(groups, prepend=groups[0] - 1)), len(groups))
    ends: list[list] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
    for a, b in zip(cuts, cuts[1:]):
        if b - a > 1:
            _, first, of = np.unique(label(a, b), return_index=True, return_inverse=True)
            ends[0].append(keys[a:b])
            ends[1].append(keys[a:b][first[of]])
    a, b = map(np.concatenate, ends)
    return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


def _candidates(percent: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, part in _whole_groups(batches, BUCKET_CLASSES):
            counts = np.frombuffer(b"".join(table.column(2).to_pylist()), np.int32).reshape(-1, GROUPS)
            yield _links(table, lambda a, b: np.zeros(b - a) if part and not a else connected(counts[a:b], percent))

    return link


def _verified(percent: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in _whole_groups(slices(batches)):
            elements, bounds = shingle_sets(table.column(2).combine_chunks())
            counts, sizes = count_vectors(elements, bounds), np.diff(bounds)

            def label(a: int, b: int) -> np.ndarray:
                def linked(row: int, rows: np.ndarray) -> np.ndarray:
                    own = elements[bounds[a + row]:bounds[a + row + 1]]
                    parts = [elements[bounds[a + r]:bounds[a + r + 1]] for r in rows]
                    others = np.concatenate(parts)
                    shared = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
                    overlap = np.add.reduceat(shared, np.cumsum([0, *map(len, parts[:-1])]), dtype=np.int64)
                    return overlap >= least_overlap(sizes[a + row], sizes[a + rows], percent)

                return connected(counts[a:b], percent, linked)

            yield _links(table, label)

    return link


def _grouped(rows: DataFrame, group: str) -> DataFrame:
    return rows.repartition(group).sortWithinPartitions(group)


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of docs.

    Two rows are linked when 100 * shared shingles >= percent * all shingles of
    the two; component_id is the smallest doc_id that links reach.  Letter case
    A-Z doesn't count.  A text without words is linked with nothing.  Rows
    without an id take part, but a component is named after them only when none
    of its rows has an id.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64(F.col("doc_id").cast("string"), "text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    profiles = stored(rows.select("doc_id", "row_key", "text").mapInArrow(
        _profiles, f"doc_id {kind}, row_key long, n_shingles long, set_key long, bands array<long>, counts binary"),
        "shingle-profiles")
    classes = stored(profiles.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("counts").alias("counts")), "shingle-classes")
    dealt = classes.select(F.explode("bands").alias("band"), "set_key")
    shared = stored(dealt.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band"), "buckets")
    buckets = dealt.join(shared, "band").join(classes.select("set_key", "counts"), "set_key")
    candidates = _grouped(buckets.select("band", "set_key", "counts"), "band").mapInArrow(
        _candidates(percent), "a long, b long")
    clusters = stored(components(candidates).join(
        classes.select(F.col("set_key").alias("node"), "row_key", "n_shingles"), "node"), "clusters")
    blocks = F.ceil(F.sum("n_shingles") * 2 / CLUSTER_SHINGLES)
    weights = stored(clusters.groupBy("root").agg(F.when(F.sum("n_shingles") > CLUSTER_SHINGLES, blocks).otherwise(1)
                                                  .cast("int").alias("blocks")), "cluster-sizes")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64("root", F.least(own, other), F.greatest(own, other)))
    members = clusters.join(weights, "root").select("row_key", "node", F.explode(pairs).alias("group"))
    links = _grouped(rows.select("row_key", "text").join(members, "row_key").select("group", "node", "text"),
                     "group").mapInArrow(_verified(percent), "a long, b long")
    found = components(links).withColumnRenamed("node", "set_key")
    labelled = classes.select("set_key", "doc_id").join(found, "set_key", "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "set_key"))
    names = stored(labelled.groupBy("root").agg(F.min("doc_id").alias("component_id")), "component-names")
    named = stored(labelled.join(names, "root").select("set_key", "component_id"), "class-names")
    out = profiles.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    return out.join(named, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shingle count and the group of near duplicates that it belongs to."""
    return duplicate_groups(read_table(spark, root, "documents"))
