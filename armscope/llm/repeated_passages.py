"""Removing passages that stand in more than one place.

A passage counts as repeated when a window of WINDOW words occurs again
anywhere.  Comparing every window would move far more data than the texts hold,
so the texts are read as a sparse De Bruijn graph: of the word k-mers in each
window the one with the smallest hash is an edge, and the stretch of windows
that share it is the path through that edge.

* A join with what all texts hold at an edge tells whether its path branches.
  Paths that never branch, and always follow one another, are compacted into
  one long path, which stands in several places as a whole.
* Where texts go on differently, the single windows are candidates.
* The graph only knows hashes.  Every candidate is read again at its place in
  the source text, and counts as repeated if the same words stand elsewhere.

Equal windows always share their edge, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.llm.tables import stored, temporary
from armscope.llm.words import Spans, Words, slices, words
from armscope.sources.tables import read_table

WINDOW = 35
KMER = 8
#: A text is known by 128 bits, as two hashes with different seeds.
TEXT = ["text_key", "text_check"]


def text_keys(text: str) -> list[Column]:
    """The columns TEXT of a text column."""
    return [F.xxhash64(text).alias(TEXT[0]), F.xxhash64(F.lit(1), text).alias(TEXT[1])]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    reached, out = 1, values
    while reached < width:
        step = min(reached, width - reached)
        out = np.minimum(out[:-step], out[step:])
        reached += step
    return out


def edges(found: Words, window: int, kmer: int) -> dict[str, np.ndarray]:
    """Edges of all texts, in order: the text's number and the columns of EDGES.

    before is the previous edge (0: the text begins), path is the hash of all
    words in the edge's windows, first and last are the windows' first words.  An edge that recurs within its own windows is seen
    twice, as the windows may equal each other.
    """
    width = window - kmer + 1
    if len(found.hashes) < window:
        return {"text": np.zeros(0, np.int64)}
    spans = Spans(found.hashes)
    places = np.arange(len(found.hashes) - kmer + 1)
    hashes = spans.hashes(places, places + kmer)
    # The place goes into the lowest bits, so the smallest value also says where it is.
    low = np.uint64(63)
    smallest = _smallest(hashes & ~low | places.astype(np.uint64) & low, width)
    windows = np.arange(len(smallest))
    last = np.repeat(found.bounds[1:], found.counts())[:len(windows)]
    windows = windows[windows + window <= last]
    edge = windows + ((smallest[windows] & low).astype(np.int64) - windows) % 64
    text = np.searchsorted(found.bounds, windows, "right") - 1
    starts = np.flatnonzero((np.diff(edge, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    first, end = windows[starts], windows[np.append(starts[1:], len(windows)) - 1]
    edge, text = edge[starts], text[starts]
    padded = np.append(hashes, np.zeros(width, np.uint64))
    again = np.zeros(len(edge), bool)
    for k in range(1, width):
        again |= padded[edge + k] == hashes[edge]
    path = spans.hashes(first, end + window)
    begin = found.bounds[text]
    name = hashes[edge].view(np.int64)
    same = text[1:] == text[:-1]
    return {"text": text, "edge": name, "before": np.append(0, np.where(same, name[:-1], 0)),
            "path": path.view(np.int64), "first": (first - begin).astype(np.int32),
            "last": (end - begin).astype(np.int32), "times": (1 + again).astype(np.int32)}


EDGES = "edge long, before long, path long, first int, last int, times int"
_KEYS = "text_key long, text_check long"


def _rows(columns: dict[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()],
                                      list(columns))


def _keys(batch: pa.RecordBatch, text: np.ndarray) -> dict[str, pa.Array]:
    """The columns TEXT for rows that come from the given texts of the batch."""
    return {k: batch.column(k).take(pa.array(text)) for k in TEXT}


def repeated_paths(texts: DataFrame, window: int = WINDOW, kmer: int = KMER) -> DataFrame:
    """For each text the paths (TEXT, paths) whose edge occurs more than once, in order.

    texts: columns TEXT and text, a row for every place where a text stands.
    A path has its first and last window, whether it is branching, in how many
    places it stands, and whether all of them have the same edge before it.
    """
    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = edges(words(batch.column("text")), window, kmer)
            text = found.pop("text")
            if len(text):
                yield _rows(_keys(batch, text) | found)

    one = lambda c: F.min(c) == F.max(c)
    with temporary(texts.mapInArrow(find_edges, f"{_KEYS}, {EDGES}"), "edges") as found:
        # Edges are counted before rows move to their edge's other rows, and an edge with very many rows can be
        # split between tasks.
        shared = found.groupBy("edge").agg(
            F.sum("times").alias("places"), (~one("path") | (F.max("times") > 1)).alias("branching"),
            one("before").alias("one_before")).where("places > 1")
        with temporary(shared, "shared-edges") as shared:
            path = F.struct("first", "last", "branching", "one_before", "places")
            return stored(found.select(*TEXT, "edge", "first", "last").join(shared, "edge")
                          .groupBy(*TEXT).agg(F.sort_array(F.collect_set(path)).alias("paths")), "repeated-paths")


def compacted(text: np.ndarray, first: np.ndarray, last: np.ndarray, branching: np.ndarray, one_before: np.ndarray,
              places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first and last window of each longest run of paths that stand together wherever they stand.

    If all places of a path follow the same one, and that stands in no more
    places, neither occurs without the other.  Branching paths are left out.
    """
    joined = ((text[1:] == text[:-1]) & (first[1:] == last[:-1] + 1) & ~branching[1:] & ~branching[:-1]
              & one_before[1:] & (places[1:] == places[:-1]))
    begin = np.flatnonzero(np.append(True, ~joined)[:len(text)])
    end = np.append(begin[1:], len(text))[:len(begin)] - 1
    plain = ~branching[begin]
    begin, end = begin[plain], end[plain]
    return text[begin], first[begin], last[end]


def word_digests(found: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Two whole numbers for the words in each range, from the words' bytes with one blank between them."""
    sizes = found.ends - found.starts
    offsets = np.append(0, np.cumsum(sizes + 1))
    joined = np.full(offsets[-1], 32, np.uint8)
    shift = np.repeat(found.starts - offsets[:-1], sizes)
    target = np.arange(len(shift)) + np.repeat(np.arange(len(sizes)), sizes)
    joined[target] = found.data[target + shift]
    view = memoryview(joined)
    digests = b"".join([xxhash.xxh3_128_digest(view[a:b])
                        for a, b in zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())])
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def verified_spans(texts: DataFrame, paths: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each text the word spans (TEXT, spans) of its paths whose words stand in more than one place.

    Reads each span at its place in the source: compacted paths as a whole,
    branching ones window by window.
    """
    def read_places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(batch.column("text"))
            lists = batch.column("paths")
            text = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            first, last, branching, one_before, places = (
                c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
            whole, start, end = compacted(text, first, last, branching, one_before, places)
            text, first, size = text[branching], first[branching], (last - first + 1)[branching]
            single = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            text = np.append(whole, np.repeat(text, size))
            start, end = np.append(start, single), np.append(end, single) + window
            begin = found.bounds[text]
            digests = word_digests(found, begin + start, begin + end)
            yield _rows(_keys(batch, text) | {
                "start": start.astype(np.int32), "end": end.astype(np.int32),
                "words_key": np.ascontiguousarray(digests[:, 0]), "words_check": np.ascontiguousarray(digests[:, 1])})

    spans = texts.join(paths, TEXT).select(*TEXT, "text", "paths").mapInArrow(
        read_places, f"{_KEYS}, start int, end int, words_key long, words_check long")
    same = ["words_key", "words_check"]
    with temporary(spans, "spans") as spans:
        repeated = spans.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        with temporary(repeated, "repeated-words") as repeated:
            return stored(spans.join(repeated, same).groupBy(*TEXT)
                          .agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text for each row of docs.

    Every word that a repeated window covers is removed, in all places where
    the window stands; kept_text holds the others joined by single blanks.
    Repeated rows repeat their texts.  A null text has no words, and a text
    shorter than a window keeps them all.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    rows = rows.select("*", *text_keys("text"))
    texts = rows.select(*TEXT, "text")
    spans = verified_spans(texts, repeated_paths(texts, window), window)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            spans = batch.column(2)
            n = np.diff(spans.offsets.to_numpy())
            ends = np.cumsum(n)
            pairs = spans.flatten()
            starts, stops = pairs.field(0).to_numpy(), pairs.field(1).to_numpy()
            for text, a, b in zip(batch.column(1).cast(pa.binary()).to_pylist(), ends - n, ends):
                found = text.split()  # of bytes: parts at the six ASCII white-space characters
                kept = len(found)
                if b > a:
                    open_spans = (np.bincount(starts[a:b], minlength=kept + 1)
                                  - np.bincount(stops[a:b], minlength=kept + 1))
                    keep = np.cumsum(open_spans)[:kept] == 0
                    total, found = kept, list(compress(found, keep.tolist()))
                    out.append((total, total - len(found), b" ".join(found)))
                else:
                    out.append((kept, 0, b" ".join(found)))
            total, removed, left = zip(*out)
            yield _rows({"doc_id": batch.column(0), "n_words": pa.array(total, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "kept_text": pa.array(left, pa.binary()).cast(pa.string())})

    kind = rows.schema["doc_id"].dataType.simpleString()
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return (rows.join(spans, TEXT, "left").select("doc_id", "text", F.coalesce("spans", empty).alias("spans"))
            .mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, kept_text string"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document are repeated passages, and a fingerprint of the rest."""
    return without_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
