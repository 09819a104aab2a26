"""Documents that hold items of an evaluation benchmark, also when edited.

Seeds are pairs of words that stand close together in an item.  When a text keeps
at least half of an item's words, however the changed ones are spread, a certain
number of neighbours among the kept words are at most two places apart, so the
copy shows that many seeds.  Stretches of text with fewer are left alone, which
also disposes of pairs that are common everywhere.  The others are aligned with
the item (Smith-Waterman), and the share of the item's words found in order is
the coverage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.llm.passages import PassageIndex
from armscope.llm.words import Words, slices, words
from armscope.sources.tables import read_table

#: A document holds an item when it has this share of the item's words in order, and two of them at least.
MIN_COVERAGE = 0.5
#: Places between the words of a seed: in the item, and in a text, where more words may have come between them.
ITEM_GAPS, TEXT_GAPS = (1, 2), (1, 2, 3)
#: Items looked for in one pass over the documents; more items take more passes.
BLOCK_ITEMS = 5_000
#: Counters for seeds that stand close together; SPREAD deals neighbouring texts and items to distant ones.
COUNTERS, SPREAD = (1 << 22) - 3, 7919


def _pairs(found: Words, gap: int) -> np.ndarray:
    """Hash of each word with the one so many places on; the last ones of a text are paired with another text's."""
    return found.hashes[:-gap] * np.uint64(3) + found.hashes[gap:]


class ItemIndex(PassageIndex):
    """Items by their seeds; items of a single word are in no text."""

    def __init__(self, found: Words, least: float = MIN_COVERAGE):
        owner = np.repeat(np.arange(len(found.bounds) - 1), found.counts())
        starts = [np.flatnonzero(owner[:-gap] == owner[gap:]) for gap in ITEM_GAPS]
        seeds = np.concatenate([_pairs(found, gap)[first] for gap, first in zip(ITEM_GAPS, starts)])
        starts = np.concatenate(starts)
        owners = owner[starts]
        passages = [found.hashes[a:b] for a, b in zip(found.bounds, found.bounds[1:])]
        super().__init__(passages, 2, seeds, owners, starts - found.bounds[owners])
        n = found.counts()
        kept = np.maximum(np.ceil(least * n), 2)
        # Of the kept - 1 steps between kept words at most half of the lost words' number are longer than two places.
        # Half of the rest may be hidden by words put in between.
        self.seeds_needed = np.maximum(1, np.ceil((kept - 1 - (n - kept) / 2) / 2)).astype(np.int64)

    def _hits(self, found: Words) -> np.ndarray:
        rows = [np.zeros((0, 4), np.int64)]
        for gap in TEXT_GAPS:
            hashes = _pairs(found, gap)
            starts = np.flatnonzero(self._maybe[hashes >> np.uint64(44)])
            text = np.searchsorted(found.bounds, starts, "right") - 1
            within = starts + gap < found.bounds[text + 1]
            starts, text = starts[within], text[within]
            first, last = (np.searchsorted(self.seeds, hashes[starts], side) for side in ("left", "right"))
            n = last - first
            entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            rows.append(np.stack([np.repeat(text, n), self.owners[entry], np.repeat(starts, n) - self.places[entry],
                                  self.places[entry]], 1))
        rows = np.concatenate(rows)
        # Few seeds stand close to enough others of their item.  What shares a counter by chance only counts more.
        lengths = np.array([len(p) for p in self.passages])
        spot = (rows[:, 0] * len(self.passages) + rows[:, 1]) * SPREAD + rows[:, 2] // lengths[rows[:, 1]]
        counts = np.bincount(spot % COUNTERS, minlength=COUNTERS)
        close = sum(counts[(spot + d) % COUNTERS] for d in (-1, 0, 1))
        rows = rows[close >= self.seeds_needed[rows[:, 1]]]
        if not len(rows):
            return rows[:, :3]
        # One number per row sorts much faster than four.
        longest = int(lengths.max())
        sizes = len(self.passages), len(found.hashes) + longest, longest
        text, owner, shift, place = rows.T
        key = np.unique(((text * sizes[0] + owner) * sizes[1] + shift + longest) * sizes[2] + place)
        key, place = np.divmod(key, sizes[2])
        pair, shift = np.divmod(key, sizes[1])
        text, owner = np.divmod(pair, sizes[0])
        new = np.ones(len(pair), bool)
        new[1:] = (pair[1:] != pair[:-1]) | (shift[1:] - shift[:-1] > lengths[owner[1:]] // 2)
        group = np.cumsum(new) - 1
        # A seed counts once for each place in the item.
        seen = np.unique(group * longest + place) // longest
        enough = np.bincount(seen)[group] >= self.seeds_needed[owner]
        return np.stack([text, owner, shift - longest], 1)[enough]


def with_leaks(docs: DataFrame, items: DataFrame, text: str = "text", leaks: str = "leaks",
               min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """All rows and columns of docs with a column that lists the benchmark items found in the text.

    items has the columns item_id and text.  Each entry names the item, its
    coverage, and the bytes of the text that it takes.
    Letter case A-Z doesn't count.  Items of one word are not
    looked for, since that is no evidence; null or empty texts hold none.  A column of docs that already has the
    name of the new one is replaced.
    """
    docs = docs.drop(leaks)
    item_type = items.schema["item_id"].dataType.simpleString()
    kind = f"array<struct<item_id:{item_type},coverage:double,start:int,end:int>>"
    items = items.select("item_id", "text").where(F.col("text").isNotNull())
    blocks = -(-items.count() // BLOCK_ITEMS)
    out = docs.withColumn(leaks, F.array().cast(kind))
    position, entry = docs.columns.index(text), len(docs.columns)
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        if not chosen.num_rows:
            continue
        index = ItemIndex(words(chosen["text"].combine_chunks(), lower=True), min_coverage)
        sent = docs.sparkSession.sparkContext.broadcast((index, chosen["item_id"].to_pylist()))

        def find(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index, ids = sent.value
            for batch in slices(batches, text):
                rows = batch.column(entry).to_pylist()
                for f in index.find(words(batch.column(position), lower=True), min_coverage):
                    if f.equal > 1:
                        rows[f.text].append({"item_id": ids[f.passage], "coverage": f.coverage,
                                             "start": f.start, "end": f.end})
                yield pa.RecordBatch.from_arrays([*batch.columns[:entry], pa.array(rows, batch.column(entry).type)],
                                                 batch.schema.names)

        out = out.mapInArrow(find, out.schema)
    return out


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, with its coverage and place."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return (with_leaks(docs, read_table(spark, root, "benchmark"))
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))
