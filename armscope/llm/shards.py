"""Shards of nearly equal size by histogram sort.

Rows are ordered by a hash of their text, then by a hash of their id, so copies
of a text stand together and a split never depends on the input's order.  The
boundaries between shards are found by counting: bytes are summed per range of
keys, and only ranges in which a boundary still misses its target by more than
the tolerance are cut finer and counted again.  The rows themselves move once,
after all boundaries are known.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armscope.llm.tables import stored
from armscope.sources.tables import read_table

#: A boundary may miss its target by this share of a shard (between shards) or of a block (within one).
TOLERANCE = 0.002
BLOCK_TOLERANCE = 0.15
#: Each shard is sorted in blocks of about this many bytes, at most MAX_BLOCKS in all.
BLOCK_BYTES = 16 << 20
MAX_BLOCKS = 4096
#: Key bits counted more in each round: the text's hash first, then the id's.
STEP_BITS = 16


def _prefix(hashes: tuple[Column, Column], bits: int) -> list[Column]:
    """The first `bits` of the 128-bit key, as two whole numbers in key order."""
    first, second = hashes
    return [F.shiftright(first, max(0, 64 - bits)), F.shiftright(second, min(63, 128 - bits)) if bits > 64
            else F.lit(0).cast("long")]


def find_splitters(keys: DataFrame, targets: list[tuple[float, float]]) -> list[tuple[int, int]]:
    """For each target (bytes below it, allowed miss) the key boundary whose exact bytes below come closest.

    keys: columns text_hash, id_hash, size.  A boundary is the lowest key above
    it.  Rounds end when all targets are met or the whole key has been counted;
    rows with equal text and id can't be parted.
    """
    hashes = (F.col("text_hash"), F.col("id_hash"))
    found: list[tuple[int, int] | None] = [None] * len(targets)
    ranges = {None: (0, list(range(len(targets))))}  # key range -> bytes below it, targets within
    for bits in range(STEP_BITS, 129, STEP_BITS):
        rows = keys
        if None not in ranges:
            outer = keys.sparkSession.createDataFrame([(*r, i) for i, r in enumerate(ranges)], "a long, b long, r int")
            a, b = _prefix(hashes, bits - STEP_BITS)
            rows = keys.join(F.broadcast(outer), (a == outer.a) & (b == outer.b))
        else:
            rows = keys.withColumn("r", F.lit(0))
        p, q = _prefix(hashes, bits)
        counted = rows.groupBy("r", p.alias("p"), q.alias("q")).agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
        parts: dict[int, list] = {}
        for r, *part in sorted(counted):
            parts.setdefault(r, []).append(part)
        following = {}
        for r, (below, inside) in enumerate(ranges.values()):
            edges = np.concatenate([[below], below + np.cumsum([n for _, _, n, _ in parts[r]])])
            for t in inside:
                target, miss = targets[t]
                k = min(bisect.bisect_right(edges, target), len(parts[r])) - 1  # the target lies in part k
                near = k if target - edges[k] <= edges[k + 1] - target else k + 1
                start = parts[r][min(near, len(parts[r]) - 1)][:2]
                if near == len(parts[r]):  # all rows of the range stay below
                    found[t] = _above(parts[r][-1][:2], bits)
                else:
                    found[t] = _lowest(start, bits)
                if abs(edges[near] - target) > miss and parts[r][k][3] > 1 and bits < 128:
                    following.setdefault(tuple(parts[r][k][:2]), (int(edges[k]), []))[1].append(t)
        if not following:
            break
        ranges = following
    return found


def _lowest(prefix: tuple[int, int], bits: int) -> tuple[int, int]:
    """The smallest key with this prefix."""
    if bits <= 64:
        return prefix[0] << (64 - bits), -1 << 63
    return prefix[0], prefix[1] << (128 - bits)


def _above(prefix: tuple[int, int], bits: int) -> tuple[int, int]:
    """The smallest key after all with this prefix."""
    if bits <= 64:
        return (prefix[0] + 1) << (64 - bits), -1 << 63
    first, second = prefix[0], (prefix[1] + 1) << (128 - bits)
    return (first, second) if second < 1 << 63 else (first + 1, -1 << 63)


def _block_of(splitters: list[tuple[int, int]]):
    """A column function: how many splitters are at or below a row's key."""
    top = (1 << 63) - 1
    firsts = np.array([min(a, top) for a, _ in splitters], np.int64)
    seconds = np.array([b if a <= top else top for a, b in splitters], np.int64)

    @F.pandas_udf("int")
    def block(first: pd.Series, second: pd.Series) -> pd.Series:
        a, b = first.to_numpy(), second.to_numpy()
        n = np.searchsorted(firsts, a, "left")
        for shared in np.unique(firsts[np.isin(firsts, a)]):
            rows = a == shared
            n[rows] += np.searchsorted(seconds[firsts == shared], b[rows], "right")
        return pd.Series(n.astype(np.int32))

    return block


def sharded(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text",
            tolerance: float = TOLERANCE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All rows of docs as columns doc_id, text, size, shard, slot; shards differ little in bytes.

    size is the text's UTF-8 bytes plus 1 (null: 1).  slot numbers a shard's
    rows from 0 without gaps, in key order.  Copies of a text share a shard
    unless a boundary within the tolerance needs to part them.  An empty table
    gives no rows; with fewer rows than shards some shards stay empty.
    """
    spark = docs.sparkSession
    text_hash, id_hash = F.xxhash64(F.coalesce(docs[text], F.lit(""))), F.xxhash64(docs[doc_id].cast("string"))
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"),
                       (F.coalesce(F.octet_length(docs[text]), F.lit(0)) + 1).cast("long").alias("size"),
                       text_hash.alias("text_hash"), id_hash.alias("id_hash"))
    keys = stored(rows.select("text_hash", "id_hash", "size"), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, min(math.ceil(total / shards / block_bytes), MAX_BLOCKS // shards))
    blocks = shards * per_shard
    targets = [(total * i / blocks, total / shards * tolerance if i % per_shard == 0
                else total / blocks * BLOCK_TOLERANCE) for i in range(1, blocks)]
    splitters = sorted(find_splitters(keys, targets)) if total else []
    block = _block_of(splitters)("text_hash", "id_hash")
    counts = dict(keys.groupBy(block.alias("block")).count().collect())
    starts, slot = [], 0
    for b in range(blocks):
        slot = slot if b % per_shard else 0
        starts.append((b, b // per_shard, slot))
        slot += counts.get(b, 0)
    places = spark.createDataFrame(starts, "block int, shard int, first long")
    order = Window.partitionBy("block").orderBy("text_hash", "id_hash")
    return (rows.withColumn("block", block).withColumn("n", F.row_number().over(order))
            .join(F.broadcast(places), "block")
            .select("doc_id", "text", "size", "shard", (F.col("first") + F.col("n") - 1).alias("slot")))


def byte_balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard (0 to 7) and slot of every document, with its text's size and checksum."""
    placed = sharded(read_table(spark, root, "documents"), 8)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
