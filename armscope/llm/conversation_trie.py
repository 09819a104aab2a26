"""A prefix tree of conversations: which openings are shared, and how much text sharing saves.

Every distinct sequence of first turns is a node.  Its key combines hashes of
the turns with their places, so a turn's row yields both its node's key and the
parent's, and no conversation has to be gathered to find its nodes.

Totals over subtrees climb in bands of a fixed number of levels.  Within its
band a node adds to each node above it.  The totals at the tops of the bands
then form a tree of their own, so deeper bands are folded the same way: a node
is copied at most BAND times per step, and the steps grow with the logarithm
of the depth.  A node finds the nodes above it on the path of its first
conversation, so a popular opening is never a join key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.llm.running import SUM, XOR, looked_up, running
from armscope.llm.tables import stored

#: Levels of a band.
BAND = 8
#: Turns of one conversation that are numbered together.
PART_TURNS = 1024
#: Conversation ids joined into one text before they are hashed in order.
ENDS_RANGE = 4096


def numbered_turns(turns: DataFrame, *ties: str) -> DataFrame:
    """turns with their place in the conversation, from 1, as the column `place`.

    Turns without a number come first; equal numbers follow the order of the
    columns `ties`.  Rows without a conv_id belong to no conversation and go.
    """
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1 << 62)).cast("long")
    order = [F.col("turn").asc_nulls_first(), *ties]
    return running(turns.where(F.col("conv_id").isNotNull()), ["conv_id"], part, order, SUM, place=F.lit(1))


def paths(turns: DataFrame) -> DataFrame:
    """For each turn the node that it leads to (a, b), the node before it (pa, pb), its place and its characters."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = stored(turns.select("conv_id", "turn", F.xxhash64(role, text).alias("x"),
                               F.xxhash64(F.lit("b"), text, role).alias("y"),
                               F.length(text).cast("long").alias("chars")), "turn-digests")
    placed = stored(numbered_turns(said, "x", "y").select(
        "conv_id", "place", "chars", F.xxhash64("place", "x", "y").alias("x"), F.xxhash64("y", "place", "x").alias("y")),
        "turn-places")
    keyed = running(placed, ["conv_id"], F.floor(F.col("place") / PART_TURNS), ["place"], XOR, a=F.col("x"), b=F.col("y"))
    return keyed.select("conv_id", "place", "chars", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("pa"),
                        F.col("b").bitwiseXOR(F.col("y")).alias("pb"))


def _climb(units: DataFrame, on: DataFrame, step: int, band: int, upto: Column) -> DataFrame:
    """What units add to the nodes above them in the band that holds the place `upto`, that place included.

    Of each path every step-th node counts.  A result is named by the smallest
    conversation that added to it.
    """
    def band_of(place: Column) -> Column:
        return F.floor((place - 1) / (step * band))

    above = on.where((F.col("place") - 1) % step == 0).select(
        F.col("conv_id").alias("member"), band_of(F.col("place")).alias("band"), "place", "a", "b")
    units = units.select("conv_id", upto.alias("upto"), band_of(upto).alias("band"), "n_leaves", "saved_tokens")
    reached = above.join(units, (above.member == units.conv_id) & (above.band == units.band) & (above.place <= units.upto))
    return _added(reached)


def _added(parts: DataFrame) -> DataFrame:
    return parts.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("place").alias("place"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def subtree_totals(nodes: DataFrame, on: DataFrame, depth: int, band: int = BAND) -> DataFrame:
    """n_leaves and saved_tokens summed over each node's subtree; columns a, b, conv_id, place and these two.

    nodes has the nodes' own values, on the paths of all conversations, and
    depth is the longest path.
    """
    levels, step, units = [], 1, nodes
    while True:
        within = stored(_climb(units, on, step, band, F.col("place")), "trie-bands")
        levels.append((step, within))
        if depth <= step * band:
            break
        step *= band
        units = within.where((F.col("place") - 1) % step == 0)
    whole = levels.pop()[1]
    while levels:
        step, within = levels.pop()
        below = whole.where("place > 1")
        whole = stored(_added(within.unionByName(_climb(below, on, step, band, F.col("place") - step))), "trie-totals")
    return whole


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its rows' texts joined by commas; rows come sorted by node."""
    node, digest = None, None
    for batch in batches:
        out = []
        for a, b, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (a, b) != node:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), r)) for r in out], _DIGESTS)
    if node:
        yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}], _DIGESTS)


_DIGESTS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each node (a, b): decimal ids, ascending, joined by commas.

    Ids are joined in ranges first, so that even a node where a third of all
    conversations end is hashed from few rows, one after the other.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    ranges = ends.groupBy("a", "b", F.floor(F.col("conv_id") / ENDS_RANGE).alias("range")).agg(F.array_join(ids, ",").alias("ids"))
    return (ranges.repartition("a", "b").sortWithinPartitions("a", "b", "range").select("a", "b", "ids")
            .mapInArrow(_digests, "a long, b long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per node of the prefix tree of conversations; see the columns below.

    turns has the columns conv_id (a whole number), turn, role and text; null
    roles and texts are empty.  conversations may name further ones, without
    turns.  Turns are ordered as in numbered_turns, repeated rows are repeated
    turns, and other columns are ignored.  Without any conversation there are
    no rows, otherwise at least the root.

    conv_id is the smallest conversation that starts with the node's turns,
    depth their number, and parent_conv_id the parent's conv_id.  n_convs counts
    those conversations, n_children the next nodes, n_leaves the nodes without
    children in the subtree.  saved_tokens adds up, over the subtree, the
    characters of each node's last text times the conversations that needn't
    repeat it.  ends_sha256 identifies the conversations that end here.
    """
    on = stored(paths(turns), "turn-paths")
    ends = on.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "place").alias("node")).select("conv_id", "node.*")
    if conversations is not None:
        silent = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))
    ends = stored(ends, "conversation-ends")
    said = on.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.max("place").alias("place"), F.count(F.lit(1)).alias("n_convs"),
        F.max("chars").alias("chars"), F.max("pa").alias("pa"), F.max("pb").alias("pb"))
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
            .selectExpr("0L as a", "0L as b", "conv_id", "0L as place", "n_convs", "0L as chars",
                        "cast(null as long) as pa", "cast(null as long) as pb"))
    nodes = stored(said.unionByName(root), "trie-nodes")
    children = nodes.groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}), "trie-nodes")
    n, depth = nodes.agg(F.count(F.lit(1)), F.max("place")).first()
    inner = nodes.where("place > 0")
    totals = subtree_totals(inner, on, depth or 0, band).select("a", "b", "n_leaves", "saved_tokens")
    if n:
        totals = totals.unionByName(nodes.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
                                    .selectExpr("0L as a", "0L as b", "n_leaves", "saved_tokens"))
    whole = (nodes.drop("n_leaves", "saved_tokens").join(totals, ["a", "b"])
             .join(ends_digests(ends), ["a", "b"], "left"))
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = looked_up(whole.where("place > 0"), parents, ["pa", "pb"], "n_children", n)
    top = whole.where("place = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below.unionByName(top).select(
        "conv_id", F.col("place").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
