"""A quality classifier: logistic regression over hashed word n-grams.

Features are runs of one to three words, with punctuation as words of its own.
A word that repeats an earlier one of its run counts as a repetition, whatever
the word, so the model recognises repetitive texts in any language.  A score is
a sparse dot product of a text's feature frequencies and the weights.

Training updates follow the regularised leader.  Labelled texts are dealt into
a fixed number of shards; each pass trains all shards at once from the same
state, and the driver averages the shards' states, whose size is fixed.  With few labelled texts a pass
goes over them again and again, so that the number of updates stays the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.llm.tables import stored
from armscope.llm.words import mixed, slices, words
from armscope.sources.tables import read_table

#: Weights of the model; a text's n-grams share them by hash.
FEATURES = 1 << 18
#: At most about this many labelled texts are used for training, chosen by a hash of their id.
TRAINING_ROWS = 12_000
SHARDS = 6
PASSES = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.002
THRESHOLD = 0.3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts, and the bounds of each text's own.

    Every text also has one constant feature, number 0, so a text without words
    has a score as well.  Values are shares of the text's n-grams of the same
    length, with a square root that keeps rare ones visible.
    """
    found = words(texts, lower=False, symbols=True)
    h, n = found.hashes, len(found.hashes)
    text_of = np.repeat(np.arange(len(texts)), found.counts())
    grams, owners = [np.zeros(len(texts), np.uint64)], [np.arange(len(texts))]
    again = np.uint64(7)
    for size in (1, 2, 3):
        starts = np.flatnonzero(text_of[:n - size + 1] == text_of[size - 1:]) if n >= size else np.zeros(0, int)
        parts = [h[starts + k] for k in range(size)]
        key = parts[0] if size == 1 else np.where(parts[0] == parts[1], again, parts[0])
        for k in range(1, size):
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + np.where(parts[k] == parts[k - 1], again, parts[k]))
        grams.append(mixed(key + np.uint64(size)) % np.uint64(FEATURES - 1) + np.uint64(1))
        owners.append(text_of[starts])
    keys = np.concatenate(owners).astype(np.int64) * FEATURES + np.concatenate(grams).astype(np.int64)
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(np.append(first, len(keys)))
    owner, feature = np.divmod(keys[first], FEATURES)
    share = counts / np.maximum(1, found.counts())[owner]
    values = np.where(feature == 0, 1.0, np.sqrt(share))
    return feature, values, np.searchsorted(owner, np.arange(len(texts) + 1))


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that follow the regularised leader, given summed gradients z and squared gradients n."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(labelled: DataFrame, passes: int = PASSES, max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from columns doc_id, text and label (0 or 1; other labels are left out).

    At most about max_rows rows are read closely: rows are kept by a hash of
    their id, evenly over the table.  Only the state of the model, whose size is
    fixed, passes through the driver.  Without labelled rows all weights are 0,
    and every score is 0.5.
    """
    spark = labelled.sparkSession
    labelled = labelled.where(F.col("label").isin(0, 1) & F.col("text").isNotNull())
    counts = dict(labelled.groupBy(F.col("label").cast("int")).count().collect())
    rows = sum(counts.values())
    weight = {label: rows / len(counts) / n for label, n in counts.items()}  # both labels count alike in all
    share = min(1.0, max_rows / max(1, rows))
    repeats = max(1, round(max_rows / max(1, rows)))
    place = F.xxhash64(F.col("doc_id").cast("string"), F.lit("training"))
    sample = stored(labelled.where(F.pmod(place, F.lit(1_000_000)) < int(share * 1_000_000))
                    .select(F.pmod(place, F.lit(SHARDS * 1_000_000)).alias("at"), F.col("label").cast("int"), "text")
                    .select((F.col("at") / 1_000_000).cast("int").alias("shard"), "at", "label", "text"), "quality-sample")
    state = np.zeros((2, FEATURES))

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        for batch in slices(batches):
            feature, values, bounds = features(batch.column(2))
            for shard, label, a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), bounds, bounds[1:]):
                yield shard, label, feature[a:b], values[a:b]

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, found in groupby(examples(batches), itemgetter(0)):
            z, n = state_sent.value.copy()
            for _, label, i, x in found if repeats == 1 else chain.from_iterable(repeat(list(found), repeats)):
                w = _weights(z[i], n[i])
                g = (_sigmoid(w @ x) - label) * weight[label] * x
                z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
                n[i] += g * g
            learnt = np.stack([z, n]).astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([learnt], pa.binary())],
                                             ["shard", "state"])

    for _ in range(passes):
        state_sent = spark.sparkContext.broadcast(state)
        learnt = (sample.repartition(SHARDS, "shard").sortWithinPartitions("shard", "at").select("shard", "label", "text")
                  .mapInArrow(learn, "shard int, state binary").toArrow().sort_by("shard"))
        if learnt.num_rows:
            state = np.mean([np.frombuffer(s, np.float32).reshape(2, FEATURES) for s in learnt["state"].to_pylist()], 0,
                            np.float64)
    return _weights(*state)


def scored(docs: DataFrame, weights: np.ndarray, text: str = "text", score: str = "score") -> DataFrame:
    """All rows and columns of docs with a column of scores from 0 to 1; higher is better.

    A null or empty text gets the score of a text without features.  A column
    that already has the name of the new one is replaced.
    """
    docs = docs.drop(score)
    position, sent = docs.columns.index(text), docs.sparkSession.sparkContext.broadcast(weights)

    def score_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            feature, values, bounds = features(batch.column(position))
            sums = np.add.reduceat(sent.value[feature] * values, bounds[:-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_sigmoid(sums))], [*batch.schema.names, score])

    return docs.mapInArrow(score_batch, docs.withColumn(score, F.lit(0.5)).schema)


def held_out(doc_id: Column) -> Column:
    """One fifth of the ids, never trained on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def trained_on(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learnt from the quality labels of all documents but the held-out fifth."""
    labels = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return train(docs.select("doc_id", "text").join(labels, "doc_id"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and prediction of every document; held_out marks those whose labels were not used."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    weights = trained_on(docs, read_table(spark, root, "labels"))
    return scored(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
