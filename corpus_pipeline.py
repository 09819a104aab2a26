"""From raw documents to token ids for training: five stages, each a table that the next one reads.

A stage takes (spark, docs, folder of the source tables) and returns the
documents it keeps, with the columns they came with; the last returns token
ids.  Extra columns pass through unchanged.  Documents with a null text count
as empty.  Each row is a document of its own, also where rows repeat an id or
have none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.llm.benchmark_leaks import with_leaks
from armscope.llm.near_duplicates import duplicate_groups
from armscope.llm.personal_data import redacted, with_personal_data
from armscope.llm.pieces import encoded
from armscope.llm.quality import THRESHOLD, scored, trained_on
from armscope.llm.tables import stored
from armscope.sources.tables import read_table


def unused(docs: DataFrame, name: str) -> str:
    """A column name that docs doesn't have, so that no column of theirs is lost."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_poor_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    weights = trained_on(docs, read_table(spark, root, "labels"))
    score = unused(docs, "score")
    return scored(docs, weights, score=score).where(F.col(score) >= THRESHOLD).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates keep one row: that with the smallest id, or any one where ids are equal or missing."""
    row = unused(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = duplicate_groups(numbered.select(place.alias("place"), "text"), "place")
    others = groups.where("doc_id.row != component_id.row").select(F.col("doc_id.row").alias(row))
    return numbered.join(stored(others, "near-duplicates"), row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the evaluation benchmark."""
    leaks = unused(docs, "leaks")
    found = with_leaks(docs, read_table(spark, root, "benchmark"), leaks=leaks)
    return found.where(F.size(leaks) == 0).drop(leaks)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind; n_chars, where there is one, follows the new text."""
    spans = unused(docs, "spans")
    found = with_personal_data(docs, spans=spans)
    found = found.withColumn("text", redacted(F.col("text"), F.col(spans))).drop(spans)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(kind))
    return found.select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, the source bytes of each token, and the text that the ids give back."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under root."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name}")
    return docs
