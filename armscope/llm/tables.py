"""Intermediate tables of the text operators, kept where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from armscope.sources.results import work_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write df as Parquet into a new shared folder and read it back.

    Later steps then start from files instead of recomputing df, also after an
    executor is lost.
    """
    path = work_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """Like stored, for a table that only the block needs: its new folder is removed when the block ends.

    Results of the block must be written before it ends, as stored does.
    """
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(work_folder(spark, job))
    try:
        df.write.parquet(folder.toString())
        yield spark.read.schema(df.schema).parquet(folder.toString())
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
