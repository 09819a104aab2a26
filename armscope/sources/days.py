"""Telemetry tables kept by day, to which late rows are added without touching other days.

A table is a folder of Parquet files partitioned by ``day`` and, within it, by
``load``: rows that arrive together form a load with its own number.  Adding a
load writes new files only into the days that its rows belong to.  A load counts
once a record in ``<path>/_loads`` names it, so a write that died midway is never
read, and loading the same number again does nothing.

A row's day is what its ``date`` text names; rows whose date is no real day
written ``yyyy-MM-dd`` share the partition without a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armscope.functions.columns import parsed_day
from armscope.sources.results import read_if_exists

_LOADS = "load int"
PARTITIONS = [T.StructField("day", T.DateType()), T.StructField("load", T.IntegerType())]


def committed_loads(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete loads of the table at ``path``."""
    log = read_if_exists(spark, f"{path}/_loads", _LOADS)
    return [] if log is None else sorted(r.load for r in log.select("load").distinct().collect())


def add_load(rows: DataFrame, path: str, load: int) -> bool:
    """Add rows to the table at ``path`` as the given load; False where that load is already complete.

    Partitions are balanced by size before the write, so a busy day is written
    by many tasks and quiet days don't end in many small files.
    """
    spark = rows.sparkSession
    if load in committed_loads(spark, path):
        return False
    (rows.withColumn("day", parsed_day()).withColumn("load", F.lit(int(load))).hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "load").parquet(path))
    spark.createDataFrame([(int(load),)], _LOADS).coalesce(1).write.mode("append").parquet(f"{path}/_loads")
    return True


def read_days(spark: SparkSession, path: str, schema: T.StructType, first: dt.date | None = None,
              last: dt.date | None = None) -> DataFrame:
    """Rows of all complete loads with the columns of ``schema``, ``day`` and ``load``.

    With bounds only the folders of those days are read.
    """
    rows = spark.read.schema(T.StructType([*schema.fields, *PARTITIONS])).parquet(path)
    rows = rows.where(F.col("load").isin(committed_loads(spark, path)))
    if first is not None:
        rows = rows.where(F.col("day") >= F.lit(first))
    return rows if last is None else rows.where(F.col("day") <= F.lit(last))


def rows_by_day(table: DataFrame) -> DataFrame:
    """day, rows, and late_rows: how many of them came with a later load than the first."""
    return table.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("load") > 1, F.lit(1))).alias("late_rows"))
