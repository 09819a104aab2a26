"""Reading the analysis tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; columns and filters are pruned and pushed by the planner."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
