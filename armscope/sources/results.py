"""Publishing analysis results as Parquet tables.

Three layouts, each chosen so that a rerun or a lost executor can never leave
a half-written or doubled result behind:

* :func:`publish_experiments` / :func:`read_published` keep a table partitioned
  by experiment.  Each run writes its own subfolder and then records, for every
  experiment it covers, that this run now holds its rows.  A rerun therefore
  replaces exactly its own experiments, also when it finds no rows for them,
  and a write that died midway is never read, even where renames aren't atomic.
* :func:`publish_version` / :func:`read_latest` keep a small table as
  numbered versions (a ``version`` partition column).  A merge writes the next
  version in one job; readers only ever see the newest committed version.

Spark's file commit protocol moves a job's output into place only when the
whole job succeeds, so a failed or killed write leaves no visible rows.

Where results go: :func:`work_folder` returns a fresh folder under the shared
folder the session names in ``spark.checkpoint.dir``.  A session on one machine
may leave it unset and uses the SQL warehouse folder; on a cluster that folder
may be local to each machine, so a missing setting is an error there.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and published results of this session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext (Spark Connect)
            folder = None
    if not folder:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under :func:`shared_folder`."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/armscope/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back, so that later steps start from its files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def publish_partitioned(df: DataFrame, path: str, partition_by) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it contains."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def publish_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as version ``version`` of the table at ``path``.

    The rows go into a new ``version`` partition; then the version number is
    appended to ``<path>/_versions`` (a folder the Parquet reader skips).  A
    version counts as committed only once that record exists, so an empty
    version is still a version, and a write that died midway is never read.
    """
    publish_partitioned(df.withColumn("version", F.lit(int(version))), path, ("version",))
    (df.sparkSession.createDataFrame([(int(version),)], "version int")
     .write.mode("append").parquet(f"{path}/_versions"))


def latest_version(spark: SparkSession, path: str) -> int:
    """Newest committed version at ``path``; 0 when there is none."""
    log = read_if_exists(spark, f"{path}/_versions")
    if log is None:
        return 0
    v = log.agg(F.max("version")).first()[0]
    return int(v or 0)


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest committed version (of the given schema), without the ``version`` column."""
    v = latest_version(spark, path)
    full = T.StructType(schema.fields + [T.StructField("version", T.IntegerType())])
    return spark.read.schema(full).parquet(path).where(F.col("version") == v).drop("version")


_COMMITS = "experiment_id string, run string, number long"


def _current_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """The run that holds each committed experiment's rows: experiment_id, run, number."""
    log = read_if_exists(spark, f"{path}/_commits", _COMMITS)
    if log is None:
        return None
    return log.groupBy("experiment_id").agg(F.max_by("run", "number").alias("run"), F.max("number").alias("number"))


def publish_experiments(df: DataFrame, path: str, experiment_ids: Iterable[str]) -> None:
    """Make ``df`` the published rows of the given experiments; those without a row in it have none afterwards.

    Rows of other experiments in ``df`` aren't published.
    """
    spark, ids, run = df.sparkSession, sorted(set(experiment_ids)), uuid.uuid4().hex
    (df.where(F.col("experiment_id").isin(ids)).withColumn("run", F.lit(run))
     .write.mode("append").partitionBy("experiment_id", "run").parquet(path))
    current = _current_runs(spark, path)
    number = 1 + ((current.agg(F.max("number")).first()[0] or 0) if current is not None else 0)
    (spark.createDataFrame([(i, run, number) for i in ids], _COMMITS).coalesce(1)
     .write.mode("append").parquet(f"{path}/_commits"))


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of all experiments published at ``path``, with the columns of ``schema``."""
    current = _current_runs(spark, path)
    if current is None:
        return spark.createDataFrame([], schema)
    full = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
    rows = spark.read.schema(full).parquet(path)
    return rows.join(current, ["experiment_id", "run"], "left_semi").select(*schema.names)


def committed_experiments(spark: SparkSession, path: str) -> set[str]:
    """Ids of the experiments published at ``path`` (a small set: one per experiment)."""
    current = _current_runs(spark, path)
    return set() if current is None else {r.experiment_id for r in current.collect()}
