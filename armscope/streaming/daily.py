"""Daily counts and the experiment report maintained as telemetry arrives.

Rows may arrive in any order and days late, and none may be dropped for
lateness, so no watermark is used: exact distinct counts keep one state entry
per (arm, day, session) in the state store (use the RocksDB provider for large
state).  Each streaming query runs in update mode: a micro-batch emits only
the keys it changed, and :class:`ChangelogSink` writes them into a
``batch_id`` partition of a changelog table.  Replaying a batch after a
failure overwrites that same partition, so nothing is counted twice; the
current value of a key is its row from the newest batch
(:func:`latest_values`).  Progress and state live in checkpoint folders, so a
restarted query resumes after the last committed batch.

The report itself is a small batch step over the resolved daily counts, so it
can be refreshed after any trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.functions.columns import parsed_day, usable_session_id
from armscope.operators.cohort import eligible_interactions, eligible_sessions
from armscope.operators.metrics import event_rates, navigation_only_rate
from armscope.plans.report import report_from_rates
from armscope.sources import results
from armscope.sources.tables import read_table
from armscope.spec import Experiment, validated_experiment

DEFAULT_EXPERIMENT = "exp-011-topsite-tiles"


class ChangelogSink:
    """foreachBatch sink appending each micro-batch's changed rows as its own partition."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        results.publish_partitioned(batch.withColumn("batch_id", F.lit(int(batch_id))), self.path, ("batch_id",))


def latest_values(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """Current value of every key: its row from the newest batch of the changelog."""
    log = results.read_if_exists(spark, path)
    if log is None:
        return None
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def _daily_counts(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current sessions per key; no rows when the stream has not found any."""
    found = latest_values(spark, path, keys)
    if found is None:
        kinds = [f"{k} {'date' if k == 'day' else 'string'}" for k in keys]
        return spark.createDataFrame([], ", ".join([*kinds, "sessions long"]))
    return found.select(*keys, "sessions")


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet files of table ``name`` under ``root`` read as a stream."""
    schema = read_table(spark, root, name).schema
    return spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def _start(df: DataFrame, changelog: str, checkpoint: str):
    return (df.writeStream.outputMode("update").foreachBatch(ChangelogSink(changelog))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _run(df: DataFrame, changelog: str, checkpoint: str) -> None:
    _start(df, changelog, checkpoint).awaitTermination()


def session_counts_stream(sessions: DataFrame, experiment: Experiment) -> DataFrame:
    """Streaming distinct sessions per (arm, day): de-duplicate ids per day, then count."""
    keys = ["arm", "day"]
    return (eligible_sessions(sessions, experiment).select(*keys, "session_id")
            .dropDuplicates([*keys, "session_id"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions")))


def event_counts_stream(interactions: DataFrame, experiment: Experiment) -> DataFrame:
    """Streaming distinct sessions per (event, arm, day)."""
    keys = ["event", "arm", "day"]
    return (eligible_interactions(interactions, experiment).select(*keys, "session_id")
            .dropDuplicates([*keys, "session_id"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions")))


def navigation_rows_stream(sessions: DataFrame, experiment: Experiment) -> DataFrame:
    """Streaming count of qualifying navigation-ended rows per (arm, day, session_id)."""
    return (eligible_sessions(sessions, experiment).where(F.col("unload_reason") == "navigation")
            .groupBy("arm", "day", "session_id").agg(F.count(F.lit(1)).alias("session_rows")))


def loaded_interactions_stream(interactions: DataFrame, experiment: Experiment) -> DataFrame:
    """Streaming count of loaded interaction rows per session id (any type, arm or version)."""
    months = experiment.load_months
    month = F.trunc(parsed_day(), "MM")
    return (interactions.where(usable_session_id())
            .where(month.isin(months) if months else F.lit(False))
            .groupBy("session_id").agg(F.count(F.lit(1)).alias("interaction_rows")))


def _folders(spark, checkpoint: str | None, job: str) -> str:
    return checkpoint or results.work_folder(spark, job)


def streaming_daily_sessions(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT,
                             checkpoint: str | None = None) -> DataFrame:
    """Run the denominator stream over the sessions files; return the current daily counts."""
    exp = validated_experiment(read_table(spark, root, "experiments"), experiment_id)
    base = _folders(spark, checkpoint, "streaming_daily_sessions")
    _run(session_counts_stream(table_stream(spark, root, "sessions"), exp), f"{base}/changes", f"{base}/state")
    return _daily_counts(spark, f"{base}/changes", ["arm", "day"])


def streaming_daily_event_sessions(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT,
                                   checkpoint: str | None = None) -> DataFrame:
    """Run the numerator stream over the interactions files; return the current daily counts."""
    exp = validated_experiment(read_table(spark, root, "experiments"), experiment_id)
    base = _folders(spark, checkpoint, "streaming_daily_event_sessions")
    _run(event_counts_stream(table_stream(spark, root, "interactions"), exp), f"{base}/changes", f"{base}/state")
    return _daily_counts(spark, f"{base}/changes", ["event", "arm", "day"])


def report_from_changelogs(spark: SparkSession, base: str, experiment: Experiment) -> DataFrame:
    """The experiment report from the resolved changelogs of the four streams under ``base``."""
    eid = F.lit(experiment.experiment_id).alias("experiment_id")
    den = latest_values(spark, f"{base}/sessions/changes", ["arm", "day"])
    ev = latest_values(spark, f"{base}/events/changes", ["event", "arm", "day"])
    nav = latest_values(spark, f"{base}/navigation/changes", ["arm", "day", "session_id"])
    loaded = latest_values(spark, f"{base}/loaded/changes", ["session_id"])
    ids = spark.createDataFrame([(experiment.experiment_id,)], "experiment_id string")
    parts = [spark.createDataFrame([], "experiment_id string, metric string, arm string, day date, "
                                       "numerator bigint, sessions bigint, ratio double")]
    if den is None:
        return report_from_rates(parts[0], ids, experiment.alpha)
    den = den.select(eid, "arm", "day", "sessions")
    if ev is not None:
        parts.append(event_rates(ev.select(eid, "event", "arm", "day", "sessions"), den).select(*parts[0].columns))
    if nav is not None:
        # Each changelog row of the navigation stream is one (arm, day, session) with its row count.
        elig = nav.select(eid, "arm", "day", "session_id", "session_rows")
        counts = (loaded.select("session_id", "interaction_rows") if loaded is not None
                  else spark.createDataFrame([], "session_id string, interaction_rows bigint"))
        act = session_activity_from_counts(elig, counts)
        nav_daily = (act.where((F.col("session_rows") == 1) & (F.col("interaction_rows") <= 1))
                     .groupBy("experiment_id", "arm", "day").agg(F.count(F.lit(1)).alias("sessions")))
        parts.append(navigation_only_rate(nav_daily, den).select(*parts[0].columns))
    rates = parts[0]
    for p in parts[1:]:
        rates = rates.unionByName(p)
    return report_from_rates(rates, ids, experiment.alpha)


def session_activity_from_counts(session_rows: DataFrame, loaded_counts: DataFrame) -> DataFrame:
    """session_activity from per-session qualifying-row counts and loaded interaction counts."""
    return (session_rows.join(loaded_counts, "session_id", "left")
            .select("experiment_id", "arm", "day", "session_id", "session_rows",
                    F.coalesce("interaction_rows", F.lit(0)).cast("long").alias("interaction_rows")))


def streaming_experiment_report(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT,
                                checkpoint: str | None = None) -> DataFrame:
    """Run the four streams over both tables' files and return the refreshed report."""
    exp = validated_experiment(read_table(spark, root, "experiments"), experiment_id)
    base = _folders(spark, checkpoint, "streaming_experiment_report")
    sessions = table_stream(spark, root, "sessions")
    interactions = table_stream(spark, root, "interactions")
    running = []
    for name, stream in (("sessions", session_counts_stream(sessions, exp)),
                         ("events", event_counts_stream(interactions, exp)),
                         ("navigation", navigation_rows_stream(sessions, exp)),
                         ("loaded", loaded_interactions_stream(interactions, exp))):
        running.append(_start(stream, f"{base}/{name}/changes", f"{base}/{name}/state"))
    # The four streams run side by side; the report waits until each has caught up.
    for q in running:
        q.awaitTermination()
    return report_from_changelogs(spark, base, exp).select(
        "metric", "control_days", "exp_days", "control_mean", "exp_mean", "effect_size", "t_statistic", "df",
        "p_value", "power")

