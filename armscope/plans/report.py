"""The experiment analysis: daily series, comparison report and metric table.

Everything here is keyed by ``experiment_id`` so that one plan can analyse a
single experiment or every experiment of a table at once.  Each metric's
observations are its daily rates, one unweighted observation per day and
arm; the report compares the arms with :func:`armscope.operators.stats.
compare_arms` semantics.  The report always has six rows per experiment, even
for an experiment without traffic (zero day counts, NULL statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armscope.operators.cohort import Cohort, as_cohort
from armscope.operators.metrics import daily_rates
from armscope.operators.stats import arm_moments, sample_variance, statistics_from_moments
from armscope.spec import CONTROL_ARM, DEFAULT_ALPHA, EXP_ARM, METRICS, Experiment

REPORT_COLUMNS = ["metric", "control_days", "exp_days", "control_mean", "exp_mean", "relative_difference",
                  "pooled_sd", "effect_size", "t_statistic", "df", "p_value", "power"]
METRIC_TABLE_COLUMNS = ["experiment_id", "position", "label", "alpha", "power", "p_value"]


def experiment_ids(spark: SparkSession, cohort: Cohort) -> DataFrame:
    if isinstance(cohort, Experiment):
        return spark.createDataFrame([(cohort.experiment_id,)], "experiment_id string")
    return as_cohort(cohort).ids(spark)


def metric_grid(ids: DataFrame, metrics=METRICS, extra=()) -> DataFrame:
    arr = F.array(*[F.lit(m) for m in metrics])
    return ids.select("experiment_id", *extra, F.posexplode(arr).alias("_pos", "metric"))


def comparison_series(rates: DataFrame) -> DataFrame:
    """Each arm's daily series of every metric, ordered by metric, arm and day."""
    return (rates.select("experiment_id", "metric", "arm", "day", "ratio")
            .orderBy("experiment_id", "metric", "arm", "day"))


def report_from_rates(rates: DataFrame, ids: DataFrame, alpha: float = DEFAULT_ALPHA,
                      metrics=METRICS) -> DataFrame:
    """Six comparison rows per experiment id from its daily rates; days counted per arm."""
    stats = statistics_from_moments(arm_moments(rates, ["experiment_id", "metric"]), alpha)
    grid = metric_grid(ids, metrics)
    # The grid has six rows per experiment, so it is broadcast to the tiny statistics.
    out = F.broadcast(grid).join(stats, ["experiment_id", "metric"], "left")
    return (out.select("experiment_id", "_pos", "metric",
                       F.coalesce("control_n", F.lit(0)).cast("long").alias("control_days"),
                       F.coalesce("exp_n", F.lit(0)).cast("long").alias("exp_days"),
                       *REPORT_COLUMNS[3:])
            .orderBy("experiment_id", "_pos").drop("_pos"))


def experiment_report(sessions: DataFrame, interactions: DataFrame, cohort: Cohort, *,
                      alpha: float | None = None, fill_zero_days: bool = False,
                      strict_navigation: bool = False, loaded_counts: DataFrame | None = None) -> DataFrame:
    """The whole comparison of one or many experiments: six rows each, keyed by experiment_id."""
    cohort = as_cohort(cohort)
    if alpha is None:
        alpha = cohort.alpha if isinstance(cohort, Experiment) else DEFAULT_ALPHA
    rates = daily_rates(sessions, interactions, cohort, fill_zero_days=fill_zero_days,
                        strict_navigation=strict_navigation, loaded_counts=loaded_counts)
    return report_from_rates(rates, experiment_ids(sessions.sparkSession, cohort), alpha)


def per_version_report(sessions: DataFrame, interactions: DataFrame, cohort: Cohort, *,
                       alpha: float | None = None, metrics=METRICS) -> DataFrame:
    """The comparison report split by add-on version: rows per experiment, version and metric.

    Each version's daily series are those of the experiment restricted to that
    version alone (its session and interaction rows, with navigation-only
    still judged against loaded interactions of any version), so a row equals
    the plain report of the experiment analysed for that one version.  Only
    (version, metric) pairs with at least one daily observation appear.
    """
    cohort = as_cohort(cohort)
    if alpha is None:
        alpha = cohort.alpha if isinstance(cohort, Experiment) else DEFAULT_ALPHA
    by = ["experiment_id", "addon_version", "metric"]
    rates = daily_rates(sessions, interactions, cohort, by=("addon_version",))
    stats = statistics_from_moments(arm_moments(rates, by), alpha)
    pos = F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("metric"))
    return (stats.select("experiment_id", "addon_version", "metric",
                         F.col("control_n").cast("long").alias("control_days"),
                         F.col("exp_n").cast("long").alias("exp_days"), *REPORT_COLUMNS[3:])
            .orderBy("experiment_id", "addon_version", pos))


def metric_table(report: DataFrame, alpha: float = DEFAULT_ALPHA, metrics=METRICS) -> DataFrame:
    """The published table: position, '<metric> Ratio', alpha, power and p-value per experiment."""
    pos = F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("metric")).cast("int")
    return (report.select("experiment_id", pos.alias("position"),
                          F.concat(F.col("metric"), F.lit(" Ratio")).alias("label"),
                          F.lit(float(alpha)).alias("alpha"), "power", "p_value")
            .orderBy("experiment_id", "position"))


def cumulative_report(rates: DataFrame, cohort: Cohort, alpha: float = DEFAULT_ALPHA,
                      metrics=METRICS) -> DataFrame:
    """Statistics recomputed on the days seen so far, for every day of each experiment's range.

    Running moments come from window aggregates over a per-(experiment,
    metric, arm) calendar, so each as-of day costs one window step rather
    than a re-aggregation of all earlier days.
    """
    spark = rates.sparkSession
    specs = as_cohort(cohort).to_specs(spark)
    calendar = (specs.where(F.col("first_day") <= F.col("last_day"))
                .select("experiment_id", F.explode(F.sequence("first_day", "last_day")).alias("as_of"))
                .select("experiment_id", "as_of",
                        F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
                .select("*", F.explode(F.array(F.lit(CONTROL_ARM), F.lit(EXP_ARM))).alias("arm")))
    obs = rates.select("experiment_id", "metric", "arm", F.col("day").alias("as_of"), "ratio")
    w = (Window.partitionBy("experiment_id", "metric", "arm").orderBy("as_of")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (calendar.join(obs, ["experiment_id", "metric", "arm", "as_of"], "left")
               .select("experiment_id", "metric", "arm", "as_of",
                       F.count("ratio").over(w).alias("n"), F.avg("ratio").over(w).alias("mean"),
                       sample_variance(F.col("ratio"), lambda c: c.over(w)).alias("var")))

    def arm_value(col, label):
        return F.max(F.when(F.col("arm") == label, F.col(col)))

    moments = running.groupBy("experiment_id", "as_of", "metric").agg(
        arm_value("n", CONTROL_ARM).alias("control_n"), arm_value("n", EXP_ARM).alias("exp_n"),
        arm_value("mean", CONTROL_ARM).alias("control_mean"), arm_value("mean", EXP_ARM).alias("exp_mean"),
        arm_value("var", CONTROL_ARM).alias("control_var"), arm_value("var", EXP_ARM).alias("exp_var"))
    stats = statistics_from_moments(moments, alpha)
    return (stats.select("experiment_id", "as_of", "metric",
                         F.col("control_n").cast("long").alias("control_days"),
                         F.col("exp_n").cast("long").alias("exp_days"),
                         "effect_size", "p_value", "power")
            .orderBy("experiment_id", "as_of",
                     F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("metric"))))
