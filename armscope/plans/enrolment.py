"""Who enrolled in each arm, how evenly, and whether they keep coming back.

All reports start from the clients' arms and start days (see
:func:`armscope.operators.clients.client_arms`) and cover every experiment of the
cohort.  Once clients are counted by start day, what remains is at most one row
per experiment and pair of days.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.functions.columns import parsed_day
from armscope.operators import clients
from armscope.operators.clients import ARM_KEY, known_client
from armscope.operators.cohort import Cohort, as_cohort, eligible_interactions, eligible_sessions
from armscope.operators.metrics import loaded_interaction_counts
from armscope.operators.stats import chi_square_tail
from armscope.plans.report import metric_grid
from armscope.spec import CONTROL_ARM, EXP_ARM, METRICS, NAVIGATION_ONLY

#: Share of clients that an experiment's arm should get where no other is planned.
PLANNED_SHARE = 0.05
#: Effects that the sequential test looks for, as ratios of the arms' hazards.
HAZARD_RATIOS = (0.5, 0.8, 1.25, 2.0)


def _by_start(arms: DataFrame) -> DataFrame:
    """Clients of both arms per experiment and start day."""
    return arms.where(F.col("arm").isNotNull()).groupBy("experiment_id", "start_day").agg(
        *[F.count(F.when(F.col("arm") == a, F.lit(1))).alias(f"{a}_clients") for a in (CONTROL_ARM, EXP_ARM)])


def _days(spark, cohort) -> DataFrame:
    """experiment_id, day, last_day for each counted day of each experiment."""
    specs = as_cohort(cohort).to_specs(spark).where(F.col("first_day") <= F.col("last_day"))
    return specs.select("experiment_id", F.explode(F.sequence("first_day", "last_day")).alias("day"), "last_day")


def client_retention(sessions: DataFrame, cohort: Cohort, arms: DataFrame) -> DataFrame:
    """Share of each arm's clients that were active again k days after their start.

    Only clients whose k-th day still lies in the experiment are at risk.  Any
    session row of the client on that day counts as activity, whatever its
    version, experiment or session id, so an upgrade doesn't look like leaving.
    """
    cohort = as_cohort(cohort)
    days = F.broadcast(_days(sessions.sparkSession, cohort))
    started = arms.where(F.col("arm").isNotNull())
    seen = sessions.where(known_client()).select("client_id", parsed_day().alias("day")).where(F.col("day").isNotNull()).distinct()
    active = (started.join(seen, "client_id").where(F.col("day") >= F.col("start_day"))
              .join(days, ["experiment_id", "day"], "left_semi")
              .groupBy("experiment_id", "arm", F.datediff("day", "start_day").alias("day_offset"))
              .agg(F.count(F.lit(1)).alias("active")))
    # Clients at risk after k days are those that started by the k-th day before the last.
    counts = started.groupBy("experiment_id", "arm", F.col("start_day").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    grid = days.withColumn("arm", F.explode(F.array(F.lit(CONTROL_ARM), F.lit(EXP_ARM))))
    upto = Window.partitionBy("experiment_id", "arm").orderBy("day")
    at_risk = (grid.join(counts, ["experiment_id", "arm", "day"], "left")
               .select("experiment_id", "arm", F.datediff("last_day", "day").alias("day_offset"),
                       F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("at_risk")).where(F.col("at_risk") > 0))
    back = F.coalesce("active", F.lit(0)).cast("long")
    return at_risk.join(active, ["experiment_id", "arm", "day_offset"], "left").select(
        "experiment_id", "arm", "day_offset", "at_risk", back.alias("active"), (100.0 * back / F.col("at_risk")).alias("retention"))


def sample_ratio_check(cohort: Cohort, arms: DataFrame, planned: dict[str, float] | None = None) -> DataFrame:
    """Chi-square test of the clients' arms against the planned split, per start day and in all (start_day NULL).

    ``planned`` gives the experiment arm's share where it isn't PLANNED_SHARE.
    """
    spark = arms.sparkSession
    by_start = _by_start(arms)
    ids = F.broadcast(as_cohort(cohort).to_specs(spark).select("experiment_id"))
    counted = [F.coalesce(F.sum(f"{a}_clients"), F.lit(0)).alias(f"{a}_clients") for a in (CONTROL_ARM, EXP_ARM)]
    overall = (ids.join(by_start, "experiment_id", "left").groupBy("experiment_id").agg(*counted)
               .withColumn("start_day", F.lit(None).cast("date")))
    share = F.lit(PLANNED_SHARE)
    for name, value in (planned or {}).items():
        share = F.when(F.col("experiment_id") == name, value).otherwise(share)
    control, exp = F.col("control_clients"), F.col("exp_clients")
    expected, other = share * (control + exp), (1 - share) * (control + exp)
    chi = F.when(control + exp > 0, F.pow(exp - expected, 2) / expected + F.pow(control - other, 2) / other)
    return (by_start.unionByName(overall).withColumn("expected_exp", expected).withColumn("chi_square", chi)
            .select("experiment_id", "start_day", "control_clients", "exp_clients", "expected_exp", "chi_square",
                    chi_square_tail("chi_square").alias("p_value")))


def first_hits(sessions: DataFrame, interactions: DataFrame, cohort: Cohort, arms: DataFrame) -> DataFrame:
    """Clients by the day on which they first showed each metric: experiment_id, metric, start_day, day, hits per arm."""
    rows = eligible_sessions(sessions, cohort, ["client_id"])
    loaded = loaded_interaction_counts(interactions, cohort)
    ended = clients.navigation_only_rows(rows, loaded, ["client_id"]).withColumn("metric", F.lit(NAVIGATION_ONLY))
    acted = eligible_interactions(interactions, cohort, extra=["client_id"]).withColumn("metric", F.col("event"))
    columns = [*ARM_KEY, "metric", "day"]
    shown = acted.select(*columns).unionByName(ended.select(*columns)).where(known_client()).distinct()
    first = (shown.join(arms, ARM_KEY).where(F.col("day") >= F.col("start_day"))
             .groupBy(*ARM_KEY, "metric", "start_day").agg(F.min("day").alias("day")))
    return first.groupBy("experiment_id", "metric", "start_day", "day").agg(
        *[F.count(F.when(F.col("arm") == a, F.lit(1))).alias(f"{a}_hits") for a in (CONTROL_ARM, EXP_ARM)])


def sequential_report(hits: DataFrame, by_start: DataFrame, days: DataFrame, metrics=METRICS) -> DataFrame:
    """For every day the counts so far and a p-value that stays valid however often one looks.

    Each client runs until it first shows the metric.  Among the clients still
    running that started on the same day, arms without an effect are hit in
    proportion to their size.  The likelihood of the hits under HAZARD_RATIOS,
    relative to that, is a fair game without an effect: the chance that its mean
    ever reaches 1 / p is at most p.
    """
    key = ["experiment_id", "metric", "start_day"]
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    running = hits.join(by_start, ["experiment_id", "start_day"])
    at_risk = {a: F.col(f"{a}_clients") - F.coalesce(F.sum(f"{a}_hits").over(before), F.lit(0)) for a in (CONTROL_ARM, EXP_ARM)}
    share = at_risk[EXP_ARM] / (at_risk[EXP_ARM] + at_risk[CONTROL_ARM])
    running = running.withColumn("_share", share)
    every = F.col("control_hits") + F.col("exp_hits")
    gains = [F.sum(F.col("exp_hits") * math.log(h) - every * F.log(1 - F.col("_share") + F.col("_share") * h)).alias(f"_gain{i}")
             for i, h in enumerate(HAZARD_RATIOS)]
    daily = running.groupBy("experiment_id", "metric", "day").agg(
        F.sum("control_hits").alias("control_hits"), F.sum("exp_hits").alias("exp_hits"), *gains)
    started = by_start.withColumnRenamed("start_day", "day")
    names = ["control_clients", "exp_clients", "control_hits", "exp_hits", *[f"_gain{i}" for i in range(len(HAZARD_RATIOS))]]
    so_far = Window.partitionBy("experiment_id", "metric").orderBy("day")
    rows = (metric_grid(days, metrics, ["day"]).join(started, ["experiment_id", "day"], "left")
            .join(daily, ["experiment_id", "metric", "day"], "left")
            .select("experiment_id", "metric", "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in names]))
    logs = [F.col(c) for c in names[4:]]
    most = F.greatest(*logs)
    mean = most + F.log(sum(F.exp(c - most) for c in logs) / len(logs))
    highest = F.max(mean).over(so_far)
    return rows.select("experiment_id", "metric", "day", *names[:4], F.least(F.lit(1.0), F.exp(-highest)).alias("p_value"))


def always_valid_report(sessions: DataFrame, interactions: DataFrame, cohort: Cohort, arms: DataFrame) -> DataFrame:
    """The arms compared day by day, so that one may look daily and stop at any time; see :func:`sequential_report`."""
    cohort = as_cohort(cohort)
    return sequential_report(first_hits(sessions, interactions, cohort, arms), _by_start(arms),
                             _days(sessions.sparkSession, cohort))
