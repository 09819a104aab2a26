"""Comparisons with the client, not the day, as the independent unit.

Heavy users log many sessions, and sessions of one client are alike.  Here each
client enters once, with its number of sessions and how many of them had each
metric, so that the errors reflect the number of clients.

All reports cover any number of experiments in one plan, always have a row for
each of their metrics, and leave undefined values NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.functions.columns import measured_event, parsed_day, usable_session_id
from armscope.operators import clients
from armscope.operators.clients import ARM_KEY, known_client
from armscope.operators.cohort import Cohort, as_cohort, eligible_interactions, eligible_sessions
from armscope.operators.metrics import loaded_interaction_counts
from armscope.operators.stats import with_welch_interval
from armscope.operators.util import BROADCAST_ROW_LIMIT
from armscope.plans.report import experiment_ids, metric_grid
from armscope.spec import CONTROL_ARM, EVENTS, EXP_ARM, Experiment, ExperimentSet

SEGMENTS = ("country_code", "locale", "os", "version")
FALSE_DISCOVERIES = 0.05


def client_arms(sessions: DataFrame, cohort: Cohort) -> DataFrame:
    """Each client's arm and start day in every experiment; see :func:`armscope.operators.clients.client_arms`."""
    return clients.client_arms(eligible_sessions(sessions, cohort, ["client_id"]))


def _counts(sessions, interactions, cohort, extra=(), by=None, navigation: bool = True) -> DataFrame:
    kept = ["client_id", *extra]
    rows = eligible_sessions(sessions, cohort, kept)
    ended = clients.navigation_only_rows(rows, loaded_interaction_counts(interactions, cohort), kept) if navigation else None
    return clients.client_sessions(rows, eligible_interactions(interactions, cohort, extra=kept), ended, by, extra)


def _clients(estimates: DataFrame) -> DataFrame:
    return estimates.withColumns({f"{arm}_clients": F.coalesce(f"{arm}_n", F.lit(0)).cast("long")
                                  for arm in (CONTROL_ARM, EXP_ARM)})


def client_level_report(sessions: DataFrame, interactions: DataFrame, cohort: Cohort, arms: DataFrame) -> DataFrame:
    """Six rows per experiment: sessions with the metric per 100 sessions, by arm, with a 95 % interval of the difference.

    ``arms`` comes from :func:`client_arms`; clients without an arm are left out.
    """
    cohort = as_cohort(cohort)
    counts = _counts(sessions, interactions, cohort).join(arms.select(*ARM_KEY), ARM_KEY, "left_semi")
    estimates = with_welch_interval(clients.rate_estimates(counts, ["experiment_id"]))
    grid = metric_grid(experiment_ids(sessions.sparkSession, cohort))
    return (_clients(F.broadcast(grid).join(estimates, ["experiment_id", "metric"], "left")).orderBy("experiment_id", "_pos")
            .select("experiment_id", "metric", "control_clients", "exp_clients", "control_rate", "exp_rate",
                    "difference", "low", "high", "p_value"))


def adjusted_p_values(tests: DataFrame, by, p_value: str = "p_value") -> DataFrame:
    """Add adjusted_p_value: Benjamini and Hochberg's correction over all non-NULL p-values of each group.

    A group's tests are sorted in one task; their number depends on the analysis, not on the traffic.
    """
    p = F.col(p_value)
    ascending = Window.partitionBy(*by).orderBy(p.asc_nulls_last())
    upwards = Window.partitionBy(*by).orderBy("_place").rowsBetween(0, Window.unboundedFollowing)
    return (tests.withColumn("_place", F.row_number().over(ascending))
            .withColumn("_scaled", p * F.count(p).over(Window.partitionBy(*by)) / F.col("_place"))
            .withColumn("adjusted_p_value", F.when(p.isNotNull(), F.least(F.lit(1.0), F.min("_scaled").over(upwards))))
            .drop("_place", "_scaled"))


def segment_effect_screen(sessions: DataFrame, interactions: DataFrame, cohort: Cohort, arms: DataFrame,
                          segments=SEGMENTS) -> DataFrame:
    """The client-level comparison within every value of the columns ``segments``, with false discoveries kept in check.

    One pass over the telemetry serves all columns: each row counts once for
    each of them, with the value that it carries itself.  A client may count in
    several values.  ``flagged`` marks effects whose adjusted p-value is at most
    FALSE_DISCOVERIES.
    """
    cohort = as_cohort(cohort)
    segment = F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in segments]))
    by = ["experiment_id", "segment"]
    counts = _counts(sessions, interactions, cohort, segments, {"segment": segment}).join(
        arms.select(*ARM_KEY), ARM_KEY, "left_semi")
    estimates = with_welch_interval(clients.rate_estimates(counts, by))
    found = eligible_sessions(sessions, cohort, segments).select("experiment_id", segment.alias("segment")).distinct()
    grid = metric_grid(experiment_ids(sessions.sparkSession, cohort)).join(
        found.where(F.col("segment.value").isNotNull()), "experiment_id")
    rows = _clients(grid.join(estimates, [*by, "metric"], "left"))
    return adjusted_p_values(rows, ["experiment_id"]).select(
        "experiment_id", "segment.dimension", "segment.value", "metric", "control_clients", "exp_clients", "difference",
        "p_value", "adjusted_p_value", F.coalesce(F.col("adjusted_p_value") <= FALSE_DISCOVERIES, F.lit(False)).alias("flagged"))


def _before(cohort: Experiment | ExperimentSet) -> ExperimentSet:
    """For each experiment as many days as it counts, right before its first day."""
    experiments = (cohort,) if isinstance(cohort, Experiment) else cohort.with_days
    return ExperimentSet(tuple(
        Experiment(e.experiment_id, e.first_day - dt.timedelta(days=e.day_count), e.first_day - dt.timedelta(days=1))
        for e in experiments if e.has_days))


def earlier_sessions(interactions: DataFrame, cohort: Cohort) -> DataFrame:
    """experiment_id, client_id and, per interaction type, the client's distinct sessions with it before the experiment.

    As many days count as the experiment has, whatever the rows' own experiment and version.
    """
    before = _before(as_cohort(cohort))
    rows = interactions.where(measured_event() & usable_session_id() & known_client())
    bounds = before.bounds()
    if bounds:
        rows = rows.where(F.col("date").between(bounds[0].isoformat(), bounds[1].isoformat()))
    calendar = before.calendar(interactions.sparkSession).drop("versions")
    if before.calendar_rows <= BROADCAST_ROW_LIMIT:
        calendar = F.broadcast(calendar)
    rows = rows.select("client_id", "event", "session_id", parsed_day().alias("day")).join(calendar, "day")
    return (rows.select("experiment_id", "client_id", "event", "session_id").distinct().groupBy("experiment_id", "client_id")
            .agg(*[F.count(F.when(F.col("event") == e, F.lit(1))).alias(f"before_{e}") for e in EVENTS]))


def pre_period_adjusted_report(sessions: DataFrame, interactions: DataFrame, cohort: Cohort, arms: DataFrame) -> DataFrame:
    """Sessions with each interaction type per client, less what the client's earlier behaviour predicts.

    ``theta`` is the slope, within arms, of a client's sessions during the
    experiment on those before it.  Taking away theta times the difference from
    the average client removes differences that were there before the start, so
    effects stand out more (``variance_reduction``).
    """
    cohort = as_cohort(cohort)
    during = _counts(sessions, interactions, cohort, navigation=False)
    rows = (arms.where(F.col("arm").isNotNull()).join(during, ARM_KEY, "left")
            .join(earlier_sessions(interactions, cohort), ["experiment_id", "client_id"], "left"))
    pairs = F.explode(F.array(*[F.struct(F.lit(e).alias("metric"), F.coalesce(e, F.lit(0)).alias("x"),
                                         F.coalesce(f"before_{e}", F.lit(0)).alias("b")) for e in EVENTS])).alias("_m")
    rows = rows.select("experiment_id", "arm", pairs).select("experiment_id", "arm", "_m.*")
    x, b = F.col("x"), F.col("b")
    sums = {"x": x, "b": b, "xx": x * x, "xb": x * b, "bb": b * b}
    moments = rows.groupBy("experiment_id", "metric").agg(*[a for arm in (CONTROL_ARM, EXP_ARM) for a in (
        F.count(F.when(F.col("arm") == arm, F.lit(1))).alias(f"{arm}_n"),
        *[F.coalesce(F.sum(F.when(F.col("arm") == arm, c)), F.lit(0)).alias(f"{arm}_{n}") for n, c in sums.items()])])
    grid = metric_grid(experiment_ids(sessions.sparkSession, cohort), EVENTS)
    out = F.broadcast(grid).join(moments, ["experiment_id", "metric"], "left").fillna(0)
    for arm in (CONTROL_ARM, EXP_ARM):
        n = F.col(f"{arm}_n")
        exact = {c: F.col(f"{arm}_{c}").cast("decimal(19,0)") for c in sums}
        for c, (u, v) in {"xx": "xx", "xb": "xb", "bb": "bb"}.items():
            # Whole numbers, so arms in which all clients are alike give exactly 0.
            squares = n.cast("decimal(19,0)") * exact[c] - exact[u] * exact[v]
            out = out.withColumn(f"{arm}_s{c}", F.when(n > 0, squares.cast("double") / n).otherwise(0.0))

    def both(c: str):
        return F.col(f"control_{c}") + F.col(f"exp_{c}")

    out = out.withColumn("theta", F.when(both("sbb") > 0, both("sxb") / both("sbb")).otherwise(0.0))
    theta = F.col("theta")
    for arm in (CONTROL_ARM, EXP_ARM):
        n, own = F.col(f"{arm}_n"), [F.col(f"{arm}_s{c}") for c in ("xx", "xb", "bb")]
        left = own[0] - 2 * theta * own[1] + theta * theta * own[2]
        constant = left <= 1e-12 * (own[0] + theta * theta * own[2])
        out = (out.withColumn(f"{arm}_left", F.when(constant, 0.0).otherwise(left))
               .withColumn(f"{arm}_mean", F.when(n > 0, F.col(f"{arm}_x") / n - theta * (F.col(f"{arm}_b") / n - both("b") / both("n"))))
               .withColumn(f"{arm}_error", F.when(n > 1, F.col(f"{arm}_left") / (n - 1) / n)))
    out = with_welch_interval(out.withColumn("difference", F.col("exp_mean") - F.col("control_mean")))
    return _clients(out).orderBy("experiment_id", "_pos").select(
        "experiment_id", "metric", "control_clients", "exp_clients", "theta", "control_mean", "exp_mean",
        F.when(both("sxx") > 0, 1 - both("left") / both("sxx")).alias("variance_reduction"), "p_value")
