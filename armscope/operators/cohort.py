"""Which rows count for an experiment, and in which arm.

A session or interaction row is eligible for experiment E when its session id
is usable, its add-on version is one of E's versions (any, when E lists none),
its date text is an ISO day inside E's range, and it names E (arm ``exp``) or
no experiment at all (arm ``control``).  Rows naming another experiment belong
to neither arm.  Control rows serve every experiment.

Every operator accepts one :class:`~armscope.spec.Experiment`, an
:class:`~armscope.spec.ExperimentSet` of many, or a specs DataFrame (read once
into a set), and always returns an ``experiment_id`` column, so a single plan
can analyse any number of experiments.  For one experiment the bounds are
literals: the raw ``date`` text range and the version list reach the Parquet
scan as pushed filters.  For many, the union of their ranges is pushed the
same way, and rows meet the experiments on an equi-join by day against the
experiments' calendar, broadcast when its known row count is small.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.functions.columns import arm_for, measured_event, parsed_day, usable_session_id
from armscope.operators.util import BROADCAST_ROW_LIMIT
from armscope.spec import EVENTS, Experiment, ExperimentSet

Cohort = Union[Experiment, ExperimentSet, DataFrame]


def as_cohort(cohort: Cohort) -> Experiment | ExperimentSet:
    """One experiment, or a set of them; a specs DataFrame is read once into a set."""
    return ExperimentSet.from_specs(cohort) if isinstance(cohort, DataFrame) else cohort


def valid_session_filter(df: DataFrame) -> DataFrame:
    """Rows whose session id is neither NULL nor the sentinel ('' is kept)."""
    return df.where(usable_session_id())


def version_filter(df: DataFrame, versions) -> DataFrame:
    """Rows whose add-on version is listed, by exact text; ``None`` keeps every row."""
    if versions is None:
        return df
    versions = list(dict.fromkeys(versions))
    if not versions:
        raise ValueError("an empty version list selects nothing")
    return df.where(F.col("addon_version").isin(versions))


def date_range_filter(df: DataFrame, experiment: Experiment) -> DataFrame:
    """Rows whose ISO date lies in the experiment's range, with the parsed ``day`` added."""
    first, last = experiment.first_day.isoformat(), experiment.last_day.isoformat()
    # Valid ISO day texts sort like the days they name, so the text range decides
    # the range exactly once the parse has accepted the text; the range test runs
    # inside the Parquet scan and the parse only on the rows it keeps.
    return (df.where(F.col("date").between(first, last))
            .withColumn("day", parsed_day())
            .where(F.col("day").isNotNull()))


def arm_assignment(df: DataFrame, experiment_id: str) -> DataFrame:
    """Label rows 'exp' or 'control' for one experiment and drop rows in neither arm."""
    if experiment_id is None or experiment_id in ("", "n/a"):
        raise ValueError(f"unusable experiment id {experiment_id!r}")
    return df.withColumn("arm", arm_for(experiment_id)).where(F.col("arm").isNotNull())


def event_filter(df: DataFrame, events=EVENTS) -> DataFrame:
    """Interaction rows of the measured types, matched case-sensitively."""
    return df.where(measured_event(events=events))


def navigation_filter(df: DataFrame) -> DataFrame:
    """Session rows that ended by navigating away."""
    return df.where(F.col("unload_reason") == "navigation")


def _eligible(df: DataFrame, cohort: Cohort, keep: list[str]) -> DataFrame:
    base = df.where(usable_session_id())
    cohort = as_cohort(cohort)
    if isinstance(cohort, Experiment):
        if cohort.versions is not None:
            base = base.where(F.col("addon_version").isin(list(cohort.versions)))
        base = date_range_filter(base, cohort)
        arm = arm_for(cohort.experiment_id)
        return (base.select(F.lit(cohort.experiment_id).alias("experiment_id"), arm.alias("arm"), "day", *keep)
                .where(F.col("arm").isNotNull()))
    bounds = cohort.bounds()
    if bounds is None:
        return base.limit(0).select(F.lit(None).cast("string").alias("experiment_id"),
                                    F.lit(None).cast("string").alias("arm"),
                                    F.lit(None).cast("date").alias("day"), *keep)
    # The union of all ranges as a text range the Parquet scan can test first.
    base = (base.where(F.col("date").between(bounds[0].isoformat(), bounds[1].isoformat()))
            .withColumn("day", parsed_day()).where(F.col("day").isNotNull()))
    calendar = cohort.calendar(df.sparkSession).withColumnRenamed("experiment_id", "_spec_id")
    # One row per experiment and day: broadcast when that known count is small.
    # Beyond it the join shuffles by day, and adaptive execution's skew-join
    # handling splits the large day partitions of the telemetry side.
    if cohort.calendar_rows <= BROADCAST_ROW_LIMIT:
        calendar = F.broadcast(calendar)
    joined = base.join(calendar, "day").where(
        F.col("versions").isNull() | F.array_contains("versions", F.col("addon_version")))
    return (joined.select(F.col("_spec_id").alias("experiment_id"),
                          arm_for(F.col("_spec_id")).alias("arm"), "day", *keep)
            .where(F.col("arm").isNotNull()))


def eligible_sessions(sessions: DataFrame, cohort: Cohort, extra=()) -> DataFrame:
    """Eligible session rows: experiment_id, arm, day, session_id, addon_version, unload_reason.

    Repeated rows stay repeated; this is the base of every denominator.
    ``extra`` names further input columns to keep (such as ``client_id``).
    """
    keep = ["session_id", "addon_version", "unload_reason"]
    return _eligible(sessions, cohort, [*keep, *[c for c in extra if c not in keep]])


def eligible_interactions(interactions: DataFrame, cohort: Cohort, events=EVENTS, extra=()) -> DataFrame:
    """Eligible interaction rows of the measured types: experiment_id, arm, day, session_id, event.

    Each row is judged on its own day, arm and version; whether a matching
    session row exists is not checked.  ``extra`` names further input columns
    to keep (such as ``addon_version`` for a split by version).
    """
    keep = ["session_id", "event", *[c for c in extra if c not in ("session_id", "event")]]
    return _eligible(interactions.where(measured_event(events=events)), cohort, keep)
