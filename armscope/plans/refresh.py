"""Keeping published daily rates current as late rows arrive.

Distinct-session counts are not additive, so late rows cannot simply be added
to published numbers.  Instead the merge finds the (experiment, arm, day) keys
that late rows can change, recomputes the rates of those days only from all
rows, and writes a new version in which the rows of those days are replaced:
changed keys are updated, new keys inserted and keys that no longer exist
deleted.  Days that no late row touches are copied unchanged.

A day's rates depend on the session and interaction rows of that day and, for
navigation-only, on the loaded interactions sharing a session id.  So a late
row affects:

* its own day, when it is an eligible session or interaction row;
* every day on which an eligible navigation-ended session shares the id of a
  late loaded interaction.

:func:`refresh_rates` takes the rows as plain tables.  With telemetry kept by
day, :func:`refresh_rates_by_day` reads the late load's own files, the sessions
of the analysed days to find the affected ones, and then those days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.operators.cohort import Cohort, as_cohort, eligible_interactions, eligible_sessions
from armscope.operators.metrics import DAY_KEY, loaded_interaction_counts, rates_from_eligible
from armscope.operators.util import BROADCAST_ROW_LIMIT
from armscope.sources.results import saved, work_folder
from armscope.spec import Experiment, ExperimentSet


def arrived_by(cutoff_ms: int, c: str = "receive_at"):
    """True for rows whose arrival time (Unix milliseconds as text) is at or before ``cutoff_ms``."""
    return F.coalesce(F.col(c).try_cast("long") <= F.lit(int(cutoff_ms)), F.lit(False))


def affected_days(sessions: DataFrame, late_sessions: DataFrame, late_interactions: DataFrame,
                  cohort: Cohort) -> DataFrame:
    """(experiment_id, arm, day) keys whose rates the late rows can change."""
    own_s = eligible_sessions(late_sessions, cohort).select(*DAY_KEY)
    own_i = eligible_interactions(late_interactions, cohort).select(*DAY_KEY)
    late_ids = loaded_interaction_counts(late_interactions, cohort).select("experiment_id", "session_id")
    nav = (eligible_sessions(sessions, cohort).where(F.col("unload_reason") == "navigation")
           .join(late_ids, ["experiment_id", "session_id"], "left_semi").select(*DAY_KEY))
    return own_s.unionByName(own_i).unionByName(nav).distinct()


def refresh_rates(published: DataFrame, sessions: DataFrame, interactions: DataFrame,
                  late_sessions: DataFrame, late_interactions: DataFrame, cohort: Cohort) -> DataFrame:
    """The published rates after merging in late rows (``sessions``/``interactions`` include them)."""
    cohort = as_cohort(cohort)
    keys = affected_days(sessions, late_sessions, late_interactions, cohort)
    return _merged(published, keys, sessions, interactions, interactions, cohort)


def _merged(published: DataFrame, keys: DataFrame, sessions: DataFrame, interactions: DataFrame,
            loaded: DataFrame, cohort: Experiment | ExperimentSet) -> DataFrame:
    """Published rates with those of the affected keys computed anew; ``loaded`` are the load months' interactions."""
    # At most one key per experiment, counted day and arm: the calendar bounds it
    # without a Spark job, so the broadcast is checked before anything runs.
    days = cohort.calendar_rows if isinstance(cohort, ExperimentSet) else cohort.day_count
    if 2 * days <= BROADCAST_ROW_LIMIT:
        keys = F.broadcast(keys)
    elig_s = eligible_sessions(sessions, cohort).join(keys, DAY_KEY, "left_semi")
    elig_i = eligible_interactions(interactions, cohort).join(keys, DAY_KEY, "left_semi")
    fresh = rates_from_eligible(elig_s, elig_i, loaded_interaction_counts(loaded, cohort))
    kept = published.join(keys, DAY_KEY, "left_anti")
    return kept.unionByName(fresh.select(*published.columns))


def refresh_rates_by_day(published: DataFrame, sessions: DataFrame, interactions: DataFrame, load: int,
                         cohort: Cohort) -> DataFrame:
    """The published rates after merging in one load of telemetry tables that are kept by day.

    ``sessions`` and ``interactions`` come from :func:`armscope.sources.days.read_days`
    and hold the load's rows.  Days that the load can't change are neither
    computed again nor, but for the sessions' ids, read.
    """
    cohort = as_cohort(cohort)
    analyses = [e for e in (cohort.experiments if isinstance(cohort, ExperimentSet) else [cohort]) if e.has_days]
    if not analyses:
        return published
    counted = F.col("day").between(F.lit(min(e.first_day for e in analyses)), F.lit(max(e.last_day for e in analyses)))
    months = [m for e in analyses for m in e.load_months]
    loaded = interactions.where(F.col("day").between(F.lit(min(months)), F.last_day(F.lit(max(months)))))
    late = F.col("load") == int(load)
    keys = affected_days(sessions.where(counted), sessions.where(late & counted), loaded.where(late), cohort)
    keys = saved(keys, work_folder(published.sparkSession, "affected_days"))
    # Calendar days, whatever the number of experiments: few enough for a partition filter.
    affected = F.col("day").isin([r.day for r in keys.select("day").distinct().collect()])
    return _merged(published, keys, sessions.where(affected), interactions.where(affected), loaded, cohort)
