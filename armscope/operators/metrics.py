"""Daily counts and rates per experiment, arm and day.

Denominators are exact distinct session counts over eligible session rows of
every unload reason.  Interaction numerators are exact distinct session counts
over eligible interaction rows, each judged on its own day, arm and version.
The navigation-only numerator comes from :func:`session_activity`: a session
counts when it has exactly one qualifying navigation-ended row that day and at
most one loaded interaction sharing its id, which is what a full outer join of
those rows followed by ``HAVING count(*) <= 1`` computes.  Here both sides are
counted first and joined afterwards, which gives the same numbers and never
multiplies rows.

All outputs carry ``experiment_id``.  The daily denominators are tiny (one
row per experiment, arm and day); adaptive execution sees their real size once
they are aggregated and broadcasts them to the numerator join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.functions.columns import parsed_day, usable_session_id
from armscope.operators.cohort import Cohort, as_cohort
from armscope.spec import EVENTS, METRICS, NAVIGATION_ONLY, Experiment

DAY_KEY = ["experiment_id", "arm", "day"]
RATE_COLUMNS = ["experiment_id", "metric", "arm", "day", "numerator", "sessions", "ratio"]


def day_key(by=()) -> list[str]:
    """The daily key with extra grouping columns ``by`` placed after experiment_id."""
    return ["experiment_id", *by, "arm", "day"]


def session_days(eligible_sessions: DataFrame, by=()) -> DataFrame:
    """One row per (experiment_id, arm, day, session_id) with its navigation-ended row count.

    This single aggregate feeds both the denominators (one row per distinct
    session and day) and the navigation-only numerator (``session_rows`` > 0),
    so eligible session rows are scanned and shuffled once for both.  ``by``
    adds grouping columns of the eligible rows to the key.
    """
    nav = F.col("unload_reason") == "navigation"
    return (eligible_sessions.groupBy(*day_key(by), "session_id")
            .agg(F.count(F.when(nav, F.lit(1))).alias("session_rows")))


def daily_sessions_from(days: DataFrame) -> DataFrame:
    """Denominators from :func:`session_days`: its rows per (experiment_id, arm, day)."""
    return days.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("sessions"))


def daily_sessions(eligible_sessions: DataFrame) -> DataFrame:
    """Exact distinct sessions per (experiment_id, arm, day): the denominator of every rate."""
    return daily_sessions_from(session_days(eligible_sessions))


def daily_event_sessions(eligible_interactions: DataFrame) -> DataFrame:
    """Exact distinct sessions per (experiment_id, event, arm, day)."""
    return (eligible_interactions.groupBy("experiment_id", "event", "arm", "day")
            .agg(F.count_distinct("session_id").alias("sessions")))


def loaded_interaction_counts(interactions: DataFrame, cohort: Cohort | None) -> DataFrame:
    """Interaction rows per (experiment_id, session_id) among the rows an analysis loads.

    With a cohort, the loaded rows are those whose ISO date falls in the whole
    calendar months covering each experiment's range, of any type, arm,
    version or day.  With ``cohort=None`` every given row counts (for input
    that is already restricted to the load months, such as raw log folders),
    and the result has no experiment_id.  Rows with an unusable id are dropped
    first: they can never match an eligible session, and the sentinel is the
    hottest key of the table.
    """
    usable = interactions.where(usable_session_id())
    if cohort is None:
        return usable.groupBy("session_id").agg(F.count(F.lit(1)).alias("interaction_rows"))
    if isinstance(cohort, Experiment):
        months = cohort.load_months
        if not months:
            return usable.limit(0).select(F.lit(cohort.experiment_id).alias("experiment_id"), "session_id",
                                          F.lit(0).cast("long").alias("interaction_rows"))
        last = months[-1]
        # Text bounds covering the load months, pushed into the scan; the parse decides exactly.
        rows = (usable.where(F.col("date").between(months[0].isoformat(), f"{last.year:04d}-{last.month:02d}-31"))
                .withColumn("_month", F.trunc(parsed_day(), "MM"))
                .where(F.col("_month").between(F.lit(months[0]), F.lit(last))))
        return (rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("interaction_rows"))
                .select(F.lit(cohort.experiment_id).alias("experiment_id"), "session_id", "interaction_rows"))
    cohort = as_cohort(cohort)
    months = sorted({m for e in cohort.with_days for m in e.load_months})
    if not months:
        return usable.limit(0).select(F.lit(None).cast("string").alias("experiment_id"), "session_id",
                                      F.lit(0).cast("long").alias("interaction_rows"))
    last = months[-1]
    per_month = (usable.where(F.col("date").between(months[0].isoformat(), f"{last.year:04d}-{last.month:02d}-31"))
                 .select("session_id", F.trunc(parsed_day(), "MM").alias("month"))
                 .where(F.col("month").isNotNull())
                 .groupBy("session_id", "month").agg(F.count(F.lit(1)).alias("n")))
    # One row per experiment and load month: a handful of rows, broadcast to the counts.
    spec_months = F.broadcast(cohort.month_calendar(interactions.sparkSession))
    return (per_month.join(spec_months, "month")
            .groupBy("experiment_id", "session_id").agg(F.sum("n").alias("interaction_rows")))


def session_activity(eligible_sessions: DataFrame, loaded_counts: DataFrame) -> DataFrame:
    """Per navigation-ended eligible session and day: qualifying rows and loaded interactions.

    ``loaded_counts`` comes from :func:`loaded_interaction_counts`; when it has
    no experiment_id it applies to every experiment.
    """
    return activity_from(session_days(eligible_sessions), loaded_counts)


def activity_from(days: DataFrame, loaded_counts: DataFrame) -> DataFrame:
    """:func:`session_activity` from :func:`session_days` rows and loaded interaction counts."""
    nav = days.where(F.col("session_rows") > 0)
    keys = ["experiment_id", "session_id"] if "experiment_id" in loaded_counts.columns else ["session_id"]
    return (nav.join(loaded_counts, keys, "left")
            .select("experiment_id", "arm", "day", "session_id", "session_rows",
                    F.coalesce("interaction_rows", F.lit(0)).cast("long").alias("interaction_rows")))


def navigation_only_sessions(activity: DataFrame) -> DataFrame:
    """Sessions with one qualifying row that day and at most one loaded interaction."""
    return (activity.where((F.col("session_rows") == 1) & (F.col("interaction_rows") <= 1))
            .select("experiment_id", "arm", "day", "session_id"))


def daily_navigation_only(activity: DataFrame, strict: bool = False) -> DataFrame:
    """Navigation-only sessions per (experiment_id, arm, day).

    ``strict=True`` counts sessions with no loaded interaction at all, however
    many qualifying rows they have, instead of the default rule.
    """
    rows = (activity.where(F.col("interaction_rows") == 0) if strict
            else navigation_only_sessions(activity))
    return rows.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("sessions"))


def _with_ratio(numerators: DataFrame, denominators: DataFrame, how: str = "inner") -> DataFrame:
    # No static hint: adaptive execution measures the materialized daily counts
    # and broadcasts them only when they are below its broadcast threshold.
    if how == "inner":
        j = numerators.join(denominators, DAY_KEY)
    else:
        j = denominators.join(numerators, ["experiment_id", "metric", "arm", "day"], "left")
    num = F.coalesce("numerator", F.lit(0)).cast("long")
    return j.select("experiment_id", "metric", "arm", "day", num.alias("numerator"),
                    F.col("sessions").cast("long").alias("sessions"),
                    (F.lit(100.0) * num / F.col("sessions")).alias("ratio"))


def event_rates(event_sessions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Daily percentage of an arm's sessions with each interaction type.

    Only (metric, arm, day) keys present in both inputs survive: a day without
    a numerator has no row, and ratios are not clamped at 100.
    """
    num = event_sessions.select("experiment_id", F.col("event").alias("metric"), "arm", "day",
                                F.col("sessions").alias("numerator"))
    return _with_ratio(num, sessions)


def navigation_only_rate(navigation_only: DataFrame, sessions: DataFrame) -> DataFrame:
    """Daily percentage of an arm's sessions that were navigation-only."""
    num = navigation_only.select("experiment_id", F.lit(NAVIGATION_ONLY).alias("metric"), "arm", "day",
                                 F.col("sessions").alias("numerator"))
    return _with_ratio(num, sessions)


def zero_filled_rates(rates: DataFrame, sessions: DataFrame, metrics=METRICS) -> DataFrame:
    """One row per metric and per (experiment_id, arm, day) with sessions; missing numerators are 0."""
    grid = sessions.select(*DAY_KEY, "sessions", F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
    num = rates.select("experiment_id", "metric", "arm", "day", "numerator")
    return _with_ratio(num, grid, how="left").select(*RATE_COLUMNS)


def rates_from_eligible(elig_sessions: DataFrame, elig_interactions: DataFrame, loaded_counts: DataFrame, *,
                        fill_zero_days: bool = False, strict_navigation: bool = False,
                        events=EVENTS, by=()) -> DataFrame:
    """All daily series from eligible session and interaction rows and loaded interaction counts.

    Columns: experiment_id, metric, arm, day, numerator, sessions, ratio.  The
    plan reads each input once: session rows become one row per session and
    day, which after a join with the loaded interaction counts give both the
    denominator and the navigation-only numerator of each day in a single
    aggregate; interaction rows become one row per (event, session, day), then
    one row per day with a numerator column per event type.  The two daily
    tables are joined once and unpivoted into metric rows.

    ``by`` names extra columns of both eligible inputs (such as
    ``addon_version``) that split every daily series further; they follow
    experiment_id in the output.  Loaded interaction counts stay per session,
    whatever the split.
    """
    key = day_key(by)
    keys = ["experiment_id", "session_id"] if "experiment_id" in loaded_counts.columns else ["session_id"]
    act = session_days(elig_sessions, by).join(loaded_counts, keys, "left")
    loaded = F.coalesce(F.col("interaction_rows"), F.lit(0))
    rows = F.col("session_rows")
    nav_rule = (rows > 0) & (loaded == 0) if strict_navigation else (rows == 1) & (loaded <= 1)
    per_day = act.groupBy(*key).agg(F.count(F.lit(1)).alias("sessions"),
                                    F.count(F.when(nav_rule, F.lit(1))).alias("_nav"))
    events = list(events)
    event_cols = [f"_ev{k}" for k in range(len(events))]
    per_event_day = (elig_interactions.select(*key, "event", "session_id").distinct()
                     .groupBy(*key)
                     .agg(*[F.count(F.when(F.col("event") == e, F.lit(1))).alias(c)
                            for e, c in zip(events, event_cols)]))
    wide = per_day.join(per_event_day, key, "left")
    pairs = [(e, c) for e, c in zip(events, event_cols)] + [(NAVIGATION_ONLY, "_nav")]
    metric_rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("numerator"))
        for m, c in pairs])).alias("_m")
    long = wide.select(*key, F.col("sessions").cast("long").alias("sessions"), metric_rows).select(
        "experiment_id", *by, "_m.metric", "arm", "day", "_m.numerator", "sessions")
    if not fill_zero_days:
        long = long.where(F.col("numerator") > 0)
    return long.select("experiment_id", *by, *RATE_COLUMNS[1:-1],
                       (F.lit(100.0) * F.col("numerator") / F.col("sessions")).alias("ratio"))


def weekly_rates(sessions: DataFrame, interactions: DataFrame, cohort: Cohort) -> DataFrame:
    """Rates with seven successive days as one observation, so that day-of-week cycles are gone.

    Weeks are counted from each experiment's first day; one that would run past
    its last day is left out.  A session counts once a week, in the denominator
    and for each metric.  Weeks without sessions or without the metric have no
    row.  Columns: experiment_id, metric, arm, week_start, numerator, sessions,
    ratio.
    """
    from armscope.operators.cohort import eligible_interactions, eligible_sessions

    cohort = as_cohort(cohort)
    rows = eligible_sessions(sessions, cohort)
    ended = navigation_only_sessions(session_activity(rows, loaded_interaction_counts(interactions, cohort)))
    key = ["experiment_id", "arm", "day", "session_id"]
    every = (rows.select(*key, F.lit("sessions").alias("metric"))
             .unionByName(eligible_interactions(interactions, cohort).select(*key, F.col("event").alias("metric")))
             .unionByName(ended.select(*key, F.lit(NAVIGATION_ONLY).alias("metric"))))
    specs = F.broadcast(cohort.to_specs(sessions.sparkSession).select("experiment_id", "first_day", "last_day"))
    start = F.date_add("first_day", (F.floor(F.datediff("day", "first_day") / 7) * 7).cast("int"))
    weeks = (every.join(specs, "experiment_id").withColumn("week_start", start)
             .where(F.date_add("week_start", 6) <= F.col("last_day"))
             .select("experiment_id", "arm", "week_start", "metric", "session_id").distinct())
    counts = weeks.groupBy("experiment_id", "arm", "week_start").agg(
        *[F.count(F.when(F.col("metric") == m, F.lit(1))).alias(m) for m in ("sessions", *METRICS)])
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("numerator")) for m in METRICS])).alias("_m")
    return (counts.where(F.col("sessions") > 0).select("experiment_id", "arm", "week_start", "sessions", pairs)
            .where(F.col("_m.numerator") > 0)
            .select("experiment_id", "_m.metric", "arm", "week_start", "_m.numerator", "sessions",
                    (F.lit(100.0) * F.col("_m.numerator") / F.col("sessions")).alias("ratio")))


def daily_rates(sessions: DataFrame, interactions: DataFrame, cohort: Cohort, *,
                fill_zero_days: bool = False, strict_navigation: bool = False,
                loaded_counts: DataFrame | None = None, events=EVENTS, by=()) -> DataFrame:
    """All daily series of the cohort's experiments in one table.

    Columns: experiment_id, metric, arm, day, numerator, sessions, ratio.  With
    ``fill_zero_days`` every (metric, arm, day) with sessions gets a row, 0
    where there is no activity; with ``strict_navigation`` navigation-only
    counts sessions without any loaded interaction.  ``loaded_counts``
    overrides which interactions count for navigation-only (see
    :func:`loaded_interaction_counts`).  ``by`` splits every series by further
    columns of both tables that eligible rows keep, such as ``addon_version``.
    """
    from armscope.operators.cohort import eligible_interactions, eligible_sessions

    if loaded_counts is None:
        loaded_counts = loaded_interaction_counts(interactions, cohort)
    return rates_from_eligible(eligible_sessions(sessions, cohort),
                               eligible_interactions(interactions, cohort, events, by), loaded_counts,
                               fill_zero_days=fill_zero_days, strict_navigation=strict_navigation,
                               events=events, by=by)
