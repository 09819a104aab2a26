"""Runnable jobs over a folder of telemetry tables.

Every job takes a SparkSession and the folder holding the Parquet tables
(``sessions``, ``interactions``, ``log_lines``, ``experiments``,
``rate_observations``) and returns a DataFrame.  Single-experiment jobs
analyse ``experiment_id`` (by default the packaged example experiment) with
its bounds and versions looked up in the experiments table, after refusing it
if it fails validation.  Jobs that publish results write under a fresh folder
in the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armscope.operators import approx, changepoints, cohort, metrics, quality, stats
from armscope.plans import client_reports, durations, enrolment, pipelines, refresh, report
from armscope.sources import days, logs, results
from armscope.sources.tables import read_table
from armscope.spec import (
    Experiment,
    ExperimentSet,
    experiment_date_bounds as _bounds,
    experiment_months as _months,
    experiment_spec_validation as _validation,
    validated_experiment,
)

# Experiment analysed by the single-experiment jobs when the caller names none.
DEFAULT_EXPERIMENT = "exp-011-topsite-tiles"
# An experiment whose range crosses a year end, for the month-union job.
YEAR_END_EXPERIMENT = "exp-014-metadata-cache"
# Second experiment published next to the default one by the round-trip job.
SECOND_EXPERIMENT = "exp-012-highlights-v2"
# Arrival cutoff of the first publication in the late-row job: 2016-10-13 00:00 UTC, in ms.
LATE_CUTOFF_MS = 1476316800000

# Planned share of clients in the experiment arm, where it differs from the usual one.
PLANNED_SHARES = {DEFAULT_EXPERIMENT: 0.2}

SESSION_VIEW = ["session_id", "date", "experiment_id", "addon_version", "unload_reason"]
RATE_VIEW = ["metric", "arm", "day", "numerator", "sessions", "ratio"]
OBSERVATION_KEY = ["analysis_id", "metric"]


def _t(spark, root, name) -> DataFrame:
    return read_table(spark, root, name)


def _exp(spark, root, experiment_id) -> Experiment:
    return validated_experiment(_t(spark, root, "experiments"), experiment_id)


def _specs(spark, root) -> ExperimentSet:
    return ExperimentSet.from_table(_t(spark, root, "experiments"))


def _rates(spark, root, experiment_id, **options) -> DataFrame:
    exp = _exp(spark, root, experiment_id)
    return metrics.daily_rates(_t(spark, root, "sessions"), _t(spark, root, "interactions"), exp, **options)


def _observations(spark, root) -> DataFrame:
    obs = _t(spark, root, "rate_observations")
    return obs.where(quality.observation_filter(obs))


# --- filters and cohorts -----------------------------------------------------

def valid_session_filter(spark: SparkSession, root: str) -> DataFrame:
    """Session rows with a usable session id."""
    return cohort.valid_session_filter(_t(spark, root, "sessions")).select(*SESSION_VIEW)


def version_filter(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Session rows of the experiment's listed add-on versions."""
    exp = _exp(spark, root, experiment_id)
    return cohort.version_filter(_t(spark, root, "sessions"), exp.versions).select(*SESSION_VIEW)


def date_range_filter(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Session rows whose ISO day lies in the experiment's range, with the parsed day."""
    exp = _exp(spark, root, experiment_id)
    return cohort.date_range_filter(_t(spark, root, "sessions"), exp).select(
        "session_id", "day", "experiment_id", "addon_version", "unload_reason")


def arm_assignment(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Session rows labelled with their arm for one experiment."""
    return cohort.arm_assignment(_t(spark, root, "sessions"), experiment_id).select(
        "session_id", "date", "experiment_id", "arm")


def event_filter(spark: SparkSession, root: str) -> DataFrame:
    """Interaction rows of the five measured types."""
    return cohort.event_filter(_t(spark, root, "interactions")).select(
        "session_id", "date", "experiment_id", "addon_version", "event")


def navigation_filter(spark: SparkSession, root: str) -> DataFrame:
    """Session rows that ended by navigating away."""
    return cohort.navigation_filter(_t(spark, root, "sessions")).select(*SESSION_VIEW)


def eligible_sessions(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Eligible session rows of one experiment with arm and day."""
    exp = _exp(spark, root, experiment_id)
    return cohort.eligible_sessions(_t(spark, root, "sessions"), exp).select(
        "arm", "day", "session_id", "addon_version", "unload_reason")


def eligible_interactions(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Eligible interaction rows of one experiment with arm and day."""
    exp = _exp(spark, root, experiment_id)
    return cohort.eligible_interactions(_t(spark, root, "interactions"), exp).select(
        "arm", "day", "session_id", "event")


# --- experiment definitions --------------------------------------------------

def experiment_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last counted day of every experiment."""
    return _bounds(_t(spark, root, "experiments"))


def experiment_months(spark: SparkSession, root: str) -> DataFrame:
    """Whole calendar months each experiment's analysis loads."""
    return _months(_t(spark, root, "experiments"))


def experiment_spec_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every experiment definition marked valid or not, with the first failed check."""
    return _validation(_t(spark, root, "experiments"))


# --- raw logs ----------------------------------------------------------------

def delimited_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every raw log line split into its text fields."""
    return logs.delimited_scan(_t(spark, root, "log_lines"))


def load_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session log lines bound to named columns (drop mode)."""
    return logs.bind_sessions(_t(spark, root, "log_lines")).select(
        "path", "line_no", "unload_reason", "date", "addon_version", "session_id", "experiment_id")


def load_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interaction log lines bound to named columns (drop mode)."""
    return logs.bind_interactions(_t(spark, root, "log_lines")).select(
        "path", "line_no", "event", "date", "addon_version", "session_id", "experiment_id")


def month_pruned_scan(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Raw lines filed under the experiment's load-month folders."""
    exp = _exp(spark, root, experiment_id)
    return logs.in_months(_t(spark, root, "log_lines"), exp.load_months).select("path", "line_no", "line")


def union_months(spark: SparkSession, root: str, experiment_id: str = YEAR_END_EXPERIMENT) -> DataFrame:
    """Interaction lines filed under any load month of an experiment, in one scan."""
    exp = _exp(spark, root, experiment_id)
    return logs.bind_interactions(logs.in_months(_t(spark, root, "log_lines"), exp.load_months)).select(
        "path", "line_no", "session_id", "date", "event")


def malformed_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines whose field count is wrong for their kind."""
    return logs.malformed_lines(_t(spark, root, "log_lines"))


def strict_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Load log files whole or not at all; one row per file tells which, and names its first malformed line."""
    return pipelines.load_whole_files(_t(spark, root, "log_lines"), results.work_folder(spark, "strict_log_load"))


def log_ingest_to_tables(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every raw line into month-partitioned tables; rows written per kind and month."""
    out = results.work_folder(spark, "log_ingest")
    return pipelines.ingest_logs(_t(spark, root, "log_lines"), out)


def raw_log_experiment_report(spark: SparkSession, root: str,
                              experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """End-to-end report of one experiment from its raw log months, published as it goes."""
    exp = _exp(spark, root, experiment_id)
    out = results.work_folder(spark, "raw_log_report")
    return pipelines.raw_log_report(_t(spark, root, "log_lines"), exp, out)


# --- daily counts and rates ----------------------------------------------------

def daily_sessions(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Distinct sessions per arm and day."""
    exp = _exp(spark, root, experiment_id)
    return metrics.daily_sessions(cohort.eligible_sessions(_t(spark, root, "sessions"), exp)).select(
        "arm", "day", "sessions")


def daily_event_sessions(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Distinct sessions per interaction type, arm and day."""
    exp = _exp(spark, root, experiment_id)
    return metrics.daily_event_sessions(
        cohort.eligible_interactions(_t(spark, root, "interactions"), exp)).select("event", "arm", "day", "sessions")


def _activity(spark, root, experiment_id) -> DataFrame:
    exp = _exp(spark, root, experiment_id)
    elig = cohort.eligible_sessions(_t(spark, root, "sessions"), exp)
    return metrics.session_activity(elig, metrics.loaded_interaction_counts(_t(spark, root, "interactions"), exp))


def session_activity(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Qualifying rows and loaded interactions per navigation-ended session and day."""
    return _activity(spark, root, experiment_id).select(
        "arm", "day", "session_id", "session_rows", "interaction_rows")


def navigation_only_sessions(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Sessions counted as navigation-only."""
    return metrics.navigation_only_sessions(_activity(spark, root, experiment_id)).select("arm", "day", "session_id")


def daily_navigation_only(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Navigation-only sessions per arm and day."""
    return metrics.daily_navigation_only(_activity(spark, root, experiment_id)).select("arm", "day", "sessions")


def event_rates(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Daily percentage of sessions with each interaction type."""
    exp = _exp(spark, root, experiment_id)
    sessions = metrics.daily_sessions(cohort.eligible_sessions(_t(spark, root, "sessions"), exp))
    events = metrics.daily_event_sessions(cohort.eligible_interactions(_t(spark, root, "interactions"), exp))
    return metrics.event_rates(events, sessions).select(*RATE_VIEW)


def navigation_only_rate(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Daily percentage of sessions that were navigation-only."""
    exp = _exp(spark, root, experiment_id)
    days = metrics.session_days(cohort.eligible_sessions(_t(spark, root, "sessions"), exp))
    act = metrics.activity_from(days, metrics.loaded_interaction_counts(_t(spark, root, "interactions"), exp))
    return metrics.navigation_only_rate(metrics.daily_navigation_only(act),
                                        metrics.daily_sessions_from(days)).select(*RATE_VIEW)


def strict_navigation_only_rate(spark: SparkSession, root: str,
                                experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Navigation-only rate counting only sessions without any loaded interaction."""
    exp = _exp(spark, root, experiment_id)
    days = metrics.session_days(cohort.eligible_sessions(_t(spark, root, "sessions"), exp))
    act = metrics.activity_from(days, metrics.loaded_interaction_counts(_t(spark, root, "interactions"), exp))
    return metrics.navigation_only_rate(metrics.daily_navigation_only(act, strict=True),
                                        metrics.daily_sessions_from(days)).select(*RATE_VIEW)


def zero_filled_event_rates(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """All six daily rates with 0 on days that have sessions but no activity."""
    return _rates(spark, root, experiment_id, fill_zero_days=True).select(*RATE_VIEW)


def experiment_daily_rates(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """All twelve daily series of one experiment."""
    return _rates(spark, root, experiment_id).select(*RATE_VIEW)


def weekly_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates of every valid experiment with a week as the observation."""
    return metrics.weekly_rates(_t(spark, root, "sessions"), _t(spark, root, "interactions"), _specs(spark, root))


def all_experiments_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily series of every valid experiment in one plan."""
    return metrics.daily_rates(_t(spark, root, "sessions"), _t(spark, root, "interactions"), _specs(spark, root))


def comparison_series(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Both arms' daily series of all six metrics, ordered by metric, arm and day."""
    return report.comparison_series(_rates(spark, root, experiment_id)).select("metric", "arm", "day", "ratio")


def results_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Publish two experiments' rates by experiment partition, rerun the first, read the folder back."""
    out = results.work_folder(spark, "daily_rates")
    for eid in (DEFAULT_EXPERIMENT, SECOND_EXPERIMENT, DEFAULT_EXPERIMENT):
        rates = _rates(spark, root, eid)
        results.publish_experiments(rates, out, [eid])
    return results.read_published(spark, out, rates.schema).select("experiment_id", *RATE_VIEW)


def late_row_rate_refresh(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT,
                          cutoff_ms: int = LATE_CUTOFF_MS) -> DataFrame:
    """Publish rates from rows arrived by the cutoff, then merge in the late rows."""
    exp = _exp(spark, root, experiment_id)
    s, i = _t(spark, root, "sessions"), _t(spark, root, "interactions")
    early = refresh.arrived_by(cutoff_ms)
    out = results.work_folder(spark, "late_row_refresh")
    first = metrics.daily_rates(s.where(early), i.where(early), exp)
    results.publish_version(first, out, 1)
    published = results.read_latest(spark, out, first.schema)
    merged = refresh.refresh_rates(published, s, i, s.where(~early), i.where(~early), exp)
    results.publish_version(merged, out, results.latest_version(spark, out) + 1)
    return results.read_latest(spark, out, first.schema).select(*RATE_VIEW)


def telemetry_by_day(spark: SparkSession, root: str, cutoff_ms: int = LATE_CUTOFF_MS) -> DataFrame:
    """Keep both telemetry tables by day: first the rows arrived by the cutoff, then the late ones, added to their days."""
    out, counts = results.work_folder(spark, "telemetry_by_day"), None
    for name in ("sessions", "interactions"):
        table, path = _t(spark, root, name), f"{out}/{name}"
        early = refresh.arrived_by(cutoff_ms)
        days.add_load(table.where(early), path, 1)
        days.add_load(table.where(~early), path, 2)
        found = days.rows_by_day(days.read_days(spark, path, table.schema)).select(F.lit(name).alias("source"), "*")
        counts = found if counts is None else counts.unionByName(found)
    return counts


# --- reports -----------------------------------------------------------------

def experiment_report(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Six comparison rows of one experiment."""
    exp = _exp(spark, root, experiment_id)
    return report.experiment_report(_t(spark, root, "sessions"), _t(spark, root, "interactions"), exp).select(
        *report.REPORT_COLUMNS)


def experiment_report_with_options(spark: SparkSession, root: str,
                                   experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The report with zero-filled days and strict navigation-only sessions."""
    exp = _exp(spark, root, experiment_id)
    return report.experiment_report(_t(spark, root, "sessions"), _t(spark, root, "interactions"), exp,
                                    fill_zero_days=True, strict_navigation=True).select(*report.REPORT_COLUMNS)


def all_experiments_report(spark: SparkSession, root: str) -> DataFrame:
    """Six comparison rows for every valid experiment, in one plan."""
    return report.experiment_report(_t(spark, root, "sessions"), _t(spark, root, "interactions"),
                                    _specs(spark, root)).select("experiment_id", *report.REPORT_COLUMNS)


def per_version_report(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The comparison report of one experiment split by add-on version."""
    exp = _exp(spark, root, experiment_id)
    return report.per_version_report(_t(spark, root, "sessions"), _t(spark, root, "interactions"), exp).select(
        "addon_version", *report.REPORT_COLUMNS)


def metric_table(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The published metric table of one experiment."""
    exp = _exp(spark, root, experiment_id)
    rep = report.experiment_report(_t(spark, root, "sessions"), _t(spark, root, "interactions"), exp)
    return report.metric_table(rep, exp.alpha)


def all_experiments_metric_table(spark: SparkSession, root: str) -> DataFrame:
    """Metric tables of every valid experiment."""
    rep = report.experiment_report(_t(spark, root, "sessions"), _t(spark, root, "interactions"), _specs(spark, root))
    return report.metric_table(rep)


def cumulative_daily_report(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Statistics recomputed on the days seen so far, for every day of the range."""
    exp = _exp(spark, root, experiment_id)
    rates = metrics.daily_rates(_t(spark, root, "sessions"), _t(spark, root, "interactions"), exp)
    return report.cumulative_report(rates, exp, exp.alpha).drop("experiment_id")


def restartable_experiment_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reports of all experiments committed one by one: a run stopped after two, then a restart.

    Given the same folder ``out`` again, experiments that an earlier call committed there are skipped.
    """
    out = out or results.work_folder(spark, "experiment_reports")
    s, i, e = _t(spark, root, "sessions"), _t(spark, root, "interactions"), _t(spark, root, "experiments")
    pipelines.run_reports_resumably(s, i, e, out, stop_after=2)
    pipelines.run_reports_resumably(s, i, e, out)
    columns = T.StructType.fromDDL("experiment_id string, metric string, control_days long, exp_days long, "
                                   "p_value double, power double")
    return results.read_published(spark, out, columns)


def session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and high session durations per experiment and arm, by day and in all."""
    summaries = durations.daily_summaries(_t(spark, root, "sessions"), _specs(spark, root))
    return durations.duration_quantiles(results.saved(summaries, f"{results.work_folder(spark, 'session_durations')}/daily"))


# --- clients as the independent unit -------------------------------------------

def _client_arms(spark, root, job) -> DataFrame:
    """Each client's arm, saved with a side table of the clients found in both arms of an experiment."""
    out = results.work_folder(spark, job)
    arms = results.saved(client_reports.client_arms(_t(spark, root, "sessions"), _specs(spark, root)), f"{out}/client_arms")
    arms.where(F.col("arm").isNull()).select("experiment_id", "client_id").write.parquet(f"{out}/clients_in_both_arms")
    return arms


def client_level_report(spark: SparkSession, root: str) -> DataFrame:
    """Arms of every valid experiment compared over clients instead of days."""
    arms = _client_arms(spark, root, "client_level_report")
    return client_reports.client_level_report(_t(spark, root, "sessions"), _t(spark, root, "interactions"),
                                              _specs(spark, root), arms)


def segment_effect_screen(spark: SparkSession, root: str) -> DataFrame:
    """Effects of every valid experiment within countries, locales, systems and browser versions."""
    arms = _client_arms(spark, root, "segment_effect_screen")
    return client_reports.segment_effect_screen(_t(spark, root, "sessions"), _t(spark, root, "interactions"),
                                                _specs(spark, root), arms)


def pre_period_adjusted_report(spark: SparkSession, root: str) -> DataFrame:
    """Arms of every valid experiment compared after removing what clients' earlier behaviour explains."""
    arms = _client_arms(spark, root, "pre_period_adjusted_report")
    return client_reports.pre_period_adjusted_report(_t(spark, root, "sessions"), _t(spark, root, "interactions"),
                                                     _specs(spark, root), arms)


def client_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each arm's clients active again, by days since their start."""
    arms = _client_arms(spark, root, "client_retention")
    return enrolment.client_retention(_t(spark, root, "sessions"), _specs(spark, root), arms)


def sample_ratio_check(spark: SparkSession, root: str, planned: dict[str, float] | None = None) -> DataFrame:
    """Test of every experiment's enrolment against the planned split, overall and by start day."""
    arms = _client_arms(spark, root, "sample_ratio_check")
    return enrolment.sample_ratio_check(_specs(spark, root), arms, PLANNED_SHARES if planned is None else planned)


def always_valid_report(spark: SparkSession, root: str) -> DataFrame:
    """Arms of every valid experiment compared day by day, valid at every look."""
    arms = _client_arms(spark, root, "always_valid_report")
    return enrolment.always_valid_report(_t(spark, root, "sessions"), _t(spark, root, "interactions"), _specs(spark, root), arms)


# --- approximate counts --------------------------------------------------------

def approx_daily_sessions(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Estimated distinct sessions per arm and day."""
    exp = _exp(spark, root, experiment_id)
    return approx.approx_daily_sessions(_t(spark, root, "sessions"), exp).select("arm", "day", "approx_sessions")


def approx_daily_event_sessions(spark: SparkSession, root: str,
                                experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Estimated distinct sessions per interaction type, arm and day."""
    exp = _exp(spark, root, experiment_id)
    return approx.approx_daily_event_sessions(_t(spark, root, "interactions"), exp).select(
        "event", "arm", "day", "approx_sessions")


def approx_event_rates(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Estimated daily interaction rates."""
    exp = _exp(spark, root, experiment_id)
    return approx.approx_event_rates(_t(spark, root, "sessions"), _t(spark, root, "interactions"), exp).select(
        "metric", "arm", "day", "approx_ratio")


# --- input checks --------------------------------------------------------------

def orphan_interaction_sessions(spark: SparkSession, root: str,
                                experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per arm and day, sessions with eligible interactions but no eligible session row."""
    exp = _exp(spark, root, experiment_id)
    return quality.orphan_interaction_sessions(_t(spark, root, "sessions"), _t(spark, root, "interactions"),
                                               exp).select("arm", "day", "orphans")


def duplicate_session_rows(spark: SparkSession, root: str) -> DataFrame:
    """Session ids with more than one row."""
    return quality.duplicate_session_rows(_t(spark, root, "sessions"))


def input_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unusable values per telemetry table."""
    return quality.input_validation_summary(
        {"sessions": _t(spark, root, "sessions"), "interactions": _t(spark, root, "interactions")})


def experiment_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions per valid experiment and arm over its whole range."""
    return quality.experiment_traffic_summary(_t(spark, root, "sessions"), _specs(spark, root))


def rate_observation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rate observations that cannot enter a comparison."""
    return quality.rate_observation_quarantine(_t(spark, root, "rate_observations"))


# --- statistics over rate observations ------------------------------------------

def rate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min and max of daily rates per analysis, metric and arm."""
    return stats.summarize(_observations(spark, root), ["analysis_id", "metric", "arm"])


def rate_changepoints(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a daily rate jumps to a new level, with the means before and after."""
    return changepoints.changepoints(_observations(spark, root), ["analysis_id", "metric", "arm"])


def _compared(spark, root) -> DataFrame:
    return stats.compare_arms(_observations(spark, root), OBSERVATION_KEY)


def relative_difference(spark: SparkSession, root: str) -> DataFrame:
    """Unsigned relative difference of arm means."""
    return _compared(spark, root).select(*OBSERVATION_KEY, "relative_difference")


def pooled_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Pooled standard deviation of the two arms."""
    return _compared(spark, root).select(*OBSERVATION_KEY, "pooled_sd")


def effect_size(spark: SparkSession, root: str) -> DataFrame:
    """Cohen's d with pooled deviation, unsigned."""
    return _compared(spark, root).select(*OBSERVATION_KEY, "effect_size")


def welch_ttest(spark: SparkSession, root: str) -> DataFrame:
    """Welch t statistic, degrees of freedom and two-sided p-value."""
    return _compared(spark, root).select(*OBSERVATION_KEY, "t_statistic", "df", "p_value")


def statistical_power(spark: SparkSession, root: str) -> DataFrame:
    """Post-hoc power of the two-sided pooled t-test at the observed effect."""
    return _compared(spark, root).select(*OBSERVATION_KEY, "power")


def compare_arms(spark: SparkSession, root: str) -> DataFrame:
    """All arm-comparison statistics per analysis and metric."""
    return _compared(spark, root)


def required_days_for_power(spark: SparkSession, root: str) -> DataFrame:
    """Days per arm needed for 80% power at each observed effect size."""
    return stats.required_days_for_power(_compared(spark, root), OBSERVATION_KEY)
