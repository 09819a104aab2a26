"""Jobs that publish, merge, resume or stream must give the same rows as the plain batch jobs."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from armscope.operators import metrics
from armscope.plans import jobs, refresh, report
from armscope.sources import days
from armscope.sources.results import committed_experiments, publish_experiments, read_published, saved, work_folder
from armscope.sources.tables import read_table
from armscope.spec import validated_experiment
from armscope.streaming import daily as streaming

RATE_COLS = ["metric", "arm", "day", "numerator", "sessions", "ratio"]
REPORT_COLS = ["metric", "control_days", "exp_days", "control_mean", "exp_mean", "effect_size",
               "t_statistic", "df", "p_value", "power"]


def _norm(v):
    return round(v, 9) if isinstance(v, float) and not math.isnan(v) else v


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def test_roundtrip_keeps_each_experiment_once(spark, sf001):
    got = jobs.results_roundtrip(spark, sf001)
    want = jobs.all_experiments_daily_rates(spark, sf001).where(
        F.col("experiment_id").isin(jobs.DEFAULT_EXPERIMENT, jobs.SECOND_EXPERIMENT))
    assert _rows(got, ["experiment_id", *RATE_COLS]) == _rows(want, ["experiment_id", *RATE_COLS])


def test_late_row_merge_equals_full_recompute(spark, sf001):
    merged = jobs.late_row_rate_refresh(spark, sf001)
    assert _rows(merged, RATE_COLS) == _rows(jobs.experiment_daily_rates(spark, sf001), RATE_COLS)


def test_late_row_merge_is_exact_for_any_cutoff(spark, sf001):
    # Nothing late, everything late, and a cutoff in the middle of the range all end equal.
    full = _rows(jobs.experiment_daily_rates(spark, sf001), RATE_COLS)
    for cutoff in (10**18, 0, 1475000000000):
        assert _rows(jobs.late_row_rate_refresh(spark, sf001, cutoff_ms=cutoff), RATE_COLS) == full


def test_late_rows_of_one_day_leave_other_days_unread(spark, sf001):
    """Late interactions of one day, of sessions without a navigation end: all other days keep their published rows."""
    exp = validated_experiment(read_table(spark, sf001, "experiments"), jobs.DEFAULT_EXPERIMENT)
    sessions, interactions = (read_table(spark, sf001, t) for t in ("sessions", "interactions"))
    ended = sessions.where("unload_reason = 'navigation'").select("session_id")
    day = exp.first_day + dt.timedelta(days=3)
    late = interactions.where(F.col("date") == day.isoformat()).join(ended, "session_id", "left_anti").select(interactions.columns)
    out = work_folder(spark, "one-late-day")
    for name, rows, load in (("s", sessions, 1), ("i", interactions, 1), ("s", sessions.limit(0), 2), ("i", late, 2)):
        days.add_load(rows, f"{out}/{name}", load)
    kept = [days.read_days(spark, f"{out}/{n}", t.schema) for n, t in (("s", sessions), ("i", interactions))]
    # Made-up numbers stand for the published ones, to tell which rows are computed anew.
    full = metrics.daily_rates(sessions, interactions.unionByName(late), exp)
    published = saved(full.withColumn("numerator", F.lit(-1).cast("long")), f"{out}/rates")
    merged = refresh.refresh_rates_by_day(published, *kept, 2, exp)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f" = {day}") >= 2  # filters on the tables' folders
    rows = merged.collect()
    assert {r.day for r in rows if r.numerator != -1} == {day} and len(rows) == full.count()
    one = F.col("day") == F.lit(day)
    assert _rows(merged.where(one), RATE_COLS) == _rows(full.where(one), RATE_COLS)


def test_resumed_runs_equal_the_all_experiments_report(spark, sf001):
    got = jobs.restartable_experiment_runs(spark, sf001)
    keys = [(r.experiment_id, r.metric) for r in got.collect()]
    assert len(keys) == len(set(keys))
    cols = ["experiment_id", "metric", "control_days", "exp_days", "p_value", "power"]
    assert _rows(got, cols) == _rows(jobs.all_experiments_report(spark, sf001), cols)


def test_all_experiments_report_equals_single_reports(spark, sf001):
    together = jobs.all_experiments_report(spark, sf001).where(
        F.col("experiment_id") == jobs.DEFAULT_EXPERIMENT).drop("experiment_id")
    assert _rows(together) == _rows(jobs.experiment_report(spark, sf001))


def test_cumulative_report_ends_at_the_full_report(spark, sf001):
    cum = jobs.cumulative_daily_report(spark, sf001)
    last = cum.agg(F.max("as_of")).first()[0]
    cols = ["metric", "control_days", "exp_days", "effect_size", "p_value", "power"]
    assert _rows(cum.where(F.col("as_of") == last), cols) == _rows(jobs.experiment_report(spark, sf001), cols)


def test_ingest_accounts_for_every_line(spark, sf001):
    counts = jobs.log_ingest_to_tables(spark, sf001)
    written = counts.agg(F.sum("rows")).first()[0]
    quarantined = jobs.malformed_line_quarantine(spark, sf001).count()
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet").count()
    assert written + quarantined == lines


def test_raw_log_report_has_six_rows(spark, sf001):
    rep = jobs.raw_log_experiment_report(spark, sf001)
    assert [r.metric for r in rep.collect()] == ["CLICK", "BLOCK", "DELETE", "SEARCH", "BOOKMARK_ADD",
                                                 "navigation_only"]


def test_streaming_counts_equal_batch_and_survive_restart(spark, sf001):
    folder = work_folder(spark, "test_stream")
    first = _rows(streaming.streaming_daily_sessions(spark, sf001, checkpoint=folder))
    again = _rows(streaming.streaming_daily_sessions(spark, sf001, checkpoint=folder))
    assert first == again == _rows(jobs.daily_sessions(spark, sf001))
    ev = streaming.streaming_daily_event_sessions(spark, sf001)
    assert _rows(ev) == _rows(jobs.daily_event_sessions(spark, sf001))


def test_streaming_report_equals_batch_report(spark, sf001):
    got = streaming.streaming_experiment_report(spark, sf001)
    assert _rows(got, REPORT_COLS) == _rows(jobs.experiment_report(spark, sf001), REPORT_COLS)


@pytest.mark.parametrize("job,exact,value,tolerance", [
    ("approx_daily_sessions", "daily_sessions", "sessions", 0.05),
    ("approx_daily_event_sessions", "daily_event_sessions", "sessions", 0.05),
    ("approx_event_rates", "event_rates", "ratio", 0.10),
])
def test_approximations_have_exact_keys_and_bounded_error(spark, sf001, job, exact, value, tolerance):
    a = getattr(jobs, job)(spark, sf001)
    e = getattr(jobs, exact)(spark, sf001)
    keys = [c for c in e.columns if c in a.columns]
    est = [c for c in a.columns if c.startswith("approx")][0]
    joined = e.join(a, keys, "full").collect()
    assert all(r[value] is not None and r[est] is not None for r in joined)
    assert all(abs(r[est] - r[value]) <= tolerance * r[value] for r in joined)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_per_version_report_equals_reports_of_single_versions(spark, data_dir, folder):
    import dataclasses
    import os


    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables in TEST_DATA_DIR")
    s, i = read_table(spark, root, "sessions"), read_table(spark, root, "interactions")
    exp = validated_experiment(read_table(spark, root, "experiments"), jobs.DEFAULT_EXPERIMENT)
    split = report.per_version_report(s, i, exp)
    cols = report.REPORT_COLUMNS
    got = _rows(split, ["addon_version", *cols])
    versions = sorted({r[0] for r in got})
    assert versions and None not in versions
    if exp.versions is not None:
        assert set(versions) <= set(exp.versions)
    want = []
    for v in versions:
        alone = report.experiment_report(s, i, dataclasses.replace(exp, versions=(v,)))
        want += [(v, *r) for r in _rows(alone.where((F.col("control_days") + F.col("exp_days")) > 0), cols)]
    assert got == sorted(want)


def test_streams_without_traffic_give_no_rows(spark, sf001):
    assert streaming.streaming_daily_sessions(spark, sf001, "exp-019-no-traffic").count() == 0


def test_a_rerun_without_rows_clears_its_own_experiment_only(spark):
    out = work_folder(spark, "test-publish")
    rows = spark.createDataFrame([("007", 1), ("b=/c", 2), ("b=/c", 3)], "experiment_id string, n int")
    assert read_published(spark, out, rows.schema).count() == 0
    publish_experiments(rows, out, ["007", "b=/c"])
    publish_experiments(rows.where("n = 3"), out, ["b=/c"])
    assert _rows(read_published(spark, out, rows.schema)) == [("007", 1), ("b=/c", 3)]
    publish_experiments(rows.limit(0), out, ["007"])
    assert _rows(read_published(spark, out, rows.schema)) == [("b=/c", 3)]
    assert committed_experiments(spark, out) == {"007", "b=/c"}


def test_a_write_without_its_commit_record_is_not_read(spark):
    out = work_folder(spark, "test-crash")
    rows = spark.createDataFrame([("a", 1)], "experiment_id string, n int")
    publish_experiments(rows, out, ["a"])
    # What a run leaves that died between writing rows and recording them.
    (rows.selectExpr("'b' AS experiment_id", "n", "'lost' AS run").write.mode("append")
     .partitionBy("experiment_id", "run").parquet(out))
    assert _rows(read_published(spark, out, rows.schema)) == [("a", 1)]
    assert committed_experiments(spark, out) == {"a"}
