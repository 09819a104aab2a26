"""Hand-worked rows for the metric rules: filters, arms, navigation-only sessions and rates.

Experiment exp-a covers 2016-09-01 to 2016-09-03 for version 1.1.0.  Each row
exists to exercise one rule; the comment beside it says which.  All ids are
made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from armscope.operators import cohort, metrics
from armscope.plans import report
from armscope.spec import Experiment

EXP = Experiment("exp-a", dt.date(2016, 9, 1), dt.date(2016, 9, 3), ("1.1.0",))
SESSION_SCHEMA = "session_id string, date string, experiment_id string, addon_version string, unload_reason string"
INTERACTION_SCHEMA = "session_id string, date string, experiment_id string, addon_version string, event string"

SESSIONS = [
    ("c1", "2016-09-01", "n/a", "1.1.0", "navigation"),   # no interactions: navigation-only
    ("c2", "2016-09-01", None, "1.1.0", "navigation"),    # one interaction: still navigation-only
    ("c3", "2016-09-01", "n/a", "1.1.0", "navigation"),   # two clicks: not navigation-only
    ("c4", "2016-09-01", "n/a", "1.1.0", "close"),        # denominator only
    ("e1", "2016-09-01", "exp-a", "1.1.0", "navigation"),  # repeated row: not navigation-only
    ("e1", "2016-09-01", "exp-a", "1.1.0", "navigation"),
    ("e2", "2016-09-01", "exp-a", "1.1.0", "navigation"),  # out-of-range interaction disqualifies
    ("c5", "2016-09-02", "n/a", "1.1.0", "navigation"),   # no clicks that day: no CLICK row
    ("e3", "2016-09-02", "exp-a", "1.1.0", "navigation"),  # its August interaction is not loaded
    ("", "2016-09-03", "n/a", "1.1.0", "close"),          # empty id is a valid id
    ("c6", "2016-09-03", "n/a", "1.1.0", "close"),        # last day included
    ("n/a", "2016-09-01", "n/a", "1.1.0", "navigation"),  # sentinel id: excluded
    (None, "2016-09-01", "n/a", "1.1.0", "navigation"),   # NULL id: excluded
    ("x1", "2016-09-01", "exp-b", "1.1.0", "navigation"),  # another experiment
    ("x2", "2016-09-01", "", "1.1.0", "navigation"),      # empty experiment: neither arm
    ("x3", "2016-09-01", "exp-a", "1.0.0", "navigation"),  # unlisted version
    ("x4", "2016-08-31", "exp-a", "1.1.0", "navigation"),  # before the range
    ("x5", "2016-09-04", "exp-a", "1.1.0", "navigation"),  # after the range
    ("x6", "2016-9-2", "exp-a", "1.1.0", "navigation"),    # not an ISO day
    ("x7", "2016-09-31", "exp-a", "1.1.0", "navigation"),  # not a calendar day
]
INTERACTIONS = [
    ("c2", "2016-09-01", None, "1.1.0", "CLICK"),
    ("c3", "2016-09-01", "n/a", "1.1.0", "CLICK"),
    ("c3", "2016-09-01", "n/a", "1.1.0", "CLICK"),
    ("c4", "2016-09-01", "n/a", "1.1.0", "SHARE"),        # not a measured type
    ("e2", "2016-09-01", "exp-a", "1.1.0", "CLICK"),
    ("e2", "2016-09-10", "exp-b", "1.0.0", "SHARE"),      # fails every filter but is loaded
    ("e3", "2016-09-02", "exp-a", "1.1.0", "CLICK"),
    ("e3", "2016-08-31", "exp-a", "1.1.0", "BLOCK"),      # outside the loaded months
    ("e9", "2016-09-02", "exp-a", "1.1.0", "CLICK"),      # no such session: rate above 100
    ("e8", "2016-09-03", "exp-a", "1.1.0", "CLICK"),      # no denominator that day: dropped
    ("c6", "2016-09-03", "n/a", "1.1.0", "SEARCH"),
    ("n/a", "2016-09-01", "n/a", "1.1.0", "CLICK"),       # sentinel id
    ("c1", "2016-09-01", "n/a", "1.1.0", "click"),        # lower case: not measured, but loaded
]

EXPECTED_RATES = {
    ("CLICK", "control", dt.date(2016, 9, 1), 2, 4, 50.0),
    ("CLICK", "exp", dt.date(2016, 9, 1), 1, 2, 50.0),
    ("CLICK", "exp", dt.date(2016, 9, 2), 2, 1, 200.0),
    ("SEARCH", "control", dt.date(2016, 9, 3), 1, 2, 50.0),
    ("navigation_only", "control", dt.date(2016, 9, 1), 2, 4, 50.0),
    ("navigation_only", "control", dt.date(2016, 9, 2), 1, 1, 100.0),
    ("navigation_only", "exp", dt.date(2016, 9, 2), 1, 1, 100.0),
}


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(SESSIONS, SESSION_SCHEMA),
            spark.createDataFrame(INTERACTIONS, INTERACTION_SCHEMA))


def _rows(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_daily_rates_match_hand_worked_values(tables):
    s, i = tables
    rates = metrics.daily_rates(s, i, EXP)
    assert rates.count() == len(EXPECTED_RATES)
    assert _rows(rates, ["metric", "arm", "day", "numerator", "sessions", "ratio"]) == EXPECTED_RATES


def test_denominators_count_distinct_ids_including_empty(tables):
    s, _ = tables
    den = metrics.daily_sessions(cohort.eligible_sessions(s, EXP))
    assert _rows(den, ["arm", "day", "sessions"]) == {
        ("control", dt.date(2016, 9, 1), 4), ("exp", dt.date(2016, 9, 1), 2),
        ("control", dt.date(2016, 9, 2), 1), ("exp", dt.date(2016, 9, 2), 1),
        ("control", dt.date(2016, 9, 3), 2)}


def test_strict_navigation_counts_sessions_without_loaded_interactions(tables):
    s, i = tables
    elig = cohort.eligible_sessions(s, EXP)
    act = metrics.session_activity(elig, metrics.loaded_interaction_counts(i, EXP))
    strict = act.where(F.col("interaction_rows") == 0)
    # c1 has a lower-case click, which is loaded: strict mode excludes it.
    assert {r.session_id for r in strict.collect()} == {"e1", "c5"}


def test_activity_counts_repeated_rows_and_loaded_interactions(tables):
    s, i = tables
    elig = cohort.eligible_sessions(s, EXP)
    act = metrics.session_activity(elig, metrics.loaded_interaction_counts(i, EXP))
    got = _rows(act, ["session_id", "session_rows", "interaction_rows"])
    assert got == {("c1", 1, 1), ("c2", 1, 1), ("c3", 1, 2), ("e1", 2, 0), ("e2", 1, 2),
                   ("c5", 1, 0), ("e3", 1, 1)}


def test_zero_filled_rates_cover_every_metric_of_every_session_day(tables):
    s, i = tables
    rates = metrics.daily_rates(s, i, EXP, fill_zero_days=True)
    assert rates.count() == 6 * 5
    row = rates.where("metric = 'BLOCK' AND arm = 'exp' AND day = DATE'2016-09-01'").first()
    assert (row.numerator, row.sessions, row.ratio) == (0, 2, 0.0)


def test_arm_assignment_rejects_the_sentinel_as_experiment(tables):
    s, _ = tables
    with pytest.raises(ValueError):
        cohort.arm_assignment(s, "n/a")


def test_version_filter_none_keeps_all_and_empty_is_an_error(tables):
    s, _ = tables
    assert cohort.version_filter(s, None).count() == len(SESSIONS)
    with pytest.raises(ValueError):
        cohort.version_filter(s, [])


def test_comparison_series_is_ordered(tables):
    s, i = tables
    series = report.comparison_series(metrics.daily_rates(s, i, EXP)).collect()
    keys = [(r.metric, r.arm, r.day) for r in series]
    assert keys == sorted(keys)


def test_many_experiments_in_one_plan_equal_one_at_a_time(spark, tables):
    s, i = tables
    other = Experiment("exp-b", dt.date(2016, 9, 1), dt.date(2016, 9, 10), None)
    specs = EXP.to_specs(spark).unionByName(other.to_specs(spark))
    together = metrics.daily_rates(s, i, specs)
    cols = ["experiment_id", "metric", "arm", "day", "numerator", "sessions", "ratio"]
    separate = _rows(metrics.daily_rates(s, i, EXP), cols) | _rows(metrics.daily_rates(s, i, other), cols)
    assert _rows(together, cols) == separate


def test_duplicating_rows_changes_no_count(tables):
    s, i = tables
    cols = ["metric", "arm", "day", "numerator", "sessions", "ratio"]
    once = _rows(metrics.daily_rates(s, i, EXP).where("metric <> 'navigation_only'"), cols)
    twice = _rows(metrics.daily_rates(s.unionByName(s), i.unionByName(i), EXP)
                  .where("metric <> 'navigation_only'"), cols)
    assert once == twice


def test_repeated_rows_tell_null_from_text_and_keep_columns_apart(spark):
    from armscope.operators.quality import repeated_rows

    rows = spark.createDataFrame([("a", None, "x"), ("a", None, "x"), ("a", "-", "x"), ("a", "", "x"), ("a1:b", "", "x"),
                                  ("a", "1:b", "x"), (None, None, None), (None, None, None)], "a string, b string, c string")
    assert sorted(r.copies for r in repeated_rows(rows, ["a"]).collect()) == [1, 1, 1, 1, 2, 2]
