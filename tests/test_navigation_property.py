"""Navigation-only sessions equal the literal definition on random rows.

The literal definition joins qualifying navigation-ended session rows to all
loaded interaction rows with a full outer join on session id, counts joined
rows per (day, session) and keeps groups with at most one row; unmatched
interactions land in a group without a day, which the rate join discards.
The library counts each side first and joins the counts.  Random ids include
repeats, NULL, '' and the sentinel; all values are made up for the test.
"""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from armscope.operators import cohort, metrics
from armscope.spec import Experiment

EXP = Experiment("exp-a", dt.date(2016, 9, 1), dt.date(2016, 9, 2), None)
IDS = st.sampled_from(["a", "b", "c", "", "n/a", None])
DAYS = st.sampled_from(["2016-09-01", "2016-09-02", "2016-08-30", "2016-09-15"])
ARMS = st.sampled_from(["exp-a", "n/a", None, "exp-b"])
REASONS = st.sampled_from(["navigation", "close"])
SESSION = st.tuples(IDS, DAYS, ARMS, REASONS)
INTERACTION = st.tuples(IDS, DAYS)


def _literal(sessions, interactions):
    """Navigation-only (arm, day, session) keys by the outer-join definition, in plain Python."""
    arm_of = {"exp-a": "exp", "n/a": "control", None: "control"}
    qualifying = [(arm_of[e], d, s) for s, d, e, r in sessions
                  if s not in (None, "n/a") and e in arm_of and r == "navigation"
                  and "2016-09-01" <= d <= "2016-09-02"]
    loaded = [s for s, d in interactions if s not in (None, "n/a") and d.startswith("2016-09")]
    per_id = Counter(loaded)
    groups = Counter()
    for arm, d, s in qualifying:
        # Each qualifying row meets every loaded interaction of its id, or none.
        groups[(arm, d, s)] += max(per_id[s], 1)
    return {k for k, n in groups.items() if n <= 1}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(SESSION, max_size=12), st.lists(INTERACTION, max_size=12))
def test_navigation_only_matches_outer_join_definition(spark, sessions, interactions):
    s = spark.createDataFrame(
        [(sid, d, e, "1.0", r) for sid, d, e, r in sessions],
        "session_id string, date string, experiment_id string, addon_version string, unload_reason string")
    i = spark.createDataFrame(
        [(sid, d, None, "1.0", "CLICK") for sid, d in interactions],
        "session_id string, date string, experiment_id string, addon_version string, event string")
    act = metrics.session_activity(cohort.eligible_sessions(s, EXP), metrics.loaded_interaction_counts(i, EXP))
    got = {(r.arm, r.day.isoformat(), r.session_id) for r in metrics.navigation_only_sessions(act).collect()}
    assert got == _literal(sessions, interactions)
