"""Enrolment, retention and the sequential test against plain versions, published values and a simulation."""

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
import pytest

from armscope.operators import changepoints as changepoint_module
from armscope.operators.changepoints import changepoints, cut_places
from armscope.plans import enrolment, jobs
from armscope.spec import Experiment
from tests.plain_telemetry import METRICS, analyses, assert_same, day_of, table

FOLDERS = ["sf0.01", "odd"]
ONE_DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables in TEST_DATA_DIR")
    return path


def test_client_retention(spark, folder):
    want = []
    seen = {(r["client_id"], day_of(r["date"])) for r in table(folder, "sessions")}
    for a in analyses(folder):
        for arm in ("control", "exp"):
            starts = [(c, a.start[c]) for c, own in a.arm.items() if own == arm]
            for k in range((a.last - a.first).days + 1):
                at_risk = [(c, s + k * ONE_DAY) for c, s in starts if s + k * ONE_DAY <= a.last]
                if at_risk:
                    active = sum(c in seen for c in at_risk)
                    want.append((a.name, arm, k, len(at_risk), active, 100 * active / len(at_risk)))
    assert_same(jobs.client_retention(spark, folder).collect(), want, 3)


def test_sample_ratio_check(spark, folder):
    want = []
    for a in analyses(folder):
        share = 0.2 if a.name == "exp-011-topsite-tiles" else 0.05
        for day in {None, *(a.start[c] for c in a.arm)}:
            n = Counter(arm for c, arm in a.arm.items() if day in (None, a.start[c]))
            c, e = n["control"], n["exp"]
            expected = share * (c + e)
            chi = (e - expected) ** 2 / expected + (c - (c + e - expected)) ** 2 / (c + e - expected) if c + e else None
            want.append((a.name, day, c, e, expected, chi, None if chi is None else math.erfc(math.sqrt(chi / 2))))
    assert_same(jobs.sample_ratio_check(spark, folder).collect(), want, 2)


def test_sample_ratio_by_hand(spark):
    """60 and 40 clients at an even split: chi-square 4, whose upper tail is 0.0455003 in published tables."""
    day = dt.date(2016, 10, 1)
    arms = spark.createDataFrame([("x", str(i), "exp" if i < 40 else "control", day) for i in range(100)] + [("x", "both", None, day)],
                                 "experiment_id string, client_id string, arm string, start_day date")
    rows = enrolment.sample_ratio_check(Experiment("x", day, day), arms, {"x": 0.5}).collect()
    assert {r.start_day: (r.chi_square, round(r.p_value, 7)) for r in rows} == {None: (4.0, 0.0455003), day: (4.0, 0.0455003)}


def test_always_valid_report(spark, folder):
    want = []
    for a in analyses(folder):
        for metric in METRICS:
            hit = {}
            for r in [*a.interactions, *a.navigation_only]:
                c = r["client_id"]
                if r["event"] == metric and a.arm.get(c) == r["arm"] and r["day"] >= a.start[c]:
                    hit[c] = min(r["day"], hit.get(c, r["day"]))
            logs, highest, day = [0.0] * 4, -math.inf, a.first
            while day <= a.last:
                for start in {a.start[c] for c, d in hit.items() if d == day}:
                    risk = Counter(a.arm[c] for c in a.arm if a.start[c] == start and hit.get(c, a.last) >= day)
                    hits = Counter(a.arm[c] for c, d in hit.items() if d == day and a.start[c] == start)
                    w = risk["exp"] / (risk["exp"] + risk["control"])
                    for i, h in enumerate((0.5, 0.8, 1.25, 2)):
                        logs[i] += hits["exp"] * math.log(h) - hits.total() * math.log(1 - w + w * h)
                highest = max(highest, math.log(sum(map(math.exp, logs)) / 4))
                n = Counter(arm for c, arm in a.arm.items() if a.start[c] <= day)
                m = Counter(a.arm[c] for c, d in hit.items() if d <= day)
                want.append((a.name, metric, day, n["control"], n["exp"], m["control"], m["exp"], min(1.0, math.exp(-highest))))
                day += ONE_DAY
    assert_same(jobs.always_valid_report(spark, folder).collect(), want, 3)


def test_without_an_effect_few_looks_ever_alarm(spark):
    """400 simulated experiments whose arms behave alike: over 30 daily looks at most 5 % may reach p = 0.05."""
    rng = np.random.default_rng(11)
    days = [dt.date(2016, 10, 1) + k * ONE_DAY for k in range(30)]
    starts, hits = [], []
    for e in range(400):
        for s in range(0, 30, 6):
            left = [60, 25]
            starts.append((f"e{e}", days[s], *left))
            for d in range(s, 30):
                new = [int(rng.binomial(n, 0.08)) for n in left]
                left = [n - h for n, h in zip(left, new)]
                if any(new):
                    hits.append((f"e{e}", "CLICK", days[s], days[d], *new))
    by_start = spark.createDataFrame(starts, "experiment_id string, start_day date, control_clients long, exp_clients long")
    hits = spark.createDataFrame(hits, "experiment_id string, metric string, start_day date, day date, control_hits long, exp_hits long")
    calendar = spark.createDataFrame([(f"e{e}", d) for e in range(400) for d in days], "experiment_id string, day date")
    last = enrolment.sequential_report(hits, by_start, calendar, ["CLICK"]).where("day = '2016-10-30'").collect()
    assert len(last) == 400 and sum(r.p_value <= 0.05 for r in last) <= 20


def plain_cuts(values):
    """The best of all ways to cut a series."""
    n = len(values)
    noise = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (2 * max(1, n - 1))
    ways = []
    for chosen in range(1 << (n - 1)) if noise else [0]:
        cuts = [i for i in range(1, n) if chosen >> (i - 1) & 1]
        parts = [values[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
        cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) / (noise or 1) + 3 * math.log(n) * len(cuts)
        ways.append((round(cost, 7), len(cuts), cuts))
    return min(ways)[2]


def test_cuts_equal_all_ways_tried():
    rng = np.random.default_rng(2)
    series = [[1.0], [2.0, 2.0], [0.0, 0.0, 9.0, 0.0, 0.0], [0, 0, 0, 0, 5, 5, 5, 5, 0, 0, 0, 0], [0, 0, 0, 0, 0, 1, 2, 2, 2, 2, 2, 2]]
    for _ in range(60):
        levels = rng.integers(0, 3, 3).repeat(rng.integers(1, 5, 3)) * 4
        series.append((levels + rng.integers(0, 2, len(levels))).astype(float).tolist())
    cut = [cut_places(np.array(s, float)) for s in series]
    assert cut == [plain_cuts(s) for s in series]
    assert sum(map(bool, cut)) > 5
    for s, c in zip(series, cut):
        assert cut_places(7 * np.array(s, float) + 1000) == c


def test_cuts_of_long_series(monkeypatch):
    """Runs may begin and end in any of the parts in which their deviations are worked out."""
    lengths = [5, 59, 1, 64, 90, 2, 129]
    values = np.repeat([0.0, 40, 0, 40, 90, 300, 20], lengths) + np.arange(sum(lengths)) % 2
    starts = np.cumsum(lengths)[:-1].tolist()
    for ends in (changepoint_module.ENDS, 1, 7, 1000):
        monkeypatch.setattr(changepoint_module, "ENDS", ends)
        assert cut_places(values, price=0.001) == starts


def test_changepoints_by_hand(spark):
    """Made-up series: a jump on the 11th, repeated and unordered rows, a missing day, a constant series."""
    day = [dt.date(2016, 10, k) for k in range(1, 21)]
    rows = [("a", d, (10.0 if k < 10 else 50.0) + k % 2) for k, d in enumerate(day) if k != 4]
    rows += rows[:5] + [("b", d, 3.0) for d in day] + [("c", day[0], 1.0), ("a", day[19], None)]
    got = changepoints(spark.createDataFrame(rows, "s string, day date, ratio double").repartition(4), ["s"]).collect()
    before = [r[2] for r in rows[:9]]
    assert [tuple(r) for r in got] == [("a", day[10], pytest.approx(sum(before) / 9), 50.5)]


def test_changepoints_of_odd_series(spark):
    """Made-up series: a null key is a series of its own, a NaN leaves its series uncut, and days may be points in time."""
    times = [dt.datetime(2016, 10, k, tzinfo=dt.timezone.utc) for k in range(1, 21)]
    rows = [(s, t, (10.0 if k < 10 else 50.0) + k % 2) for s in (None, "", "nan") for k, t in enumerate(times)]
    rows += [("nan", times[3], float("nan")), (None, None, 1.0)]
    table = spark.createDataFrame(rows, "s string, day timestamp, ratio double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = changepoints(table, ["s"])
        assert {(r.s, r.day.timestamp(), r.before_mean, r.after_mean) for r in got.collect()} == {
            (s, times[10].timestamp(), 10.5, 50.5) for s in (None, "")}
        assert changepoints(table.where("s = 'none'"), ["s"]).collect() == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_changepoints_read_series_without_pandas(spark):
    table = spark.createDataFrame([], "s string, day date, ratio double")
    plan = changepoints(table, ["s"])._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan


def test_rate_changepoints_cover_all_series(spark, folder):
    got = jobs.rate_changepoints(spark, folder)
    assert got.columns == ["analysis_id", "metric", "arm", "day", "before_mean", "after_mean"]
    series = {}
    for r in table(folder, "rate_observations"):
        if r["arm"] in ("control", "exp") and r["ratio"] is not None:
            series.setdefault((r["analysis_id"], r["metric"], r["arm"]), {}).setdefault(r["day"], set()).add(r["ratio"])
    want = []
    for key, daily in series.items():
        days, values = zip(*sorted((d, sum(v) / len(v)) for d, v in daily.items()))
        cuts = cut_places(np.array(values))
        bounds = [0, *cuts, len(days)]
        means = [sum(values[a:b]) / (b - a) for a, b in zip(bounds, bounds[1:])]
        want += [(*key, days[c], means[i], means[i + 1]) for i, c in enumerate(cuts)]
    assert_same(got.collect(), want, 4)
