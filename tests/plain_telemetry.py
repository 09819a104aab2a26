"""The telemetry rules in plain Python, row by row, for comparing reports over small tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow.parquet as pq

EVENTS = ["CLICK", "BLOCK", "DELETE", "SEARCH", "BOOKMARK_ADD"]
METRICS = [*EVENTS, "navigation_only"]


def day_of(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@lru_cache(maxsize=8)
def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def experiments(folder):
    """Valid experiments: id, first day, last day, versions."""
    for e in sorted(table(folder, "experiments"), key=lambda e: str(e["experiment_id"])):
        if e["start_ts"] <= e["end_ts"] and e["versions"] != [] and e["experiment_id"] not in (None, "", "n/a"):
            first = dt.date(1970, 1, 1) + dt.timedelta(days=-(-e["start_ts"] // 86400))
            yield e["experiment_id"], first, dt.date(1970, 1, 1) + dt.timedelta(days=e["end_ts"] // 86400), e["versions"]


def eligible(rows, experiment):
    """Eligible rows with their arm and day."""
    name, first, last, versions = experiment
    for r in rows:
        day = day_of(r["date"])
        if r["session_id"] in (None, "n/a") or day is None or not first <= day <= last:
            continue
        if versions is not None and r["addon_version"] not in versions:
            continue
        arm = "exp" if r["experiment_id"] == name else "control" if r["experiment_id"] in (None, "n/a") else None
        if arm:
            yield r | {"arm": arm, "day": day}


class Analysis:
    """One experiment's eligible rows, and the arm and start day of each of its clients."""

    def __init__(self, folder, experiment):
        self.experiment, (self.name, self.first, self.last, _) = experiment, experiment
        self.sessions = list(eligible(table(folder, "sessions"), experiment))
        self.interactions = [r for r in eligible(table(folder, "interactions"), experiment) if r["event"] in EVENTS]
        months = {d.replace(day=1) for d in (self.first + dt.timedelta(days=k) for k in range((self.last - self.first).days + 1))}
        loaded = Counter(r["session_id"] for r in table(folder, "interactions")
                         if (d := day_of(r["date"])) and d.replace(day=1) in months)
        ended = defaultdict(list)
        for r in self.sessions:
            if r["unload_reason"] == "navigation":
                ended[r["arm"], r["day"], r["session_id"]].append(r)
        self.navigation_only = [rows[0] | {"event": "navigation_only"} for (_, _, s), rows in ended.items()
                                if len(rows) == 1 and loaded[s] <= 1]
        arms, self.start = defaultdict(set), {}
        for r in self.sessions:
            if r["client_id"] not in (None, "n/a"):
                arms[r["client_id"]].add(r["arm"])
                self.start[r["client_id"]] = min(r["day"], self.start.get(r["client_id"], r["day"]))
        self.arm = {c: a.pop() for c, a in arms.items() if len(a) == 1}

    def counts(self, keep=lambda r: True):
        """Per client with sessions: arm, and distinct sessions in all and for each metric."""
        found = defaultdict(lambda: defaultdict(set))
        for r in [*self.sessions, *self.interactions, *self.navigation_only]:
            if self.arm.get(r["client_id"]) == r["arm"] and keep(r):
                found[r["client_id"]][r.get("event", "sessions")].add(r["session_id"])
        return {c: (self.arm[c], {m: len(s[m]) for m in ["sessions", *METRICS]}) for c, s in found.items() if s["sessions"]}


def analyses(folder):
    return [Analysis(folder, e) for e in experiments(folder)]


def close(a, b, tolerance=1e-7):
    """Equal values, numbers up to rounding."""
    if isinstance(a, float) and isinstance(b, (int, float)):
        return abs(a - b) <= tolerance * max(1e-3, abs(a), abs(b))
    return a == b


def assert_same(got, want, keys):
    """Spark rows and expected tuples agree when matched by their first ``keys`` columns."""
    rows = [tuple(r) for r in got]
    got, want = {r[:keys]: r for r in rows}, {r[:keys]: r for r in want}
    assert len(rows) == len(got) and got.keys() == want.keys()
    wrong = [(got[k], want[k]) for k in want if not all(map(close, got[k], want[k]))]
    assert not wrong, f"{len(wrong)} rows differ, such as {wrong[0]}"
