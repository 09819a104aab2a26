"""Tables kept by day, files loaded whole, weekly rates and duration summaries against plain versions."""

import bisect
import datetime as dt
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from armscope.plans import durations, jobs
from armscope.sources import days
from armscope.sources.results import work_folder
from tests.plain_telemetry import METRICS, analyses, assert_same, day_of, table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables in TEST_DATA_DIR")
    return path


def test_telemetry_by_day(spark, folder):
    want = []
    for name in ("sessions", "interactions"):
        rows, late = Counter(), Counter()
        for r in table(folder, name):
            day, at = day_of(r["date"]), r["receive_at"]
            rows[day] += 1
            late[day] += not (at is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", at) and int(at) <= jobs.LATE_CUTOFF_MS)
        want += [(name, d, n, late[d]) for d, n in rows.items()]
    assert_same(jobs.telemetry_by_day(spark, folder).collect(), want, 2)


def test_late_rows_touch_only_their_days(spark, folder):
    rows = spark.read.parquet(f"{folder}/sessions.parquet")
    path = work_folder(spark, "by-day")
    late = (rows.date == "2016-10-03") | (rows.date == "no day")
    assert days.add_load(rows.where(~late), path, 1)

    def files():
        return {p: p.stat().st_mtime_ns for p in Path(path.removeprefix("file:")).rglob("day=*/*/*.parquet")}

    before = files()
    assert days.add_load(rows.where(late), path, 2)
    assert not days.add_load(rows, path, 2)  # a repeated load adds nothing
    after = files()
    assert before.items() <= after.items()
    assert {p.parts[-3] for p in after.keys() - before.keys()} <= {"day=2016-10-03", "day=__HIVE_DEFAULT_PARTITION__"}
    kept = days.read_days(spark, path, rows.schema)
    assert Counter(map(tuple, kept.select(rows.columns).collect())) == Counter(map(tuple, rows.where(rows.date.isNotNull()).collect()))
    day = dt.date(2016, 10, 3)
    one = days.read_days(spark, path, rows.schema, day, day)
    assert {r.date for r in one.collect()} <= {"2016-10-03"}
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().toString()


def test_strict_log_load(spark, folder):
    lines = defaultdict(list)
    for r in table(folder, "log_lines"):
        lines[r["path"]].append(r)
    want = []
    for path, rows in lines.items():
        kind = re.fullmatch(r"(?:.*/)?(session_stats|interaction_events)/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+", path)
        if kind:
            fields = 21 if kind[1] == "session_stats" else 22
            bad = [r["line_no"] for r in rows if r["line"].count("|") + 1 != fields]
            want.append((path, "sessions" if fields == 21 else "interactions", not bad, 0 if bad else len(rows), len(bad),
                         min(bad, default=None)))
    assert_same(jobs.strict_log_load(spark, folder).collect(), want, 1)
    assert {r[2] for r in want} == {True, False}


def test_weekly_rates(spark, folder):
    want = []
    for a in analyses(folder):
        weeks = defaultdict(set)
        for r in [*a.sessions, *a.interactions, *a.navigation_only]:
            start = a.first + dt.timedelta(days=(r["day"] - a.first).days // 7 * 7)
            if start + dt.timedelta(days=6) <= a.last:
                weeks[r.get("event", "sessions"), r["arm"], start].add(r["session_id"])
        for (metric, arm, start), ids in weeks.items():
            if metric in METRICS and (every := weeks.get(("sessions", arm, start))):
                want.append((a.name, metric, arm, start, len(ids), len(every), 100 * len(ids) / len(every)))
    assert_same(jobs.weekly_rates(spark, folder).collect(), want, 4)
    assert want


def test_session_duration_quantiles(spark, folder):
    values = defaultdict(list)
    for a in analyses(folder):
        highest = {}
        for r in a.sessions:
            if r["session_duration"] and re.fullmatch("[0-9]{1,15}", r["session_duration"]):
                key = r["arm"], r["day"], r["session_id"]
                highest[key] = max(int(r["session_duration"]), highest.get(key, 0))
        for (arm, day, _), v in highest.items():
            values[a.name, arm, day].append(v)
            values[a.name, arm, None].append(v)
    got = jobs.session_duration_quantiles(spark, folder).collect()
    assert {tuple(r)[:3]: r.sessions for r in got} == {k: len(v) for k, v in values.items()} and len(got) == len(values)
    for r in got:
        assert_ranks(sorted(values[tuple(r)[:3]]), r)


def assert_ranks(numbers, row, error=0.005):
    n = len(numbers)
    for name, q in durations.QUANTILES.items():
        assert bisect.bisect_right(numbers, row[name]) >= (q - error) * n
        assert n - bisect.bisect_left(numbers, row[name]) >= (1 - q - error) * n


def test_merged_summaries_of_many_sessions_stay_within_the_error(spark):
    """Two million made-up durations over 20 days, with many ties and a long tail."""
    rows = spark.range(2_000_000).selectExpr("id % 20 as day", "cast(pow(10, 6 * rand(3)) as long) as v").cache()
    summaries = rows.groupBy("day").agg(durations.F.count("v").alias("sessions"),
                                        durations.F.kll_sketch_agg_bigint("v", durations.SKETCH_SIZE).alias("summary"))
    merged = durations.duration_quantiles(summaries.selectExpr("'x' as experiment_id", "'exp' as arm", "date_from_unix_date(day) as day",
                                                               "sessions", "summary")).where("day is null").first()
    numbers = sorted(rows.select("v").toPandas()["v"].tolist())
    rows.unpersist()
    assert merged.sessions == len(numbers)
    assert_ranks(numbers, merged)
