"""Reports over clients against plain versions, and hand-worked statistics."""

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F
from armscope.operators import clients
from armscope.plans import client_reports, jobs
from tests.plain_telemetry import  analyses, table

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables in TEST_DATA_DIR")
    return path


def test_segments_do_not_multiply_what_is_shuffled(spark):
    """Each row moves to its client once, before it counts for several segments."""
    row = "'e' experiment_id, 'c' client_id, 'exp' arm, 's' session_id, 'CLICK' event, 'DE' country_code, 'de' locale"
    rows = spark.sql(f"select {row} from range(3)")
    segment = F.explode(F.array("country_code", "locale"))
    counts = clients.client_sessions(rows, rows, None, {"segment": segment}, ["country_code", "locale"])
    above, explode, below = counts._jdf.queryExecution().executedPlan().toString().partition("Generate")
    assert explode and "Exchange" not in above and below.count("Exchange") == 1
    assert sorted((r.segment, r.sessions, r.CLICK, r.BLOCK) for r in counts.collect()) == [("DE", 1, 1, 0), ("de", 1, 1, 0)]


def test_clients_in_both_arms_are_set_aside(spark, folder):
    out = jobs.results.work_folder(spark, "both-arms")
    arms = client_reports.client_arms(spark.read.parquet(f"{folder}/sessions.parquet"), jobs._specs(spark, folder))
    arms = jobs.results.saved(arms, out)
    got = {(r.experiment_id, r.client_id) for r in arms.where("arm is null").collect()}
    assert got == {(a.name, c) for a in analyses(folder) for c in a.start if c not in a.arm}


def test_adjusted_p_values_by_hand(spark):
    tests = spark.createDataFrame([("a", p) for p in (0.01, 0.04, 0.03, 0.03, None, 0.9)] + [("b", 0.5)], "g string, p_value double")
    got = sorted((r.g, r.p_value or 0, r.adjusted_p_value) for r in client_reports.adjusted_p_values(tests, ["g"]).collect())
    assert [a for *_, a in got] == [None, pytest.approx(0.05), *[pytest.approx(0.05)] * 3, pytest.approx(0.9), 0.5]
