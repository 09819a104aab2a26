"""Arm comparison statistics against published values and independent computations."""

import math
import random

import pytest
from armscope.operators import stats

KEY = ["g"]


def _obs(spark, groups):
    rows = [(g, arm, float(v)) for g, arms in groups.items() for arm, vals in arms.items() for v in vals]
    return spark.createDataFrame(rows, "g string, arm string, ratio double")


def _compare(spark, groups):
    return {r.g: r for r in stats.compare_arms(_obs(spark, groups), KEY).collect()}


def test_effect_size_check_value(spark):
    r = _compare(spark, {"a": {"control": [10, 12, 11, 13, 9], "exp": [14, 15, 13, 17, 16]}})["a"]
    assert r.effect_size == pytest.approx(2.529822, abs=1e-6)


def test_welch_check_value_and_sign(spark):
    groups = {"a": {"control": [20, 22, 19, 24, 25, 21], "exp": [18, 30, 27, 35]},
              "b": {"exp": [20, 22, 19, 24, 25, 21], "control": [18, 30, 27, 35]}}
    out = _compare(spark, groups)
    a, b = out["a"], out["b"]
    assert a.t_statistic == pytest.approx(-1.534086, abs=1e-6)
    assert a.df == pytest.approx(3.425564, abs=1e-6)
    assert a.p_value == pytest.approx(0.211387, abs=1e-6)
    # Swapping arms negates t only.
    assert b.t_statistic == pytest.approx(-a.t_statistic)
    assert (b.df, b.p_value, b.effect_size, b.power) == pytest.approx((a.df, a.p_value, a.effect_size, a.power))


def test_degenerate_groups_keep_their_row_with_nulls(spark):
    out = _compare(spark, {
        "one_day": {"control": [5], "exp": [6, 7]},
        "empty_arm": {"control": [5, 6]},
        "constant": {"control": [3, 3], "exp": [3, 3]},
        "zero_control": {"control": [0, 0], "exp": [1, 2]},
    })
    one = out["one_day"]
    assert one.pooled_sd is None and one.effect_size is None and one.p_value is None and one.power is None
    assert one.relative_difference == pytest.approx(abs(5 - 6.5) / 5)
    empty = out["empty_arm"]
    assert (empty.exp_n, empty.exp_mean, empty.relative_difference) == (0, None, None)
    const = out["constant"]
    assert const.pooled_sd == 0 and const.effect_size is None and const.t_statistic is None
    zero = out["zero_control"]
    assert zero.relative_difference is None and zero.effect_size is not None


def test_summary_uses_sample_deviation(spark):
    df = _obs(spark, {"a": {"control": [1, 2, 3, 4]}})
    r = stats.summarize(df, ["g", "arm"]).first()
    assert (r.n, r.mean, r.min, r.max) == (4, 2.5, 1.0, 4.0)
    assert r.sd == pytest.approx(math.sqrt(5 / 3))


def test_constant_arms_spread_over_partitions_have_no_effect(spark):
    rows = [(g, arm, 0.1 * g + shift) for g in range(60) for arm, shift in (("control", 0.3), ("exp", 0.7))
            for _ in range(9)]
    obs = spark.createDataFrame(rows, "g int, arm string, ratio double").repartition(7)
    for r in stats.compare_arms(obs, KEY).collect():
        assert r.pooled_sd == 0 and (r.effect_size, r.t_statistic, r.df, r.p_value, r.power) == (None,) * 5
