"""Comparing a control arm with an experiment arm, for any number of groups.

Each observation is one number (a daily rate) labelled with its arm.  One
grouped aggregation turns the observations of every group into per-arm
moments (count, mean, sample variance); every statistic is then column
arithmetic over those moments, so nothing is collected and groups never meet.
Only the two distribution tails (Welch p-value and power) need code Spark SQL
lacks; they run in scalar pandas UDFs over the one-row-per-group moments.

Undefined statistics are NULL: an arm with fewer than two observations leaves
the pooled deviation, effect size, t statistic, degrees of freedom, p-value
and power undefined, as do two constant arms; a zero control mean leaves only
the relative difference undefined.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from armscope.functions import distributions
from armscope.functions.distributions import days_for_power, t_quantile, t_test_power, t_two_sided_p
from armscope.spec import CONTROL_ARM, DEFAULT_ALPHA, EXP_ARM

# Executors need not have this package installed: the UDFs below and the
# distribution helpers they call are shipped to them by value, not by import.
cloudpickle.register_pickle_by_value(distributions)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOMENT_COLUMNS = ["control_n", "exp_n", "control_mean", "exp_mean", "control_var", "exp_var"]
STAT_COLUMNS = ["relative_difference", "pooled_sd", "effect_size", "t_statistic", "df", "p_value", "power"]


@pandas_udf(T.DoubleType())
def _welch_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(b) else t_two_sided_p(float(a), float(b))
                      for a, b in zip(t, df)], dtype="float64")


@pandas_udf(T.DoubleType())
def _t_quantile(p: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(b) else t_quantile(float(a), float(b)) for a, b in zip(p, df)], dtype="float64")


@pandas_udf(T.DoubleType())
def _power(d: pd.Series, n1: pd.Series, n2: pd.Series, alpha: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(e) else t_test_power(float(e), float(a), float(b), float(al))
                      for e, a, b, al in zip(d, n1, n2, alpha)], dtype="float64")


@pandas_udf(T.DoubleType())
def chi_square_tail(value: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return pd.Series([None if pd.isna(v) else math.erfc(math.sqrt(v / 2)) for v in value], dtype="float64")


@pandas_udf(T.LongType())
def _days_for_power(d: pd.Series, target: pd.Series, alpha: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(e) else days_for_power(float(e), float(t), float(a))
                      for e, t, a in zip(d, target, alpha)], dtype="Int64")


def sample_variance(value: Column, over=lambda c: c) -> Column:
    """Sample variance, exactly 0 for equal values; merged partial sums alone may leave a tiny remainder.

    ``over`` turns each aggregate into one over a window.
    """
    constant = (over(F.count(value)) >= 2) & (over(F.min(value)) == over(F.max(value)))
    return F.when(constant, F.lit(0.0)).otherwise(over(F.var_samp(value)))


def summarize(observations: DataFrame, by, value: str = "ratio") -> DataFrame:
    """Count, mean, sample deviation (NULL below two), min and max of ``value`` per group."""
    v = F.col(value)
    return observations.where(v.isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.sqrt(sample_variance(v))).alias("sd"),
        F.min(v).alias("min"), F.max(v).alias("max"))


def arm_moments(observations: DataFrame, by, arm: str = "arm", value: str = "ratio") -> DataFrame:
    """Per group: observation count, mean and sample variance of each arm.

    Rows whose arm is neither 'control' nor 'exp' exactly, or whose value is
    NULL, are not observations.  Counts are 0 and means NULL for an empty arm.
    """
    a, v = F.col(arm), F.col(value)
    obs = observations.where(a.isin(CONTROL_ARM, EXP_ARM) & v.isNotNull())

    def of(label):
        return F.when(a == label, v)

    return obs.groupBy(*by).agg(
        F.count(of(CONTROL_ARM)).alias("control_n"), F.count(of(EXP_ARM)).alias("exp_n"),
        F.avg(of(CONTROL_ARM)).alias("control_mean"), F.avg(of(EXP_ARM)).alias("exp_mean"),
        sample_variance(of(CONTROL_ARM)).alias("control_var"), sample_variance(of(EXP_ARM)).alias("exp_var"))


def statistics_from_moments(moments: DataFrame, alpha: float | Column = DEFAULT_ALPHA) -> DataFrame:
    """Add relative difference, pooled deviation, effect size, Welch test and power to arm moments."""
    nc, ne = F.col("control_n"), F.col("exp_n")
    mc, me = F.col("control_mean"), F.col("exp_mean")
    vc, ve = F.col("control_var"), F.col("exp_var")
    both_two = (nc >= 2) & (ne >= 2)
    not_constant = (vc + ve) > 0
    alpha_col = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    pooled = F.when(both_two, F.sqrt(((nc - 1) * vc + (ne - 1) * ve) / (nc + ne - 2)))
    a, b = vc / nc, ve / ne
    return (moments
            .withColumn("relative_difference",
                        F.when((nc > 0) & (ne > 0) & (mc != 0), F.abs(mc - me) / mc))
            .withColumn("pooled_sd", pooled)
            .withColumn("effect_size",
                        F.when(both_two & (F.col("pooled_sd") > 0), F.abs(mc - me) / F.col("pooled_sd")))
            .withColumn("t_statistic", F.when(both_two & not_constant, (mc - me) / F.sqrt(a + b)))
            .withColumn("df", F.when(both_two & not_constant,
                                     F.pow(a + b, 2) / (F.pow(a, 2) / (nc - 1) + F.pow(b, 2) / (ne - 1))))
            .withColumn("p_value", _welch_p("t_statistic", "df"))
            .withColumn("power", _power("effect_size", nc.cast("double"), ne.cast("double"), alpha_col)))


def with_welch_interval(estimates: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Add low, high and p_value to estimated differences of two arms.

    ``estimates`` has ``difference``, ``control_n`` and ``exp_n``, and the
    squared standard errors of the arms' own estimates, ``control_error`` and
    ``exp_error``.  All three are NULL where an arm has fewer than two
    observations or an error is NULL, or where both errors are 0.
    """
    a, b = F.col("control_error"), F.col("exp_error")
    known = (F.col("control_n") >= 2) & (F.col("exp_n") >= 2) & (a + b > 0)
    df = F.pow(a + b, 2) / (F.pow(a, 2) / (F.col("control_n") - 1) + F.pow(b, 2) / (F.col("exp_n") - 1))
    out = estimates.withColumn("_s", F.when(known, F.sqrt(a + b))).withColumn("_df", F.when(known, df))
    reach = F.col("_s") * _t_quantile(F.lit((1 + confidence) / 2), F.col("_df"))
    return (out.withColumn("p_value", _welch_p(F.col("difference") / F.col("_s"), F.col("_df")))
            .withColumn("_reach", reach)
            .withColumn("low", F.col("difference") - F.col("_reach")).withColumn("high", F.col("difference") + F.col("_reach"))
            .drop("_s", "_df", "_reach"))


def compare_arms(observations: DataFrame, by, arm: str = "arm", value: str = "ratio",
                 alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """All arm-comparison statistics, one row per group with at least one observation."""
    m = statistics_from_moments(arm_moments(observations, by, arm, value), alpha)
    return m.select(*by, "control_n", "exp_n", "control_mean", "exp_mean", *STAT_COLUMNS)


def required_days_for_power(comparison: DataFrame, by, target: float = 0.8,
                            alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Days per arm needed to reach ``target`` power at each group's observed effect size (> 0)."""
    return (comparison.where(F.col("effect_size") > 0)
            .select(*by, "effect_size",
                    _days_for_power("effect_size", F.lit(float(target)), F.lit(float(alpha))).alias("days_per_arm")))
