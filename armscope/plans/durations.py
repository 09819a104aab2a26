"""Typical and extreme session durations from daily summaries that can be merged.

Each experiment, arm and day gets a quantile sketch.  Sketches merge without
loss of accuracy, so any span of days is summed up from the saved summaries,
without reading sessions again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.operators.cohort import Cohort, eligible_sessions

#: Size of a sketch.  Ranks are then off by about 0.002 of the count at most, merged or not.
SKETCH_SIZE = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def whole_number(text: Column | str) -> Column:
    """The number that 1 to 15 digits name, NULL for any other text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"^[0-9]{1,15}\z"), text.try_cast("long"))


def daily_summaries(sessions: DataFrame, cohort: Cohort, value: str = "session_duration") -> DataFrame:
    """experiment_id, arm, day, sessions and a sketch of their values.

    A session counts once a day, with its highest number; sessions without a
    number are left out.
    """
    rows = eligible_sessions(sessions, cohort, [value]).withColumn("_value", whole_number(value))
    key = ["experiment_id", "arm", "day"]
    highest = rows.where(F.col("_value").isNotNull()).groupBy(*key, "session_id").agg(F.max("_value").alias("_value"))
    return highest.groupBy(*key).agg(F.count(F.lit(1)).alias("sessions"),
                                     F.kll_sketch_agg_bigint("_value", SKETCH_SIZE).alias("summary"))


def duration_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles per experiment, arm and day, and for all days of each together (day NULL), from the summaries alone."""
    whole = summaries.groupBy("experiment_id", "arm").agg(
        F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("summary", SKETCH_SIZE).alias("summary"))
    rows = summaries.unionByName(whole.withColumn("day", F.lit(None).cast("date")))
    return rows.select("experiment_id", "arm", "day", "sessions", *[
        F.kll_sketch_get_quantile_bigint("summary", F.lit(q)).cast("double").alias(name) for name, q in QUANTILES.items()])
