"""Checks of the inputs before reading any rate.

They count what the analysis would silently skip: unusable ids and dates,
repeated rows, session ids spread over several rows, interactions without a
session, rate observations that cannot enter a comparison, and how many
sessions each experiment enrolled.  Repeated-row counts group on a digest of
every column (NULLs equal), so an exact copy is found without a self-join and
without shuffling whole rows, and every count is a map-side-combined aggregate
that a hot key cannot overload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.functions.columns import parsed_day
from armscope.operators.cohort import Cohort, as_cohort, eligible_interactions, eligible_sessions
from armscope.spec import CONTROL_ARM, EXP_ARM, MISSING, Experiment


def repeated_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per distinct full row: the columns ``keep`` and ``copies``, how often the row occurs.

    Rows are told apart by a 256-bit digest, in which each value stands with its length and NULL as a dash.
    """
    values = [F.col(f"`{c}`").cast("string") for c in df.columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return (df.groupBy(F.unhex(F.sha2(F.concat(*parts), 256)).alias("_row"), *keep)
            .agg(F.count(F.lit(1)).alias("copies")).drop("_row"))


def input_validation_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, NULL / sentinel / empty session ids, unusable dates and repeated rows."""
    out = None
    for name, df in tables.items():
        sid, day = F.col("session_id"), parsed_day()
        g = repeated_rows(df, ["session_id", "date"]).agg(
            F.sum("copies").alias("rows"),
            F.sum(F.when(sid.isNull(), F.col("copies")).otherwise(0)).alias("null_session"),
            F.sum(F.when(sid == MISSING, F.col("copies")).otherwise(0)).alias("sentinel_session"),
            F.sum(F.when(sid == "", F.col("copies")).otherwise(0)).alias("empty_session"),
            F.sum(F.when(day.isNull(), F.col("copies")).otherwise(0)).alias("bad_date"),
            F.sum(F.col("copies") - 1).alias("repeated"))
        g = g.select(F.lit(name).alias("table_name"),
                     *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                       for c in ["rows", "null_session", "sentinel_session", "empty_session", "bad_date", "repeated"]])
        out = g if out is None else out.unionByName(g)
    return out


def duplicate_session_rows(sessions: DataFrame) -> DataFrame:
    """Usable session ids with more than one row: rows, distinct date texts, exact-copy rows."""
    usable = sessions.where(F.col("session_id").isNotNull() & (F.col("session_id") != MISSING))
    per_row = repeated_rows(usable, ["session_id", "date"])
    return (per_row.groupBy("session_id")
            .agg(F.sum("copies").alias("rows"), F.count_distinct("date").alias("days"),
                 F.sum(F.col("copies") - 1).alias("identical_rows"))
            .where(F.col("rows") > 1)
            .select("session_id", F.col("rows").cast("long"), F.col("days").cast("long"),
                    F.col("identical_rows").cast("long")))


def orphan_interaction_sessions(sessions: DataFrame, interactions: DataFrame, cohort: Cohort) -> DataFrame:
    """Per experiment, arm and day: distinct ids with eligible interactions but no eligible session row."""
    key = ["experiment_id", "arm", "day", "session_id"]
    s = eligible_sessions(sessions, cohort).select(*key).distinct()
    i = eligible_interactions(interactions, cohort).select(*key).distinct()
    return (i.join(s, key, "left_anti").groupBy("experiment_id", "arm", "day")
            .agg(F.count(F.lit(1)).alias("orphans")))


def experiment_traffic_summary(sessions: DataFrame, specs: Cohort) -> DataFrame:
    """Distinct session ids per experiment and arm over the whole range; both arms, 0 when empty."""
    specs = as_cohort(specs)
    counts = (eligible_sessions(sessions, specs).groupBy("experiment_id", "arm")
              .agg(F.count_distinct("session_id").alias("sessions")))
    grid = _ids(sessions.sparkSession, specs).select("experiment_id", F.explode(F.array(F.lit(EXP_ARM), F.lit(CONTROL_ARM))).alias("arm"))
    return (grid.join(counts, ["experiment_id", "arm"], "left")
            .select("experiment_id", "arm", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions")))


def _ids(spark, cohort) -> DataFrame:
    if isinstance(cohort, Experiment):
        return spark.createDataFrame([(cohort.experiment_id,)], "experiment_id string")
    return cohort.ids(spark)


def observation_filter(rates: DataFrame) -> tuple:
    """The predicate that makes a rate row an observation: an exact arm label and a ratio."""
    return F.col("arm").isin(CONTROL_ARM, EXP_ARM) & F.col("ratio").isNotNull()


def rate_observation_quarantine(rates: DataFrame) -> DataFrame:
    """Rate rows that cannot enter a comparison: arm not exactly 'control'/'exp', or NULL ratio."""
    ok = observation_filter(rates)
    return rates.where(~F.coalesce(ok, F.lit(False)))
