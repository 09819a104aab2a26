"""What each client did in an experiment, for analyses that take the client as the independent unit.

A client belongs to the arm that its eligible session rows are in.  Clients
found in both arms of an experiment belong to neither, and the missing-value
sentinel, the hottest client id, is no client; its rows go before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.spec import CONTROL_ARM, EXP_ARM, METRICS, MISSING, NAVIGATION_ONLY

ARM_KEY = ["experiment_id", "client_id", "arm"]


def known_client() -> Column:
    """True for rows that name a client."""
    return F.col("client_id").isNotNull() & (F.col("client_id") != MISSING)


def client_arms(eligible_sessions: DataFrame) -> DataFrame:
    """experiment_id, client_id, arm and start_day of every client; arm is NULL for clients found in both arms.

    start_day is the earliest day of the client's eligible session rows, which
    must keep client_id.
    """
    return (eligible_sessions.where(known_client()).groupBy("experiment_id", "client_id")
            .agg(F.min("arm").alias("_first"), F.max("arm").alias("_last"), F.min("day").alias("start_day"))
            .select("experiment_id", "client_id", F.when(F.col("_first") == F.col("_last"), F.col("_first")).alias("arm"),
                    "start_day"))


def navigation_only_rows(eligible_sessions: DataFrame, loaded_counts: DataFrame, keep) -> DataFrame:
    """The session rows that navigation-only counts, with the columns ``keep``.

    A session counts on a day when exactly one of its rows then ended by
    navigating away and at most one loaded interaction shares its id.
    """
    rows = (eligible_sessions.where(F.col("unload_reason") == "navigation")
            .groupBy("experiment_id", "arm", "day", "session_id")
            .agg(F.count(F.lit(1)).alias("_rows"), F.max(F.struct(*keep)).alias("_row")).where(F.col("_rows") == 1))
    return (rows.join(loaded_counts, ["experiment_id", "session_id"], "left")
            .where(F.coalesce("interaction_rows", F.lit(0)) <= 1)
            .select("experiment_id", "arm", "day", "session_id", "_row.*"))


def client_sessions(eligible_sessions: DataFrame, eligible_interactions: DataFrame, navigation_only: DataFrame | None,
                    by: dict[str, Column] | None = None, keep=()) -> DataFrame:
    """Distinct sessions per experiment, arm and client: in all (``sessions``) and one column for each metric.

    ``by`` splits the counts by further columns, made from the columns ``keep``
    of each row of all three inputs.  A client with interactions but no session
    row there has 0 sessions.  Without ``navigation_only`` rows that metric is 0
    throughout.

    Rows are shuffled once, by ARM_KEY, before ``by`` may multiply them; the
    result is still dealt out that way, so joins on ARM_KEY don't move it again.
    """
    by = by or {}
    flags = {m: 1 << i for i, m in enumerate(("sessions", *METRICS))}
    of_event = F.coalesce(*[F.when(F.col("event") == m, F.lit(flag)) for m, flag in flags.items()], F.lit(0))
    what = [(eligible_sessions, F.lit(flags["sessions"])), (eligible_interactions, of_event)]
    if navigation_only is not None:
        what.append((navigation_only, F.lit(flags[NAVIGATION_ONLY])))
    rows = None
    for df, had in what:
        part = df.where(known_client()).select(*ARM_KEY, *keep, "session_id", had.alias("_had"))
        rows = part if rows is None else rows.unionByName(part)
    had = F.bit_or("_had").alias("_had")
    each = rows.repartition(*ARM_KEY).groupBy(*ARM_KEY, *keep, "session_id").agg(had)
    if by:
        each = (each.select(*ARM_KEY, *[c.alias(n) for n, c in by.items()], "session_id", "_had")
                .groupBy(*ARM_KEY, *by, "session_id").agg(had))
    return each.groupBy(*ARM_KEY, *by).agg(
        *[F.count(F.when(F.col("_had").bitwiseAND(F.lit(flag)) > 0, F.lit(1))).alias(m) for m, flag in flags.items()])


def rate_estimates(counts: DataFrame, by) -> DataFrame:
    """Each arm's sessions with a metric per session, with errors that allow for sessions of one client being alike.

    ``counts`` comes from :func:`client_sessions`.  Columns: ``by``, metric, and
    for both arms the number of clients (``_n``), the rate in percent (``_rate``)
    and its squared standard error (``_error``, NULL for fewer than two clients
    or where all clients have the same share); ``difference`` of the rates.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x")) for m in METRICS]))
    rows = counts.where(F.col("sessions") > 0).select(*by, "arm", F.col("sessions").cast("double").alias("n"),
                                                      pairs.alias("_m")).select(*by, "arm", "n", "_m.*")
    n, x = F.col("n"), F.col("x")
    sums = {"n": n, "x": x, "xx": x * x, "xn": x * n, "nn": n * n}
    aggregates = []
    for arm in (CONTROL_ARM, EXP_ARM):
        here = F.col("arm") == arm
        aggregates += [F.count(F.when(here, n)).alias(f"{arm}_n"), F.min(F.when(here, x / n)).alias(f"_{arm}_least"),
                       F.max(F.when(here, x / n)).alias(f"_{arm}_most"),
                       *[F.sum(F.when(here, c)).alias(f"_{arm}_{name}") for name, c in sums.items()]]
    out = rows.groupBy(*by, "metric").agg(*aggregates)
    for arm in (CONTROL_ARM, EXP_ARM):
        k, (sn, sx, sxx, sxn, snn) = F.col(f"{arm}_n"), [F.col(f"_{arm}_{name}") for name in sums]
        r = sx / sn
        spread = F.greatest(sxx - 2 * r * sxn + r * r * snn, F.lit(0.0))
        varied = (k >= 2) & (F.col(f"_{arm}_least") < F.col(f"_{arm}_most"))
        out = (out.withColumn(f"{arm}_rate", 100 * r)
               .withColumn(f"{arm}_error", F.when(varied, 10_000 * k / (k - 1) * spread / (sn * sn))))
    return out.select(*by, "metric", *[f"{arm}_{c}" for arm in (CONTROL_ARM, EXP_ARM) for c in ("n", "rate", "error")],
                      (F.col("exp_rate") - F.col("control_rate")).alias("difference"))
