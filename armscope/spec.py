"""Experiment definitions: bounds, load months and validity.

An experiment is an id, a range given as Unix-second bounds in UTC and an
optional list of add-on versions.  A day belongs to the range when its UTC
midnight lies inside the bounds, so the answer never depends on the host's
time zone.  The same rules exist twice: as a frozen dataclass for analysing
one experiment (its bounds become literals that Spark folds and pushes into
scans) and as DataFrame operators over a whole experiments table, so that many
experiments can be analysed in one plan without collecting anything.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five interaction types that become metrics, in report order.
EVENTS = ("CLICK", "BLOCK", "DELETE", "SEARCH", "BOOKMARK_ADD")
NAVIGATION_ONLY = "navigation_only"
# All six metrics in report order: the interaction types, then navigation-only.
METRICS = EVENTS + (NAVIGATION_ONLY,)
# The logger's missing-value sentinel.
MISSING = "n/a"
EXP_ARM = "exp"
CONTROL_ARM = "control"
DEFAULT_ALPHA = 0.05

SECONDS_PER_DAY = 86400
_EPOCH = dt.date(1970, 1, 1)

SPEC_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.StringType(), False),
        T.StructField("first_day", T.DateType(), False),
        T.StructField("last_day", T.DateType(), False),
        T.StructField("versions", T.ArrayType(T.StringType()), True),
    ]
)


class InvalidExperiment(ValueError):
    """Raised when an experiment definition cannot be analysed."""


def _first_day(start_ts: int) -> dt.date:
    # Earliest day whose UTC midnight is at or after start_ts (ceiling division).
    return _EPOCH + dt.timedelta(days=-(-start_ts // SECONDS_PER_DAY))


def _last_day(end_ts: int) -> dt.date:
    # Latest day whose UTC midnight is at or before end_ts (floor division).
    return _EPOCH + dt.timedelta(days=end_ts // SECONDS_PER_DAY)


def _month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def _next_month(day: dt.date) -> dt.date:
    return dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)


@dataclass(frozen=True)
class Experiment:
    """One experiment to analyse.

    ``versions=None`` means every add-on version; an empty list is rejected
    because it would silently select nothing.
    """

    experiment_id: str
    first_day: dt.date
    last_day: dt.date
    versions: tuple[str, ...] | None = None
    alpha: float = DEFAULT_ALPHA

    def __post_init__(self):
        if self.experiment_id is None or self.experiment_id in ("", MISSING):
            raise InvalidExperiment(f"unusable experiment id {self.experiment_id!r}")
        if self.versions is not None:
            if len(self.versions) == 0:
                raise InvalidExperiment("an empty version list selects nothing")
            object.__setattr__(self, "versions", tuple(dict.fromkeys(self.versions)))
        if not 0.0 < self.alpha < 1.0:
            raise InvalidExperiment(f"alpha must lie in (0, 1), got {self.alpha}")

    @classmethod
    def from_unix(cls, experiment_id, start_ts, end_ts, versions=None, alpha=DEFAULT_ALPHA):
        """Build from Unix-second bounds (UTC); start after end is an error."""
        if start_ts > end_ts:
            raise InvalidExperiment(f"{experiment_id}: start {start_ts} is after end {end_ts}")
        return cls(experiment_id, _first_day(int(start_ts)), _last_day(int(end_ts)),
                   None if versions is None else tuple(versions), alpha)

    @classmethod
    def from_table(cls, experiments: DataFrame, experiment_id: str, alpha=DEFAULT_ALPHA):
        """Look one experiment up in an experiments table (one tiny row)."""
        rows = (experiments.where(F.col("experiment_id") == experiment_id)
                .select("experiment_id", "start_ts", "end_ts", "versions").take(2))
        if len(rows) != 1:
            raise InvalidExperiment(f"{experiment_id!r} occurs {len(rows)} times in the experiments table")
        r = rows[0]
        return cls.from_unix(r.experiment_id, r.start_ts, r.end_ts, r.versions, alpha)

    @property
    def has_days(self) -> bool:
        return self.first_day <= self.last_day

    @property
    def day_count(self) -> int:
        return max(0, (self.last_day - self.first_day).days + 1)

    @property
    def load_months(self) -> list[dt.date]:
        """First days of the whole calendar months covering the range."""
        if not self.has_days:
            return []
        months, m = [], _month_start(self.first_day)
        while m <= self.last_day:
            months.append(m)
            m = _next_month(m)
        return months

    def to_specs(self, spark: SparkSession) -> DataFrame:
        """The experiment as a one-row specs DataFrame (see ``experiment_specs``)."""
        return spark.createDataFrame(
            [(self.experiment_id, self.first_day, self.last_day,
              None if self.versions is None else list(self.versions))], SPEC_SCHEMA)


@dataclass(frozen=True)
class ExperimentSet:
    """Several experiments analysed together in one plan.

    Built once from the (small) experiments table, so every operator gets the
    experiments' calendars as literal rows whose number is known without a
    Spark job: one row per experiment and counted day, which is what bounds
    the broadcast joins that assign rows to experiments.
    """

    experiments: tuple[Experiment, ...]

    @classmethod
    def from_specs(cls, specs: DataFrame) -> "ExperimentSet":
        """From a specs DataFrame (see :func:`experiment_specs`): one row per experiment."""
        rows = specs.select("experiment_id", "first_day", "last_day", "versions").collect()
        return cls(tuple(Experiment(r.experiment_id, r.first_day, r.last_day,
                                    None if r.versions is None else tuple(r.versions))
                         for r in sorted(rows, key=lambda r: r.experiment_id)))

    @classmethod
    def from_table(cls, experiments: DataFrame) -> "ExperimentSet":
        """Every valid experiment of an experiments table."""
        return cls.from_specs(experiment_specs(experiments))

    @property
    def with_days(self) -> tuple[Experiment, ...]:
        return tuple(e for e in self.experiments if e.has_days)

    @property
    def calendar_rows(self) -> int:
        return sum(e.day_count for e in self.experiments)

    def bounds(self) -> tuple[dt.date, dt.date] | None:
        """First and last counted day over all experiments, or None when none has a day."""
        live = self.with_days
        if not live:
            return None
        return min(e.first_day for e in live), max(e.last_day for e in live)

    def calendar(self, spark: SparkSession) -> DataFrame:
        """(experiment_id, versions, day): one row per experiment and counted day."""
        rows = [(e.experiment_id, None if e.versions is None else list(e.versions),
                 e.first_day + dt.timedelta(days=k)) for e in self.with_days for k in range(e.day_count)]
        return spark.createDataFrame(rows, "experiment_id string, versions array<string>, day date")

    def month_calendar(self, spark: SparkSession) -> DataFrame:
        """(experiment_id, month): the whole calendar months each experiment loads."""
        rows = [(e.experiment_id, m) for e in self.with_days for m in e.load_months]
        return spark.createDataFrame(rows, "experiment_id string, month date")

    def ids(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(e.experiment_id,) for e in self.experiments], "experiment_id string")

    def to_specs(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(e.experiment_id, e.first_day, e.last_day, None if e.versions is None else list(e.versions))
             for e in self.experiments], SPEC_SCHEMA)


# --- the same rules as DataFrame operators over an experiments table ---------

def _floor_days(ts: Column) -> Column:
    return ((ts - F.pmod(ts, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")


def first_day_col(start_ts: Column) -> Column:
    """Earliest day whose UTC midnight is at or after ``start_ts``."""
    ceil_days = _floor_days(start_ts) + F.when(F.pmod(start_ts, F.lit(SECONDS_PER_DAY)) != 0, 1).otherwise(0)
    return F.date_from_unix_date(ceil_days)


def last_day_col(end_ts: Column) -> Column:
    """Latest day whose UTC midnight is at or before ``end_ts``."""
    return F.date_from_unix_date(_floor_days(end_ts))


def experiment_date_bounds(experiments: DataFrame) -> DataFrame:
    """First and last counted day of every experiment; NULL days when start > end."""
    start, end = F.col("start_ts").cast("long"), F.col("end_ts").cast("long")
    ordered = start <= end
    return experiments.select(
        "experiment_id",
        F.when(ordered, first_day_col(start)).alias("first_day"),
        F.when(ordered, last_day_col(end)).alias("last_day"),
        ordered.alias("ordered"),
    )


def experiment_months(experiments: DataFrame) -> DataFrame:
    """One row per whole calendar month an experiment's analysis must load."""
    b = experiment_date_bounds(experiments).where(
        F.col("ordered") & (F.col("first_day") <= F.col("last_day")))
    return b.select(
        "experiment_id",
        F.explode(F.sequence(F.trunc("first_day", "MM"), F.trunc("last_day", "MM"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )


def validation_reason() -> Column:
    """The first failed check of an experiments row, or NULL when it can be analysed."""
    eid = F.col("experiment_id")
    return (F.when(F.col("start_ts") > F.col("end_ts"), F.lit("start_ts is after end_ts"))
            .when(F.col("versions").isNotNull() & (F.size("versions") == 0),
                  F.lit("versions is an empty list, which selects nothing"))
            .when(eid.isNull() | eid.isin("", MISSING), F.lit("experiment_id is not a usable id")))


def experiment_spec_validation(experiments: DataFrame) -> DataFrame:
    """Mark every experiment row valid or not, naming the first failed check."""
    reason = validation_reason()
    return experiments.select("experiment_id", reason.isNull().alias("valid"), reason.alias("reason"))


def experiment_specs(experiments: DataFrame) -> DataFrame:
    """Valid experiments as specs rows: id, first and last counted day, versions.

    Versions are de-duplicated; NULL keeps meaning "all versions".
    """
    start, end = F.col("start_ts").cast("long"), F.col("end_ts").cast("long")
    return experiments.where(validation_reason().isNull()).select(
        "experiment_id", first_day_col(start).alias("first_day"), last_day_col(end).alias("last_day"),
        F.array_distinct("versions").alias("versions"))


def validated_experiment(experiments: DataFrame, experiment_id: str, alpha=DEFAULT_ALPHA) -> Experiment:
    """Look an experiment up and refuse it when it fails validation (one scan of the small table)."""
    rows = (experiments.where(F.col("experiment_id") == experiment_id)
            .select("experiment_id", "start_ts", "end_ts", "versions", validation_reason().alias("reason"))
            .take(2))
    if len(rows) != 1:
        raise InvalidExperiment(f"{experiment_id!r} occurs {len(rows)} times in the experiments table")
    r = rows[0]
    if r.reason is not None:
        raise InvalidExperiment(f"{experiment_id}: {r.reason}")
    return Experiment.from_unix(r.experiment_id, r.start_ts, r.end_ts, r.versions, alpha)
