"""Column expressions over raw telemetry text.

Every input column is text exactly as logged.  These expressions decide what
counts as a usable value without trimming or case folding, and they are all
built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from armscope.spec import CONTROL_ARM, EVENTS, EXP_ARM, MISSING

# Exactly ten characters yyyy-MM-dd; \z (not $) so a trailing newline never passes.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FOLDER = r"^(?:.*/)?(session_stats|interaction_events)/([0-9]{4})/([0-9]{2})/[0-9]{2}/[^/]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_day(c="date") -> Column:
    """The day named by text that is exactly ``yyyy-MM-dd`` and a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def usable_session_id(c="session_id") -> Column:
    """True when the id is neither NULL nor the missing-value sentinel ('' is a usable id)."""
    c = _col(c)
    return c.isNotNull() & (c != MISSING)


def arm_for(experiment_id: Column | str, row_experiment="experiment_id") -> Column:
    """'exp' when the row names the experiment exactly, 'control' when it names none, else NULL."""
    row = _col(row_experiment)
    target = F.lit(experiment_id) if isinstance(experiment_id, str) else experiment_id
    return (F.when(row == target, F.lit(EXP_ARM))
            .when(row.isNull() | (row == MISSING), F.lit(CONTROL_ARM)))


def measured_event(c="event", events=EVENTS) -> Column:
    """True when the interaction type is one of the measured ones, case-sensitively."""
    return _col(c).isin(list(events))


def log_kind(path="path") -> Column:
    """'sessions' or 'interactions' from a log file path ``.../<kind>/yyyy/MM/dd/<file>``, else NULL."""
    k = F.regexp_extract(_col(path), _FOLDER, 1)
    return F.when(k == "session_stats", F.lit("sessions")).when(k == "interaction_events", F.lit("interactions"))


def folder_month(path="path") -> Column:
    """First day of the ``yyyy/MM`` folder a log file is filed under, else NULL."""
    p = _col(path)
    y = F.regexp_extract(p, _FOLDER, 2)
    m = F.regexp_extract(p, _FOLDER, 3)
    return F.when(y != "", F.try_to_date(F.concat_ws("-", y, m, F.lit("01")), "yyyy-MM-dd"))
