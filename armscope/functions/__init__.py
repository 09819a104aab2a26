"""Column expressions and scalar numerics shared by the operators."""

from armscope.functions.columns import (
    arm_for,
    folder_month,
    log_kind,
    measured_event,
    parsed_day,
    usable_session_id,
)

__all__ = ["arm_for", "folder_month", "log_kind", "measured_event", "parsed_day", "usable_session_id"]
