"""Derived columns of the marts, as native Spark ``Column`` expressions.

Each function maps input columns (names or Columns) to one expression, so it
runs inside whole-stage code generation wherever it is used.  ``as_of`` is a
``datetime`` (UTC wall clock); ``today`` is its date at midnight.  In every
label chain the first matching arm wins and NULL inputs fall to the last arm.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracksight.functions.time import as_of_literal, days_between, today_literal
from tracksight.settings import (
    DEFAULT_SETTINGS, RESOLVING_STATUSES, STATUS_CLASSES, TRANSITION_TYPES, WORK_STATUS, Settings,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _days_ago(as_of: _dt.datetime, days: int) -> Column:
    return F.timestamp_add("DAY", F.lit(-days), today_literal(as_of))


def days_to_resolution(created="created_date", resolved="resolution_date") -> Column:
    """Elapsed days from creation to resolution; NULL if unresolved. Not clamped."""
    return days_between(created, resolved)


def days_since_creation(created="created_date", updated="updated_date") -> Column:
    """Days from creation to the last update when that is later, else 0."""
    c, u = _col(created), _col(updated)
    return F.when(u > c, days_between(c, u)).otherwise(F.lit(0.0))


def days_overdue(as_of, due="due_date", resolved="resolution_date") -> Column:
    """Days past the due date of an open issue; NULL otherwise."""
    today = today_literal(as_of)
    d, r = _col(due), _col(resolved)
    return F.when(r.isNull() & (d < today), days_between(d, today))


def is_overdue(as_of, due="due_date", resolved="resolution_date") -> Column:
    """Resolved after the due date, or open past it.  Never NULL.

    A date-only due date is midnight, so resolving during the due day counts
    as overdue while still being open on that day does not.
    """
    today = today_literal(as_of)
    return F.coalesce(F.coalesce(_col(resolved), today) > _col(due), F.lit(False))


def is_completed(category="status_category", label: str = DEFAULT_SETTINGS.done_label) -> Column:
    return F.coalesce(_col(category) == F.lit(label), F.lit(False))


def is_recent(as_of, created="created_date", settings: Settings = DEFAULT_SETTINGS) -> Column:
    return F.coalesce(_col(created) >= _days_ago(as_of, settings.recent_days), F.lit(False))


def work_status(category="status_category") -> Column:
    c = _col(category)
    expr = None
    for value, label in WORK_STATUS:
        expr = (F.when(c == value, label) if expr is None else expr.when(c == value, label))
    return expr.otherwise("Other")


def age_bucket(as_of, created="created_date", settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Rolling age windows: This Week, This Month, Last 3 Months, Older."""
    c = _col(created)
    return (F.when(c >= _days_ago(as_of, settings.recent_days), "This Week")
            .when(c >= _days_ago(as_of, settings.month_days), "This Month")
            .when(c >= _days_ago(as_of, settings.quarter_days), "Last 3 Months")
            .otherwise("Older"))


def time_period(as_of, created="created_date", settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Calendar periods: Current Month, Last Month, then rolling Last 3 Months, Older."""
    c = _col(created)
    month = F.trunc(c.cast("date"), "month")
    this_month = F.trunc(today_literal(as_of).cast("date"), "month")
    return (F.when(month == this_month, "Current Month")
            .when(month == F.add_months(this_month, -1), "Last Month")
            .when(c >= _days_ago(as_of, settings.quarter_days), "Last 3 Months")
            .otherwise("Older"))


def completion_pct(done, total) -> Column:
    """done / total * 100, unrounded; 0 when total is 0."""
    return F.coalesce(F.try_divide(_col(done).cast("double"), _col(total).cast("double")) * 100.0,
                      F.lit(0.0))


def project_status(total="total_issues", completed="completed_issues") -> Column:
    """New, Completed (>= 90%), In Progress (>= 50%) or Active, on exact integers."""
    t, c = _col(total), _col(completed)
    return (F.when(t == 0, "New")
            .when(c * 10 >= t * 9, "Completed")
            .when(c * 2 >= t, "In Progress")
            .otherwise("Active"))


def activity_status(as_of, active="active", assigned="assigned_issues", reported="reported_issues",
                    last_activity="last_activity_date", settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Inactive / No Activity / Recent Activity / Active / Inactive.

    Only an explicit false flag is inactive; a NULL flag falls through.  A user
    who only reports issues has no assignee activity date and ends Inactive.
    """
    la = _col(last_activity)
    return (F.when(_col(active) == F.lit(False), "Inactive")
            .when((_col(assigned) == 0) & (_col(reported) == 0), "No Activity")
            .when(la >= _days_ago(as_of, settings.recent_days), "Recent Activity")
            .when(la >= _days_ago(as_of, settings.month_days), "Active")
            .otherwise("Inactive"))


def performance_category(assigned="assigned_issues", completed="completed_issues") -> Column:
    a, c = _col(assigned), _col(completed)
    return (F.when(a == 0, "No Issues")
            .when(c * 100 >= a * 80, "High Performer")
            .when(c * 100 >= a * 50, "Medium Performer")
            .otherwise("Needs Improvement"))


def _status_chain(value: Column, pick: int, default):
    expr = None
    for names, *labels in STATUS_CLASSES:
        arm = F.lit(labels[pick])
        cond = value.isin(*names)
        expr = F.when(cond, arm) if expr is None else expr.when(cond, arm)
    return expr.otherwise(F.lit(default))


def status_category(field="field", to_value="to_string") -> Column:
    """Class of the target status of a status change; NULL for other fields."""
    return F.when(_col(field) == "status", _status_chain(_col(to_value), 0, "Other"))


def status_order(field="field", to_value="to_string") -> Column:
    return F.when(_col(field) == "status", _status_chain(_col(to_value), 1, 0)).cast("int")


def workflow_stage(field="field", to_value="to_string") -> Column:
    """Workflow stage of a status change; `Other` otherwise.  Never NULL."""
    return F.when(_col(field) == "status", _status_chain(_col(to_value), 2, "Other")).otherwise("Other")


def transition_type(field="field") -> Column:
    f = _col(field)
    expr = None
    for name, label in TRANSITION_TYPES:
        expr = F.when(f == name, label) if expr is None else expr.when(f == name, label)
    return expr.otherwise("Other Change")


def transition_key(issue_row_id="issue_row_id", history_id="history_id", field="field") -> Column:
    """issue_row_id _ history_id _ field; a NULL part is empty, separators stay."""
    return F.concat(F.coalesce(_col(issue_row_id), F.lit("")), F.lit("_"),
                    F.coalesce(_col(history_id), F.lit("")), F.lit("_"),
                    F.coalesce(_col(field), F.lit("")))


def transition_days_to_resolution(field="field", to_value="to_string",
                                  created="issue_created_date",
                                  resolved="issue_resolution_date") -> Column:
    """Issue resolution time, filled only on status changes to a resolving status."""
    return F.when((_col(field) == "status") & _col(to_value).isin(*RESOLVING_STATUSES),
                  days_between(created, resolved))


def band(value, steps) -> Column:
    """Gauge band: ``steps = (first_band, ((bound, band), ...))`` ascending.

    A value equal to a bound belongs to the higher band.
    """
    first, bounds = steps
    v = _col(value)
    expr = None
    for bound, label in reversed(bounds):
        cond = v >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(first) if expr is not None else F.lit(first)


def audit_columns(as_of) -> dict[str, Column]:
    """Audit columns of the type-1 dimensions (rebuilt in full each run)."""
    ts = as_of_literal(as_of)
    return {
        "is_current": F.lit(True),
        "valid_from_dttm": ts,
        "valid_to_dttm": F.lit(None).cast("timestamp_ntz"),
        "updated_dttm": ts,
        "built_at": ts,
        "scd_type": F.lit("SCD_TYPE_1"),
    }
