"""Labels, vocabularies and thresholds shared by the marts and reports.

The values below are part of the data contract of the marts: dashboards and
downstream users match on these exact strings, so they are kept together in
one frozen dataclass instead of being scattered through the code.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Default evaluation instant (UTC) for every as_of-dependent computation: the
# start of the day after the last landed run window.  All jobs take an explicit
# as_of so that results never depend on the wall clock.
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)

# Status vocabulary of the transition fact: target status name -> category,
# order and workflow stage.  Matching is exact and case-sensitive.
STATUS_CLASSES = (
    # (status names, status_category, status_order, workflow_stage)
    (("To Do", "Open", "Backlog"), "Backlog", 1, "Backlog"),
    (("In Progress", "In Development", "Active"), "In Progress", 2, "Development"),
    (("Review", "In Review", "Testing", "Code Review"), "Review", 3, "Review"),
    (("Done", "Closed", "Resolved", "Completed"), "Done", 4, "Completed"),
)

# Status changes to these values fill days_to_resolution on a transition
# ("Completed" is deliberately not one of them).
RESOLVING_STATUSES = ("Done", "Closed", "Resolved")

# The four changelog fields the transition fact tracks, and their labels.
TRACKED_FIELDS = ("status", "assignee", "priority", "issuetype")
TRANSITION_TYPES = (
    ("status", "Status Change"),
    ("assignee", "Assignment Change"),
    ("priority", "Priority Change"),
    ("issuetype", "Type Change"),
)

# Issue status category -> work status label of the issue fact.
WORK_STATUS = (("To Do", "Backlog"), ("In Progress", "In Progress"), ("Done", "Completed"))


@dataclass(frozen=True)
class Settings:
    """Tunable labels and thresholds.

    ``project_done_labels`` is what the project dimension counts as completed
    (the Portuguese category, as the project dimension has always done); the
    user and issue marts use ``done_label``.
    """

    done_label: str = "Done"
    project_done_labels: tuple[str, ...] = ("Itens concluídos",)
    open_excluded_labels: tuple[str, ...] = ("Done", "Itens concluídos")
    bug_type: str = "Bug"
    high_priorities: tuple[str, ...] = ("High", "Highest")
    recent_days: int = 7
    month_days: int = 30
    quarter_days: int = 90
    freshness_max_hours: float = 24.0
    trend_months: int = 6
    top_k: int = 10
    sample_rows: int = 50
    # Gauge thresholds: (lower bound, band) in ascending order; the first band
    # applies below the first bound.
    resolution_bands: tuple = ("green", ((5.0, "yellow"), (10.0, "orange"), (15.0, "red")))
    completion_bands: tuple = ("red", ((30.0, "orange"), (50.0, "yellow"), (80.0, "green")))
    tracked_fields: tuple[str, ...] = field(default=TRACKED_FIELDS)


DEFAULT_SETTINGS = Settings()
