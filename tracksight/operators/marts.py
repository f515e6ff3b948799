"""The five marts: two type-1 dimensions and three facts.

Each mart is a function of staging relations and ``as_of``; none reads
another mart, so they can be built in any order or concurrently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksight.functions import columns as C
from tracksight.functions.time import as_of_literal
from tracksight.operators import enrich, rollups
from tracksight.operators.staging import current_issues, issue_columns
from tracksight.settings import DEFAULT_SETTINGS, Settings

DIM_PROJECTS_COLUMNS = [
    "project_key", "project_id", "project_name", "project_lead_id", "project_lead_name", "description",
    "project_type_key", "api_issue_count", "total_issues", "completed_issues", "completion_percentage",
    "first_issue_date", "last_issue_update", "project_status_category", "project_lead",
    "lead_display_name", "lead_email", "is_current", "valid_from_dttm", "valid_to_dttm",
    "updated_dttm", "built_at", "scd_type",
]


def dim_projects(projects: DataFrame, issues: DataFrame, users: DataFrame, as_of,
                 done_labels=None) -> DataFrame:
    """One row per current project, empty ones included: counts, completion, status, lead."""
    roll = rollups.project_rollup(issues, done_labels).withColumnRenamed("project_id", "_pid")
    base = projects.join(roll, projects["project_id"] == roll["_pid"], "left").drop("_pid")
    base = enrich.project_leads(base, users)
    out = base.withColumns({
        "total_issues": F.coalesce("total_issues", F.lit(0)).cast("bigint"),
        "completed_issues": F.coalesce("completed_issues", F.lit(0)).cast("bigint"),
        "last_issue_update": F.coalesce("last_issue_update", "last_issue_update_time"),
        "project_lead": F.col("project_lead_name"),
    }).withColumns({
        "completion_percentage": C.completion_pct("completed_issues", "total_issues"),
        "project_status_category": C.project_status(),
        **C.audit_columns(as_of),
    })
    return out.select(*DIM_PROJECTS_COLUMNS)


DIM_USERS_COLUMNS = [
    "user_key", "user_id", "account_id", "display_name", "email_address", "active", "time_zone",
    "assigned_issues", "reported_issues", "completed_issues", "completion_rate", "first_assignment_date",
    "last_activity_date", "first_reported_date", "last_reported_date", "projects_count", "activity_status",
    "is_current", "valid_from_dttm", "valid_to_dttm", "updated_dttm", "built_at", "scd_type",
]


def dim_users(users: DataFrame, issues: DataFrame, as_of, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per current user: assignee and reporter activity, completion, activity status."""
    a = rollups.assignee_rollup(issues, settings)
    r = rollups.reporter_rollup(issues)
    out = (users
           .join(a, users["account_id"] == a["assignee_id"], "left")
           .join(r, users["account_id"] == r["reporter_id"], "left"))
    out = out.withColumns({
        "user_key": F.col("account_id"),
        "user_id": F.col("account_id"),
        "assigned_issues": F.coalesce("assigned_issues", F.lit(0)).cast("bigint"),
        "completed_issues": F.coalesce("completed_issues", F.lit(0)).cast("bigint"),
        "projects_count": F.coalesce("projects_count", F.lit(0)).cast("bigint"),
        "reported_issues": F.coalesce("reported_issues", F.lit(0)).cast("bigint"),
    }).withColumns({
        "completion_rate": C.completion_pct("completed_issues", "assigned_issues"),
        "activity_status": C.activity_status(as_of, settings=settings),
        **C.audit_columns(as_of),
    })
    return out.select(*DIM_USERS_COLUMNS)


def history_counts(current: DataFrame, prefix: str = "changelog.histories") -> DataFrame:
    """Change counts of each current issue computed on its own row.

    Distinct history ids overall, and of histories with an item on field
    ``status`` / ``assignee``; 0 when the issue has no history.  No join and
    no shuffle: the history travels with the issue.
    """
    hs = F.col(prefix)

    def distinct_ids(arr):
        return F.coalesce(F.size(F.array_compact(F.array_distinct(F.transform(arr, lambda h: h["id"])))),
                          F.lit(0)).cast("bigint")

    def touching(field):
        return F.filter(hs, lambda h: F.exists(h["items"], lambda i: i["field"] == field))

    return current.withColumns({
        "change_count": distinct_ids(hs),
        "status_change_count": distinct_ids(touching("status")),
        "assignee_change_count": distinct_ids(touching("assignee")),
    })


CHANGE_COUNTS = ["change_count", "status_change_count", "assignee_change_count"]


def issues_with_change_counts_nested(raw: DataFrame) -> DataFrame:
    """stg_issues columns plus change counts, from landed (nested) issues."""
    return issue_columns(history_counts(current_issues(raw)), keep=CHANGE_COUNTS)


def issues_with_change_counts(issues: DataFrame, counts: DataFrame) -> DataFrame:
    """stg_issues plus change counts from an ``issue_change_counts`` table (left join)."""
    c = counts.select(F.col("issue_row_id").alias("_cid"), *CHANGE_COUNTS)
    return issues.join(c, issues["issue_id"] == c["_cid"], "left").drop("_cid")


FCT_ISSUES_COLUMNS = [
    "issue_key", "issue_id", "issue_type", "status", "priority", "project_id", "assignee_id", "reporter_id",
    "summary", "status_category", "resolution", "assignee_name", "reporter_name", "project_name",
    "created_date", "updated_date", "resolution_date", "due_date", "days_to_resolution",
    "days_since_creation", "days_overdue", "is_overdue", "is_completed", "is_recent", "change_count",
    "status_change_count", "assignee_change_count", "work_status", "age_bucket", "snapshot_dttm",
    "snapshot_date", "fact_type",
]


def fct_issues_details(issues: DataFrame, users: DataFrame, projects: DataFrame, as_of,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per current issue: names, durations, flags, change counts, buckets.

    ``issues`` is stg_issues with the change-count columns attached (see
    ``issues_with_change_counts*``); missing counts become 0.
    """
    out = enrich.issue_names(issues, users, projects)
    out = enrich.with_durations(out, as_of)
    out = enrich.with_classes(out, as_of, settings)
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in CHANGE_COUNTS})
    out = out.withColumns({
        "snapshot_dttm": as_of_literal(as_of),
        "snapshot_date": as_of_literal(as_of).cast("date"),
        "fact_type": F.lit("CUMULATIVE_SNAPSHOT"),
    })
    return out.select(*FCT_ISSUES_COLUMNS)


FCT_TRANSITIONS_COLUMNS = [
    "transition_key", "history_id", "issue_row_id", "issue_key", "issue_id", "project_id", "assignee_id",
    "reporter_id", "transition_field", "from_value", "to_value", "transition_date", "transition_author_id",
    "issue_type", "priority", "issue_created_date", "issue_resolution_date", "status_category",
    "status_order", "previous_change_date", "days_since_creation", "days_to_resolution",
    "time_in_previous_status", "transition_type", "workflow_stage", "built_at", "fact_type",
]


def fct_transitions(changes: DataFrame, as_of) -> DataFrame:
    """One row per tracked change with issue context, class, stage and previous-state timing.

    ``changes`` is the output of ``changes_with_issue`` (or its nested form),
    including ``item_pos``, the item's position within its history.
    """
    out = enrich.transition_classes(enrich.time_in_previous_state(changes))
    out = out.withColumns({
        "transition_field": F.col("field"),
        "from_value": F.col("from_string"),
        "to_value": F.col("to_string"),
        "transition_date": F.col("change_date"),
        "transition_author_id": F.col("author_id"),
        "built_at": as_of_literal(as_of),
        "fact_type": F.lit("TRANSACTION_FACT"),
    })
    return out.select(*FCT_TRANSITIONS_COLUMNS)


FCT_USER_PERFORMANCE_COLUMNS = [
    "user_id", "user_name", "user_email", "is_active", "project_id", "project_key", "project_name",
    "status_category", "time_period", "assigned_issues", "completed_issues", "overdue_issues", "bug_count",
    "high_priority_issues", "earliest_issue_date", "latest_update_date", "avg_days_to_resolution",
    "min_days_to_resolution", "max_days_to_resolution", "completion_rate", "on_time_delivery_rate",
    "reported_issues", "resolved_reported_issues", "activity_fields_changed", "status_changes",
    "performance_category", "report_generated_at", "report_date",
]


def fct_user_performance(issues: DataFrame, changelog: DataFrame, users: DataFrame, as_of,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per assignee x project (id, key, name) x status category x time period.

    Equal to grouping every assigned issue paired with each changelog row of
    its assignee, but computed without that many-to-many join: per-user
    activity and reporter totals are aggregated first and attached by user id
    (they repeat on every row of a user and must not be summed).
    """
    groups = rollups.workload_summary(issues, as_of, settings)
    out = enrich.user_context(groups, users, rollups.reporter_outcomes(issues, settings),
                              rollups.author_activity(changelog))
    out = out.withColumns({
        "completion_rate": C.completion_pct("completed_issues", "assigned_issues"),
        "on_time_delivery_rate": F.try_divide(F.col("on_time").cast("double"),
                                              F.col("with_due").cast("double")) * 100.0,
        "performance_category": C.performance_category(),
        "report_generated_at": as_of_literal(as_of),
        "report_date": as_of_literal(as_of).cast("date"),
    })
    return out.select(*FCT_USER_PERFORMANCE_COLUMNS)
