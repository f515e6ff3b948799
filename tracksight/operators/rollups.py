"""Per-project, per-user and per-issue aggregates over current issues.

``stg_issues`` holds exactly one row per ``issue_id`` (it is picked per key),
so "distinct issues" is a plain or conditional ``count``: no ``Expand`` and
no second aggregation level.  Every aggregate is partial-then-final, so a
busy project or a service account with a third of the rows is pre-combined on
the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksight.functions import columns as C
from tracksight.settings import DEFAULT_SETTINGS, Settings


def _is_done(settings: Settings = DEFAULT_SETTINGS):
    return F.col("status_category") == F.lit(settings.done_label)


def project_rollup(issues: DataFrame, done_labels=None) -> DataFrame:
    """Per project id (NULL is a group): issues, completed issues, first creation, last update."""
    labels = DEFAULT_SETTINGS.project_done_labels if done_labels is None else tuple(done_labels)
    return issues.groupBy("project_id").agg(
        F.count("issue_id").alias("total_issues"),
        F.count_if(F.col("status_category").isin(*labels)).alias("completed_issues"),
        F.min("created_date").alias("first_issue_date"),
        F.max("updated_date").alias("last_issue_update"),
    )


def assignee_rollup(issues: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per assignee: assigned, completed, distinct projects, first creation, last update."""
    return issues.where(F.col("assignee_id").isNotNull()).groupBy("assignee_id").agg(
        F.count("issue_id").alias("assigned_issues"),
        F.count_if(_is_done(settings)).alias("completed_issues"),
        F.count_distinct("project_id").alias("projects_count"),
        F.min("created_date").alias("first_assignment_date"),
        F.max("updated_date").alias("last_activity_date"),
    )


def reporter_rollup(issues: DataFrame) -> DataFrame:
    """Per reporter: reported issues, earliest and latest creation."""
    return issues.where(F.col("reporter_id").isNotNull()).groupBy("reporter_id").agg(
        F.count("issue_id").alias("reported_issues"),
        F.min("created_date").alias("first_reported_date"),
        F.max("created_date").alias("last_reported_date"),
    )


def reporter_outcomes(issues: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per reporter: reported issues and those in the done category."""
    return issues.where(F.col("reporter_id").isNotNull()).groupBy("reporter_id").agg(
        F.count("issue_id").alias("reported_issues"),
        F.count_if(_is_done(settings)).alias("resolved_reported_issues"),
    )


def issue_change_counts(changelog: DataFrame) -> DataFrame:
    """Per issue with history: distinct histories, those touching status / assignee, first and last change.

    Histories are first collapsed to one row per (issue, history) with flags,
    then counted; both levels group on the issue id, which the exploded
    changelog is already partitioned by when it comes from current issues.
    """
    per_history = changelog.groupBy("issue_row_id", "history_id").agg(
        F.bool_or(F.col("field") == "status").alias("_status"),
        F.bool_or(F.col("field") == "assignee").alias("_assignee"),
        F.min("change_date").alias("_first"),
        F.max("change_date").alias("_last"),
    )
    return per_history.groupBy("issue_row_id").agg(
        F.count("history_id").alias("change_count"),
        F.count_if(F.col("history_id").isNotNull() & F.col("_status")).alias("status_change_count"),
        F.count_if(F.col("history_id").isNotNull() & F.col("_assignee")).alias("assignee_change_count"),
        F.min("_first").alias("first_change_date"),
        F.max("_last").alias("last_change_date"),
    )


def author_activity(changelog: DataFrame) -> DataFrame:
    """Per author: distinct field names changed, distinct issues whose status they changed.

    Repeated changes are dropped first, which leaves one row per field and one
    per issue with a status change, so both counts are plain ones.
    """
    is_status = F.col("field") == "status"
    changes = changelog.where("author_id is not null").select(
        "author_id", "field", F.when(is_status, F.col("issue_row_id")).alias("issue")).distinct()
    return changes.groupBy("author_id").agg(
        (F.count_if(~is_status) + F.coalesce(F.max(is_status.cast("int")), F.lit(0))).cast("bigint").alias("activity_fields_changed"),
        F.count("issue").alias("status_changes"))


WORKLOAD_GRAIN = ["user_id", "project_id", "project_key", "project_name", "status_category", "time_period"]


def assigned_issues(issues: DataFrame, as_of) -> DataFrame:
    """Assigned current issues with the workload grain columns and the overdue flag."""
    return (issues.where(F.col("assignee_id").isNotNull())
            .withColumn("user_id", F.col("assignee_id"))
            .withColumn("time_period", C.time_period(as_of))
            .withColumn("is_overdue", C.is_overdue(as_of))
            .withColumn("days_to_resolution", C.days_to_resolution()))


def _workload_aggs(settings: Settings):
    return [
        F.count("issue_id").alias("assigned_issues"),
        F.count_if(_is_done(settings)).alias("completed_issues"),
        F.count_if(F.col("is_overdue")).alias("overdue_issues"),
        F.count_if(F.col("issue_type") == settings.bug_type).alias("bug_count"),
        F.count_if(F.col("priority").isin(*settings.high_priorities)).alias("high_priority_issues"),
    ]


def _resolution_aggs():
    resolved = F.col("resolution_date").isNotNull()
    micros = F.when(resolved, F.timestamp_diff("MICROSECOND", F.col("created_date"), F.col("resolution_date")))
    return [
        F.min("created_date").alias("earliest_issue_date"),
        F.max("updated_date").alias("latest_update_date"),
        # Exact mean: whole microseconds summed as a decimal, divided once.
        (F.try_divide(F.sum(micros.cast("decimal(38,0)")), F.count(micros)).cast("double")
         / F.lit(86400e6)).alias("avg_days_to_resolution"),
        F.min(F.when(resolved, F.col("days_to_resolution"))).alias("min_days_to_resolution"),
        F.max(F.when(resolved, F.col("days_to_resolution"))).alias("max_days_to_resolution"),
    ]


def _on_time_aggs():
    with_due = F.col("due_date").isNotNull()
    return [
        F.count_if(with_due).alias("with_due"),
        F.count_if(with_due & ~F.col("is_overdue")).alias("on_time"),
    ]


def workload_counts(issues: DataFrame, as_of, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per (assignee, project id/key/name, status category, time period): issue counts."""
    return assigned_issues(issues, as_of).groupBy(*WORKLOAD_GRAIN).agg(*_workload_aggs(settings))


def resolution_stats(issues: DataFrame, as_of) -> DataFrame:
    """Per workload group: first creation, last update, mean/min/max days to resolution."""
    return assigned_issues(issues, as_of).groupBy(*WORKLOAD_GRAIN).agg(*_resolution_aggs())


def workload_summary(issues: DataFrame, as_of, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Counts, resolution statistics and due-date counts of every workload group, in one pass."""
    return assigned_issues(issues, as_of).groupBy(*WORKLOAD_GRAIN).agg(
        *_workload_aggs(settings), *_resolution_aggs(), *_on_time_aggs())


def completion_rate(rollup: DataFrame) -> DataFrame:
    """Per assignee: completed / assigned * 100, 0 when nothing is assigned."""
    return rollup.select("assignee_id", "assigned_issues", "completed_issues",
                         C.completion_pct("completed_issues", "assigned_issues").alias("completion_rate"))


def on_time_rate(issues: DataFrame, as_of) -> DataFrame:
    """Per assignee: of issues with a due date, the percentage not overdue (NULL when none)."""
    agg = (issues.where(F.col("assignee_id").isNotNull())
           .withColumn("is_overdue", C.is_overdue(as_of))
           .groupBy("assignee_id").agg(*_on_time_aggs()))
    return agg.withColumn("on_time_delivery_rate",
                          F.try_divide(F.col("on_time").cast("double"), F.col("with_due").cast("double")) * 100.0)
