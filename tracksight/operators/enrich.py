"""Per-row enrichments: durations, classes, name lookups, previous-state timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksight.functions import columns as C
from tracksight.functions.time import days_between
from tracksight.settings import DEFAULT_SETTINGS, Settings


def with_durations(issues: DataFrame, as_of) -> DataFrame:
    return issues.withColumns({
        "days_to_resolution": C.days_to_resolution(),
        "days_since_creation": C.days_since_creation(),
        "days_overdue": C.days_overdue(as_of),
        "is_overdue": C.is_overdue(as_of),
    })


def issue_durations(issues: DataFrame, as_of) -> DataFrame:
    """Per issue: days to resolution, days since creation, days overdue, overdue flag."""
    return with_durations(issues, as_of).select(
        "issue_id", "days_to_resolution", "days_since_creation", "days_overdue", "is_overdue")


def with_classes(issues: DataFrame, as_of, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return issues.withColumns({
        "is_completed": C.is_completed(label=settings.done_label),
        "is_recent": C.is_recent(as_of, settings=settings),
        "work_status": C.work_status(),
        "age_bucket": C.age_bucket(as_of, settings=settings),
        "time_period": C.time_period(as_of, settings=settings),
    })


def issue_classes(issues: DataFrame, as_of, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per issue: completion and recency flags, work status, age bucket, time period."""
    return with_classes(issues, as_of, settings).select(
        "issue_id", "is_completed", "is_recent", "work_status", "age_bucket", "time_period")


def issue_names(issues: DataFrame, users: DataFrame, projects: DataFrame) -> DataFrame:
    """Assignee, reporter and project names looked up from the user and project tables.

    Left joins keep every issue; an unknown or NULL id gives a NULL name.  The
    join strategy is left to adaptive execution: small dimension sides are
    broadcast from their measured size, large ones sort-merge with skew
    splitting for service accounts referenced by many issues.
    """
    names = users.select("account_id", "display_name")
    a = names.select(F.col("account_id").alias("_a_id"), F.col("display_name").alias("assignee_name"))
    r = names.select(F.col("account_id").alias("_r_id"), F.col("display_name").alias("reporter_name"))
    p = projects.select(F.col("project_id").alias("_p_id"), F.col("project_name").alias("_p_name"))
    base = issues.drop("assignee_name", "reporter_name")
    return (base
            .join(a, base["assignee_id"] == a["_a_id"], "left")
            .join(r, base["reporter_id"] == r["_r_id"], "left")
            .join(p, base["project_id"] == p["_p_id"], "left")
            .drop("_a_id", "_r_id", "_p_id")
            .withColumn("project_name", F.col("_p_name")).drop("_p_name"))


def project_leads(projects: DataFrame, users: DataFrame) -> DataFrame:
    """Lead display name and email from the user table, beside the embedded lead."""
    u = users.select(F.col("account_id").alias("_lead"),
                     F.col("display_name").alias("lead_display_name"),
                     F.col("email_address").alias("lead_email"))
    return projects.join(u, projects["project_lead_id"] == u["_lead"], "left").drop("_lead")


def user_context(groups: DataFrame, users: DataFrame, outcomes: DataFrame, activity: DataFrame) -> DataFrame:
    """Profile, reporter totals and changelog activity of each group's user.

    The per-user inputs are aggregated before joining, so each join is
    many-to-one on the user id and the group rows are never multiplied.
    """
    prof = users.select(F.col("account_id").alias("_u"), F.col("display_name").alias("user_name"),
                        F.col("email_address").alias("user_email"), F.col("active").alias("is_active"))
    rep = outcomes.select(F.col("reporter_id").alias("_r"), "reported_issues", "resolved_reported_issues")
    act = activity.select(F.col("author_id").alias("_x"), "activity_fields_changed", "status_changes")
    out = (groups
           .join(prof, groups["user_id"] == prof["_u"], "left")
           .join(rep, groups["user_id"] == rep["_r"], "left")
           .join(act, groups["user_id"] == act["_x"], "left")
           .drop("_u", "_r", "_x"))
    return out.fillna(0, subset=["reported_issues", "resolved_reported_issues",
                                 "activity_fields_changed", "status_changes"])


def time_in_previous_state(changes: DataFrame) -> DataFrame:
    """Previous change to the same field of the same issue, and days since it.

    Ordered by change time, then history id (as text), then item position.
    The window is partitioned by issue, so when the changes come straight from
    exploded current issues (already partitioned by issue id) no shuffle is
    added.
    """
    w = Window.partitionBy("issue_row_id", "field").orderBy(
        F.col("change_date").asc_nulls_first(), F.col("history_id").asc_nulls_first(),
        F.col("item_pos").asc_nulls_first())
    prev = F.lag("change_date").over(w)
    return (changes.withColumn("previous_change_date", prev)
            .withColumn("time_in_previous_status", days_between("previous_change_date", "change_date")))


def transition_classes(changes: DataFrame) -> DataFrame:
    """Status class, stage, type, key and timing of each tracked change."""
    return changes.withColumns({
        "status_category": C.status_category(),
        "status_order": C.status_order(),
        "workflow_stage": C.workflow_stage(),
        "transition_type": C.transition_type(),
        "transition_key": C.transition_key(),
        "days_since_creation": days_between("issue_created_date", "change_date"),
        "days_to_resolution": C.transition_days_to_resolution(),
    })


def month_spine(spark, as_of, months: int) -> DataFrame:
    """First-of-month dates from ``months`` months before as_of's month through it."""
    end = F.trunc(F.lit(as_of.strftime("%Y-%m-%d")).cast("date"), "month")
    return spark.range(1).select(
        F.explode(F.sequence(F.add_months(end, -months), end, F.expr("INTERVAL 1 MONTH"))).alias("time"))
