"""Dashboard reports over the marts, and the approximate large-history reports.

Orderings spell out NULL placement and add unique tie-breaks so that results
do not depend on partitioning.  Top-k reports use ``orderBy().limit(k)``,
which Spark plans as a per-partition top-k followed by a merge of k rows per
partition (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksight.functions import columns as C
from tracksight.operators import enrich
from tracksight.settings import DEFAULT_SETTINGS, Settings


def issue_listing(fct_issues: DataFrame) -> DataFrame:
    """Twelve columns per issue, newest first."""
    return (fct_issues
            .orderBy(F.col("created_date").desc_nulls_first(), F.col("issue_key").asc_nulls_last(),
                     F.col("issue_id").asc_nulls_last())
            .select("issue_key", "summary", "issue_type", "status", "priority", "assignee_name",
                    "reporter_name", "project_name", "created_date", "resolution_date",
                    "days_to_resolution", "is_overdue"))


def top_projects(dim_projects: DataFrame, k: int = DEFAULT_SETTINGS.top_k) -> DataFrame:
    """The k projects with the most issues."""
    return (dim_projects
            .orderBy(F.col("total_issues").desc(), F.col("project_name").asc_nulls_last(),
                     F.col("project_key").asc_nulls_last(), F.col("project_id").asc_nulls_last())
            .limit(k).select("project_name", "total_issues"))


def project_progress(dim_projects: DataFrame) -> DataFrame:
    """Every project with lead, totals and completion, most complete first."""
    return (dim_projects
            .orderBy(F.col("completion_percentage").desc_nulls_last(), F.col("project_key").asc_nulls_last(),
                     F.col("project_id").asc_nulls_last())
            .select("project_name", "project_lead", "total_issues", "completed_issues",
                    "completion_percentage"))


def user_status_sample(fct_user_performance: DataFrame, n: int = DEFAULT_SETTINGS.sample_rows) -> DataFrame:
    """n fact rows (user name, status category, assigned issues); which rows is unspecified."""
    return fct_user_performance.select("user_name", "status_category", "assigned_issues").limit(n)


def team_workload(fct_user_performance: DataFrame, k: int = DEFAULT_SETTINGS.top_k) -> DataFrame:
    """Assigned issues summed per display name (namesakes merge), top k."""
    return (fct_user_performance.groupBy("user_name")
            .agg(F.sum("assigned_issues").cast("bigint").alias("total_issues"))
            .orderBy(F.col("total_issues").desc(), F.col("user_name").asc_nulls_last())
            .limit(k))


def issues_by_priority(fct_issues: DataFrame) -> DataFrame:
    """Issues per raw priority value; the NULL group is shown as Unclassified."""
    return (fct_issues.groupBy("priority").agg(F.count(F.lit(1)).alias("count"))
            .select(F.coalesce("priority", F.lit("Unclassified")).alias("priority"), "count")
            .orderBy(F.col("count").desc(), F.col("priority").asc()))


def issues_by_type(fct_issues: DataFrame) -> DataFrame:
    """Issues per issue type, largest first."""
    return (fct_issues.groupBy("issue_type").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("issue_type").asc_nulls_last()))


def avg_resolution_time(fct_issues: DataFrame) -> DataFrame:
    """Mean days to resolution over resolved issues; one NULL row when none."""
    micros = F.timestamp_diff("MICROSECOND", F.col("created_date"), F.col("resolution_date"))
    return fct_issues.agg(
        (F.try_divide(F.sum(micros.cast("decimal(38,0)")), F.count(micros)).cast("double")
         / F.lit(86400e6)).alias("avg_days_to_resolution"))


def project_status_mix(dim_projects: DataFrame) -> DataFrame:
    return (dim_projects.groupBy("project_status_category").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("project_status_category").asc_nulls_last()))


def avg_project_completion(dim_projects: DataFrame) -> DataFrame:
    """Unweighted mean completion percentage (exact decimal sum, divided once)."""
    pct = F.col("completion_percentage").cast("decimal(28,10)")
    return dim_projects.agg(F.avg(pct).cast("double").alias("avg_completion"))


def monthly_trend(fct_issues: DataFrame, as_of, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Issues created per month over the trailing months, and how many are now resolved.

    Resolved issues count in their month of creation.  Issues outside the
    window are filtered before aggregating, so at most ``trend_months + 1``
    groups are broadcast to the generated months.
    """
    spark = fct_issues.sparkSession
    spine = enrich.month_spine(spark, as_of, settings.trend_months)
    end = F.trunc(F.lit(as_of.strftime("%Y-%m-%d")).cast("date"), "month")
    month = F.trunc(F.col("created_date").cast("date"), "month")
    counts = (fct_issues
              .where((month >= F.add_months(end, -settings.trend_months)) & (month <= end))
              .groupBy(month.alias("_m"))
              .agg(F.count(F.lit(1)).alias("created"), F.count("resolution_date").alias("resolved")))
    return (spine.join(F.broadcast(counts), spine["time"] == counts["_m"], "left")
            .select("time", F.coalesce("created", F.lit(0)).cast("bigint").alias("created"),
                    F.coalesce("resolved", F.lit(0)).cast("bigint").alias("resolved"))
            .orderBy("time"))


def user_resolution_time(fct_user_performance: DataFrame) -> DataFrame:
    """Per display name: issues of groups with a mean, and the mean of those means (2 decimals)."""
    rows = fct_user_performance.where(F.col("avg_days_to_resolution").isNotNull())
    return (rows.groupBy("user_name").agg(
                F.sum("assigned_issues").cast("bigint").alias("total_issues"),
                F.round(F.avg(F.col("avg_days_to_resolution").cast("decimal(28,10)")), 2)
                .cast("double").alias("avg_days_to_resolution"))
            .orderBy(F.col("avg_days_to_resolution").asc_nulls_last(), F.col("user_name").asc_nulls_last()))


def resolution_kpi_bands(durations: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Gauge band of each resolved issue's days to resolution."""
    return (durations.where(F.col("days_to_resolution").isNotNull())
            .select("issue_id", "days_to_resolution",
                    C.band("days_to_resolution", settings.resolution_bands).alias("band")))


def completion_kpi_bands(dim_projects: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Gauge band of each project's completion percentage."""
    return dim_projects.select("project_id", "completion_percentage",
                               C.band("completion_percentage", settings.completion_bands).alias("band"))


def user_performance_per_user(issues: DataFrame, users: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Performance label per assignee over all their current issues."""
    roll = (issues.where(F.col("assignee_id").isNotNull()).groupBy("assignee_id").agg(
        F.count("issue_id").alias("assigned_issues"),
        F.count_if(F.col("status_category") == settings.done_label).alias("completed_issues")))
    names = users.select(F.col("account_id").alias("_u"), F.col("display_name").alias("user_name"))
    return (roll.join(names, roll["assignee_id"] == names["_u"], "left")
            .select("assignee_id", "user_name", "assigned_issues", "completed_issues",
                    C.completion_pct("completed_issues", "assigned_issues").alias("completion_rate"),
                    C.performance_category().alias("performance_category")))


# HyperLogLog sketch size (log2 of the register count) for approximate
# distinct counts: 2^14 registers give a relative standard error near 0.8%,
# and the sketch stays exact-list mode for small cardinalities.
HLL_LG_K = 14


def approx_project_rollup(issues: DataFrame, changelog: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct issues, assignees and changelog authors per project.

    Mergeable HLL sketches are built map-side per partition and merged after
    the shuffle, so the state per project is a few KiB however many rows it
    has.  Authors are attached to their issue's project by exploding the
    changelog next to the issue's project id (both come from the same current
    issue row), so no join is needed when ``changelog`` carries ``project_id``.
    """
    per_issue = issues.groupBy("project_id").agg(
        F.hll_sketch_agg("issue_id", lg_k).alias("_i"),
        F.hll_sketch_agg("assignee_id", lg_k).alias("_a"))
    per_author = (changelog.where(F.col("author_id").isNotNull())
                  .groupBy("project_id").agg(F.hll_sketch_agg("author_id", lg_k).alias("_x")))
    out = per_issue.join(per_author, per_issue["project_id"].eqNullSafe(per_author["project_id"]), "left")
    return out.select(
        per_issue["project_id"],
        F.hll_sketch_estimate("_i").alias("approx_issues"),
        F.coalesce(F.hll_sketch_estimate("_a"), F.lit(0)).alias("approx_assignees"),
        F.coalesce(F.hll_sketch_estimate("_x"), F.lit(0)).alias("approx_authors"))


def status_dwell_quantiles(fct_transitions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days in the prior status, per project and status.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error about 1/accuracy), merged across partitions.
    """
    rows = fct_transitions.where((F.col("transition_field") == "status")
                                 & F.col("time_in_previous_status").isNotNull())
    return rows.groupBy("project_id", "from_value").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("time_in_previous_status", 0.5, accuracy).alias("p50_days"),
        F.percentile_approx("time_in_previous_status", 0.9, accuracy).alias("p90_days"))


DONE_STATUSES = ["Done", "Closed", "Resolved", "Completed"]
DONE_CATEGORIES = ["Done", "Itens concluídos"]


def _elapsed_days(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / 86_400e6


def status_cycle_time(transitions: DataFrame) -> DataFrame:
    """Days from an issue's first work to its first completion after that, per project and issue type.

    All changes of an issue are read in one group, so nothing is joined; later reopenings don't count.
    """
    moves = transitions.where("transition_field = 'status' and transition_date is not null")
    dates = lambda category: F.collect_set(F.when(F.col("status_category") == category, F.col("transition_date")))
    per_issue = moves.groupBy("issue_id", "project_id", "issue_type").agg(
        F.array_min(dates("In Progress")).alias("began"), dates("Done").alias("done"))
    ended = per_issue.withColumn("ended", F.array_min(F.filter("done", lambda d: d >= F.col("began"))))
    days = ended.where("ended is not null").withColumn("days", _elapsed_days("began", "ended"))
    return days.groupBy("project_id", "issue_type").agg(
        F.count("*").alias("issues"), F.avg("days").alias("avg_days"), F.median("days").alias("median_days"))


def reopen_rate(issues: DataFrame, transitions: DataFrame) -> DataFrame:
    """Per project, how many of its issues were done once, and how many of them went back to an open status."""
    was_done, is_done = F.col("from_value").isin(DONE_STATUSES), F.col("to_value").isin(DONE_STATUSES)
    per_issue = transitions.where("transition_field = 'status'").groupBy("issue_id").agg(
        F.coalesce(F.bool_or(F.coalesce(was_done, F.lit(False)) | F.coalesce(is_done, F.lit(False))), F.lit(False)).alias("done"),
        F.coalesce(F.bool_or(was_done & ~is_done), F.lit(False)).alias("reopened"))
    return issues.select("issue_id", "project_id").join(per_issue, "issue_id", "left").groupBy("project_id").agg(
        F.count("*").alias("issues"), F.count_if("done").alias("done_issues"), F.count_if("reopened").alias("reopened_issues"),
        (F.count_if("reopened") / F.count("*") * 100).alias("reopen_rate"))


def stale_open_issues(details: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Open issues without an update for more than ``days`` days before ``as_of``."""
    now = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    still_open = ~F.coalesce(F.col("status_category").isin(DONE_CATEGORIES), F.lit(False))
    return details.where(still_open & (F.col("updated_date") < F.timestamp_add("DAY", F.lit(-days), now))).select(
        "issue_id", "issue_key", "summary", "status", "priority", "assignee_id", "assignee_name", "project_id", "project_name",
        "updated_date", (F.timestamp_diff("MICROSECOND", "updated_date", now) / 86_400e6).alias("days_since_update"))
