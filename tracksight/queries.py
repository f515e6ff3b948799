"""Named queries: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the landed tables (``tracker_issues.parquet``,
``tracker_users.parquet``, ``tracker_projects.parquet``, ``api_pages.parquet``,
``sync_cursors.parquet``).  Queries that depend on time evaluate at
``DEFAULT_AS_OF`` unless given ``as_of``.  Each builds one lazy plan from the
landed tables, so Catalyst prunes nested columns down to what the query uses.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksight.functions import columns as C
from tracksight.operators import enrich, forecast, history, marts, merge, quality, raw, reports, rollups, staging
from tracksight.plans import bucketed, jobs, text_search
from tracksight.plans import rollup_refresh as rollup_plan
from tracksight.plans.warehouse import Warehouse
from tracksight.session import Scratch, new_run_dir, shared_dir
from tracksight.settings import DEFAULT_AS_OF
from tracksight.sources import landed, normalize
from tracksight.streaming import update_rate, upsert


# -- staging ---------------------------------------------------------------

def stg_issues(spark: SparkSession, root: str) -> DataFrame:
    """Current issues, renamed and typed."""
    return staging.stg_issues(landed.read_issues(spark, root))


def stg_users(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_users(landed.read_users(spark, root))


def stg_projects(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_projects(landed.read_projects(spark, root))


def stg_changelog(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_changelog(landed.read_issues(spark, root))


def optional_source(spark: SparkSession, root: str, enabled: bool = True) -> DataFrame:
    """Current users, or an empty relation of the same schema when switched off."""
    return staging.optional_users(spark, root, enabled)


def tracked_changes(spark: SparkSession, root: str) -> DataFrame:
    ch = staging.tracked_changes(staging.stg_changelog(landed.read_issues(spark, root)))
    return ch.select("history_id", "issue_row_id", "author_id", "change_date", "field",
                     "from_string", "to_string")


def attributed_rows(spark: SparkSession, root: str) -> DataFrame:
    return staging.attributed_rows(landed.read_issues(spark, root))


def changes_with_issue(spark: SparkSession, root: str) -> DataFrame:
    ch = staging.changes_with_issue_nested(landed.read_issues(spark, root))
    return ch.select(*staging.CHANGES_WITH_ISSUE_COLUMNS)


# -- per-row enrichments ---------------------------------------------------

def issue_names(spark: SparkSession, root: str) -> DataFrame:
    out = enrich.issue_names(stg_issues(spark, root), stg_users(spark, root), stg_projects(spark, root))
    return out.select("issue_id", "assignee_id", "assignee_name", "reporter_id", "reporter_name",
                      "project_id", "project_name")


def project_leads(spark: SparkSession, root: str) -> DataFrame:
    out = enrich.project_leads(stg_projects(spark, root), stg_users(spark, root))
    return out.select("project_id", "project_lead_id", "project_lead_name", "lead_display_name", "lead_email")


def issue_durations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return enrich.issue_durations(stg_issues(spark, root), as_of)


def issue_classes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return enrich.issue_classes(stg_issues(spark, root), as_of)


def time_in_previous_state(spark: SparkSession, root: str) -> DataFrame:
    ch = enrich.time_in_previous_state(staging.changes_with_issue_nested(landed.read_issues(spark, root)))
    return ch.select("history_id", "issue_row_id", "field", "to_string", "change_date",
                     "previous_change_date", "time_in_previous_status")


def transition_classes(spark: SparkSession, root: str) -> DataFrame:
    ch = enrich.transition_classes(staging.changes_with_issue_nested(landed.read_issues(spark, root)))
    return ch.select("history_id", "issue_row_id", "field", "to_string", "status_category", "status_order",
                     "workflow_stage", "transition_type", "transition_key", "days_since_creation",
                     "days_to_resolution")


# -- rollups ---------------------------------------------------------------

def project_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollups.project_rollup(stg_issues(spark, root))


def assignee_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollups.assignee_rollup(stg_issues(spark, root))


def reporter_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollups.reporter_rollup(stg_issues(spark, root))


def issue_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return rollups.issue_change_counts(stg_changelog(spark, root))


def reporter_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return rollups.reporter_outcomes(stg_issues(spark, root))


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    return rollups.author_activity(stg_changelog(spark, root))


def workload_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rollups.workload_counts(stg_issues(spark, root), as_of)


def resolution_stats(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rollups.resolution_stats(stg_issues(spark, root), as_of)


def completion_rate(spark: SparkSession, root: str) -> DataFrame:
    return rollups.completion_rate(rollups.assignee_rollup(stg_issues(spark, root)))


def on_time_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rollups.on_time_rate(stg_issues(spark, root), as_of)


def user_context(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    issues = stg_issues(spark, root)
    groups = rollups.workload_counts(issues, as_of).select(*rollups.WORKLOAD_GRAIN)
    out = enrich.user_context(groups, stg_users(spark, root), rollups.reporter_outcomes(issues),
                              rollups.author_activity(stg_changelog(spark, root)))
    return out.select(*rollups.WORKLOAD_GRAIN, "user_name", "user_email", "is_active", "reported_issues",
                      "resolved_reported_issues", "activity_fields_changed", "status_changes")


# -- marts -----------------------------------------------------------------

def _dim_projects(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Project dimension: counts, completion, status label, lead, audit columns."""
    return marts.dim_projects(stg_projects(spark, root), stg_issues(spark, root), stg_users(spark, root), as_of)


def _dim_users(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """User dimension: assignee and reporter activity, completion, activity status."""
    return marts.dim_users(stg_users(spark, root), stg_issues(spark, root), as_of)


def _fct_issues_details(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Issue snapshot fact: one row per current issue."""
    issues = marts.issues_with_change_counts_nested(landed.read_issues(spark, root))
    return marts.fct_issues_details(issues, stg_users(spark, root), stg_projects(spark, root), as_of)


def _fct_transitions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transition fact: one row per tracked field change."""
    return marts.fct_transitions(staging.changes_with_issue_nested(landed.read_issues(spark, root)), as_of)


def _fct_user_performance(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """User performance fact per assignee, project, status category and time period."""
    raw = landed.read_issues(spark, root)
    return marts.fct_user_performance(staging.stg_issues(raw), staging.stg_changelog(raw),
                                      stg_users(spark, root), as_of)


def _published(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Replace a mart in the shared folder's mart warehouse in full; return it read back."""
    wh = Warehouse(spark, os.path.join(shared_dir(spark), "marts"))
    with jobs.publishing(wh):
        wh.write(name, rows)
    return wh.read(name)


def dim_projects(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the project dimension."""
    return _published(spark, "dim_projects", _dim_projects(spark, root, as_of))


def dim_users(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the user dimension."""
    return _published(spark, "dim_users", _dim_users(spark, root, as_of))


def fct_issues_details(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the issue snapshot fact."""
    return _published(spark, "fct_issues_details", _fct_issues_details(spark, root, as_of))


def fct_transitions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the transition fact."""
    return _published(spark, "fct_transitions", _fct_transitions(spark, root, as_of))


def fct_user_performance(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the user performance fact."""
    return _published(spark, "fct_user_performance", _fct_user_performance(spark, root, as_of))


# -- dashboard reports -----------------------------------------------------

def issue_listing(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.issue_listing(_fct_issues_details(spark, root, as_of))


def top_projects(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.top_projects(_dim_projects(spark, root, as_of))


def project_progress(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.project_progress(_dim_projects(spark, root, as_of))


def user_status_sample(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.user_status_sample(_fct_user_performance(spark, root, as_of))


def team_workload(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.team_workload(_fct_user_performance(spark, root, as_of))


def issues_by_priority(spark: SparkSession, root: str) -> DataFrame:
    return reports.issues_by_priority(stg_issues(spark, root))


def issues_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.issues_by_type(stg_issues(spark, root))


def avg_resolution_time(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_resolution_time(stg_issues(spark, root))


def project_status_mix(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.project_status_mix(_dim_projects(spark, root, as_of))


def avg_project_completion(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.avg_project_completion(_dim_projects(spark, root, as_of))


def monthly_trend(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.monthly_trend(stg_issues(spark, root), as_of)


def user_resolution_time(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.user_resolution_time(_fct_user_performance(spark, root, as_of))


def resolution_kpi_bands(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.resolution_kpi_bands(issue_durations(spark, root, as_of))


def completion_kpi_bands(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.completion_kpi_bands(_dim_projects(spark, root, as_of))


def user_performance_per_user(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_performance_per_user(stg_issues(spark, root), stg_users(spark, root))


def approx_project_rollup(spark: SparkSession, root: str) -> DataFrame:
    raw = landed.read_issues(spark, root)
    changes = staging.explode_changelog(
        staging.current_issues(raw).withColumn("project_id", F.col("fields.project.id")), carry=["project_id"])
    return reports.approx_project_rollup(staging.stg_issues(raw), changes)


def status_dwell_quantiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.status_dwell_quantiles(_fct_transitions(spark, root, as_of))


# -- child tables of current issues ---------------------------------------

def issue_comments(spark: SparkSession, root: str) -> DataFrame:
    return staging.issue_comments(landed.read_issues(spark, root))


def dependent_comments(spark: SparkSession, root: str) -> DataFrame:
    return staging.dependent_comments(landed.read_issues(spark, root))


# -- raw tables, merges and increments -------------------------------------

def _raw_issues(spark: SparkSession, root: str) -> DataFrame:
    landed_issues = landed.read_issues(spark, root)
    return merge.merge_upsert(None, raw.flat_issues(landed_issues), ["id"], merge.issue_order())


def _raw_users(spark: SparkSession, root: str) -> DataFrame:
    return merge.merge_upsert(None, raw.flat_users(landed.read_users(spark, root)), ["account_id"],
                              merge.listing_order())


def _raw_projects(spark: SparkSession, root: str) -> DataFrame:
    return merge.merge_upsert(None, raw.flat_projects(landed.read_projects(spark, root)), ["id"],
                              merge.listing_order())


def _merged(spark: SparkSession, name: str, rows: DataFrame, key: str, order=None) -> DataFrame:
    """A table after merging rows by key, switched to once it is written."""
    wh = _warehouse(spark)
    with jobs.publishing(wh):
        jobs.load_listing(wh, name, rows, key, order)
    return wh.read(name)


def merge_upsert_issues(spark: SparkSession, root: str) -> DataFrame:
    """Merge all landed issue versions into the issue table: newest updated instant wins, then latest load."""
    return _merged(spark, "issues", raw.flat_issues(landed.read_issues(spark, root)), "id", merge.issue_order()).select(
        "id", "key", "fields__summary", "fields__status__name", "fields__status__status_category__name",
        "fields__assignee__account_id", "fields__project__id", "fields__updated", "load_id", "_row_id")


def merge_upsert_users(spark: SparkSession, root: str) -> DataFrame:
    """Merge all user listings into the user table: the latest wins."""
    return _merged(spark, "users", raw.flat_users(landed.read_users(spark, root)), "account_id").select("account_id", "display_name", "email_address", "active", "time_zone",
                                          "load_id")


def merge_upsert_projects(spark: SparkSession, root: str) -> DataFrame:
    """Merge all project listings into the project table: the latest wins."""
    return _merged(spark, "projects", raw.flat_projects(landed.read_projects(spark, root)), "id").select("id", "key", "name", "description", "project_type_key",
                                             "lead__account_id", "lead__display_name", "load_id")


def split_child_tables(spark: SparkSession, root: str) -> DataFrame:
    """Child rows of current issues' arrays (histories, items, comments) with their ids."""
    return normalize.child_table_listing(
        normalize.split_child_tables(staging.current_issues(landed.read_issues(spark, root))))


def flatten_records(spark: SparkSession, root: str) -> DataFrame:
    """Every landed issue row with nested objects flattened to snake_case ``a__b`` columns."""
    issues = landed.read_issues(spark, root)
    return normalize.flatten_records(issues.select("id", "key", "fields", "changelog", "load_id", "loaded_at"))


def search_issues(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return merge.search_issues(stg_issues(spark, root), merge.default_searches(as_of))


def lookback_window(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 5) -> DataFrame:
    return merge.lookback_window(stg_issues(spark, root), as_of, days).select("issue_id", "issue_key",
                                                                              "updated_date")


def cursor_increment(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge landed issue rows at or after the stored cursor, save the advanced one, and return the rows taken."""
    taken = jobs.load_since_cursor(_warehouse(spark), landed.read_issues(spark, root), landed.read_cursors(spark, root), as_of)
    return taken.select("id", "key", F.col("_updated").alias("updated"), "load_id", "new_cursor")


# -- quality and monitoring -------------------------------------------------

def check_unique(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Values that occur more than once in columns declared unique."""
    return quality.repeated_values(_tables(_built(spark, root, as_of)))


def check_not_null(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Number of nulls in each required column that has any."""
    failures = quality.not_null_failures(_tables(_built(spark, root, as_of)))
    return failures.groupBy("table_name", "column_name").agg(F.count("*").alias("failures"))


def check_relationship(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Foreign keys of facts that no dimension has."""
    return quality.orphaned_values(_tables(_built(spark, root, as_of)))


def check_range(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Percentages outside 0 to 100."""
    dims = {"dim_projects": _dim_projects(spark, root, as_of), "dim_users": _dim_users(spark, root, as_of)}
    return quality.range_failures(dims).select("table_name", "column_name", F.col("row_key").alias("row_id"),
                                               F.col("value").cast("double").alias("value"))


def check_issue_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.check_issue_status(_fct_issues_details(spark, root, as_of))


def check_project_completion(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.check_project_completion(_dim_projects(spark, root, as_of))


def quality_failures(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run all quality rules on the built warehouse and keep the rows that fail, to trace and repair them."""
    wh = _built(spark, root, as_of)
    with jobs.publishing(wh):
        wh.write("quality_failures", quality.failing_rows(_tables(wh), wh.stash))
    return wh.read("quality_failures")


def quality_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every quality rule with its number of failures."""
    return quality.quality_report(quality_failures(spark, root, as_of))


def data_freshness(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.data_freshness(stg_issues(spark, root), as_of)


def volume_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.volume_report(_raw_issues(spark, root), _raw_projects(spark, root), _raw_users(spark, root))


# -- warehouse jobs (write to a fresh folder under the shared folder) ------

def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, "warehouse"))


def _loaded(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse holding everything landed in its raw tables."""
    wh = _warehouse(spark)
    jobs.extract_load(wh, landed.read_issues(spark, root), landed.read_users(spark, root), landed.read_projects(spark, root))
    return wh


def _built(spark: SparkSession, root: str, as_of) -> Warehouse:
    """The same with staging and marts."""
    wh = _loaded(spark, root)
    jobs.transform_marts(wh, as_of)
    return wh


def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read(name) for name in wh.names()}


def extract_load(spark: SparkSession, root: str) -> DataFrame:
    """Land all users, projects and issues into flat keyed raw root and child tables."""
    return jobs.row_counts(_loaded(spark, root), jobs.RAW_TABLES)


def transform_marts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load everything into raw tables, then rebuild staging and the five marts from them."""
    return jobs.row_counts(_built(spark, root, as_of), jobs.MARTS)


def full_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First run of the end-to-end job: projects, users, issues of the last 5 days, then marts."""
    wh = _warehouse(spark)
    jobs.refresh(wh, landed.read_issues(spark, root), landed.read_users(spark, root), landed.read_projects(spark, root), as_of, 5)
    return jobs.row_counts(wh, jobs.RAW_TABLES + jobs.STAGING + jobs.MARTS)


def issues_only_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First run of the issues-only job: issues of the last 30 days, then staging and marts."""
    wh = _warehouse(spark)
    jobs.refresh(wh, landed.read_issues(spark, root), None, None, as_of, 30)
    return jobs.row_counts(wh, jobs.ISSUE_TABLES + jobs.STAGING + jobs.MARTS)


def _landed_since(since) -> Column:
    return F.col("loaded_at") >= F.lit(since.strftime("%Y-%m-%d %H:%M:%S.%f+00:00")).cast("timestamp")


def incremental_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 5) -> DataFrame:
    """Apply the issue rows landed in the last days to tables built from all earlier ones; list the issues replaced."""
    issues = landed.read_issues(spark, root)
    is_new = _landed_since(as_of - timedelta(days=days))
    wh = _warehouse(spark)
    jobs.incremental_refresh(wh, issues.where(~is_new), as_of)
    return jobs.incremental_refresh(wh, issues.where(is_new), as_of)


def rollup_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Apply the issue rows landed since a time (5 days before ``as_of``) to rollups of all earlier ones; list the groups changed."""
    issues, wh = landed.read_issues(spark, root), _warehouse(spark)
    is_new = _landed_since(since or as_of - timedelta(days=5))
    rollup_plan.refresh_rollups(wh, issues.where(~is_new))
    return rollup_plan.refresh_rollups(wh, issues.where(is_new))


def health_monitor(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Freshness, inventory and volume findings after loading and building the warehouse."""
    return jobs.health_monitor(_built(spark, root, as_of), as_of)


def mart_inventory(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The marts present after a build, with their row counts."""
    return jobs.mart_inventory(_built(spark, root, as_of))


def merge_children(spark: SparkSession, root: str) -> DataFrame:
    """Child rows per (table, root issue) after merging every landed issue version."""
    wh = _warehouse(spark)
    jobs.extract_load(wh, landed.read_issues(spark, root))
    parts = [wh.read(n).groupBy("_root_id").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(n).alias("table_name"), "_root_id", "n_rows") for n in jobs.ISSUE_TABLES[1:]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- raw API pages ------------------------------------------------------------


CAPPED_PARENT_COLUMNS = ["id", "fields__parent__id", "fields__parent__key", "fields__parent__fields__summary",
                         "fields__parent__fields__status"]


PROJECT_FIELDS = {"id": "string", "key": "string", "name": "string", "project_type_key": "string", "description": "string", "archived": "boolean",
                  "lead__account_id": "string", "lead__display_name": "string", "lead__email_address": "string", "lead__active": "boolean"}


def status_cycle_time(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How long issues take from first work to completion, per project and issue type."""
    return reports.status_cycle_time(_fct_transitions(spark, root, as_of))


def reopen_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each project's issues that were reopened after they were done."""
    return reports.reopen_rate(stg_issues(spark, root), _fct_transitions(spark, root, as_of))


def stale_open_issues(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Open issues nobody has updated for more than ``days`` days."""
    return reports.stale_open_issues(_fct_issues_details(spark, root, as_of), as_of, days)


def cumulative_flow(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Issues of each project in each workflow stage at the end of every day."""
    return history.cumulative_flow(landed.read_issues(spark, root), as_of)


def project_velocity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Issues each project resolved per week, and the days they took."""
    return history.project_velocity(stg_issues(spark, root).withColumn("days_to_resolution", C.days_to_resolution()), as_of)


def kpi_history(spark: SparkSession, root: str) -> DataFrame:
    """Each project's dashboard figures as they stood after every day's loads."""
    return history.kpi_history(landed.read_issues(spark, root))


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every version of users and projects with its validity period; return the periods."""
    wh = _warehouse(spark)
    wh.write("user_history", history.user_versions(landed.read_users(spark, root)))
    wh.write("project_history", history.project_versions(landed.read_projects(spark, root)))
    wh.publish()
    return history.dimension_history(wh.read("user_history"), wh.read("project_history"))


def transitions_as_of(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every tracked change with the names its people and project had when it was made."""
    periods = history.dimension_history(history.user_versions(landed.read_users(spark, root)), history.project_versions(landed.read_projects(spark, root)))
    named = history.with_names_of_their_time(_fct_transitions(spark, root, as_of), periods, "transition_date", {
        "author_name": ("user", "transition_author_id"), "assignee_name": ("user", "assignee_id"),
        "reporter_name": ("user", "reporter_id"), "project_name": ("project", "project_id")})
    return named.select("transition_key", "issue_id", "transition_field", "from_value", "to_value", "transition_date", "transition_author_id", "author_name",
                        "assignee_id", "assignee_name", "reporter_id", "reporter_name", "project_id", "project_name")


def resolution_survival(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each project's issues still open after so many days, open issues counted too."""
    return forecast.resolution_survival(stg_issues(spark, root), as_of)


def expected_days_to_done(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days that issues in each status still need on average until they are done."""
    return forecast.expected_days_to_done(_fct_transitions(spark, root, as_of), Scratch(spark, "forecast"))


def issue_text_search(spark: SparkSession, root: str, searches: tuple[str, ...] = ("çelvan ka", "検証")) -> DataFrame:
    """Index the texts of current issues, then score those that hold the words of each search."""
    wh = _warehouse(spark)
    text_search.index_issues(wh, landed.read_issues(spark, root))
    return text_search.search_texts(wh, list(searches))


def bucketed_marts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store facts and dimensions in buckets and report every issue's activity from them."""
    tables = {"dim_projects": _dim_projects(spark, root, as_of), "dim_users": _dim_users(spark, root, as_of),
              "fct_issues_details": _fct_issues_details(spark, root, as_of), "fct_transitions": _fct_transitions(spark, root, as_of)}
    folder = new_run_dir(spark, "bucketed")
    database = os.path.basename(folder).replace("-", "_")
    bucketed.store_bucketed(spark, tables, database, folder)
    return bucketed.issue_activity(spark, database)


# -- streaming upserts --------------------------------------------------------

def _stream(spark: SparkSession, root: str, name: str) -> Warehouse:
    base = new_run_dir(spark, "stream")
    wh = Warehouse(spark, base + "/warehouse")
    upsert.stream_upsert(spark, landed.landed_path(root, name), name, wh, base + "/checkpoint")
    return wh


def stream_upsert_issues(spark: SparkSession, root: str) -> DataFrame:
    """Current issue per id maintained by a restartable streaming upsert."""
    wh = _stream(spark, root, "tracker_issues")
    return raw.stg_issues_from_raw(wh.read("issues")).select(
        "issue_id", "issue_key", "updated_date", "status", "status_category", "assignee_id", "project_id")


def stream_upsert_users(spark: SparkSession, root: str) -> DataFrame:
    wh = _stream(spark, root, "tracker_users")
    return wh.read("users").select("account_id", "display_name", "email_address", "active", "time_zone")


def stream_upsert_projects(spark: SparkSession, root: str) -> DataFrame:
    wh = _stream(spark, root, "tracker_projects")
    return wh.read("projects").select("id", "key", "name", "description", "project_type_key",
                                      "lead__account_id", "lead__display_name", "lead__email_address")


def update_rate_stream(spark: SparkSession, root: str) -> DataFrame:
    """Issue updates per hour from the stream of landed rows, those that arrived late counted apart."""
    base = new_run_dir(spark, "stream")
    wh = Warehouse(spark, base + "/warehouse")
    update_rate.count_stream(spark, landed.landed_path(root, "tracker_issues"), wh, base + "/checkpoint")
    return update_rate.updates_per_hour(wh)


# -- publishing and resource loading -------------------------------------------

def materialize(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the warehouse, then publish staging as views and marts as catalog tables."""
    return jobs.materialize(_built(spark, root, as_of), "tracksight")


def load_resources(spark: SparkSession, root: str) -> DataFrame:
    """Load issues, users and projects by key (merge) and raw pages by appending."""
    specs = [
        jobs.ResourceSpec("issues", lambda: landed.read_issues(spark, root), key="id", mode="merge",
                          order=merge.issue_order,
                          flatten=lambda df: raw.flat_issues(staging.current_issues(df).drop("_updated"))),
        jobs.ResourceSpec("users", lambda: landed.read_users(spark, root), key="account_id", mode="merge",
                          flatten=raw.flat_users),
        jobs.ResourceSpec("projects", lambda: landed.read_projects(spark, root), flatten=raw.flat_projects),
        jobs.ResourceSpec("pages", lambda: landed.read_pages(spark, root), key=None, mode=None),
    ]
    return jobs.load_resources(_warehouse(spark), specs, {"key": "id", "mode": "merge"})


def rest_incremental_issues(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Comments of open issues updated since the stored cursor (first run of the incremental job)."""
    return jobs.rest_incremental(_warehouse(spark), landed.read_issues(spark, root),
                                 landed.read_cursors(spark, root), as_of)
