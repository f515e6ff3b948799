"""Flat raw tables (as loaded) and staging built from them.

Raw tables are what the loaders keep: one flat row per key for issues, users
and projects (nested objects flattened to ``a__b`` columns) and one child
table per array.  Staging read from raw tables gives the same relations as
staging read from the landed nested rows (``tracksight.operators.staging``);
here the changelog is read from the items, which carry their history's fields,
and marts that need issue context join back to issues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksight.functions.time import date_midnight, parse_instant
from tracksight.operators.staging import STG_CHANGELOG_COLUMNS, project_columns
from tracksight.sources.normalize import flat_columns


def flat_issues(nested: DataFrame) -> DataFrame:
    """Root issue rows flattened (arrays dropped) with ``_row_id`` = id."""
    return nested.select(*flat_columns(nested.select("id", "key", "fields", "changelog")),
                         "load_id", "loaded_at", F.col("id").alias("_row_id"))


def flat_users(landed: DataFrame) -> DataFrame:
    return landed.select("account_id", "display_name", "email_address", "active", "time_zone", "load_id",
                         "loaded_at", F.col("account_id").alias("_row_id"))


def flat_projects(landed: DataFrame) -> DataFrame:
    return landed.select("id", "key", "name", "description", "project_type_key",
                         F.col("lead.accountId").alias("lead__account_id"),
                         F.col("lead.displayName").alias("lead__display_name"),
                         F.col("lead.emailAddress").alias("lead__email_address"),
                         "load_id", "loaded_at", F.col("id").alias("_row_id"))


def stg_issues_from_raw(raw: DataFrame) -> DataFrame:
    p = "fields__"
    return raw.select(
        F.col("id").alias("issue_id"), F.col("key").alias("issue_key"), F.col(p + "summary").alias("summary"),
        F.col(p + "issuetype__name").alias("issue_type"), F.col(p + "issuetype__id").alias("issue_type_id"),
        F.col(p + "status__name").alias("status"), F.col(p + "status__id").alias("status_id"),
        F.col(p + "status__status_category__name").alias("status_category"),
        F.col(p + "priority__name").alias("priority"), F.col(p + "priority__id").alias("priority_id"),
        F.col(p + "assignee__account_id").alias("assignee_id"),
        F.col(p + "assignee__display_name").alias("assignee_name"),
        F.col(p + "assignee__email_address").alias("assignee_email"),
        F.col(p + "reporter__account_id").alias("reporter_id"),
        F.col(p + "reporter__display_name").alias("reporter_name"),
        F.col(p + "reporter__email_address").alias("reporter_email"),
        F.col(p + "project__id").alias("project_id"), F.col(p + "project__key").alias("project_key"),
        F.col(p + "project__name").alias("project_name"),
        parse_instant(p + "created").alias("created_date"), parse_instant(p + "updated").alias("updated_date"),
        parse_instant(p + "resolutiondate").alias("resolution_date"),
        date_midnight(p + "duedate").alias("due_date"), F.col(p + "resolution__name").alias("resolution"),
        F.col("id").alias("_row_id"))


def stg_users_from_raw(raw: DataFrame) -> DataFrame:
    return raw.select("account_id", "display_name", "email_address", "active", "time_zone",
                      F.col("account_id").alias("_row_id"))


def stg_projects_from_raw(raw: DataFrame) -> DataFrame:
    return project_columns(raw)


def stg_changelog_from_raw(histories: DataFrame, items: DataFrame) -> DataFrame:
    """Items with their history, whose fields they carry; item-less histories keep one row.  Nothing is joined or shuffled.

    Issues that were stored before items carried these fields raise an error.
    """
    stored_before = F.raise_error(F.lit("load the issues into a new warehouse: their stored items lack the fields of their history"))
    bare = histories.where(~F.coalesce("has_items", stored_before)).select(
        F.col("_row_id").alias("history_row_id"), F.col("_root_id").alias("issue_row_id"), F.col("id").alias("history_id"),
        F.col("author__account_id").alias("author_id"), parse_instant("created").alias("change_date"))
    changed = items.select(
        F.col("_parent_id").alias("history_row_id"), F.col("_root_id").alias("issue_row_id"), F.col("history__id").alias("history_id"),
        F.col("history__author__account_id").alias("author_id"), parse_instant("history__created").alias("change_date"),
        "field", "from_string", "to_string", F.col("_row_id").alias("item_row_id"), F.col("_pos").alias("item_pos"))
    return changed.unionByName(bare, allowMissingColumns=True).select(*STG_CHANGELOG_COLUMNS, "item_pos")
