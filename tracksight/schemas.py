"""Explicit schemas (Spark DDL) of the landed tables and of the API records.

Reading with a declared schema keeps scans cheap (no inference pass over the
data), lets Parquet prune nested columns, and guarantees that a field missing
from a whole batch still appears as a typed NULL column.
"""

from __future__ import annotations

PERSON = "struct<accountId:string,displayName:string,emailAddress:string>"
NAMED = "struct<id:string,name:string>"

COMMENT = f"struct<id:string,author:{PERSON},body:string,created:string,updated:string>"
ITEM = "struct<field:string,fromString:string,toString:string>"
HISTORY = f"struct<id:string,author:{PERSON},created:string,items:array<{ITEM}>>"

ISSUE_FIELDS = (
    "struct<summary:string,"
    f"issuetype:{NAMED},priority:{NAMED},resolution:{NAMED},"
    "status:struct<id:string,name:string,statusCategory:struct<name:string>>,"
    f"assignee:{PERSON},reporter:{PERSON},"
    "project:struct<id:string,key:string,name:string>,"
    "created:string,updated:string,resolutiondate:string,duedate:string,"
    f"comment:struct<total:int,comments:array<{COMMENT}>>>"
)
CHANGELOG = f"struct<total:int,histories:array<{HISTORY}>>"

# Landed tables: one row per record per run that landed it.
TRACKER_ISSUES = (
    f"id string, key string, fields {ISSUE_FIELDS}, changelog {CHANGELOG}, "
    "load_id string, loaded_at timestamp"
)
TRACKER_USERS = (
    "account_id string, display_name string, email_address string, active boolean, "
    "time_zone string, load_id string, loaded_at timestamp"
)
TRACKER_PROJECTS = (
    "id string, key string, name string, description string, project_type_key string, "
    f"lead {PERSON}, load_id string, loaded_at timestamp"
)
API_PAGES = (
    "page_id bigint, endpoint string, request_path string, status_code int, "
    "fetched_at timestamp, body string"
)
SYNC_CURSORS = (
    "resource string, cursor_path string, last_value string, saved_at timestamp"
)

LANDED = {
    "tracker_issues": TRACKER_ISSUES,
    "tracker_users": TRACKER_USERS,
    "tracker_projects": TRACKER_PROJECTS,
    "api_pages": API_PAGES,
    "sync_cursors": SYNC_CURSORS,
}

# API record layouts (camelCase, as the tracker returns them).  `active` and
# numeric custom fields arrive with varying JSON types, so they are read as
# text and typed afterwards.
API_USER = (
    "accountId string, accountType string, displayName string, emailAddress string, "
    "active string, timeZone string"
)
API_PROJECT = (
    "id string, key string, name string, description string, projectTypeKey string, "
    "lead struct<accountId:string,displayName:string,emailAddress:string,active:string>, "
    "archived boolean"
)
API_ISSUE = (
    f"id string, key string, fields {ISSUE_FIELDS}, changelog {CHANGELOG}"
)
