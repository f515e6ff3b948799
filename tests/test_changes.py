"""Results worked out by hand on small made-up inputs: performance, reopenings, records."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from tracksight.operators import marts, merge, reports

AS_OF = dt.datetime(2025, 1, 1)


def test_user_performance(spark):
    """Two issues of one person, one done in 2 days; the other is overdue. They reported one and made three changes."""
    day = lambda d: dt.datetime(2024, 12, d)
    issues = spark.createDataFrame([
        ("1", "ann", "ann", "p", "P", "Pro", "Done", "Bug", "High", day(1), day(4), day(3), day(5)),
        ("2", "ann", "bob", "p", "P", "Pro", "Done", "Task", "Low", day(2), day(9), None, day(6)),
        ("3", None, "bob", "p", "P", "Pro", "Done", "Task", "Low", day(2), day(9), None, None)],
        "issue_id string, assignee_id string, reporter_id string, project_id string, project_key string, project_name string, "
        "status_category string, issue_type string, priority string, created_date timestamp_ntz, updated_date timestamp_ntz, "
        "resolution_date timestamp_ntz, due_date timestamp_ntz")
    changes = spark.createDataFrame([("ann", "1", "status"), ("ann", "1", "status"), ("ann", "2", "priority"), ("bob", "1", "status")],
                                    "author_id string, issue_row_id string, field string")
    users = spark.createDataFrame([("ann", "Ann", "ann@example.com", True)],
                                  "account_id string, display_name string, email_address string, active boolean")
    rows = [r.asDict() for r in marts.fct_user_performance(issues, changes, users, AS_OF).collect()]
    total = lambda c: sum(r[c] for r in rows)
    assert {r["user_name"] for r in rows} == {"Ann"}
    assert (total("assigned_issues"), total("completed_issues"), total("bug_count"), total("high_priority_issues")) == (2, 2, 1, 1)
    assert {r["avg_days_to_resolution"] for r in rows} <= {2.0, None}
    assert {(r["reported_issues"], r["activity_fields_changed"], r["status_changes"]) for r in rows} == {(1, 2, 1)}


def test_reopen_rate(spark):
    issues = spark.createDataFrame([("1", "p"), ("2", "p"), ("3", "p"), ("4", None)], "issue_id string, project_id string")
    moves = spark.createDataFrame([("1", "status", "Done", "Open"), ("1", "status", "Closed", "Blocked"), ("2", "status", "Done", None),
                                   ("3", "status", "done", "Open"), ("4", "status", "Open", "Done"), ("3", "priority", "Done", "Open")],
                                  "issue_id string, transition_field string, from_value string, to_value string")
    found = {r.project_id: tuple(r)[1:] for r in reports.reopen_rate(issues, moves).collect()}
    assert found == {"p": (3, 2, 1, pytest.approx(100 / 3)), None: (1, 1, 0, 0.0)}


def _records(spark, *values):
    return spark.createDataFrame([(i, json.dumps(v)) for i, v in enumerate(values)], "pos int, record string")


def test_newer_version_in_the_same_load_replaces_children(spark):
    row = lambda updated: spark.createDataFrame([("1", updated, "t", "run")], "id string, fields__updated string, loaded_at string, load_id string")
    assert merge.replaced_keys(row("a"), row("b"), "id").collect() == [("1",)]
    assert merge.replaced_keys(row("a"), row("a"), "id").collect() == []


def test_the_greatest_mark_of_one_time_counts(spark):
    at = dt.datetime(2025, 1, 1)
    marks = [("issues", v, at) for v in ("2024-12-30T00:00:00.000Z", "2024-12-31T00:00:00.000Z", None)] + [("issues", "2025-06-01T00:00:00.000Z", at - dt.timedelta(1))]
    for rows in (marks, marks[::-1]):
        saved = spark.createDataFrame(rows, "resource string, last_value string, saved_at timestamp").coalesce(1)
        assert merge.stored_cursor(saved, "issues", AS_OF).first()[0] == dt.datetime(2024, 12, 31)
