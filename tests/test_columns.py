"""Hand-worked values of the derived columns at the date boundaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracksight.functions.time import parse_instant
from tracksight.operators import enrich, marts

AS_OF = dt.datetime(2024, 3, 31, 12, 0, 0)


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def issues(spark):
    rows = [
        # issue, category, assignee, reporter, created, updated, resolved, due
        ("A-1", "Done", "u1", "u2", "2024-03-01", "2024-03-03 12:00", "2024-03-03 12:00", "2024-03-03"),
        ("A-2", "To Do", "u1", "u2", "2024-03-24", "2024-03-24", None, "2024-03-31"),
        ("B-1", "In Progress", "u3", "u2", "2024-02-29", "2024-03-10", None, "2024-03-21"),
        ("B-2", "Itens concluídos", None, "ghost", "2023-12-31", "2024-01-01 06:00", "2024-01-01 06:00", None),
    ]
    data = [(i, c, a, r, ts(cr), ts(up), ts(re), ts(du)) for i, c, a, r, cr, up, re, du in rows]
    return spark.createDataFrame(data, "issue_id string, status_category string, assignee_id string, "
                                       "reporter_id string, created_date timestamp_ntz, updated_date timestamp_ntz, "
                                       "resolution_date timestamp_ntz, due_date timestamp_ntz")


def test_durations_and_buckets(issues):
    got = {r["issue_id"]: r for r in enrich.with_classes(enrich.with_durations(issues, AS_OF), AS_OF).collect()}
    assert got["A-1"]["days_to_resolution"] == 2.5 and got["A-1"]["days_since_creation"] == 2.5
    assert got["A-1"]["is_overdue"] is True and got["A-1"]["days_overdue"] is None
    assert got["A-2"]["days_to_resolution"] is None and got["A-2"]["days_since_creation"] == 0
    assert got["A-2"]["is_overdue"] is False
    assert got["B-1"]["days_since_creation"] == 10 and got["B-1"]["is_overdue"] is True
    assert got["B-1"]["days_overdue"] == 10
    assert got["B-2"]["days_to_resolution"] == 1.25 and got["B-2"]["is_overdue"] is False
    assert [got[k]["age_bucket"] for k in ["A-1", "A-2", "B-1", "B-2"]] == [
        "This Month", "This Week", "Last 3 Months", "Older"]
    assert [got[k]["time_period"] for k in ["A-1", "A-2", "B-1", "B-2"]] == [
        "Current Month", "Current Month", "Last Month", "Older"]


def test_activity_status(spark, issues):
    users = spark.createDataFrame(
        [("u1", "One", None, True, "UTC"), ("u2", "Two", None, True, "UTC"), ("u3", "Three", None, None, "UTC"),
         ("u4", "Four", None, True, "UTC"), ("u5", "Five", None, False, "UTC")],
        "account_id string, display_name string, email_address string, active boolean, time_zone string")
    full = issues.withColumns({"project_id": F.lit("p"), "issue_type": F.lit("Task"), "priority": F.lit("Low")})
    got = {r["account_id"]: r["activity_status"] for r in marts.dim_users(users, full, AS_OF).collect()}
    assert got == {"u1": "Recent Activity", "u2": "Inactive", "u3": "Active", "u4": "No Activity",
                   "u5": "Inactive"}


@pytest.mark.parametrize("text,expected", [
    ("2024-03-01T10:30:00.000-0300", "2024-03-01 13:30:00"),
    ("2024-03-01T10:30:00Z", "2024-03-01 10:30:00"),
    ("2024-03-01T10:30:00.5+05:30", "2024-03-01 05:00:00.500000"),
    ("2024-03-01T10:30:00", "2024-03-01 10:30:00"),
    ("", None), ("not a time", None), (None, None),
])
def test_parse_instant_ignores_session_zone(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = spark.createDataFrame([(text,)], "t string").select(parse_instant("t").alias("x")).first()["x"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == (None if expected is None else dt.datetime.fromisoformat(expected))
