"""Rollups, dimensions and their reports on small made-up tables, with rows worked out by hand."""

import datetime as dt

import pytest

from tracksight.operators import marts, quality, reports, rollups

CLOSED = "Itens concluídos"


def day(n):
    return dt.datetime(2024, 1, n)


def by_first(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.fixture(scope="module")
def issues(spark):
    rows = [("1", "p", "ann", "bob", "Done", day(1), day(5)), ("2", "p", "ann", "bob", CLOSED, day(2), day(9)), ("3", "p", None, "ann", "To Do", day(3), day(3)),
            ("4", "q", "ann", None, CLOSED, day(4), day(6)), ("5", None, "bob", "bob", "Done", None, day(7))]
    return spark.createDataFrame(rows, "issue_id string, project_id string, assignee_id string, reporter_id string, status_category string, "
                                       "created_date timestamp_ntz, updated_date timestamp_ntz")


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([("ann", "Ann", "ann@example.com", True, "UTC"), ("bob", "Bob", None, False, None), ("new", "New", None, None, None)],
                                 "account_id string, display_name string, email_address string, active boolean, time_zone string")


@pytest.fixture(scope="module")
def projects(spark, issues, users):
    rows = [("P", "p", "Pro", "ann", "Ann then", None, None, None, None), ("Q", "q", "Qua", None, None, None, None, None, None),
            ("E", "e", "Empty", "unknown", "Zed", None, None, None, None)]
    listed = spark.createDataFrame(rows, "project_key string, project_id string, project_name string, project_lead_id string, project_lead_name string, "
                                         "description string, project_type_key string, api_issue_count long, last_issue_update_time timestamp_ntz")
    return marts.dim_projects(listed, issues, users, day(10)).cache()


def test_issue_rollups(issues):
    assert by_first(rollups.project_rollup(issues)) == {"p": (3, 1, day(1), day(9)), "q": (1, 1, day(4), day(6)), None: (1, 0, None, day(7))}
    people = rollups.assignee_rollup(issues)
    assert by_first(people) == {"ann": (3, 1, 2, day(1), day(9)), "bob": (1, 1, 0, None, day(7))}
    assert by_first(rollups.completion_rate(people)) == {"ann": (3, 1, pytest.approx(100 / 3)), "bob": (1, 1, 100.0)}
    assert by_first(rollups.reporter_rollup(issues)) == {"bob": (3, day(1), day(2)), "ann": (1, day(3), day(3))}
    assert by_first(rollups.reporter_outcomes(issues)) == {"bob": (3, 2), "ann": (1, 0)}


def test_changelog_rollups(spark):
    """One history holds the same field twice, one has no items, one no author."""
    rows = [("1", "h1", "ann", "status", day(1)), ("1", "h1", "ann", "status", day(1)), ("1", "h1", "ann", "assignee", day(1)), ("1", "h2", "bob", "priority", day(2)),
            ("2", "h3", "ann", "status", day(3)), ("2", "h4", "ann", None, day(4)), ("3", "h5", None, "status", day(5))]
    changes = spark.createDataFrame(rows, "issue_row_id string, history_id string, author_id string, field string, change_date timestamp_ntz")
    assert by_first(rollups.author_activity(changes)) == {"ann": (2, 2), "bob": (1, 0)}
    assert by_first(rollups.issue_change_counts(changes)) == {"1": (2, 1, 1, day(1), day(2)), "2": (2, 1, 0, day(3), day(4)), "3": (1, 1, 0, day(5), day(5))}


def test_project_dimension_and_reports(projects):
    found = projects.select("project_id", "total_issues", "completed_issues", "completion_percentage", "project_status_category", "project_lead", "lead_display_name",
                            "first_issue_date", "last_issue_update", "valid_from_dttm", "is_current")
    third = pytest.approx(100 / 3)
    assert by_first(found) == {"p": (3, 1, third, "Active", "Ann then", "Ann", day(1), day(9), day(10), True),
                               "q": (1, 1, 100.0, "Completed", None, None, day(4), day(6), day(10), True),
                               "e": (0, 0, 0.0, "New", "Zed", None, None, None, day(10), True)}
    assert [tuple(r) for r in reports.top_projects(projects).collect()] == [("Pro", 3), ("Qua", 1), ("Empty", 0)]
    assert [r["project_name"] for r in reports.project_progress(projects).collect()] == ["Qua", "Pro", "Empty"]
    assert by_first(reports.project_status_mix(projects)) == {"Active": (1,), "Completed": (1,), "New": (1,)}
    assert reports.avg_project_completion(projects).first()[0] == pytest.approx(400 / 9)
    assert {k: v[-1] for k, v in by_first(reports.completion_kpi_bands(projects)).items()} == {"p": "orange", "q": "green", "e": "red"}
    assert quality.check_project_completion(projects).count() == 0
    over = projects.withColumn("completion_percentage", projects["completion_percentage"] * 1.2)
    assert [r["project_id"] for r in quality.check_project_completion(over).collect()] == ["q"]


def test_user_dimension(users, issues):
    found = marts.dim_users(users, issues, day(10)).select("user_id", "assigned_issues", "reported_issues", "completed_issues", "completion_rate", "projects_count",
                                                           "first_assignment_date", "last_activity_date", "activity_status")
    assert by_first(found) == {"ann": (3, 1, 1, pytest.approx(100 / 3), 2, day(1), day(9), "Recent Activity"), "bob": (1, 3, 1, 100.0, 0, None, day(7), "Inactive"),
                               "new": (0, 0, 0, 0.0, 0, None, None, "No Activity")}
