"""Histories over time equal a plain day-by-day reading; versions are worked out by hand."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracksight import queries as Q
from tracksight.functions import columns as C
from tracksight.functions.time import parse_instant
from tracksight.operators import history, staging
from tracksight.settings import DEFAULT_AS_OF, DEFAULT_SETTINGS
from tracksight.sources import landed


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_cumulative_flow_equals_looking_at_every_issue_on_every_day(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    moves = {}
    for r in Q.stg_changelog(spark, root).where("field = 'status' and change_date is not null").collect():
        # Two status changes in one history have no order here; such issues are left out below.
        moves.setdefault(r["issue_row_id"], []).append((r["change_date"], r["history_id"] or "", r["from_string"], r["to_string"]))
    ambiguous = {i for i, rows in moves.items() if len({m[:2] for m in rows}) < len(rows)}
    statuses = {s for rows in moves.values() for m in rows for s in m[2:]}
    issues = [r for r in Q.stg_issues(spark, root).collect() if r["created_date"]]
    statuses |= {r["status"] for r in issues}
    named = spark.createDataFrame([(s,) for s in statuses], "s string").select("s", C.workflow_stage(F.lit("status"), F.col("s")))
    stages = dict(named.collect())
    want, last = Counter(), DEFAULT_AS_OF.date()
    for r in issues:
        if r["issue_id"] in ambiguous:
            continue
        rows = sorted(moves.get(r["issue_id"], []), key=lambda m: m[:2])
        day = r["created_date"].date()
        while day <= last:
            before = [m for m in rows if m[0].date() <= day]
            status = before[-1][3] if before else rows[0][2] if rows else r["status"]
            want[r["project_id"], day, stages[status]] += 1
            day += dt.timedelta(days=1)
    kept = landed.read_issues(spark, root).where(~F.col("id").isin(*ambiguous, "none"))
    got = {(r["project_id"], r["day"], r["workflow_stage"]): r["issues"]
           for r in history.cumulative_flow(kept, DEFAULT_AS_OF).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_figures_of_a_day_equal_those_of_the_rows_landed_until_then(spark, data_dir, folder):
    issues = landed.read_issues(spark, os.path.join(data_dir, folder))
    typed = staging.issue_columns(issues.withColumn("_updated", parse_instant("fields.updated")), ["loaded_at", "load_id"])
    rows = [r for r in typed.withColumn("took", C.days_to_resolution()).collect() if r["loaded_at"]]
    lowest = dt.datetime.min
    want = {}
    for day in {r["loaded_at"].date() for r in rows}:
        current = {}
        for r in rows:
            order = (r["updated_date"] or lowest, r["loaded_at"], r["load_id"] or "")
            if r["loaded_at"].date() <= day and (r["issue_id"] not in current or order > current[r["issue_id"]][0]):
                current[r["issue_id"]] = order, r
        projects, midnight = {}, dt.datetime.combine(day, dt.time())
        for _, r in current.values():
            projects.setdefault(r["project_id"], []).append(r)
        for project, own in projects.items():
            done = sum(r["status_category"] in DEFAULT_SETTINGS.project_done_labels for r in own)
            late = sum(r["due_date"] is not None and (r["resolution_date"] or midnight) > r["due_date"] for r in own)
            took = [r["took"] for r in own if r["took"] is not None]
            want[day, project] = (len(own), done, pytest.approx(done / len(own) * 100), late, len(took),
                                  pytest.approx(sum(took) / len(took)) if took else None)
    found = history.kpi_history(issues).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == want and len(found) == len(want)


def test_a_replayed_version_never_comes_back_and_a_moved_issue_counts_once(spark, data_dir):
    """The versions are made up for the test: moved to another project, replayed late, then due and resolved."""
    schema = landed.read_issues(spark, os.path.join(data_dir, "odd")).schema
    def version(day, project, updated, **fields):
        row = dict.fromkeys(schema.names) | {"id": "1", "loaded_at": dt.datetime(2024, 10, day, 2, tzinfo=dt.timezone.utc)}
        return row | {"fields": {"project": {"id": project}, "created": "2024-10-01T00:00:00.000Z", "updated": f"2024-10-{updated:02}T00:00:00.000Z", **fields}}
    rows = [version(2, "a", 1), version(4, "b", 3, duedate="2024-10-05"), version(5, "a", 1), version(6, "a", 1),
            version(8, "b", 7, duedate="2024-10-05", resolutiondate="2024-10-04T00:00:00.000Z")]
    found = history.kpi_history(spark.createDataFrame(rows, schema)).orderBy("day").collect()
    assert [(r["day"].day, r["project_id"], r["total_issues"], r["overdue_issues"], r["avg_days_to_resolution"]) for r in found] == [
        (2, "a", 1, 0, None), (4, "b", 1, 0, None), (5, "b", 1, 0, None), (6, "b", 1, 1, None), (8, "b", 1, 0, 3.0)]


def test_velocity_fills_empty_weeks_and_stops_at_the_present_one(spark):
    rows = spark.createDataFrame([("a", "2024-12-10 10:00:00", 2.0), ("a", "2024-12-15 23:59:59", None), ("a", "2025-01-03 00:00:00", -4.0),
                                  ("a", "2025-01-06 00:00:00", 1.0), ("b", "2025-02-01 00:00:00", 1.0), (None, "2024-12-30 00:00:00", None),
                                  ("c", None, None)], "project_id string, at string, days_to_resolution double")
    rows = rows.withColumn("resolution_date", F.col("at").cast("timestamp_ntz"))
    got = {tuple(r) for r in history.project_velocity(rows, DEFAULT_AS_OF).collect()}
    day = dt.date
    assert got == {("a", day(2024, 12, 9), 2, 2.0), ("a", day(2024, 12, 16), 0, None), ("a", day(2024, 12, 23), 0, None),
                   ("a", day(2024, 12, 30), 1, -4.0), (None, day(2024, 12, 30), 1, None)}


def test_a_version_starts_when_any_attribute_changes(spark):
    # Made-up listings: an exact repeat, a change, a return to earlier values, and a null that stays null.
    rows = [("u", "Ann", None, 1), ("u", "Ann", None, 1), ("u", "Ann", None, 2), ("u", "ANN", None, 3), ("u", "Ann", None, 4), ("v", None, None, 1)]
    users = spark.createDataFrame(rows, "account_id string, display_name string, email_address string, day int").select(
        "*", F.lit(True).alias("active"), F.lit("UTC").alias("time_zone"), F.make_timestamp(F.lit(2024), F.lit(10), F.col("day"), F.lit(2), F.lit(0), F.lit(0)).alias("loaded_at"))
    got = sorted((r["account_id"], r["version"], r["display_name"], r["valid_from_dttm"].day, r["valid_to_dttm"] and r["valid_to_dttm"].day, r["is_current"])
                 for r in history.user_versions(users).collect())
    assert got == [("u", 1, "Ann", 1, 3, False), ("u", 2, "ANN", 3, 4, False), ("u", 3, "Ann", 4, None, True), ("v", 1, None, 1, None, True)]
