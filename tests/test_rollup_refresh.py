"""Rollups kept current by deltas equal rollups of everything, whatever the loads."""

import os

import pytest
from pyspark.sql import functions as F

from tracksight import queries as Q
from tracksight.operators import rollups, staging
from tracksight.plans.rollup_refresh import refresh_rollups
from tracksight.plans.warehouse import Warehouse
from tracksight.sources import landed


def _full(issues):
    """``(rollup, group_id): values`` built from all rows at once."""
    stg = staging.stg_issues(issues)
    projects = {("project", r["project_id"]): (r["total_issues"], r["completed_issues"], None, r["first_issue_date"], r["last_issue_update"])
                for r in rollups.project_rollup(stg).collect()}
    return projects | {("assignee", r["assignee_id"]): tuple(r)[1:] for r in rollups.assignee_rollup(stg).collect()}


def _stored(wh):
    return {(name, r["group_id"]): tuple(r)[1:] for name in ("project", "assignee") for r in wh.read(f"{name}_rollup").collect()}


def _changes(before, after):
    expected = {}
    for key in before.keys() | after.keys():
        if before.get(key) != after.get(key):
            action = "inserted" if key not in before else "updated" if key in after else "deleted"
            expected[key] = (action, *(after.get(key) or (None,) * 5))
    return expected


def test_loads_in_any_order_and_replays(spark, data_dir, tmp_path):
    issues = landed.read_issues(spark, os.path.join(data_dir, "odd"))
    wh, seen, before = Warehouse(spark, str(tmp_path), parts=8), F.lit(False), {}
    at = lambda day: F.col("loaded_at") >= F.lit(day).cast("timestamp")
    for load in [~at("2024-11-10"), at("2024-12-20"), ~at("2024-12-20"), F.lit(True)]:
        found = {tuple(r)[:2]: tuple(r)[2:] for r in refresh_rollups(wh, issues.where(load)).collect()}
        seen = seen | load
        after = _full(issues.where(seen))
        assert _stored(wh) == after
        assert found == _changes(before, after)
        before = after
    assert found == {}


def test_issues_that_move_and_leave_groups_empty(spark, tmp_path):
    """Made-up issues: the oldest leaves its project, and another takes the only one of a person."""
    ddl = ("id string, fields struct<updated: string, created: string, project: struct<id: string>, assignee: struct<accountId: string>, "
           "status: struct<statusCategory: struct<name: string>>>, loaded_at timestamp, load_id string")

    def landed_rows(*rows):
        return spark.createDataFrame([(i, (f"2024-0{m}-09T00:00:00.000Z", f"2024-01-0{c}T00:00:00.000Z", (p,), (a,), (("Done",),)), None, "x") for i, m, c, p, a in rows], ddl)

    wh = Warehouse(spark, str(tmp_path), parts=2)
    first = [("1", 2, 1, "p", "ann"), ("2", 3, 2, "p", "bob"), ("3", 2, 3, "p", None), ("4", 2, 4, None, "ann")]
    refresh_rollups(wh, landed_rows(*first))
    found = {tuple(r)[:2]: r for r in refresh_rollups(wh, landed_rows(("1", 4, 1, "q", "ann"), ("2", 4, 2, "p", "ann"), ("3", 1, 9, "z", "old"))).collect()}
    assert {k: (r["action"], r["issues"], r["projects_count"], r["first_date"] and r["first_date"].day, r["last_date"] and r["last_date"].month) for k, r in found.items()} == {
        ("project", "p"): ("updated", 2, None, 2, 4), ("project", "q"): ("inserted", 1, None, 1, 4),
        ("assignee", "ann"): ("updated", 3, 2, 1, 4), ("assignee", "bob"): ("deleted", None, None, None, None)}


def test_a_failed_refresh_keeps_the_rollups(spark, data_dir, tmp_path):
    issues = landed.read_issues(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, str(tmp_path))
    refresh_rollups(wh, issues.where("loaded_at < '2024-12-01'"))
    before = _stored(wh)
    with pytest.raises(Exception, match="lost"):
        refresh_rollups(wh, issues.withColumn("load_id", F.raise_error(F.lit("lost")).cast("string")))
    assert _stored(wh) == before
    assert Q.rollup_refresh(spark, os.path.join(data_dir, "sf0.01")).count() > 0
