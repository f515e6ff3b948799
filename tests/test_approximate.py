"""Approximate reports stay within their stated error against exact brute-force answers."""

import math
import os
from collections import defaultdict

from tracksight import queries as Q


def test_approx_project_rollup_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    issues = Q.stg_issues(spark, root).select("issue_id", "assignee_id", "project_id").collect()
    project_of = {r["issue_id"]: r["project_id"] for r in issues}
    exact = defaultdict(lambda: [set(), set(), set()])
    for r in issues:
        exact[r["project_id"]][0].add(r["issue_id"])
        if r["assignee_id"] is not None:
            exact[r["project_id"]][1].add(r["assignee_id"])
    for r in Q.stg_changelog(spark, root).select("issue_row_id", "author_id").collect():
        if r["author_id"] is not None:
            exact[project_of[r["issue_row_id"]]][2].add(r["author_id"])
    got = {r["project_id"]: r for r in Q.approx_project_rollup(spark, root).collect()}
    assert set(got) == set(exact)
    for pid, sets in exact.items():
        for name, s in zip(["approx_issues", "approx_assignees", "approx_authors"], sets):
            assert abs(got[pid][name] - len(s)) <= math.ceil(0.05 * len(s)), (pid, name)


def test_status_dwell_quantiles_within_rank_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = (Q.fct_transitions(spark, root).where("transition_field = 'status' AND time_in_previous_status IS NOT NULL")
            .select("project_id", "from_value", "time_in_previous_status").collect())
    groups = defaultdict(list)
    for r in rows:
        groups[(r["project_id"], r["from_value"])].append(r["time_in_previous_status"])
    got = {(r["project_id"], r["from_value"]): r for r in Q.status_dwell_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        v = sorted(values)
        n = len(v)
        assert got[key]["n"] == n
        for q, col in [(0.5, "p50_days"), (0.9, "p90_days")]:
            ok = [i for i, x in enumerate(v) if x == got[key][col]]
            assert any(abs(i - q * (n - 1)) <= 0.01 * n + 1 for i in ok), (key, col)
