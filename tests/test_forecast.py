"""Survival, forecasts, hierarchies and names of their time against plain calculations on made-up tables."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from tracksight.operators import forecast, history
from tracksight.session import Scratch

AS_OF = dt.datetime(2025, 1, 1)
DAY = dt.timedelta(days=1)


def test_survival_with_ties_and_projects_with_open_issues_only(spark):
    rng = random.Random(2)
    issues = [("open", AS_OF - 3 * DAY, None), ("late", AS_OF - DAY, AS_OF + DAY), ("odd", AS_OF, AS_OF - DAY), ("odd", None, AS_OF), (None, AS_OF - 2 * DAY, AS_OF)]
    for _ in range(60):
        created = AS_OF - rng.randint(0, 20) * DAY - dt.timedelta(hours=rng.randint(0, 30))
        issues.append((rng.choice("pq"), created, rng.choice([None, created + rng.randint(0, 12) * dt.timedelta(hours=20)])))
    found = forecast.resolution_survival(spark.createDataFrame(issues, "project_id string, created_date timestamp_ntz, resolution_date timestamp_ntz"), AS_OF)
    times = defaultdict(list)
    for project, created, resolved in issues:
        is_resolved = resolved is not None and resolved <= AS_OF
        if created is not None and (time := (resolved if is_resolved else AS_OF) - created) >= dt.timedelta(0):
            times[project].append((time // DAY, is_resolved))
    expected = {}
    for project, seen in times.items():
        share = 1.0
        for day in sorted({d for d, r in seen if r}):
            at_risk, ended = sum(d >= day for d, _ in seen), sum(d == day and r for d, r in seen)
            share *= 1 - ended / at_risk
            expected[project, day] = (at_risk, ended, pytest.approx(share))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == expected and (None, 2) in expected


def test_expected_days_solve_the_equations(spark):
    rng = random.Random(4)
    steps = ["Open", "In Progress", "Review", "Testing", "Blocked"]
    moves = [(rng.choice(steps), rng.choice([*steps, "Done", "Closed"]), rng.choice([None, 2.5, 0.25]), rng.random() * 9) for _ in range(400)]
    moves += [("Done", "Open", 1.0, 1.0), ("Lost", "Loop", 1.0, 1.0), ("Loop", "Lost", 1.0, 1.0), ("Open", "Lost", 1.0, 1.0), (None, "Done", 1.0, 1.0), ("No stay", "Done", None, None)]
    # Issues that nearly always come back take many steps.
    moves += [("Slow", "Slow", 1.0, None)] * 3000 + [("Slow", "Done", 1.0, None)]
    rows = spark.createDataFrame([("status", *m) for m in moves] + [("priority", "Low", "Done", 1.0, 1.0)],
                                 "transition_field string, from_value string, to_value string, time_in_previous_status double, days_since_creation double")
    found = {r["status"]: tuple(r)[1:] for r in forecast.expected_days_to_done(rows, Scratch(spark, "test")).collect()}

    names = [*steps, "Slow"]
    counted = [(a, b, s if s is not None else c) for a, b, s, c in moves if a in names and b in [*names, "Done", "Closed"]]
    left = np.eye(len(names))
    n = {a: sum(x == a for x, _, _ in counted) for a in names}
    stay = np.array([sum(s for x, _, s in counted if x == a) / n[a] for a in names])
    for a, b, _ in counted:
        if b in names:
            left[names.index(a), names.index(b)] -= 1 / n[a]
    for name, days, mean in zip(names, np.linalg.solve(left, stay), stay):
        assert found.pop(name) == (n[name], pytest.approx(mean), pytest.approx(days, rel=1e-9))
    assert found == {"Done": (0, None, 0.0), "Closed": (0, None, 0.0), "Lost": (0, None, None), "Loop": (0, None, None)}
    assert forecast.expected_days_to_done(rows.limit(0), Scratch(spark, "test")).count() == 0


def test_names_of_their_time(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    versions = [("user", "u", at(3), at(5), "Old"), ("user", "u", at(5), None, "New"), ("project", "u", at(1), None, "P"), ("user", "v", at(9), None, None)]
    known = spark.createDataFrame(versions, "entity string, entity_id string, valid_from_dttm timestamp_ntz, valid_to_dttm timestamp_ntz, name string")
    facts = [(n, who, when) for n, (who, when) in enumerate((w, t) for w in ("u", "v", "x", None) for t in [None, *map(at, range(1, 9))])]
    df = spark.createDataFrame(facts, "n int, who string, day timestamp_ntz")
    found = {r["n"]: (r["person"], r["project"]) for r in history.with_names_of_their_time(df, known, "day", {"person": ("user", "who"), "project": ("project", "who")}).collect()}

    def name(entity, who, when):
        own = [v for v in versions if v[:2] == (entity, who)]
        valid = [v for v in own if when and v[2] <= when and (v[3] is None or when < v[3])] or own[:1]
        return valid[0][4] if valid and when else None

    assert found == {n: (name("user", who, when), name("project", who, when)) for n, who, when in facts}
