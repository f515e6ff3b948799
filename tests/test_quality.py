"""Checks find seeded defects, and the suite covers every declared rule."""

import os

from pyspark.sql import functions as F

from tracksight import queries as Q
from tracksight.operators import quality
from tracksight.settings import DEFAULT_AS_OF


def test_every_kind_of_check_finds_its_seeded_defect(spark, data_dir):
    wh = Q._built(spark, os.path.join(data_dir, "sf0.001"), DEFAULT_AS_OF)
    tables = {name: wh.read(name) for name in wh.names()}
    clean = {tuple(r)[:3]: r["failures"] for r in quality.quality_report(quality.failing_rows(tables)).collect()}
    assert len(clean) == 63
    # Made-up defects: a repeated project with an impossible completion, no user keys, an unknown project, blank statuses.
    first = tables["dim_projects"].orderBy("project_id").limit(1).withColumn("completion_percentage", F.lit(150.0))
    n_users, n_issues = tables["dim_users"].count(), tables["fct_issues_details"].count()
    tables["dim_projects"] = tables["dim_projects"].unionByName(first)
    tables["dim_users"] = tables["dim_users"].withColumn("user_key", F.lit(None).cast("string"))
    tables["fct_issues_details"] = tables["fct_issues_details"].withColumns({"project_id": F.lit("none such"), "status": F.lit("   ")})
    failures = quality.failing_rows(tables)
    found = {tuple(r)[:3]: r["failures"] for r in quality.quality_report(failures).collect()}
    assert {rule: n for rule, n in found.items() if n != clean[rule]} == {
        ("dim_projects", "project_key", "unique"): 1, ("dim_users", "user_key", "not_null"): n_users,
        ("fct_issues_details", "project_id", "relationship"): 1, ("dim_projects", "completion_percentage", "range"): 1,
        ("dim_projects", "completion_percentage", "custom"): 1, ("fct_issues_details", "status", "custom"): n_issues}
    assert failures.where("check = 'unique' and table_name = 'dim_projects'").count() == 2
    assert failures.where("check = 'relationship' and table_name = 'fct_issues_details' and column_name = 'project_id'").count() == n_issues

    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(quality.failing_rows(tables, wh.stash)) == rows(failures)
    repeated = quality.repeated_values(tables)
    assert ("dim_projects", "project_key", first.first()["project_key"], 2) in rows(repeated)
    assert "Join" not in repeated._jdf.queryExecution().optimizedPlan().toString()
    assert ("fct_issues_details", "project_id", "none such", n_issues) in rows(quality.orphaned_values(tables))
    # Where there are too many parents to broadcast, foreign keys are counted before they are moved to them.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = quality.orphaned_values(tables)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert 0 <= plan.find("Join LeftAnti") < plan.find("Aggregate")


def test_status_check_counts_only_spaces_as_blank(spark):
    df = spark.createDataFrame([("1", "k1", None), ("2", "k2", ""), ("3", "k3", "  "), ("4", "k4", " Done"),
                                ("5", "k5", "\t")], "issue_id string, issue_key string, status string")
    assert sorted(r["issue_id"] for r in quality.check_issue_status(df).collect()) == ["1", "2", "3"]
