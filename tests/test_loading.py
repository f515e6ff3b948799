"""Scans, flattening and loading jobs on made-up records and against the landed tables."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tracksight import queries as Q
from tracksight import schemas
from tracksight.functions.time import parse_instant
from tracksight.plans import jobs
from tracksight.settings import DEFAULT_AS_OF
from tracksight.sources import landed, normalize


def _page(spark, endpoint, body, status=200):
    return spark.createDataFrame([(1, endpoint, "/", status, dt.datetime(2025, 1, 1), json.dumps(body))],
                                 "page_id long, endpoint string, request_path string, status_code int, fetched_at timestamp, body string")


def test_flattened_names_and_their_collisions(spark):
    rows = spark.createDataFrame([((("x",), [1]), 2)], "fields struct<statusCategory: struct<name: string>, list: array<int>>, n int")
    assert normalize.flatten_records(rows).first().asDict() == {"fields__status_category__name": "x", "n": 2}
    with pytest.raises(ValueError, match="due_date"):
        normalize.flatten_records(spark.createDataFrame([(1, 2)], "dueDate int, due_date int"))


def test_child_rows_know_their_parents(spark):
    issue = {"id": "1", "fields": {"comment": {"comments": [{"id": "c"}]}}, "changelog": {"histories": [
        {"id": "h1", "items": [{"field": "a"}, {"field": "b"}]}, {"id": "h2", "items": []}]}}
    rows = spark.createDataFrame([(json.dumps(i),) for i in (issue, {"id": "2"})], "record string")
    nested = rows.select(F.from_json("record", schemas.LANDED["tracker_issues"]).alias("r")).select("r.*")
    tables = {name: df.orderBy("_pos").collect() for name, df in normalize.split_child_tables(nested).items()}
    histories, items = tables["issues__changelog__histories"], tables["issues__changelog__histories__items"]
    assert [(h["id"], h["_parent_id"], h["_root_id"], h["_pos"]) for h in histories] == [("h1", "1", "1", 0), ("h2", "1", "1", 1)]
    assert [(i["field"], i["_parent_id"], i["_root_id"]) for i in items] == [("a", histories[0]["_row_id"], "1"), ("b", histories[0]["_row_id"], "1")]
    assert len({r["_row_id"] for t in tables.values() for r in t}) == 5
    assert [c["id"] for c in tables["issues__fields__comment__comments"]] == ["c"]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _distinct(df, key):
    return df.select(key).distinct().count()


def test_inventory_health_and_publishing(spark, root):
    wh = Q._built(spark, root, DEFAULT_AS_OF)
    rows = {"dim_projects": _distinct(landed.read_projects(spark, root), "id"), "dim_users": _distinct(landed.read_users(spark, root), "account_id"),
            "fct_issues_details": _distinct(landed.read_issues(spark, root), "id"), "fct_transitions": Q._fct_transitions(spark, root).count(),
            "fct_user_performance": Q._fct_user_performance(spark, root).count()}
    assert {r["table_name"]: r["row_count"] for r in jobs.mart_inventory(wh).collect()} == rows
    health = {(r["check"], r["item"]): (r["value"], r["status"]) for r in jobs.health_monitor(wh, DEFAULT_AS_OF).collect()}
    assert {k[1]: v[0] for k, v in health.items() if k[0] == "inventory"} == rows and health["freshness", "last_update"][0] > 0
    later = {(r["check"], r["item"]): r["status"] for r in jobs.health_monitor(wh, DEFAULT_AS_OF + dt.timedelta(days=3)).collect()}
    assert later["freshness", "last_update"] == "fail"
    for _ in range(2):
        published = {r["name"]: (r["kind"], r["row_count"]) for r in jobs.materialize(wh, "loading_test").collect()}
        assert {k: v for k, v in published.items() if v[0] == "table"} == {k: ("table", v) for k, v in rows.items()}
        assert spark.table("loading_test.dim_users").count() == rows["dim_users"] == spark.table("stg_users").count()


@pytest.mark.parametrize("job, days", [(Q.full_refresh, 5), (Q.issues_only_refresh, 30)])
def test_refresh_loads_what_was_updated_lately(spark, data_dir, job, days):
    root = os.path.join(data_dir, "sf0.01")
    found = {r["table_name"]: r["row_count"] for r in job(spark, root).collect()}
    recent = landed.read_issues(spark, root).where(parse_instant("fields.updated") >= F.lit(str(DEFAULT_AS_OF - dt.timedelta(days=days))).cast("timestamp_ntz"))
    assert found["issues"] == found["stg_issues"] == found["fct_issues_details"] == _distinct(recent, "id") > 0
    assert found["dim_users"] == (_distinct(landed.read_users(spark, root), "account_id") if job is Q.full_refresh else 0)


def test_resources_switches_and_samples(spark, root):
    found = {r["resource"]: (r["write_mode"], r["row_count"]) for r in Q.load_resources(spark, root).collect()}
    assert found == {"issues": ("merge", _distinct(landed.read_issues(spark, root), "id")), "users": ("merge", _distinct(landed.read_users(spark, root), "account_id")),
                     "projects": ("merge", _distinct(landed.read_projects(spark, root), "id")), "pages": ("append", landed.read_pages(spark, root).count())}
    on, off = Q.optional_source(spark, root), Q.optional_source(spark, root, enabled=False)
    assert off.count() == 0 < on.count() and off.dtypes == on.dtypes
    groups = {tuple(r) for r in Q._fct_user_performance(spark, root).select("user_name", "status_category", "assigned_issues").collect()}
    sample = [tuple(r) for r in Q.user_status_sample(spark, root).collect()]
    assert len(sample) == min(50, Q._fct_user_performance(spark, root).count()) and set(sample) <= groups


def test_incremental_comments_belong_to_open_updated_issues(spark, root):
    cursor = max((r for r in landed.read_cursors(spark, root).where("resource = 'issues'").collect()), key=lambda r: r["saved_at"])["last_value"]
    since = spark.createDataFrame([(cursor,)], "v string").select(parse_instant("v")).first()[0] or DEFAULT_AS_OF - dt.timedelta(days=30)
    issues = {r["issue_id"] for r in Q.stg_issues(spark, root).collect() if r["updated_date"] and r["updated_date"] >= since and r["status_category"] not in ("Done", "Itens concluídos")}
    expected = {r["comment_id"] for r in Q.issue_comments(spark, root).collect() if r["issue_id"] in issues}
    assert {r["comment_id"] for r in Q.rest_incremental_issues(spark, root).collect()} == expected
