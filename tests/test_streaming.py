"""Streaming upserts equal the batch merge, across batch sizes, stops and restarts."""

import datetime as dt
import os

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from tracksight.functions.time import parse_instant
from tracksight.operators import raw, staging
from tracksight.plans.warehouse import Warehouse
from tracksight.sources import landed
from tracksight.streaming import update_rate, upsert


def test_issue_stream_with_restarts_equals_current_issues(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    issues = landed.read_issues(spark, root)
    landing = tmp_path / "landing"
    # Land the runs as separate files, newest runs first so late files arrive out of order.
    runs = sorted((r[0] for r in issues.select("load_id").distinct().collect()), reverse=True)
    groups = [runs[i::3] for i in range(3)]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    checkpoint = str(tmp_path / "checkpoint")
    for i, group in enumerate(groups):
        issues.where(F.col("load_id").isin(group)).coalesce(2).write.parquet(str(landing / f"part={i}"))
        # Each call is a separate start of the job from the same checkpoint.
        upsert.stream_upsert(spark, str(landing), "tracker_issues", wh, checkpoint, max_files=1)
    # A restart with nothing new changes nothing.
    upsert.stream_upsert(spark, str(landing), "tracker_issues", wh, checkpoint)
    got = raw.stg_issues_from_raw(wh.read("issues")).drop("_row_id")
    want = staging.stg_issues(issues).drop("_row_id")
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want.select(*got.columns)), key=repr)
    kids = wh.read("issues__changelog__histories").groupBy("_root_id").count()
    want_kids = (staging.current_issues(issues).select("id", F.size("changelog.histories").alias("n"))
                 .where(F.col("n") > 0))
    assert sorted(spark_rows(kids)) == sorted(spark_rows(want_kids))


@pytest.mark.parametrize("name, key", [("users", "account_id"), ("projects", "id")])
def test_listing_streams_with_restarts_keep_the_latest_listing(spark, data_dir, tmp_path, name, key):
    rows = landed.read_landed(spark, os.path.join(data_dir, "odd"), f"tracker_{name}")
    wh, middle = Warehouse(spark, str(tmp_path / "wh")), F.lit("2024-11-15").cast("timestamp")
    # Later listings arrive first.
    for part, chosen in enumerate([F.col("loaded_at") >= middle, F.col("loaded_at") < middle]):
        rows.where(chosen).coalesce(1).write.parquet(str(tmp_path / "landing" / str(part)))
        upsert.stream_upsert(spark, str(tmp_path / "landing"), f"tracker_{name}", wh, str(tmp_path / "checkpoint"))
    want = rows.groupBy(key).agg(F.max("loaded_at").alias("loaded_at"))
    got = wh.read(name).select(key, "loaded_at")
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)


@pytest.mark.parametrize("max_files", [None, 1])
def test_update_rates_do_not_depend_on_batches(spark, data_dir, tmp_path, max_files):
    issues = landed.read_issues(spark, os.path.join(data_dir, "odd"))
    wh, first = Warehouse(spark, str(tmp_path / "wh"), parts=4), F.crc32("load_id") % 2 == 0
    for part, chosen in enumerate([first, ~first, F.lit(True)]):
        issues.where(chosen).coalesce(2).write.parquet(str(tmp_path / "landing" / str(part)))
        update_rate.count_stream(spark, str(tmp_path / "landing"), wh, str(tmp_path / "checkpoint"), max_files)
    arrived = {}
    for r in issues.select("id", parse_instant("fields.updated").alias("updated"), F.col("loaded_at").cast("timestamp_ntz").alias("at")).collect():
        if r["updated"]:
            key = r["id"], r["updated"]
            arrived[key] = min(arrived.get(key, r["at"]), r["at"])
    expected = {}
    for (_, updated), at in arrived.items():
        counts = expected.setdefault(updated.replace(minute=0, second=0, microsecond=0), [0, 0])
        counts[at - updated > dt.timedelta(hours=24)] += 1
    found = {r["hour"]: [r["updates"], r["late_updates"]] for r in update_rate.updates_per_hour(wh).collect()}
    assert found == expected and any(late for _, late in expected.values())
