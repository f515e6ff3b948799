"""Warehouse jobs: flat raw tables give the same marts as nested input; merges are idempotent."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from compare import spark_rows
from tracksight import queries as Q
from tracksight.operators import merge
from tracksight.plans import jobs
from tracksight.plans.warehouse import Warehouse
from tracksight.settings import DEFAULT_AS_OF
from tracksight.sources import landed


def _files(wh):
    """Every data file of the tables with its time of writing."""
    return {str(f): f.stat().st_mtime_ns for f in Path(wh.root, "tables").rglob("*.parquet")}


def _same(a, b):
    assert a.columns == b.columns
    ka = sorted(spark_rows(a), key=repr)
    kb = sorted(spark_rows(b), key=repr)
    assert ka == kb


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def loaded(spark, root, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    jobs.extract_load(wh, landed.read_issues(spark, root), landed.read_users(spark, root), landed.read_projects(spark, root))
    jobs.transform_marts(wh, DEFAULT_AS_OF)
    return wh


@pytest.mark.parametrize("mart", jobs.MARTS)
def test_marts_from_raw_tables_equal_marts_from_landed(spark, root, loaded, mart):
    _same(loaded.read(mart), getattr(Q, mart)(spark, root))


def test_changelog_from_raw_tables_keeps_its_row_ids(spark, root, loaded):
    _same(loaded.read("stg_changelog").drop("item_pos"), Q.stg_changelog(spark, root))


def test_the_changelog_is_read_from_raw_tables_without_a_shuffle(loaded):
    changelog = jobs.staging_from_raw(loaded)["stg_changelog"]
    assert changelog.where("field is null").count() > 0
    assert "Exchange" not in changelog._jdf.queryExecution().executedPlan().toString()


def test_issues_stored_without_their_histories_fields_are_not_read_as_a_changelog(loaded):
    histories, items = loaded.read("issues__changelog__histories"), loaded.read(jobs.ITEMS_TABLE)
    with pytest.raises(Exception, match="new warehouse"):
        jobs.raw.stg_changelog_from_raw(histories.withColumn("has_items", F.lit(None).cast("boolean")), items).collect()


def test_loading_in_batches_equals_one_load(spark, root, tmp_path):
    issues = landed.read_issues(spark, root)
    users = landed.read_users(spark, root)
    projects = landed.read_projects(spark, root)
    one = Warehouse(spark, str(tmp_path / "one"))
    jobs.extract_load(one, issues, users, projects)
    many = Warehouse(spark, str(tmp_path / "many"))
    cut1, cut2 = "2024-11-01", "2024-12-01"
    ts = F.col("loaded_at")
    # Later loads first, then earlier ones, then everything again (a replay).
    for lo, hi in [(cut2, None), (None, cut1), (cut1, cut2), (None, None)]:
        cond = F.lit(True)
        if lo:
            cond = cond & (ts >= F.lit(lo).cast("timestamp"))
        if hi:
            cond = cond & (ts < F.lit(hi).cast("timestamp"))
        jobs.extract_load(many, issues.where(cond), users.where(cond), projects.where(cond))
    for name in jobs.RAW_TABLES:
        cols = [c for c in one.read(name).columns if c not in ("load_id", "loaded_at")]
        _same(one.read(name).select(*cols), many.read(name).select(*cols))


def test_failed_load_keeps_previous_tables(spark, root, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.extract_load(wh, users=landed.read_users(spark, root))
    before = _files(wh)
    # The users are written before reading the issues fails.
    broken = landed.read_issues(spark, root).withColumn("id", F.raise_error(F.lit("lost connection")).cast("string"))
    with pytest.raises(Exception, match="lost connection"):
        jobs.extract_load(wh, broken, landed.read_users(spark, root).limit(1))
    assert _files(wh) == before
    jobs.extract_load(wh, landed.read_issues(spark, root))
    assert wh.read("issues").count() == Q.stg_issues(spark, root).count()


def test_a_failed_mart_keeps_all_marts(spark, root, loaded, monkeypatch):
    before = _files(loaded)
    broken = lambda *args, **kwargs: spark.range(1).select(F.raise_error(F.lit("no space")).alias("x"))
    monkeypatch.setattr(jobs.marts, "fct_transitions", broken)
    with pytest.raises(Exception, match="no space"):
        jobs.transform_marts(loaded, DEFAULT_AS_OF)
    assert _files(loaded) == before


def test_incremental_refresh_equals_a_full_build_and_rewrites_only_touched_parts(spark, root, tmp_path):
    issues = landed.read_issues(spark, root)
    is_new = F.col("loaded_at") >= F.lit("2024-12-27").cast("timestamp")
    wh = Warehouse(spark, str(tmp_path), parts=64)
    jobs.incremental_refresh(wh, issues.where(~is_new), DEFAULT_AS_OF)
    before = _files(wh)
    got = {r["issue_id"]: tuple(r)[1:] for r in jobs.incremental_refresh(wh, issues.where(is_new), DEFAULT_AS_OF).collect()}

    old, now = {r["id"] for r in issues.where(~is_new).select("id").collect()}, Q.staging.current_issues(issues)
    facts = lambda rows: {r[0]: r[1] for r in Q.marts.fct_transitions(
        Q.staging.changes_with_issue_nested(rows), DEFAULT_AS_OF).groupBy("issue_id").count().collect()}
    n_before, n_after = facts(issues.where(~is_new)), facts(issues)
    want = {r["id"]: ("updated" if r["id"] in old else "inserted", n_before.get(r["id"], 0), n_after.get(r["id"], 0))
            for r in now.where(is_new).select("id").collect()}
    assert got == want
    _same(wh.read("fct_transitions"), Q._fct_transitions(spark, root))
    touched = {f"_part={p}" for p in wh.parts_of(issues.where(is_new), "id")}
    unchanged = {f for f, time in _files(wh).items() if before.get(f) == time and "/fct_transitions/" in f}
    assert {Path(f).parent.name for f in before if "/fct_transitions/" in f} - touched == {Path(f).parent.name for f in unchanged} != set()
    assert jobs.incremental_refresh(wh, issues.where(is_new), DEFAULT_AS_OF).count() == 0
    assert wh.remove_steps() > 0
    _same(wh.read("fct_transitions"), Q._fct_transitions(spark, root))


def test_a_publish_that_was_cut_off_is_finished_by_the_next_job(spark, tmp_path, monkeypatch):
    rows = spark.range(40).selectExpr("id", "id % 3 as x")
    wh = Warehouse(spark, str(tmp_path), parts=4)
    wh.write_parts("roots", rows, "id", {0, 1, 2, 3})
    wh.write_parts("children", rows, "id", {0, 1, 2, 3})
    wh.write("whole", rows)
    wh.append("log", spark.range(1))
    wh.publish()
    part = wh.parts_of(rows.where("id = 7"), "id")
    wh.write_parts("roots", wh.read("roots", part, "id").withColumn("new", F.lit(1)), "id", part)
    wh.write_parts("children", rows.limit(0), "id", part)
    wh.write("whole", rows.limit(5))
    wh.append("log", spark.range(2))

    def cut_off(self, change):
        if change.name != "roots":
            raise OSError("machine lost")
        overwrite(self, change)

    overwrite = Warehouse._overwrite
    monkeypatch.setattr(Warehouse, "_overwrite", cut_off)
    with pytest.raises(OSError):
        wh.publish()
    monkeypatch.undo()
    for _ in range(2):
        again = Warehouse(spark, str(tmp_path), parts=4)
        gone = {r["id"] for r in again.read("roots").where("new = 1").collect()}
        assert 7 in gone and again.read("roots").count() == 40
        assert {r["id"] for r in again.read("children").collect()} == set(range(40)) - gone
        assert (again.read("whole").count(), again.read("log").count()) == (5, 3)


def test_whole_tables_can_become_ones_in_parts_and_back(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), parts=4)
    rows = spark.range(20)
    for write in [lambda: wh.write("t", rows), lambda: wh.write_parts("t", rows.where("id = 1"), "id", wh.parts_of(rows.where("id = 1"), "id")),
                  lambda: wh.write("t", wh.read("t"))]:
        write()
        wh.publish()
    assert 1 <= wh.read("t").count() < 20 and wh.read("t").columns == ["id"] and not wh.is_in_parts("t")


def test_new_tables_are_moved_into_place_also_after_a_cut(spark, tmp_path, monkeypatch):
    rows = spark.range(40)
    wh = Warehouse(spark, str(tmp_path), parts=4)
    wh.write_parts("roots", rows, "id", {0, 1, 2, 3})
    wh.write("whole", rows)
    note = Warehouse._note

    def cut_off(self, changes):
        if not changes:
            raise OSError("machine lost")
        note(self, changes)

    monkeypatch.setattr(Warehouse, "_note", cut_off)
    with pytest.raises(OSError):
        wh.publish()
    monkeypatch.undo()
    again = Warehouse(spark, str(tmp_path), parts=4)
    assert (again.read("roots").count(), again.read("whole").count()) == (40, 40)
    assert list(Path(wh.root, "steps").rglob("*.parquet")) == []


def test_kept_rows_stay_with_new_columns_beside_them(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), parts=4)
    wh.write_parts("t", spark.createDataFrame([("1", "a"), ("2", "b"), (None, "c")], "id string, x string"), "id", {0, 1, 2, 3})
    wh.publish()
    batch = spark.createDataFrame([("n", "2"), ("n", None), ("n", "3")], "new string, id string")
    kept, known = merge.split_by_keys(wh.read("t"), batch, "id")
    assert {r["x"] for r in known.collect()} == {"b", "c"}
    back = wh.write_parts("t", batch, "id", {0, 1, 2, 3}, kept=kept)
    assert back.columns == ["id", "x", "new"]
    wh.publish()
    assert {tuple(r) for r in wh.read("t").select("id", "x", "new").collect()} == {("1", "a", None), ("2", None, "n"), (None, None, "n"), ("3", None, "n")}


def test_a_later_load_does_not_shuffle_what_is_stored(spark, root, tmp_path, monkeypatch):
    issues = landed.read_issues(spark, root)
    wh = Warehouse(spark, str(tmp_path), parts=4)
    jobs.extract_load(wh, issues)
    shuffled, write = {}, Warehouse._write_parts
    monkeypatch.setattr(Warehouse, "_write_parts", lambda self, name, df, *rest: (shuffled.update({name: df.count()}), write(self, name, df, *rest))[1])
    jobs.extract_load(wh, issues.limit(1))
    assert shuffled["issues"] == 1 and wh.read("issues").count() == Q.stg_issues(spark, root).count()


def test_a_load_shuffles_issues_only_to_pick_their_newest_versions(spark, root, tmp_path, monkeypatch):
    shuffles, parquet = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        shuffles[Path(path).name] = self._df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
        return parquet(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    jobs.extract_load(Warehouse(spark, str(tmp_path), parts=4), landed.read_issues(spark, root))
    assert shuffles == {"stash": 1, **{name: 0 for name in jobs.ISSUE_TABLES}}


def test_a_load_does_not_sort_issues_before_it_moves_them(spark, root, tmp_path, monkeypatch):
    plans, stash = [], Warehouse.stash
    monkeypatch.setattr(Warehouse, "stash", lambda self, df: (plans.append(df._jdf.queryExecution().executedPlan().toString()), stash(self, df))[1])
    jobs.extract_load(Warehouse(spark, str(tmp_path), parts=4), landed.read_issues(spark, root))
    sorted_after, moved, before = plans[0].partition("Exchange ")
    assert moved and "Sort [" in sorted_after and "Sort [" not in before
