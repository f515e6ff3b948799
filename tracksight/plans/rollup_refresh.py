"""Rollups kept current by what changed, instead of being rebuilt from all issues.

``issue_states`` holds the few columns of each current issue that the rollups need,
``rollup_cells`` the totals of every project and assignee together.  When issues get newer
versions, what the old ones added to their cells is taken away and what the new ones add is
put in.  A least or greatest time is only looked up again, in the states, where the issue
that gave it has left the cell.  Both rollups are sums of cells, so only groups with a changed
cell are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksight.functions.time import parse_instant
from tracksight.operators import merge
from tracksight.operators.current import latest_per_key
from tracksight.plans.jobs import publishing
from tracksight.plans.warehouse import Warehouse
from tracksight.settings import DEFAULT_SETTINGS, Settings

CELL = ["project_id", "assignee_id"]
COUNTS = ["issues", "done_for_project", "done_for_assignee"]
VALUES = ["issues", "completed_issues", "projects_count", "first_date", "last_date"]
VERSION = ["updated", "loaded_at", "load_id"]


def issue_states(landed: DataFrame, settings: Settings) -> DataFrame:
    """The newest version of each landed issue, with what it counts for."""
    category = F.col("fields.status.statusCategory.name")
    rows = landed.select(
        F.col("id").alias("issue_id"), parse_instant("fields.updated").alias("updated"), "loaded_at", "load_id",
        F.col("fields.project.id").alias("project_id"), F.col("fields.assignee.accountId").alias("assignee_id"),
        parse_instant("fields.created").alias("created"), F.lit(1).cast("long").alias("issues"),
        F.coalesce(category.isin(*settings.project_done_labels), F.lit(False)).cast("long").alias("done_for_project"),
        F.coalesce(category == settings.done_label, F.lit(False)).cast("long").alias("done_for_assignee"))
    return latest_per_key(rows, ["issue_id"], [F.col(c) for c in VERSION])


def _same(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    """Join condition on equal keys, nulls included."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & a[key].eqNullSafe(b[key])
    return condition


def _changed_cells(stored: DataFrame, moved: DataFrame, states: DataFrame) -> DataFrame:
    """New totals of every cell that an issue entered or left; one without issues is left out.

    ``moved`` has the issues' old versions with ``sign`` -1 and new ones with +1; ``states`` are all current issues.
    """
    came = F.col("sign") > 0
    change = moved.groupBy(*CELL).agg(
        *(F.sum(F.col(c) * F.col("sign")).alias(c) for c in COUNTS), F.min(F.when(came, F.col("created"))).alias("new_first"),
        F.max(F.when(came, F.col("updated"))).alias("new_last"), F.min(F.when(~came, F.col("created"))).alias("left_first"),
        F.max(F.when(~came, F.col("updated"))).alias("left_last"))
    before = stored.join(change, _same(stored, change, CELL), "left_semi")
    both = before.unionByName(change, allowMissingColumns=True).groupBy(*CELL).agg(
        *(F.sum(c).alias(c) for c in COUNTS),
        *(F.max(c).alias(c) for c in ["first_date", "last_date", "new_first", "new_last", "left_first", "left_last"])).where("issues > 0")
    lost = F.coalesce((F.col("left_first") <= F.col("first_date")) & ~F.coalesce(F.col("new_first") <= F.col("first_date"), F.lit(False))
                      | (F.col("left_last") >= F.col("last_date")) & ~F.coalesce(F.col("new_last") >= F.col("last_date"), F.lit(False)), F.lit(False))
    both = both.withColumn("lost", lost)
    kept = both.where("not lost").select(*CELL, *COUNTS, F.least("first_date", "new_first").alias("first_date"), F.greatest("last_date", "new_last").alias("last_date"))
    wanted = both.where("lost").select(*CELL)
    again = states.join(wanted, _same(states, wanted, CELL), "left_semi").groupBy(*CELL).agg(
        *(F.sum(c).alias(c) for c in COUNTS), F.min("created").alias("first_date"), F.max("updated").alias("last_date"))
    return kept.unionByName(again)


def _rollup(cells: DataFrame, key: str) -> DataFrame:
    is_project = key == "project_id"
    return cells.groupBy(F.col(key).alias("group_id")).agg(
        F.sum("issues").alias("issues"), F.sum("done_for_project" if is_project else "done_for_assignee").alias("completed_issues"),
        (F.lit(None).cast("long") if is_project else F.count("project_id")).alias("projects_count"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def refresh_rollups(wh: Warehouse, landed: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Apply newly landed issue versions to ``project_rollup`` and ``assignee_rollup``; return the groups that changed.

    Columns: rollup, group_id, action (``inserted``, ``updated``, ``deleted``) and the new values.  All tables and the load
    mark are published together.  Versions that are known or older than a stored one change nothing.
    """
    with publishing(wh):
        newest = wh.stash(issue_states(landed, settings))
        parts = wh.parts_of(newest, "issue_id")
        before = wh.read("issue_states", parts, "issue_id")
        before = newest.limit(0) if before is None else before
        after = wh.write_parts("issue_states", merge.merge_upsert(before, newest, ["issue_id"], [F.col(c) for c in VERSION]), "issue_id", parts)
        came = after.join(before, _same(after, before, ["issue_id", *VERSION]), "left_anti").withColumn("sign", F.lit(1))
        gone = before.join(came, "issue_id", "left_semi").withColumn("sign", F.lit(-1))
        moved = wh.stash(came.unionByName(gone))

        others = wh.read("issue_states", set(range(wh.parts)) - parts, "issue_id")
        states = after if others is None else after.unionByName(others)
        stored = wh.read("rollup_cells")
        stored = moved.limit(0).select(*CELL, *COUNTS, F.col("created").alias("first_date"), F.col("updated").alias("last_date")) if stored is None else stored
        new_cells = wh.stash(_changed_cells(stored, moved, states))
        touched = wh.stash(moved.select(*CELL).distinct())
        cells = stored.join(touched, _same(stored, touched, CELL), "left_anti").unionByName(new_cells)
        cell_parts = wh.parts_of(touched, "project_id")
        wh.write_parts("rollup_cells", cells.where(wh.part("project_id").isin(cell_parts)), "project_id", cell_parts)

        changes = []
        for name, key in (("project", "project_id"), ("assignee", "assignee_id")):
            groups = touched.select(F.col(key).alias("group_id")).distinct()
            if name == "assignee":
                groups = groups.where("group_id is not null")
            own = cells.join(groups, cells[key].eqNullSafe(groups["group_id"]), "left_semi")
            now = wh.stash(_rollup(own, key))
            group_parts = wh.parts_of(groups, "group_id")
            old = wh.read(f"{name}_rollup", group_parts, "group_id")
            old = now.limit(0) if old is None else old
            kept = old.join(groups, _same(old, groups, ["group_id"]), "left_anti")
            wh.write_parts(f"{name}_rollup", kept.unionByName(now), "group_id", group_parts)
            was = old.join(groups, _same(old, groups, ["group_id"]), "left_semi").select(F.col("group_id").alias("_id"), F.struct(*VALUES).alias("was"))
            is_now = now.select("group_id", F.struct(*VALUES).alias("now"))
            both = is_now.join(was, is_now["group_id"].eqNullSafe(was["_id"]), "full").where(~F.col("now").eqNullSafe(F.col("was")))
            action = F.when(F.col("was").isNull(), "inserted").when(F.col("now").isNull(), "deleted").otherwise("updated")
            changes.append(both.select(F.lit(name).alias("rollup"), F.coalesce("group_id", "_id").alias("group_id"), action.alias("action"), "now.*"))
        listed = wh.stash(changes[0].unionByName(changes[1]))
        wh.append("rollup_marks", landed.agg(F.max("loaded_at").alias("loaded_through")))
    return listed
