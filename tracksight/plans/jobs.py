"""Warehouse jobs: load landed batches into raw tables, rebuild staging and marts, monitor.

Every job reads its inputs lazily, writes its results aside, and publishes
them together at the end (see ``Warehouse``); a failure before publishing
leaves the previous tables current.  Row counts come from the written files,
so they describe exactly what was published.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksight.functions.time import as_of_literal, parse_instant
from tracksight.operators import marts, merge, raw, rollups, staging
from tracksight.operators.current import latest_per_key
from tracksight.operators.quality import data_freshness, volume_report
from tracksight.plans.warehouse import Warehouse
from tracksight.settings import DEFAULT_SETTINGS, Settings
from tracksight.sources.normalize import ITEMS_TABLE, split_child_tables

ISSUE_TABLES = ["issues", "issues__changelog__histories", ITEMS_TABLE, "issues__fields__comment__comments"]
RAW_TABLES = ["issues", "users", "projects", "issues__changelog__histories", ITEMS_TABLE,
              "issues__fields__comment__comments"]
STAGING = ["stg_issues", "stg_users", "stg_projects", "stg_changelog"]
MARTS = ["dim_projects", "dim_users", "fct_issues_details", "fct_transitions", "fct_user_performance"]


def row_counts(wh: Warehouse, names: list[str]) -> DataFrame:
    """(table_name, row_count) of current tables; counted when the result is read."""
    counts = [wh.read(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name in names]
    return reduce(DataFrame.unionByName, counts)


@contextmanager
def publishing(wh: Warehouse):
    """Publish what the block wrote if all of it succeeded, else keep the previous tables."""
    try:
        yield
        wh.publish()
    except BaseException:
        wh.discard()
        raise


class LoadedIssues(NamedTuple):
    """What a batch changed: parts touched, their issues before and after, and the nested rows that replaced others."""

    parts: set[int]
    before: DataFrame | None
    after: DataFrame
    winners: DataFrame


def load_issues(wh: Warehouse, batch: DataFrame) -> LoadedIssues:
    """Merge a batch of landed (nested) issue rows into the raw issue tables (staged, not published).

    The batch's winning version per id is written once, so the root and all
    child tables come from the same row.  Roots whose stored row is replaced get
    all their child rows replaced, also when the new arrays are empty.  Only
    parts that the batch's ids fall in are read and rewritten.  Picking the
    winning versions is the only shuffle of the batch; all tables are written
    from those as they lie.
    """
    # Whole issues are wide: sorting them before they are moved, to drop older versions early, spills more than it saves.
    versions = batch.withColumn("_updated", parse_instant("fields.updated")).repartition("id")
    newest = wh.stash(latest_per_key(versions, ["id"], [F.col("_updated"), F.col("loaded_at"), F.col("load_id")]).drop("_updated"))
    parts = wh.parts_of(newest, "id")
    before, rows = wh.read("issues", parts, "id"), raw.flat_issues(newest)
    if before is None:
        after = wh.write_parts("issues", rows, "id", parts, gather=False)
        replaced, winners = after.select("id"), newest.where("id is not null")
    else:
        kept, known = merge.split_by_keys(before, newest, "id")
        after = wh.write_parts("issues", merge.merge_upsert(known, rows, ["id"], merge.issue_order()), "id", parts, kept=kept, gather=False)
        replaced = merge.replaced_keys(before, after, "id")
        winners = newest.join(replaced, "id", "left_semi")

    def replace(child: tuple[str, DataFrame]) -> None:
        name, rows = child
        wh.write_parts(name, rows, "_root_id", parts, kept=merge.kept_children(wh.read(name, parts, "_root_id"), replaced),
                       gather=False)

    children = split_child_tables(winners)
    with ThreadPoolExecutor(len(children)) as pool:
        list(pool.map(replace, children.items()))
    return LoadedIssues(parts, before, after, winners)


def load_listing(wh: Warehouse, name: str, batch: DataFrame, key: str, order: list[Column] | None = None) -> DataFrame:
    """Merge a batch of flat rows by key; the latest listing wins unless another order is given."""
    parts = wh.parts_of(batch, key)
    return wh.write_parts(name, merge.merge_upsert(wh.read(name, parts, key), batch, [key], order or merge.listing_order()), key, parts)


def extract_load(wh: Warehouse, issues: DataFrame | None = None, users: DataFrame | None = None,
                 projects: DataFrame | None = None) -> None:
    """Merge landed batches into the raw tables and publish them together.

    Any of the three inputs may be ``None`` (not loaded this run).
    """
    with publishing(wh):
        if projects is not None:
            load_listing(wh, "projects", raw.flat_projects(projects), "id")
        if users is not None:
            load_listing(wh, "users", raw.flat_users(users), "account_id")
        if issues is not None:
            load_issues(wh, issues)


def staging_from_raw(wh: Warehouse) -> dict[str, DataFrame]:
    """Staging relations computed from the current raw tables (lazy).

    A user or project table that was never loaded stands in as an empty
    relation, so facts still build (with NULL names).
    """
    spark = wh.spark
    users, projects = wh.read("users"), wh.read("projects")
    return {
        "stg_issues": raw.stg_issues_from_raw(wh.read("issues")),
        "stg_users": (spark.createDataFrame([], staging.STG_USERS_DDL) if users is None
                      else raw.stg_users_from_raw(users)),
        "stg_projects": (spark.createDataFrame([], staging.STG_PROJECTS_DDL) if projects is None
                         else raw.stg_projects_from_raw(projects)),
        "stg_changelog": raw.stg_changelog_from_raw(wh.read("issues__changelog__histories"), wh.read(ITEMS_TABLE)),
    }


def build_marts(stg: dict[str, DataFrame], as_of, settings: Settings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """The five marts from staging relations."""
    issues, users, projects, changelog = (stg["stg_issues"], stg["stg_users"], stg["stg_projects"],
                                          stg["stg_changelog"])
    counts = rollups.issue_change_counts(changelog)
    changes = staging.changes_with_issue(staging.tracked_changes(changelog, settings), issues)
    return {
        "dim_projects": marts.dim_projects(projects, issues, users, as_of),
        "dim_users": marts.dim_users(users, issues, as_of, settings),
        "fct_issues_details": marts.fct_issues_details(marts.issues_with_change_counts(issues, counts), users,
                                                       projects, as_of, settings),
        "fct_transitions": marts.fct_transitions(changes, as_of),
        "fct_user_performance": marts.fct_user_performance(issues, changelog.drop("item_pos"), users, as_of,
                                                           settings),
    }


def transform_marts(wh: Warehouse, as_of, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Rebuild staging (written once, reused by every mart) and the five marts; publish together.

    Staging relations are also offered to the session as views of their names.
    """
    with publishing(wh):
        staged = wh.write_all(staging_from_raw(wh))
        wh.write_all(build_marts(staged, as_of, settings))
    publish_views(wh)


def publish_views(wh: Warehouse) -> None:
    """Create or replace the session's staging views over the current tables."""
    for name in STAGING:
        wh.read(name).createOrReplaceTempView(name)


def refresh(wh: Warehouse, issues: DataFrame, users: DataFrame | None, projects: DataFrame | None, as_of,
            lookback_days: int, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Load recent issues (and optionally all users and projects), then rebuild staging and marts.

    When the load fails nothing is published and no mart is rebuilt, so the
    previous tables stay current.
    """
    since = F.timestamp_add("DAY", F.lit(-lookback_days), as_of_literal(as_of))
    extract_load(wh, issues.where(parse_instant("fields.updated") >= since), users, projects)
    transform_marts(wh, as_of, settings)


def incremental_refresh(wh: Warehouse, landed: DataFrame, as_of) -> DataFrame:
    """Apply newly landed issue rows to the issue tables and the transition fact.

    Only parts holding a landed id are rewritten, and within them only facts of
    issues that got a newer version change.  The load mark is published with the
    tables.  Returns the replaced issues: issue_id, action (``inserted`` or
    ``updated``), transitions_before, transitions_after.
    """
    def per_issue(facts: DataFrame, name: str) -> DataFrame:
        return facts.groupBy("issue_id").agg(F.count("*").alias(name))

    with publishing(wh):
        loaded = load_issues(wh, landed)
        changed = loaded.winners.select(F.col("id").alias("issue_id"))
        new_facts = wh.stash(marts.fct_transitions(staging.changes_of_current(loaded.winners), as_of))
        before = wh.read("fct_transitions", loaded.parts, "issue_id")
        if before is None:
            before = new_facts.limit(0)
        wh.write_parts("fct_transitions", new_facts, "issue_id", loaded.parts, kept=before.join(changed, "issue_id", "left_anti").select(*before.columns))
        wh.append("load_marks", landed.agg(F.max("loaded_at").alias("loaded_through")))
        known = (changed.limit(0) if loaded.before is None else loaded.before.select(F.col("id").alias("issue_id"))).withColumn("known", F.lit(True))
        replaced = wh.stash(
            changed.join(known, "issue_id", "left").join(per_issue(before, "n_before"), "issue_id", "left")
            .join(per_issue(new_facts, "n_after"), "issue_id", "left")
            .select("issue_id", F.when(F.col("known"), "updated").otherwise("inserted").alias("action"),
                    F.coalesce("n_before", F.lit(0)).cast("bigint").alias("transitions_before"),
                    F.coalesce("n_after", F.lit(0)).cast("bigint").alias("transitions_after")))
    return replaced


def mart_inventory(wh: Warehouse) -> DataFrame:
    """Tables of the warehouse named ``dim_*`` or ``fct_*`` with their row counts."""
    return row_counts(wh, [name for name in wh.names() if name.startswith(("dim_", "fct_"))])


def health_monitor(wh: Warehouse, as_of, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Freshness, mart inventory and volume findings as one table (check, item, value, status)."""
    fresh = data_freshness(raw.stg_issues_from_raw(wh.read("issues")), as_of, settings.freshness_max_hours)
    f = fresh.select(F.lit("freshness").alias("check"), F.lit("last_update").alias("item"),
                     F.col("age_hours").alias("value"),
                     F.when(F.col("is_stale"), "fail").when(~F.col("is_stale"), "ok").alias("status"))
    inv = mart_inventory(wh).select(
        F.lit("inventory").alias("check"), F.col("table_name").alias("item"),
        F.col("row_count").cast("double").alias("value"),
        F.when(F.col("row_count") == 0, "warn").otherwise("ok").alias("status"))
    vol = volume_report(wh.read("issues"), wh.read("projects"), wh.read("users")).select(
        F.lit("volume").alias("check"), F.col("metric").alias("item"), F.col("value").cast("double").alias("value"),
        F.when((F.col("metric") == "issues_without_summary") & (F.col("value") > 0), "warn")
        .when((F.col("metric") != "issues_without_summary") & (F.col("value") == 0), "warn")
        .otherwise("ok").alias("status"))
    return f.unionByName(inv).unionByName(vol)


def materialize(wh: Warehouse, database: str) -> DataFrame:
    """Publish the warehouse's staging relations as views and its marts as catalog tables.

    Each mart is re-registered as an external Parquet table on its current
    version, so publishing again replaces and never appends.  Returns (name,
    kind, row_count).
    """
    publish_views(wh)
    with publishing(wh):
        for name in MARTS:
            if wh.is_in_parts(name):
                wh.write(name, wh.read(name))
    wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in MARTS:
        wh.spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        wh.spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{wh.location(name)}'")
    kind = F.when(F.col("table_name").isin(STAGING), "view").otherwise("table")
    return row_counts(wh, STAGING + MARTS).select(F.col("table_name").alias("name"), kind.alias("kind"), "row_count")


INHERIT = "inherit"


class ResourceSpec:
    """A loadable resource: a lazy reader, a merge key and write mode, and a version order.

    ``key`` and ``mode`` left as ``INHERIT`` take the shared defaults; set to
    ``None`` they mean "none" (a resource with neither is appended).
    """

    def __init__(self, name, read, key=INHERIT, mode=INHERIT, order=None, flatten=None):
        self.name, self.read, self.key, self.mode, self.order, self.flatten = name, read, key, mode, order, flatten

    def resolved(self, defaults: dict) -> "ResourceSpec":
        key = defaults.get("key") if self.key == INHERIT else self.key
        mode = defaults.get("mode") if self.mode == INHERIT else self.mode
        return ResourceSpec(self.name, self.read, key, mode, self.order, self.flatten)


def load_resources(wh: Warehouse, specs: list[ResourceSpec], defaults: dict) -> DataFrame:
    """Load resources with shared defaults: keyed ones merge, ones with neither key nor mode append.

    Returns (resource, write_mode, row_count): distinct keys after a merge, all
    stored rows after an append.
    """
    modes = {}
    with publishing(wh):
        for spec in specs:
            spec = spec.resolved(defaults)
            batch = spec.read() if spec.flatten is None else spec.flatten(spec.read())
            if spec.key is not None or spec.mode == "merge":
                order = spec.order() if spec.order else merge.listing_order()
                wh.write(spec.name, merge.merge_upsert(wh.read(spec.name), batch, [spec.key], order))
                modes[spec.name] = "merge"
            else:
                wh.append(spec.name, batch)
                modes[spec.name] = "append"
    mode = F.element_at(F.create_map(*[F.lit(x) for pair in modes.items() for x in pair]), F.col("table_name"))
    return row_counts(wh, list(modes)).select(F.col("table_name").alias("resource"), mode.alias("write_mode"), "row_count")


def save_cursor(wh: Warehouse, resource: str, path: str, value: Column, source: DataFrame, as_of) -> None:
    """Append a high-water mark taken from a one-row relation; call it once the load it stands for is published."""
    with publishing(wh):
        wh.append("sync_cursors", source.select(
            F.lit(resource).alias("resource"), F.lit(path).alias("cursor_path"),
            F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSS'+0000'").alias("last_value"),
            F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f+00:00")).cast("timestamp").alias("saved_at")))


def saved_cursors(wh: Warehouse, cursors: DataFrame) -> DataFrame:
    """Landed marks and those that this warehouse saved."""
    saved = wh.read("sync_cursors")
    return cursors if saved is None else cursors.unionByName(saved)


def load_since_cursor(wh: Warehouse, issues: DataFrame, cursors: DataFrame, as_of) -> DataFrame:
    """Merge issue rows at or after the stored mark, then save the advanced one.

    Returns the rows taken, repeats included, each with ``new_cursor``.
    """
    cursor = merge.stored_cursor(saved_cursors(wh, cursors), "issues", as_of)
    taken = wh.stash(merge.cursor_increment(issues, parse_instant("fields.updated"), cursor))
    extract_load(wh, taken.drop("_updated", "cursor", "new_cursor"))
    mark = taken.agg(F.max("new_cursor").alias("mark")).where("mark is not null")
    save_cursor(wh, "issues", "fields.updated", F.col("mark"), mark, as_of)
    return taken


def rest_incremental(wh: Warehouse, issues: DataFrame, cursors: DataFrame, as_of,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Incremental load of open issues by an ``updated`` cursor, with their comments as a dependent resource.

    The cursor is the latest saved mark (landed cursors and marks this
    warehouse saved before), else ``as_of - 30 days``.  Open current issues
    updated at or after it are merged by id, their comments merged by comment
    id; only after both are published is the advanced mark appended.
    Returns this run's comment rows.
    """
    cursor = merge.stored_cursor(saved_cursors(wh, cursors), "issues", as_of)
    cur = staging.current_issues(issues).where(staging.open_issue_filter(settings))
    taken = wh.stash(merge.attach_scalar(cur, cursor).where(F.col("_updated") >= F.col("cursor")))
    comments = staging.comments_of(taken).select(
        "comment_id", "body", "created", "updated", "author_id", F.col("issue_id").alias("_issues_id"))
    with publishing(wh):
        wh.write("rest_issues", merge.merge_upsert(wh.read("rest_issues"), raw.flat_issues(taken.drop("cursor", "_updated")),
                                                   ["id"], merge.issue_order()))
        wh.write("rest_issue_comments", merge.merge_upsert(
            wh.read("rest_issue_comments"), comments, ["comment_id"], [F.col("updated"), F.col("created")]))
    mark = merge.attach_scalar(taken.agg(F.max("_updated").alias("_new")), cursor)
    save_cursor(wh, "issues", "fields.updated", F.coalesce("_new", "cursor"), mark, as_of)
    return comments
