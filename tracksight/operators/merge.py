"""Keyed upserts of landed batches into raw tables, and selection of increments.

A merge is a pure function ``(stored table, batch) -> new table``: the stored
rows and the batch are unioned and the winning version of every key is kept
(``latest_per_key``).  Because the winner depends only on the ordering
columns, merging is idempotent, replays of older versions never win, and
applying loads one by one or all at once gives the same table.  Writing the
result to a new location and switching to it afterwards is the caller's job
(see ``tracksight.plans.warehouse``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksight.functions.time import parse_instant
from tracksight.operators.current import latest_per_key


def merge_upsert(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                 order: Sequence[Column]) -> DataFrame:
    """Union stored rows and the batch; keep one row per key, greatest ``order`` winning.

    The batch is deduplicated in the same pass (a key repeated within the
    batch is resolved by the same ordering).
    """
    rows = batch if stored is None else stored.unionByName(batch, allowMissingColumns=True)
    return latest_per_key(rows, list(keys), list(order))


def split_by_keys(stored: DataFrame, batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Stored rows whose key the batch does not have, and those whose key it has; null is a key."""
    keys = batch.select(F.col(key).alias("_key"))
    same = stored[key].eqNullSafe(keys["_key"])
    return stored.join(keys, same, "left_anti"), stored.join(keys, same, "left_semi")


def issue_order(updated_text: str = "fields__updated") -> list[Column]:
    """Version order of issues: updated instant, then loaded_at, then load_id."""
    return [parse_instant(updated_text), F.col("loaded_at"), F.col("load_id")]


def listing_order() -> list[Column]:
    """Version order of user and project listings: loaded_at, then load_id."""
    return [F.col("loaded_at"), F.col("load_id")]


def replaced_keys(before: DataFrame | None, after: DataFrame, key: str,
                  version: Sequence[str] = ("fields__updated", "loaded_at", "load_id")) -> DataFrame:
    """Keys whose winning row changed: new keys, or another version than before, also within one load."""
    if before is None:
        return after.select(key)
    old = before.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_{c}") for c in version])
    same = after[key] == old["_key"]
    for c in version:
        same = same & after[c].eqNullSafe(old[f"_{c}"])
    return after.join(old, same, "left_anti").select(key)


def kept_children(stored: DataFrame | None, roots: DataFrame, root_key: str = "id") -> DataFrame | None:
    """Stored children of all but the given roots, which get new ones.

    Deleting by root key (not by child key) removes rows of elements that no
    longer exist, including when a reloaded root's arrays are now empty.
    """
    if stored is None:
        return None
    return stored.join(roots.select(F.col(root_key).alias("_root_id")), "_root_id", "left_anti")


def lookback_window(issues: DataFrame, as_of, days: int) -> DataFrame:
    """Issues updated within ``days`` days before ``as_of`` (inclusive)."""
    lo = F.timestamp_add("DAY", F.lit(-days), F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
    return issues.where(F.col("updated_date") >= lo)


def search_issues(issues: DataFrame, searches: Sequence[Column]) -> DataFrame:
    """Issues matched by at least one search, once each, with the number of searches matching.

    One scan evaluates every predicate (a NULL result never matches); the
    union of the searches is then keyed by issue id without a shuffle of its
    own beyond the key's.
    """
    hits = sum((F.coalesce(s, F.lit(False)).cast("int") for s in searches), F.lit(0))
    return (issues.withColumn("n_searches", hits.cast("int")).where(F.col("n_searches") > 0)
            .select("issue_id", "issue_key", "updated_date", "n_searches"))


def default_searches(as_of) -> list[Column]:
    """Recently updated issues (5 days) and issues in progress."""
    lo = F.timestamp_add("DAY", F.lit(-5), F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
    return [F.col("updated_date") >= lo, F.col("status_category") == "In Progress"]


def stored_cursor(cursors: DataFrame, resource: str, as_of, default_days: int = 30) -> DataFrame:
    """One-row relation ``cursor``: the current high-water mark of a resource.

    The latest ``saved_at`` row of the resource wins, of several saved at that time
    the greatest mark; a missing or NULL value falls back to ``as_of - default_days``.  A global aggregate always has
    exactly one row, so attaching it elsewhere is a broadcast of one row.
    """
    fallback = F.timestamp_add("DAY", F.lit(-default_days),
                               F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
    latest = (cursors.where(F.col("resource") == resource)
              .agg(F.max(F.struct("saved_at", parse_instant("last_value").alias("mark"))).alias("_last")))
    return latest.select(F.coalesce("_last.mark", fallback).alias("cursor"))


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row relation to every row (broadcast, constant key)."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def cursor_increment(rows: DataFrame, updated: Column, cursor: DataFrame) -> DataFrame:
    """Rows at or after the cursor, each with ``new_cursor``: the greatest update taken.

    No row comes back when nothing is taken, so the stored mark stays.
    """
    taken = attach_scalar(rows.withColumn("_updated", updated), cursor).where(F.col("_updated") >= F.col("cursor"))
    mark = taken.agg(F.max("_updated").alias("new_cursor"))
    return attach_scalar(taken, mark)
