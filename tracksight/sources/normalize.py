"""Normalisation of nested records into flat root and child tables.

* ``flatten_records``: nested objects become columns named by their
  snake_case path joined with ``__``; arrays are left to child tables.
* ``split_child_tables``: each array of objects becomes its own table, one
  row per element, carrying deterministic ids of itself, its parent and its
  root record, plus its position.
* ``cap_nesting``: flatten only to a depth; deeper objects stay JSON text.

All are single ``select`` / ``posexplode`` plans derived from the schema, so
they run as narrow transformations with no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksight.operators.staging import child_row_id

_UPPER = re.compile(r"([A-Z])")


def snake(name: str) -> str:
    """camelCase -> snake_case: an upper-case letter becomes `_` plus its lower case."""
    return _UPPER.sub(lambda m: "_" + m.group(1).lower(), name)


def _leaves(dtype: T.StructType, path: list[str], depth: int, max_depth: int | None):
    for f in dtype.fields:
        p = path + [f.name]
        if isinstance(f.dataType, T.StructType):
            if max_depth is not None and depth + 1 > max_depth:
                yield p, "json"
            else:
                yield from _leaves(f.dataType, p, depth + 1, max_depth)
        elif isinstance(f.dataType, T.ArrayType):
            continue
        else:
            yield p, "value"


def _ref(path: list[str]) -> Column:
    c = F.col(f"`{path[0]}`")
    for seg in path[1:]:
        c = c.getField(seg)
    return c


def flat_columns(df: DataFrame, max_depth: int | None = None, keep=()) -> list[Column]:
    """Aliased leaf columns of ``df``'s nested objects (arrays skipped).

    ``max_depth`` counts objects entered below the record; an object deeper
    than that becomes one column of JSON text.  Two paths mapping to the same
    column name raise ``ValueError``.
    """
    cols, seen = [], {}
    for path, kind in _leaves(df.schema, [], 0, max_depth):
        name = "__".join(snake(s) for s in path)
        if name in seen:
            raise ValueError(f"flattened name {name!r} produced by {seen[name]} and {'.'.join(path)}")
        seen[name] = ".".join(path)
        ref = _ref(path)
        cols.append((F.to_json(ref) if kind == "json" else ref).alias(name))
    return cols + [F.col(k) for k in keep if k not in seen]


def flatten_records(df: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Flatten nested objects of every row into ``a__b__c`` columns."""
    return df.select(*flat_columns(df, max_depth))


CHILD_PATHS = {
    "issues__changelog__histories": ("changelog", "histories"),
    "issues__fields__comment__comments": ("fields", "comment", "comments"),
}
ITEMS_TABLE = "issues__changelog__histories__items"


def _element_columns(element: T.StructType, prefix: str) -> list[Column]:
    out = []
    for path, _ in _leaves(element, [], 0, None):
        out.append(_ref([prefix] + path).alias("__".join(snake(s) for s in path)))
    return out


def split_child_tables(current: DataFrame, root_key: str = "id") -> dict[str, DataFrame]:
    """Child tables of nested issue rows: histories, their items, and comments.

    Each row has ``_row_id`` (digest of parent id, table path and position),
    ``_parent_id``, ``_root_id`` (the issue id) and ``_pos``, followed by the
    element's own leaves flattened.  NULL or empty arrays give no rows.  Items
    also carry the id, author and time of their history, and histories tell
    whether they have items, so that the two need no join to be read together.
    """
    tables = {}
    for name, path in CHILD_PATHS.items():
        arr = _ref(list(path))
        element = current.select(arr.alias("_a")).schema["_a"].dataType.elementType
        rows = current.select(F.col(root_key).alias("_root_id"), F.posexplode(arr).alias("_pos", "_e"))
        base = [child_row_id("_root_id", name, "_pos").alias("_row_id"), F.col("_root_id").alias("_parent_id"),
                "_root_id", F.col("_pos").cast("int").alias("_pos")]
        has_items = [F.coalesce(F.size("_e.items") > 0, F.lit(False)).alias("has_items")] if "items" in element.names else []
        tables[name] = rows.select(*base, *_element_columns(element, "_e"), *has_items)
    hist = current.select(F.col(root_key).alias("_root_id"),
                          F.posexplode(F.col("changelog.histories")).alias("_hpos", "_h"))
    items = hist.select("_root_id", child_row_id("_root_id", "issues__changelog__histories", "_hpos").alias("_hid"),
                        F.col("_h.id").alias("history__id"), F.col("_h.author.accountId").alias("history__author__account_id"),
                        F.col("_h.created").alias("history__created"), F.posexplode(F.col("_h.items")).alias("_pos", "_e"))
    item_type = current.schema["changelog"].dataType["histories"].dataType.elementType["items"].dataType.elementType
    tables[ITEMS_TABLE] = items.select(
        child_row_id("_hid", ITEMS_TABLE, "_pos").alias("_row_id"), F.col("_hid").alias("_parent_id"), "_root_id",
        F.col("_pos").cast("int").alias("_pos"), *_element_columns(item_type, "_e"),
        "history__id", "history__author__account_id", "history__created")
    return tables


def child_table_listing(tables: dict[str, DataFrame]) -> DataFrame:
    """All child rows in one relation: table_name, ids, position and the element's id."""
    parts = []
    for name, df in tables.items():
        element_id = F.col("id") if "id" in df.columns else F.lit(None).cast("string")
        parts.append(df.select(F.lit(name).alias("table_name"), "_row_id", "_parent_id", "_root_id", "_pos",
                               element_id.alias("element_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
