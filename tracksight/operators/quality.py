"""Data-quality checks and monitoring.

A check returns its violating rows (or counts) and passes when it returns
none.  All checks are aggregations or anti-joins evaluated on the cluster; a
report of the whole suite is one small table of per-rule failure counts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksight.functions.time import as_of_literal, hours_between


def check_issue_status(fct_issues: DataFrame) -> DataFrame:
    """Issues whose status is NULL or only U+0020 spaces (the empty string included)."""
    s = F.col("status")
    return fct_issues.where(s.isNull() | (F.rtrim(s) == "")).select("issue_id", "issue_key", "status")


def check_project_completion(dim_projects: DataFrame) -> DataFrame:
    """Projects whose completion percentage is below 0 or above 100."""
    p = F.col("completion_percentage")
    return dim_projects.where((p < 0) | (p > 100)).select("project_id", "project_name", "completion_percentage")


def data_freshness(issues: DataFrame, as_of, max_hours: float = 24.0) -> DataFrame:
    """One row: latest update, its age in hours at as_of, and whether that is over ``max_hours``."""
    last = issues.agg(F.max("updated_date").alias("last_update"))
    age = hours_between(F.col("last_update"), as_of_literal(as_of))
    return last.select("last_update", age.alias("age_hours"), (age > F.lit(max_hours)).alias("is_stale"))


def volume_report(issues: DataFrame, projects: DataFrame | None, users: DataFrame | None) -> DataFrame:
    """Row counts of the raw issue, project and user tables and issues lacking a summary."""
    spark = issues.sparkSession
    i = issues.agg(F.count(F.lit(1)).alias("issues"),
                   F.count_if(F.col("fields__summary").isNull()).alias("issues_without_summary"))
    p = (projects.agg(F.count(F.lit(1)).alias("projects")) if projects is not None
         else spark.range(1).select(F.lit(0).cast("bigint").alias("projects")))
    u = (users.agg(F.count(F.lit(1)).alias("users")) if users is not None
         else spark.range(1).select(F.lit(0).cast("bigint").alias("users")))
    one = _one_row_join(i, p, u)
    metrics = ["issues", "projects", "users", "issues_without_summary"]
    return one.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value"))
                                         for m in metrics])).alias("_r")).select("_r.metric", "_r.value")


def _one_row_join(*frames: DataFrame) -> DataFrame:
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


# The declared rule set: (table, columns) per check kind.
UNIQUE_RULES = [
    ("issues", ["id", "key"]), ("projects", ["id", "key"]), ("users", ["account_id"]),
    ("stg_issues", ["issue_id", "issue_key"]), ("stg_users", ["account_id"]),
    ("stg_projects", ["project_id", "project_key"]), ("dim_projects", ["project_key"]),
    ("dim_users", ["user_key"]), ("fct_issues_details", ["issue_key"]), ("fct_transitions", ["transition_key"]),
]
NOT_NULL_RULES = [
    ("issues", ["id", "key"]), ("projects", ["id", "key"]), ("users", ["account_id"]),
    ("stg_issues", ["issue_id", "issue_key", "created_date"]), ("stg_users", ["account_id"]),
    ("stg_projects", ["project_id", "project_key"]),
    ("dim_projects", ["project_key", "project_id", "project_name", "completion_percentage", "is_current",
                      "valid_from_dttm"]),
    ("dim_users", ["user_key", "user_id", "account_id", "display_name", "completion_rate", "is_current",
                   "valid_from_dttm"]),
    ("fct_issues_details", ["issue_key", "issue_id", "project_id", "created_date", "snapshot_dttm"]),
    ("fct_transitions", ["transition_key", "issue_key", "issue_id", "project_id", "transition_date"]),
    ("fct_user_performance", ["user_id", "project_id", "assigned_issues"]),
]
RELATIONSHIP_RULES = [
    ("fct_issues_details", "project_id", "dim_projects", "project_id"),
    ("fct_issues_details", "assignee_id", "dim_users", "account_id"),
    ("fct_issues_details", "reporter_id", "dim_users", "account_id"),
    ("fct_transitions", "project_id", "dim_projects", "project_id"),
    ("fct_transitions", "assignee_id", "dim_users", "account_id"),
    ("fct_transitions", "reporter_id", "dim_users", "account_id"),
    ("fct_user_performance", "user_id", "dim_users", "account_id"),
    ("fct_user_performance", "project_id", "dim_projects", "project_id"),
]
RANGE_RULES = [
    ("dim_projects", "completion_percentage", "project_id", 0.0, 100.0),
    ("dim_users", "completion_rate", "account_id", 0.0, 100.0),
]


# What identifies a row of each table in a list of failures.
ROW_KEYS = {
    "issues": "id", "projects": "id", "users": "account_id", "stg_issues": "issue_id", "stg_users": "account_id",
    "stg_projects": "project_id", "dim_projects": "project_id", "dim_users": "account_id",
    "fct_issues_details": "issue_id", "fct_transitions": "transition_key", "fct_user_performance": "user_id",
}
CUSTOM_RULES = [("fct_issues_details", "status", check_issue_status),
                ("dim_projects", "completion_percentage", check_project_completion)]
FAILURE = ["table_name", "column_name", "check", "row_key", "value"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _values(tables: dict[str, DataFrame], table: str, check: str, columns: list[Column]) -> DataFrame:
    """The given (column_name, value) pairs of every row of a table, in one scan; a null pair is left out."""
    pairs = tables[table].select(F.col(ROW_KEYS[table]).alias("row_key"), F.explode(F.array_compact(F.array(*columns))).alias("_p"))
    return pairs.select(F.lit(table).alias("table_name"), "_p.column_name", F.lit(check).alias("check"), "row_key", "_p.value")


def _pair(column: str) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"))


def _counted(values: DataFrame, *more: str) -> DataFrame:
    return values.groupBy("table_name", "column_name", "value", *more).agg(F.count("*").alias("n"))


def _rows_holding(values: DataFrame, failing: DataFrame, keep: Callable[[DataFrame], DataFrame] | None) -> DataFrame:
    """Rows of ``values`` whose value is among the failing ones, which ``keep`` writes first so that the join knows how few they are."""
    keys = ["table_name", "column_name", "value"]
    failing = failing.select(*keys)
    return values.join(keep(failing) if keep else failing, keys, "left_semi").select(*FAILURE)


def _unique_values(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([_values(tables, t, "unique", [_pair(c) for c in cols]) for t, cols in UNIQUE_RULES]).where("value is not null")


def repeated_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null values that occur on several rows of a column declared unique, and on how many."""
    return _counted(_unique_values(tables)).where("n > 1")


def unique_failures(tables: dict[str, DataFrame], keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every row whose non-null value occurs on another row too."""
    return _rows_holding(_unique_values(tables), repeated_values(tables), keep)


def not_null_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row that lacks a required value, once per column."""
    return _union([_values(tables, t, "not_null", [F.when(F.col(c).isNull(), _pair(c)) for c in cols]) for t, cols in NOT_NULL_RULES])


def _foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([_values(tables, child, "relationship", [F.when(F.col(column).isNotNull(), _pair(column))]).withColumn("_parent", F.lit(parent))
                   for child, column, parent, _ in RELATIONSHIP_RULES])


def orphaned_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null foreign keys that no parent has, and the number of rows with each.

    Keys are counted before they meet their parents, so what is moved follows the number of different keys, not of rows.
    """
    fields = {parent: field for _, _, parent, field in RELATIONSHIP_RULES}
    parents = _union([tables[p].select(F.lit(p).alias("_parent"), F.col(field).cast("string").alias("value")) for p, field in fields.items()])
    return _counted(_foreign_keys(tables), "_parent").join(parents, ["_parent", "value"], "left_anti").select("table_name", "column_name", "value", "n")


def relationship_failures(tables: dict[str, DataFrame], keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every row with a non-null foreign key that no parent has."""
    return _rows_holding(_foreign_keys(tables), orphaned_values(tables), keep)


def range_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row whose value lies below or above its bounds; null passes."""
    return _union([_values(tables, t, "range", [F.when((F.col(c) < lo) | (F.col(c) > hi), _pair(c))])
                   for t, c, _, lo, hi in RANGE_RULES])


def custom_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that the two hand-written checks return."""
    return _union([_values({t: check(tables[t])}, t, "custom", [_pair(c)]) for t, c, check in CUSTOM_RULES])


def failing_rows(tables: dict[str, DataFrame], keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every rule and row that fails it: table_name, column_name, check, row_key, value (as text).

    ``tables`` maps raw (``issues``, ``projects``, ``users``), staging and mart
    names to relations; give written tables, since several checks read them.
    ``keep`` writes rows and returns them read back.  With it, repeated and
    orphaned values are found first, and only then their rows.
    """
    return _union([unique_failures(tables, keep), relationship_failures(tables, keep),
                   *[check(tables) for check in (not_null_failures, range_failures, custom_failures)]])


def quality_report(failures: DataFrame) -> DataFrame:
    """Every rule of the suite with its failure count: table_name, column_name, check, failures, passed.

    Repeated and orphaned values count once each, other failures once per row.
    Rules with no failure appear with 0.
    """
    rules = ([(t, c, "unique") for t, cols in UNIQUE_RULES for c in cols]
             + [(t, c, "not_null") for t, cols in NOT_NULL_RULES for c in cols]
             + [(c, col, "relationship") for c, col, _, _ in RELATIONSHIP_RULES]
             + [(t, c, "range") for t, c, *_ in RANGE_RULES]
             + [(t, c, "custom") for t, c, _ in CUSTOM_RULES])
    rule = ["table_name", "column_name", "check"]
    catalog = failures.sparkSession.createDataFrame(rules, "table_name string, column_name string, check string")
    found = failures.groupBy(*rule, "value").agg(F.count("*").alias("_rows")).groupBy(*rule).agg(
        F.count("*").alias("_values"), F.sum("_rows").alias("_rows"))
    count = F.coalesce(F.when(F.col("check").isin("unique", "relationship"), F.col("_values")).otherwise(F.col("_rows")), F.lit(0))
    return catalog.join(found, rule, "left").select(*rule, count.cast("bigint").alias("failures"), (count == 0).alias("passed"))
