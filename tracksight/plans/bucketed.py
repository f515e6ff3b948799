"""Marts stored in buckets, so that reports join them without moving the facts again.

Both facts are bucketed and sorted by issue, dimensions by their own key.  Joining the facts by
issue then needs neither a shuffle nor a sort, however often it is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETED_BY = {"dim_projects": "project_id", "dim_users": "user_id", "fct_issues_details": "issue_id", "fct_transitions": "issue_id"}


def store_bucketed(spark: SparkSession, marts: dict[str, DataFrame], database: str, folder: str, buckets: int = 16) -> None:
    """Write marts as catalog tables of ``database`` with their files under ``folder``, replacing tables of the same names.

    Choose ``buckets`` once and for all tables, so that one bucket of the largest fact stays near a gigabyte.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, rows in marts.items():
        key = BUCKETED_BY[name]
        (rows.repartition(buckets, key).write.mode("overwrite").option("path", f"{folder}/{name}")
         .bucketBy(buckets, key).sortBy(key).saveAsTable(f"{database}.{name}"))


def issue_activity(spark: SparkSession, database: str) -> DataFrame:
    """Every issue with its project's name, its number of changes by kind, and the days since the last one, from bucketed marts."""
    issues, moves, projects = (spark.table(f"{database}.{name}") for name in ("fct_issues_details", "fct_transitions", "dim_projects"))
    changes = moves.groupBy("issue_id").agg(F.count("*").alias("changes"), F.count_if(F.col("transition_field") == "status").alias("status_changes"),
                                            F.count_if(F.col("transition_field") == "assignee").alias("handovers"), F.max("transition_date").alias("last_change"))
    found = issues.join(changes, "issue_id", "left").join(projects.select("project_id", F.col("project_name").alias("project")), "project_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("changes", "status_changes", "handovers")]
    return found.select("issue_id", "issue_key", "project", "status", *counts, "last_change",
                        F.timestamp_diff("DAY", F.col("last_change"), F.col("snapshot_dttm")).alias("days_since_change"))
