"""Issue updates per hour from a stream of landed rows, late ones counted apart.

An update may be landed many times, in any order and in different batches; it arrived when
it was first loaded.  No watermark can say when an earlier row is no longer to come, so what has
been seen is kept in a table and not in the stream's state: one row per update with its
earliest load, merged by each micro-batch.  A batch that is processed again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksight.functions.time import parse_instant, utc_wall_clock
from tracksight.plans.jobs import publishing
from tracksight.plans.warehouse import Warehouse
from tracksight.streaming.upsert import landed_stream

TABLE = "issue_updates"


def merge_updates(wh: Warehouse, landed: DataFrame) -> None:
    """Add the updates of a batch to the table of those seen."""
    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("issue_id", "updated").agg(F.min("arrived").alias("arrived"))

    with publishing(wh):
        seen = landed.select(F.col("id").alias("issue_id"), parse_instant("fields.updated").alias("updated"), utc_wall_clock("loaded_at").alias("arrived"))
        new = wh.stash(earliest(seen.where("updated is not null")))
        parts = wh.parts_of(new, "issue_id")
        stored = wh.read(TABLE, parts, "issue_id")
        wh.write_parts(TABLE, new if stored is None else earliest(stored.unionByName(new)), "issue_id", parts)


def count_stream(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, max_files: int | None = None) -> None:
    """Take in all issue rows landed since the last run, then stop."""
    query = (landed_stream(spark, landing, "tracker_issues", max_files).writeStream
             .foreachBatch(lambda batch, _: merge_updates(wh, batch))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def updates_per_hour(wh: Warehouse, late_after_hours: int = 24) -> DataFrame:
    """``hour, updates, late_updates``; an update is late if it arrived more than the given hours after it was made."""
    late = F.col("arrived") > F.timestamp_add("HOUR", F.lit(late_after_hours), F.col("updated"))
    return wh.read(TABLE).groupBy(F.date_trunc("hour", "updated").cast("timestamp_ntz").alias("hour")).agg(
        F.count_if(~F.coalesce(late, F.lit(False))).alias("updates"), F.count_if(late).alias("late_updates"))
