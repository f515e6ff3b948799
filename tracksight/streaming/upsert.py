"""Streaming upserts of landed records into keyed raw tables.

The landing folder is read as a file stream with an explicit schema; each
micro-batch is merged into the warehouse by key with ``foreachBatch`` and
published.  The merge keeps the greatest version of every key among stored
and new rows (newest ``updated`` for issues, latest listing for users and
projects), so it is idempotent and independent of batch boundaries: a batch
replayed after a failure, late files and replayed old versions change
nothing.  A batch rewrites only the table parts that its keys fall in.  Consumed input is tracked in the checkpoint, so a stopped job
resumes where it left off.  ``trigger(availableNow=True)`` processes what is
there and stops, which suits scheduled runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tracksight import schemas
from tracksight.plans import jobs
from tracksight.plans.warehouse import Warehouse


def landed_stream(spark: SparkSession, landing: str, name: str, max_files: int | None = None) -> DataFrame:
    """File stream of one landed table: a Parquet file or a folder of files, matched by its exact name."""
    reader = spark.readStream.schema(schemas.LANDED[name]).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, last = os.path.split(landing.rstrip("/"))
    return reader.parquet(os.path.join(folder, "{" + last + "}"))


LOADED_AS = {"tracker_issues": "issues", "tracker_users": "users", "tracker_projects": "projects"}


def _merge_batch(wh: Warehouse, name: str):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        jobs.extract_load(wh, **{LOADED_AS[name]: batch})
    return apply


def stream_upsert(spark: SparkSession, landing: str, name: str, wh: Warehouse, checkpoint: str,
                  max_files: int | None = None) -> None:
    """Merge everything new under ``landing`` into the warehouse, then stop."""
    query = (landed_stream(spark, landing, name, max_files).writeStream
             .foreachBatch(_merge_batch(wh, name))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
