"""Session settings the library relies on, and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC session (timestamps are modelled as UTC
# wall-clock values), adaptive execution for runtime re-planning (coalescing,
# broadcast conversion from measured sizes, skew splitting).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tracksight", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate and written tables.

    Taken from ``spark.checkpoint.dir``.  A session on a local master has no
    other machines, so there a fresh local folder stands in when the setting is
    missing; on a cluster a missing setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="tracksight-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder of its own for one job run, under the shared folder."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


class Scratch:
    """Intermediate tables of one job run, as Parquet under the shared folder.

    A saved table is read back from shared storage, so losing an executor never
    loses it and its lineage ends there.  ``drop`` deletes a table this object
    wrote once nothing needs it any more; what a lazy result still reads stays.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.base = new_run_dir(spark, label)
        self._written = 0

    def save(self, df: DataFrame) -> SavedTable:
        path = f"{self.base}/{self._written}"
        self._written += 1
        df.write.option("compression", "zstd").parquet(path)
        return SavedTable(self.spark.read.schema(df.schema).parquet(path), path)

    def drop(self, *tables: SavedTable) -> None:
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            if not table.path.startswith(self.base + "/"):
                raise ValueError(f"not written by this run: {table.path}")
            path = jvm.org.apache.hadoop.fs.Path(table.path)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


class SavedTable(NamedTuple):
    df: DataFrame
    path: str
