"""Pick the current version of each keyed record.

Landed tables hold one row per record per run; the current version of a key
is the row with the greatest ordering tuple (e.g. updated instant, then
loaded_at).  This is a ``row_number`` over a window partitioned by the key with
a rank filter, which Spark plans with a partial per-partition group limit
before the shuffle: each map task forwards at most one row per key, so a key
landed thousands of times (or a replayed run) does not flood one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (descending, NULL lowest)."""
    w = Window.partitionBy(*keys).orderBy(*[o.desc_nulls_last() for o in order])
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))
