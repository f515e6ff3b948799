"""Writing marts to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               num_partitions: int | None = None) -> None:
    """Replace ``table`` in the database at ``url`` with the rows of ``df``.

    ``truncate`` keeps the table definition (and grants) while replacing its
    rows; ``num_partitions`` bounds the number of concurrent connections.
    """
    out = df if num_partitions is None else df.coalesce(num_partitions)
    (out.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
