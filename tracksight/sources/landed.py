"""Readers of the landed tracker tables (Parquet), always with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tracksight import schemas


def landed_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table under ``root``, read with its declared schema."""
    return spark.read.schema(schemas.LANDED[name]).parquet(landed_path(root, name))


def read_issues(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "tracker_issues")


def read_users(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "tracker_users")


def read_projects(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "tracker_projects")


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "api_pages")


def read_cursors(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "sync_cursors")
