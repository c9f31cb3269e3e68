"""Readers for the stored tables, with declared schemas (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CHANGE_LOG_SCHEMA = "seq BIGINT, received_at TIMESTAMP, raw STRING"
SNAPSHOT_SCHEMA = "line_no BIGINT, exported_at TIMESTAMP, doc STRING"
MAIN_SCHEMA = (
    "oid STRING, _class STRING, corpId STRING, _delete STRING, effectDate TIMESTAMP_NTZ, "
    "effectVersion TINYINT, empId STRING, gmtCreate TIMESTAMP_NTZ, gmtModified TIMESTAMP_NTZ, "
    "invalidDate TIMESTAMP_NTZ, operate STRING, operateType STRING, syncDingTalk BOOLEAN, "
    "refKey ARRAY<STRING>"
)
DETAIL_SCHEMA = "id STRING, oid STRING, name STRING, value STRING"


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw change log: one delivered message per row (seq, received_at, raw)."""
    return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A collection export: one document per line (line_no, exported_at, doc)."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def read_main(spark: SparkSession, path: str) -> DataFrame:
    """A stored main table."""
    return spark.read.schema(MAIN_SCHEMA).parquet(path)


def read_detail(spark: SparkSession, path: str) -> DataFrame:
    """A stored detail table."""
    return spark.read.schema(DETAIL_SCHEMA).parquet(path)


class Tables:
    """The four tables of one collection, stored as parquet under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def change_events(self) -> DataFrame:
        return read_change_log(self.spark, self.path("change_events"))

    def snapshot_docs(self) -> DataFrame:
        return read_snapshot(self.spark, self.path("snapshot_docs"))

    def org_history(self) -> DataFrame:
        return read_main(self.spark, self.path("org_history"))

    def org_history_detail(self) -> DataFrame:
        return read_detail(self.spark, self.path("org_history_detail"))
