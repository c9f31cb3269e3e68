"""Typed catalog tables for the replicated data, hash-distributed by their keys.

The main table is bucketed and sorted on ``oid`` and the detail table on ``id``, so later
joins and lookups on those keys read co-located buckets instead of shuffling. Declared
limits (NOT NULL, maximum lengths) are checked with filters before the write; rows that
break them are not stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN_LIMITS = {"oid": 24}
DETAIL_LIMITS = {"id": 32, "oid": 24}


@dataclass(frozen=True)
class Catalog:
    database: str
    main: str
    detail: str


def within_limits(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Rows whose limited columns are non-NULL and at most their declared length."""
    cond = F.lit(True)
    for column, length in limits.items():
        cond = cond & F.col(column).isNotNull() & (F.length(column) <= length)
    return df.filter(cond)


def create_tables(spark: SparkSession, database: str, location: str, main: DataFrame,
                  detail: DataFrame, buckets: int | None = None) -> Catalog:
    """Create ``database`` at ``location`` with ``org_history`` bucketed by ``oid`` and
    ``org_history_detail`` bucketed by ``id``, filled from ``main`` and ``detail``.

    ``buckets`` defaults to the session's shuffle partition count, so a join of either
    table with data shuffled on its key needs no further exchange.

    Each input is rebalanced on its bucket key before the write: a hash partitioning that
    matches the bucket hash, so a write task holds about one bucket and the table gets one
    file per bucket rather than one per bucket per input task, while adaptive execution
    still splits the partition of a heavy key over several tasks.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    cat = Catalog(database, f"`{database}`.org_history", f"`{database}`.org_history_detail")
    (within_limits(main, MAIN_LIMITS).hint("rebalance", "oid").write.mode("overwrite").bucketBy(n, "oid").sortBy("oid")
     .format("parquet").saveAsTable(cat.main))
    (within_limits(detail, DETAIL_LIMITS).hint("rebalance", "id").write.mode("overwrite").bucketBy(n, "id").sortBy("id")
     .format("parquet").saveAsTable(cat.detail))
    return cat
