"""Connected components of links between rows, computed as keyed aggregates and joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitfeed.plans.storage import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps neither
    repeat its work nor depend on any executor."""
    path = f"{shared_dir(df.sparkSession)}/splitfeed/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for a broadcast join if it is stored and has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def _hung_on_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself: its larger
    neighbours, or else its smaller ones and the node."""
    pairs = links.union(links.select("b", "a")).toDF("node", "other") if larger else links.toDF("node", "other")
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    joined = pairs.join(least, "node")
    if larger:
        return joined.filter("other > node").select(F.col("other").alias("a"), F.col("root").alias("b"))
    kept = joined.filter("other != root").select(F.col("other").alias("a"), F.col("root").alias("b"))
    return kept.union(least.select(F.col("node").alias("a"), F.col("root").alias("b")))


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one root, and no root hangs on another node."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).union(
        links.select("b", F.lit(0)).distinct())
    return ends.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (two long columns, in any order).

    ``component`` is the smallest id that can be reached. Each round hangs the neighbours of
    every node on the smallest one, until all hang on a root; the number of rounds grows with the
    logarithm of the longest chain. Null ends and self links are ignored; no links give no rows.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .filter("a != b").distinct())
    while not _settled(links):
        links = stored(_hung_on_smallest(_hung_on_smallest(links, larger=True), larger=False).distinct())
    return (links.toDF("id", "component")
            .union(links.select("b", "b").distinct().toDF("id", "component")))
