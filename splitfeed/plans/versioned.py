"""A keyed main table that is kept current by loads, each published as a version that stays readable.

Keys are dealt into a fixed number of buckets by their hash. A load rewrites only the buckets that its changes
touch, into files of its own, and then publishes a manifest: a small file that says which load holds
each bucket. Until the manifest is there, readers see the version before; older manifests and their files
stay. Buckets keep tombstones, so a late change can neither override nor revive a key.

Each stored row also says which load decided it and whether the key had a row before. The net changes of a load
are therefore read straight from the buckets that it wrote.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from splitfeed.plans.storage import join_path, publish_text, published_texts


class VersionedTable:
    """A versioned table under ``root`` for change rows (``seq``, ``__op`` 0 or 1, ``oid`` and columns) of ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, buckets: int = 1024):
        self.spark, self.root, self.buckets = spark, root, buckets
        self.columns = [c for c in schema.names if c not in ("seq", "__op", "oid")]
        empty = spark.createDataFrame([], schema).select("seq", "__op", "oid", *self.columns)
        self._known: dict[str, dict] = {}
        self.stored = empty.select("*", F.lit("").alias("decided_by"), F.lit(True).alias("had_row")).schema

    def versions(self) -> dict[str, dict[str, str]]:
        """For every published load, in order: which load's files hold each bucket."""
        new = published_texts(self.spark, join_path(self.root, "versions"), skip=self._known)
        self._known |= {name: json.loads(text) for name, text in new.items()}
        return {v["load"]: v["buckets"] for _, v in sorted(self._known.items())}

    def bucket(self) -> Column:
        """The bucket of a row, by its ``oid``."""
        return F.pmod(F.xxhash64("oid"), F.lit(self.buckets)).cast("int")

    def _rows(self, buckets: dict[str, str]) -> DataFrame:
        paths = [join_path(self.root, "rows", f"load={load}", f"bucket={b}") for b, load in buckets.items()]
        return self.spark.read.schema(self.stored).parquet(*paths) if paths else self.spark.createDataFrame([], self.stored)

    def load(self, changes: DataFrame, name: str, touched: list[int] | None = None) -> bool:
        """Apply ``changes`` and publish the version ``name``; False, changing nothing, if it is published already.

        ``touched`` lists the buckets of the changed keys, if they are known.

        A load that failed left at most files that no manifest names; the next try replaces them.
        """
        versions = self.versions()
        if name in versions:
            return False
        current = list(versions.values())[-1] if versions else {}
        if touched is None:
            touched = [r.b for r in changes.select(self.bucket().alias("b")).distinct().collect()]
        touched = [str(b) for b in touched]
        if touched:
            old = self._rows({b: current[b] for b in touched if b in current})
            new = changes.select("seq", "__op", "oid", *self.columns, F.lit(name).alias("decided_by"), F.lit(None).cast("boolean").alias("had_row"))
            last = F.max(F.struct("seq", "__op", *self.columns, "decided_by", "had_row")).alias("r")
            live = F.coalesce(F.bool_or(F.when(F.col("decided_by") != name, F.col("__op") == 0)), F.lit(False)).alias("live")
            merged = old.unionByName(new).groupBy("oid").agg(last, live).select(
                "r.seq", "r.__op", "oid", *[f"r.{c}" for c in self.columns], "r.decided_by",
                F.when(F.col("r.decided_by") == name, F.col("live")).otherwise(F.col("r.had_row")).alias("had_row"), self.bucket().alias("bucket"))
            merged.write.mode("overwrite").partitionBy("bucket").parquet(join_path(self.root, "rows", f"load={name}"))
        manifest = {"load": name, "buckets": current | {b: name for b in touched}}
        if not publish_text(self.spark, join_path(self.root, "versions", f"{len(versions):08d}"), json.dumps(manifest)):
            raise RuntimeError(f"another load was published while {name} ran")
        return True

    def read(self, name: str | None = None) -> DataFrame:
        """The main table as of version ``name``, by default the newest."""
        versions = self.versions()
        buckets = versions[name] if name else list(versions.values())[-1] if versions else {}
        return self._rows(buckets).filter("__op = 0").select("seq", "oid", *self.columns)

    def net_changes(self) -> DataFrame:
        """``load, oid, change``, ``seq`` and columns of every row that differs from the version before.

        ``change`` is insert, update or delete; a delete has no other columns. A key that came and went within one load
        gives no row.
        """
        loads = list(self.versions())
        rows = (self.spark.read.schema(StructType([*self.stored]).add("load", "string")).parquet(join_path(self.root, "rows"))
                if loads else self.spark.createDataFrame([], StructType([*self.stored]).add("load", "string")))
        live = F.col("__op") == 0
        rows = rows.filter(F.col("load").isin(loads) & (F.col("decided_by") == F.col("load")) & (live | F.col("had_row")))
        change = F.when(~live, "delete").when(F.col("had_row"), "update").otherwise("insert")
        return rows.select("load", "oid", change.alias("change"), *[F.when(live, F.col(c)).alias(c) for c in ("seq", *self.columns)])
