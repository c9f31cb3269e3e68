"""Applying changes: last write wins per key, deletes, merges and point-in-time state.

Key resolution is an aggregate (``max`` of a struct led by the ordering key), not a
window: Spark combines rows on the map side before the shuffle, so a key that receives a
large share of all changes is reduced inside each input task and never lands whole in
one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str | tuple[str, ...], order: list[str]) -> DataFrame:
    """For every ``key`` (one or more columns), the row with the greatest ``order`` tuple (compared left to right,
    NULL lowest). Other columns come from that row."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in rows.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*order, *rest)).alias("_w")
    return rows.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + rest])


def current_main(changes: DataFrame) -> DataFrame:
    """The current main table from tagged change rows (``seq``, ``__op``, ``oid``, columns):
    per oid, the highest-seq change; keys whose last change is a delete have no row.
    A late change with a lower seq never overrides or revives a key."""
    latest = latest_per_key(changes, "oid", ["seq"])
    cols = [c for c in changes.columns if c != "__op"]
    return latest.filter(F.col("__op") == 0).select(*cols)


def deleted_keys(changes: DataFrame) -> DataFrame:
    """Keys whose highest-seq change is a delete, with ``had_upsert`` telling whether an
    upsert with a lower seq exists."""
    per_key = changes.groupBy("oid").agg(
        F.max(F.struct("seq", "__op")).alias("_last"),
        F.min(F.when(F.col("__op") == 0, F.col("seq"))).alias("_first_upsert"),
    )
    return (per_key.filter(F.col("_last.__op") == 1)
            .select("oid", F.col("_last.seq").alias("seq"),
                    F.coalesce(F.col("_first_upsert") < F.col("_last.seq"), F.lit(False)).alias("had_upsert")))


def merge_into_main(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge tagged changes into an existing main table whose rows predate every change.

    Existing rows of keys without changes stay as stored (``seq`` NULL); a key with changes
    takes the state of its highest-seq change (an upsert replaces or inserts, a delete
    removes). Expressed as one keyed aggregate over the union of both inputs.
    """
    cols = [c for c in changes.columns if c not in ("seq", "__op")]
    old = existing.select(F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("seq"),
                          F.lit(0).alias("__op"), *cols)
    new = changes.select(F.lit(1).alias("_src"), "seq", "__op", *cols)
    latest = latest_per_key(old.unionByName(new), "oid", ["_src", "seq"])
    return latest.filter(F.col("__op") == 0).select("seq", *cols)


def state_as_of(changes: DataFrame, as_of: int) -> DataFrame:
    """The current main table computed from changes with ``seq <= as_of`` only."""
    return current_main(changes.filter(F.col("seq") <= F.lit(as_of)))


def current_details(details: DataFrame) -> DataFrame:
    """For every detail id, the stored row of the highest seq."""
    latest = latest_per_key(details.select("id", "seq", "oid", "name", "value"), "id", ["seq"])
    return latest.select("id", "seq", "oid", "name", "value")


def referenced_details(details: DataFrame, main: DataFrame) -> DataFrame:
    """Detail rows whose id is an element of some main row's ``refKey`` (semi join on the
    distinct referenced ids, which hold one row per id and so cannot skew)."""
    refs = main.select(F.explode("refKey").alias("id")).distinct()
    return details.join(refs, "id", "left_semi")


def unreferenced_details(details: DataFrame, main: DataFrame) -> DataFrame:
    """Detail rows whose id is in no main row's ``refKey``."""
    refs = main.select(F.explode("refKey").alias("id")).distinct()
    return details.join(refs, "id", "left_anti")
