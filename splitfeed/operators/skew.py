"""Joins that stay balanced when one key holds a large share of one side.

Hot keys are found with a keyed count whose result is bounded by construction: a key is
hot only if it holds more than ``total / max_hot_keys`` rows, so at most ``max_hot_keys``
keys qualify and the list can be broadcast safely whatever the data size. Rows of a hot
key on the many side are spread over several salt buckets, and the matching rows of the
other side are copied once per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, max_hot_keys: int = 10000, min_rows: int = 100000) -> DataFrame:
    """Keys holding more than ``max(total / max_hot_keys, min_rows)`` rows, with the number
    of salt buckets each needs so that one bucket holds about that many rows.

    Returns at most ``max_hot_keys`` rows (``_hot_key``, ``_buckets``). The per-key count is
    combined on the map side, so a heavy key is never gathered in one task.
    """
    total = df.count()
    threshold = max(total // max_hot_keys, min_rows, 1)
    counts = df.groupBy(F.col(key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.filter(F.col("_n") > threshold)
            .select("_hot_key", F.ceil(F.col("_n") / F.lit(threshold)).cast("int").alias("_buckets")))


def salted_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     max_hot_keys: int = 10000, min_rows: int = 100000) -> DataFrame:
    """``left LEFT OUTER JOIN right ON left[left_key] = right[right_key]``, balanced when
    some keys of ``right`` are heavy.

    Column names of ``left`` and ``right`` must be disjoint. A hot key always has right
    rows, so the NULL rows that empty salt buckets would add for its left copies are
    dropped; for every other key the join is the plain left join.
    """
    overlap = set(left.columns) & set(right.columns)
    if overlap:
        raise ValueError(f"left and right share columns {sorted(overlap)}")
    hot = F.broadcast(hot_keys(right, right_key, max_hot_keys, min_rows))
    r_cols = [F.col(c) for c in right.columns]
    marked = right.withColumn("_row", F.monotonically_increasing_id()).join(hot, F.col(right_key) == F.col("_hot_key"), "left")
    buckets = F.coalesce(F.col("_buckets"), F.lit(1))
    salt = F.pmod(F.xxhash64("_row"), buckets).cast("int")  # by row, as a hot key's rows may all be equal
    right_salted = marked.select(*r_cols, salt.alias("_r_salt"), F.lit(True).alias("_matched"))

    left_marked = left.join(hot, F.col(left_key) == F.col("_hot_key"), "left")
    left_salted = left_marked.select(
        *[F.col(c) for c in left.columns], F.col("_buckets").alias("_l_buckets"),
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)).alias("_l_salt"))

    cond = (F.col(left_key) == F.col(right_key)) & (F.col("_l_salt") == F.col("_r_salt"))
    joined = left_salted.join(right_salted, cond, "left")
    keep = joined.filter(F.col("_l_buckets").isNull() | F.col("_matched").isNotNull())
    return keep.select(*left.columns, *right.columns)
