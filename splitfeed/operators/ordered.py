"""Order-dependent per-key values computed in two levels, so no key is handled by one task.

A window partitioned by key alone sends every row of a key to one task; a key that holds a
third of the log would then be sorted and scanned by a single core. Here each key's rows
are first cut into global ranges of the ordering column (``buckets`` of equal width over
its span). The exact per-row answer combines a window inside each (key, range) with a
one-row-per-(key, range) summary whose own window is small: a key has at most ``buckets``
summary rows. ``neighbours`` cuts by the order of the rows themselves instead, so its ranges are of
equal size however the values are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitfeed.plans.storage import staged_table


def range_buckets(df: DataFrame, order: str, buckets: int = 4096) -> DataFrame:
    """Adds ``_b``: the index of the equal-width range of ``order`` that holds the row.

    The span comes from one min/max aggregate; ``order`` must be an integer column.
    """
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    lo = 0 if lo is None else int(lo)
    hi = lo if hi is None else int(hi)
    width = max(1, -(-(hi - lo + 1) // buckets))
    return df.withColumn("_b", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("bigint"))


def previous_value(df: DataFrame, key: str, order: str, buckets: int = 4096) -> DataFrame:
    """Adds ``_prev``: the greatest ``order`` of the same key below this row's ``order``.

    ``order`` must be unique within a key.
    """
    b = range_buckets(df, order, buckets)
    local = F.lag(order).over(Window.partitionBy(key, "_b").orderBy(order))
    b = b.withColumn("_local", local)
    summary = b.groupBy(key, "_b").agg(F.max(order).alias("_bmax"))
    summary = summary.select(key, "_b", F.lag("_bmax").over(Window.partitionBy(key).orderBy("_b")).alias("_before"))
    out = b.join(summary, [key, "_b"])
    return out.withColumn("_prev", F.coalesce("_local", "_before")).drop("_b", "_local", "_before")


def max_of_earlier(df: DataFrame, key: str, order: str, value: str, buckets: int = 4096) -> DataFrame:
    """Adds ``_earlier_max``: the greatest ``value`` among rows of the same key whose ``order``
    is strictly smaller than this row's (ties are not earlier). NULL when there is none."""
    b = range_buckets(df, order, buckets)
    frame = Window.partitionBy(key, "_b").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_local", F.max(value).over(frame))
    summary = b.groupBy(key, "_b").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, "_b", F.max("_bmax").over(before).alias("_before"))
    out = b.join(summary, [key, "_b"])
    return out.withColumn("_earlier_max", F.greatest("_local", "_before")).drop("_b", "_local", "_before")


@contextmanager
def neighbours(df: DataFrame, key: str, order: str, carry: list[str] = (), counted: str | None = None) -> Iterator[DataFrame]:
    """``df`` with each row's neighbours among the rows of its key, in ascending ``order`` (unique within a key).

    Adds ``_prev``, a struct of ``order`` and the ``carry`` columns of the row before, ``_next``, the ``order`` of
    the row after, and ``_count``, the sum of column ``counted`` up to this row. Rows are dealt out in ranges of
    (key, order) and stored for as long as the block lasts. Only keys that go on in another range need a summary, at
    most two rows per range, so the summary can be broadcast.
    """
    ranged = df.repartitionByRange(key, order).withColumn("_part", F.spark_partition_id())
    with staged_table(ranged) as parts:
        amount = F.col(counted).cast("bigint") if counted else F.lit(1).cast("bigint")
        row = F.struct(order, *carry)
        within = Window.partitionBy(key, "_part").orderBy(order)
        local = parts.select("*", F.lag(row).over(within).alias("_lag"), F.lead(order).over(within).alias("_lead"),
                             F.sum(amount).over(within).alias("_sum"))
        across = Window.partitionBy(key).orderBy("_part")
        ends = parts.groupBy(key, "_part").agg(F.max_by(row, order).alias("last"), F.min(order).alias("first"), F.sum(amount).alias("n"))
        ends = ends.select(key, "_part", F.lag("last").over(across).alias("_before"), F.lead("first").over(across).alias("_after"),
                           F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
        ends = ends.filter(F.col("_before").isNotNull() | F.col("_after").isNotNull())
        yield local.join(F.broadcast(ends), [key, "_part"], "left").select(
            *[F.col(c) for c in df.columns], F.coalesce("_lag", "_before").alias("_prev"), F.coalesce("_lead", "_after").alias("_next"),
            (F.col("_sum") + F.coalesce("_earlier", F.lit(0))).alias("_count"))
