"""Exact order statistics without gathering the data in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, column: str, k: int, buckets: int = 1024) -> int:
    """The ``k``-th smallest (0-based) value of an integer column.

    Narrows the value range with histograms of at most ``buckets`` bars, each one
    distributed aggregate; only the bars reach the driver. Converges in
    ``log(range) / log(buckets)`` passes.
    """
    col = F.col(column)
    bounds = df.agg(F.min(col), F.max(col)).first()
    lo, hi = int(bounds[0]), int(bounds[1])
    rank = k
    data = df.select(col.alias("v"))
    while hi > lo:
        width = -(-(hi - lo + 1) // buckets)
        bars = (data.filter(F.col("v").between(lo, hi))
                .groupBy(F.expr(f"(v - ({lo}L)) div {width}L").alias("b"))
                .count().collect())
        seen = 0
        for b, n in sorted((int(r["b"]), int(r["count"])) for r in bars):
            if seen + n > rank:
                base = lo
                lo, hi = base + b * width, min(hi, base + (b + 1) * width - 1)
                rank -= seen
                break
            seen += n
        if width == 1:
            break
    return lo
