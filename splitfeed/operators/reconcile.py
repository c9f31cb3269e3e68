"""Comparing two versions of the main table key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAIN_VALUE_COLUMNS = ["_class", "corpId", "_delete", "effectDate", "effectVersion", "empId",
                      "gmtCreate", "gmtModified", "invalidDate", "operate", "operateType",
                      "syncDingTalk", "refKey"]


def reconcile_main(expected: DataFrame, stored: DataFrame, columns=MAIN_VALUE_COLUMNS) -> DataFrame:
    """Keys only in ``expected`` (missing_in_table), only in ``stored`` (extra_in_table), or
    in both with differing columns (different, with the sorted names in ``diff``).

    Two NULLs are equal; ``refKey`` arrays compare as sets. One full outer join on the key,
    which is unique on both sides.
    """
    def side(df, tag):
        return df.select(F.col("oid"), F.lit(True).alias(f"_in_{tag}"),
                         *[F.col(c).alias(f"{tag}_{c}") for c in columns])

    joined = side(expected, "e").join(side(stored, "s"), "oid", "full_outer")

    def same(c):
        a, b = F.col(f"e_{c}"), F.col(f"s_{c}")
        if c == "refKey":
            a, b = F.array_sort(F.array_distinct(a)), F.array_sort(F.array_distinct(b))
        return a.eqNullSafe(b)

    diff = F.filter(F.array(*[F.when(~same(c), F.lit(c)) for c in sorted(columns)]), lambda x: x.isNotNull())
    in_e, in_s = F.col("_in_e").isNotNull(), F.col("_in_s").isNotNull()
    empty = F.array().cast("array<string>")
    status = (F.when(in_e & ~in_s, "missing_in_table").when(~in_e & in_s, "extra_in_table")
              .when(F.size(diff) > 0, "different"))
    out = joined.select("oid", status.alias("status"),
                        F.when(in_e & in_s, diff).otherwise(empty).alias("diff"))
    return out.filter(F.col("status").isNotNull())
