"""How long changes took from their source to the log, per hour of source time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitfeed.functions import json_values as J
from splitfeed.operators import audit, ordered
from splitfeed.plans.storage import staged_table


def write_freshness(accepted: DataFrame, path: str) -> DataFrame:
    """Write ``hour, changes, overtaken, median_ms, p95_ms, max_ms`` of accepted changes (``seq, oid, op, received_at, raw``).

    A change's source time is the whole number at ``source.ts_ms`` of its envelope; those without one share a row whose
    hour and delays are NULL. ``overtaken`` counts changes that arrived after a newer one of their key. The median and
    the 95th percentile are delays that occur: equal delays are counted first, then added up in order, so that
    an hour with most of the changes is spread over many tasks.
    """
    sent = J.member(J.parse_members(F.col("raw"), "source.ts_ms"), "source", "ts_ms")
    number = F.when(J.json_type(sent) == "number", F.try_variant_get(sent, "$", "bigint"))
    number = F.when(number.cast("double") == F.try_variant_get(sent, "$", "double"), number)
    hour = J.epoch_millis_to_local(F.try_subtract(number, F.pmod(number, F.lit(3_600_000).cast("bigint"))), 0)
    timed = accepted.select("seq", number.alias("ms"), "received_at", hour.alias("hour"))
    late = audit.late_changes(accepted).select("seq", F.lit(1).alias("late"))
    delay = F.when(F.col("hour").isNotNull(), F.unix_millis("received_at") - F.col("ms"))
    with staged_table(timed.join(late, "seq", "left").select("hour", delay.alias("delay"), "late")) as changes:
        totals = changes.groupBy("hour").agg(F.count("*").alias("changes"), F.count("late").alias("overtaken"), F.max("delay").alias("max_ms"))
        delays = changes.filter("hour IS NOT NULL").groupBy("hour", "delay").agg(F.count("*").alias("n"))
        with ordered.neighbours(delays, "hour", "delay", counted="n") as counted:
            def share(percent: int):
                return F.min(F.when(F.col("_count") * 100 >= F.col("changes") * percent, F.col("delay")))
            ranks = counted.join(totals.select("hour", "changes"), "hour").groupBy("hour").agg(
                share(50).alias("median_ms"), share(95).alias("p95_ms"))
            out = totals.join(ranks, "hour", "left").select("hour", "changes", "overtaken", "median_ms", "p95_ms", "max_ms")
            out.write.mode("overwrite").parquet(path)
    return accepted.sparkSession.read.schema(out.schema).parquet(path)
