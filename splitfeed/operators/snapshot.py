"""Reading a collection export as initial inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitfeed.functions.json_values import json_type, member, parse_json
from splitfeed.spec import BAD_DOCUMENT, DEFAULT_SPEC, MISSING_FIELD, MISSING_KEY, CollectionSpec


def decode_snapshot(lines: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Validate each exported line as a document.

    Output: ``line_no``, ``oid`` (when readable), ``reason`` (bad_document, missing_key,
    missing_field or NULL), the text ``raw`` of rejected lines and the VARIANT ``doc`` of accepted ones.
    """
    parsed = lines.select("line_no", F.col("doc").alias("raw"), parse_json(F.col("doc")).alias("_d"))
    d = F.col("_d")
    oid_v = member(d, spec.key_member, spec.key_field)
    has_key = F.coalesce(json_type(oid_v) == "string", F.lit(False))
    missing = F.lit(False)
    for name in spec.projected_members:
        missing = missing | member(d, name).isNull()
    reason = (F.when(d.isNull() | (json_type(d) != "object"), F.lit(BAD_DOCUMENT))
              .when(~has_key, F.lit(MISSING_KEY))
              .when(missing, F.lit(MISSING_FIELD)))
    out = parsed.select("line_no", F.when(has_key, F.try_variant_get(oid_v, "$", "string")).alias("oid"),
                        reason.alias("reason"), "raw", d.alias("_d"))
    return out.select("line_no", "oid", "reason", F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw"),
                      F.when(F.col("reason").isNull(), F.col("_d")).alias("doc"))


def snapshot_sequence(decoded: DataFrame, first_change_seq: int, last_line_no: int) -> DataFrame:
    """Give accepted lines insert sequence numbers below ``first_change_seq`` that increase
    with ``line_no``; rejected lines get NULL."""
    seq = F.lit(first_change_seq - 1 - last_line_no).cast("bigint") + F.col("line_no")
    return decoded.withColumn("seq", F.when(F.col("reason").isNull(), seq))


def sequence_bounds(log: DataFrame, lines: DataFrame) -> tuple[int, int]:
    """Lowest change seq (0 for an empty log) and highest line number: two one-row aggregates."""
    first = log.agg(F.min("seq")).first()[0]
    last = lines.agg(F.max("line_no")).first()[0]
    return (0 if first is None else int(first)), (0 if last is None else int(last))
