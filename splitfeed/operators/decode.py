"""Decoding and validation of change envelopes.

Every stored message ends in exactly one of three places: accepted (a valid change of the
selected namespace), rejected (with a reason), or filtered (a valid message of another
namespace). Each message is parsed once; the document it carries is parsed once more into
a VARIANT that all later projections read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitfeed.functions.json_values import json_type, member, parse_json, parse_members, with_types
from splitfeed.spec import (BAD_DOCUMENT, DEFAULT_SPEC, MALFORMED_ENVELOPE, MISSING_FIELD,
                            MISSING_KEY, UNSUPPORTED_OPERATION, CollectionSpec)


def dedupe_redeliveries(log: DataFrame) -> DataFrame:
    """One row per distinct ``seq``: the copy with the earliest ``received_at``, ties broken
    by ``raw`` in byte order with NULL first; ``copies`` counts the stored rows.

    One shuffle on ``seq`` (uniformly spread log offsets); the aggregate combines copies on
    the map side first.
    """
    first = F.min(F.struct(F.col("received_at"), F.col("raw"))).alias("first")
    return (log.groupBy("seq")
            .agg(first, F.count(F.lit(1)).alias("copies"))
            .select("seq", F.col("first.received_at").alias("received_at"),
                    F.col("first.raw").alias("raw"), "copies"))


def decode_envelopes(messages: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Decode each message into operation, key, namespace and document, or a reject reason.

    Input columns: ``seq``, ``received_at``, ``raw`` (one row per message). Output adds
    ``op``, ``oid``, ``db``, ``coll``, ``key_doc`` (the parsed full document of an upsert
    or key document of a delete), ``doc`` (the document of an accepted upsert, else NULL)
    and ``reason``. The first failing test gives the reason: malformed envelope,
    unsupported operation, bad document, missing key, missing projected field. Repeated member
    names make a document bad, but not an envelope or a key document, where the last value counts.
    """
    base = list(messages.columns)
    env = messages.select("*", parse_members(
        F.col("raw"), "operationType", "fullDocument", "documentKey", "ns.db", "ns.coll").alias("_env"))
    e = F.col("_env")
    env = with_types(env, {"_op": member(e, "operationType"), "_full": member(e, "fullDocument"),
                           "_key": member(e, "documentKey")})
    op = F.when(F.col("_op_t") == "string", F.try_variant_get(F.col("_op"), "$", "string"))
    full_text = F.when(F.col("_full_t") == "string", F.try_variant_get(F.col("_full"), "$", "string"))
    key_text = F.when(F.col("_key_t") == "string", F.try_variant_get(F.col("_key"), "$", "string"))
    staged = env.select(
        *base, op.alias("op"),
        *[F.when(F.schema_of_variant(member(e, "ns", c)) == "STRING", F.try_variant_get(member(e, "ns", c), "$", "string")).alias(c)
          for c in ("db", "coll")],
        F.when(op.isin(*spec.upsert_ops), parse_json(full_text))
         .when(op.isin(*spec.delete_ops), parse_members(key_text, f"{spec.key_member}.{spec.key_field}")).alias("key_doc"))
    kdoc = F.col("key_doc")
    present = F.array(*[member(kdoc, name).isNotNull() for name in spec.projected_members])
    key = member(kdoc, spec.key_member, spec.key_field)
    if spec.plain_keys:
        plain = member(kdoc, spec.key_member)
        key = F.when(json_type(plain) == "string", plain).otherwise(key)
    staged = with_types(staged, {"_oid": key})
    staged = staged.select("*", json_type(kdoc).alias("_kdoc_t"),
                           F.array_contains(present, False).alias("_missing"))
    opc = F.col("op")
    is_upsert = opc.isin(*spec.upsert_ops)
    has_key = F.coalesce(F.col("_oid_t") == "string", F.lit(False))
    reason = (F.when(opc.isNull(), F.lit(MALFORMED_ENVELOPE))
              .when(~opc.isin(*spec.upsert_ops, *spec.delete_ops), F.lit(UNSUPPORTED_OPERATION))
              .when(kdoc.isNull() | (F.col("_kdoc_t") != "object"), F.lit(BAD_DOCUMENT))
              .when(~has_key, F.lit(MISSING_KEY))
              .when(is_upsert & F.col("_missing") & F.lit(spec.require_members), F.lit(MISSING_FIELD)))
    out = staged.select(
        *base, "op",
        F.when(has_key, F.try_variant_get(F.col("_oid"), "$", "string")).alias("oid"),
        "db", "coll", "key_doc", reason.alias("reason"))
    out = out.withColumn("doc", F.when(F.col("reason").isNull() & is_upsert, F.col("key_doc")))
    return evaluate_once(out)


def evaluate_once(df: DataFrame) -> DataFrame:
    """Emit every row through a one-element generator so each column is computed once.

    Catalyst pushes filters beneath projections by inlining the projected expressions, and
    filters get no common-subexpression elimination: a later ``reason IS NULL`` would parse
    the embedded document once per reference. Filters on generator output stay above it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def in_namespace(spec: CollectionSpec = DEFAULT_SPEC) -> Column:
    """True for messages of the selected database and collection (exact, case-sensitive)."""
    def named(column: str, name: str | None) -> Column:
        return F.col(column).isNotNull() if name is None else F.col(column).eqNullSafe(F.lit(name))
    return named("db", spec.db) & named("coll", spec.coll)


def accepted_changes(decoded: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Valid changes of the selected namespace."""
    return decoded.filter(F.col("reason").isNull() & in_namespace(spec))


def rejected_messages(decoded: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Messages to quarantine: malformed ones whatever their namespace, and other rejects of
    the selected namespace. Messages of other namespaces are filtered, not rejected."""
    r = F.col("reason")
    return decoded.filter(r.isNotNull() & ((r == MALFORMED_ENVELOPE) | in_namespace(spec)))


def filtered_messages(decoded: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Well-formed messages outside the selected namespace."""
    r = F.col("reason")
    return decoded.filter((r.isNull() | (r != MALFORMED_ENVELOPE)) & ~in_namespace(spec))


def branch_of(spec: CollectionSpec = DEFAULT_SPEC) -> Column:
    """'upsert' for insert-like operations, 'delete' for deletes."""
    return F.when(F.col("op").isin(*spec.upsert_ops), F.lit("upsert")).otherwise(F.lit("delete"))


def decode_log(log: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Deduplicate redeliveries, then decode: the common first step of every job."""
    return decode_envelopes(dedupe_redeliveries(log), spec)
