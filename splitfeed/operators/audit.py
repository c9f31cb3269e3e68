"""Audits of the change log and of what replication made of it.

All are keyed aggregates (combined on the map side before their shuffle) or narrow
projections over decoded messages; per-key order questions use ``ordered``'s two-level
windows so that a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitfeed.functions import json_values as J
from splitfeed.operators import ordered, shred
from splitfeed.spec import DEFAULT_SPEC, MALFORMED_ENVELOPE, CollectionSpec


def conflicting_copies(log: DataFrame) -> DataFrame:
    """Log offsets stored more than once whose copies do not all carry the same text.

    ``variants`` counts distinct ``raw`` values, NULL counting as one. Identical copies are
    merged by the first, (seq, raw)-keyed aggregate before anything crosses the network.
    """
    per_text = log.groupBy("seq", "raw").agg(F.count(F.lit(1)).alias("_n"))
    per_seq = per_text.groupBy("seq").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_seq.filter((F.col("copies") > 1) & (F.col("variants") > 1)).select(
        "seq", "copies", "variants")


def namespace_inventory(decoded: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Messages per source namespace (not malformed), flagging the selected one."""
    ok = decoded.filter(F.col("reason").isNull() | (F.col("reason") != MALFORMED_ENVELOPE))
    counts = ok.groupBy("db", "coll").agg(F.count(F.lit(1)).alias("messages"))
    selected = F.coalesce((F.col("db") == spec.db) & (F.col("coll") == spec.coll), F.lit(False))
    return counts.select("db", "coll", "messages", selected.alias("selected"))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Quarantined messages per reason, with the lowest and highest seq."""
    return rejects.groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def hot_keys_topk(accepted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most accepted changes, ties by key ascending.

    The count is combined on the map side; ordering and limit plan as a distributed
    top-k, so only ``k`` rows per task meet in the final step.
    """
    counts = accepted.groupBy("oid").agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.desc("changes"), F.asc("oid")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("changes"), F.asc("oid")))
    return top.select("oid", "changes", rank.alias("rank"))


def key_lifecycle(accepted: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Per key: first and last seq, changes by operation, whether it is live and whether an
    upsert ever followed a delete."""
    op = F.col("op")
    is_upsert = op.isin(*spec.upsert_ops)
    per_key = accepted.groupBy("oid").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count(F.when(op == "insert", 1)).alias("inserts"),
        F.count(F.when(op.isin(*[o for o in spec.upsert_ops if o != "insert"]), 1)).alias("updates"),
        F.count(F.when(op.isin(*spec.delete_ops), 1)).alias("deletes"),
        F.max(F.struct("seq", is_upsert.alias("up"))).alias("_last"),
        F.max(F.when(is_upsert, F.col("seq"))).alias("_last_upsert"),
        F.min(F.when(op.isin(*spec.delete_ops), F.col("seq"))).alias("_first_delete"),
    )
    revived = F.coalesce(F.col("_last_upsert") > F.col("_first_delete"), F.lit(False))
    return per_key.select("oid", "first_seq", "last_seq", "inserts", "updates", "deletes",
                          F.col("_last.up").alias("live"), revived.alias("revived"))


def dynamic_field_catalog(upserts: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Every dynamic field name seen in accepted documents, with where and how it appears."""
    staged = shred.with_fields(upserts, spec)
    fields = staged.select("seq", "oid", F.explode("_fields").alias("name", "_v"))
    fields = fields.select("seq", "oid", "name", J.json_type(F.col("_v")).alias("_t"))
    return fields.groupBy("name").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("oid").alias("keys"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.array_sort(F.collect_set("_t")).alias("json_types"))


def coercion_anomalies(upserts: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (change, column) where lenient conversion substituted a value.

    Kinds: ``null_as_text`` and ``container_as_text`` for text columns, ``date_default``
    and ``version_default`` when a number was needed but the member is neither a number of 64
    bits, a boolean nor such a number as text, or when the date lies beyond what its column holds,
    ``version_overflow`` when the version does not fit a tinyint,
    and ``boolean_default`` when the flag is none of a boolean, an integer or a string that
    trims to true or false.
    """
    staged = shred.stage_members(upserts, spec)

    def m(c):
        return F.col(f"_m_{c}"), F.col(f"_m_{c}_t")

    def numeric(v, t):
        text = F.try_variant_get(v, "$", "string")
        return ((t == "boolean") | ((t == "number") & F.try_variant_get(v, "$", "bigint").isNotNull())
                | ((t == "string") & J.text_to_long(text).isNotNull()))

    cases = []
    for column, _ in spec.text_columns:
        v, t = m(column)
        kind = F.when(t == "null", "null_as_text").when(t.isin("object", "array"), "container_as_text")
        cases.append((column, kind, v))
    for column, _ in spec.date_columns:
        v, t = m(column)
        date = J.epoch_millis_to_local(J.lenient_long(v, t), spec.zone)
        cases.append((column, F.when(~numeric(v, t) | date.isNull(), "date_default"), v))
    if spec.version_column:
        vcol, _ = spec.version_column
        v, t = m(vcol)
        version_int = J.small_int(J.lenient_long(v, t), 32)
        kind = (F.when(~numeric(v, t), "version_default")
                .when(J.small_int(version_int, 8).isNull(), "version_overflow"))
        cases.append((vcol, kind, v))
    if spec.flag_column:
        fcol, _ = spec.flag_column
        v, t = m(fcol)
        trimmed = J.trim_controls(F.try_variant_get(v, "$", "string"))
        usable = (t == "boolean") | J.is_integral(v) | ((t == "string") & trimmed.isin("true", "false"))
        cases.append((fcol, F.when(~usable, "boolean_default"), v))

    items = F.array(*[F.struct(F.lit(c).alias("column"), k.alias("kind"), F.to_json(v).alias("raw_value"))
                      for c, k, v in cases])
    out = staged.select("seq", "oid", F.explode(F.filter(items, lambda e: e["kind"].isNotNull())).alias("a"))
    return out.select("seq", "oid", "a.column", "a.kind", "a.raw_value")


def late_changes(accepted: DataFrame, buckets: int = 4096) -> DataFrame:
    """Accepted changes that arrived after a change of the same key with a higher seq.

    The highest seq received strictly earlier for the key (a prefix maximum in arrival
    order) exceeds the change's own seq exactly when it was overtaken, and is then the
    highest overtaking seq.
    """
    timed = accepted.select("seq", "oid", "op", "received_at",
                            F.unix_micros("received_at").alias("_t"))
    prefix = ordered.max_of_earlier(timed, "oid", "_t", "seq", buckets)
    late = prefix.filter(F.col("_earlier_max") > F.col("seq"))
    return late.select("seq", "oid", "op", "received_at", F.col("_earlier_max").alias("overtaken_by"))


def field_value_history(upserts: DataFrame, spec: CollectionSpec = DEFAULT_SPEC,
                        buckets: int = 4096) -> DataFrame:
    """Each change of a dynamic field's value per key, over the key's upserts in seq order.

    Values are compact JSON of the parsed value (object members sorted), and numbers compare by
    value, so equal JSON compares equal whatever its spelling. An absent field counts as NULL.
    """
    return field_changes(shred.split_dynamic_fields(upserts, spec), buckets)


def field_changes(fields: DataFrame, buckets: int = 4096) -> DataFrame:
    """``field_value_history`` from each upsert's map of fields (``seq, oid, fields``), which is read several times.

    Only keys pass through the windows; the maps are joined to them afterwards, on ``seq``.
    """
    prev = ordered.previous_value(fields.select("oid", "seq"), "oid", "seq", buckets)
    earlier = fields.select("oid", F.col("seq").alias("_prev"), F.col("fields").alias("_prev_fields"))
    pairs = prev.join(fields.select("seq", "fields"), "seq").join(earlier, ["oid", "_prev"], "left")
    names = F.array_distinct(F.concat(F.map_keys("fields"),
                                      F.coalesce(F.map_keys("_prev_fields"), F.array().cast("array<string>"))))
    exploded = pairs.select("oid", "seq", "fields", "_prev_fields", F.explode(names).alias("name"))
    value = F.try_element_at("fields", F.col("name"))
    prev_value = F.try_element_at("_prev_fields", F.col("name"))
    changed = exploded.filter(~J.same_json(value, prev_value))
    return changed.select("oid", "name", "seq", value.alias("value"), prev_value.alias("prev_value"))


def redelivery_latency(log: DataFrame) -> DataFrame:
    """Per log offset stored more than once: how many copies arrived and the delay between
    the first and the last delivery, to size how long the offset index must be kept.

    One aggregate keyed by ``seq``, combined on the map side, so an offset redelivered
    many times is reduced inside each input task.
    """
    per_seq = log.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"),
                                     F.min("received_at").alias("first_received_at"),
                                     F.max("received_at").alias("last_received_at"))
    delay = (F.unix_micros("last_received_at") - F.unix_micros("first_received_at")) / F.lit(1_000_000.0)
    return per_seq.filter(F.col("copies") > 1).select(
        "seq", "copies", "first_received_at", "last_received_at", delay.alias("delay_seconds"))


def detail_schema_by_field(detail: DataFrame) -> DataFrame:
    """Per dynamic field name of the detail table: stored rows, distinct keys, values that
    are not JSON, and the merged JSON schema of its values, to plan typed columns for
    popular fields.

    The schema merge (``schema_of_variant_agg``) and the counts are partial aggregates, so
    a field present in most documents is combined on the map side, never in one task.
    """
    parsed = detail.select("name", "oid", "value", F.try_parse_json(F.col("value")).alias("_v"))
    return parsed.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("oid").alias("keys"),
        F.count(F.when(F.col("value").isNotNull() & F.col("_v").isNull(), 1)).alias("not_json"),
        F.schema_of_variant_agg(F.col("_v")).alias("value_schema"))
