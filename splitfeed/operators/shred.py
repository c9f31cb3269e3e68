"""Splitting accepted documents into typed main rows and per-field detail rows.

All of these are narrow (per-row) transformations: no shuffle. Input is the output of
``decode.accepted_changes`` (or any frame with ``seq``, ``oid``, ``op`` and VARIANT ``doc``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitfeed.functions import json_values as J
from splitfeed.functions.keys import detail_key
from splitfeed.spec import DEFAULT_SPEC, CollectionSpec

LENIENT = "lenient"
STRICT = "strict"


def dynamic_fields(doc: Column, spec: CollectionSpec = DEFAULT_SPEC) -> Column:
    """Map of every top-level member that is not a known member to its VARIANT value.

    Matching is exact and case-sensitive; the map is empty, not NULL, when there is none.
    """
    known = F.array(*[F.lit(k) for k in spec.known_members])
    members = F.try_variant_get(doc, "$", "map<string,variant>")
    return F.map_filter(members, lambda k, _v: ~F.array_contains(known, k))


def ref_keys(fields: Column, oid: Column) -> Column:
    """Sorted detail ids of a document's dynamic fields; empty when it has none."""
    return F.array_sort(F.transform(F.map_keys(fields), lambda k: detail_key(k, oid)))


def with_fields(upserts: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds the dynamic-field map ``_fields`` (computed once per document)."""
    return upserts.withColumn("_fields", dynamic_fields(F.col("doc"), spec))


def stage_members(df: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds each projected member of ``doc`` as a VARIANT column ``_m_<column>`` with its JSON
    type in ``_m_<column>_t``; ``main_columns`` reads these."""
    doc = F.col("doc")
    return J.with_types(df, {f"_m_{c}": J.member(doc, name) for c, name in spec.members})


def main_columns(spec: CollectionSpec = DEFAULT_SPEC, coercion: str = LENIENT) -> list[Column]:
    """Typed main-table column expressions (without ``oid`` and ``refKey``) over the columns
    added by ``stage_members``."""
    text = J.lenient_text if coercion == LENIENT else J.strict_text
    to_long = J.lenient_long if coercion == LENIENT else J.strict_long
    flag = J.lenient_flag if coercion == LENIENT else J.strict_flag

    def m(c):
        return F.col(f"_m_{c}"), F.col(f"_m_{c}_t")

    exprs = {}
    for column, _ in spec.text_columns:
        exprs[column] = text(*m(column))
    for column, _ in spec.date_columns:
        exprs[column] = J.epoch_millis_to_local(to_long(*m(column)), spec.zone)
    if spec.version_column:
        vcol, _ = spec.version_column
        version_int = to_long(*m(vcol))
        version_int = J.small_int(version_int, 32) if coercion == LENIENT else version_int
        exprs[vcol] = J.small_int(version_int, 8)
    if spec.flag_column:
        fcol, _ = spec.flag_column
        exprs[fcol] = flag(*m(fcol))
    return [exprs[c].alias(c) for c in spec.main_columns if c != "oid"]


def project_main_rows(upserts: DataFrame, spec: CollectionSpec = DEFAULT_SPEC,
                      coercion: str = LENIENT, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One typed main row per accepted insert or update, with its sorted ``refKey``."""
    staged = upserts if "_fields" in upserts.columns else with_fields(upserts, spec)
    staged = stage_members(staged, spec)
    return staged.select(
        *keep, "oid", *main_columns(spec, coercion),
        ref_keys(F.col("_fields"), F.col("oid")).alias("refKey"),
    )


def unpivot_detail_rows(upserts: DataFrame, spec: CollectionSpec = DEFAULT_SPEC,
                        keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One detail row per dynamic field: id, oid, name exactly as sent, and the whole value
    as compact JSON text. A document without dynamic fields gives no row."""
    staged = upserts if "_fields" in upserts.columns else with_fields(upserts, spec)
    exploded = staged.select(*keep, "oid", F.explode(F.col("_fields")).alias("name", "_value"))
    return exploded.select(
        *keep, detail_key(F.col("name"), F.col("oid")).alias("id"), "oid", "name",
        F.to_json(F.col("_value")).alias("value"),
    )


def delete_tombstones(deletes: DataFrame) -> DataFrame:
    """A key-only row for each accepted delete."""
    return deletes.select("seq", "oid", F.lit(1).alias("__op"))


def split_dynamic_fields(upserts: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Each document's dynamic fields as a map of name to compact JSON text."""
    staged = with_fields(upserts, spec)
    return staged.select("seq", "oid", F.transform_values("_fields", lambda _k, v: F.to_json(v)).alias("fields"))
