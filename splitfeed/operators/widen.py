"""The wide view: main rows joined back to their detail rows with JSON members extracted.

Plan: ``explode(refKey)`` on the main table (narrow), project the detail table down to its
id, name and the extracted members (narrow, and it shrinks what is shuffled), then one
left outer equi-join on the detail id, balanced for heavy ids by ``skew.salted_left_join``.
It is not a pivot: a document with three dynamic fields gives three rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitfeed.functions import json_values as J
from splitfeed.operators.skew import salted_left_join
from splitfeed.spec import DEFAULT_SPEC, CollectionSpec

def unnest_ref_keys(main: DataFrame) -> DataFrame:
    """One row per (main row, element of refKey) with ``_key`` the element; an empty or NULL
    refKey gives no row (inner expansion)."""
    return main.select("*", F.explode("refKey").alias("_key"))


def extracted(spec: CollectionSpec, value: Column) -> list[Column]:
    """The configured members of a parsed detail value, unnamed, in order."""
    cols = []
    for ex in spec.extractions:
        v = J.member(value, *ex.path.split("."))
        if ex.kind == "time":
            cols.append(J.epoch_millis_to_local_text(J.member_millis(v), spec.zone))
        elif ex.kind == "text":
            cols.append(J.member_text(v))
        else:
            raise ValueError(f"unknown extraction kind {ex.kind!r}")
    return cols


def _parsed(spec: CollectionSpec) -> Column:
    return J.parse_members(F.col("value"), *(ex.path for ex in spec.extractions))


def extract_members(detail: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """The detail table with its value parsed once and the configured members extracted."""
    parsed = detail.select("*", _parsed(spec).alias("_v"))
    cols = [c.alias(ex.column) for c, ex in zip(extracted(spec, F.col("_v")), spec.extractions)]
    return parsed.select(*detail.columns, *cols)


def left_join_details(main: DataFrame, detail: DataFrame, max_hot_keys: int = 10000,
                      min_rows: int = 100000) -> DataFrame:
    """Expanded main rows left-joined to detail rows on ``id = _key`` only.

    Returns ``oid``, ``_key``, ``id``, ``detail_oid``, ``name``, ``value``.
    """
    left = unnest_ref_keys(main).select("oid", "_key")
    right = detail.select("id", F.col("oid").alias("detail_oid"), "name", "value")
    joined = salted_left_join(left, right, "_key", "id", max_hot_keys, min_rows)
    return joined.select("oid", "_key", "id", "detail_oid", "name", "value")


def wide_view(main: DataFrame, detail: DataFrame, spec: CollectionSpec = DEFAULT_SPEC,
              max_hot_keys: int = 10000, min_rows: int = 100000) -> DataFrame:
    """One row per (main row, refKey element, matching detail row); an element without a
    detail row gives one row with NULL detail columns.

    Columns: the layout's main columns other than ``refKey``, ``name``, then one column per
    configured extraction, in order. Extractions may bear any name, also that of another column.
    """
    main_cols, members = spec.main_columns, extracted(spec, F.col("_v"))
    left = unnest_ref_keys(main).select(*[F.col(c).alias(f"_m{i}") for i, c in enumerate(main_cols)], "_key")
    right = (detail.select("id", "name", _parsed(spec).alias("_v"))
             .select(F.col("id").alias("_id"), F.col("name").alias("_name"),
                     *[c.alias(f"_x{i}") for i, c in enumerate(members)]))
    joined = salted_left_join(left, right, "_key", "_id", max_hot_keys, min_rows)
    return joined.select(*[F.col(f"_m{i}").alias(c) for i, c in enumerate(main_cols)], F.col("_name").alias("name"),
                         *[F.col(f"_x{i}").alias(ex.column) for i, ex in enumerate(spec.extractions)])
