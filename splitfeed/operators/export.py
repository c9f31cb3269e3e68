"""JSON lines for a bulk warehouse load: one object per main change or detail row.

Main upserts carry ``__op`` 0 and every main column (NULLs written as JSON null), with
``refKey`` as an array and dates as local date-time text; tombstones carry only ``__op``
1 and the key; detail rows carry ``value`` as nested JSON rather than a quoted string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitfeed.functions import json_values as J
from splitfeed.spec import DEFAULT_SPEC, CollectionSpec

MAIN_TARGET = "org_history"
DETAIL_TARGET = "org_history_detail"
_KEEP_NULLS = {"ignoreNullFields": "false"}


def load_time_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS``, dropping ``.000`` when the milliseconds are zero and then
    ``:00`` when the seconds are zero too (``2022-10-01T00:00``)."""
    return F.regexp_replace(J.local_millis_text(ts), r"(:00)?\.000$", "")


def _main_line(spec: CollectionSpec) -> Column:
    """The JSON of a main-table change: all columns of an upsert, the key alone of a tombstone."""
    date_cols = {c for c, _ in spec.date_columns}
    fields = [F.col("__op")]
    for c in spec.main_columns:
        fields.append(load_time_text(F.col(c)).alias(c) if c in date_cols else F.col(c))
    fields.append(F.col("refKey"))
    upsert = F.to_json(F.struct(*fields), _KEEP_NULLS)
    tombstone = F.to_json(F.struct(F.col("__op"), F.col("oid")), _KEEP_NULLS)
    return F.when(F.col("__op") == 0, upsert).otherwise(tombstone)


def _detail_line(id: Column, name: Column, value: Column) -> Column:
    """The JSON of a detail row; ``value`` is embedded as JSON, not as text."""
    return F.to_json(F.struct(F.lit(0).alias("__op"), id.alias("id"), F.col("oid"), name.alias("name"),
                              F.try_parse_json(value).alias("value")), _KEEP_NULLS)


def main_lines(changes: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """(target, seq, line) for tagged main-table changes (``__op`` 0 upserts, 1 tombstones)."""
    return changes.select(F.lit(MAIN_TARGET).alias("target"), "seq", _main_line(spec).alias("line"))


def detail_lines(details: DataFrame) -> DataFrame:
    """(target, seq, line) for detail rows."""
    line = _detail_line(F.col("id"), F.col("name"), F.col("value"))
    return details.select(F.lit(DETAIL_TARGET).alias("target"), "seq", line.alias("line"))


def load_lines(staged: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """(target, seq, line) for both tables from each accepted message (see ``replicate.stage_messages``), in one pass."""
    main = F.array(F.struct(F.lit(MAIN_TARGET).alias("target"), _main_line(spec).alias("line")))
    details = F.transform("details", lambda d: F.struct(F.lit(DETAIL_TARGET).alias("target"), _detail_line(d["id"], d["name"], d["value"]).alias("line")))
    lines = F.when(F.col("__op") == 0, F.concat(main, details)).otherwise(main)
    return staged.filter("status = 'accepted'").select("seq", F.inline(lines)).select("target", "seq", "line")


def write_load_files(lines: DataFrame, path: str) -> None:
    """One text folder per target table (``target=<table>/``), one JSON object per line."""
    lines.select("target", "line").write.mode("overwrite").partitionBy("target").text(path)
