"""Each dynamic field of the current documents as a typed table of its own.

A field's value may be nested to any depth. Its non-empty objects are opened, and what remains (texts, numbers,
booleans, nulls, arrays and empty objects) are the cells of its row. A cell's column is named by its path, a
JSON Pointer such as ``/onBoardingDate/$date``, and typed by all values found there. So a
field may change its shape between documents and still be read without JSON functions.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitfeed.functions import json_values as J
from splitfeed.plans import replicate as rep
from splitfeed.plans.storage import join_path, staged_table

#: Tables written at the same time.
WRITERS = 8
_PARTS = "array<struct<path:string,value:variant>>"


def current_fields(main: DataFrame, detail: DataFrame) -> DataFrame:
    """``oid, name, value``: the fields of those documents that decided the rows of ``main``."""
    return detail.join(main.select("seq", "oid"), ["seq", "oid"], "left_semi").select("oid", "name", "value")


def cells(text: Column) -> Column:
    """The cells of a JSON text, as an array of ``path`` and VARIANT ``value``.

    Each step opens one level of objects. No text nests deeper than it has opening braces; steps that find
    nothing left to open cost next to nothing.
    """
    def step(state: Column, _: Column) -> Column:
        parts = F.transform(state["open"], lambda p: F.struct(
            p["path"].alias("path"), p["value"].alias("value"),
            F.coalesce(F.map_entries(F.try_variant_get(p["value"], "$", "map<string,variant>")), F.array()).alias("members")))
        closed = F.transform(F.filter(parts, lambda p: F.size(p["members"]) == 0),
                             lambda p: F.struct(p["path"].alias("path"), p["value"].alias("value")))
        opened = F.flatten(F.transform(parts, lambda p: F.transform(p["members"], lambda m: F.struct(
            F.concat(p["path"], F.lit("/"), F.replace(F.replace(m["key"], F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))).alias("path"),
            m["value"].alias("value")))))
        return F.when(F.size(state["open"]) == 0, state).otherwise(
            F.struct(F.concat(state["cells"], closed).alias("cells"), opened.alias("open")))

    start = F.struct(F.array().cast(_PARTS).alias("cells"),
                     F.array(F.struct(F.lit("").alias("path"), J.parse_json(text).alias("value"))).cast(_PARTS).alias("open"))
    return F.aggregate(F.sequence(F.lit(0), F.regexp_count(text, F.lit(r"\{"))), start, step, lambda state: state["cells"])


def _kind(value: Column) -> Column:
    """The JSON type of a cell, but ``whole`` for numbers without a fraction that fit 64 bits."""
    whole = F.try_variant_get(value, "$", "bigint").cast("string")
    return F.when((J.json_type(value) == "number") & whole.isNotNull() & J.same_json(F.to_json(value), whole), "whole").otherwise(J.json_type(value))


def _column_type() -> Column:
    """The narrowest type that holds all cells of a group; JSON nulls have no say."""
    def all_are(*kinds: str) -> Column:
        return F.bool_and(F.when(F.col("kind") != "null", F.col("kind").isin(*kinds)))
    return (F.when(all_are("boolean"), "boolean").when(all_are("whole"), "bigint")
            .when(all_are("whole", "number"), "double").otherwise("string"))


def _typed(text: Column, kind: str) -> Column:
    return J.text_to_long(text) if kind == "bigint" else text.try_cast(kind)


def _column_names(paths: list[str]) -> dict[str, str]:
    """A column name per path: the path itself, or ``value`` for the field as a whole. Spark does not tell
    upper from lower case, so of paths that differ only in it, all but the first get a number."""
    names, used = {}, defaultdict(int)
    for path in sorted(paths):
        name = path or "value"
        while used[name.lower()]:
            used[name.lower()] += 1
            name = f"{path}#{used[name.lower()]}"
        used[name.lower()] += 1
        names[path] = name
    return names


def write_field_tables(spark: SparkSession, replica: rep.Replica, root: str) -> None:
    """Write a table per dynamic field name under ``root``, and ``columns``, which lists what each holds.

    Names are exact, while folders may not tell upper from lower case, so a table's folder is named by the readable part of
    its field's name and a digest. Its rows are ``oid`` and the typed cells, one row per document that has the field, also
    if all cells are null. The driver holds the list of columns, as it must to declare the tables; it
    grows with the kinds of members, not with the documents.
    """
    fields = current_fields(spark.read.parquet(replica.main), spark.read.parquet(replica.detail))
    folder = F.concat_ws("_", F.substring(F.regexp_replace(F.lower("name"), "[^a-z0-9]+", "_"), 1, 80), F.substring(F.md5("name"), 1, 12))
    opened = fields.select(folder.alias("folder"), "name", "oid", F.transform(cells(F.col("value")), lambda c: F.struct(
        c["path"].alias("path"), _kind(c["value"]).alias("kind"), J.member_text(c["value"]).alias("text"))).alias("cells"))
    with staged_table(opened.hint("rebalance", "folder"), ["folder"]) as rows:
        found = (rows.select("folder", "name", F.inline("cells")).groupBy("folder", "name", "path")
                 .agg(_column_type().alias("type")).collect())
        tables = defaultdict(dict)
        for row in found:
            tables[row.folder][row.path] = row
        named = [(*row, name) for table in tables.values() for path, name in _column_names(list(table)).items() for row in [table[path]]]
        spark.createDataFrame(named, "folder string, name string, path string, type string, column string").write.parquet(join_path(root, "columns"))

        def write(table: str) -> None:
            held = F.map_from_arrays(F.col("cells.path"), F.col("cells.text"))
            columns = [_typed(F.try_element_at("held", F.lit(path)), kind).alias(column)
                       for folder, _, path, kind, column in named if folder == table]
            (rows.filter(F.col("folder") == table).select("oid", held.alias("held")).select("oid", *columns)
             .write.parquet(join_path(root, "tables", table)))
        with ThreadPoolExecutor(WRITERS) as pool:
            list(pool.map(write, tables))


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    """``name, oid, path, type, value``: a row for every cell of all field tables that is not null, its value as text."""
    tables = defaultdict(list)
    for row in spark.read.parquet(join_path(root, "columns")).collect():
        tables[row.folder, row.name].append(row)
    out = spark.createDataFrame([], "name string, oid string, path string, type string, value string")
    for (folder, name), columns in sorted(tables.items()):
        schema = ", ".join(f"`{c.column.replace('`', '``')}` {c.type}" for c in columns)
        table = spark.read.schema(f"oid string, {schema}").parquet(join_path(root, "tables", folder))
        found = F.array(*[F.struct(F.lit(c.path).alias("path"), F.lit(c.type).alias("type"),
                                   F.col(f"`{c.column.replace('`', '``')}`").cast("string").alias("value")) for c in columns])
        out = out.union(table.select(F.lit(name), "oid", F.inline(found)).filter("value IS NOT NULL"))
    return out
