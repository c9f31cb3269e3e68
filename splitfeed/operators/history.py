"""How documents changed: every version of a document, and what moved between two states of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitfeed.functions import json_values as J
from splitfeed.operators import ordered, shred
from splitfeed.plans.storage import staged_table
from splitfeed.spec import DEFAULT_SPEC, CollectionSpec


def write_versions(messages: DataFrame, path: str, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Write one row per accepted upsert of ``messages`` (stored rows of ``replicate.stage_messages``) to ``path``.

    A version holds for log positions from ``from_seq`` up to, but not including, ``to_seq``, the next change of
    the key; NULL means that it is current. ``version`` counts the key's upserts from 1 and goes on after a delete. Only
    ``seq`` orders changes. Spans are found on the narrow key columns, then joined to the documents on ``seq``, which
    spreads a busy key like any other.
    """
    changes = messages.filter("status = 'accepted'")
    with ordered.neighbours(changes.select("oid", "seq", (1 - F.col("__op")).alias("upsert")), "oid", "seq", counted="upsert") as placed:
        spans = placed.select("seq", F.col("_next").alias("to_seq"), F.col("_count").alias("version"))
        fields = F.map_from_entries(F.transform("details", lambda d: F.struct(d["name"], d["value"])))
        versions = changes.filter("__op = 0").join(spans, "seq").select(
            "oid", F.col("seq").alias("from_seq"), "to_seq", "version", *[c for c in spec.main_columns if c != "oid"], "refKey",
            fields.alias("fields"))
        versions.write.mode("overwrite").parquet(path)
    return messages.sparkSession.read.schema(versions.schema).parquet(path)


def member_texts(fields: Column, name: str) -> Column:
    """The distinct texts at member ``name`` of the values in a map of dynamic fields: strings, and the
    string elements of arrays."""
    def texts(value: Column) -> Column:
        found = J.member(value, name)
        items = F.filter(F.try_variant_get(found, "$", "array<variant>"), lambda x: F.schema_of_variant(x) == "STRING")
        return (F.when(F.schema_of_variant(found) == "STRING", F.array(F.try_variant_get(found, "$", "string")))
                .otherwise(F.coalesce(F.transform(items, lambda x: F.try_variant_get(x, "$", "string")), F.array().cast("array<string>"))))
    return F.array_distinct(F.flatten(F.transform(F.map_values(fields), texts)))


def write_movements(accepted: DataFrame, path: str, member: str = "department", spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Write to ``path``, per text at ``member`` of the documents' dynamic fields: how many documents joined that group and left it
    over the log, how many are in it after their last change, and how many ever were.

    Only ``seq`` orders a document's changes; a delete takes it out of all its groups. Counts are first combined
    per group and document, so that a group with most of the documents is not counted in one task.
    """
    none = F.array().cast("array<string>")
    groups = F.coalesce(member_texts(shred.dynamic_fields(F.col("doc"), spec), member), none)
    with staged_table(accepted.select("oid", "seq", groups.alias("now"))) as states:
        with ordered.neighbours(states, "oid", "seq", carry=["now"]) as placed:
            before = F.coalesce("_prev.now", none)
            moves = placed.select("oid", F.explode(F.array_union("now", before)).alias("group"), "now", before.alias("before"), "_next")
            held, had = F.array_contains("now", F.col("group")), F.array_contains("before", F.col("group"))
            counts = (moves.groupBy("group", "oid")
                      .agg(F.count_if(held & ~had).alias("entries"), F.count_if(~held & had).alias("exits"),
                           F.count_if(held & F.col("_next").isNull()).alias("headcount"))
                      .groupBy("group").agg(*[F.sum(c).alias(c) for c in ("entries", "exits", "headcount")], F.count("*").alias("documents")))
            counts.write.mode("overwrite").parquet(path)
    return accepted.sparkSession.read.schema(counts.schema).parquet(path)


def current_profiles(accepted: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per current document: ``seq``, the main columns other than ``refKey``, and the layout's
    extractions merged from all dynamic fields of the very document that decided the row.

    If several fields give a column a value, the one whose name comes first in byte order decides. The
    merge happens inside the row, before documents meet by key, so only narrow rows are shuffled.
    """
    from splitfeed.operators.apply import current_main
    from splitfeed.operators.widen import extracted
    staged = shred.stage_members(shred.with_fields(accepted, spec), spec).withColumn("_names", F.array_sort(F.map_keys("_fields")))
    def first(i: int) -> Column:
        values = F.transform("_names", lambda name: extracted(spec, F.try_element_at("_fields", name))[i])
        return F.get(F.filter(values, lambda v: v.isNotNull()), F.lit(0))
    rows = staged.select("seq", F.when(F.col("op").isin(*spec.delete_ops), 1).otherwise(0).alias("__op"), "oid", *shred.main_columns(spec),
                         *[first(i).alias(ex.column) for i, ex in enumerate(spec.extractions)])
    return current_main(rows)


def mentioned_keys(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` once per word of the column ``text``, as ``oid`` (a word is a run of ASCII letters and digits), without the text."""
    words = F.array_distinct(F.regexp_extract_all(text, F.lit("[0-9A-Za-z]+"), F.lit(0)))
    return rows.select(*[c for c in rows.columns if c != text], F.explode(words).alias("oid"))


def write_contradictions(messages: DataFrame, lines: DataFrame, path: str, spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the accepted changes that contradict their document's state: ``seq, oid, kind, prev_seq, cause``.

    ``messages`` and ``lines`` are stored rows of ``replicate.stage_messages`` and ``snapshot.decode_snapshot``. A document
    exists at first if the export has it, then after every upsert. ``cause`` is quarantined if a rejected message since
    the document's previous change names its key, or, at its first change, a rejected line does; else the
    change before was lost. Rejected messages take their place among the changes of the keys they name, so one
    look at the neighbour in that order answers the question without comparing every pair.
    """
    changes = messages.filter("status = 'accepted'").select("oid", "seq", "op")
    exported = lines.filter("reason IS NULL").select("oid").distinct().withColumn("exported", F.lit(True))
    blamed = mentioned_keys(lines.filter("reason IS NOT NULL").select("raw"), "raw").distinct().withColumn("blamed", F.lit(True))
    named = mentioned_keys(messages.filter("status = 'rejected'").select("seq", "raw"), "raw").join(changes.select("oid").distinct(), "oid", "left_semi")
    events = changes.select("oid", "seq", F.lit(False).alias("reject")).unionByName(named.select("oid", "seq", F.lit(True).alias("reject")))
    with ordered.neighbours(changes, "oid", "seq", carry=["op"]) as placed, ordered.neighbours(events, "oid", "seq", carry=["reject"]) as mixed:
        explained = mixed.filter("NOT reject").select("seq", F.coalesce("_prev.reject", F.lit(False)).alias("explained"))
        first = F.col("_prev").isNull()
        there = F.when(first, F.coalesce("exported", F.lit(False))).otherwise(~F.col("_prev.op").isin(*spec.delete_ops))
        kind = (F.when((F.col("op") == "insert") & there, "insert_existing")
                .when(F.col("op").isin(*spec.delete_ops) & ~there, "delete_missing")
                .when((F.col("op") != "insert") & ~F.col("op").isin(*spec.delete_ops) & ~there, "update_missing"))
        found = (placed.join(exported, "oid", "left").withColumn("kind", kind).filter("kind IS NOT NULL")
                 .join(explained, "seq").join(blamed, "oid", "left"))
        quarantined = F.col("explained") | (first & F.coalesce("blamed", F.lit(False)))
        out = found.select("seq", "oid", "kind", F.col("_prev.seq").alias("prev_seq"), F.when(quarantined, "quarantined").otherwise("lost").alias("cause"))
        out.write.mode("overwrite").parquet(path)
    return messages.sparkSession.read.schema(out.schema).parquet(path)


def write_headcounts(periods: DataFrame, path: str) -> DataFrame:
    """Write ``group, from_time, to_time, headcount`` from ``group, member, from_time, to_time``.

    Each row is a longest span of time in which a group has the same number of members, above 0. A member counts from
    ``from_time`` up to, but not including, ``to_time``, and once however many of its periods overlap. Rows with a NULL or
    without any time in between are left out. Arrivals and departures are added up in the order of time, first per
    member and then per group, so neither a busy group nor a busy member has to fit into one task.
    """
    def steps(df: DataFrame, key: list[str], amount: str) -> DataFrame:
        return df.groupBy(F.struct(*key).alias("key"), "at").agg(F.sum(amount).alias("step")).filter("step != 0")

    ends = (periods.filter("group IS NOT NULL AND member IS NOT NULL AND from_time < to_time")
            .select("group", "member", F.inline(F.array(F.struct(F.col("from_time").alias("at"), F.lit(1).alias("n")),
                                                        F.struct(F.col("to_time").alias("at"), F.lit(-1).alias("n"))))))
    with ordered.neighbours(steps(ends, ["group", "member"], "n"), "key", "at", counted="step") as own:
        # A member joins when its first open period begins and leaves when the last one ends.
        change = F.when(F.col("_count") == F.col("step"), 1).when(F.col("_count") == 0, -1)
        moves = own.select("key.group", "at", change.alias("n")).filter("n IS NOT NULL")
        with ordered.neighbours(steps(moves, ["group"], "n"), "key", "at", counted="step") as counts:
            out = counts.filter("_count > 0").select("key.group", F.col("at").alias("from_time"), F.col("_next").alias("to_time"), F.col("_count").alias("headcount"))
            out.write.mode("overwrite").parquet(path)
    return periods.sparkSession.read.schema(out.schema).parquet(path)


def group_periods(accepted: DataFrame, member: str = "department", who: str = "empId", since: str = "effectDate",
                  until: str = "invalidDate", spec: CollectionSpec = DEFAULT_SPEC) -> DataFrame:
    """``group, member, from_time, to_time`` of the current documents: the texts at ``member`` of their dynamic
    fields, and three main columns read strictly, so that an unusable value is NULL."""
    from splitfeed.operators.apply import current_main
    groups = F.coalesce(member_texts(shred.dynamic_fields(F.col("doc"), spec), member), F.array().cast("array<string>"))
    columns = dict(zip([c for c in spec.main_columns if c != "oid"], shred.main_columns(spec, shred.STRICT)))
    rows = shred.stage_members(accepted, spec).select(
        "seq", F.when(F.col("op").isin(*spec.delete_ops), 1).otherwise(0).alias("__op"), "oid", groups.alias("groups"),
        columns[who].alias("member"), columns[since].alias("from_time"), columns[until].alias("to_time"))
    return current_main(rows).select(F.explode("groups").alias("group"), "member", "from_time", "to_time")
