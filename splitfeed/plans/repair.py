"""Work on stored tables: replay quarantined messages, level a warehouse with its source, make a field a
column, erase deleted documents."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitfeed.functions import json_values as J
from splitfeed.functions.keys import detail_key
from splitfeed.operators import apply, decode
from splitfeed.operators.history import mentioned_keys
from splitfeed.plans import replicate as rep
from splitfeed.plans.storage import staged_table
from splitfeed.spec import DEFAULT_SPEC, CollectionSpec


def repaired_rules(spec: CollectionSpec = DEFAULT_SPEC) -> CollectionSpec:
    """Rules under which a ``replace`` is an update, a plain text ``_id`` is a key, and a missing member is NULL."""
    return replace(spec, upsert_ops=(*spec.upsert_ops, "replace"), plain_keys=True, require_members=False)


def replay_rejects(spark: SparkSession, replica: rep.Replica, spec: CollectionSpec) -> None:
    """Judge the messages in a replica's rejects table again, under the rules of ``spec``.

    Messages that now pass move into the detail and change tables at their own ``seq``, and the main table is
    decided anew, so an old change neither overrides a newer one nor revives a deleted key. The others stay rejected,
    with their reason under these rules; rejected export lines stay as they are.

    Rows are only added if the table lacks them, and the rejects table is rewritten last. A replay that
    stopped halfway is therefore finished by the next one, and replaying again changes nothing.
    """
    rejects = spark.read.parquet(replica.rejects)
    again = rejects.filter("seq IS NOT NULL").select("seq", F.lit(None).cast("timestamp").alias("received_at"), "raw")
    with ExitStack() as stages:
        judged = stages.enter_context(staged_table(rep.stage_messages(decode.decode_envelopes(again, spec), spec)))
        lines = stages.enter_context(staged_table(rejects.filter("seq IS NULL")))
        tables = rep.output_tables(judged, spec)
        for name, key in (("detail", ["seq", "id"]), ("changes", ["seq"])):
            stored = spark.read.parquet(getattr(replica, name)).select(*key)
            present = stored.join(tables[name].select(*key), key, "left_semi")
            tables[name].join(present, key, "left_anti").select(tables[name].columns).write.mode("append").parquet(getattr(replica, name))
        rep.current_main_rows(spark.read.parquet(replica.changes)).write.mode("overwrite").parquet(replica.main)
        tables["rejects"].unionByName(lines).write.mode("overwrite").parquet(replica.rejects)


def write_resync(spark: SparkSession, lines: DataFrame, log: DataFrame, main: DataFrame, detail: DataFrame, path: str,
                 spec: CollectionSpec = DEFAULT_SPEC) -> rep.Replica:
    """Write the fewest changes that bring the stored tables ``main`` and ``detail`` level with their source.

    The right state is that of the export ``lines`` followed by the change ``log``. ``main`` under ``path`` gets a row
    per key to change: ``__op`` 0 with the right row, or 1 with the key alone where it should have none. ``refKey``
    compares in any order, with repeats; two NULLs are equal. ``detail`` gets the right documents' fields
    that no stored row holds with an equal JSON value. Neither stored table is touched.
    """
    out = rep.Replica(path)
    columns = [*[c for c in spec.main_columns if c != "oid"], "refKey"]
    with ExitStack() as stages:
        messages = rep.stage_messages(decode.decode_log(log, spec), spec).filter("status = 'accepted'")
        states = (rep.stage_lines(lines, spec).filter("reason IS NULL")
                  .select(F.lit(0).alias("source"), F.col("line_no").alias("place"), F.lit(0).alias("__op"), "oid", *columns, "details")
                  .unionByName(messages.select(F.lit(1).alias("source"), F.col("seq").alias("place"), "__op", "oid", *columns, "details")))
        right = stages.enter_context(staged_table(apply.latest_per_key(states, "oid", ["source", "place"]).filter("__op = 0")))

        def compared(side: str):
            return F.struct(*[F.array_sort(f"{side}.{c}") if c == "refKey" else F.col(f"{side}.{c}") for c in columns])
        missing, extra = F.col("s.in_table").isNull(), F.col("r.__op").isNull()
        joined = right.alias("r").join(main.withColumn("in_table", F.lit(True)).alias("s"), "oid", "full_outer")
        (joined.filter(missing | extra | ~compared("r").eqNullSafe(compared("s")))
         .select(F.when(extra, 1).otherwise(0).alias("__op"), "oid", *[F.col(f"r.{c}").alias(c) for c in columns])
         .write.mode("overwrite").parquet(out.main))

        fields = right.select("oid", F.explode("details").alias("d")).select("d.id", "oid", "d.name", "d.value")
        held = detail.select("id", J.json_key(J.compact_json(J.parse_json(F.col("value")))).alias("key")).filter("key IS NOT NULL")
        (fields.withColumn("key", J.json_key(F.col("value"))).join(held, ["id", "key"], "left_anti").drop("key")
         .write.mode("overwrite").parquet(out.detail))
    return out


def promote_field(spark: SparkSession, replica: rep.Replica, field: str, path: str) -> rep.Replica:
    """Write a replica's main and detail tables to ``path`` with a dynamic field turned into a main column.

    The column holds the field's whole value, as JSON text, in the very document that decided the row; NULL if that one lacks
    it. The detail table and ``refKey`` lose the field. Only the stored tables are read, and they stay as they
    are. A field that is a column already changes nothing.
    """
    out = rep.Replica(path)
    main, detail = spark.read.parquet(replica.main), spark.read.parquet(replica.detail)
    if field not in main.columns:
        values = detail.filter(F.col("name") == field).select("seq", "oid", F.col("value").alias(field))
        refs = F.array_remove("refKey", detail_key(F.lit(field), F.col("oid")))
        main = main.withColumn("refKey", refs).join(values, ["seq", "oid"], "left").select(*main.columns, f"`{field}`")
    detail.filter(~F.col("name").eqNullSafe(F.lit(field))).write.mode("overwrite").parquet(out.detail)
    main.write.mode("overwrite").parquet(out.main)
    return out


def write_erased(spark: SparkSession, log: DataFrame, path: str, spec: CollectionSpec = DEFAULT_SPEC) -> rep.Replica:
    """Rewrite a change log, and its detail and rejects tables, without what deleted documents held.

    Erased are the keys whose last change is a delete. Their inserts and updates go, and so does every
    rejected message that holds such a key as a whole word (a run of ASCII letters and digits); deletes stay, so the log replays to the same main
    table. ``messages`` under ``path`` is the new log with one copy of each kept message. ``log`` itself is not touched.
    """
    out = rep.Replica(path)
    with ExitStack() as stages:
        staged = stages.enter_context(staged_table(rep.stage_messages(decode.decode_log(log, spec), spec, keep_text=True)))
        erased = stages.enter_context(staged_table(apply.deleted_keys(rep.tagged_changes(staged, spec)).select("oid")))
        rejected = staged.filter("status = 'rejected'")
        words = mentioned_keys(rejected.select("seq", "raw"), "raw")
        held = staged.filter("status = 'accepted' AND __op = 0").select("seq", "oid").unionByName(words)
        dropped = stages.enter_context(staged_table(held.join(erased, "oid", "left_semi").select("seq").distinct()))
        kept = staged.join(dropped, "seq", "left_anti")
        tables = rep.output_tables(kept, spec)
        for name in ("detail", "rejects"):
            tables[name].write.mode("overwrite").parquet(getattr(out, name))
        kept.select("seq", "received_at", "raw").write.mode("overwrite").parquet(out.messages)
    return out
