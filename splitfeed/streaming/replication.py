"""Continuous replication with Structured Streaming.

The change log is read as a stream with its declared schema and every micro-batch is
handled by one ``foreachBatch`` call that decodes it once (staged as scratch Parquet
under the shared folder) and writes, in this order:

1. ``messages/batch_id=N``: every message of the batch, its text and where it went;
2. ``rejects/batch_id=N``: quarantined messages (seq, raw, reason);
3. ``detail/batch_id=N``: detail rows of accepted upserts;
4. ``changes/batch_id=N``: tagged main-table changes (upserts and tombstones).

Each write overwrites only its batch's folder, so a batch replayed after a failure
(Spark reruns the same batch id from the offset log) rewrites the same rows instead of
adding copies. A batch reads nothing that earlier batches stored, so its work does not grow
with the age of the stream. A message redelivered in another batch is therefore stored again;
readers keep the copy that was received first, as a batch run over the whole log does, so the
tables do not depend on how the log was split.

The current main table is the last change per key over all stored changes, tombstones
included, so a late change with a lower seq never overrides or revives a key whatever
batch it arrives in.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from splitfeed.operators import decode
from splitfeed.plans import replicate as rep
from splitfeed.plans.storage import join_path, path_exists, staged_table
from splitfeed.sources.change_stream import read_change_stream
from splitfeed.spec import DEFAULT_SPEC, CollectionSpec


#: Lower than the number of any batch; an export applied first is batch -1.
BEFORE_ALL = -2


class InjectedStop(RuntimeError):
    """Raised by a ``stop_after`` hook to interrupt a batch between two writes."""


@dataclass(frozen=True)
class StreamReplica(rep.Replica):
    """Folders of a streaming replica; the checkpoint lives beside its tables."""

    @property
    def checkpoint(self) -> str:
        return join_path(self.root, "_checkpoint")

    def batch(self, table: str, batch_id: int) -> str:
        return join_path(self.root, table, f"batch_id={batch_id}")


def lost_copies(spark: SparkSession, replica: StreamReplica, after: int = BEFORE_ALL) -> DataFrame:
    """``seq, batch_id`` of stored copies that readers leave out: of the batches that hold a message
    with the text received first, the earliest one counts, all others lose.

    Only messages that came (again) in a batch later than ``after`` are looked at.
    """
    declared = "seq BIGINT, received_at TIMESTAMP, raw STRING, batch_id INT"
    if not path_exists(spark, replica.messages):
        return spark.createDataFrame([], declared).select("seq", "batch_id")
    # Declared, as a batch that stopped inside its first write leaves a folder without files.
    seen = spark.read.schema(declared).parquet(replica.messages)
    if after > BEFORE_ALL:
        lo, hi = seen.filter(F.col("batch_id") > after).agg(F.min("seq"), F.max("seq")).first()
        seen = seen.filter(F.col("seq").between(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint")))
    repeated = (seen.groupBy("seq").agg(F.count(F.lit(1)).alias("n"), F.max("batch_id").alias("last"))
                .filter((F.col("n") > 1) & (F.col("last") > after)).select("seq"))
    copies = Window.partitionBy("seq")  # at most one row per batch
    return (seen.join(repeated, "seq", "left_semi")
            .withColumn("first", F.min(F.struct("received_at", "raw")).over(copies))
            .withColumn("kept", F.min(F.when(F.col("raw").eqNullSafe(F.col("first.raw")), F.col("batch_id"))).over(copies))
            .filter(F.col("batch_id") != F.col("kept")).select("seq", "batch_id"))


def process_batch(batch: DataFrame, batch_id: int, replica: StreamReplica,
                  spec: CollectionSpec = DEFAULT_SPEC, on_error: str = "quarantine",
                  stop_after: Callable[[str, int], None] | None = None,
                  split_by: dict[str, Column] | None = None) -> None:
    """Replicate one micro-batch into ``replica`` (see the module docstring).

    ``split_by`` names one more column, made from those of the messages: detail and change rows are stored
    apart by its values, with their database and collection.
    """
    spark = batch.sparkSession

    def step(name: str) -> None:
        if stop_after is not None:
            stop_after(name, batch_id)

    with staged_table(rep.stage_messages(decode.decode_log(batch, spec), spec, keep_text=True)) as staged:
        if on_error == "fail":
            bad = rep.first_reject(staged)
            if bad is not None:
                raise rep.ReplicationError(*bad)
        (staged.select("seq", "received_at", "status", "op", "oid", "db", "coll", "reason", "raw")
         .write.mode("overwrite").parquet(replica.batch("messages", batch_id)))
        step("messages")
        keep = ("db", "coll") if split_by else ()
        for name, rows in rep.output_tables(staged, spec, keep).items():
            apart = list(split_by) if split_by and name != "rejects" else []
            if apart:
                rows = rows.withColumns(split_by).hint("rebalance", *apart)
            rows.write.mode("overwrite").partitionBy(*apart).parquet(replica.batch(name, batch_id))
            step(name)


def start_replication(spark: SparkSession, source: DataFrame, root: str, name: str = "splitfeed_replication",
                      spec: CollectionSpec = DEFAULT_SPEC, on_error: str = "quarantine",
                      trigger: dict | None = None, stop_after=None, split_by: dict[str, Column] | None = None):
    """Start the named streaming query that replicates ``source`` into ``root``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: every 10 seconds).
    Returns the ``StreamingQuery``.
    """
    replica = StreamReplica(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, replica, spec, on_error, stop_after, split_by)

    writer = (source.writeStream.queryName(name).foreachBatch(handle)
              .option("checkpointLocation", replica.checkpoint)
              .trigger(**(trigger or {"processingTime": "10 seconds"})))
    return writer.start()


def run_to_end(spark: SparkSession, path: str, root: str, name: str = "splitfeed_replication",
               spec: CollectionSpec = DEFAULT_SPEC, max_files_per_trigger: int | None = None,
               on_error: str = "quarantine", stop_after=None) -> StreamReplica:
    """Replicate every file present under ``path`` and stop (``availableNow`` trigger)."""
    source = read_change_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    query = start_replication(spark, source, root, name, spec, on_error, {"availableNow": True}, stop_after)
    query.awaitTermination()
    return StreamReplica(root)


def _numbered_folders(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Numbers N of the complete ``name=N`` subfolders of ``folder`` (those whose write
    committed, marked by ``_SUCCESS``), ascending."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        part = status.getPath().getName()
        if status.isDirectory() and part.startswith(name + "="):
            try:
                n = int(part.split("=", 1)[1])
            except ValueError:
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(n)
    return sorted(found)


def _main_base(spark: SparkSession, replica: rep.Replica) -> tuple[int, str] | None:
    """(N, folder) of the newest compacted main base, or None."""
    done = _numbered_folders(spark, join_path(replica.root, "main_base"), "upto")
    return (done[-1], join_path(replica.root, "main_base", f"upto={done[-1]}")) if done else None


def _last_change_per_key(rows: DataFrame) -> DataFrame:
    """Per key, its last change row with tombstones kept: export lines order before every
    change, then by position (one map-side-combined aggregate, as in the main table)."""
    from splitfeed.operators.apply import latest_per_key
    cols = [c for c in rows.columns if c not in ("seq", "__op", "line_no")]
    ordered = rows.select(F.col("line_no").isNull().cast("int").alias("_src"),
                          F.coalesce(F.col("seq"), F.col("line_no")).alias("_pos"),
                          "seq", "line_no", "__op", *cols)
    return latest_per_key(ordered, "oid", ["_src", "_pos"]).drop("_src", "_pos")


def compact_main(spark: SparkSession, replica: rep.Replica, upto: int | None = None) -> str | None:
    """Fold the stored change batches up to ``upto`` (default: every complete batch) into
    one keyed base table ``main_base/upto=N``: per key its last change, tombstones kept, so
    a late change in a later batch can still neither override nor revive the key.

    Later reads of the main table combine this base with only the batches above N, so their
    cost stops growing with the length of the change log. The previous base, when present,
    is folded in instead of the batches it already covers. Returns the new base folder, or
    None when no batch is stored yet.
    """
    batches = _numbered_folders(spark, replica.changes, "batch_id")
    if upto is not None:
        batches = [b for b in batches if b <= upto]
    if not batches:
        return None
    top = batches[-1]
    base = _main_base(spark, replica)
    if base is not None and base[0] >= top:
        return base[1]
    rows = _deciding_changes(spark, replica, top)
    out = join_path(replica.root, "main_base", f"upto={top}")
    _last_change_per_key(rows).write.mode("overwrite").parquet(out)
    return out


def _deciding_changes(spark: SparkSession, replica: StreamReplica, upto: int | None = None) -> DataFrame:
    """Change rows that decide the main table: the newest compacted base, if any, and the changes
    of the batches after it (up to ``upto``).

    The base is passed over when a newer batch brought a different copy of a message folded into
    it that had been received earlier: that copy may give a key back its previous state.
    """
    changes = spark.read.parquet(replica.changes)
    if upto is not None:
        changes = changes.filter(F.col("batch_id") <= upto)
    base = _main_base(spark, replica)
    if base is not None:
        lost = lost_copies(spark, replica, base[0])
        if lost.filter(F.col("batch_id") <= base[0]).isEmpty():
            newer = changes.filter(F.col("batch_id") > base[0]).join(lost, ["seq", "batch_id"], "left_anti")
            return spark.read.parquet(base[1]).unionByName(newer.drop("batch_id"))
    return changes.join(lost_copies(spark, replica), ["seq", "batch_id"], "left_anti").drop("batch_id")


def current_main(spark: SparkSession, replica: StreamReplica) -> DataFrame:
    """The current main table from every stored change (and export line, when present)."""
    return rep.current_main_rows(_deciding_changes(spark, replica))


def read_table(spark: SparkSession, replica: StreamReplica, table: str, schema: StructType | None = None) -> DataFrame:
    """Table ``messages``, ``detail``, ``rejects`` or ``changes`` of a streaming replica, each message once."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = reader.parquet(join_path(replica.root, table))
    kept = rows.join(lost_copies(spark, replica), ["seq", "batch_id"], "left_anti")
    return kept.select(*[c for c in rows.columns if c != "batch_id"])


def apply_snapshot(spark: SparkSession, lines: DataFrame, root: str, spec: CollectionSpec = DEFAULT_SPEC,
                   on_error: str = "quarantine") -> StreamReplica:
    """Write an export as the first rejects, detail rows and changes of a streaming replica
    (folder ``batch_id=-1``), ordered before every live change."""
    replica = StreamReplica(root)
    with staged_table(rep.stage_lines(lines, spec)) as staged:
        if on_error == "fail":
            rep.fail_on_bad_line(staged)
        for table, rows in rep.line_tables(staged, spec).items():
            rows.write.mode("overwrite").parquet(replica.batch(table, -1))
    return replica


def write_batch_load_files(spark: SparkSession, replica: StreamReplica, batch_id: int) -> None:
    """JSON load files of one replicated batch, one text folder per target table. Messages that an
    earlier batch has loaded are left out."""
    from splitfeed.operators import export
    lost = lost_copies(spark, replica, batch_id - 1).filter(F.col("batch_id") == batch_id).select("seq")
    changes, details = (spark.read.parquet(replica.batch(table, batch_id)).join(lost, "seq", "left_anti")
                        for table in ("changes", "detail"))
    lines = export.main_lines(changes).unionByName(export.detail_lines(details))
    export.write_load_files(lines, replica.batch("load", batch_id))


def run_load_to_end(spark: SparkSession, path: str, root: str, name: str = "splitfeed_load",
                    spec: CollectionSpec = DEFAULT_SPEC,
                    max_files_per_trigger: int | None = None) -> StreamReplica:
    """Replicate the stream and, per batch, stage the warehouse load files after the tables.

    A warehouse loader (or a connector's ``format``) takes each ``load/batch_id=N`` folder
    once; replayed batches rewrite the same folder.
    """
    replica = StreamReplica(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, replica, spec)
        write_batch_load_files(spark, replica, batch_id)

    source = read_change_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    query = (source.writeStream.queryName(name).foreachBatch(handle)
             .option("checkpointLocation", replica.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return replica
