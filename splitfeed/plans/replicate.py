"""Batch replication: change log (and optionally a collection export) to stored tables.

One pass decodes every message; the decoded stage is written once as a scratch Parquet
table under the shared folder (removed when the job ends), so that the rejects, detail and main outputs are all column-pruned
projections of the same parse. The
tables are written in a fixed order (rejects, details, change rows, current main), each
with overwrite into the run's own folder, so rerunning or retrying the job on the same
input leaves every table unchanged.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitfeed.functions.keys import detail_key
from splitfeed.operators import apply, decode, shred
from splitfeed.operators.snapshot import decode_snapshot
from splitfeed.plans.storage import join_path, staged_table
from splitfeed.spec import DEFAULT_SPEC, MISSING_NAMESPACE, CollectionSpec


class ReplicationError(RuntimeError):
    """Raised in fail-fast mode when a message or an export line would be quarantined."""

    def __init__(self, seq: int | None, reason: str, line_no: int | None = None):
        super().__init__(f"{f'message seq={seq}' if line_no is None else f'export line {line_no}'} rejected: {reason}")
        self.seq = seq
        self.reason = reason
        self.line_no = line_no


@dataclass(frozen=True)
class Replica:
    """Folders of one replica's tables."""

    root: str

    @property
    def main(self) -> str:
        return join_path(self.root, "main")

    @property
    def detail(self) -> str:
        return join_path(self.root, "detail")

    @property
    def rejects(self) -> str:
        return join_path(self.root, "rejects")

    @property
    def changes(self) -> str:
        return join_path(self.root, "changes")

    @property
    def messages(self) -> str:
        return join_path(self.root, "messages")

    @property
    def export(self) -> str:
        return join_path(self.root, "export")


def _details_array(spec: CollectionSpec):
    return F.transform(
        F.map_entries(F.col("_fields")),
        lambda e: F.struct(detail_key(e["key"], F.col("oid")).alias("id"), e["key"].alias("name"),
                           F.to_json(e["value"]).alias("value")))


def stage_messages(decoded: DataFrame, spec: CollectionSpec = DEFAULT_SPEC,
                   coercion: str = shred.LENIENT, keep_text: bool = False) -> DataFrame:
    """Route every decoded message: status accepted / rejected / filtered; accepted changes
    carry their main-table row (``__op`` 0 or 1) and, for upserts, their detail rows. ``raw`` is
    kept for rejected messages, or for all with ``keep_text``. Where every collection is selected, nothing
    is filtered and a message without a namespace is rejected."""
    if spec.db is None and spec.coll is None:
        decoded = decoded.withColumn("reason", F.coalesce("reason", F.when(~decode.in_namespace(spec), F.lit(MISSING_NAMESPACE))))
    r = F.col("reason")
    status = (F.when(r.isNull() & decode.in_namespace(spec), F.lit("accepted"))
              .when(r.isNotNull() & ((r == "malformed_envelope") | decode.in_namespace(spec)), F.lit("rejected"))
              .otherwise(F.lit("rejected" if spec.db is None and spec.coll is None else "filtered")))
    staged = decoded.withColumn("status", status)
    upsert = (F.col("status") == "accepted") & F.col("op").isin(*spec.upsert_ops)
    staged = staged.withColumn("doc", F.when(upsert, F.col("doc")))
    staged = shred.stage_members(shred.with_fields(staged, spec), spec)
    main_cols = shred.main_columns(spec, coercion)
    return staged.select(
        "seq", "received_at", "status", "op", "oid", "db", "coll", "reason",
        F.when(F.lit(keep_text) | (F.col("status") == "rejected"), F.col("raw")).alias("raw"),
        F.when(F.col("status") == "accepted", F.when(upsert, F.lit(0)).otherwise(F.lit(1))).alias("__op"),
        *main_cols,
        F.when(upsert, shred.ref_keys(F.col("_fields"), F.col("oid"))).alias("refKey"),
        F.when(upsert, _details_array(spec)).alias("details"),
    )


def tagged_changes(staged: DataFrame, spec: CollectionSpec = DEFAULT_SPEC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Main-table change rows (upserts and tombstones) of the accepted messages, and their columns ``keep``."""
    main = [c for c in spec.main_columns if c != "oid"]
    return (staged.filter(F.col("status") == "accepted")
            .select(*keep, "seq", "__op", "oid", *[F.when(F.col("__op") == 0, F.col(c)).alias(c) for c in main],
                    F.when(F.col("__op") == 0, F.col("refKey")).alias("refKey")))


def fail_on_bad_line(lines: DataFrame) -> None:
    """Raise ``ReplicationError`` for the first rejected export line, if there is one."""
    bad = lines.filter(F.col("reason").isNotNull()).agg(F.min(F.struct("line_no", "reason"))).first()[0]
    if bad is not None:
        raise ReplicationError(None, bad["reason"], bad["line_no"])


def first_reject(staged: DataFrame):
    """(seq, reason) of the lowest-seq quarantined message, or None."""
    row = staged.filter(F.col("status") == "rejected").agg(F.min(F.struct("seq", "reason"))).first()[0]
    return None if row is None else (row["seq"], row["reason"])


def replicate(spark: SparkSession, log: DataFrame, root: str, spec: CollectionSpec = DEFAULT_SPEC,
              on_error: str = "quarantine", coercion: str = shred.LENIENT,
              snapshot: DataFrame | None = None) -> Replica:
    """Backfill the whole change log into ``root``: rejects, detail, change rows, main.

    ``on_error='fail'`` raises ``ReplicationError`` naming the first rejected export line or else
    the lowest rejected seq, and writes nothing. With ``snapshot`` (a collection export), its
    accepted lines are applied as inserts before every change, in ``line_no`` order, and add their
    detail rows; its other lines go to the rejects table under their ``line_no``.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    replica = Replica(root)
    with ExitStack() as stages:
        lines = None
        if snapshot is not None:
            lines = stages.enter_context(staged_table(stage_lines(snapshot, spec, coercion)))
            if on_error == "fail":
                fail_on_bad_line(lines)
        staged = stages.enter_context(staged_table(stage_messages(decode.decode_log(log, spec), spec, coercion)))
        if on_error == "fail":
            bad = first_reject(staged)
            if bad is not None:
                raise ReplicationError(*bad)
        write_outputs(staged, replica, spec, lines)
    stored = spark.read.parquet(replica.changes)
    current_main_rows(stored).write.mode("overwrite").parquet(replica.main)
    return replica


def write_outputs(staged: DataFrame, replica: Replica, spec: CollectionSpec = DEFAULT_SPEC,
                  lines: DataFrame | None = None) -> None:
    """Write the message index, rejects, detail rows and change rows of a staged log, and of the
    staged export ``lines`` if there are any."""
    tables = output_tables(staged, spec)
    if lines is not None:
        tables = {name: tables[name].unionByName(rows) for name, rows in line_tables(lines, spec).items()}
    (staged.select("seq", "received_at", "status", "op", "oid", "db", "coll", "reason")
     .write.mode("overwrite").parquet(replica.messages))
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(getattr(replica, name))


def output_tables(staged: DataFrame, spec: CollectionSpec = DEFAULT_SPEC, keep: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Rejects, detail rows and change rows of a staged log, in the order to write them. The latter two get the
    messages' columns ``keep`` as well."""
    no_line = F.lit(None).cast("bigint").alias("line_no")
    return {
        "rejects": staged.filter(F.col("status") == "rejected").select("seq", no_line, "raw", "reason"),
        "detail": (staged.filter((F.col("status") == "accepted") & (F.col("__op") == 0))
                   .select(*keep, "seq", "oid", F.explode("details").alias("d"))
                   .select(*keep, "seq", "d.id", "oid", "d.name", "d.value")),
        "changes": tagged_changes(staged, spec, keep).select("*", no_line),
    }


def stage_lines(lines: DataFrame, spec: CollectionSpec = DEFAULT_SPEC,
                coercion: str = shred.LENIENT) -> DataFrame:
    """Every export line with its main row and detail rows, or the reason why it is rejected."""
    staged = shred.stage_members(shred.with_fields(decode_snapshot(lines, spec), spec), spec)
    accepted = F.col("reason").isNull()
    return staged.select(
        "line_no", "oid", "reason", "raw", *shred.main_columns(spec, coercion),
        F.when(accepted, shred.ref_keys(F.col("_fields"), F.col("oid"))).alias("refKey"),
        F.when(accepted, _details_array(spec)).alias("details"))


def line_tables(staged: DataFrame, spec: CollectionSpec = DEFAULT_SPEC) -> dict[str, DataFrame]:
    """Rejects, detail rows and change rows of staged export lines, in the order to write them
    (``seq`` NULL, as a line has no place in the log)."""
    no_seq = F.lit(None).cast("bigint").alias("seq")
    accepted = staged.filter(F.col("reason").isNull())
    return {
        "rejects": staged.filter(F.col("reason").isNotNull()).select(no_seq, "line_no", "raw", "reason"),
        "detail": (accepted.select("oid", F.explode("details").alias("d"))
                   .select(no_seq, "d.id", "oid", "d.name", "d.value")),
        "changes": accepted.select(no_seq, F.lit(0).alias("__op"), *spec.main_columns, "refKey", "line_no"),
    }


def current_main_rows(changes: DataFrame, key: tuple[str, ...] = ("oid",)) -> DataFrame:
    """Current main table from stored change rows, export lines ordered before every change.

    Returns ``seq`` and the main columns; a row decided by an export line has ``seq`` NULL
    and keeps its ``line_no`` when that column is present. ``key`` tells documents apart.
    """
    has_lines = "line_no" in changes.columns
    cols = [c for c in changes.columns if c not in ("seq", "__op", "line_no")]
    if not has_lines:
        return apply.current_main(changes)
    ordered = changes.select(
        F.col("line_no").isNull().cast("int").alias("_src"),
        F.coalesce(F.col("seq"), F.col("line_no")).alias("_pos"), "seq", "line_no", "__op", *cols)
    latest = apply.latest_per_key(ordered, key, ["_src", "_pos"])
    return latest.filter(F.col("__op") == 0).select("line_no", "seq", *cols)
