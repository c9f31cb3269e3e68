"""Ready-to-run jobs over a folder of stored tables.

Each function takes ``(spark, folder)``, where ``folder`` holds ``change_events``,
``snapshot_docs``, ``org_history`` and ``org_history_detail`` as parquet, and returns a
DataFrame. Jobs that maintain tables write them under the session's shared checkpoint
folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitfeed.operators import apply, decode, shred, widen
from splitfeed.plans import replicate as rep
from splitfeed.plans.storage import new_run_dir, staged_table
from splitfeed.sources.tables import Tables
from splitfeed.spec import DEFAULT_SPEC, DIRECTORY_SPEC

MAIN_OUT = ["seq", "oid", "_class", "corpId", "_delete", "effectDate", "effectVersion", "empId",
            "gmtCreate", "gmtModified", "invalidDate", "operate", "operateType", "syncDingTalk", "refKey"]


def _decoded(spark: SparkSession, folder: str, spec=DEFAULT_SPEC) -> DataFrame:
    return decode.decode_log(Tables(spark, folder).change_events(), spec)


def _accepted(spark: SparkSession, folder: str, spec=DEFAULT_SPEC) -> DataFrame:
    return decode.accepted_changes(_decoded(spark, folder, spec), spec)


def _upserts(spark: SparkSession, folder: str, spec=DEFAULT_SPEC) -> DataFrame:
    return _accepted(spark, folder, spec).filter(F.col("op").isin(*spec.upsert_ops))


def _deletes(spark: SparkSession, folder: str, spec=DEFAULT_SPEC) -> DataFrame:
    return _accepted(spark, folder, spec).filter(F.col("op").isin(*spec.delete_ops))


def _written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as the output table of ``job`` and read back."""
    out = new_run_dir(df.sparkSession, job)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


# ---- decoding and validation -------------------------------------------------------------

def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per log offset: the earliest delivered copy, and how many copies were stored."""
    return decode.dedupe_redeliveries(Tables(spark, folder).change_events())


def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Operation, key, namespace and document of every message, or why it is rejected."""
    d = _decoded(spark, folder)
    return d.select("seq", "op", "oid", "db", "coll", F.to_json("doc").alias("doc"), "reason")


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: a stored table of every message that cannot be replicated, with its raw
    text and reason."""
    out = new_run_dir(spark, "malformed_records")
    rejects = decode.rejected_messages(_decoded(spark, folder)).select("seq", "raw", "reason")
    rejects.write.parquet(out)
    return spark.read.schema(rejects.schema).parquet(out)


def namespace_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed messages of the selected database and collection."""
    d = _decoded(spark, folder)
    keep = (F.col("reason").isNull() | (F.col("reason") != "malformed_envelope")) & decode.in_namespace()
    return d.filter(keep).select("seq", "raw")


def dispatch_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted changes with the branch they take: upsert (insert, update) or delete."""
    return _accepted(spark, folder).select("seq", "oid", "op", decode.branch_of().alias("branch"))


def decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed full document of each accepted upsert and key document of each delete."""
    return _accepted(spark, folder).select("seq", "op", F.to_json("key_doc").alias("doc"))


def extract_object_id(spark: SparkSession, folder: str) -> DataFrame:
    """The document key of every accepted change."""
    return _accepted(spark, folder).select("seq", "oid")


def split_dynamic_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted document's dynamic fields as a name to JSON text map."""
    return shred.split_dynamic_fields(_upserts(spark, folder))


def project_main_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One typed main row per accepted insert or update."""
    return shred.project_main_rows(_upserts(spark, folder)).select(*MAIN_OUT)


def strict_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Main rows where unusable member values become NULL instead of lenient defaults."""
    return shred.project_main_rows(_upserts(spark, folder), coercion=shred.STRICT).select(*MAIN_OUT)


def coerce_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The lenient text, integer and boolean readings of corpId, effectVersion, syncDingTalk."""
    from splitfeed.functions import json_values as J
    staged = shred.stage_members(_upserts(spark, folder))
    version_int = J.small_int(J.lenient_long(F.col("_m_effectVersion"), F.col("_m_effectVersion_t")), 32)
    return staged.select(
        "seq", J.lenient_text(F.col("_m_corpId"), F.col("_m_corpId_t")).alias("corpId"),
        version_int.alias("version_int"), J.small_int(version_int, 8).alias("effectVersion"),
        J.lenient_flag(F.col("_m_syncDingTalk"), F.col("_m_syncDingTalk_t")).alias("syncDingTalk"))


def epoch_millis_to_local(spark: SparkSession, folder: str) -> DataFrame:
    """The four epoch-millisecond dates of each accepted upsert as local date-times."""
    rows = shred.project_main_rows(_upserts(spark, folder))
    return rows.select("seq", "effectDate", "gmtCreate", "gmtModified", "invalidDate")


def ref_key_array(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted upsert's sorted detail ids."""
    staged = shred.with_fields(_upserts(spark, folder))
    return staged.select("seq", "oid", shred.ref_keys(F.col("_fields"), F.col("oid")).alias("refKey"))


def unpivot_detail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One detail row per dynamic field of each accepted upsert."""
    return shred.unpivot_detail_rows(_upserts(spark, folder))


def delete_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """A key-only main-table row for each accepted delete."""
    return shred.delete_tombstones(_deletes(spark, folder))


def tag_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Every main-table change row flagged upsert (0) or delete (1)."""
    return _changes(Tables(spark, folder).change_events())


def _changes(log: DataFrame) -> DataFrame:
    return rep.tagged_changes(rep.stage_messages(decode.decode_log(log)))


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the accepted upsert with the highest seq (deletes not applied)."""
    rows = shred.project_main_rows(_upserts(spark, folder))
    return apply.latest_per_key(rows, "oid", ["seq"]).select(*MAIN_OUT)


def delete_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose latest accepted change is a delete."""
    return apply.deleted_keys(tag_operations(spark, folder))


def state_as_of_seq(spark: SparkSession, folder: str, as_of: int | None = None) -> DataFrame:
    """The main table as it stood after log position ``as_of`` (default: the lower median
    of the distinct log offsets)."""
    from splitfeed.operators.stats import kth_smallest
    log = Tables(spark, folder).change_events()
    if as_of is None:
        seqs = log.select("seq").distinct()
        n = seqs.count()
        as_of = kth_smallest(seqs, "seq", (n - 1) // 2) if n else 0
    return apply.current_main(_changes(log.filter(F.col("seq") <= as_of))).select(*MAIN_OUT)


# ---- replication jobs ----------------------------------------------------------------------

def _replicate(spark: SparkSession, folder: str, job: str, **kwargs) -> rep.Replica:
    tables = Tables(spark, folder)
    return rep.replicate(spark, tables.change_events(), new_run_dir(spark, job), **kwargs)


def replicate_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the change log into rejects, detail and main tables; returns the main table."""
    replica = _replicate(spark, folder, "replicate_batch")
    return spark.read.parquet(replica.main).select(*MAIN_OUT)


def replace_as_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replication that accepts whole-document replacements as upserts."""
    spec = DEFAULT_SPEC.with_ops(("insert", "update", "replace"))
    replica = _replicate(spark, folder, "replace_as_upsert", spec=spec)
    return spark.read.parquet(replica.main).select(*MAIN_OUT)


def replicate_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    """Replication that stops, writing nothing, at the first message it would quarantine."""
    replica = _replicate(spark, folder, "replicate_fail_fast", on_error="fail")
    return spark.read.parquet(replica.main).select(*MAIN_OUT)


def append_details(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only detail table after replicating the whole log."""
    replica = _replicate(spark, folder, "append_details")
    return spark.read.parquet(replica.detail).select("seq", "id", "oid", "name", "value")


def route_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Each output record with the table it is routed to. Both tables are written from the same
    decoded messages, details first, so that no main row ever refers to a detail still to come."""
    staged = rep.stage_messages(_decoded(spark, folder))
    accepted = staged.filter(F.col("status") == "accepted")
    null_id = F.lit(None).cast("string")
    main = F.array(F.struct(F.lit("org_history").alias("target"), null_id.alias("id"), F.col("__op")))
    details = F.transform(F.coalesce(F.col("details"), F.array()),
                          lambda d: F.struct(F.lit("org_history_detail").alias("target"),
                                             d["id"].alias("id"), F.lit(0).alias("__op")))
    routed = accepted.select("seq", "oid", F.inline(F.concat(main, details)))
    routed = routed.select("target", "seq", "oid", "id", "__op")
    out = new_run_dir(spark, "route_tables")
    with staged_table(routed) as records:
        for target in ("org_history_detail", "org_history"):
            records.filter(F.col("target") == target).write.parquet(f"{out}/{target}")
    return spark.read.schema(routed.schema).parquet(f"{out}/org_history_detail", f"{out}/org_history")


def current_details(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored value of every detail id."""
    replica = _replicate(spark, folder, "current_details")
    return apply.current_details(spark.read.parquet(replica.detail))


def compact_details(spark: SparkSession, folder: str) -> DataFrame:
    """The detail table rewritten to the latest value of each id a current main row references."""
    replica = _replicate(spark, folder, "compact_details")
    current = apply.current_details(spark.read.parquet(replica.detail))
    compacted = apply.referenced_details(current, spark.read.parquet(replica.main))
    out = replica.root + "/detail_compacted"
    compacted.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("id", "seq", "oid", "name", "value")


def cdc_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate, then widen every current main row with every stored value of its fields."""
    replica = _replicate(spark, folder, "cdc_wide_view")
    return widen.wide_view(spark.read.parquet(replica.main), spark.read.parquet(replica.detail))


def custom_layout_wide_view(spark: SparkSession, folder: str, layout=DIRECTORY_SPEC) -> DataFrame:
    """Replicate and widen the collection under a column layout of the caller's own."""
    replica = _replicate(spark, folder, "custom_layout_wide_view", spec=layout)
    return widen.wide_view(spark.read.parquet(replica.main), spark.read.parquet(replica.detail), layout)


def cdc_wide_view_current(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate, then widen with only the latest stored value of each detail id."""
    replica = _replicate(spark, folder, "cdc_wide_view_current")
    current = apply.current_details(spark.read.parquet(replica.detail))
    return widen.wide_view(spark.read.parquet(replica.main), current)


def regional_wide_view(spark: SparkSession, folder: str, zone: str = "America/New_York") -> DataFrame:
    """Replicate and widen with all dates as wall-clock time of a named region, daylight saving included."""
    if not spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds().contains(zone):
        raise ValueError(f"unknown time zone region {zone!r}")
    layout = DEFAULT_SPEC.in_zone(zone)
    replica = _replicate(spark, folder, "regional_wide_view", spec=layout)
    return widen.wide_view(spark.read.parquet(replica.main), spark.read.parquet(replica.detail), layout)


def merge_into_main(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse main table with the change log merged in."""
    tables = Tables(spark, folder)
    merged = apply.merge_into_main(tables.org_history(), _changes(tables.change_events()))
    out = new_run_dir(spark, "merge_into_main")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*MAIN_OUT)


# ---- the wide view over the warehouse tables ------------------------------------------------

def wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: main rows joined to their detail rows, six JSON members extracted."""
    tables = Tables(spark, folder)
    return widen.wide_view(tables.org_history(), tables.org_history_detail())


def wide_view_custom(spark: SparkSession, folder: str, extractions=None) -> DataFrame:
    """The wide view with a configurable list of (column, path, kind) extractions."""
    from splitfeed.spec import Extraction
    spec = DEFAULT_SPEC
    if extractions is not None:
        spec = spec.with_extractions(Extraction(*e) if not isinstance(e, Extraction) else e
                                     for e in extractions)
    tables = Tables(spark, folder)
    return widen.wide_view(tables.org_history(), tables.org_history_detail(), spec)


def unnest_ref_keys(spark: SparkSession, folder: str) -> DataFrame:
    """One row per main row and element of its refKey."""
    return widen.unnest_ref_keys(Tables(spark, folder).org_history())


def left_join_details(spark: SparkSession, folder: str) -> DataFrame:
    """Expanded main rows with their detail rows attached by id."""
    tables = Tables(spark, folder)
    return widen.left_join_details(tables.org_history(), tables.org_history_detail())


def _detail_extract(spark: SparkSession, folder: str, extractions) -> DataFrame:
    from splitfeed.spec import Extraction
    spec = DEFAULT_SPEC.with_extractions(Extraction(*e) for e in extractions)
    return widen.extract_members(Tables(spark, folder).org_history_detail(), spec)


def json_string_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Text of employeeStatus, employeeType and mainDepartment in each detail value."""
    cols = ["employeeStatus", "employeeType", "mainDepartment"]
    return _detail_extract(spark, folder, [(c, c, "text") for c in cols]).select("id", *cols)


def json_fragment_field(spark: SparkSession, folder: str) -> DataFrame:
    """The department member of each detail value (array text or plain string)."""
    return _detail_extract(spark, folder, [("department", "department", "text")]).select("id", "department")


def json_nested_bigint(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch milliseconds at onBoardingDate.$date and probationDate.$date of each detail value."""
    from splitfeed.functions import json_values as J
    d = Tables(spark, folder).org_history_detail()
    v = J.parse_members(F.col("value"), "onBoardingDate.$date", "probationDate.$date")
    return d.select("id", J.member_millis(J.member(v, "onBoardingDate", "$date")).alias("onboarding_ms"),
                    J.member_millis(J.member(v, "probationDate", "$date")).alias("probation_ms"))


def unix_time_format(spark: SparkSession, folder: str) -> DataFrame:
    """The nested epoch milliseconds as local date-time text to the second."""
    ex = [("onBoardingDate", "onBoardingDate.$date", "time"), ("probationDate", "probationDate.$date", "time")]
    return _detail_extract(spark, folder, ex).select("id", "onBoardingDate", "probationDate")


def detail_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each stored detail id from its field name and key and check it."""
    from splitfeed.functions.keys import detail_key
    d = Tables(spark, folder).org_history_detail().filter(F.col("name").isNotNull())
    keyed = d.select("id", "oid", "name").distinct()
    key = detail_key(F.col("name"), F.col("oid"))
    return keyed.select("id", "oid", "name", key.alias("key"), (key == F.col("id")).alias("matches"))


def unreachable_details(spark: SparkSession, folder: str) -> DataFrame:
    """Stored detail rows that no main row references."""
    tables = Tables(spark, folder)
    return apply.unreferenced_details(tables.org_history_detail(), tables.org_history()).select(
        "id", "oid", "name", "value")


def dangling_ref_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Detail ids referenced by main rows that have no detail row."""
    tables = Tables(spark, folder)
    refs = tables.org_history().select("oid", F.explode("refKey").alias("ref_key")).distinct()
    ids = tables.org_history_detail().select(F.col("id").alias("ref_key")).distinct()
    return refs.join(ids, "ref_key", "left_anti").select("oid", "ref_key")


# ---- document history -----------------------------------------------------------------------

def document_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every document with the log range in which it was valid, as a stored table."""
    from splitfeed.operators.history import write_versions
    with staged_table(rep.stage_messages(_decoded(spark, folder))) as messages:
        return write_versions(messages, new_run_dir(spark, "document_versions"))


def document_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One complete row per current document, its dynamic fields merged into columns."""
    from splitfeed.operators.history import current_profiles
    return current_profiles(_accepted(spark, folder))


def department_movements(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents joined and left each department over the log, and how many are in it now."""
    from splitfeed.operators.history import write_movements
    return write_movements(_accepted(spark, folder), new_run_dir(spark, "department_movements"), "department").withColumnRenamed("group", "department")


def lost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that contradict their document's state, and whether quarantined messages explain them."""
    from splitfeed.operators.history import write_contradictions
    from splitfeed.operators.snapshot import decode_snapshot
    lines = decode_snapshot(Tables(spark, folder).snapshot_docs()).select("oid", "reason", "raw")
    with staged_table(rep.stage_messages(_decoded(spark, folder))) as messages, staged_table(lines) as export:
        return write_contradictions(messages, export, new_run_dir(spark, "lost_changes"))


def department_headcount_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """How many employees each department has at any time, from the validity periods of the current documents."""
    from splitfeed.operators.history import group_periods, write_headcounts
    counts = write_headcounts(group_periods(_accepted(spark, folder)), new_run_dir(spark, "department_headcount_timeline"))
    return counts.withColumnRenamed("group", "department")


# ---- repairs ------------------------------------------------------------------------------------

def replay_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate, then apply the quarantined messages that pass under repaired rules; returns the main table."""
    from splitfeed.plans import repair
    replica = _replicate(spark, folder, "replay_rejects")
    repair.replay_rejects(spark, replica, repair.repaired_rules())
    return spark.read.parquet(replica.main).select(*MAIN_OUT)


def warehouse_resync(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest upserts and deletes that level the warehouse main table with its source; the missing detail rows
    are written beside them."""
    from splitfeed.plans.repair import write_resync
    tables = Tables(spark, folder)
    repairs = write_resync(spark, tables.snapshot_docs(), tables.change_events(), tables.org_history(),
                           tables.org_history_detail(), new_run_dir(spark, "warehouse_resync"))
    return spark.read.parquet(repairs.main).select("__op", *MAIN_OUT[1:])


def promote_field(spark: SparkSession, folder: str, field: str = "workInfo") -> DataFrame:
    """Replicate, then turn a popular dynamic field into a main-table column; returns the new main table."""
    from splitfeed.plans import repair
    replica = _replicate(spark, folder, "promote_field")
    promoted = repair.promote_field(spark, replica, field, new_run_dir(spark, "promoted_field"))
    return spark.read.parquet(promoted.main).select(*MAIN_OUT, f"`{field}`")


def typed_field_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate, then publish each dynamic field of the current documents as a typed table; returns all their cells."""
    from splitfeed.plans import field_tables
    root = new_run_dir(spark, "field_tables")
    field_tables.write_field_tables(spark, _replicate(spark, folder, "typed_field_tables"), root)
    return field_tables.read_cells(spark, root)


def erase_deleted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The change log rewritten without the content of deleted documents, and its detail and rejects tables."""
    from splitfeed.plans.repair import write_erased
    out = write_erased(spark, Tables(spark, folder).change_events(), new_run_dir(spark, "erase_deleted_documents"))
    return spark.read.parquet(out.messages)


# ---- collection export ----------------------------------------------------------------------

def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines validated as documents, with insert sequence numbers below every change."""
    from splitfeed.operators.snapshot import decode_snapshot, sequence_bounds, snapshot_sequence
    tables = Tables(spark, folder)
    lines = tables.snapshot_docs()
    first, last = sequence_bounds(tables.change_events(), lines)
    seqd = snapshot_sequence(decode_snapshot(lines), first, last)
    return seqd.select("line_no", "oid", "reason", "seq")


def snapshot_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The export applied as initial inserts, then the change log: the current main table."""
    tables = Tables(spark, folder)
    replica = rep.replicate(spark, tables.change_events(), new_run_dir(spark, "snapshot_backfill"),
                            snapshot=tables.snapshot_docs())
    return spark.read.parquet(replica.main).select("line_no", *MAIN_OUT)


def snapshot_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that the export and the warehouse main table disagree on."""
    from splitfeed.operators.reconcile import reconcile_main
    tables = Tables(spark, folder)
    snap = rep.line_tables(rep.stage_lines(tables.snapshot_docs()))["changes"]
    latest = apply.latest_per_key(snap.drop("seq", "__op"), "oid", ["line_no"])
    return reconcile_main(latest, tables.org_history())


# ---- export and typed tables ----------------------------------------------------------------

def json_load_export(spark: SparkSession, folder: str) -> DataFrame:
    """Main changes and detail rows as JSON lines for a bulk load, one folder per table."""
    from splitfeed.operators import export
    replica = _replicate(spark, folder, "json_load_export")
    changes = spark.read.parquet(replica.changes)
    details = spark.read.parquet(replica.detail)
    lines = export.main_lines(changes).unionByName(export.detail_lines(details))
    export.write_load_files(lines, replica.export)
    return lines


def distributed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog tables bucketed by key, filled by replication; the main table read back."""
    import uuid
    from splitfeed.plans.tables import create_tables
    replica = _replicate(spark, folder, "distributed_tables")
    database = f"splitfeed_{uuid.uuid4().hex[:12]}"
    cat = create_tables(spark, database, replica.root + "/catalog", spark.read.parquet(replica.main),
                        spark.read.parquet(replica.detail))
    return spark.table(cat.main).select(*MAIN_OUT)


# ---- audits ---------------------------------------------------------------------------------

def conflicting_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Log offsets whose redelivered copies carry different messages."""
    from splitfeed.operators import audit
    return audit.conflicting_copies(Tables(spark, folder).change_events())


def namespace_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per source namespace, flagging the selected one."""
    from splitfeed.operators import audit
    return audit.namespace_inventory(_decoded(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages per reject reason."""
    from splitfeed.operators import audit
    return audit.reject_summary(decode.rejected_messages(_decoded(spark, folder)))


def hot_keys_topk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The keys with the most accepted changes."""
    from splitfeed.operators import audit
    return audit.hot_keys_topk(_accepted(spark, folder), k)


def key_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """The life of each key: changes, liveness, revival."""
    from splitfeed.operators import audit
    return audit.key_lifecycle(_accepted(spark, folder))


def dynamic_field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Dynamic field names of accepted documents, for tracking schema drift."""
    from splitfeed.operators import audit
    return audit.dynamic_field_catalog(_upserts(spark, folder))


def coercion_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Member values that lenient conversion replaced by a default."""
    from splitfeed.operators import audit
    return audit.coercion_anomalies(_upserts(spark, folder))


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted changes that arrived after a newer change of the same key."""
    from splitfeed.operators import audit
    with staged_table(_accepted(spark, folder).select("seq", "oid", "op", "received_at")) as accepted:
        return _written(audit.late_changes(accepted), "late_changes")


def field_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of each dynamic field value per document."""
    from splitfeed.operators import audit
    with staged_table(shred.split_dynamic_fields(_upserts(spark, folder))) as fields:
        return _written(audit.field_changes(fields), "field_value_history")


def redelivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per redelivered log offset, its copies and the delay between first and last delivery."""
    from splitfeed.operators import audit
    return audit.redelivery_latency(Tables(spark, folder).change_events())


def detail_schema_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """Per dynamic field name of the warehouse detail table, its merged value schema."""
    from splitfeed.operators import audit
    return audit.detail_schema_by_field(Tables(spark, folder).org_history_detail())


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of counts reconciling everything read with everything written or rejected."""
    from splitfeed.operators import audit
    log = Tables(spark, folder).change_events()
    replica = _replicate(spark, folder, "ingest_summary")
    messages = spark.read.parquet(replica.messages)
    main = spark.read.parquet(replica.main)
    detail = spark.read.parquet(replica.detail)
    accepted = messages.filter(F.col("status") == "accepted")
    one = F.lit(1)
    parts = [
        log.agg(F.count(one).alias("rows")),
        messages.agg(F.count(one).alias("messages"),
                     F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
                     F.count(F.when(F.col("status") == "filtered", 1)).alias("filtered")),
        accepted.agg(F.count(F.when(F.col("op") == "insert", 1)).alias("inserts"),
                     F.count(F.when(F.col("op") == "update", 1)).alias("updates"),
                     F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"),
                     F.count_distinct("oid").alias("keys")),
        main.agg(F.count(one).alias("main_rows"),
                 F.count(F.when(F.size("refKey") == 0, 1)).alias("empty_refkey")),
        detail.agg(F.count(one).alias("detail_rows")),
        apply.unreferenced_details(detail, main).agg(F.count(one).alias("unreachable")),
        audit.late_changes(accepted).agg(F.count(one).alias("late")),
    ]
    names = ["rows", "messages", "redelivered", "rejected", "filtered", "inserts", "updates", "deletes",
             "keys", "main_rows", "empty_refkey", "detail_rows", "unreachable", "late"]
    metrics = None
    for part in parts:
        long = part.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in part.columns]),
            F.array(*[F.col(c).cast("bigint") for c in part.columns]))).alias("metric", "value"))
        metrics = long if metrics is None else metrics.unionByName(long)
    wide = metrics.groupBy().pivot("metric", [n for n in names if n != "redelivered"]).agg(F.first("value"))
    return wide.select(*[(F.col("rows") - F.col("messages")).alias(n) if n == "redelivered"
                         else F.col(n).cast("bigint") for n in names])


# ---- continuous replication -----------------------------------------------------------------

def change_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The change log read as an unbounded source with its declared schema, stored as is."""
    from splitfeed.sources.change_stream import read_change_stream
    root = new_run_dir(spark, "change_stream_scan")
    stream = read_change_stream(spark, Tables(spark, folder).path("change_events"))
    query = (stream.writeStream.queryName("change_stream_scan").format("parquet")
             .option("path", root + "/rows").option("checkpointLocation", root + "/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(root + "/rows")


def stream_replicate(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous replication of the change log, drained; returns the main table."""
    from splitfeed.streaming import replication as st
    replica = st.run_to_end(spark, Tables(spark, folder).path("change_events"),
                            new_run_dir(spark, "stream_replicate"), name="stream_replicate")
    return st.current_main(spark, replica).select(*MAIN_OUT)


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Replication stopped between the detail and main writes of its first batch, then
    restarted from its checkpoint and drained; returns the main table."""
    from pyspark.errors import StreamingQueryException
    from splitfeed.streaming import replication as st
    path = Tables(spark, folder).path("change_events")
    root = new_run_dir(spark, "stream_resume")

    def stop_once(step: str, batch_id: int) -> None:
        if step == "detail" and batch_id == 0:
            raise st.InjectedStop("stopped after the detail write")

    try:
        st.run_to_end(spark, path, root, name="stream_resume", stop_after=stop_once)
    except StreamingQueryException:
        pass
    replica = st.run_to_end(spark, path, root, name="stream_resume")
    return st.current_main(spark, replica).select(*MAIN_OUT)


def versioned_main_table(spark: SparkSession, folder: str, buckets: int = 8) -> DataFrame:
    """The main table kept by daily loads, each published as a version; returns every load's net changes.

    A message belongs to the UTC day on which it was received.
    """
    from splitfeed.plans.versioned import VersionedTable
    root = new_run_dir(spark, "versioned_main_table")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    accepted = rep.stage_messages(_decoded(spark, folder)).filter("status = 'accepted'").withColumn("load_day", day)
    changes = rep.tagged_changes(accepted, keep=("load_day",))
    changes.hint("rebalance", "load_day").write.partitionBy("load_day").parquet(root + "/changes")
    stored = spark.read.schema(changes.schema).parquet(root + "/changes")
    table = VersionedTable(spark, root + "/table", stored.drop("load_day").schema, buckets)
    touched = stored.groupBy("load_day").agg(F.collect_set(table.bucket()).alias("buckets"))
    for day_ in sorted(touched.collect(), key=lambda r: r.load_day):
        table.load(stored.filter(F.col("load_day") == day_.load_day), str(day_.load_day), day_.buckets)
    return table.net_changes().select(F.col("load").cast("date").alias("load_day"), "oid", "change", "seq", *MAIN_OUT[2:])


def replication_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous replication, drained, and per hour of source time how long changes took to arrive."""
    from splitfeed.operators.freshness import write_freshness
    from splitfeed.streaming import replication as st
    root = new_run_dir(spark, "replication_freshness")
    replica = st.run_to_end(spark, Tables(spark, folder).path("change_events"), root, name="replication_freshness")
    accepted = st.read_table(spark, replica, "messages").filter("status = 'accepted'")
    return write_freshness(accepted, root + "/freshness")


def exactly_once_load(spark: SparkSession, folder: str) -> DataFrame:
    """The change stream as load lines for both warehouse tables, each batch published whole under one label."""
    from splitfeed.sources.change_stream import read_change_stream
    from splitfeed.streaming import labelled_load
    root = new_run_dir(spark, "exactly_once_load")
    source = read_change_stream(spark, Tables(spark, folder).path("change_events"))
    labelled_load.start_load(source, root, trigger={"availableNow": True}).awaitTermination()
    return labelled_load.published_lines(spark, root)


def stream_database(spark: SparkSession, folder: str, database: str = "mongo") -> DataFrame:
    """Continuous replication of every collection in the log, each into main and detail tables of its own in
    ``database``; returns the rows of all main tables."""
    from splitfeed.streaming import database as sd
    return sd.run_to_end(spark, Tables(spark, folder).path("change_events"), new_run_dir(spark, "stream_database"),
                         database).select("db", "coll", *MAIN_OUT)


def compact_main(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous replication drained, its change batches folded into one keyed main base
    table, and the main table read from that base; returns the main table."""
    from splitfeed.streaming import replication as st
    replica = st.run_to_end(spark, Tables(spark, folder).path("change_events"),
                            new_run_dir(spark, "compact_main"), name="compact_main")
    st.compact_main(spark, replica)
    return st.current_main(spark, replica).select(*MAIN_OUT)


def snapshot_then_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The export applied first, then the live change stream; returns the main table."""
    from splitfeed.streaming import replication as st
    tables = Tables(spark, folder)
    root = new_run_dir(spark, "snapshot_then_stream")
    st.apply_snapshot(spark, tables.snapshot_docs(), root)
    replica = st.run_to_end(spark, tables.path("change_events"), root, name="snapshot_then_stream")
    return st.current_main(spark, replica).select("line_no", *MAIN_OUT)


def warehouse_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming replication that stages per-batch JSON load files for the warehouse's keyed
    main table and append-only detail table; returns the staged lines."""
    from splitfeed.streaming import replication as st
    replica = st.run_load_to_end(spark, Tables(spark, folder).path("change_events"),
                                 new_run_dir(spark, "warehouse_stream_load"))
    return spark.read.text(replica.root + "/load").select("batch_id", "target", F.col("value").alias("line"))
