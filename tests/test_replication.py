"""Batch and streaming replication agree, survive restarts and never double-write (made-up feeds)."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from splitfeed.operators import export
from splitfeed.plans import replicate as rep
from splitfeed.plans.tables import create_tables
from splitfeed.streaming import replication as st
from tests.feed import change_log, document, envelope, write_parts

A, B, C = "a" * 24, "b" * 24, "c" * 24


def feed(spark):
    rows = [
        (10, envelope("insert", document(A, workInfo={"department": "d1"}))),
        (20, envelope("insert", document(B, remark="first"))),
        (30, envelope("update", document(A, workInfo={"department": ["d1", "d2"]}, tags=[1]))),
        (40, envelope("delete", oid=B)),
        (50, "{bad"),
        (60, envelope("update", document(C, effectVersion=2))),
        (35, envelope("update", document(B, remark="late"))),
        (60, envelope("update", document(C, effectVersion=2))),
        (70, envelope("update", document(A), db="hr")),
        (80, envelope("replace", document(C))),
    ]
    minutes = [0, 1, 2, 3, 4, 5, 30, 31, 32, 33]
    return change_log(spark, rows, minutes)


def as_set(df, cols):
    return sorted(tuple(json.dumps(r[c], default=str) for c in cols) for r in df.collect())


def main_cols():
    return ["seq", "oid", "_class", "corpId", "effectVersion", "effectDate", "syncDingTalk", "refKey"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def batch_replica(spark, log, root):
    return rep.replicate(spark, log, root)


def test_batch_semantics(spark, scratch):
    replica = batch_replica(spark, feed(spark), scratch + "/batch")
    main = {r["oid"]: r for r in spark.read.parquet(replica.main).collect()}
    assert set(main) == {A, C}
    assert main[A]["seq"] == 30 and main[C]["seq"] == 60 and main[C]["effectVersion"] == 2
    detail = spark.read.parquet(replica.detail)
    assert detail.filter(F.col("oid") == B).count() == 2
    rejects = {r["seq"]: r["reason"] for r in spark.read.parquet(replica.rejects).collect()}
    assert rejects == {50: "malformed_envelope", 80: "unsupported_operation"}
    before = as_set(spark.read.parquet(replica.detail), ["seq", "id", "value"])
    batch_replica(spark, feed(spark), scratch + "/batch")
    assert as_set(spark.read.parquet(replica.detail), ["seq", "id", "value"]) == before


@pytest.mark.parametrize("parts", [
    [[10, 20, 30, 40, 50, 60, 35, 70, 80]],
    [[10], [20, 30], [40, 50], [60], [35], [70, 80]],
    [[35, 80], [70, 60], [40, 10], [50, 30, 20]],
])
def test_stream_equals_batch(spark, scratch, parts):
    log = feed(spark)
    copy = change_log(spark, [(20, envelope("insert", document(B, remark="first")))], [50])
    replica = batch_replica(spark, log.unionByName(copy), scratch + "/batch")
    folder = write_parts(log, scratch + "/feed", parts)
    write_parts(copy, folder, [[20]])
    stream = st.run_to_end(spark, folder, scratch + "/stream", max_files_per_trigger=1)
    assert as_set(st.current_main(spark, stream), main_cols()) == as_set(spark.read.parquet(replica.main), main_cols())
    dcols = ["seq", "id", "oid", "name", "value"]
    assert as_set(st.read_table(spark, stream, "detail"), dcols) == as_set(spark.read.parquet(replica.detail), dcols)
    rcols = ["seq", "raw", "reason"]
    assert as_set(st.read_table(spark, stream, "rejects"), rcols) == as_set(spark.read.parquet(replica.rejects), rcols)


def test_stream_resumes_after_stop_between_writes(spark, scratch):
    log = feed(spark)
    replica = batch_replica(spark, log, scratch + "/batch")
    folder = write_parts(log, scratch + "/feed", [[10, 20], [30, 40, 50], [60, 35], [70, 80]])
    root = scratch + "/stream"
    calls = []

    def stop(step, batch_id):
        if step == "detail" and (step, batch_id) not in calls and batch_id in (1, 2):
            calls.append((step, batch_id))
            raise st.InjectedStop(step)

    for _ in range(3):
        try:
            st.run_to_end(spark, folder, root, max_files_per_trigger=1, stop_after=stop)
        except StreamingQueryException:
            continue
    stream = st.run_to_end(spark, folder, root, max_files_per_trigger=1)
    assert len(calls) == 2
    assert as_set(st.current_main(spark, stream), main_cols()) == as_set(spark.read.parquet(replica.main), main_cols())
    dcols = ["seq", "id", "name"]
    assert as_set(st.read_table(spark, stream, "detail"), dcols) == as_set(spark.read.parquet(replica.detail), dcols)
    assert st.read_table(spark, stream, "rejects").count() == 2


def test_fail_fast_writes_nothing(spark, scratch):
    root = scratch + "/strict"
    with pytest.raises(rep.ReplicationError) as err:
        rep.replicate(spark, feed(spark), root, on_error="fail")
    assert err.value.seq == 50 and err.value.reason == "malformed_envelope"
    assert not os.path.exists(root)
    clean = feed(spark).filter(~F.col("seq").isin(50, 80))
    replica = rep.replicate(spark, clean, root, on_error="fail")
    assert spark.read.parquet(replica.main).count() == 2


def test_snapshot_precedes_changes(spark, scratch):
    lines = spark.createDataFrame([
        (1, None, json.dumps(document(A, empId="S1"))),
        (2, None, json.dumps(document(B, empId="S2"))),
        (3, None, "{bad"),
        (4, None, json.dumps(document("d" * 24, empId="S4"))),
        (5, None, json.dumps(document("d" * 24, empId="S5"))),
    ], "line_no bigint, exported_at timestamp, doc string")
    replica = rep.replicate(spark, feed(spark), scratch + "/snap", snapshot=lines)
    main = {r["oid"]: r for r in spark.read.parquet(replica.main).collect()}
    assert set(main) == {A, C, "d" * 24}
    assert main["d" * 24]["line_no"] == 5 and main["d" * 24]["seq"] is None and main["d" * 24]["empId"] == "S5"
    assert main[A]["seq"] == 30 and main[A]["line_no"] is None


def test_json_load_lines(spark, scratch):
    replica = batch_replica(spark, feed(spark), scratch + "/batch")
    lines = export.main_lines(spark.read.parquet(replica.changes)).unionByName(
        export.detail_lines(spark.read.parquet(replica.detail)))
    export.write_load_files(lines, scratch + "/load")
    stored = spark.read.text(scratch + "/load").collect()
    assert {r["target"] for r in stored} == {"org_history", "org_history_detail"}
    parsed = [(r["target"], json.loads(r["value"])) for r in stored]
    tomb = [p for t, p in parsed if t == "org_history" and p["__op"] == 1]
    assert tomb == [{"__op": 1, "oid": B}]
    up = next(p for t, p in parsed if t == "org_history" and p["__op"] == 0)
    assert len(up) == 15 and up["effectDate"] == "2022-10-01T00:00" and isinstance(up["refKey"], list)
    det = [p for t, p in parsed if t == "org_history_detail"]
    assert all(not isinstance(p["value"], str) or p["name"] == "remark" for p in det)


def test_distributed_tables(spark, scratch):
    replica = batch_replica(spark, feed(spark), scratch + "/batch")
    main = spark.read.parquet(replica.main).union(
        spark.read.parquet(replica.main).limit(1).withColumn("oid", F.lit("x" * 25)))
    cat = create_tables(spark, "test_tables_db", scratch + "/catalog", main, spark.read.parquet(replica.detail), 4)
    desc = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {cat.main}").collect()}
    assert "Bucket Columns" in desc and "oid" in desc["Bucket Columns"]
    assert spark.table(cat.main).count() == 2


def test_compaction_keeps_stream_state(spark, scratch):
    log = feed(spark)
    replica = batch_replica(spark, log, scratch + "/batch")
    folder = scratch + "/feed"
    root = scratch + "/stream"
    assert st.compact_main(spark, st.StreamReplica(root)) is None
    write_parts(log, folder, [[10, 20], [30, 40, 50]])
    stream = st.run_to_end(spark, folder, root, max_files_per_trigger=1)
    first = st.compact_main(spark, stream)
    assert first.endswith("upto=1")
    # The late update of B (seq 35) arrives after B's delete (seq 40) is folded into the base.
    write_parts(log, folder, [[60, 35], [70, 80]])
    st.run_to_end(spark, folder, root, max_files_per_trigger=1)
    expected = as_set(spark.read.parquet(replica.main), main_cols())
    assert as_set(st.current_main(spark, stream), main_cols()) == expected
    second = st.compact_main(spark, stream, upto=2)
    assert second.endswith("upto=2")
    assert as_set(st.current_main(spark, stream), main_cols()) == expected
    assert st.compact_main(spark, stream).endswith("upto=3")
    assert st.compact_main(spark, stream).endswith("upto=3")
    assert as_set(st.current_main(spark, stream), main_cols()) == expected


def test_staging_leaves_nothing_behind(spark, scratch):
    from splitfeed.plans.storage import shared_dir
    staging = os.path.join(shared_dir(spark), "splitfeed", "_staging")
    rep.replicate(spark, feed(spark), scratch + "/ok")
    with pytest.raises(rep.ReplicationError):
        rep.replicate(spark, feed(spark), scratch + "/strict", on_error="fail")
    assert not os.path.exists(staging) or os.listdir(staging) == []


@pytest.mark.parametrize("swapped", [False, True])
def test_differing_copies_do_not_depend_on_the_batches(spark, scratch, swapped):
    log = feed(spark)
    # Made-up redeliveries of seqs 20 and 30: one earlier with another key, one later that is broken.
    copies = change_log(spark, [(20, envelope("insert", document(C, remark="other"))), (30, "{bad")], [-5, 90])
    replica = batch_replica(spark, log.unionByName(copies), scratch + "/batch")
    root, folder = scratch + "/stream", scratch + "/feed"
    write_parts(copies if swapped else log, folder, [[10, 20, 30, 40], [50, 60, 35, 70, 80]])
    stream = st.run_to_end(spark, folder, root, max_files_per_trigger=1)
    st.compact_main(spark, stream)
    write_parts(log if swapped else copies, folder, [[10, 20, 30, 40], [50, 60, 35, 70, 80]])
    st.run_to_end(spark, folder, root, max_files_per_trigger=1)
    expected = as_set(spark.read.parquet(replica.main), main_cols())
    assert as_set(st.current_main(spark, stream), main_cols()) == expected
    st.compact_main(spark, stream)
    assert as_set(st.current_main(spark, stream), main_cols()) == expected
    for table, cols in (("detail", ["seq", "id", "value"]), ("rejects", ["seq", "raw", "reason"])):
        assert as_set(st.read_table(spark, stream, table), cols) == as_set(spark.read.parquet(getattr(replica, table)), cols)


def test_stream_restarts_after_a_stop_inside_its_first_write(spark, scratch):
    log = feed(spark)
    replica = batch_replica(spark, log, scratch + "/batch")
    folder = write_parts(log, scratch + "/feed", [[10, 20, 30, 40], [50, 60, 35, 70, 80]])
    root = scratch + "/stream"

    def stop(step, batch_id):
        written = st.StreamReplica(root).batch("messages", batch_id)
        for name in os.listdir(written):  # as if the write had not come to its end
            os.remove(os.path.join(written, name))
        raise st.InjectedStop(step)

    with pytest.raises(StreamingQueryException):
        st.run_to_end(spark, folder, root, max_files_per_trigger=1, stop_after=stop)
    stream = st.run_to_end(spark, folder, root, max_files_per_trigger=1)
    assert as_set(st.current_main(spark, stream), main_cols()) == as_set(spark.read.parquet(replica.main), main_cols())


def test_a_batch_reads_nothing_that_earlier_batches_stored(spark, scratch):
    stream = st.StreamReplica(scratch + "/stream")
    for table in ("messages", "rejects", "detail", "changes"):
        os.makedirs(stream.batch(table, 0))
        with open(stream.batch(table, 0) + "/part-0.parquet", "w") as f:
            f.write("not a Parquet file, made up for this test")
    st.process_batch(feed(spark), 1, stream)
    assert spark.read.parquet(stream.batch("messages", 1)).count() == 9


def test_bad_export_lines_are_stored_or_stop_the_job(spark, scratch):
    lines = spark.createDataFrame([(1, None, json.dumps(document(A))), (2, None, "{bad"), (3, None, None)],
                                  "line_no bigint, exported_at timestamp, doc string")
    expected = [(2, "{bad", "bad_document"), (3, None, "bad_document")]
    replica = rep.replicate(spark, feed(spark), scratch + "/batch", snapshot=lines)
    stream = st.apply_snapshot(spark, lines, scratch + "/stream")
    for rejects in (spark.read.parquet(replica.rejects), st.read_table(spark, stream, "rejects")):
        stored = rejects.filter("line_no is not null").orderBy("line_no")
        assert [tuple(r) for r in stored.select("line_no", "raw", "reason").collect()] == expected
    clean = feed(spark).filter(~F.col("seq").isin(50, 80))
    for job in (lambda: rep.replicate(spark, clean, scratch + "/no", on_error="fail", snapshot=lines),
                lambda: st.apply_snapshot(spark, lines, scratch + "/no", on_error="fail")):
        with pytest.raises(rep.ReplicationError) as err:
            job()
        assert err.value.line_no == 2
    assert not os.path.exists(scratch + "/no")
