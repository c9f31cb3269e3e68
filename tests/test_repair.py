"""Repairs: each equals a full run, and a second one changes nothing. Changes in these tests are made up."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from splitfeed import queries as q
from splitfeed.operators import apply
from splitfeed.plans import repair
from splitfeed.plans import replicate as rep
from splitfeed.sources.tables import Tables
from splitfeed.spec import DEFAULT_SPEC
from tests.compare import norm, utc_naive
from tests.feed import change_log, document, envelope


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in utc_naive(df).collect()), key=str)


def tables_of(spark, replica):
    return {name: rows(spark.read.parquet(getattr(replica, name)).drop("line_no")) for name in ("main", "detail", "rejects", "changes")}


@pytest.mark.parametrize("stopped", [False, True])
def test_replay_equals_a_full_run_and_is_repeatable(spark, odd, tmp_path, stopped):
    log, rules = Tables(spark, odd).change_events(), repair.repaired_rules()
    full = tables_of(spark, rep.replicate(spark, log, str(tmp_path / "full"), rules))
    replica = rep.replicate(spark, log, str(tmp_path / "replayed"))
    before = tables_of(spark, replica)
    assert len(before["rejects"]) > len(full["rejects"]) and before["main"] != full["main"]
    if stopped:  # a replay that ended after a part of the detail rows had been added
        spark.read.parquet(str(tmp_path / "full/detail")).join(
            spark.read.parquet(replica.detail), ["seq", "id"], "left_anti").select("seq", "id", "oid", "name", "value").limit(3).write.mode("append").parquet(replica.detail)
    for _ in range(2):
        repair.replay_rejects(spark, replica, rules)
        assert tables_of(spark, replica) == full


def test_repaired_changes_keep_their_place(spark, tmp_path):
    a, b, c, d = (f"{i:024x}" for i in range(4))
    missing = {k: v for k, v in document(d).items() if k != "syncDingTalk"}
    log = change_log(spark, [
        (1, envelope("replace", document(a, empId="old"))), (2, envelope("update", document(a, empId="new"))),
        (3, envelope("replace", document(b))), (4, envelope("delete", oid=b)),
        (5, envelope("insert", document(c))), (6, json.dumps({"operationType": "delete", "ns": {"db": "test", "coll": "collection"}, "documentKey": json.dumps({"_id": c})})),
        (7, envelope("replace", {**missing, "_id": "plain key"})), (8, "{bad"), (9, envelope("insert", missing))])
    replica = rep.replicate(spark, log, str(tmp_path / "r"))
    repair.replay_rejects(spark, replica, repair.repaired_rules())
    assert [tuple(r) for r in spark.read.parquet(replica.main).select("seq", "oid", "empId", "syncDingTalk").orderBy("seq").collect()] == [
        (2, a, "new", True), (7, "plain key", "E1", None), (9, d, "E1", None)]
    assert [tuple(r) for r in spark.read.parquet(replica.rejects).select("seq", "raw", "reason").collect()] == [(8, "{bad", "malformed_envelope")]


def test_resync_levels_the_warehouse(spark, odd, tmp_path):
    t = Tables(spark, odd)
    main, detail = t.org_history(), t.org_history_detail()
    stored = sorted(r.oid for r in main.select("oid").collect())
    first = repair.write_resync(spark, t.snapshot_docs(), t.change_events(), main, detail, str(tmp_path / "first"))
    repairs, added = spark.read.parquet(first.main), spark.read.parquet(first.detail)
    assert repairs.count() and added.count()
    levelled = main.join(repairs, "oid", "left_anti").unionByName(repairs.filter("__op = 0").drop("__op"))
    right = q.snapshot_backfill(spark, odd).select("oid", "_class", "effectDate", "syncDingTalk", F.array_sort("refKey"))
    assert rows(levelled.select("oid", "_class", "effectDate", "syncDingTalk", F.array_sort("refKey"))) == rows(right)
    again = repair.write_resync(spark, t.snapshot_docs(), t.change_events(), levelled, detail.unionByName(added), str(tmp_path / "again"))
    assert spark.read.parquet(again.main).count() == 0 and spark.read.parquet(again.detail).count() == 0
    assert sorted(r.oid for r in t.org_history().select("oid").collect()) == stored


def test_erased_log_replays_to_the_same_tables(spark, odd, tmp_path):
    log = Tables(spark, odd).change_events()
    out = repair.write_erased(spark, log, str(tmp_path / "once"))
    kept = spark.read.parquet(out.messages)
    before, after = (rep.replicate(spark, rows_, str(tmp_path / name)) for name, rows_ in (("before", log), ("after", kept)))
    assert kept.count() < log.select("seq").distinct().count()
    assert rows(spark.read.parquet(after.main)) == rows(spark.read.parquet(before.main))
    gone = [apply.deleted_keys(spark.read.parquet(r.changes)) for r in (before, after)]
    assert rows(gone[0].select("oid", "seq")) == rows(gone[1].select("oid", "seq"))
    assert spark.read.parquet(out.detail).join(gone[0], "oid").count() == 0
    assert rows(spark.read.parquet(after.detail)) == rows(spark.read.parquet(out.detail))
    assert rows(spark.read.parquet(after.rejects)) == rows(spark.read.parquet(out.rejects))
    assert rows(spark.read.parquet(repair.write_erased(spark, kept, str(tmp_path / "twice")).messages)) == rows(kept)


def test_promoted_field_equals_a_column_from_the_start(spark, odd, tmp_path):
    replica = rep.replicate(spark, Tables(spark, odd).change_events(), str(tmp_path / "r"))
    promoted = repair.promote_field(spark, replica, "workInfo", str(tmp_path / "p"))
    known = replace(DEFAULT_SPEC, ignored=(*DEFAULT_SPEC.ignored, "workInfo"))
    full = rep.replicate(spark, Tables(spark, odd).change_events(), str(tmp_path / "full"), known)
    new, columns = spark.read.parquet(promoted.main), spark.read.parquet(full.main).columns
    assert rows(new.select(columns)) == rows(spark.read.parquet(full.main))
    assert rows(spark.read.parquet(promoted.detail)) == rows(spark.read.parquet(full.detail))
    assert new.filter("workInfo IS NOT NULL").count() and new.filter("workInfo IS NULL").count()
    again = repair.promote_field(spark, promoted, "workInfo", str(tmp_path / "again"))
    assert rows(spark.read.parquet(again.main)) == rows(new)
