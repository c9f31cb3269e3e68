"""Decoding, validation and the typed projection on small made-up change logs."""

import json

from pyspark.sql import functions as F

from splitfeed.operators import decode, shred
from splitfeed.plans import replicate as rep
from tests.feed import change_log, document, envelope

OID = "0123456789abcdef01234567"


def decoded_rows(spark, rows):
    d = decode.decode_log(change_log(spark, rows))
    return {r["seq"]: r for r in d.select("seq", "op", "oid", "db", "coll", "reason").collect()}


def test_reject_reasons(spark):
    dup = '{"_id": {"$oid": "%s"}, "a": 1, "a": 2}' % OID
    no_field = document(OID)
    del no_field["empId"]
    rows = [
        (1, None), (2, "{bad"), (3, ""), (4, "   "), (5, "[]"), (6, "null"), (7, '{"operationType": 5}'),
        (8, envelope("replace", document(OID))), (9, envelope("UPDATE", document(OID))),
        (10, envelope("update", None)), (11, envelope("update", '{"_id": {"$oid": "x"}')),
        (12, envelope("insert", dup)), (13, envelope("insert", document(OID, _id="plain"), oid=OID)),
        (14, envelope("insert", document(OID, _id={"oid": OID}), oid=OID)), (15, envelope("insert", no_field)),
        (16, "  \n" + envelope("insert", document(OID)) + "\t "), (17, envelope("delete", oid=OID)),
        (18, json.dumps({"operationType": "delete", "documentKey": "{bad", "ns": {"db": "test", "coll": "collection"}})),
        (19, envelope("insert", document(OID, empId=None))),
        (20, envelope("insert", document(OID), db="Test")),
    ]
    got = decoded_rows(spark, rows)
    expected = {1: "malformed_envelope", 2: "malformed_envelope", 3: "malformed_envelope",
                4: "malformed_envelope", 5: "malformed_envelope", 6: "malformed_envelope",
                7: "malformed_envelope", 8: "unsupported_operation", 9: "unsupported_operation",
                10: "bad_document", 11: "bad_document", 12: "bad_document", 13: "missing_key",
                14: "missing_key", 15: "missing_field", 16: None, 17: None, 18: "bad_document",
                19: None, 20: None}
    assert {s: r["reason"] for s, r in got.items()} == expected
    assert got[16]["oid"] == OID and got[17]["op"] == "delete" and got[20]["db"] == "Test"


def test_quarantine_and_namespace(spark):
    log = change_log(spark, [(1, "{bad"), (2, envelope("drop", document(OID), db="hr")),
                             (3, envelope("drop", document(OID))), (4, envelope("insert", document(OID), coll="Collection"))])
    d = decode.decode_log(log)
    assert sorted(r["seq"] for r in decode.rejected_messages(d).collect()) == [1, 3]
    assert sorted(r["seq"] for r in decode.filtered_messages(d).collect()) == [2, 4]
    assert decode.accepted_changes(d).count() == 0


def test_redeliveries_keep_earliest_copy(spark):
    raw = envelope("insert", document(OID))
    log = change_log(spark, [(5, raw), (5, raw), (5, raw + " ")], minutes=[3, 1, 1])
    row = decode.dedupe_redeliveries(log).collect()[0]
    assert row["copies"] == 3 and row["raw"] == raw


def project(spark, doc, coercion=shred.LENIENT):
    d = decode.decode_log(change_log(spark, [(1, envelope("insert", doc))]))
    rows = shred.project_main_rows(decode.accepted_changes(d), coercion=coercion).collect()
    assert len(rows) == 1
    return rows[0]


def test_lenient_conversions(spark):
    row = project(spark, document(OID, corpId=None, _class={"a": 1}, empId=7, operate=True,
                                  effectVersion="7", syncDingTalk=" true ",
                                  **{"effectDate_$date": 1.6645536E12, "gmtCreate_$date": "1664553600123",
                                     "gmtModified_$date": {"$numberLong": "1"}, "invalidDate_$date": None}))
    assert row["corpId"] == "null" and row["_class"] == "" and row["empId"] == "7" and row["operate"] == "true"
    assert row["effectVersion"] == 7 and row["syncDingTalk"] is True
    assert str(row["effectDate"]) == "2022-10-01 00:00:00"
    assert str(row["gmtCreate"]) == "2022-10-01 00:00:00.123000"
    assert str(row["gmtModified"]) == "1970-01-01 08:00:00" and str(row["invalidDate"]) == "1970-01-01 08:00:00"
    assert project(spark, document(OID, effectVersion=300))["effectVersion"] is None
    assert project(spark, document(OID, effectVersion=7.9))["effectVersion"] == 7
    for flag, want in [("yes", False), ("TRUE", False), ("", False), (1, True), (0, False), (None, False), (True, True)]:
        assert project(spark, document(OID, syncDingTalk=flag))["syncDingTalk"] is want, flag


def test_strict_conversions(spark):
    row = project(spark, document(OID, corpId=None, effectVersion="x", syncDingTalk="yes",
                                  **{"gmtModified_$date": {"$numberLong": "1664553600000"}, "invalidDate_$date": None}),
                  shred.STRICT)
    assert row["corpId"] is None and row["effectVersion"] is None and row["syncDingTalk"] is None
    assert str(row["gmtModified"]) == "2022-10-01 00:00:00" and row["invalidDate"] is None


def test_dynamic_fields_and_ref_keys(spark):
    fields = {"workInfo": {"department": ["a", "b"]}, " workInfo": 1, "CorpId": None, "a.b": "x", "部门": [1],
              "_id_$oid": "ignored"}
    d = decode.decode_log(change_log(spark, [(1, envelope("insert", document(OID, **fields)))]))
    up = decode.accepted_changes(d)
    details = {r["name"]: r for r in shred.unpivot_detail_rows(up).collect()}
    assert set(details) == {"workInfo", " workInfo", "CorpId", "a.b", "部门"}
    import hashlib
    for name, r in details.items():
        assert r["id"] == hashlib.md5((name + OID).encode("utf-8")).hexdigest()
    assert json.loads(details["CorpId"]["value"]) is None
    row = shred.project_main_rows(up).collect()[0]
    assert row["refKey"] == sorted(r["id"] for r in details.values())
    bare = decode.decode_log(change_log(spark, [(1, envelope("insert", document(OID)))]))
    assert shred.project_main_rows(decode.accepted_changes(bare)).collect()[0]["refKey"] == []
    assert shred.unpivot_detail_rows(decode.accepted_changes(bare)).count() == 0


def test_decoding_plan_is_narrow_and_jvm_only(spark):
    log = change_log(spark, [(1, envelope("insert", document(OID)))])
    staged = rep.stage_messages(decode.decode_envelopes(log))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    f = staged.filter(F.col("status") == "accepted")
    optimized = f._jdf.queryExecution().optimizedPlan().toString()
    # one parse of the envelope, one of the full document and one of the document key
    assert optimized.count("parseJson") <= 3
