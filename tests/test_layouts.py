"""Column layouts other than the default, and comparison of JSON values (rows made up for the tests)."""

import json

from pyspark.sql import functions as F

from splitfeed.functions import json_values as J
from splitfeed.operators import audit, decode, widen
from splitfeed.plans import replicate as rep
from splitfeed.spec import DEFAULT_SPEC, DIRECTORY_SPEC, Extraction
from tests.feed import change_log, document, envelope

A, B = "a" * 24, "b" * 24


def test_another_layout_runs_from_change_log_to_wide_view(spark, tmp_path):
    old = document(A, contactInfo={"address": {"city": "Oslo"}})
    new = {k: v for k, v in document(A, contactInfo={"address": {"city": "Rome"}}).items() if k != "effectVersion"}
    bare = {"_id": {"$oid": B}, "empId": "E2", "corpId": None, "gmtCreate_$date": 0}
    log = change_log(spark, [(1, envelope("insert", old)), (2, envelope("update", new)), (3, envelope("insert", bare)),
                             (4, envelope("insert", {"_id": {"$oid": B}, "empId": "E3"}))])
    replica = rep.replicate(spark, log, str(tmp_path), spec=DIRECTORY_SPEC)
    assert [(r.seq, r.reason) for r in spark.read.parquet(replica.rejects).collect()] == [(4, "missing_field")]
    main = spark.read.parquet(replica.main)
    assert {r.oid: (r.employee, r.company, len(r.refKey)) for r in main.collect()} == {A: ("E1", "corp_1", 7), B: ("E2", "null", 0)}
    wide = widen.wide_view(main, spark.read.parquet(replica.detail), DIRECTORY_SPEC)
    assert wide.columns == ["oid", "employee", "company", "created", "name", "city", "main_department", "employee_type"]
    # Both stored values of each field of the latest document.
    assert sorted(r.city for r in wide.filter("name = 'contactInfo'").collect()) == ["Oslo", "Rome"]
    assert wide.filter("name = 'operate'").count() == 2 and wide.filter("name = '_class'").count() == 0


def test_extractions_may_bear_the_names_of_other_columns(spark, tmp_path):
    log = change_log(spark, [(1, envelope("insert", document(A, job={"title": "cook"})))])
    replica = rep.replicate(spark, log, str(tmp_path))
    spec = DEFAULT_SPEC.with_extractions([Extraction(c, "title", "text") for c in ("operate", "value", "name", "id")])
    wide = widen.wide_view(spark.read.parquet(replica.main), spark.read.parquet(replica.detail), spec)
    assert wide.columns[-5:] == ["name", "operate", "value", "name", "id"]
    assert tuple(wide.first())[-5:] == ("job", "cook", "cook", "cook", "cook")


def test_json_values_compare_by_value(spark):
    pairs = {("7", "7.0"): True, ("7", "7.0E0"): True, ("1772000000000", "1.772E12"): True, ("-0.0", "0"): True,
             ("9007199254740993", "9007199254740992"): False, ('{"a":[7,"7.0"]}', '{"a":[7.0,"7.0"]}'): True,
             ('{"a":"7.0"}', '{"a":"7"}'): False, ('"7"', "7"): False, (None, None): True, (None, "null"): False,
             ("1.5E-15", "1.6E-15"): False, ('"a\\"1.0"', '"a\\"1"'): False, ("true", "false"): False,
             ('"' + "x\\n" * 20000 + '"', '"' + "x\\n" * 20000 + 'y"'): False}
    df = spark.createDataFrame([(a, b, same) for (a, b), same in pairs.items()], "a string, b string, same boolean")
    assert df.filter(J.same_json(F.col("a"), F.col("b")) != F.col("same")).select("a", "b").collect() == []


def test_history_and_anomalies_read_numbers_by_value(spark):
    docs = ['7', '7e0', '7.0', '8']
    rows = [(i, envelope("update", '{"level": ' + n + ", " + json.dumps(document(A))[1:])) for i, n in enumerate(docs)]
    rows.append((9, envelope("update", document(B, **{"effectDate_$date": 10 ** 20}))))
    accepted = decode.accepted_changes(decode.decode_log(change_log(spark, rows)))
    history = audit.field_value_history(accepted)
    assert sorted((r.seq, r.value) for r in history.collect()) == [(0, "7"), (3, "8")]
    assert [(r.seq, r.column, r.kind) for r in audit.coercion_anomalies(accepted).collect()] == [(9, "effectDate", "date_default")]
