"""Readings of odd numbers, dates and JSON texts, all made up for these tests."""

from pyspark.sql import functions as F

from splitfeed.functions import json_values as J
from splitfeed.operators import audit, decode, shred, widen
from splitfeed.operators.skew import salted_left_join
from splitfeed.operators.stats import kth_smallest
from tests.feed import change_log, document, envelope


def test_only_plain_numbers_are_read_and_truncated(spark):
    texts = {"1.9999999": 1, "-1.9999999999999999999999": -1, "7d": None, "0x1p3": None, "1.772E+12": 1772000000000,
             " 7 ": 7, ".5": 0, "-": None, "": None, "NaN": None, "9223372036854775808": None, "12345678901234567.9": 12345678901234567}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.text_to_long(F.col("t")).alias("n"))
    assert {r.t: r.n for r in df.collect()} == texts


def test_dates_after_year_9999_are_kept(spark):
    df = spark.createDataFrame([(253402300800000,), (1664553600000000,), (2 ** 63 - 1 - 10 ** 9,)], "ms bigint")
    got = [r[0] for r in df.select(J.epoch_millis_to_local(F.col("ms"), 0).cast("string")).collect()]
    assert got == ["+10000-01-01 00:00:00", "+54718-01-01 00:00:00", None] or got[0].endswith("10000-01-01 00:00:00")
    assert got[1] is not None and got[2] is None


def test_text_after_the_json_value_is_rejected(spark):
    texts = {'{"a":1}': True, ' {"a":1}\n': True, '{"a":1} xyz': False, '{"a":1}{"b":2}': False, "": False, '{"a":1},2': False,
             "[1,2]": True, "{bad": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.parse_json(F.col("t")).isNotNull().alias("ok"))
    assert {r.t: r.ok for r in df.collect()} == texts


def test_repeated_members_keep_the_last_value(spark):
    texts = {'{"a":1,"a":2}': "2", '{"a":1,"a":2} rest': None, '{"b":{"c":1,"c":"x"},"a":true}': "true", '{"a":[1],"x":1,"x":2}': "[1]",
             "{'a':1,'a':2}": None, '{"a":1,"a":NaN}': None, '{"a":1,"a":2},{"a":3}': None, '{"a":1,"a":': None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = J.parse_members(F.col("t"), "a", "b.c", "b.c.d")
    got = {r.t: (r.a, r.c) for r in df.select("t", J.member_text(J.member(parsed, "a")).alias("a"), J.member_text(J.member(parsed, "b", "c")).alias("c")).collect()}
    assert {t: a for t, (a, _) in got.items()} == texts
    assert got['{"b":{"c":1,"c":"x"},"a":true}'][1] == "x"


def test_dates_at_the_ends_of_64_bits(spark):
    """The largest and smallest numbers are no dates; every job goes on and the audit names them."""
    ends = {1: 2 ** 63 - 1, 2: -2 ** 63, 3: 100000000000000000, 4: 1664553600000}
    log = change_log(spark, [(i, envelope("insert", document(f"{i:024x}", **{"invalidDate_$date": ms, "work": {"onBoardingDate": {"$date": ms}}})))
                             for i, ms in ends.items()])
    accepted = decode.accepted_changes(decode.decode_log(log))
    assert [r.invalidDate is None for r in shred.project_main_rows(accepted).orderBy("seq").collect()] == [True, True, True, False]
    assert {(r.seq, r.column, r.kind) for r in audit.coercion_anomalies(accepted).collect()} == {(i, "invalidDate", "date_default") for i in (1, 2, 3)}
    wide = widen.extract_members(shred.unpivot_detail_rows(accepted)).orderBy("seq").collect()
    assert [r.onBoardingDate for r in wide] == [None, None, None, "2022-10-01 00:00:00"]


def test_repeated_members_of_envelopes_and_details(spark):
    oid = "0" * 23 + "1"
    texts = [envelope("insert", document(oid))[:-1] + ', "operationType": "update", "x": {"y": 1, "y": 2}}',
             '{"operationType": "delete", "ns": {"db": "a", "db": "test", "coll": "collection"}, "documentKey": "{\\"_id\\": {\\"$oid\\": \\"%s\\"}, \\"k\\": 1, \\"k\\": 2}"}' % oid,
             envelope("insert", '{"_id": {"$oid": "%s"}, "a": 1, "a": 2}' % oid)]
    got = [(r.op, r.db, r.oid, r.reason) for r in decode.decode_log(change_log(spark, list(enumerate(texts)))).orderBy("seq").collect()]
    assert got == [("update", "test", oid, None), ("delete", "test", oid, None), ("insert", "test", None, "bad_document")]
    details = spark.createDataFrame([("1", '{"department": "x"} rest'), ("2", '{"department": "x", "department": "y"}')], "id string, value string")
    assert [r.department for r in widen.extract_members(details).orderBy("id").collect()] == [None, "y"]


def test_equal_rows_of_a_hot_key_are_spread(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, x string")
    right = spark.createDataFrame([(1, "same")] * 1000 + [(2, "other")], "id int, y string")
    plain = left.join(right, F.col("k") == F.col("id"), "left")
    salted = salted_left_join(left, right, "k", "id", min_rows=10)
    assert sorted(map(str, salted.collect())) == sorted(map(str, plain.select(salted.columns).collect()))


def test_median_of_offsets_that_span_more_than_a_double_holds(spark):
    values = sorted([0, 2 ** 60, 2 ** 60 + 1, 2 ** 60 + 2, 2 ** 62 - 1])
    df = spark.createDataFrame([(v,) for v in values], "seq bigint")
    assert [kth_smallest(df, "seq", k) for k in range(5)] == values
