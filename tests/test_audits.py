"""Order-dependent audits against brute-force Python over the same rows, and table-level laws."""

import json
import random

import pytest
from pyspark.sql import functions as F

from splitfeed import queries as q
from splitfeed.operators import apply, audit, decode, ordered
from splitfeed.operators.reconcile import reconcile_main
from tests.feed import change_log, document, envelope


def test_previous_value_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randrange(20)}", s) for s in rng.sample(range(10**6), 600)]
    df = spark.createDataFrame(rows, "k string, s bigint")
    got = {(r["k"], r["s"]): r["_prev"] for r in ordered.previous_value(df, "k", "s", buckets=16).collect()}
    for k, s in rows:
        earlier = [x for kk, x in rows if kk == k and x < s]
        assert got[(k, s)] == (max(earlier) if earlier else None)


def test_max_of_earlier_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randrange(10)}", rng.randrange(200), rng.randrange(10**6))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, t bigint, v bigint")
    out = ordered.max_of_earlier(df, "k", "t", "v", buckets=8).collect()
    assert len(out) == len(rows)
    for r in out:
        earlier = [v for k, t, v in rows if k == r["k"] and t < r["t"]]
        assert r["_earlier_max"] == (max(earlier) if earlier else None)


def test_field_value_history_matches_brute_force(spark):
    rng = random.Random(3)
    oid = "e" * 24
    docs, rows = [], []
    for i in range(40):
        fields = {}
        for name in ("workInfo", "tags", "remark"):
            if rng.random() < 0.7:
                fields[name] = rng.choice([{"department": "d1"}, {"department": ["d1"]}, [1, 2], "x", None, 7])
        op = "delete" if rng.random() < 0.15 else "update"
        seq = 1000 + 10 * i
        rows.append((seq, envelope(op, document(oid, **fields), oid=oid) if op == "update" else envelope("delete", oid=oid)))
        if op == "update":
            docs.append((seq, fields))
    d = decode.decode_log(change_log(spark, rows))
    ups = decode.accepted_changes(d).filter(F.col("op") == "update")
    got = {(r["name"], r["seq"]): (r["value"], r["prev_value"]) for r in audit.field_value_history(ups, buckets=4).collect()}
    want, prev = {}, {}
    for seq, fields in docs:
        for name in set(fields) | set(prev):
            v = json.dumps(fields[name], sort_keys=True) if name in fields else None
            p = json.dumps(prev[name], sort_keys=True) if name in prev else None
            if v != p:
                want[(name, seq)] = (v, p)
        prev = fields

    def canon(x):
        return None if x is None else json.dumps(json.loads(x), sort_keys=True)

    assert {k: (canon(v), canon(p)) for k, (v, p) in got.items()} == want


def test_reconcile_statuses(spark):
    cols = "oid string, _class string, refKey array<string>"
    expected = spark.createDataFrame([("a", "x", ["1", "2"]), ("b", None, []), ("c", "y", None)], cols)
    stored = spark.createDataFrame([("a", "x", ["2", "1", "1"]), ("b", "z", []), ("d", "y", None)], cols)
    out = {r["oid"]: (r["status"], r["diff"]) for r in reconcile_main(expected, stored, ["_class", "refKey"]).collect()}
    assert out == {"b": ("different", ["_class"]), "c": ("missing_in_table", []), "d": ("extra_in_table", [])}


def test_state_as_of_bounds(spark, sf001):
    full = q.replicate_batch(spark, sf001)
    changes = q.tag_operations(spark, sf001)
    top = changes.agg(F.max("seq")).first()[0]
    low = changes.agg(F.min("seq")).first()[0]
    cols = ["seq", "oid", "refKey"]
    assert sorted(apply.state_as_of(changes, top).select(*cols).collect()) == sorted(full.select(*cols).collect())
    assert apply.state_as_of(changes, low - 1).count() == 0


def test_ingest_summary_law(spark, sf001):
    row = q.ingest_summary(spark, sf001).collect()[0]
    assert row["messages"] == row["rejected"] + row["filtered"] + row["inserts"] + row["updates"] + row["deletes"]
    assert row["redelivered"] == row["rows"] - row["messages"]
    assert row["main_rows"] == q.replicate_batch(spark, sf001).count()
    assert row["late"] == q.late_changes(spark, sf001).count()


def test_hot_keys_are_top_counts(spark, sf001):
    top = q.hot_keys_topk(spark, sf001).orderBy("rank").collect()
    counts = {r["oid"]: r["changes"] for r in q.key_lifecycle(spark, sf001)
              .select("oid", (F.col("inserts") + F.col("updates") + F.col("deletes")).alias("changes")).collect()}
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r["oid"], r["changes"]) for r in top] == want
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


@pytest.mark.parametrize("name", ["coercion_anomalies", "dynamic_field_catalog", "field_value_history",
                                  "snapshot_scan", "snapshot_reconcile", "route_tables"])
def test_runs_on_odd_tables(spark, odd, name):
    assert getattr(q, name)(spark, odd).count() >= 0


def test_coercion_anomaly_kinds(spark):
    oid = "f" * 24
    doc = document(oid, corpId=None, _class=[1], effectVersion=300, syncDingTalk="yes",
                   **{"effectDate_$date": "soon", "gmtCreate_$date": {"$numberLong": "5"}})
    d = decode.decode_log(change_log(spark, [(1, envelope("insert", doc))]))
    out = {(r["column"], r["kind"]) for r in audit.coercion_anomalies(decode.accepted_changes(d)).collect()}
    assert out == {("corpId", "null_as_text"), ("_class", "container_as_text"), ("effectDate", "date_default"),
                   ("gmtCreate", "date_default"), ("effectVersion", "version_overflow"),
                   ("syncDingTalk", "boolean_default")}


def test_redelivery_latency_matches_brute_force(spark):
    import datetime as dt
    base = dt.datetime(2026, 3, 1)
    rng = random.Random(5)
    # Made-up log: a hot offset with many copies, offsets with one copy, NULL texts.
    rows = [(7, base + dt.timedelta(seconds=rng.randrange(10**5)), "x") for _ in range(300)]
    rows += [(s, base + dt.timedelta(milliseconds=rng.randrange(10**7)), None if s % 3 else "y")
             for s in rng.choices(range(100, 160), k=200)]
    df = spark.createDataFrame(rows, "seq bigint, received_at timestamp, raw string")
    got = {r["seq"]: (r["copies"], r["delay_seconds"]) for r in audit.redelivery_latency(df).collect()}
    want = {}
    for s in {s for s, _, _ in rows}:
        times = [t for ss, t, _ in rows if ss == s]
        if len(times) > 1:
            want[s] = (len(times), (max(times) - min(times)).total_seconds())
    assert got.keys() == want.keys()
    for s, (n, delay) in want.items():
        assert got[s][0] == n and got[s][1] == pytest.approx(delay)


def test_detail_schema_by_field(spark):
    # Made-up detail rows, including a NULL value, text that is not JSON and a NULL name.
    rows = [
        ("i1", "o1", "work", '{"a": 1}'), ("i1", "o1", "work", '{"a": "t", "b": [1, 2]}'),
        ("i2", "o2", "work", None), ("i3", "o3", "tags", "[1, 2]"), ("i4", "o3", "tags", "{bad"),
        ("i5", "o4", None, '"s"'),
    ]
    df = spark.createDataFrame(rows, "id string, oid string, name string, value string")
    got = {r["name"]: r.asDict() for r in audit.detail_schema_by_field(df).collect()}
    assert got["work"]["rows"] == 3 and got["work"]["keys"] == 2 and got["work"]["not_json"] == 0
    assert got["work"]["value_schema"] == "OBJECT<a: VARIANT, b: ARRAY<BIGINT>>"
    assert got["tags"]["rows"] == 2 and got["tags"]["not_json"] == 1
    assert got["tags"]["value_schema"] == "ARRAY<BIGINT>"
    assert got[None]["value_schema"] == "STRING" and got[None]["keys"] == 1
