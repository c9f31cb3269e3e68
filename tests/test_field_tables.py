"""Typed tables of dynamic fields, against a plain reading of the same documents. Documents here are made up."""

import json
from collections import defaultdict

from splitfeed import queries as q
from splitfeed.plans import field_tables
from splitfeed.plans import replicate as rep
from tests.feed import change_log, document, envelope


def opened(value, path=""):
    if isinstance(value, dict) and value:
        for key, inner in value.items():
            yield from opened(inner, path + "/" + key.replace("~", "~0").replace("/", "~1"))
    else:
        yield path, value


def plain_cells(fields):
    """``(name, oid, path) -> (type, value)`` from rows of oid, name and JSON text."""
    groups = defaultdict(dict)
    for oid, name, text in fields:
        for path, value in opened(json.loads(text)):
            if value is not None:
                groups[name, path][oid] = value
    out = {}
    for (name, path), values in groups.items():
        number = [isinstance(v, (int, float)) and not isinstance(v, bool) for v in values.values()]
        if all(isinstance(v, bool) for v in values.values()):
            kind = "boolean"
        elif all(number):
            kind = "bigint" if all(v == int(v) and -2**63 <= v < 2**63 for v in values.values()) else "double"
        else:
            kind = "string"
        out |= {(name, oid, path): (kind, v if isinstance(v, str) else json.dumps(v)) for oid, v in values.items()}
    return out


def comparable(kind, value):
    if kind in ("bigint", "double"):
        return kind, float(value)
    try:
        return kind, json.loads(value)
    except ValueError:
        return kind, value


def assert_cells(found, fields):
    found = found.collect()
    got = {(r.name, r.oid, r.path): comparable(r.type, r.value) for r in found}
    assert len(got) == len(found)
    assert got == {key: comparable(*cell) for key, cell in plain_cells(fields).items()}


def test_all_fields_of_the_log(spark, odd, sf001):
    for folder in (odd, sf001):
        replica = rep.replicate(spark, q.Tables(spark, folder).change_events(), q.new_run_dir(spark, "test"))
        fields = field_tables.current_fields(spark.read.parquet(replica.main), spark.read.parquet(replica.detail)).collect()
        assert fields
        assert_cells(q.typed_field_tables(spark, folder), fields)


def test_types_names_and_depth(spark, tmp_path):
    deep = 1
    for _ in range(60):
        deep = {"{in": deep}
    documents = [
        {"n": 7, "m": 1, "b": True, "Tag": "x", "tag": {"a/b": 1, "a~b": 2, "": 3}, "o": {"A": 1, "a": "2", "`, ;.": 1.5}, "deep": deep},
        {"n": 7.0, "m": 2.5, "b": False, "Tag": 3, "o": {"A": None, "a": [1, {"b": None}]}, "none": None, "big": 2**63 - 1},
        {"n": None, "m": 2**70, "b": None, "Tag": {}, "o": {}, "none": {"x": None}, "big": -2**63, "text": ""},
    ]
    oids = [f"{i:024x}" for i in range(3)]
    log = change_log(spark, [(1, envelope("insert", document(oids[0], old=1))),
                             *[(i + 2, envelope("update", document(oid, **d))) for i, (oid, d) in enumerate(zip(oids, documents))],
                             (9, envelope("insert", document("f" * 24, gone=1))), (10, envelope("delete", oid="f" * 24))])
    replica, root = rep.replicate(spark, log, str(tmp_path / "replica")), str(tmp_path / "fields")
    field_tables.write_field_tables(spark, replica, root)
    assert_cells(field_tables.read_cells(spark, root), [(oid, k, json.dumps(v)) for oid, d in zip(oids, documents) for k, v in d.items()])
    columns = spark.read.parquet(root + "/columns").collect()
    assert {r.name for r in columns} == {k for d in documents for k in d}
    assert {(r.path, r.type) for r in columns if r.name in ("n", "m", "b", "big")} == {("", "bigint"), ("", "double"), ("", "boolean")}
    none = spark.read.parquet(f"{root}/tables/{next(r.folder for r in columns if r.name == 'none')}")
    assert sorted(tuple(r) for r in none.collect()) == [(oids[1], None, None), (oids[2], None, None)]


def test_no_fields(spark, tmp_path):
    replica = rep.replicate(spark, change_log(spark, [(1, envelope("insert", document("a" * 24)))]), str(tmp_path / "replica"))
    field_tables.write_field_tables(spark, replica, str(tmp_path / "fields"))
    assert field_tables.read_cells(spark, str(tmp_path / "fields")).isEmpty()
