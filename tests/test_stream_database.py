"""Every collection of a made-up log gets tables of its own, however the stream is split."""

import uuid
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from splitfeed.plans import replicate as rep
from splitfeed.spec import DEFAULT_SPEC, MISSING_NAMESPACE
from splitfeed.streaming import database
from splitfeed.streaming.replication import InjectedStop
from tests.compare import norm
from tests.feed import change_log, document, envelope, write_parts

A, B = "0" * 23 + "a", "0" * 23 + "b"
LOG = [
    (1, envelope("insert", document(A, empId="lower", x=1))), (2, envelope("insert", document(A, empId="upper"), db="Test")),
    (3, envelope("delete", oid=A)), (4, envelope("update", document(B, y={"department": "d"}), db="a", coll="b_c")),
    (5, envelope("update", document(B), db="a_b", coll="c")), (6, envelope("insert", document(A)).replace('"db": "test"', '"db": 5')),
    (7, "{bad"), (8, envelope("drop", db="Test")), (9, envelope("update", document(B, z=None), db="Test")), (10, envelope("update", document(B, y=2), db="a", coll="b_c")),
]


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("parts", [[[9, 1, 10], [2, 3], [4, 5, 6, 7, 8, 9]], [[i] for i in (10, 3, 1, 2, 4)] + [[5, 6, 7, 8, 9, 3]]])
def test_each_collection_has_its_own_tables(spark, tmp_path, parts):
    log, name = change_log(spark, LOG), f"db_{uuid.uuid4().hex[:8]}"
    write_parts(log, str(tmp_path / "log"), [list(p) for p in parts])

    def stop_once(step, batch_id):
        if step == "detail" and batch_id == 0:
            raise InjectedStop("between two writes")

    with pytest.raises(StreamingQueryException):
        database.run_to_end(spark, str(tmp_path / "log"), str(tmp_path / "out"), name, stop_after=stop_once)
    main = database.run_to_end(spark, str(tmp_path / "log"), str(tmp_path / "out"), name)
    tables = {(r.db, r.coll): r.t for r in log.sparkSession.createDataFrame(
        [("test", "collection"), ("Test", "collection"), ("a", "b_c"), ("a_b", "c")], "db string, coll string").select("*", database.table_name().alias("t")).collect()}
    assert {t.name for t in spark.catalog.listTables(name)} == {t + s for t in tables.values() for s in ("", "_detail")}
    for (db, coll), table in tables.items():
        alone = rep.replicate(spark, log, str(tmp_path / table), replace(DEFAULT_SPEC, db=db, coll=coll))
        expected = spark.read.parquet(alone.main).drop("line_no")
        assert rows(spark.table(f"{name}.{table}").select(expected.columns)) == rows(expected)
        assert rows(main.filter((F.col("db") == db) & (F.col("coll") == coll)).select(expected.columns)) == rows(expected)
        assert rows(spark.table(f"{name}.{table}_detail")) == rows(spark.read.parquet(alone.detail))
    rejects = spark.read.parquet(str(tmp_path / "out/rejects")).select("seq", "reason").distinct()
    assert rows(rejects) == [(6, MISSING_NAMESPACE), (7, "malformed_envelope"), (8, "unsupported_operation")]
    spark.sql(f"DROP DATABASE {name} CASCADE")
