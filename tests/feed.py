"""Builders of small change logs and exports for tests (all content is made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

BASE_TIME = dt.datetime(2026, 3, 1, 0, 0, 0)


def document(oid: str, **fields) -> dict:
    """A document with every projected member set to a plain value, plus ``fields``."""
    doc = {
        "_id": {"$oid": oid}, "_class": "example.Record", "corpId": "corp_1", "delete": "normal",
        "effectDate_$date": 1664553600000, "effectVersion": 1, "empId": "E1",
        "gmtCreate_$date": 1664553600000, "gmtModified_$date": 1664553600000,
        "invalidDate_$date": 4133952000000, "operate": "onboarding", "operateType": "first",
        "syncDingTalk": "true",
    }
    doc.update(fields)
    return doc


def envelope(op: str, doc: dict | str | None = None, oid: str | None = None, db: str = "test",
             coll: str = "collection") -> str:
    """A change envelope as JSON text; the document and key are embedded as JSON strings."""
    env = {"_id": json.dumps({"_data": "token"}), "operationType": op, "ns": {"db": db, "coll": coll}}
    if op == "delete":
        env["fullDocument"] = None
        env["documentKey"] = json.dumps({"_id": {"$oid": oid}})
    else:
        env["fullDocument"] = doc if isinstance(doc, str) or doc is None else json.dumps(doc)
        if oid is not None:
            env["documentKey"] = json.dumps({"_id": {"$oid": oid}})
    return json.dumps(env)


def change_log(spark: SparkSession, rows: list[tuple[int, str | None]], minutes: list[int] | None = None) -> DataFrame:
    """(seq, raw) pairs as a change log; ``received_at`` follows ``minutes`` (default: seq order)."""
    minutes = minutes or list(range(len(rows)))
    data = [(seq, BASE_TIME + dt.timedelta(minutes=m), raw) for (seq, raw), m in zip(rows, minutes)]
    return spark.createDataFrame(data, "seq bigint, received_at timestamp, raw string")


def write_parts(df: DataFrame, folder: str, parts: list[list[int]]) -> str:
    """Append the rows of each list of seqs to ``folder`` as one parquet file, in order, so a
    stream reading one file per trigger sees one part per micro-batch."""
    from pyspark.sql import functions as F
    for seqs in parts:
        df.filter(F.col("seq").isin(seqs)).coalesce(1).write.mode("append").parquet(folder)
    return folder
