"""Warehouse loads that show exactly once: a batch's lines for both tables appear together under one label.

Each batch writes its lines to a folder of its own, which nobody reads yet, and then publishes a small file
that names the label and the folder. A batch that is tried again after that finds its label and writes
nothing; one that failed before leaves at most a folder that no label names.

Messages that come again, also in a later batch, are dropped by the stream's own state, which keeps every ``seq``. On a long
stream, let the session keep that state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from splitfeed.operators import decode, export
from splitfeed.plans import replicate as rep
from splitfeed.plans.storage import join_path, path_exists, publish_text, remove_folder
from splitfeed.spec import DEFAULT_SPEC, CollectionSpec

LINES = "target string, seq bigint, line string"


def start_load(source: DataFrame, root: str, name: str = "splitfeed_load", spec: CollectionSpec = DEFAULT_SPEC,
               trigger: dict | None = None, stop_after: Callable[[str, int], None] | None = None):
    """Start the query that publishes the load lines of ``source`` under ``root``; goes on from its checkpoint there."""
    spark = source.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = f"{name}-{batch_id:010d}"
        if path_exists(spark, join_path(root, "labels", label)):
            batch.write.format("noop").mode("overwrite").save()  # the stream still has to keep which messages it saw
            return
        folder = join_path(root, "lines", f"attempt={uuid.uuid4().hex}")
        try:
            staged = rep.stage_messages(decode.decode_envelopes(batch, spec), spec)
            export.load_lines(staged, spec).write.partitionBy("target").parquet(folder)
            if stop_after:
                stop_after("lines", batch_id)
        except BaseException:
            remove_folder(spark, folder)
            raise
        publish_text(spark, join_path(root, "labels", label), json.dumps({"label": label, "attempt": folder.rpartition("=")[2]}))
        if stop_after:
            stop_after("label", batch_id)

    return (source.dropDuplicates(["seq"]).writeStream.queryName(name).foreachBatch(handle)
            .option("checkpointLocation", join_path(root, "_checkpoint")).trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def published_lines(spark: SparkSession, root: str) -> DataFrame:
    """``label, target, seq, line`` of all published batches."""
    if not path_exists(spark, join_path(root, "labels")):
        return spark.createDataFrame([], f"label string, {LINES}")
    labels = spark.read.schema("label string, attempt string").json(join_path(root, "labels"))
    lines = spark.read.schema(f"{LINES}, attempt string").parquet(join_path(root, "lines"))
    return lines.join(labels, "attempt").select("label", "target", "seq", "line")
