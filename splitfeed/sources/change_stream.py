"""The change log as an unbounded source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitfeed.sources.tables import CHANGE_LOG_SCHEMA

#: Files that one batch takes together, in bytes: enough to keep a cluster busy, however small the files are.
BATCH_BYTES = 2 ** 30


def read_change_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Stream change-log files from a folder with the declared schema; nothing is parsed,
    filtered or deduplicated at the source, so every stored row arrives exactly once.

    A batch takes files of up to ``BATCH_BYTES`` together, or else ``max_files_per_trigger`` files. With a fixed
    number of files, a log of many small ones would take as many batches, each at the cost of a whole job.

    Any connector that yields ``seq BIGINT, received_at TIMESTAMP, raw STRING`` can take
    this reader's place (pass its ``fmt`` and options).
    """
    reader = spark.readStream.schema(CHANGE_LOG_SCHEMA).format(fmt)
    path = _as_stream_path(spark, path)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load(path)


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """The streaming file source wants a folder; a table stored as one file is named by a
    one-name glob of it instead, which the source lists like a folder of one file."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    if any(ch in path for ch in "{}[]*?") or not fs.exists(p) or not fs.getFileStatus(p).isFile():
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"
