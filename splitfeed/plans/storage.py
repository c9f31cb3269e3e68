"""Where jobs keep their output and intermediate tables.

Output goes under the shared folder that the cluster names in ``spark.checkpoint.dir``, so
that written tables survive the loss of any executor. Only when the setting is absent
(a local session, as in tests) does the job create and set a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Container, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new local folder only for local masters."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="splitfeed-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/splitfeed/{job}/{uuid.uuid4().hex}"


@contextmanager
def staged_table(df: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Write ``df`` once as Parquet to a new folder under the shared folder, with a subfolder per value of
    ``partition_by``, and yield it read back; the folder is removed when the block ends, whether or not it succeeds.

    This cuts lineage like a checkpoint and survives the loss of any executor, but the
    copy is columnar and compressed, so each later projection reads only its columns.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/splitfeed/_staging/{uuid.uuid4().hex}"
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def join_path(*parts: str) -> str:
    return os.path.join(*parts) if "://" not in parts[0] else "/".join(p.strip("/") for p in parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Make a small file appear whole at ``path``; False, changing nothing, if there is one already."""
    jvm = spark.sparkContext._jvm
    final, partial = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.{uuid.uuid4().hex}.partial"))
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final):
        return False
    out = fs.create(partial, False)
    out.write(bytearray(text.encode()))
    out.close()
    return fs.rename(partial, final) or fs.delete(partial, False) and False


def published_texts(spark: SparkSession, folder: str, skip: Container[str] = ()) -> dict[str, str]:
    """Name and content of the files that ``publish_text`` has put into ``folder``, but for those named in ``skip``."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(folder)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(at)) if fs.exists(at) else []

    def read(name: str) -> str:
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(at, name))
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
    return {name: read(name) for name in names if name not in skip and not name.endswith((".partial", ".crc"))}
