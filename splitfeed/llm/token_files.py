"""A corpus as flat token files that a training job maps into memory.

One shard is three flat little-endian files that share a name:

``*.tokens``   unsigned ids, 16 bits each if the vocabulary allows it, else 32
``*.offsets``  64-bit position of each document's first id in the shard, then the shard's end
``*.docs``     64-bit document ids, in the order of the offsets

``index`` (Parquet, one row per shard) names the files and gives the shard's base: the number
of ids in all shards before it. Any document's place in the corpus is base + offset.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from splitfeed.plans.storage import new_run_dir

from .pretokens import text_encoder

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Stands for a null document id in ``*.docs``.
NO_ID = -(2 ** 63)
INDEX = "part int, name string, width int, n_docs long, n_tokens long"


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    if "://" not in folder and not folder.startswith("file:"):
        return pafs.LocalFileSystem(), folder
    return pafs.FileSystem.from_uri(folder.replace("s3a://", "s3://"))


def _read(fs: pafs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where the file system is local."""
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
    with fs.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode column ``text`` and write the corpus to ``folder`` in ascending ``doc_id`` order.

    Each document is its ids followed by ``end_id``. Null texts are empty documents; a null
    doc_id sorts first; rows with equal ids stay apart, ordered by text; an empty table gives
    an empty index. Returns the index. A repeated task writes files of its own, and only the
    files of the attempt that succeeded are in the index.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, encoder = TaskContext.get(), text_encoder(tokenizer)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 65536 else 4
        fs, root = _file_system(folder)
        name = f"shard-{context.partitionId():06d}-{context.taskAttemptId()}"
        n_docs = n_tokens = 0
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                fs.create_dir(root, recursive=True)
                out = [fs.open_output_stream(f"{root}/{name}.{part}") for part in ("tokens", "offsets", "docs")]
            size = []
            for row in encoder.encode(batch.column("text")):
                out[0].write(np.append(row, np.uint32(end_id)).astype(f"<u{width}").tobytes())
                size.append(len(row) + 1)
            begins = n_tokens + np.concatenate([[0], np.cumsum(size)])
            out[1].write(begins[:-1].astype("<i8").tobytes())
            out[2].write(pa.compute.fill_null(batch.column("doc_id").cast(pa.int64()), NO_ID)
                         .to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            n_docs, n_tokens = n_docs + len(size), int(begins[-1])
        if out:
            out[1].write(np.array([n_tokens], "<i8").tobytes())
            for f in out:
                f.close()
            yield pa.RecordBatch.from_pylist([{"part": context.partitionId(), "name": name, "width": width,
                                               "n_docs": n_docs, "n_tokens": n_tokens}],
                                             pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()),
                                                        ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    (docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, INDEX).write.parquet(f"{folder}/shards"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # one row per shard
    (spark.read.schema(INDEX).parquet(f"{folder}/shards")
     .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .write.parquet(f"{folder}/index"))
    return spark.read.schema(f"{INDEX}, base long").parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a corpus written by ``write_token_files``: ``doc_id, start, tokens``.

    ``start`` counts the ids of all documents before it; ``tokens`` holds the document's ids as
    little-endian unsigned 32-bit integers. Shards are read in parallel, a few documents at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _file_system(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            tokens, offsets, docs = (_read(fs, f"{root}/{shard['name']}.{part}", kind) for part, kind in (
                ("tokens", f"<u{shard['width']}"), ("offsets", "<i8"), ("docs", "<i8")))
            for i in range(0, len(docs), 2000):
                at, ids = offsets[i:i + 2001], docs[i:i + 2000]
                texts = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64(), mask=ids == NO_ID), pa.array(shard["base"] + at[:-1], pa.int64()),
                     pa.array(texts, pa.binary())], ["doc_id", "start", "tokens"])

    index = spark.read.schema(f"{INDEX}, base long").parquet(f"{folder}/index")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(partitions, "part").mapInArrow(read, "doc_id long, start long, tokens binary")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and return a digest per document."""
    out = new_run_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), out, end_id=2)
    return read_token_files(spark, out).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
