"""Token counts per document, without shuffling a single pre-token.

Lengths are looked up in two tiers. The first is a table of frequent pre-tokens that every
worker receives; the second is each worker's own memory, which encodes what it has not seen.
The counts are exact: the tables only save work.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pretokens import split_pretokens, text_encoder, windows

#: A pre-token is frequent if it makes up this share of all pre-tokens, so at most 1 / share are.
FREQUENT_SHARE = 1 / 20_000
TOKENIZER_FILE = "byte_bpe_50k.json"


def frequent_pretokens(docs: DataFrame, share: float = FREQUENT_SHARE) -> list[str]:
    """The pre-tokens that make up at least ``share`` of all pre-tokens of column ``text``.

    A pre-token with that share of the corpus has it in some window of text as well, so each
    task reports only those frequent in one of its windows: at most 1 / share a window.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in windows(batch.column(0)):
                counts = split_pretokens(texts)[0].value_counts()
                pieces, n = counts.field("values"), counts.field("counts").to_numpy(zero_copy_only=False)
                total = int(n.sum())
                keep = np.flatnonzero(n >= max(2, share * total))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([pieces.take(pa.array(keep)).cast(pa.string()), pa.nulls(1, pa.string())]),
                     pa.array([*n[keep].tolist(), total], pa.int64())], ["piece", "n"])

    counts = docs.select("text").mapInArrow(local, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n")).limit(int(1 / share) + 1).collect()
    total = next((r.n for r in top if r.piece is None), 0)
    return [r.piece for r in top if r.piece is not None and r.n >= share * total]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is a file of the tokenizers library that all executors can read. Special
    strings inside texts count as that library treats them by default. Null texts count as
    empty (0 tokens); repeated rows are counted each; an empty table gives no rows; columns
    other than ``doc_id`` and ``text`` are not read.
    """
    pieces = frequent_pretokens(docs)
    known = {}
    if pieces:
        known = dict(zip(pieces, text_encoder(tokenizer).count(pa.array(pieces)).tolist()))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            texts = batch.column("text")
            n_tokens = encoder.count(texts, shared.value)
            n_bytes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n_bytes, pa.array(n_tokens, pa.int64()), pa.array(n_tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and which exceed a context of 1,024 tokens."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
