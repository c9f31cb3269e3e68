"""From raw documents to packed training sequences: filter, deduplicate, mix, pack.

``run(spark, folder)`` applies all stages to ``folder``/documents.parquet. Each stage takes
``(spark, docs, folder)``; its result is written to the shared folder and read back by the next, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitfeed.llm import mixing, packing, shingle_join, toxicity
from splitfeed.llm.components import small_side, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold, by models of all labelled documents here."""
    model = toxicity.fit_toxicity(docs, toxicity.training_rows(spark.read.parquet(f"{folder}/labels.parquet")))
    return docs.filter(model.score("text") < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each class of near-duplicate texts."""
    copies = stored(shingle_join.similar_classes(docs).filter("doc_id != component_id").select("doc_id"))
    return docs.join(small_side(copies), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mixture; documents of short sources appear once per epoch."""
    return mixing.mix_documents(docs, mixing.corpus_levels(), mixing.WEIGHTS).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixture's token ids in training sequences of 2,048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
