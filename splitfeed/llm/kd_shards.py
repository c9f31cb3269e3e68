"""Shards of about equal size, each a box in the space of the documents' metadata.

All documents form one box at first. Every box that stands for several shards is cut in two at a
weighted median along its widest dimension, so that similar documents stay together and each side gets
bytes in proportion to its shards. Medians come from histograms that all tasks fill together. Tables of
cuts have one row per box; they are broadcast unless there are very many shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitfeed.plans.storage import new_run_dir

from .components import stored

#: Bytes that a document takes besides its text.
ROW_BYTES = 8
#: Distinct places of a dimension; rows with equal metadata spread evenly between one place and the next.
PLACES = 64
#: Bars of the histogram that a box's median is read from.
BARS = 1 << 16
#: Tables of cuts and files are broadcast up to so many rows.
BROADCAST_ROWS = 1_000_000
#: Text of a shard that one task sorts and writes.
FILE_BYTES = 64 << 20


def document_bytes(text: str = "text") -> Column:
    """The size of a document, a null text having no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _points(by: tuple[str, ...]) -> list[Column]:
    """``size``, ``spread`` (a fraction that only depends on id and text) and the coordinates ``at``."""
    spread = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) + 0.5) / (1 << 30)
    named = [F.pmod(F.xxhash64(c), F.lit(PLACES)) for c in by]
    length = F.floor(F.log2(document_bytes()) * 8)  # eight places each time that the size doubles
    return [document_bytes().alias("size"), spread.alias("spread"),
            F.array(*((c + spread).cast("double") for c in (length, *named))).alias("at")]


def _widest(boxes: DataFrame, dimensions: int) -> DataFrame:
    """For each box its widest dimension and how many bytes belong on the lower side of the cut."""
    ends = [F.struct((F.max(F.get("at", F.lit(i))) - F.min(F.get("at", F.lit(i)))).alias("width"), F.lit(i).alias("dimension"),
                     F.min(F.get("at", F.lit(i))).alias("lo"), F.max(F.get("at", F.lit(i))).alias("hi")) for i in range(dimensions)]
    share = F.sum("size") * F.floor(F.col("shards") / 2) / F.col("shards")
    return boxes.groupBy("first", "shards").agg(F.greatest(*ends).alias("w"), share.alias("wanted")).select(
        F.col("first").alias("box"), "w.dimension", "w.lo", "w.hi", "wanted")


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _cuts(boxes: DataFrame, dimensions: int, shards: int) -> DataFrame:
    """Where to cut each box: the edge of a histogram bar that is nearest to its weighted median."""
    value, step = F.get("at", F.col("dimension")), (F.col("hi") - F.col("lo")) / BARS
    bar = F.least(F.lit(BARS - 1), F.floor(F.coalesce(F.try_divide(value - F.col("lo"), step), F.lit(0))))
    bars = (boxes.join(_small(_widest(boxes, dimensions), shards), F.col("first") == F.col("box"))
            .groupBy("box", "dimension", "lo", step.alias("step"), "wanted", bar.alias("bar")).agg(F.sum("size").alias("bytes")))
    below = F.sum("bytes").over(Window.partitionBy("box").orderBy("bar"))  # at most BARS rows
    found = (bars.withColumn("below", below).filter("below >= wanted").groupBy("box")
             .agg(F.min(F.struct("bar", "dimension", "lo", "step", "bytes", "below", "wanted")).alias("b")))
    past = F.when((F.col("b.below") - F.col("b.wanted")) * 2 < F.col("b.bytes"), 1).otherwise(0)
    return found.select("box", "b.dimension", (F.col("b.lo") + (F.col("b.bar") + past) * F.col("b.step")).alias("cut"))


def _divided(boxes: DataFrame, cuts: DataFrame, shards: int) -> DataFrame:
    """Rows moved to the part of their box that holds them; boxes without a cut stay whole."""
    half = F.floor(F.col("shards") / 2).cast("int")
    upper = F.get("at", F.col("dimension")) >= F.col("cut")
    kept = [c for c in boxes.columns if c not in ("first", "shards")]
    return boxes.join(_small(cuts, shards), F.col("first") == F.col("box"), "left").select(
        *kept, F.when(upper, F.col("first") + half).otherwise(F.col("first")).alias("first"),
        F.when(F.col("box").isNull(), F.col("shards")).when(upper, F.col("shards") - half).otherwise(half).alias("shards"))


def write_shards(docs: DataFrame, folder: str, shards: int | None = None, target_bytes: int = 1 << 30,
                 by: tuple[str, ...] = ("source", "lang"), file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write documents to ``folder`` as ``shard=N`` and return them with ``shard`` and ``slot``.

    There are ``shards`` shards, or else as many as it takes for each to hold about ``target_bytes``. The dimensions are
    the text's length and the columns ``by``; slots count a shard's documents from 0 without a gap. Null metadata is a
    value of its own, a null or empty text weighs as much as its row, and one text longer than the target makes its shard that much
    longer. Copies of a text under different ids may part; rows with equal id and text stay together. Columns of
    ``docs`` that are called shard or slot are left out. An empty table gives no rows.
    """
    spark = docs.sparkSession
    points = stored(docs.select(*_points(by)))
    total = points.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shards = shards or max(1, math.ceil(total / target_bytes))
    whole = [F.lit(0).alias("first"), F.lit(shards).alias("shards")]
    boxes, levels = points.select("*", *whole), []
    for _ in range(math.ceil(math.log2(shards))):
        levels.append(stored(_cuts(boxes.filter("shards > 1"), 1 + len(by), shards)))
        boxes = _divided(boxes, levels[-1], shards)

    slices = max(1, math.ceil(total / shards / file_bytes))
    part = F.floor(F.col("spread") * slices).cast("int").alias("part")
    sizes = boxes.groupBy("first", part).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("first").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    begins = stored(sizes.select(F.col("first").alias("of"), F.col("part").alias("of_part"),
                                 F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin")))

    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("row"), *_points(by), *whole)
    for cuts in levels:
        rows = _divided(rows, cuts, shards)
    rows = rows.select("row", "first", part, "spread")
    place = F.row_number().over(Window.partitionBy("first", "part").orderBy("spread"))
    placed = rows.withColumn("place", place).join(
        _small(begins, shards * slices), (F.col("first") == F.col("of")) & (F.col("part") == F.col("of_part")))
    out = placed.select("row.*", F.col("first").alias("shard"), (F.col("begin") + F.col("place") - 1).alias("slot"))
    out.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(out.schema).parquet(folder)


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as 24 shards of near equal bytes, and what each shard holds where."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = write_shards(docs, new_run_dir(spark, "shards"), shards=24)
    return written.select("doc_id", document_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
