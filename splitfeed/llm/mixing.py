"""Mix a corpus to target weights that are set on a tree, such as domain, language, source.

1. A token budget flows down the tree. Children share it by weight; what a child cannot use, its
   siblings take first, and only what all of them cannot use goes to the siblings of their parent.
2. A leaf that gets more than it has is repeated in whole epochs. In its last epoch, whose order
   a seed decides, documents are taken from the front until the budget is met.

Everything runs as aggregates and joins; only ids and token counts are sorted, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .components import small_side, stored

LEVELS = ("domain", "lang", "source")
#: Which sources make up a domain; all others are "web".
DOMAINS = {"reference": ["src1", "src2", "src3"], "forums": ["src4", "src5", "src6", "src7"]}
WEIGHTS = {"domain": {"web": 0.6, "reference": 0.25, "forums": 0.15},
           "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}
MAX_EPOCHS = 4
#: Documents of a leaf's last epoch that are sorted together.
RANGE_ROWS = 20_000


def source_domain(source: str = "source") -> Column:
    return reduce(lambda c, d: c.when(F.col(source).isin(d[1]), d[0]), list(DOMAINS.items())[1:],
                  F.when(F.col(source).isin(DOMAINS["reference"]), "reference")).otherwise("web")


def _weight(level: Column, weights: dict[str, float]) -> Column:
    """The weight of a node; nodes without one weigh 1."""
    if not weights:
        return F.lit(1.0)
    return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]), level), F.lit(1.0))


def _node_weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    return _weight(F.coalesce(F.col(level), F.lit("")), weights.get(level, {}))


def _attach(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, of which nulls are equal, and keep them once."""
    renamed = right.withColumnsRenamed({k: f"other_{k}" for k in keys})
    match = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys])
    return left.join(renamed, match, how).drop(*[f"other_{k}" for k in keys])


def leaf_budgets(leaves: DataFrame, levels: tuple[str, ...], weights: dict[str, dict[str, float]],
                 share: float, max_epochs: int) -> DataFrame:
    """Add ``budget`` to ``leaves`` (the level columns, ``tokens``): how many tokens each may give.

    ``share`` is the size of the mixture as a part of all tokens. Leaves on or under a node whose weight
    is not above 0 are left out; their siblings take their share.
    """
    room = F.col("tokens") * F.lit(float(max_epochs))
    used = reduce(lambda a, b: a & b, [_node_weight(level, weights) > 0 for level in levels])
    nodes = leaves.filter(used).select(*levels, room.alias("room"))
    budget = leaves.agg(F.least(F.sum("tokens") * F.lit(share), F.sum(F.when(used, room))).alias("budget"))
    above: tuple[str, ...] = ()
    for i, level in enumerate(levels):
        path = levels[:i + 1]
        children = nodes.groupBy(*path).agg(F.sum("room").alias("room"))
        children = _attach(children, budget, list(above)) if above else children.join(F.broadcast(budget))
        children = children.withColumn("weight", _node_weight(level, weights))
        order = W.partitionBy(*above).orderBy(F.col("room") / F.col("weight"), level)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
        # From the smallest room per weight upwards, a child is full if its fair share exceeds its room.
        children = (children.withColumn("full", before + F.col("room") / F.col("weight") * rest <= F.col("budget"))
                    .withColumn("taken", F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(W.partitionBy(*above)))
                    .withColumn("open", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(W.partitionBy(*above))))
        budget = children.select(*path, F.when(F.col("full"), F.col("room")).otherwise(
            (F.col("budget") - F.col("taken")) * F.col("weight") / F.col("open")).alias("budget"))
        above = path
    return _attach(leaves, budget, list(levels))


def mix_documents(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
                  share: float = 1.0, max_epochs: int = MAX_EPOCHS, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that make up the mixture, each as often as it is used, with ``epoch``.

    ``levels`` names the tree's levels from the root down, as columns over ``docs``. ``tokens``
    counts a document's tokens, nulls and less than 1 as 1; by default they are its words plus one. Sources that weigh 0 are left out. Null level values form nodes of their own;
    documents with equal ids are taken together; an empty table gives no rows. A column of ``docs`` called
    ``epoch`` is replaced; all others are kept.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    leaf = [c.alias(n) for n, c in zip(names, levels.values())]
    tokens = F.regexp_count("text", F.lit(r"\S+")) + 1 if tokens is None else tokens
    tokens = F.greatest(tokens, F.lit(1))
    place = F.xxhash64("doc_id", F.lit(seed))
    sizes = stored(docs.select(*leaf, tokens.cast("long").alias("tokens"), place.alias("place")))
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    budgets = leaf_budgets(leaves, tuple(names), {n: weights.get(k, {}) for n, k in zip(names, levels)}, share, max_epochs)
    plan = stored(budgets.withColumn("whole", F.floor(F.col("budget") / F.col("tokens")).cast("int"))
                  .withColumn("part", F.col("budget") - F.col("whole") * F.col("tokens"))
                  .withColumn("ranges", F.ceil(F.col("n") / RANGE_ROWS)))
    # Find where each leaf's last epoch ends: the range of places first, then the place in that range.
    width = (F.lit(2.0 ** 64) / F.col("ranges"))
    wanted = small_side(stored(plan.select(*names, "ranges", F.col("part").alias("wanted"))))
    dealt = (_attach(sizes, wanted, names)
             .withColumn("range", F.floor((F.col("place") + F.lit(2.0 ** 63)) / width)).drop("ranges"))
    sums = dealt.groupBy(*names, "range").agg(F.sum("tokens").alias("sum"), F.first("wanted").alias("wanted"))
    ordered = W.partitionBy(*names).orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    last = (sums.withColumn("before", F.coalesce(F.sum("sum").over(ordered), F.lit(0)))
            .filter("before < wanted and before + sum >= wanted").select(*names, "range", "before"))
    inside = _attach(dealt, last, [*names, "range"])
    running = W.partitionBy(*names).orderBy("place").rowsBetween(W.unboundedPreceding, -1)
    ends = (inside.withColumn("ahead", F.col("before") + F.coalesce(F.sum("tokens").over(running), F.lit(0)))
            .filter("ahead < wanted").groupBy(*names).agg(F.max("place").alias("end")))
    plan = small_side(stored(_attach(plan, ends, names, "left").select(*names, "whole", "end")))
    kept = [c for c in docs.columns if c != "epoch"]
    rows = docs.select(F.struct(*kept).alias("row"), *leaf, place.alias("place"))
    times = F.col("whole") + F.coalesce((F.col("place") <= F.col("end")).cast("int"), F.lit(0))
    return (_attach(rows, plan, names).filter(times > 0)
            .select("row", F.explode(F.sequence(F.lit(1), times)).alias("epoch")).select("row.*", "epoch"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture of all documents, as large as the corpus, at the weights above."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_documents(docs, corpus_levels(), WEIGHTS)


def corpus_levels() -> dict[str, Column]:
    return {"domain": source_domain(), "lang": F.col("lang"), "source": F.col("source")}
