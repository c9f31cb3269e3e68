"""Toxicity scores from two language models, one of toxic and one of ordinary documents.

Both are Kneser-Ney models over the letters of words: a letter's probability depends on up to
seven letters before it, and what is rare in a class falls back on counts that both classes
share. So a word never seen before still counts as toxic if its stem is. A document's evidence
is the difference of the two log-likelihoods, per word; a logistic curve turns it into a score.

The models keep every letter sequence of the labelled documents, however rare. Sequences are known
by 64-bit hashes; equal hashes are taken for equal sequences.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitfeed.plans.storage import staged_table

from .components import small_side, stored
from .pretokens import split_pretokens, windows
from .worker_cache import WorkerCache, keep_latest

ORDER = 8
DISCOUNT = 0.9
#: A word whose log-likelihoods differ by less says nothing; this much is taken off the others. Like the order, it
#: did best in cross-validation within the rows to learn from.
DOUBT = 4.0
THRESHOLD = 0.3
#: Labelled documents that are learned from, about: more would make the models too large for a worker.
LABELLED_ROWS = 1_000_000
#: The curve that turns evidence into a score is set by one in so many of them, with trial models of the others.
CURVE_SHARE = 5
#: Characters scored at once. The models take much of a worker's memory, so this is kept small.
SCORED_CHARS = 1_000_000


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lower-cased words with the white space before them, and how many each text has."""
    pieces, counts = split_pretokens(pc.utf8_lower(texts))
    return pieces.dictionary_encode(), counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in windows(batch.column("text")):
            toxic = batch.column("toxic").slice(at, len(texts)).to_numpy(zero_copy_only=False).astype(np.int64)
            at += len(texts)
            words, counts = _words(texts)
            index = words.indices.to_numpy(zero_copy_only=False)
            of_toxic = np.repeat(toxic, counts)
            n = len(words.dictionary)
            bad = np.bincount(index[of_toxic == 1], minlength=n)
            yield pa.RecordBatch.from_arrays(
                [pc.utf8_trim_whitespace(words.dictionary).cast(pa.string()), pa.array(bad, pa.int64()),
                 pa.array(np.bincount(index, minlength=n) - bad, pa.int64())], ["word", "toxic", "ordinary"])


class Sequences:
    """Hashes of the letter sequences in words, each word with a mark before and after it."""

    def __init__(self, words: list[str]):
        length = np.fromiter(map(len, words), np.int64, len(words)) + 2
        letters = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.word = np.repeat(np.arange(len(words)), length)
        #: How many letters of its word stand before each letter.
        self.before = np.arange(len(letters)) - np.repeat(np.cumsum(length) - length, length)
        #: For each size the hash of the sequence that ends at each letter, made of its context's and the letter.
        self.ending = [np.zeros(len(letters), np.uint64)]
        for _ in range(ORDER):
            x = np.roll(self.ending[-1], 1) + (letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            self.ending.append(x ^ (x >> np.uint64(32)))

    def hashes(self, size: int, ends: np.ndarray) -> np.ndarray:
        return self.ending[size][ends].view(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = Sequences(batch.column("word").to_pylist())
        counts = [batch.column(c).to_numpy() for c in ("toxic", "ordinary")]
        for size in range(1, ORDER + 1):
            ends = np.flatnonzero(found.before >= max(size - 1, 1))
            gram, at, index = np.unique(found.hashes(size, ends), return_index=True, return_inverse=True)
            sums = [np.bincount(index, c[found.word[ends]], len(gram)).astype(np.int64) for c in counts]
            first = ends[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram), pa.array(found.hashes(size - 1, first - 1)), pa.array(found.hashes(size - 1, first)),
                 pa.array(np.full(len(gram), size, np.int32)), pa.array(found.before[first] == size - 1),
                 *map(pa.array, sums)], ["gram", "context", "rest", "size", "initial", "toxic", "ordinary"])


def letter_models(words: DataFrame) -> LetterModels:
    """Both models from all letter sequences of ``words`` (``word, toxic, ordinary``: occurrences). What is
    stored on the way is removed at the end."""
    with ExitStack() as steps:
        key = ["gram", "context", "rest", "size", "initial"]
        counts = words.mapInArrow(_count_grams, "gram long, context long, rest long, size int, initial boolean, "
                                                "toxic long, ordinary long")
        same = Window.partitionBy("context")

        def of_class(n: str) -> tuple[F.Column, F.Column]:
            """A letter's own probability in its context, and the weight of the fallback there."""
            total, kinds = F.sum(n).over(same), F.sum((F.col(n) > 0).cast("long")).over(same)
            return (F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) / F.greatest(total, F.lit(1)),
                    F.when(total > 0, F.least(DISCOUNT * kinds, total) / total).otherwise(1.0))

        (toxic, toxic_rest), (ordinary, ordinary_rest) = of_class("toxic"), of_class("ordinary")
        total = F.sum("shared").over(same)
        with staged_table(counts.groupBy(key).agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))) as grams:
            # Both classes share the fallback: in how many different sequences a letter follows its context.
            shared = grams.filter("size > 1").groupBy(F.col("rest").alias("gram")).agg(F.count("*").alias("shared"))
            terms = steps.enter_context(staged_table(grams.join(shared, "gram", "left").select(
                *key, toxic.alias("toxic"), toxic_rest.alias("toxic_rest"),
                ordinary.alias("ordinary"), ordinary_rest.alias("ordinary_rest"),
                (F.greatest(F.col("shared") - 0.75, F.lit(0.0)) / total).alias("own"),
                (0.75 * F.count("shared").over(same) / total).alias("lower"))))
        fallback = terms.filter("size = 1").select("gram", (F.col("own") + F.col("lower") / 200).alias("p"))
        seen = []
        for size in range(2, ORDER + 1):
            level = steps.enter_context(staged_table(terms.filter(F.col("size") == size).join(fallback.toDF("rest", "p"), "rest")))
            fallback = level.filter("not initial").select("gram", (F.col("own") + F.col("lower") * F.col("p")).alias("p"))
            seen.append(level if size == ORDER else level.filter("initial"))
        seen = functools.reduce(DataFrame.union, seen)
        unseen = seen.groupBy("context").agg(F.first(F.log("toxic_rest") - F.log("ordinary_rest")).alias("value"))
        return LetterModels(
            seen.select("gram", F.log(F.col("toxic") + F.col("toxic_rest") * F.col("p"))
                        - F.log(F.col("ordinary") + F.col("ordinary_rest") * F.col("p"))).toArrow(),
            unseen.filter("value != 0").toArrow())


class LetterModels:
    """Both models, reduced to what scoring needs: for each letter sequence the difference of
    its log-probabilities, and for each context the difference for letters not seen there. (Both
    classes fall back on the same shared probability, which cancels out.) Each takes 16 bytes."""

    doubt = DOUBT

    def __init__(self, seen: pa.Table, unseen: pa.Table):
        self.seen, self.unseen = self._sorted(seen), self._sorted(unseen)

    @staticmethod
    def _sorted(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, values = (c.to_numpy() for c in table.columns)
        order = np.argsort(keys)
        return np.append(keys[order], np.iinfo(np.int64).max), np.append(values[order], 0.0)

    def evidence(self, words: list[str]) -> list[float]:
        """How much likelier each word is in toxic documents, as a difference of logarithms."""
        found = Sequences(words)
        total = np.zeros(len(words))
        for size in range(2, ORDER + 1):
            ends = np.flatnonzero(found.before >= size - 1 if size == ORDER else found.before == size - 1)
            value = np.zeros(len(ends))
            unknown = np.ones(len(ends), bool)
            for (keys, values), wanted in ((self.seen, found.hashes(size, ends)),
                                           (self.unseen, found.hashes(size - 1, ends - 1))):
                at = np.searchsorted(keys, wanted[unknown])
                hit = keys[at] == wanted[unknown]
                value[unknown] = np.where(hit, values[at], 0.0)
                unknown[unknown] = ~hit
            total += np.bincount(found.word[ends], value, len(words))
        return np.copysign(np.maximum(np.abs(total) - self.doubt, 0.0), total).tolist()


class ToxicityModel:
    """A fitted model; ``evidence`` and ``score`` give columns for a text column."""

    def __init__(self, spark: SparkSession, models: LetterModels):
        self.models = spark.sparkContext.broadcast(models)
        self.slope, self.middle = 2.0, math.log(0.02)
        self.key = uuid.uuid4().hex

    def evidence(self, text: str | F.Column) -> F.Column:
        """Evidence per word, on a logarithmic scale from log(0.001), which means none."""
        models, key = self.models, self.key

        @F.arrow_udf("double")
        def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            memory = keep_latest(("toxicity", key), lambda: WorkerCache(models.value.evidence))
            for batch in batches:
                found = [np.zeros(0)]
                for texts in windows(batch, SCORED_CHARS):
                    words, counts = _words(texts)
                    known = [w.strip() for w in words.dictionary.to_pylist()]
                    letters = np.array([w.isalpha() for w in known], bool)
                    distinct = list({w for w in known if w.isalpha()})
                    value = dict(zip(distinct, memory.get_all(distinct)))
                    of_word = np.array([value.get(w, 0.0) for w in known] + [0.0])
                    index = words.indices.to_numpy(zero_copy_only=False)
                    ends = np.concatenate([[0], np.cumsum(counts)])
                    sums = np.diff(np.concatenate([[0], np.cumsum(of_word[index])])[ends])
                    n = np.diff(np.concatenate([[0], np.cumsum(np.append(letters, False)[index])])[ends])
                    found.append(np.log(np.maximum(sums / np.maximum(n, 1), 0) + 0.001))
                yield pa.array(np.concatenate(found))

        return evidence(text)

    def score(self, text: str | F.Column) -> F.Column:
        """The score of a text, 0 to 1. Null and empty texts get the score of no evidence."""
        return 1 / (1 + F.exp(F.lit(-self.slope) * (self.evidence(text) - self.middle)))

    def calibrate(self, bins: list[tuple[float, int, int]]) -> None:
        """Fit the logistic curve to (evidence, toxic rows, ordinary rows)."""
        x, bad, good = (np.array(c, float) for c in zip(*bins))
        w = np.array([2.0, 2.0 * 4])  # slope, and slope * -middle
        prior = w.copy()
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(w[0] * x + w[1], -30, 30)))
            n, v = bad + good, p * (1 - p) * (bad + good)
            gradient = np.array([((p * n - bad) * x).sum(), (p * n - bad).sum()]) + 0.5 * (w - prior)
            hessian = np.array([[(v * x * x).sum(), (v * x).sum()], [(v * x).sum(), v.sum()]]) + 0.5 * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            w -= np.clip(step, -2, 2)
        if w[0] > 0.1:
            self.slope, self.middle = float(w[0]), float(-w[1] / w[0])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit on the rows of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic`` 0 or 1) marks.

    If there are more than ``max_rows`` labels, a sample of about that size is used, which hashes of the ids decide. Null
    labels and ids are ignored. Without any labelled rows every text gets the same low score.
    """
    spark = docs.sparkSession
    labels = stored(labels.select("doc_id", "toxic").filter("toxic in (0, 1)").dropDuplicates(["doc_id"]))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), max_rows)))
    labels = small_side(labels.filter(place < max_rows), max_rows)
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(labels, "doc_id")
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(CURVE_SHARE)) == 0
    unseen = labelled.filter(for_curve)
    words = stored(_word_counts(labelled.filter(~for_curve)))
    trial = ToxicityModel(spark, letter_models(words))
    bins = (unseen.select(F.round(trial.evidence("text"), 1).alias("x"), "toxic").groupBy("x")
            .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).collect())
    trial.models.destroy()
    model = ToxicityModel(spark, letter_models(_by_word(words.union(_word_counts(unseen)))))
    if bins:
        model.calibrate([tuple(r) for r in bins])
    return model


def _word_counts(labelled: DataFrame) -> DataFrame:
    """``word, toxic, ordinary``: how often each word of letters occurs in documents of either class."""
    return _by_word(labelled.select("text", "toxic").mapInArrow(_count_words, "word string, toxic long, ordinary long")
                    .filter(F.col("word").rlike(r"^\p{L}+$")))


def _by_word(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def training_rows(labels: DataFrame) -> DataFrame:
    """Labels that a model may learn from: a fixed quarter of all ids is held out."""
    return labels.filter(~held_out("doc_id"))


def held_out(doc_id: str) -> F.Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with models of the labelled documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity(docs, training_rows(spark.read.parquet(f"{folder}/labels.parquet")))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
