"""Link documents whose sets of five-word shingles overlap by a Jaccard similarity of 0.8 or more.

1. Each text becomes a set of 64-bit shingle hashes. Texts with equal sets are one class from here on.
2. Classes that may be similar are brought together. The range of hashes is cut into more segments
   than two similar sets can differ in, so such sets agree on a whole segment. Most segments belong to
   one set only; those are sorted out first, as short numbers, before sketches join the rest. Sets that
   agree on a segment and have alike sketches are linked for now, and what such links connect is a
   family. The sketches keep texts apart that only share a common passage: such links would soon
   connect all of them.
3. The sets of a family, in the global order of their hashes, form a prefix tree. Each set walks it,
   sharing partial overlaps, and leaves out subtrees whose remaining length cannot reach the
   threshold or that hang together with it already.

Links are decided on whole sets. Equal 64-bit hashes are taken for equal shingles and sets, and about
2 in a million pairs at the very threshold can be missed by their sketches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components, small_side, stored
from .pretokens import windows
from .worker_cache import keep_latest

WORDS = 5
#: The similarity as a fraction of whole numbers, so that the comparison is exact.
PERCENT = 80
#: Sets of up to this size meet by single shingles instead: their segments would often be empty.
SHORT = 40
#: Sets of size classes above this one are sketched by parts of the hash range.
LARGE = 600
#: A set's id is told by its first bits where many keys travel with it.
TAG_BITS = 36
TAG_SHIFT = 64 - TAG_BITS
SKETCHES = ["bits", "more_bits", "large_bits", "more_large_bits"]
#: A family is cut into blocks, compared two at a time, if its number of sets times all their shingles
#: is above this. Small sets thus form large blocks, and few copies of each are needed.
BLOCK_WORK = 1_000_000_000


_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint64)
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _STEP
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _word_hashes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of UTF-8 texts that start at ``begins``, and where the words start."""
    blank = _BLANK[data]
    first = np.concatenate([[True], blank[:-1]])
    first[begins[begins < len(data)]] = True
    starts = np.flatnonzero(first & ~blank)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    letters = np.flatnonzero(~blank)
    at = np.searchsorted(letters, starts)
    length = np.diff(np.append(at, len(letters)))
    powers = np.cumprod(np.full(length.max(), _STEP))
    place = np.arange(len(letters)) - np.repeat(at, length)
    return _mixed(np.add.reduceat((_LOWER[data[letters]] + np.uint64(1)) * powers[place], at)), starts


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles; a shorter text is one shingle.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    """
    for part in windows(texts):
        part = pa.concat_arrays([part.cast(pa.large_string())])
        ends = np.cumsum(pc.binary_length(part).to_numpy(zero_copy_only=False).astype(np.int64))
        begins = np.concatenate([[0], ends[:-1]])
        data = np.frombuffer("".join(part.to_pylist()).encode(), np.uint8)
        hashes, starts = _word_hashes(data, begins)
        value = np.zeros(max(0, len(hashes) - WORDS + 1), np.uint64)
        for i in range(WORDS):
            value = _mixed(value + hashes[i:i + len(value)])
        for a, b in zip(np.searchsorted(starts, begins), np.searchsorted(starts, ends)):
            if b - a >= WORDS:
                yield np.unique(value[a:b - WORDS + 1])
            else:
                short = np.full(min(1, b - a), b - a, np.uint64)
                for i in range(a, b):
                    short = _mixed(short + hashes[i])
                yield short


def _set_id(values: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(values.tobytes()) - 2 ** 63


def _size_classes() -> list[int]:
    """The largest set of each size class; each is half as large again as the one before."""
    tops = [SHORT]
    while tops[-1] < 2 ** 31:
        tops.append(tops[-1] * 3 // 2)
    return tops


_TOPS = np.array(_size_classes())


def meeting_keys(values: np.ndarray) -> np.ndarray:
    """Keys of a set such that any two sets similar enough have one in common.

    A set of n has partners of up to n * 100 / PERCENT shingles, so near the top of its size class it
    takes the keys of the next class as well. The first bit of a key names the sketch that goes with it.
    """
    n = len(values)
    largest = n * 100 // PERCENT
    found = [np.zeros(0, np.uint64)]
    if 0 < n * PERCENT <= SHORT * 100:
        # Two similar sets share one of the first shingles in any common order.
        found.append(_mixed(values[:n - -(-n * PERCENT // 100) + 1]) >> np.uint64(1))
    for c in range(max(1, int(np.searchsorted(_TOPS, n))), int(np.searchsorted(_TOPS, largest)) + 1):
        top = int(_TOPS[c])
        # Shingles in only one of two such sets: at most (100 - PERCENT) / (100 + PERCENT) of both sizes.
        segments = 2 * top * (100 - PERCENT) // (100 + PERCENT) + 5
        segment = (values >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        keys = _mixed(np.add.reduceat(_mixed(values), starts) + segment[starts] * np.uint64(1_000_003) + np.uint64(c))
        found.append(keys >> np.uint64(1) | np.uint64(top > LARGE) << np.uint64(63))
    return np.concatenate(found)


def sketches(values: np.ndarray) -> list[int]:
    """The sketch for keys of the size classes up to LARGE and that for larger ones, of two numbers each;
    zeros stand for a sketch that no key of the set goes with."""
    n = len(values)
    small = sketch(values, SHORT) if 0 < n <= _TOPS[_TOPS <= LARGE][-1] else (0, 0)
    large = sketch(values, LARGE + 1) if n * 100 // PERCENT > _TOPS[_TOPS <= LARGE][-1] else (0, 0)
    return [*small, *large]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keep_latest("shingles", dict)  # lets go of what an earlier operator kept in this worker
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        bits = np.array([sketches(s) for s in sets], np.uint64).reshape(-1, 4).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()), *(pa.array(b) for b in bits.T)],
            ["doc_id", "n_shingles", "set_id", *SKETCHES])


def _described(docs: DataFrame) -> DataFrame:
    """The size, id and sketches of each document's set."""
    return stored(docs.select("doc_id", "text").mapInArrow(
        _describe, "doc_id long, n_shingles long, set_id long, " + ", ".join(f"{c} long" for c in SKETCHES)))


def sketch(values: np.ndarray, top: int) -> tuple[int, int]:
    """64 places of two bits (the first bits, then the second ones) of a set in the size class up to ``top``:
    a place for each of the smallest hashes in 64 orders, or of the smallest in 64 parts of the hash range
    if the class is large enough to fill them. Sets with a similarity of 0.8 agree in 54 places on
    average, unrelated ones in 16."""
    if top > LARGE:
        at = np.searchsorted(values, np.arange(64, dtype=np.uint64) << np.uint64(58))
        least = np.append(values, np.uint64(0))[at]
    else:
        least = _mixed(values[:, None] ^ _ORDERS).min(axis=0)
    least, place = _mixed(least), np.arange(64, dtype=np.uint64)
    return int(((least >> np.uint64(63)) << place).sum()), int(((least >> np.uint64(62) & np.uint64(1)) << place).sum())


_ORDERS = _mixed(np.arange(1, 65, dtype=np.uint64) * _STEP)
#: Similar sets agree in at least this many places, but for about 2 pairs in a million at exactly 0.8.
AGREE = 40


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of the numbers below ``n`` that links ``a``-``b`` lead to, for each of them."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _alike(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    differ = bits ^ others
    return np.bitwise_count(differ[..., 0] | differ[..., 1]) <= 64 - AGREE


def _gather(keys: np.ndarray, sets: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link sets with a key in common and alike sketches (rows of ``bits``), each to the smallest that links lead to."""
    order = np.lexsort((sets, keys))
    order = order[np.concatenate([[True], (np.diff(keys[order]) != 0) | (np.diff(sets[order]) != 0)])[:len(order)]]
    keys, bits = keys[order], bits[order]
    names, sets = np.unique(sets[order], return_inverse=True)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    length = np.diff(np.append(starts, len(keys)))
    pairs = [np.zeros((2, 0), np.int64)]
    few = np.flatnonzero(np.repeat((length > 1) & (length <= 32), length))
    for step in range(1, 32):
        one = few[:-step]
        one = one[keys[one] == keys[np.minimum(one + step, len(keys) - 1)]]
        if not len(one):
            break
        one = one[_alike(bits[one], bits[one + step])]
        pairs.append(np.stack([sets[one], sets[one + step]]))
    for start, n in zip(starts[length > 32], length[length > 32]):
        left = np.arange(start, start + n)
        while len(left):  # whatever is reached leaves the search, so large groups of copies take few steps
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                i = reached.pop()
                near = _alike(bits[i], bits[left])
                if near.any():
                    pairs.append(np.stack([np.full(near.sum(), sets[i]), sets[left[near]]]))
                    reached += left[near].tolist()
                    left = left[~near]
    a, b = np.concatenate(pairs, axis=1)
    root = _roots(len(names), a, b)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return names[linked], names[root[linked]]


def _shared_keys(docs: DataFrame) -> DataFrame:
    """``bucket, key, tag`` for each meeting key that several sets have, and each of these sets.

    Most keys belong to one set only and end here, so they travel as a single number: 28 bits of the
    key, which tell it from others in its bucket, and a tag of 36 bits of the set's id.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def emit(ids: list[int], keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """A row per bucket of keys, so that few and large rows are shuffled."""
        if not ids:
            return
        tags = np.repeat(np.array(ids, np.int64).view(np.uint64) >> np.uint64(TAG_SHIFT), [len(k) for k in keys])
        keys = np.concatenate(keys)
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        packed = (keys >> np.uint64(TAG_BITS) << np.uint64(TAG_BITS) | tags)[order].view(np.int64)
        ends = pa.array(np.searchsorted(bucket[order], np.arange(buckets + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(buckets), pa.int32()), pa.ListArray.from_arrays(ends, pa.array(packed))], ["bucket", "keys"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = {}, 0
        for batch in batches:
            for values in shingle_sets(batch.column("text")):
                if len(values) and (i := _set_id(values)) not in found:
                    found[i] = meeting_keys(values)
                    held += len(found[i])
                if held > 1_000_000:
                    yield from emit(list(found), list(found.values()))
                    found, held = {}, 0
        yield from emit(list(found), list(found.values()))

    def shared(bucket: pa.Table) -> pa.Table:
        packed = np.unique(bucket.column("keys").combine_chunks().flatten().to_numpy().view(np.uint64))
        key = packed >> np.uint64(TAG_BITS)
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])
        several = same[1:] | same[:-1] if len(key) else np.zeros(0, bool)
        tags = packed[several] & np.uint64(2 ** TAG_BITS - 1)
        return pa.table({"bucket": pa.array(np.full(len(tags), bucket.column("bucket")[0].as_py()), pa.int32()),
                         "key": key[several].astype(np.int32), "tag": tags.view(np.int64)})

    return (docs.select("text").mapInArrow(meet, "bucket int, keys array<long>")
            .groupBy("bucket").applyInArrow(shared, "bucket int, key int, tag long"))


def _possible_links(docs: DataFrame, described: DataFrame | None = None) -> DataFrame:
    """Links ``a, b`` between ids of different sets that have a meeting key in common and alike sketches."""
    sets = (_described(docs) if described is None else described).filter("set_id is not null").dropDuplicates(["set_id"])

    def link(bucket: pa.Table) -> pa.Table:
        keys, ids, *bits = (bucket.column(c).to_numpy() for c in ("key", "set_id", "bits", "more_bits"))
        a, b = _gather(keys, ids, np.stack(bits, axis=1).view(np.uint64))
        return pa.table({"a": a, "b": b})

    large = F.col("key") >= 2 ** (63 - TAG_BITS)
    return (_shared_keys(docs).join(sets.withColumn("tag", F.shiftrightunsigned("set_id", TAG_SHIFT)), "tag")
            .select("bucket", "key", "set_id", F.when(large, F.col("large_bits")).otherwise(F.col("bits")).alias("bits"),
                    F.when(large, F.col("more_large_bits")).otherwise(F.col("more_bits")).alias("more_bits"))
            .groupBy("bucket").applyInArrow(link, "a long, b long").distinct())


class PrefixTree:
    """Ordered sets in a tree whose nodes hold the run of values that all sets below them share."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        order = sorted(range(len(sets)), key=lambda i: sets[i].byteswap().tobytes())
        runs, parent, self.levels = [], [], []
        shortest, longest, end, self.ends_here = [], [], [], []
        level = [(order, 0, 0)] if order else []
        while level:
            self.levels.append(np.arange(len(runs), len(runs) + len(level)))
            below = []
            for members, depth, above in level:
                first, last = sets[members[0]][depth:], sets[members[-1]][depth:]
                n = min(len(first), len(last))
                differs = np.flatnonzero(first[:n] != last[:n])
                stop = depth + (int(differs[0]) if len(differs) else n)
                sizes = [len(sets[m]) for m in members]
                rest = [m for m, size in zip(members, sizes) if size > stop]
                self.ends_here.append([m for m, size in zip(members, sizes) if size == stop])
                begin = 0
                for i in range(1, len(rest) + 1):
                    if i == len(rest) or sets[rest[i]][stop] != sets[rest[begin]][stop]:
                        below.append((rest[begin:i], stop, len(runs)))
                        begin = i
                runs.append(first[:stop - depth])
                parent.append(above)
                shortest.append(min(sizes))
                longest.append(max(sizes))
                end.append(stop)
            level = below
        self.parent, self.shortest, self.longest, self.end = map(np.array, (parent, shortest, longest, end))
        values = np.concatenate(runs) if runs else np.zeros(0, np.uint64)
        by_value = np.argsort(values, kind="stable")
        self.values = values[by_value]
        self.node_of = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[by_value]
        self.last = np.array([sets[o[0]][e - 1] if e else 0 for o, e in zip(self._first_members(order), end)], np.uint64)

    def _first_members(self, order: list[int]) -> list[list[int]]:
        """One set below each node."""
        found: list[list[int]] = [list(m) for m in self.ends_here]
        for level in reversed(self.levels[1:]):
            for node in level:
                above = found[self.parent[node]]
                if not above:
                    above.append(found[node][0])
        return found

    def similar(self, own: np.ndarray) -> list[int]:
        """The sets with a similarity of at least PERCENT to ``own``."""
        low, high = np.searchsorted(self.values, own), np.searchsorted(self.values, own, "right")
        n = high - low
        hits = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        overlap = np.bincount(self.node_of[hits], minlength=len(self.end))
        found, alive = [], self.levels[0] if self.levels else []
        while len(alive):
            left = np.minimum(len(own) - np.searchsorted(own, self.last[alive], "right") * (self.end[alive] > 0),
                              self.longest[alive] - self.end[alive])
            reach = overlap[alive] + left
            alive = alive[reach * (100 + PERCENT) >= PERCENT * (len(own) + np.maximum(self.shortest[alive], reach))]
            for node in alive[overlap[alive] * (100 + PERCENT) >= PERCENT * (len(own) + self.end[alive])]:
                found += self.ends_here[node]
            depth = np.searchsorted([level[0] for level in self.levels], alive[0], "right") if len(alive) else 0
            if not len(alive) or depth == len(self.levels):
                break
            below = self.levels[depth]
            below = below[np.isin(self.parent[below], alive)]
            overlap[below] += overlap[self.parent[below]]  # what the path above shares is counted once
            alive = below
        return found


def link_sets(sets: list[np.ndarray], n_stored: int) -> list[int]:
    """For each set the smallest position that links lead to. The first ``n_stored`` sets form the
    tree; the rest walk it, or those in it do if there are no others."""
    tree = PrefixTree(sets[:n_stored])
    walkers = range(n_stored, len(sets)) if n_stored < len(sets) else range(n_stored)
    links = [(i, j) for i in walkers for j in tree.similar(sets[i]) if j != i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return _roots(len(sets), a, b).tolist()


def _compare_blocks(blocks: pa.Table) -> pa.Table:
    blocks = blocks.sort_by([("part", "ascending"), ("set_id", "ascending")])
    ids, part = blocks.column("set_id").to_numpy(), blocks.column("part").to_numpy()
    sets = [np.frombuffer(v, "<u8") for v in blocks.column("shingles").to_pylist()]
    roots = np.array(link_sets(sets, int((part == part[0]).sum())), np.int64)
    linked = roots != np.arange(len(roots))
    return pa.table({"a": ids[linked], "b": ids[roots[linked]]})


def similar_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest doc_id that links lead to. Null, empty and blank texts have no
    shingles and link with nothing; equal texts always link; rows that repeat a doc_id each get a row;
    an empty table gives no rows; other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    described = _described(docs)
    families = stored(connected_components(_possible_links(docs, described)))
    first = described.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"))
    grouped = first.join(families, F.col("set_id") == F.col("id")).withColumnRenamed("component", "family")
    work = F.count("*") * F.sum(F.col("size").cast("double"))
    sizes = grouped.groupBy("family").agg(F.ceil(F.sqrt(work / BLOCK_WORK)).cast("int").alias("parts"))
    wanted = small_side(stored(grouped.join(sizes, "family").select("doc_id", "set_id", "family", "parts")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [v.astype("<u8").tobytes() for v in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("set_id", "family", "parts")), pa.array(values, pa.binary())],
                ["set_id", "family", "parts", "shingles"])

    members = (docs.join(wanted, "doc_id").select("set_id", "family", "parts", "text")
               .mapInArrow(sets, "set_id long, family long, parts int, shingles binary")
               .withColumn("part", F.pmod("set_id", "parts").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .withColumn("low", F.least("other", "part")).withColumn("high", F.greatest("other", "part")))
    links = (members.select("family", "low", "high", "part", "set_id", "shingles")
             .groupBy("family", "low", "high").applyInArrow(_compare_blocks, "a long, b long"))
    classes = connected_components(links)
    of_class = (first.join(classes, F.col("set_id") == F.col("id"), "left")
                .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("class")))
    smallest = of_class.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    named = of_class.join(smallest, "class").select("set_id", "component_id")
    return described.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return similar_classes(spark.read.parquet(f"{folder}/documents.parquet"))
