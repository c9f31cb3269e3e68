"""Pack documents into training sequences of a fixed length with as little waste as possible.

Every task packs the documents of its own partition, so nothing is shuffled and no plan for
the whole corpus exists anywhere. Packing works on how many pieces there are of each length.
Best-fit decreasing gives a first solution. If that may waste a sequence, bin completion
looks for a better one: around the longest piece left it enumerates the fillings that no other
filling dominates, and gives up a branch once its waste rules out an improvement.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pretokens import text_encoder

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens that a task packs together. More are packed in several goes, which bounds its memory.
WINDOW_TOKENS = 16_000_000
#: Branches that the search may try per window before it keeps the best solution so far.
SEARCH_STEPS = 400
#: Partial fillings that it may look at per such branch, on average over a window.
FILLING_STEPS = 50

Solution = list[tuple[tuple[int, ...], int]]  # lengths that share a sequence, and how many such sequences


def best_fit(counts: dict[int, int], capacity: int) -> Solution:
    """Best-fit decreasing: each length, longest first, goes where it leaves the least room."""
    room: dict[int, list[list]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for gap in range(length, capacity):
            while left and room.get(gap):
                filling, times = room[gap].pop()
                each = min(gap // length, left)
                used = min(times, left // each)
                if used < times:
                    room[gap].append([filling, times - used])
                room[gap - each * length].append([filling + (length,) * each, used])
                left -= each * used
        if left:
            each = min(capacity // length, left)
            room[capacity - each * length].append([(length,) * each, left // each])
            if left % each:
                room[capacity - left % each * length].append([(length,) * (left % each), 1])
    return [(filling, times) for groups in room.values() for filling, times in groups if times]


def _dominated(filling: tuple[int, ...], waste: int, others: int) -> bool:
    """Whether one length of ``others`` (a bit per length) can replace part of the filling and
    leave no more waste: then the filling with that length is at least as good."""
    one, more = 1, 0  # sums of at most one, and of two or more of its lengths
    for i, length in enumerate(filling):
        more |= (more << length) | ((one & ~1) << length)
        one |= 1 << length
    if more & others:
        return True
    reach, width = ((one | more) & ~1) << 1, 1  # sums and 1 to ``width`` of the waste
    while width < waste:
        step = min(width, waste - width)
        reach |= reach << step
        width += step
    return waste > 0 and bool(reach & others)


def _fillings(counts: dict[int, int], lengths: list[int], gap: int, waste: int,
              looks: Iterator[int]) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``gap`` that leave at most ``waste`` and no room for another piece,
    longest pieces first, until ``looks`` runs out."""
    present = sum(1 << n for n in lengths if counts[n])
    stack = [((), gap, 0)]
    while stack and next(looks, None) is not None:
        filling, left, at = stack.pop()
        usable = [i for i in range(at, len(lengths))
                  if lengths[i] <= left and counts[lengths[i]] > filling.count(lengths[i])]
        shortest = next((n for n in reversed(lengths) if counts[n] > filling.count(n)), gap + 1)
        others = present & ~sum(1 << n for n in set(filling))
        if left <= min(waste, shortest - 1) and not _dominated(filling, left, others):
            yield filling
        stack += [(filling + (lengths[i],), left - lengths[i], i) for i in reversed(usable[:40])]


def pack_lengths(counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS) -> Solution:
    """Sequences that hold ``counts[n]`` pieces of each length n, as few as the search finds."""
    best = best_fit(counts, capacity)
    used = sum(times for _, times in best)
    total = sum(n * c for n, c in counts.items())
    least = max(-(-total // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))
    looks = iter(range(steps * FILLING_STEPS))
    stack = [(dict(counts), [], 0, 0)]
    while stack and used > least and steps > 0:
        left, chosen, made, wasted = stack.pop()
        steps -= 1
        lengths = sorted((n for n, c in left.items() if c), reverse=True)
        if not lengths:
            if made < used:
                best, used = chosen, made
            continue
        if next(looks, None) is None:  # best fit places what the search has not come to
            rest = best_fit(left, capacity)
            if made + sum(times for _, times in rest) < used:
                best = chosen + rest
            break
        spare = (used - 1) * capacity - total - wasted
        if spare < 0:
            continue
        longest = lengths[0]
        left[longest] -= 1
        found = []
        for i, filling in enumerate(_fillings(left, lengths, capacity - longest, spare, looks)):
            found.append(filling)
            if len(found) == 3 or i > 50:
                break
        left[longest] += 1
        for filling in sorted(found, key=sum):
            need = Counter((longest, *filling))
            waste = capacity - longest - sum(filling)
            times = min(left[n] // k for n, k in need.items())
            times = min(times, spare // waste) if waste else times
            if times:
                rest = {n: c - times * need[n] for n, c in left.items()}
                stack.append((rest, [*chosen, ((longest, *filling), times)], made + times, wasted + times * waste))
    return best


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there."""
    order = np.argsort(lengths, kind="stable")
    values, begins, n = np.unique(lengths[order], return_index=True, return_counts=True)
    next_at = dict(zip(values.tolist(), begins.tolist()))
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for filling, times in pack_lengths(dict(zip(values.tolist(), n.tolist())), capacity):
        at = 0
        for length in filling:
            rows = order[next_at[length]:next_at[length] + times]
            next_at[length] += times
            sequence[rows], offset[rows] = made + np.arange(times), at
            at += length
        made += times
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode ``text``, append ``end_id`` and pack all documents into sequences.

    Returns a row per piece: ``doc_id, piece, start, length, tokens, sequence_id, offset``, where
    ``tokens`` holds the piece's ids as little-endian unsigned 32-bit integers. Only documents longer
    than ``capacity`` are cut; their first piece takes the remainder. Null and empty texts are
    documents of one id; repeated rows are packed each; an empty table gives no rows; columns
    other than ``doc_id`` and ``text`` are not read. Sequence ids are unique, not consecutive.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = text_encoder(tokenizer), TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc, i, a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                held += len(ids)
                if held >= WINDOW_TOKENS:
                    yield from packed(rows, first)
                    first, rows, held = first + len(rows), [], 0
        yield from packed(rows, first)

    def packed(rows: list[tuple], first: int) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(r[3]) // 4 for r in rows], np.int64)
        sequence, offset = place(lengths, capacity)
        for i in range(0, len(rows), 2000):
            doc, piece, start, tokens = zip(*rows[i:i + 2000])
            part = slice(i, i + 2000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, kind), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(lengths[part]), pa.array(tokens, pa.binary()), pa.array(first + sequence[part]),
                 pa.array(offset[part])],
                ["doc_id", "piece", "start", "length", "tokens", "sequence_id", "offset"])

    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(docs.schema["doc_id"].dataType)
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
              "tokens binary, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in a training sequence of 2,048 tokens, with a digest of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "sequence_id", "offset")
