"""Near-duplicate embeddings: k-means cells, blocked cosine products, one row kept per group.

Every vector belongs to the cell of its nearest centre. Two similar vectors may lie on both
sides of a border, so a vector also visits the cells whose border is within reach of the
threshold. The cells, one after the other, are cut into few large blocks, and each task compares two
blocks cell by cell, so a vector is copied once per block and not once per cell. No pair leaves a task:
only link counts and, for each linked vector, the smallest id it hangs together with in that task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components, stored

#: Vectors that the centres are fitted on; all vectors are assigned and compared.
SAMPLE_ROWS = 20_000
#: Vectors that are multiplied with as many others at once.
TILE_ROWS = 2_048
#: Numbers in a block of vectors, at most; smaller tables are cut into ``BLOCKS`` for the sake of many tasks.
BLOCK_VALUES = 4_000_000
BLOCKS = 8


def _unit(numbers: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``width`` usable numbers as unit vectors in double precision."""
    x = numbers.astype(np.float64).reshape(-1, width)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _numbers(column: pa.Array) -> np.ndarray:
    """All numbers of a column of arrays, one after the other."""
    return column.flatten().to_numpy(zero_copy_only=False)


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means: unit centres that vectors are assigned to by cosine."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(cells, len(vectors))).astype(int)]
    centres = np.unique(centres, axis=0)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return np.unique(centres, axis=0)


def _hang_together(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix the smallest id that links lead to."""
    highest = np.iinfo(np.int64).max
    while True:
        low_rows = np.minimum(rows, np.where(links, columns, highest).min(axis=1, initial=highest))
        low_columns = np.minimum(columns, np.where(links, low_rows[:, None], highest).min(axis=0, initial=highest))
        if (low_rows == rows).all() and (low_columns == columns).all():
            return rows, columns
        rows, columns = low_rows, low_columns


def link_vectors(vectors: DataFrame, threshold: float, reach: float | None = None) -> DataFrame:
    """``vec_id, n_links, root`` for vectors with links; a vector has a row per block that it met.

    ``reach`` is how far from a border a vector still visits the other cell. By default it is the
    sine of the threshold's angle, beyond which no vector of that cell can be similar enough.
    """
    spark = vectors.sparkSession
    reach = float(np.sqrt(1 - threshold ** 2)) if reach is None else reach
    kind = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    usable = vectors.filter("vec_id is not null and size(embedding) > 0").filter(
        F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0)).select(
            F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast(f"array<{kind}>").alias("vector"))
    usable = stored(usable.dropDuplicates(["id"]))
    n = usable.count()
    per_width = {r.width: r.n for r in usable.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).collect()}
    found = spark.createDataFrame([], "vec_id long, n_links long, root long")
    for width, n in sorted(per_width.items()):  # vectors of different lengths have no cosine
        found = found.union(_link_one_width(usable.filter(F.size("vector") == width), width, n, threshold, reach, kind))
    return found


def _link_one_width(usable: DataFrame, width: int, n: int, threshold: float, reach: float, kind: str) -> DataFrame:
    spark = usable.sparkSession
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow().column(0)
    centres = fit_centres(_unit(_numbers(sample.combine_chunks()), width), max(1, round(np.sqrt(n) / 4)))
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2) + np.eye(len(centres))
    shared = spark.sparkContext.broadcast((centres, apart))

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = np.argmax(_unit(_numbers(batch.column("vector")), width) @ shared.value[0].T, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32())], ["cell"])

    sizes = np.zeros(len(centres), np.int64)
    for row in usable.select("vector").mapInArrow(home, "cell int").groupBy("cell").count().collect():
        sizes[row.cell] = row["count"]
    begins = np.cumsum(sizes) - sizes
    block_rows = max(1, min(BLOCK_VALUES // width, max(TILE_ROWS, -(-n // BLOCKS))))
    blocks = np.arange(-(-n // block_rows))
    # Which blocks hold vectors of a cell; a large cell goes on in the next ones.
    held = ((begins[:, None] // block_rows <= blocks) & ((begins + sizes - 1)[:, None] // block_rows >= blocks) & (sizes > 0)[:, None])

    def visited(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector, and whether it visits each cell (its own included)."""
        centres, apart = shared.value
        near = x @ centres.T
        cell = np.argmax(near, axis=1)
        return cell, (near[np.arange(len(x)), cell][:, None] - near) / apart[cell] <= reach + 1e-9

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each pair of blocks the vectors of one that visit cells of the other, many to a row."""
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = _numbers(batch.column("vector")).reshape(-1, width)
            ids = batch.column("id").to_numpy()
            cell, visits = visited(_unit(raw, width))
            spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64)
            block = (begins[cell] + spread % np.maximum(sizes[cell], 1)) // block_rows
            meets = visits.astype(np.float32) @ held.astype(np.float32) > 0
            for own in np.unique(block):
                for other in blocks:
                    rows = np.flatnonzero((block == own) & (meets[:, other] | (other == own)))
                    if len(rows):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([min(own, other)], pa.int32()), pa.array([max(own, other)], pa.int32()),
                             pa.array([own], pa.int32()), pa.array([ids[rows]], pa.list_(pa.int64())),
                             pa.array([raw[rows].tobytes()], pa.binary())], ["low", "high", "own", "ids", "vectors"])

    def compare(pair: pa.Table) -> pa.Table:
        number = np.float32 if kind == "float" else np.float64
        own = np.repeat(pair.column("own").to_numpy(), [len(v) for v in pair.column("ids")])
        ids = pair.column("ids").combine_chunks().flatten().to_numpy()
        x = _unit(np.frombuffer(b"".join(pair.column("vectors").to_pylist()), number), width)
        low, high = pair.column("low")[0].as_py(), pair.column("high")[0].as_py()
        guests, mine = np.flatnonzero(own == low), np.flatnonzero(own == high)
        visits = np.concatenate([visited(x[guests[i:i + TILE_ROWS]])[1] for i in range(0, len(guests), TILE_ROWS)] or [np.zeros((0, 1), bool)])
        cell = np.concatenate([visited(x[mine[i:i + TILE_ROWS]])[0] for i in range(0, len(mine), TILE_ROWS)] or [np.zeros(0, int)])
        found = [np.zeros((3, 0), np.int64)]
        for c in np.unique(cell) if len(guests) else []:
            here, there = mine[cell == c], guests[visits[:, c]]
            for i in range(0, len(there), TILE_ROWS):
                for j in range(0, len(here), TILE_ROWS):
                    a, b = there[i:i + TILE_ROWS], here[j:j + TILE_ROWS]
                    links = (x[a] @ x[b].T >= threshold) & (ids[a][:, None] != ids[b][None])
                    rows, columns = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
                    if len(rows):
                        links = links[np.ix_(rows, columns)]
                        a, b = ids[a[rows]], ids[b[columns]]
                        low_a, low_b = _hang_together(links, a, b)
                        # Within a block each pair is met from both sides.
                        found += [np.stack([a, links.sum(axis=1), low_a]), np.stack([b, links.sum(axis=0) * (low != high), low_b])]
        return pa.table(dict(zip(["vec_id", "n_links", "root"], np.concatenate(found, axis=1))))

    pairs = usable.mapInArrow(deal, "low int, high int, own int, ids array<long>, vectors binary")
    return pairs.groupBy("low", "high").applyInArrow(compare, "vec_id long, n_links long, root long")


def dedup_vectors(vectors: DataFrame, threshold: float = 0.9, reach: float | None = None) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Vectors with a cosine of at least ``threshold`` are linked; a group is what links connect, and its
    smallest id is kept. Null, empty and zero vectors, and those with null or non-finite components,
    link with nothing. Rows that repeat an id count as one vector and get equal results; a null id
    has no group and is kept; an empty table gives no rows; other columns are not read.
    """
    found = stored(link_vectors(vectors.select("vec_id", "embedding"), threshold, reach))
    groups = connected_components(found.select("vec_id", "root"))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    linked = counts.join(groups, counts.vec_id == groups.id).select("vec_id", "n_links", "component")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings at a cosine of 0.9, and which vector of each stays."""
    return dedup_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
