"""Fingerprints of documents that tell how much two versions differ.

A fingerprint is an invertible Bloom lookup table: every distinct paragraph of a text is hashed and
added to three cells. Subtracting the cells of another version cancels what both share, and
peeling recovers the digests of the paragraphs that differ: a cell left with one digest reveals
it, which is then taken out of its other cells, and so on. If cells stay mixed, more
paragraphs differ than the table can hold, and larger tables are made until all peel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cells of a fingerprint, in three equal parts; a digest has one cell in each.
CELLS = 12
#: Where more differs, digests are dealt to parts of this size on average, each with a table of its own
#: that has the first number of cells and, if it does not peel, the second.
PART_DIGESTS, PART_CELLS = 4, (12, 36)
#: Words after which a long paragraph is cut.
PARAGRAPH_WORDS = 40


def paragraph_digests(text: str | Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs: its lines, long ones in runs of words."""
    text = F.col(text) if isinstance(text, str) else text
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(
        rf"(?:[^\s]+[^\S\n]*){{1,{PARAGRAPH_WORDS}}}"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(F.rtrim(p))))


def _cells_of(digest: Column, cells: int, salt: int) -> list[Column]:
    third = cells // 3
    return [F.pmod(F.xxhash64(digest, F.lit(salt + i)), F.lit(third)).cast("int") + i * third for i in range(3)]


def sketch(digests: str | Column) -> Column:
    """The table of a fingerprint, from which ``fingerprint`` and ``likeness`` start."""
    return _table(F.col(digests) if isinstance(digests, str) else digests, CELLS, 0)


def _table(digests: Column, cells: int, salt: int) -> Column:
    """The table of an array of digests: per cell their number, their XOR and that of their check values."""
    placed = F.transform(digests, lambda d: F.struct(
        d.alias("d"), F.xxhash64(d, F.lit(-1)).alias("check"), F.array(*_cells_of(d, cells, salt)).alias("at")))
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("check"))
    return F.transform(F.array(placed), lambda all_: F.transform(
        F.sequence(F.lit(0), F.lit(cells - 1)), lambda c: F.aggregate(
            F.filter(all_, lambda e: F.array_contains(e["at"], c)), empty,
            lambda cell, e: F.struct((cell["n"] + 1).alias("n"), cell["sum"].bitwiseXOR(e["d"]).alias("sum"),
                                     cell["check"].bitwiseXOR(e["check"]).alias("check")))))[0]


def fingerprint(table: str | Column) -> Column:
    """A sketch as text: for each cell its number of digests, their XOR and that of their check values."""
    return F.array_join(F.transform(table, lambda c: F.concat_ws(
        ".", F.hex(c["n"]), F.hex(c["sum"]), F.hex(c["check"]))), "-")


def _minus(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct(
        (x["n"] - y["n"]).alias("n"), x["sum"].bitwiseXOR(y["sum"]).alias("sum"),
        x["check"].bitwiseXOR(y["check"]).alias("check")))


def _peel(table: Column, cells: int, salt: int, most: Column) -> Column:
    """The digests, ``most`` at most, in a difference of tables, or null if some cells stay mixed."""
    start = F.struct(table.alias("cells"), F.array().cast("array<long>").alias("found"))

    def step(state: Column, _: Column) -> Column:
        pure = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["sum"], F.lit(-1)) == c["check"]))
        without = lambda one, at: F.transform(state["cells"], lambda c, i: F.when(F.array_contains(at, i), F.struct(
            (c["n"] - one["n"]).alias("n"), c["sum"].bitwiseXOR(one["sum"]).alias("sum"),
            c["check"].bitwiseXOR(one["check"]).alias("check"))).otherwise(c))
        taken = lambda one: F.transform(F.array(F.array(*_cells_of(one["sum"], cells, salt))), lambda at: F.struct(
            without(one, at).alias("cells"), F.array_append(state["found"], one["sum"]).alias("found")))[0]
        return F.coalesce(F.get(F.transform(F.slice(pure, 1, 1), taken), F.lit(0)), state)

    return F.aggregate(F.array_repeat(F.lit(0), most), start, step, lambda s: F.when(
        F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["sum"] == 0)), s["found"]))


def changed_paragraphs(a: Column, b: Column, difference: Column) -> Column:
    """The digests that only one of two digest arrays has, recovered from tables.

    Small differences peel from ``difference``, that of the two sketches. For others, digests are dealt
    to as many parts as their number asks for, each with a table of its own. A part that does not peel
    gets a larger table, and if that fails too its few digests are compared one by one.
    """
    n = F.ceil((F.size(a) + F.size(b)) / PART_DIGESTS).cast("int")
    mine = lambda all_, p: F.filter(all_, lambda d: F.pmod(F.shiftright(d, 8), n) == p)
    peeled = lambda p, cells: _peel(_minus(_table(p["a"], cells, cells), _table(p["b"], cells, cells)), cells, cells,
                                    F.size(p["a"]) + F.size(p["b"]))
    parts = F.transform(F.sequence(F.lit(0), n - 1), lambda p: F.struct(mine(a, p).alias("a"), mine(b, p).alias("b")))
    return F.coalesce(_peel(difference, CELLS, 0, F.lit(CELLS)), F.flatten(F.transform(parts, lambda p: F.coalesce(
        peeled(p, PART_CELLS[0]), peeled(p, PART_CELLS[1]),
        F.array_union(F.array_except(p["a"], p["b"]), F.array_except(p["b"], p["a"]))))))


def likeness(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """How alike two versions are, from their digests and sketches: 1 if no paragraph differs, 0 if all do."""
    total = F.size(a) + F.size(b)
    changed = changed_paragraphs(a, b, _minus(sketch_a, sketch_b))
    return F.when(total == 0, 1.0).otherwise(1 - F.size(changed) / total)
