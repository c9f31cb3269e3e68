"""Shards of equal size, on documents made up here."""

from collections import defaultdict

import pytest

from splitfeed.llm.kd_shards import write_shards


def shards_of(df):
    found = defaultdict(list)
    for row in df.collect():
        found[row.shard].append(row)
    for rows in found.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return found


def test_shards_are_near_equal_and_whole(spark, tmp_path):
    # a third of all documents share text, source and language
    texts = ["same text " * 10] * 2000 + ["w" * (i % 700) for i in range(4000)]
    docs = spark.createDataFrame([(i, t, "hot" if i < 3000 else f"s{i % 9}", "en" if i % 5 else None, "x", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, lang string, first string, slot long")
    found = shards_of(write_shards(docs, str(tmp_path / "a"), shards=7, file_bytes=50_000))
    assert sorted((r.doc_id, r.text) for rows in found.values() for r in rows) == list(enumerate(texts))
    sizes = [sum(len(r.text) + 8 for r in rows) for rows in found.values()]
    assert len(sizes) == 7 and max(sizes) < 1.05 * min(sizes)
    total = sum(sizes)
    assert len(shards_of(write_shards(docs, str(tmp_path / "b"), target_bytes=total // 3 + 1))) == 3


@pytest.mark.parametrize("shards", [1, 5])
def test_shards_of_few_and_odd_documents(spark, tmp_path, shards):
    rows = [(None, None, None, None), (1, "", "a", "en"), (1, "", "a", "en"), (2, "long " * 50_000, "a", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = shards_of(write_shards(docs, str(tmp_path / "a"), shards))
    assert sorted((tuple(r)[:4] for rows in found.values() for r in rows), key=str) == sorted(rows, key=str)
    assert write_shards(docs.limit(0), str(tmp_path / "b"), shards).count() == 0
