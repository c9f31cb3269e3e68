"""Ranked search against a direct computation of every score, on rows made up here."""

import math
import re
from collections import Counter

from splitfeed.llm.ranked_search import search_items


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in found]


def expected(docs, items, k):
    held = [(i, terms(t)) for i, t in docs]
    n_docs, n_all = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    df = Counter(term for _, t in held for term in set(t))
    rows = []
    for item, text in items:
        scored = []
        for doc, own in held:
            counts, score = Counter(own), 0
            for term in terms(text):
                if tf := counts[term]:
                    m = 75 + 25 * len(own) * n_docs // n_all
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1))) * (10 ** 9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scored.append((-score, doc is not None, doc, score))
        rows += [(item, rank, s[2], s[3]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


DOCS = [(None, "Alpha beta"), (1, "alpha BETA gamma gamma"), (2, "alpha"), (3, None), (4, ""), (5, "...!"), (6, "Élan élan x_y 部分 alpha"),
        (7, "delta " * 5000 + "alpha"), (8, "alpha"), (9, "alpha"), (10, "gamma-delta\x7fbeta"), (11, "alpha"), (11, "alpha")]
ITEMS = [(1, "alpha gamma gamma"), (2, "Élan 部分 y"), (3, None), (4, "unheard"), (5, "beta delta"), (None, "beta"), (5, "beta delta"), (6, "x")]


def test_search_scores_and_ties(spark):
    docs = spark.createDataFrame([(*d, 0, "x") for d in DOCS], "doc_id long, text string, item_id int, score string").repartition(5)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for limit in (4 << 20, 40):  # all items at once, and in several indexes
        got = sorted((tuple(r) for r in search_items(docs, items, 3, limit).collect()), key=str)
        assert got == expected(DOCS, dict.fromkeys(ITEMS), 3)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search_items(docs.limit(0), items).count() == 0
    assert search_items(docs, items.limit(0)).count() == 0
