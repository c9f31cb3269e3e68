"""Versions, neighbours in a key's history and regional time, against plain computations on made-up changes."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from splitfeed import queries as q
from splitfeed.functions import json_values as J
from splitfeed.operators import apply, decode, history, ordered
from splitfeed.plans import replicate as rep
from splitfeed.plans.storage import staged_table
from tests.compare import norm
from tests.feed import change_log, document, envelope


def test_neighbours_of_a_key_that_fills_many_ranges(spark):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randrange(60)}", seq, rng.randrange(3)) for seq in rng.sample(range(10 ** 12), 4000)]
    rows += [("one", 5, 1), ("hot", 2 ** 62, 1)]
    df = spark.createDataFrame(rows, "oid string, seq long, n int").repartition(7)
    with ordered.neighbours(df, "oid", "seq", carry=["n"], counted="n") as placed:
        got = {(r.oid, r.seq): (r._prev and tuple(r._prev), r._next, r._count) for r in placed.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        own, total = sorted((s, n) for k, s, n in rows if k == key), 0
        for i, (seq, n) in enumerate(own):
            total += n
            expected[key, seq] = (own[i - 1] if i else None, own[i + 1][0] if i + 1 < len(own) else None, total)
    assert got == expected


def test_versions_tell_the_state_at_any_position(spark, tmp_path):
    """One key has two fifths of all changes; changes arrive in any order and some twice."""
    rng = random.Random(2)
    texts = []
    for seq in range(400):
        oid = f"{0 if rng.random() < 0.4 else rng.randrange(1, 30):024x}"
        texts.append((seq, envelope("delete", oid=oid) if rng.random() < 0.2 else envelope("update", document(oid, empId=f"E{seq}", **{"x": seq} if seq % 3 else {}))))
    log = texts + texts[::9]
    rng.shuffle(log)
    with staged_table(rep.stage_messages(decode.decode_log(change_log(spark, log)))) as messages:
        versions = history.write_versions(messages, str(tmp_path / "versions")).cache()
        changes = rep.tagged_changes(messages)
        for at in (-1, 0, 57, 250, 399):
            then = versions.filter((F.col("from_seq") <= at) & (F.col("to_seq").isNull() | (F.col("to_seq") > at)))
            expected = apply.state_as_of(changes, at).select("oid", "seq", "empId", "refKey")
            assert sorted(map(tuple, then.select("oid", "from_seq", "empId", "refKey").collect())) == sorted(map(tuple, expected.collect()))
    numbers = {}
    for r in versions.orderBy("oid", "from_seq").collect():
        numbers.setdefault(r.oid, []).append(r.version)
        assert r.fields == ({"x": str(r.from_seq)} if r.from_seq % 3 else {})
    assert all(n == list(range(1, len(n) + 1)) for n in numbers.values())


@pytest.mark.parametrize("zone, ms, local", [
    ("America/New_York", 1767225600000, "2025-12-31 19:00:00"),
    ("America/New_York", 1782864000000, "2026-06-30 20:00:00"),
    ("America/New_York", 0, "1969-12-31 19:00:00"),
    ("America/New_York", 4118083200123, "2100-06-30 20:00:00.123"),  # past the last listed change of the region
    ("America/New_York", 1793509200000, "2026-11-01 01:00:00"),  # an hour apart in autumn, both as they are
    ("America/New_York", 1793512800000, "2026-11-01 01:00:00"),
    ("Etc/GMT-8", 0, "1970-01-01 08:00:00"),
    ("Asia/Shanghai", 2 ** 63 - 1, None),
])
def test_regional_wall_clock(spark, zone, ms, local):
    got = spark.createDataFrame([(ms,)], "ms long").select(J.epoch_millis_to_local(F.col("ms"), zone)).first()[0]
    assert got == (local and dt.datetime.fromisoformat(local))


def test_regional_view_at_a_fixed_offset_is_the_plain_one(spark, odd):
    rows = [sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)
            for df in (q.regional_wide_view(spark, odd, "Etc/GMT-8"), q.cdc_wide_view(spark, odd))]
    assert rows[0] == rows[1]
    with pytest.raises(ValueError):
        q.regional_wide_view(spark, odd, "Mars/Olympus")


def test_headcounts_of_overlapping_periods(spark, tmp_path):
    """A busy group and a busy member; periods that touch, overlap, repeat, run backwards or lack an end."""
    rng = random.Random(4)
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    periods = [("big" if rng.random() < 0.5 else f"g{rng.randrange(5)}", "busy" if rng.random() < 0.4 else f"m{rng.randrange(20)}", a, a + rng.randrange(-2, 9))
               for a in (rng.randrange(60) for _ in range(400))]
    periods += [("swap", "a", 1, 5), ("swap", "b", 5, 9), ("gap", "a", 1, 2), ("gap", "a", 3, 4), ("big", None, 0, 99)]
    rows = [(g, m, day(a), day(b)) for g, m, a, b in periods] + [("big", "x", day(1), None)]
    df = spark.createDataFrame(rows, "group string, member string, from_time timestamp_ntz, to_time timestamp_ntz")
    got = {}
    for r in history.write_headcounts(df, str(tmp_path / "counts")).collect():
        got.setdefault(r.group, []).append(((r.from_time - day(0)).days, (r.to_time - day(0)).days, r.headcount))
    for group in {p[0] for p in periods}:
        counts = [len({m for g, m, a, b in periods if g == group and m and a <= t < b}) for t in range(-1, 101)]
        spans, begin = [], 0
        for i in range(1, len(counts)):
            if counts[i] != counts[i - 1]:
                spans, begin = spans + [(begin - 1, i - 1, counts[i - 1])] * (counts[i - 1] > 0), i
        assert sorted(got.get(group, [])) == spans
