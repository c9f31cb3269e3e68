"""Tables that publish a load as a whole: versions of the main table, and labelled warehouse loads. All changes are made up."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from splitfeed import queries
from splitfeed.operators import decode, export
from splitfeed.plans import replicate as rep
from splitfeed.plans.versioned import VersionedTable
from splitfeed.sources.change_stream import read_change_stream
from splitfeed.streaming import labelled_load
from splitfeed.streaming.replication import InjectedStop
from tests.feed import change_log, document, envelope, write_parts


def test_versions_stay_readable_and_loads_touch_only_their_buckets(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    schema = "seq long, __op int, oid string, empId string"
    seqs = rng.sample(range(1000), 90)
    loads = [[(s, int(rng.random() < 0.3), f"k{rng.randrange(12)}", f"E{s}") for s in seqs[i:i + 15]] for i in range(0, 90, 15)] + [[(2000, 0, "k1", "E2000")]]
    frames = [spark.createDataFrame([(s, op, k, None if op else e) for s, op, k, e in rows], schema) for rows in loads]
    table = VersionedTable(spark, str(tmp_path), frames[0].schema, buckets=8)

    state, last, expected, net = {}, {}, [], []
    for n, rows in enumerate(loads):
        before = dict(state)
        for s, op, k, e in rows:
            if s > last.get(k, -1):
                last[k] = s
                state.pop(k, None)
                if not op:
                    state[k] = (s, e)
        expected.append(dict(state))
        net += [(f"d{n}", k, "delete" if k not in state else "update" if k in before else "insert", *(state.get(k) or (None, None)))
                for k in before.keys() | state.keys() if before.get(k) != state.get(k)]

    def at(name=None):
        return {r.oid: (r.seq, r.empId) for r in table.read(name).collect()}

    for n, rows in enumerate(frames):
        if n == 3:  # the load fails after its rows are written; the version before stays, and the next try succeeds
            monkeypatch.setattr("splitfeed.plans.versioned.publish_text", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                table.load(rows, f"d{n}")
            monkeypatch.undo()
            assert at() == expected[2] and len(table.versions()) == 3
        assert table.load(rows, f"d{n}")
        assert not table.load(frames[0], f"d{n}")
    assert [at(f"d{n}") for n in range(len(loads))] == expected and at() == expected[-1]
    assert sorted(map(tuple, table.net_changes().collect()), key=str) == sorted(net, key=str)
    *_, before, after = table.versions().values()
    assert sum(before[b] != after[b] for b in after) == 1
    assert VersionedTable(spark, str(tmp_path), frames[0].schema, buckets=8).read().count() == len(expected[-1])


@pytest.mark.parametrize("stop_at", ["lines", "label"])
def test_load_lines_show_once_under_one_label(spark, tmp_path, stop_at):
    oids = [f"{i:024x}" for i in range(5)]
    texts = [(i, envelope("delete", oid=oids[i % 5]) if i % 4 == 3 else envelope("update", document(oids[i % 5], x=i, y=[i, 1.5]))) for i in range(12)] + [(12, "{bad")]
    log = change_log(spark, texts)
    write_parts(log, str(tmp_path / "log"), [[7, 1, 12], [0, 2, 3, 7], [4, 5, 6], [8, 9, 10, 11, 0, 1]])  # some come again in later batches
    stopped = []

    def stop_once(step, batch_id):
        if step == stop_at and batch_id == 1 and not stopped:
            stopped.append(batch_id)
            raise InjectedStop("before or after the label is published")

    def run():
        source = read_change_stream(spark, str(tmp_path / "log"), max_files_per_trigger=1)
        labelled_load.start_load(source, str(tmp_path / "out"), trigger={"availableNow": True}, stop_after=stop_once).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run()
    seen = labelled_load.published_lines(spark, str(tmp_path / "out"))
    assert seen.select("label").distinct().count() == (1 if stop_at == "lines" else 2)
    run()
    lines = labelled_load.published_lines(spark, str(tmp_path / "out")).collect()
    staged = rep.stage_messages(decode.decode_log(log)).filter(F.col("status") == "accepted")
    expected = export.main_lines(rep.tagged_changes(staged)).union(export.detail_lines(rep.output_tables(staged)["detail"])).collect()
    key = lambda r: (r.target, r.seq, json.dumps(json.loads(r.line), sort_keys=True))
    assert sorted(map(key, lines)) == sorted(map(key, expected))
    assert len({(r.seq, r.label) for r in lines}) == len({r.seq for r in lines}) == 12


def test_many_small_files_share_a_batch(spark, tmp_path):
    log = change_log(spark, [(i, envelope("delete", oid=f"{i:024x}")) for i in range(6)])
    write_parts(log, str(tmp_path / "change_events.parquet"), [[0, 1], [2, 3], [4, 5]])
    lines = queries.exactly_once_load(spark, str(tmp_path)).collect()
    assert sorted(r.seq for r in lines) == list(range(6)) and len({r.label for r in lines}) == 1
