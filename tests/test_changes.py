"""The change feed, store repair and verdicts per request, each against its law or a plain search."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from codegraph.operators import discovery, fingerprint
from codegraph.operators import events as ev
from codegraph.plans import build, changes, publish, replay, store
from codegraph.sources import jsonl, tables

TIME = dt.datetime(2026, 11, 1)


def test_feed_turns_old_messages_into_new_ones(spark, scratch):
    snapshots = {
        "same.py": ("import a\n", "import a\n"), "edited.py": ("def f(x):\n    return x\ny = f(1)\n", "def f(x):\n    return f(x)\n"),
        "gone.py": ("z = 1\n", None), "new.py": (None, "z = 1\n"), "broken.py": ("def g(): pass\n", "def (:\n"), "new_broken.py": (None, "("),
        "still_broken.py": ("(", "("), "tests/test_it.py": ("a = 1\n", "b = 2\n"),
    }
    rows = [(path, n, bytearray(text.encode()), None) for path, texts in snapshots.items() for n, text in enumerate(texts, 1) if text is not None]
    tree = os.path.join(scratch, "sources")
    spark.createDataFrame(rows, "rel_path string, snapshot int, content binary, mtime timestamp").write.parquet(f"{tree}/source_files.parquet")
    feed = changes.publish_graph_changes(spark, tree, run_time=TIME, out_dir=scratch).collect()
    messages = lambda snapshot: {
        (r.topic, r.key): r.value for r in publish.graph_messages(build.parse_snapshot(spark, tree, snapshot), F.lit(TIME)).collect()
    }
    old, new = messages(1), messages(2)
    failing = {k for t, k in new if t == "cpg.errors"}
    on_graph = lambda found: {k: v for k, v in found.items() if k[0] != "cpg.errors"}
    file_of = lambda value: value.split('"file_id":"')[1][:16]
    want = {**{k: v for k, v in on_graph(old).items() if file_of(v) in failing}, **on_graph(new)}
    latest = on_graph(old)
    for r in feed:
        assert (r.value is None) == (r.action == "delete") and (r.topic == "cpg.errors") == (r.action == "error")
        if r.action != "error":
            assert latest.get((r.topic, r.key)) != r.value  # nothing is sent twice
            latest[r.topic, r.key] = r.value
    assert {k: v for k, v in latest.items() if v is not None} == want
    assert sum(r.action == "error" for r in feed) == 2
    assert len(feed) == len({(r.topic, r.key) for r in feed}) and {r.action for r in feed} >= {"upsert", "delete"}
    assert jsonl.read_events(spark, f"{scratch}/topics").count() == len(feed)
    sent = {r.topic: r.messages for r in spark.read.parquet(f"{scratch}/_counts").collect()}
    assert sent == {t: sum(r.topic == t for r in feed) for _, t in tables.KIND_TOPICS}


def test_repair_reports_differences_and_leaves_none(spark, odd, scratch):
    report = {r.file_id: tuple(r)[1:] for r in changes.reconcile_stores(spark, odd, out_dir=scratch).collect()}
    parsed, s = build.parse_snapshot(spark, odd, 2), store.Stores(spark, odd)
    plain = lambda v: tuple(sorted(v.items())) if isinstance(v, dict) else tuple(v) if isinstance(v, list) else v
    counts, kept = {}, {r.file_id for r in parsed.errors.collect()}
    for target, stored, (key, fields) in zip((parsed.nodes(), parsed.edges(), parsed.metadata()), (s.nodes, s.edges, s.docs), changes.TABLES.values()):
        of = lambda df: {r[key]: (r.file_id, tuple(plain(r[f]) for f in fields)) for r in df.collect()}
        a, b = of(target), of(stored)
        for k in a.keys() | b.keys():
            found = 0 if k not in b else 2 if k not in a else 1 if a[k] != b[k] else 3
            counts.setdefault(a.get(k, b.get(k))[0], Counter())[found] += 1
    included = {r.file_id for r in discovery.manifest(tables.source_files(spark, odd, 2)).collect()}
    want = {}
    for f in counts.keys() | included:
        n = tuple(0 if f in kept else counts.get(f, Counter())[k] for k in range(3))
        want[f] = ("kept" if f in kept else "removed" if f not in included else "repaired" if any(n) else "level", *n)
    assert report == want and {v[0] for v in want.values()} >= {"repaired"}
    written = {name: spark.read.parquet(os.path.join(scratch, name)) for name in changes.TABLES}
    again = changes.reconcile(spark, tables.source_files(spark, odd, 2), written, os.path.join(scratch, "again")).collect()
    assert {r.status for r in again} <= {"level", "kept"}


def test_requests_see_the_log_as_of_their_time(spark, odd):
    log = tables.cpg_events(spark, odd)
    rows = ev.envelope(ev.validate(log.filter(F.col("topic") != "cpg.errors")).filter("valid")).dropDuplicates(["seq"]).collect()
    files = sorted({r.file_id for r in rows})
    times = sorted({r.ts for r in rows})
    asked = [(k, files[k % len(files)], times[k * 37 % len(times)] + dt.timedelta(seconds=k % 2)) for k in range(120)]
    asked += [(900, "nowhere", times[3]), (901, files[0], times[0] - dt.timedelta(days=1)), (902, files[0], times[-1]), (903, *asked[5][1:])]

    def state(until=None):
        latest = {}
        for r in sorted(rows, key=lambda r: r.seq):
            if until is None or r.ts <= until:
                first = latest.get((r.topic, r.key), (r.seq,))[0]
                latest[r.topic, r.key] = (first, r.file_id, r.file_hash, r.ts)
        return latest

    def of_file(latest, f):
        count = lambda topic: Counter(v[2] for k, v in latest.items() if k[0] == topic and v[1] == f)
        return latest.get(("cpg.metadata", f)), count("cpg.nodes"), count("cpg.edges")

    want, now, seen = {}, state(), {}
    for k, f, at in asked:
        before, nodes, edges = of_file(seen.setdefault(at, state(at)), f)
        after, nodes_now, edges_now = of_file(now, f)
        both = before is not None and after is not None
        stale = [sum(n for h, n in c.items() if after and h != after[2]) for c in (nodes_now, edges_now)]
        checks = [
            after is not None and after[3] > at, both and before[2] != after[2],
            both and (nodes.total(), edges.total()) != (nodes_now.total(), edges_now.total()), both and before[0] == after[0],
        ]
        want[k] = (f, *checks, *stale, all(checks) and not any(stale))
    requests = spark.createDataFrame(asked, "request_id long, file_id string, at timestamp")
    got = {r.request_id: tuple(r)[1:] for r in replay.judge_requests(log, requests).collect()}
    assert got == want and len({w[1:5] for w in want.values()}) > 3


def test_requests_of_the_table(spark, sf001):
    got = replay.replay_verdict_for_requests(spark, sf001)
    assert got.columns == ["request_id", "file_id", "replayed", "hash_changed", "graph_changed", "identity_stable", "stale_nodes", "stale_edges", "passed"]
    included = {r.rel_path for r in discovery.included(tables.source_files(spark, sf001, 2)).collect()}
    assert sorted(r.request_id for r in got.collect()) == sorted(r.request_id for r in tables.reparse_requests(spark, sf001).collect() if r.rel_path in included)


def test_fingerprints_notice_every_change_of_a_row_set(spark):
    rows = [("a", 1, None, {"x": 1, "y": 2}), ("a", None, "1", None), ("a", 1, None, {"x": 1, "y": 2}), ("b", 2, "t", {})]
    of = lambda rows: {r[0]: r[1] for r in fingerprint.set_fingerprints(spark.createDataFrame(rows, "f string, n int, t string, m map<string,int>"), "f").collect()}
    base = of(rows)
    assert of([*rows[::-1][:3], ("a", 1, None, {"y": 2, "x": 1})]) == base
    for other in (rows[1:], [*rows, rows[0]], [rows[0], ("a", None, None, None), *rows[2:]], [("a", 1, "1", None), ("a", None, None, {"x": 1, "y": 2}), *rows[2:]]):
        assert of(other)["a"] != base["a"] and of(other)["b"] == base["b"]
