"""Incremental refresh law, replay audits, and audits that must fail on planted faults."""

import datetime as dt
import hashlib
import json
from pathlib import Path

from pyspark.sql import functions as F

from codegraph.operators import events as ev
from codegraph.operators import state
from codegraph.plans import audit, build, refresh
from codegraph.sources import tables


def test_refresh_equals_full_build_except_kept_files(spark, sf001, scratch):
    res = {r.file_id: r for r in refresh.incremental_refresh(spark, sf001, out_dir=scratch).collect()}
    kept = [k for k, r in res.items() if r.action == "kept_last_good"]
    first, full = (build.parse_snapshot(spark, sf001, snapshot) for snapshot in (1, 2))
    was_kept = F.col("file_id").isin(*kept)
    for name in ("nodes", "edges"):
        got = spark.read.parquet(f"{scratch}/{name}").drop("part")
        expect = getattr(full, name)().filter(~was_kept).unionByName(getattr(first, name)().filter(was_kept))
        assert sorted(got.collect()) == sorted(expect.select(*got.columns).collect()), name
        counts = {r.file_id: r["count"] for r in got.groupBy("file_id").count().collect()}
        assert {k: r[name] for k, r in res.items() if r[name]} == counts
    untouched = [r for r in res.values() if r.status == "unchanged"]
    assert all(r.action == "untouched" for r in untouched)
    assert all(r.nodes == 0 and r.edges == 0 for r in res.values() if r.action in ("removed", "failed"))
    errs = {r.file_id for r in spark.read.parquet(f"{scratch}/parse_errors").collect()}
    assert set(kept) <= errs


def test_refresh_leaves_other_partitions_alone(spark, scratch):
    frame = lambda files: spark.createDataFrame(list(files.items()), "rel_path string, content binary").withColumn("snapshot", F.lit(1))
    old = {f"m{k}.py": f"x = {k}\n".encode() for k in range(6)}
    new = {k: v for k, v in old.items() if k != "m5.py"} | {"m0.py": b"x = 0\ny = 1\n"}
    refresh.store_graph(spark, frame(old), scratch)
    files = lambda: {str(p.relative_to(scratch)) for p in Path(scratch).glob("*/part=*/*.parquet")}
    before = files()
    for _ in range(2):  # a second run changes nothing
        got = {r.file_id: (r.action, r.nodes) for r in refresh.refresh(spark, frame(old), frame(new), scratch).collect()}
    name = lambda path: hashlib.sha1(path.encode()).hexdigest()[:16]
    assert got == {name(f"m{k}.py"): ("untouched", 5) for k in range(1, 5)} | {name("m0.py"): ("reparsed", 9), name("m5.py"): ("removed", 0)}
    assert {p.split("=")[1][1:3] for p in before ^ files()} == {name("m0.py")[:2], name("m5.py")[:2]}
    ids = {r.file_id for r in spark.read.parquet(f"{scratch}/nodes").collect()}
    assert ids == {name(k) for k in new}


def test_id_stability_and_edit_isolation(spark, sf001):
    ids = {r.file_id: r for r in audit.id_stability_audit(spark, sf001).collect()}
    iso = {r.file_id: r for r in audit.edit_isolation_audit(spark, sf001).collect()}
    assert set(ids) == set(iso)
    for k, r in iso.items():
        if not r.edited:
            assert r.identical and ids[k].hash_equal and ids[k].node_ids_equal and ids[k].edge_ids_equal
        if r.edited and r.hash_changed:
            assert r.passed


def _log(spark, records):
    rows = [(i + 1, t, k, v, dt.datetime(2026, 11, 1, 12, 0, i)) for i, (t, k, v) in enumerate(records)]
    return spark.createDataFrame(rows, "seq long, topic string, key string, value string, ts timestamp")


def _msg(kind, file_hash, **payload):
    m = {"schema_version": "1.0.0", "event_type": kind, "event_time": "t", "file_id": "f" * 16, "file_hash": file_hash}
    m.update(payload)
    return json.dumps(m)


def test_sweep_removes_planted_stale_generation(spark):
    # A made-up file published twice: generation A (nodes a, b and edge a->b), then B (node a only).
    old, new = "a" * 64, "b" * 64
    recs = [
        ("cpg.nodes", "a", _msg("node", old, rel_path="p.py", node={"id": "a", "type": "Module"})),
        ("cpg.nodes", "b", _msg("node", old, rel_path="p.py", node={"id": "b", "type": "Expr"})),
        ("cpg.edges", "e", _msg("edge", old, edge={"id": "e", "type": "AST", "src_id": "a", "dst_id": "b", "field": "body"})),
        ("cpg.metadata", "f" * 16, _msg("metadata", old, rel_path="p.py", num_ast_nodes=2, num_edges=1)),
        ("cpg.nodes", "a", _msg("node", new, rel_path="p.py", node={"id": "a", "type": "Module"})),
        ("cpg.metadata", "f" * 16, _msg("metadata", new, rel_path="p.py", num_ast_nodes=1, num_edges=0)),
    ]
    log = _log(spark, recs)
    nodes = state.node_state(ev.decoded_nodes(log))
    edges = state.edge_state(ev.decoded_edges(log))
    docs = state.metadata_state(ev.decoded_metadata(log))
    kept_n, kept_e, gone_n, gone_e = state.sweep(nodes, edges, state.current_hashes(docs))
    assert {r.id for r in kept_n.collect()} == {"a"} and kept_e.count() == 0
    assert {r.id for r in gone_n.collect()} == {"b"} and {r.id for r in gone_e.collect()} == {"e"}
    assert docs.first().created_seq == 4 and docs.first().updated_seq == 6


def _write_log(spark, folder, records):
    """Write made-up log records as ``{folder}/cpg_events.parquet``."""
    rows = [(s, t, k, v, dt.datetime(2026, 11, 1, 12, 0, 0) + dt.timedelta(seconds=s)) for s, t, k, v in records]
    df = spark.createDataFrame(rows, "seq long, topic string, key string, value string, ts timestamp")
    df.coalesce(1).write.parquet(f"{folder}/cpg_events.parquet")


def test_audits_flag_planted_duplicates_and_stale_rows(spark, scratch):
    from codegraph.plans import log, store

    old, new = "a" * 64, "b" * 64
    n_a = _msg("node", old, rel_path="p.py", node={"id": "a", "type": "Module"})
    n_b = _msg("node", old, rel_path="p.py", node={"id": "b", "type": "Expr"})
    n_a2 = _msg("node", new, rel_path="p.py", node={"id": "a", "type": "Module"})
    m_old = _msg("metadata", old, rel_path="p.py", num_ast_nodes=2, num_edges=0)
    m_new = _msg("metadata", new, rel_path="p.py", num_ast_nodes=1, num_edges=0)
    records = [
        (1, "cpg.nodes", "a", n_a),
        (2, "cpg.nodes", "b", n_b),
        (3, "cpg.metadata", "f" * 16, m_old),
        (3, "cpg.metadata", "f" * 16, m_old),  # the same record captured twice
        (4, "cpg.nodes", "b", n_b),  # a producer retry: same key and value
        (5, "cpg.nodes", "a", n_a2),  # a new generation of node a
        (6, "cpg.metadata", "f" * 16, m_new),
    ]
    _write_log(spark, scratch, records)
    dup = {(r.topic, r.key): (r.records, r.same_value) for r in log.duplicate_keys(spark, scratch).collect()}
    assert dup == {("cpg.nodes", "a"): (2, False), ("cpg.nodes", "b"): (2, True), ("cpg.metadata", "f" * 16): (2, False)}
    counts = {r.topic: (r.duplicated_keys, r.surplus_records) for r in log.duplicate_key_count(spark, scratch).collect()}
    assert counts == {"cpg.nodes": (2, 2), "cpg.edges": (0, 0), "cpg.metadata": (1, 1), "cpg.errors": (0, 0)}
    verdict = store.replay_verdict(spark, scratch, cut=4, out_dir=f"{scratch}/verdict").collect()
    assert len(verdict) == 1
    v = verdict[0]
    assert v.hash_changed and v.identity_stable and v.stale_nodes == 1 and not v.passed
    stale = store.stale_elements(spark, scratch).collect()
    assert [(r.stale_nodes, r.stale_edges) for r in stale] == [(1, 0)]
    kept = {(r.element, r.id) for r in store.generation_sweep(spark, scratch, out_dir=f"{scratch}/sweep").collect()}
    assert kept == {("node", "a")}
